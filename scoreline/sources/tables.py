"""Stored tables, read as Parquet against their declared layouts.

A source is a folder holding one Parquet dataset per table
(``<source>/accounts.parquet``, ``<source>/credit_reports.parquet`` ...).
The report jobs can also read a source in its delivered document layout:
``<source>/accounts/`` (account JSON) and ``<source>/reports/*/*/*``
(credit-report JSON in source keys).
Reading with the declared schema skips inference, and Parquet's column and
nested-field pruning then reads only the leaves a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline import schemas


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` inside ``source``."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(source, name))


def accounts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "accounts")


def credit_reports(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "credit_reports")


def account_feed(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "account_feed")


def report_feed(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "report_feed")


def source_accounts(spark: SparkSession, source: str, layout: str = "tables") -> DataFrame:
    """Account documents of ``source``: the stored table, or delivered JSON in ``accounts/``."""
    if layout == "documents":
        from scoreline.sources.json_docs import read_account_json

        return read_account_json(spark, f"{source.rstrip('/')}/accounts")
    return accounts(spark, source)


def source_reports(spark: SparkSession, source: str, layout: str = "tables") -> DataFrame:
    """Credit reports of ``source``: the stored table, or delivered JSON under ``reports/*/*/*``."""
    if layout == "documents":
        from scoreline.sources.json_docs import read_report_json

        return read_report_json(spark, f"{source.rstrip('/')}/reports/*/*/*")
    return credit_reports(spark, source)
