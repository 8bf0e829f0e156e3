"""Reconciliation checks that return their findings as DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_with_null(c: Column | str) -> Column:
    """Aggregate: number of distinct values, a null counting as one value when present."""
    col = F.col(c) if isinstance(c, str) else c
    return F.count_distinct(col) + F.max(F.when(col.isNull(), 1).otherwise(0))


def distinct_key_count(df: DataFrame, key: str) -> DataFrame:
    """One row: ``rows`` and ``distinct_keys`` (null counted as one value)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(distinct_with_null(key), F.lit(0)).cast("bigint").alias("distinct_keys"),
    )


def reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare two one-row, one-column counts: ``expected, actual, ok``.

    Both inputs are single-row aggregates; they are attached as scalar
    subqueries, so nothing is collected to the driver.
    """
    e = expected.select(F.col(expected.columns[0]).cast("bigint")).scalar()
    a = actual.select(F.col(actual.columns[0]).cast("bigint")).scalar()
    spark = expected.sparkSession
    return spark.range(1).select(
        e.alias("expected"), a.alias("actual"), F.coalesce(e == a, F.lit(False)).alias("ok")
    )


def key_coverage(a: DataFrame, a_key: str, b: DataFrame, b_key: str) -> DataFrame:
    """Sizes of two key sets and of their differences (null equal to null).

    One row: ``a_keys``, ``b_keys``, ``missing`` (in a, not b), ``extra``
    (in b, not a), ``ok``. The sets meet in one full outer join of distinct
    keys, so no key holds more than one row on either side.
    """
    left = a.select(F.col(a_key).alias("_k")).distinct().withColumn("_in_a", F.lit(True))
    right = b.select(F.col(b_key).alias("_k2")).distinct().withColumn("_in_b", F.lit(True))
    both = left.join(right, left["_k"].eqNullSafe(right["_k2"]), "full_outer")
    return both.agg(
        F.count("_in_a").alias("a_keys"),
        F.count("_in_b").alias("b_keys"),
        F.count(F.when(F.col("_in_b").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("_in_a").isNull(), 1)).alias("extra"),
    ).withColumn("ok", (F.col("missing") == 0) & (F.col("extra") == 0))
