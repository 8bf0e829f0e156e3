"""Account and credit-report documents in their delivered JSON form.

Two shapes arrive: folders of JSON documents (one per line or per file), and
drops of raw JSON lines held as text in a ``body`` column. Both are parsed
permissively against the declared layouts: absent fields are null, a JSON
number given for a text field reads as its digits, and a value that cannot be
read as the declared type is null. A line that is not exactly one JSON object
is flagged ``malformed`` and all its parsed fields are null; its raw text is
kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.json_lines import STRICT, is_one_json_object
from scoreline import schemas

PERMISSIVE = {"mode": "PERMISSIVE"}


def _parse_lines(lines: DataFrame, body: str, schema) -> DataFrame:
    malformed = ~is_one_json_object(F.col(body))
    flagged = lines.withColumn("malformed", malformed)
    return flagged.withColumn(
        "doc", F.when(~F.col("malformed"), F.from_json(F.col(body), schema, {**PERMISSIVE, **STRICT}))
    )


def parse_account_lines(lines: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the parsed account document) and ``malformed`` to raw lines."""
    return _parse_lines(lines, body, schemas.ACCOUNTS)


def parse_report_lines(lines: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the parsed report, source keys) and ``malformed`` to raw lines."""
    return _parse_lines(lines, body, schemas.REPORT_JSON)


def report_json_to_stored(doc: Column) -> Column:
    """Convert a report in source keys to the stored layout (plain lower-case names).

    The two layouts list the same fields in the same order, so a positional
    struct cast renames every level at once, inside the JVM.
    """
    return doc.cast(schemas.REPORT_COLUMNS)


def read_account_json(spark: SparkSession, path: str, **options) -> DataFrame:
    """Scan a folder of account JSON documents with the declared account layout."""
    return spark.read.options(**{**PERMISSIVE, **options}).schema(schemas.ACCOUNTS).json(path)


def read_json_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Scan JSON documents with the layout found in them, which reads them twice.

    Columns answer to their names in any case, as everywhere in Spark, so keys
    whose case differs from the declared layout are found as well.
    """
    return spark.read.options(**{**PERMISSIVE, **options}).json(path)


def read_report_json(spark: SparkSession, path: str, **options) -> DataFrame:
    """Scan credit-report JSON documents and return them in the stored layout.

    ``path`` may be a glob such as ``<root>/reports/*/*/*``. ``received_at`` is
    not part of a delivered document and is null here.
    """
    raw = spark.read.options(**{**PERMISSIVE, **options}).schema(schemas.REPORT_JSON).json(path)
    stored = report_json_to_stored(F.struct(*[F.col(f"`{n}`") for n in schemas.REPORT_JSON.fieldNames()]))
    return raw.select(stored.alias("r")).select(
        "r.*", F.lit(None).cast("timestamp").alias("received_at")
    ).select(*schemas.CREDIT_REPORTS.fieldNames())
