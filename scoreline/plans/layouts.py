"""Credit reports stored for lookups by user and by day.

Users and days are each cut into ranges that hold about equal numbers of reports,
and every file holds one range of users and one of days. Parquet keeps the least
and greatest values of each file, so a lookup of one user reads a column of that
grid and a lookup of one day a row of it: with 8 ranges a side, an eighth of the files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline import schemas
from scoreline.session import output_root
from scoreline.sources import tables

LEAST_RANGES = 8
#: Reports in a file; the number of ranges grows with the table to keep to it.
ROWS_PER_FILE = 5_000_000


def range_starts(df: DataFrame, column: str, n: int) -> list[str]:
    """First values of about ``n`` even ranges of ``column``; at most one value for each range."""
    ranged = df.select(column).where(F.col(column).isNotNull()).repartitionByRange(n, column)
    starts = ranged.groupBy(F.spark_partition_id().alias("range")).agg(F.min(column).alias("start")).collect()
    return sorted(row["start"] for row in starts)


def range_number(column: str, starts: list[str]) -> Column:
    """Number of the range that holds a value, from 0; null values are in the first."""
    after = [F.coalesce(F.col(column) >= start, F.lit(False)).cast("int") for start in starts[1:]]
    return reduce(Column.__add__, after, F.lit(0))


def cluster_reports_for_lookup(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Rewrite the credit reports as a grid of user and day ranges; return what each file holds.

    Every row is written once, unchanged, to ``target`` (by default a folder of the output
    root), which a rerun replaces. Rows of the result: ``file, rows`` and the least and
    greatest user and pull time of each file.
    """
    target = target or f"{output_root(spark)}/credit_reports_clustered"
    reports = tables.credit_reports(spark, source)
    ranges = max(LEAST_RANGES, round((reports.count() / ROWS_PER_FILE) ** 0.5))
    days = reports.select("user_uuid", F.substring("pulled_timestamp", 1, 10).alias("_day"))
    users, starts = range_starts(days, "user_uuid", ranges), range_starts(days, "_day", ranges)
    cell = range_number("user_uuid", users) * max(1, len(starts)) + range_number("_day", starts)
    (
        reports.withColumn("_day", F.substring("pulled_timestamp", 1, 10))
        .withColumn("_cell", cell)
        .repartitionById(max(1, len(users)) * max(1, len(starts)), "_cell")
        .sortWithinPartitions("user_uuid", "pulled_timestamp")
        .select(*schemas.CREDIT_REPORTS.fieldNames())
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 2 * ROWS_PER_FILE)
        .parquet(target)
    )
    written = spark.read.schema(schemas.CREDIT_REPORTS).parquet(target)
    return written.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("user_uuid").alias("least_user"),
        F.max("user_uuid").alias("greatest_user"),
        F.min("pulled_timestamp").alias("least_pull"),
        F.max("pulled_timestamp").alias("greatest_pull"),
    )
