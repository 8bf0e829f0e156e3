"""Report figures kept current while credit reports stream in.

* ``stream_average_score``: running sum and count of readable scores.
* ``stream_score_distribution``: a keyed table of each user's band counts at
  the newest pull time; their sum is the latest-score histogram.
* ``stream_latest_bank_per_user``: each user's latest bank rows as a keyed
  table; older reports arriving late never replace newer ones.
* ``stream_daily_report_counts``: distinct reports per pull day, by event
  time, late arrivals included.

Each result is independent of how the input is split into micro-batches and
of the arrival order, because every state update is a commutative merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.scores import band_index, score_band_value, score_number
from scoreline.functions.times import pulled_at
from scoreline.operators.bands import BAND, zero_fill_bands
from scoreline.operators.latest import latest_per_key
from scoreline.plans import sql_fragments as q
from scoreline.plans.extracts import bank_columns, score_rows
from scoreline.streaming.common import (
    locations,
    run_available,
    stream_table,
    table_exists,
    write_batch,
)

# --- running average -------------------------------------------------------------


def start_stream_average_score(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = False,
):
    """Keep the count and sum of readable scores in ``output`` (one row, rewritten per batch)."""
    reports = stream_table(spark, source, "credit_reports", max_files_per_trigger)
    values = score_rows(reports).select(score_number("score").alias("v")).where(F.col("v").isNotNull())
    totals = values.agg(F.count("v").alias("score_values"), F.sum("v").alias("score_sum"))
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, _: df.write.mode("overwrite").parquet(output))
    )
    if available_now:
        return run_available(writer)
    return writer.start()


def average_score_result(spark: SparkSession, output: str) -> DataFrame:
    """The running average as one row (0 values and a null mean before any score)."""
    if table_exists(spark, output):
        totals = spark.read.parquet(output)
    else:
        totals = spark.range(1).select(
            F.lit(0).cast("bigint").alias("score_values"), F.lit(None).cast("double").alias("score_sum")
        )
    return totals.select(
        F.col("score_values").cast("bigint"),
        F.when(F.col("score_values") > 0, F.col("score_sum") / F.col("score_values")).alias(
            "average_credit_score"
        ),
    )


def stream_average_score(
    spark: SparkSession, source: str, output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the running average over all available reports and return its final row."""
    output, checkpoint = locations(spark, "stream-average-score", output, checkpoint)
    start_stream_average_score(spark, source, output, checkpoint, max_files_per_trigger, available_now=True)
    return average_score_result(spark, output)


# --- latest-score histogram ----------------------------------------------------------

def merge_latest_bands(candidates: DataFrame) -> DataFrame:
    """Per user, the band counts at the greatest pull time seen, in whatever order batches came.

    Counts arrive per (user, pull time, band) from each batch. Rows older than
    the user's greatest pull time are dropped, equal ones added up.
    """
    kept = latest_per_key(candidates, "user_uuid", "pulled_timestamp")
    return kept.groupBy("user_uuid", "pulled_timestamp", "band").agg(F.sum("rows").alias("rows"))


def start_stream_score_distribution(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = False,
):
    """Keep per-user latest band counts in the table ``output``, a partition for each batch.

    Each micro-batch reduces its score rows to counts per (user, pull time,
    band) at the user's newest pull time within the batch. When the batches are
    merged on reading, a newer pull time replaces a user's counts, an equal one
    adds to them, an older one changes nothing. Everything runs in the JVM.
    """
    reports = stream_table(spark, source, "credit_reports", max_files_per_trigger)
    rows = score_rows(reports).where(
        F.col("user_uuid").isNotNull() & F.col("pulled_timestamp").isNotNull()
    ).select("user_uuid", "pulled_timestamp", band_index(score_band_value("score")).alias("band"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch, "user_uuid", "pulled_timestamp")
        counts = newest.groupBy("user_uuid", "pulled_timestamp", "band").agg(F.count(F.lit(1)).alias("rows"))
        write_batch(counts, output, batch_id)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    if available_now:
        return run_available(writer)
    return writer.start()


def score_distribution_result(spark: SparkSession, output: str) -> DataFrame:
    """Fourteen rows: the kept band counts of all users, zero-filled."""
    if table_exists(spark, output):
        kept = merge_latest_bands(spark.read.parquet(output)).where(F.col("band").isNotNull())
        counts = kept.groupBy(F.col("band").alias(BAND)).agg(F.sum("rows").alias("measure"))
    else:
        counts = spark.createDataFrame([], f"{BAND} int, measure bigint")
    return zero_fill_bands(counts)


def stream_score_distribution(
    spark: SparkSession, source: str, output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the histogram stream over all available reports and return the fourteen bands."""
    output, checkpoint = locations(spark, "stream-score-distribution", output, checkpoint)
    start_stream_score_distribution(spark, source, output, checkpoint, max_files_per_trigger, available_now=True)
    return score_distribution_result(spark, output)


# --- latest bank rows per user -----------------------------------------------------------

LATEST_BANK_COLUMNS = ["user_uuid", "report_id", "pulled_timestamp", "active_accounts", "outstanding_balance"]


def merge_latest_bank_rows(candidates: DataFrame) -> DataFrame:
    """Rows with each user's greatest pull time, one per (user, report id); idempotent."""
    latest = latest_per_key(candidates, "user_uuid", "pulled_timestamp")
    kept = latest.groupBy("user_uuid", "report_id").agg(
        F.max(F.struct("pulled_timestamp", "active_accounts", "outstanding_balance")).alias("_r")
    )
    return kept.select("user_uuid", "report_id", "_r.*")


def start_stream_latest_bank_per_user(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = False,
):
    """Keep each batch's latest bank rows per user in the table at ``table``, merged on reading."""
    reports = stream_table(spark, source, "credit_reports", max_files_per_trigger)
    rows = reports.where(
        F.col("user_uuid").isNotNull() & F.col("pulled_timestamp").isNotNull()
    ).select("user_uuid", "report_id", "pulled_timestamp", *bank_columns())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(merge_latest_bank_rows(batch), table, batch_id)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    if available_now:
        return run_available(writer)
    return writer.start()


def latest_bank_result(spark: SparkSession, table: str) -> DataFrame:
    if table_exists(spark, table):
        return merge_latest_bank_rows(spark.read.parquet(table)).select(*LATEST_BANK_COLUMNS)
    return spark.createDataFrame(
        [], "user_uuid string, report_id string, pulled_timestamp string, "
        "active_accounts string, outstanding_balance string",
    )


def stream_latest_bank_per_user(
    spark: SparkSession, source: str, table: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the latest-bank upsert stream over all available reports and return the table."""
    table, checkpoint = locations(spark, "stream-latest-bank", table, checkpoint)
    start_stream_latest_bank_per_user(spark, source, table, checkpoint, max_files_per_trigger, available_now=True)
    return latest_bank_result(spark, table)


# --- distinct reports per pull day -------------------------------------------------------

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stream_daily_report_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = False,
):
    """Count distinct report ids per UTC pull day; the day table is rewritten per batch.

    Deduplication state holds every (day, report id) seen, with no watermark,
    because reports landing months late must still count in their pull day. That
    state lives on the executors' disks (RocksDB), not in their memory.
    """
    reports = stream_table(spark, source, "credit_reports", max_files_per_trigger)
    dated = reports.where(pulled_at("pulled_timestamp").isNotNull()).select(
        F.try_to_date(F.substring("pulled_timestamp", 1, 10), "yyyy-MM-dd").alias("day"), "report_id"
    )
    counts = dated.dropDuplicates(["day", "report_id"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("reports")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, _: df.write.mode("overwrite").parquet(output))
    )
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the setting that it starts with
    try:
        return run_available(writer) if available_now else writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def daily_counts_result(spark: SparkSession, output: str) -> DataFrame:
    if table_exists(spark, output):
        return spark.read.parquet(output).select("day", F.col("reports").cast("bigint"))
    return spark.createDataFrame([], "day date, reports bigint")


def stream_daily_report_counts(
    spark: SparkSession, source: str, output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the daily-count stream over all available reports and return the day table."""
    output, checkpoint = locations(spark, "stream-daily-counts", output, checkpoint)
    start_stream_daily_report_counts(spark, source, output, checkpoint, max_files_per_trigger, available_now=True)
    return daily_counts_result(spark, output)


# --- expected-result SQL (DuckDB over the stored tables): the final state of each stream ---

STREAM_AVERAGE_SCORE_SQL = f"""
WITH {q.SCORE_ROWS}, v AS (SELECT {q.score_number("score")} AS v FROM score_rows)
SELECT CAST(count(v) AS BIGINT) AS score_values, avg(v) AS average_credit_score FROM v
"""

STREAM_SCORE_DISTRIBUTION_SQL = f"""
WITH {q.SCORE_ROWS}, {q.LATEST_SCORE_ROWS}, {q.BINS},
c AS (SELECT {q.band_index(q.band_value("score"))} AS k, count(user_uuid) AS n FROM latest_score_rows GROUP BY 1)
SELECT bins.bin_name, CAST(coalesce(c.n, 0) AS BIGINT) AS measure FROM bins LEFT JOIN c ON c.k = bins.k
"""

STREAM_LATEST_BANK_PER_USER_SQL = f"""
WITH {q.LATEST_REPORTS}
SELECT DISTINCT user_uuid, report_id, pulled_timestamp, active_accounts, outstanding_balance
FROM latest_reports WHERE user_uuid IS NOT NULL
"""

STREAM_DAILY_REPORT_COUNTS_SQL = f"""
SELECT CAST(substr(pulled_timestamp, 1, 10) AS DATE) AS day, CAST(count(DISTINCT report_id) AS BIGINT) AS reports
FROM credit_reports WHERE ({q.pulled_at("pulled_timestamp")}) IS NOT NULL GROUP BY 1
"""
