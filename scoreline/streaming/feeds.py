"""Continuous ingestion of the raw feeds.

* ``stream_report_ingest``: validates report lines as they arrive, quarantines
  rejects, and adds each new report id once to a keyed output table.
* ``stream_account_upserts``: validates account lines and upserts them into a
  keyed account table, newest version per user winning.

Both write through ``foreachBatch``: quarantines into partitions owned by one
micro-batch, and so are the results, whose batches are merged on reading. A batch
replayed after a failure replaces its own partitions only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline import schemas
from scoreline.plans.ingest import (
    APPEND_NEW_REPORTS_SQL,
    UPSERT_ACCOUNTS_SQL,
    account_candidates,
    account_winners,
    accepted_account_documents,
    accepted_report_documents,
    live_accounts,
    new_report_documents,
    parsed_account_feed,
    parsed_report_feed,
    rejected_lines,
    upsert_columns,
)
from scoreline.sources import tables
from scoreline.streaming.common import (
    BATCH,
    locations,
    overwrite_partition,
    run_available,
    stream_table,
    table_exists,
    write_batch,
)

APPENDED_COLUMNS = ["report_id", "user_uuid", "pulled_timestamp", "feed_offset", "landed_at"]


# --- reports ------------------------------------------------------------------------


def first_line_per_report(candidates: DataFrame) -> DataFrame:
    """One row per report id: the line with the lowest feed offset; idempotent and order-free."""
    rest = [c for c in candidates.columns if c not in ("report_id", "feed_offset")]
    first = candidates.groupBy("report_id").agg(F.min(F.struct("feed_offset", *rest)).alias("_first"))
    return first.select("report_id", "_first.*")


def start_stream_report_ingest(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = False,
):
    """Append new reports to ``output/reports``, in the credit_reports layout with the feed position added.

    Per micro-batch: rejected lines go to ``output/quarantine`` (the batch's
    own partition); accepted lines whose id is not stored in
    ``credit_reports`` are stored as the batch's own partition, the first line per
    id. ``ingested_reports`` keeps the first line of all batches, so replays and late
    or out-of-order files give the same reports. The stored ids are deduplicated, hash-partitioned
    by report id and persisted once per start, so each micro-batch shuffles
    only its own lines against them.
    """
    feed = stream_table(spark, source, "report_feed", max_files_per_trigger)
    stored_ids = (
        tables.credit_reports(spark, source).select("report_id").distinct()
        .repartition("report_id").persist(StorageLevel.MEMORY_AND_DISK)
    )
    reports_path = f"{output}/reports"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_report_feed(batch)
        overwrite_partition(rejected_lines(parsed, "report_feed"), f"{output}/quarantine", BATCH, batch_id)
        fresh = new_report_documents(stored_ids, accepted_report_documents(batch)).drop("score_block_count")
        write_batch(fresh.select(*schemas.CREDIT_REPORTS.fieldNames(), "feed_offset", "landed_at"), reports_path, batch_id)

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    if available_now:
        try:
            return run_available(writer)
        finally:
            stored_ids.unpersist()
    return writer.start()


def ingested_reports(spark: SparkSession, output: str) -> DataFrame:
    """The reports that the stream has added, once each, with their feed position."""
    return first_line_per_report(spark.read.parquet(f"{output}/reports").drop(BATCH))


def report_ingest_result(spark: SparkSession, output: str) -> DataFrame:
    try:
        return ingested_reports(spark, output).select(*APPENDED_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame(
            [], "report_id string, user_uuid string, pulled_timestamp string, "
            "feed_offset bigint, landed_at timestamp",
        )


def stream_report_ingest(
    spark: SparkSession, source: str, output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run report ingestion over the whole available feed and return the appended reports."""
    output, checkpoint = locations(spark, "stream-report-ingest", output, checkpoint)
    start_stream_report_ingest(spark, source, output, checkpoint, max_files_per_trigger, available_now=True)
    return report_ingest_result(spark, output)


# --- accounts -----------------------------------------------------------------------


def start_stream_account_upserts(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = False,
):
    """Upsert accepted account lines into the keyed table ``output/accounts``.

    The table holds each batch's winning version of a uuid, deleted winners
    included so that a stale line can never bring a deleted user back; the
    winner over all batches is found on reading. The stored accounts are the
    batch before the first (``output/seeded`` marks its end). Rejects go to
    ``output/quarantine``.
    """
    table = f"{output}/accounts"
    seeded = f"{output}/seeded"
    if not table_exists(spark, seeded):
        # Repeating the seed after a failure part-way through replaces it; the marker is written last.
        seed = account_winners(account_candidates(tables.accounts(spark, source), None))
        write_batch(seed, table, -1)
        spark.range(1).write.mode("overwrite").parquet(seeded)
    feed = stream_table(spark, source, "account_feed", max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_account_feed(batch)
        overwrite_partition(rejected_lines(parsed, "account_feed"), f"{output}/quarantine", BATCH, batch_id)
        updates = account_winners(account_candidates(None, accepted_account_documents(batch)))
        write_batch(updates, table, batch_id)

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    if available_now:
        return run_available(writer)
    return writer.start()


def account_upserts_result(spark: SparkSession, output: str) -> DataFrame:
    winners = account_winners(spark.read.parquet(f"{output}/accounts"))
    return live_accounts(winners).select(*upsert_columns())


def stream_account_upserts(
    spark: SparkSession, source: str, output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run account upserts over the whole available feed and return the live accounts."""
    output, checkpoint = locations(spark, "stream-account-upserts", output, checkpoint)
    start_stream_account_upserts(spark, source, output, checkpoint, max_files_per_trigger, available_now=True)
    return account_upserts_result(spark, output)


# --- expected-result SQL: the final table of each stream equals its batch job's result ---

STREAM_REPORT_INGEST_SQL = APPEND_NEW_REPORTS_SQL
STREAM_ACCOUNT_UPSERTS_SQL = UPSERT_ACCOUNTS_SQL
