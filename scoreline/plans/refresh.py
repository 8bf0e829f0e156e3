"""Taking in a new drop: merged accounts, new reports, fresh CSV reports, and what they changed.

The job works in steps. Each writes a folder of its own under the target, and a
folder counts only once its write has been committed. A rerun with the same
target and batch time after a stop passes over finished steps and repeats the
unfinished one, so nothing is added twice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline import schemas
from scoreline.plans.ingest import (
    accepted_account_documents,
    accepted_report_documents,
    account_candidates,
    account_winners,
    live_accounts,
    new_folder,
    new_report_documents,
    parsed_account_feed,
    parsed_report_feed,
    rejected_lines,
)
from scoreline.plans.reports import (
    average_score_report,
    bank_enrichment_report,
    employment_status_report,
    resolve_batch,
    score_distribution_report,
)
from scoreline.sources import tables
from scoreline.sources.report_sink import batch_committed, batch_id, write_report_csv

FIGURES = "report string, item string, value double"


def step(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table in ``folder``, made and written first unless an earlier run has finished that."""
    if not batch_committed(spark, folder):
        make().write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def figures(accounts: DataFrame, reports: DataFrame, ts: datetime) -> dict[str, tuple[DataFrame, DataFrame]]:
    """For each of the four reports, the report itself and its figures as ``report, item, value``."""
    average, status = average_score_report(reports, ts), employment_status_report(accounts, ts)
    bands, banks = score_distribution_report(reports, ts), bank_enrichment_report(accounts, reports, ts)
    found = {
        "report_average_score": (average, average.select(F.lit("average").alias("item"), F.col("average_credit_score").alias("value"))),
        "report_employment_status": (status, status.groupBy(F.col("employment_status").alias("item")).agg(F.sum("user_count").alias("value"))),
        "report_score_distribution": (bands, bands.select(F.col("bin_name").alias("item"), F.col("measure").alias("value"))),
        "report_bank_enrichment": (banks, banks.agg(F.count(F.lit(1)).alias("value")).select(F.lit("rows").alias("item"), "value")),
    }
    return {
        name: (report, items.select(F.lit(name).alias("report"), "item", F.col("value").cast("double").alias("value")))
        for name, (report, items) in found.items()
    }


def refresh_reports_from_feeds(
    spark: SparkSession, source: str, target: str | None = None, batch_timestamp: datetime | None = None
) -> DataFrame:
    """Merge both feeds into the stored tables, reissue the four reports and return each figure before and after.

    Under ``target`` (or a new folder), for this batch time:

    * ``accounts``: the merged account table;
    * ``credit_reports``: the part that the drop adds to the credit report table. Stored reports are
      not copied; readers take both folders;
    * ``quarantine/account_feed`` and ``quarantine/report_feed``: rejected lines;
    * ``reports/<name>``: the CSV reports;
    * ``changes``: the returned rows, ``report, item, before, after, change``.
    """
    ts = resolve_batch(batch_timestamp)
    target = target or new_folder(spark, "refresh_reports_from_feeds")
    root = f"{target.rstrip('/')}/{batch_id(ts)}"
    account_feed, report_feed = tables.account_feed(spark, source), tables.report_feed(spark, source)
    stored_accounts, stored_reports = tables.accounts(spark, source), tables.credit_reports(spark, source)

    def merged(feed: DataFrame | None) -> DataFrame:
        accepted = accepted_account_documents(feed) if feed is not None else None
        winners = account_winners(account_candidates(stored_accounts, accepted))
        return live_accounts(winners).select(*schemas.ACCOUNTS.fieldNames())

    accounts = step(spark, f"{root}/accounts", lambda: merged(account_feed))
    added = step(
        spark,
        f"{root}/credit_reports",
        lambda: new_report_documents(stored_reports.select("report_id").distinct(), accepted_report_documents(report_feed)).select(
            *schemas.CREDIT_REPORTS.fieldNames()
        ),
    )
    step(spark, f"{root}/quarantine/account_feed", lambda: rejected_lines(parsed_account_feed(account_feed), "account_feed"))
    step(spark, f"{root}/quarantine/report_feed", lambda: rejected_lines(parsed_report_feed(report_feed), "report_feed"))

    after = figures(accounts, stored_reports.unionByName(added), ts)
    for name, (report, _) in after.items():
        write_report_csv(report, f"{root}/reports/{name}", ts, single_file=name != "report_bank_enrichment")

    def changes() -> DataFrame:
        before = figures(merged(None), stored_reports, ts)
        sides = [reduce(DataFrame.union, [items for _, items in side.values()]) for side in (before, after)]
        old, new = (side.withColumnRenamed("value", name) for side, name in zip(sides, ("before", "after"), strict=True))
        # an average can be missing; a count that one side lacks is zero
        counted = F.col("report") != "report_average_score"
        both = old.join(new, ["report", "item"], "full")
        for name in ("before", "after"):
            both = both.withColumn(name, F.coalesce(name, F.when(counted, 0.0)))
        return both.select("report", "item", "before", "after", (F.col("after") - F.col("before")).alias("change"))

    return step(spark, f"{root}/changes", changes)
