"""The four CSV reports and the job that produces them together.

* ``report_average_score``: mean score over every score block of every report.
* ``report_employment_status``: distinct users per raw employment status.
* ``report_score_distribution``: each user's latest scores in fourteen bands.
* ``report_bank_enrichment``: every account row with its latest bank figures.

Every job reads ``source`` either as stored tables (``layout="tables"``) or
as delivered JSON documents (``layout="documents"``: ``accounts/`` and
``reports/*/*/*``). Each report is stamped with one batch time and written as CSV with a header
to its own folder under ``target`` (one sub-folder per batch; see
``scoreline.sources.report_sink``). The job computes the report once into the
checkpoint folder, writes the CSV from it and returns those rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline import schemas
from scoreline.functions.scores import score_band_value, score_number
from scoreline.operators.bands import count_by_band, count_label
from scoreline.operators.reshape import conform, fill_unknown, stamp_batch
from scoreline.plans import sql_fragments as q
from scoreline.operators.latest import latest_per_key
from scoreline.plans.extracts import DELPHI, bank_columns, latest_score_rows_of, score_rows
from scoreline.session import checkpoint_dir, output_root
from scoreline.sources import tables
from scoreline.sources.report_sink import batch_committed, batch_id, write_report_csv

# The measure label of the score distribution names the counted field by its
# delivered key, user-uuid.
SCORE_DISTRIBUTION_LABEL = count_label("user-uuid")

REPORT_NAMES = [
    "report_average_score",
    "report_employment_status",
    "report_score_distribution",
    "report_bank_enrichment",
]


def resolve_batch(batch_timestamp: datetime | None) -> datetime:
    """The given batch time, or now (UTC)."""
    ts = batch_timestamp or datetime.now(timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts


# --- report bodies (DataFrame -> DataFrame) ----------------------------------

def average_score_report(reports: DataFrame, batch_timestamp: datetime) -> DataFrame:
    """One row: mean of all readable scores over all score blocks, null if none."""
    scores = score_rows(reports)
    avg = scores.agg(F.avg(score_number("score")).alias("average_credit_score"))
    return conform(stamp_batch(avg, batch_timestamp), schemas.AVERAGE_SCORE_REPORT)


def employment_status_report(accounts: DataFrame, batch_timestamp: datetime) -> DataFrame:
    """Distinct uuids per raw status; the null group is labelled after counting."""
    counts = accounts.groupBy(
        F.col("account.user.employmentStatus").alias("employment_status")
    ).agg(F.count_distinct("uuid").alias("user_count"))
    labelled = fill_unknown(counts, ["employment_status"])
    return conform(stamp_batch(labelled, batch_timestamp), schemas.EMPLOYMENT_STATUS_REPORT)


def score_distribution_report(reports: DataFrame, batch_timestamp: datetime) -> DataFrame:
    """Fourteen rows: latest score rows of known users per band, zero-filled."""
    latest = latest_score_rows_of(reports)
    counts = count_by_band(latest, score_band_value("score"), F.col("user_uuid"))
    out = stamp_batch(counts, batch_timestamp).withColumn(
        "measure_label", F.lit(SCORE_DISTRIBUTION_LABEL)
    )
    return conform(out, schemas.SCORE_DISTRIBUTION_REPORT)


def bank_enrichment_report(accounts: DataFrame, reports: DataFrame, batch_timestamp: datetime) -> DataFrame:
    """Every account row left-joined to its user's latest bank rows.

    Reports without an account drop out; accounts without reports keep one
    row with null figures; ties and repeated accounts multiply rows. Status
    and bank name are filled with 'Unknown'; the figures stay uncast text.

    A user's equal latest figures are counted before the join and repeated
    after it, so many tied reports cross the shuffle as one row.
    """
    account_rows = accounts.select(
        F.col("uuid").alias("user_uuid"),
        F.col("account.user.employmentStatus").alias("employment_status"),
        F.col("account.user.bankName").alias("bank_name"),
    )
    bank = reports.select("user_uuid", "pulled_timestamp", *bank_columns())
    latest = (
        latest_per_key(bank, "user_uuid", "pulled_timestamp")
        .groupBy(
            "user_uuid",
            F.col("active_accounts").alias("number_of_active_bank_accounts"),
            F.col("outstanding_balance").alias("total_outstanding_balance"),
        )
        .agg(F.count(F.lit(1)).alias("_ties"))
    )
    joined = account_rows.join(latest, "user_uuid", "left").withColumn(
        "_tie", F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce("_ties", F.lit(1).cast("long"))))
    )
    filled = fill_unknown(joined, ["employment_status", "bank_name"])
    return conform(stamp_batch(filled, batch_timestamp), schemas.BANK_ENRICHMENT_REPORT)


# --- jobs ----------------------------------------------------------------------

def _folder(spark: SparkSession, target: str | None, name: str) -> str:
    root = (target or output_root(spark) + "/reports").rstrip("/")
    return f"{root}/{name}"


def _materialise(report: DataFrame) -> DataFrame:
    """Compute a report once into the shared checkpoint folder.

    The CSV is written from the checkpoint and the same rows are returned, so
    using the returned frame never runs the report's pipeline a second time.
    """
    checkpoint_dir(report.sparkSession)
    return report.checkpoint(eager=True)


def report_average_score(
    spark: SparkSession, source: str, target: str | None = None,
    batch_timestamp: datetime | None = None, layout: str = "tables",
) -> DataFrame:
    """Average credit score over all score blocks, written as a CSV report."""
    ts = resolve_batch(batch_timestamp)
    report = _materialise(average_score_report(tables.source_reports(spark, source, layout), ts))
    write_report_csv(report, _folder(spark, target, "report_average_score"), ts)
    return report


def report_employment_status(
    spark: SparkSession, source: str, target: str | None = None,
    batch_timestamp: datetime | None = None, layout: str = "tables",
) -> DataFrame:
    """Distinct users per raw employment status, written as a CSV report."""
    ts = resolve_batch(batch_timestamp)
    report = _materialise(employment_status_report(tables.source_accounts(spark, source, layout), ts))
    write_report_csv(report, _folder(spark, target, "report_employment_status"), ts)
    return report


def report_score_distribution(
    spark: SparkSession, source: str, target: str | None = None,
    batch_timestamp: datetime | None = None, layout: str = "tables",
) -> DataFrame:
    """Latest-score band histogram, written as a CSV report."""
    ts = resolve_batch(batch_timestamp)
    report = _materialise(score_distribution_report(tables.source_reports(spark, source, layout), ts))
    write_report_csv(report, _folder(spark, target, "report_score_distribution"), ts)
    return report


def report_bank_enrichment(
    spark: SparkSession, source: str, target: str | None = None,
    batch_timestamp: datetime | None = None, layout: str = "tables",
) -> DataFrame:
    """Accounts with their latest bank figures, written as CSV (parallel part files)."""
    ts = resolve_batch(batch_timestamp)
    report = _materialise(bank_enrichment_report(
        tables.source_accounts(spark, source, layout), tables.source_reports(spark, source, layout), ts
    ))
    write_report_csv(report, _folder(spark, target, "report_bank_enrichment"), ts, single_file=False)
    return report


def run_all_reports(
    spark: SparkSession, source: str, target: str | None = None,
    batch_timestamp: datetime | None = None, layout: str = "tables",
) -> DataFrame:
    """Produce all four reports from one read of each source, with one batch time.

    Each source is read once, narrowed to the fields the reports use and
    persisted (memory, spilling to disk) for the four writes; lost blocks are
    recomputed from the files. A report whose batch folder already exists
    (committed by an earlier attempt with the same batch time) is not written
    again. Returns one row per report with the number of rows written, counted
    from the written files.
    """
    ts = resolve_batch(batch_timestamp)
    accounts = tables.source_accounts(spark, source, layout).select(
        "uuid",
        F.struct(
            F.struct(
                F.col("account.user.employmentStatus").alias("employmentStatus"),
                F.col("account.user.bankName").alias("bankName"),
            ).alias("user")
        ).alias("account"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    bank = F.col("report.summary.payment_profiles.cpa.bank")
    reports = tables.source_reports(spark, source, layout).select(
        "report_id", "user_uuid", "pulled_timestamp",
        F.struct(
            F.struct(F.col(DELPHI).alias("delphi")).alias("score_block"),
            F.struct(F.struct(F.struct(bank.alias("bank")).alias("cpa")).alias("payment_profiles")).alias("summary"),
        ).alias("report"),
    ).persist(StorageLevel.MEMORY_AND_DISK)

    builders = {
        "report_average_score": (lambda: average_score_report(reports, ts), True),
        "report_employment_status": (lambda: employment_status_report(accounts, ts), True),
        "report_score_distribution": (lambda: score_distribution_report(reports, ts), True),
        "report_bank_enrichment": (lambda: bank_enrichment_report(accounts, reports, ts), False),
    }
    written = []
    try:
        for name in REPORT_NAMES:
            build, single = builders[name]
            folder = _folder(spark, target, name)
            batch_folder = f"{folder}/batch={batch_id(ts)}"
            if not batch_committed(spark, batch_folder):
                write_report_csv(build(), folder, ts, single_file=single)
            written.append((name, batch_folder))
    finally:
        accounts.unpersist()
        reports.unpersist()

    counts = None
    for name, batch_folder in written:
        c = spark.read.option("header", True).option("multiLine", True).csv(batch_folder).agg(
            F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count")
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


# --- expected-result SQL (DuckDB over the stored tables): each report without its batch time ---


AVERAGE_SCORE_REPORT_SQL = f"""
WITH {q.SCORE_ROWS}
SELECT avg({q.score_number("score")}) AS average_credit_score FROM score_rows
"""

EMPLOYMENT_STATUS_REPORT_SQL = """
SELECT coalesce(employment_status, 'Unknown') AS employment_status, user_count FROM (
  SELECT account."user".employmentStatus AS employment_status, CAST(count(DISTINCT uuid) AS BIGINT) AS user_count
  FROM accounts GROUP BY 1)
"""

SCORE_DISTRIBUTION_REPORT_SQL = f"""
WITH {q.SCORE_ROWS}, {q.LATEST_SCORE_ROWS}, {q.BINS},
c AS (SELECT {q.band_index(q.band_value("score"))} AS k, count(user_uuid) AS n FROM latest_score_rows GROUP BY 1)
SELECT bins.bin_name, CAST(coalesce(c.n, 0) AS BIGINT) AS measure, 'count(''user-uuid)' AS measure_label
FROM bins LEFT JOIN c ON c.k = bins.k
"""

BANK_ENRICHMENT_REPORT_SQL = f"""
WITH {q.BANK_ROWS},
latest AS (SELECT b.* FROM bank_rows b JOIN (SELECT user_uuid, max(pulled_timestamp) AS mx FROM bank_rows GROUP BY 1) m
           ON b.user_uuid IS NOT DISTINCT FROM m.user_uuid AND b.pulled_timestamp = m.mx)
SELECT a.uuid AS user_uuid, coalesce(a.account."user".employmentStatus, 'Unknown') AS employment_status,
       coalesce(a.account."user".bankName, 'Unknown') AS bank_name,
       l.active_accounts AS number_of_active_bank_accounts, l.outstanding_balance AS total_outstanding_balance
FROM accounts a LEFT JOIN latest l ON l.user_uuid = a.uuid
"""
