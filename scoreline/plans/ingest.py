"""Feed ingestion, quarantine, upserts and versioned views of the documents.

Raw drops arrive as JSON lines. A line is accepted when it is exactly one JSON
object and its key passes the id rule; everything else goes to a quarantine
with the reason and the raw text. Accepted lines are merged into the stored
documents: accounts by newest version per user, reports by report id, once.

Writers take an explicit output path and leave the inputs untouched; they
overwrite what they own, so running a job twice gives the same table.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline import schemas
from scoreline.functions.json_lines import is_json_string
from scoreline.functions.text import is_lower_uuid
from scoreline.functions.times import pull_month, pulled_at
from scoreline.operators.latest import current_version, latest_per_key
from scoreline.plans import sql_fragments as q
from scoreline.plans.extracts import bank_columns
from scoreline.session import checkpoint_dir, output_root
from scoreline.sources import tables
from scoreline.sources.json_docs import (
    parse_account_lines,
    parse_report_lines,
    report_json_to_stored,
)


# --- parsing -------------------------------------------------------------------

def parsed_account_feed(feed: DataFrame) -> DataFrame:
    """Feed lines with ``doc``, ``malformed``, ``accepted`` and ``reason``."""
    parsed = parse_account_lines(feed)
    key_ok = is_lower_uuid(F.col("doc.uuid")) & F.col("doc.updatedTimestamp").isNotNull()
    return parsed.withColumn("accepted", ~F.col("malformed") & key_ok).withColumn(
        "reason",
        F.when(F.col("malformed"), "malformed").when(~F.col("accepted"), "invalid_key"),
    )


def parsed_report_feed(feed: DataFrame) -> DataFrame:
    """Report feed lines with ``doc`` (source keys), ``malformed``, ``accepted``, ``reason``."""
    parsed = parse_report_lines(feed)
    user = F.col("doc.`user-uuid`")
    key_ok = is_lower_uuid(F.col("doc.`report-id`")) & user.isNotNull() & (user != "") & is_json_string("body", "user-uuid")
    return parsed.withColumn("accepted", ~F.col("malformed") & key_ok).withColumn(
        "reason",
        F.when(F.col("malformed"), "malformed").when(~F.col("accepted"), "invalid_key"),
    )


def read_accounts_json(spark: SparkSession, source: str) -> DataFrame:
    """Account feed lines parsed against the declared account layout, one row per line."""
    parsed = parse_account_lines(tables.account_feed(spark, source))
    return parsed.select(
        "feed_offset",
        F.col("doc.uuid").alias("uuid"),
        F.col("doc.accountId").alias("account_id"),
        F.col("doc.updatedTimestamp").alias("updated_timestamp"),
        F.col("doc.deletedTimestamp").alias("deleted_timestamp"),
        F.col("doc.account.user.employmentStatus").alias("employment_status"),
        F.col("doc.account.user.bankName").alias("bank_name"),
        "malformed",
    )


def _report_block_count(doc: str = "doc") -> Column:
    arr = F.col(f"{doc}.report.ScoreBlock.Delphi")
    return F.when(arr.isNotNull(), F.size(arr)).cast("int")


def read_reports_json(spark: SparkSession, source: str) -> DataFrame:
    """Report feed lines parsed against the declared report layout, one row per line."""
    parsed = parse_report_lines(tables.report_feed(spark, source))
    bank = "doc.report.Summary.Payment_Profiles.CPA.Bank"
    return parsed.select(
        "feed_offset",
        F.col("doc.`report-id`").alias("report_id"),
        F.col("doc.`user-uuid`").alias("user_uuid"),
        F.col("doc.`pulled-timestamp`").alias("pulled_timestamp"),
        F.col("doc.`account-id`").alias("account_id"),
        _report_block_count().alias("score_block_count"),
        F.col(f"{bank}.Total_number_of_Bank_Active_accounts_").alias("active_accounts"),
        F.col(f"{bank}.Total_outstanding_balance_on_Bank_active_accounts").alias("outstanding_balance"),
        "malformed",
    )


# --- accepted documents in the stored layouts --------------------------------------

def accepted_account_documents(feed: DataFrame) -> DataFrame:
    """Accepted account lines as documents in the accounts layout, plus feed position."""
    ok = parsed_account_feed(feed).where("accepted")
    return ok.select("feed_offset", "landed_at", "doc.*").select(
        "feed_offset", "landed_at", *schemas.ACCOUNTS.fieldNames()
    )


def accepted_report_documents(feed: DataFrame) -> DataFrame:
    """Accepted report lines in the credit_reports layout, received_at = landed_at."""
    ok = parsed_report_feed(feed).where("accepted")
    stored = report_json_to_stored(F.col("doc"))
    return ok.select(
        "feed_offset", "landed_at", stored.alias("r"), _report_block_count().alias("score_block_count")
    ).select(
        "feed_offset", "landed_at", "score_block_count", "r.*",
        F.col("landed_at").alias("received_at"),
    )


def rejected_lines(parsed: DataFrame, name: str) -> DataFrame:
    """Quarantine rows: feed name, position, landing time, reason and raw text."""
    return parsed.where(~F.col("accepted")).select(
        F.lit(name).alias("feed"), "feed_offset", "landed_at", "reason", "body"
    )


def _write_quarantine(rejects: DataFrame, path: str) -> None:
    rejects.write.mode("overwrite").parquet(path)


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one call of a job that was given no target."""
    return f"{output_root(spark)}/{job}-{uuid.uuid4().hex}"


def ingest_account_feed(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Accepted account feed lines; documents and quarantine are written to ``target`` or a new folder.

    Writes ``<target>/accounts`` (accepted documents, accounts layout) and
    ``<target>/quarantine/account_feed``, both overwritten per drop.
    """
    feed = tables.account_feed(spark, source)
    parsed = parsed_account_feed(feed)
    target = target or new_folder(spark, "ingest_account_feed")
    accepted_account_documents(feed).select(*schemas.ACCOUNTS.fieldNames()).write.mode("overwrite").parquet(
        f"{target}/accounts"
    )
    _write_quarantine(rejected_lines(parsed, "account_feed"), f"{target}/quarantine/account_feed")
    return parsed.where("accepted").select(
        "feed_offset", "landed_at",
        F.col("doc.uuid").alias("uuid"),
        F.col("doc.accountId").alias("account_id"),
        F.col("doc.updatedTimestamp").alias("updated_timestamp"),
        F.col("doc.deletedTimestamp").alias("deleted_timestamp"),
        F.col("doc.account.user.employmentStatus").alias("employment_status"),
        F.col("doc.account.user.bankName").alias("bank_name"),
    )


def ingest_report_feed(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Accepted report feed lines; documents and quarantine are written to ``target`` or a new folder.

    Writes ``<target>/credit_reports`` (credit_reports layout, received_at set
    to landed_at) and ``<target>/quarantine/report_feed``.
    """
    feed = tables.report_feed(spark, source)
    parsed = parsed_report_feed(feed)
    target = target or new_folder(spark, "ingest_report_feed")
    accepted_report_documents(feed).select(*schemas.CREDIT_REPORTS.fieldNames()).write.mode("overwrite").parquet(
        f"{target}/credit_reports"
    )
    _write_quarantine(rejected_lines(parsed, "report_feed"), f"{target}/quarantine/report_feed")
    return parsed.where("accepted").select(
        "feed_offset", "landed_at",
        F.col("doc.`report-id`").alias("report_id"),
        F.col("doc.`user-uuid`").alias("user_uuid"),
        F.col("doc.`pulled-timestamp`").alias("pulled_timestamp"),
        F.col("doc.`account-id`").alias("account_id"),
        _report_block_count().alias("score_block_count"),
    )


def feed_rejects(spark: SparkSession, source: str) -> DataFrame:
    """The quarantine of both feeds: every line that fails validation."""
    af = tables.account_feed(spark, source)
    rf = tables.report_feed(spark, source)
    return rejected_lines(parsed_account_feed(af), "account_feed").unionByName(
        rejected_lines(parsed_report_feed(rf), "report_feed")
    )


# --- merging ---------------------------------------------------------------------------

def account_candidates(stored: DataFrame | None, accepted: DataFrame | None) -> DataFrame:
    """Stored documents and accepted feed documents as merge candidates.

    Columns: ``uuid``, ``updatedTimestamp``, ``_is_feed`` (0 or 1),
    ``feed_offset`` and ``_doc`` (the whole document, accounts layout).
    """
    doc = F.struct(*[F.col(c) for c in schemas.ACCOUNTS.fieldNames()])
    parts = []
    if stored is not None:
        parts.append(stored.select(
            "uuid", "updatedTimestamp", F.lit(0).alias("_is_feed"),
            F.lit(None).cast("bigint").alias("feed_offset"), doc.alias("_doc"),
        ))
    if accepted is not None:
        parts.append(accepted.select(
            "uuid", "updatedTimestamp", F.lit(1).alias("_is_feed"), "feed_offset", doc.alias("_doc"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def account_winners(candidates: DataFrame) -> DataFrame:
    """The winning candidate per uuid, deleted winners included (as tombstones).

    Greatest ``updatedTimestamp`` wins (null loses); on equal times a feed
    line beats a stored row and a later feed line an earlier one; of stored
    versions still tied, a deletion wins, then the greatest status. The choice
    is one aggregate of ``max`` over a struct, combined map-side; it is
    commutative and idempotent, so the result does not depend on the order in
    which versions arrive or on merging a version twice.
    """
    return current_version(
        candidates, "uuid", "updatedTimestamp",
        {
            "_is_feed": "_is_feed",
            "feed_offset": "feed_offset",
            "_deleted": "_doc.deletedTimestamp",
            "_status": "_doc.account.user.employmentStatus",
            "_doc": "_doc",
        },
        versions=None,
    ).select("uuid", F.col("_doc.updatedTimestamp").alias("updatedTimestamp"), "_is_feed", "feed_offset", "_doc")


def live_accounts(winners: DataFrame) -> DataFrame:
    """Winning documents whose winner is not deleted, with ``source`` and ``feed_offset``."""
    return winners.where(F.col("_doc.deletedTimestamp").isNull()).select(
        "_doc.*",
        F.when(F.col("_is_feed") == 1, "feed").otherwise("stored").alias("source"),
        "feed_offset",
    )


def merge_account_versions(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Winner per uuid over stored and accepted feed documents; deleted users left out."""
    return live_accounts(account_winners(account_candidates(stored, accepted)))


def upsert_columns() -> list:
    """Output columns of the account upsert, from documents with ``source``."""
    return [
        F.col("uuid"),
        F.col("accountId").alias("account_id"),
        F.col("updatedTimestamp").alias("updated_timestamp"),
        F.col("account.user.employmentStatus").alias("employment_status"),
        F.col("account.user.bankName").alias("bank_name"),
        F.col("source"),
    ]


def upsert_accounts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Accounts merged with the accepted account feed, written to ``target`` or a new folder.

    ``target`` must differ from ``source``: the merged table is written with
    overwrite, so a rerun on the same inputs gives the same table.
    """
    merged = merge_account_versions(
        tables.accounts(spark, source), accepted_account_documents(tables.account_feed(spark, source))
    )
    checkpoint_dir(spark)
    merged = merged.checkpoint(eager=True)
    target = target or new_folder(spark, "upsert_accounts")
    merged.select(*schemas.ACCOUNTS.fieldNames()).write.mode("overwrite").parquet(target)
    return merged.select(*upsert_columns())


def new_report_documents(stored: DataFrame | list[DataFrame], accepted: DataFrame) -> DataFrame:
    """Accepted feed reports whose id is not stored yet, the lowest feed offset per id.

    ``stored`` is one table of known report ids or several; each is
    anti-joined on its own, so a large id set that is already hash-partitioned
    by ``report_id`` (and persisted) is not shuffled again. The first line per
    id is a ``min`` over a struct led by the feed offset.
    """
    fresh = accepted
    for known in stored if isinstance(stored, list) else [stored]:
        fresh = fresh.join(known.select("report_id"), "report_id", "left_anti")
    cols = [c for c in fresh.columns if c not in ("report_id", "feed_offset")]
    first = fresh.groupBy("report_id").agg(
        F.min(F.struct("feed_offset", *cols)).alias("_first")
    )
    return first.select("report_id", "_first.*")


def append_new_reports(
    spark: SparkSession, source: str, table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """New feed reports, appended once each to the credit report table.

    With ``table`` (a credit_reports-layout Parquet folder) they are computed
    against it, materialised to the checkpoint folder, then appended; a second
    run finds them stored and adds nothing. Without it they are computed
    against the source's ``credit_reports``, which stays as it is, and written to
    ``reports`` in a new folder. Rejected lines go to ``quarantine``, by default
    in a new folder.
    """
    stored = (
        spark.read.schema(schemas.CREDIT_REPORTS).parquet(table) if table else tables.credit_reports(spark, source)
    )
    feed = tables.report_feed(spark, source)
    fresh = new_report_documents(stored.select("report_id").distinct(), accepted_report_documents(feed))
    checkpoint_dir(spark)
    fresh = fresh.checkpoint(eager=True)
    folder = new_folder(spark, "append_new_reports")
    fresh.select(*schemas.CREDIT_REPORTS.fieldNames()).write.mode("append").parquet(table or f"{folder}/reports")
    _write_quarantine(rejected_lines(parsed_report_feed(feed), "report_feed"), quarantine or f"{folder}/quarantine")
    return fresh.select("report_id", "user_uuid", "pulled_timestamp", "feed_offset", "landed_at")


def dedupe_credit_reports(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """One row per report id: the earliest delivery, and the number of copies.

    The earliest delivery is a ``min`` over a struct led by ``received_at``
    (rows equal in report id and received_at are identical), combined
    map-side. The deduplicated table is written in the credit_reports layout to
    ``target`` or a new folder.
    """
    reports = tables.credit_reports(spark, source)
    rest = [c for c in schemas.CREDIT_REPORTS.fieldNames() if c not in ("report_id", "received_at")]
    kept = reports.groupBy("report_id").agg(
        F.min(F.struct("received_at", *rest)).alias("_first"), F.count(F.lit(1)).alias("copies")
    ).select("report_id", "_first.*", "copies")
    checkpoint_dir(spark)
    kept = kept.checkpoint(eager=True)
    target = target or new_folder(spark, "dedupe_credit_reports")
    kept.select(*schemas.CREDIT_REPORTS.fieldNames()).write.mode("overwrite").parquet(target)
    return kept.select("report_id", "user_uuid", "pulled_timestamp", "received_at", "copies")


# --- versioned views ------------------------------------------------------------------

def current_accounts(spark: SparkSession, source: str) -> DataFrame:
    """One current version per account user, deleted ones flagged, versions counted."""
    accounts = tables.accounts(spark, source)
    return current_version(
        accounts, "uuid", "updatedTimestamp",
        {
            "account_id": "accountId",
            "updated_timestamp": "updatedTimestamp",
            "employment_status": "account.user.employmentStatus",
            "bank_name": "account.user.bankName",
            "is_deleted": F.col("deletedTimestamp").isNotNull(),
        },
        versions="versions",
    )


def _now_millis() -> int:
    return int(datetime.now(timezone.utc).timestamp() * 1000)


def accounts_as_of(spark: SparkSession, source: str, as_of: int | None = None) -> DataFrame:
    """Account users as they stood at ``as_of`` (epoch milliseconds; default now)."""
    cutoff = _now_millis() if as_of is None else as_of
    accounts = tables.accounts(spark, source).where(F.col("updatedTimestamp") <= F.lit(cutoff))
    chosen = current_version(
        accounts, "uuid", "updatedTimestamp",
        {
            "updated_timestamp": "updatedTimestamp",
            "employment_status": "account.user.employmentStatus",
            "bank_name": "account.user.bankName",
            "_deleted": "deletedTimestamp",
        },
        versions=None,
    )
    gone = F.col("_deleted").isNotNull() & (F.col("_deleted") <= F.lit(cutoff))
    return chosen.where(~gone).drop("_deleted")


def latest_report_as_of(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Each user's reports with the greatest parsed pull time not after ``as_of`` (default now)."""
    cutoff = as_of or datetime.now(timezone.utc)
    reports = tables.credit_reports(spark, source).where(F.col("user_uuid").isNotNull())
    dated = reports.select(
        "report_id", "user_uuid", pulled_at("pulled_timestamp").alias("pulled_at"), *bank_columns()
    ).where(F.col("pulled_at") <= F.lit(cutoff).cast("timestamp"))
    return latest_per_key(dated, "user_uuid", "pulled_at")


# --- partitioned rewrite ----------------------------------------------------------------

UNKNOWN_MONTH = "unknown"


def partition_reports_by_month(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rewrite the reports partitioned by pull month; return rows and reports per partition.

    Every row is written once, unchanged. The write uses dynamic partition
    overwrite: a rerun replaces the partitions it writes instead of appending.
    Rows are dealt by month into tasks of even size, large months to several,
    so each month gets few files of a good size.
    """
    out = (target or output_root(spark) + "/credit_reports_by_month").rstrip("/")
    reports = tables.credit_reports(spark, source)
    with_month = reports.withColumn(
        "month", F.coalesce(pull_month("pulled_timestamp"), F.lit(UNKNOWN_MONTH))
    )
    (
        with_month.hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(out)
    )
    return with_month.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("report_id").alias("reports")
    )


# --- expected-result SQL (DuckDB over the stored tables), compared with the jobs by the tests ---

def _parsed_feed_sql(feed: str) -> str:
    return (
        f"SELECT *, CASE WHEN {q.one_json_object('body')} THEN body END AS j, "
        f"NOT {q.one_json_object('body')} AS malformed FROM {feed}"
    )


_ACCOUNT_FIELDS = f"""
  {q.json_text('j', '$.uuid')} AS uuid,
  {q.json_bigint('j', '$.accountId')} AS account_id,
  {q.json_bigint('j', '$.updatedTimestamp')} AS updated_timestamp,
  {q.json_bigint('j', '$.deletedTimestamp')} AS deleted_timestamp,
  {q.json_text('j', '$.account.user.employmentStatus')} AS employment_status,
  {q.json_text('j', '$.account.user.bankName')} AS bank_name"""

ACCOUNT_LINES = f"""account_lines AS (SELECT feed_offset, landed_at, body, malformed, {_ACCOUNT_FIELDS},
  {q.json_text('j', '$.marketId')} AS market_id, {q.json_text('j', '$.schemaVersion')} AS schema_version,
  {q.json_bigint('j', '$.createdTimestamp')} AS created_timestamp
  FROM ({_parsed_feed_sql('account_feed')})),
account_checked AS (SELECT *, NOT malformed AND coalesce(regexp_matches(uuid, {q.LOWER_UUID}), false)
                              AND updated_timestamp IS NOT NULL AS accepted FROM account_lines)"""

_R = {
    "report_id": '$."report-id"',
    "user_uuid": '$."user-uuid"',
    "pulled_timestamp": '$."pulled-timestamp"',
    "account_id": '$."account-id"',
}

REPORT_LINES = f"""report_lines AS (SELECT feed_offset, landed_at, body, malformed,
  {", ".join(f"{q.json_text('j', p)} AS {c}" for c, p in _R.items())},
  {q.json_array_len('j', '$.report.ScoreBlock.Delphi')} AS score_block_count,
  {q.json_text('j', '$.report.Summary.Payment_Profiles.CPA.Bank.Total_number_of_Bank_Active_accounts_')} AS active_accounts,
  {q.json_text('j', '$.report.Summary.Payment_Profiles.CPA.Bank.Total_outstanding_balance_on_Bank_active_accounts')}
    AS outstanding_balance
  FROM ({_parsed_feed_sql('report_feed')})),
report_checked AS (SELECT *, NOT malformed AND coalesce(regexp_matches(report_id, {q.LOWER_UUID}), false)
                             AND coalesce(user_uuid, '') <> '' AS accepted FROM report_lines)"""

READ_ACCOUNTS_JSON_SQL = f"""
WITH {ACCOUNT_LINES}
SELECT feed_offset, uuid, account_id, updated_timestamp, deleted_timestamp, employment_status, bank_name, malformed
FROM account_lines
"""

READ_REPORTS_JSON_SQL = f"""
WITH {REPORT_LINES}
SELECT feed_offset, report_id, user_uuid, pulled_timestamp, account_id, score_block_count,
       active_accounts, outstanding_balance, malformed
FROM report_lines
"""

INGEST_ACCOUNT_FEED_SQL = f"""
WITH {ACCOUNT_LINES}
SELECT feed_offset, landed_at, uuid, account_id, updated_timestamp, deleted_timestamp, employment_status, bank_name
FROM account_checked WHERE accepted
"""

INGEST_REPORT_FEED_SQL = f"""
WITH {REPORT_LINES}
SELECT feed_offset, landed_at, report_id, user_uuid, pulled_timestamp, account_id, score_block_count
FROM report_checked WHERE accepted
"""

FEED_REJECTS_SQL = f"""
WITH {ACCOUNT_LINES}, {REPORT_LINES}
SELECT 'account_feed' AS feed, feed_offset, landed_at,
       CASE WHEN malformed THEN 'malformed' ELSE 'invalid_key' END AS reason, body
FROM account_checked WHERE NOT accepted
UNION ALL
SELECT 'report_feed' AS feed, feed_offset, landed_at,
       CASE WHEN malformed THEN 'malformed' ELSE 'invalid_key' END AS reason, body
FROM report_checked WHERE NOT accepted
"""

UPSERT_ACCOUNTS_SQL = f"""
WITH {ACCOUNT_LINES},
candidates AS (
  SELECT uuid, accountId AS account_id, updatedTimestamp AS updated_timestamp,
         account."user".employmentStatus AS employment_status, account."user".bankName AS bank_name,
         deletedTimestamp AS deleted_timestamp, 0 AS is_feed, CAST(NULL AS BIGINT) AS feed_offset,
         marketId AS market_id, schemaVersion AS schema_version, createdTimestamp AS created_timestamp
  FROM accounts
  UNION ALL
  SELECT uuid, account_id, updated_timestamp, employment_status, bank_name, deleted_timestamp, 1, feed_offset,
         market_id, schema_version, created_timestamp
  FROM account_checked WHERE accepted),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY updated_timestamp DESC NULLS LAST,
             is_feed DESC, feed_offset DESC NULLS LAST, deleted_timestamp DESC NULLS LAST,
             employment_status DESC NULLS LAST, market_id DESC NULLS LAST, account_id DESC NULLS LAST,
             schema_version DESC NULLS LAST, created_timestamp DESC NULLS LAST, bank_name DESC NULLS LAST) AS rn
           FROM candidates)
SELECT uuid, account_id, updated_timestamp, employment_status, bank_name,
       CASE WHEN is_feed = 1 THEN 'feed' ELSE 'stored' END AS source
FROM ranked WHERE rn = 1 AND deleted_timestamp IS NULL
"""

APPEND_NEW_REPORTS_SQL = f"""
WITH {REPORT_LINES},
fresh AS (SELECT * FROM report_checked c WHERE accepted
          AND NOT EXISTS (SELECT 1 FROM credit_reports s WHERE s.report_id = c.report_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY feed_offset) AS rn FROM fresh)
SELECT report_id, user_uuid, pulled_timestamp, feed_offset, landed_at FROM ranked WHERE rn = 1
"""

DEDUPE_CREDIT_REPORTS_SQL = """
WITH ranked AS (SELECT report_id, user_uuid, pulled_timestamp, received_at,
                       count(*) OVER (PARTITION BY report_id) AS copies,
                       row_number() OVER (PARTITION BY report_id ORDER BY received_at) AS rn
                FROM credit_reports)
SELECT report_id, user_uuid, pulled_timestamp, received_at, CAST(copies AS BIGINT) AS copies
FROM ranked WHERE rn = 1
"""

CURRENT_ACCOUNTS_SQL = """
WITH a AS (SELECT uuid, accountId AS account_id, updatedTimestamp AS updated_timestamp,
                  account."user".employmentStatus AS employment_status, account."user".bankName AS bank_name,
                  deletedTimestamp IS NOT NULL AS is_deleted FROM accounts),
ranked AS (SELECT *, count(*) OVER (PARTITION BY uuid) AS versions,
                  row_number() OVER (PARTITION BY uuid ORDER BY updated_timestamp DESC NULLS LAST,
                    account_id DESC NULLS LAST, employment_status DESC NULLS LAST, bank_name DESC NULLS LAST,
                    is_deleted DESC) AS rn FROM a)
SELECT uuid, account_id, updated_timestamp, employment_status, bank_name, is_deleted, CAST(versions AS BIGINT) AS versions
FROM ranked WHERE rn = 1
"""

ACCOUNTS_AS_OF_SQL = """
WITH a AS (SELECT uuid, updatedTimestamp AS updated_timestamp, account."user".employmentStatus AS employment_status,
                  account."user".bankName AS bank_name, deletedTimestamp AS deleted FROM accounts
           WHERE updatedTimestamp <= epoch_ms(get_current_timestamp())),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY updated_timestamp DESC,
                    employment_status DESC NULLS LAST, bank_name DESC NULLS LAST, deleted DESC NULLS LAST) AS rn
           FROM a)
SELECT uuid, updated_timestamp, employment_status, bank_name FROM ranked
WHERE rn = 1 AND NOT (deleted IS NOT NULL AND deleted <= epoch_ms(get_current_timestamp()))
"""

LATEST_REPORT_AS_OF_SQL = f"""
WITH d AS (SELECT report_id, user_uuid, {q.pulled_at("pulled_timestamp")} AS pulled_at,
                  {q.BANK}.total_number_of_bank_active_accounts AS active_accounts,
                  {q.BANK}.total_outstanding_balance_on_bank_active_accounts AS outstanding_balance
           FROM credit_reports WHERE user_uuid IS NOT NULL),
k AS (SELECT * FROM d WHERE pulled_at <= CAST(get_current_timestamp() AT TIME ZONE 'UTC' AS TIMESTAMP))
SELECT k.* FROM k JOIN (SELECT user_uuid, max(pulled_at) AS mx FROM k GROUP BY 1) m
  ON k.user_uuid = m.user_uuid AND k.pulled_at = m.mx
"""

PARTITION_REPORTS_BY_MONTH_SQL = f"""
SELECT coalesce({q.pull_month("pulled_timestamp")}, 'unknown') AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT report_id) AS BIGINT) AS reports
FROM credit_reports GROUP BY 1
"""
