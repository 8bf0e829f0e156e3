"""Data-quality findings and reconciliation checks.

Each returns its findings as a DataFrame; a failed reconciliation is a row
with ``ok = false``, not an exception, because the inputs are known to be
dirty.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions.scores import PLAIN_DECIMAL, SCORE_MAX, SCORE_MIN, band_index, score_band_value
from scoreline.functions.text import strip_ws
from scoreline.operators.checks import distinct_with_null, key_coverage
from scoreline.plans import sql_fragments as q
from scoreline.plans.extracts import DELPHI, latest_score_rows_of, score_rows
from scoreline.plans.reports import bank_enrichment_report, employment_status_report, score_distribution_report
from scoreline.sources import tables

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def report_key_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows, distinct report ids, distinct users (null as one value) and score blocks."""
    reports = tables.credit_reports(spark, source)
    arr = F.col(DELPHI)
    return reports.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("report_id").alias("distinct_reports"),
        F.coalesce(distinct_with_null("user_uuid"), F.lit(0)).cast("bigint").alias("distinct_users"),
        F.coalesce(F.sum(F.when(arr.isNotNull(), F.size(arr))), F.lit(0))
        .cast("bigint")
        .alias("score_rows"),
    )


def reconcile_score_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Distribution total against distinct users among latest score rows.

    The total is the sum of the report's own measures, so a fault in the report shows.
    """
    reports = tables.credit_reports(spark, source)
    expected = latest_score_rows_of(reports).agg(
        F.coalesce(distinct_with_null("user_uuid"), F.lit(0)).cast("bigint").alias("expected")
    )
    actual = score_distribution_report(reports, _EPOCH).agg(F.sum("measure").cast("bigint").alias("actual"))
    totals = expected.withColumn("actual", actual.scalar())
    return totals.withColumn("ok", F.col("expected") == F.col("actual"))


def reconcile_employment_status(spark: SparkSession, source: str) -> DataFrame:
    """Employment-status total, summed from the report itself, against distinct account users."""
    accounts = tables.accounts(spark, source)
    expected = accounts.agg(F.count_distinct("uuid").cast("bigint").alias("expected"))
    actual = employment_status_report(accounts, _EPOCH).agg(
        F.coalesce(F.sum("user_count"), F.lit(0)).cast("bigint").alias("actual")
    )
    totals = expected.withColumn("actual", actual.scalar())
    return totals.withColumn("ok", F.col("expected") == F.col("actual"))


def enrichment_key_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Users lost or invented by the bank enrichment report, against account users."""
    accounts = tables.accounts(spark, source)
    report = bank_enrichment_report(accounts, tables.credit_reports(spark, source), _EPOCH)
    return key_coverage(accounts, "uuid", report, "user_uuid").select(
        F.col("a_keys").alias("account_users"),
        F.col("b_keys").alias("report_users"),
        "missing", "extra", "ok",
    )


def _completeness(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """One aggregate pass counting each field's missing rows, then one row per field."""
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(missing, 1)).alias(f"_m{i}") for i, (_, missing) in enumerate(checks)],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("field"), F.col(f"_m{i}").alias("missing"))
            for i, (name, _) in enumerate(checks)
        ]
    )
    return agg.select(F.explode(pairs).alias("p"), "rows").select(
        "p.field", F.col("p.missing").cast("bigint").alias("missing"), F.col("rows").cast("bigint")
    )


def _text_missing(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _array_missing(c: str) -> Column:
    return F.col(c).isNull() | (F.size(c) == 0)


def report_field_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Rows missing each report field the reports use (null at any level, or empty)."""
    bank = "report.summary.payment_profiles.cpa.bank"
    checks = [
        ("user_uuid", _text_missing("user_uuid")),
        ("pulled_timestamp", _text_missing("pulled_timestamp")),
        ("account_id", _text_missing("account_id")),
        ("report", F.col("report").isNull()),
        ("report.score_block.delphi", _array_missing(DELPHI)),
        (bank, F.col(bank).isNull()),
        ("total_number_of_bank_active_accounts",
         _text_missing(f"{bank}.total_number_of_bank_active_accounts")),
        ("total_outstanding_balance_on_bank_active_accounts",
         _text_missing(f"{bank}.total_outstanding_balance_on_bank_active_accounts")),
    ]
    return _completeness(tables.credit_reports(spark, source), checks)


def account_field_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Account documents missing each field the jobs rely on."""
    user = "account.user"
    checks = [
        ("account", F.col("account").isNull()),
        ("account.user", F.col(user).isNull()),
        ("employmentStatus", _text_missing(f"{user}.employmentStatus")),
        ("bankName", _text_missing(f"{user}.bankName")),
        ("residentialStatus", _text_missing(f"{user}.residentialStatus")),
        ("dateOfBirth", _text_missing(f"{user}.dateOfBirth")),
        ("salary.amount", F.col(f"{user}.salary.amount").isNull()),
        ("idDocuments", _array_missing(f"{user}.idDocuments")),
        ("phones", _array_missing("account.phones")),
        ("legacy.fraudStatus", F.col("account.legacy.fraudStatus").isNull()),
        ("legacy.blob", _text_missing("account.legacy.blob")),
        ("deletedTimestamp", F.col("deletedTimestamp").isNull()),
    ]
    return _completeness(tables.accounts(spark, source), checks)


def score_class(score: Column) -> Column:
    """First applicable class of a score text: null, empty, not_numeric, padded,
    out_of_range, decimal, valid."""
    trimmed = strip_ws(score)
    value = trimmed.try_cast("double")
    return (
        F.when(score.isNull(), "null")
        .when(trimmed == "", "empty")
        .when(~trimmed.rlike(PLAIN_DECIMAL), "not_numeric")
        .when(trimmed != score, "padded")
        .when((value < SCORE_MIN) | (value > SCORE_MAX), "out_of_range")
        .when(score.contains("."), "decimal")
        .otherwise("valid")
    )


def score_quality_summary(spark: SparkSession, source: str) -> DataFrame:
    """Score blocks per readability class, with each class's share of all blocks."""
    rows = score_rows(tables.credit_reports(spark, source))
    counts = rows.groupBy(score_class(F.col("score")).alias("class")).agg(
        F.count(F.lit(1)).alias("score_rows")
    )
    # At most seven rows remain, so the total is a window over a tiny input.
    total = F.sum("score_rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("score_rows") / total)


def duplicate_account_documents(spark: SparkSession, source: str) -> DataFrame:
    """Users delivered more than once: rows, distinct documents, repeats, versions, statuses.

    Whole documents are compared through a SHA-256 digest of their JSON form
    (every nested field, lists in order, nulls equal), so the shuffle carries a
    32-byte digest instead of the document.
    """
    accounts = tables.accounts(spark, source)
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in accounts.columns])), 256)
    docs = accounts.groupBy(
        "uuid", digest.alias("_doc"), "updatedTimestamp",
        F.col("account.user.employmentStatus").alias("_status"),
    ).agg(F.count(F.lit(1)).alias("_copies"))
    per_user = docs.groupBy("uuid").agg(
        F.sum("_copies").alias("rows"),
        F.count_distinct("_doc").alias("distinct_documents"),
        distinct_with_null("updatedTimestamp").alias("versions"),
        F.count_distinct("_status").alias("statuses"),
    )
    return per_user.where(F.col("rows") > 1).select(
        "uuid",
        F.col("rows").cast("bigint"),
        F.col("distinct_documents").cast("bigint"),
        (F.col("rows") - F.col("distinct_documents")).cast("bigint").alias("exact_repeats"),
        F.col("versions").cast("bigint"),
        F.col("statuses").cast("bigint"),
    )


def accounts_without_reports(spark: SparkSession, source: str) -> DataFrame:
    """Account users with no credit report at all, with their number of account rows."""
    accounts = tables.accounts(spark, source)
    report_users = tables.credit_reports(spark, source).select("user_uuid").distinct()
    per_user = accounts.groupBy("uuid").agg(F.count(F.lit(1)).alias("versions"))
    return per_user.join(report_users, per_user["uuid"] == report_users["user_uuid"], "left_anti")


def orphan_reports(spark: SparkSession, source: str) -> DataFrame:
    """Report users without any account document, with counts and pull-time range."""
    reports = tables.credit_reports(spark, source).where(F.col("user_uuid").isNotNull())
    per_user = reports.groupBy("user_uuid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("report_id").alias("reports"),
        F.min("pulled_timestamp").alias("first_pulled"),
        F.max("pulled_timestamp").alias("last_pulled"),
    )
    account_users = tables.accounts(spark, source).select("uuid").distinct()
    return per_user.join(
        account_users, per_user["user_uuid"] == account_users["uuid"], "left_anti"
    )


# --- expected-result SQL (DuckDB over the stored tables), compared with the jobs by the tests ---

REPORT_KEY_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT report_id) AS BIGINT) AS distinct_reports,
       CAST(count(DISTINCT user_uuid) + max(CASE WHEN user_uuid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_users,
       CAST(coalesce(sum(len(report.score_block.delphi)), 0) AS BIGINT) AS score_rows
FROM credit_reports
"""

RECONCILE_SCORE_DISTRIBUTION_SQL = f"""
WITH {q.SCORE_ROWS}, {q.LATEST_SCORE_ROWS},
e AS (SELECT CAST(count(DISTINCT user_uuid) + max(CASE WHEN user_uuid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS expected
      FROM latest_score_rows),
a AS (SELECT CAST(count(user_uuid) AS BIGINT) AS actual FROM latest_score_rows
      WHERE {q.band_index(q.band_value("score"))} IS NOT NULL)
SELECT coalesce(e.expected, 0) AS expected, a.actual, coalesce(e.expected, 0) = a.actual AS ok FROM e, a
"""

RECONCILE_EMPLOYMENT_STATUS_SQL = """
WITH e AS (SELECT CAST(count(DISTINCT uuid) AS BIGINT) AS expected FROM accounts),
a AS (SELECT CAST(sum(n) AS BIGINT) AS actual FROM (
        SELECT account."user".employmentStatus AS st, count(DISTINCT uuid) AS n FROM accounts GROUP BY 1))
SELECT e.expected, a.actual, e.expected = a.actual AS ok FROM e, a
"""

ENRICHMENT_KEY_COVERAGE_SQL = f"""
WITH {q.BANK_ROWS},
latest AS (SELECT b.* FROM bank_rows b JOIN (SELECT user_uuid, max(pulled_timestamp) AS mx FROM bank_rows GROUP BY 1) m
           ON b.user_uuid IS NOT DISTINCT FROM m.user_uuid AND b.pulled_timestamp = m.mx),
report AS (SELECT a.uuid AS user_uuid FROM accounts a LEFT JOIN latest l ON l.user_uuid = a.uuid),
av AS (SELECT DISTINCT uuid AS k FROM accounts), bv AS (SELECT DISTINCT user_uuid AS k FROM report)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM av) AS account_users,
       (SELECT CAST(count(*) AS BIGINT) FROM bv) AS report_users,
       (SELECT CAST(count(*) AS BIGINT) FROM av WHERE k NOT IN (SELECT k FROM bv)) AS missing,
       (SELECT CAST(count(*) AS BIGINT) FROM bv WHERE k NOT IN (SELECT k FROM av)) AS extra,
       (SELECT count(*) FROM av WHERE k NOT IN (SELECT k FROM bv)) = 0
         AND (SELECT count(*) FROM bv WHERE k NOT IN (SELECT k FROM av)) = 0 AS ok
"""


def _completeness_sql(table: str, checks: list[tuple[str, str]]) -> str:
    parts = [
        f"SELECT '{name}' AS field, CAST(count(CASE WHEN {cond} THEN 1 END) AS BIGINT) AS missing, "
        f"CAST(count(*) AS BIGINT) AS rows FROM {table}"
        for name, cond in checks
    ]
    return "\nUNION ALL\n".join(parts)


_B = q.BANK
REPORT_FIELD_COMPLETENESS_SQL = _completeness_sql(
    "credit_reports",
    [
        ("user_uuid", "user_uuid IS NULL OR user_uuid = ''"),
        ("pulled_timestamp", "pulled_timestamp IS NULL OR pulled_timestamp = ''"),
        ("account_id", "account_id IS NULL OR account_id = ''"),
        ("report", "report IS NULL"),
        ("report.score_block.delphi", "coalesce(len(report.score_block.delphi), 0) = 0"),
        (_B, f"{_B} IS NULL"),
        ("total_number_of_bank_active_accounts",
         f"{_B}.total_number_of_bank_active_accounts IS NULL OR {_B}.total_number_of_bank_active_accounts = ''"),
        ("total_outstanding_balance_on_bank_active_accounts",
         f"{_B}.total_outstanding_balance_on_bank_active_accounts IS NULL "
         f"OR {_B}.total_outstanding_balance_on_bank_active_accounts = ''"),
    ],
)

_U = 'account."user"'
ACCOUNT_FIELD_COMPLETENESS_SQL = _completeness_sql(
    "accounts",
    [
        ("account", "account IS NULL"),
        ("account.user", f"{_U} IS NULL"),
        ("employmentStatus", f"coalesce({_U}.employmentStatus, '') = ''"),
        ("bankName", f"coalesce({_U}.bankName, '') = ''"),
        ("residentialStatus", f"coalesce({_U}.residentialStatus, '') = ''"),
        ("dateOfBirth", f"coalesce({_U}.dateOfBirth, '') = ''"),
        ("salary.amount", f"{_U}.salary.amount IS NULL"),
        ("idDocuments", f"coalesce(len({_U}.idDocuments), 0) = 0"),
        ("phones", "coalesce(len(account.phones), 0) = 0"),
        ("legacy.fraudStatus", "account.legacy.fraudStatus IS NULL"),
        ("legacy.blob", "coalesce(account.legacy.blob, '') = ''"),
        ("deletedTimestamp", "deletedTimestamp IS NULL"),
    ],
)

_T = q.trim_ws("score")
SCORE_QUALITY_SUMMARY_SQL = f"""
WITH {q.SCORE_ROWS},
c AS (SELECT CASE WHEN score IS NULL THEN 'null'
                  WHEN {_T} = '' THEN 'empty'
                  WHEN NOT regexp_matches({_T}, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'not_numeric'
                  WHEN {_T} <> score THEN 'padded'
                  WHEN TRY_CAST({_T} AS DOUBLE) < 0 OR TRY_CAST({_T} AS DOUBLE) > 700 THEN 'out_of_range'
                  WHEN contains(score, '.') THEN 'decimal'
                  ELSE 'valid' END AS class FROM score_rows)
SELECT class, CAST(count(*) AS BIGINT) AS score_rows, count(*) / sum(count(*)) OVER () AS share
FROM c GROUP BY class
"""

DUPLICATE_ACCOUNT_DOCUMENTS_SQL = """
WITH d AS (SELECT uuid, to_json(a) AS doc, updatedTimestamp AS ut, account."user".employmentStatus AS st FROM accounts a)
SELECT uuid, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT doc) AS BIGINT) AS distinct_documents,
       CAST(count(*) - count(DISTINCT doc) AS BIGINT) AS exact_repeats,
       CAST(count(DISTINCT ut) + max(CASE WHEN ut IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS versions,
       CAST(count(DISTINCT st) AS BIGINT) AS statuses
FROM d GROUP BY uuid HAVING count(*) > 1
"""

ACCOUNTS_WITHOUT_REPORTS_SQL = """
SELECT uuid, CAST(count(*) AS BIGINT) AS versions FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM credit_reports r WHERE r.user_uuid = a.uuid)
GROUP BY uuid
"""

ORPHAN_REPORTS_SQL = """
SELECT user_uuid, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT report_id) AS BIGINT) AS reports,
       min(pulled_timestamp) AS first_pulled, max(pulled_timestamp) AS last_pulled
FROM credit_reports r
WHERE user_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.uuid = r.user_uuid)
GROUP BY user_uuid
"""


def report_delivery_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Per UTC landing day: deliveries, exact repeats and later redeliveries of a report.

    Rows equal in report id and landing time are copies of one delivery, so
    deliveries are first counted per (report id, landing time), combining
    copies map-side; a delivery is a redelivery when the same report id landed
    earlier. ``exact_repeats`` counts the copies beyond the first of a
    delivery, ``redeliveries`` the rows of deliveries after a report's first.
    """
    reports = tables.credit_reports(spark, source)
    deliveries = reports.groupBy("report_id", "received_at").agg(F.count(F.lit(1)).alias("_copies"))
    first = deliveries.groupBy("report_id").agg(F.min("received_at").alias("_first"))
    marked = deliveries.join(first, "report_id")
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    return marked.groupBy(day.alias("day")).agg(
        F.sum("_copies").cast("bigint").alias("deliveries"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("exact_repeats"),
        F.coalesce(F.sum(F.when(F.col("received_at") > F.col("_first"), F.col("_copies"))), F.lit(0))
        .cast("bigint").alias("redeliveries"),
    )


REPORT_DELIVERY_DUPLICATES_SQL = """
WITH d AS (SELECT report_id, received_at, count(*) AS copies FROM credit_reports GROUP BY 1, 2),
f AS (SELECT report_id, min(received_at) AS first_at FROM d GROUP BY 1)
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(d.received_at) / 86400000000) AS INTEGER) AS DATE) AS day,
       CAST(sum(copies) AS BIGINT) AS deliveries, CAST(sum(copies - 1) AS BIGINT) AS exact_repeats,
       CAST(coalesce(sum(CASE WHEN d.received_at > f.first_at THEN copies END), 0) AS BIGINT) AS redeliveries
FROM d JOIN f USING (report_id) GROUP BY 1
"""
