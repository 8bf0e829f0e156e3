"""Flat views of the nested documents, and each user's latest reports.

"Latest" compares ``pulled_timestamp`` as text (code-point order, so '9'
beats '10'), keeps ties and repeated rows, never lets a null pull time
qualify, and treats a null user as one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators.latest import current_version, latest_per_key
from scoreline.plans import sql_fragments as q
from scoreline.sources import tables

DELPHI = "report.score_block.delphi"
BANK = "report.summary.payment_profiles.cpa.bank"

SCORE_ROW_COLUMNS = [
    "report_id", "user_uuid", "pulled_timestamp", "score", "score_name",
    "scorecard_identifier", "reason_code", "request_id",
]
BANK_ROW_COLUMNS = ["report_id", "user_uuid", "pulled_timestamp", "active_accounts", "outstanding_balance"]


# --- reports -----------------------------------------------------------------

def unnest_blocks(df: DataFrame, blocks: str = "delphi") -> DataFrame:
    """One row per element of the score-block array column ``blocks``."""
    return df.select(
        "report_id", "user_uuid", "pulled_timestamp", F.explode(blocks).alias("b")
    ).select(
        "report_id", "user_uuid", "pulled_timestamp",
        F.col("b.score").alias("score"),
        F.col("b.score_name").alias("score_name"),
        F.col("b.scorecard_identifier").alias("scorecard_identifier"),
        F.col("b.reason_code").alias("reason_code"),
        F.col("b.request_id").alias("request_id"),
    )


def score_rows(reports: DataFrame) -> DataFrame:
    """One row per score block; null reports and null or empty arrays give none."""
    return unnest_blocks(
        reports.select("report_id", "user_uuid", "pulled_timestamp", F.col(DELPHI).alias("delphi"))
    )


def bank_columns() -> list:
    """The two bank-summary figures, uncast; null when any enclosing level is null."""
    return [
        F.col(f"{BANK}.total_number_of_bank_active_accounts").alias("active_accounts"),
        F.col(f"{BANK}.total_outstanding_balance_on_bank_active_accounts").alias("outstanding_balance"),
    ]


def bank_rows(reports: DataFrame) -> DataFrame:
    """One row per report: user, pull time and the two bank figures."""
    return reports.select("report_id", "user_uuid", "pulled_timestamp", *bank_columns())


def block_count() -> F.Column:
    """Number of score blocks, null when the array or a level above is null."""
    arr = F.col(DELPHI)
    return F.when(arr.isNotNull(), F.size(arr)).cast("int")


def latest_score_rows_of(reports: DataFrame) -> DataFrame:
    """Score rows of each user's reports with the greatest pull time among reports with blocks.

    Only reports that have at least one block compete, so a user whose newest
    report has none falls back to an older one. Choosing the latest before
    unnesting means the window sees one row per report, not per block.
    """
    with_blocks = reports.select("report_id", "user_uuid", "pulled_timestamp", DELPHI).where(
        F.size("delphi") > 0
    )
    latest = latest_per_key(with_blocks, "user_uuid", "pulled_timestamp")
    return unnest_blocks(latest)


def latest_bank_rows_of(reports: DataFrame) -> DataFrame:
    """Bank rows of each user's reports with the greatest pull time (all reports compete)."""
    return latest_per_key(bank_rows(reports), "user_uuid", "pulled_timestamp")


def latest_reports_of(reports: DataFrame) -> DataFrame:
    """Each user's reports with the greatest pull time, with bank figures and block count."""
    narrowed = reports.select(
        "report_id", "user_uuid", "pulled_timestamp", "received_at",
        *bank_columns(), block_count().alias("score_block_count"),
    )
    return latest_per_key(narrowed, "user_uuid", "pulled_timestamp")


# --- accounts ----------------------------------------------------------------

USER = "account.user"


def account_user_rows(accounts: DataFrame) -> DataFrame:
    """One row per account document with the user fields the jobs use, as stored."""
    docs = F.col(f"{USER}.idDocuments")
    return accounts.select(
        "uuid",
        F.col(f"{USER}.id").alias("user_id"),
        F.col(f"{USER}.employmentStatus").alias("employment_status"),
        F.col(f"{USER}.bankName").alias("bank_name"),
        F.col(f"{USER}.residentialStatus").alias("residential_status"),
        F.col(f"{USER}.dateOfBirth").alias("date_of_birth"),
        F.col(f"{USER}.salary.amount").alias("salary_amount"),
        F.col(f"{USER}.salary.type").alias("salary_type"),
        F.col(f"{USER}.salary.currency").alias("salary_currency"),
        F.when(docs.isNotNull(), F.size(docs)).cast("int").alias("id_document_count"),
        F.col("updatedTimestamp").alias("updated_timestamp"),
    )


def current_account_rows(accounts: DataFrame, fields: dict, versions: str | None = None) -> DataFrame:
    """One row per uuid from its newest version (greatest updatedTimestamp, null lowest)."""
    return current_version(accounts, "uuid", "updatedTimestamp", fields, versions)


# --- jobs ----------------------------------------------------------------------

def account_users(spark: SparkSession, source: str) -> DataFrame:
    """Account documents flattened to one row per document."""
    return account_user_rows(tables.accounts(spark, source))


def user_score_rows(spark: SparkSession, source: str) -> DataFrame:
    """Credit reports unnested to one row per score block."""
    return score_rows(tables.credit_reports(spark, source))


def user_bank_rows(spark: SparkSession, source: str) -> DataFrame:
    """Credit reports projected to one row per report with the bank figures."""
    return bank_rows(tables.credit_reports(spark, source))


def latest_score_rows(spark: SparkSession, source: str) -> DataFrame:
    """Each user's score blocks from their latest reports that have blocks."""
    return latest_score_rows_of(tables.credit_reports(spark, source))


def latest_bank_rows(spark: SparkSession, source: str) -> DataFrame:
    """Each user's bank rows from their latest reports."""
    return latest_bank_rows_of(tables.credit_reports(spark, source))


def latest_reports(spark: SparkSession, source: str) -> DataFrame:
    """Each user's latest reports with bank figures and block count."""
    return latest_reports_of(tables.credit_reports(spark, source)).select(
        "report_id", "user_uuid", "pulled_timestamp", "received_at",
        "active_accounts", "outstanding_balance", "score_block_count",
    )


# --- expected-result SQL (DuckDB over the stored tables), compared with the jobs by the tests ---

ACCOUNT_USERS_SQL = """
SELECT uuid, account."user".id AS user_id, account."user".employmentStatus AS employment_status,
       account."user".bankName AS bank_name, account."user".residentialStatus AS residential_status,
       account."user".dateOfBirth AS date_of_birth, account."user".salary.amount AS salary_amount,
       account."user".salary."type" AS salary_type, account."user".salary.currency AS salary_currency,
       CAST(len(account."user".idDocuments) AS INTEGER) AS id_document_count,
       updatedTimestamp AS updated_timestamp
FROM accounts
"""

USER_SCORE_ROWS_SQL = f"WITH {q.SCORE_ROWS} SELECT * FROM score_rows"

USER_BANK_ROWS_SQL = f"WITH {q.BANK_ROWS} SELECT * FROM bank_rows"

LATEST_SCORE_ROWS_SQL = f"WITH {q.SCORE_ROWS}, {q.LATEST_SCORE_ROWS} SELECT * FROM latest_score_rows"

LATEST_BANK_ROWS_SQL = f"""
WITH {q.BANK_ROWS}
SELECT b.* FROM bank_rows b
JOIN (SELECT user_uuid, max(pulled_timestamp) AS mx FROM bank_rows GROUP BY user_uuid) m
  ON b.user_uuid IS NOT DISTINCT FROM m.user_uuid AND b.pulled_timestamp = m.mx
"""

LATEST_REPORTS_SQL = f"WITH {q.LATEST_REPORTS} SELECT * FROM latest_reports"
