"""Jobs that correct or erase stored documents by matching reports and accounts.

Both write corrected copies of the tables to ``target`` or a new folder and
leave their inputs as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.text import strip_ws
from scoreline.plans.histories import first_deliveries
from scoreline.plans.ingest import new_folder
from scoreline.session import checkpoint_dir
from scoreline.sources import tables


def account_number(text: Column | str) -> Column:
    """The account number in a report's text field; null when it is not a whole number."""
    digits = strip_ws(text)
    return F.when(digits.rlike(r"^[+-]?[0-9]+\z"), digits.try_cast("bigint"))


def repair_report_owners(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Reports whose owner is missing, or contradicts their account number, with what was done.

    An account number held by one user names the owner of a report without
    one. Writes ``<target>/credit_reports``, all deliveries with owners filled in
    and conflicting reports left out, and ``<target>/quarantine``, the latter.
    """
    target = target or new_folder(spark, "repair_report_owners")
    reports = tables.credit_reports(spark, source)
    held = tables.accounts(spark, source).where("accountId is not null").groupBy(F.col("accountId").alias("number"), "uuid").agg(
        F.lit(True).alias("holds")
    )
    numbers = held.groupBy("number").agg(F.count(F.lit(1)).alias("holders"), F.min("uuid").alias("holder"))
    first = first_deliveries(
        reports, {"user_uuid": "user_uuid", "account_id": "account_id", "number": account_number("account_id")}
    )
    matched = first.join(numbers, "number", "left").join(
        held.select("number", F.col("uuid").alias("user_uuid"), "holds"), ["number", "user_uuid"], "left"
    )
    nobody = F.col("user_uuid").isNull()
    outcome = (
        F.when(nobody & (F.col("holders") == 1), "recovered")
        .when(nobody, "unresolved")
        .when(F.col("holders").isNotNull() & F.col("holds").isNull(), "conflict")
    )
    checkpoint_dir(spark)
    repairs = matched.withColumn("outcome", outcome).where("outcome is not null").select(
        "report_id", "user_uuid", "account_id", F.when(F.col("outcome") == "recovered", F.col("holder")).alias("owner_uuid"), "outcome"
    ).checkpoint()

    decided = reports.join(repairs.select("report_id", "owner_uuid", "outcome"), "report_id", "left")
    conflict = F.col("outcome").eqNullSafe("conflict")
    decided.where(~conflict).withColumn("user_uuid", F.coalesce("user_uuid", "owner_uuid")).select(*reports.columns).write.mode(
        "overwrite"
    ).parquet(f"{target}/credit_reports")
    decided.where(conflict).select(*reports.columns).write.mode("overwrite").parquet(f"{target}/quarantine")
    return repairs


def erase_deleted_users(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Erase all documents of users whose newest account version is deleted, and count them.

    A report without a user belongs to the only user with its account number.
    Writes ``<target>/accounts.parquet`` and ``<target>/credit_reports.parquet``
    without the erased rows, so ``target`` can be the source of further jobs.
    """
    target = target or new_folder(spark, "erase_deleted_users")
    accounts, reports = tables.accounts(spark, source), tables.credit_reports(spark, source)
    checkpoint_dir(spark)
    deleted = (
        accounts.groupBy("uuid")
        .agg(F.max(F.struct("updatedTimestamp", F.col("deletedTimestamp").isNotNull().alias("gone"))).alias("_now"),
             F.count(F.lit(1)).alias("account_rows"))
        .where("_now.gone").select("uuid", "account_rows").checkpoint()
    )
    sole = (
        accounts.where("accountId is not null").groupBy(F.col("accountId").cast("string").alias("_number"))
        .agg(F.min("uuid").alias("_holder"), F.max("uuid").alias("_last")).where("_holder = _last")
        .join(deleted.select(F.col("uuid").alias("_holder")), "_holder", "left_semi").select("_number", "_holder").checkpoint()
    )
    # Reports with a user match no number; their ids spread them over the tasks of the join.
    number = F.when(F.col("user_uuid").isNull(), strip_ws("account_id")).otherwise(F.concat(F.lit("report "), "report_id"))
    owned = reports.withColumn("_number", number).join(sole, "_number", "left").withColumn("_owner", F.coalesce("user_uuid", "_holder"))
    gone = deleted.select(F.col("uuid").alias("_owner"))

    accounts.join(deleted, "uuid", "left_anti").select(*accounts.columns).write.mode("overwrite").parquet(f"{target}/accounts.parquet")
    owned.join(gone, "_owner", "left_anti").select(*reports.columns).write.mode("overwrite").parquet(f"{target}/credit_reports.parquet")
    erased = owned.groupBy(F.col("_owner").alias("uuid")).agg(F.count(F.lit(1)).alias("report_rows"))
    return deleted.join(erased, "uuid", "left").select("uuid", "account_rows", F.coalesce("report_rows", F.lit(0).cast("long")).alias("report_rows"))


# --- expected-result SQL (DuckDB over the stored tables), compared with the jobs by the tests ---

REPAIR_REPORT_OWNERS_SQL = r"""
WITH first_reports AS (SELECT report_id, user_uuid, account_id,
    CASE WHEN regexp_matches(account_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(account_id) AS BIGINT) END AS number
  FROM credit_reports QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY received_at) = 1),
holders AS (SELECT accountId AS number, list(DISTINCT uuid) AS users FROM accounts WHERE accountId IS NOT NULL GROUP BY 1),
outcomes AS (SELECT *, CASE WHEN user_uuid IS NULL AND len(users) = 1 THEN 'recovered' WHEN user_uuid IS NULL THEN 'unresolved'
    WHEN users IS NOT NULL AND NOT list_contains(users, user_uuid) THEN 'conflict' END AS outcome
  FROM first_reports LEFT JOIN holders USING (number))
SELECT report_id, user_uuid, account_id, CASE WHEN outcome = 'recovered' THEN users[1] END AS owner_uuid, outcome
FROM outcomes WHERE outcome IS NOT NULL
"""

ERASE_DELETED_USERS_SQL = """
WITH newest AS (SELECT uuid, deletedTimestamp FROM accounts
  QUALIFY rank() OVER (PARTITION BY uuid ORDER BY updatedTimestamp DESC NULLS LAST) = 1),
gone AS (SELECT DISTINCT uuid FROM newest WHERE deletedTimestamp IS NOT NULL),
sole AS (SELECT CAST(accountId AS VARCHAR) AS number, min(uuid) AS uuid FROM accounts GROUP BY 1 HAVING count(DISTINCT uuid) = 1),
owned AS (SELECT coalesce(r.user_uuid, s.uuid) AS uuid FROM credit_reports r
  LEFT JOIN sole s ON r.user_uuid IS NULL AND trim(r.account_id) = s.number)
SELECT uuid, (SELECT count(*) FROM accounts a WHERE a.uuid = gone.uuid) AS account_rows,
  (SELECT count(*) FROM owned o WHERE o.uuid = gone.uuid) AS report_rows
FROM gone
"""
