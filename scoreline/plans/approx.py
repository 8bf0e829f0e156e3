"""Approximate distinct counts and quantiles for volumes where exact ones cost too much.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``). Both are
built per partition and merged, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions.scores import score_number
from scoreline.functions.text import normalise_bank
from scoreline.functions.times import pull_month
from scoreline.plans.extracts import latest_score_rows_of, score_rows
from scoreline.plans.ingest import new_folder
from scoreline.plans.profiles import with_bank
from scoreline.sources import tables

# Relative standard deviation of the distinct-count sketches: 0.4% keeps every
# estimate far within 5% of the exact count, and within 10 users for small groups.
DISTINCT_RSD = 0.004
# Binary logarithm of the values that a theta sketch keeps: exact up to 32,768 users, and
# beyond that a standard error of 0.6% of the users in the months compared.
THETA_SIZE = 15
# Quantile accuracy: the rank error is at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_users_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct users per raw employment status; the null group labelled after counting."""
    accounts = tables.accounts(spark, source)
    counts = accounts.groupBy(
        F.col("account.user.employmentStatus").alias("employment_status")
    ).agg(F.approx_count_distinct("uuid", DISTINCT_RSD).alias("user_count"))
    return counts.fillna("Unknown", subset=["employment_status"]).select(
        "employment_status", F.col("user_count").cast("bigint")
    )


def approx_users_per_bank(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct users per normalised bank name."""
    accounts = tables.accounts(spark, source)
    return accounts.groupBy(normalise_bank("account.user.bankName").alias("bank_name")).agg(
        F.approx_count_distinct("uuid", DISTINCT_RSD).cast("bigint").alias("user_count")
    )


def approx_score_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate quantiles of all readable scores, one row per quantile."""
    values = score_rows(tables.credit_reports(spark, source)).select(
        score_number("score").alias("v")
    ).where(F.col("v").isNotNull())
    qs = F.array(*[F.lit(p) for p in QUANTILES])
    summary = values.agg(
        F.percentile_approx("v", qs, QUANTILE_ACCURACY).alias("values")
    )
    return summary.select(F.posexplode(qs).alias("i", "quantile"), "values").select(
        "quantile", F.element_at("values", F.col("i") + 1).alias("value")
    )


def approx_latest_score_median_by_bank(spark: SparkSession, source: str) -> DataFrame:
    """Number of numeric latest scores and their approximate median per normalised bank."""
    reports = tables.credit_reports(spark, source)
    latest = latest_score_rows_of(reports).where(F.col("user_uuid").isNotNull())
    values = latest.select("user_uuid", score_number("score").alias("v")).where(F.col("v").isNotNull())
    # Each user's values travel with one bank; the join sees per-value rows of
    # latest reports only, never a user's whole history.
    banked = with_bank(values, tables.accounts(spark, source))
    return banked.groupBy("bank_name").agg(
        F.count("v").alias("values"),
        F.percentile_approx("v", 0.5, QUANTILE_ACCURACY).alias("median"),
    )


def monthly_user_sketches(accounts: DataFrame, reports: DataFrame) -> DataFrame:
    """``employment_status, month, users``: a theta sketch of the users with a report in each month.

    A user counts under every status that any account version holds, a missing one as
    ``Unknown``, or under ``No account``.
    """
    active = reports.where("user_uuid is not null").select("user_uuid", pull_month("pulled_timestamp").alias("month"))
    statuses = accounts.select(
        F.col("uuid").alias("user_uuid"), F.coalesce("account.user.employmentStatus", F.lit("Unknown")).alias("employment_status")
    ).distinct()
    # repeated rows change nothing in a sketch; taking them out first keeps heavy users out of the join
    named = active.where("month is not null").distinct().join(statuses, "user_uuid", "left").fillna("No account", ["employment_status"])
    return named.groupBy("employment_status", "month").agg(F.theta_sketch_agg("user_uuid", THETA_SIZE).alias("users"))


def active_users_by_period(sketches: DataFrame) -> DataFrame:
    """Users active in any month of each span, and in both its first and last month, from stored sketches alone."""
    first = sketches.select("employment_status", F.col("month").alias("first_month"), F.col("users").alias("first_users"))
    spans = first.join(sketches.withColumnRenamed("month", "last_month"), "employment_status").where("first_month <= last_month")
    so_far = Window.partitionBy("employment_status", "first_month").orderBy("last_month")
    return spans.select(
        "employment_status",
        "first_month",
        "last_month",
        F.theta_sketch_estimate(F.theta_union_agg("users", THETA_SIZE).over(so_far)).alias("active_users"),
        F.theta_sketch_estimate(F.theta_intersection("first_users", "users")).alias("returning_users"),
    )


def approx_active_users_by_period(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Estimated active and returning users per status and span of months.

    The monthly sketches are written to ``target`` (or a new folder), and every span is answered from them.
    """
    target = target or new_folder(spark, "monthly_user_sketches")
    monthly_user_sketches(tables.accounts(spark, source), tables.credit_reports(spark, source)).write.mode("overwrite").parquet(target)
    return active_users_by_period(spark.read.parquet(target))
