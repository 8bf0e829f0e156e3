"""Score and account analyses built on the flattened views.

Score texts are read with ``score_number`` (trimmed decimal) for averages and
with ``score_band_value`` (integer part of a plain decimal) for banding.
Analyses that need account attributes first reduce the reports to one row per
user (see ``scoreline.plans.profiles``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions.scores import (
    SCORE_MAX,
    SCORE_MIN,
    band_index,
    band_of_value,
    score_band_value,
    score_number,
)
from scoreline.functions.text import normalise_bank, normalise_status, strip_ws
from scoreline.functions.times import pull_month, pulled_at
from scoreline.operators.bands import BAND, band_join, count_by_band, zero_fill_bands
from scoreline.operators.quantiles import exact_median
from scoreline.operators.sequence import with_previous
from scoreline.operators.skew import lookup_join
from scoreline.plans import sql_fragments as q
from scoreline.plans.extracts import latest_reports_of, latest_score_rows_of, score_rows
from scoreline.plans.profiles import current_profiles, with_bank, with_status
from scoreline.sources import tables

UNSIGNED_INTEGER = r"^[0-9]+\z"
SIGNED_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _latest_values(reports: DataFrame) -> DataFrame:
    """Per known user: sum and count of numeric latest scores (every block counts)."""
    latest = latest_score_rows_of(reports).where(F.col("user_uuid").isNotNull())
    values = latest.select("user_uuid", score_number("score").alias("v")).where(F.col("v").isNotNull())
    return values.groupBy("user_uuid").agg(F.sum("v").alias("_sum"), F.count("v").alias("_n"))


# --- latest scores by account attributes --------------------------------------

def score_distribution_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Latest-score band histogram per current employment status, zero-filled per status."""
    reports = tables.credit_reports(spark, source)
    latest = latest_score_rows_of(reports).where(F.col("user_uuid").isNotNull())
    per_user_band = (
        latest.select("user_uuid", band_index(score_band_value("score")).alias(BAND))
        .where(F.col(BAND).isNotNull())
        .groupBy("user_uuid", BAND)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    counts = (
        with_status(per_user_band, tables.accounts(spark, source))
        .groupBy("employment_status", BAND)
        .agg(F.sum("_n").alias("measure"))
    )
    return zero_fill_bands(counts, ["employment_status"])


def average_latest_score_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Mean numeric latest score and contributing users per current employment status."""
    per_user = _latest_values(tables.credit_reports(spark, source))
    return (
        with_status(per_user, tables.accounts(spark, source))
        .groupBy("employment_status")
        .agg(
            F.count(F.lit(1)).alias("users"),
            (F.sum("_sum") / F.sum("_n")).alias("average_score"),
        )
    )


def average_latest_score_by_bank(spark: SparkSession, source: str) -> DataFrame:
    """Mean numeric latest score and contributing users per normalised current bank."""
    per_user = _latest_values(tables.credit_reports(spark, source))
    return (
        with_bank(per_user, tables.accounts(spark, source))
        .groupBy("bank_name")
        .agg(
            F.count(F.lit(1)).alias("users"),
            (F.sum("_sum") / F.sum("_n")).alias("average_score"),
        )
    )


def bank_summary_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Mean active bank accounts and outstanding balance of latest reports per status."""
    latest = latest_reports_of(tables.credit_reports(spark, source)).where(
        F.col("user_uuid").isNotNull()
    )
    active = strip_ws("active_accounts")
    balance = strip_ws("outstanding_balance")
    values = latest.select(
        "user_uuid",
        F.when(active.rlike(UNSIGNED_INTEGER), active.try_cast("double")).alias("a"),
        F.when(balance.rlike(SIGNED_DECIMAL), balance.try_cast("double")).alias("b"),
    )
    per_user = values.groupBy("user_uuid").agg(
        F.sum("a").alias("_sa"), F.count("a").alias("_na"),
        F.sum("b").alias("_sb"), F.count("b").alias("_nb"),
    )
    return (
        with_status(per_user, tables.accounts(spark, source))
        .groupBy("employment_status")
        .agg(
            F.count(F.lit(1)).alias("users"),
            (F.sum("_sa") / F.sum("_na")).alias("avg_active_accounts"),
            (F.sum("_sb") / F.sum("_nb")).alias("avg_outstanding_balance"),
        )
    )


# --- score history -------------------------------------------------------------

def monthly_average_score(spark: SparkSession, source: str) -> DataFrame:
    """Mean numeric score and number of values per pull month, over all history."""
    rows = score_rows(tables.credit_reports(spark, source))
    values = rows.select(
        pull_month("pulled_timestamp").alias("month"), score_number("score").alias("v")
    ).where(F.col("month").isNotNull() & F.col("v").isNotNull())
    return values.groupBy("month").agg(
        F.count("v").alias("score_values"), F.avg("v").alias("average_score")
    )


def _scores_per_pull(reports: DataFrame, in_range: bool = False) -> DataFrame:
    """Per known user and pull-time text: sum and count of numeric scores."""
    rows = score_rows(reports).where(
        F.col("user_uuid").isNotNull() & F.col("pulled_timestamp").isNotNull()
    )
    values = rows.select("user_uuid", "pulled_timestamp", score_number("score").alias("v")).where(
        F.col("v").isNotNull()
    )
    if in_range:
        values = values.where(F.col("v").between(SCORE_MIN, SCORE_MAX))
    return values.groupBy("user_uuid", "pulled_timestamp").agg(
        F.sum("v").alias("_sum"), F.count("v").alias("_n")
    )


def score_changes(reports: DataFrame) -> DataFrame:
    """Latest against previous pull-time score per user with two or more pull times.

    The two greatest pull times per user come from ``row_number() <= 2``,
    which Spark limits map-side before the shuffle, so a user with a long
    history sends at most two rows per map task.
    """
    per_pull = _scores_per_pull(reports).withColumn("score", F.col("_sum") / F.col("_n"))
    window = Window.partitionBy("user_uuid").orderBy(F.col("pulled_timestamp").desc())
    top2 = per_pull.withColumn("_pos", F.row_number().over(window)).where("_pos <= 2")
    paired = top2.groupBy("user_uuid").agg(
        F.max(F.when(F.col("_pos") == 1, F.col("pulled_timestamp"))).alias("latest_pulled"),
        F.max(F.when(F.col("_pos") == 2, F.col("pulled_timestamp"))).alias("previous_pulled"),
        F.max(F.when(F.col("_pos") == 1, F.col("score"))).alias("latest_score"),
        F.max(F.when(F.col("_pos") == 2, F.col("score"))).alias("previous_score"),
    )
    return paired.where(F.col("previous_pulled").isNotNull()).withColumn(
        "change", F.col("latest_score") - F.col("previous_score")
    )


def score_change_per_user(spark: SparkSession, source: str) -> DataFrame:
    """Each user's latest pull-time score against the previous one."""
    return score_changes(tables.credit_reports(spark, source)).select(
        "user_uuid", "latest_pulled", "previous_pulled", "latest_score", "previous_score", "change"
    )


def band_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Users moving from each band at their previous pull to each band at their latest."""
    changes = score_changes(tables.credit_reports(spark, source))
    return (
        changes.select(
            band_of_value("previous_score").alias("from_band"),
            band_of_value("latest_score").alias("to_band"),
        )
        .groupBy("from_band", "to_band")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def score_anomalies(spark: SparkSession, source: str, threshold: float = 150.0) -> DataFrame:
    """Users whose latest score is more than ``threshold`` from the mean of their earlier scores.

    Scores are first summed per (user, pull time); one more aggregate per
    user then takes the latest pull's sums as the greatest struct, combined
    map-side, instead of windowing a user's whole history in one task.
    """
    per_pull = _scores_per_pull(tables.credit_reports(spark, source), in_range=True)
    # One row per (user, pull time): the greatest struct is the latest pull's sums.
    per_user = per_pull.groupBy("user_uuid").agg(
        F.max(F.struct("pulled_timestamp", "_sum", "_n")).alias("_latest"),
        F.sum("_sum").alias("_tsum"),
        F.sum("_n").alias("_tn"),
    )
    out = per_user.select(
        "user_uuid",
        (F.col("_latest._sum") / F.col("_latest._n")).alias("latest_score"),
        ((F.col("_tsum") - F.col("_latest._sum")) / (F.col("_tn") - F.col("_latest._n"))).alias("earlier_mean"),
        (F.col("_tn") - F.col("_latest._n")).alias("earlier_values"),
    )
    return out.where(
        (F.col("earlier_values") >= 2)
        & (F.abs(F.col("latest_score") - F.col("earlier_mean")) > F.lit(threshold))
    )


# --- report volumes -------------------------------------------------------------

def _reports_per_user(reports: DataFrame) -> DataFrame:
    """Distinct report ids per known user (pairs deduplicated first, skew-free)."""
    pairs = reports.where(F.col("user_uuid").isNotNull()).select("user_uuid", "report_id").distinct()
    return pairs.groupBy("user_uuid").agg(F.count(F.lit(1)).alias("reports"))


def reports_per_user_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Frequency of distinct-report counts per user."""
    per_user = _reports_per_user(tables.credit_reports(spark, source))
    return per_user.groupBy("reports").agg(F.count(F.lit(1)).alias("users"))


def top_users_by_reports(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Users ranked in the top ``k`` by distinct reports, ties at the boundary included.

    A distributed top-k gives the k largest counts. Every user with more
    reports than the k-th largest count is among them, so the rank of each
    count at or above it follows from those k rows alone; that small table
    (at most k rows) reaches the users through a broadcast join.
    """
    per_user = _reports_per_user(tables.credit_reports(spark, source))
    top = [r.reports for r in per_user.orderBy(F.desc("reports")).limit(k).collect()]
    if not top:
        return spark.createDataFrame([], "user_uuid string, reports bigint, rank int")
    ranks = [(v, 1 + sum(1 for t in top if t > v)) for v in sorted(set(top))]
    ranked = spark.createDataFrame(ranks, "reports bigint, rank int")
    return per_user.where(F.col("reports") >= min(top)).join(F.broadcast(ranked), "reports").select(
        "user_uuid", "reports", "rank"
    )


def late_report_arrivals(spark: SparkSession, source: str, delay_days: int = 30) -> DataFrame:
    """Per pull month: reports, and those landing more than ``delay_days`` after the pull."""
    reports = tables.credit_reports(spark, source)
    first = reports.groupBy("report_id").agg(
        F.min(F.struct("received_at", "pulled_timestamp")).alias("_first")
    )
    dated = first.select(
        F.col("_first.received_at").alias("received_at"),
        F.col("_first.pulled_timestamp").alias("pulled_timestamp"),
        pulled_at("_first.pulled_timestamp").alias("pulled_at"),
    ).where(F.col("pulled_at").isNotNull())
    late = F.unix_micros("received_at") > F.unix_micros("pulled_at") + F.lit(
        delay_days * 86_400_000_000
    )
    return (
        dated.groupBy(F.substring("pulled_timestamp", 1, 7).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count(F.when(late, 1)).alias("late_reports"),
        )
        .withColumn("late_share", F.col("late_reports") / F.col("reports"))
    )


# --- bands over all history --------------------------------------------------------

def score_bin_counts_all_history(spark: SparkSession, source: str) -> DataFrame:
    """All score blocks of known users per band, zero-filled, no latest filter."""
    rows = score_rows(tables.credit_reports(spark, source))
    return count_by_band(rows, score_band_value("score"), F.col("user_uuid"))


def band_join_scores(spark: SparkSession, source: str) -> DataFrame:
    """Bands range-joined to every score block whose integer score lies in them."""
    rows = score_rows(tables.credit_reports(spark, source))
    return band_join(rows, score_band_value("score"), ["report_id", "user_uuid", "score"])


# --- accounts ----------------------------------------------------------------------

def users_by_bank(spark: SparkSession, source: str) -> DataFrame:
    """Distinct account users per normalised bank name."""
    accounts = tables.accounts(spark, source)
    return accounts.groupBy(normalise_bank("account.user.bankName").alias("bank_name")).agg(
        F.count_distinct("uuid").alias("user_count")
    )


EMPLOYMENT_COLUMNS = [
    "FT_EMPLOYED", "PT_EMPLOYED", "SELF_EMPLOYED", "UNEMPLOYED", "STUDENT", "WORK_AT_HOME", "RETIRED",
]


def employment_by_residence(spark: SparkSession, source: str) -> DataFrame:
    """Current users per residential status, one count column per normalised status."""
    profiles = current_profiles(tables.accounts(spark, source), through="residential_status")
    status = normalise_status("employment_status")
    counts = [F.count(F.when(status == s, 1)).alias(s.lower()) for s in EMPLOYMENT_COLUMNS]
    known = F.lit(False)
    for s in EMPLOYMENT_COLUMNS:
        known = known | (status == s)
    return profiles.groupBy(
        F.coalesce(F.col("residential_status"), F.lit("Unknown")).alias("residential_status")
    ).agg(
        *counts,
        F.count(F.when(status.isNotNull() & ~known, 1)).alias("other"),
        F.count(F.when(status.isNull(), 1)).alias("unknown"),
    )


def signups_per_month(spark: SparkSession, source: str) -> DataFrame:
    """New users per UTC calendar month of their first account creation time."""
    accounts = tables.accounts(spark, source)
    created = accounts.groupBy("uuid").agg(F.min("createdTimestamp").alias("created")).where(
        F.col("created").isNotNull()
    )
    # Month from whole days since the epoch: no time zone is involved.
    day = F.date_from_unix_date(F.floor(F.col("created") / F.lit(86_400_000)).cast("int"))
    return created.groupBy(F.date_format(day, "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("new_users")
    )


def salary_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Salary count, mean and exact median per status and salary period (current versions).

    The median is exact but never orders a whole group in one task (see
    ``scoreline.operators.quantiles``).
    """
    profiles = current_profiles(tables.accounts(spark, source), through="salary_type").where(
        F.col("salary_amount").isNotNull()
    ).select(
        F.coalesce(F.col("employment_status"), F.lit("Unknown")).alias("employment_status"),
        F.coalesce(F.col("salary_type"), F.lit("Unknown")).alias("salary_type"),
        "salary_amount",
    )
    groups = ["employment_status", "salary_type"]
    stats = profiles.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("users"), F.avg("salary_amount").alias("mean_amount")
    )
    medians = exact_median(profiles, groups, "salary_amount").select(
        *groups, F.col("median").alias("median_amount")
    )
    return stats.join(medians, groups).select(*groups, "users", "mean_amount", "median_amount")


def enriched_score_facts(spark: SparkSession, source: str) -> DataFrame:
    """Every score block of a known user with its numeric score and the owner's current account.

    Score rows are the large, user-skewed side; they meet the one-row-per-user
    profiles through ``lookup_join``, which broadcasts the profiles of heavy
    users and shuffles only the rest.
    """
    rows = score_rows(tables.credit_reports(spark, source)).where(F.col("user_uuid").isNotNull())
    facts = rows.select(
        "report_id", "user_uuid", "pulled_timestamp", "score",
        score_number("score").alias("score_value"),
    )
    profiles = current_profiles(tables.accounts(spark, source), through="residential_status").select(
        F.col("uuid").alias("user_uuid"),
        F.lit(True).alias("has_account"),
        "employment_status", "bank_name", "residential_status",
    )
    joined = lookup_join(facts, profiles, "user_uuid", "left")
    return joined.select(
        "report_id", "user_uuid", "pulled_timestamp", "score", "score_value",
        F.coalesce(F.col("has_account"), F.lit(False)).alias("has_account"),
        "employment_status", "bank_name", "residential_status",
    )


# --- expected-result SQL (DuckDB over the stored tables), compared with the jobs by the tests ---

_NUM = q.score_number("score")
_BANDK = q.band_index(q.band_value("score"))

SCORE_DISTRIBUTION_BY_STATUS_SQL = f"""
WITH {q.SCORE_ROWS}, {q.LATEST_SCORE_ROWS}, {q.CURRENT_PROFILES}, {q.BINS},
kept AS (SELECT user_uuid, {_BANDK} AS k FROM latest_score_rows WHERE user_uuid IS NOT NULL),
counts AS (SELECT {q.STATUS_OF} AS employment_status, k, count(*) AS n
           FROM kept LEFT JOIN cur ON cur.uuid = kept.user_uuid WHERE k IS NOT NULL GROUP BY ALL),
statuses AS (SELECT DISTINCT employment_status FROM counts)
SELECT s.employment_status, bins.bin_name, CAST(coalesce(c.n, 0) AS BIGINT) AS measure
FROM statuses s CROSS JOIN bins
LEFT JOIN counts c ON c.employment_status = s.employment_status AND c.k = bins.k
"""

AVERAGE_LATEST_SCORE_BY_STATUS_SQL = f"""
WITH {q.SCORE_ROWS}, {q.LATEST_SCORE_ROWS}, {q.CURRENT_PROFILES},
v AS (SELECT user_uuid, {_NUM} AS v FROM latest_score_rows WHERE user_uuid IS NOT NULL)
SELECT {q.STATUS_OF} AS employment_status, CAST(count(DISTINCT user_uuid) AS BIGINT) AS users,
       avg(v) AS average_score
FROM v LEFT JOIN cur ON cur.uuid = v.user_uuid WHERE v IS NOT NULL GROUP BY 1
"""

AVERAGE_LATEST_SCORE_BY_BANK_SQL = f"""
WITH {q.SCORE_ROWS}, {q.LATEST_SCORE_ROWS}, {q.CURRENT_PROFILES},
v AS (SELECT user_uuid, {_NUM} AS v FROM latest_score_rows WHERE user_uuid IS NOT NULL)
SELECT {q.BANK_OF} AS bank_name, CAST(count(DISTINCT user_uuid) AS BIGINT) AS users,
       avg(v) AS average_score
FROM v LEFT JOIN cur ON cur.uuid = v.user_uuid WHERE v IS NOT NULL GROUP BY 1
"""

_ACTIVE = q.trim_ws("active_accounts")
_BALANCE = q.trim_ws("outstanding_balance")

BANK_SUMMARY_BY_STATUS_SQL = f"""
WITH {q.LATEST_REPORTS}, {q.CURRENT_PROFILES},
v AS (SELECT user_uuid,
             CASE WHEN regexp_matches({_ACTIVE}, '^[0-9]+$') THEN TRY_CAST({_ACTIVE} AS DOUBLE) END AS a,
             CASE WHEN regexp_matches({_BALANCE}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                  THEN TRY_CAST({_BALANCE} AS DOUBLE) END AS b
      FROM latest_reports WHERE user_uuid IS NOT NULL)
SELECT {q.STATUS_OF} AS employment_status, CAST(count(DISTINCT user_uuid) AS BIGINT) AS users,
       avg(a) AS avg_active_accounts, avg(b) AS avg_outstanding_balance
FROM v LEFT JOIN cur ON cur.uuid = v.user_uuid GROUP BY 1
"""

MONTHLY_AVERAGE_SCORE_SQL = f"""
WITH {q.SCORE_ROWS},
v AS (SELECT {q.pull_month("pulled_timestamp")} AS month, {_NUM} AS v FROM score_rows)
SELECT month, CAST(count(v) AS BIGINT) AS score_values, avg(v) AS average_score
FROM v WHERE month IS NOT NULL AND v IS NOT NULL GROUP BY month
"""

_PER_PULL = f"""{q.SCORE_ROWS},
per_pull AS (SELECT user_uuid, pulled_timestamp, avg(v) AS score FROM (
  SELECT user_uuid, pulled_timestamp, {_NUM} AS v FROM score_rows
  WHERE user_uuid IS NOT NULL AND pulled_timestamp IS NOT NULL) WHERE v IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_uuid ORDER BY pulled_timestamp DESC) AS pos
           FROM per_pull),
changes AS (SELECT l.user_uuid, l.pulled_timestamp AS latest_pulled, p.pulled_timestamp AS previous_pulled,
                   l.score AS latest_score, p.score AS previous_score, l.score - p.score AS change
            FROM ranked l JOIN ranked p ON l.user_uuid = p.user_uuid AND l.pos = 1 AND p.pos = 2)"""

SCORE_CHANGE_PER_USER_SQL = f"WITH {_PER_PULL} SELECT * FROM changes"

BAND_TRANSITIONS_SQL = f"""
WITH {_PER_PULL}
SELECT {q.band_of_value("previous_score")} AS from_band, {q.band_of_value("latest_score")} AS to_band,
       CAST(count(*) AS BIGINT) AS users
FROM changes GROUP BY 1, 2
"""

SCORE_ANOMALIES_SQL = f"""
WITH {q.SCORE_ROWS},
v AS (SELECT user_uuid, pulled_timestamp, {_NUM} AS v FROM score_rows
      WHERE user_uuid IS NOT NULL AND pulled_timestamp IS NOT NULL),
r AS (SELECT * FROM v WHERE v IS NOT NULL AND v BETWEEN 0 AND 700),
m AS (SELECT user_uuid, max(pulled_timestamp) AS mx FROM r GROUP BY user_uuid),
agg AS (SELECT r.user_uuid,
               avg(CASE WHEN r.pulled_timestamp = m.mx THEN v END) AS latest_score,
               avg(CASE WHEN r.pulled_timestamp <> m.mx THEN v END) AS earlier_mean,
               CAST(count(CASE WHEN r.pulled_timestamp <> m.mx THEN v END) AS BIGINT) AS earlier_values
        FROM r JOIN m ON r.user_uuid = m.user_uuid GROUP BY r.user_uuid)
SELECT * FROM agg WHERE earlier_values >= 2 AND abs(latest_score - earlier_mean) > 150
"""

_PER_USER_REPORTS = """per_user AS (SELECT user_uuid, CAST(count(DISTINCT report_id) AS BIGINT) AS reports
  FROM credit_reports WHERE user_uuid IS NOT NULL GROUP BY user_uuid)"""

REPORTS_PER_USER_DISTRIBUTION_SQL = f"""
WITH {_PER_USER_REPORTS}
SELECT reports, CAST(count(*) AS BIGINT) AS users FROM per_user GROUP BY reports
"""

TOP_USERS_BY_REPORTS_SQL = f"""
WITH {_PER_USER_REPORTS}
SELECT * FROM (SELECT user_uuid, reports, CAST(rank() OVER (ORDER BY reports DESC) AS INTEGER) AS rank
               FROM per_user) WHERE rank <= 10
"""

LATE_REPORT_ARRIVALS_SQL = f"""
WITH first AS (SELECT report_id, received_at, pulled_timestamp FROM (
                 SELECT report_id, received_at, pulled_timestamp, row_number() OVER (
                   PARTITION BY report_id ORDER BY received_at, pulled_timestamp NULLS FIRST) AS rn
                 FROM credit_reports) WHERE rn = 1),
dated AS (SELECT *, {q.pulled_at("pulled_timestamp")} AS pulled_at FROM first)
SELECT substr(pulled_timestamp, 1, 7) AS month, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(CASE WHEN epoch_us(received_at) > epoch_us(pulled_at) + 30 * 86400000000 THEN 1 END) AS BIGINT)
         AS late_reports,
       count(CASE WHEN epoch_us(received_at) > epoch_us(pulled_at) + 30 * 86400000000 THEN 1 END) / count(*)
         AS late_share
FROM dated WHERE pulled_at IS NOT NULL GROUP BY 1
"""

SCORE_BIN_COUNTS_ALL_HISTORY_SQL = f"""
WITH {q.SCORE_ROWS}, {q.BINS},
c AS (SELECT {_BANDK} AS k, count(user_uuid) AS n FROM score_rows GROUP BY 1)
SELECT bins.bin_name, CAST(coalesce(c.n, 0) AS BIGINT) AS measure FROM bins LEFT JOIN c ON c.k = bins.k
"""

BAND_JOIN_SCORES_SQL = f"""
WITH {q.SCORE_ROWS}, {q.BINS},
s AS (SELECT report_id, user_uuid, score, {q.band_value("score")} AS v FROM score_rows)
SELECT bins.bin_name, bins.min, bins.max, s.report_id, s.user_uuid, s.score
FROM bins LEFT JOIN s ON s.v BETWEEN bins.min AND bins.max
"""

USERS_BY_BANK_SQL = f"""
SELECT {q.normalise_bank('account."user".bankName')} AS bank_name, CAST(count(DISTINCT uuid) AS BIGINT) AS user_count
FROM accounts GROUP BY 1
"""

_STATUS_NORM = f"nullif(upper({q.trim_ws('employment_status')}), '')"

EMPLOYMENT_BY_RESIDENCE_SQL = f"""
WITH {q.CURRENT_PROFILES}, s AS (SELECT coalesce(residential_status, 'Unknown') AS residential_status,
                                        {_STATUS_NORM} AS st FROM cur)
SELECT residential_status,
""" + ",\n".join(
    f"  CAST(count(CASE WHEN st = '{c}' THEN 1 END) AS BIGINT) AS {c.lower()}"
    for c in EMPLOYMENT_COLUMNS
) + """,
  CAST(count(CASE WHEN st IS NOT NULL AND st NOT IN ('FT_EMPLOYED', 'PT_EMPLOYED', 'SELF_EMPLOYED',
       'UNEMPLOYED', 'STUDENT', 'WORK_AT_HOME', 'RETIRED') THEN 1 END) AS BIGINT) AS other,
  CAST(count(CASE WHEN st IS NULL THEN 1 END) AS BIGINT) AS unknown
FROM s GROUP BY residential_status
"""

SIGNUPS_PER_MONTH_SQL = """
WITH c AS (SELECT uuid, min(createdTimestamp) AS created FROM accounts GROUP BY uuid)
SELECT strftime(DATE '1970-01-01' + CAST(floor(created / 86400000) AS INTEGER), '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS new_users
FROM c WHERE created IS NOT NULL GROUP BY 1
"""

SALARY_BY_STATUS_SQL = f"""
WITH {q.CURRENT_PROFILES}
SELECT coalesce(employment_status, 'Unknown') AS employment_status, coalesce(salary_type, 'Unknown') AS salary_type,
       CAST(count(*) AS BIGINT) AS users, avg(salary_amount) AS mean_amount,
       quantile_cont(CAST(salary_amount AS DOUBLE), 0.5) AS median_amount
FROM cur WHERE salary_amount IS NOT NULL GROUP BY 1, 2
"""

ENRICHED_SCORE_FACTS_SQL = f"""
WITH {q.SCORE_ROWS}, {q.CURRENT_PROFILES}
SELECT s.report_id, s.user_uuid, s.pulled_timestamp, s.score, {q.score_number("s.score")} AS score_value,
       cur.uuid IS NOT NULL AS has_account, cur.employment_status, cur.bank_name, cur.residential_status
FROM score_rows s LEFT JOIN cur ON cur.uuid = s.user_uuid WHERE s.user_uuid IS NOT NULL
"""


# --- feed health ---------------------------------------------------------------------


def report_freshness_by_bureau(spark: SparkSession, source: str, delay_days: int = 30) -> DataFrame:
    """Per bureau: distinct reports, how many have a readable pull time, and landing delays.

    Each report counts once, at its earliest delivery. The delay is the time
    from the parsed pull time to landing, in hours; ``late_reports`` counts
    delays above ``delay_days``. A missing bureau code groups as 'UNKNOWN'.
    """
    reports = tables.credit_reports(spark, source)
    first = reports.groupBy("report_id").agg(
        F.min(F.struct("received_at", "pulled_timestamp", "bureau_id")).alias("_first")
    )
    dated = first.select(
        F.coalesce(F.col("_first.bureau_id"), F.lit("UNKNOWN")).alias("bureau_id"),
        (
            (F.unix_micros("_first.received_at") - F.unix_micros(pulled_at("_first.pulled_timestamp")))
            / F.lit(3_600_000_000)
        ).alias("delay_hours"),
    )
    return dated.groupBy("bureau_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count("delay_hours").alias("dated_reports"),
        F.avg("delay_hours").alias("avg_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
        F.count(F.when(F.col("delay_hours") > delay_days * 24, 1)).alias("late_reports"),
    )


def score_name_mix(spark: SparkSession, source: str) -> DataFrame:
    """Score blocks per pull month and score name: how many, how many readable, their mean.

    Shows scorecard changes that shift averages. Pull times without a
    ``yyyy-MM`` prefix group as 'unknown'; a missing score name as 'Unknown'.
    """
    rows = score_rows(tables.credit_reports(spark, source))
    return rows.groupBy(
        F.coalesce(pull_month("pulled_timestamp"), F.lit("unknown")).alias("month"),
        F.coalesce(F.col("score_name"), F.lit("Unknown")).alias("score_name"),
    ).agg(
        F.count(F.lit(1)).alias("score_rows"),
        F.count(score_number("score")).alias("readable_scores"),
        F.avg(score_number("score")).alias("average_score"),
    )


REPORT_FRESHNESS_BY_BUREAU_SQL = f"""
WITH first AS (SELECT * FROM (
  SELECT report_id, received_at, pulled_timestamp, bureau_id, row_number() OVER (
    PARTITION BY report_id ORDER BY received_at, pulled_timestamp NULLS FIRST, bureau_id NULLS FIRST) AS rn
  FROM credit_reports) WHERE rn = 1),
d AS (SELECT coalesce(bureau_id, 'UNKNOWN') AS bureau_id,
             (epoch_us(received_at) - epoch_us({q.pulled_at("pulled_timestamp")})) / 3600000000.0 AS delay_hours
      FROM first)
SELECT bureau_id, CAST(count(*) AS BIGINT) AS reports, CAST(count(delay_hours) AS BIGINT) AS dated_reports,
       avg(delay_hours) AS avg_delay_hours, max(delay_hours) AS max_delay_hours,
       CAST(count(CASE WHEN delay_hours > 720 THEN 1 END) AS BIGINT) AS late_reports
FROM d GROUP BY bureau_id
"""

SCORE_NAME_MIX_SQL = f"""
WITH {q.SCORE_ROWS}
SELECT coalesce({q.pull_month("pulled_timestamp")}, 'unknown') AS month, coalesce(score_name, 'Unknown') AS score_name,
       CAST(count(*) AS BIGINT) AS score_rows, CAST(count({_NUM}) AS BIGINT) AS readable_scores,
       avg({_NUM}) AS average_score
FROM score_rows GROUP BY 1, 2
"""


def account_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Per user, the account versions where employment status or bank changed.

    Versions are ordered by ``updatedTimestamp`` (null first); versions equal
    in time are ordered by status and bank. Repeated documents collapse into
    one version first (a partial aggregate), and the previous version comes
    from ``with_previous``, so even a user with a vast number of versions is
    handled in bounded slices. ``change`` is 'first' for a user's first
    version, then 'status', 'bank' or 'both'; versions changing neither are
    left out.
    """
    accounts = tables.accounts(spark, source)
    versions = accounts.select(
        "uuid",
        F.col("updatedTimestamp").alias("updated_timestamp"),
        F.col("account.user.employmentStatus").alias("employment_status"),
        F.col("account.user.bankName").alias("bank_name"),
    ).distinct()
    # Struct ordering puts nulls first, field by field.
    keyed = versions.withColumn(
        "_order", F.struct("updated_timestamp", "employment_status", "bank_name")
    ).withColumn("_state", F.struct("employment_status", "bank_name"))
    ordered = with_previous(keyed, "uuid", "_order", "_before", value="_state")
    status_changed = ~F.col("employment_status").eqNullSafe(F.col("_before.employment_status"))
    bank_changed = ~F.col("bank_name").eqNullSafe(F.col("_before.bank_name"))
    change = (
        F.when(F.col("_before").isNull(), "first")
        .when(status_changed & bank_changed, "both")
        .when(status_changed, "status")
        .when(bank_changed, "bank")
    )
    return ordered.select(
        "uuid", "updated_timestamp", "employment_status", "bank_name",
        F.col("_before.employment_status").alias("previous_status"),
        F.col("_before.bank_name").alias("previous_bank"),
        change.alias("change"),
    ).where(F.col("change").isNotNull())


ACCOUNT_STATUS_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT uuid, updatedTimestamp AS updated_timestamp,
                  account."user".employmentStatus AS employment_status, account."user".bankName AS bank_name
           FROM accounts),
m AS (SELECT *, lag(employment_status) OVER w AS previous_status, lag(bank_name) OVER w AS previous_bank,
             row_number() OVER w = 1 AS first_version
      FROM v WINDOW w AS (PARTITION BY uuid ORDER BY updated_timestamp ASC NULLS FIRST,
                          employment_status ASC NULLS FIRST, bank_name ASC NULLS FIRST)),
c AS (SELECT *, CASE WHEN first_version THEN 'first'
                     WHEN employment_status IS DISTINCT FROM previous_status
                      AND bank_name IS DISTINCT FROM previous_bank THEN 'both'
                     WHEN employment_status IS DISTINCT FROM previous_status THEN 'status'
                     WHEN bank_name IS DISTINCT FROM previous_bank THEN 'bank' END AS change FROM m)
SELECT uuid, updated_timestamp, employment_status, bank_name, previous_status, previous_bank, change
FROM c WHERE change IS NOT NULL
"""


def bank_switch_flows(spark: SparkSession, source: str) -> DataFrame:
    """Moves between normalised banks across consecutive account versions.

    Versions are the distinct (updatedTimestamp, bank) states of each user,
    ordered by time (null first) and then bank; repeated documents collapse
    first. Each change of normalised bank from one version to the next is a
    move; ``moves`` counts them and ``users`` the distinct users making them.
    The previous version comes from ``with_previous`` (bounded slices for
    users with vast histories).
    """
    accounts = tables.accounts(spark, source)
    versions = accounts.select(
        "uuid",
        F.col("updatedTimestamp").alias("updated_timestamp"),
        normalise_bank("account.user.bankName").alias("bank"),
    ).distinct()
    keyed = versions.withColumn("_order", F.struct("updated_timestamp", "bank"))
    ordered = with_previous(keyed, "uuid", "_order", "from_bank", value="bank")
    moves = ordered.select("uuid", "from_bank", F.col("bank").alias("to_bank")).where(
        F.col("from_bank").isNotNull() & (F.col("from_bank") != F.col("to_bank"))
    )
    return moves.groupBy("from_bank", "to_bank").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("uuid").alias("users")
    )


BANK_SWITCH_FLOWS_SQL = f"""
WITH v AS (SELECT DISTINCT uuid, updatedTimestamp AS updated_timestamp,
                  {q.normalise_bank('account."user".bankName')} AS bank FROM accounts),
m AS (SELECT uuid, lag(bank) OVER (PARTITION BY uuid ORDER BY updated_timestamp ASC NULLS FIRST, bank ASC)
             AS from_bank, bank AS to_bank FROM v)
SELECT from_bank, to_bank, CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT uuid) AS BIGINT) AS users
FROM m WHERE from_bank IS NOT NULL AND from_bank <> to_bank GROUP BY 1, 2
"""


def user_report_gaps(spark: SparkSession, source: str, gap_days: float = 90.0) -> DataFrame:
    """Gaps longer than ``gap_days`` between a user's consecutive credit-report pulls.

    Pull times are parsed (UTC) and deduplicated per user, so repeated
    deliveries and same-time reports count once. One row per gap: the pull
    before it, the pull after it and the length in days. The previous pull
    comes from ``with_previous``, so a user with a very long history is
    processed in range slices instead of one task.
    """
    reports = tables.credit_reports(spark, source).where(F.col("user_uuid").isNotNull())
    pulls = reports.select("user_uuid", pulled_at("pulled_timestamp").alias("pulled_at")).where(
        F.col("pulled_at").isNotNull()
    ).distinct()
    ordered = with_previous(pulls, "user_uuid", "pulled_at", "gap_start")
    length = (F.unix_micros("pulled_at") - F.unix_micros("gap_start")) / F.lit(86_400_000_000)
    return ordered.where(length > F.lit(gap_days)).select(
        "user_uuid", "gap_start", F.col("pulled_at").alias("gap_end"), length.alias("gap_days")
    )


USER_REPORT_GAPS_SQL = f"""
WITH p AS (SELECT DISTINCT user_uuid, {q.pulled_at("pulled_timestamp")} AS pulled_at
           FROM credit_reports WHERE user_uuid IS NOT NULL),
s AS (SELECT user_uuid, lag(pulled_at) OVER (PARTITION BY user_uuid ORDER BY pulled_at) AS gap_start,
             pulled_at AS gap_end FROM p WHERE pulled_at IS NOT NULL)
SELECT user_uuid, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 86400000000.0 AS gap_days
FROM s WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 86400000000.0 > 90
"""


def score_volatility_by_status(spark: SparkSession, source: str, window_days: int = 365) -> DataFrame:
    """How much users' scores move, per current employment status.

    For each known user: the readable scores of score blocks whose parsed pull
    time lies within ``window_days`` before (or at) the user's latest parsed
    pull; users with two or more such values get their sample standard
    deviation. Per status (as in ``average_latest_score_by_status``):
    ``users``, and the mean and greatest of those deviations. The score rows
    meet each user's latest pull time through ``lookup_join``, so a heavy
    user's rows are not gathered in one task.
    """
    rows = score_rows(tables.credit_reports(spark, source)).where(F.col("user_uuid").isNotNull())
    values = rows.select(
        "user_uuid", pulled_at("pulled_timestamp").alias("pulled_at"), score_number("score").alias("v")
    ).where(F.col("pulled_at").isNotNull())
    newest = values.groupBy("user_uuid").agg(F.max("pulled_at").alias("_newest"))
    placed = lookup_join(values.where(F.col("v").isNotNull()), newest, "user_uuid", "inner")
    recent = placed.where(
        F.unix_micros("pulled_at") >= F.unix_micros("_newest") - F.lit(window_days * 86_400_000_000)
    )
    per_user = recent.groupBy("user_uuid").agg(
        F.count("v").alias("_n"), F.stddev_samp("v").alias("_sd")
    ).where(F.col("_n") >= 2)
    return (
        with_status(per_user, tables.accounts(spark, source))
        .groupBy("employment_status")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.avg("_sd").alias("avg_stddev"),
            F.max("_sd").alias("max_stddev"),
        )
    )


SCORE_VOLATILITY_BY_STATUS_SQL = f"""
WITH {q.SCORE_ROWS}, {q.CURRENT_PROFILES},
v AS (SELECT user_uuid, {q.pulled_at("pulled_timestamp")} AS pulled_at, {_NUM} AS v
      FROM score_rows WHERE user_uuid IS NOT NULL),
d AS (SELECT * FROM v WHERE pulled_at IS NOT NULL),
n AS (SELECT user_uuid, max(pulled_at) AS newest FROM d GROUP BY 1),
r AS (SELECT d.user_uuid, d.v FROM d JOIN n USING (user_uuid)
      WHERE d.v IS NOT NULL AND epoch_us(d.pulled_at) >= epoch_us(n.newest) - 365 * 86400000000),
u AS (SELECT user_uuid, count(v) AS c, stddev_samp(v) AS sd FROM r GROUP BY 1 HAVING count(v) >= 2)
SELECT {q.STATUS_OF} AS employment_status, CAST(count(*) AS BIGINT) AS users,
       avg(sd) AS avg_stddev, max(sd) AS max_stddev
FROM u LEFT JOIN cur ON cur.uuid = u.user_uuid GROUP BY 1
"""
