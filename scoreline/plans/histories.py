"""Analyses that set reports against accounts, or against each other, in time.

A report delivered several times counts once, by its earliest delivery, except
where a job's description says otherwise. Pull times are read as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions.scores import SCORE_MAX, SCORE_MIN, band_index, band_label, is_plain_decimal, score_band_value
from scoreline.functions.text import strip_ws
from scoreline.functions.times import pulled_at
from scoreline.operators.latest import latest_per_key
from scoreline.operators.sequence import with_previous
from scoreline.plans import sql_fragments as q
from scoreline.plans.extracts import DELPHI, latest_reports_of
from scoreline.session import checkpoint_dir, output_root
from scoreline.sources import tables

DAY_MILLIS = 24 * 60 * 60 * 1000

#: Yearly salary payments per salary type.
PAYMENTS_A_YEAR = {"MONTHLY": 12, "WEEKLY": 52, "YEARLY": 1}

#: Scores are compared as whole numbers of this fraction of a point, so that sums of squares stay exact.
SCORE_UNITS = 100_000_000


def first_deliveries(reports: DataFrame, fields: dict[str, Column | str]) -> DataFrame:
    """One row per ``report_id``: ``fields`` of its earliest delivery."""
    values = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()]
    first = reports.groupBy("report_id").agg(F.min(F.struct("received_at", *values)).alias("_first"))
    return first.select("report_id", *[F.col(f"_first.{k}").alias(k) for k in fields])


def mean_block_score() -> Column:
    """Mean of a report's readable block scores within 0..700; null when it has none."""
    texts = F.transform(F.col(DELPHI), lambda b: strip_ws(b["score"]))
    numbers = F.transform(F.filter(texts, is_plain_decimal), lambda t: t.try_cast("double"))
    known = F.filter(numbers, lambda s: s.between(SCORE_MIN, SCORE_MAX))
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, s: a + s) / F.size(known))


def utc_day(millis: Column) -> Column:
    """The UTC date of an instant in epoch milliseconds, in any session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(millis / DAY_MILLIS).cast("int"))


def month_number(day: Column) -> Column:
    """Months since year 0, so that calendar months can be subtracted."""
    return F.year(day) * 12 + F.month(day) - 1


def month_text(number: Column) -> Column:
    """'yyyy-MM' of a month number."""
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"))


# --- reports and accounts ---------------------------------------------------------

def reports_with_account_at_pull(spark: SparkSession, source: str) -> DataFrame:
    """Each dated report of a known user with the account version in force when it was pulled.

    A version is in force from its update until the next one, so the join is on
    the user and a time range; a heavy user's reports are dealt to several
    tasks by adaptive execution. Versions updated at the same time each give a
    row if their status or bank differs.
    """
    versions = (
        tables.accounts(spark, source)
        .where("updatedTimestamp is not null")
        .groupBy("uuid", F.col("updatedTimestamp").alias("version_timestamp"))
        .agg(F.collect_set(F.struct(
            F.col("account.user.employmentStatus").alias("employment_status"),
            F.col("account.user.bankName").alias("bank_name"),
        )).alias("_states"))
        .withColumn("_back", -F.col("version_timestamp"))
    )
    in_force = with_previous(versions, "uuid", "_back", "_until", "version_timestamp").withColumnRenamed("uuid", "user_uuid")
    reports = first_deliveries(
        tables.credit_reports(spark, source), {"user_uuid": "user_uuid", "pulled_at": pulled_at("pulled_timestamp")}
    ).where("user_uuid is not null and pulled_at is not null").alias("r")
    pulled = F.unix_millis("pulled_at")
    joined = reports.join(
        in_force.alias("v"),
        (F.col("r.user_uuid") == F.col("v.user_uuid"))
        & (F.col("version_timestamp") <= pulled)
        & (F.col("_until").isNull() | (F.col("_until") > pulled)),
        "left",
    )
    return joined.select(
        "report_id", "r.user_uuid", "pulled_at", "version_timestamp", F.explode_outer("_states").alias("_state")
    ).select("report_id", "user_uuid", "pulled_at", "version_timestamp", "_state.employment_status", "_state.bank_name")


def debt_to_income(spark: SparkSession, source: str) -> DataFrame:
    """Each user's outstanding bank balance against their yearly income.

    Users whose newest account versions disagree on the salary, or state none
    above zero, are left out, as are those without a readable balance.
    """
    salary = F.struct(F.col("account.user.salary.amount").alias("amount"), F.col("account.user.salary.type").alias("type"))
    current = (
        tables.accounts(spark, source)
        .groupBy("uuid", "updatedTimestamp")
        .agg(F.min(salary).alias("low"), F.max(salary).alias("high"))
        .groupBy("uuid")
        .agg(F.max(F.struct("updatedTimestamp", "low", "high")).alias("_now"))
        .where("_now.low <=> _now.high and _now.low.amount > 0")
    )
    payments = F.create_map(*[F.lit(x) for pair in PAYMENTS_A_YEAR.items() for x in pair])
    income = current.select(
        "uuid", (F.col("_now.low.amount") * F.try_element_at(payments, F.col("_now.low.type"))).cast("long").alias("yearly_income")
    ).where("yearly_income is not null")
    balance = strip_ws("outstanding_balance")
    owed = (
        latest_reports_of(tables.credit_reports(spark, source))
        .where(is_plain_decimal(balance))
        .groupBy(F.col("user_uuid").alias("uuid"))
        .agg(F.avg(balance.try_cast("double")).alias("outstanding_balance"))
    )
    return income.join(owed, "uuid").withColumn("ratio", F.col("outstanding_balance") / F.col("yearly_income"))


def signup_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Per signup month, how many of its users had a report pulled so many months later."""
    joined_in = (
        tables.accounts(spark, source)
        .groupBy("uuid").agg(F.min("createdTimestamp").alias("_created")).where("_created is not null")
        .select("uuid", month_number(utc_day(F.col("_created"))).alias("_cohort"))
    )
    active = tables.credit_reports(spark, source).select(
        F.col("user_uuid").alias("uuid"),
        month_number(utc_day(F.unix_millis(pulled_at("pulled_timestamp")))).alias("_month"),
    ).where("uuid is not null and _month is not null").distinct()
    counts = (
        active.join(joined_in, "uuid").where("_month >= _cohort")
        .groupBy("_cohort", (F.col("_month") - F.col("_cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = joined_in.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    return counts.join(sizes, "_cohort").select(
        month_text(F.col("_cohort")).alias("cohort"), "months_since", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("share"),
    )


# --- reports and reports ------------------------------------------------------------

def bureau_score_agreement(spark: SparkSession, source: str) -> DataFrame:
    """How far two bureaus' scores differ for reports of a user pulled within 24 hours.

    Pairs are counted and summed without being made, since a heavy user has
    very many. Two reports of one UTC day always pair, so counts, sums and
    squares per user, day and bureau suffice. Reports of adjacent days pair if
    the later one's time of day is not greater, which a running sum over the
    time of day gives. Reports further apart never pair.
    """
    units = (F.round(F.col("score") * SCORE_UNITS)).cast("decimal(12,0)")
    millis = F.unix_millis("pulled_at")
    scored = first_deliveries(tables.credit_reports(spark, source), {
        "user": "user_uuid", "bureau": "bureau_id", "pulled_at": pulled_at("pulled_timestamp"), "score": mean_block_score(),
    }).dropna().select(
        "user", "bureau", F.floor(millis / DAY_MILLIS).alias("day"), F.pmod(millis, F.lit(DAY_MILLIS)).alias("time"), units.alias("s")
    )
    cells = scored.groupBy("user", "day", "bureau").agg(
        F.count(F.lit(1)).cast("decimal(20,0)").alias("n"), F.sum("s").alias("s1"), F.sum(F.col("s") * F.col("s")).alias("s2")
    )
    others = cells.select("user", "day", *[F.col(c).alias(f"{c}_b") for c in ("bureau", "n", "s1", "s2")])
    same_day = cells.join(others, ["user", "day"]).where("bureau < bureau_b").selectExpr(
        "user", "bureau as x", "bureau_b as y", "n * n_b as pairs",
        "s1 * n_b - s1_b * n as difference", "s2 * n_b - 2 * s1 * s1_b + s2_b * n as squares",
    )

    present = cells.select("user", "day", F.col("bureau").alias("other"))
    earlier = scored.join(present.withColumn("day", F.col("day") - 1), ["user", "day"]).where("bureau <> other").selectExpr(
        "user", "day", "bureau as x", "other as y", "time", "s", "false as later"
    )
    later = scored.withColumn("day", F.col("day") - 1).join(present, ["user", "day"]).where("bureau <> other").selectExpr(
        "user", "day", "other as x", "bureau as y", "time", "s", "true as later"
    )
    so_far = Window.partitionBy("user", "day", "x", "y").orderBy("time")  # rows of equal time included
    adjacent = (
        earlier.union(later)
        .withColumn("n", F.count(F.when(F.col("later"), 1)).over(so_far).cast("decimal(20,0)"))
        .withColumn("s1", F.sum(F.when(F.col("later"), F.col("s"))).over(so_far))
        .withColumn("s2", F.sum(F.when(F.col("later"), F.col("s") * F.col("s"))).over(so_far))
        .where("not later and n > 0")
        .selectExpr("user", "x", "y", "n as pairs", "s * n - s1 as difference", "s * s * n - 2 * s * s1 + s2 as squares")
    )
    per_user = (
        same_day.union(adjacent)
        .groupBy("user", F.least("x", "y").alias("bureau_a"), F.greatest("x", "y").alias("bureau_b"))
        .agg(F.sum("pairs").cast("long").alias("pairs"),
             F.sum(F.expr("if(x < y, difference, -difference)")).cast("double").alias("difference"),
             F.sum("squares").cast("double").alias("squares"))
    )
    return per_user.groupBy("bureau_a", "bureau_b").agg(
        F.count(F.lit(1)).alias("users"), F.sum("pairs").alias("pairs"),
        (F.avg(F.col("difference") / F.col("pairs")) / SCORE_UNITS).alias("mean_difference"),
        (F.sqrt(F.avg(F.col("squares") / F.col("pairs"))) / SCORE_UNITS).alias("rms_difference"),
    )


def backfill_score_distribution(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The latest-score histogram as it stood at the end of every month, written as CSV history.

    A user counts with the latest scores of their last month with scores. Each
    such month therefore adds its scores to the histogram and takes them away
    again at the user's next one; a running sum over the months gives all
    histograms from one read. ``target`` holds one folder per month; a rerun
    replaces them.
    """
    dated = tables.credit_reports(spark, source).select(
        "user_uuid", "pulled_timestamp", F.col(f"{DELPHI}.score").alias("scores"),
        month_number(F.to_date(F.concat(F.substring("pulled_timestamp", 1, 7), F.lit("-01")))).alias("month"),
    ).where(pulled_at("pulled_timestamp").isNotNull())
    scored = dated.where("user_uuid is not null and size(scores) > 0").withColumn("_key", F.struct("user_uuid", "month"))
    latest = latest_per_key(scored, "_key", "pulled_timestamp")
    months = scored.select("user_uuid", "month").distinct().withColumn(
        "next", F.lead("month").over(Window.partitionBy("user_uuid").orderBy("month"))
    )
    counts = (
        latest.select("user_uuid", "month", F.explode("scores").alias("score"))
        .select("user_uuid", "month", band_index(score_band_value("score")).alias("band")).where("band is not null")
        .groupBy("user_uuid", "month", "band").agg(F.count(F.lit(1)).alias("n"))
        .join(months, ["user_uuid", "month"])
    )
    changes = counts.select(
        "band", F.explode(F.array(F.struct("month", "n"), F.struct(F.col("next").alias("month"), (-F.col("n")).alias("n")))).alias("c")
    ).where("c.month is not null").groupBy("c.month", "band").agg(F.sum("c.n").alias("n"))
    span = dated.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    grid = span.select(F.explode(F.sequence("first", "last")).alias("month")).select(
        "month", F.explode(F.sequence(F.lit(0), F.lit(13))).alias("band")
    )
    running = Window.partitionBy("band").orderBy("month")
    history = grid.join(changes, ["month", "band"], "left").select(
        month_text(F.col("month")).alias("month"), band_label("band").alias("bin_name"),
        F.sum(F.coalesce("n", F.lit(0).cast("long"))).over(running).alias("measure"),
    )
    checkpoint_dir(spark)
    history = history.checkpoint()
    history.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option(
        "header", True
    ).partitionBy("month").csv(target or output_root(spark) + "/score_distribution_history")
    return history


# --- expected-result SQL (DuckDB over the stored tables), compared with the jobs by the tests ---

_PLAIN = "'^[+-]?[0-9]+([.][0-9]+)?$'"

FIRST_REPORTS = f"""first_reports AS (
  SELECT *, {q.pulled_at('pulled_timestamp')} AS pulled_at FROM credit_reports
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY received_at) = 1)"""

REPORTS_WITH_ACCOUNT_AT_PULL_SQL = f"""
WITH {FIRST_REPORTS},
dated AS (SELECT * FROM first_reports WHERE user_uuid IS NOT NULL AND pulled_at IS NOT NULL),
chosen AS (SELECT r.report_id, max(a.updatedTimestamp) AS ts FROM dated r JOIN accounts a
  ON a.uuid = r.user_uuid AND a.updatedTimestamp <= epoch_ms(r.pulled_at) GROUP BY ALL)
SELECT DISTINCT r.report_id, r.user_uuid, r.pulled_at, c.ts AS version_timestamp,
  a.account."user".employmentStatus AS employment_status, a.account."user".bankName AS bank_name
FROM dated r LEFT JOIN chosen c USING (report_id)
LEFT JOIN accounts a ON a.uuid = r.user_uuid AND a.updatedTimestamp = c.ts
"""

DEBT_TO_INCOME_SQL = f"""
WITH {q.LATEST_REPORTS},
newest AS (SELECT uuid, account."user".salary AS salary FROM accounts
  QUALIFY rank() OVER (PARTITION BY uuid ORDER BY updatedTimestamp DESC NULLS LAST) = 1),
pay AS (SELECT DISTINCT uuid, salary.amount AS amount, salary."type" AS kind FROM newest),
income AS (SELECT uuid, CAST(amount * CASE kind WHEN 'MONTHLY' THEN 12 WHEN 'WEEKLY' THEN 52 WHEN 'YEARLY' THEN 1 END AS BIGINT) AS yearly_income
  FROM pay WHERE amount > 0 AND uuid IN (SELECT uuid FROM pay GROUP BY uuid HAVING count(*) = 1)),
owed AS (SELECT user_uuid AS uuid, avg(CAST({q.trim_ws('outstanding_balance')} AS DOUBLE)) AS outstanding_balance
  FROM latest_reports WHERE regexp_matches({q.trim_ws('outstanding_balance')}, {_PLAIN}) GROUP BY 1)
SELECT uuid, yearly_income, outstanding_balance, outstanding_balance / yearly_income AS ratio
FROM income JOIN owed USING (uuid) WHERE yearly_income IS NOT NULL
"""

SIGNUP_COHORT_RETENTION_SQL = f"""
WITH users AS (SELECT uuid, date_trunc('month', make_timestamp(min(createdTimestamp) * 1000)) AS start
  FROM accounts GROUP BY uuid HAVING min(createdTimestamp) IS NOT NULL),
pulls AS (SELECT DISTINCT user_uuid AS uuid, date_trunc('month', {q.pulled_at('pulled_timestamp')}) AS pulled FROM credit_reports),
sizes AS (SELECT start, count(*) AS cohort_users FROM users GROUP BY start)
SELECT strftime(start, '%Y-%m') AS cohort, CAST(date_diff('month', start, pulled) AS INTEGER) AS months_since,
  cohort_users, count(DISTINCT uuid) AS active_users, count(DISTINCT uuid) / cohort_users AS share
FROM users JOIN pulls USING (uuid) JOIN sizes USING (start) WHERE pulled >= start GROUP BY start, pulled, cohort_users
"""

BUREAU_SCORE_AGREEMENT_SQL = f"""
WITH {FIRST_REPORTS},
blocks AS (SELECT report_id, {q.trim_ws('b.score')} AS t FROM (SELECT report_id, unnest(report.score_block.delphi) AS b FROM first_reports)),
scores AS (SELECT report_id, avg(CAST(t AS DOUBLE)) AS score FROM blocks
  WHERE CASE WHEN regexp_matches(t, {_PLAIN}) THEN CAST(t AS DOUBLE) BETWEEN 0 AND 700 END GROUP BY report_id),
r AS (SELECT user_uuid, bureau_id, pulled_at, score FROM first_reports JOIN scores USING (report_id)
  WHERE user_uuid IS NOT NULL AND bureau_id IS NOT NULL AND pulled_at IS NOT NULL),
per_user AS (SELECT a.bureau_id AS bureau_a, b.bureau_id AS bureau_b, count(*) AS n,
    avg(a.score - b.score) AS d, avg((a.score - b.score) ** 2) AS s
  FROM r a JOIN r b ON a.user_uuid = b.user_uuid AND a.bureau_id < b.bureau_id
    AND abs(epoch_ms(a.pulled_at) - epoch_ms(b.pulled_at)) <= {DAY_MILLIS}
  GROUP BY a.user_uuid, a.bureau_id, b.bureau_id)
SELECT bureau_a, bureau_b, count(*) AS users, CAST(sum(n) AS BIGINT) AS pairs, avg(d) AS mean_difference, sqrt(avg(s)) AS rms_difference
FROM per_user GROUP BY bureau_a, bureau_b
"""

BACKFILL_SCORE_DISTRIBUTION_SQL = f"""
WITH {q.BINS},
dated AS (SELECT user_uuid, pulled_timestamp AS p, report.score_block.delphi AS blocks, CAST(substr(pulled_timestamp, 1, 7) || '-01' AS DATE) AS m
  FROM credit_reports WHERE {q.pulled_at('pulled_timestamp')} IS NOT NULL),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS month FROM dated),
so_far AS (SELECT month, blocks FROM months JOIN dated ON m <= month WHERE user_uuid IS NOT NULL AND len(blocks) > 0
  QUALIFY rank() OVER (PARTITION BY month, user_uuid ORDER BY p DESC) = 1),
scores AS (SELECT month, {q.band_value('b.score')} AS v FROM (SELECT month, unnest(blocks) AS b FROM so_far))
SELECT strftime(months.month, '%Y-%m') AS month, bin_name, count(v) AS measure
FROM months CROSS JOIN bins LEFT JOIN scores ON scores.month = months.month AND v BETWEEN min AND max GROUP BY ALL
"""
