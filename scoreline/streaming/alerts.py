"""Alerts on falling credit scores, raised as reports arrive.

A new report raises an alert when it was pulled later than everything known
about its user and its score is well below the latest one known. What must be
known of a user is one row: the latest pull time, and the number and sum of the
scores pulled then. Each micro-batch writes the rows of its users, its report
ids and its alerts as partitions of its own and reads only those of earlier
batches. A batch repeated after a stop therefore writes the same again, and each
alert exists once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions.scores import PLAIN_DECIMAL, SCORE_MAX, SCORE_MIN
from scoreline.functions.text import strip_ws
from scoreline.functions.times import pulled_at
from scoreline.plans import sql_fragments as q
from scoreline.plans.ingest import REPORT_LINES, accepted_report_documents, new_report_documents
from scoreline.sources import tables
from scoreline.streaming.common import BATCH, locations, run_available, stream_table, table_exists, write_batch

DROP = 50.0
ALERTS = "feed_offset bigint, report_id string, user_uuid string, pulled_at timestamp, score double, previous_score double"
STATE = ["user_uuid", "pulled_at", "total", "n"]


def report_score() -> Column:
    """Mean of a report's block scores that are plain decimals within 0..700; null without any."""
    values = F.transform(
        "report.score_block.delphi.score", lambda s: F.when(strip_ws(s).rlike(PLAIN_DECIMAL), strip_ws(s).try_cast("double"))
    )
    usable = F.filter(values, lambda v: v.between(SCORE_MIN, SCORE_MAX))
    return F.when(F.size(usable) > 0, F.aggregate(usable, F.lit(0.0), lambda total, v: total + v) / F.size(usable))


def scored_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Reports with a user, a readable pull time and a score, in columns ``user_uuid, pulled_at, score``."""
    scored = reports.select(*columns, "user_uuid", pulled_at("pulled_timestamp").alias("pulled_at"), report_score().alias("score"))
    return scored.where("user_uuid is not null and pulled_at is not null and score is not null")


def stored_state(reports: DataFrame) -> DataFrame:
    """The latest scores of each user among stored reports, each report counting once, as first received."""
    first = reports.groupBy("report_id").agg(
        F.min(F.struct("received_at", "user_uuid", "pulled_timestamp", "report")).alias("first")
    )
    scored = scored_reports(first.select("first.*"))
    sums = scored.groupBy("user_uuid", "pulled_at").agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("n"))
    return sums.groupBy("user_uuid").agg(F.max(F.struct(*STATE[1:])).alias("latest")).select("user_uuid", "latest.*")


def follow_users(known: DataFrame, fresh: DataFrame) -> DataFrame:
    """Each row of ``fresh`` with ``before``, the latest scores known ahead of it, and ``latest``, those known after it.

    Rows count in the order of ``feed_offset``; ``known`` (``STATE`` columns) comes first.
    """
    rows = known.select(*STATE, F.lit(-1).cast("long").alias("feed_offset"), F.lit(None).cast("string").alias("report_id")).unionByName(
        fresh.select("user_uuid", "pulled_at", F.col("score").alias("total"), F.lit(1).cast("long").alias("n"), "feed_offset", "report_id")
    )
    same_time = Window.partitionBy("user_uuid", "pulled_at").orderBy("feed_offset")
    so_far = rows.withColumn(
        "at", F.struct("pulled_at", "feed_offset", F.sum("total").over(same_time).alias("total"), F.sum("n").over(same_time).alias("n"))
    )
    arrival = Window.partitionBy("user_uuid").orderBy("feed_offset")
    return so_far.select(
        "user_uuid", "pulled_at", "feed_offset", "report_id", F.col("total").alias("score"),
        F.max("at").over(arrival.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max("at").over(arrival.rowsBetween(Window.unboundedPreceding, 0)).alias("latest"),
    ).where("feed_offset >= 0")


def start_stream_score_drop_alerts(
    spark: SparkSession, source: str, output: str, checkpoint: str, drop: float = DROP,
    max_files_per_trigger: int | None = None, available_now: bool = False,
):
    """Watch the report feed and write alerts to ``output/alerts``, one partition per micro-batch.

    ``output/users`` holds the latest scores of each user and ``output/seen`` the ids of new reports.
    """
    users, seen, alerts = f"{output}/users", f"{output}/seen", f"{output}/alerts"
    stored = tables.credit_reports(spark, source)
    if not table_exists(spark, f"{output}/seeded"):
        write_batch(stored_state(stored), users, -1)
        spark.range(1).write.mode("overwrite").parquet(f"{output}/seeded")
    stored_ids = stored.select("report_id").distinct().repartition("report_id").persist(StorageLevel.MEMORY_AND_DISK)

    def watch(batch: DataFrame, batch_id: int) -> None:
        known_ids = [stored_ids]
        if table_exists(spark, seen):
            known_ids.append(spark.read.parquet(seen).where(F.col(BATCH) < batch_id))
        fresh = new_report_documents(known_ids, accepted_report_documents(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        scored = scored_reports(fresh, "feed_offset", "report_id")
        earlier = spark.read.parquet(users).where(F.col(BATCH) < batch_id).join(scored.select("user_uuid").distinct(), "user_uuid", "left_semi")
        known = earlier.groupBy("user_uuid").agg(F.max(F.struct(BATCH, *STATE[1:])).alias("last")).select("user_uuid", "last.*")
        followed = follow_users(known, scored).persist(StorageLevel.MEMORY_AND_DISK)
        previous = F.col("before.total") / F.col("before.n")
        fallen = followed.where((F.col("pulled_at") > F.col("before.pulled_at")) & (previous - F.col("score") >= drop))
        write_batch(
            fallen.select("feed_offset", "report_id", "user_uuid", "pulled_at", "score", previous.alias("previous_score")), alerts, batch_id
        )
        last = followed.groupBy("user_uuid").agg(F.max("latest").alias("latest"))
        write_batch(last.select("user_uuid", *[f"latest.{name}" for name in STATE[1:]]), users, batch_id)
        write_batch(fresh.select("report_id"), seen, batch_id)
        followed.unpersist()
        fresh.unpersist()

    writer = stream_table(spark, source, "report_feed", max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(watch)
    if available_now:
        try:
            return run_available(writer)
        finally:
            stored_ids.unpersist()
    return writer.start()


def score_drop_alerts_result(spark: SparkSession, output: str) -> DataFrame:
    """All alerts raised so far."""
    if not table_exists(spark, f"{output}/alerts"):
        return spark.createDataFrame([], ALERTS)
    return spark.read.parquet(f"{output}/alerts").drop(BATCH)


def stream_score_drop_alerts(
    spark: SparkSession, source: str, output: str | None = None, checkpoint: str | None = None, drop: float = DROP,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the watch over the whole available feed and return the alerts."""
    output, checkpoint = locations(spark, "stream-score-drop-alerts", output, checkpoint)
    start_stream_score_drop_alerts(spark, source, output, checkpoint, drop, max_files_per_trigger, available_now=True)
    return score_drop_alerts_result(spark, output)


# --- expected-result SQL: every new report against all that was known before it ---

_MEAN_SCORE = rf"""(SELECT avg(v) FROM (SELECT CASE WHEN regexp_matches(t, '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(t AS DOUBLE) END AS v
  FROM (SELECT {q.trim_ws('s')} AS t FROM (SELECT unnest(scores) AS s))) WHERE v BETWEEN 0 AND 700)"""

STREAM_SCORE_DROP_ALERTS_SQL = f"""
WITH {REPORT_LINES},
new AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY feed_offset) AS rn FROM report_checked
        WHERE accepted AND report_id NOT IN (SELECT report_id FROM credit_reports)) WHERE rn = 1),
old AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY received_at) AS rn FROM credit_reports) WHERE rn = 1),
raw AS (
  SELECT n.feed_offset, n.report_id, n.user_uuid, n.pulled_timestamp,
         json_extract_string(l.body, '$.report.ScoreBlock.Delphi[*].Score') AS scores FROM new n JOIN report_feed l USING (feed_offset)
  UNION ALL
  SELECT -1, report_id, user_uuid, pulled_timestamp, list_transform(report.score_block.delphi, lambda b: b.score) FROM old),
k AS (SELECT * FROM (SELECT feed_offset, report_id, user_uuid, {q.pulled_at('pulled_timestamp')} AS pulled_at, {_MEAN_SCORE} AS score FROM raw)
      WHERE user_uuid IS NOT NULL AND pulled_at IS NOT NULL AND score IS NOT NULL),
latest AS (SELECT a.feed_offset, max(b.pulled_at) AS known_at FROM k a JOIN k b ON a.user_uuid = b.user_uuid AND b.feed_offset < a.feed_offset
           WHERE a.feed_offset >= 0 GROUP BY 1),
compared AS (SELECT a.feed_offset, any_value(a.report_id) AS report_id, any_value(a.user_uuid) AS user_uuid,
                    any_value(a.pulled_at) AS pulled_at, any_value(a.score) AS score, avg(b.score) AS previous_score
             FROM k a JOIN latest l ON l.feed_offset = a.feed_offset AND a.pulled_at > l.known_at
             JOIN k b ON b.user_uuid = a.user_uuid AND b.feed_offset < a.feed_offset AND b.pulled_at = l.known_at GROUP BY 1)
SELECT * FROM compared WHERE previous_score - score >= 50
"""
