"""Report figures kept current from new deliveries alone, with a log of what each day changed.

A first run stores the figures of the stored tables and what they rest on: each
user's newest account version, each user's latest score bands and the known
report ids. Later runs read only feed lines of days not yet recorded, compare
them with what is stored about the users they name, and add rows; nothing
stored is rewritten. A user's state is the greatest of its stored rows, so it
does not matter how days are divided over runs.

Each run writes folders of its own, named for the last day it takes in, and its
figures last. A run without figures never counts: it is repeated as a whole, and
recorded days are passed over. A day should be complete when it is taken in.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline import schemas
from scoreline.functions.scores import band_index, band_label, score_band_value, score_number
from scoreline.plans.extracts import latest_score_rows_of, score_rows
from scoreline.plans.histories import utc_day
from scoreline.plans.ingest import accepted_account_documents, accepted_report_documents, new_folder, new_report_documents
from scoreline.sources import tables
from scoreline.sources.report_sink import batch_committed

#: The day under which all that is stored before the first delivery counts.
BEFORE = "1970-01-01"

AVERAGE, STATUS, BANDS = "report_average_score", "report_employment_status", "report_score_distribution"
LEDGER = "day date, report string, item string, added bigint, withdrawn bigint, value double"


class Store:
    """The folders of finished runs, and those of the run being made."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        try:
            days = [str(r.through) for r in spark.read.parquet(f"{self.root}/figures").select("through").distinct().collect()]
        except AnalysisException:  # nothing is written yet
            days = []
        self.runs = sorted(day for day in days if batch_committed(spark, self.folder("figures", day)))

    def folder(self, name: str, day: str) -> str:
        return f"{self.root}/{name}/through={day}"

    def write(self, name: str, day: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(self.folder(name, day))
        return self.spark.read.parquet(self.folder(name, day))

    def read(self, name: str, runs: list[str] | None = None) -> DataFrame:
        return self.spark.read.parquet(*[self.folder(name, day) for day in runs or self.runs])


def account_versions(documents: DataFrame, day: Column, from_feed: bool) -> DataFrame:
    """``uuid, day, version``: each user's winning version of a day; the greatest ``version`` wins, as in the merge."""
    version = F.struct(
        "updatedTimestamp",
        F.lit(int(from_feed)).alias("from_feed"),
        (F.col("feed_offset") if from_feed else F.lit(None)).cast("bigint").alias("feed_offset"),
        "deletedTimestamp",
        F.col("account.user.employmentStatus").alias("status"),
    )
    return documents.select("uuid", day.alias("day"), version.alias("version")).groupBy("uuid", "day").agg(F.max("version").alias("version"))


def band_counts(score_rows: DataFrame, *keys: str) -> DataFrame:
    """Score blocks per key and band, with the number and the sum of their readable scores."""
    number = score_number("score")
    return score_rows.groupBy(*keys, band_index(score_band_value("score")).alias("band")).agg(
        F.count(F.lit(1)).alias("blocks"), F.count(number).alias("readable"), F.sum(number).alias("total")
    )


def change(report: str, item: Column | str, day: Column | str, added: Column | str, withdrawn: Column | str, total: Column | str) -> list[Column]:
    """Columns of one change: what a day adds to and withdraws from a figure, and the sum of the scores added."""
    values = {"day": day, "item": item, "added": added, "withdrawn": withdrawn, "total": total}
    return [F.lit(report).alias("report"), *[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in values.items()]]


def status_changes(versions: DataFrame) -> DataFrame:
    """Users that join and leave each status, from every stored and new version of the users concerned."""
    days = Window.partitionBy("uuid").orderBy("day")
    version = F.col("version")
    status = F.when(version["deletedTimestamp"].isNull(), F.coalesce(version["status"], F.lit("Unknown")))
    moves = (
        versions.groupBy("uuid", "day")
        .agg(F.max("version").alias("version"))
        .withColumn("version", F.max("version").over(days))
        .select("uuid", "day", status.alias("new"))
        .withColumn("old", F.lag("new").over(days))
        .where(~F.col("new").eqNullSafe(F.col("old")))
    )
    one, none = F.lit(1), F.lit(0)
    joined = moves.where("new is not null").select(*change(STATUS, "new", "day", one, none, F.lit(0.0)))
    return joined.union(moves.where("old is not null").select(*change(STATUS, "old", "day", none, one, F.lit(0.0))))


def band_changes(counts: DataFrame) -> DataFrame:
    """Latest scores that enter and leave each band, from stored and new ``band_counts`` of the users concerned.

    A score counts from the day it lands, if its report is then its user's latest,
    until the day a later report lands. Each user has one row a day at most in the windows.
    """
    latest = (
        counts.groupBy("user_uuid", "day")
        .agg(F.max("pulled_timestamp").alias("pulled_timestamp"))
        .withColumn("pulled_timestamp", F.max("pulled_timestamp").over(Window.partitionBy("user_uuid").orderBy("day")))
        .groupBy("user_uuid", "pulled_timestamp")
        .agg(F.min("day").alias("since"))
        .withColumn("until", F.lead("since").over(Window.partitionBy("user_uuid").orderBy("since")))
        .drop("since")
    )
    counted = (
        counts.join(latest, ["user_uuid", "pulled_timestamp"])
        .where("band is not null and (until is null or day < until)")
        .withColumn("item", band_label("band"))
    )
    none = F.lit(0)
    entered = counted.select(*change(BANDS, "item", "day", "blocks", none, F.lit(0.0)))
    return entered.union(counted.where("until is not null").select(*change(BANDS, "item", "until", none, "blocks", F.lit(0.0))))


def average_changes(counts: DataFrame) -> DataFrame:
    return counts.where("readable > 0").select(*change(AVERAGE, F.lit("average"), "day", "readable", F.lit(0), "total"))


def closing_figures(changes: DataFrame) -> DataFrame:
    """``report, item, contributions, total`` after all ``changes``."""
    return changes.groupBy("report", "item").agg(
        F.sum(F.col("added") - F.col("withdrawn")).alias("contributions"), F.sum("total").alias("total")
    )


def store_first_figures(store: Store, accounts: DataFrame, reports: DataFrame) -> None:
    """Store the figures of the tables as they are before any delivery, and what they rest on."""
    day = F.lit(BEFORE).cast("date")
    versions = store.write("accounts", BEFORE, account_versions(accounts, day, from_feed=False))
    latest = latest_score_rows_of(reports).where("user_uuid is not null").withColumn("day", day)
    counts = store.write("scores", BEFORE, band_counts(latest, "user_uuid", "pulled_timestamp", "day"))
    store.write("report_ids", BEFORE, reports.select("report_id").distinct())
    every = band_counts(score_rows(reports).withColumn("day", day), "day")
    changes = status_changes(versions).union(band_changes(counts)).union(average_changes(every))
    store.write("figures", BEFORE, closing_figures(changes))


def take_in(store: Store, day: str, accounts: DataFrame, reports: DataFrame) -> None:
    """Record accepted documents with their landing ``day``, all later than the recorded days and up to ``day``."""
    versions = store.write("accounts", day, account_versions(accounts, F.col("day"), from_feed=True))
    fresh = new_report_documents(store.read("report_ids"), reports)
    scores = fresh.select("user_uuid", "pulled_timestamp", "day", F.explode("report.score_block.delphi.score").alias("score"))
    counts = store.write("scores", day, band_counts(scores, "user_uuid", "pulled_timestamp", "day"))
    store.write("report_ids", day, reports.select("report_id").distinct().join(store.read("report_ids"), "report_id", "left_anti"))

    known = store.read("accounts").join(versions.select("uuid").distinct(), "uuid", "left_semi")
    dated = counts.where("user_uuid is not null and pulled_timestamp is not null")
    counted = store.read("scores").join(dated.select("user_uuid").distinct(), "user_uuid", "left_semi")
    changes = (
        status_changes(known.unionByName(versions))
        .union(band_changes(counted.where("pulled_timestamp is not null").unionByName(dated)))
        .union(average_changes(counts))
        .where(F.col("day") > F.lit(store.runs[-1]).cast("date"))
        .groupBy("report", "day", "item")
        .agg(*[F.sum(c).alias(c) for c in ("added", "withdrawn", "total")])
    )
    changes = store.write("changes", day, changes)
    before = store.read("figures", store.runs[-1:]).select(
        "report", F.lit(BEFORE).cast("date").alias("day"), "item", F.col("contributions").alias("added"), F.lit(0).alias("withdrawn"), "total"
    )
    so_far = Window.partitionBy("report", "item").orderBy("day")
    contributions, total = F.sum(F.col("added") - F.col("withdrawn")).over(so_far), F.sum("total").over(so_far)
    value = F.when(F.col("report") == AVERAGE, total / contributions).otherwise(contributions.cast("double"))
    ledger = before.union(changes).withColumn("value", value).where(F.col("day") > F.lit(BEFORE).cast("date"))
    store.write("ledger", day, ledger.select("day", "report", "item", "added", "withdrawn", "value"))
    store.write("figures", day, closing_figures(before.union(changes)))


def report_change_ledger(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """What each day's deliveries added to and withdrew from each report figure, and its value at the day's end.

    Columns: ``day`` (UTC), ``report``, ``item`` (``average``, an employment status or a score band),
    ``added``, ``withdrawn`` and ``value``; figures that a day leaves alone have no row. ``target``
    keeps the state between runs: a rerun takes in only days after the last recorded one. Without it,
    a new folder takes in all days of the feeds.
    """
    root = target or new_folder(spark, "report_change_ledger")
    store = Store(spark, root)
    if not store.runs:
        store_first_figures(store, tables.accounts(spark, source), tables.credit_reports(spark, source))
        store = Store(spark, root)
    recorded = F.lit(store.runs[-1]).cast("date")
    feeds = [
        feed.withColumn("day", utc_day(F.unix_millis("landed_at"))).where(F.col("day") > recorded)
        for feed in (tables.account_feed(spark, source), tables.report_feed(spark, source))
    ]
    last = feeds[0].select("day").union(feeds[1].select("day")).agg(F.max("day")).first()[0]
    if last is not None:
        accounts, reports = (
            accepted(feed).withColumn("day", utc_day(F.unix_millis("landed_at")))
            for accepted, feed in zip((accepted_account_documents, accepted_report_documents), feeds, strict=True)
        )
        take_in(store, str(last), accounts, reports)
        store = Store(spark, root)
    taken = store.runs[1:]
    return store.read("ledger", taken) if taken else spark.createDataFrame([], LEDGER)
