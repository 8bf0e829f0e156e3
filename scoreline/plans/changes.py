"""What a merged drop changed in the account table, user by user, for systems that follow it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline import schemas
from scoreline.plans.ingest import accepted_account_documents, account_candidates, account_winners, new_folder
from scoreline.sources import tables


def leaf_paths(layout: T.StructType, path: str = "") -> list[str]:
    """Dotted paths of all fields that are no structs themselves; a list is one field."""
    found = []
    for inner in layout.fields:
        name = f"{path}{inner.name}"
        found += leaf_paths(inner.dataType, f"{name}.") if isinstance(inner.dataType, T.StructType) else [name]
    return found


def account_changes(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """``uuid, change, fields`` for every user whom the ``accepted`` documents add, remove or change.

    A user's old versions are the stored ones with the greatest update time;
    ties all count, and a field differs only if no old version has its new value.
    """
    winners = account_winners(account_candidates(stored, accepted)).where("_is_feed = 1").select("uuid", F.col("_doc").alias("new"))
    doc = F.struct(*schemas.ACCOUNTS.fieldNames())
    known = stored.join(winners.select("uuid"), "uuid", "left_semi").select("uuid", "updatedTimestamp", doc.alias("old"))
    latest = known.groupBy("uuid").agg(F.max("updatedTimestamp").alias("latest"))
    old = known.join(latest, "uuid").where(F.col("updatedTimestamp").eqNullSafe(F.col("latest"))).select("uuid", "old")
    paths = leaf_paths(schemas.ACCOUNTS)
    differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{p}").eqNullSafe(F.col(f"old.{p}")), p) for p in paths]))
    compared = winners.join(old, "uuid", "left").select(
        "uuid",
        F.col("new.deletedTimestamp").isNull().alias("live"),
        (F.col("old").isNotNull() & F.col("old.deletedTimestamp").isNull()).alias("there"),
        differing.alias("differing"),
    )
    # equal old versions differ in the same fields, so the set stays small
    users = compared.groupBy("uuid", "live").agg(F.min("there").alias("there"), F.collect_set("differing").alias("sets"))
    shared = F.aggregate("sets", F.array(*map(F.lit, paths)), lambda all_so_far, one: F.array_intersect(all_so_far, one))
    change = (
        F.when(F.col("live") & ~F.col("there"), "added")
        .when(~F.col("live") & F.col("there"), "removed")
        .when(F.col("live") & (F.size(shared) > 0), "changed")
    )
    fields = F.when(change == "changed", F.array_sort(shared)).otherwise(F.array().cast("array<string>"))
    return users.select("uuid", change.alias("change"), fields.alias("fields")).where("change is not null")


def account_table_changes(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Changes that merging the account feed makes, written as a table to ``target`` or a new folder."""
    target = target or new_folder(spark, "account_table_changes")
    accepted = accepted_account_documents(tables.account_feed(spark, source))
    account_changes(tables.accounts(spark, source), accepted).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
