"""Latest rows per key, and the current version of a versioned record.

``latest_per_key`` keeps every row whose ordering value equals the greatest
one of its key: ties and repeated rows all stay, rows with a null ordering
value never qualify, and a null key forms one group. Other columns pass
through, so it works on any record layout.

Plan: ``rank() == 1`` over a window, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle, so only each map task's local leaders
are shuffled. The largest keys (see ``skew``) get their maximum from a partial
aggregate first; their older rows are dropped by a broadcast join and the
latest, which may be many ties, are dealt to several windows. The rows
themselves are read once.

``current_version`` picks one row per key with the greatest ordering value
(null lowest) as an aggregate over a struct, which Spark also combines
map-side, and counts the versions in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.skew import ROWS, hot_keys

#: Windows that share the tied latest rows of one heavy key.
PARTS = 64


def latest_per_key(
    df: DataFrame,
    key: str,
    order_by: str,
    min_rows: int | None = None,
    max_keys: int | None = None,
) -> DataFrame:
    """Rows whose ``order_by`` equals the greatest value for their ``key``."""
    candidates = df.where(F.col(order_by).isNotNull())
    stats = candidates.groupBy(key).agg(F.count(F.lit(1)).alias(ROWS), F.max(order_by).alias("_latest"))
    hot = hot_keys(candidates, [key], min_rows, max_keys, counts=stats)
    groups = [key]
    if hot is not None:
        leaders = F.broadcast(hot.select(F.col(key).alias("_hot_key"), "_latest"))
        known = candidates.join(leaders, candidates[key].eqNullSafe(leaders["_hot_key"]), "left")
        candidates = known.where(F.col("_latest").isNull() | (F.col(order_by) == F.col("_latest"))).withColumn(
            "_part", F.when(F.col("_latest").isNotNull(), F.monotonically_increasing_id() % PARTS)
        )
        groups.append("_part")
    window = Window.partitionBy(*groups).orderBy(F.col(order_by).desc())
    return candidates.withColumn("_rank", F.rank().over(window)).where("_rank = 1").select(*df.columns)


def current_version(
    df: DataFrame,
    key: str,
    order_by: str,
    fields: dict[str, Column | str],
    versions: str | None = "versions",
) -> DataFrame:
    """One row per ``key``: the named ``fields`` of a row with the greatest ``order_by``.

    A null ordering value loses to any number. Among rows tied on the
    greatest value the choice is made by the remaining fields, so it is
    deterministic. ``versions`` (if named) counts all rows of the key.
    """
    cols = [F.col(order_by).alias("_order")]
    cols += [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()]
    aggs = [F.max(F.struct(*cols)).alias("_current")]
    if versions:
        aggs.append(F.count(F.lit(1)).alias(versions))
    out = df.groupBy(key).agg(*aggs)
    picked = [F.col(f"_current.{k}").alias(k) for k in fields]
    return out.select(key, *picked, *([versions] if versions else []))
