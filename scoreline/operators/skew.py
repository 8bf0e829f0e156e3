"""Skew handling: hot keys and the joins that route around them.

A single user can hold a large share of all credit reports. Shuffling by user
would send all of that user's rows to one task, so keys that hold many rows
are split off and handled with broadcast joins, which need no shuffle of the
large side.

Hot keys are found with one partially aggregated count per key, and only the
largest ``max_keys`` keys holding at least ``min_rows`` rows are taken. That
cap is the size bound of everything broadcast here; keys beyond it stay on
the ordinary shuffle path, which is exact for them too. The bounded set is
collected to the driver and broadcast as a local relation, so every use of it
in a plan shares one computation. When no key is hot, the plain plan runs
alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_ROWS = 1000
DEFAULT_MAX_KEYS = 10_000
ROWS = "_rows"


def key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key (null keys form one group); partially aggregated before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS))


def hot_keys(
    df: DataFrame,
    keys: list[str],
    min_rows: int | None = None,
    max_keys: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame | None:
    """The largest (at most ``max_keys``) keys holding ``min_rows`` rows or more.

    Returns a local DataFrame (at most ``max_keys`` rows, safe to broadcast)
    with the key columns and any extra columns of ``counts``, or ``None`` when
    no key is hot. ``counts`` may pass a ``key_counts`` with extra aggregates.
    Thresholds left as ``None`` take the module defaults at call time.
    """
    min_rows = DEFAULT_MIN_ROWS if min_rows is None else min_rows
    max_keys = DEFAULT_MAX_KEYS if max_keys is None else max_keys
    counts = key_counts(df, keys) if counts is None else counts
    top = counts.where(F.col(ROWS) >= min_rows).orderBy(F.desc(ROWS)).limit(max_keys)
    rows = top.collect()
    if not rows:
        return None
    return df.sparkSession.createDataFrame(rows, top.schema)


def split_hot(df: DataFrame, key: str, hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (rows of hot keys, other rows) with broadcast joins.

    ``hot`` has a column named ``key``; null matches null.
    """
    h = F.broadcast(hot.select(F.col(key).alias("_hot_key")))
    cond = df[key].eqNullSafe(h["_hot_key"])
    return df.join(h, cond, "left_semi"), df.join(h, cond, "left_anti")


_FIND = object()


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    min_rows: int | None = None,
    max_keys: int | None = None,
    hot: DataFrame | None | object = _FIND,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` (one row per key) on ``key``, skew-safe.

    Rows of hot keys join a broadcast of just their lookup rows (at most
    ``max_keys``); other rows take a shuffle join, where no key holds more
    than the hot threshold. Facts with a null key never match and bypass the
    shuffle. ``how`` is ``"left"`` or ``"inner"``. ``hot`` may pass the hot
    keys found earlier (or ``None`` for none) when the same facts are joined
    repeatedly.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner'")
    keyed = facts.where(F.col(key).isNotNull())
    if hot is _FIND:
        hot = hot_keys(keyed, [key], min_rows, max_keys)
    if hot is None:
        joined = keyed.join(lookup, key, how)
    else:
        hot = hot.select(key)
        hot_lookup = lookup.join(F.broadcast(hot), key, "left_semi")
        hot_facts, cold_facts = split_hot(keyed, key, hot)
        joined = hot_facts.join(F.broadcast(hot_lookup), key, how).unionByName(
            cold_facts.join(lookup, key, how)
        )
    if how == "inner":
        return joined
    payload = [c for c in lookup.columns if c != key]
    lookup_types = dict(lookup.dtypes)
    padded = facts.where(F.col(key).isNull()).select(
        *facts.columns, *[F.lit(None).cast(lookup_types[c]).alias(c) for c in payload]
    )
    return joined.unionByName(padded)
