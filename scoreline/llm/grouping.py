"""Joins and connected components that stay spread out when one key holds much of the data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.session import checkpoint_dir

#: Parts into which the rows of every key are dealt.
SALTS = 16


def salted_join(rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner", salts: int = SALTS) -> DataFrame:
    """Join ``rows`` to ``lookup`` (few rows per key) on ``keys``, dealing each key's rows to ``salts`` parts.

    The lookup is repeated once per part. Column names starting with ``_salt`` are taken.
    ``how`` is ``inner``, ``left`` or ``left_semi``.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)))
    repeated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return dealt.join(repeated, [*keys, "_salt"], how).drop("_salt")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): ``root`` is the least node it is connected to.

    Alternates two steps until nothing changes. The first ties every larger
    neighbour of a node to the node's least neighbour, the second does so with
    the smaller neighbours and the node itself. Paths shrink to stars in a
    number of rounds that grows with the logarithm of their length. Rounds are
    checkpointed; the driver sees one summary row of each.
    """
    checkpoint_dir(links.sparkSession)
    edges = (
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    )
    before = None
    while True:
        summary = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if summary == before or not summary[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        before = summary
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = salted_join(both.where("v > u"), least, ["u"]).select(F.col("v").alias("u"), F.col("m").alias("v"))
        tied = larger.distinct()
        least = tied.groupBy("u").agg(F.min("v").alias("m"))
        smaller = salted_join(tied, least, ["u"]).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.union(least).distinct().checkpoint()


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
