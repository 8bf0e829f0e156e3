"""Exact medians per group without gathering a group in one place.

Rows are first counted per group and value, which Spark combines before the
shuffle. Only the distinct values of a group are then ordered, and a running
sum of their counts tells where its middle lies. A value held by a third of
all rows costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group_by: list[str], value: Column | str) -> DataFrame:
    """Per group: ``n`` (non-null values) and ``median`` (mean of the two middle values when n is even)."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    group = F.struct(*group_by) if group_by else F.lit(0)
    counts = (
        df.select(group.alias("_group"), v.alias("_v")).where(F.col("_v").isNotNull())
        .groupBy("_group", "_v").agg(F.count(F.lit(1)).alias("_c"))
    )
    whole = Window.partitionBy("_group")
    placed = counts.select(
        "_group", "_v", F.sum("_c").over(whole).alias("n"), F.sum("_c").over(whole.orderBy("_v")).alias("_upto")
    )
    middle = placed.groupBy("_group").agg(
        F.first("n").alias("n"),
        F.min(F.when(2 * F.col("_upto") >= F.col("n"), F.col("_v"))).alias("_low"),
        F.min(F.when(2 * F.col("_upto") > F.col("n"), F.col("_v"))).alias("_high"),
    )
    return middle.select(
        *[F.col(f"_group.{g}").alias(g) for g in group_by], "n", ((F.col("_low") + F.col("_high")) / 2).alias("median")
    )
