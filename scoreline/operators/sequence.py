"""The previous value in order within each key, without one task per heavy key.

A window ``lag`` partitioned by key sends all of a key's rows to one task.
Ordinary keys still take that path. The rows of hot keys (the bounded set
from ``skew.hot_keys``) are instead range-partitioned by (key, order): each
range partition holds a contiguous, bounded slice of one key's sequence, the
previous value is taken within the slice, and the first row of each slice
takes the last value of the key's preceding slice from a small table of
slice ends (one row per slice), which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.operators.skew import hot_keys, split_hot
from scoreline.session import checkpoint_dir


def with_previous(
    df: DataFrame,
    key: str,
    order_by: str,
    previous: str = "previous",
    value: str | None = None,
    partitions: int | None = None,
    min_rows: int | None = None,
    max_keys: int | None = None,
) -> DataFrame:
    """Add ``previous``: ``value`` (default ``order_by``) of the preceding row of the same key.

    The first row of a key gets null. Rows should be distinct on (key,
    order_by) and ``order_by`` not null; ties would make "preceding"
    ambiguous. ``order_by`` may be a struct column to order by several fields.
    """
    value = value or order_by
    window = Window.partitionBy(key).orderBy(order_by)
    hot = hot_keys(df, [key], min_rows, max_keys)
    if hot is None:
        return df.withColumn(previous, F.lag(value).over(window))
    hot_rows, cold_rows = split_hot(df, key, hot.select(key))
    cold = cold_rows.withColumn(previous, F.lag(value).over(window))

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, so the slices are stored: both uses below must see the same ones.
    checkpoint_dir(df.sparkSession)
    sliced = (
        hot_rows.repartitionByRange(n, key, order_by).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    )
    local = sliced.withColumn(
        "_local", F.lag(value).over(Window.partitionBy(key, "_slice").orderBy(order_by))
    ).withColumn("_first_in_slice", F.row_number().over(Window.partitionBy(key, "_slice").orderBy(order_by)) == 1)
    ends = sliced.groupBy(key, "_slice").agg(F.max_by(value, order_by).alias("_end"))
    carried = ends.withColumn(
        "_carry", F.lag("_end").over(Window.partitionBy(key).orderBy("_slice"))
    ).select(key, "_slice", "_carry")
    joined = local.join(F.broadcast(carried), [key, "_slice"], "left")
    hot_out = joined.withColumn(
        previous, F.when(F.col("_first_in_slice"), F.col("_carry")).otherwise(F.col("_local"))
    ).select(*df.columns, previous)
    return hot_out.unionByName(cold)
