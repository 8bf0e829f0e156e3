"""Connected components of users linked through shared values.

The graph is bipartite: users on one side, shared values (identity-document
numbers, e-mail addresses) on the other. Labels start as each user's own id
and repeatedly flow user -> value -> user, each value taking the least label
of its users and each user the least label of its values; each user then also
takes the label of its label (pointer jumping), which shortens long chains.
When no label changes, every user carries the least user id of its component.

Each round is three joins and two aggregates. Aggregates are combined
map-side, so a value shared by a huge number of users costs no single task
more than its share; the value-to-user and label-to-label joins route hot
keys (a popular value, the label of a giant component) through
``lookup_join``. The label table is checkpointed every round to cut lineage.
The driver only counts changed labels per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.operators.skew import hot_keys, lookup_join
from scoreline.session import checkpoint_dir


def connected_components(
    links: DataFrame,
    node: str = "node",
    value: str = "value",
    hot_min_rows: int | None = None,
    hot_max_keys: int | None = None,
) -> DataFrame:
    """Component of every node that shares a value with another node.

    ``links`` holds (node, value) pairs. Values held by fewer than two
    distinct nodes link nothing and are dropped first. Returns ``node`` and
    ``component`` (the least node id of the component as text order).
    """
    pairs = links.select(F.col(node).alias("n"), F.col(value).alias("v")).distinct()
    shared = pairs.groupBy("v").agg(F.count(F.lit(1)).alias("_deg")).where("_deg >= 2").select("v")
    edges = pairs.join(shared, "v", "left_semi")
    checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint(eager=True)

    hot_values = hot_keys(edges, ["v"], hot_min_rows, hot_max_keys)
    labels = edges.select("n").distinct().withColumn("label", F.col("n")).checkpoint(eager=True)
    changed = 1
    while changed:
        value_labels = edges.join(labels, "n").groupBy("v").agg(F.min("label").alias("vlabel"))
        offered = lookup_join(
            edges, value_labels, "v", "inner", hot=None if hot_values is None else hot_values.select("v")
        ).groupBy("n").agg(F.min("vlabel").alias("offer"))
        proposed = labels.join(offered, "n", "left").select(
            "n", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
            F.col("label").alias("_before"),
        )
        # Pointer jumping: take the (previous) label of one's label, which is
        # never larger and lies in the same component, so long chains need
        # fewer rounds. Hot labels (a giant component) come from the
        # checkpointed previous labels, a cheap read.
        hot_labels = hot_keys(labels, ["label"], hot_min_rows, hot_max_keys)
        targets = labels.select(F.col("n").alias("label"), F.col("label").alias("_jump"))
        jumped = lookup_join(
            proposed, targets, "label", "left", hot=None if hot_labels is None else hot_labels.select("label")
        )
        new_label = F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label")))
        updated = jumped.select(
            "n", new_label.alias("label"), (new_label < F.col("_before")).alias("_changed")
        ).checkpoint(eager=True)
        changed = updated.where("_changed").count()
        labels = updated.drop("_changed")
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
