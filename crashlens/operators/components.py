"""Connected components of a bipartite graph, by merging clusters.

Nodes are linked through shared items (crashes through shared VINs). Every node starts as a cluster of its own, labelled
with its id. In each round every cluster takes the smallest label that it shares an item with, then the label which that
one takes, and so on to the end, each step going twice as far. The links are then rewritten between the merged clusters, and items that lie within
one cluster are dropped. Clusters merge whole, so the rounds grow with the logarithm of the longest chain, whatever the
order of ids along it. When no link is left, each node carries the smallest id of its component.

Partial aggregation combines hot items and clusters before each shuffle. What a round keeps is checkpointed, which cuts
the lineage and keeps the plans small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import checkpoint_dir

def min_label_components(edges: DataFrame, node: str, item: str) -> DataFrame:
    """Label every node of ``edges`` (node-item pairs) with the smallest node id of its component.

    Returns columns ``node`` and ``component``.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.col(node).alias("label"), F.col(item).alias("item")).distinct().checkpoint()
    labels = links.select(F.col("label").alias("node"), "label").distinct()
    while True:
        lowest = links.groupBy("item").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        links = links.join(lowest.select("item", "low"), "item").checkpoint()
        if links.isEmpty():
            return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
        step = links.groupBy("label").agg(F.min("low").alias("next")).checkpoint()
        moved = True
        while moved:
            onward = step.join(step.toDF("next", "after"), "next")  # every next label is a label itself
            jumped = onward.select("label", F.col("after").alias("next"), F.expr("after < next").alias("moved")).checkpoint()
            moved = not jumped.where("moved").isEmpty()
            step = jumped.drop("moved")
        labels = labels.join(step, "label", "left").select("node", F.coalesce("next", "label").alias("label")).checkpoint()
        links = links.join(step, "label").select(F.col("next").alias("label"), "item").distinct()
