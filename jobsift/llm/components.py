"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.storage import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is any of its nodes.

    Every round maps each node to the first of its neighbours and itself, those with most neighbours first and
    equal ones in a new random order, and redraws the edges between the images. So a star collapses at once, and
    the nodes of long chains dwindle by a steady share. Only counts, minima and joins are used, so hubs need no
    more memory than other nodes.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .distinct())
    labels, turn = None, 0
    while not edges.isEmpty():
        turn += 1
        both = edges.union(edges.select("b", "a"))
        order = F.struct((-F.count("*")).alias("degree"), F.xxhash64("a", F.lit(turn)).alias("order"),
                         F.col("a").alias("node"))
        nodes = cut_lineage(both.groupBy("a").agg(order.alias("own")))
        first = both.join(nodes.toDF("b", "other"), "b").groupBy("a").agg(F.min("other").alias("other"))
        parent = cut_lineage(nodes.join(first, "a").select(
            F.col("a").alias("old"), F.least("own", "other").node.alias("new")))
        labels = parent.toDF("node", "component") if labels is None else cut_lineage(
            labels.join(parent, F.col("component") == F.col("old"), "left")
            .select("node", F.coalesce("new", "component").alias("component")))
        edges = cut_lineage(
            edges.join(parent, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
            .join(parent, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
            .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct())
    return edges.toDF("node", "component") if labels is None else labels
