"""Connected components of a large undirected graph given as an edge table.

Uses the alternating large-star / small-star contraction of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014). Every round is a couple of aggregations and
joins over the edge table; it converges in O(log^2 n) rounds to one star per component whose
centre is the component's smallest node. Each round's edges are checkpointed on the shared
folder, which keeps the plan short and lets a lost executor recompute only the last round.
A node of very high degree is handled by the map-side combined ``min`` aggregation; no step
gathers a node's neighbours into one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid import storage


def _directed(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node of its neighbourhood."""
    d = _directed(edges)
    low = d.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = d.filter(F.col("dst") > F.col("src")).join(low, "src")
    return out.select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    down = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    low = down.groupBy("src").agg(F.min("dst").alias("m"))
    linked = down.join(low, "src").select(F.col("dst").alias("src"), "m")
    centre = low.select("src", "m")
    out = linked.unionByName(centre).filter(F.col("src") != F.col("m"))
    return out.select("src", F.col("m").alias("dst")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``[node, component, size]`` for every node that has an edge.

    ``edges`` has columns ``src`` and ``dst`` (same orderable type); self-loops are ignored.
    ``component`` is the smallest node of the component, ``size`` its number of nodes.
    """
    spark = edges.sparkSession
    storage.ensure_checkpoint_dir(spark)
    current = (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        # One job decides convergence: an edge present on only one side means a change.
        diff = nxt.withColumn("_n", F.lit(True)).join(
            current.withColumn("_c", F.lit(True)), ["src", "dst"], "full_outer"
        )
        same = diff.filter(F.col("_n").isNull() | F.col("_c").isNull()).isEmpty()
        current = nxt
        if same:
            break
    else:
        raise RuntimeError("connected components did not converge")
    d = _directed(current)
    labels = d.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("src").alias("node"), "component", "size")


def connected_groups(members: DataFrame) -> DataFrame:
    """``[node, component, size]`` for every node of groups that are connected where they share a node.

    ``members`` has a row ``[node, head]`` for each group of a node; the head is the group's smallest node.
    Only heads that share a node are linked to each other, so the graph that is contracted round by round
    grows with the groups, and the nodes are read only before and after it.
    """
    storage.ensure_checkpoint_dir(members.sparkSession)
    nodes = members.groupBy("node").agg(F.collect_set("head").alias("heads")).select("node", F.array_min("heads").alias("head"), "heads").checkpoint()
    shared = nodes.where(F.size("heads") > 1).select(F.explode("heads").alias("src"), F.col("head").alias("dst"))
    found = connected_components(shared).select(F.col("node").alias("head"), "component")
    labels = nodes.select("node", "head").join(found, "head", "left").select("node", F.coalesce("component", "head").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")
