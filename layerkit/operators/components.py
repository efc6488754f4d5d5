"""Connected components of large graphs, with DataFrame joins and aggregations.

The rounds alternate the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round links
nodes to the smallest node of their neighbourhood, and the graph converges to
one star per component, centred on the component's smallest node, in
O(log^2 n) rounds. Each round is a few aggregations and joins; the edges of a
node of very high degree are combined map-side and joined in salted shares,
never gathered in one task. The edge set is written every round, so lineage
stays short and lost executors only redo one round; all but the last are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.operators.joins import join_per_key
from layerkit.workspace import finished, written


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo; self-loops and repeats removed."""
    return (edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                 .where(F.col("hi") != F.col("lo")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    nbr = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    low = nbr.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    # Each edge (v > u) is re-attached to the smallest node around u.
    moved = (join_per_key(e, low.withColumnRenamed("u", "lo"), ["lo"])
             .select(F.col("hi").alias("a"), F.col("m").alias("b")))
    return _canonical(moved, "a", "b")


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("hi").agg(F.min("lo").alias("m"))
    # Each node and its smaller neighbours are attached to the smallest of them.
    spokes = join_per_key(e, low, ["hi"]).select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(centre), "a", "b")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 100) -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    Returns (node, component). Nodes are compared in their column type's order
    (byte order for strings).
    """
    spark = edges.sparkSession

    def label() -> DataFrame:
        e = written(_canonical(edges, src, dst), "component-edges")
        for _ in range(max_rounds):
            nxt = finished(spark, lambda e=e: _small_star(_large_star(e)), "component-edges")
            changed = (nxt.join(e, ["hi", "lo"], "left_anti").limit(1).count()
                       + e.join(nxt, ["hi", "lo"], "left_anti").limit(1).count())
            e = nxt
            if changed == 0:
                return e
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")

    e = finished(spark, label, "component-stars")
    nodes = e.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        e.select(F.col("lo").alias("node"), F.col("lo").alias("component")))
    return nodes.groupBy("node").agg(F.min("component").alias("component"))


def key_links(df: DataFrame, node: str, key: str) -> DataFrame:
    """Edges linking every node to the smallest node sharing its non-null ``key``.

    A star per key instead of all pairs: a key shared by n nodes gives n-1
    edges, computed with one aggregation and one join.
    """
    k = df.where(F.col(key).isNotNull()).select(F.col(node).alias("_n"), F.col(key).alias("_k"))
    hub = k.groupBy("_k").agg(F.min("_n").alias("_hub"))
    return (join_per_key(k, hub, ["_k"]).where(F.col("_n") != F.col("_hub"))
             .select(F.col("_n").alias("src"), F.col("_hub").alias("dst")))
