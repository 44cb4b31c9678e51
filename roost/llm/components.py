"""Connected components of a large graph, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.llm.shared import stored


def _stars(edges: DataFrame, towards: str) -> DataFrame:
    """Link every node's neighbours to the smallest of them (or the node, if smaller still)."""
    if towards == "larger":
        sides = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    linked = sides.join(least, "a")
    if towards == "larger":
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node in edges (a, b, both long); root is the component's smallest node.

    Each round writes its edges to the shared folder, so the plan stays short; the number of
    rounds grows with the logarithm of the longest chain.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "graph")
    before = None
    while True:
        edges = stored(_stars(_stars(edges, "larger"), "smaller"), "graph")
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = mark
