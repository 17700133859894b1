"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.common import saved


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for all nodes but roots.

    ``edges`` has the columns a and b. In turn, every node hands its larger and
    its smaller neighbours to the smallest node around; this ends after few
    turns (about the logarithm of the longest path) with a star per component."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        edges = _hand_over(both, larger=True)
        edges = saved(_hand_over(edges, larger=False), "components")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return edges
        before = state


def _hand_over(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (``root``) with the smallest of them and itself."""
    least = pairs.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
    joined = pairs.join(least, "node")
    if larger:
        handed = joined.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        handed = joined.select(F.explode(F.array("root", "node")).alias("node"), F.col("least").alias("root"))
    return handed.where("node > root").distinct()
