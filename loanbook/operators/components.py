"""Connected components of a graph that is given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.workspace import discard, stored


def _linked_to_least(pairs: DataFrame, towards: str) -> DataFrame:
    """Link the neighbours of every node with the least node around it.

    ``pairs`` has the columns ``node`` and ``near``. Of a node's neighbours,
    only those on the side ``towards`` ("above" or "below") are linked anew.
    """
    least = pairs.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    around = pairs.join(least, "node")
    if towards == "above":
        moved = around.where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
    else:
        moved = around.select(F.explode(F.array("node", "near")).alias("node"), F.col("least").alias("near"))
    return moved.where("node <> near").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for all nodes but the roots.

    ``edges`` has the columns ``a`` and ``b`` of one type; direction, repeats
    and loops do not matter. Each turn hands every node's neighbours above it,
    then those below it, to the least node around. A chain shrinks to about
    half its length per turn, so the number of turns grows with the logarithm
    of the longest chain. The turns end when one changes nothing: then every
    node hangs directly from its root. Links are combined within each task
    before they are dealt out, and no node's links are gathered in one value.
    """
    spark = edges.sparkSession
    links, path = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), "links")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        links, next_path = stored(_linked_to_least(_linked_to_least(both, "above"), "below"), "links")
        discard(spark, path)
        path = next_path
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if found == mark:
            return links.withColumnRenamed("near", "root")
        mark = found
