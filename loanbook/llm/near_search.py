"""Approximate nearest neighbours through a few random projections.

Projecting on independent Gaussian directions scales every squared distance by
a chi-square variable. Rows are therefore looked at in the order of their
projected distance, leaf by leaf of a kd-tree over the projections, and their
true distance is computed. The search ends once a row as near as the k-th best
would by now have turned up with probability ``certainty``; that is the
expected recall. Every row is indexed and every reported distance is exact.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import saved, table
from loanbook.llm.vectors import compare_blocks, matrix, ranked, usable

PROJECTIONS = 8  # even, for the closed form of the chi-square distribution
LEAF = 64


def chi_square(x: float) -> float:
    """Probability that a chi-square variable of ``PROJECTIONS`` degrees is at most x."""
    if x > 1400:
        return 1.0
    return 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(PROJECTIONS // 2))


class KdTree:
    """Nodes halve their points at the median of the widest side of their box."""

    def __init__(self, points: np.ndarray):
        self.nodes: list[tuple[np.ndarray, np.ndarray, int, int, np.ndarray | None]] = []
        self.points = points
        self._grow(np.arange(len(points)))

    def _grow(self, own: np.ndarray) -> int:
        low, high = self.points[own].min(axis=0), self.points[own].max(axis=0)
        place = len(self.nodes)
        self.nodes.append((low, high, 0, 0, own))
        if len(own) > LEAF:
            order = own[np.argpartition(self.points[own, int(np.argmax(high - low))], len(own) // 2)]
            left, right = self._grow(order[: len(own) // 2]), self._grow(order[len(own) // 2 :])
            self.nodes[place] = (low, high, left, right, None)
        return place

    def leaves(self, point: np.ndarray):
        """Leaves from near to far: the squared distance of the box, its points.

        All points of later leaves are at least as far as the distance given."""
        queue = [(0.0, 0)]
        while queue:
            distance, place = heapq.heappop(queue)
            *_, left, right, own = self.nodes[place]
            if own is not None:
                yield distance, own
                continue
            for child in (left, right):
                low, high = self.nodes[child][:2]
                gap = np.maximum(np.maximum(low - point, point - high), 0)
                heapq.heappush(queue, (float(gap @ gap), child))


def near_vectors(queries: DataFrame, rows: DataFrame, k: int, certainty: float = 0.97, seed: int = 7) -> DataFrame:
    """Each query's ``k`` nearest rows found: query_id, rank, vec_id, score (the distance).

    Both frames have ``vec_id`` and ``vector``. A query is not compared with the
    row of its own id; ties go to the smaller vec_id, for which all rows at
    distance zero are looked at; with at most ``k`` rows all are returned. Null
    and zero vectors and those with null, NaN or infinite components take no
    part, and only vectors of equal length are compared. An empty table gives an
    empty result.
    """
    whole = lambda frame: frame.where(usable(frame["vector"])).where(F.exists("vector", lambda x: x != 0)).select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    queries, rows = saved(whole(queries), "queries"), saved(whole(rows), "vectors")

    def search(query_table: pa.Table, row_table: pa.Table):
        q, x = matrix(query_table), matrix(row_table)
        # Scaled so that squares of the largest components stay finite.
        scale = max(np.abs(q).max(), np.abs(x).max())
        axes = np.random.default_rng(seed).standard_normal((x.shape[1], PROJECTIONS))
        tree, targets = KdTree(x / scale @ axes), q / scale @ axes
        ids, found = row_table.column("vec_id").to_numpy(), []
        for vector, target, query in zip(q, targets, query_table.column("vec_id").to_pylist()):
            near, best, kth = np.empty(0, np.int64), np.empty(0), np.inf
            for gap, own in tree.leaves(target):
                if len(best) == k and gap > 0 and (kth == 0 or chi_square(gap / (kth / scale) ** 2) >= certainty):
                    break
                own = own[ids[own] != query]
                distance = scale * np.sqrt((((x[own] - vector) / scale) ** 2).sum(axis=1)) if scale > 1e100 else np.sqrt(((x[own] - vector) ** 2).sum(axis=1))
                near, best = np.concatenate([near, own]), np.concatenate([best, distance])
                kept = np.lexsort((ids[near], best))[:k]
                near, best = near[kept], best[kept]
                kth = best[-1] if len(best) else np.inf
            found += [(query, int(ids[i]), float(d)) for i, d in zip(near, best)]
        return list(zip(*found)) or ([], [], [])

    return ranked(compare_blocks(queries, rows, search, "double"), k, F.col("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return near_vectors(vectors.where("vec_id % 100 = 0"), vectors, k=10)
