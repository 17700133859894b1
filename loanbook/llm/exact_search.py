"""Exact search for the highest inner products in three phases.

A vector's components are split into slices, and a score is the sum of what the
slices give. First every block of rows names its best rows by each slice; the
k-th best full score among them is a floor that no final result lies below.
The floor divided by the number of slices is then the threshold sent to all
blocks: a row whose slices all stay under it can't reach the floor. Rows with a
slice at or over it are candidates; those whose known slices leave room for the
floor get their remaining slices computed, which settles their score exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.common import saved, table
from loanbook.llm.vectors import compare_blocks, matrix, ranked, usable

SLICES = 2
LONGEST = np.iinfo(np.int64).max


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; beyond a long's range its limit."""
    if a.shape[1] == 0:
        return np.zeros((len(a), len(b)))
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return a @ b.T
    whole = lambda m: np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape)
    return whole(a) @ whole(b).T


def _slices(n_dims: int) -> list[slice]:
    edges = np.linspace(0, n_dims, SLICES + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= floor)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _long(score) -> int:
    return max(-LONGEST - 1, min(LONGEST, int(score)))


def top_products(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` rows of highest inner product: query_id, rank, vec_id, score.

    Both frames have ``vec_id`` and ``vector``, of whole numbers as doubles. A
    query is not compared with the row of its own id; ties go to the smaller
    vec_id; with fewer than ``k`` rows all are returned. Vectors that are null or
    hold null, NaN or infinite components take no part, and only vectors of
    equal length are compared. An empty table gives an empty result.
    """
    queries = saved(queries.where(usable(queries["vector"])).select("vec_id", "vector"), "queries")
    rows = saved(rows.where(usable(rows["vector"])).select("vec_id", "vector"), "vectors")

    def gather(query_table: pa.Table, row_table: pa.Table):
        q, x = matrix(query_table), matrix(row_table)
        parts = [_products(q[:, s], x[:, s]) for s in _slices(q.shape[1])]
        ids = row_table.column("vec_id").to_numpy()
        found = []
        for i, query in enumerate(query_table.column("vec_id").to_pylist()):
            other = np.flatnonzero(ids != query)
            listed = {int(other[j]) for part in parts for j in _best(part[i][other], ids[other], k)}
            found += [(query, int(ids[j]), _long(sum(part[i, j] for part in parts))) for j in listed]
        return list(zip(*found)) or ([], [], [])

    def resolve(query_table: pa.Table, row_table: pa.Table):
        q, x = matrix(query_table), matrix(row_table)
        ids, cuts = row_table.column("vec_id").to_numpy(), _slices(q.shape[1])
        parts = [_products(q[:, s], x[:, s]) for s in cuts]
        found = []
        for i, (query, floor) in enumerate(zip(query_table.column("vec_id").to_pylist(), query_table.column("floor").to_pylist())):
            share = -np.inf if floor is None else floor / SLICES
            over = [part[i] >= share for part in parts]
            # What isn't over the threshold counts as the threshold: no less than it can be.
            most = sum(np.where(o, part[i], share) for o, part in zip(over, parts))
            open_ = np.flatnonzero(np.any(over, axis=0) & (ids != query) & (floor is None or most >= floor))
            scores = sum(part[i][open_] for part in parts)
            found += [(query, int(ids[open_[j]]), _long(scores[j])) for j in _best(scores, ids[open_], k)]
        return list(zip(*found)) or ([], [], [])

    listed = compare_blocks(queries, rows, gather, "long")
    kth = Window.partitionBy("query_id").orderBy(F.desc("score"))
    floors = (
        listed.withColumn("rank", F.row_number().over(kth)).where(F.col("rank") <= k).groupBy("query_id")
        .agg(F.when(F.count("score") == k, F.min("score")).alias("floor")).withColumnRenamed("query_id", "vec_id")
    )
    return ranked(compare_blocks(queries.join(floors, "vec_id", "left"), rows, resolve, "long"), k, F.desc("score"))


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, in 256ths."""
    vectors = table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"), usable(F.col("embedding")).alias("whole")
    )
    vectors = vectors.where("whole").drop("whole")
    return top_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)
