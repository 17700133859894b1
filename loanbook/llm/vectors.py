"""Comparing a set of query vectors with all rows of a table, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024
MATCHES = "query_id long, vec_id long, score {score}"


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.coalesce(F.exists(vector, odd), F.lit(True))


def compare_blocks(queries: DataFrame, rows: DataFrame, compare: Callable, score: str) -> DataFrame:
    """``compare(query_table, row_table)`` for every pair of a query and a row block.

    Both frames have ``vec_id`` and ``vector``; queries may have more columns.
    Only vectors of equal length meet. Blocks are of bounded size, so a task's
    memory does not grow with the tables; rows are sent once per query block.
    """
    row_blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["n_dims", "row_block", "query_block"]
    sized = lambda frame: frame.withColumn("n_dims", F.size("vector"))
    left = sized(queries).withColumn("query_block", dealt(query_blocks)).withColumn("row_block", every(row_blocks))
    right = sized(rows).withColumn("row_block", dealt(row_blocks)).withColumn("query_block", every(query_blocks))

    names = ["query_id", "vec_id", "score"]
    kinds = [pa.int64(), pa.int64(), pa.float64() if score == "double" else pa.int64()]

    def both(query_table: pa.Table, row_table: pa.Table) -> pa.Table:
        found = compare(query_table, row_table) if query_table.num_rows and row_table.num_rows else ([], [], [])
        return pa.Table.from_arrays([pa.array(x, k) for x, k in zip(found, kinds)], names)

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(both, MATCHES.format(score=score))


def matrix(table: pa.Table) -> np.ndarray:
    """The column ``vector`` as a matrix of doubles."""
    values = table.column("vector").combine_chunks()
    return np.asarray(values.flatten(), np.float64).reshape(table.num_rows, -1)


def ranked(matches: DataFrame, k: int, order: Column) -> DataFrame:
    """Each query's first ``k`` matches by ``order``, ties to the smaller vec_id."""
    best = Window.partitionBy("query_id").orderBy(order, "vec_id")
    return matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
