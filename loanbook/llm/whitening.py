"""Whitening embeddings: their main components, uncorrelated and of unit variance.

Spark sums up the covariance; its leading eigenvectors are found by contour
integration. For an interval of the real line, the integral of the inverse of
(z - covariance) along a circle around the interval projects any vector onto
the eigenvectors whose eigenvalues lie within. A few points of the circle give
the integral well enough; each costs one linear system. The projected vectors
span a small space, in which the eigenpairs are then determined, and the
projection is repeated with these until they are exact. How many eigenvalues
an interval holds is known beforehand from the signs of the pivots when
(covariance - end of the interval) is eliminated, so none can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import saved, table
from loanbook.llm.vectors import usable

COMPONENTS = 8
PER_INTERVAL = 16
CIRCLE_POINTS = 8
MOST_ROUNDS = 40
#: Eigenvalues below this share of their sum are rounding noise of a constant direction.
LEAST_SHARE = 1e-12
LONGEST = np.iinfo(np.int64).max


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``: as many as pivots are positive."""
    rest = matrix - bound * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(rest).max(), np.finfo(float).tiny)
    above = 0
    for _ in range(len(matrix)):
        pivot = rest[0, 0] if abs(rest[0, 0]) > tiny else -tiny
        above += pivot > 0
        rest = rest[1:, 1:] - np.outer(rest[1:, 0], rest[0, 1:]) / pivot
    return above


def bound_below(matrix: np.ndarray, count: int) -> float:
    """A number just below the ``count``-th largest eigenvalue; for 0, just above all."""
    high = np.abs(matrix).sum(axis=0).max() * 1.001  # no eigenvalue is larger
    low = -high
    while high - low > 1e-3 * max(abs(low), abs(high)):
        middle = (low + high) / 2
        if eigenvalues_above(matrix, middle) >= max(count, 1):
            low = middle
        else:
            high = middle
    return low if count else high


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of a symmetric matrix between two bounds, and their eigenvectors as columns."""
    n = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(CIRCLE_POINTS)
    turns = np.exp(0.5j * np.pi * (1 - nodes))  # the upper half; the lower one mirrors it
    radius = (high - low) / 2
    inverses = [(w / 2 * radius * t, (low + high) / 2 + radius * t) for w, t in zip(weights, turns)]
    space = np.random.default_rng(0).standard_normal((n, min(n, count + max(8, count // 2))))
    scale = np.abs(matrix).sum(axis=0).max()
    before = np.inf
    for _ in range(MOST_ROUNDS):
        projected = sum((f * np.linalg.solve(z * np.eye(n) - matrix, space)).real for f, z in inverses)
        basis = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ turned
        within = (values > low) & (values <= high)
        error = np.linalg.norm(matrix @ space[:, within] - space[:, within] * values[within], axis=0).max(initial=0) / scale
        if within.sum() == count and (error < 1e-14 or error < 1e-11 and error > before / 2):
            return values[within], space[:, within]
        before = error
    raise ArithmeticError(f"found {within.sum()} of {count} eigenvalues between {low} and {high}")


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, at most ``count``, falling, and their unit eigenvectors as columns.

    A vector's largest entry is positive, so that reruns agree."""
    count = min(count, eigenvalues_above(matrix, LEAST_SHARE * np.trace(matrix))) if np.trace(matrix) > 0 else 0
    if not count:
        return np.empty(0), np.empty((len(matrix), 0))
    bounds = sorted({bound_below(matrix, n) for n in [*range(0, count, PER_INTERVAL), count]})
    held = [eigenvalues_above(matrix, b) for b in bounds]
    parts = [eigenpairs_between(matrix, *bounds[i : i + 2], held[i] - held[i + 1]) for i in range(len(bounds) - 1) if held[i] > held[i + 1]]
    values, vectors = np.concatenate([v for v, _ in parts]), np.hstack([x for _, x in parts])
    order = np.argsort(-values)[:count]
    vectors = vectors[:, order] / np.linalg.norm(vectors[:, order], axis=0)
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _length_and_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """How many vectors have the usual length, and their sum."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                own = _matrix(batch.filter(pa.array(sizes == size)))
                yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([[len(own), *own.sum(axis=0).tolist()]], pa.list_(pa.int64()))], ["size", "sums"])

    parts = vectors.select("vector").mapInArrow(sums, "size int, sums array<long>").select("size", F.posexplode("sums"))
    totals = parts.groupBy("size", "pos").agg(F.sum("col")).collect()  # one number per length and dimension
    by_size: dict[int, dict[int, int]] = {}
    for size, pos, total in totals:
        by_size.setdefault(size, {})[pos] = total
    if not by_size:
        return 0, []
    usual = by_size[max(by_size, key=lambda s: (by_size[s][0], s))]
    return usual[0], [usual[i] for i in range(1, len(usual))]


def covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance of ``n`` whole-number vectors with the given sum, divisor n.

    Each vector is centred on the mean, rounded to whole numbers, before
    anything is multiplied; the rest of the mean is taken off at the end. So
    all products and sums are exact and do not depend on the order of rows."""
    centre = np.array([round(s / n) for s in sums], np.int64)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            own = (_matrix(batch) - centre).astype(float)
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "products"])

    parts = vectors.select("vector").mapInArrow(products, "i int, products array<double>").select("i", F.posexplode("products").alias("j", "product"))
    result = np.zeros((len(centre), len(centre)))
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("product")).collect():  # as many numbers as the result has
        result[i, j] = total / n
    rest = np.array([(s - n * int(c)) / n for s, c in zip(sums, centre)])
    return result - np.outer(rest, rest)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, np.ndarray, float, int]:
    """Each vector's main components, uncorrelated and with variance 1.

    ``vectors`` has vec_id and vector, an array of whole numbers; other columns
    are ignored. Vectors that are null or hold a null take no part, nor do
    those of another length than most. Returns a table of vec_id, deviation
    (the exact squared distance between n times the vector and the sum of all n
    vectors; the greatest long if it is beyond) and whitened, an array with a
    value per component; then the components' variances, the sum of all
    variances, and n. There are fewer components if the vectors vary in fewer
    directions, and none if all are equal or there are none.
    """
    vectors = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)).select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    n, sums = _length_and_sums(vectors)
    vectors = vectors.where(F.size("vector") == len(sums))
    spread = covariance(vectors, n, sums) if sums else np.zeros((0, 0))
    values, axes = leading_eigenpairs(spread, components)
    centre = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)  # n * centre + rest is the sum

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = _matrix(batch) - centre
            white = ((own - rest / n) @ axes) / np.sqrt(values)
            if n * (float(np.abs(own).max(initial=0)) + 1) * np.sqrt(max(own.shape[1], 1)) < 2**31.4:
                away = ((n * own - rest) ** 2).sum(axis=1).tolist()
            else:
                away = [min(LONGEST, sum((n * a - b) ** 2 for a, b in zip(row, rest.tolist()))) for row in own.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(away, pa.int64()), pa.array(list(white), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    return vectors.mapInArrow(project, "vec_id long, deviation long, whitened array<double>"), values, float(np.trace(spread)), n


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry by which the covariance of ``whitened`` differs from the identity."""
    value = lambda i: F.get("whitened", F.lit(i))
    errors = [F.abs(F.covar_pop(value(i), value(j)) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return max((e for e in whitened.agg(*[e.alias(f"e{k}") for k, e in enumerate(errors)]).first() if e is not None), default=0.0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight main components of a folder's embeddings, a row for each vector and component."""
    rows = table(spark, folder, "embeddings")
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    white, values, total, n = whiten(rows.where(usable(rows["embedding"])).select("vec_id", whole.alias("vector")))
    white = saved(white, "whitened")
    error = identity_error(white, len(values))
    shares = F.array(*[F.lit(float(v / total)) for v in values]).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("pos", "whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("pos")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
