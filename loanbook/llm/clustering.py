"""Clustering vectors around centroids, with few distances computed.

Each vector remembers its nearest and second-nearest centroid, an upper bound
of its distance to the first and a lower bound of its distance to all others.
When centroids move, the bounds move along, and as long as they do not meet,
the vector stays where it is without a distance computed. Otherwise the search
starts from the closer of the two remembered centroids and visits that one's
neighbours, nearest first. A centroid that is farther from the start than the
vector is from the start and from its second-best centroid together can't be
among the best two; as the second-best gets better during the search, the ball
that has to be searched shrinks. Survivors are compared by whole-number squared
distances, so ties and reruns are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.common import table
from loanbook.llm.vectors import usable
from loanbook.workspace import discard, stored

#: Room for rounding in the bounds, which are doubles.
ROOM = 1e-9
FARTHEST = np.iinfo(np.int64).max
STATE = "vec_id long, vector array<long>, was int, cluster int, second int, upper double, lower double, distance long"


@dataclass
class Centroids:
    """Centroids with what the search needs to know of them."""

    points: np.ndarray
    moved: np.ndarray  # how far each came since the last round

    def __post_init__(self):
        apart = np.sqrt([_squared(self.points, p) for p in self.points])
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, axis=1)
        own = np.arange(len(apart))
        apart[own, own] = np.inf
        self.half_gap = apart.min(axis=1) / 2


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole-number squared distances between rows."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def _search(x: np.ndarray, first: np.ndarray, second: np.ndarray, near: np.ndarray, far: np.ndarray, centroids: Centroids):
    """The best two centroids of each row of ``x`` and the squared distances to them.

    ``first`` and ``second`` are two different centroids, ``near`` and ``far``
    the squared distances to them, the closer one first."""
    best = [first.copy(), second.copy(), near.copy(), far.copy()]
    start, reach = first, np.sqrt(near)
    rows = np.arange(len(x))
    for nth in range(centroids.neighbours.shape[1]):
        rows = rows[centroids.apart[start[rows], nth] <= (reach[rows] + np.sqrt(best[3][rows])) * (1 + ROOM)]
        if not len(rows):
            break
        other = centroids.neighbours[start[rows], nth]
        new = (other != first[rows]) & (other != second[rows])
        at, other = rows[new], other[new]
        distance = _squared(x[at], centroids.points[other])
        one, two, low, high = (b[at] for b in best)
        wins = (distance < low) | ((distance == low) & (other < one))
        places = ~wins & ((distance < high) | ((distance == high) & (other < two)))
        best[0][at], best[2][at] = np.where(wins, other, one), np.where(wins, distance, low)
        best[1][at] = np.where(wins, one, np.where(places, other, two))
        best[3][at] = np.where(wins, low, np.where(places, distance, high))
    return best


def _reassign(x: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray, centroids: Centroids):
    """Clusters, second-best clusters and bounds after the centroids moved."""
    cluster, second = cluster.copy(), second.copy()
    upper, lower = upper + centroids.moved[cluster], lower - centroids.moved.max()
    sure = lambda rows: upper[rows] * (1 + ROOM) < np.maximum(lower[rows], centroids.half_gap[cluster[rows]]) * (1 - ROOM)
    rows = np.flatnonzero(~sure(slice(None)))
    near = _squared(x[rows], centroids.points[cluster[rows]])
    upper[rows] = np.sqrt(near)
    unsure = ~sure(rows)
    rows, near = rows[unsure], near[unsure]
    if len(centroids.points) == 1 or not len(rows):
        return cluster, second, upper, lower
    far = _squared(x[rows], centroids.points[second[rows]])
    a, b = cluster[rows], second[rows]
    swap = (far < near) | ((far == near) & (b < a))
    a, b, near, far = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, far, near), np.where(swap, near, far)
    cluster[rows], second[rows], near, far = _search(x[rows], a, b, near, far, centroids)
    upper[rows], lower[rows] = np.sqrt(near), np.sqrt(far)
    return cluster, second, upper, lower


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _assigned(state: DataFrame, centroids: Centroids, last: bool) -> DataFrame:
    """The state after one round; distances are only filled in the last."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            before = [batch.column(c).to_numpy() for c in ("cluster", "second", "upper", "lower")]
            cluster, second, upper, lower = _reassign(x, *before, centroids)
            distance = _squared(x, centroids.points[cluster]) if last else np.zeros(len(x), np.int64)
            columns = [batch.column("vec_id"), batch.column("vector"), batch.column("cluster"), pa.array(cluster, pa.int32()), pa.array(second, pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(upper), pa.array(lower), pa.array(distance)], [c.split()[0] for c in STATE.split(", ")])

    return state.mapInArrow(step, STATE)


def _change_of_sums(state: DataFrame, everyone: bool) -> dict[tuple[int, int], int]:
    """By how much each cluster's size (place 0) and sums changed, from the vectors that moved."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            x = np.hstack([np.ones((len(x), 1), np.int64), x])
            for name, sign in (("cluster", 1), ("was", -1))[: 2 - everyone]:
                clusters = batch.column(name).to_numpy()
                for c in np.unique(clusters).tolist():
                    yield pa.RecordBatch.from_arrays([pa.array([c], pa.int32()), pa.array([sign * x[clusters == c].sum(axis=0)], pa.list_(pa.int64()))], ["cluster", "sums"])

    moved = state if everyone else state.where("was <> cluster")
    parts = moved.select("vector", "was", "cluster").mapInArrow(sums, "cluster int, sums array<long>").select("cluster", F.posexplode("sums"))
    return {(c, i): total for c, i, total in parts.groupBy("cluster", "pos").agg(F.sum("col")).collect()}  # no more numbers than the centroids have


def cluster_vectors(vectors: DataFrame, starts: list[list[int]], rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Each vector's cluster after ``rounds`` rounds, and the final centroids.

    ``vectors`` has vec_id and vector, an array of whole numbers as long as the
    ``starts``; other columns are ignored. Every round assigns all vectors to
    the nearest centroid, ties to the smaller number, and moves each centroid to
    the mean of its vectors, rounded down; one without vectors stays. At the
    end all are assigned once more. Returns vec_id, cluster and distance
    (squared), and the centroids by number. Squared distances must fit a long.
    Every task holds the distances between all centroids, so there should be no
    more than some thousands. Without starts the result is empty.

    A round's outcome is stored before the next one, so that a lost executor
    costs no earlier round; it replaces the stored outcome of the last.
    """
    spark = vectors.sparkSession
    points = np.array(starts, np.int64)
    if not len(points):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), points
    unknown = {"was": 0, "cluster": 0, "second": min(1, len(points) - 1)}
    state = vectors.select("vec_id", "vector", *[F.lit(v).alias(c) for c, v in unknown.items()], F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"), F.lit(0).cast("long").alias("distance"))
    moved, path = np.zeros(len(points)), None
    totals = np.zeros((len(points), points.shape[1] + 1), dtype=object)  # whole numbers of any size
    for nth in range(rounds + 1):
        state, next_path = stored(_assigned(state, Centroids(points, moved), nth == rounds), "clusters")
        if path:
            discard(spark, path)
        path = next_path
        if nth == rounds:
            break
        for (cluster, place), change in _change_of_sums(state, everyone=nth == 0).items():
            totals[cluster, place] += change
        means = np.array([[s // n for s in sums] if n else own for (n, *sums), own in zip(totals.tolist(), points.tolist())], np.int64)
        points, moved = means, np.sqrt(_squared(means, points))
    return state.select("vec_id", "cluster", "distance"), points


def embedding_clusters(spark: SparkSession, folder: str, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """A folder's embeddings in clusters, with each cluster's and the total squared distance.

    The first centroids are the vectors whose ids, hashed with ``seed``, come first."""
    rows = table(spark, folder, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.where(usable(rows["embedding"]) & (F.size("embedding") == dimensions)).select("vec_id", whole.alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = [r["vector"] for r in vectors.orderBy(drawn, "vector").limit(clusters).collect()]
    found, points = cluster_vectors(vectors, starts, rounds)
    names = [(i, ",".join(map(str, p))) for i, p in enumerate(points.tolist())]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # a row per cluster
    digests = spark.createDataFrame(names, "cluster int, centroid string").select("cluster", F.sha2("centroid", 256).alias("centroid_sha256"))
    return found.join(F.broadcast(sums.join(digests, "cluster")), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
