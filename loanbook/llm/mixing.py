"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to
``max_repeats`` times. A document's finish time is the number of words its
source has sent once the document is through, divided by the source's target.
Documents leave all queues in order of finish time until the mix holds its
budget of words, so every source comes within about a document of its target.

Because each queue is cut once per pass over its documents, the outcome is a
few hash bounds per source. Only document sizes and hashes are ever shuffled;
texts are read where they lie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.common import WORD, saved, table

ROWS_PER_SLICE = 2048
#: Up to so many sources, a few MB, their bounds are sent to all tasks; more are joined by shuffling.
BROADCAST_SOURCES = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``n_docs``, ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn, repeating.
    Together they get ``share`` of all words. No target exceeds ``max_repeats``
    times its source; what that leaves over goes to the others by weight.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # A source is full once every unit of weight is worth fill_at words.
    by_fill = Window.orderBy("fill_at", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
        .withColumn("place", (F.row_number().over(by_name) - 1) % len(weights) + 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place")))
        .withColumn("most", F.col("source_size") * float(max_repeats))
        .withColumn("fill_at", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("unit", F.col("left") / F.sum("weight").over(onwards))
        # Filling a source raises what a unit is worth to the rest, until the next one has room to spare.
        .withColumn("unit", F.max("unit").over(everything))
        .withColumn("target", F.least(F.col("most"), F.col("unit") * F.col("weight")))
        .select("source", "source_size", "n_docs", "target")
    )


def mix_bounds(docs: DataFrame, weights: Sequence[float], share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Per source its size, its target and, for each pass over its documents, the
    greatest shuffle key that the mix takes (null: none)."""
    sizes = saved(docs.select("source", size_of("text"), shuffle_key(docs)), "mix-sizes")
    targets = saved(source_targets(sizes, weights, share, max_repeats), "mix-targets")
    budget, n_docs = targets.agg(F.sum("source_size") * F.lit(float(share)), F.sum("n_docs")).first()

    # Running sums per source in two steps, so that no task holds a whole source.
    keyed = _with_source(sizes, targets.where("target > 0")).withColumn(
        "slice", F.floor(F.col("shuffle_key") / F.lit(2.0**63) * F.ceil(F.col("n_docs") / ROWS_PER_SLICE))
    )
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy("source", "slice")
        .agg(F.sum("size").alias("slice_size"))
        .select(F.col("source").alias("s"), F.col("slice").alias("b"), F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("sent_before"))
    )
    within = Window.partitionBy("source", "slice").orderBy("shuffle_key")  # equal keys share one position
    copies = (
        keyed.join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("b")))
        .withColumn("sent", F.col("sent_before") + F.sum("size").over(within))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("finish", (F.col("sent") + F.col("pass") * F.col("source_size")) / F.col("target"))
        .where(F.col("finish") - F.col("size") / F.col("target") < 1)  # later ones can't be needed
        .select("source", "pass", "shuffle_key", "size", "finish")
    )
    copies = saved(copies, "mix-queue")
    cutoff = _cutoff(copies, budget or 0.0, max(1, (n_docs or 0) // ROWS_PER_SLICE))
    bounds = copies.where(F.col("finish") <= cutoff).groupBy("source").agg(
        *[F.max(F.when(F.col("pass") == i, F.col("shuffle_key"))).alias(f"bound_{i}") for i in range(max_repeats)]
    )
    return targets.join(bounds.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "n_docs")


def _cutoff(copies: DataFrame, budget: float, slots: int) -> float:
    """The last finish time up to which all copies together stay within the budget.

    Finish times are dealt into ranges; only the range in which the budget runs
    out is looked at copy by copy."""
    ranged = copies.withColumn("slot", F.floor(F.least(F.col("finish"), F.lit(1.0)) * slots))
    totals = ranged.groupBy("slot").agg(F.sum("size").alias("size"))
    running = totals.withColumn("total", F.sum("size").over(Window.orderBy("slot")))
    full = running.where(F.col("total") > budget).orderBy("slot").first()
    if full is None:
        return float("inf")
    last = (
        ranged.where(F.col("slot") == full.slot)
        .groupBy("finish")
        .agg(F.sum("size").alias("size"))
        .withColumn("total", F.sum("size").over(Window.orderBy("finish")) + (full.total - full.size))
        .where(F.col("total") <= budget)
        .agg(F.max("finish"))
        .first()[0]
    )
    # Without a whole copy in that range, everything before the range stays.
    return last if last is not None else float(full.slot) / slots - 1e-12


def size_of(text: str):
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")


def shuffle_key(docs: DataFrame):
    """A non-negative hash of the row's key and text that sets its place in the queue."""
    return F.shiftrightunsigned(F.xxhash64(docs["doc_id"], docs["text"]), 1).alias("shuffle_key")


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    named = per_source.withColumnRenamed("source", "_source")
    return rows.join(named, rows["source"].eqNullSafe(named["_source"])).drop("_source")


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """``docs`` with a struct column ``mix`` of size, source_size, target and copies.

    ``copies`` says how often the mix takes the document, 0 to ``max_repeats``.
    Null sources form a source of their own, null and empty texts have size 0,
    repeated rows are taken or left together, and an empty table gives an empty
    result. Any further columns pass through.
    """
    bounds = saved(mix_bounds(docs, weights, share, max_repeats), "mix-bounds")
    per_source = bounds.select(F.col("source").alias("_source"), F.struct(*[c for c in bounds.columns if c != "source"]).alias("_bounds"))
    if bounds.count() <= BROADCAST_SOURCES:
        per_source = F.broadcast(per_source)  # texts then stay where they are
    key = shuffle_key(docs)
    copies = sum((F.coalesce(key <= F.col(f"_bounds.bound_{i}"), F.lit(False)).cast("int") for i in range(max_repeats)), F.lit(0))
    mix = F.struct(size_of("text"), F.col("_bounds.source_size"), F.col("_bounds.target"), copies.alias("copies"))
    return docs.join(per_source, docs["source"].eqNullSafe(F.col("_source")), "left").select(*[docs[c] for c in docs.columns], mix.alias("mix"))


def take_mix(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it was taken, without ``mix``."""
    return mixed.where("mix.copies > 0").withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).drop("mix")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    mixed = mix_sources(table(spark, folder, "documents"), weights=(1, 2, 3))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
