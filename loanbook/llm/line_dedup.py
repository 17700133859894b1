"""Deleting lines, alone or in runs, that an earlier document already holds.

Lines are compared by hash. A *gram* is a line with as many of its successors
as it takes to reach 20 words. Of all grams that begin within 30 words, the one
with the least hash is a fingerprint (winnowing): any run of 50 words or more
that two documents share thus has a fingerprint in common. Fingerprints are
joined with their first occurrence in the corpus; where there is an earlier one,
the match is extended line by line in both directions as long as each two
neighbouring lines have also been neighbours before, and the run is deleted.

Headers and footers are shorter and stand beside lines of a document's own. So a
line of ``LINE_WORDS`` words or more that at least ``SEVERAL`` documents hold is
a fingerprint by itself, and is deleted from all but the first. Shorter lines
are often equal by chance and go only as part of a run.

Only first occurrences are joined, never all pairs, so a line that a third of
all documents share costs as little as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.common import WORD, saved, table

GRAM_WORDS = 20
GUARANTEED_WORDS = 50
LINE_WORDS = 4
SEVERAL = 3


def document_key(docs: DataFrame):
    """Rows with equal doc_id and text share a key and are treated alike."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line that has words: doc_id, doc_key, line (from 0), hash, words.

    Case and outer white space don't count for the hash."""
    return (
        docs.select("doc_id", document_key(docs).alias("doc_key"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .select("doc_id", "doc_key", "line", F.xxhash64(F.lower(F.btrim("content", F.lit(" \t\r\x0b\x0c")))).alias("hash"), F.regexp_count("content", F.lit(WORD)).alias("words"))
        .where("words > 0")
    )


def fingerprints(lines: DataFrame) -> DataFrame:
    """``lines`` plus ``start`` (words before the line), ``pair`` (hash of the line and
    the one before, null for the first), ``gram`` (null unless it is a fingerprint),
    ``alone`` (the hash, null if the line or its text is too short to be judged by
    itself) and ``turn`` (1 for the first such line of its document)."""
    own = Window.partitionBy("doc_key")
    in_turn = own.orderBy("line")
    by_start = own.orderBy("start")
    gram = F.xxhash64(F.collect_list("hash").over(by_start.rangeBetween(0, GRAM_WORDS - 1)))
    least = F.min(F.struct("gram", "start")).over(by_start.rangeBetween(0, GUARANTEED_WORDS - GRAM_WORDS - 1))
    chosen = F.collect_set("least.start").over(by_start.rangeBetween(GRAM_WORDS - GUARANTEED_WORDS + 1, 0))
    return (
        lines.dropDuplicates(["doc_key", "line"])
        .withColumn("start", F.sum("words").over(in_turn) - F.col("words"))
        .withColumn("pair", F.xxhash64(F.lag("hash").over(in_turn), F.col("hash"), F.lit(2)))
        .withColumn("pair", F.when(F.col("start") > 0, F.col("pair")))
        .withColumn("alone", F.when((F.col("words") >= LINE_WORDS) & (F.sum("words").over(own) >= GRAM_WORDS), F.col("hash")))
        .withColumn("turn", F.row_number().over(Window.partitionBy("doc_key", "hash").orderBy("line")))
        .withColumn("whole", F.sum("words").over(own) - F.col("start") >= GRAM_WORDS)
        .withColumn("gram", F.when(F.col("whole"), gram))
        .withColumn("least", F.when(F.col("whole"), least))
        .withColumn("gram", F.when(F.array_contains(chosen, F.col("start")), F.col("gram")))
        .select("doc_id", "doc_key", "line", "start", "pair", "gram", "alone", "turn")
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to delete: doc_key and ``lines``, an array of line numbers.

    Of equal runs or lines the one in the document of the smallest doc_id stays (null
    first), and within a document the first."""
    marked = saved(fingerprints(document_lines(docs)), "line-marks")
    place = F.struct("doc_id", "doc_key", "line")
    common = saved(marked.where("alone is not null and turn = 1").groupBy("alone").count().where(F.col("count") >= SEVERAL).select("alone"), "common-lines")
    probe = lambda kind, key: F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key"))
    probes = marked.select("doc_key", "line", place.alias("place"), F.explode(F.array(probe("gram", "gram"), probe("pair", "pair"))).alias("p"))
    probes = probes.unionByName(marked.join(common, "alone").select("doc_key", "line", place.alias("place"), probe("line", "alone").alias("p")))
    probes = probes.select("doc_key", "line", "place", "p.*").where("key is not null")
    first = probes.groupBy("key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "first")
    seen = (
        probes.join(first, "key")
        .where(F.col("place") > F.col("first"))
        .groupBy("doc_key", "line")
        .agg(*[F.bool_or(F.col("kind") == kind).alias(f"{kind}_seen") for kind in ("gram", "pair", "line")])
    )
    in_turn = Window.partitionBy("doc_key").orderBy("line")
    reach = F.max(F.when(F.col("gram_seen"), F.col("start") + GRAM_WORDS)).over(in_turn)
    return (
        marked.select("doc_key", "line", "start")
        .join(seen, ["doc_key", "line"], "left")
        .withColumn("matched", F.coalesce(F.col("start") < reach, F.lit(False)))
        .withColumn("run", F.sum(F.when(F.coalesce("pair_seen", F.lit(False)), 0).otherwise(1)).over(in_turn))
        .withColumn("repeated", F.bool_or("matched").over(Window.partitionBy("doc_key", "run")))
        .where("repeated or line_seen")
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines in ``text``, and ``deleted_lines``, their line numbers.

    Every row stays, even if no line of it does (its text is then empty). Null
    texts stay null, texts under 20 words are never touched, repeated rows are
    treated alike, and further columns pass through."""
    repeated = repeated_lines(docs).withColumnRenamed("doc_key", "_key").withColumnRenamed("lines", "_lines")
    lines = F.split(docs["text"], "\n")
    gone = F.map_from_arrays(F.col("_lines"), F.col("_lines"))
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.map_contains_key(gone, i)), "\n")
    text = F.when(F.col("_lines").isNull(), docs["text"]).otherwise(kept)
    joined = docs.join(repeated, document_key(docs) == F.col("_key"), "left")
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns], F.coalesce("_lines", F.array().cast("array<int>")).alias("deleted_lines"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines and runs of lines that an earlier one holds."""
    return drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
