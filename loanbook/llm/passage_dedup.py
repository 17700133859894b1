"""Finding passages that an earlier document already holds, by hashing units of text.

Lines are cut further after punctuation, so that a passage is recognised even
where it was pasted into the middle of a paragraph. Units are compared by the
hash of their words in lower case. The occurrence in the document of the
smallest doc_id stays; later ones are reported with their place in the original
text, where units in a row add up to at least ``MIN_WORDS`` words. A few words
that two texts share by chance are thus left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.common import saved, table

CUT = re.compile(r"(?<=[.,;:!?\n])")
UNIT_WORDS = 4
MIN_WORDS = 20
ROWS_AT_ONCE = 200_000
NO_ID = (1 << 63) - 1  # stands for null, so that such rows come last


def units(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Hash, start, end and number of words of each unit; together they cover the text.

    A unit ends at punctuation after at least ``UNIT_WORDS`` words without any;
    so where units end depends on nothing but the words right before."""
    start = end = 0
    words: list[str] = []
    for part in CUT.split(text):
        own = part.lower().split()
        words += own
        end += len(part)
        if len(own) >= UNIT_WORDS or end == len(text):
            if words:
                yield xxhash.xxh3_64_intdigest(" ".join(words)) - (1 << 63), start, end, len(words)
            start, words = end, []


def text_units(docs: DataFrame) -> DataFrame:
    """All units: doc_id, digest, start, end, words, again (not the first in its document)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "digest", "start", "end", "words", "again"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
        rows: list[tuple] = []
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                seen: set[int] = set()
                key = doc_id.as_py()
                for digest, start, end, words in units(text.as_py() or ""):
                    rows.append((key, digest, start, end, words, digest in seen))
                    seen.add(digest)
                    if len(rows) >= ROWS_AT_ONCE:
                        yield flush()
                        rows = []
        if rows:
            yield flush()

    kept = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    return kept.mapInArrow(cut, "doc_id long, digest long, start int, end int, words int, again boolean")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every later occurrence of a passage: doc_id, start, length (in characters), words,
    and first_doc_id, the smallest id of a document that has part of it.

    Needs doc_id and text; other columns are ignored. Null and empty texts have
    no passages. Rows of the same doc_id count as one document, and so do all
    rows without one, which come last."""
    first = saved(
        text_units(docs).groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "first-units"
    )
    later = text_units(docs).join(first, "digest").where("again or doc_id > first").select("doc_id", "start", "end", "words", "first").distinct()
    in_turn = Window.partitionBy("doc_id").orderBy("start", "end")
    known = lambda c: F.nullif(F.col(c), F.lit(NO_ID))
    return (
        later.withColumn("begins", (F.col("start") != F.lag("end", 1, -1).over(in_turn)).cast("int"))
        .withColumn("run", F.sum("begins").over(in_turn))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"), F.min("first").alias("first"))
        .where(F.col("words") >= MIN_WORDS)
        .select(known("doc_id").alias("doc_id"), "start", (F.col("end") - F.col("start")).alias("length"), "words", known("first").alias("first_doc_id"))
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of a folder's documents that an earlier document holds."""
    return repeated_passages(table(spark, folder, "documents"))
