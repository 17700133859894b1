"""From raw documents to packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet before the next one reads it. All but the last return the
columns that they were given, whatever further ones the table has.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import language, line_dedup, mixing, packing, similar_texts
from loanbook.llm.common import saved, table

LEAST_SCORE = 0.5  # one language is likelier than all others together
OWN_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
CARRIED = "carried_columns"
# Texts go to Python a few megabytes at a time, which keeps executors and their Python workers small.
SMALL_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Carry further columns through a stage as one, so that their names can't meet names used within."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = [c for c in docs.columns if c not in OWN_COLUMNS]
        if not others:
            return stage(spark, docs, folder)
        carried = F.struct(*[docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(others)]).alias(CARRIED)
        kept = stage(spark, docs.select(*[c for c in docs.columns if c in OWN_COLUMNS], carried), folder)
        return kept.select(*[F.col(c) if c in OWN_COLUMNS else F.col(CARRIED)[f"c{others.index(c)}"].alias(c) for c in docs.columns])

    return run_stage


@keeps_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told with a probability of ``LEAST_SCORE``.

    Texts that are null or have no letter go. Where no document has a label to
    learn from, all others stay."""
    spark.conf.set(*SMALL_BATCHES)
    reader = language.train_reader(docs.select("doc_id", "text", "lang"))
    if reader is None:
        return docs.where(language.has_letter(docs["text"]))
    labelled = language.label_languages(docs, reader)
    return labelled.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select(docs.columns)


@keeps_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without runs of lines that an earlier one holds; those left empty go."""
    kept = line_dedup.drop_repeated_lines(docs).where((F.size("deleted_lines") == 0) | (F.length(F.btrim("text")) > 0))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@keeps_columns
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near-identical ones."""
    spark.conf.set(*SMALL_BATCHES)
    first = similar_texts.similar_documents(docs).where("is_first").select("doc_key")
    keyed = docs.select("*", similar_texts.document_key(docs).alias("doc_key"))
    return keyed.join(first, "doc_key").dropDuplicates(["doc_key"]).select(docs.columns)


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target proportions; a document may come up to three times."""
    return mixing.take_mix(mixing.mix_sources(docs, weights=(1, 2, 3)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096."""
    spark.conf.set(*SMALL_BATCHES)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("similar", keep_one_of_similar),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"stage-{name}")
    return docs
