"""Scoring texts with a smoothed word n-gram model, a weighted automaton with failure arcs.

The model reads a text as its lower-cased words and an end mark. Its states are
the words and word pairs of the training texts. A state has an arc for every word
that ever followed it there; for any other word its failure arc leads to the state
that remembers one word less, and at last to one without memory, whose arcs are the
words' own frequencies (with add-one-half smoothing). The failure arc of a state
seen n times counts as much as ``shorter(n)`` sightings: the more often a state was
seen, the more words are still to come after it, though ever fewer for each sighting.
So the chances after every state add up to one.

The automaton grows with the corpus and is never in one place. Texts are dealt into
blocks of a bounded size. Each block asks for the counts of its own distinct
n-grams; the questions are grouped by parts of the n-grams' hashes, where the counts
of all blocks are added up, and the sums go back. A block then holds every state and
arc that its texts can reach, and reads them from left to right. However common an
n-gram is, a block asks for it once, so no group gets more of it than there are blocks.

The sum over the words' frequencies alone comes with it as a baseline. In both,
all words that training has not seen count as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import ascii_lower, saved, table
from loanbook.llm.language import held_out

#: A failure arc's weight after one sighting, for states of one word and of two, and how it grows with more.
SHORTER = (10.0, 1.0)
GROWTH = 0.7
#: A block ends after so many bytes of text; a group of questions has about so many n-grams.
BLOCK_BYTES = 4 << 20
GROUP_KEYS = 1_000_000
#: Bits of its hash by which n-grams of two words or more are told apart within a group: one in some million
#: shares its count with another. Words are told apart by all 64, so that their counts are exact.
GROUP_BITS = 40
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))  # a line feed can't occur within a word
TURN = np.uint64(0x9E3779B97F4A7C15)  # an odd number, so that the order of words matters

BLOCKS = "doc_id array<long>, learned array<boolean>, n_tokens array<int>, words binary, hashes binary"
QUESTIONS = "block long, part long, size int, hashes binary, n binary"
ANSWERS = "block long, part long, size int, n binary, total long, distinct long"
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Words(NamedTuple):
    """The words of some texts: distinct ones' hashes, each word's place among them, words per text."""

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def words_of(lowered: pa.Array) -> Words:
    split = pc.ascii_split_whitespace(lowered)
    # Splitting leaves an empty word where a text begins or ends with white space.
    flat, owner = split.flatten(), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    real = pc.greater(pc.binary_length(flat), 0)
    distinct = flat.filter(real).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in pc.cast(distinct.dictionary, pa.binary()).to_pylist()], np.uint64).view(np.int64)
    counts = np.bincount(owner[real.to_numpy(zero_copy_only=False)], minlength=len(lowered))
    return Words(hashes, distinct.indices.to_numpy(zero_copy_only=False), counts)


def lowered(docs: DataFrame) -> Column:
    return F.coalesce(ascii_lower(docs["text"]), F.lit("")).alias("text")


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed by the weight of their bytes: low ones look random, high ones are mostly zero.

    Each weight goes by itself, after a list of the lengths; together they would share one code that suits none."""
    codec = pa.Codec("zstd", compression_level=9)
    weights = [codec.compress(w.tobytes(), asbytes=True) if w.any() else b"" for w in numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T]
    return b"".join([np.array([len(w) for w in weights], "<u4").tobytes(), *weights])


def unpacked(data: bytes, count: int) -> np.ndarray:
    edges = 32 + np.cumsum([0, *np.frombuffer(data, "<u4", 8)])
    weights = [np.frombuffer(pa.decompress(data[a:b], count, codec="zstd", asbytes=True), np.uint8) if b > a else np.zeros(count, np.uint8) for a, b in zip(edges, edges[1:])]
    return np.stack(weights, axis=1).view("<u8").ravel()


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts, as places of their words among the block's distinct ones.

    An end mark closes each text; its place comes after those of all words."""
    for whole in batches:
        parts = np.cumsum(pc.binary_length(whole.column("text")).to_numpy(zero_copy_only=False).astype(np.int64)) // BLOCK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), whole.num_rows]
        for start, end in zip(edges, edges[1:]):
            batch = whole.slice(start, end - start)
            if batch.num_rows:
                found = words_of(batch.column("text"))
                sizes = found.counts + 1
                words = np.full(int(sizes.sum()), len(found.hashes), np.int64)
                inner = np.ones(len(words), bool)
                inner[np.cumsum(sizes) - 1] = False
                words[inner] = found.codes
                row = [batch.column("doc_id").to_pylist(), batch.column("learned").to_pylist(), sizes, packed(words), np.append(found.hashes.view(np.uint64), END).tobytes()]
                kinds = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(row, kinds)], ["doc_id", "learned", "n_tokens", "words", "hashes"])


class Grams(NamedTuple):
    """Distinct n-grams of a block by rising hash, how often its training texts hold each, and
    for each length the place of the n-gram that ends at each word (-1 where there is none)."""

    hashes: np.ndarray
    n: np.ndarray
    places: list[np.ndarray]


class Block:
    """The texts of one row that ``encode`` made."""

    def __init__(self, row: dict):
        self.sizes = np.array(row["n_tokens"], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.words = unpacked(row["words"], int(self.sizes.sum())).astype(np.int64)
        self.learned = np.repeat(np.array(row["learned"], bool), self.sizes)
        self.hashes = np.frombuffer(row["hashes"], np.uint64)

    def single(self) -> Grams:
        order = np.argsort(self.hashes)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return Grams(self.hashes[order], np.bincount(place[self.words[self.learned]], minlength=len(order)), [place[self.words]])

    def phrases(self) -> Grams:
        """All n-grams from two words up to one more than a state remembers."""
        own = self.hashes[self.words]
        longer, present = own, np.ones(len(own), bool)
        keys, there = [], []
        for length in range(2, 2 + len(SHORTER)):
            before, present = np.roll(longer, 1), np.roll(present, 1)
            before[self.first] = END  # an end mark also leads a text in, but nothing comes before that
            present[self.first] = length == 2
            longer = before * TURN + own
            keys.append(longer[present])
            there.append(present)
        distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(places[np.concatenate([self.learned[p] for p in there])], minlength=len(distinct))
        ends = np.full((len(there), len(own)), -1)
        ends[np.array(there)] = places
        return Grams(distinct, n, list(ends))


def gram_counts(blocks: DataFrame, find: Callable[[Block], Grams], groups: int, bits: int) -> DataFrame:
    """How often all training texts hold each n-gram that ``find`` gives for a block.

    A block asks each of the ``groups`` in one row, and gets back in the same order how
    often the other blocks hold its n-grams: mostly never, which takes the least room. ``total`` and ``distinct`` count a group's n-grams, in one of its rows."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                grams = find(Block(row))
                part = (grams.hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
                edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
                short = grams.hashes >> np.uint64(64 - bits)
                rows = [(row["block"], int(part[a]), b - a, packed(np.diff(short[a:b], prepend=np.uint64(0))), packed(grams.n[a:b])) for a, b in zip(edges, edges[1:])]
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["block", "part", "size", "hashes", "n"])

    def answer(asked: pa.Table) -> pa.Table:
        sizes = asked["size"].to_pylist()
        hashes = np.concatenate([np.cumsum(unpacked(h.as_py(), size)) for h, size in zip(asked["hashes"], sizes)])
        n = np.concatenate([unpacked(h.as_py(), size) for h, size in zip(asked["n"], sizes)])
        distinct, places = np.unique(hashes, return_inverse=True)
        sums = np.bincount(places, n, len(distinct)).astype(np.int64)
        back = [packed(part) for part in np.split(sums[places] - n.astype(np.int64), np.cumsum(sizes)[:-1])]
        once = np.zeros((2, len(sizes)), np.int64)
        once[:, 0] = sums.sum(), np.count_nonzero(sums)
        return pa.table({**{c: asked[c] for c in ("block", "part", "size")}, "n": pa.array(back, pa.binary()), "total": once[0], "distinct": once[1]})

    return blocks.mapInArrow(ask, QUESTIONS).groupBy("part").applyInArrow(answer, ANSWERS)


def shorter(seen: np.ndarray, once: float) -> np.ndarray:
    """How many sightings the failure arc counts as, for states seen so often."""
    return np.where(seen > 0, once * np.maximum(seen, 1.0) ** GROWTH, 1.0)


def follow(block: Block, found: list[Grams], sums: list[np.ndarray], total: int, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reads a block's texts from left to right: for each word how often training holds it,
    its chance by frequency alone and its chance in the state that the words before lead to.

    ``sums`` are the counts of the n-grams ``found`` in the block. Where a state was never seen, it
    has no arcs and its failure arc costs nothing."""
    ends = [np.where(places >= 0, n[places], 0) for grams, n in zip(found, sums) for places in grams.places]
    start = sums[0][found[0].hashes == END][0]
    base = chance = (ends[0] + 0.5) / (total + 0.5 * (distinct + 1))
    for once, state, arcs, at_start in zip(SHORTER, ends, ends[1:], (start, *[0] * len(SHORTER))):
        carried = np.roll(state, 1)
        carried[block.first] = at_start
        failure = shorter(carried, once)
        chance = (arcs + failure * chance) / (carried + failure)
    return ends[0], base, chance


def score_documents(docs: DataFrame, learned: Column) -> DataFrame:
    """All of ``docs`` scored by a model of those for which ``learned`` is true.

    ``docs`` has doc_id and text. Returns doc_id, n_tokens (words and one end),
    n_known (those that occur in training), train_tokens, base_score (by word
    frequencies) and score (by the automaton), both log10 probabilities. Null
    texts count as empty ones, which hold the end only. Repeated rows are scored
    each on its own; other columns are ignored. Without training texts every word
    is the unknown one, and certain.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learned, F.lit(False)).alias("learned"), lowered(docs))
    blocks = saved(texts.mapInArrow(encode, BLOCKS).withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    tokens = blocks.agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    groups = 1 + tokens * len(SHORTER) // GROUP_KEYS
    single = saved(gram_counts(blocks, Block.single, 1 + groups // 32, 64), "word-counts")
    phrases = gram_counts(blocks, Block.phrases, groups, min(64, GROUP_BITS + groups.bit_length()))
    total, distinct = single.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    answers = single.withColumn("longer", F.lit(False)).unionByName(phrases.withColumn("longer", F.lit(True))).drop("total", "distinct")

    def score(rows: pa.Table, answered: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        block = Block(row)
        parts = sorted(answered.to_pylist(), key=lambda a: a["part"])
        grams = [block.single(), block.phrases()]
        others = [np.concatenate([unpacked(a["n"], a["size"]).astype(np.int64) for a in parts if a["longer"] == longer]) for longer in (False, True)]
        seen, base, chance = follow(block, grams, [own.n + n for own, n in zip(grams, others)], total, distinct)
        whole = lambda values: np.add.reduceat(values, block.first)
        found = [block.sizes, whole((seen > 0).astype(np.int64)), np.full(len(block.sizes), total), whole(np.log10(base)), whole(np.log10(chance))]
        names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table({"doc_id": pa.array(row["doc_id"], pa.int64())} | dict(zip(names, found)))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability by a model of four fifths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return score_documents(docs, ~held_out(5, 1)).withColumn("held_out", held_out(5, 1))
