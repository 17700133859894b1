"""Finding test items in a training corpus, with a distributed positional index.

Documents are dealt into shards of bounded size. A shard's index lists, for
each of its words, the places where it stands; all lists are stored as one
table. To find a phrase, the search starts with the list of its rarest word,
moved by that word's place in the phrase, and keeps the places that the moved
lists of its other words hold too, rarer ones first. Most phrases end after
one or two short lists. Each shard is searched on its own, for all phrases.

With ``slack``, every word may stand that many words before or after its place,
counted from the rarest word: a phrase is then also found with words put in,
left out or in another order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import saved, table

SHARD_BYTES = 8 << 20
#: Test items are sent to the shards in blocks of about this size.
BLOCK_BYTES = 8 << 20
#: Places looked at together when one shard is searched.
PLACES_AT_ONCE = 2_000_000
WINDOW = 10

SPACE = ord(" ")
#: A-Z in lower case, other letters, digits and everything beyond ASCII as they are, the rest as a space.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else SPACE for b in range(256)], np.uint8)

INDEX = "shard long, word string, n int, places array<int>, doc_ids array<long>"
MATCHES = "shard long, place int, doc_id long, n_words long, spans array<struct<start:int,end:int>>, item_ids array<string>"


def folded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in turn, and before which of them each text begins (and the last ends).

    A null text has no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, edges, data = texts.buffers()
    edges = np.frombuffer(edges, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or edges[0] == edges[-1]:
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    letters = FOLDED[np.frombuffer(data, np.uint8)[edges[0] : edges[-1]]]
    edges = edges - edges[0]
    inside = letters != SPACE
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = edges[:-1][edges[:-1] < len(letters)]
    begins[firsts] = inside[firsts]  # a text's first word is its own, whatever stands before
    offsets = np.append(np.flatnonzero(begins[inside]), np.count_nonzero(inside)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters[inside])])
    return words, np.searchsorted(np.flatnonzero(begins), edges)


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def positional_index(docs: DataFrame) -> DataFrame:
    """The index of all texts: for each shard and word its places, counted in words from the shard's start.

    One row of each shard has no word; it holds the ``doc_ids`` in turn and where each text begins."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column("text")
            ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.append(np.unique(ends // SHARD_BYTES, return_index=True)[1], batch.num_rows)
            for start, end in zip(cuts[:-1], cuts[1:]):
                words, edges = folded_words(texts.slice(start, end - start))
                coded = words.dictionary_encode()
                codes = coded.indices.to_numpy()
                sizes = np.bincount(codes, minlength=len(coded.dictionary))
                places = np.concatenate([np.argsort(codes, kind="stable"), edges]).astype(np.int32)
                rows = len(sizes) + 1
                own = batch.column("doc_id").slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(rows, shard), pa.int64()),
                        pa.concat_arrays([coded.dictionary.cast(pa.string()), pa.array([None], pa.string())]),
                        pa.array(np.append(sizes, 0), pa.int32()),
                        _lists(pa.array(places), np.append(sizes, len(edges))),
                        _lists(own.cast(pa.int64()), np.append(np.zeros(rows - 1, int), len(own))),
                    ],
                    ["shard", "word", "n", "places", "doc_ids"],
                )
                shard += 1

    return docs.select("doc_id", "text").mapInArrow(index, INDEX)


@dataclass
class Phrases:
    """Distinct phrases; row i holds the words of phrase i, the rarest first, filled up with -1."""

    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray  # of each word within its phrase
    sizes: np.ndarray
    owners: list[list[str]]  # the items that have the phrase


def item_phrases(items: list[tuple[str, str]], window: int, counts: dict[str, int]) -> Phrases:
    """All runs of ``window`` words of ``(item id, text)`` pairs; a shorter text is one phrase.

    ``counts`` says how often each word stands in the corpus."""
    words, edges = folded_words(pa.array([text for _, text in items], pa.string()))
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    owners: dict[tuple, set[str]] = {}
    for (item, _), start, end in zip(items, edges[:-1], edges[1:]):
        own = tuple(codes[start:end].tolist())
        for at in range(max(1, len(own) - window + 1)) if own else ():
            owners.setdefault(own[at : at + window], set()).add(item)
    often = np.array([counts.get(w, 0) for w in coded.dictionary.to_pylist()], np.int64)
    longest = max(map(len, owners), default=1)
    table = np.full((len(owners), longest), -1, np.int64)
    offsets = np.zeros_like(table)
    for i, phrase in enumerate(owners):
        order = np.argsort(often[list(phrase)], kind="stable")
        table[i, : len(phrase)] = np.array(phrase)[order]
        offsets[i, : len(phrase)] = order
    return Phrases(coded.dictionary.cast(pa.string()), table, offsets, np.array([len(p) for p in owners], np.int64), [sorted(o) for o in owners.values()])


def _find(phrases: Phrases, codes: np.ndarray, places: np.ndarray, sizes: np.ndarray, edges: np.ndarray, slack: int) -> tuple[np.ndarray, ...]:
    """Phrase, text, start and end of every match in one shard.

    ``places`` holds the lists of the words ``codes`` in turn, ``edges`` where each text begins."""
    order = np.argsort(codes)
    begins = np.concatenate([[0], np.cumsum(sizes)])[:-1][order]
    codes, sizes = codes[order], sizes[order]
    count, first = np.zeros((2, len(phrases.vocabulary)), np.int64)
    count[codes] = sizes
    first[codes] = np.cumsum(sizes) - sizes
    span = lambda starts, n: np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum())
    places = places[span(begins, sizes)].astype(np.int64)
    keys = (np.repeat(codes, sizes) << 32) + places  # all lists as one, in order
    possible = np.flatnonzero(((phrases.words < 0) | (count[phrases.words] > 0)).all(axis=1))
    rarest = phrases.words[possible, 0]
    found = []
    for part in np.split(np.arange(len(possible)), np.flatnonzero(np.diff(np.cumsum(count[rarest]) // PLACES_AT_ONCE)) + 1):
        n = count[rarest[part]]
        phrase = np.repeat(possible[part], n)
        place = places[span(first[rarest[part]], n)]
        text = np.searchsorted(edges, place, side="right") - 1
        start = place - phrases.offsets[phrase, 0]
        for nth in range(1, phrases.words.shape[1]):
            word, wanted = phrases.words[phrase, nth], start + phrases.offsets[phrase, nth]
            low, high = np.maximum(wanted - slack, edges[text]), np.minimum(wanted + slack, edges[text + 1] - 1)
            at = np.minimum(np.searchsorted(keys, (word << 32) + low), len(keys) - 1)
            near = (keys[at] >= (word << 32) + low) & (keys[at] <= (word << 32) + high)
            kept = (word < 0) | ((low <= high) & near)
            phrase, start, text = phrase[kept], start[kept], text[kept]
        end = np.minimum(start + phrases.sizes[phrase] + slack, edges[text + 1])
        found.append((phrase, text, np.maximum(start - slack, edges[text]), end))
    return tuple(np.concatenate(c) for c in zip(*found))


def _runs(text: np.ndarray, start: np.ndarray, end: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """The places that the given stretches cover, as separate runs: text, start and end of each."""
    change = np.zeros(edges[-1] + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    covered = np.cumsum(change)[:-1] > 0
    begins = covered.copy()
    begins[1:] &= ~covered[:-1]
    firsts = edges[:-1][edges[:-1] < edges[-1]]
    begins[firsts] = covered[firsts]
    starts = np.flatnonzero(begins)
    sizes = np.add.reduceat(covered, starts, dtype=np.int64) if len(starts) else starts
    return np.searchsorted(edges, starts, side="right") - 1, starts, starts + sizes


def _searched(lists: DataFrame, phrases: Phrases, slack: int) -> DataFrame:
    """All texts of the shards with their matches."""
    return lists.groupBy("shard").applyInArrow(lambda shard: _search_shard(shard, phrases, slack), MATCHES)


def _search_shard(shard: pa.Table, phrases: Phrases, slack: int) -> pa.Table:
    """Every text of one shard with its matches."""
    is_docs = pc.is_null(shard.column("word"))
    texts = shard.filter(is_docs)
    edges = texts.column("places").combine_chunks().flatten().to_numpy().astype(np.int64)
    doc_ids = texts.column("doc_ids").combine_chunks().flatten()
    lists = shard.filter(pc.invert(is_docs))
    n = len(doc_ids)
    text = start = end = phrase = np.empty(0, np.int64)
    if lists.num_rows and len(phrases.sizes):
        codes = pc.index_in(lists.column("word").combine_chunks(), phrases.vocabulary).to_numpy().astype(np.int64)
        places = lists.column("places").combine_chunks()
        phrase, text, start, end = _find(phrases, codes, places.flatten().to_numpy(), pc.list_value_length(places).to_numpy(), edges, slack)
    run_text, run_start, run_end = _runs(text, start, end, edges)
    spans = pa.StructArray.from_arrays([pa.array(run_start - edges[run_text], pa.int32()), pa.array(run_end - edges[run_text], pa.int32())], ["start", "end"])
    items: list[set[str]] = [set() for _ in range(n)]
    for t, p in np.unique(np.column_stack([text, phrase]), axis=0).tolist():
        items[t].update(phrases.owners[p])
    return pa.Table.from_arrays(
        [
            pa.array(np.full(n, texts.column("shard")[0].as_py()), pa.int64()),
            pa.array(np.arange(n), pa.int32()),
            doc_ids,
            pa.array(np.diff(edges), pa.int64()),
            _lists(spans, np.bincount(run_text, minlength=n)),
            pa.array([sorted(i) for i in items], pa.list_(pa.string())),
        ],
        ["shard", "place", "doc_id", "n_words", "spans", "item_ids"],
    )


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Which stretches of each document stand in test items, and in which.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns do
    not matter. A document matches where ``window`` words in a row of an item
    occur in it; an item of fewer words must occur whole. Words are compared
    without case (A-Z) and without what stands between them.

    Returns a row per document row: doc_id; n_words; spans, the matching
    stretches as word numbers from 0, the end excluded, none touching another;
    item_ids, the items found, as text in order. Null and empty texts have no
    words and match nothing; rows with the same id are told apart. Without
    items nothing matches.
    """
    spark = docs.sparkSession
    index = saved(positional_index(docs), "positional-index")
    items = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        words = folded_words(pa.array([text for _, text in own], pa.string()))[0].unique().to_pylist()
        listed = F.broadcast(spark.createDataFrame([(w,) for w in [*words, None]], "word string"))  # bounded by the block
        lists = index.join(listed, index["word"].eqNullSafe(listed["word"]), "left_semi")
        counts = dict(map(tuple, lists.where("word is not null").groupBy("word").agg(F.sum("n")).collect()))
        found.append(_searched(lists, item_phrases(own, window, counts), slack))
    if blocks == 1:
        return found[0].select("doc_id", "n_words", "spans", "item_ids")
    together = found[0]
    for more in found[1:]:
        together = together.unionByName(more)
    joined = together.groupBy("shard", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    )
    return joined.select("doc_id", "n_words", _joined_spans(F.col("spans")).alias("spans"), "item_ids")


def _joined_spans(spans: F.Column) -> F.Column:
    """Spans in order, with those that overlap or touch made one."""
    kind = "array<struct<start:int,end:int>>"

    def add(done: F.Column, span: F.Column) -> F.Column:
        last = F.element_at(done, -1)
        longer = F.struct(last.start.alias("start"), F.greatest(last.end, span.end).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).end >= span.start), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(spans, F.array().cast(kind), add)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of a folder's documents stands in the table ``benchmark``."""
    found = find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + (span.end - span.start))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
