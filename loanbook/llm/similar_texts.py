"""Linking near-identical texts by the Jaccard similarity of their word shingles.

Documents of equal shingle sets are one to begin with. The others are put into
groups of similar documents by min-hash, and a matrix of tokens (shingles) and
groups records which tokens a group's documents hold together. A document can
only be similar to some member of a group if enough of its tokens are in the
group's union; only such groups are opened, and their members compared exactly.

With all shingles in one global order, rare ones first, two similar documents
share at least k tokens among the first n - ceil(t * n) + k of each one's n. So
the matrix holds only those, with k a twentieth of n, and a document qualifies
for a group if enough of its own first tokens are in the union. That test loses
no link; how well groups and order are chosen only decides how much there is to
compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.common import saved, table
from loanbook.llm.components import connected
from loanbook.llm.language_model import lowered, words_of

DOCS_AT_ONCE = 1024
BANDS, HASHES_PER_BAND = 8, 3
#: Shingles known to be frequent come last in the order; so many are told to the tasks.
FREQUENT_SHINGLES = 1_000_000
MEMBERS_PER_BLOCK = 2048
QUERIES_PER_SLICE = 4096
#: Up to so many rows of a few numbers are sent to all tasks, so that texts stay in place.
BROADCAST_ROWS = 200_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers of 64 bits, scrambled one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``size`` words of each text, as hashes in ascending
    order one text after the other, and how many each text has.

    A text of fewer words is one shingle as a whole; one without words has none."""
    words = words_of(texts)
    hashes = words.hashes.view(np.uint64)[words.codes]
    counts = words.counts.astype(np.int64)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), runs)
    first = np.repeat(np.cumsum(counts) - counts, runs) + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    shingles = np.zeros(len(owner), np.uint64)
    for i in range(size):
        shingles = mixed(shingles + np.where(i < counts[owner], padded[first + i], 0).astype(np.uint64) + np.uint64(i + 1))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(counts))


def small(frame: DataFrame) -> DataFrame:
    """``frame`` with the hint to send it to all tasks if it has few rows."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def document_key(docs: DataFrame):
    """Rows with equal doc_id and text share a key and are treated alike."""
    return F.xxhash64(docs["doc_id"], docs["text"]).alias("doc_key")


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Shingles that several documents of one batch hold, the most frequent last."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2 * DOCS_AT_ONCE):
                shingles, n = np.unique(shingle_sets(whole.column("text").slice(at, 2 * DOCS_AT_ONCE), size)[0], return_counts=True)
                often = n > 1
                yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    counted = docs.select(lowered(docs)).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toPandas()
    return found["shingle"].to_numpy(np.int64).view(np.uint64)[::-1].copy()


def sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: doc_id, doc_key, n_shingles, ``same`` (equal for equal sets),
    ``bands`` (min-hash keys) and ``first`` (its first tokens in the global order)."""
    frequent = frequent_shingles(docs, size)
    by_value = np.argsort(frequent)
    told = docs.sparkSession.sparkContext.broadcast((frequent[by_value], by_value.astype(np.uint64)))
    factors = np.random.default_rng(3).integers(0, 2**63, BANDS * HASHES_PER_BAND, np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, ranks = told.value
        for whole in batches:
            for at in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(at, DOCS_AT_ONCE)
                shingles, n = shingle_sets(batch.column("text"), size)
                full = np.flatnonzero(n)
                starts = (np.cumsum(n) - n)[full]
                over = lambda f, x: f.reduceat(x, starts) if len(starts) else np.empty(0, np.uint64)
                same, bands = np.zeros((len(n), 2), np.uint64), np.zeros((len(n), BANDS), np.uint64)
                same[full] = np.stack([over(np.add, mixed(shingles)), over(np.bitwise_xor, mixed(shingles + np.uint64(9)))], axis=1)
                for i, factor in enumerate(factors):
                    bands[full, i // HASHES_PER_BAND] = mixed(bands[full, i // HASHES_PER_BAND] + over(np.minimum, mixed(shingles * factor)) + np.uint64(i))
                order = shingles >> np.uint64(1)
                if len(values):
                    place = np.searchsorted(values, shingles).clip(0, len(values) - 1)
                    order = np.where(values[place] == shingles, np.uint64(1 << 63) + ranks[place], order)
                taken = np.minimum(n, n - (percent * n + 99) // 100 + (n + 19) // 20)
                parts = [shingles[s : s + m][np.argpartition(order[s : s + m], k - 1)[:k]] for s, m, k in zip(starts.tolist(), n[full].tolist(), taken[full].tolist())]
                lists = lambda m: pa.FixedSizeListArray.from_arrays(pa.array(m.view(np.int64).reshape(-1)), m.shape[1]).cast(pa.list_(pa.int64()))
                edges = np.concatenate([[0], np.cumsum(np.where(n > 0, taken, 0))])
                first = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)))
                columns = [batch.column("doc_id"), batch.column("doc_key"), pa.array(n.astype(np.int64)), lists(same), lists(bands), first]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "doc_key", "n_shingles", "same", "bands", "first"])

    schema = "doc_id long, doc_key long, n_shingles long, same array<long>, bands array<long>, first array<long>"
    return docs.select("doc_id", document_key(docs), lowered(docs)).mapInArrow(sketch, schema)


def grouped(distinct: DataFrame) -> DataFrame:
    """The ``block`` of its group that each row of ``distinct`` (row, bands) belongs to.

    Documents that share a band come together, and so do those they share others
    with. A large group has several blocks of bounded size."""
    keyed = distinct.select("row", F.posexplode("bands").alias("band", "value"), F.col("row").alias("label"))
    for _ in range(2):
        least = keyed.groupBy("band", "value").agg(F.min("label").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        labels = keyed.join(least, ["band", "value"]).groupBy("row").agg(F.min("least").alias("least"))
        keyed = saved(keyed.join(labels, "row", "left").select("row", "band", "value", F.coalesce("least", "label").alias("label")), "labels")
    labels = keyed.where("band = 0").select("row", "label")
    sizes = labels.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_PER_BLOCK).alias("blocks"))
    part = F.xxhash64("label", F.pmod(F.xxhash64("row"), F.col("blocks")))
    return labels.join(sizes, "label").select("row", F.when(F.col("blocks") == 1, F.col("label")).otherwise(part).alias("block"))


def openings(distinct: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Which document has to be compared with which block: row, block."""
    # A similar document has at least percent of n shingles, and shares a twentieth of the smaller set.
    needed = F.ceil(F.ceil(F.col("n_shingles") * percent / 100) / 20)
    tokens = distinct.select("row", F.explode("first").alias("token")).join(groups, "row")
    same = Window.partitionBy("token")
    shared = tokens.withColumn("low", F.min("block").over(same)).withColumn("high", F.max("block").over(same))
    shared = saved(shared.where("low < high").select("token", "row", "block"), "shared-tokens")
    unions = shared.select("token", F.col("block").alias("other")).distinct()
    # Either document of a link may open the other's group; the one in the higher block does.
    overlaps = shared.join(unions, "token").where("other < block").groupBy("row", "other").agg(F.count(F.lit(1)).alias("n"))
    across = overlaps.join(distinct.select("row", needed.alias("needed")), "row").where("n >= needed").select("row", F.col("other").alias("block"))
    within = groups.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where("n > 1").join(groups, "block").select("row", "block")
    return within.unionByName(across)


def linked(sets: dict[int, np.ndarray], members: list[int], queries: list[int], percent: int) -> list[tuple[int, int]]:
    """Pairs of a query and a member whose sets are similar enough.

    An index from shingle to members counts all of a query's overlaps at once."""
    sizes = np.array([len(sets[m]) for m in members])
    shingles = np.concatenate([sets[m] for m in members])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], np.repeat(np.arange(len(members)), sizes)[order]
    found = []
    for q in queries:
        own = sets[q]
        low, high = np.searchsorted(shingles, own, "left"), np.searchsorted(shingles, own, "right")
        n = high - low
        hits = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(owner[hits], minlength=len(members))
        similar = np.flatnonzero(100 * shared >= percent * (len(own) + sizes - shared))
        found += [(q, members[i]) for i in similar.tolist() if members[i] != q]
    return found


def similar_pairs(docs: DataFrame, distinct: DataFrame, opened: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links found in the opened blocks, as many as it takes to connect them: a, b."""
    slices = opened.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / QUERIES_PER_SLICE).alias("slices"))
    asked = opened.join(slices, "block").select("row", "block", F.pmod(F.xxhash64("row"), F.col("slices")).alias("slice"), F.lit(True).alias("is_query"))
    held = groups.join(slices, "block").select("row", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"), F.lit(False).alias("is_query"))
    sent = asked.unionByName(held).groupBy("row", "block", "slice").agg(F.bool_or("is_query").alias("is_query"), F.bool_or(~F.col("is_query")).alias("is_member"))
    places = F.collect_list(F.struct("row", "block", "slice", "is_query", "is_member")).alias("places")
    sent = saved(sent.join(distinct.select("row", "doc_key"), "row").groupBy("doc_key").agg(places), "openings")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(at, DOCS_AT_ONCE)
                shingles, n = shingle_sets(batch.column("text"), size)
                ends = np.cumsum(n)
                column = pa.array([shingles[e - m : e].tobytes() for e, m in zip(ends.tolist(), n.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_key"), batch.column("places"), column], ["doc_key", "places", "shingles"])

    needed = docs.select(document_key(docs), lowered(docs)).join(small(sent), "doc_key")
    schema = "doc_key long, places array<struct<row: long, block: long, slice: long, is_query: boolean, is_member: boolean>>, shingles binary"
    ready = needed.mapInArrow(with_sets, schema).select("shingles", F.explode("places").alias("p")).select("shingles", "p.*")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links: list[tuple[int, int]] = []
        for _, block in rows.groupby(["block", "slice"], sort=False):
            sets = {k: np.frombuffer(s, np.uint64) for k, s in zip(block["row"], block["shingles"])}
            members, queries = (list(dict.fromkeys(block["row"][block[c]])) for c in ("is_member", "is_query"))
            if members and queries:
                links += spanning(linked(sets, members, queries, percent))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    volume = opened.count() // 512 + 1
    return ready.withColumn("task", F.pmod(F.xxhash64("block", "slice"), F.lit(volume))).groupBy("task").applyInPandas(compare, "a long, b long")


def spanning(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """As few of the links as still connect the same documents."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    kept = []
    for a, b in links:
        x, y = find(a), find(b)
        if x != y:
            root[x] = y
            kept.append((a, b))
    return kept


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The class of near-identical documents that each document is in.

    Two documents link when their sets of shingles of ``size`` words (A-Z in
    lower case) have a Jaccard similarity of ``percent`` or more; classes are
    what links connect. Returns doc_id, doc_key, n_shingles, component_id (the
    smallest doc_id of the class) and is_first (true for one doc_key of each
    class). Texts without words, null ones included, link with nothing. Rows of
    equal doc_id and text count as one; null ids come after all others. Needs
    doc_id and text; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    all_docs = saved(sketches(docs, size, percent).withColumn("row", F.monotonically_increasing_id()), "sketches")
    with_words = all_docs.where("n_shingles > 0")
    # Copies are left out from here on; the set's first row stands for them.
    sets = with_words.groupBy("same", "n_shingles").agg(F.min("row").alias("stands"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    copies = saved(with_words.select("row", "same", "n_shingles").join(sets, ["same", "n_shingles"]).where("row <> stands").select("row", "stands"), "copies")
    distinct = with_words.join(small(copies), "row", "left_anti")
    groups = saved(grouped(distinct), "groups")
    opened = saved(openings(distinct, groups, percent), "opened")
    roots = connected(saved(similar_pairs(docs, distinct, opened, groups, size, percent), "links"))
    placed = (
        all_docs.select("doc_id", "doc_key", "n_shingles", "row")
        .join(copies, "row", "left")
        .withColumn("node", F.coalesce("stands", "row"))
        .join(roots, "node", "left")
        .select("doc_id", "doc_key", "n_shingles", F.coalesce("root", "node").alias("class"))
        .dropDuplicates(["doc_key"])
    )
    placed = saved(placed, "classes")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")
    firsts = placed.groupBy("class").agg(F.min(order).alias("least"))
    return placed.join(firsts, "class").select("doc_id", "doc_key", "n_shingles", F.col("least.doc_id").alias("component_id"), (F.col("least.doc_key") == F.col("doc_key")).alias("is_first"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of texts that share 85% of their four-word shingles."""
    return similar_documents(table(spark, folder, "documents"), size=4, percent=85).select("doc_id", "n_shingles", "component_id")
