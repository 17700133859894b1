"""Best-fit packing of tokenised documents into training sequences.

Documents longer than a sequence are cut; every other piece stays whole. Pieces
are dealt at random into groups of bounded size and each group is packed by
best-fit decreasing: the longest piece first, each into the open sequence with
the least room that still holds it. A segment tree over the amounts of room
finds that sequence. A group leaves about one sequence partly filled, which is
little beside the thousands it fills.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import saved, table

PIECES_PER_GROUP = 16_384
VOCABULARY = "word_bpe_49k.json"
#: Ends each of several words that are encoded together; words that hold it are encoded alone.
SEPARATOR = "\x01"
WORDS_TOGETHER = 256
CACHED_WORDS = 400_000
SLICE_BYTES = 4 << 20

_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_UPPER = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_ALPHANUMERIC = np.isin(np.arange(256), [b for b in range(128) if chr(b).isalnum()])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Parts of the texts that can be encoded one by one, and the number of parts before each text's end.

    Texts are cut at white space, and before a stop or comma after a letter or
    digit of ASCII, where a tokenizer for words cuts anyway; so a word is the
    same with and without punctuation. A-Z become lower case unless a combining
    mark or a special token might depend on it.
    """
    texts = texts.cast(pa.large_binary())
    _, edges, data = texts.buffers()
    edges = np.frombuffer(edges, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or edges[0] == edges[-1]:
        return pa.array([], pa.string()), np.zeros(len(texts), np.int64)
    letters = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    if not np.isin(letters, (0xCC, 0xCD)).any() and b"<|" not in letters.tobytes():
        letters = letters + (_UPPER[letters] * 32).astype(np.uint8)
    inside = ~_SPACES[letters]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (_PUNCTUATION[letters[1:]] & _ALPHANUMERIC[letters[:-1]])
    firsts = edges[:-1][edges[:-1] < len(letters)]
    begins[firsts] = inside[firsts]
    offsets = np.append(np.flatnonzero(begins[inside]), np.count_nonzero(inside)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters[inside])])
    return words, np.searchsorted(np.flatnonzero(begins), edges[1:])


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    Only for tokenizers that work in lower case, drop white space and never join
    what white space or a stop or comma separates, so that a text's ids are
    those of its words in turn. All ids lie in one array; a word is known by its
    number, for which ``starts`` and ``sizes`` give its place there."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        separator = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.separator = separator[0] if len(separator) == 1 else None
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool, self.starts, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in turn and how many each has."""
        if self.separator is None or any(SEPARATOR in w for w in words):
            found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.concatenate(found), np.array([len(f) for f in found], np.int64)
        end = f" {SEPARATOR} "
        joined = [end.join(words[i : i + WORDS_TOGETHER]) + end for i in range(0, len(words), WORDS_TOGETHER)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
        ends = np.flatnonzero(ids == self.separator)
        return ids[ids != self.separator], np.diff(ends, prepend=-1) - 1

    def numbers(self, words: list[str], repeated: np.ndarray) -> np.ndarray:
        """Each word's number; of new words only the ``repeated`` ones are remembered for later."""
        if len(self.starts) > CACHED_WORDS:
            self._forget()
        known = self.known
        numbers = np.array([known.get(w, -1) for w in words], np.int64)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            ids, sizes = self._encode([words[i] for i in new])
            numbers[new] = len(self.starts) + np.arange(len(new))
            self.starts = np.append(self.starts, len(self.pool) + np.cumsum(sizes) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.pool = np.append(self.pool, ids)
            known.update((words[i], int(numbers[i])) for i in new[repeated[new]])
        return numbers

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in turn, and where each text's ids end."""
        words, word_ends = split_words(texts)
        if not len(words):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy()
        numbers = self.numbers(coded.dictionary.to_pylist(), np.bincount(codes) > 1)
        lengths = self.sizes[numbers][codes]
        ends = np.cumsum(lengths)
        ids = self.pool[np.repeat(self.starts[numbers][codes] - (ends - lengths), lengths) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[word_ends]


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in turn, ``SLICE_BYTES`` of text or a single text at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
    cuts = np.append(np.unique(ends // SLICE_BYTES, return_index=True)[1], batch.num_rows)
    for start, end in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(start, end - start)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, with_ids: bool = False) -> DataFrame:
    """Every text's token ids and ``end_id``, cut into pieces of at most ``length``.

    Returns doc_id, piece, start, length, ids_crc32 (checksum of the ids as
    little-endian 32-bit numbers) and, if asked, ids. A null text is an empty
    one: its only token is ``end_id``.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for whole in batches:
            for batch in text_slices(whole):
                texts = pc.fill_null(batch.column("text"), "")
                ids, ends = encoder.texts(texts)
                rows, start = [], 0
                for doc_id, end in zip(batch.column("doc_id").to_pylist(), ends.tolist()):
                    own = np.append(ids[start:end], np.uint32(end_id)).astype("<u4")
                    start = end
                    for i, cut in enumerate(range(0, len(own), length)):
                        part = own[cut : cut + length]
                        rows.append((doc_id, i, cut, len(part), zlib.crc32(part.tobytes())) + ((part.astype("i4"),) if with_ids else ()))
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, packed by best-fit decreasing.

    Leaf r of the segment tree says whether some open sequence has r places
    left; a node says so for the leaves below it. The leftmost set leaf at or
    right of a length is the tightest fit."""
    leaves = 1 << capacity.bit_length()
    tree = bytearray(2 * leaves)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        node = leaves + size
        while node > 1 and not tree[node]:
            # Go up until a right neighbour is set, then down to its leftmost leaf.
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
        if node > 1:
            room = node - leaves
            bin_ = open_at[room].pop()
            if not open_at[room]:
                _mark(tree, node, 0)
        else:
            room, bin_, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = bin_, capacity - room
        if left := room - size:
            if not open_at[left]:
                _mark(tree, leaves + left, 1)
            open_at[left].append(bin_)
    return sequence, offset


def _mark(tree: bytearray, node: int, value: int) -> None:
    tree[node] = value
    while node > 1:
        node >>= 1
        now = tree[2 * node] | tree[2 * node + 1]
        if tree[node] == now:
            return
        tree[node] = now


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with ``length`` from 1 to ``capacity``) plus sequence_id and offset.

    Rows of any kind, repeated ones included, each get a place of their own."""
    groups = max(1, -(-pieces.count() // PIECES_PER_GROUP))
    kept = pieces.columns

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        number = int(group["_group"].iloc[0])
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return group[kept].assign(sequence_id=sequence + (number << 32), offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """Where every piece of every document lies among sequences of ``capacity`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts are packed as their end token alone, repeated rows each on their own,
    and an empty table gives an empty result."""
    return pack_pieces(saved(token_pieces(docs, tokenizer, end_id, capacity, with_ids), "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder packed into sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
