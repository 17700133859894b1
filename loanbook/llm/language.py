"""Telling the language of texts with a small recurrent network over bytes.

Gated recurrent units read every stretch of 64 bytes in both directions, and
each byte gets a probability per language from what both have seen. A
document's probabilities are the mean over its bytes. The network is trained in
numpy by backpropagation through time on a bounded sample of labelled rows; the
texts are then labelled in full by tasks that carry the few thousand weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import table

STRETCH = 64
UNITS = 8
STRETCHES_AT_ONCE = 1024
#: Bounds of the training sample: languages (the most frequent ones), documents
#: of each, and characters of a document, from a place that its hash sets.
MOST_LANGUAGES = 64
DOCS_PER_LANGUAGE = 400
SAMPLE_CHARACTERS = 480
UNDETERMINED = "und"


def stretches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in rows of ``STRETCH``, each text from a new row.

    Returns the rows (filled up with 0), how many bytes each holds, and the text it is from."""
    raw = pc.cast(pc.cast(texts, pa.binary()), pa.large_binary())
    lengths = pc.binary_length(raw).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(raw.to_pylist()), np.uint8)
    counts = -(-lengths // STRETCH)
    first = np.cumsum(counts) - counts
    rows = np.zeros((int(counts.sum()), STRETCH), np.uint8)
    begin = np.cumsum(lengths) - lengths
    flat = rows.reshape(-1)
    for at, row, length in zip(begin.tolist(), first.tolist(), lengths.tolist()):
        flat[row * STRETCH : row * STRETCH + length] = data[at : at + length]
    owner = np.repeat(np.arange(len(lengths)), counts)
    held = np.full(len(rows), STRETCH)
    held[(first + counts - 1)[counts > 0]] = (lengths - (counts - 1) * STRETCH)[counts > 0]
    return rows, held, owner


class ByteReader:
    """Gated recurrent units in each direction and a softmax on both.

    Gates are (1 + tanh) / 2. Weights: ``embed`` (gate, direction, byte, unit),
    ``recur`` (gate, direction, unit, unit), ``out`` and ``bias``; the gates are
    update, reset and new state, kept apart so that all arrays are contiguous."""

    def __init__(self, languages: list[str], seed: int = 11):
        draw = np.random.default_rng(seed)
        self.languages = languages
        normal = lambda *shape: draw.standard_normal(shape).astype(np.float32)
        self.weights = {
            "embed": normal(3, 2, 256, UNITS) * 0.3,
            "recur": normal(3, 2, UNITS, UNITS) / np.float32(np.sqrt(UNITS)),
            "out": normal(2, UNITS, len(languages)) * 0.1,
            "bias": np.zeros(len(languages), np.float32),
        }

    def states(self, rows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states as (place, direction, row, unit); ``keep`` collects each step's values."""
        embed, recur = self.weights["embed"], self.weights["recur"]
        columns = np.ascontiguousarray(rows.T).astype(np.intp)
        shape = (2, len(rows), UNITS)
        hidden, back = np.zeros(shape, np.float32), np.empty(shape, np.float32)
        result = np.empty((STRETCH, *shape), np.float32)
        update, reset, new = gates = np.empty((3, *shape), np.float32)
        for t in range(STRETCH):
            for gate, table_ in zip(gates, embed):
                np.take(table_[0], columns[t], axis=0, out=gate[0], mode="clip")
                np.take(table_[1], columns[STRETCH - 1 - t], axis=0, out=gate[1], mode="clip")
            for gate, weights in ((update, recur[0]), (reset, recur[1])):
                gate += np.matmul(hidden, weights, out=back)
                np.tanh(gate, out=gate)
                gate += 1
                gate *= 0.5
            np.matmul(hidden, recur[2], out=back)
            if keep is not None:
                keep.append([hidden.copy(), update.copy(), reset.copy(), back.copy()])
            back *= reset
            new += back
            np.tanh(new, out=new)
            if keep is not None:
                keep[-1].append(new.copy())
            hidden -= new
            hidden *= update
            hidden += new
            result[t, 0], result[STRETCH - 1 - t, 1] = hidden[0], hidden[1]
        return result

    def labels(self, states: np.ndarray) -> np.ndarray:
        """Probability of each language at each byte: (language, place, row)."""
        out, bias = self.weights["out"], self.weights["bias"]
        scores = np.stack([states[:, 0] @ out[0, :, i] + states[:, 1] @ out[1, :, i] + bias[i] for i in range(len(bias))])
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores

    def gradients(self, rows: np.ndarray, held: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, back through time."""
        steps: list = []
        states = self.states(rows, steps)
        error = self.labels(states)
        error[wanted, :, np.arange(len(rows))] -= 1
        error *= (np.arange(STRETCH)[:, None] < held) / np.float32(held.sum())
        out, recur = self.weights["out"], self.weights["recur"]
        grads = {
            "out": np.einsum("ltn,tdnu->dul", error, states, optimize=True),
            "bias": error.sum(axis=(1, 2)),
            "embed": np.zeros_like(self.weights["embed"]),
            "recur": np.zeros_like(recur),
        }
        from_above = np.einsum("ltn,dul->tdnu", error, out, optimize=True)
        from_above[:, 1] = from_above[::-1, 1].copy()  # in the order in which it reads
        onward = np.zeros_like(states[0])
        given = np.empty((3, STRETCH, *onward.shape), np.float32)
        for t in reversed(range(STRETCH)):
            before, update, reset, back, new = steps[t]
            total = onward + from_above[t]
            d_new = total * (1 - update) * (1 - new * new)
            d_update = total * (before - new) * 2 * update * (1 - update)
            d_reset = d_new * back * 2 * reset * (1 - reset)
            given[:, t] = d_update, d_reset, d_new
            onward = total * update
            for i, d_back in enumerate((d_update, d_reset, d_new * reset)):
                grads["recur"][i] += before.transpose(0, 2, 1) @ d_back
                onward += d_back @ recur[i].transpose(0, 2, 1)
        for d, columns in enumerate((rows.T, rows.T[::-1])):
            codes = columns.reshape(-1)
            by_byte = np.argsort(codes, kind="stable")
            present, starts = np.unique(codes[by_byte], return_index=True)
            for i in range(3):
                grads["embed"][i, d, present] = np.add.reduceat(given[i, :, d].reshape(-1, UNITS)[by_byte], starts, axis=0)
        return grads

    def train(self, rows: np.ndarray, held: np.ndarray, wanted: np.ndarray, steps: int = 500, batch: int = 192, seed: int = 5) -> None:
        """Adam on batches with as many rows of each language."""
        draw = np.random.default_rng(seed)
        groups = [np.flatnonzero(wanted == i) for i in range(len(self.languages))]
        groups = [g for g in groups if len(g)]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            own = np.concatenate([draw.choice(g, -(-batch // len(groups))) for g in groups])
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(rows[own], held[own], wanted[own]).items():
                g = np.clip(g, -1, 1)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                scaled = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] -= np.float32(rate) * scaled.astype(np.float32)

    def documents(self, texts: pa.Array) -> np.ndarray:
        """Mean probability of each language over all bytes of each text."""
        rows, held, owner = stretches(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(rows), STRETCHES_AT_ONCE):
            own = slice(at, at + STRETCHES_AT_ONCE)
            labels = self.labels(self.states(rows[own]))
            labels *= np.arange(STRETCH)[:, None] < held[own]
            np.add.at(sums, owner[own], labels.sum(axis=1).T)
        return sums / np.maximum(np.bincount(owner, held, len(texts)), 1)[:, None]


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_reader(labelled: DataFrame) -> ByteReader | None:
    """A network trained on a sample of ``labelled`` (doc_id, text, lang); None without labels.

    The sample holds up to ``DOCS_PER_LANGUAGE`` documents of each of the
    ``MOST_LANGUAGES`` most frequent languages, chosen by hash."""
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, DOCS_PER_LANGUAGE / r["count"]))])
    chance = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1 << 20)) / float(1 << 20)
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1).cast("int") + 1
    sample = (
        labelled.where(chance < F.try_element_at(share, F.col("lang")))
        .where(has_letter(F.col("text")))
        .select("lang", F.substring(F.col("text"), place, F.lit(SAMPLE_CHARACTERS)).alias("text"), chance.alias("chance"), "doc_id")
        .orderBy("chance", "doc_id", "text")
        .limit(2 * DOCS_PER_LANGUAGE * len(counts))
        .toPandas()
    )
    if sample.empty:
        return None
    reader = ByteReader(sorted(set(sample["lang"])))
    rows, held, owner = stretches(pa.array(sample["text"], pa.string()))
    reader.train(rows, held, np.searchsorted(reader.languages, sample["lang"].to_numpy())[owner])
    return reader


def label_languages(docs: DataFrame, reader: ByteReader | None) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` (its probability, 0 to 1).

    Texts that are null or have no letter, and all texts without a reader, are
    ``und`` with score 0. Only ``text`` is looked at, and all of it; repeated
    rows get equal labels, and further columns pass through."""
    kept = docs.columns
    prepared = docs.select("*", has_letter(docs["text"]).alias("_letters"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                known = batch.column("_letters").to_numpy(zero_copy_only=False).astype(bool)
                names, scores = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
                if reader is not None and known.any():
                    found = reader.documents(batch.column("text").filter(pa.array(known)))
                    names[known] = np.array(reader.languages, object)[found.argmax(axis=1)]
                    scores[known] = np.clip(found.max(axis=1), 0, 1)
                columns = [batch.column(c) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(scores)], [*kept, "lang_pred", "score"])

    return prepared.mapInArrow(label, f"{kinds}, lang_pred string, score double")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: by the checksum of its doc_id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    reader = train_reader(docs.where(~held_out(4, 2)).select("doc_id", "text", "lang"))
    return label_languages(docs.select("doc_id", held_out(4, 2).alias("held_out"), "text"), reader).drop("text")
