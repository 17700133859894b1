"""Operations on texts against plain restatements, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanbook.llm import language, language_model, line_dedup, mixing, packing, passage_dedup, similar_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
random.seed(1)
WORDS = ["".join(random.choices("abcdefgh", k=5)) for _ in range(3000)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: plain, copied, nearly copied, null, empty, odd and repeated rows."""
    base = prose(120, 0)
    near = base.split()
    near[60] = "changed"
    passage = prose(60, 77)
    rows = [(i, prose(30 + i, i + 10), "en", f"s{i % 3}", 1, "x") for i in range(30)]
    rows += [(100, base, "en", "s0", 1, None), (101, base, None, "s1", 1, "y"), (102, " ".join(near), "en", None, 1, "z")]
    rows += [(103, None, None, None, None, None), (104, "", "en", "s0", 0, ""), (105, " \n\t ", "en", "", 3, ""), (106, "12 34", None, "s2", 5, "")]
    rows += [(107, prose(9000, 5), "en", "s2", 1, ""), (108, prose(40, 90) + ".\n" + passage + ".\n" + prose(40, 91), "en", "s1", 1, "")]
    rows += [(109, prose(40, 92) + ".\n" + passage + ".\n" + prose(40, 93), "en", "s1", 1, ""), (110, "two words", "en", "s1", 1, "")]
    rows += [rows[3], (None, prose(50, 94), "en", "s1", 1, "")]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_mix_meets_targets_and_repeats_at_most_thrice(docs):
    mixed = mixing.mix_sources(docs, weights=(1, 2, 3))
    assert mixed.columns == [*docs.columns, "mix"]  # its own column named size stays apart
    rows = mixed.select("source", "mix.*").collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs, weights=(1, 2, 3)).select("source", "mix.*").collect()))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
    assert mixing.mix_sources(docs.limit(0), weights=(1,)).count() == 0


def test_packing_places_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    packed = packing.pack_documents(docs, path, capacity=512, with_ids=True).toPandas()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for doc_id, own in packed[packed.doc_id != 3].groupby("doc_id"):
        ids = np.concatenate(own.sort_values("piece").ids.to_list())
        assert list(ids) == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
    assert (packed.ids.map(lambda x: zlib.crc32(np.array(x, "<u4").tobytes())) == packed.ids_crc32).all()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 512
    assert packed.sequence_id.nunique() <= packed.length.sum() / 512 + 2


def test_best_fit_takes_the_tightest_sequence():
    sequence, offset = packing.best_fit(np.array([6, 5, 4, 4, 1]), 10)
    assert list(sequence) == [0, 1, 0, 1, 1] and list(offset) == [0, 0, 6, 5, 9]


def test_similar_documents_match_brute_force(docs):
    def shingles(text, n=5):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    texts = {r.doc_id: shingles(r.text) for r in docs.where("doc_id is not null").collect()}
    least = {i: i for i in texts}
    for _ in texts:
        for a, b in combinations(sorted(texts), 2):
            if texts[a] and texts[b] and 10 * len(texts[a] & texts[b]) >= 8 * len(texts[a] | texts[b]):
                least[a] = least[b] = min(least[a], least[b])
    found = similar_texts.similar_documents(docs).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), least[i]) for i, s in texts.items()}
    assert least[102] == 100 and similar_texts.similar_documents(docs.limit(0)).count() == 0


def test_repeated_lines_go_from_the_later_document(docs):
    kept = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept[108].deleted_lines == [] and kept[109].deleted_lines == [1]
    assert kept[109].text.count("\n") == 1 and kept[103].text is None and kept[101].text == ""
    assert all(not kept[i].deleted_lines for i in range(30))
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_headers_and_footers_go_where_several_documents_hold_them(spark):
    """Short shared lines between lines of each text's own; clean texts stay as they are."""
    header, footer = "all news of the day", "printed on recycled paper"
    own = lambda i: f"{prose(30, 300 + i)}\n{prose(8, 400 + i)}\n{prose(30, 500 + i)}"
    rows = [(i, f"{header}\n{own(i)}\n{footer}") for i in range(5)] + [(i, own(i)) for i in range(10, 20)]
    rows += [(20, f"shared by only two\n{own(20)}"), (21, f"shared by only two\n{own(21)}")]
    rows += [(22, "\n".join(["a refrain of one text", own(22), "a refrain of one text", own(23), "a refrain of one text"]))]
    rows += [(i, f"Yes.\n{own(i)}") for i in range(30, 35)]
    texts = dict(rows)
    kept = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(kept[i].text == own(i) and kept[i].deleted_lines == [0, 4] for i in range(1, 5))
    assert all(kept[i].text == texts[i] and kept[i].deleted_lines == [] for i in texts if i not in range(1, 5))


def test_repeated_passages_are_reported_with_their_place(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {r.doc_id: r for r in passage_dedup.repeated_passages(docs).collect()}
    assert set(found) == {101, 109} and found[109].first_doc_id == 108
    assert texts[109][found[109].start :][: found[109].length].strip() == prose(60, 77) + "."


def test_language_is_told_for_texts_not_seen(spark):
    """Two made-up languages of different letters."""
    draw = random.Random(3)
    text = lambda letters: " ".join("".join(draw.choices(letters, k=6)) for _ in range(40))
    rows = [(i, text("aeionrst" if i % 2 else "kuywzxqv"), ("aa", "bb")[i % 2]) for i in range(120)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    reader = language.train_reader(labelled.where("doc_id < 80"))
    found = language.label_languages(labelled.where("doc_id >= 80"), reader).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 39 and all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "12 a")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.label_languages(odd, reader).orderBy("doc_id").collect()] == [True, True, True, False]
    assert language.train_reader(labelled.limit(0)) is None


def test_texts_of_no_clear_language_go_and_unlabelled_ones_stay(spark):
    """Three made-up languages of different letters, and a text with a third of each."""
    draw, letters = random.Random(4), ("aeionr", "kuywzx", "bcdfgh")
    text = lambda kind, n=40: " ".join("".join(draw.choices(letters[kind], k=6)) for _ in range(n))
    rows = [(i, text(i % 3), f"l{i % 3}") for i in range(120)]
    rows += [(200, " ".join(text(kind, 30) for kind in range(3)), None), (201, "12 !", None), (202, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda frame: {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, frame, "").collect()}
    assert kept(docs) == set(range(120))
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == {*range(120), 200}


def test_gradients_match_differences():
    reader = language.ByteReader(["a", "b"])
    rows, held, wanted = np.random.default_rng(0).integers(0, 255, (4, 64)).astype("u1"), np.array([64, 9, 64, 1]), np.array([0, 1, 1, 0])
    mask = np.arange(64)[:, None] < held
    loss = lambda: -(np.log(reader.labels(reader.states(rows)).astype(float)[wanted, :, np.arange(4)].T) * mask).sum() / held.sum()
    for name, gradient in reader.gradients(rows, held, wanted).items():
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for step in (0.01, -0.02):
            reader.weights[name][place] += step
            losses.append(loss())
        reader.weights[name][place] += 0.01
        assert abs((losses[0] - losses[1]) / 0.02 - gradient[place]) < 1e-3


def test_packed_numbers_take_little_more_than_their_entropy():
    gaps = np.random.default_rng(1).exponential(2**28, 6000).astype(np.uint64)  # 29.4 bits each
    assert len(language_model.packed(gaps)) < 6000 * 30.4 / 8
    for numbers in (gaps, np.array([0, 0], np.uint64), np.array([5, 0, 2**63], np.uint64)):
        assert (language_model.unpacked(language_model.packed(numbers), len(numbers)) == numbers).all()


def test_language_model_scores(docs):
    scores = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") < 100).collect()}
    assert scores[103].n_tokens == scores[104].n_tokens == 1 and scores[103].score == scores[104].score < 0
    assert scores[110].n_known == 1 and scores[110].n_tokens == 3
    empty = language_model.score_documents(docs, F.lit(False)).where("doc_id = 104").first()
    assert empty.train_tokens == 0 and empty.n_known == 0
    assert len(scores) + 1 == language_model.score_documents(docs, F.lit(True)).count() and scores[None].n_tokens == 51
    assert language_model.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_automaton_matches_plain_probabilities(spark, monkeypatch):
    """Every word's chances in every state, which add up to one, and texts scored by them, in one block and in many."""
    texts = ["the cat the hat", "The cat", "the bat", "", "a cat sat", "the cat sat the cat sat"]
    read = [["$", *t.lower().split(), "$"] for t in texts]
    single = Counter(w for t in read for w in t[1:])
    grams = Counter(tuple(t[i : i + n]) for t in read for n in (2, 3) for i in range(len(t) - n + 1))
    total, words = sum(single.values()), [*single, "unknown"]

    def chance(*path):
        *state, word = path
        if not state:
            return (single[word] + 0.5) / (total + 0.5 * len(words))
        seen, once = (single[state[0]], 10) if len(state) == 1 else (grams[tuple(state)], 1)
        failure = once * seen**0.7 if seen else 1
        return (grams[path] + failure * chance(*path[1:])) / (seen + failure)

    states = [(w,) for w in words] + [g for g in grams if len(g) == 2 and g[1] != "$"]
    assert all(abs(sum(chance(*state, w) for w in words) - 1) < 1e-9 for state in states)
    asked = [*texts, "the unknown cat", "cat the the", "sat"]
    rows = [(i, t, False) for i, t in enumerate(asked)] + [(100 + i, t, True) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, known boolean")
    for size in (language_model.BLOCK_BYTES, 10):
        monkeypatch.setattr(language_model, "BLOCK_BYTES", size)
        monkeypatch.setattr(language_model, "GROUP_KEYS", size)
        scores = {r.doc_id: r for r in language_model.score_documents(frame, F.col("known")).collect()}
        for i, text in enumerate(asked):
            path = ["$", *text.lower().split(), "$"]
            steps = [path[max(0, end - 2) : end + 1] for end in range(1, len(path))]
            assert abs(scores[i].score - sum(np.log10(chance(*step)) for step in steps)) < 1e-6
            assert abs(scores[i].base_score - sum(np.log10(chance(w)) for w in path[1:])) < 1e-6


def test_rare_phrases_count_in_a_large_corpus(spark):
    """A pair of words seen three times among 600,000 others."""
    rows = [(i, prose(6000, 1000 + i)) for i in range(100)] + [(200 + i, "violet quartz") for i in range(3)]
    rows += [(1001, f"{WORDS[0]} violet quartz {WORDS[1]}"), (1002, f"{WORDS[0]} quartz violet {WORDS[1]}")]
    scores = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 1000).collect()}
    assert abs(scores[1001].base_score - scores[1002].base_score) < 1e-6 and scores[1001].score > scores[1002].score + 3
