"""Finding test items in documents, against plain matching; all texts are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest

from loanbook.llm import decontamination
from loanbook.llm.decontamination import find_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plainly(docs, items, window):
    """For each document its number of words, the places hit and the items found."""
    result = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            wanted = words(item_text)
            for at in range(max(1, len(wanted) - window + 1)) if wanted else ():
                run = wanted[at : at + window]
                for start in range(len(own) - len(run) + 1):
                    if own[start : start + len(run)] == run:
                        hit |= set(range(start, start + len(run)))
                        found.add(str(item))
        result.append((doc_id, len(own), sorted(hit), sorted(found)))
    return sorted(result, key=str)


def searched(spark, docs, items, window, **more):
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, shard string, n_words int").repartition(3)
    tests = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, word string")
    rows = find_items(frame, tests, window, **more).collect()
    return sorted(((r.doc_id, r.n_words, [w for s in r.spans for w in range(s.start, s.end)], r.item_ids) for r in rows), key=str)


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(3)
    some = lambda n, kinds: " ".join(np.array(["The", "cat", "sät", "9", "on", "mat-", "İx", "zz"])[draw.integers(0, kinds, n)])
    docs = [(i % 50, some(int(draw.integers(0, 60)), 3 + i % 6)) for i in range(60)]
    docs += [(90, None), (91, ""), (92, " .,"), (None, "the cat the cat"), (93, "\x00the\x7fcat,THE.cat\ncat "), (94, some(9000, 2))]
    items = [(1, some(12, 4)), (2, some(5, 3)), (3, "the cat the"), (4, "..."), (5, None), (6, some(7, 8)), (7, "the cat the"), (8, "the the the the the the"), (9, "unseen words only here")]
    return docs, items


def test_matches_equal_plain_matching(spark, texts):
    assert searched(spark, *texts, 4) == plainly(*texts, 4)


def test_shards_and_blocks_change_nothing(spark, texts, monkeypatch):
    # Small enough for several shards in a task, several blocks of items and few places at once.
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)
    monkeypatch.setattr(decontamination, "PLACES_AT_ONCE", 50)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 700)
    assert searched(spark, *texts, 4) == plainly(*texts, 4)


def test_words_near_their_places_match_with_slack(spark):
    docs = [(1, "one two three four"), (2, "zero one so two three four"), (3, "two one four three"), (4, "one two x x x three four"), (5, "one two three"), (6, "four")]
    found = {r[0]: r[3] for r in searched(spark, docs, [(7, "One two, three four!")], 10, slack=2)}
    assert {k for k, v in found.items() if v} == {1, 2, 3}


def test_nothing_to_find_or_to_search(spark):
    docs = [(1, "one two"), (2, None)]
    assert searched(spark, docs, [], 10) == [(1, 2, [], []), (2, 0, [], [])]
    assert searched(spark, [], [(1, "one two")], 10) == []
