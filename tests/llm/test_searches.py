"""Vector searches and url rules against brute force, on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.llm import exact_search, near_search, url_filter
from loanbook.llm.url_filter import Rule


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2).integers(-9, 9, (300, 16)).astype(float)
    draw[7] = draw[8] = draw[9]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(draw)]
    rows += [(900, None, ""), (901, [1.0, None], ""), (902, [float("nan")] * 16, ""), (903, [0.0] * 16, ""), (904, [1.0, 2.0], "")]
    return spark.createDataFrame(rows, "vec_id long, vector array<double>, score string"), draw


def test_highest_products_match_brute_force(vectors):
    frame, draw = vectors
    found = exact_search.top_products(frame.where("vec_id % 10 = 7 or vec_id > 899"), frame.where("vec_id <> 903"), 5).collect()
    for q in range(7, 300, 10):
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-draw[q] @ draw[i], i))[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == order
    assert not {r.query_id for r in found} & {900, 901, 902, 904}
    assert exact_search.top_products(frame.limit(0), frame, 5).count() == 0


def test_near_vectors_are_found(vectors):
    frame, draw = vectors
    found = near_search.near_vectors(frame.where("vec_id % 10 = 7 or vec_id > 899"), frame, 5).collect()
    hits = 0
    for q in range(7, 300, 10):
        order = sorted((i for i in range(300) if i != q), key=lambda i: (np.linalg.norm(draw[q] - draw[i]), i))[:5]
        hits += len({r.vec_id for r in found if r.query_id == q} & set(order))
    assert hits >= 0.9 * 150
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 7][:2] == [8, 9]
    assert {r.query_id for r in found} <= set(range(300))


def test_url_rules_match_plain_matching(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "a.com", "/x/"), Rule("allow", "w.a.com", "/x/"), Rule("block", "net", "/y")]
    urls = ["http://W.a.com/x/1", "http://b.a.com/x/?q", "http://a.com/x", "https://c.net/yes#z", "ftp://net", "nothing", None, "http:///x/", "http://xa.com/x/", "http://" + "a." * 5000 + "com/x/"]
    pages = spark.createDataFrame([(i % 9, u, "made up") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = url_filter.filter_urls(pages, rules).select("url", F.col("judged.rule").alias("fits"), "judged.verdict").collect()
    expected = ["w.a.com/x/", "a.com/x/", "com/", "net/y", None, None, None, None, "com/", "a.com/x/"]
    blocked = {"a.com/x/", "net/y"}
    assert {r.url: (r.fits, r.verdict) for r in got} == {u: (e, "block" if e in blocked else "allow") for u, e in zip(urls, expected)}


def test_cascade_is_exact_on_its_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    levels = url_filter.build_cascade(universe.where("hash(key) % 40 = 0"), universe)
    wrong = universe.where(url_filter.is_listed(F.col("key"), levels) != (F.hash("key") % 40 == 0))
    assert len(levels) > 1 and wrong.count() == 0
