"""The stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
# Names that the stages use within, and one that SQL would have to quote.
CLASHING = ["score", "lang_pred", "_letters", "deleted_lines", "_key", "doc_key", "mix", "_source", "_bounds", "a b.c"]


def documents(spark):
    words = [f"word{i} and some{i * i} more" for i in range(60)]
    text = lambda k: "\n".join(words[k : k + 12])
    rows = [(1, text(0)), (2, text(0)), (3, text(30)), (4, text(40).upper()), (5, None), (6, ""), (7, "123 !!"), (8, "short text here"), (9, text(20) + " end"), (9, text(20) + " end")]
    return spark.createDataFrame([(i, t, "en", "web" if i % 2 else None, len(t or "")) for i, t in rows], COLUMNS)


@pytest.mark.parametrize("name, stage", STAGES[:-1])
def test_stages_take_any_further_columns(spark, name, stage):
    docs = documents(spark)
    plain = sorted(map(str, stage(spark, docs, "").collect()))
    marked = stage(spark, docs.selectExpr("*", *[f"doc_id * 10 AS `{c}`" for c in CLASHING]), "")
    assert marked.columns == docs.columns + CLASHING
    rows = marked.collect()
    assert plain and all(r[c] == r["doc_id"] * 10 for r in rows for c in CLASHING)
    assert sorted(str(r) for r in marked.select(docs.columns).collect()) == plain


@pytest.mark.parametrize("name, stage", STAGES)
def test_stages_take_empty_tables(spark, name, stage):
    assert stage(spark, documents(spark).limit(0), "").count() == 0


def test_copies_and_texts_without_letters_go_and_others_stay(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    kept = documents(spark)
    for _, stage in STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 8, 9]
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed and packed <= {1, 3, 4, 8, 9}
