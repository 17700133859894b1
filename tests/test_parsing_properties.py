"""Typing rules checked against a plain-Python statement of them on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.parsing import parse_date_text, parse_integer
from loanbook.sources.frames import literal_frame

_NUMBER = re.compile(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def expected_integer(text: str | None) -> int | None:
    """Trimmed decimal text truncated toward zero, if it fits an int."""
    if text is None:
        return None
    body = text.strip(" ")
    if not _NUMBER.match(body):
        return None
    integer_digits = len(body.lstrip("-").split(".")[0].lstrip("0"))
    if integer_digits > 29:
        return None
    value = int(Decimal(body))
    return value if -(2**31) <= value < 2**31 else None


def expected_date(text: str | None) -> dt.date | None:
    if text is None or not re.match(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _column(spark, texts):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("s", T.StringType())])
    return literal_frame(spark, list(enumerate(texts)), schema)


numeric_text = st.text(alphabet="0123456789.- x", max_size=12) | st.from_regex(r"\A-?[0-9]{1,12}(\.[0-9]{0,4})?\Z")
date_text = st.builds(
    lambda y, m, d, pad: f"{y:04d}-{m:0{2 if pad else 1}d}-{d:0{2 if pad else 1}d}",
    st.integers(1, 9999),
    st.integers(0, 14),
    st.integers(0, 33),
    st.booleans(),
) | st.text(alphabet="0123456789-/ ", max_size=11)


# Each example is one Spark job, so examples are few and not shrunk.
@settings(max_examples=3, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(numeric_text, min_size=50, max_size=150))
def test_integer_parsing_matches_rule(spark, texts):
    got = {r["i"]: r["v"] for r in _column(spark, texts).select("i", parse_integer(F.col("s")).alias("v")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected_integer(text), repr(text)


# Each example is one Spark job, so examples are few and not shrunk.
@settings(max_examples=3, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(date_text, min_size=50, max_size=150))
def test_date_parsing_matches_rule(spark, texts):
    got = {r["i"]: r["v"] for r in _column(spark, texts).select("i", parse_date_text(F.col("s")).alias("v")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected_date(text), repr(text)
