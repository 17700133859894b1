"""Month calendar and date-argument rules."""

from __future__ import annotations

import datetime as dt

import pytest

from loanbook.functions.calendar import month_spine, month_starts, parse_date_argument

D = dt.date


@pytest.mark.parametrize(
    "start,end,expected",
    [
        ("2023-01-15", "2023-03-15", [D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1)]),
        ("2023-03-20", "2023-03-10", [D(2023, 3, 1)]),
        ("2023-05-01", "2023-03-15", []),
        ("2023-12-01", "2024-01-01", [D(2023, 12, 1), D(2024, 1, 1)]),
    ],
)
def test_month_starts(spark, start, end, expected):
    assert month_starts(start, end) == expected
    assert [r[0] for r in month_spine(spark, start, end).orderBy("snapshot_date").collect()] == expected


def test_default_range_has_24_months(spark):
    days = month_starts("2023-01-01", "2024-12-01")
    assert len(days) == 24 and days[0] == D(2023, 1, 1) and days[-1] == D(2024, 12, 1)
    assert month_spine(spark, "2023-01-01", "2024-12-01").count() == 24


@pytest.mark.parametrize("text,day", [("2023-1-1", D(2023, 1, 1)), ("2023-03-31", D(2023, 3, 31)), ("2024-02-29", D(2024, 2, 29))])
def test_date_arguments_accepted(text, day):
    assert parse_date_argument(text) == day


@pytest.mark.parametrize("text", ["2023/02/01", "2024-13-01", "", " 2023-01-01", "2023-02-29", "23-01-01", None])
def test_date_arguments_rejected(text):
    with pytest.raises(ValueError):
        parse_date_argument(text)
