"""The month calendar of the monthly jobs and the checking of date arguments."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.parsing import DATE_TEXT_PATTERN

_DATE_TEXT = re.compile(DATE_TEXT_PATTERN.strip("^$"))  # as a whole: $ would allow a final line break


def parse_date_argument(text: str) -> dt.date:
    """Check a date argument typed by an operator and return the date.

    Accepts a four-digit year, a month and a day in digits separated by '-',
    with or without leading zeros, naming a real calendar date; anything else
    raises ``ValueError`` before any job starts.
    """
    if not isinstance(text, str) or not _DATE_TEXT.fullmatch(text):
        raise ValueError(f"malformed date {text!r}: expected yyyy-M-d")
    year, month, day = (int(p) for p in text.split("-"))
    try:
        return dt.date(year, month, day)
    except ValueError as exc:
        raise ValueError(f"malformed date {text!r}: {exc}") from None


def as_date(value) -> dt.date:
    """A ``datetime.date`` from a date, a datetime or a ``yyyy-M-d`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return parse_date_argument(value)


def month_starts(start, end) -> list[dt.date]:
    """First-of-month dates from the month of ``start`` up to ``end``, inclusive.

    The start is floored to its month, so the first date may precede it. When
    the floored start is after ``end`` the list is empty. This is the calendar
    arithmetic of a job's arguments; it touches no table.
    """
    first, last = as_date(start).replace(day=1), as_date(end)
    numbers = range(_month_number(first), _month_number(last) + 1)
    return [dt.date(n // 12, n % 12 + 1, 1) for n in numbers]


def _month_number(day: dt.date) -> int:
    """Months since the beginning of year 0."""
    return day.year * 12 + day.month - 1


def month_sequence(start: Column, end: Column) -> Column:
    """Array of first-of-month dates from ``start``'s month to ``end``, inclusive.

    An empty array when the floored start is after the end (Spark's
    ``sequence`` would raise there) and NULL when either bound is NULL.
    """
    first = F.trunc(start, "MM")
    return F.when(
        first <= end,
        F.sequence(first, end, F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.when(start.isNotNull() & end.isNotNull(), F.array().cast("array<date>")))


def month_spine(spark: SparkSession, start, end) -> DataFrame:
    """One-column ``snapshot_date`` calendar of the months between two dates."""
    bounds = spark.range(1).select(
        F.lit(as_date(start)).alias("start"), F.lit(as_date(end)).alias("end")
    )
    return bounds.select(F.explode(month_sequence(F.col("start"), F.col("end"))).alias("snapshot_date"))
