"""Lenient typing of ledger text.

Every parser returns NULL for text it cannot read instead of raising, whatever
``spark.sql.ansi.enabled`` says, because the export is never validated and one
bad value must not stop a job over the whole ledger.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written as digits: four-digit year, then month and day with
# or without a leading zero, separated by '-'.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Wide enough for any amount or count in the ledger; 29 integer digits.
_DECIMAL = "decimal(38,9)"


def _trimmed(c: Column) -> Column:
    return F.trim(c)


def _plain(c: Column) -> Column:
    """Trimmed text, NULL for Java's other spellings of numbers: ``12d``, ``12f``, ``0x1p3``."""
    text = _trimmed(c)
    return F.when(~text.rlike("[dDfFxX]") | ~text.rlike(r"(?i)[0-9.][df]$|0x"), text)


def parse_decimal(c: Column) -> Column:
    """Trimmed text as a decimal number, NULL when it is not one."""
    return _plain(c).try_cast(_DECIMAL)


# Sign, digits before the point, digits after it, exponent.
_NUMBER = r"^([+-]?)(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"


def _whole_part(text: Column) -> Column:
    """Text such as ``.5`` or ``6.99e1`` as an int, cut off at the shifted point digit by digit."""
    sign, whole, rest, exponent = (F.regexp_extract(text, _NUMBER, i) for i in range(1, 5))
    digits = F.concat(whole, rest)
    shift = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int"))
    point = F.length(whole) + shift.cast("bigint")
    kept = (
        F.when((point <= 0) | exponent.startswith("-") & shift.isNull() | ~digits.rlike("[1-9]"), F.lit("0"))
        .when(point <= F.length(digits), F.substr(digits, F.lit(1), point.cast("int")))
        .when(point <= F.length(digits) + 10, F.concat(digits, F.repeat(F.lit("0"), (point - F.length(digits)).cast("int"))))
    )
    return F.when(text.rlike(_NUMBER), F.concat(sign, kept).try_cast("int"))


def _odd_integer(c: Column) -> Column:
    """Any trimmed text as an int: signs, exponents, junk and the rest of what ``parse_integer`` describes."""
    text = _plain(c)
    usual = F.regexp_replace(text, r"\.[0-9]*$", "").try_cast("int")
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?$"), usual).otherwise(_whole_part(text))


def parse_integer(c: Column) -> Column:
    """Trimmed text read as a decimal number and truncated toward zero to an int.

    ``'6'`` and ``'6.0'`` give 6, ``'3.7'`` gives 3, ``'-3.7'`` gives -3 and
    ``'.9999999999'`` gives 0; junk, empty text, ``'NaN'`` and values outside
    int range give NULL. No digit is rounded, however many there are.

    Plain digits are read without any regular expression. The long rule for
    other text is a lambda, which Spark keeps out of whole-stage code: with it,
    the code for a ledger row is one method too large for the JVM to compile.
    """
    text = _trimmed(c)
    whole = F.substring_index(text, ".", 1)
    plain = F.translate(text, "0123456789", "").isin("", ".") & (whole != "")
    odd = F.transform(F.array(text), _odd_integer)[0]
    return F.when(plain, whole.try_cast("int")).when(text.isNotNull(), odd)


def parse_float(c: Column) -> Column:
    """Trimmed text as a 32-bit float; ``'NaN'`` stays NaN, ``'12,500.00'`` is NULL."""
    return _plain(c).try_cast("float")


def parse_date_text(c: Column) -> Column:
    """Text in the ``yyyy-M-d`` form naming a real calendar date, else NULL.

    The text is not trimmed; callers trim where the source allows padding.
    """
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("date"))


def parse_loan_start_date(c: Column) -> Column:
    """Origination date: trimmed text in the ``yyyy-M-d`` form, else NULL."""
    return parse_date_text(_trimmed(c))


def observation_date(c: Column) -> Column:
    """Date of a snapshot timestamp, any time of day dropped; unreadable text is NULL."""
    return c.try_cast("date")


def is_midnight(c: Column) -> Column:
    """True when a timestamp has no time of day; NULL stays NULL."""
    return c == c.cast("date").cast("timestamp_ntz")


def is_month_start(c: Column) -> Column:
    """True when a timestamp is midnight on the first of a month."""
    return is_midnight(c) & (F.dayofmonth(c) == 1)


def midnight_of(day) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for midnight of a ``datetime.date``.

    Built from a date literal so it does not depend on any time zone; the cast
    folds to a constant, so comparisons with it reach the Parquet scan as
    pushed filters.
    """
    return F.lit(day).cast("timestamp_ntz")
