"""Selecting snapshots and typing raw ledger rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.calendar import as_date
from loanbook.functions.parsing import (
    is_midnight,
    midnight_of,
    observation_date,
    parse_float,
    parse_integer,
    parse_loan_start_date,
)
from loanbook.schema import DECLARED_TYPES, LEDGER_COLUMNS, require_columns


def snapshot_filter(ledger: DataFrame, dates) -> DataFrame:
    """Rows observed exactly at midnight of the given date or dates.

    Matching is exact, not by month: a row on the 15th, with a time of day or
    with a NULL date matches nothing. The comparison is against typed
    timestamp literals, so it reaches the Parquet scan as a pushed ``In`` or
    ``EqualTo`` filter.
    """
    if isinstance(dates, (str,)) or not isinstance(dates, Iterable):
        dates = [dates]
    days = sorted({as_date(d) for d in dates})
    if not days:
        return ledger.where(F.lit(False))
    literals = [midnight_of(d) for d in days]
    column = F.col("snapshot_date")
    return ledger.where(column == literals[0] if len(literals) == 1 else column.isin(*literals))


def midnight_rows(ledger: DataFrame) -> DataFrame:
    """Rows whose ``snapshot_date`` is a midnight, any day of the month."""
    return ledger.where(is_midnight(F.col("snapshot_date")))


def _typed(name: str, c: Column, target: T.DataType) -> Column:
    if name in ("loan_id", "Customer_ID"):
        return c.cast("string")
    if name == "loan_start_date":
        return parse_loan_start_date(c.cast("string"))
    if name == "snapshot_date":
        return observation_date(c) if not isinstance(target, T.StringType) else c
    if name == "extracted_at":
        return c.try_cast("timestamp_ntz")
    if isinstance(target, T.IntegerType):
        return parse_integer(c.cast("string"))
    if isinstance(target, T.FloatType):
        return parse_float(c.cast("string"))
    return c.try_cast(target)


def enforce_schema(ledger: DataFrame, types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Cast the declared ledger columns to their types by name.

    Unparseable text becomes NULL; text is trimmed before parsing, but the
    loan and customer keys are kept byte for byte. Integer columns go through
    a decimal and are truncated toward zero, amounts become 32-bit floats,
    ``loan_start_date`` is read as ``yyyy-M-d`` and ``snapshot_date`` loses
    any time of day. Declared columns come first in declared order; columns
    the declaration does not name pass through unchanged after them. A
    missing declared column raises ``ValueError`` naming it.
    """
    types = dict(DECLARED_TYPES if types is None else types)
    require_columns(ledger.columns, list(types))
    declared = [_typed(n, F.col(n), t).alias(n) for n, t in types.items()]
    extras = [F.col(c) for c in ledger.columns if c not in types]
    return ledger.select(*declared, *extras)


def fill_numeric_nulls(frame: DataFrame) -> DataFrame:
    """Set NULL and NaN to 0 in every numeric column, whatever its name.

    Text, date and timestamp columns keep their NULLs. The column types do
    not change.
    """
    out = []
    for field in frame.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            zero = F.lit(0).cast(field.dataType)
            c = F.coalesce(F.nanvl(c, zero), zero)
        elif isinstance(field.dataType, T.NumericType):
            c = F.coalesce(c, F.lit(0).cast(field.dataType))
        out.append(c.alias(field.name))
    return frame.select(*out)


def declared_order(frame: DataFrame, columns: list[str] = LEDGER_COLUMNS) -> DataFrame:
    """Declared columns in declared order, then any others by name."""
    require_columns(frame.columns, columns)
    return frame.select(*columns, *[c for c in frame.columns if c not in columns])
