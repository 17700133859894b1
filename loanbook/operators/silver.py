"""The silver table: typed ledger rows with their delinquency measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.delinquency import days_past_due, first_missed_date, installments_missed
from loanbook.operators.cleaning import enforce_schema, fill_numeric_nulls
from loanbook.schema import DELINQUENCY_FIELDS, LEDGER_COLUMNS, SILVER_COLUMNS

_DERIVED = [f.name for f in DELINQUENCY_FIELDS]


def derive_delinquency(typed: DataFrame) -> DataFrame:
    """Add ``mob``, ``installments_missed``, ``first_missed_date`` and ``dpd``.

    ``typed`` holds declared ledger types, before any zero fill. The missed
    count is taken from the raw amounts; then every numeric column is
    zero-filled (so a NULL ``installment_num`` gives ``mob`` 0), and the date
    measures use the filled values. One output row per input row.
    """
    with_missed = typed.withColumn(
        "installments_missed", installments_missed(F.col("overdue_amt"), F.col("due_amt"))
    )
    filled = fill_numeric_nulls(with_missed)
    derived = filled.withColumns(
        {
            "mob": F.col("installment_num"),
            "first_missed_date": first_missed_date(
                F.col("snapshot_date"), F.col("installments_missed")
            ),
        }
    ).withColumn(
        "dpd",
        days_past_due(F.col("overdue_amt"), F.col("snapshot_date"), F.col("first_missed_date")),
    )
    extras = [c for c in typed.columns if c not in LEDGER_COLUMNS and c not in _DERIVED]
    return derived.select(*SILVER_COLUMNS, *extras)


def silver_rows(raw: DataFrame) -> DataFrame:
    """Raw ledger rows to silver rows: ``enforce_schema`` then ``derive_delinquency``."""
    return derive_delinquency(enforce_schema(raw))
