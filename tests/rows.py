"""Building small raw-ledger tables for tests."""

from __future__ import annotations

import datetime as dt

from loanbook.schema import LEDGER_COLUMNS, RAW_LEDGER_SCHEMA
from loanbook.sources.frames import literal_frame

EXPORTED = dt.datetime(2024, 1, 2, 8, 0, 0)


def raw_row(**values) -> tuple:
    """A raw ledger row: a one-month-old loan with sensible defaults, overridden by ``values``.

    The keys and amounts are made up for the tests.
    """
    row = {
        "loan_id": "LN000000000001",
        "Customer_ID": "CUS000000000001",
        "loan_start_date": "2023-01-01",
        "tenure": "10",
        "installment_num": "6",
        "loan_amt": "10000.0",
        "due_amt": "1000.0",
        "paid_amt": "0.0",
        "overdue_amt": "0.0",
        "balance": "6000.0",
        "snapshot_date": dt.datetime(2023, 7, 1),
        "extracted_at": EXPORTED,
    }
    row.update(values)
    return tuple(row[c] for c in LEDGER_COLUMNS)


def raw_frame(spark, rows):
    return literal_frame(spark, list(rows), RAW_LEDGER_SCHEMA)
