"""Retention purges and monthly drift on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from loanbook.operators.drift import snapshot_drift
from loanbook.plans.backfill import backfill_layers
from loanbook.plans.retention import purge_expired
from loanbook.plans.stages import Datamart
from loanbook.sources import layers
from tests.rows import raw_frame, raw_row

JUNE, JULY = dt.datetime(2023, 6, 1), dt.datetime(2023, 7, 1)


def test_expired_borrowers_leave_every_layer(spark, scratch_dir):
    late = dt.datetime(2024, 3, 15, 9)
    ledger = raw_frame(spark, [
        raw_row(loan_id="gone", Customer_ID="A", snapshot_date=JULY), raw_row(loan_id=None, Customer_ID=" a ", snapshot_date=JULY),
        raw_row(loan_id="kept", Customer_ID="B", snapshot_date=JULY), raw_row(loan_id="other", Customer_ID="b", snapshot_date=late),
        raw_row(loan_id="by key", Customer_ID="C", snapshot_date=JULY), raw_row(loan_id=None, Customer_ID="c", snapshot_date=late),
        raw_row(loan_id="no key", Customer_ID=None, snapshot_date=JULY), raw_row(loan_id=None, Customer_ID="nobody", snapshot_date=JULY),
    ])
    mart, days = Datamart(scratch_dir), [JUNE.date(), JULY.date()]
    backfill_layers(spark, ledger, mart, days)
    count = lambda: {tuple(r) for r in purge_expired(spark, ledger, mart, days, "2024-01-01").collect()}
    july, june = JULY.date(), JUNE.date()
    assert count() == {(layer, d, *n) for layer in ("bronze", "silver", "gold") for d, n in ((june, (0, 0)), (july, (3, 3)))}
    left = {"kept", "by key", None}
    for rows in (layers.read_bronze(spark, mart.bronze), layers.read_silver(spark, mart.silver), layers.read_gold(spark, mart.gold)):
        assert {r["loan_id"] for r in rows.collect()} == left and rows.count() == 3
    assert count() == {(layer, d, 0, n) for layer in ("bronze", "silver", "gold") for d, n in ((june, 0), (july, 3))}


def test_drift_is_the_greatest_gap_between_shares(spark):
    day = lambda m: dt.date(2023, m, 1)
    rows = [(day(1), 1.0, None), (day(1), 2.0, None), (day(1), 2.0, None), (day(1), 4.0, 1)]
    rows += [(day(2), 4.0, 1), (day(2), 2.0, 1), (day(3), 9.0, 3), (day(3), 5.0, 3), (day(5), 5.0, 3)]
    silver = spark.createDataFrame(rows, "snapshot_date date, balance float, dpd int")
    got = {(r["column_name"], r["snapshot_date"].month): r["shift"] for r in snapshot_drift(silver, ["balance", "dpd"]).collect()}
    assert got == {("balance", 2): pytest.approx(0.25), ("balance", 3): 1.0, ("dpd", 2): 0.0, ("dpd", 3): 1.0}
