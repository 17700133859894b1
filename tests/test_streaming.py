"""Streaming jobs equal their batch jobs, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanbook.operators.cleaning import midnight_rows
from loanbook.operators.labels import gold_rows
from loanbook.operators.restatement import current_versions, latest_loan_state
from loanbook.operators.silver import silver_rows
from loanbook.sources import layers
from loanbook.sources.ledger import read_ledger_table
from loanbook.streaming import ledger_stream as ls

CUTS = [dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 9, 1)]


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(ledger, landing, low, high):
    cond = F.lit(True)
    if low is not None:
        cond = cond & (F.col("extracted_at") > F.lit(low))
    if high is not None:
        cond = cond & (F.col("extracted_at") <= F.lit(high))
    ledger.where(cond).write.mode("append").parquet(landing)


def _run_in_two_parts(spark, ledger, scratch, start):
    """Stream the first exports, stop, then restart on the rest from the checkpoint."""
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    edges = [None, *CUTS, None]
    for low, high in list(zip(edges, edges[1:]))[:2]:
        _land(ledger, landing, low, high)
    ls.run_until_caught_up(start(ls.ledger_stream(spark, landing, files_per_batch=1), out, checkpoint))
    for low, high in list(zip(edges, edges[1:]))[2:]:
        _land(ledger, landing, low, high)
    ls.run_until_caught_up(start(ls.ledger_stream(spark, landing, files_per_batch=1), out, checkpoint))
    # A third start with nothing new must change nothing.
    ls.run_until_caught_up(start(ls.ledger_stream(spark, landing, files_per_batch=1), out, checkpoint))
    return out


@pytest.fixture(scope="module")
def ledger(spark, tiny):
    return read_ledger_table(spark, tiny)


def test_stream_bronze(spark, ledger, scratch_dir):
    out = _run_in_two_parts(spark, ledger, scratch_dir, ls.stream_bronze)
    assert _same(layers.read_bronze(spark, out), midnight_rows(ledger))


def test_stream_silver_and_labels(spark, ledger, scratch_dir):
    out = _run_in_two_parts(spark, ledger, f"{scratch_dir}/silver", ls.stream_silver)
    assert _same(layers.read_silver(spark, out), silver_rows(midnight_rows(ledger)))
    labels = _run_in_two_parts(spark, ledger, f"{scratch_dir}/labels", ls.stream_labels)
    assert _same(layers.read_gold(spark, labels), gold_rows(silver_rows(midnight_rows(ledger)), 30, 6))


def test_stream_counts(spark, ledger, scratch_dir):
    out = _run_in_two_parts(spark, ledger, scratch_dir, ls.stream_snapshot_counts)
    expected = ledger.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"))
    assert _same(ls.read_snapshot_counts(spark, out), expected)


def test_stream_latest_state(spark, ledger, scratch_dir):
    out = _run_in_two_parts(spark, ledger, scratch_dir, ls.stream_latest_loan_state)
    assert _same(ls.read_latest_state(spark, out), latest_loan_state(current_versions(ledger)))
