"""Alerts for monthly observations that did not arrive in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanbook import jobs_sql as sql
from loanbook.sources.ledger import read_ledger_table
from loanbook.streaming import ledger_stream as ls
from loanbook.streaming.alerts import raise_due_alerts, read_alerts, stream_missing_observations
from tests.rows import raw_frame, raw_row
from tests.sqlcheck import assert_matches_sql


def month(m):
    return dt.datetime(2023, m, 1)


def seen(loan, m, mob, exported=None, tenure="10"):
    return raw_row(loan_id=loan, snapshot_date=month(m), installment_num=str(mob), tenure=tenure, extracted_at=exported or month(m) + dt.timedelta(days=1))


BATCHES = [
    [seen("a", 1, 1), seen("b", 1, 1), seen("b", 1, 1), seen("done", 1, 10), seen("c", 1, 1)],
    [seen("a", 2, 2), seen("c", 2, 2, month(2) + dt.timedelta(days=3))],  # c comes just in time
    [raw_row(loan_id=None, snapshot_date=None, extracted_at=month(2) + dt.timedelta(days=4))],  # shows that February is over
    [seen("b", 2, 2, month(2) + dt.timedelta(days=9)), seen("a", 3, 3), seen("c", 3, 3), raw_row(snapshot_date=None, extracted_at=month(4))],
]


def test_alerts_come_once_and_with_the_first_later_row(spark, scratch_dir):
    got = []
    for i, rows in enumerate(BATCHES):
        for _ in range(2):  # a batch that is replayed changes nothing
            raise_due_alerts(spark, raw_frame(spark, rows), scratch_dir, i)
        got.append(sorted((r["loan_id"], r["missing_date"].month) for r in read_alerts(spark, scratch_dir).collect()))
    assert got == [[], [], [("b", 2)], [("b", 2)]]


def test_stream_goes_on_after_a_stop(spark, scratch_dir):
    for rows in (BATCHES[0] + BATCHES[1], BATCHES[2] + BATCHES[3] + [raw_row(snapshot_date=None, extracted_at=month(5))]):
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        stream = ls.ledger_stream(spark, f"{scratch_dir}/landing", files_per_batch=1)
        ls.run_until_caught_up(stream_missing_observations(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"))
    got = sorted((r["loan_id"], r["missing_date"].month) for r in read_alerts(spark, f"{scratch_dir}/out").collect())
    assert got == [("a", 4), ("b", 2), ("c", 4)]


def test_alerts_match_sql(spark, tiny, scratch_dir):
    ledger = read_ledger_table(spark, tiny)
    half = F.col("extracted_at") < F.lit(dt.datetime(2024, 2, 20)).cast("timestamp_ntz")
    for i, rows in enumerate((ledger.where(half), ledger.where(~half))):
        raise_due_alerts(spark, rows, scratch_dir, i)
    assert_matches_sql(read_alerts(spark, scratch_dir), sql.MISSING_OBSERVATION_ALERTS, tiny)
