"""The stored history of versions: loads in any order, replays, and looking back in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanbook import jobs
from loanbook import jobs_sql as sql
from loanbook.operators.restatement import merge_versions
from loanbook.plans import history
from loanbook.plans.history import add_exports, read_history, valid_at
from tests.rows import raw_frame, raw_row
from tests.sqlcheck import assert_matches_sql

JULY, AUGUST = dt.datetime(2023, 7, 1), dt.datetime(2023, 8, 1)
T1, T2, T3 = (dt.datetime(2023, 9, d) for d in (1, 2, 3))


def export(spark, *rows):
    return raw_frame(spark, [raw_row(loan_id=i, snapshot_date=d, paid_amt=p, extracted_at=t) for i, d, p, t in rows])


def content(spark, root):
    return sorted(
        (r["loan_id"], r["snapshot_date"].month, r["paid_amt"], r["version"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
        for r in read_history(spark, root).collect()
    )


def test_loads_in_any_order_and_replays_give_the_same_history(spark, scratch_dir):
    first = export(spark, ("a", JULY, "1", T1), ("a", JULY, "1", T1), ("b", JULY, "5", T1), ("a", AUGUST, "7", T1))
    second = export(spark, ("a", JULY, "2", T2), ("a", JULY, "2.0", T2), (None, JULY, "9", T2))
    third = export(spark, ("a", JULY, "3", T3), ("b", dt.datetime(2023, 7, 1, 12), "9", T3))
    expected = [("a", 7, 1.0, 1, 1, 2), ("a", 7, 2.0, 2, 2, 3), ("a", 7, 2.0, 2, 2, 3), ("a", 7, 3.0, 3, 3, None), ("a", 8, 7.0, 1, 1, None), ("b", 7, 5.0, 1, 1, None)]
    for name, loads in {"in-order": [first, second, third], "backwards": [third, second, first, second]}.items():
        for load in loads:
            add_exports(spark, load, f"{scratch_dir}/{name}")
        assert content(spark, f"{scratch_dir}/{name}") == expected
    then = valid_at(read_history(spark, f"{scratch_dir}/in-order"), F.lit(T2).cast("timestamp_ntz"))
    assert sorted((r["loan_id"], r["paid_amt"]) for r in then.collect()) == [("a", 2.0), ("a", 2.0), ("a", 7.0), ("b", 5.0)]


def test_a_load_that_stopped_is_not_seen(spark, scratch_dir):
    add_exports(spark, export(spark, ("a", JULY, "1", T1)), scratch_dir)
    # What a write that stopped halfway leaves: a part without its success mark.
    read_history(spark, scratch_dir).limit(0).write.parquet(f"{scratch_dir}/part=000000002/snapshot_date=2023-07-01")
    assert content(spark, scratch_dir) == [("a", 7, 1.0, 1, 1, None)]
    add_exports(spark, export(spark, ("a", JULY, "2", T2)), scratch_dir)
    assert content(spark, scratch_dir) == [("a", 7, 1.0, 1, 1, 2), ("a", 7, 2.0, 2, 2, None)]


def test_no_exports_no_history(spark, scratch_dir):
    add_exports(spark, export(spark), f"{scratch_dir}/none")
    assert content(spark, f"{scratch_dir}/none") == []


def test_history_matches_sql(spark, tiny):
    got = jobs.ledger_version_history(spark, tiny)
    assert_matches_sql(got, sql.LEDGER_VERSION_HISTORY, tiny)
    latest = got.where(F.col("valid_to").isNull()).withColumnRenamed("valid_from", "extracted_at")
    assert merge_versions(latest).exceptAll(jobs.current_rows(spark, tiny)).count() == 0


def test_a_load_shuffles_its_rows_once(spark, scratch_dir, monkeypatch, capsys):
    monkeypatch.setattr(history, "write_part", lambda rows, *_, **__: rows.explain())
    add_exports(spark, export(spark, ("a", JULY, "1", T1), ("b", AUGUST, "2", T1)), f"{scratch_dir}/shuffles")
    plan = capsys.readouterr().out
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "loan_id" in line or "_share" in line and "Exchange" in line]) == 1
