"""Backfill properties: range equals one-date runs, reruns, restarts and refreshes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanbook.functions.calendar import month_starts
from loanbook.plans.backfill import backfill_layers, exports_mark, monthly_backfill, record_layer, run_key
from loanbook.plans.stages import Datamart, build_gold, build_silver, build_gold_for_definitions, land_bronze
from loanbook.sources import layers
from loanbook.sources.ledger import read_ledger_table
from loanbook.operators.restatement import current_versions
from tests.rows import raw_frame, raw_row

START, END = "2024-01-01", "2024-06-01"


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_range_equals_one_date_runs(spark, tiny, scratch_dir):
    ledger = read_ledger_table(spark, tiny)
    whole = monthly_backfill(spark, ledger, Datamart(f"{scratch_dir}/range"), START, END)
    single = Datamart(f"{scratch_dir}/single")
    for day in month_starts(START, END):
        land_bronze(ledger, single, [day])
        build_silver(spark, single, [day])
        build_gold(spark, single, [day], 30, 6)
    assert whole.count() > 0
    assert _same(whole, layers.read_gold(spark, single.gold))
    assert _same(layers.read_silver(spark, f"{scratch_dir}/range/silver"), layers.read_silver(spark, single.silver))


def test_rerun_changes_nothing_and_outside_dates_stay(spark, tiny, scratch_dir):
    ledger = read_ledger_table(spark, tiny)
    mart = Datamart(scratch_dir)
    monthly_backfill(spark, ledger, mart, "2023-01-01", "2023-03-01")
    before = layers.read_gold(spark, mart.gold).collect()
    first = monthly_backfill(spark, ledger, mart, START, END).collect()
    again = monthly_backfill(spark, ledger, mart, START, END, resume=False).collect()
    assert sorted(first) == sorted(again)
    old = [r for r in again if r["snapshot_date"] < dt.date(2023, 4, 1)]
    assert sorted(old) == sorted(before)


def test_restart_after_stop_matches_uninterrupted(spark, tiny, scratch_dir):
    ledger = read_ledger_table(spark, tiny)
    days = month_starts(START, END)
    clean = monthly_backfill(spark, ledger, Datamart(f"{scratch_dir}/clean"), START, END)
    stopped = Datamart(f"{scratch_dir}/stopped")
    written = land_bronze(ledger, stopped, days)
    record_layer(spark, stopped, run_key(days, 30, 6), "stopped-attempt", "bronze", written.rows, exports_mark(written.rows, written.latest))
    build_silver(spark, stopped, days[:2])
    run = backfill_layers(spark, ledger, stopped, days)
    assert run.skipped == ["bronze"] and run.attempt == "stopped-attempt"
    assert _same(layers.read_gold(spark, stopped.gold), clean)
    assert _same(layers.read_silver(spark, stopped.silver), layers.read_silver(spark, f"{scratch_dir}/clean/silver"))


def test_definitions_live_side_by_side(spark, tiny, scratch_dir):
    ledger = read_ledger_table(spark, tiny)
    mart = Datamart(scratch_dir)
    days = month_starts(START, END)
    backfill_layers(spark, ledger, mart, days, layers_to_run=("bronze", "silver"))
    definitions = spark.read.parquet(f"{tiny}/label_definitions.parquet")
    build_gold_for_definitions(spark, mart, days, definitions)
    stored = layers.read_gold(spark, mart.gold)
    tags = {r[0] for r in stored.select("label_def").distinct().collect()}
    assert "30dpd_6mob" in tags and "60dpd_None" not in tags
    single = Datamart(f"{scratch_dir}/single")
    backfill_layers(spark, ledger, single, days)
    assert _same(stored.where(F.col("label_def") == "30dpd_6mob"), layers.read_gold(spark, single.gold))


def test_completed_run_is_rerun_in_full(spark, tiny, scratch_dir):
    ledger = read_ledger_table(spark, tiny)
    mart = Datamart(scratch_dir)
    days = month_starts(START, END)
    first = backfill_layers(spark, ledger, mart, days)
    assert first.skipped == []
    # New exports arrive for the same range: a rerun must pick them up.
    fewer = ledger.where(F.col("loan_id") != F.lit("LN000000000027"))
    second = backfill_layers(spark, fewer, mart, days)
    assert second.skipped == [] and second.attempt != first.attempt
    assert _same(layers.read_gold(spark, mart.gold), monthly_backfill(spark, fewer, Datamart(f"{scratch_dir}/fresh"), START, END))


def test_empty_range_writes_nothing_and_reads_empty(spark, tiny, scratch_dir):
    ledger = read_ledger_table(spark, tiny)
    labels = monthly_backfill(spark, ledger, Datamart(scratch_dir), "2023-05-01", "2023-03-15")
    assert labels.count() == 0
    assert labels.columns == ["loan_id", "Customer_ID", "label", "label_def", "snapshot_date"]


def test_stopped_run_is_continued_only_for_the_same_exports(spark, scratch_dir):
    days = [dt.date(2023, 7, 1)]
    first, mart = raw_frame(spark, [raw_row()]), Datamart(scratch_dir)
    backfill_layers(spark, first, mart, days, layers_to_run=("bronze",))
    more = raw_frame(spark, [raw_row(), raw_row(loan_id="LN2")])
    assert backfill_layers(spark, more, mart, days, layers_to_run=("bronze",)).skipped == []
    assert backfill_layers(spark, more, mart, days).skipped == ["bronze"]
    assert layers.read_gold(spark, mart.gold).count() == 2


def test_row_counts_name_a_month_that_came_out_short(spark, scratch_dir):
    from loanbook.plans.backfill import backfill_row_counts, incomplete_dates

    july, august, september = dt.date(2023, 7, 1), dt.date(2023, 8, 1), dt.date(2023, 9, 1)
    rows = [raw_row(), raw_row(), raw_row(snapshot_date=dt.datetime(2023, 8, 1), installment_num="7")]
    mart = Datamart(scratch_dir)
    backfill_layers(spark, raw_frame(spark, rows[1:]), mart, [july, august, september])
    counts = backfill_row_counts(spark, raw_frame(spark, rows), mart, [july, august, september])
    assert {tuple(r) for r in counts.collect()} == {(july, 2, 1, 1, 1), (august, 1, 1, 1, 0), (september, 0, 0, 0, 0), (None, 3, 2, 2, 1)}
    assert [r["snapshot_date"] for r in incomplete_dates(counts).collect()] == [july]


def test_tables_are_read_through_a_path_pattern(spark, scratch_dir):
    days = [dt.date(2023, 7, 1)]
    backfill_layers(spark, raw_frame(spark, [raw_row()]), Datamart(scratch_dir), days)
    flat = spark.read.parquet(f"{scratch_dir}/silver").withColumn("snapshot_date", F.to_date("snapshot_date"))
    flat.write.parquet(f"{scratch_dir}/flat/silver_loan_daily_2023_07_01.parquet")
    assert layers.read_silver(spark, f"{scratch_dir}/flat/*").count() == 1
