"""Physical plans: filters reach the scan, partitions are pruned, no Python runs."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from loanbook import jobs
from loanbook.plans.stages import Datamart, land_bronze, build_silver
from loanbook.sources import layers
from loanbook.sources.ledger import read_ledger_table


def _explain(frame, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain(mode)
    return out.getvalue()


def _plan(frame) -> str:
    return _explain(frame, "simple")


def _formatted(frame) -> str:
    return _explain(frame, "formatted")


def test_snapshot_filter_is_pushed_to_the_scan(spark, small):
    plan = _formatted(jobs.snapshot_filter_job(spark, small))
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date" in plan


def test_range_reports_prune_columns_and_push_the_date_list(spark, small):
    plan = _formatted(jobs.bad_rate_by_mob(spark, small))
    assert "In(snapshot_date" in plan or "INSET" in plan
    assert "ReadSchema: struct<loan_start_date:string,installment_num:string,due_amt:string,overdue_amt:string,snapshot_date:timestamp_ntz>" in plan


def test_silver_date_read_prunes_partitions(spark, tiny, scratch_dir):
    mart = Datamart(scratch_dir)
    days = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    land_bronze(read_ledger_table(spark, tiny), mart, days)
    build_silver(spark, mart, days)
    plan = _formatted(layers.read_silver(spark, mart.silver, [days[0]]))
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "2024-01-01" in plan


def test_per_loan_history_merges_before_shuffling_by_loan(spark, small):
    plan = _plan(jobs.cured_loans(spark, small))
    # Copies are merged per (loan, date) inside each task, then the merged
    # rows are shuffled by loan for the window; no other exchange.
    assert "partial_max" in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert "hashpartitioning(loan_id" in exchanges[0] and "snapshot_date" not in exchanges[0].split("hashpartitioning")[1].split(")")[0]


def test_no_python_in_any_report_plan(spark, small):
    names = [
        "bad_rate_curve", "portfolio_snapshot_summary", "cumulative_bad_rate_by_mob", "roll_rate_matrix",
        "customer_key_variants", "ledger_duplicate_audit", "loan_panel_gaps", "approx_dpd_percentiles",
        "run_request_dates", "top_customer_exposure", "late_row_report",
    ]
    for name in names:
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_bronze_date_read_lists_only_its_partition(spark, tiny, scratch_dir):
    mart = Datamart(scratch_dir)
    days = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    land_bronze(read_ledger_table(spark, tiny), mart, days)
    plan = _formatted(layers.read_bronze_date(spark, mart.bronze, days[0]))
    locations = [line for line in plan.splitlines() if "Location:" in line]
    assert locations and all("snapshot_date=2024-01-01" in line for line in locations)
    assert not any("snapshot_date=2024-02-01" in line for line in locations)


def test_current_version_reports_read_only_their_columns(spark, small):
    needed = {
        jobs.cured_loans: "loan_id due_amt overdue_amt snapshot_date extracted_at",
        jobs.roll_rate_matrix: "loan_id due_amt overdue_amt snapshot_date extracted_at",
        jobs.customer_delinquency_rollup: "loan_id Customer_ID due_amt overdue_amt balance snapshot_date extracted_at",
    }
    for job, columns in needed.items():
        read = _formatted(job(spark, small)).split("ReadSchema: struct<")[1].split(">")[0]
        assert [c.split(":")[0] for c in read.split(",")] == columns.split()
