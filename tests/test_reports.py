"""Reports against the SQL restatement, and accuracy bounds of the approximate ones."""

from __future__ import annotations

import bisect

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook import jobs_sql as sql
from tests.sqlcheck import assert_matches_sql

# Jobs that read the tables without writing layers, each with its SQL restatement.
PURE = {
    "snapshot_row_counts": sql.SNAPSHOT_ROW_COUNTS,
    "bad_rate_by_mob": sql.BAD_RATE_BY_MOB,
    "vintage_bad_rate_curves": sql.VINTAGE_BAD_RATE_CURVES,
    "cumulative_bad_rate_by_mob": sql.CUMULATIVE_BAD_RATE_BY_MOB,
    "dpd_bucket_distribution": sql.DPD_BUCKET_DISTRIBUTION,
    "portfolio_snapshot_summary": sql.PORTFOLIO_SNAPSHOT_SUMMARY,
    "latest_loan_state": sql.LATEST_LOAN_STATE,
    "first_bad_mob": sql.FIRST_BAD_MOB,
    "cured_loans": sql.CURED_LOANS,
    "roll_rate_matrix": sql.ROLL_RATE_MATRIX,
    "customer_delinquency_rollup": sql.CUSTOMER_DELINQUENCY_ROLLUP,
    "label_class_balance": sql.LABEL_CLASS_BALANCE,
    "label_definition_sensitivity": sql.LABEL_DEFINITION_SENSITIVITY,
    "label_vs_final_outcome": sql.LABEL_VS_FINAL_OUTCOME,
    "approx_heavy_customers": sql.APPROX_HEAVY_CUSTOMERS,
    "mob_filter": sql.MOB_FILTER,
    "matured_cohort_filter": sql.MATURED_COHORT_FILTER,
    "final_installment_outcomes": sql.FINAL_INSTALLMENT_OUTCOMES,
    "label_projection": sql.LABEL_PROJECTION,
    "month_on_book": sql.MONTH_ON_BOOK,
    "installments_missed": sql.INSTALLMENTS_MISSED,
    "first_missed_date": sql.FIRST_MISSED_DATE,
    "days_past_due": sql.DAYS_PAST_DUE,
    "dpd_threshold_flag": sql.DPD_THRESHOLD_FLAG,
    "label_definition_tag": sql.LABEL_DEFINITION_TAG,
    "run_request_dates": sql.RUN_REQUEST_DATES,
    "ledger_duplicate_audit": sql.LEDGER_DUPLICATE_AUDIT,
    "loan_customer_conflicts": sql.LOAN_CUSTOMER_CONFLICTS,
    "loan_panel_gaps": sql.LOAN_PANEL_GAPS,
    "late_row_report": sql.LATE_ROW_REPORT,
    "customer_key_variants": sql.CUSTOMER_KEY_VARIANTS,
    "arrears_reconciliation": sql.ARREARS_RECONCILIATION,
    "snapshot_filter_job": sql.SNAPSHOT_FILTER,
    "enforce_schema_job": sql.ENFORCE_SCHEMA,
    "fill_numeric_nulls_job": sql.FILL_NUMERIC_NULLS,
    "label_stability": sql.LABEL_STABILITY,
    "arrears_roll_forward": sql.ARREARS_ROLL_FORWARD,
    "vintage_roll_rates": sql.VINTAGE_ROLL_RATES,
}

# Jobs that write a fresh datamart and return what they stored.
STORED = {
    "bronze_ingest": sql.BRONZE_INGEST,
    "silver_loan_table": sql.SILVER_LOAN_TABLE,
    "gold_label_store": sql.GOLD_LABEL_STORE,
    "monthly_backfill": sql.MONTHLY_BACKFILL,
    "label_store_readback": sql.LABEL_STORE_READBACK,
    "multi_definition_label_store": sql.MULTI_DEFINITION_LABEL_STORE,
    "ledger_restatement_merge": sql.LEDGER_RESTATEMENT_MERGE,
    "incremental_snapshot_refresh": sql.INCREMENTAL_SNAPSHOT_REFRESH,
    "ledger_quarantine": sql.LEDGER_QUARANTINE,
    "parquet_history_scan": sql.PARQUET_HISTORY_SCAN,
    "csv_snapshot_sink": sql.CSV_SNAPSHOT_SINK,
    "parquet_snapshot_sink": sql.PARQUET_SNAPSHOT_SINK,
    "one_date_ingest": sql.ONE_DATE_INGEST,
}

ORDERED = {
    "bad_rate_curve": sql.BAD_RATE_CURVE,
    "table_preview": sql.TABLE_PREVIEW,
    "top_customer_exposure": sql.TOP_CUSTOMER_EXPOSURE,
    "bad_rate_report": sql.BAD_RATE_REPORT,
}

# The odd copy repeats keys with tied export times; there the SQL restatement may
# keep another of the tied rows, which the jobs are free to choose.
TIED_KEYS = {"latest_loan_state", "first_bad_mob", "cured_loans", "roll_rate_matrix",
             "customer_delinquency_rollup", "arrears_reconciliation", "ledger_restatement_merge",
             "label_stability", "arrears_roll_forward", "vintage_roll_rates"}


@pytest.mark.parametrize("name", sorted(PURE))
def test_pure_jobs_match_sql(spark, small, name):
    assert_matches_sql(getattr(jobs, name)(spark, small), PURE[name], small)


@pytest.mark.parametrize("name", sorted(set(PURE) - TIED_KEYS))
def test_pure_jobs_match_sql_on_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd), PURE[name], odd)


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_jobs_match_sql(spark, tiny, name):
    assert_matches_sql(getattr(jobs, name)(spark, tiny), STORED[name], tiny)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_jobs_match_sql_in_order(spark, small, name):
    assert_matches_sql(getattr(jobs, name)(spark, small), ORDERED[name], small, ordered=True)


def test_approx_distinct_customers_within_five_percent(spark, odd):
    exact = {
        r[0]: r[1]
        for r in jobs.range_silver(spark, odd).groupBy("snapshot_date").agg(F.countDistinct("Customer_ID")).collect()
    }
    approx = {r[0]: r[1] for r in jobs.approx_distinct_customers(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, day


def test_approx_percentiles_rank_error(spark, odd):
    silver = jobs.range_silver(spark, odd).where(F.col("dpd") > 0)
    values: dict = {}
    for day, dpd in silver.select("snapshot_date", "dpd").collect():
        values.setdefault(day, []).append(dpd)
    got = {r[0]: r for r in jobs.approx_dpd_percentiles(spark, odd).collect()}
    assert got.keys() == values.keys()
    for day, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[day][col]
            low, high = bisect.bisect_left(vs, v), bisect.bisect_right(vs, v)
            assert low <= q * n + 0.01 * n + 1 and high >= q * n - 0.01 * n - 1, (day, col)


def test_heavy_customers_include_dealer(spark, odd):
    rows = {r[0]: r[1] for r in jobs.approx_heavy_customers(spark, odd).collect()}
    assert "CUS900000000001" in rows


def test_roll_rate_forecast_against_matrix_powers(spark, small):
    from loanbook.operators import restatement
    from loanbook.schema import DPD_BUCKETS

    current = jobs.current_rows(spark, small)
    matrix = restatement.roll_rate_matrix(current, "2023-01-01", "2024-12-01").collect()
    start = {r["bucket"]: r["loans"] for r in restatement.loans_per_bucket(current, "2024-12-01").collect()}
    index = {b: i for i, b in enumerate(DPD_BUCKETS)}
    m = np.zeros((6, 6))
    for r in matrix:
        m[index[r["from_bucket"]], index[r["to_bucket"]]] = r["share"]
    for b, i in index.items():
        if m[i].sum() == 0:
            m[i, i] = 1.0
    v = np.array([start.get(b, 0.0) for b in DPD_BUCKETS])
    got = {(r["horizon"], r["bucket"]): r["loans"] for r in jobs.roll_rate_forecast(spark, small).collect()}
    assert len(got) == 72
    for h in range(1, 13):
        v = v @ m
        for b, i in index.items():
            assert got[(h, b)] == pytest.approx(v[i], rel=1e-9, abs=1e-9)
        assert sum(got[(h, b)] for b in DPD_BUCKETS) == pytest.approx(sum(start.values()))


def test_row_counts_fill_empty_months_and_total(spark, tiny):
    import datetime as dt

    got = {r[0]: r[1] for r in jobs.snapshot_row_counts(spark, tiny, start="2025-11-15", end="2026-02-01").collect()}
    assert set(got) == {dt.date(2025, 11, 1), dt.date(2025, 12, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1), None}
    assert got[dt.date(2025, 11, 1)] > 0 and got[dt.date(2026, 1, 1)] == 0 and got[dt.date(2026, 2, 1)] == 0
    assert got[None] == sum(v for k, v in got.items() if k is not None)
    empty = {r[0]: r[1] for r in jobs.snapshot_row_counts(spark, tiny, start="2023-05-01", end="2023-03-15").collect()}
    assert empty == {None: 0}


def test_single_pass_outcome_cross_equals_two_table_version(spark, odd):
    from loanbook.operators import analysis
    from loanbook.operators.labels import gold_rows

    silver = jobs.range_silver(spark, odd)
    outcomes = analysis.final_installment_outcomes(analysis.matured_cohort_filter(silver))
    two_tables = analysis.label_vs_final_outcome(gold_rows(silver, 30, 6), outcomes)
    one_pass = analysis.label_vs_final_outcome_from_silver(silver)
    assert sorted(two_tables.collect()) == sorted(one_pass.collect())
