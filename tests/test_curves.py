"""Survival curves and effective rates on a few loans, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from loanbook import jobs
from loanbook import jobs_sql as sql
from loanbook.operators.returns import loan_effective_rates
from loanbook.operators.survival import default_survival_curves
from tests.sqlcheck import assert_matches_sql


def test_running_loans_leave_without_counting_as_good(spark):
    start = dt.date(2023, 1, 9)
    rows = [("a", start, 3, m, 0) for m in (1, 2, 3)]  # ended well: at risk for good
    rows += [("b", start, 6, 1, None), ("b", start, 6, 2, 31), ("b", start, 6, 4, 0)]  # defaults at 2, once
    rows += [("c", start, 6, 1, 0), ("c", start, 6, 2, 29)]  # still running: leaves after 2
    rows += [("d", start, 6, 1, 0), ("d", start, 6, 4, 99), ("e", None, 6, 1, 99)]
    current = spark.createDataFrame(rows, "loan_id string, loan_start_date date, tenure int, mob int, dpd int")
    got = default_survival_curves(current).orderBy("mob").collect()
    vintage = dt.date(2023, 1, 1)
    assert [tuple(r)[:4] for r in got] == [(vintage, 1, 4, 0), (vintage, 2, 4, 1), (vintage, 3, 2, 0), (vintage, 4, 2, 1)]
    assert [r["survival"] for r in got] == pytest.approx([1, 0.75, 0.75, 0.375])


def test_survival_matches_sql(spark, small):
    assert_matches_sql(jobs.default_survival_curves(spark, small), sql.DEFAULT_SURVIVAL_CURVES, small)


PAID = {
    # Loan: principal, term, payments by month after the start; the factor worked out by hand.
    "one": (100.0, 1, {1: 110.0}, 1.1),
    "two": (100.0, 2, {2: 121.0}, 1.1),
    "both": (110.0, 2, {1: 55.0, 2: 60.5 + 6.05}, None),
    "even": (100.0, 2, {1: 50.0, 2: 50.0}, 1.0),
    "loss": (100.0, 1, {1: 25.0}, 0.25),
    "late": (100.0, 1, {1: 0.0, 3: 800.0}, 2.0),
    "none": (100.0, 1, {1: 0.0}, None),
    "back": (100.0, 2, {1: -1.0, 2: 120.0}, None),
    "free": (0.0, 1, {1: 5.0}, None),
    "long": (1000.0, 24, {m: 50.0 for m in range(1, 25)}, None),
}


def test_factor_discounts_payments_to_the_principal(spark):
    month = lambda m: dt.date(2023 + m // 12, m % 12 + 1, 1)
    rows = [(k, month(m), dt.date(2023, 1, 20), term, principal, paid) for k, (principal, term, pays, _) in PAID.items() for m, paid in {0: 7.0, **pays}.items()]
    rows += [("running", month(1), dt.date(2023, 1, 20), 5, 10.0, 2.0), ("no start", month(9), None, 1, 10.0, 2.0)]
    current = spark.createDataFrame(rows, "loan_id string, snapshot_date date, loan_start_date date, tenure int, loan_amt float, paid_amt float")
    got = {r["loan_id"]: r for r in loan_effective_rates(current).collect()}
    assert set(got) == set(PAID)
    for loan, (principal, _, pays, factor) in PAID.items():
        found = got[loan]["monthly_factor"]
        assert got[loan]["paid"] == pytest.approx(sum(pays.values()), rel=1e-6)
        if factor or loan in ("both", "long"):
            assert factor is None or found == pytest.approx(factor, rel=1e-12)
            assert sum(p / found**m for m, p in pays.items()) == pytest.approx(principal, rel=1e-6)
        else:
            assert found is None
    assert got["even"]["monthly_factor"] == 1.0
