"""Loss reports and forecasts on a few loans, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from loanbook.functions.calendar import as_date
from loanbook.operators.forecast import roll_rate_forecast
from loanbook.operators.restatement import cohort_loss_curves, cured_loans, loss_provision_matrix, roll_rate_matrix

COLUMNS = "loan_id string, snapshot_date date, loan_start_date date, loan_amt float, balance float, mob int, dpd int"


def current(spark, *rows):
    """Current versions: (loan, date, start, amount, balance, month on book, dpd)."""
    day = lambda text: text and as_date(text)
    return spark.createDataFrame([(r[0], day(r[1]), day(r[2]), *r[3:]) for r in rows], COLUMNS)


def test_a_loan_is_lost_once_with_its_balance_at_that_date(spark):
    got = cohort_loss_curves(current(spark,
        ("a", "2024-01-01", "2023-12-05", 1000.0, 900.0, 1, 0),
        ("a", "2024-02-01", "2023-12-05", 1000.0, 800.0, 2, 95),
        ("a", "2024-03-01", "2023-12-05", 1000.0, 700.0, 3, 120),
        ("b", "2024-01-01", "2023-12-20", 3000.0, 3000.0, 1, None),
        ("c", "2024-01-01", None, 5000.0, 5000.0, 1, 99),
        ("d", "2024-01-01", "2024-01-01", 0.0, 0.0, 0, 0),
    ))
    december, january = dt.date(2023, 12, 1), dt.date(2024, 1, 1)
    assert {tuple(r) for r in got.collect()} == {
        (december, 1, 4000.0, 0.0, 0.0), (december, 2, 4000.0, 800.0, 0.2), (december, 3, 4000.0, 800.0, 0.2), (january, 0, 0.0, 0.0, None)
    }


def test_provision_is_balance_times_last_years_default_rate(spark):
    start = "2023-01-01"
    got = loss_provision_matrix(current(spark,
        ("a", "2023-12-01", start, 1.0, 500.0, 1, 0),
        ("a", "2024-05-15", start, 1.0, 400.0, 2, 90),
        ("b", "2023-12-01", start, 1.0, 500.0, 1, 0),
        ("b", "2024-12-01", start, 1.0, 100.0, 3, 0),
        ("c", "2024-12-01", start, 1.0, 60.0, 3, 40),
        ("d", "2023-11-30", start, 1.0, 60.0, 3, 99),
    ), "2024-12-01")
    assert {tuple(r) for r in got.collect()} == {("current", 1, 100.0, 2, 0.5, 50.0), ("30-59", 1, 60.0, 0, None, None)}


def test_roll_rates_and_forecast(spark):
    rows = current(spark,
        ("a", "2024-01-01", None, 1.0, 1.0, 1, 0),
        ("a", "2024-02-01", None, 1.0, 1.0, 2, 10),
        ("b", "2024-01-01", None, 1.0, 1.0, 1, 0),
        ("b", "2024-02-01", None, 1.0, 1.0, 2, 0),
        ("b", "2024-04-01", None, 1.0, 1.0, 4, 70),
    )
    matrix = roll_rate_matrix(rows, "2024-01-01", "2024-12-01")
    assert {tuple(r) for r in matrix.collect()} == {("current", "1-29", 1, 0.5), ("current", "current", 1, 0.5)}
    start = spark.createDataFrame([("current", 8.0), ("90+", 3.0)], "bucket string, loans double")
    got = {(r["horizon"], r["bucket"]): r["loans"] for r in roll_rate_forecast(start, matrix, 2).collect()}
    assert len(got) == 12
    assert {k: v for k, v in got.items() if v} == {
        (1, "current"): 4.0, (1, "1-29"): 4.0, (1, "90+"): 3.0, (2, "current"): 2.0, (2, "1-29"): 6.0, (2, "90+"): 3.0
    }


def test_cure_is_the_first_clean_date_after_the_first_bad_one(spark):
    got = cured_loans(current(spark,
        ("a", "2024-01-01", None, 1.0, 1.0, 1, 0),
        ("a", "2024-02-01", None, 1.0, 1.0, 2, 30),
        ("a", "2024-03-01", None, 1.0, 1.0, 3, 5),
        ("a", "2024-04-01", None, 1.0, 1.0, 4, 0),
        ("b", "2024-01-01", None, 1.0, 1.0, 1, 0),
        ("b", "2024-02-01", None, 1.0, 1.0, 2, 29),
    ))
    assert [tuple(r) for r in got.collect()] == [("a", dt.date(2024, 2, 1), dt.date(2024, 4, 1))]
