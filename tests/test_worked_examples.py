"""Typing, bad rates and stored layers on made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanbook.functions.parsing import parse_integer
from loanbook.operators.analysis import bad_rate_by_mob, bad_rate_curve, final_installment_outcomes, matured_cohort_filter, table_preview
from loanbook.operators.silver import silver_rows
from loanbook.plans.backfill import monthly_backfill
from loanbook.plans.stages import Datamart, build_silver
from loanbook.sources import layers
from tests.rows import raw_frame, raw_row

D = dt.date
SILVER = "loan_id string, loan_start_date date, installment_num int, mob int, dpd int"


def test_integers_are_cut_off_digit_by_digit(spark):
    expected = {
        ".9999999999": 0, "6.9999999999e0": 6, "-.5": 0, "69.9e-1": 6, "0.0699e2": 6, "1e3": 1000, "2.147483647E9": 2147483647, "2.147483648e9": None,
        "1e99999999999": None, "1e-99999999999": 0, "0e99999999999": 0, "-6.9999999999999999999999999999999999999999": -6, "e5": None, ".": None, "5.": 5, "+7": 7,
        "1e2.5": None, "000000000000000000000000000000000000000000006": 6, "-12.5e1": -125, "NaN": None, "": None,
    }
    rows = spark.createDataFrame([(t,) for t in expected], "text string")
    assert {r["text"]: r["n"] for r in rows.select("text", parse_integer(F.col("text")).alias("n")).collect()} == expected


def test_seventy_million_missed_installments_are_bad(spark):
    got = silver_rows(raw_frame(spark, [raw_row(due_amt="0.01", overdue_amt="700000")])).select("installments_missed", "dpd").first()
    assert got["installments_missed"] > 69_999_000 and got["dpd"] > 2_000_000_000


def test_bad_rates_count_rows_of_matured_loans(spark):
    silver = spark.createDataFrame([
        ("a", D(2023, 5, 1), 10, 10, 30), ("a", D(2023, 5, 1), 10, 10, 30), ("b", D(2023, 12, 31), 10, 10, 29), ("c", D(2023, 1, 1), 10, 10, None),
        ("d", D(2024, 1, 1), 10, 10, 99), ("e", None, 10, 10, 99), ("a", D(2023, 5, 1), 2, 2, 0), ("b", D(2023, 12, 31), 1, 1, 45),
    ], SILVER)
    curve = bad_rate_curve(bad_rate_by_mob(silver)).collect()
    assert [tuple(r) for r in curve] == [(1, 1.0), (2, 0.0), (10, 0.5)]
    outcomes = final_installment_outcomes(matured_cohort_filter(silver)).collect()
    assert sorted((r["loan_id"], r["dpd_flag"]) for r in outcomes) == [("a", 1), ("a", 1), ("b", 0), ("c", 0)]


def test_preview_is_in_order_with_missing_values_first(spark):
    rows = [("b", "x", 1, "t", D(2024, 1, 1)), (None, "x", 1, "t", D(2024, 1, 1)), ("a", "y", 0, "t", D(2024, 1, 1)), ("a", "x", 0, "t", D(2024, 1, 1)), ("z", "x", 0, "t", D(2023, 1, 1))]
    labels = spark.createDataFrame(rows, "loan_id string, Customer_ID string, label int, label_def string, snapshot_date date")
    assert [(r["loan_id"], r["Customer_ID"]) for r in table_preview(labels, 4).collect()] == [("z", "x"), (None, "x"), ("a", "x"), ("a", "y")]


def test_backfill_goes_on_when_the_export_gains_a_column(spark, scratch_dir):
    month = lambda m: dt.datetime(2023, m, 1)
    old = raw_frame(spark, [raw_row(loan_id=f"L{m}", snapshot_date=month(m)) for m in (1, 2)])
    new = raw_frame(spark, [raw_row(loan_id=f"L{m}", snapshot_date=month(m)) for m in (3, 4)]).withColumn("branch", F.lit("north"))
    mart = Datamart(scratch_dir)
    monthly_backfill(spark, old, mart, "2023-01-01", "2023-02-01")
    labels = monthly_backfill(spark, new, mart, "2023-03-01", "2023-04-01")
    assert sorted(r["loan_id"] for r in labels.collect()) == ["L1", "L2", "L3", "L4"]
    build_silver(spark, mart, [month(m).date() for m in (2, 3)])  # dates of both kinds in one run
    assert layers.read_silver(spark, mart.silver).count() == 4
