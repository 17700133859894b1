"""Typing and delinquency rules on hand-made rows, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.operators.cleaning import enforce_schema, fill_numeric_nulls
from loanbook.operators.labels import gold_rows
from loanbook.operators.silver import silver_rows
from tests.rows import raw_frame, raw_row

D = dt.date
# Made-up edge rows, one per rule.
# case: (snapshot, due, overdue, installments_missed, first_missed_date, dpd, label)
EDGE_CASES = {
    "zero_over_zero": (D(2023, 1, 1), "0", "0", 0, None, 0, 0),
    "up_to_date": (D(2023, 7, 1), "1000", "0", 0, None, 0, 0),
    "inclusive_threshold": (D(2023, 7, 1), "1000", "1000", 1, D(2023, 6, 1), 30, 1),
    "thirty_one_day_month": (D(2023, 8, 1), "1000", "1000", 1, D(2023, 7, 1), 31, 1),
    "february": (D(2023, 3, 1), "1000", "1000", 1, D(2023, 2, 1), 28, 0),
    "leap_february": (D(2024, 3, 1), "1000", "1000", 1, D(2024, 2, 1), 29, 0),
    "tiny_arrears": (D(2023, 7, 1), "1000", "1", 1, D(2023, 6, 1), 30, 1),
    "rounds_up": (D(2023, 7, 1), "1000", "2500", 3, D(2023, 4, 1), 91, 1),
    "arrears_nothing_due": (D(2023, 7, 1), "0", "500", 0, None, None, 0),
    "null_amount_due": (D(2023, 7, 1), None, "500", 0, None, None, 0),
    "null_arrears": (D(2023, 7, 1), "1000", None, 0, None, 0, 0),
    "overpayment": (D(2023, 7, 1), "1000", "-1500", -1, None, 0, 0),
    "month_end_clamp": (D(2023, 3, 31), "1000", "1000", 1, D(2023, 2, 28), 31, 1),
    "float_rounding": (D(2023, 7, 1), "0.1", "0.3", 4, D(2023, 3, 1), 122, 1),
    "negative_amount_due": (D(2023, 7, 1), "-1000", "1000", -1, None, None, 0),
    "year_boundary": (D(2024, 1, 1), "1000", "2000", 2, D(2023, 11, 1), 61, 1),
    "nan_arrears": (D(2023, 7, 1), "1000", "NaN", 0, None, 0, 0),
}


@pytest.fixture(params=["true", "false"], ids=["ansi_on", "ansi_off"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_edge_rows(spark, ansi):
    rows = [
        raw_row(
            loan_id=name,
            snapshot_date=dt.datetime(day.year, day.month, day.day),
            due_amt=due,
            overdue_amt=overdue,
        )
        for name, (day, due, overdue, *_rest) in EDGE_CASES.items()
    ]
    silver = silver_rows(raw_frame(spark, rows))
    got = {r["loan_id"]: r for r in silver.collect()}
    labels = {r["loan_id"]: r["label"] for r in gold_rows(silver, 30, 6).collect()}
    for name, (_day, _due, _overdue, missed, first, dpd, label) in EDGE_CASES.items():
        row = got[name]
        assert row["installments_missed"] == missed, name
        assert row["first_missed_date"] == first, name
        assert row["dpd"] == dpd, name
        assert labels[name] == label, name


def test_typing_rules(spark, ansi):
    rows = [
        raw_row(loan_id="a", installment_num="3.0"),
        raw_row(loan_id="b", installment_num="3.7"),
        raw_row(loan_id="c", installment_num="x"),
        raw_row(loan_id="d", installment_num=""),
        raw_row(loan_id="e", installment_num=None, tenure="-3.7"),
        raw_row(loan_id="007", Customer_ID=" cus1 ", loan_start_date="1/3/2023"),
        raw_row(loan_id="f", loan_amt="12,500.00", due_amt=" 570.0 ", loan_start_date="2023-1-5"),
        raw_row(loan_id="g", balance="NaN", snapshot_date=dt.datetime(2023, 7, 1, 10, 30)),
        raw_row(loan_id="h", installment_num="99999999999", loan_start_date="2023-02-30"),
    ]
    typed = {r["loan_id"]: r for r in enforce_schema(raw_frame(spark, rows)).collect()}
    assert [typed[k]["installment_num"] for k in "abcd"] == [3, 3, None, None]
    assert typed["e"]["tenure"] == -3
    assert typed["007"]["Customer_ID"] == " cus1 "
    assert typed["007"]["loan_start_date"] is None
    assert typed["f"]["loan_amt"] is None and typed["f"]["due_amt"] == pytest.approx(570.0)
    assert typed["f"]["loan_start_date"] == D(2023, 1, 5)
    assert math.isnan(typed["g"]["balance"])
    assert typed["g"]["snapshot_date"] == D(2023, 7, 1)
    assert typed["h"]["installment_num"] is None and typed["h"]["loan_start_date"] is None

    filled = {r["loan_id"]: r for r in fill_numeric_nulls(enforce_schema(raw_frame(spark, rows))).collect()}
    assert filled["g"]["balance"] == 0.0
    assert filled["f"]["loan_amt"] == 0.0
    assert filled["007"]["loan_start_date"] is None

    silver = {r["loan_id"]: r for r in silver_rows(raw_frame(spark, rows)).collect()}
    assert [silver[k]["mob"] for k in "abcde"] == [3, 3, 0, 0, 0]


def test_schema_is_declared_order_with_extras(spark):
    frame = raw_frame(spark, [raw_row()]).withColumn("branch", F.lit("north"))
    silver = silver_rows(frame.select("branch", *reversed(frame.columns[:-1])))
    assert silver.columns[:16] == [
        "loan_id", "Customer_ID", "loan_start_date", "tenure", "installment_num", "loan_amt", "due_amt",
        "paid_amt", "overdue_amt", "balance", "snapshot_date", "extracted_at", "mob", "installments_missed",
        "first_missed_date", "dpd",
    ]
    assert silver.columns[16:] == ["branch"]
    assert gold_rows(silver, 30, 6).columns == ["loan_id", "Customer_ID", "label", "label_def", "snapshot_date"]


def test_missing_declared_column_is_named(spark):
    frame = raw_frame(spark, [raw_row()]).drop("due_amt")
    with pytest.raises(ValueError, match="due_amt"):
        enforce_schema(frame)


def test_extreme_ratio_does_not_fail(spark, ansi):
    # Made-up row: a tiny amount due against huge arrears would move the date
    # before year 1; the first missed date is then unknown instead of an error.
    rows = [
        raw_row(loan_id="far", due_amt="0.001", overdue_amt="300000"),
        raw_row(loan_id="overflow", due_amt="0.001", overdue_amt="3000000"),
    ]
    got = {r["loan_id"]: r for r in silver_rows(raw_frame(spark, rows)).collect()}
    assert got["far"]["installments_missed"] > 100_000_000
    assert got["far"]["first_missed_date"] is None and got["far"]["dpd"] is None
    # Beyond int range the count is undefined and becomes 0.
    assert got["overflow"]["installments_missed"] == 0


def test_raising_threshold_never_adds_bad(spark, tiny):
    from loanbook.jobs import range_silver
    from loanbook.operators.labels import with_dpd_flag

    silver = range_silver(spark, tiny)
    low = with_dpd_flag(silver, 30, "low")
    both = with_dpd_flag(low, 60, "high")
    assert both.where((F.col("high") == 1) & (F.col("low") == 0)).count() == 0
    assert both.where(F.col("low") == 1).count() >= both.where(F.col("high") == 1).count()


def test_matured_cohort_is_strictly_before_cutoff(spark):
    from loanbook.operators.analysis import matured_cohort_filter

    rows = [
        raw_row(loan_id="december", loan_start_date="2023-12-01"),
        raw_row(loan_id="january", loan_start_date="2024-01-01"),
        raw_row(loan_id="unreadable", loan_start_date="1/3/2023"),
    ]
    kept = {r["loan_id"] for r in matured_cohort_filter(silver_rows(raw_frame(spark, rows))).collect()}
    assert kept == {"december"}


def test_code_for_typing_is_small_enough_for_the_jvm_to_compile(spark, tiny, capsys):
    for rows in (jobs.enforce_schema_job(spark, tiny), jobs.fill_numeric_nulls_job(spark, tiny), jobs.all_dates_silver(spark, tiny)):
        rows.explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert max(sizes) <= 8000  # the JVM only interprets longer methods
