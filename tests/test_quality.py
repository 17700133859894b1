"""Data-quality checks and request resolution on hand-made rows."""

from __future__ import annotations

import datetime as dt

from loanbook.operators.quality import (
    customer_key_variants,
    ledger_duplicate_audit,
    loan_customer_conflicts,
    passing_rows,
    quarantined_rows,
    with_failing_columns,
)
from pyspark.sql import types as T
from tests.rows import raw_frame, raw_row

D = dt.date


def test_quarantine_names_failing_columns(spark):
    # Made-up rows with deliberately malformed values.
    rows = [
        raw_row(loan_id="ok"),
        raw_row(loan_id="empty_is_fine", due_amt="", loan_start_date="", tenure=None),
        raw_row(loan_id="nan_is_number", overdue_amt="NaN"),
        raw_row(loan_id="bad", loan_amt="12,500.00", installment_num="x", loan_start_date="1/3/2023"),
        raw_row(loan_id="no_date", snapshot_date=None, balance=" 12.5 "),
        raw_row(loan_id="not_real", loan_start_date="2023-02-30"),
    ]
    checked = with_failing_columns(raw_frame(spark, rows))
    bad = {r["loan_id"]: r["bad_columns"] for r in quarantined_rows(checked).collect()}
    assert bad == {
        "bad": ["installment_num", "loan_amt", "loan_start_date"],
        "no_date": ["snapshot_date"],
        "not_real": ["loan_start_date"],
    }
    assert {r["loan_id"] for r in passing_rows(checked).collect()} == {"ok", "empty_is_fine", "nan_is_number"}


def test_duplicate_audit_counts(spark):
    jan = dt.datetime(2024, 1, 1)
    # Made-up repeated and conflicting rows.
    rows = [
        raw_row(loan_id="a", snapshot_date=jan),
        raw_row(loan_id="a", snapshot_date=jan),
        raw_row(loan_id="a", snapshot_date=jan, overdue_amt="10.0"),
        raw_row(loan_id="b", snapshot_date=jan),
        raw_row(loan_id=None, snapshot_date=jan),
        raw_row(loan_id=None, snapshot_date=jan, due_amt="5"),
        raw_row(loan_id="c", snapshot_date=None),
    ]
    audit = {r["snapshot_date"]: r for r in ledger_duplicate_audit(raw_frame(spark, rows)).collect()}
    assert (audit[jan]["rows"], audit[jan]["repeated_rows"], audit[jan]["conflicting_keys"]) == (6, 1, 1)
    assert (audit[None]["rows"], audit[None]["repeated_rows"], audit[None]["conflicting_keys"]) == (1, 0, 0)


def test_customer_keys_byte_for_byte(spark):
    # Made-up borrower keys spelled in several ways.
    rows = [
        raw_row(loan_id="a", Customer_ID="CUS1"),
        raw_row(loan_id="a", Customer_ID=" cus1 "),
        raw_row(loan_id="a", Customer_ID="CUS1"),
        raw_row(loan_id="b", Customer_ID=""),
        raw_row(loan_id="b", Customer_ID=None),
        raw_row(loan_id="c", Customer_ID="   "),
        raw_row(loan_id="c", Customer_ID=""),
    ]
    frame = raw_frame(spark, rows)
    conflicts = {r["loan_id"]: (r["n_ids"], r["customer_ids"]) for r in loan_customer_conflicts(frame).collect()}
    assert conflicts == {"a": (2, [" cus1 ", "CUS1"]), "c": (2, ["", "   "])}
    variants = {r["norm_key"]: (r["variants"], r["rows"]) for r in customer_key_variants(frame).collect()}
    assert variants == {"CUS1": ([" cus1 ", "CUS1"], 3)}


def test_late_rows_ignore_session_time_zone(spark):
    from loanbook.operators.quality import late_row_report

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [raw_row(snapshot_date=dt.datetime(2024, 3, 1), extracted_at=dt.datetime(2024, 4, 2, 6, 0))]
        report = late_row_report(raw_frame(spark, rows)).first()
        assert report["max_lag_days"] == 32.25 and report["late_rows"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_duplicate_audit_keeps_only_a_digest_of_each_row_in_memory(spark, capsys):
    ledger_duplicate_audit(raw_frame(spark, [raw_row()]).repartition(2)).explain()
    aggregates = [line for line in capsys.readouterr().out.splitlines() if "Aggregate" in line]
    assert aggregates and not any("balance" in line for line in aggregates)
