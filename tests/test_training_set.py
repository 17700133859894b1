"""What was known of a borrower before a loan began, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from loanbook.operators.restatement import current_versions
from loanbook.operators.training_set import label_training_set
from tests.rows import raw_frame, raw_row


def test_only_rows_exported_before_the_start_count(spark):
    at = lambda m, d=1, h=0: dt.datetime(2023, m, d, h)
    old = lambda loan, m, exported, **more: raw_row(loan_id=loan, Customer_ID=" cus1", snapshot_date=at(m), extracted_at=exported, installment_num="1", loan_start_date="2023-01-01", **more)
    raw = raw_frame(spark, [
        old("a", 2, at(2, 2), balance="900"), old("a", 3, at(3, 2), balance="800", overdue_amt="1000"),
        old("a", 3, at(5, 9, 23), balance="700", overdue_amt="0"),  # corrected the day before the new loan began
        old("b", 2, at(2, 2), balance="50", overdue_amt="500"), old("b", 4, at(5, 10), balance="40", overdue_amt="9000"),  # exported too late
        old("c", 2, at(2, 2), balance="5"), raw_row(loan_id="c", Customer_ID="CUS9", snapshot_date=at(2), extracted_at=at(2, 20), installment_num="1"),  # now another's
        raw_row(loan_id="new", Customer_ID="CUS1", snapshot_date=at(11), extracted_at=at(11, 2), loan_start_date="2023-05-10", overdue_amt="1000"),
        raw_row(loan_id="first", Customer_ID="CUS5", snapshot_date=at(11), extracted_at=at(11, 2), loan_start_date="2023-05-10"),
        raw_row(loan_id="no key", Customer_ID=" ", snapshot_date=at(11), extracted_at=at(11, 2), loan_start_date="2023-05-10"),
        raw_row(loan_id="no start", Customer_ID="CUS1", snapshot_date=at(11), extracted_at=at(11, 2), loan_start_date="x"),
    ])
    got = {r["loan_id"]: tuple(r)[3:] for r in label_training_set(raw, current_versions(raw), "2023-01-01", "2024-12-01").collect()}
    # Loan b owed half an installment on 1 February: missed since 1 January, 31 days.
    assert got == {"new": (2, 31, 750.0, 1), "first": (0, None, 0.0, 0), "no key": (0, None, 0.0, 0)}
