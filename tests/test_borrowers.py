"""Borrower resolution and reach on a few loans made up for the tests."""

from __future__ import annotations

import datetime as dt

from loanbook import jobs
from loanbook import jobs_sql as sql
from loanbook.operators.borrowers import resolve_borrowers
from loanbook.plans.reach import borrower_reach, summarise_months
from loanbook.schema import RAW_LEDGER_SCHEMA
from tests.rows import raw_row
from tests.sqlcheck import assert_matches_sql


def resolved(spark, pairs):
    rows = spark.createDataFrame(pairs, "loan_id string, Customer_ID string")
    return {r["loan_id"]: (r["borrower_id"], r["borrower_loans"]) for r in resolve_borrowers(rows).collect()}


def test_loans_are_linked_by_keys_whatever_their_spelling(spark):
    got = resolved(spark, [
        ("a", " cus2 "), ("a", None), ("b", "CUS2"), ("b", "CUS9"), ("c", "cus9"), ("c", "CUS1"), ("c", "cus9"),
        ("d", ""), ("e", None), ("f", "CUS5"), ("f ", "CUS5"), (None, "CUS5"), (None, "CUS2"),
    ])
    assert got == {"a": ("CUS1", 3), "b": ("CUS1", 3), "c": ("CUS1", 3), "d": (None, 1), "e": (None, 1), "f": ("CUS5", 2), "f ": ("CUS5", 2)}


def test_a_chain_of_a_thousand_loans_is_one_borrower(spark):
    # Loan i has the keys i and i + 1 (in an order that does not follow the chain); another key has 500 loans.
    key = lambda i: f"K{i * 7919 % 1009:04d}"
    chain = [(f"L{i:04d}", key(i + d)) for i in range(1000) for d in (0, 1)]
    got = resolved(spark, chain + [(f"M{i}", "Z") for i in range(500)])
    assert {v for k, v in got.items() if k[0] == "L"} == {(min(key(i) for i in range(1001)), 1000)}
    assert {v for k, v in got.items() if k[0] == "M"} == {("Z", 500)}


def test_no_loans_no_borrowers(spark):
    assert resolved(spark, []) == {}


def test_borrowers_match_sql(spark, tiny):
    assert_matches_sql(jobs.borrower_resolution(spark, tiny), sql.BORROWER_RESOLUTION, tiny)


def test_reach_counts_each_borrower_of_a_range_once(spark, scratch_dir):
    jan, feb, apr = (dt.datetime(2024, m, 1) for m in (1, 2, 4))
    rows = [raw_row(loan_id=f"L{i}", Customer_ID=f"cus{i}", snapshot_date=jan) for i in range(300)]
    rows += [raw_row(loan_id=f"L{i}", Customer_ID=f" CUS{i} ", snapshot_date=feb) for i in range(200, 600)]
    rows += [raw_row(Customer_ID=c, snapshot_date=apr) for c in (None, "", " ")]
    ledger = spark.createDataFrame(rows, RAW_LEDGER_SCHEMA)
    months = [dt.date(2024, m, 1) for m in (1, 2, 3, 4)]
    summarise_months(ledger, scratch_dir, months)
    summarise_months(ledger, scratch_dir, months[1:2])  # replaces that month's summary only
    got = {(r["from_date"].month, r["to_date"].month): r["borrowers"] for r in borrower_reach(spark, scratch_dir, months[0], months[-1]).collect()}
    exact = {(1, 1): 300, (1, 2): 600, (1, 3): 600, (1, 4): 600, (2, 2): 400, (2, 3): 400, (2, 4): 400, (3, 3): 0, (3, 4): 0, (4, 4): 0}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
