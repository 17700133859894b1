"""Taking over a datamart with one file per date and layer."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanbook.operators.labels import gold_rows
from loanbook.operators.silver import silver_rows
from loanbook.plans.backfill import monthly_backfill
from loanbook.plans.stages import Datamart
from loanbook.plans.takeover import take_over_datamart
from loanbook.sources import layers
from loanbook.sources.ledger import write_ledger_csv
from tests.rows import raw_frame, raw_row

JULY, AUGUST, SEPTEMBER = (dt.datetime(2023, m, 1) for m in (7, 8, 9))


def old_datamart(spark, root):
    """July as plain files, August as folders, with columns in another order; one row twice."""
    july = raw_frame(spark, [raw_row(loan_id="a", snapshot_date=JULY, overdue_amt="1"), raw_row(loan_id="a", snapshot_date=JULY, overdue_amt="1")])
    august = raw_frame(spark, [raw_row(loan_id="b", Customer_ID='say "x", y', snapshot_date=AUGUST)]).withColumn("branch", F.lit("north"))
    for rows, stamp in ((july, "2023_07_01"), (august.select(*reversed(august.columns)), "2023_08_01")):
        write_ledger_csv(rows, f"{root}/bronze/lms/bronze_loan_daily_{stamp}.csv")
        silver_rows(rows).write.parquet(f"{root}/silver/silver_loan_daily_{stamp}.parquet")
        gold_rows(silver_rows(rows), 30, 6).write.parquet(f"{root}/gold/label_store/gold_label_store_{stamp}.parquet")
    return july, august


def test_takeover_keeps_rows_and_the_backfill_goes_on(spark, scratch_dir):
    july, august = old_datamart(spark, f"{scratch_dir}/old")
    before = {p: p.read_bytes() for p in Path(scratch_dir, "old").rglob("*") if p.is_file()}
    mart = Datamart(f"{scratch_dir}/new")
    for _ in range(2):  # the second time changes nothing
        dates = take_over_datamart(spark, f"{scratch_dir}/old", mart)
        assert dates == {layer: [JULY.date(), AUGUST.date()] for layer in ("bronze", "silver", "gold")}
        bronze = layers.read_bronze(spark, mart.bronze)
        assert bronze.drop("branch").exceptAll(july.unionByName(august.drop("branch"))).count() == 0 and bronze.count() == 3
        assert layers.read_silver(spark, mart.silver).exceptAll(silver_rows(july.unionByName(august.drop("branch")))).count() == 0
        assert sorted((r["loan_id"], r["label"]) for r in layers.read_gold(spark, mart.gold).collect()) == [("a", 1), ("a", 1), ("b", 0)]
    assert {p: p.read_bytes() for p in Path(scratch_dir, "old").rglob("*") if p.is_file()} == before
    later = raw_frame(spark, [raw_row(loan_id="c", snapshot_date=SEPTEMBER), raw_row(loan_id="late", snapshot_date=JULY)])
    labels = monthly_backfill(spark, later, mart, "2023-09-01", "2023-10-01")
    assert sorted(r["loan_id"] for r in labels.collect()) == ["a", "a", "b", "c"]


def test_a_folder_without_dated_files_is_refused(spark, scratch_dir):
    Path(scratch_dir, "notes_2023_07_01.csv").write_text("made up")
    with pytest.raises(FileNotFoundError):
        take_over_datamart(spark, scratch_dir, Datamart(f"{scratch_dir}/new"))
    assert not Path(scratch_dir, "new").exists()
