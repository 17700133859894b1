"""Bronze, silver and gold partitions: round trips, reruns and empty overwrites."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from loanbook.operators.cleaning import snapshot_filter
from loanbook.operators.labels import gold_rows
from loanbook.operators.silver import silver_rows
from loanbook.plans.stages import Datamart, build_gold, build_silver, land_bronze
from loanbook.sources import layers
from loanbook.sources import ledger as ledger_files
from loanbook.sources.ledger import read_ledger_csv, write_ledger_csv
from loanbook.workspace import data_folders
from tests.rows import raw_frame, raw_row

JAN = dt.datetime(2024, 1, 1)
FEB = dt.datetime(2024, 2, 1)


def _awkward_rows():
    # Made-up rows with deliberately awkward text (quotes, commas, outer
    # spaces, empty and very long keys) for the round-trip tests.
    return [
        raw_row(loan_id="LN1", Customer_ID=' has "quotes", commas ', snapshot_date=JAN),
        raw_row(loan_id="LN2 ", Customer_ID="", loan_start_date="", snapshot_date=JAN),
        raw_row(loan_id="007", Customer_ID=None, installment_num="6.0", snapshot_date=JAN),
        raw_row(loan_id="LN3", Customer_ID="x" * 300, overdue_amt="12,500.00", snapshot_date=JAN),
        raw_row(loan_id="LN1", Customer_ID=' has "quotes", commas ', snapshot_date=JAN),
        raw_row(loan_id="LN4", snapshot_date=FEB),
    ]


def test_bronze_round_trip_keeps_raw_text(spark, scratch_dir):
    ledger = raw_frame(spark, _awkward_rows())
    written = layers.write_bronze(snapshot_filter(ledger, [JAN.date()]), scratch_dir, [JAN.date()])
    assert written.rows == 5
    back = layers.read_bronze_date(spark, scratch_dir, JAN.date())
    expected = snapshot_filter(ledger, [JAN.date()])
    assert back.columns == expected.columns
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_rerun_replaces_and_other_dates_stay(spark, scratch_dir):
    mart = Datamart(scratch_dir)
    ledger = raw_frame(spark, _awkward_rows())
    land_bronze(ledger, mart, [JAN.date(), FEB.date()])
    feb_files = sorted(glob.glob(f"{mart.bronze}/snapshot_date=2024-02-01/*"))
    feb_bytes = {f: open(f, "rb").read() for f in feb_files}
    land_bronze(ledger, mart, [JAN.date()])
    land_bronze(ledger, mart, [JAN.date()])
    assert layers.read_bronze_date(spark, mart.bronze, JAN.date()).count() == 5
    assert {f: open(f, "rb").read() for f in sorted(glob.glob(f"{mart.bronze}/snapshot_date=2024-02-01/*"))} == feb_bytes


def test_empty_date_clears_partition(spark, scratch_dir):
    mart = Datamart(scratch_dir)
    ledger = raw_frame(spark, _awkward_rows())
    land_bronze(ledger, mart, [JAN.date(), FEB.date()])
    build_silver(spark, mart, [JAN.date(), FEB.date()])
    build_gold(spark, mart, [JAN.date(), FEB.date()], 30, 6)
    assert layers.read_gold(spark, mart.gold).count() == 6
    without_feb = ledger.where(F.col("loan_id") != "LN4")
    land_bronze(without_feb, mart, [FEB.date()])
    build_silver(spark, mart, [FEB.date()])
    build_gold(spark, mart, [FEB.date()], 30, 6)
    assert layers.read_bronze_date(spark, mart.bronze, FEB.date()).count() == 0
    assert layers.read_bronze(spark, mart.bronze).count() == 5
    assert layers.read_silver(spark, mart.silver, [FEB.date()]).count() == 0
    assert layers.read_gold(spark, mart.gold, [FEB.date()]).count() == 0
    assert layers.read_gold(spark, mart.gold, [JAN.date()]).count() == 5


def test_no_loan_at_mob_leaves_readable_empty_store(spark, scratch_dir):
    mart = Datamart(scratch_dir)
    land_bronze(raw_frame(spark, [raw_row(installment_num="2", snapshot_date=JAN)]), mart, [JAN.date()])
    build_silver(spark, mart, [JAN.date()])
    build_gold(spark, mart, [JAN.date()], 30, 6)
    gold = layers.read_gold(spark, mart.gold)
    assert gold.count() == 0
    assert gold.columns == ["loan_id", "Customer_ID", "label", "label_def", "snapshot_date"]


def test_missing_layer_reads_empty_with_schema(spark, scratch_dir):
    silver = layers.read_silver(spark, os.path.join(scratch_dir, "nothing"))
    assert silver.count() == 0 and len(silver.columns) == 16


def test_definitions_do_not_overwrite_each_other(spark, scratch_dir):
    rows = [raw_row(loan_id=f"L{i}", overdue_amt=str(1000 * i), snapshot_date=JAN) for i in range(4)]
    silver = silver_rows(raw_frame(spark, rows))
    layers.write_gold(gold_rows(silver, 30, 6), scratch_dir, ["30dpd_6mob"], [JAN.date()])
    layers.write_gold(gold_rows(silver, 90, 6), scratch_dir, ["90dpd_6mob"], [JAN.date()])
    counts = {r["label_def"]: r["bad"] for r in layers.read_gold(spark, scratch_dir).groupBy("label_def").agg(F.sum("label").alias("bad")).collect()}
    assert counts == {"30dpd_6mob": 3, "90dpd_6mob": 1}


def test_every_partition_is_read_by_its_own_header(spark, scratch_dir):
    # January has one more column than February, whose columns are in reverse order.
    rows = raw_frame(spark, [raw_row(snapshot_date=JAN)])
    layers.write_bronze(rows.withColumn("branch", F.lit("north")), scratch_dir, [JAN.date()])
    content = rows.drop("snapshot_date")
    content.select(*reversed(content.columns)).write.options(header="true").csv(f"{scratch_dir}/snapshot_date=2024-02-01")
    feb = layers.read_bronze_date(spark, scratch_dir, FEB.date()).first()
    assert feb["loan_id"] == "LN000000000001" and feb["due_amt"] == "1000.0"
    both = layers.read_bronze(spark, scratch_dir).orderBy("snapshot_date").collect()
    assert [(r["snapshot_date"], r["loan_id"], r["due_amt"], r["branch"]) for r in both] == [
        (JAN, "LN000000000001", "1000.0", "north"), (FEB, "LN000000000001", "1000.0", None)
    ]


def test_text_that_looks_like_the_null_mark_stays_text(spark, scratch_dir):
    # Made-up keys that read like the mark for NULL, with one to three backslashes.
    keys = ["\\N", "\\\\N", "\\\\\\N", "a\\N", "N", "", None]
    ledger = raw_frame(spark, [raw_row(loan_id=f"L{i}", Customer_ID=k, snapshot_date=JAN) for i, k in enumerate(keys)])
    layers.write_bronze(ledger, f"{scratch_dir}/bronze", [JAN.date()])
    write_ledger_csv(ledger, f"{scratch_dir}/export")
    for back in (layers.read_bronze(spark, f"{scratch_dir}/bronze"), read_ledger_csv(spark, f"{scratch_dir}/export")):
        assert [r["Customer_ID"] for r in back.orderBy("loan_id").collect()] == keys


def test_csv_source_binds_by_name(spark, scratch_dir):
    ledger = raw_frame(spark, _awkward_rows()).withColumn("branch", F.lit("north"))
    write_ledger_csv(ledger, f"{scratch_dir}/export", list(reversed(ledger.columns)))
    back = read_ledger_csv(spark, f"{scratch_dir}/export")
    assert back.columns[:12] == ledger.columns[:12] and back.columns[12:] == ["branch"]
    assert back.exceptAll(ledger).count() == 0 and ledger.exceptAll(back).count() == 0
    with pytest.raises(ValueError, match="balance"):
        write_ledger_csv(ledger.drop("balance"), f"{scratch_dir}/short")
        read_ledger_csv(spark, f"{scratch_dir}/short")


def test_writes_without_adaptive_execution(spark, scratch_dir):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ledger = raw_frame(spark, _awkward_rows())
        written = layers.write_bronze(snapshot_filter(ledger, [JAN.date(), FEB.date()]), scratch_dir, [JAN.date(), FEB.date()])
        assert written.rows == 6 and written.cleared == ()
        assert layers.read_bronze(spark, scratch_dir).count() == 6
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_extra_source_column_reaches_silver_not_gold(spark, scratch_dir):
    from pyspark.sql import types as T

    mart = Datamart(scratch_dir)
    ledger = raw_frame(spark, [raw_row(snapshot_date=JAN)]).withColumn("branch", F.lit("north"))
    land_bronze(ledger, mart, [JAN.date()])
    build_silver(spark, mart, [JAN.date()])
    build_gold(spark, mart, [JAN.date()], 30, 6)
    extra = T.StructType([T.StructField("branch", T.StringType())])
    silver = layers.read_silver(spark, mart.silver, [JAN.date()], extra=extra)
    assert silver.columns[-1] == "branch" and silver.first()["branch"] == "north"
    assert len(layers.read_silver(spark, mart.silver).columns) == 16
    assert "branch" not in layers.read_gold(spark, mart.gold).columns


def test_csv_export_is_cut_into_files_that_one_task_can_read(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ledger_files, "CSV_FILE_ROWS", 2)
    rows = raw_frame(spark, [raw_row(loan_id=f"L{i}", Customer_ID="two\nlines") for i in range(5)])
    ledger_files.write_ledger_csv(rows.coalesce(1), f"{scratch_dir}/export")
    assert len(glob.glob(f"{scratch_dir}/export/part-*.csv")) == 3
    assert ledger_files.read_ledger_csv(spark, f"{scratch_dir}/export").exceptAll(rows).count() == 0


def test_finding_stored_folders_takes_no_call_per_file(spark, scratch_dir, monkeypatch):
    spark.range(1).repartition(1).write.csv(f"{scratch_dir}/one/day=1")
    spark.range(80).repartition(80).write.csv(f"{scratch_dir}/many/day=1")
    client, calls = spark.sparkContext._gateway._gateway_client, []
    monkeypatch.setattr(client, "send_command", lambda *args, plain=client.send_command, **kw: calls.append(args) or plain(*args, **kw))
    counts = []
    for table in ("one", "many"):
        calls.clear()
        assert [folder.rsplit("/", 1)[1] for folder in data_folders(spark, [f"{scratch_dir}/{table}"])] == ["day=1"]
        counts.append(sum(call[0].startswith("c") for call in calls))  # method calls, not the release of objects
    assert counts[1] < counts[0] + 80
