"""Deleting the borrowers that were not seen since a retention date from every layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.calendar import as_date
from loanbook.operators.borrowers import linking_key, resolve_borrowers
from loanbook.plans.stages import Datamart
from loanbook.sources import layers
from loanbook.workspace import discard, stored


def expired_rows(ledger: DataFrame, retention_date) -> tuple[DataFrame, DataFrame]:
    """The loans, and the borrower keys, of borrowers without any row at or after the date.

    A row belongs to its loan's borrower or, without a loan, to the borrower
    with a loan that carries its key; such rows keep a borrower alive as well.
    """
    borrowers, _ = stored(resolve_borrowers(ledger), "borrowers")
    # A loan without any key is a borrower of its own, named by the loan.
    name = F.coalesce(F.concat(F.lit("key "), "borrower_id"), F.concat(F.lit("loan "), "loan_id"))
    named = borrowers.select("loan_id", name.alias("borrower"))
    rows = ledger.select("loan_id", linking_key(F.col("Customer_ID")).alias("key"), "snapshot_date")
    keys, _ = stored(rows.where("loan_id IS NOT NULL AND key IS NOT NULL").select("loan_id", "key").distinct().join(named, "loan_id").select("key", "borrower").distinct(), "borrower-keys")
    recent = rows.where(F.col("snapshot_date") >= F.lit(as_date(retention_date)).cast("timestamp_ntz"))
    alive = (
        recent.where("loan_id IS NOT NULL").select("loan_id").distinct().join(named, "loan_id").select("borrower")
        .unionByName(recent.where("loan_id IS NULL").select("key").distinct().join(keys, "key").select("borrower")).distinct()
    )
    alive, _ = stored(alive, "borrowers-seen")
    return named.join(alive, "borrower", "left_anti").select("loan_id"), keys.join(alive, "borrower", "left_anti").select("key")


def _marked(rows: DataFrame, loans: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with ``_expired``, whether they belong to an expired borrower."""
    own_key = F.when(F.col("loan_id").isNull(), linking_key(F.col("Customer_ID")))
    loans = loans.select(F.col("loan_id").alias("_loan"))
    keys = keys.select(F.col("key").alias("_key"))
    found = rows.join(loans, F.col("loan_id") == F.col("_loan"), "left").join(keys, own_key == F.col("_key"), "left")
    return found.withColumn("_expired", F.col("_loan").isNotNull() | F.col("_key").isNotNull()).drop("_loan", "_key")


def purge_expired(spark: SparkSession, ledger: DataFrame, mart: Datamart, dates, retention_date) -> DataFrame:
    """Delete expired borrowers from the stored rows of ``dates`` and count what went.

    Only partitions that hold such rows are replaced. Each layer's rows are
    first written aside, as ``purge-<layer>`` in the session's shared folder,
    and that copy is deleted once the layer is done; it is still there if the
    purge stops while partitions are replaced. Rows of nobody stay, and the
    ledger is only read. Purging again deletes nothing. Returns one row per
    layer and date: layer, snapshot_date, deleted, kept.
    """
    days = sorted({as_date(d) for d in dates})
    loans, keys = (stored(f, "expired")[0] for f in expired_rows(ledger, retention_date))
    tables = {
        "bronze": (layers.read_bronze(spark, mart.bronze, days), lambda rows, due: layers.write_bronze(rows, mart.bronze, due)),
        "silver": (layers.read_silver(spark, mart.silver, days, layers.extra_silver_columns(spark, mart.silver)), lambda rows, due: layers.write_silver(rows, mart.silver, due)),
        "gold": (layers.read_gold(spark, mart.gold, days), lambda rows, due: layers.write_gold(rows, mart.gold, definitions, due)),
    }
    definitions = [f"{dpd}dpd_{mob}mob" for dpd, mob in layers.stored_definitions(spark, mart.gold)]
    reports = []
    for layer, (rows, write) in tables.items():
        marked, path = stored(_marked(rows, loans, keys), f"purge-{layer}")
        day = F.col("snapshot_date").cast("date")
        counted = marked.groupBy(day.alias("snapshot_date")).agg(F.count_if("_expired").alias("deleted"), F.count_if(~F.col("_expired")).alias("kept")).collect()
        due = [r["snapshot_date"] for r in counted if r["deleted"]]
        if due:
            write(marked.where(~F.col("_expired") & day.isin(due)).drop("_expired"), due)
        discard(spark, path)
        found = {r["snapshot_date"]: (r["deleted"], r["kept"]) for r in counted}
        reports += [(layer, d, *found.get(d, (0, 0))) for d in days]
    return spark.createDataFrame(reports, "layer string, snapshot_date date, deleted bigint, kept bigint")
