"""Every version of every observation, with the time during which it was valid.

A correction is a later export of the same loan and observation date. The
history keeps all versions, so the ledger can be seen as it was at any time.

The table is stored in numbered parts. A load writes one part, with the whole
history of each observation date that the load has rows for; readers take a
date from the newest complete part that holds it. So a load costs as much as
the dates it touches, nothing stored is changed, and a load that stopped
halfway is not seen and can be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.digest import row_digest
from loanbook.functions.parsing import is_midnight
from loanbook.operators.silver import silver_rows
from loanbook.schema import LEDGER_COLUMNS, SILVER_SCHEMA
from loanbook.sources.frames import empty_frame
from loanbook.sources.layers import write_part
from loanbook.workspace import matching_paths

OBSERVATION = ["loan_id", "snapshot_date"]
HISTORY_SCHEMA = T.StructType(
    [f for f in SILVER_SCHEMA.fields if f.name != "extracted_at"]
    + [
        T.StructField("version", T.IntegerType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
)
_CONTENT = [f.name for f in SILVER_SCHEMA.fields if f.name != "extracted_at"]
# Rows of one observation date that one task is to close versions for, about.
SHARE_ROWS = 250_000
_STORED_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("raw_row", T.BinaryType())])


def with_validity(rows: DataFrame, share: Sequence[str] = ()) -> DataFrame:
    """Number the versions of each observation and close those that a later export replaced.

    ``valid_from`` is when a row was exported. ``version`` counts the different
    times of one observation, from 1; ``valid_to`` is the next later one, NULL
    for the latest. Rows exported at the same time share all three, and rows
    with the same ``raw_row`` count once. ``share`` names further columns that
    are the same for all rows of an observation and by which ``rows`` are dealt out.
    """
    same = Window.partitionBy("snapshot_date", *share, "loan_id")
    copies = same.orderBy(F.col("valid_from").desc(), "raw_row")
    once = rows.withColumn("_copy", F.lag("raw_row").over(copies).eqNullSafe(F.col("raw_row"))).where(~F.col("_copy")).drop("_copy")
    newest_first = same.orderBy(F.col("valid_from").desc())
    later = F.lag("valid_from").over(newest_first)
    changed = once.withColumns({"valid_to": F.when(later != F.col("valid_from"), later), "_newer": F.dense_rank().over(newest_first)})
    return changed.withColumns(
        {
            "valid_to": F.last("valid_to", ignorenulls=True).over(newest_first.rowsBetween(Window.unboundedPreceding, 0)),
            "version": F.max("_newer").over(same) - F.col("_newer") + 1,
        }
    ).drop("_newer")


def _dealt_out(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` with ``_share``, each observation in one task and each date in as many as its ``count`` asks for.

    So the rows need no second shuffle to be written by date.
    """
    shares = counts.groupBy("snapshot_date").agg(F.ceil(F.sum("count") / SHARE_ROWS).alias("_shares"))
    dealt = rows.join(F.broadcast(shares), "snapshot_date").withColumn("_share", F.pmod(F.xxhash64("loan_id"), "_shares"))
    return dealt.drop("_shares").repartition("snapshot_date", "_share")


def _newest_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """For each stored observation date its folder in the newest complete part."""
    complete = {path.rsplit("/", 1)[0] for path in matching_paths(spark, f"{root}/part=*/_SUCCESS")}
    newest = {}
    for path in matching_paths(spark, f"{root}/part=*/snapshot_date=*"):  # in the order of the parts
        part, day = path.rsplit("/", 1)
        if part in complete:
            newest[day.removeprefix("snapshot_date=")] = path
    return newest


def _read_dates(spark: SparkSession, root: str, dates=None) -> DataFrame:
    folders = [path for day, path in _newest_folders(spark, root).items() if dates is None or day in dates]
    if not folders:
        return empty_frame(spark, _STORED_SCHEMA)
    return spark.read.schema(_STORED_SCHEMA).option("basePath", root).parquet(*folders).select(*_STORED_SCHEMA.fieldNames())


def add_exports(spark: SparkSession, ledger: DataFrame, root: str) -> None:
    """Add raw ledger rows to the history at ``root``, closing the versions that they replace.

    Rows without a ``loan_id`` or with a time of day in ``snapshot_date`` are
    left out, and rows equal in every ledger column count once. Loads in any
    order, and repeated ones, end in the same history. One load at a time may
    write to a history.
    """
    keyed = ledger.where(F.col("loan_id").isNotNull() & is_midnight(F.col("snapshot_date")))
    counts = keyed.groupBy(F.col("snapshot_date").cast("date").alias("snapshot_date")).count()
    dates = {row[0].isoformat() for row in counts.select("snapshot_date").collect()}  # as many as the calendar has
    if not dates:
        return
    new = silver_rows(keyed.select(*LEDGER_COLUMNS, row_digest(LEDGER_COLUMNS).alias("raw_row"))).withColumnRenamed("extracted_at", "valid_from")
    content = [*_CONTENT, "valid_from", "raw_row"]
    held = _read_dates(spark, root, dates).select(*content)
    rows = _dealt_out(held.unionByName(new.select(*content)), counts.unionByName(held.groupBy("snapshot_date").count()))
    numbers = [int(path.rsplit("=", 1)[1]) for path in matching_paths(spark, f"{root}/part=*")]
    part = f"{max(numbers, default=0) + 1:09d}"
    write_part(with_validity(rows, ["_share"]).select(*_STORED_SCHEMA.fieldNames()), root, part, ["snapshot_date"], rebalance=False)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of all observations."""
    return _read_dates(spark, root).select(*HISTORY_SCHEMA.fieldNames())


def valid_at(history: DataFrame, time: F.Column) -> DataFrame:
    """The versions that were the latest ones at ``time``."""
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
