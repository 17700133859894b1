"""Partitioned tables of the datamart: bronze CSV, silver and gold Parquet.

Every layer is one table partitioned by observation date (gold also by label
definition). Writers replace exactly the partitions they are asked for:

* rows go out in one bulk write with dynamic partition overwrite, so each
  partition that receives rows is swapped in whole and other partitions are
  never touched;
* the write observes which requested partitions received rows (and how many
  rows it wrote in all), and a requested partition that received none is
  then overwritten with an empty file, because dynamic overwrite alone would
  leave its old rows in place.

Readers take an explicit schema, so a layer with no rows still reads as an
empty table with all its columns.
"""

from __future__ import annotations

import csv
import datetime as dt
import functools
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.calendar import as_date
from loanbook.schema import (
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    LEDGER_COLUMNS,
    RAW_LEDGER_SCHEMA,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    require_columns,
)
from loanbook.sources.frames import empty_frame
from loanbook.sources.ledger import CSV_OPTIONS, escape_null_marks, restore_null_marks
from loanbook.workspace import data_folders, first_line, folder_names, path_exists

BRONZE_READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true")

# Bronze files hold every ledger column but the observation date, which lives
# in the partition path; the columns are written in this fixed order.
BRONZE_FILE_COLUMNS = [c for c in LEDGER_COLUMNS if c != "snapshot_date"]


def partition_path(root: str, **values) -> str:
    """Directory of one partition, ``root/k1=v1/k2=v2`` in the given order."""
    parts = [f"{k}={v.isoformat() if isinstance(v, dt.date) else v}" for k, v in values.items()]
    return "/".join([root.rstrip("/"), *parts])


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return empty_frame(spark, schema)


@dataclass(frozen=True)
class PartitionWrite:
    """Outcome of replacing a set of partitions.

    ``rows`` is the number of rows written, ``filled`` the requested
    partitions that received rows and ``cleared`` those left empty.
    ``latest`` is the greatest value of the column that the writer was asked
    to watch.
    """

    rows: int
    filled: frozenset
    cleared: tuple
    latest: object = None


# Without adaptive execution a rebalance is a plain hash repartition, which
# would send each date to a single task; rows are then spread over this many
# hash buckets within each partition value instead.
SPREAD_BUCKETS = 64


def _rebalanced(frame: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    adaptive = frame.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
    if adaptive:
        return frame.hint("rebalance", *partition_by)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in frame.columns]), F.lit(SPREAD_BUCKETS))
    return frame.repartition(*[F.col(c) for c in partition_by], spread)


def overwrite_partitions(
    frame: DataFrame,
    root: str,
    partition_by: Sequence[str],
    requested: Sequence[dict],
    fmt: str,
    options: dict | None = None,
    rebalance: bool = True,
    watch: str | None = None,
) -> PartitionWrite:
    """Replace the ``requested`` partitions of a table with the rows of ``frame``.

    ``requested`` lists the partitions to replace as ``{column: value}``
    dictionaries; ``frame`` must only hold rows of those partitions. The rows
    are rebalanced on the partition columns first, so adaptive execution
    sizes the output files and splits a crowded partition over several
    tasks. While writing, two metrics are observed with constant work per
    row: the number of rows and the set of partition keys seen (bounded by
    the number of requested partitions). Requested partitions that received
    no rows are then overwritten with an empty file. The greatest value of the
    column ``watch`` is observed as well.
    """
    options = dict(options or {})
    requested = [dict(r) for r in requested]
    spark = frame.sparkSession
    partition_by = list(partition_by)
    if rebalance:
        frame = _rebalanced(frame, partition_by)
    filled: set[tuple] = set()
    rows, latest = 0, None
    if requested:
        observation = Observation(f"partition_write_{uuid.uuid4().hex}")
        observed = frame.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.collect_set(F.struct(*[F.col(c) for c in partition_by])).alias("keys"),
            F.max(watch or F.lit(None).cast("int")).alias("latest"),
        )
        (
            observed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**options)
            .partitionBy(*partition_by)
            .format(fmt)
            .save(root)
        )
        metrics = observation.get
        rows, latest = int(metrics.get("rows") or 0), metrics.get("latest")
        filled = {tuple(k) for k in (metrics.get("keys") or [])}
    content_schema = T.StructType([f for f in frame.schema.fields if f.name not in partition_by])
    cleared = []
    for keys in requested:
        key = tuple(keys[c] for c in partition_by)
        if key not in filled:
            target = partition_path(root, **{c: keys[c] for c in partition_by})
            _empty(spark, content_schema).write.mode("overwrite").options(**options).format(fmt).save(target)
            cleared.append(key)
    return PartitionWrite(rows, frozenset(filled), tuple(cleared), latest)


def write_part(rows: DataFrame, root: str, part, partition_by: Sequence[str] = (), rebalance: bool = True) -> None:
    """Add ``rows`` to a table as the part named ``part``, in a folder of its own.

    Other parts are never touched. Writing a part again replaces it, so a
    write that stopped halfway is made good by repeating it. Rows that come
    grouped by ``partition_by`` need no ``rebalance``.
    """
    if partition_by and rebalance:
        rows = _rebalanced(rows, list(partition_by))
    target = partition_path(root, part=part)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(target)


def read_table(spark: SparkSession, root: str, schema: T.StructType, fmt: str, options=None) -> DataFrame:
    """A table read with an explicit schema; a folder not yet written reads as empty."""
    if not path_exists(spark, root):
        return _empty(spark, schema)
    try:
        return spark.read.schema(schema).options(**(options or {})).format(fmt).load(root)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return _empty(spark, schema)
        raise


# ---------------------------------------------------------------- bronze ----

def bronze_content(rows: DataFrame) -> DataFrame:
    """Raw ledger rows as bronze files hold them, columns in the fixed order."""
    extras = [c for c in rows.columns if c not in LEDGER_COLUMNS]
    return escape_null_marks(rows).select(
        *BRONZE_FILE_COLUMNS,
        *extras,
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
    )


def write_bronze(rows: DataFrame, root: str, dates, rebalance: bool = True) -> PartitionWrite:
    """Replace the bronze partitions of ``dates`` with raw ledger rows.

    ``rows`` are raw rows observed at midnight of those dates, values as
    extracted. They are written as CSV with a header, columns in the fixed
    declared order; the observation date is kept in the partition path and
    restored on read. A date with no rows is left empty. Without ``rebalance``
    a date gets a file from every task that has rows of it.
    """
    days = sorted({as_date(d) for d in dates})
    return overwrite_partitions(
        bronze_content(rows),
        root,
        ["snapshot_date"],
        [{"snapshot_date": d} for d in days],
        "csv",
        CSV_OPTIONS,
        rebalance=rebalance,
        watch="extracted_at",
    )


def append_bronze(rows: DataFrame, root: str, part: str) -> None:
    """Add raw ledger rows to the bronze partitions of their dates, as the part named ``part``.

    Adding a part again replaces it, so a write that stopped halfway can be
    repeated. ``write_bronze`` replaces a date with all its parts.
    """
    content = bronze_content(rows).withColumn("part", F.lit(part))
    (
        content.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("snapshot_date", "part")
        .csv(root)
    )


def _restore_bronze(text: DataFrame, snapshot) -> DataFrame:
    extras = [c for c in text.columns if c not in LEDGER_COLUMNS]
    return restore_null_marks(text).select(
        *[F.col(c) for c in BRONZE_FILE_COLUMNS if c != "extracted_at"],
        snapshot.cast("timestamp_ntz").alias("snapshot_date"),
        F.col("extracted_at").try_cast("timestamp_ntz").alias("extracted_at"),
        *extras,
    ).select(*LEDGER_COLUMNS, *extras)


def no_ledger_rows(spark: SparkSession) -> DataFrame:
    """A raw ledger without rows."""
    return _empty(spark, RAW_LEDGER_SCHEMA)


def read_csv_by_header(spark: SparkSession, paths: Sequence[str], what: str) -> list[DataFrame]:
    """CSV files below ``paths`` as text, one table for each header found among them.

    All files of a folder have the header of its first one; a file that
    differs raises when read. Each table has ``_path``, the path of each
    row's file. A missing declared column raises ``ValueError`` naming it.
    """
    headers: dict[tuple, list[str]] = {}
    for folder, file in sorted(data_folders(spark, paths).items()):
        headers.setdefault(tuple(next(csv.reader([first_line(spark, file)]), ())), []).append(folder)
    tables = []
    for names, folders in headers.items():
        require_columns(list(names), BRONZE_FILE_COLUMNS, what)
        schema = T.StructType([T.StructField(c, T.StringType()) for c in names])
        reader = spark.read.schema(schema).options(**BRONZE_READ_OPTIONS, enforceSchema="false", recursiveFileLookup="true")
        tables.append(reader.csv(folders).select("*", F.col("_metadata.file_path").alias("_path")))
    return tables


def read_bronze_date(spark: SparkSession, root: str, date) -> DataFrame:
    """One date's bronze partition, bound by that partition's own header.

    Only that directory is read. Columns come back as text except the two
    timestamps. A partition without rows reads as an empty table with the
    ledger columns.
    """
    return read_bronze(spark, root, [date])


def read_bronze(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Bronze partitions as one table, optionally only those of ``dates``.

    Every partition is bound by its own header, so dates stored before the
    export gained a column, or with columns in another order, read together
    with the others; a column that a date lacks is NULL there. Only the
    folders of the named dates are opened.
    """
    stored = {name.removeprefix("snapshot_date="): name for name in folder_names(spark, root) if name.startswith("snapshot_date=")}
    wanted = sorted(stored) if dates is None else sorted({as_date(d).isoformat() for d in dates} & set(stored))
    tables = read_csv_by_header(spark, [f"{root.rstrip('/')}/{stored[d]}" for d in wanted], "bronze partition")
    day = F.substring_index(F.substring_index("_path", "snapshot_date=", -1), "/", 1).cast("date")
    parts = [_restore_bronze(t, day).drop("_path") for t in tables]
    if not parts:
        return no_ledger_rows(spark)
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


# ---------------------------------------------------------------- silver ----

def write_silver(rows: DataFrame, root: str, dates, rebalance: bool = True) -> PartitionWrite:
    """Replace the silver partitions of ``dates`` with silver rows, as Parquet.

    Columns beyond the silver ones (extra source columns) are stored too,
    after the silver columns. Rows that come grouped by date, as from bronze,
    need no ``rebalance``.
    """
    days = sorted({as_date(d) for d in dates})
    extras = [c for c in rows.columns if c not in SILVER_COLUMNS]
    return overwrite_partitions(
        rows.select(*SILVER_COLUMNS, *extras), root, ["snapshot_date"], [{"snapshot_date": d} for d in days], "parquet", rebalance=rebalance
    )


def read_silver(spark: SparkSession, root: str, dates=None, extra: T.StructType | None = None) -> DataFrame:
    """Silver partitions with the silver schema, columns in silver order.

    With ``dates`` only those partitions are read (partition pruning). A
    store without rows reads as an empty table. Extra stored columns are
    read only when named in ``extra``; they follow the silver columns.
    """
    schema = SILVER_SCHEMA if extra is None else T.StructType(list(SILVER_SCHEMA.fields) + list(extra.fields))
    frame = read_table(spark, root, schema, "parquet")
    if dates is not None:
        days = sorted({as_date(d) for d in dates})
        frame = frame.where(F.col("snapshot_date").isin(*[F.lit(d) for d in days]) if days else F.lit(False))
    return frame.select(*SILVER_COLUMNS, *(extra.fieldNames() if extra is not None else []))


def extra_silver_columns(spark: SparkSession, root: str) -> T.StructType:
    """The stored columns beyond the silver ones, of all dates together."""
    if not path_exists(spark, root) or not data_folders(spark, [root]):
        return T.StructType([])
    held = spark.read.option("mergeSchema", "true").parquet(root).schema
    return T.StructType([f for f in held.fields if f.name not in SILVER_COLUMNS])


# ------------------------------------------------------------------ gold ----

def stored_definitions(spark: SparkSession, root: str) -> list[tuple[int, int]]:
    """The ``(dpd, mob)`` pairs that have partitions in the label store."""
    tags = [re.fullmatch(r"label_def=(-?\d+)dpd_(-?\d+)mob", name) for name in folder_names(spark, root)]
    return sorted((int(t[1]), int(t[2])) for t in tags if t)


def write_gold(rows: DataFrame, root: str, label_defs: Sequence[str], dates) -> PartitionWrite:
    """Replace the gold partitions of every ``(label_def, date)`` pair given.

    Partitions are keyed by definition and date, so storing one definition
    never overwrites another.
    """
    days = sorted({as_date(d) for d in dates})
    requested = [{"label_def": tag, "snapshot_date": d} for tag in label_defs for d in days]
    return overwrite_partitions(
        rows.select(*GOLD_COLUMNS), root, ["label_def", "snapshot_date"], requested, "parquet"
    )


def read_gold(spark: SparkSession, root: str, dates=None, label_defs=None) -> DataFrame:
    """The label store with the gold schema, columns in gold order."""
    frame = read_table(spark, root, GOLD_SCHEMA, "parquet")
    if dates is not None:
        days = sorted({as_date(d) for d in dates})
        frame = frame.where(F.col("snapshot_date").isin(*[F.lit(d) for d in days]) if days else F.lit(False))
    if label_defs is not None:
        tags = list(label_defs)
        frame = frame.where(F.col("label_def").isin(*tags) if tags else F.lit(False))
    return frame.select(*GOLD_COLUMNS)
