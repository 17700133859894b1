"""Taking over a datamart that keeps one file per date and layer.

Such a datamart names its files ``bronze_..._YYYY_MM_DD.csv``,
``silver_..._YYYY_MM_DD.parquet`` and ``gold_..._YYYY_MM_DD.parquet``, in one
folder or in folders of their own. Each may be a file or a folder of files.
"""

from __future__ import annotations

import datetime as dt
import functools
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.plans.stages import Datamart
from loanbook.schema import GOLD_COLUMNS, LEDGER_COLUMNS, SILVER_SCHEMA
from loanbook.sources import layers
from loanbook.sources.ledger import restore_null_marks
from loanbook.workspace import matching_paths

DATED_FILE = r"(bronze|silver|gold)_.*_(\d{4}_\d{2}_\d{2})\.(csv|parquet)"
FORMATS = {"bronze": "csv", "silver": "parquet", "gold": "parquet"}
# Folders between the datamart's own and the dated files.
MOST_FOLDERS = 3


def dated_files(spark: SparkSession, folder: str) -> dict[str, dict[dt.date, str]]:
    """The dated files of each layer below ``folder``; raises ``FileNotFoundError`` if there are none."""
    found: dict[str, dict[dt.date, str]] = {layer: {} for layer in FORMATS}
    for depth in range(1, MOST_FOLDERS + 2):
        for path in matching_paths(spark, folder.rstrip("/") + "/*" * depth):
            name = re.fullmatch(DATED_FILE, path.rsplit("/", 1)[1])
            if name and FORMATS[name[1]] == name[3]:
                found[name[1]][dt.date(*map(int, name[2].split("_")))] = path
    if not any(found.values()):
        raise FileNotFoundError(f"{folder} holds no dated bronze, silver or gold files")
    return found


def _file_date(path: F.Column) -> F.Column:
    """The date in the name of a row's file, or of the folder that holds it."""
    return F.to_date(F.regexp_extract(path, rf".*{DATED_FILE}", 2), "yyyy_MM_dd")


def _old_parquet(spark: SparkSession, paths: list[str]) -> DataFrame:
    rows = spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(*paths)
    return rows.withColumn("snapshot_date", _file_date(F.col("_metadata.file_path")))


def take_over_datamart(spark: SparkSession, folder: str, mart: Datamart) -> dict[str, list[dt.date]]:
    """Bring every dated file below ``folder`` into the partitions of ``mart``.

    All dates of a layer go in one job, values and repeated rows unchanged.
    Each bronze file is bound by its own header. A date comes from the file's
    name, whatever the rows say. The old files are only read, and taking over
    the same folder again leaves the same partitions; dates that ``folder``
    does not have are not touched. A date with an empty file is left empty.
    Returns the dates taken over per layer.
    """
    found = dated_files(spark, folder)
    bronze, silver, gold = (found[layer] for layer in FORMATS)
    if bronze:
        tables = layers.read_csv_by_header(spark, list(bronze.values()), "bronze file")
        rows = [
            restore_null_marks(t).withColumns({"snapshot_date": _file_date(F.col("_path")).cast("timestamp_ntz"), "extracted_at": F.col("extracted_at").try_cast("timestamp_ntz")})
            for t in tables
        ]
        together = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).drop("_path") if rows else layers.no_ledger_rows(spark)
        layers.write_bronze(together.select(*LEDGER_COLUMNS, *[c for c in together.columns if c not in LEDGER_COLUMNS]), mart.bronze, bronze)
    if silver:
        rows = _old_parquet(spark, list(silver.values()))
        missing = {f.name: F.lit(None).cast(f.dataType) for f in SILVER_SCHEMA.fields if f.name not in rows.columns}
        layers.write_silver(rows.withColumns(missing).withColumns({f.name: F.col(f.name).cast(f.dataType) for f in SILVER_SCHEMA.fields}), mart.silver, silver)
    if gold:
        rows = _old_parquet(spark, list(gold.values())).select(*GOLD_COLUMNS)
        definitions = [row[0] for row in rows.select("label_def").distinct().collect()]  # one per label definition
        layers.write_gold(rows, mart.gold, definitions, gold)
    return {layer: sorted(dates) for layer, dates in found.items()}
