"""The three layer jobs, each over a list of observation dates.

Each job reads its input once for all the dates it is given, transforms the
rows with per-row expressions only, and replaces exactly the partitions of
those dates in one bulk write. Run with one date it is the incremental load
of that date; run with a month range it is one pass of a backfill.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.calendar import as_date
from loanbook.functions.delinquency import label_definition_tag
from loanbook.operators.cleaning import snapshot_filter
from loanbook.operators.labels import gold_rows, gold_rows_for_definitions
from loanbook.operators.silver import silver_rows
from loanbook.sources import layers
from loanbook.sources.frames import literal_frame
from loanbook.workspace import layer_path

# Label definitions are broadcast to the silver join in chunks of at most this
# many rows; a longer list takes one pass over silver per chunk.
MAX_BROADCAST_DEFINITIONS = 1_000

_DEFINITION_SCHEMA = T.StructType(
    [
        T.StructField("dpd", T.IntegerType()),
        T.StructField("mob", T.IntegerType()),
        T.StructField("label_def", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Datamart:
    """Folder of one datamart: bronze, silver and gold tables side by side."""

    root: str

    @property
    def bronze(self) -> str:
        return layer_path(self.root, "bronze")

    @property
    def silver(self) -> str:
        return layer_path(self.root, "silver")

    @property
    def gold(self) -> str:
        return layer_path(self.root, "gold")

    def path(self, name: str) -> str:
        return layer_path(self.root, name)


def _days(dates) -> list[dt.date]:
    return sorted({as_date(d) for d in dates})


def land_bronze(ledger: DataFrame, mart: Datamart, dates, rebalance: bool = True) -> layers.PartitionWrite:
    """Land the raw rows of ``dates`` into bronze, values unchanged.

    One scan of the ledger keeps the rows observed exactly at midnight of
    the dates; their bronze partitions are replaced and a date without rows
    is cleared. Without ``rebalance`` the rows are written where they are read.
    Returns the rows landed and the dates that received rows.
    """
    days = _days(dates)
    return layers.write_bronze(snapshot_filter(ledger, days), mart.bronze, days, rebalance)


def read_bronze_dates(spark: SparkSession, mart: Datamart, dates) -> DataFrame:
    """Bronze rows of ``dates``: one date by its own header, many in one scan."""
    days = _days(dates)
    if len(days) == 1:
        return layers.read_bronze_date(spark, mart.bronze, days[0])
    return layers.read_bronze(spark, mart.bronze, days)


def build_silver(spark: SparkSession, mart: Datamart, dates) -> layers.PartitionWrite:
    """Type the bronze rows of ``dates``, derive delinquency, replace silver."""
    days = _days(dates)
    return layers.write_silver(silver_rows(read_bronze_dates(spark, mart, days)), mart.silver, days, rebalance=False)


def build_gold(spark: SparkSession, mart: Datamart, dates, dpd: int, mob: int) -> layers.PartitionWrite:
    """Label the silver rows of ``dates`` at month on book ``mob``, replace gold.

    Only the partitions of ``dates`` are read, and the month-on-book filter
    reaches the Parquet scan. A date where no loan is at ``mob`` gets an
    empty, readable partition.
    """
    days = _days(dates)
    silver = layers.read_silver(spark, mart.silver, days)
    tag = f"{int(dpd)}dpd_{int(mob)}mob"
    return layers.write_gold(gold_rows(silver, dpd, mob), mart.gold, [tag], days)


def distinct_definitions(definitions: DataFrame) -> DataFrame:
    """Distinct non-NULL ``(dpd, mob)`` pairs of a label-definition table."""
    return (
        definitions.where(F.col("dpd").isNotNull() & F.col("mob").isNotNull())
        .select(F.col("dpd").cast("int").alias("dpd"), F.col("mob").cast("int").alias("mob"))
        .distinct()
        .withColumn("label_def", label_definition_tag(F.col("dpd"), F.col("mob")))
    )


def build_gold_for_definitions(
    spark: SparkSession, mart: Datamart, dates, definitions: DataFrame
) -> layers.PartitionWrite:
    """Labels of every registered definition for ``dates`` in one silver pass.

    Definitions with a NULL threshold or month on book are skipped; a pair
    registered twice labels once. Each definition keeps its own gold
    partitions, so definitions never overwrite one another.
    """
    days = _days(dates)
    silver = layers.read_silver(spark, mart.silver, days)
    labels, tags = labels_for_definitions(spark, silver, definitions)
    return layers.write_gold(labels, mart.gold, tags, days)


def labels_for_definitions(spark: SparkSession, silver: DataFrame, definitions: DataFrame):
    """Label-store rows of ``silver`` for every registered definition, and their tags.

    The definition list is a configuration table: it is read to name the
    partitions a write replaces, and broadcast in chunks of a bounded size,
    each chunk labelling silver in one pass.
    """
    listed = [(r["dpd"], r["mob"], r["label_def"]) for r in distinct_definitions(definitions).orderBy("label_def").collect()]
    labels = None
    for start in range(0, len(listed), MAX_BROADCAST_DEFINITIONS):
        chunk = literal_frame(spark, listed[start : start + MAX_BROADCAST_DEFINITIONS], _DEFINITION_SCHEMA)
        part = gold_rows_for_definitions(silver, F.broadcast(chunk))
        labels = part if labels is None else labels.unionByName(part)
    if labels is None:
        labels = gold_rows_for_definitions(silver, literal_frame(spark, [], _DEFINITION_SCHEMA))
    return labels, [tag for _, _, tag in listed]
