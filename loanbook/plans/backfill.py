"""Monthly backfill: bronze, silver and gold for a range of months.

Each layer is one job over all months of the range, so the ledger is
scanned once, silver reads bronze once and gold reads silver once, however
many months the range holds.

Each run is an attempt with its own id. Every finished layer leaves a
progress record, and a finished run leaves a final ``complete`` record. A
restart with the same inputs resumes the latest attempt if it did not
complete, skipping its finished layers; a layer that stopped part way is
rewritten whole, which is safe because every layer write replaces its
partitions. After a completed run, running again starts a new attempt and
rewrites every layer, so rows exported since are picked up.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.calendar import month_starts
from loanbook.operators.cleaning import snapshot_filter
from loanbook.plans.stages import Datamart, build_gold, build_silver, land_bronze
from loanbook.schema import DEFAULT_DPD, DEFAULT_END, DEFAULT_MOB, DEFAULT_START
from loanbook.sources import layers
from loanbook.sources.frames import literal_frame
from loanbook.workspace import path_exists

LAYERS = ("bronze", "silver", "gold")
COMPLETE = "complete"

_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("run_key", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("exports", T.StringType()),
    ]
)


@dataclass
class BackfillRun:
    """What a backfill did: its dates and the rows written per layer."""

    dates: list[dt.date]
    attempt: str = ""
    rows: dict[str, int] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)


def run_key(dates, dpd: int, mob: int, source: str = "") -> str:
    """Identity of a backfill's inputs, used to match its progress records."""
    text = "|".join([source, str(dpd), str(mob), *[d.isoformat() for d in dates]])
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def exports_mark(rows: int, latest) -> str:
    """What tells a set of exports from later ones: its size and its last export."""
    return f"{rows} rows until {latest}"


def current_exports(ledger: DataFrame, dates) -> str:
    """The mark of the ledger's rows of ``dates``."""
    return exports_mark(*snapshot_filter(ledger, dates).agg(F.count(F.lit(1)), F.max("extracted_at")).first())


def resume_point(spark: SparkSession, mart: Datamart, key: str, exports: Callable[[], str] | None = None) -> tuple[str, set[str]]:
    """The attempt to continue and its finished layers, or a new attempt.

    The latest attempt with this key is resumed unless it completed, or
    landed other rows than ``exports`` describes; only then is that asked.
    """
    fresh = (uuid.uuid4().hex, set())
    if not path_exists(spark, mart.path("_progress")):
        return fresh
    records = spark.read.schema(_PROGRESS_SCHEMA).parquet(mart.path("_progress")).where(F.col("run_key") == key)
    latest = records.groupBy("attempt").agg(F.max("finished_at").alias("at")).orderBy(F.col("at").desc()).first()
    if latest is None:
        return fresh
    done = {r["layer"]: r["exports"] for r in records.where(F.col("attempt") == latest["attempt"]).select("layer", "exports").collect()}
    if COMPLETE in done or (exports is not None and done.get("bronze") != exports()):
        return fresh
    return latest["attempt"], set(done)


def record_layer(spark: SparkSession, mart: Datamart, key: str, attempt: str, layer: str, rows: int, exports: str | None = None) -> None:
    """Append the progress record of a finished layer (or of the whole run)."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    literal_frame(spark, [(key, attempt, layer, int(rows), now, exports)], _PROGRESS_SCHEMA).write.mode("append").parquet(
        mart.path("_progress")
    )


def backfill_layers(
    spark: SparkSession,
    ledger: DataFrame,
    mart: Datamart,
    dates,
    dpd: int = DEFAULT_DPD,
    mob: int = DEFAULT_MOB,
    resume: bool = True,
    layers_to_run=LAYERS,
    source: str | None = None,
) -> BackfillRun:
    """Write bronze, silver and gold for ``dates``, one job per layer.

    With ``resume`` an unfinished attempt with the same inputs is continued
    and its finished layers are skipped. ``source`` identifies the rows to be
    landed. By default the rows are watched while bronze is written, and an
    attempt is only continued if the ledger still has the same ones; so the
    ledger is read once unless there is such an attempt. Partitions of dates
    outside ``dates`` are never touched.
    """
    days = sorted(set(dates))
    key = run_key(days, dpd, mob, source or "")
    exports = (lambda: current_exports(ledger, days)) if source is None else None
    attempt, done = resume_point(spark, mart, key, exports) if resume else (uuid.uuid4().hex, set())
    run = BackfillRun(days, attempt)
    steps = {
        "bronze": lambda: land_bronze(ledger, mart, days),
        "silver": lambda: build_silver(spark, mart, days),
        "gold": lambda: build_gold(spark, mart, days, dpd, mob),
    }
    for layer in LAYERS:
        if layer not in layers_to_run:
            continue
        if layer in done:
            run.skipped.append(layer)
            continue
        written = steps[layer]() if days else None
        run.rows[layer] = written.rows if written else 0
        landed = exports_mark(written.rows, written.latest) if written and layer == "bronze" else None
        record_layer(spark, mart, key, attempt, layer, run.rows[layer], landed)
    if done.union(run.rows) >= set(LAYERS):
        record_layer(spark, mart, key, attempt, COMPLETE, sum(run.rows.values()))
    return run


def monthly_backfill(
    spark: SparkSession,
    ledger: DataFrame,
    mart: Datamart,
    start=DEFAULT_START,
    end=DEFAULT_END,
    dpd: int = DEFAULT_DPD,
    mob: int = DEFAULT_MOB,
    resume: bool = True,
    source: str | None = None,
) -> DataFrame:
    """Backfill every first-of-month date from ``start``'s month to ``end``.

    Returns the whole label store read back as one table, duplicates kept,
    including dates stored by earlier runs outside the range.
    """
    backfill_layers(spark, ledger, mart, month_starts(start, end), dpd, mob, resume, source=source)
    return layers.read_gold(spark, mart.gold)


def backfill_row_counts(spark: SparkSession, ledger: DataFrame, mart: Datamart, dates) -> DataFrame:
    """Rows per observation date in the ledger and in each layer, and their totals.

    Every date of ``dates`` has a row, also if nothing was found for it; the
    row with a NULL ``snapshot_date`` holds the sums.
    """
    days = sorted(set(dates))
    held = {
        "source": snapshot_filter(ledger, days),
        "bronze": layers.read_bronze(spark, mart.bronze, days),
        "silver": layers.read_silver(spark, mart.silver, days),
        "label": layers.read_gold(spark, mart.gold).where(F.col("snapshot_date").isin(days)),
    }
    found = literal_frame(spark, [(d, None) for d in days], T.StructType([T.StructField("day", T.DateType()), T.StructField("layer", T.StringType())]))
    for layer, rows in held.items():
        found = found.unionByName(rows.select(F.col("snapshot_date").cast("date").alias("day"), F.lit(layer).alias("layer")))
    counts = found.rollup("day").agg(*[F.count_if(F.coalesce(F.col("layer") == layer, F.lit(False))).alias(f"{layer}_rows") for layer in held])
    return counts.withColumnRenamed("day", "snapshot_date")


def incomplete_dates(counts: DataFrame) -> DataFrame:
    """The dates of ``backfill_row_counts`` whose bronze or silver rows differ from the ledger's."""
    differs = (F.col("bronze_rows") != F.col("source_rows")) | (F.col("silver_rows") != F.col("source_rows"))
    return counts.where(F.col("snapshot_date").isNotNull() & differs)
