"""Alerts for running loans whose next monthly observation did not arrive in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanbook.functions.parsing import is_month_start
from loanbook.operators.silver import silver_rows
from loanbook.sources.layers import overwrite_partitions, read_table, write_part
from loanbook.streaming.ledger_stream import start_batches
from loanbook.workspace import layer_path, matching_paths

GRACE_DAYS = 3
SEEN_SCHEMA = T.StructType(
    [T.StructField("loan_id", T.StringType()), T.StructField("runs_on", T.BooleanType()), T.StructField("month", T.DateType())]
)
ALERT_SCHEMA = T.StructType([T.StructField("loan_id", T.StringType()), T.StructField("missing_date", T.DateType())])


def _deadline(month: F.Column, grace_days: int) -> F.Column:
    return F.date_add(month, grace_days).cast("timestamp_ntz")


def _months_in(spark: SparkSession, pattern: str) -> set[dt.date]:
    return {dt.date.fromisoformat(path.rsplit("=", 1)[1]) for path in matching_paths(spark, pattern)}


def raise_due_alerts(spark: SparkSession, batch: DataFrame, root: str, part, grace_days: int = GRACE_DAYS) -> None:
    """Keep a batch's punctual observations and raise the alerts of every deadline that it passes.

    Rows must arrive in the order of ``extracted_at``. A month's deadline has
    passed once any row exported later is there; nothing that still counts for
    the month can come after that, so each month is decided once, from the
    observations of that month and the one before. The stored partition of a
    month, even an empty one, shows that it was decided: a repeated batch adds
    no alert, and one that stopped halfway raises the rest when repeated.
    """
    seen, alerts = layer_path(root, "seen"), layer_path(root, "alerts")
    monthly = silver_rows(batch.where(F.col("loan_id").isNotNull() & is_month_start(F.col("snapshot_date"))))
    punctual = monthly.where(F.col("extracted_at") <= _deadline(F.col("snapshot_date"), grace_days))
    runs_on = F.max(F.col("mob") < F.col("tenure")).alias("runs_on")
    write_part(punctual.groupBy("loan_id", F.col("snapshot_date").alias("month")).agg(runs_on), seen, part, ["month"])

    latest = batch.agg(F.max("extracted_at")).first()[0]
    next_month = lambda day: (day.replace(day=1) + dt.timedelta(days=31)).replace(day=1)
    months = {next_month(m) for m in _months_in(spark, f"{seen}/part=*/month=*")}
    passed = lambda m: latest is not None and dt.datetime.combine(m, dt.time()) + dt.timedelta(days=grace_days) < latest
    due = sorted(m for m in months - _months_in(spark, f"{alerts}/missing_date=*") if passed(m))
    if not due:
        return
    stored = read_table(spark, seen, SEEN_SCHEMA, "parquet")
    expected = stored.where("runs_on").select("loan_id", F.add_months("month", 1).alias("missing_date")).where(F.col("missing_date").isin(due)).distinct()
    present = stored.where(F.col("month").isin(due)).select("loan_id", F.col("month").alias("missing_date"))
    missing = expected.join(present, ["loan_id", "missing_date"], "left_anti")
    overwrite_partitions(missing, alerts, ["missing_date"], [{"missing_date": m} for m in due], "parquet")


def stream_missing_observations(stream: DataFrame, root: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Raise alerts at ``root`` while ledger rows stream in; see ``raise_due_alerts``."""
    return start_batches(stream, lambda batch, part: raise_due_alerts(batch.sparkSession, batch, root, part), checkpoint, trigger)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One row per loan and month without a punctual observation."""
    return read_table(spark, layer_path(root, "alerts"), ALERT_SCHEMA, "parquet")
