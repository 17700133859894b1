"""Landing the ledger continuously as export files arrive.

The source is a folder into which the export drops Parquet files of raw
ledger rows. Every job keeps its progress in a checkpoint folder, so after a
stop it restarts from the last committed batch:

* bronze and the keyed tables (current versions, latest loan state) get each
  batch as a part of its own, named by stream and batch, which a replay
  replaces; the keyed tables are merged when read, and a batch run may replace
  dates of a streamed bronze table;
* silver rows and labels use Spark's file sink, whose commit log makes each
  batch visible exactly once; only the stream may write to such a table;
* the counts per date are small and written whole with each batch.

By default a stream processes everything that has arrived and stops
(``run_until_caught_up`` waits for that), which is how a scheduled job or a
test drives it; a long-running service passes a trigger such as
``{"processingTime": "1 minute"}`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanbook.functions.parsing import is_midnight
from loanbook.operators.labels import gold_rows
from loanbook.operators.silver import silver_rows
from loanbook.plans.refresh import merge_into_current
from loanbook.schema import DEFAULT_DPD, DEFAULT_MOB, GOLD_COLUMNS, RAW_LEDGER_SCHEMA, SILVER_COLUMNS
from loanbook.sources import layers

# How streams are triggered unless a caller says otherwise: process all that
# has arrived, then stop (a scheduled run after each export).
CATCH_UP = {"availableNow": True}


def ledger_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw ledger rows from the export files in ``landing``, as a stream."""
    reader = spark.readStream.schema(RAW_LEDGER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def part_name(batch: DataFrame, batch_id: int) -> str:
    """A name that no other stream and no other batch has, the same when the batch is replayed.

    The stream's id is kept in its checkpoint, so it outlives restarts.
    """
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def start_batches(stream: DataFrame, handle, checkpoint: str, trigger=None, mode: str = "append") -> StreamingQuery:
    """Call ``handle(batch, part name)`` for every batch."""

    def each(batch: DataFrame, batch_id: int) -> None:
        handle(batch, part_name(batch, batch_id))

    writer = stream.writeStream.outputMode(mode).foreachBatch(each).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or CATCH_UP)).start()


def _start_files(
    frame: DataFrame, path: str, checkpoint: str, partition_by, trigger=None
) -> StreamingQuery:
    writer = (
        frame.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
        .trigger(**(trigger or CATCH_UP))
    )
    return writer.start(path)


def stream_bronze(stream: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append midnight rows to bronze partitions, values unchanged."""
    rows = stream.where(is_midnight(F.col("snapshot_date")))
    return start_batches(rows, lambda batch, part: layers.append_bronze(batch, path, part), checkpoint, trigger)


def stream_silver(stream: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append typed rows with delinquency measures to silver partitions."""
    rows = silver_rows(stream.where(is_midnight(F.col("snapshot_date"))))
    return _start_files(rows.select(*SILVER_COLUMNS), path, checkpoint, ["snapshot_date"], trigger)


def stream_labels(
    stream: DataFrame, path: str, checkpoint: str, dpd: int = DEFAULT_DPD, mob: int = DEFAULT_MOB, trigger=None
) -> StreamingQuery:
    """Append the labels of arriving rows at month on book ``mob``."""
    rows = gold_rows(silver_rows(stream.where(is_midnight(F.col("snapshot_date")))), dpd, mob)
    return _start_files(
        rows.select(*GOLD_COLUMNS), path, checkpoint, ["label_def", "snapshot_date"], trigger
    )


def stream_snapshot_counts(stream: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep row counts per stored ``snapshot_date`` value, NULL included.

    There is no watermark: a late row for an old date updates that date's
    count however late it arrives. The state holds one count per distinct
    date, which the calendar bounds, and each batch rewrites the small
    result table whole, so replaying a batch leaves the same table.
    """
    counts = stream.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def stream_restatement_merge(stream: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Add each batch to the current-version table at ``path`` (see ``read_current``)."""
    return start_batches(stream, lambda batch, part: merge_into_current(batch.sparkSession, batch, path, part), checkpoint, trigger)


_LATEST_FIELDS = [c for c in SILVER_COLUMNS if c not in ("loan_id", "snapshot_date", "extracted_at")]


def _latest_key(frame: DataFrame) -> F.Column:
    """Ordering of a loan's rows: latest date, then latest export, then values."""
    return F.struct("snapshot_date", "extracted_at", *_LATEST_FIELDS)


def stream_latest_loan_state(stream: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Maintain each loan's current row at its latest observation date.

    A streaming aggregate keeps, per loan, the greatest (date, export time,
    values) seen so far, in the state store; in update mode each batch emits
    only the loans it changed, and those are added as a part of their own.
    """
    rows = silver_rows(stream.where(F.col("loan_id").isNotNull() & is_midnight(F.col("snapshot_date"))))
    state = rows.groupBy("loan_id").agg(F.max(_latest_key(rows)).alias("_s"))
    changed = state.select("loan_id", "_s.*")
    return start_batches(changed, lambda batch, part: layers.write_part(batch, path, part), checkpoint, trigger, "update")


def read_latest_state(spark: SparkSession, path: str) -> DataFrame:
    """The latest-state table in the columns of ``latest_loan_state``."""
    stored = layers.read_silver(spark, path)
    latest = stored.groupBy("loan_id").agg(F.max(_latest_key(stored)).alias("_s"))
    return latest.select("loan_id", "_s.snapshot_date", "_s.mob", "_s.dpd", "_s.overdue_amt", "_s.balance")


def read_snapshot_counts(spark: SparkSession, path: str) -> DataFrame:
    """The published counts per stored ``snapshot_date``."""
    return spark.read.parquet(path).select("snapshot_date", F.col("rows").cast("bigint"))
