"""Distinct borrowers of any range of months, from one small summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.calendar import as_date, month_spine
from loanbook.operators.borrowers import linking_key
from loanbook.operators.cleaning import snapshot_filter
from loanbook.sources.layers import overwrite_partitions, read_table

# 2 ** 14 registers: a standard error of about 0.8 % in at most 16 KB per month.
LOG_REGISTERS = 14
SUMMARY_SCHEMA = T.StructType([T.StructField("snapshot_date", T.DateType()), T.StructField("borrowers", T.BinaryType())])


def summarise_months(ledger: DataFrame, root: str, dates) -> None:
    """Store a summary of the borrowers seen on each of ``dates``, replacing only theirs.

    Borrowers are told apart by key without outer white space and in upper
    case; rows without a key count for nobody. The summaries (HyperLogLog
    sketches) are built within each task, and only they are sent around.
    """
    days = sorted({as_date(d) for d in dates})
    rows = snapshot_filter(ledger, days).select(F.col("snapshot_date").cast("date"), linking_key(F.col("Customer_ID")).alias("key"))
    sketches = rows.where(F.col("key").isNotNull()).groupBy("snapshot_date").agg(F.hll_sketch_agg("key", LOG_REGISTERS).alias("borrowers"))
    overwrite_partitions(sketches, root, ["snapshot_date"], [{"snapshot_date": d} for d in days], "parquet")


def borrower_reach(spark: SparkSession, root: str, start, end) -> DataFrame:
    """Estimated distinct borrowers of every range of months within ``[start, end]``.

    Only the stored summaries are read. Months without a summary, or without
    borrowers, add nothing; a range of such months has 0 borrowers.
    """
    months = month_spine(spark, start, end)
    ranges = months.select(F.col("snapshot_date").alias("from_date"), F.explode(F.sequence("snapshot_date", F.lit(as_date(end)), F.expr("INTERVAL 1 MONTH"))).alias("to_date"))
    covered = ranges.select("*", F.explode(F.sequence("from_date", "to_date", F.expr("INTERVAL 1 MONTH"))).alias("snapshot_date"))
    joined = covered.join(read_table(spark, root, SUMMARY_SCHEMA, "parquet"), "snapshot_date", "left")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("borrowers"))
    return joined.groupBy("from_date", "to_date").agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("borrowers"))
