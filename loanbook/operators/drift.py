"""How far the values of each month have shifted from the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.workspace import stored

DRIFT_COLUMNS = ["tenure", "installment_num", "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance", "dpd"]


def snapshot_drift(silver: DataFrame, columns=tuple(DRIFT_COLUMNS)) -> DataFrame:
    """Kolmogorov-Smirnov distance of each column's values from those one month earlier.

    The distance is the greatest difference, over all numbers x, between the
    two months' shares of values up to x. One row per column and date of which
    both months have values; NULLs are left out, repeats count each time.

    Equal values are counted within tasks first. Each count enters twice, for
    its own month with a plus and for the next one with a minus, and the
    distance is the largest running sum in order of value. That order is
    shared out over tasks by ranges of values: each range's running sums start
    from the total of the ranges before it, so no month has to fit one task.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    counts = silver.select("snapshot_date", pairs.alias("p")).select("snapshot_date", "p.*").where(F.col("value").isNotNull())
    counts, _ = stored(counts.groupBy("column_name", "snapshot_date", "value").agg(F.count(F.lit(1)).alias("n")), "value-counts")
    months = counts.groupBy("column_name", "snapshot_date").agg(F.sum("n").alias("total"))  # one row per column and date
    earlier = months.select("column_name", F.add_months("snapshot_date", 1).alias("snapshot_date"), F.col("total").alias("earlier_total"))
    both = F.broadcast(months.join(earlier, ["column_name", "snapshot_date"]))
    sides = counts.select(
        "column_name", "value", "n", F.explode(F.array(F.struct("snapshot_date", F.lit(True).alias("own")), F.struct(F.add_months("snapshot_date", 1).alias("snapshot_date"), F.lit(False).alias("own")))).alias("s")
    ).select("column_name", "value", "n", "s.*")
    count_of = lambda own: F.coalesce(F.sum(F.when(F.col("own") == own, F.col("n"))), F.lit(0))
    steps = sides.join(both, ["column_name", "snapshot_date"]).groupBy("column_name", "snapshot_date", "value", "total", "earlier_total").agg(
        count_of(True).alias("now"), count_of(False).alias("before")
    )
    key = ["column_name", "snapshot_date"]
    dealt, _ = stored(steps.repartitionByRange(*key, "value").withColumn("part", F.spark_partition_id()), "value-steps")
    in_part = Window.partitionBy(*key, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    before_part = Window.partitionBy(*key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*key, "part").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))  # one row per range
    starts = starts.select(*key, "part", *[F.coalesce(F.sum(c).over(before_part), F.lit(0)).alias(f"{c}_start") for c in ("now", "before")])
    running = dealt.select(*key, "part", "total", "earlier_total", *[F.sum(c).over(in_part).alias(c) for c in ("now", "before")]).join(F.broadcast(starts), [*key, "part"])
    share = (F.col("now_start") + F.col("now")) / F.col("total") - (F.col("before_start") + F.col("before")) / F.col("earlier_total")
    return running.groupBy(*key).agg(F.max(F.abs(share)).alias("shift"))
