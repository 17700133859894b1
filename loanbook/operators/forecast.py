"""Projecting the dpd bucket mix forward with the roll-rate matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.schema import DPD_BUCKETS


def roll_rate_forecast(start: DataFrame, matrix: DataFrame, horizons: int = 12) -> DataFrame:
    """Bucket mix after 1 to ``horizons`` months of applying the matrix.

    ``start`` holds loans per bucket; ``matrix`` the ``share`` of each
    ``(from_bucket, to_bucket)``. A bucket with no outgoing pairs keeps all
    its mass. Both have at most one row per bucket or bucket pair (six
    buckets, 36 pairs), so one aggregate gathers them into one row, on which
    array functions repeat the step. The result has a row for every horizon
    and bucket.
    """
    loans = start.select(F.col("bucket").alias("from_bucket"), F.lit(None).cast("string").alias("to_bucket"), F.col("loans").cast("double").alias("value"))
    cells = loans.unionByName(matrix.select("from_bucket", "to_bucket", F.col("share").cast("double").alias("value")))

    def share(source: str, target: str) -> F.Column:
        leaving = (F.col("from_bucket") == source) & F.col("to_bucket").isNotNull()
        stays = F.when(F.count_if(leaving) == 0, float(source == target)).otherwise(0.0)
        return F.coalesce(F.sum(F.when(leaving & (F.col("to_bucket") == target), F.col("value"))), stays)

    def held(bucket: str) -> F.Column:
        return F.coalesce(F.sum(F.when((F.col("from_bucket") == bucket) & F.col("to_bucket").isNull(), F.col("value"))), F.lit(0.0))

    gathered = cells.agg(
        F.array(*[held(b) for b in DPD_BUCKETS]).alias("start"),
        F.array(*[F.array(*[share(a, b) for a in DPD_BUCKETS]) for b in DPD_BUCKETS]).alias("arriving"),
    )

    def next_month(mix: F.Column) -> F.Column:
        moved = lambda shares: F.zip_with(shares, mix, lambda s, n: s * n)
        return F.transform("arriving", lambda shares: F.aggregate(moved(shares), F.lit(0.0), lambda a, b: a + b))

    months = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizons)),
        F.array("start"),
        lambda mixes, _: F.concat(mixes, F.array(next_month(F.element_at(mixes, -1)))),
    )
    mixes = gathered.select(F.posexplode(months).alias("horizon", "mix")).where("horizon > 0")
    named = F.arrays_zip(F.array(*[F.lit(b) for b in DPD_BUCKETS]).alias("bucket"), F.col("mix").alias("loans"))
    return mixes.select("horizon", F.explode(named).alias("n")).select("horizon", F.col("n.bucket").alias("bucket"), F.col("n.loans").alias("loans"))
