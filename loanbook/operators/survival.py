"""Default curves that are fair to loans still running."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.schema import DEFAULT_DPD


def default_survival_curves(current: DataFrame, threshold: int = DEFAULT_DPD) -> DataFrame:
    """Share of each vintage's loans without default by each month on book (Kaplan-Meier).

    A loan defaults once, at its smallest ``mob`` with ``dpd`` at the threshold
    or above. A loan that reached its term without default stays at risk for
    good; one that is still running leaves after its greatest ``mob``, counted
    neither good nor bad. The vintage is the month of the earliest start date;
    loans without one drop out. One row per vintage and month on book at which
    some loan of it has a row, as long as loans are at risk.

    Loans are first counted per vintage and month on book; the windows after
    that only see those counts.
    """
    loans = current.groupBy("loan_id").agg(
        F.trunc(F.min("loan_start_date"), "MM").alias("vintage"),
        F.min(F.when(F.col("dpd") >= threshold, F.col("mob"))).alias("default_mob"),
        F.max("mob").alias("last_mob"),
        F.max("tenure").alias("term"),
        F.collect_set("mob").alias("mobs"),
    ).where(F.col("vintage").isNotNull())
    runs_on = F.col("default_mob").isNull() & (F.col("last_mob") < F.col("term"))
    leaves = F.when(runs_on, F.col("last_mob")).otherwise(F.col("default_mob"))
    seen = loans.select("*", leaves.alias("leaves"), F.explode("mobs").alias("mob"))
    counts = seen.groupBy("vintage", "mob").agg(
        F.count_if(F.col("mob") == F.array_min("mobs")).alias("entered"),  # counts every loan once
        F.count_if(F.col("mob") == F.col("leaves")).alias("left"),
        F.count_if(F.col("mob") == F.col("default_mob")).alias("defaults"),
    )
    vintage = Window.partitionBy("vintage")
    so_far = vintage.orderBy("mob").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = F.sum("entered").over(vintage) - F.sum("left").over(so_far) + F.col("left")
    curves = counts.select("vintage", "mob", at_risk.alias("at_risk"), "defaults").where("at_risk > 0")
    return curves.withColumn("survival", F.product(1 - F.col("defaults") / F.col("at_risk")).over(so_far))
