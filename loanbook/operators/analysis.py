"""Portfolio reports over silver rows: bad-rate curves, buckets and summaries.

Each report is a grouped aggregate, so Spark combines rows inside every task
before the shuffle and only one partial row per group and task crosses the
network; a borrower or date holding a large share of rows costs nothing
extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.calendar import as_date
from loanbook.functions.delinquency import dpd_bucket, dpd_flag
from loanbook.operators.labels import with_dpd_flag
from loanbook.schema import DEFAULT_COHORT_CUTOFF, DEFAULT_DPD, DEFAULT_FINAL_INSTALLMENT


def matured_cohort_filter(silver: DataFrame, cutoff=DEFAULT_COHORT_CUTOFF) -> DataFrame:
    """Rows of loans that started strictly before ``cutoff``; NULL starts drop.

    The cohort is a fixed start-date cutoff; the loan's term is not used.
    """
    return silver.where(F.col("loan_start_date") < F.lit(as_date(cutoff)))


def final_installment_outcomes(
    cohort: DataFrame, installment: int = DEFAULT_FINAL_INSTALLMENT, threshold: int = DEFAULT_DPD
) -> DataFrame:
    """Cohort rows at installment ``installment``, good and bad, with ``dpd_flag``."""
    return with_dpd_flag(cohort.where(F.col("installment_num") == F.lit(installment)), threshold)


def bad_rate_by_mob(silver: DataFrame, threshold: int = DEFAULT_DPD, cutoff=DEFAULT_COHORT_CUTOFF) -> DataFrame:
    """Mean ``dpd_flag`` per month on book over the matured cohort.

    Weighted by rows: every row counts once per occurrence, repeats and
    corrections included; it is neither cumulative nor per loan.
    """
    cohort = with_dpd_flag(matured_cohort_filter(silver, cutoff), threshold)
    return cohort.groupBy("mob").agg(F.avg("dpd_flag").cast("double").alias("bad_rate"))


def bad_rate_curve(rates: DataFrame) -> DataFrame:
    """The bad-rate curve ordered by ascending month on book, ready to plot."""
    return rates.orderBy("mob")


def vintage_bad_rate_curves(silver: DataFrame, threshold: int = DEFAULT_DPD) -> DataFrame:
    """Rows and bad rate per origination month (vintage) and month on book."""
    flagged = with_dpd_flag(silver.where(F.col("loan_start_date").isNotNull()), threshold)
    return flagged.groupBy(F.trunc("loan_start_date", "MM").alias("vintage"), "mob").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("dpd_flag").cast("double").alias("bad_rate")
    )


def cumulative_bad_rate_by_mob(
    silver: DataFrame, threshold: int = DEFAULT_DPD, cutoff=DEFAULT_COHORT_CUTOFF
) -> DataFrame:
    """Share of cohort loans bad at or before each month on book.

    One aggregate per loan finds the first month on book at which the loan
    reached the threshold and the set of months at which it was observed
    (a loan has at most a few dozen); a loan observed at month ``m`` counts
    as ever-bad there when its first bad month is at most ``m``. Loans count
    once, whatever their repeated rows.
    """
    cohort = matured_cohort_filter(silver, cutoff).where(F.col("loan_id").isNotNull())
    per_loan = cohort.groupBy("loan_id").agg(
        F.min(F.when(F.col("dpd") >= F.lit(threshold), F.col("mob"))).alias("first_bad_mob"),
        F.collect_set("mob").alias("mobs"),
    )
    observed = per_loan.select("first_bad_mob", F.explode("mobs").alias("mob"))
    return observed.groupBy("mob").agg(
        F.count(F.lit(1)).alias("loans"),
        (F.count_if(F.col("first_bad_mob") <= F.col("mob")) / F.count(F.lit(1)))
        .cast("double")
        .alias("ever_bad_rate"),
    )


def dpd_bucket_distribution(silver: DataFrame) -> DataFrame:
    """Rows and outstanding balance per observation date and dpd bucket."""
    return silver.groupBy("snapshot_date", dpd_bucket(F.col("dpd")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("balance").cast("double")).alias("balance")
    )


def portfolio_snapshot_summary(silver: DataFrame, threshold: int = DEFAULT_DPD) -> DataFrame:
    """One line per observation date: rows, loans, customers, balance, arrears, bad rows."""
    return silver.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("loan_id").alias("loans"),
        F.countDistinct("Customer_ID").alias("customers"),
        F.sum(F.col("balance").cast("double")).alias("balance"),
        F.sum(F.col("overdue_amt").cast("double")).alias("overdue"),
        F.count_if(F.col("dpd") >= F.lit(threshold)).alias("bad_rows"),
    )


def snapshot_row_counts(rows: DataFrame, spine: DataFrame) -> DataFrame:
    """Rows per calendar date (0 for an empty date) and one total row.

    ``rows`` carries a ``DATE`` column ``snapshot_date``; ``spine`` lists the
    dates to report. Rows on other dates are dropped by a semi join with the
    spine (a calendar, so it is broadcast). Every spine date contributes a
    zero, so empty dates appear, and one ``rollup`` yields the per-date
    counts and, with a NULL date, their total: one aggregate, no outer join.
    """
    dates = F.broadcast(spine.select("snapshot_date").distinct())
    observed = rows.select("snapshot_date").join(dates, "snapshot_date", "left_semi")
    ones = observed.select("snapshot_date", F.lit(1).cast("bigint").alias("n"))
    zeros = dates.select("snapshot_date", F.lit(0).cast("bigint").alias("n"))
    # One seed row guarantees the total even for an empty calendar; its own
    # per-date group (a NULL date at the detail level) is dropped below.
    seed = rows.sparkSession.range(1).select(F.lit(None).cast("date").alias("snapshot_date"), F.lit(0).cast("bigint").alias("n"))
    counts = (
        ones.unionByName(zeros)
        .unionByName(seed)
        .rollup("snapshot_date")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.grouping_id().alias("_level"))
    )
    kept = counts.where((F.col("_level") == 1) | F.col("snapshot_date").isNotNull())
    return kept.select("snapshot_date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def label_class_balance(labels: DataFrame) -> DataFrame:
    """Per observation date of the label store: labels, bad labels and bad share."""
    return labels.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_if(F.col("label") == 1).alias("bad"),
        (F.count_if(F.col("label") == 1) / F.count(F.lit(1))).cast("double").alias("bad_share"),
    )


def label_definition_sensitivity(labels: DataFrame, definitions: DataFrame) -> DataFrame:
    """Labels and bad share per registered definition, zero-label ones included.

    ``definitions`` holds distinct ``(dpd, mob, label_def)`` rows. The bad
    share is NULL for a definition without labels.
    """
    per_def = labels.groupBy("label_def").agg(
        F.count(F.lit(1)).alias("labels"), F.count_if(F.col("label") == 1).alias("bad")
    )
    joined = definitions.join(per_def, "label_def", "left")
    labels_n = F.coalesce("labels", F.lit(0)).cast("bigint")
    bad_n = F.coalesce("bad", F.lit(0)).cast("bigint")
    return joined.select(
        "label_def",
        F.col("dpd").cast("int").alias("dpd"),
        F.col("mob").cast("int").alias("mob"),
        labels_n.alias("labels"),
        bad_n.alias("bad"),
        F.when(labels_n > 0, bad_n / labels_n).cast("double").alias("bad_share"),
    )


def label_vs_final_outcome(labels: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Loans per (label, final outcome) pair.

    A loan's label is the greatest of its labels and its final outcome the
    greatest ``dpd_flag`` at the final installment; only loans present on
    both sides count.
    """
    label = labels.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(F.max("label").alias("label"))
    final = (
        outcomes.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(F.max("dpd_flag").alias("final_bad"))
    )
    return (
        label.join(final, "loan_id", "inner")
        .groupBy("label", "final_bad")
        .agg(F.count(F.lit(1)).alias("loans"))
        .select(F.col("label").cast("int"), F.col("final_bad").cast("int"), "loans")
    )


def label_vs_final_outcome_from_silver(
    silver: DataFrame,
    dpd: int = DEFAULT_DPD,
    mob: int = 6,
    cutoff=DEFAULT_COHORT_CUTOFF,
    installment: int = DEFAULT_FINAL_INSTALLMENT,
) -> DataFrame:
    """``label_vs_final_outcome`` in one pass over silver rows.

    One aggregate per loan takes both the greatest label (rows at ``mob``)
    and the greatest final flag (matured-cohort rows at ``installment``), so
    the rows are scanned and shuffled once.
    """
    flag = dpd_flag(F.col("dpd"), dpd)
    final_row = (F.col("loan_start_date") < F.lit(as_date(cutoff))) & (F.col("installment_num") == F.lit(installment))
    per_loan = (
        silver.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.max(F.when(F.col("mob") == F.lit(mob), flag)).alias("label"),
            F.max(F.when(final_row, flag)).alias("final_bad"),
        )
    )
    both = per_loan.where(F.col("label").isNotNull() & F.col("final_bad").isNotNull())
    return both.groupBy("label", "final_bad").agg(F.count(F.lit(1)).alias("loans")).select(
        F.col("label").cast("int"), F.col("final_bad").cast("int"), "loans"
    )


def approx_distinct_customers(silver: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct borrower keys per observation date."""
    return silver.groupBy("snapshot_date").agg(
        F.approx_count_distinct("Customer_ID", rsd=relative_error).cast("double").alias("customers")
    )


def approx_dpd_percentiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of dpd among delinquent rows.

    ``percentile_approx`` keeps a bounded quantile summary per group, so the
    rank error is at most about ``1 / accuracy`` of the group's rows.
    """
    late = silver.where(F.col("dpd") > 0)
    q = F.percentile_approx("dpd", [0.5, 0.9, 0.99], accuracy)
    return late.groupBy("snapshot_date").agg(q.alias("_q")).select(
        "snapshot_date",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def heavy_customers(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Borrower keys holding at least ``share`` of all ledger rows, with their rows.

    Counts are exact: a grouped count combines rows inside each task, so
    even the largest account crosses the shuffle as one row per task. The
    total is a scalar subquery, evaluated once.
    """
    total = ledger.agg(F.count(F.lit(1)).alias("n")).scalar()
    per_key = ledger.where(F.col("Customer_ID").isNotNull()).groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_key.where(F.col("rows") >= F.lit(share) * total).select(
        "Customer_ID", F.col("rows").cast("double").alias("rows")
    )


def top_customer_exposure(rollup: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` borrowers with the largest balance, ranked 1 to ``n``.

    Ties on balance are broken by ascending key. Spark takes the top rows of
    each task before merging, so no full sort happens.
    """
    top = rollup.orderBy(F.col("balance").desc(), F.col("Customer_ID").asc()).limit(n)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("balance").desc(), F.col("Customer_ID").asc())),
    )
    return ranked.select(F.col("rank").cast("int"), "Customer_ID", "loans", "balance").orderBy("rank")


def table_preview(labels: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` label-store rows in a fixed order, NULLs first."""
    order = [F.col(c).asc_nulls_first() for c in ("snapshot_date", "loan_id", "Customer_ID", "label", "label_def")]
    return labels.orderBy(*order).limit(n)


__all__ = [
    "approx_distinct_customers",
    "approx_dpd_percentiles",
    "bad_rate_by_mob",
    "bad_rate_curve",
    "cumulative_bad_rate_by_mob",
    "dpd_bucket_distribution",
    "dpd_flag",
    "final_installment_outcomes",
    "heavy_customers",
    "label_class_balance",
    "label_definition_sensitivity",
    "label_vs_final_outcome",
    "matured_cohort_filter",
    "portfolio_snapshot_summary",
    "snapshot_row_counts",
    "table_preview",
    "top_customer_exposure",
    "vintage_bad_rate_curves",
]
