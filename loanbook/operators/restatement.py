"""The current version of every loan and date, and the per-loan histories built on it.

The ledger is re-exported: a correction is a later row for the same loan and
observation date. ``current_versions`` keeps, per key, the row with the
greatest ``extracted_at``. It is an aggregate (``max`` of a struct led by
``extracted_at``), not a window, so copies of a row collapse inside each
task before the shuffle on (loan, date), and the choice among rows tied on
``extracted_at`` is the same whatever order batches arrive in: merging is
associative, commutative and idempotent.

After the merge a loan has at most one row per observation date, so the
per-loan windows and aggregates that follow (lag to the previous month,
first bad month, cure) shuffle groups bounded by the calendar, however many
raw copies a loan key carried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.calendar import as_date
from loanbook.functions.delinquency import dpd_bucket
from loanbook.functions.parsing import is_midnight, is_month_start
from loanbook.operators.silver import silver_rows
from loanbook.schema import DEFAULT_DPD, SILVER_COLUMNS

KEY = ["loan_id", "snapshot_date"]


def latest_version(frame: DataFrame, key=KEY, order: str = "extracted_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Rows tied on ``order`` are told apart by their other columns, so the
    result does not depend on row or batch order.
    """
    rest = [c for c in frame.columns if c not in key and c != order]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_v")
    merged = frame.groupBy(*key).agg(best)
    return merged.select(*key, F.col(f"_v.{order}").alias(order), *[F.col(f"_v.{c}").alias(c) for c in rest]).select(
        *frame.columns
    )


def current_versions(raw: DataFrame, columns=None) -> DataFrame:
    """Silver rows of the current version of every (loan, observation date).

    Rows with a NULL ``loan_id`` or a snapshot with a time of day are left
    out; any midnight is kept, not only the first of a month. Keys are
    compared byte for byte, so ``'LN1'`` and ``'LN1 '`` are different loans.
    The rows are typed and derived exactly as silver rows, then merged; the
    output is hash-partitioned by ``loan_id``. With ``columns`` only those
    silver columns follow the key, and only what they need is read and merged.
    """
    keyed = raw.where(F.col("loan_id").isNotNull() & is_midnight(F.col("snapshot_date")))
    if columns is None:
        return merge_versions(silver_rows(keyed))
    return latest_version(silver_rows(keyed).select(*KEY, "extracted_at", *columns)).drop("extracted_at")


def merge_versions(*silver_frames: DataFrame) -> DataFrame:
    """Merge silver row sets into one current row per (loan, date).

    Accepts the stored table and any number of new batches; an older export
    never replaces a newer one and merging the same rows again changes
    nothing.
    """
    rows = silver_frames[0].select(*SILVER_COLUMNS)
    for extra in silver_frames[1:]:
        rows = rows.unionByName(extra.select(*SILVER_COLUMNS))
    return latest_version(rows)


def monthly_current(current: DataFrame, start=None, end=None) -> DataFrame:
    """Current rows on first-of-month dates, optionally within ``[start, end]``."""
    rows = current.where(F.dayofmonth("snapshot_date") == 1)
    if start is not None:
        rows = rows.where(F.col("snapshot_date") >= F.lit(as_date(start)))
    if end is not None:
        rows = rows.where(F.col("snapshot_date") <= F.lit(as_date(end)))
    return rows


def _with_previous_month(monthly: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``prev_<c>`` from the same loan's row exactly one month earlier.

    There is one current row per loan and date, so the row one month
    earlier, when it exists, is the loan's preceding row in date order.
    """
    w = Window.partitionBy("loan_id").orderBy("snapshot_date")
    prev_date = F.lag("snapshot_date").over(w)
    adjacent = prev_date == F.add_months(F.col("snapshot_date"), -1)
    return monthly.withColumns(
        {f"prev_{c}": F.when(adjacent, F.lag(c).over(w)) for c in columns} | {"_has_prev": F.coalesce(adjacent, F.lit(False))}
    )


def arrears_reconciliation(current: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Monthly rows whose arrears do not follow from the previous month.

    ``expected`` is the previous month's arrears plus the amount due minus
    the amount paid, in double from the 32-bit values. Rows without a row
    one month earlier are skipped.
    """
    monthly = _with_previous_month(monthly_current(current), ["overdue_amt"])
    expected = (
        F.col("prev_overdue_amt").cast("double") + F.col("due_amt").cast("double") - F.col("paid_amt").cast("double")
    )
    checked = monthly.where("_has_prev").select(
        "loan_id", "snapshot_date", F.col("overdue_amt").cast("double").alias("overdue_amt"), expected.alias("expected")
    )
    return checked.where(F.abs(F.col("overdue_amt") - F.col("expected")) > F.lit(tolerance))


def latest_loan_state(current: DataFrame) -> DataFrame:
    """Each loan's current row at its latest observation date."""
    best = F.max(F.struct("snapshot_date", "mob", "dpd", "overdue_amt", "balance")).alias("_s")
    return current.groupBy("loan_id").agg(best).select(
        "loan_id", "_s.snapshot_date", "_s.mob", "_s.dpd", "_s.overdue_amt", "_s.balance"
    )


def first_bad_mob(current: DataFrame, threshold: int = DEFAULT_DPD) -> DataFrame:
    """For loans that ever reached the threshold: the first such date and its mob."""
    first = F.min(F.when(F.col("dpd") >= F.lit(threshold), F.struct("snapshot_date", "mob"))).alias("_b")
    return (
        current.groupBy("loan_id")
        .agg(first)
        .where(F.col("_b").isNotNull())
        .select("loan_id", F.col("_b.mob").alias("first_bad_mob"), F.col("_b.snapshot_date").alias("first_bad_date"))
    )


def cured_loans(current: DataFrame, threshold: int = DEFAULT_DPD) -> DataFrame:
    """Loans that reached the threshold and later returned to no arrears.

    A running minimum of bad dates over each loan's rows marks every later
    row; the cure is the earliest later row with ``dpd`` 0. NULL dpd is
    neither bad nor cured.
    """
    w = Window.partitionBy("loan_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bad_date = F.when(F.col("dpd") >= F.lit(threshold), F.col("snapshot_date"))
    marked = current.withColumn("_first_bad", F.min(bad_date).over(w))
    cure = F.when((F.col("dpd") == 0) & (F.col("_first_bad") < F.col("snapshot_date")), F.col("snapshot_date"))
    per_loan = marked.groupBy("loan_id").agg(
        F.min(bad_date).alias("first_bad_date"), F.min(cure).alias("cure_date")
    )
    return per_loan.where(F.col("first_bad_date").isNotNull() & F.col("cure_date").isNotNull())


def customer_delinquency_rollup(current: DataFrame, date, threshold: int = DEFAULT_DPD) -> DataFrame:
    """Per borrower key on one date: loans, bad loans, worst dpd and balance.

    Keys are compared byte for byte; the empty text is a key and NULL is
    left out. Current rows are unique per loan and date, so counting rows
    counts distinct loans.
    """
    day = current.where(F.col("snapshot_date") == F.lit(as_date(date))).where(F.col("Customer_ID").isNotNull())
    return day.groupBy("Customer_ID").agg(
        F.count("loan_id").alias("loans"),
        F.count_if(F.col("dpd") >= F.lit(threshold)).alias("bad_loans"),
        F.max("dpd").alias("worst_dpd"),
        F.sum(F.col("balance").cast("double")).alias("balance"),
    )


def monthly_buckets(current: DataFrame, start=None, end=None) -> DataFrame:
    """``loan_id``, ``snapshot_date`` and dpd ``bucket`` of current monthly rows."""
    return monthly_current(current, start, end).select("loan_id", "snapshot_date", dpd_bucket(F.col("dpd")).alias("bucket"))


def roll_rate_matrix(current: DataFrame, start, end) -> DataFrame:
    """Transitions between dpd buckets from each month to the next.

    A transition pairs a loan's row at date ``t`` with its row at ``t`` plus
    one month, both first-of-month dates within ``[start, end]``. ``share``
    divides the pairs of a transition by all pairs leaving its bucket.
    """
    return roll_rate_matrix_of_buckets(monthly_buckets(current, start, end))


def roll_rate_matrix_of_buckets(buckets: DataFrame) -> DataFrame:
    """The roll-rate matrix of a ``(loan_id, snapshot_date, bucket)`` table."""
    paired = _with_previous_month(buckets, ["bucket"]).where("_has_prev")
    counts = paired.groupBy(F.col("prev_bucket").alias("from_bucket"), F.col("bucket").alias("to_bucket")).agg(
        F.count(F.lit(1)).alias("loans")
    )
    leaving = Window.partitionBy("from_bucket")
    return counts.withColumn("share", (F.col("loans") / F.sum("loans").over(leaving)).cast("double"))


def vintage_roll_rates(current: DataFrame, start, end) -> DataFrame:
    """The roll-rate matrix per origination month (vintage).

    Transitions are paired as in ``roll_rate_matrix``; the vintage is the
    first day of the month of the later row's ``loan_start_date`` (NULL
    starts drop). ``share`` divides a transition's pairs by all pairs of
    the same vintage leaving the same bucket.
    """
    monthly = monthly_current(current, start, end).select(
        "loan_id",
        "snapshot_date",
        F.trunc("loan_start_date", "MM").alias("vintage"),
        dpd_bucket(F.col("dpd")).alias("bucket"),
    )
    paired = _with_previous_month(monthly, ["bucket"]).where("_has_prev").where(F.col("vintage").isNotNull())
    counts = paired.groupBy(
        "vintage", F.col("prev_bucket").alias("from_bucket"), F.col("bucket").alias("to_bucket")
    ).agg(F.count(F.lit(1)).alias("loans"))
    leaving = Window.partitionBy("vintage", "from_bucket")
    return counts.withColumn("share", (F.col("loans") / F.sum("loans").over(leaving)).cast("double"))


def loans_per_bucket(current: DataFrame, date) -> DataFrame:
    """Loans per dpd bucket among current rows at one date."""
    day = current.where(F.col("snapshot_date") == F.lit(as_date(date)))
    with_bucket = day if "bucket" in day.columns else day.withColumn("bucket", dpd_bucket(F.col("dpd")))
    return with_bucket.groupBy("bucket").agg(F.count(F.lit(1)).cast("double").alias("loans"))


def loan_panel_gaps(raw: DataFrame) -> DataFrame:
    """First-of-month dates missing from each loan's monthly series.

    One aggregate per loan collects its first and last monthly observation
    and the set of months it was observed at (bounded by the calendar); the
    months strictly between first and last that are not in the set are the
    gaps. One scan, one shuffle, no join.
    """
    monthly = raw.where(F.col("loan_id").isNotNull() & is_month_start(F.col("snapshot_date"))).select(
        "loan_id", F.col("snapshot_date").cast("date").alias("month")
    )
    per_loan = monthly.groupBy("loan_id").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.collect_set("month").alias("seen")
    )
    spans = per_loan.where(F.add_months("first", 1) < F.col("last"))
    inner = spans.select(
        "loan_id",
        "seen",
        F.explode(F.sequence(F.add_months("first", 1), F.add_months("last", -1), F.expr("INTERVAL 1 MONTH"))).alias(
            "missing_date"
        ),
    )
    return inner.where(~F.array_contains("seen", F.col("missing_date"))).select("loan_id", "missing_date")


def first_and_current_versions(raw: DataFrame, columns=("mob", "dpd")) -> DataFrame:
    """Per (loan, observation date): the first exported and the current silver row.

    Both are found in one aggregate (``min`` and ``max`` of a struct led by
    ``extracted_at``), which combines copies inside each task before the
    shuffle. Columns: ``loan_id``, ``snapshot_date``, ``first`` and
    ``current``, the two rows as structs of ``extracted_at`` and ``columns``.
    """
    keyed = raw.where(F.col("loan_id").isNotNull() & is_midnight(F.col("snapshot_date")))
    version = F.struct("extracted_at", *columns)
    return silver_rows(keyed).groupBy(*KEY).agg(F.min(version).alias("first"), F.max(version).alias("current"))


def label_stability(versions: DataFrame, start, end, dpd: int = DEFAULT_DPD, mob: int = 6) -> DataFrame:
    """How corrections move labels, per first-of-month observation date.

    A loan is labelled in a version when that version is at month on book
    ``mob``. Per date: loans labelled from their first export, loans
    labelled from their current version, loans labelled in both whose label
    changed, and loans labelled only in one of the two.
    """
    monthly = versions.where(F.dayofmonth("snapshot_date") == 1).where(
        F.col("snapshot_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    )

    def label(v: str) -> F.Column:
        return F.when(F.col(f"{v}.mob") == F.lit(mob), F.when(F.col(f"{v}.dpd") >= F.lit(dpd), 1).otherwise(0))

    labelled = monthly.select("snapshot_date", label("first").alias("first_label"), label("current").alias("current_label"))
    both = F.col("first_label").isNotNull() & F.col("current_label").isNotNull()
    return labelled.groupBy("snapshot_date").agg(
        F.count("first_label").alias("first_labels"),
        F.count("current_label").alias("current_labels"),
        F.count_if(both & (F.col("first_label") != F.col("current_label"))).alias("changed"),
        F.count_if(F.col("first_label").isNull() & F.col("current_label").isNotNull()).alias("appeared"),
        F.count_if(F.col("first_label").isNotNull() & F.col("current_label").isNull()).alias("disappeared"),
    ).where((F.col("first_labels") > 0) | (F.col("current_labels") > 0))


def arrears_roll_forward(current: DataFrame, start, end) -> DataFrame:
    """Portfolio arrears rolled forward from each month to the next.

    Over loans observed (current version) on a first-of-month date and one
    month earlier, within ``[start, end]``: opening arrears (last month's),
    amounts due and paid this month, closing arrears, and the part of the
    closing arrears that opening + due - paid does not explain. All sums are
    in double from the 32-bit values.
    """
    monthly = monthly_current(current, start, end)
    paired = _with_previous_month(monthly, ["overdue_amt"]).where("_has_prev")
    out = paired.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.col("prev_overdue_amt").cast("double")).alias("opening_arrears"),
        F.sum(F.col("due_amt").cast("double")).alias("due"),
        F.sum(F.col("paid_amt").cast("double")).alias("paid"),
        F.sum(F.col("overdue_amt").cast("double")).alias("closing_arrears"),
    )
    return out.withColumn(
        "unexplained",
        F.col("closing_arrears") - (F.col("opening_arrears") + F.col("due") - F.col("paid")),
    )


def cohort_loss_curves(current: DataFrame, threshold: int = 90) -> DataFrame:
    """Cumulative share of each vintage's principal lost, by month on book.

    A loan's vintage is the month of its earliest start date (loans without
    one drop out), its principal the greatest ``loan_amt`` among its rows. It
    is lost once, at its first date with ``dpd`` at the threshold or above,
    with the balance of that row, and stays lost if it cures later. One row
    per vintage and month on book at which some loan of it has a row.
    """
    loans = current.groupBy("loan_id").agg(
        F.trunc(F.min("loan_start_date"), "MM").alias("vintage"),
        F.max("loan_amt").cast("double").alias("principal"),
        F.min(F.when(F.col("dpd") >= threshold, F.struct("snapshot_date", "mob", "balance"))).alias("loss"),
        F.collect_set("mob").alias("mobs"),
    )
    months = loans.where(F.col("vintage").isNotNull()).select("*", F.explode("mobs").alias("mob"))
    # A loan brings its principal once, at the first of its months.
    per_mob = months.groupBy("vintage", "mob").agg(
        F.sum(F.when(F.col("mob") == F.array_min("mobs"), F.col("principal"))).alias("principal"),
        F.sum(F.when(F.col("mob") == F.col("loss.mob"), F.col("loss.balance").cast("double"))).alias("lost"),
    )
    vintage = Window.partitionBy("vintage")
    totals = per_mob.select(
        "vintage",
        "mob",
        F.sum("principal").over(vintage).alias("principal"),
        F.coalesce(F.sum("lost").over(vintage.orderBy("mob")), F.lit(0.0)).alias("lost_balance"),
    )
    return totals.withColumn("loss_share", F.try_divide("lost_balance", "principal"))


def loss_provision_matrix(current: DataFrame, date, threshold: int = 90) -> DataFrame:
    """Loss provision per dpd bucket: balance at ``date`` times past default rate.

    The default rate of a bucket is the share of the loans in it one year
    before ``date`` that reached the threshold between the two dates, both
    included. It is NULL for a bucket that held no loan then.
    """
    end = F.lit(as_date(date))
    begin = F.add_months(end, -12)
    bucket = dpd_bucket(F.col("dpd"))
    loans = current.where(F.col("snapshot_date").between(begin, end)).groupBy("loan_id").agg(
        F.max(F.when(F.col("snapshot_date") == begin, bucket)).alias("past"),
        F.coalesce(F.bool_or(F.col("dpd") >= threshold), F.lit(False)).alias("defaulted"),
        F.max(F.when(F.col("snapshot_date") == end, bucket)).alias("now"),
        F.max(F.when(F.col("snapshot_date") == end, F.col("balance").cast("double"))).alias("balance"),
    )
    past = F.struct(F.col("past").alias("bucket"), F.lit(True).alias("is_past"))
    now = F.struct(F.col("now").alias("bucket"), F.lit(False).alias("is_past"))
    sides = loans.select("defaulted", "balance", F.inline(F.array(past, now))).where(F.col("bucket").isNotNull())
    per_bucket = sides.groupBy("bucket").agg(
        F.count_if(~F.col("is_past")).alias("loans"),
        F.sum(F.when(~F.col("is_past"), F.col("balance"))).alias("balance"),
        F.count_if("is_past").alias("past_loans"),
        F.avg(F.when(F.col("is_past"), F.col("defaulted").cast("double"))).alias("default_rate"),
    )
    return per_bucket.where("loans > 0").withColumn("provision", F.col("balance") * F.col("default_rate"))
