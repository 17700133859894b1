"""Default labels joined with what was known of the borrower before the loan began.

Only rows exported before midnight of a loan's start date may count for it, and
of each observation the version that was the latest one then. Cutoffs are
midnights, so everything is reckoned in days: a version counts from the day
after its export until the day after the export that replaces it. Per borrower
there are no more such days than the calendar has. The changes of all loans are
summed up per borrower and day, and running totals give the state at every
cutoff; a borrower with a tenth of all loans is as cheap as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.delinquency import dpd_flag
from loanbook.functions.parsing import is_midnight
from loanbook.operators.borrowers import linking_key
from loanbook.operators.restatement import monthly_current
from loanbook.operators.silver import silver_rows
from loanbook.schema import DEFAULT_DPD, DEFAULT_MOB
from loanbook.workspace import stored


def labelled_loans(current: DataFrame, start, end, dpd: int = DEFAULT_DPD, mob: int = DEFAULT_MOB) -> DataFrame:
    """loan_id, snapshot_date, start_date, key and label of every loan seen at ``mob`` on a month of the range.

    The latest such date counts. The start is the earliest on any current row;
    loans without one drop out."""
    starts = current.groupBy("loan_id").agg(F.min("loan_start_date").alias("start_date")).where(F.col("start_date").isNotNull())
    row = F.struct("snapshot_date", linking_key(F.col("Customer_ID")).alias("key"), dpd_flag(F.col("dpd"), dpd).alias("label"))
    seen = monthly_current(current, start, end).where(F.col("mob") == mob).groupBy("loan_id").agg(F.max(row).alias("row"))
    return seen.join(starts, "loan_id").select("loan_id", "row.snapshot_date", "start_date", "row.key", "row.label")


def version_days(raw: DataFrame) -> DataFrame:
    """Every version of every observation with the days on which it was the latest: ``first_day`` up to before ``end_day``.

    Of the versions exported on one day only the last one is ever the latest at a midnight."""
    rows = silver_rows(raw.where(F.col("loan_id").isNotNull() & is_midnight(F.col("snapshot_date"))))
    first_day = F.date_add(F.col("extracted_at").cast("date"), 1).alias("first_day")
    version = F.max(F.struct("extracted_at", linking_key(F.col("Customer_ID")).alias("key"), "dpd", F.col("balance").cast("double").alias("balance"))).alias("v")
    latest = rows.groupBy("loan_id", "snapshot_date", first_day).agg(version)
    observation = Window.partitionBy("loan_id", "snapshot_date").orderBy("first_day")
    return latest.select("loan_id", "snapshot_date", "first_day", F.lead("first_day").over(observation).alias("end_day"), "v.key", "v.dpd", "v.balance").where("key IS NOT NULL")


def _loan_changes(versions: DataFrame) -> DataFrame:
    """How each loan changes its borrower's number of loans and balance, per day: key, day, loans, balance."""
    held = F.collect_list(F.struct("snapshot_date", "balance", "first_day", "end_day")).alias("held")  # one loan's observations
    loans = versions.groupBy("key", "loan_id").agg(held)
    days = F.array_sort(F.array_distinct(F.array_compact(F.concat(F.transform("held", lambda v: v.first_day), F.transform("held", lambda v: v.end_day)))))
    on = lambda day: F.array_max(F.filter("held", lambda v: (v.first_day <= day) & (v.end_day.isNull() | (v.end_day > day))))
    states = loans.withColumn("days", days).withColumn("states", F.transform("days", on))
    loan = lambda state: state.isNotNull().cast("int")
    balance = lambda state: F.coalesce(state.balance, F.lit(0.0))

    def change(state: F.Column, i: F.Column) -> F.Column:
        before = F.when(i > 0, F.get("states", i - 1))
        return F.struct(F.get("days", i).alias("day"), (loan(state) - loan(before)).alias("loans"), (balance(state) - balance(before)).alias("balance"))

    return states.select("key", F.inline(F.transform("states", change)))


def _dpd_spells(versions: DataFrame) -> DataFrame:
    """The days on which a borrower had some row with a ``dpd``: key, dpd, first_day, end_day."""
    ends = F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias("rows")), F.struct(F.col("end_day").alias("day"), F.lit(-1).alias("rows")))
    changes = versions.where("dpd IS NOT NULL").select("key", "dpd", F.inline(ends)).where("day IS NOT NULL").groupBy("key", "dpd", "day").agg(F.sum("rows").alias("rows"))
    spell = Window.partitionBy("key", "dpd").orderBy("day")
    held = changes.withColumn("has", F.sum("rows").over(spell) > 0)
    turns = held.withColumn("had", F.coalesce(F.lag("has").over(spell), F.lit(False))).where("has <> had")
    return turns.withColumn("end_day", F.lead("day").over(spell)).where("has").select("key", "dpd", F.col("day").alias("first_day"), "end_day")


def known_before(versions: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """What was known of each borrower at each midnight of ``cutoffs`` (key, day).

    Adds past_loans, worst_dpd (NULL without a row that has one) and past_balance,
    the sum over the borrower's loans of the balance at the latest date then known."""
    asked = cutoffs.select("key", "day", F.lit(0).alias("loans"), F.lit(0.0).alias("balance"), F.lit(True).alias("asked"))
    changes = _loan_changes(versions).withColumn("asked", F.lit(False)).unionByName(asked)
    per_day = changes.groupBy("key", "day").agg(F.sum("loans").alias("loans"), F.sum("balance").alias("balance"), F.bool_or("asked").alias("asked"))
    so_far = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.select("key", "day", "asked", F.sum("loans").over(so_far).alias("past_loans"), F.sum("balance").over(so_far).alias("past_balance")).where("asked").drop("asked")
    spells = _dpd_spells(versions).withColumnRenamed("key", "_key")
    during = (F.col("key") == F.col("_key")) & (F.col("day") >= F.col("first_day")) & (F.col("end_day").isNull() | (F.col("day") < F.col("end_day")))
    worst = cutoffs.join(spells, during).groupBy("key", "day").agg(F.max("dpd").alias("worst_dpd"))
    return totals.join(worst, ["key", "day"], "left")


def label_training_set(raw: DataFrame, current: DataFrame, start, end, dpd: int = DEFAULT_DPD, mob: int = DEFAULT_MOB) -> DataFrame:
    """One row per labelled loan with its label and what was known of its borrower before it began.

    ``raw`` is the ledger and ``current`` its current versions. Borrowers are
    told apart by key without outer white space and in upper case; a loan whose
    labelled row has no key has no past. Rows exported on or after the start
    date change none of past_loans, worst_dpd and past_balance."""
    labels, _ = stored(labelled_loans(current, start, end, dpd, mob), "labelled-loans")
    cutoffs = labels.where("key IS NOT NULL").select("key", F.col("start_date").alias("day")).distinct()
    known = known_before(stored(version_days(raw), "version-days")[0], cutoffs).withColumnRenamed("day", "start_date")
    return labels.join(known, ["key", "start_date"], "left").select(
        "loan_id", "snapshot_date", "start_date", F.coalesce("past_loans", F.lit(0)).cast("bigint").alias("past_loans"), "worst_dpd",
        F.coalesce("past_balance", F.lit(0.0)).alias("past_balance"), "label",
    )
