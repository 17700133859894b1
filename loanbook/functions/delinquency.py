"""Delinquency measures of one ledger row.

All of them are per-row expressions, so they run inside whole-stage code
generation and never move data between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The earliest date that Spark's date type holds is 23 June of this year.
EARLIEST_YEAR, EARLIEST_MONTH, EARLIEST_DAY = -5_877_641, 6, 23
MOST_DAYS = 2**31 - 1


def installments_missed(overdue: Column, due: Column) -> Column:
    """Arrears in installments, rounded up.

    Both amounts are 32-bit floats widened to double before the division, so
    0.3 / 0.1 is 3.0000000447 and rounds up to 4, and any positive arrears
    count as at least one installment. The result is 0 when an amount is NULL
    or NaN, when the amount due is 0, or when the quotient leaves int range.
    Negative results (overpayment, negative amount due) are kept.
    """
    ratio = F.try_divide(overdue.cast("double"), due.cast("double"))
    ratio = F.when(~F.isnan(ratio), ratio)
    return F.coalesce(F.ceil(ratio).try_cast("int"), F.lit(0))


def first_missed_date(snapshot: Column, missed: Column) -> Column:
    """Observation date moved back by the missed installments in calendar months.

    ``add_months`` clamps the day to the end of a shorter month: 2023-03-31
    minus one month is 2023-02-28, while 2023-02-28 minus one is 2023-01-28.
    NULL unless ``missed`` is positive. A date before the earliest one that
    the date type holds is NULL as well, since ``add_months`` would raise and
    one absurd ratio must not stop the job.
    """
    months_left = (F.year(snapshot) - EARLIEST_YEAR) * 12 + F.month(snapshot) - EARLIEST_MONTH - missed
    fits = (months_left > 0) | ((months_left == 0) & (F.dayofmonth(snapshot) >= EARLIEST_DAY))
    return F.when((missed > 0) & fits, F.add_months(snapshot, -missed))


def days_past_due(overdue: Column, snapshot: Column, first_missed: Column) -> Column:
    """Calendar days from the first missed date to the observation date.

    Computed only while arrears are positive, otherwise 0. Positive arrears
    without a first missed date (nothing, or a negative amount, due) give
    NULL. ``overdue`` must already be zero-filled, since ``NaN > 0`` is true.
    More days than an int holds count as the greatest int.
    """
    days = F.unix_date(snapshot).cast("bigint") - F.unix_date(first_missed)
    return F.when(overdue > 0, F.when(days.isNotNull(), F.least(days, F.lit(MOST_DAYS)).cast("int"))).otherwise(F.lit(0))


def dpd_flag(dpd: Column, threshold: int) -> Column:
    """1 when days past due reach the threshold (inclusive), else 0; NULL gives 0."""
    return F.when(dpd >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def label_definition_tag(dpd, mob) -> Column:
    """The text tag ``<dpd>dpd_<mob>mob`` of a label definition; NULL if either is NULL.

    Accepts Python integers or integer columns.
    """
    d = dpd if isinstance(dpd, Column) else F.lit(dpd)
    m = mob if isinstance(mob, Column) else F.lit(mob)
    return F.concat(d.cast("string"), F.lit("dpd_"), m.cast("string"), F.lit("mob"))


def dpd_bucket(dpd: Column) -> Column:
    """Days-past-due bucket: current, 1-29, 30-59, 60-89, 90+, or unknown for NULL."""
    return (
        F.when(dpd.isNull(), F.lit("unknown"))
        .when(dpd <= 0, F.lit("current"))
        .when(dpd < 30, F.lit("1-29"))
        .when(dpd < 60, F.lit("30-59"))
        .when(dpd < 90, F.lit("60-89"))
        .otherwise(F.lit("90+"))
    )
