"""What a loan earned or lost per month, from what was lent and what came back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.restatement import monthly_current

# Newton's method doubles the right digits with each step once it is near.
STEPS = 40


def _discount(principal: F.Column, payments: F.Column) -> F.Column:
    """The x > 0 for which the sum of ``amount * x ** period`` over ``payments`` is ``principal``.

    All amounts are positive, so the sum rises with x and curves upwards.
    The search starts where a single payment alone makes up the principal,
    which is not below the solution, and Newton's steps then fall towards it.
    """
    zero = F.struct(F.lit(0.0).alias("value"), F.lit(0.0).alias("slope"))

    def at(x: F.Column) -> F.Column:
        term = lambda p: p.amount * F.pow(x, p.period - 1)
        return F.aggregate(payments, zero, lambda s, p: F.struct((s.value + term(p) * x).alias("value"), (s.slope + term(p) * p.period).alias("slope")))

    def step(x: F.Column, _: F.Column) -> F.Column:
        # The one-element array computes the sums once for both of their uses.
        return F.transform(F.array(at(x)), lambda s: x - (s.value - principal) / s.slope)[0]

    start = F.array_min(F.transform(payments, lambda p: F.pow(principal / p.amount, 1 / p.period)))
    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step)


def loan_effective_rates(current: DataFrame) -> DataFrame:
    """Each finished loan's monthly factor f: payments discounted by f per month equal the principal.

    Built from current versions on first-of-month dates. A row's period is the
    number of calendar months since the loan's earliest start date; a loan is
    finished when some row's period reaches its greatest ``tenure``. Payments
    are those of period 1 and later, also after the term. ``monthly_factor`` is
    1.01 for one percent earned per month and below 1 for a loss. It is NULL
    when the principal is not positive, a payment is negative, none is
    positive, or an amount is infinite.
    """
    months = lambda day: F.year(day) * 12 + F.month(day)
    loans = monthly_current(current).groupBy("loan_id").agg(
        F.min("loan_start_date").alias("start"),
        F.max("loan_amt").cast("double").alias("principal"),
        F.max("tenure").alias("term"),
        F.collect_list(F.struct("snapshot_date", F.col("paid_amt").cast("double").alias("amount"))).alias("rows"),  # one per month
    )
    period = lambda r: (months(r.snapshot_date) - months(F.col("start"))).cast("double")
    dated = loans.withColumn("rows", F.transform("rows", lambda r: F.struct(period(r).alias("period"), r.amount.alias("amount"))))
    finished = dated.where((F.col("term") >= 1) & F.exists("rows", lambda r: r.period >= F.col("term")))
    paid = finished.withColumn("payments", F.filter("rows", lambda r: (r.period >= 1) & (r.amount != 0))).withColumn(
        "paid", F.aggregate("payments", F.lit(0.0), lambda total, p: total + p.amount)
    )
    infinite = F.lit(float("inf"))
    solvable = (
        (F.col("principal") > 0)
        & (F.col("principal") < infinite)
        & (F.size("payments") > 0)
        & F.forall("payments", lambda p: (p.amount > 0) & (p.amount < infinite))
    )
    factor = F.when(solvable & (F.col("paid") == F.col("principal")), F.lit(1.0)).when(solvable, 1 / _discount(F.col("principal"), F.col("payments")))
    return paid.select("loan_id", "principal", "paid", factor.alias("monthly_factor"))
