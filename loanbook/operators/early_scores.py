"""Early default scores: what a loan's first months say about its later default label.

The inputs of a loan are its days-past-due buckets at the early months on
book, so all loans together have few different inputs (at most 7 to the power
of the number of months). Spark counts the loans and bad loans of each; the
model is then fitted exactly on those counts, however many loans there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.delinquency import dpd_bucket, dpd_flag
from loanbook.operators.restatement import monthly_current
from loanbook.schema import DEFAULT_DPD, DEFAULT_MOB
from loanbook.sources.frames import literal_frame

EARLY_MOBS = (1, 2, 3)
INPUTS = [f"bucket_{m}" for m in EARLY_MOBS]
NO_ROW = "none"
PENALTY = 0.005
# A step of the fit smaller than this changes no score.
LAST_STEP = 1e-13
MOST_STEPS = 200


def early_histories(current: DataFrame, start, end, dpd: int = DEFAULT_DPD, mob: int = DEFAULT_MOB) -> DataFrame:
    """One row per loan that was seen at the last early month on book.

    Built from current versions on first-of-month dates within ``[start,
    end]``; of several rows at one month on book the latest date counts.
    Columns: ``loan_id``; ``snapshot_date``, when it was seen there; one
    bucket per early month, ``none`` where there is no row; ``label_date`` and
    ``label`` at month on book ``mob``, NULL if not seen there.
    """

    def latest_at(month: int, value: F.Column) -> F.Column:
        return F.max(F.when(F.col("mob") == month, F.struct("snapshot_date", value.alias("value"))))

    bucket = dpd_bucket(F.col("dpd"))
    loans = monthly_current(current, start, end).where(F.col("mob").isin(*EARLY_MOBS, mob)).groupBy("loan_id").agg(
        *[latest_at(m, bucket).alias(c) for m, c in zip(EARLY_MOBS, INPUTS)], latest_at(mob, dpd_flag(F.col("dpd"), dpd)).alias("outcome")
    )
    return loans.where(F.col(INPUTS[-1]).isNotNull()).select(
        "loan_id",
        F.col(INPUTS[-1]).snapshot_date.alias("snapshot_date"),
        *[F.coalesce(F.col(c).value, F.lit(NO_ROW)).alias(c) for c in INPUTS],
        F.col("outcome.snapshot_date").alias("label_date"),
        F.col("outcome.value").alias("label"),
    )


def fit_logistic(inputs: np.ndarray, loans: np.ndarray, bad: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Weights, then the intercept, of the penalised logistic regression on counts.

    Row i of ``inputs`` (0/1 variables) stands for ``loans[i]`` loans, of which
    ``bad[i]`` are bad; both kinds must occur. Minimises the mean log loss plus
    ``penalty`` times the sum of squared weights, without the intercept. The
    function is convex, so Newton steps, halved where they would go up, end at
    its only minimum.
    """
    x = np.column_stack([inputs, np.ones(len(inputs))])
    ridge = np.append(np.full(inputs.shape[1], penalty), 0.0)
    total = loans.sum()

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return (loans @ np.logaddexp(0, z) - bad @ z) / total + ridge @ w**2

    w = np.zeros(x.shape[1])
    for _ in range(MOST_STEPS):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (loans * p - bad) / total + 2 * ridge * w
        curve = (x.T * (loans * p * (1 - p))) @ x / total + np.diag(2 * ridge)
        step = np.linalg.solve(curve, slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > LAST_STEP:
            step = step / 2
        w = w - step
        if np.abs(step).max() <= LAST_STEP:
            break
    return w


def _variables(profiles: Sequence[Sequence[str]]) -> np.ndarray:
    """One 0/1 variable per pair of month and bucket that occurs in ``profiles``."""
    pairs = sorted({(i, bucket) for profile in profiles for i, bucket in enumerate(profile)})
    return np.array([[float(profile[i] == bucket) for i, bucket in pairs] for profile in profiles]).reshape(len(profiles), len(pairs))


def profile_scores(profiles: Sequence[Sequence[str]], loans: Sequence[int], bad: Sequence[int]) -> list[float | None]:
    """The modelled probability of a bad label for each of ``profiles``.

    ``loans`` and ``bad`` count the training loans of each profile. If all
    training labels are equal, every score is that label; without training
    loans there are no scores.
    """
    loans, bad = np.array(loans, float), np.array(bad, float)
    if not loans.sum():
        return [None] * len(profiles)
    if bad.sum() in (0, loans.sum()):
        return [float(bad.sum() > 0)] * len(profiles)
    x = _variables(profiles)
    w = fit_logistic(x, loans, bad)
    return [float(p) for p in 1 / (1 + np.exp(-(x @ w[:-1] + w[-1])))]


def early_default_scores(histories: DataFrame) -> DataFrame:
    """The probability of a bad label for every loan of ``histories`` without one.

    The loans that have a label train the model.
    """
    counts = histories.groupBy(*INPUTS).agg(F.count("label").alias("loans"), F.coalesce(F.sum("label"), F.lit(0)).alias("bad")).collect()
    profiles = [tuple(row[c] for c in INPUTS) for row in counts]
    scores = profile_scores(profiles, [r["loans"] for r in counts], [r["bad"] for r in counts])
    schema = T.StructType([T.StructField(c, T.StringType()) for c in INPUTS] + [T.StructField("score", T.DoubleType())])
    table = literal_frame(histories.sparkSession, [(*p, s) for p, s in zip(profiles, scores)], schema)
    return histories.where(F.col("label").isNull()).join(F.broadcast(table), INPUTS, "left").select("loan_id", "snapshot_date", "score")


def rank_quality(scores: Sequence[float], loans: Sequence[int], bad: Sequence[int]) -> float | None:
    """The chance that a random bad loan scores above a random good one, equal scores counting half.

    Entry i stands for ``loans[i]`` loans with the same score, ``bad[i]`` of them bad.
    """
    score = np.round(np.array(scores, float), 12)  # profiles with the same score may differ in the last digits
    bad = np.array(bad, float)
    good = np.array(loans, float) - bad
    if not bad.sum() or not good.sum():
        return None
    above = np.sign(score[:, None] - score[None, :]) / 2 + 0.5
    return float(bad @ above @ good / (bad.sum() * good.sum()))


BACKTEST_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("trained_on", T.LongType()),
        T.StructField("loans", T.LongType()),
        T.StructField("bad", T.LongType()),
        T.StructField("mean_score", T.DoubleType()),
        T.StructField("auc", T.DoubleType()),
    ]
)


def early_default_backtest(histories: DataFrame, months: Sequence[dt.date], lag_months: int = DEFAULT_MOB - EARLY_MOBS[-1]) -> DataFrame:
    """How well the scores would have foretold the labels dated on each of ``months``.

    For a month the model only learns from labels dated ``lag_months`` earlier
    or before, those known when the month's loans were at the last early month
    on book. One scan counts the loans of each profile and label date, which
    the calendar bounds; months without labels have no row.
    """
    known = F.add_months("label_date", lag_months).alias("known")  # clamping keeps the order of dates
    counted = histories.where(F.col("label").isNotNull()).groupBy(*INPUTS, "label_date", known).agg(F.count(F.lit(1)).alias("loans"), F.sum("label").alias("bad"))
    counts = counted.collect()
    profiles = sorted({tuple(row[c] for c in INPUTS) for row in counts})
    place = {p: i for i, p in enumerate(profiles)}

    def tally(rows) -> tuple[np.ndarray, np.ndarray]:
        loans, bad = np.zeros(len(profiles), int), np.zeros(len(profiles), int)
        for row in rows:
            i = place[tuple(row[c] for c in INPUTS)]
            loans[i] += row["loans"]
            bad[i] += row["bad"]
        return loans, bad

    report = []
    for month in sorted(months):
        loans, bad = tally(r for r in counts if r["label_date"] == month)
        if not loans.sum():
            continue
        past_loans, past_bad = tally(r for r in counts if r["known"] <= month)
        scores = profile_scores(profiles, past_loans, past_bad)
        known_scores = scores[0] is not None
        mean = float(loans @ np.array(scores, float) / loans.sum()) if known_scores else None
        auc = rank_quality(scores, loans, bad) if known_scores else None
        report.append((month, int(past_loans.sum()), int(loans.sum()), int(bad.sum()), mean, auc))
    return literal_frame(histories.sparkSession, report, BACKTEST_SCHEMA)

