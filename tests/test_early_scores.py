"""Early default scores against an independent solver that works loan by loan."""

from __future__ import annotations

import datetime as dt

import numpy as np

from loanbook.operators import early_scores
from loanbook.operators.early_scores import early_default_backtest, early_default_scores, early_histories

HISTORY = "loan_id string, snapshot_date date, bucket_1 string, bucket_2 string, bucket_3 string, label_date date, label int"
D = dt.date


def plain_descent(profiles, labels, targets, penalty=0.005):
    """Scores of ``targets`` after gradient descent over single loans, without counts or Newton steps."""
    names = sorted({(i, b) for p in profiles + targets for i, b in enumerate(p)})
    encode = lambda rows: np.array([[float(p[i] == b) for i, b in names] for p in rows])
    x, y, w, c = encode(profiles), np.array(labels, float), np.zeros(len(names)), 0.0
    for _ in range(60_000):
        error = 1 / (1 + np.exp(-(x @ w + c))) - y
        w, c = w - 0.5 * (x.T @ error / len(y) + 2 * penalty * w), c - 0.5 * error.mean()
    return 1 / (1 + np.exp(-(encode(targets) @ w + c)))


def drawn(n):
    """Made-up loans whose chance of a bad label rises with their last bucket."""
    draw = np.random.default_rng(5)
    buckets = np.array(["current", "1-29", "30-59", "none"])
    picks = draw.integers(0, [4, 4, 3], (n, 3))
    return [tuple(map(str, buckets[p])) for p in picks], [int(draw.random() < 0.1 + 0.3 * p[2]) for p in picks]


def test_scores_agree_with_plain_gradient_descent(spark):
    profiles, labels = drawn(400)
    targets = [("current", "current", "30-59"), ("none", "none", "current"), ("90+", "1-29", "unknown")]
    rows = [(f"t{i}", D(2023, 4, 1), *p, D(2023, 7, 1), y) for i, (p, y) in enumerate(zip(profiles, labels))]
    rows += [(f"s{i}", D(2024, 4, 1), *p, None, None) for i, p in enumerate(targets)]
    got = {r["loan_id"]: r["score"] for r in early_default_scores(spark.createDataFrame(rows, HISTORY)).collect()}
    assert set(got) == {"s0", "s1", "s2"}
    np.testing.assert_allclose([got[f"s{i}"] for i in range(3)], plain_descent(profiles, labels, targets), rtol=1e-6)


def test_one_class_and_no_training_loans(spark):
    new = ("s", D(2024, 4, 1), "none", "none", "current", None, None)
    for label in (0, 1):
        old = ("t", D(2023, 4, 1), "none", "1-29", "current", D(2023, 7, 1), label)
        assert [r["score"] for r in early_default_scores(spark.createDataFrame([new, old], HISTORY)).collect()] == [float(label)]
    assert [r["score"] for r in early_default_scores(spark.createDataFrame([new], HISTORY)).collect()] == [None]
    assert early_default_scores(spark.createDataFrame([], HISTORY)).count() == 0


def test_histories_take_the_latest_row_of_a_month_on_book(spark):
    rows = [
        ("a", D(2023, 2, 1), 1, 0), ("a", D(2023, 4, 1), 3, 40), ("a", D(2023, 5, 1), 3, None), ("a", D(2023, 7, 1), 6, 30), ("a", D(2023, 4, 15), 2, 99),
        ("b", D(2023, 4, 1), 2, 0), ("c", D(2022, 12, 1), 3, 0), ("d", D(2024, 12, 1), 3, 5), ("d", D(2025, 1, 1), 6, 5),
    ]
    current = spark.createDataFrame(rows, "loan_id string, snapshot_date date, mob int, dpd int")
    got = early_histories(current, "2023-01-01", "2024-12-01").orderBy("loan_id").collect()
    assert [tuple(r) for r in got] == [
        ("a", D(2023, 5, 1), "current", "none", "unknown", D(2023, 7, 1), 1), ("d", D(2024, 12, 1), "none", "none", "1-29", None, None)
    ]


def test_backtest_only_learns_from_labels_known_then(spark):
    profiles, labels = drawn(300)
    months = [D(2023, 10 + i % 3, 1) for i in range(200)] + [D(2024, 1 + i % 2, 1) for i in range(100)]
    rows = [(str(i), D(2023, 1, 1), *p, m, y) for i, (p, m, y) in enumerate(zip(profiles, months, labels))]
    got = early_default_backtest(spark.createDataFrame(rows, HISTORY), [D(2023, 12, 1), D(2024, 1, 1), D(2024, 2, 1), D(2024, 3, 1)]).collect()
    assert [r["snapshot_date"].month for r in got] == [12, 1, 2]
    assert (got[0]["trained_on"], got[0]["mean_score"], got[0]["auc"]) == (0, None, None)
    january = [i for i, m in enumerate(months) if m == D(2024, 1, 1)]
    past = [i for i, m in enumerate(months) if m == D(2023, 10, 1)]
    scores = plain_descent([profiles[i] for i in past], [labels[i] for i in past], [profiles[i] for i in january]).round(9)
    pairs = [(scores[i] > scores[j]) + (scores[i] == scores[j]) / 2 for i, a in enumerate(january) for j, b in enumerate(january) if labels[a] > labels[b]]
    assert (got[1]["trained_on"], got[1]["loans"], got[1]["bad"]) == (len(past), len(january), sum(labels[i] for i in january))
    np.testing.assert_allclose([got[1]["mean_score"], got[1]["auc"]], [scores.mean(), np.mean(pairs)], rtol=1e-6)


def test_rank_quality_counts_ties_half():
    assert early_scores.rank_quality([0.2, 0.5, 0.5 + 1e-15], [2, 2, 1], [1, 1, 1]) == (0.5 + 0 + 1 + 0.5 + 1 + 0.5) / 6
    assert early_scores.rank_quality([0.2], [3], [0]) is None
