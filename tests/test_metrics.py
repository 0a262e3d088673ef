"""Evaluation metrics on hand-built (label, prediction) pairs."""

from __future__ import annotations

import pytest

from clickcast.operators import metrics as M


def _pairs(spark, tn, fp, fn, tp):
    rows = [(0.0, 0.0)] * tn + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(1.0, 1.0)] * tp
    return spark.createDataFrame(rows, "label double, prediction double")


def test_report_values(spark):
    report = {r.metric: r.value for r in M.evaluation_report(_pairs(spark, 5, 1, 2, 2)).collect()}
    assert report["accuracy"] == pytest.approx(0.7)
    assert report["precision_0"] == pytest.approx(5 / 7) and report["precision_1"] == pytest.approx(2 / 3)
    assert report["recall_0"] == pytest.approx(5 / 6) and report["recall_1"] == pytest.approx(0.5)
    assert report["auroc_hard"] == pytest.approx(2 / 3)


def test_never_predicted_class(spark):
    pairs = _pairs(spark, 5, 0, 3, 0)
    precision = {r.class_value: r.precision for r in M.precision_by_class(pairs).collect()}
    assert precision[1.0] == 0.0
    assert M.auroc_hard(pairs).first().auroc == pytest.approx(0.5)


def test_absent_class_gives_null(spark):
    pairs = _pairs(spark, 4, 1, 0, 0)
    assert M.auroc_hard(pairs).first().auroc is None
    assert [r.class_value for r in M.recall_by_class(pairs).collect()] == [0.0]
    assert M.auroc_exact(pairs.withColumnRenamed("prediction", "score"), "label", "score").first().auroc is None


def test_confusion_matrix_has_empty_cells(spark):
    cells = {(r.actual, r.predicted): r.pairs for r in M.confusion_matrix(_pairs(spark, 3, 0, 0, 2)).collect()}
    assert cells == {(0.0, 0.0): 3, (0.0, 1.0): 0, (1.0, 0.0): 0, (1.0, 1.0): 2}


def test_exact_and_binned_auroc_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(float(rnd.random() < 0.3), float(rnd.randint(0, 40))) for _ in range(3000)]
    pos = [s for l, s in rows if l == 1.0]
    neg = [s for l, s in rows if l == 0.0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    pairs = spark.createDataFrame(rows, "label double, score double")
    exact = M.auroc_exact(pairs, "label", "score").first()
    binned = M.auroc_binned(pairs, "label", "score").first()
    assert (exact.positives, exact.negatives) == (len(pos), len(neg))
    assert exact.auroc == pytest.approx(brute, abs=1e-9)
    assert binned.auroc == pytest.approx(brute, rel=0.01)
    shifted = pairs.selectExpr("label", "exp(score / 10) AS score")
    assert M.auroc_exact(shifted, "label", "score").first().auroc == pytest.approx(brute, abs=1e-9)
