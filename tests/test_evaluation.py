"""Reports on the click model, and the jobs that train and score from files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickcast.plans import evaluation, training
from clickcast.plans.interests import taxonomy_lookup
from clickcast.plans.model import ClickModel
from clickcast.schema import IMPRESSIONS, FeatureColumns
from clickcast.sources.tables import read_impressions

NAMED = FeatureColumns(ranked=("exchange", "os"), numeric=("bid_floor",), unknown_codes="drop")


def test_thresholds_agree_with_the_training_report(spark, small_dir):
    report = {r.metric: r.value for r in training.train_click_model(spark, small_dir).collect()}
    rows = sorted(evaluation.threshold_report(spark, small_dir).collect())
    assert [r.threshold_pct for r in rows] == list(range(5, 100, 5))
    assert all(a.predicted >= b.predicted and a.hits >= b.hits for a, b in zip(rows, rows[1:]))
    half = next(r for r in rows if r.threshold_pct == 50)
    assert (half.hits, half.predicted) == (report["tp"], report["tp"] + report["fp"])
    assert half.test_rows == sum(report[k] for k in ("tn", "fp", "fn", "tp"))


def test_best_classifier_is_saved(spark, small_dir, scratch):
    rows = evaluation.compare_classifiers_to(spark, small_dir, scratch).collect()
    assert [r.classifier for r in rows] == ["logistic", "logistic_no_intercept", "perceptron"]
    assert len({r.test_rows for r in rows}) == 1
    best = [r for r in rows if r.chosen]
    assert len(best) == 1 and best[0].auroc == max(r.auroc for r in rows)
    _, test = training.split_rows(read_impressions(spark, small_dir), evaluation.LOGISTIC)
    pairs = training.held_out_pairs(ClickModel.load(spark, scratch), test)
    assert pairs.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0] == pytest.approx(best[0].accuracy)
    with pytest.raises(FileExistsError):
        evaluation.compare_classifiers_to(spark, small_dir, scratch)


def test_backtest_never_sees_the_day_it_predicts(spark, small_dir):
    imps, lookup = read_impressions(spark, small_dir), taxonomy_lookup(spark, small_dir)
    first, last = dt.date(2026, 3, 3), dt.date(2026, 3, 4)
    rows = evaluation.backtest(imps, lookup, first, last).collect()
    assert rows[0].train_rows + rows[0].test_rows == rows[1].train_rows
    until = imps.where(F.col("ts") < F.timestamp_seconds(F.lit(int(dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc).timestamp()))))
    assert evaluation.backtest(until, lookup, first, first).first() == rows[0]
    before = evaluation.backtest(imps, lookup, dt.date(2020, 1, 1), dt.date(2020, 1, 1)).first()
    assert tuple(before)[1:] == (0, 0, 0, None, None)


def test_a_model_folder_without_a_part_is_named(spark, scratch):
    with pytest.raises(FileNotFoundError, match=scratch):
        ClickModel.load(spark, scratch)
