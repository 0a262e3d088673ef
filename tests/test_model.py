"""The click model: scoring invariants, persistence and the training report."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation, functions as F

from clickcast.functions.split import LOGISTIC
from clickcast.plans import training
from clickcast.plans.hashed_model import HashedClickModel
from clickcast.plans.interests import taxonomy_lookup
from clickcast.plans.model import ClickModel, click_logistic_regression
from clickcast.plans.scoring import score_request_lines_to
from clickcast.schema import CATEGORY_COLUMNS
from clickcast.sources import requests as R
from clickcast.sources.tables import read_impressions, read_request_lines


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    train, _ = training.split_rows(read_impressions(spark, small_dir), LOGISTIC)
    return ClickModel.fit(train, taxonomy_lookup(spark, small_dir))


@pytest.fixture(scope="module")
def accepted(spark, small_dir, fitted):
    rows, _ = R.parse_request_lines(read_request_lines(spark, small_dir), fitted.encoder.lookup)
    return rows


def test_row_scores_the_same_alone_and_in_a_batch(fitted, accepted):
    batch = {r.line_no: r.probability for r in fitted.transform(accepted).collect()}
    some = accepted.orderBy("line_no").limit(3).collect()
    for row in some:
        alone = fitted.transform(accepted.where(F.col("line_no") == row.line_no)).first().probability
        assert alone == batch[row.line_no]
    shuffled = {r.line_no: r.probability for r in fitted.transform(accepted.repartition(5)).collect()}
    assert shuffled == batch


def test_save_load_scores_identically_and_refuses_overwrite(spark, fitted, accepted, scratch):
    fitted.save(scratch)
    loaded = ClickModel.load(spark.newSession(), scratch)
    a = {r.line_no: r.probability for r in fitted.transform(accepted).collect()}
    b = {r.line_no: r.probability for r in loaded.transform(accepted).collect()}
    assert a == b
    with pytest.raises(FileExistsError):
        fitted.save(scratch)


def test_probabilities_and_predictions_agree(fitted, accepted):
    for r in fitted.transform(accepted).select("probability", "prediction").collect():
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_training_report_counts_test_rows(spark, small_dir):
    report = {r.metric: r.value for r in training.train_click_model(spark, small_dir).collect()}
    _, test = training.split_rows(read_impressions(spark, small_dir), LOGISTIC)
    assert report["tn"] + report["fp"] + report["fn"] + report["tp"] == test.count()
    assert 0.0 <= report["auroc"] <= 1.0


def test_perceptron_learns_xor(spark):
    from pyspark.ml.linalg import Vectors

    rows = [(Vectors.dense([a, b]), float(a != b)) for a in (0.0, 1.0) for b in (0.0, 1.0)] * 25
    df = spark.createDataFrame(rows, ["features", "label_index"])
    got = training.perceptron(2).fit(df).transform(df).where("prediction = label_index").count()
    assert got == 100


def test_logistic_optimum_has_zero_gradient(spark, small_dir):
    import numpy as np

    train, _ = training.split_rows(read_impressions(spark, small_dir), LOGISTIC)
    rows = train.select(F.when(F.col("label"), 1.0).otherwise(0.0).alias("label_index"),
                        F.when(F.lower("os") == "ios", 1.0).otherwise(0.0).alias("x"))
    model = training.fit_logistic(rows, ["x"], tol=1e-12)
    data = np.array([(r.x, r.label_index) for r in rows.collect()])
    z = model.intercept + model.coefficients[0] * data[:, 0]
    p = 1.0 / (1.0 + np.exp(-z))
    assert abs(np.mean(p - data[:, 1])) < 1e-6
    assert abs(np.mean((p - data[:, 1]) * data[:, 0])) < 1e-6


def test_training_works_after_a_session_has_observed_metrics(spark, small_dir, fitted, accepted):
    seen = Observation("seen")
    accepted.observe(seen, F.count(F.lit(1)).alias("n")).count()
    assert seen.get["n"] > 0
    train, test = training.split_rows(read_impressions(spark, small_dir), LOGISTIC)
    model = ClickModel.fit(train, taxonomy_lookup(spark, small_dir), click_logistic_regression(fitIntercept=False, maxIter=5))
    assert training.held_out_pairs(model, test).count() == test.count()


def test_scored_csv_has_the_label_first_and_every_line_counts(spark, small_dir, fitted, scratch):
    lines = read_request_lines(spark, small_dir)
    scored, received = score_request_lines_to(fitted, lines, f"{scratch}/csv", f"{scratch}/rejected")
    assert received == lines.count() == scored.count() + spark.read.parquet(f"{scratch}/rejected").count()
    assert spark.read.text(f"{scratch}/csv").filter("value like 'label,source_file,line_no,%'").count() > 0
    with pytest.raises(FileExistsError):
        score_request_lines_to(fitted, lines, f"{scratch}/csv", f"{scratch}/other")


def test_coefficients_name_every_position(spark, small_dir):
    rows = training.model_coefficients(spark, small_dir).collect()
    assert sorted(r.position for r in rows) == list(range(-1, len(rows) - 1))
    names = {r.position: r.feature for r in rows}
    assert names[-1] == "intercept" and names[0] == CATEGORY_COLUMNS[0] and len(rows) == 12 + taxonomy_lookup(spark, small_dir).width


def _counted(spark):
    """A function that gives a text back, and how often it was called."""
    calls = spark.sparkContext.accumulator(0)

    def same(text):
        calls.add(1)
        return text

    return F.udf(same, "string"), calls


def test_training_encodes_its_rows_once(spark, small_dir, fitted):
    rows, (same, encoded) = read_impressions(spark, small_dir), _counted(spark)
    ClickModel.fit_classifier(fitted.encoder, rows.withColumn("city", same("city")), click_logistic_regression(maxIter=2))
    assert encoded.value == rows.count()


def test_training_without_dictionaries_encodes_its_rows_once(spark, small_dir, fitted):
    rows, (same, encoded) = read_impressions(spark, small_dir), _counted(spark)
    HashedClickModel.fit(rows.withColumn("city", same("city")), fitted.encoder.lookup, max_iter=2)
    assert encoded.value == rows.count()


def test_columns_that_nobody_reads_are_not_carried_along(spark, small_dir, fitted):
    imps, (same, carried) = read_impressions(spark, small_dir), _counted(spark)
    scored = fitted.with_probability(imps.withColumn("note", same("imp_id")), "expected")
    assert scored.columns == [*imps.columns, "note", "expected"]
    assert len(scored.select("imp_id", "expected").collect()) == imps.count()
    assert carried.value == 0
