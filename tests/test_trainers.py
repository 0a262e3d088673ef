"""Other ways to train, judge and watch the click model."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickcast.functions.split import LBFGS, MLP
from clickcast.plans import calibration, encoding, hashed_model, scoring, training
from clickcast.plans.interests import taxonomy_lookup
from clickcast.plans.model import ClickModel, click_logistic_regression
from clickcast.schema import CATEGORY_COLUMNS
from clickcast.sources.tables import read_impressions
from clickcast.streaming import jobs, monitor


def _test_rows(spark, folder, split):
    return training.split_rows(read_impressions(spark, folder), split)[1].count()


def test_model_without_intercept_reports_its_test_rows(spark, small_dir):
    report = {r.metric: r.value for r in training.train_logistic_no_intercept(spark, small_dir).collect()}
    counts = [report[c] for c in ("tn", "fp", "fn", "tp")]
    assert sum(counts) == _test_rows(spark, small_dir, LBFGS) and "auroc" not in report
    assert report["accuracy"] == pytest.approx((report["tn"] + report["tp"]) / sum(counts)) and report["accuracy"] > 0.6


def test_network_is_judged_on_the_rows_it_predicts(spark, small_dir):
    report = training.train_perceptron(spark, small_dir).first()
    rows = training.perceptron_holdout_predictions(spark, small_dir).collect()
    assert report.test_rows == len(rows) == _test_rows(spark, small_dir, MLP)
    assert report.accuracy == pytest.approx(sum(r.label == r.prediction for r in rows) / len(rows))
    assert all(r.prediction == (r.probability > 0.5) for r in rows)


def test_requests_get_ranks_of_training(spark, small_dir):
    ranks = {(r.column_name, r.value_text): r.rank for r in encoding.D.fit_dictionary(encoding.training_rows(read_impressions(spark, small_dir))).collect()}
    sizes = {c: sum(name == c for name, _ in ranks) for c in CATEGORY_COLUMNS}
    lines = encoding.D.category_values_long(encoding.accepted_requests(spark, small_dir), ["source_file", "line_no"]).collect()
    expected = {(r.line_no, r.column_name): ranks.get((r.column_name, r.value_text), sizes[r.column_name]) for r in lines}
    assert {(r.line_no, r.column_name): r["rank"] for r in encoding.apply_category_dictionary(spark, small_dir).collect()} == expected


def test_streams_and_saved_folders_score_like_the_batch_job(spark, small_dir):
    rows = lambda df: sorted(map(repr, df.select(sorted(df.columns)).collect()))
    batch = rows(scoring.score_request_lines(spark, small_dir))
    assert rows(jobs.score_request_stream(spark, small_dir)) == batch == rows(scoring.score_with_saved_model_folder(spark, small_dir))
    encoder = encoding.FeatureEncoder.fit(encoding.training_rows(read_impressions(spark, small_dir)), taxonomy_lookup(spark, small_dir))
    entries = encoding.explode_entries(encoder.encode(encoding.accepted_requests(spark, small_dir)), ["source_file", "line_no"])
    assert rows(jobs.featurize_request_stream(spark, small_dir)) == rows(entries)


def test_contributions_add_up_to_the_log_odds(spark, small_dir):
    parts = defaultdict(dict)
    for r in scoring.explain_request_scores(spark, small_dir).collect():
        parts[r.line_no, r.probability][r.part] = r.contribution
    assert len({p["intercept"] for p in parts.values()}) == 1
    for (_, probability), found in parts.items():
        assert set(found) == {"intercept", "interests", *CATEGORY_COLUMNS}
        if 1e-9 < probability < 1 - 1e-9:  # beyond, the probability itself is rounded
            assert sum(found.values()) == pytest.approx(math.log(probability / (1 - probability)), abs=1e-6)


def _pooled(pairs):
    """Least-squares non-decreasing values by probability: neighbours that fall are merged."""
    by = defaultdict(list)
    for probability, label in pairs:
        by[probability].append(label)
    blocks = []
    for probability in sorted(by):
        blocks.append([sum(by[probability]), len(by[probability]), [probability]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, held = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + held]
    return {p: total / n for total, n, held in blocks for p in held}


def test_calibration_is_the_best_rising_curve(spark, small_dir, scratch):
    scored, (before, after) = calibration.calibrate_click_model_to(spark, small_dir, scratch)
    rows = sorted(scored.select("probability", "calibrated").collect())
    assert all(0 <= a.calibrated <= b.calibrated + 1e-12 for a, b in zip(rows, rows[1:])) and rows[-1].calibrated <= 1 and before > 0 and after > 0
    place = calibration.bucket("imp_id", 11)
    fitted_on = read_impressions(spark, small_dir).where((place >= 60) & (place < 80))
    pairs = calibration.CalibratedClickModel.load(spark, scratch).transform(fitted_on).select("probability", "calibrated", "label").collect()
    expected = _pooled((r.probability, float(bool(r.label))) for r in pairs)
    assert all(r.calibrated == pytest.approx(expected[r.probability], abs=1e-9) for r in pairs)
    with pytest.raises(FileExistsError):
        calibration.calibrate_click_model_to(spark, small_dir, scratch)


def test_hashed_model_scores_values_it_never_saw(spark, small_dir, scratch):
    report = {r.model: r for r in hashed_model.train_hashed_click_model_to(spark, small_dir, scratch).collect()}
    ranks = {r.metric: r.value for r in training.train_click_model(spark, small_dir).collect()}
    assert report["hashed"].test_rows == report["ranks"].test_rows == _test_rows(spark, small_dir, training.LOGISTIC)
    assert report["hashed"].clicks == report["ranks"].clicks == ranks["fn"] + ranks["tp"]
    assert report["ranks"].auroc == pytest.approx(ranks["auroc"], abs=1e-6)
    model, imps = hashed_model.HashedClickModel.load(spark, scratch), read_impressions(spark, small_dir)
    new = imps.limit(5).withColumns({"city": F.lit("nowhere yet"), "interests": F.lit("IAB999,new")})
    assert all(0 < r.probability < 1 and r.features.size == hashed_model.WIDTH for r in model.transform(new).collect())
    # A value's position does not depend on the other rows.
    one = imps.orderBy("imp_id").limit(1)
    alone = hashed_model.hashed_features(one, model.lookup).first()
    among = hashed_model.hashed_features(imps, model.lookup).where(F.col("imp_id") == alone.imp_id).first()
    assert alone.features == among.features


def test_monitoring_survives_stops_and_late_repeats(spark, small_dir, scratch):
    imps = read_impressions(spark, small_dir)
    model = ClickModel.fit(imps, taxonomy_lookup(spark, small_dir), click_logistic_regression(maxIter=5))
    share, expected = F.pmod(F.hash("imp_id", "user_id"), F.lit(3)), {}
    for r in model.with_probability(imps.dropDuplicates(["imp_id"]), "p").select(F.date_trunc("hour", "ts").alias("hour"), "label", "p").collect():
        n, clicks, total = expected.get(r.hour, (0, 0, 0.0))
        expected[r.hour] = (n + 1, clicks + bool(r.label), total + r.p)
    for n in range(3):  # every stop finds new files, and the last ones repeat all that came before
        (imps.where(share == n) if n < 2 else imps).coalesce(2).write.mode("append").parquet(f"{scratch}/arriving")
        monitor.watch(spark, f"{scratch}/arriving", model, f"{scratch}/hours", f"{scratch}/progress", files_per_batch=1)
    found = {r.hour: (r.impressions, r.clicks, r.expected_clicks) for r in monitor.clicks_by_hour(spark, f"{scratch}/hours").collect()}
    assert found.keys() == expected.keys()
    assert all(found[h] == (n, clicks, pytest.approx(total)) for h, (n, clicks, total) in expected.items())
