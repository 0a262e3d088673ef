"""Is the click model good enough, and would another do better?  Thresholds on
held-out rows, three classifiers on one split, and a day-by-day replay."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcast.functions.columns import label_index
from clickcast.functions.split import LOGISTIC
from clickcast.operators.metrics import auroc_exact
from clickcast.plans.interests import taxonomy_lookup
from clickcast.plans.model import ClickModel, FeatureEncoder, click_logistic_regression, with_target, without_summary
from clickcast.plans.training import held_out_pairs, holdout_click_probabilities, perceptron, split_rows
from clickcast.session import require_absent, scratch_path
from clickcast.sources.tables import read_impressions
from clickcast.sources.taxonomy import TaxonomyLookup

THRESHOLDS = range(5, 100, 5)


def threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each click-probability threshold would catch among the held-out rows, in one aggregate."""
    pairs = holdout_click_probabilities(spark, tables_dir)
    clicked, probability = F.col("label") == 1.0, F.col("probability")
    aggs = [F.count("*").alias("test_rows"), F.count(F.when(clicked, 1)).alias("clicks")]
    rows = []
    for pct in THRESHOLDS:
        above = probability > F.lit(pct / 100)
        aggs += [
            F.count(F.when(above, 1)).alias(f"predicted_{pct}"),
            F.count(F.when(above & clicked, 1)).alias(f"hits_{pct}"),
            F.avg(F.when(above, probability)).alias(f"mean_{pct}"),
        ]
        rows.append(F.struct(
            F.lit(pct).alias("threshold_pct"), "test_rows", "clicks", F.col(f"predicted_{pct}").alias("predicted"),
            F.col(f"hits_{pct}").alias("hits"), F.col(f"mean_{pct}").alias("mean_probability"),
        ))
    report = pairs.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")

    def share(of: str):
        return F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col(of).cast("double")), F.lit(0.0))

    return report.select(
        "threshold_pct", "test_rows", "clicks", "predicted", "hits",
        share("predicted").alias("precision"), share("clicks").alias("recall"), "mean_probability",
    )


def compare_classifiers_to(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Fit three classifiers on the same encoded training rows, compare them on
    the same held-out rows and save the one with the highest area under the ROC
    curve to ``model_path``, which must not exist.  On a tie the first one wins."""
    require_absent(spark, model_path, "model folder")
    train, test = split_rows(read_impressions(spark, tables_dir), LOGISTIC)
    encoder = FeatureEncoder.fit(train, taxonomy_lookup(spark, tables_dir))
    estimators = {
        "logistic": click_logistic_regression(),
        "logistic_no_intercept": click_logistic_regression(fitIntercept=False, maxIter=100),
        "perceptron": perceptron(encoder.width),
    }
    features = encoder.transform(with_target(train)).select("features", "label_index").persist(StorageLevel.MEMORY_AND_DISK)
    held_out = encoder.transform(test).select("features", label_index("label").alias("label")).persist(StorageLevel.MEMORY_AND_DISK)
    fitted, found = {}, {}
    try:
        for name, estimator in estimators.items():
            fitted[name] = without_summary(estimator.fit(features))
            pairs = fitted[name].transform(held_out).select(
                "label", "prediction", vector_to_array("probability").getItem(1).alias("probability")
            )
            counts = pairs.agg(F.count("*"), F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()
            found[name] = (*counts, auroc_exact(pairs, "label", "probability").first()["auroc"])
    finally:
        features.unpersist()
        held_out.unpersist()
    best = max(found, key=lambda name: -1.0 if found[name][2] is None else found[name][2])
    ClickModel(encoder, fitted[best]).save(model_path)
    return spark.createDataFrame(
        [(name, *values, name == best) for name, values in found.items()],
        "classifier string, test_rows bigint, accuracy double, auroc double, chosen boolean",
    )


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_classifiers_to(spark, tables_dir, scratch_path(spark, "best-model"))


def backtest(imps: DataFrame, lookup: TaxonomyLookup, first_day: date, last_day: date) -> DataFrame:
    """For each UTC day, fit the click model anew on everything before it and apply it to that day.

    Rows belong to the day of their own ``ts``.  A day without rows, or without
    any before it, has null scores."""
    spark, rows = imps.sparkSession, []
    for offset in range((last_day - first_day).days + 1):
        day = first_day + timedelta(days=offset)
        start = int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp())
        begin, end = F.timestamp_seconds(F.lit(start)), F.timestamp_seconds(F.lit(start + 86_400))
        past, today = imps.where(F.col("ts") < begin), imps.where((F.col("ts") >= begin) & (F.col("ts") < end))
        train_rows = past.count()
        test_rows, clicks = today.agg(F.count("*"), F.count(F.when(F.col("label"), 1))).first()
        mean = auroc = None
        if train_rows and test_rows:
            pairs = held_out_pairs(ClickModel.fit(past, lookup), today, keep=()).persist(StorageLevel.MEMORY_AND_DISK)
            mean = pairs.agg(F.avg("probability")).first()[0]
            auroc = auroc_exact(pairs, "label", "probability").first()["auroc"]
            pairs.unpersist()
        rows.append((day, train_rows, test_rows, clicks, mean, auroc))
    return spark.createDataFrame(
        rows, "day date, train_rows bigint, test_rows bigint, clicks bigint, mean_probability double, auroc double"
    )


def backtest_click_model(
    spark: SparkSession, tables_dir: str, first_day: date = date(2026, 3, 2), last_day: date = date(2026, 3, 7)
) -> DataFrame:
    """Replay a week: train on the past, predict the next day."""
    return backtest(read_impressions(spark, tables_dir), taxonomy_lookup(spark, tables_dir), first_day, last_day)
