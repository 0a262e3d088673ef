"""Training jobs: the click model (logistic regression), the intercept-free
logistic variant and the feed-forward network, each on its own hash split,
with held-out metrics.  Encoders are fitted on training rows only."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassifier

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcast.functions.columns import label_index
from clickcast.functions.split import LBFGS, LOGISTIC, MLP, is_train
from clickcast.operators.features import feature_layout
from clickcast.operators.metrics import auroc_exact, evaluation_report
from clickcast.operators.network import SparseNetworkClassifier
from clickcast.plans.interests import taxonomy_lookup
from clickcast.plans.model import ClickModel, FeatureEncoder, click_logistic_regression, with_target, without_summary
from clickcast.session import path_exists, scratch_path
from clickcast.sources.tables import read_impressions, read_taxonomy_table

#: Folders of saved click models by the content of the tables they were trained on.
_SAVED: dict[tuple, str] = {}


def split_rows(imps: DataFrame, split) -> tuple[DataFrame, DataFrame]:
    _, seed, cut = split
    train = is_train("imp_id", seed, cut)
    return imps.where(train), imps.where(~train)


def held_out_pairs(model: ClickModel, test: DataFrame, keep=("imp_id",)) -> DataFrame:
    """Test rows scored: ``*keep, label`` (1.0/0.0), ``probability`` and ``prediction``."""
    scored = model.transform(test)
    return scored.select(*keep, label_index(model.encoder.columns.target).alias("label"), "probability", "prediction")


def metrics_frame(spark: SparkSession, pairs: DataFrame, with_auroc: bool) -> DataFrame:
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = [tuple(r) for r in evaluation_report(pairs, zero_when_empty=True).collect()]
        if with_auroc:
            rows.append(("auroc", auroc_exact(pairs, "label", "probability").first()["auroc"]))
    finally:
        pairs.unpersist()
    return spark.createDataFrame(rows, "metric string, value double")


def train_click_model_to(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Fit the click model on the 80% split, save it to ``model_path`` (which must
    not exist) and return its held-out metrics as ``metric, value`` rows."""
    imps = read_impressions(spark, tables_dir)
    train, test = split_rows(imps, LOGISTIC)
    model = ClickModel.fit(train, taxonomy_lookup(spark, tables_dir))
    model.save(model_path)
    return metrics_frame(spark, held_out_pairs(model, test), with_auroc=True)


def train_click_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "click-model")
    report = train_click_model_to(spark, tables_dir, path)
    _SAVED[_contents(spark, tables_dir)] = path
    return report


def _contents(spark: SparkSession, tables_dir: str) -> tuple:
    """Row count and hash sum of the training tables: the same for the same rows in any order."""
    tables = read_impressions(spark, tables_dir), read_taxonomy_table(spark, tables_dir)
    return tuple(tuple(t.agg(F.count("*"), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first()) for t in tables)


def saved_click_model(spark: SparkSession, tables_dir: str) -> tuple[ClickModel, str]:
    """The click model trained on this folder's impressions; tables with the same rows are trained on once."""
    content = _contents(spark, tables_dir)
    if content not in _SAVED or not path_exists(spark, _SAVED[content]):
        train_click_model(spark, tables_dir)
    return ClickModel.load(spark, _SAVED[content]), _SAVED[content]


def holdout_click_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = saved_click_model(spark, tables_dir)
    _, test = split_rows(read_impressions(spark, tables_dir), LOGISTIC)
    return held_out_pairs(model, test)


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight per named feature position, plus the intercept at position -1."""
    model, _ = saved_click_model(spark, tables_dir)
    lr = model.classifier
    weights = [(i, float(w)) for i, w in enumerate(lr.coefficients.toArray())] + [(-1, float(lr.intercept))]
    frame = spark.createDataFrame(weights, "position int, weight double")
    names = feature_layout(spark, model.encoder.lookup).select("position", "feature").unionByName(
        spark.createDataFrame([(-1, "intercept")], "position int, feature string")
    )
    return frame.join(names, "position").select("position", "feature", "weight")


def train_logistic_no_intercept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept-free logistic regression (at most 100 iterations) on the 70% split."""
    imps = read_impressions(spark, tables_dir)
    train, test = split_rows(imps, LBFGS)
    estimator = click_logistic_regression(fitIntercept=False, maxIter=100)
    model = ClickModel.fit(train, taxonomy_lookup(spark, tables_dir), estimator)
    return metrics_frame(spark, held_out_pairs(model, test), with_auroc=False)


def perceptron(width: int) -> SparseNetworkClassifier:
    """Layers width-50-50-2, sigmoid hidden units, softmax output, blocks of 128."""
    return SparseNetworkClassifier(MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="label_index", layers=[width, 50, 50, 2],
        blockSize=128, seed=1234, maxIter=100,
    ))


def _perceptron_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    imps = read_impressions(spark, tables_dir)
    train, test = split_rows(imps, MLP)
    encoder = FeatureEncoder.fit(train, taxonomy_lookup(spark, tables_dir))
    model = ClickModel.fit_classifier(encoder, train, perceptron(encoder.width))
    return held_out_pairs(model, test)


def train_perceptron(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test row count and held-out accuracy of the network."""
    pairs = _perceptron_pairs(spark, tables_dir)
    return pairs.agg(
        F.count("*").alias("test_rows"),
        F.try_divide(F.count(F.when(F.col("prediction") == F.col("label"), 1)).cast("double"),
                     F.count("*").cast("double")).alias("accuracy"),
    )


def perceptron_holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _perceptron_pairs(spark, tables_dir).select("imp_id", "label", "prediction", "probability")


def fit_logistic(df: DataFrame, features: list[str], label: str = "label_index", **params):
    """Fit logistic regression on plain numeric columns; returns the Spark ML model."""
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(df)
    return without_summary(click_logistic_regression(labelCol=label, **params).fit(assembled.select("features", label)))


