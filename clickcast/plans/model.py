"""The click model: category dictionaries, taxonomy and classifier, fitted,
saved and loaded together so that scoring reproduces the training encoding.

A saved model is a folder written through Spark:

- ``dictionary/``: Parquet of ``column_name, value_text, rows, rank``;
- ``taxonomy/``: Parquet of ``code, interest, interest_lower``;
- ``classifier/``: the Spark ML classifier;
- ``metadata/``: one JSON line with the named feature columns, per-column
  dictionary sizes, the feature width and the schema of rows to score.  It is
  written last, so a folder that has it is complete.

An unseen category value gets the reserved rank ``n`` (the dictionary size),
so a row scores the same alone or in any batch.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, MultilayerPerceptronClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from clickcast.functions.columns import label_index
from clickcast.operators.dictionary import ColumnStats, dictionary_stats, fit_dictionary
from clickcast.operators.features import IMPRESSION_FEATURES, assemble_vector, encode, scalar_columns
from clickcast.schema import REQUEST, FeatureColumns
from clickcast.session import path_exists, require_absent
from clickcast.sources.taxonomy import TaxonomyLookup

CLASSIFIERS = {
    "LogisticRegressionModel": LogisticRegressionModel,
    "MultilayerPerceptronClassificationModel": MultilayerPerceptronClassificationModel,
}


def click_logistic_regression(**overrides) -> LogisticRegression:
    """Binary logistic regression: intercept, standardised features, no penalty,
    at most 1500 iterations, tolerance 1e-6."""
    params = dict(
        featuresCol="features", labelCol="label_index", family="binomial", fitIntercept=True,
        standardization=True, regParam=0.0, elasticNetParam=0.0, maxIter=1500, tol=1e-6,
    )
    params.update(overrides)
    return LogisticRegression(**params)


def without_summary(classifier):
    """The fitted classifier without its training summary.

    The summary holds the session, which cannot be sent to tasks once any
    query of it has observed metrics.
    """
    if getattr(classifier, "hasSummary", False):
        classifier._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return classifier


def fit_encoded_once(estimator, features: DataFrame):
    """The estimator fitted on ``features``, without its training summary.

    Logistic regression reads its rows twice before it keeps them, and each
    time large dictionaries would be shuffled and looked up anew."""
    if not isinstance(estimator, LogisticRegression):
        return without_summary(estimator.fit(features))
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return without_summary(estimator.fit(features))
    finally:
        features.unpersist()


def with_target(df: DataFrame, label: str = "label") -> DataFrame:
    return df.withColumn("label_index", label_index(label))


class FeatureEncoder:
    """Category dictionaries plus taxonomy: turns rows into feature vectors."""

    def __init__(
        self, dictionary: DataFrame, stats: dict[str, ColumnStats], lookup: TaxonomyLookup,
        columns: FeatureColumns = IMPRESSION_FEATURES, request_schema: T.StructType = REQUEST,
    ):
        self.dictionary = dictionary
        self.stats = stats
        self.lookup = lookup
        self.columns = columns
        self.request_schema = request_schema

    @classmethod
    def fit(
        cls, rows: DataFrame, lookup: TaxonomyLookup, columns: FeatureColumns = IMPRESSION_FEATURES
    ) -> "FeatureEncoder":
        """Rank the values of ``rows``; rows to score later have the same columns without the target."""
        columns.require(rows.columns)
        dictionary = fit_dictionary(rows, columns.ranked)
        request_schema = T.StructType([f for f in rows.schema if f.name != columns.target])
        return cls(dictionary, dictionary_stats(dictionary), lookup, columns, request_schema)

    @property
    def width(self) -> int:
        return len(scalar_columns(self.columns)) + self.lookup.width

    def encode(self, df: DataFrame, **kw) -> DataFrame:
        """Add rank and number columns, decoded tags and indicator positions."""
        return encode(df, self.dictionary, self.stats, self.lookup, self.columns, **kw)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``, the sparse vector the classifier reads."""
        return assemble_vector(self.encode(df), self.lookup, self.columns)


class ClickModel:
    """A fitted :class:`FeatureEncoder` with its classifier."""

    def __init__(self, encoder: FeatureEncoder, classifier):
        self.encoder = encoder
        self.classifier = classifier

    @classmethod
    def fit(
        cls, rows: DataFrame, lookup: TaxonomyLookup, estimator=None, columns: FeatureColumns = IMPRESSION_FEATURES
    ) -> "ClickModel":
        """Fit the dictionaries and then the classifier on ``rows`` (training rows only)."""
        return cls.fit_classifier(FeatureEncoder.fit(rows, lookup, columns), rows, estimator or click_logistic_regression())

    @classmethod
    def fit_classifier(cls, encoder: FeatureEncoder, rows: DataFrame, estimator) -> "ClickModel":
        """Fit the classifier on ``rows`` as a fitted encoder sees them."""
        features = encoder.transform(with_target(rows, encoder.columns.target)).select("features", "label_index")
        return cls(encoder, fit_encoded_once(estimator, features))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``, ``probability`` (of a click) and ``prediction``."""
        scored = self.classifier.transform(self.encoder.transform(df))
        return scored.withColumn("probability", vector_to_array("probability").getItem(1)).drop("rawPrediction")

    def with_probability(self, df: DataFrame, out: str) -> DataFrame:
        """``df`` as it came, with the click probability as ``out``, whatever its other columns are called.

        Each column is kept on its own, so that those nobody reads later are not shuffled."""
        inputs = [F.col(f"`{c}`") for c in self.encoder.columns.inputs if c in df.columns]
        kept = {f"_kept_{n}": c for n, c in enumerate(df.columns)}
        scored = self.transform(df.select(*inputs, *[F.col(f"`{c}`").alias(k) for k, c in kept.items()]))
        return scored.select(*[F.col(k).alias(c) for k, c in kept.items()], F.col("probability").alias(out))

    # Persistence -------------------------------------------------------------
    def save(self, path: str) -> None:
        spark = self.encoder.dictionary.sparkSession
        require_absent(spark, path, "model folder")
        meta = {
            "columns": asdict(self.encoder.columns),
            "dictionary_sizes": {c: [s.values, s.rows] for c, s in self.encoder.stats.items()},
            "n_indicators": self.encoder.lookup.width,
            "width": self.encoder.width,
            "classifier": type(self.classifier).__name__,
            "request_schema": self.encoder.request_schema.jsonValue(),
        }
        self.encoder.dictionary.write.parquet(f"{path}/dictionary")
        self.encoder.lookup.table.write.parquet(f"{path}/taxonomy")
        self.classifier.save(f"{path}/classifier")
        spark.createDataFrame([(json.dumps(meta),)], "value string").write.text(f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClickModel":
        """The model saved in ``path``; fails, naming the folder, when it or a part of it is missing."""
        missing = [part for part in ("metadata", "dictionary", "taxonomy", "classifier") if not path_exists(spark, f"{path}/{part}")]
        if missing:
            raise FileNotFoundError(f"no complete model in {path}: {', '.join(missing)} missing")
        meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
        named = {k: tuple(v) if isinstance(v, list) else v for k, v in meta["columns"].items()}
        dictionary = spark.read.parquet(f"{path}/dictionary")
        stats = {c: ColumnStats(v, r) for c, (v, r) in meta["dictionary_sizes"].items()}
        lookup = TaxonomyLookup(spark.read.parquet(f"{path}/taxonomy").select("code", "interest"))
        if lookup.width != meta["n_indicators"]:
            raise ValueError("saved taxonomy does not match the saved feature width")
        classifier = CLASSIFIERS[meta["classifier"]].load(f"{path}/classifier")
        request_schema = T.StructType.fromJson(meta["request_schema"])
        return cls(FeatureEncoder(dictionary, stats, lookup, FeatureColumns(**named), request_schema), classifier)
