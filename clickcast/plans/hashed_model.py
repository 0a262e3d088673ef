"""A click model without dictionaries: every value sets one of a fixed number of
positions, which follows from the value alone.  The model's size doesn't grow
with users, publishers or cities, and new values need no training."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcast.functions.columns import category_value_texts
from clickcast.functions.split import LOGISTIC
from clickcast.operators.metrics import auroc_exact
from clickcast.operators.tags import with_tags
from clickcast.plans.interests import taxonomy_lookup
from clickcast.plans.model import click_logistic_regression, fit_encoded_once, with_target
from clickcast.plans.training import held_out_pairs, saved_click_model, split_rows
from clickcast.schema import CATEGORY_COLUMNS
from clickcast.session import path_exists, require_absent, scratch_path
from clickcast.sources.tables import read_impressions
from clickcast.sources.taxonomy import TaxonomyLookup

WIDTH = 262_144
HASHED_COLUMNS = [c for c in CATEGORY_COLUMNS if c != "ts"]


def hashed_features(df: DataFrame, lookup: TaxonomyLookup, width: int = WIDTH) -> DataFrame:
    """Add ``features``: a position set for each ``column=value`` and for each decoded interest tag."""
    values = [F.concat(F.lit(f"{c}="), text) for c, text in zip(HASHED_COLUMNS, category_value_texts(HASHED_COLUMNS))]
    tagged = with_tags(df, lookup, tags="_tags_of_row", unknown="keep")
    tags = F.transform(F.coalesce("_tags_of_row", F.array().cast("array<string>")), lambda t: F.concat(F.lit("interests="), t))
    terms = tagged.withColumn("_terms", F.concat(F.array(*values), tags)).drop("_tags_of_row")
    return HashingTF(numFeatures=width, binary=True, inputCol="_terms", outputCol="features").transform(terms).drop("_terms")


class HashedClickModel:
    """Logistic regression over :func:`hashed_features`, saved with the taxonomy that decodes its tags."""

    def __init__(self, classifier: LogisticRegressionModel, lookup: TaxonomyLookup):
        self.classifier, self.lookup = classifier, lookup

    @classmethod
    def fit(cls, rows: DataFrame, lookup: TaxonomyLookup, penalty: float = 0.02, max_iter: int = 100) -> "HashedClickModel":
        features = hashed_features(with_target(rows), lookup).select("features", "label_index")
        # Without standardising, a value's weight is held back the more, the rarer it is.
        estimator = click_logistic_regression(regParam=penalty / 10, standardization=False, maxIter=max_iter)
        return cls(fit_encoded_once(estimator, features), lookup)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``, ``probability`` (of a click) and ``prediction``."""
        scored = self.classifier.transform(hashed_features(df, self.lookup, self.classifier.numFeatures))
        return scored.withColumn("probability", vector_to_array("probability").getItem(1)).drop("rawPrediction")

    def save(self, path: str) -> None:
        require_absent(self.lookup.table.sparkSession, path, "model folder")
        self.lookup.table.write.parquet(f"{path}/taxonomy")
        self.classifier.save(f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HashedClickModel":
        if not path_exists(spark, f"{path}/classifier"):
            raise FileNotFoundError(f"no complete model in {path}")
        return cls(LogisticRegressionModel.load(f"{path}/classifier"), TaxonomyLookup(spark.read.parquet(f"{path}/taxonomy").select("code", "interest")))


def train_hashed_click_model_to(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Fit and save the hashed model and compare it with the click model on the same held-out rows."""
    require_absent(spark, model_path, "model folder")
    train, test = split_rows(read_impressions(spark, tables_dir), LOGISTIC)
    HashedClickModel.fit(train, taxonomy_lookup(spark, tables_dir)).save(model_path)
    hashed = HashedClickModel.load(spark, model_path).transform(with_target(test)).select(F.col("label_index").alias("label"), "probability", "prediction")
    ranks = held_out_pairs(saved_click_model(spark, tables_dir)[0], test, keep=())
    rows = []
    for name, pairs in (("hashed", hashed), ("ranks", ranks)):
        pairs = pairs.persist()
        counts = pairs.agg(F.count("*"), F.count(F.when(F.col("label") == 1.0, 1)), F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()
        rows.append((name, *counts, auroc_exact(pairs, "label", "probability").first()["auroc"]))
        pairs.unpersist()
    return spark.createDataFrame(rows, "model string, test_rows bigint, clicks bigint, accuracy double, auroc double")


def train_hashed_click_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_hashed_click_model_to(spark, tables_dir, scratch_path(spark, "hashed-model"))
