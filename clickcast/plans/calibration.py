"""Click probabilities that match real click rates: an isotonic curve over the model's own."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcast.functions.columns import label_index
from clickcast.functions.split import LOGISTIC, bucket
from clickcast.plans.interests import taxonomy_lookup
from clickcast.plans.model import ClickModel
from clickcast.session import require_absent, scratch_path
from clickcast.sources.tables import read_impressions

log = logging.getLogger(__name__)
FITTED, CALIBRATED = 60, 80  # buckets below these fit the model, then the curve


class CalibratedClickModel:
    """A click model and the non-decreasing curve from its probabilities to click rates."""

    def __init__(self, model: ClickModel, curve: IsotonicRegressionModel):
        self.model, self.curve = model, curve

    @classmethod
    def fit(cls, model: ClickModel, rows: DataFrame) -> "CalibratedClickModel":
        """Fit the curve with the least squared error on ``rows``, which the model must not have seen."""
        scored = model.with_probability(rows, "_probability").select("_probability", label_index(model.encoder.columns.target).alias("_target"))
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)  # the regression reads them more than once
        try:
            return cls(model, IsotonicRegression(featuresCol="_probability", labelCol="_target", predictionCol="_calibrated").fit(scored))
        finally:
            scored.unpersist()

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, the model's own, and ``calibrated``."""
        scored = self.curve.transform(self.model.with_probability(df, "_probability"))
        return scored.withColumnsRenamed({"_probability": "probability", "_calibrated": "calibrated"})

    def save(self, path: str) -> None:
        require_absent(self.model.encoder.dictionary.sparkSession, path, "model folder")
        self.model.save(f"{path}/model")
        self.curve.save(f"{path}/calibration")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CalibratedClickModel":
        return cls(ClickModel.load(spark, f"{path}/model"), IsotonicRegressionModel.load(f"{path}/calibration"))


def calibrate_click_model_to(spark: SparkSession, tables_dir: str, model_path: str) -> tuple[DataFrame, tuple[float, float]]:
    """Fit model and curve, save them together to ``model_path`` (which must not exist), and score the test rows.

    Also returns the mean squared error on the test rows before and after calibration."""
    require_absent(spark, model_path, "model folder")
    imps, place = read_impressions(spark, tables_dir), bucket("imp_id", LOGISTIC[1])
    model = ClickModel.fit(imps.where(place < FITTED), taxonomy_lookup(spark, tables_dir))
    CalibratedClickModel.fit(model, imps.where((place >= FITTED) & (place < CALIBRATED))).save(model_path)
    scored = CalibratedClickModel.load(spark, model_path).transform(imps.where(place >= CALIBRATED))
    path = scratch_path(spark, "calibrated-rows")
    scored.select("imp_id", label_index("label").alias("label"), "probability", "calibrated").write.parquet(path)
    scored = spark.read.parquet(path)
    errors = scored.agg(*[F.avg((F.col(c) - F.col("label")) ** 2) for c in ("probability", "calibrated")]).first()
    return scored, tuple(errors)


def calibrate_click_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored, (before, after) = calibrate_click_model_to(spark, tables_dir, scratch_path(spark, "calibrated-model"))
    log.info("mean squared error on test rows: %s before calibration, %s after", before, after)
    return scored
