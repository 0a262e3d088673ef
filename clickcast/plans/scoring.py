"""Scoring jobs: score request lines with a saved click model, write the
label-first CSV, and check that a saved model scores like the fitted one."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from clickcast.functions.columns import format_size_text, prediction_to_bool
from clickcast.functions.split import LOGISTIC
from clickcast.operators.features import INDICATORS, scalar_columns
from clickcast.plans.interests import taxonomy_lookup
from clickcast.plans.model import ClickModel
from clickcast.plans.preparation import label_first
from clickcast.plans.training import saved_click_model, split_rows
from clickcast.schema import IMPRESSION_COLUMNS
from clickcast.session import require_absent, scratch_path
from clickcast.sources import requests as R
from clickcast.sources.csv_files import read_csv_text, write_csv
from clickcast.sources.tables import read_impressions, read_request_lines

log = logging.getLogger(__name__)


def classified_lines(model: ClickModel, lines: DataFrame) -> DataFrame:
    """Lines judged by the model's own taxonomy and its choice for unknown interest codes."""
    columns = model.encoder.columns
    return R.classify(lines, model.encoder.lookup, columns.tags, columns.unknown_codes)


def scored_output(model: ClickModel, accepted: DataFrame) -> DataFrame:
    """``source_file, line_no, label`` then the parsed fields raw, size as text."""
    scored = model.transform(accepted)
    return scored.select(
        "source_file", "line_no", prediction_to_bool("prediction").alias("label"),
        *[format_size_text(f.name).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
          for f in model.encoder.request_schema],
    )


def score_request_lines_to(
    model: ClickModel,
    lines: DataFrame,
    output_path: str,
    quarantine_path: str,
    single_file: bool = False,
) -> tuple[DataFrame, int]:
    """Score raw lines: write accepted rows as label-first CSV to ``output_path``
    and rejected lines with their reason as Parquet to ``quarantine_path``.
    Neither folder may exist.  Returns the scored rows and the input line count.

    Every line is parsed and scored once; the CSV and the returned rows both
    come from the written scores."""
    spark = lines.sparkSession
    require_absent(spark, output_path, "output folder")
    require_absent(spark, quarantine_path, "quarantine folder")
    classified = classified_lines(model, lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted, rejected = R.accepted_and_quarantined(classified, model.encoder.request_schema)
        rejected.write.mode("errorifexists").parquet(quarantine_path)
        scored_path = scratch_path(spark, "scored-rows")
        scored_output(model, accepted).write.parquet(scored_path)
    finally:
        classified.unpersist()
    scored = spark.read.parquet(scored_path)
    write_csv(label_first(scored), output_path, single_file=single_file)
    return scored, scored.count() + spark.read.parquet(quarantine_path).count()


def score_request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored accepted lines of this folder's request lines; logs how many lines came in."""
    model, _ = saved_click_model(spark, tables_dir)
    lines = read_request_lines(spark, tables_dir)
    output = scratch_path(spark, "scored-csv")
    scored, received = score_request_lines_to(model, lines, output, scratch_path(spark, "quarantine"))
    log.info("%d request lines received, scores written to %s", received, output)
    return scored


def score_with_saved_model_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score this folder's request lines from a saved model folder alone, as a job apart from training."""
    _, model_path = saved_click_model(spark, tables_dir)  # the earlier training run
    model = ClickModel.load(spark.newSession(), model_path)
    scored, received = score_request_lines_to(
        model, read_request_lines(spark, tables_dir), scratch_path(spark, "scored-csv"), scratch_path(spark, "quarantine")
    )
    log.info("%d request lines received, scored with %s", received, model_path)
    return scored


def score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click probability and predicted class of every accepted request line."""
    model, _ = saved_click_model(spark, tables_dir)
    accepted, _ = R.parse_request_lines(read_request_lines(spark, tables_dir), model.encoder.lookup)
    return model.transform(accepted).select("source_file", "line_no", "probability", "prediction")


def explained(model: ClickModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """How much each input raised or lowered the logarithm of the odds of a click: ``*keep, part, contribution, probability``.

    The parts are the intercept, every ranked and numeric column and, together,
    all interests; they add up to that logarithm.  For logistic models only."""
    columns, weights = model.encoder.columns, [float(w) for w in model.classifier.coefficients.toArray()]
    scalars = scalar_columns(columns)
    interests = F.array(*map(F.lit, weights[len(scalars):])).cast("array<double>")
    parts = {"intercept": F.lit(float(model.classifier.intercept))}
    parts |= {name: F.col(encoded) * F.lit(w) for name, encoded, w in zip([*columns.ranked, *columns.numeric], scalars, weights)}
    parts[columns.tags] = F.aggregate(INDICATORS, F.lit(0.0), lambda total, i: total + F.get(interests, i))
    # Adding 0.0 turns -0.0 into 0.0.
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("part"), (value + F.lit(0.0)).alias("contribution")) for name, value in parts.items()]))
    return model.transform(rows).select(*keep, "probability", each.alias("_p")).select(*keep, "_p.*", "probability")


def explain_request_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why every accepted request line was scored as it was."""
    model, _ = saved_click_model(spark, tables_dir)
    accepted, _ = R.parse_request_lines(read_request_lines(spark, tables_dir), model.encoder.lookup)
    return explained(model, accepted, ["source_file", "line_no"])


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score with a model just fitted and with a copy saved and loaded in a new session."""
    train, _ = split_rows(read_impressions(spark, tables_dir), LOGISTIC)
    model = ClickModel.fit(train, taxonomy_lookup(spark, tables_dir))
    path = scratch_path(spark, "click-model-copy")
    model.save(path)
    loaded = ClickModel.load(spark.newSession(), path)
    accepted, _ = R.parse_request_lines(read_request_lines(spark, tables_dir), taxonomy_lookup(spark, tables_dir))
    first = model.transform(accepted).select(
        *accepted.columns, F.col("probability").alias("probability_saved")
    )
    both = loaded.transform(first).select(
        "source_file", "line_no", "probability_saved", F.col("probability").alias("probability_loaded")
    )
    return both.select(
        "source_file", "line_no", "probability_saved", "probability_loaded",
        (F.col("probability_saved") > 0.5).alias("label_saved"),
        (F.col("probability_loaded") > 0.5).alias("label_loaded"),
    )


def write_scored_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write impressions in the scoring layout as one CSV file, then read it back as text."""
    imps = read_impressions(spark, tables_dir)
    layout = label_first(imps.withColumn("size", format_size_text("size")))
    path = scratch_path(spark, "scored-impressions")
    write_csv(layout, path, single_file=True)
    return read_csv_text(spark, path, ["label"] + [c for c in IMPRESSION_COLUMNS if c != "label"])
