"""Streaming jobs over a tables folder: the request_lines table is consumed as
a stream, with progress and outputs kept below the checkpoint folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcast.functions.split import LOGISTIC, is_train
from clickcast.plans.interests import taxonomy_lookup
from clickcast.plans.model import ClickModel, FeatureEncoder
from clickcast.plans.training import saved_click_model
from clickcast.session import scratch_path
from clickcast.sources.tables import read_impressions
from clickcast.streaming import monitor, repeats, requests as S


def request_table_source(tables_dir: str) -> S.LineSource:
    # A pattern, because Spark streams from a folder or a pattern but not from a single file, and the table may be either.
    return S.LineSource(f"{tables_dir.rstrip('/')}/request_lines.parque[t]")


def parse_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "parse-stream")
    accepted, quarantine = f"{base}/accepted", f"{base}/quarantine"
    S.parse_stream(spark, request_table_source(tables_dir), taxonomy_lookup(spark, tables_dir),
                   accepted, quarantine, f"{base}/checkpoint")
    return S.read_batches(spark, accepted)


def request_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "count-stream")
    S.count_stream(spark, request_table_source(tables_dir), taxonomy_lookup(spark, tables_dir),
                   f"{base}/counts", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/counts")


def featurize_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "featurize-stream")
    _, seed, cut = LOGISTIC
    train = read_impressions(spark, tables_dir).where(is_train("imp_id", seed, cut))
    encoder = FeatureEncoder.fit(train, taxonomy_lookup(spark, tables_dir))
    S.featurize_stream(spark, request_table_source(tables_dir), encoder,
                       f"{base}/features", f"{base}/quarantine", f"{base}/checkpoint")
    return S.read_batches(spark, f"{base}/features")


def score_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "score-stream")
    model, _ = saved_click_model(spark, tables_dir)
    S.score_stream(spark, request_table_source(tables_dir), model,
                   f"{base}/scored", f"{base}/quarantine", f"{base}/checkpoint")
    return S.read_batches(spark, f"{base}/scored")


def monitor_model_stream(
    spark: SparkSession, tables_dir: str, trained_until: datetime = datetime(2026, 3, 5, tzinfo=timezone.utc)
) -> DataFrame:
    """A model of the week's start, watched hour by hour over the impressions that follow."""
    base, imps = scratch_path(spark, "monitor-stream"), read_impressions(spark, tables_dir)
    until = F.timestamp_seconds(F.lit(int(trained_until.timestamp())))
    ClickModel.fit(imps.where(F.col("ts") < until), taxonomy_lookup(spark, tables_dir)).save(f"{base}/model")
    source = f"{tables_dir.rstrip('/')}/impressions.parque[t]"  # a pattern, as for request lines
    monitor.watch(spark, source, ClickModel.load(spark, f"{base}/model"), f"{base}/hours", f"{base}/checkpoint", trained_until)
    return monitor.clicks_by_hour(spark, f"{base}/hours")


def dedupe_impression_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions as they arrive, each kept once with the count of its repeats."""
    base = scratch_path(spark, "dedupe-stream")
    repeats.keep_once(spark, f"{tables_dir.rstrip('/')}/impressions.parque[t]", f"{base}/kept", f"{base}/checkpoint")
    return repeats.kept_impressions(spark, f"{base}/kept")
