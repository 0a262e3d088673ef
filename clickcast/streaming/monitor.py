"""Predicted against real clicks, hour by hour, while impressions arrive.

Repeats are left out by a streaming state of all impression ids, because they
may come at any time; give a long-running job the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps it on disk.
Every micro-batch writes its own sums, overwriting them when it is replayed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcast.plans.model import ClickModel
from clickcast.schema import IMPRESSIONS
from clickcast.streaming.requests import _run, _write_batch, read_batches


def watch(
    spark: SparkSession, source: str, model: ClickModel, hours_out: str, checkpoint: str, since: datetime | None = None, files_per_batch: int = 1000
) -> None:
    """Score everything that has arrived in ``source`` (a folder or pattern of Parquet files) and not been scored yet."""
    stream = spark.readStream.schema(IMPRESSIONS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    if since is not None:
        stream = stream.where(F.col("ts") >= F.timestamp_seconds(F.lit(int(since.timestamp()))))
    once = stream.dropDuplicates(["imp_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        hour = F.timestamp_seconds(F.expr("unix_micros(ts) div 3600000000 * 3600"))
        sums = model.with_probability(batch, "_expected").groupBy(hour.alias("hour")).agg(
            F.count("*").alias("impressions"), F.count(F.when(F.col("label"), 1)).alias("clicks"), F.sum("_expected").alias("expected_clicks")
        )
        _write_batch(sums, hours_out, batch_id)

    _run(once, checkpoint, handle)


def clicks_by_hour(spark: SparkSession, hours: str) -> DataFrame:
    """``hour, impressions, clicks, expected_clicks`` so far; a late row counts in its own hour."""
    return read_batches(spark, hours).groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("impressions", "clicks", "expected_clicks")])
