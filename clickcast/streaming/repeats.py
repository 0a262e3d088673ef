"""Impressions without repeated deliveries, while they arrive.

A streaming state of all ids would grow for ever, and one that expires loses
rows that come after their time.  Copies of an impression carry the same
``ts``, so a repeat can only have its original in the same hour.  The table of
kept impressions, partitioned by hour, is therefore the state: every
micro-batch looks up its ids in the hours it touches, however old they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcast.plans.history import without_repeats
from clickcast.schema import IMPRESSIONS
from clickcast.session import path_exists
from clickcast.streaming.requests import _run, _write_batch, read_batches

_STORED = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in IMPRESSIONS)}, repeats long, known boolean, hour long, batch_id long"


def keep_once(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = 1000) -> None:
    """Add everything that has arrived in ``source`` (a folder or pattern of Parquet files) since the last run to ``out``.

    A batch that is replayed after a stop replaces its own rows and compares
    only with the batches before it, so nothing is lost or counted twice.
    """
    stream = spark.readStream.schema(IMPRESSIONS).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = without_repeats(batch).withColumn("hour", F.coalesce(F.expr("floor(unix_micros(ts) / 3600000000)"), F.lit(0)))
        if batch_id and path_exists(session, out):
            hours = [r.hour for r in rows.select("hour").distinct().collect()]
            earlier = session.read.schema(_STORED).parquet(out).where((F.col("batch_id") < batch_id) & F.col("hour").isin(hours) & ~F.col("known"))
            rows = rows.join(earlier.select("imp_id", "hour", F.lit(True).alias("known")), ["imp_id", "hour"], "left")
        else:
            rows = rows.withColumn("known", F.lit(False))
        rows = rows.withColumn("known", F.coalesce("known", F.lit(False)))
        _write_batch(rows.hint("rebalance", "hour"), out, batch_id, "hour")

    _run(stream, checkpoint, handle)


def kept_impressions(spark: SparkSession, out: str) -> DataFrame:
    """Each impression once, as it first came, with ``repeats``, the number of further copies so far."""
    rows = read_batches(spark, out).drop("hour")
    again = rows.where("known").groupBy("imp_id").agg(F.sum(F.col("repeats") + 1).alias("_again"))
    total = (F.col("repeats") + F.coalesce("_again", F.lit(0))).alias("repeats")
    return rows.where(~F.col("known")).join(again, "imp_id", "left").select(*[f.name for f in IMPRESSIONS], total)
