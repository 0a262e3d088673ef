"""Continuous request-line jobs: parse, count, featurise and score files as
they arrive.

Lines are read with the file-stream source, whose offset log in the
checkpoint records which files each micro-batch holds.  Every sink writes a
batch into its own ``batch_id=<n>`` folder with overwrite, so a batch that
is replayed after a stop rewrites its own output: no line is lost or written
twice.  Per-batch work reuses the batch operators unchanged, so streaming
and batch results are the same.  The running counts are a streaming
aggregate whose state lives in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcast.operators.features import explode_entries
from clickcast.plans.model import ClickModel, FeatureEncoder
from clickcast.plans.scoring import scored_output
from clickcast.schema import REQUEST_LINES
from clickcast.sources import requests as R
from clickcast.sources.taxonomy import TaxonomyLookup


@dataclass(frozen=True)
class LineSource:
    """Where request-line Parquet files arrive, and which file names to take."""

    folder: str
    glob: str = "*.parquet"
    files_per_batch: int = 1000

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.readStream.schema(REQUEST_LINES)
            .option("pathGlobFilter", self.glob)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.folder)
        )


@contextmanager
def _parsed(batch: DataFrame, lookup: TaxonomyLookup) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Accepted and quarantined lines of a micro-batch, which is parsed once for both."""
    classified = R.classify(batch, lookup).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield R.accepted_and_quarantined(classified)
    finally:
        classified.unpersist()


def _write_batch(df: DataFrame, folder: str, batch_id: int, *partitions: str) -> None:
    df.write.mode("overwrite").partitionBy(*partitions).parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")


def _run(stream: DataFrame, checkpoint: str, handle, output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now, in as many micro-batches as the source allows."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.foreachBatch(handle).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Everything a batch-partitioned sink holds, without the batch column."""
    return spark.read.parquet(folder).drop("batch_id")


def parse_stream(spark: SparkSession, source: LineSource, lookup: TaxonomyLookup,
                 accepted_out: str, quarantine_out: str, checkpoint: str) -> None:
    """Parse arriving lines; accepted rows and quarantined lines go to their own tables."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _parsed(batch, lookup) as (accepted, rejected):
            _write_batch(accepted, accepted_out, batch_id)
            _write_batch(rejected, quarantine_out, batch_id)

    _run(source.read(spark), checkpoint, handle)


def count_stream(spark: SparkSession, source: LineSource, lookup: TaxonomyLookup,
                 counts_out: str, checkpoint: str) -> None:
    """Running received / accepted / malformed / unknown-code counts per source file."""
    classified = R.classify(source.read(spark), lookup).drop("_v")
    counts = classified.groupBy("source_file").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason") == R.MALFORMED, 1)).alias("malformed"),
        F.count(F.when(F.col("reason") == R.UNKNOWN_CODE, 1)).alias("unknown_code"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Complete mode: each batch holds every file's totals so far.
        batch.write.mode("overwrite").parquet(counts_out)

    _run(counts, checkpoint, handle, output_mode="complete")


def featurize_stream(spark: SparkSession, source: LineSource, encoder: FeatureEncoder,
                     features_out: str, quarantine_out: str, checkpoint: str) -> None:
    """Feature entries (source_file, line_no, position, value) of arriving accepted lines."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _parsed(batch, encoder.lookup) as (accepted, rejected):
            entries = explode_entries(encoder.encode(accepted), ["source_file", "line_no"])
            _write_batch(entries, features_out, batch_id)
            _write_batch(rejected, quarantine_out, batch_id)

    _run(source.read(spark), checkpoint, handle)


def score_stream(spark: SparkSession, source: LineSource, model: ClickModel,
                 scored_out: str, quarantine_out: str, checkpoint: str) -> None:
    """Append scored rows (label first, as the batch scoring writes them) per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _parsed(batch, model.encoder.lookup) as (accepted, rejected):
            _write_batch(scored_output(model, accepted), scored_out, batch_id)
            _write_batch(rejected, quarantine_out, batch_id)

    _run(source.read(spark), checkpoint, handle)


