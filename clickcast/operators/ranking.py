"""Positions of rows in a global order, computed without a single-task window.

``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts each group in one
task; a category such as a timestamp has about one value per row, so that
task would hold the whole table.  Instead the rows are range-partitioned on
(g, k) and sorted within partitions.  Each row's index inside its partition
comes from ``monotonically_increasing_id`` taken after the sort; a small table
of (partition, group) counts, at most partitions x groups rows, gives every
partition its offset within the group.

The range partitioning samples the data, so the sorted rows are written once,
as Parquet below the checkpoint folder: the counts and the rows they offset
must come from the same partitioning, also after an executor is lost.  The
offsets are kept in that folder too.  Whoever uses the result reads those rows,
without sorting them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickcast.session import scratch_path, shuffle_partitions

_PART = "_rank_part"
_SEQ = "_rank_seq"


def dense_positions(
    df: DataFrame,
    group: str,
    order: list[Column],
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``group`` by ``order``.

    The order must be total within a group (no two rows with equal keys) for
    the positions to be reproducible.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "sorted-rows")
    n = partitions or shuffle_partitions(spark)
    keys = [F.col(group)] + list(order)
    (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
        .write.parquet(path)
    )
    ordered = spark.read.parquet(path)
    stats = ordered.groupBy(_PART, group).agg(
        F.min(_SEQ).alias("_first"), F.count("*").alias("_rows")
    )
    # Bounded by partitions x groups rows, so one window task suffices.
    before = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        _PART, group, "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    ).checkpoint()
    return (
        ordered.join(F.broadcast(offsets), [_PART, group])
        .withColumn(out, F.col("_offset") + F.col(_SEQ) - F.col("_first"))
        .drop(_PART, _SEQ, "_first", "_offset")
    )
