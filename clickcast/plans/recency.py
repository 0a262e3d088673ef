"""Each request with what its user saw last: an as-of join of requests with impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from clickcast.plans.encoding import accepted_requests
from clickcast.plans.history import NO_DEVICE
from clickcast.session import scratch_path
from clickcast.sources.tables import read_impressions

_SHARES = 1024


def with_latest_before(rows: DataFrame, events: DataFrame, who: str, when: str, latest: str, slice_minutes: int = 60) -> DataFrame:
    """``rows`` with ``latest``: the last of ``events`` with the same ``who`` strictly before ``when``.

    ``events`` has ``who, when`` and ``event``, a struct; among events of one
    moment the greatest struct wins.  Rows without ``who`` or ``when`` stay,
    with a null.

    A window over all events of one user would sort a busy one in one task.
    Here time is cut into slices.  An event of the row's own slice is found
    among those of that user and slice only; otherwise the last event of the
    latest earlier slice counts, found from one event per slice.
    """
    width = slice_minutes * 60_000_000
    micros = F.unix_micros(F.col(when))
    known = F.col(who).isNotNull() & F.col(when).isNotNull()
    asked = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.when(known, F.col(who)).alias("who"), micros.alias("micros"),
        # Rows that can't have an event are spread, so that they don't meet in one task.
        F.when(known, F.floor(micros / width)).otherwise(F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(_SHARES))).alias("slice"),
    )
    seen = events.where(F.col("who").isNotNull() & F.col("when").isNotNull()).select(
        "who", F.unix_micros("when").alias("micros"), F.floor(F.unix_micros("when") / width).alias("slice"),
        F.struct(F.unix_micros("when").alias("micros"), "event").alias("last"),
    )
    both = asked.unionByName(seen, allowMissingColumns=True)
    earlier = Window.partitionBy("who", "slice").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    within = both.withColumn("within", F.max("last").over(earlier)).where(F.col("row").isNotNull())
    slices = both.where(F.col("who").isNotNull()).groupBy("who", "slice").agg(F.max("last").alias("last"))
    before = Window.partitionBy("who").orderBy("slice").rangeBetween(Window.unboundedPreceding, -1)
    slices = slices.select("who", "slice", F.max("last").over(before).alias("before"))
    found = within.join(slices, ["who", "slice"], "left")
    return found.select("row.*", F.coalesce("within", "before")["event"].alias(latest))


def last_impression_before_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted request with the latest earlier impression of its user, if tracking lets one be known."""
    path = scratch_path(spark, "request-times")  # written, so that lines are parsed once for both parts of the join
    accepted_requests(spark, tables_dir).select("source_file", "line_no", "user_id", "ts").write.parquet(path)
    lines = spark.read.parquet(path).withColumn("who", F.when(F.col("user_id") != NO_DEVICE, F.col("user_id")))
    seen = read_impressions(spark, tables_dir).select(
        F.when(F.col("user_id") != NO_DEVICE, F.col("user_id")).alias("who"), F.col("ts").alias("when"), F.struct("imp_id", "ts", "label").alias("event")
    )
    found = with_latest_before(lines, seen, "who", "ts", "last")
    return found.select(
        "source_file", "line_no", "user_id", "ts", F.col("last.imp_id").alias("last_imp_id"), F.col("last.ts").alias("last_ts"),
        F.col("last.label").alias("last_label"), F.expr("(unix_micros(ts) - unix_micros(last.ts)) div 1000000").alias("seconds_since"),
    )

