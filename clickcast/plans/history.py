"""What happened before an impression: repeats removed, clicks by day, and each
user's and publisher's recent past as features that leak nothing from the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from clickcast.functions.columns import utc_day
from clickcast.plans.preparation import click_stats, with_click_rate
from clickcast.schema import IMPRESSION_COLUMNS
from clickcast.sources.tables import read_impressions

#: The device id that senders give when tracking is disabled; it names no user.
NO_DEVICE = "00000000-0000-0000-0000-000000000000"


def without_repeats(df: DataFrame, key: str = "imp_id") -> DataFrame:
    """One row per key, with ``repeats``, the number of further copies."""
    others = [c for c in df.columns if c not in (key, "repeats")]
    kept = df.groupBy(key).agg(F.first(F.struct(*others)).alias("_row"), (F.count("*") - 1).alias("repeats"))
    return kept.select(*[key if c == key else F.col(f"_row.`{c}`").alias(c) for c in df.columns if c != "repeats"], "repeats")


def dedupe_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return without_repeats(read_impressions(spark, tables_dir))


def daily_click_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate per UTC day; a late row counts on the day of its own ``ts``."""
    imps = read_impressions(spark, tables_dir)
    return with_click_rate(imps.groupBy(utc_day("ts").alias("day")).agg(*click_stats()))


def earlier_clicks(events: DataFrame, hours: int = 24, slice_minutes: int = 10) -> DataFrame:
    """Events and clicks of the same ``who`` in the ``hours`` before each event, its own time excluded.

    ``events`` has ``imp_id, kind, who, micros, clicked``; the result has
    ``imp_id, kind, impressions, clicks``.

    A window over all events of one ``who`` would sort a busy publisher in one
    task.  Here time is cut into slices: whole slices are summed from their
    totals, and only the two cut ones are read row by row, one group per
    ``who`` and slice.  The oldest slice is cut ``hours`` before the event, so
    each event also sends a mark there, and what lies before the mark is
    taken off.
    """
    width, back = slice_minutes * 60_000_000, hours * 60 // slice_minutes
    if hours * 60 % slice_minutes:
        raise ValueError("slices must divide the window evenly")
    micros, clicked = F.col("micros"), F.col("clicked").cast("long")
    events = events.withColumn("slice", F.expr(f"(micros - pmod(micros, {width})) div {width}"))
    marks = events.select(
        "imp_id", "kind", "who", (micros - back * width).alias("micros"), (F.col("slice") - back).alias("slice"),
        F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("c"), F.lit(-1).alias("sign"),
    )
    points = events.select(
        "imp_id", "kind", "who", "micros", "slice", F.lit(1).cast("long").alias("n"), clicked.alias("c"), F.lit(1).alias("sign")
    ).unionByName(marks)
    before = Window.partitionBy("kind", "who", "slice").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    cut = points.select(
        "imp_id", "kind", "who", "slice", "sign",
        *[(F.col("sign") * F.coalesce(F.sum(c).over(before), F.lit(0))).alias(c) for c in ("n", "c")],
    )
    totals = events.groupBy("kind", "who", "slice").agg(F.count("*").alias("n"), F.sum(clicked).alias("c"))
    whole = Window.partitionBy("kind", "who").orderBy("slice").rangeBetween(-back, -1)
    between = totals.select(
        "kind", "who", "slice", F.lit(1).alias("sign"), *[F.sum(c).over(whole).alias(f"whole_{c}") for c in ("n", "c")]
    )
    return cut.join(between, ["kind", "who", "slice", "sign"], "left").groupBy("imp_id", "kind").agg(*[
        F.sum(F.col(c) + F.coalesce(f"whole_{c}", F.lit(0))).alias(name) for c, name in (("n", "impressions"), ("c", "clicks"))
    ])


def click_history_features(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Each impression's user's and publisher's impressions and clicks in the hours before it."""
    once = read_impressions(spark, tables_dir).select("imp_id", "ts", "user_id", "publisher", "label").dropDuplicates(["imp_id"])
    who = F.explode(F.array(
        F.struct(F.lit("user").alias("kind"), F.nullif("user_id", F.lit(NO_DEVICE)).alias("who")),
        F.struct(F.lit("publisher").alias("kind"), F.col("publisher").alias("who")),
    ))
    events = once.select(
        "imp_id", F.unix_micros("ts").alias("micros"), F.coalesce("label", F.lit(False)).alias("clicked"), who.alias("_w")
    ).select("imp_id", "micros", "clicked", "_w.kind", "_w.who")
    past = earlier_clicks(events.where(F.col("who").isNotNull()), hours)
    return once.select("imp_id").join(past, "imp_id", "left").groupBy("imp_id").agg(*[
        F.max(F.when(F.col("kind") == kind, F.col(what))).alias(f"{kind}_{what}")
        for kind in ("user", "publisher") for what in ("impressions", "clicks")
    ])


# Reference SQL (DuckDB, over views named after the tables) for the jobs above.
DEDUPE_IMPRESSIONS_SQL = f"""
SELECT {", ".join(IMPRESSION_COLUMNS)}, count(*) - 1 AS repeats
FROM impressions GROUP BY ALL
"""

DAILY_CLICK_RATE_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows, count(label) AS labelled,
       count(*) FILTER (label) AS clicks, count(*) FILTER (label) / nullif(count(label), 0) AS click_rate
FROM impressions GROUP BY 1
"""

CLICK_HISTORY_FEATURES_SQL = f"""
WITH once AS (SELECT DISTINCT imp_id, ts, user_id, publisher, CAST(coalesce(label, false) AS INT) AS clicked FROM impressions)
SELECT imp_id,
       CASE WHEN user_id <> '{NO_DEVICE}' THEN count(*) OVER u END AS user_impressions,
       CASE WHEN user_id <> '{NO_DEVICE}' THEN coalesce(sum(clicked) OVER u, 0) END AS user_clicks,
       count(*) OVER p AS publisher_impressions,
       coalesce(sum(clicked) OVER p, 0) AS publisher_clicks
FROM once
WINDOW u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       p AS (PARTITION BY publisher ORDER BY ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
