"""Visits: runs of one user's impressions without a long pause, with their clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from clickcast.plans.history import NO_DEVICE
from clickcast.sources.tables import read_impressions


def sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of events of one ``who`` in which each follows the last within less than ``gap_minutes``.

    ``events`` has ``who, when`` and ``clicked`` (null: no click); rows without
    ``who`` or ``when`` belong to no session.  The result has ``who,
    session_start, session_end`` (its first and last event), ``impressions,
    clicks`` and ``first_click``, null without one.

    Time is cut into slices as long as the gap, so the events of one slice are
    always one run.  They are summed before the shuffle, and only the slices of
    a user are put in order: a very busy user has no more of them than time
    allows, however many events there are.
    """
    width = gap_minutes * 60_000_000
    micros = F.unix_micros("when")
    slices = events.where(F.col("who").isNotNull() & F.col("when").isNotNull()).groupBy("who", F.floor(micros / width).alias("slice")).agg(
        F.min("when").alias("start"), F.max("when").alias("end"), F.count("*").alias("n"),
        F.count(F.when(F.col("clicked"), 1)).alias("clicks"), F.min(F.when(F.col("clicked"), F.col("when"))).alias("first_click"),
    )
    in_order = Window.partitionBy("who").orderBy("slice")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    runs = slices.withColumn("opens", F.coalesce(pause >= width, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("opens").over(in_order))
    return runs.groupBy("who", "run").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").alias("impressions"),
        F.sum("clicks").alias("clicks"), F.min("first_click").alias("first_click"),
    ).drop("run")


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Every user's sessions; repeated deliveries count once, and devices without tracking are left out."""
    once = read_impressions(spark, tables_dir).select("imp_id", "user_id", "ts", "label").dropDuplicates(["imp_id"])
    who = F.when(F.col("user_id") != NO_DEVICE, F.col("user_id"))
    found = sessions(once.select(who.alias("who"), F.col("ts").alias("when"), F.col("label").alias("clicked")), gap_minutes)
    return found.withColumnRenamed("who", "user_id")


# Reference SQL (DuckDB, over views named after the tables) for the job above.
USER_SESSIONS_SQL = f"""
WITH once AS (SELECT DISTINCT imp_id, user_id, ts, label FROM impressions WHERE user_id <> '{NO_DEVICE}'),
opened AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, imp_id) >= INTERVAL 30 MINUTES, true) AS opens FROM once
),
runs AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts, imp_id) AS run FROM opened)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS impressions,
       count(*) FILTER (label) AS clicks, min(ts) FILTER (label) AS first_click
FROM runs GROUP BY user_id, run
"""
