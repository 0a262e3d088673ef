"""Session boundaries at the exact gap, and repeats removed from a stream that stops and resumes."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from clickcast.plans.history import dedupe_impressions
from clickcast.plans.sessions import sessions
from clickcast.sources.tables import read_impressions
from clickcast.streaming import repeats

START = datetime(2026, 3, 1, 0, 29, 59, tzinfo=timezone.utc)


def test_a_pause_of_exactly_the_gap_starts_a_session(spark):
    gap, tick = timedelta(minutes=30), timedelta(microseconds=1)
    times = [START, START + gap - tick, START + 2 * gap - tick, START + 2 * gap - tick]
    rows = [("a", t, n == 1) for n, t in enumerate(times)] + [("b", START, None), (None, START, True), ("c", None, True)]
    found = sessions(spark.createDataFrame(rows, "who string, when timestamp, clicked boolean"))
    micros = found.select("who", F.unix_micros("session_start").alias("s"), F.unix_micros("session_end").alias("e"), "impressions", "clicks", F.unix_micros("first_click").alias("c"))
    at = [int(t.timestamp()) * 1_000_000 + t.microsecond for t in times]
    assert sorted(map(tuple, micros.collect()), key=str) == [("a", at[0], at[1], 2, 1, at[1]), ("a", at[2], at[2], 2, 0, None), ("b", at[0], at[0], 1, 0, None)]


def test_no_events_have_no_sessions(spark):
    assert sessions(spark.createDataFrame([], "who string, when timestamp, clicked boolean")).count() == 0


def test_repeats_are_found_in_any_file_and_after_stops(spark, small_dir, scratch):
    imps, arriving = read_impressions(spark, small_dir), f"{scratch}/arriving"
    part = F.pmod(F.xxhash64("imp_id"), F.lit(3))
    deliveries = [imps.where(part < 2).repartition(2), imps.where(part > 0).repartition(3), imps.where(part == 0)]
    for n, rows in enumerate(deliveries):
        rows.write.parquet(f"{arriving}/{n}")
        repeats.keep_once(spark, f"{arriving}/*", f"{scratch}/kept", f"{scratch}/progress", files_per_batch=2)
    everything = deliveries[0].unionByName(deliveries[1]).unionByName(deliveries[2])
    copies = {r.imp_id: r["count"] - 1 for r in everything.groupBy("imp_id").count().collect()}
    kept = repeats.kept_impressions(spark, f"{scratch}/kept").collect()
    assert {r.imp_id: r.repeats for r in kept} == copies and len(kept) == len(copies)
    want = dedupe_impressions(spark, small_dir).drop("repeats").collect()
    assert sorted(str(r[:-1]) for r in kept) == sorted(str(tuple(r)) for r in want)
