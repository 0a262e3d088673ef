"""CSV round trip and streaming restarts.  Strings below are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickcast.plans.interests import taxonomy_lookup
from clickcast.sources import requests as R
from clickcast.sources.tables import read_request_lines
from clickcast.streaming import jobs, requests as S


def test_parse_stream_survives_restart_without_loss_or_duplicates(spark, small_dir, scratch):
    lines = read_request_lines(spark, small_dir)
    lookup = taxonomy_lookup(spark, small_dir)
    incoming = f"{scratch}/incoming"
    # Two arrivals of files: the stream stops after the first and resumes for the second.
    first = lines.where(F.col("line_no") <= 150)
    second = lines.where(F.col("line_no") > 150)
    first.repartition(3).write.parquet(f"{incoming}/a")
    source = S.LineSource(incoming + "/*", files_per_batch=1)
    out, quarantine, ck = f"{scratch}/accepted", f"{scratch}/quarantine", f"{scratch}/ck"
    S.parse_stream(spark, source, lookup, out, quarantine, ck)
    second.repartition(2).write.parquet(f"{incoming}/b")
    S.parse_stream(spark, source, lookup, out, quarantine, ck)
    streamed = S.read_batches(spark, out)
    accepted, rejected = R.parse_request_lines(lines, lookup)
    assert streamed.count() == accepted.count()
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, accepted.collect()))
    assert S.read_batches(spark, quarantine).count() == rejected.count()


def test_count_stream_totals(spark, small_dir, scratch):
    lookup = taxonomy_lookup(spark, small_dir)
    S.count_stream(spark, S.LineSource(small_dir, glob="request_lines.parquet"), lookup, f"{scratch}/c", f"{scratch}/ck")
    rows = spark.read.parquet(f"{scratch}/c").collect()
    total = read_request_lines(spark, small_dir).count()
    assert sum(r.lines for r in rows) == total
    assert all(r.accepted + r.malformed + r.unknown_code == r.lines for r in rows)


def test_stream_reads_a_table_of_several_files(spark, small_dir, scratch):
    lines = read_request_lines(spark, small_dir)
    lines.repartition(3).write.parquet(f"{scratch}/request_lines.parquet")
    spark.read.parquet(f"{small_dir}/interest_taxonomy.parquet").write.parquet(f"{scratch}/interest_taxonomy.parquet")
    for job in (jobs.parse_request_stream, jobs.request_count_stream):
        got, want = (sorted(map(str, job(spark, d).collect())) for d in (scratch, small_dir))
        assert got == want and got
