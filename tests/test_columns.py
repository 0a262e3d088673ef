"""Hand-written rows for the column expressions, nulls and odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F, types as T

from clickcast.functions import columns as C
from clickcast.functions.columns import utc_text
from clickcast.functions.split import bucket
from clickcast.plans import preparation
from clickcast.plans.preparation import label_first


def _one(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_os_lowercases_and_folds_windows(spark):
    got = _one(spark, ["iOS", "WindowsPhone", "Windows Mobile OS", None, " Android", "Android "],
               T.StringType(), C.normalize_os)
    assert got == ["ios", "windows", "windows", None, " android", "android "]


def test_normalize_os_is_idempotent(spark):
    values = ["ANDROID", "Windows 10 Mobile", "KaiOS"]
    once = _one(spark, values, T.StringType(), C.normalize_os)
    assert _one(spark, once, T.StringType(), C.normalize_os) == once


def test_collapse_windows_is_case_sensitive(spark):
    got = _one(spark, ["WindowsPhone", "windows 10", "x windows y", None], T.StringType(), C.collapse_windows)
    assert got == ["WindowsPhone", "windows", "windows", None]


def test_bool_to_int_counts_null_as_zero(spark):
    assert _one(spark, [True, False, None], T.BooleanType(), C.bool_to_int) == [1, 0, 0]


def test_prediction_to_bool_only_zero_is_false(spark):
    got = _one(spark, [0.0, -0.0, 1.0, None, float("nan"), 0.5], T.DoubleType(), C.prediction_to_bool)
    assert got == [False, False, True, True, True, True]


def test_format_size_text(spark):
    got = _one(spark, [[320, 50], [], [1, None, 2], None], T.ArrayType(T.LongType()), C.format_size_text)
    assert got == ["[320,50]", "[]", "[1,null,2]", None]


def test_split_tokens_keeps_empty_and_untrimmed(spark):
    got = _one(spark, ["a,,b", "", "x,", " IAB3,iab3", None], T.StringType(), C.split_tokens)
    assert got == [["a", "", "b"], [""], ["x", ""], [" IAB3", "iab3"], None]


def test_prepared_category_fills_typed_zero(spark):
    schema = "os string, bid_floor double, ts timestamp"
    df = spark.createDataFrame([(None, None, None), ("Windows 10", 2.0, dt.datetime(2026, 3, 1, 0, 0, 1, 500000))], schema)
    rows = df.select(*C.category_value_texts(["os", "bid_floor", "ts"])).collect()
    assert tuple(rows[0]) == ("0", "0.0", "1970-01-01 00:00:00")
    assert tuple(rows[1]) == ("windows", "2.0", "2026-03-01 00:00:01.5")


def test_bucket_matches_md5_prefix(spark):
    import hashlib

    keys = ["a", "9b869b43-8f48-498c-b36b-64936260ab91", "é"]
    got = _one(spark, keys, T.StringType(), lambda c: bucket(c, 11))
    want = [int(hashlib.md5(f"11:{k}".encode()).hexdigest()[:8], 16) % 100 for k in keys]
    assert got == want


def test_timestamp_text_is_utc_in_any_session_zone(spark):
    """An hour that clocks in New York skip keeps its values apart."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    wanted = ["2026-03-08 02:30:00", "2026-03-08 03:30:00.25", "1969-12-31 23:59:59.5"]
    try:
        for other in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", other)
            times = spark.createDataFrame([(t + "Z",) for t in wanted], "t string").select(F.col("t").cast("timestamp").alias("t"))
            assert [r[0] for r in times.select(utc_text("t")).collect()] == wanted
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_label_first_keeps_columns_it_is_not_told_to_drop(spark):
    rows = spark.createDataFrame([(1, 2, True, 3)], "_x int, y int, label boolean, z int")
    assert label_first(rows).columns == ["label", "_x", "y", "z"]
    assert label_first(rows, drop=["z"]).columns == ["label", "_x", "y"]


def test_row_ids_are_unique_and_null_arrays_become_empty(spark, small_dir):
    ids = preparation.assign_row_ids(spark, small_dir)
    assert ids.select("row_id").distinct().count() == ids.count() > 0
    assert _one(spark, [None, [], [1, None]], T.ArrayType(T.LongType()), lambda c: C.fill_null_array(c, T.ArrayType(T.LongType()))) == [[], [], [1, None]]
