"""Jobs over a few hand-made rows (all values are invented) with the results written out."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from clickcast import schema
from clickcast.plans import encoding, history, interests, preparation, requests
from clickcast.session import scratch_path

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def _impression(imp_id, hours=0.0, **values):
    row = dict.fromkeys(schema.IMPRESSION_COLUMNS) | {
        "imp_id": imp_id, "ts": NOON + dt.timedelta(hours=hours), "exchange": "x", "publisher": "p", "user_id": "u", **values
    }
    return tuple(row[f.name] for f in schema.IMPRESSIONS)


IMPRESSIONS = [
    _impression("a", os="Windows 10 Mobile", interests="IAB1,IAB1-1,IAB1,Chess", size=[300, None], label=True),
    _impression("b", hours=24, os="ios", interests=None, size=None, label=None),
    _impression("c", hours=24, os="iOS", interests="", size=[], label=False, user_id=history.NO_DEVICE),
    _impression("d", hours=24.001, os=None, interests="news", size=[1, 2], label=True),
    _impression("d", hours=24.001, os=None, interests="news", size=[1, 2], label=True),
]
BODIES = [
    json.dumps({"imp_id": "r1", "exchange": "never seen", "interests": "IAB1,IAB99,iab2,IAB99,sports", "geo": {"lat": 1}}),
    '{"imp_id": "r2", "interests": "IAB2", "interests": "IAB1-1", "geo": null, "sdk": 3}',
    '{"imp_id": "r3", "interests": 7}',
    '{"imp_id": "r4", "interests": ""}',
    '{"imp_id": "r5"}}',
    "",
]


@pytest.fixture(scope="module")
def tables(spark):
    folder = scratch_path(spark, "small-tables")
    spark.createDataFrame(IMPRESSIONS, schema.IMPRESSIONS).write.parquet(f"{folder}/impressions.parquet")
    lines = [("f", n, body) for n, body in enumerate(BODIES, 1)]
    spark.createDataFrame(lines, schema.REQUEST_LINES).write.parquet(f"{folder}/request_lines.parquet")
    codes = [("IAB1", "Sports"), ("IAB1-1", "Football"), ("IAB2", "News")]
    spark.createDataFrame(codes, schema.TAXONOMY).write.parquet(f"{folder}/interest_taxonomy.parquet")
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_null_arrays_become_empty(spark, tables):
    assert _rows(preparation.fill_null_arrays(spark, tables))[:3] == [
        ("a", [300, None], ["IAB1", "IAB1-1", "IAB1", "Chess"]), ("b", [], []), ("c", [], [""]),
    ]


def test_row_ids_are_unique(spark, tables):
    rows = _rows(preparation.assign_row_ids(spark, tables))
    assert [r[0] for r in rows] == ["a", "b", "c", "d", "d"] and len({r[1] for r in rows}) == 5


def test_label_comes_first(spark, tables):
    assert preparation.label_first_layout(spark, tables).columns == ["label"] + [c for c in schema.IMPRESSION_COLUMNS if c != "label"]


def test_layout_names_every_position(spark, tables):
    rows = _rows(interests.feature_layout(spark, tables))
    assert {r[0]: r[1] for r in rows if r[2] == "indicator"} == {11: "football", 12: "news", 13: "sports"}
    assert [r[1] for r in sorted(r for r in rows if r[2] == "rank")] == schema.CATEGORY_COLUMNS


def test_sparse_and_dense_features(spark, tables):
    dense = {r.imp_id: r for r in encoding.labeled_dense_examples(spark, tables).collect()}
    for row in encoding.assemble_feature_vector(spark, tables).collect():
        assert row.width == 14 and 0.0 not in row.vals
        assert {i: v for i, v in enumerate(dense[row.imp_id].features) if v} == dict(zip(row.indices, row.vals))
    os_rank = schema.CATEGORY_COLUMNS.index("os")
    # '0' (null) and 'ios' have two rows each, and '0' sorts first; 'windows' has one.
    assert {k: r.features[os_rank] for k, r in dense.items()} == {"a": 2.0, "b": 1.0, "c": 1.0, "d": 0.0}
    assert list(dense["a"].features[11:]) == [1.0, 0.0, 1.0] and list(dense["d"].features[11:]) == [0.0, 1.0, 0.0]
    assert {k: r.label for k, r in dense.items()} == {"a": 1.0, "b": 0.0, "c": 0.0, "d": 1.0}


def test_unknown_codes_and_undeclared_fields(spark, tables):
    assert _rows(interests.unknown_interest_codes(spark, tables)) == [("request_lines", "IAB99", 1)]
    assert _rows(requests.undeclared_request_fields(spark, tables)) == [("geo", 2), ("sdk", 1)]


def test_share_of_unseen_values(spark, tables):
    share = {r.column_name: r for r in encoding.unseen_category_share(spark, tables).collect()}
    assert set(share) == set(schema.CATEGORY_COLUMNS)
    assert (share["exchange"].lines, share["exchange"].unseen) == (3, 3)  # null reads as '0', which no impression has


def test_unknown_codes_kept_or_dropped(spark, tables):
    assert _rows(requests.decode_request_interests(spark, tables)) == [
        ("f", 1, ["sports", "iab99", "iab2"], ["sports", "iab2"], 2),
        ("f", 2, ["football"], ["football"], 0),
        ("f", 3, None, None, 0),
        ("f", 4, [""], [""], 0),
    ]


def test_history_has_the_window_start_but_not_its_end(spark, tables):
    assert _rows(history.click_history_features(spark, tables)) == [
        ("a", 0, 0, 0, 0),
        ("b", 1, 1, 1, 1),  # exactly 24 hours after the first; the other row of the same moment is not seen
        ("c", None, None, 1, 1),
        ("d", 1, 0, 2, 0),
    ]


def test_history_does_not_depend_on_the_slices(spark, small_dir):
    from pyspark.sql import functions as F

    imps = preparation.read_impressions(spark, small_dir).dropDuplicates(["imp_id"])
    events = imps.select("imp_id", F.lit("publisher").alias("kind"), F.col("publisher").alias("who"),
                         F.unix_micros("ts").alias("micros"), F.coalesce("label", F.lit(False)).alias("clicked"))
    assert _rows(history.earlier_clicks(events, 24, 10)) == _rows(history.earlier_clicks(events, 24, 480))
    with pytest.raises(ValueError):
        history.earlier_clicks(events, 24, 7)


def test_removing_repeats_twice_removes_nothing_more(spark, tables):
    once = history.dedupe_impressions(spark, tables)
    assert [(r[0], r[-1]) for r in _rows(once)] == [("a", 0), ("b", 0), ("c", 0), ("d", 1)]
    assert _rows(history.without_repeats(once.drop("repeats")).drop("repeats")) == _rows(once.drop("repeats"))


def test_days_are_utc_whatever_the_session_says(spark, tables):
    here = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        rows = _rows(history.daily_click_rate(spark, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", here)
    assert rows == [(dt.date(2026, 3, 1), 1, 1, 1, 1.0), (dt.date(2026, 3, 2), 4, 3, 2, pytest.approx(2 / 3))]
