"""Recency, click rates as features, reach, subtotals and interest sets against plain versions.  All rows made here are invented."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clickcast import schema
from clickcast.plans import audiences, encoding, recency, target_rates
from clickcast.plans.history import NO_DEVICE
from clickcast.plans.interests import interest_indicators
from clickcast.session import scratch_path
from clickcast.sources.tables import read_impressions
from oracle import compare

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_latest_event_before_a_row(spark):
    at = lambda minutes: DAY + dt.timedelta(minutes=minutes)
    events = [("u", at(1), ("b",)), ("u", at(1), ("c",)), ("u", at(1), ("a",)), ("u", at(70), ("d",)), ("u", at(70), ("d",)), ("v", at(0), ("e",)), (None, at(0), ("f",)), ("w", None, ("g",))]
    rows = [(1, "u", at(1)), (2, "u", at(1.001)), (3, "u", at(70)), (4, "u", at(9000)), (4, "u", at(9000)), (5, "v", at(0)), (6, None, at(5)), (7, "w", at(5)), (8, "v", None), (9, "x", at(5))]
    frame = lambda data, ddl: spark.createDataFrame(data, ddl)
    for minutes in (1, 60, 100_000):
        found = recency.with_latest_before(frame(rows, "k long, who string, ts timestamp"), frame(events, "who string, when timestamp, event struct<id: string>"), "who", "ts", "last", minutes)
        assert found.columns == ["k", "who", "ts", "last"]
        assert sorted((r.k, r["last"] and r["last"].id) for r in found.collect()) == [(1, None), (2, "c"), (3, "c"), (4, "d"), (4, "d"), (5, None), (6, None), (7, None), (8, None), (9, None)]


def test_last_impression_equals_a_plain_search(spark, small_dir):
    seen = defaultdict(set)
    for r in read_impressions(spark, small_dir).collect():
        seen[r.user_id].add((r.ts, r.imp_id, r.label))
    found = recency.last_impression_before_request(spark, small_dir).collect()
    assert len(found) == encoding.accepted_requests(spark, small_dir).count()
    for r in found:
        named = r.ts is not None and r.user_id not in (None, NO_DEVICE)
        last = max((x for x in seen[r.user_id] if named and x[0] < r.ts), key=lambda x: x[:2], default=(None, None, None))
        assert (r.last_ts, r.last_imp_id, r.last_label) == last
        assert r.seconds_since == (None if last[0] is None else (r.ts - last[0]) // dt.timedelta(seconds=1))
    assert sum(r.last_imp_id is not None for r in found) > 5


def test_click_rates_equal_their_sql(spark, small_dir):
    ours, theirs = compare(target_rates.out_of_fold_click_rates(spark, small_dir), small_dir, target_rates.OUT_OF_FOLD_CLICK_RATES_SQL)
    assert not ours and not theirs


def test_a_rows_own_label_never_changes_its_rates(spark, small_dir):
    imps = read_impressions(spark, small_dir)
    one = imps.select("imp_id").orderBy("imp_id").first()[0]
    rates = lambda rows: {r.imp_id: r for r in _out_of_fold(spark, rows).collect()}
    before, after = rates(imps), rates(imps.withColumn("label", F.when(F.col("imp_id") == one, F.expr("label is not true")).otherwise(F.col("label"))))
    assert before[one] == after[one]


def _out_of_fold(spark, rows):
    folder = scratch_path(spark, "changed")
    rows.write.parquet(f"{folder}/impressions.parquet")
    return target_rates.out_of_fold_click_rates(spark, folder)


def test_saved_rates_score_new_values(spark, small_dir, scratch):
    imps = read_impressions(spark, small_dir)
    target_rates.fit_click_rates(imps, F.lit(0), F.col("label").isNotNull() & F.col("label"), scratch, ["os", "placement"])
    rows = spark.createDataFrame([("never seen", "video", 1)], "os string, placement string, rates int")
    found = target_rates.with_click_rates(rows, scratch, columns=["os", "placement"]).first()
    clicks, n = imps.where("label").count(), imps.count()
    of, hits = imps.where("placement = 'video'").count(), imps.where("placement = 'video' and label").count()
    assert found.os_rate == pytest.approx(clicks / n) and found.placement_rate == pytest.approx((hits + 20 * clicks / n) / (of + 20)) and found.rates == 1


def test_reach_is_close_to_the_exact_count(spark, small_dir, mid_dir, scratch):
    for folder in (small_dir, mid_dir):
        users = defaultdict(set)
        for r in read_impressions(spark, folder).select("publisher", "ts", "user_id").collect():
            users[r.publisher, r.ts.astimezone(dt.timezone.utc).date()].add(r.user_id)
        found = audiences.publisher_reach(spark, folder).collect()
        assert {(r.publisher, r.day) for r in found} == set(users) and len(found) == len(users)
        for r in found:
            week = set().union(*(users.get((r.publisher, r.day - dt.timedelta(days=n)), set()) for n in range(7))) - {NO_DEVICE}
            assert r.users_day == pytest.approx(len(users[r.publisher, r.day] - {NO_DEVICE}), rel=0.05)
            assert r.users_week == pytest.approx(len(week), rel=0.05)
    audiences.save_daily_users(read_impressions(spark, mid_dir), scratch)
    first, last = dt.date(2026, 3, 2), dt.date(2026, 3, 4)
    some = audiences.users_reached(spark.read.parquet(scratch), first, last).orderBy(F.desc("users")).first()
    exact = set().union(*(u for (publisher, day), u in users.items() if publisher == some.publisher and first <= day <= last)) - {NO_DEVICE}
    assert some.users == pytest.approx(len(exact), rel=0.05)


def test_days_without_known_users_reach_nobody(spark, scratch):
    row = dict.fromkeys(schema.IMPRESSION_COLUMNS) | {"publisher": "p", "ts": DAY, "user_id": NO_DEVICE}
    spark.createDataFrame([tuple(row[f.name] for f in schema.IMPRESSIONS)], schema.IMPRESSIONS).write.parquet(f"{scratch}/impressions.parquet")
    assert [tuple(r) for r in audiences.publisher_reach(spark, scratch).collect()] == [("p", DAY.date(), 0.0, 0.0)]


def test_subtotals_equal_their_sql(spark, small_dir):
    report = audiences.click_report_with_subtotals(spark, small_dir)
    ours, theirs = compare(report, small_dir, audiences.CLICK_REPORT_WITH_SUBTOTALS_SQL)
    assert not ours and not theirs
    total = report.where("not by_group and not by_placement and not by_day").collect()
    assert [r.impressions for r in total] == [read_impressions(spark, small_dir).select("imp_id").distinct().count()]


def test_frequent_sets_equal_a_plain_count(spark, mid_dir):
    found = {tuple(r.interests): (r.rows, r.labelled, r.clicks) for r in audiences.interests_together(spark, mid_dir).collect()}
    held = defaultdict(set)
    rows = read_impressions(spark, mid_dir)
    assert rows.select("imp_id", "interests", "label").distinct().count() == rows.select("imp_id").distinct().count()
    for r in interest_indicators(spark, mid_dir).collect():
        held[r.imp_id].add(r.interest_label)
    counts, least = Counter(), rows.count() / 100
    labels = Counter((r.imp_id, r.label) for r in rows.select("imp_id", "label").collect())
    for (imp_id, label), n in labels.items():
        for pair in combinations(sorted(held[imp_id]), 2):
            counts[pair, "rows"] += n
            counts[pair, "labelled"] += n * (label is not None)
            counts[pair, "clicks"] += n * bool(label)
    pairs = {p: tuple(counts[p, c] for c in ("rows", "labelled", "clicks")) for p, kind in list(counts) if kind == "rows" and counts[p, "rows"] >= least}
    assert {s: n for s, n in found.items() if len(s) == 2} == pairs and len(pairs) > 5


def test_larger_sets_and_the_exact_limit(spark):
    rows = [(["a", "b", "c"], True)] * 3 + [(["c", "b"], None)] + [([], False)] * 2 + [(["a", "d"], False)]
    frame = spark.createDataFrame(rows, "items array<string>, label boolean")
    found = lambda percent: {"".join(r["items"]): (r["rows"], r.labelled, r.clicks) for r in audiences.frequent_together(frame, "items", "label", percent).collect()}
    assert found(42) == {"ab": (3, 3, 3), "ac": (3, 3, 3), "bc": (4, 3, 3), "abc": (3, 3, 3)}  # 3 of 7 rows are 42.9 %
    assert found(43) == {"bc": (4, 3, 3)}
    assert found(1)["ad"] == (1, 1, 0) and audiences.frequent_together(frame.limit(0), "items", "label", 1).count() == 0
