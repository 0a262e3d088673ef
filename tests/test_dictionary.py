"""Frequency-rank dictionaries: tie order, unseen values and the large-dictionary path."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickcast.operators import dictionary as D
from clickcast.operators.ranking import dense_positions
from clickcast.plans.encoding import training_rows
from clickcast.sources.tables import read_impressions


def test_ranks_by_count_then_text(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "os string")
    d = D.fit_dictionary(fit, columns=["os"])
    assert {r.value_text: r.rank for r in d.collect()} == {"c": 0.0, "a": 1.0, "b": 2.0}
    stats = D.dictionary_stats(d)
    rows = spark.createDataFrame([("c",), ("a",), ("b",), ("zz",)], "os string")
    got = D.lookup_rank(rows, "os", F.col("os"), d, stats["os"], "r").collect()
    assert [r.r for r in got] == [0.0, 1.0, 2.0, 3.0]


def test_number_ties_break_as_text(spark):
    fit = spark.createDataFrame([(9.0,), (10.0,), (2.0,), (2.0,)], "bid_floor double")
    d = D.fit_dictionary(fit, columns=["bid_floor"])
    assert {r.value_text: r.rank for r in d.collect()} == {"2.0": 0.0, "10.0": 1.0, "9.0": 2.0}


def test_dense_positions_across_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), F.col("id").alias("k"))
    ranked = dense_positions(df, "g", [F.col("k").desc()], "pos", partitions=7).collect()
    for r in ranked:
        members = sorted((x for x in range(5000) if x % 3 == r.g), reverse=True)
        assert members.index(r.k) == r.pos


def test_positions_outlive_what_executors_hold(spark):
    ranked = dense_positions(spark.range(100).select(F.lit(0).alias("g"), F.col("id").alias("k")), "g", [F.col("k")], "pos", partitions=3)
    for held in spark.sparkContext._jsc.getPersistentRDDs().values():
        held.unpersist(True)
    assert all(r.k == r.pos for r in ranked.collect())


PATHS = {"literal": {}, "broadcast": {"literal_values": 0}, "salted": {"literal_values": 0, "broadcast_values": 0}}


def test_every_lookup_path_gives_the_same_ranks(spark, small_dir):
    imps = read_impressions(spark, small_dir)
    d = D.fit_dictionary(training_rows(imps))
    stats = D.dictionary_stats(d)
    ranks = [c + "_rank" for c in D.CATEGORY_COLUMNS]
    wide = {p: sorted(map(tuple, D.rank_columns(imps, d, stats, **kw).select("imp_id", *ranks).collect()))
            for p, kw in PATHS.items()}
    assert wide["literal"] == wide["broadcast"] == wide["salted"]
    long_rows = D.category_values_long(imps, keep=["imp_id"])
    long = {p: sorted(map(tuple, D.rank_long(long_rows, d, stats, **kw).collect())) for p, kw in PATHS.items()}
    assert long["literal"] == long["broadcast"] == long["salted"]


def test_unseen_values_get_dictionary_size(spark, small_dir):
    imps = read_impressions(spark, small_dir)
    d = D.fit_dictionary(training_rows(imps))
    stats = D.dictionary_stats(d)
    probe = spark.createDataFrame([("never-seen-city",)], "city string")
    got = D.lookup_rank(probe, "city", F.col("city"), d, stats["city"], "r").first().r
    assert got == float(stats["city"].values)


def test_approx_cardinality_within_five_percent(spark, small_dir):
    from clickcast.plans.encoding import approx_category_cardinality, category_cardinality

    exact = {r.column_name: r.distinct_values for r in category_cardinality(spark, small_dir).collect()}
    approx = {r.column_name: r.approx_distinct for r in approx_category_cardinality(spark, small_dir).collect()}
    assert set(exact) == set(approx) == set(D.CATEGORY_COLUMNS)
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n


def test_large_dictionaries_read_only_the_columns_in_use(spark, small_dir):
    imps = read_impressions(spark, small_dir)
    d = D.fit_dictionary(training_rows(imps))
    ranked = D.rank_columns(imps, d, D.dictionary_stats(d), literal_values=0, broadcast_values=0)
    plan = ranked.select("imp_id", "user_id_rank")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "imp_id" in line and "ReadSchema" in line]
    assert scans and not any(c in line.split("ReadSchema")[1] for line in scans for c in ("interests", "size", "label"))


def test_value_that_is_frequent_only_when_encoding(spark):
    d = D.fit_dictionary(spark.createDataFrame([("a",), ("b",), ("b",)], "os string"), columns=["os"])
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, "new").otherwise("a").alias("os"), "id")
    got = D.lookup_rank(rows, "os", F.col("os"), d, D.dictionary_stats(d)["os"], "r", broadcast_values=0, literal_values=0)
    assert {(r.os, r.r): r["count"] for r in got.groupBy("os", "r").count().collect()} == {("new", 2.0): 2000, ("a", 1.0): 1000}


def _shuffles(plan):
    """(partitioning, width) of every shuffle in a physical plan."""
    found = [(plan.outputPartitioning().toString(), plan.output().size())] if plan.nodeName() == "Exchange" else []
    children = plan.children() if plan.nodeName() != "AdaptiveSparkPlan" else None
    below = [plan.executedPlan()] if children is None else [children.apply(i) for i in range(children.size())]
    return found + [s for child in below for s in _shuffles(child)]


def test_values_already_looked_up_are_not_shuffled_again(spark, small_dir):
    imps = read_impressions(spark, small_dir)
    d = D.fit_dictionary(imps)
    ranked = D.rank_columns(imps, d, D.dictionary_stats(d), literal_values=0, broadcast_values=0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with tables too large for it
    try:
        shuffles = _shuffles(ranked.select(*[f"{c}_rank" for c in D.CATEGORY_COLUMNS])._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # A key or a rank for every column, the rank of a hot value, the cold key, its salt and what spreads the rows.
    assert max(width for _, width in shuffles) <= len(D.CATEGORY_COLUMNS) + 4, shuffles
