"""Interest decoding against a small hand-made taxonomy (labels are invented)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickcast.operators.tags import with_tags
from clickcast.sources.taxonomy import TaxonomyLookup, taxonomy_conflicts, validated_taxonomy

TAXONOMY = [
    ("IAB1", "Africa"), ("IAB1-1", "Africa"), ("IAB2", "America"), ("IAB2-2", "U.S.Trade"),
    ("IAB3-3", "Ports,Rail,&Roads"), ("IAB4", "Europe"), ("IAB4", "Europe"),
]


@pytest.fixture(scope="module")
def taxonomy(spark):
    return spark.createDataFrame(TAXONOMY, "code string, interest string")


@pytest.fixture(scope="module", params=["small", "large"])
def lookup(request, spark, taxonomy):
    if request.param == "large":  # more codes, none of them used below, under labels that are already there
        more = spark.range(110_000).selectExpr("concat('IAB', 100 + id % 400, '-', id) as code", "'Africa' as interest")
        taxonomy = taxonomy.unionByName(more)
    return TaxonomyLookup(taxonomy)


CASES = [
    (None, None, []),
    ("", [""], []),
    ("IAB1,IAB1-1", ["africa"], ["africa"]),
    ("IAB4,Europe,Knitting", ["europe", "knitting"], ["europe"]),
    ("IAB2-2", ["u.s.trade"], ["u.s.trade"]),
    ("IAB3-3", ["ports,rail,&roads"], ["ports,rail,&roads"]),
    ("IAB1, IAB2,iab3,", ["africa", " iab2", "iab3", ""], ["africa"]),
    ("AMERICA,iab2", ["america", "iab2"], ["america"]),
]


def test_decoding_and_indicators(spark, lookup):
    rows = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "k int, interests string")
    got = with_tags(rows, lookup, tags="tags", indices="idx").orderBy("k").collect()
    vocab = sorted({label.lower() for _, label in TAXONOMY})
    for row, (_, tags, labels) in zip(got, CASES):
        assert row["tags"] == tags
        assert [vocab[i] for i in (row["idx"] or [])] == sorted(labels)


def test_unknown_code_fails_naming_it(spark, lookup):
    rows = spark.createDataFrame([("IAB1,IAB99",)], "interests string")
    with pytest.raises(Exception, match="IAB99"):
        with_tags(rows, lookup).collect()


def test_trailing_blank_code_is_unknown(spark, lookup):
    rows = spark.createDataFrame([("IAB4 ",)], "interests string")
    with pytest.raises(Exception, match="IAB4 "):
        with_tags(rows, lookup).collect()


def test_conflicting_code_fails(spark):
    bad = spark.createDataFrame([("IAB1", "Africa"), ("IAB1", "Asia")], "code string, interest string")
    with pytest.raises(Exception, match="IAB1"):
        validated_taxonomy(bad).collect()
    rows = taxonomy_conflicts(bad).collect()
    assert [(r.code, r.n_interests, r.interests) for r in rows] == [("IAB1", 2, ["Africa", "Asia"])]


def test_vocabulary_is_code_point_ordered(spark, taxonomy):
    vocab = TaxonomyLookup(taxonomy).vocabulary_table().orderBy("indicator_index").collect()
    labels = [r.interest_label for r in vocab]
    assert labels == sorted(labels) and len(labels) == 5
    assert all("." not in r.column_name for r in vocab)
    assert len({r.column_name for r in vocab}) == len(vocab)
    assert {r.interest_label: r.n_codes for r in vocab}["africa"] == 2


def test_decoding_plans_without_shuffle(spark, taxonomy):
    rows = spark.range(10).select(F.lit("IAB1,x").alias("interests"))
    plan = with_tags(rows, TaxonomyLookup(taxonomy), indices="idx")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
