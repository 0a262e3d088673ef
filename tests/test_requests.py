"""Strict request-line parsing.  All bodies below are made up for the tests."""

from __future__ import annotations

import pytest

from clickcast.sources import requests as R
from clickcast.sources.taxonomy import TaxonomyLookup

GOOD = '{"imp_id":"a","ts":"2026-03-08T02:00:20+02:00","bid_floor":1,"size":[320,50],"interests":"IAB1,x"}'
LINES = [
    (1, GOOD, None),
    (2, ' {"imp_id": "b"} \n', None),
    (3, '{"imp_id":"c"}}', "malformed"),
    (4, '[{"imp_id":"d"}]', "malformed"),
    (5, "{'imp_id':'e'}", "malformed"),
    (6, "", "malformed"),
    (7, '{"imp_id":"f"', "malformed"),
    (8, "<html>error</html>", "malformed"),
    (9, '{"imp_id":"g","bid_floor":NaN}', "malformed"),
    (10, '{"imp_id":"h","interests":"IAB1,IAB99"}', "unknown_code"),
    (11, '{"imp_id":"i","interests":" IAB99,iab99"}', None),
    (12, '{"imp_id":"j","bid_floor":"0.45","ts":"1741392000000","size":"320x50","os":7}', None),
    (13, '{"imp_id":"k","imp_id":"k2","size":[1,null]}', None),
    (14, '{"imp_id":"l"} x', "malformed"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame([("f", n, b) for n, b, _ in LINES], "source_file string, line_no bigint, body string")
    lookup = TaxonomyLookup(spark.createDataFrame([("IAB1", "Africa")], "code string, interest string"))
    accepted, rejected = R.parse_request_lines(lines, lookup)
    return {r.line_no: r for r in accepted.collect()}, {r.line_no: r.reason for r in rejected.collect()}


def test_every_line_is_accepted_or_rejected_once(parsed):
    accepted, rejected = parsed
    assert set(accepted) | set(rejected) == {n for n, _, _ in LINES}
    assert not set(accepted) & set(rejected)
    assert rejected == {n: reason for n, _, reason in LINES if reason}


def test_typed_fields(parsed):
    accepted, _ = parsed
    good = accepted[1]
    assert good.bid_floor == 1.0 and good.size == [320, 50]
    assert good.ts.isoformat().startswith("2026-03-08T00:00:20")
    wrong = accepted[12]
    assert wrong.bid_floor is None and wrong.ts is None and wrong.size is None and wrong.os is None
    assert accepted[13].imp_id == "k2" and accepted[13].size == [1, None]


def test_field_report_counts_add_up(spark):
    lines = spark.createDataFrame([("f", n, b) for n, b, _ in LINES], "source_file string, line_no bigint, body string")
    report = {r.field: r for r in R.field_report(lines).collect()}
    well_formed = sum(1 for _, _, reason in LINES if reason != "malformed")
    for r in report.values():
        assert r.valid + r.absent + r.nulls + r.wrong_type == well_formed
    assert report["bid_floor"].wrong_type == 1 and report["size"].wrong_type == 1
