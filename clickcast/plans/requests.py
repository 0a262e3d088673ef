"""Request-line jobs: accepted rows, quarantine and schema-drift reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcast.functions.columns import split_tokens
from clickcast.operators.tags import decode_tokens_expr, unknown_codes_expr
from clickcast.plans.interests import taxonomy_lookup
from clickcast.sources import requests as R
from clickcast.sources.tables import read_request_lines


def parse_request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted request lines with the declared fields, typed strictly."""
    accepted, _ = R.parse_request_lines(read_request_lines(spark, tables_dir), taxonomy_lookup(spark, tables_dir))
    return accepted


def quarantine_request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines, unchanged, with the reason: 'malformed' or 'unknown_code'."""
    _, rejected = R.parse_request_lines(read_request_lines(spark, tables_dir), taxonomy_lookup(spark, tables_dir))
    return rejected


def request_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.field_report(read_request_lines(spark, tables_dir))


def undeclared_request_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.undeclared_fields(read_request_lines(spark, tables_dir))


def decode_request_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest tags of every well-formed line, with unknown codes kept as text and without them.

    Both lists are null, and the count 0, where ``interests`` is absent, null or no text."""
    lookup = taxonomy_lookup(spark, tables_dir)
    lines = R.with_variant(read_request_lines(spark, tables_dir)).where(R.is_object())
    tokens = lines.select("source_file", "line_no", split_tokens(R.typed_field("interests")).alias("_tokens"))
    return tokens.select(
        "source_file", "line_no",
        F.array_distinct(decode_tokens_expr(F.col("_tokens"), lookup, "keep")).alias("tags_keep"),
        F.array_distinct(decode_tokens_expr(F.col("_tokens"), lookup, "drop")).alias("tags_drop"),
        F.when(F.col("_tokens").isNull(), 0).otherwise(F.size(unknown_codes_expr(F.col("_tokens"), lookup)))
        .cast("int").alias("unknown_codes"),
    )
