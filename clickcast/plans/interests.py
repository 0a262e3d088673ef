"""Interest jobs: taxonomy checks, vocabulary, token decoding and tag reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from clickcast.functions.columns import split_tokens
from clickcast.operators.features import N_RANKS, feature_layout as layout_of
from clickcast.operators.tags import looks_like_code, with_tags
from clickcast.plans.preparation import click_stats, with_click_rate
from clickcast.sources import taxonomy as tx
from clickcast.sources.requests import is_object, typed_field, with_variant
from clickcast.sources.tables import read_impressions, read_request_lines, read_taxonomy_table


def taxonomy_lookup(spark: SparkSession, tables_dir: str) -> tx.TaxonomyLookup:
    return tx.TaxonomyLookup(read_taxonomy_table(spark, tables_dir))


def load_interest_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per code with its label and lower-cased label; fails on a conflicting code."""
    return tx.validated_taxonomy(read_taxonomy_table(spark, tables_dir))


def taxonomy_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.taxonomy_conflicts(read_taxonomy_table(spark, tables_dir))


def taxonomy_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lower-cased labels with code counts, indicator index and column name."""
    return taxonomy_lookup(spark, tables_dir).vocabulary_table()


def feature_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = taxonomy_lookup(spark, tables_dir).vocabulary_table()
    return vocab.agg(F.count("*").cast("int").alias("n_indicators")).select(
        F.lit(N_RANKS).alias("n_ranks"), "n_indicators", (F.lit(N_RANKS) + F.col("n_indicators")).alias("width")
    )


def feature_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout_of(spark, taxonomy_lookup(spark, tables_dir))


def split_interest_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma-separated token, untrimmed, with its 0-based position."""
    imps = read_impressions(spark, tables_dir)
    return imps.select("imp_id", F.posexplode(split_tokens("interests")).alias("position", "token")).select(
        "imp_id", F.col("position").cast("int"), "token"
    )


def decode_interest_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token: codes as lower-cased labels, other tokens lower-cased."""
    imps = read_impressions(spark, tables_dir)
    decoded = with_tags(imps, taxonomy_lookup(spark, tables_dir), decoded="decoded", tags=None)
    return decoded.select("imp_id", F.posexplode("decoded").alias("position", "tag")).select(
        "imp_id", F.col("position").cast("int"), "tag"
    )


def distinct_interest_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct decoded tag of a row, in first-occurrence order."""
    imps = read_impressions(spark, tables_dir)
    tagged = with_tags(imps, taxonomy_lookup(spark, tables_dir), tags="tags")
    return tagged.select("imp_id", F.posexplode("tags").alias("position", "tag")).select(
        "imp_id", F.col("position").cast("int"), "tag"
    )


def _label_rows(spark: SparkSession, tables_dir: str, keep: list[str]) -> tuple[DataFrame, tx.TaxonomyLookup]:
    """One row per impression row and taxonomy label its tags contain."""
    lookup = taxonomy_lookup(spark, tables_dir)
    imps = read_impressions(spark, tables_dir)
    tagged = with_tags(imps, lookup, tags=None, indices="interest_idx")
    vocab = lookup.vocabulary_table().select(F.col("indicator_index").alias("_idx"), "interest_label")
    exploded = tagged.select(*keep, F.explode("interest_idx").alias("_idx"))
    return exploded.join(lookup.sized(vocab), "_idx").drop("_idx"), lookup


def interest_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """imp_id and each taxonomy label its decoded tags mention."""
    rows, _ = _label_rows(spark, tables_dir, ["imp_id"])
    return rows.select("imp_id", "interest_label")


def interest_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows carrying each distinct decoded tag, and whether it is an indicator."""
    lookup = taxonomy_lookup(spark, tables_dir)
    imps = read_impressions(spark, tables_dir)
    tags = with_tags(imps, lookup, tags="tags").select(F.explode("tags").alias("tag"))
    counts = tags.groupBy("tag").agg(F.count("*").alias("rows"))
    vocab = lookup.vocabulary_table().select(F.col("interest_label").alias("tag"), F.lit(True).alias("_known"))
    return counts.join(lookup.sized(vocab), "tag", "left").select(
        "tag", "rows", F.coalesce("_known", F.lit(False)).alias("is_indicator")
    )


def click_rate_by_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, labelled rows, clicks and click rate per taxonomy label, every label listed."""
    rows, lookup = _label_rows(spark, tables_dir, ["label"])
    stats = rows.groupBy("interest_label").agg(*click_stats())
    vocab = lookup.vocabulary_table().select("interest_label")
    joined = vocab.join(stats, "interest_label", "left").select(
        "interest_label", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "labelled", "clicks")]
    )
    return with_click_rate(joined)


def top_interest_tags(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` labels carried by the most rows, ties by label code point."""
    rows, _ = _label_rows(spark, tables_dir, [])
    counts = rows.groupBy("interest_label").agg(F.count("*").alias("rows"))
    best = counts.orderBy(F.col("rows").desc(), F.col("interest_label")).limit(top)
    order = Window.orderBy(F.col("rows").desc(), F.col("interest_label"))  # at most `top` rows
    return best.select(F.row_number().over(order).cast("int").alias("position"), "interest_label", "rows")


def unknown_interest_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that look like codes but are missing from the taxonomy, per source table."""
    lookup = taxonomy_lookup(spark, tables_dir)
    codes = lookup.sized(lookup.table.select(F.col("code").alias("token")))
    imps = read_impressions(spark, tables_dir).select(F.lit("impressions").alias("source_table"), "interests")
    lines = with_variant(read_request_lines(spark, tables_dir)).select(
        F.lit("request_lines").alias("source_table"),
        F.when(is_object(), typed_field("interests")).alias("interests"),
    )
    both = imps.unionByName(lines)
    tokens = both.select(
        "source_table", F.array_distinct(F.filter(split_tokens("interests"), looks_like_code)).alias("_t")
    ).select("source_table", F.explode("_t").alias("token"))
    unknown = tokens.join(codes, "token", "left_anti")
    return unknown.groupBy("source_table", "token").agg(F.count("*").alias("rows"))


# Reference SQL (DuckDB, over views named after the tables) for the jobs above.
_TAGS_CTE = """
tax AS (SELECT DISTINCT code, lower(interest) AS label FROM interest_taxonomy),
imp AS (SELECT row_number() OVER () AS rid, * FROM impressions WHERE interests IS NOT NULL),
tok AS (
  SELECT rid, imp_id, label AS row_label, unnest(string_split(interests, ',')) AS token,
         generate_subscripts(string_split(interests, ','), 1) - 1 AS position
  FROM imp
),
dec AS (
  SELECT tok.*, CASE WHEN starts_with(token, 'IAB') THEN tax.label ELSE lower(token) END AS tag
  FROM tok LEFT JOIN tax ON tax.code = tok.token
),
tags AS (
  SELECT rid, imp_id, row_label, tag, min(position) AS first_pos FROM dec GROUP BY rid, imp_id, row_label, tag
),
vocab AS (SELECT DISTINCT label FROM tax)
"""

SPLIT_INTEREST_TOKENS_SQL = """
WITH imp AS (SELECT * FROM impressions WHERE interests IS NOT NULL)
SELECT imp_id, CAST(generate_subscripts(string_split(interests, ','), 1) - 1 AS INTEGER) AS position,
       unnest(string_split(interests, ',')) AS token
FROM imp
"""

DECODE_INTEREST_TOKENS_SQL = f"""
WITH {_TAGS_CTE}
SELECT imp_id, CAST(position AS INTEGER) AS position, tag FROM dec
"""

DISTINCT_INTEREST_TAGS_SQL = f"""
WITH {_TAGS_CTE}
SELECT imp_id, CAST(row_number() OVER (PARTITION BY rid ORDER BY first_pos) - 1 AS INTEGER) AS position, tag
FROM tags
"""

INTEREST_INDICATORS_SQL = f"""
WITH {_TAGS_CTE}
SELECT imp_id, tag AS interest_label FROM tags WHERE tag IN (SELECT label FROM vocab)
"""

INTEREST_TAG_COUNTS_SQL = f"""
WITH {_TAGS_CTE}
SELECT tag, count(*) AS rows, tag IN (SELECT label FROM vocab) AS is_indicator FROM tags GROUP BY tag
"""

CLICK_RATE_BY_INTEREST_SQL = f"""
WITH {_TAGS_CTE}, per AS (
  SELECT tag, count(*) AS rows, count(row_label) AS labelled, count(*) FILTER (WHERE row_label) AS clicks
  FROM tags GROUP BY tag
)
SELECT v.label AS interest_label, coalesce(rows, 0) AS rows, coalesce(labelled, 0) AS labelled,
       coalesce(clicks, 0) AS clicks, CASE WHEN labelled > 0 THEN clicks / labelled END AS click_rate
FROM vocab v LEFT JOIN per ON per.tag = v.label
"""

TOP_INTEREST_TAGS_SQL = f"""
WITH {_TAGS_CTE}, per AS (
  SELECT tag AS interest_label, count(*) AS rows FROM tags WHERE tag IN (SELECT label FROM vocab) GROUP BY tag
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, interest_label) AS INTEGER) AS position, interest_label, rows
FROM per ORDER BY rows DESC, interest_label LIMIT 20
"""

LOAD_INTEREST_TAXONOMY_SQL = """
SELECT DISTINCT code, interest, lower(interest) AS interest_lower FROM interest_taxonomy
"""

TAXONOMY_CONFLICTS_SQL = """
SELECT code, CAST(count(DISTINCT interest) AS INTEGER) AS n_interests, list_sort(list(DISTINCT interest)) AS interests
FROM interest_taxonomy GROUP BY code HAVING count(DISTINCT interest) > 1
"""

FEATURE_WIDTH_SQL = """
SELECT 11 AS n_ranks, CAST(count(DISTINCT lower(interest)) AS INTEGER) AS n_indicators,
       CAST(11 + count(DISTINCT lower(interest)) AS INTEGER) AS width
FROM interest_taxonomy
"""
