"""Category encoding jobs: dictionaries, ranks, cardinalities, click rates and
feature vectors of impressions, and the encoding of incoming requests with
dictionaries fitted on the training split."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcast.functions import columns as C
from clickcast.functions.split import LOGISTIC, is_train
from clickcast.operators import dictionary as D
from clickcast.operators.features import explode_entries, with_entries
from clickcast.plans.interests import taxonomy_lookup
from clickcast.plans.model import FeatureEncoder
from clickcast.plans.preparation import click_stats, with_click_rate
from clickcast.sources.requests import parse_request_lines as parse_lines
from clickcast.sources.tables import read_impressions, read_request_lines


def training_rows(imps: DataFrame) -> DataFrame:
    """Rows on the training side of the logistic split (bucket < 80, seed 11)."""
    _, seed, cut = LOGISTIC
    return imps.where(is_train("imp_id", seed, cut))


def category_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared value of every category column with its count and rank."""
    return D.fit_dictionary(read_impressions(spark, tables_dir))


def index_categorical_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """imp_id, column_name and the row's rank in that column, for every category column."""
    imps = read_impressions(spark, tables_dir)
    dictionary = D.fit_dictionary(imps)
    stats = D.dictionary_stats(dictionary)
    long_rows = D.category_values_long(imps, keep=["imp_id"])
    return D.rank_long(long_rows, dictionary, stats).select("imp_id", "column_name", "rank")


def index_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """imp_id, harmonised os (null as '0') and its frequency rank."""
    imps = read_impressions(spark, tables_dir)
    dictionary = D.fit_dictionary(imps, columns=["os"])
    stats = D.dictionary_stats(dictionary)
    prepared = imps.select("imp_id", C.prepared_category("os").alias("os_norm"))
    ranked = D.lookup_rank(prepared, "os", F.col("os_norm"), dictionary, stats["os"], "os_index")
    return ranked.select("imp_id", "os_norm", "os_index")


def category_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct prepared values per category column."""
    counts = D.value_counts(read_impressions(spark, tables_dir))
    return counts.groupBy("column_name").agg(F.count("*").alias("distinct_values"))


def approx_category_cardinality(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct prepared values per column, in one pass.

    One sketch per column group: each task emits at most one partial sketch
    per column, so the shuffle stays tiny however large the table grows.
    """
    long_rows = D.category_values_long(read_impressions(spark, tables_dir))
    return long_rows.groupBy("column_name").agg(
        F.approx_count_distinct("value_text", rsd).cast("double").alias("approx_distinct")
    )


def click_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, labelled rows, clicks and click rate per category column and value."""
    long_rows = D.category_values_long(read_impressions(spark, tables_dir), keep=["label"])
    return with_click_rate(long_rows.groupBy("column_name", "value_text").agg(*click_stats()))


def _all_rows_encoding(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, FeatureEncoder]:
    imps = read_impressions(spark, tables_dir)
    return imps, FeatureEncoder.fit(imps, taxonomy_lookup(spark, tables_dir))


def featurize_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-zero feature entry: imp_id, position, value."""
    imps, encoder = _all_rows_encoding(spark, tables_dir)
    return explode_entries(encoder.encode(imps), ["imp_id"])


def assemble_feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """imp_id, vector width and the sparse entries (ascending positions, values)."""
    imps, encoder = _all_rows_encoding(spark, tables_dir)
    return with_entries(encoder.encode(imps)).select(
        "imp_id", F.lit(encoder.width).cast("int").alias("width"), "indices", "vals"
    )


def labeled_dense_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """imp_id, target and the dense feature array, as dense-vector trainers take it."""
    imps, encoder = _all_rows_encoding(spark, tables_dir)
    return encoder.transform(imps).select(
        "imp_id", C.label_index("label").alias("label"), vector_to_array("features").alias("features")
    )


def accepted_requests(spark: SparkSession, tables_dir: str, lookup=None) -> DataFrame:
    lookup = lookup or taxonomy_lookup(spark, tables_dir)
    accepted, _ = parse_lines(read_request_lines(spark, tables_dir), lookup)
    return accepted


def apply_category_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of accepted request lines under dictionaries fitted on training impressions."""
    lookup = taxonomy_lookup(spark, tables_dir)
    dictionary = D.fit_dictionary(training_rows(read_impressions(spark, tables_dir)))
    stats = D.dictionary_stats(dictionary)
    lines = D.category_values_long(accepted_requests(spark, tables_dir, lookup), keep=["source_file", "line_no"])
    return D.rank_long(lines, dictionary, stats).select("source_file", "line_no", "column_name", "rank")


def unseen_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column, the share of accepted request lines with a value absent from training."""
    lookup = taxonomy_lookup(spark, tables_dir)
    dictionary = D.fit_dictionary(training_rows(read_impressions(spark, tables_dir)))
    stats = D.dictionary_stats(dictionary)
    lines = D.category_values_long(accepted_requests(spark, tables_dir, lookup))
    ranked = D.rank_long(lines, dictionary, stats)
    sizes = F.create_map(*[x for c, s in sorted(stats.items()) for x in (F.lit(c), F.lit(float(s.values)))])
    unseen = F.col("rank") == F.element_at(sizes, F.col("column_name"))
    return ranked.groupBy("column_name").agg(
        F.count("*").alias("lines"), F.count(F.when(unseen, 1)).alias("unseen")
    ).withColumn("unseen_share", F.col("unseen") / F.col("lines"))


# Reference SQL (DuckDB, over views named after the tables) for the jobs above.
_TS_TEXT = (
    "regexp_replace(regexp_replace(strftime(timezone('UTC', coalesce(ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')),"
    " '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\\.$', '')"
)
_OS_NORM = "CASE WHEN contains(lower(os), 'windows') THEN 'windows' ELSE lower(os) END"
_PREP_CTE = f"""
base AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM impressions),
p AS (
  SELECT rid, imp_id, label, interests,
    coalesce(app_or_site, '0') AS app_or_site, CAST(coalesce(bid_floor, 0.0) AS VARCHAR) AS bid_floor,
    coalesce(city, '0') AS city, coalesce(exchange, '0') AS exchange, coalesce(media, '0') AS media,
    coalesce(network, '0') AS network, coalesce({_OS_NORM}, '0') AS os, coalesce(placement, '0') AS placement,
    coalesce(publisher, '0') AS publisher, {_TS_TEXT} AS ts, coalesce(user_id, '0') AS user_id
  FROM base
),
l AS (
  UNPIVOT p ON app_or_site, bid_floor, city, exchange, media, network, os, placement, publisher, ts, user_id
  INTO NAME column_name VALUE value_text
),
d AS (
  SELECT column_name, value_text, count(*) AS rows,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text) - 1 AS DOUBLE) AS rank
  FROM l GROUP BY column_name, value_text
)
"""

CATEGORY_DICTIONARY_SQL = f"WITH {_PREP_CTE} SELECT column_name, value_text, rows, rank FROM d"

INDEX_CATEGORICAL_COLUMNS_SQL = f"""
WITH {_PREP_CTE}
SELECT l.imp_id, l.column_name, d.rank FROM l JOIN d USING (column_name, value_text)
"""

INDEX_OS_SQL = f"""
WITH {_PREP_CTE}
SELECT l.imp_id, l.value_text AS os_norm, d.rank AS os_index
FROM l JOIN d USING (column_name, value_text) WHERE column_name = 'os'
"""

CATEGORY_CARDINALITY_SQL = f"""
WITH {_PREP_CTE} SELECT column_name, count(*) AS distinct_values FROM d GROUP BY column_name
"""

CLICK_RATE_BY_CATEGORY_SQL = f"""
WITH {_PREP_CTE}
SELECT column_name, value_text, count(*) AS rows, count(label) AS labelled,
       count(*) FILTER (WHERE label) AS clicks,
       CASE WHEN count(label) > 0 THEN (count(*) FILTER (WHERE label)) / count(label) END AS click_rate
FROM l GROUP BY column_name, value_text
"""

FEATURIZE_IMPRESSIONS_SQL = f"""
WITH {_PREP_CTE},
tax AS (SELECT DISTINCT code, lower(interest) AS label FROM interest_taxonomy),
vocab AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS idx FROM (SELECT DISTINCT label FROM tax)),
tok AS (SELECT rid, imp_id, unnest(string_split(interests, ',')) AS token FROM base WHERE interests IS NOT NULL),
tags AS (
  SELECT DISTINCT rid, imp_id, CASE WHEN starts_with(token, 'IAB') THEN tax.label ELSE lower(token) END AS tag
  FROM tok LEFT JOIN tax ON tax.code = tok.token
)
SELECT l.imp_id,
       CAST(list_position(['app_or_site', 'bid_floor', 'city', 'exchange', 'media', 'network', 'os',
                           'placement', 'publisher', 'ts', 'user_id'], l.column_name) - 1 AS INTEGER) AS position,
       d.rank AS value
FROM l JOIN d USING (column_name, value_text) WHERE d.rank <> 0
UNION ALL
SELECT tags.imp_id, CAST(11 + vocab.idx AS INTEGER) AS position, 1.0 AS value
FROM tags JOIN vocab ON vocab.label = tags.tag
"""
