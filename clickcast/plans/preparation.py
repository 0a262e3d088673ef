"""Row-level preparation jobs over the impressions: cleaning, layout, ids,
splits and label summaries.  Each reads the tables folder it is given."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from clickcast.functions import columns as C
from clickcast.functions.split import SPLITS, bucket, side
from clickcast.schema import CATEGORY_COLUMNS, IMPRESSIONS
from clickcast.sources.tables import read_impressions, read_request_lines, read_taxonomy_table

_TYPES = {f.name: f.dataType for f in IMPRESSIONS.fields}


def normalize_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """imp_id, raw os and its harmonised form (lower-cased, Windows variants folded)."""
    imps = read_impressions(spark, tables_dir)
    return imps.select("imp_id", "os", C.normalize_os("os").alias("os_norm"))


def collapse_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """imp_id, raw os and os with any value containing 'windows' folded, case kept."""
    imps = read_impressions(spark, tables_dir)
    return imps.select("imp_id", "os", C.collapse_windows("os").alias("os_collapsed"))


def fill_null_scalars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category columns with nulls replaced by their type's zero ('0', 0.0, epoch)."""
    imps = read_impressions(spark, tables_dir)
    return imps.select("imp_id", *[C.fill_null_scalar(c, _TYPES[c]).alias(c) for c in CATEGORY_COLUMNS])


def fill_null_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """size and the interest tokens with null arrays replaced by []."""
    imps = read_impressions(spark, tables_dir)
    return imps.select(
        "imp_id",
        C.fill_null_array("size", _TYPES["size"]).alias("size"),
        C.fill_null_array(C.split_tokens("interests"), T.ArrayType(T.StringType())).alias("tokens"),
    )


def bool_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    imps = read_impressions(spark, tables_dir)
    return imps.select("imp_id", C.bool_to_int("label").alias("label_int"))


def format_size_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    imps = read_impressions(spark, tables_dir)
    return imps.select("imp_id", C.format_size_text("size").alias("size_text"))


def select_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row key and training target (true is always 1.0)."""
    imps = read_impressions(spark, tables_dir)
    return imps.select("imp_id", C.label_index("label").alias("label_index"))


def label_first(df: DataFrame, label: str = "label", drop: Sequence[str] = ()) -> DataFrame:
    """The label column first, the others in their order, without those named in ``drop``."""
    rest = [c for c in df.columns if c != label and c not in drop]
    return df.select(label, *rest)


def label_first_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_first(read_impressions(spark, tables_dir))


def with_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """A unique 64-bit id per row (not consecutive).  Take it right after a scan:
    the id follows the scan's partitioning, which a recomputation repeats."""
    return df.withColumn(name, F.monotonically_increasing_id())


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_row_ids(read_impressions(spark, tables_dir)).select("imp_id", "row_id")


def attach_predictions(rows: DataFrame, predictions: DataFrame, key: str = "row_id") -> DataFrame:
    """Inner equi-join of per-row predictions onto the rows they came from."""
    return rows.join(predictions, key, "inner")


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows held by each input table, nothing removed."""
    tables = {
        "impressions": read_impressions(spark, tables_dir),
        "request_lines": read_request_lines(spark, tables_dir),
        "interest_taxonomy": read_taxonomy_table(spark, tables_dir),
    }
    counts = [df.agg(F.count("*").alias("records")).select(F.lit(n).alias("table_name"), "records")
              for n, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of each row for the three trainers, from a hash of imp_id."""
    imps = read_impressions(spark, tables_dir)
    return imps.select("imp_id", *[side("imp_id", seed, cut).alias(f"split_{name}") for name, seed, cut in SPLITS])


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and clicks on each side of each split, in one aggregate."""
    imps = read_impressions(spark, tables_dir)
    aggs, rows = [], []
    for name, seed, cut in SPLITS:
        train = bucket("imp_id", seed) < cut
        for side_name, cond in (("train", train), ("test", ~train)):
            aggs += [F.count(F.when(cond, 1)).alias(f"{name}_{side_name}_rows"),
                     F.count(F.when(cond & F.col("label"), 1)).alias(f"{name}_{side_name}_clicks")]
            rows.append(F.struct(F.lit(name).alias("split_name"), F.lit(side_name).alias("side"),
                                 F.col(f"{name}_{side_name}_rows").alias("rows"),
                                 F.col(f"{name}_{side_name}_clicks").alias("clicks")))
    return imps.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label value (null included) and their share of all rows."""
    counts = read_impressions(spark, tables_dir).groupBy("label").agg(F.count("*").alias("rows"))
    everything = Window.partitionBy()  # at most three rows
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(everything))


def click_stats(label: str = "label") -> list:
    """rows, labelled and clicks aggregates for a click-rate report."""
    return [
        F.count("*").alias("rows"),
        F.count(label).alias("labelled"),
        F.count(F.when(F.col(label), 1)).alias("clicks"),
    ]


def with_click_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("click_rate", F.try_divide(F.col("clicks").cast("double"), F.col("labelled").cast("double")))


def click_rate_by_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    imps = read_impressions(spark, tables_dir)
    return with_click_rate(imps.groupBy(C.normalize_os("os").alias("os_norm")).agg(*click_stats()))



# Reference SQL (DuckDB, over views named after the tables) for the jobs above.
SPLIT_BUCKET_SQL = "CAST(concat('0x', substr(md5(concat('{seed}:', imp_id)), 1, 8)) AS BIGINT) % 100"

NORMALIZE_OS_SQL = """
SELECT imp_id, os, CASE WHEN contains(lower(os), 'windows') THEN 'windows' ELSE lower(os) END AS os_norm
FROM impressions
"""

COLLAPSE_WINDOWS_SQL = """
SELECT imp_id, os, CASE WHEN contains(os, 'windows') THEN 'windows' ELSE os END AS os_collapsed
FROM impressions
"""

FILL_NULL_SCALARS_SQL = """
SELECT imp_id, coalesce(app_or_site, '0') AS app_or_site, coalesce(bid_floor, 0.0) AS bid_floor,
       coalesce(city, '0') AS city, coalesce(exchange, '0') AS exchange, coalesce(media, '0') AS media,
       coalesce(network, '0') AS network, coalesce(os, '0') AS os, coalesce(placement, '0') AS placement,
       coalesce(publisher, '0') AS publisher, coalesce(ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ts,
       coalesce(user_id, '0') AS user_id
FROM impressions
"""

BOOL_TO_INT_SQL = """
SELECT imp_id, CAST(CASE WHEN label THEN 1 ELSE 0 END AS INTEGER) AS label_int FROM impressions
"""

FORMAT_SIZE_TEXT_SQL = """
SELECT imp_id,
       CASE WHEN size IS NOT NULL THEN
         '[' || coalesce(array_to_string(list_transform(size, lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ','), '') || ']'
       END AS size_text
FROM impressions
"""

SELECT_MODEL_INPUT_SQL = """
SELECT imp_id, CASE WHEN label THEN 1.0 ELSE 0.0 END AS label_index FROM impressions
"""

RECORD_COUNT_SQL = """
SELECT 'impressions' AS table_name, count(*) AS records FROM impressions
UNION ALL SELECT 'request_lines', count(*) FROM request_lines
UNION ALL SELECT 'interest_taxonomy', count(*) FROM interest_taxonomy
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT imp_id,
  CASE WHEN {SPLIT_BUCKET_SQL.format(seed=11)} < 80 THEN 'train' ELSE 'test' END AS split_logistic,
  CASE WHEN {SPLIT_BUCKET_SQL.format(seed=11)} < 70 THEN 'train' ELSE 'test' END AS split_lbfgs,
  CASE WHEN {SPLIT_BUCKET_SQL.format(seed=1234)} < 70 THEN 'train' ELSE 'test' END AS split_mlp
FROM impressions
"""

SPLIT_SIZES_SQL = f"""
WITH b AS (
  SELECT label, {SPLIT_BUCKET_SQL.format(seed=11)} AS b11, {SPLIT_BUCKET_SQL.format(seed=1234)} AS b1234
  FROM impressions
), sides AS (
  SELECT 'logistic' AS split_name, CASE WHEN b11 < 80 THEN 'train' ELSE 'test' END AS side, label FROM b
  UNION ALL SELECT 'lbfgs', CASE WHEN b11 < 70 THEN 'train' ELSE 'test' END, label FROM b
  UNION ALL SELECT 'mlp', CASE WHEN b1234 < 70 THEN 'train' ELSE 'test' END, label FROM b
)
SELECT split_name, side, count(*) AS rows, count(*) FILTER (WHERE label) AS clicks
FROM sides GROUP BY split_name, side
"""

LABEL_BALANCE_SQL = """
SELECT label, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM impressions GROUP BY label
"""

CLICK_RATE_BY_OS_SQL = """
SELECT CASE WHEN contains(lower(os), 'windows') THEN 'windows' ELSE lower(os) END AS os_norm,
       count(*) AS rows, count(label) AS labelled, count(*) FILTER (WHERE label) AS clicks,
       CASE WHEN count(label) > 0 THEN (count(*) FILTER (WHERE label)) / count(label) END AS click_rate
FROM impressions GROUP BY 1
"""
