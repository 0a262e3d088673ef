"""Click rates of category values as features that don't give away a row's own label.

A training row takes its rates from the other folds, a test row from all
training rows.  Rates lean towards the overall click rate while a value is rare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clickcast.functions.columns import label_index
from clickcast.functions.split import LOGISTIC, bucket
from clickcast.operators.dictionary import BROADCAST_VALUES, category_values_long, dictionary_stats, find_columns
from clickcast.schema import CATEGORY_COLUMNS
from clickcast.session import require_absent, scratch_path
from clickcast.sources.tables import read_impressions

RATE_COLUMNS = [c for c in CATEGORY_COLUMNS if c not in ("bid_floor", "ts")]
FOLDS = 4
PRIOR_ROWS = 20


def _rate(rows: Column, clicks: Column, overall: Column) -> Column:
    return (clicks + PRIOR_ROWS * overall) / (rows + PRIOR_ROWS)


def fit_click_rates(training: DataFrame, fold: Column, target: Column, path: str, columns: list[str] = RATE_COLUMNS) -> None:
    """Write the click rate of every value to ``path``, which must not exist.

    A row per column and value: ``rows``, ``clicks`` and ``rates``, which has
    the rate without each fold and, last, the one over all rows.  The row with
    a null column has the overall rates.
    """
    require_absent(training.sparkSession, path, "folder of click rates")
    marked = training.withColumns({"_fold": fold, "_clicked": target.cast("long")})
    left_out = lambda of, f: F.sum(of) - F.sum(F.when(F.col("_fold") == f, F.col(of)).otherwise(0))
    # Without one fold each, then over all rows.
    sums = [F.array(*[left_out(of, f) for f in range(FOLDS)], F.sum(of)).alias(name) for of, name in (("_one", "n"), ("_clicked", "c"))]
    numbers = marked.withColumn("_one", F.lit(1)).agg(*sums).first()
    overall = [c / n if n else None for n, c in zip(numbers["n"] or [0] * (FOLDS + 1), numbers["c"] or [0] * (FOLDS + 1))]
    listed = F.array(*[F.lit(r).cast("double") for r in overall])
    counts = category_values_long(marked, ["_fold", "_clicked"], columns).withColumn("_one", F.lit(1)).groupBy("column_name", "value_text").agg(*sums)
    rates = F.transform(F.arrays_zip("n", "c", listed.alias("overall")), lambda s: _rate(s["n"], s["c"], s["overall"]))
    valued = counts.select("column_name", "value_text", F.element_at("n", -1).alias("rows"), F.element_at("c", -1).alias("clicks"), rates.alias("rates"))
    whole = training.sparkSession.createDataFrame([(None, None, None, None, overall)], "column_name string, value_text string, rows long, clicks long, rates array<double>")
    valued.unionByName(whole).write.parquet(path)


def with_click_rates(
    df: DataFrame, path: str, fold: Column | None = None, columns: list[str] = RATE_COLUMNS, broadcast_values: int = BROADCAST_VALUES
) -> DataFrame:
    """Add ``<column>_rate`` from the rates saved in ``path``.

    ``fold`` is null for rows that were not among the fitting rows; without it
    none was, as for requests to score.  A value never seen, or seen only in
    the row's own fold, gets the overall rate."""
    saved = df.sparkSession.read.parquet(path)
    overall = saved.where(F.col("column_name").isNull()).first()["rates"]
    values = saved.where(F.col("column_name").isNotNull()).withColumnRenamed("rates", "rank")
    slot = F.coalesce(fold, F.lit(FOLDS)) + 1 if fold is not None else F.lit(FOLDS + 1)
    found = find_columns(df, values, dictionary_stats(values), columns, broadcast_values, literal_values=0)
    unseen = F.array(*[F.lit(r).cast("double") for r in overall])
    rates = [F.coalesce(F.element_at(f"_found_{c}", slot), F.element_at(unseen, slot)).alias(f"{c}_rate") for c in columns]
    return found.select(*[F.col(f"`{c}`") for c in df.columns], *rates)


def out_of_fold_click_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine click rates per impression; the rates of all training rows are saved for scoring requests."""
    _, seed, cut = LOGISTIC
    imps, place, path = read_impressions(spark, tables_dir), bucket("imp_id", seed), scratch_path(spark, "click-rates")
    fit_click_rates(imps.where(place < cut), place % FOLDS, label_index("label"), path)
    rated = with_click_rates(imps, path, F.when(place < cut, place % FOLDS))
    return rated.select("imp_id", *[f"{c}_rate" for c in RATE_COLUMNS])


# Reference SQL (DuckDB, over a view named after the table) for the job above.
_TEXT = {"os": "CASE WHEN contains(lower(os), 'windows') THEN 'windows' ELSE lower(os) END"}
_RATES = ",\n".join(f"""
  (SELECT (count(*) FILTER (r.clicked) + 20 * b.p) / (count(*) + 20) FROM b r
   WHERE r.train AND r.{c} = b.{c} AND NOT (b.train AND r.fold = b.fold)) AS {c}_rate""" for c in RATE_COLUMNS)
OUT_OF_FOLD_CLICK_RATES_SQL = f"""
WITH b0 AS (
  SELECT imp_id, coalesce(label, false) AS clicked, CAST(concat('0x', md5('11:' || imp_id)[1:8]) AS BIGINT) % 100 AS bucket,
         {", ".join(f"coalesce({_TEXT.get(c, c)}, '0') AS {c}" for c in RATE_COLUMNS)}
  FROM impressions
), b1 AS (SELECT *, bucket < 80 AS train, bucket % 4 AS fold FROM b0),
b AS (SELECT *, (SELECT avg(CAST(r.clicked AS INT)) FROM b1 r WHERE r.train AND NOT (o.train AND r.fold = o.fold)) AS p FROM b1 o)
SELECT imp_id, {_RATES}
FROM b
"""
