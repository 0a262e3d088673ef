"""Feature vectors: category ranks first, then the columns taken as plain
numbers, then one 0/1 indicator per distinct lower-cased taxonomy interest in
code-point order.  :class:`FeatureColumns` names the columns.

Entries are built as (indices, vals) arrays with higher-order functions, and
the Spark ML vector with a binary ``CountVectorizerModel`` over the tags plus
one ``VectorAssembler``; both stay in the JVM and keep the vector sparse.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clickcast.operators.dictionary import ColumnStats, rank_columns
from clickcast.operators.tags import with_tags
from clickcast.schema import CATEGORY_COLUMNS, FeatureColumns
from clickcast.sources.taxonomy import TaxonomyLookup

N_RANKS = len(CATEGORY_COLUMNS)
RANK_SUFFIX = "_rank"
NUMBER_SUFFIX = "_number"
#: Columns that encoding adds; a log may well have one called ``tags`` itself.
TAGS = "_interest_tags"
INDICATORS = "_interest_indicators"
IMPRESSION_FEATURES = FeatureColumns()


def scalar_columns(columns: FeatureColumns = IMPRESSION_FEATURES) -> list[str]:
    """The encoded columns at the start of the vector: ranks, then numbers."""
    return [c + RANK_SUFFIX for c in columns.ranked] + [c + NUMBER_SUFFIX for c in columns.numeric]


def feature_layout(
    spark: SparkSession, lookup: TaxonomyLookup, columns: FeatureColumns = IMPRESSION_FEATURES
) -> DataFrame:
    """``position, feature, kind`` for every position of the vector."""
    named = [(c, "rank") for c in columns.ranked] + [(c, "number") for c in columns.numeric]
    ranks = spark.createDataFrame(
        [(i, c, kind) for i, (c, kind) in enumerate(named)], "position int, feature string, kind string"
    )
    indicators = lookup.vocabulary_table().select(
        (F.col("indicator_index") + F.lit(len(named))).cast("int").alias("position"),
        F.col("interest_label").alias("feature"),
        F.lit("indicator").alias("kind"),
    )
    return ranks.unionByName(indicators)


def encode(
    df: DataFrame,
    dictionary: DataFrame,
    stats: dict[str, ColumnStats],
    lookup: TaxonomyLookup,
    columns: FeatureColumns = IMPRESSION_FEATURES,
    broadcast_values: int | None = None,
) -> DataFrame:
    """Add the rank and number columns, ``TAGS`` (decoded, never null) and ``INDICATORS`` (their ascending positions)."""
    kw = {} if broadcast_values is None else {"broadcast_values": broadcast_values}
    ranked = rank_columns(df, dictionary, stats, columns.ranked, suffix=RANK_SUFFIX, **kw)
    numbers = {c + NUMBER_SUFFIX: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in columns.numeric}
    tagged = with_tags(
        ranked.withColumns(numbers) if numbers else ranked, lookup,
        interests=columns.tags, tags=TAGS, indices=INDICATORS, unknown=columns.unknown_codes,
    )
    return tagged.withColumn(TAGS, F.coalesce(TAGS, F.array().cast("array<string>"))).withColumn(
        INDICATORS, F.coalesce(INDICATORS, F.array().cast("array<int>"))
    )


def entries(scalars: list[str] | None = None, indicators: str = INDICATORS) -> Column:
    """Non-zero entries in ascending position: array of struct<p int, v double>.

    Rank entries are plain conditional structs (code-generated); only the
    indicator positions go through one ``transform``.
    """
    ranks = scalars or scalar_columns()
    rank_entries = F.array_compact(F.array(*[
        F.when(F.col(c) != F.lit(0.0), F.struct(F.lit(i).alias("p"), F.col(c).alias("v")))
        for i, c in enumerate(ranks)
    ]))
    indicator_entries = F.transform(
        indicators, lambda i: F.struct((i + F.lit(len(ranks))).alias("p"), F.lit(1.0).alias("v"))
    )
    return F.concat(rank_entries, indicator_entries)


def with_entries(df: DataFrame) -> DataFrame:
    """Add ``indices`` and ``vals``: positions and values of the non-zero entries."""
    tmp = df.withColumn("_entries", entries())
    return tmp.withColumn("indices", F.col("_entries.p")).withColumn("vals", F.col("_entries.v")).drop("_entries")


def explode_entries(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per non-zero entry: ``*keys, position, value``."""
    exploded = df.select(*keys, F.explode(entries()).alias("_e"))
    return exploded.select(*keys, F.col("_e.p").cast("int").alias("position"), F.col("_e.v").alias("value"))


def assemble_vector(
    df: DataFrame, lookup: TaxonomyLookup, columns: FeatureColumns = IMPRESSION_FEATURES, out: str = "features"
) -> DataFrame:
    """Add the Spark ML vector (sparse where that is smaller) from ranks, numbers and tags."""
    indicators = CountVectorizerModel.from_vocabulary(
        lookup.vocabulary, inputCol=TAGS, outputCol="_interest_vec", binary=True
    )
    assembler = VectorAssembler(inputCols=scalar_columns(columns) + ["_interest_vec"], outputCol=out)
    return assembler.transform(indicators.transform(df)).drop("_interest_vec")
