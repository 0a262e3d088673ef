"""Category dictionaries: every prepared value of every category column with
its row count and frequency rank (0.0 for the commonest value, ties by
ascending value text), and the lookups that encode rows with them.

Fitting is one pass over the table: the category columns are unpivoted into
(column_name, value_text) pairs and counted with a map-side partial
aggregate, so a hot value costs one partial row per task.  Ranks come from
:func:`dense_positions`, never from a per-column window, because a column
such as ``ts`` has about as many values as rows.

Encoding looks each column up in its dictionary, choosing by the size the
dictionary is proven to have.  Up to ``literal_values`` entries it becomes a
constant map inside the plan (no join, no exchange).  Up to
``broadcast_values`` it is broadcast.  A larger one is split: its hot
values (each holding at least 1/``hot_slots`` of the fitting rows, so there
are at most ``hot_slots`` of them) are broadcast, and the remaining, cold
values are joined with a shuffle in which rows holding hot values are spread
by a salt instead of piling onto the partition of one key.  Rows are shuffled
once for each such column, with the keys still to be looked up and what is read of them later.  Values missing from the dictionary
get the reserved rank ``n``, the dictionary's size.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from clickcast.functions.columns import category_value_texts
from clickcast.operators.ranking import dense_positions
from clickcast.schema import CATEGORY_COLUMNS

LITERAL_VALUES = 512  # a map literal is searched linearly, so keep it short
BROADCAST_VALUES = 1_000_000
HOT_SLOTS = 10_000
SALT_BUCKETS = 1024


def _types(df: DataFrame, columns) -> dict:
    return {c: df.schema[c].dataType for c in columns}


def category_values_long(df: DataFrame, keep: list[str] = (), columns=CATEGORY_COLUMNS) -> DataFrame:
    """Unpivot prepared category values: ``*keep, column_name, value_text``."""
    wide = df.select(*keep, *category_value_texts(columns, _types(df, columns)))
    return wide.unpivot(list(keep), list(columns), "column_name", "value_text")


def value_counts(df: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """``column_name, value_text, rows`` over all rows of ``df``."""
    return category_values_long(df, columns=columns).groupBy("column_name", "value_text").agg(
        F.count("*").alias("rows")
    )


def fit_dictionary(df: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """``column_name, value_text, rows, rank`` with ranks 0.0, 1.0, ... per column."""
    counts = value_counts(df, columns)
    ranked = dense_positions(counts, "column_name", [F.col("rows").desc(), F.col("value_text")], "rank")
    return ranked.select("column_name", "value_text", "rows", F.col("rank").cast("double").alias("rank"))


@dataclass(frozen=True)
class ColumnStats:
    """Per column: number of dictionary values and of fitting rows."""

    values: int
    rows: int

    @property
    def hot_min(self) -> int:
        return max(1, -(-self.rows // HOT_SLOTS))


def dictionary_stats(dictionary: DataFrame) -> dict[str, ColumnStats]:
    """A bounded summary (one row per category column) brought to the driver."""
    rows = dictionary.groupBy("column_name").agg(F.count("*").alias("v"), F.sum("rows").alias("r")).collect()
    return {r["column_name"]: ColumnStats(int(r["v"]), int(r["r"])) for r in rows}


def literal_maps(dictionary: DataFrame, stats: dict[str, ColumnStats], limit: int) -> dict[str, Column]:
    """Constant ``value_text -> rank`` maps for the columns with at most ``limit`` values.

    Only dictionaries whose size was checked are brought to the driver.
    """
    small = sorted(c for c, s in stats.items() if s.values <= limit)
    if not small:
        return {}
    found: dict[str, dict[str, float]] = {c: {} for c in small}
    for r in dictionary.where(F.col("column_name").isin(*small)).select("column_name", "value_text", "rank").collect():
        found[r["column_name"]][r["value_text"]] = r["rank"]
    return {c: F.from_json(F.lit(json.dumps(m, ensure_ascii=False)), "map<string,double>") for c, m in found.items()}


def _broadcast_columns(columns: list[str], stats: dict[str, ColumnStats], limit: int) -> set[str]:
    """The columns whose dictionaries have at most ``limit`` values together, smallest first."""
    found, sent = set(), 0
    for name in sorted(columns, key=lambda c: stats[c].values if c in stats else 0):
        sent += stats[name].values if name in stats else 0
        if sent <= limit:
            found.add(name)
    return found


def _salted_lookup(df: DataFrame, key: Column, hot: DataFrame, cold: DataFrame, out: str, spread: list[str] | None = None) -> DataFrame:
    """Left-join a key with a dictionary split into broadcast hot values and
    shuffled cold values; rows matched by a hot value are spread by a salt.

    The salt is a hash of the columns ``spread`` (all, if not given), which
    should tell most rows apart.  A key that is frequent in ``df`` but not
    among the hot values is split by Spark's adaptive skew join."""
    hot_b = F.broadcast(hot.select(F.col("value_text").alias("_hot_key"), F.col("rank").alias("_hot_rank")))
    step = df.withColumn("_key", key).join(hot_b, F.col("_key") == F.col("_hot_key"), "left").drop("_hot_key")
    is_hot = F.col("_hot_rank").isNotNull()
    step = step.withColumn("_cold_key", F.when(~is_hot, F.col("_key"))).withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in spread or df.columns]), F.lit(SALT_BUCKETS))).otherwise(0)
    )
    cold_s = cold.select(
        F.col("value_text").alias("_cold_value"), F.col("rank").alias("_cold_rank"), F.lit(0).alias("_cold_salt")
    )
    joined = step.join(
        cold_s,
        (F.col("_cold_key") == F.col("_cold_value")) & (F.col("_salt") == F.col("_cold_salt")),
        "left",
    )
    return joined.withColumn(out, F.coalesce("_hot_rank", "_cold_rank")).drop(
        "_key", "_hot_rank", "_cold_key", "_salt", "_cold_value", "_cold_rank", "_cold_salt"
    )


def lookup_rank(
    df: DataFrame,
    column: str,
    key: Column,
    dictionary: DataFrame,
    stats: ColumnStats,
    out: str,
    broadcast_values: int = BROADCAST_VALUES,
    literal_values: int = LITERAL_VALUES,
) -> DataFrame:
    """Add ``out``: the rank of ``key`` in ``column``'s dictionary, or its size if unseen."""
    entries = dictionary.where(F.col("column_name") == F.lit(column))
    maps = literal_maps(dictionary, {column: stats}, literal_values)
    if maps:
        out_df = df.withColumn(out, F.try_element_at(maps[column], key))
    elif stats.values <= broadcast_values:
        small = F.broadcast(entries.select(F.col("value_text").alias("_dict_key"), F.col("rank").alias("_dict_rank")))
        out_df = df.withColumn("_key", key).join(small, F.col("_key") == F.col("_dict_key"), "left")
        out_df = out_df.withColumn(out, F.col("_dict_rank")).drop("_key", "_dict_key", "_dict_rank")
    else:
        hot = entries.where(F.col("rows") >= F.lit(stats.hot_min))
        cold = entries.where(F.col("rows") < F.lit(stats.hot_min))
        out_df = _salted_lookup(df, key, hot, cold, out)
    return out_df.withColumn(out, F.coalesce(F.col(out), F.lit(float(stats.values))))


def rank_columns(
    df: DataFrame,
    dictionary: DataFrame,
    stats: dict[str, ColumnStats],
    columns=CATEGORY_COLUMNS,
    suffix: str = "_rank",
    broadcast_values: int = BROADCAST_VALUES,
    literal_values: int = LITERAL_VALUES,
) -> DataFrame:
    """Add ``<column><suffix>`` for every category column."""
    found = find_columns(df, dictionary, stats, columns, broadcast_values, literal_values)
    ranks = [
        F.coalesce(F.col(f"_found_{name}"), F.lit(float(stats.get(name, ColumnStats(0, 0)).values))).alias(name + suffix)
        for name in columns
    ]
    return found.select(*[F.col(f"`{c}`") for c in df.columns], *ranks)


def find_columns(
    df: DataFrame,
    dictionary: DataFrame,
    stats: dict[str, ColumnStats],
    columns=CATEGORY_COLUMNS,
    broadcast_values: int = BROADCAST_VALUES,
    literal_values: int = LITERAL_VALUES,
) -> DataFrame:
    """Add ``_found_<column>``: what ``rank`` says for each column's value, null if it was never seen.

    With ``literal_values=0``, ``rank`` may have any type.  The keys are computed in one projection and the ranks selected in another,
    so the plan grows by at most one join per column that is too large for a
    constant map.  All dictionaries that are broadcast have at most
    ``broadcast_values`` values together; the smallest come first.
    """
    maps = literal_maps(dictionary, {c: stats[c] for c in columns if c in stats}, literal_values)
    shared = _broadcast_columns([c for c in columns if c not in maps], stats, broadcast_values)
    large = [c for c in columns if c not in maps and c not in shared]
    texts = category_value_texts(columns, _types(df, columns))
    keyed = df.select("*", *[text.alias(f"_key_{name}") for name, text in zip(columns, texts)])
    if large:  # one number tells the rows apart, so that the texts already looked up need not be shuffled
        keyed = keyed.withColumn("_spread", F.xxhash64(*[f"_key_{c}" for c in columns]))
    for name in columns:
        if name in maps:
            keyed = keyed.withColumn(f"_found_{name}", F.try_element_at(maps[name], F.col(f"_key_{name}")))
        elif name in shared:
            small = F.broadcast(dictionary.where(F.col("column_name") == F.lit(name)).select(
                F.col("value_text").alias(f"_value_{name}"), F.col("rank").alias(f"_found_{name}")
            ))
            keyed = keyed.join(small, F.col(f"_key_{name}") == F.col(f"_value_{name}"), "left")
    for name in large:
        entries = dictionary.where(F.col("column_name") == F.lit(name))
        hot_min = F.lit(stats[name].hot_min)
        hot, cold = entries.where(F.col("rows") >= hot_min), entries.where(F.col("rows") < hot_min)
        keyed = _salted_lookup(keyed, F.col(f"_key_{name}"), hot, cold, f"_found_{name}", ["_spread"])
    return keyed.select(*[F.col(f"`{c}`") for c in df.columns], *[f"_found_{name}" for name in columns])


def rank_long(
    long_df: DataFrame,
    dictionary: DataFrame,
    stats: dict[str, ColumnStats],
    out: str = "rank",
    broadcast_values: int = BROADCAST_VALUES,
    literal_values: int = LITERAL_VALUES,
) -> DataFrame:
    """Rank unpivoted ``column_name, value_text`` rows; unseen values get the column's size."""
    sizes = F.create_map(*[x for c, s in sorted(stats.items()) for x in (F.lit(c), F.lit(float(s.values)))])
    maps = literal_maps(dictionary, stats, literal_values)
    if len(maps) == len(stats):
        nested = F.create_map(*[x for c in sorted(maps) for x in (F.lit(c), maps[c])])
        joined = long_df.withColumn(
            out, F.try_element_at(F.try_element_at(nested, F.col("column_name")), F.col("value_text"))
        )
        return joined.withColumn(out, F.coalesce(F.col(out), F.element_at(sizes, F.col("column_name"))))
    shared = _broadcast_columns(list(stats), stats, broadcast_values)
    large = [c for c in stats if c not in shared]
    small = F.broadcast(dictionary.where(~F.col("column_name").isin(*large)).select(
        F.col("column_name").alias("_dc"), F.col("value_text").alias("_dv"), F.col("rank").alias("_dr")
    ))
    joined = long_df.where(~F.col("column_name").isin(*large)).join(
        small, (F.col("column_name") == F.col("_dc")) & (F.col("value_text") == F.col("_dv")), "left"
    ).withColumn(out, F.col("_dr")).drop("_dc", "_dv", "_dr")
    if large:  # only the values of these columns are shuffled
        hot_min = F.create_map(*[x for c in large for x in (F.lit(c), F.lit(stats[c].hot_min))])
        entries = dictionary.where(F.col("column_name").isin(*large))
        is_hot = F.col("rows") >= F.element_at(hot_min, F.col("column_name"))
        keyed = entries.withColumn("value_text", F.concat_ws("\u0000", "column_name", "value_text"))
        joined = joined.unionByName(_salted_lookup(
            long_df.where(F.col("column_name").isin(*large)), F.concat_ws("\u0000", "column_name", "value_text"),
            keyed.where(is_hot), keyed.where(~is_hot), out,
        ))
    return joined.withColumn(out, F.coalesce(F.col(out), F.element_at(sizes, F.col("column_name"))))
