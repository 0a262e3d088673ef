"""The interest taxonomy: validation, conflicts and the indicator vocabulary.

The taxonomy is a reference table of a few hundred codes that does not grow
with the impressions.  :class:`TaxonomyLookup` validates it (a code with two
labels is an error) and keeps it as constant maps inside the plan.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def _grouped_lookup(groups: dict[str, dict], value_type: str, group: Column, key: Column) -> Column:
    """The value of ``key`` within its ``group``, null if there is none.

    Spark searches a map from its first entry on, so two small maps are faster
    than a large one.  The maps are one JSON literal that the optimizer folds
    once, instead of an expression tree with a node per entry.
    """
    maps = F.from_json(F.lit(json.dumps(groups, ensure_ascii=False)), f"map<string,map<string,{value_type}>>")
    return F.try_element_at(F.try_element_at(maps, group), key)


def read_taxonomy_csv(spark: SparkSession, path: str) -> DataFrame:
    """The taxonomy from ';'-separated CSV whose header names ``Code`` and ``Interest`` in any order and case.

    Blanks around a value belong to it."""
    options = dict(header=True, sep=";", escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    rows = spark.read.csv(path, **options)
    named = {c.strip().lower(): c for c in rows.columns}
    missing = [c for c in ("code", "interest") if c not in named]
    if missing:
        raise ValueError(f"taxonomy file {path} has no column named {' or '.join(missing)}")
    return rows.select(*[F.col(f"`{named[c]}`").alias(c) for c in ("code", "interest")])


def validated_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """One row per distinct code: ``code``, ``interest`` and ``interest_lower``.

    Rows repeated verbatim count once.  A code mapped to two different labels
    makes the plan fail, naming the code.
    """
    grouped = taxonomy.groupBy("code").agg(
        F.count_distinct("interest").alias("_labels"),
        F.min("interest").alias("_interest"),
    )
    interest = F.when(
        F.col("_labels") > 1,
        F.raise_error(F.concat(F.lit("taxonomy code has conflicting labels: "), F.col("code"))),
    ).otherwise(F.col("_interest"))
    return grouped.select(
        "code",
        interest.cast("string").alias("interest"),
        F.lower(interest.cast("string")).alias("interest_lower"),
    )


def taxonomy_conflicts(taxonomy: DataFrame) -> DataFrame:
    """Codes that appear with two or more different labels, with those labels sorted."""
    return (
        taxonomy.groupBy("code")
        .agg(F.array_sort(F.collect_set("interest")).alias("interests"))
        .where(F.size("interests") > 1)
        .select("code", F.size("interests").cast("int").alias("n_interests"), "interests")
    )


def indicator_column_name(label: Column, index: Column) -> Column:
    """A distinct, dot-free column name for an indicator: index plus a slug of the label."""
    slug = F.regexp_replace(label, r"[^\p{L}\p{N}]+", "_")
    return F.concat(F.lit("interest_"), F.lpad(index.cast("string"), 4, "0"), F.lit("_"), slug)


class TaxonomyLookup:
    """A validated taxonomy, ready to decode interest tokens.

    ``codes`` maps each code to its lower-cased label and ``vocabulary`` lists
    the distinct lower-cased labels in code-point order; the indicator of a
    label sits at its index in that list.  Both are held on the driver at any
    size: the classifier keeps a weight per label there as well.
    """

    def __init__(self, taxonomy: DataFrame):
        self.table = validated_taxonomy(taxonomy)
        rows = self.table.select("code", "interest_lower").collect()
        self.codes: dict[str, str] = {r["code"]: r["interest_lower"] for r in rows}
        self.vocabulary: list[str] = sorted(set(self.codes.values()))

    def sized(self, df: DataFrame) -> DataFrame:
        """Mark a taxonomy-sized table for broadcast; the driver holds its rows already."""
        return F.broadcast(df)

    def label_of(self, code: Column) -> Column:
        """The lower-cased label of a code, null for an unknown one."""
        groups: dict[str, dict[str, str]] = {}
        for known, label in sorted(self.codes.items()):
            groups.setdefault(known.split("-")[0], {})[known] = label
        return _grouped_lookup(groups, "string", F.substring_index(code, "-", 1), code)

    def index_of(self, tag: Column) -> Column:
        """The indicator index of a lower-cased label, null for other text."""
        groups: dict[str, dict[str, int]] = {}
        for index, label in enumerate(self.vocabulary):
            groups.setdefault(label[:1], {})[label] = index
        return _grouped_lookup(groups, "int", F.substring(tag, 1, 1), tag)

    def vocabulary_table(self) -> DataFrame:
        """``interest_label``, ``n_codes``, ``indicator_index``, ``column_name``."""
        n_codes = Counter(self.codes.values())
        rows = [(label, n_codes[label], index) for index, label in enumerate(self.vocabulary)]
        labels = self.table.sparkSession.createDataFrame(rows, "interest_label string, n_codes int, indicator_index int")
        return labels.withColumn("column_name", indicator_column_name(F.col("interest_label"), F.col("indicator_index")))

    @property
    def width(self) -> int:
        return len(self.vocabulary)
