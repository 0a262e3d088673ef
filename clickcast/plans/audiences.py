"""Who was reached and what they care about: users per publisher over any days,
clicks by interest group with subtotals, and interests that occur together."""

from __future__ import annotations

from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, functions as F

from clickcast.functions.columns import split_tokens, utc_day
from clickcast.operators.tags import looks_like_code, with_tags
from clickcast.plans.history import NO_DEVICE
from clickcast.plans.interests import taxonomy_lookup
from clickcast.plans.preparation import click_stats, with_click_rate
from clickcast.session import require_absent, scratch_path
from clickcast.sources.tables import read_impressions
from clickcast.sources.taxonomy import TaxonomyLookup

SKETCH_BITS = 14  # a standard error below 1 %, in at most 16 kB


def save_daily_users(imps: DataFrame, path: str, sketch_bits: int = SKETCH_BITS) -> None:
    """Write a sketch of the users of every publisher and UTC day to ``path``, which must not exist."""
    require_absent(imps.sparkSession, path, "folder of daily users")
    user = F.when(F.col("user_id") != NO_DEVICE, F.col("user_id"))
    daily = imps.select("publisher", utc_day("ts").alias("day"), user.alias("user"))
    daily.groupBy("publisher", "day").agg(F.hll_sketch_agg("user", sketch_bits).alias("users")).write.parquet(path)


def users_reached(daily: DataFrame, first: date, last: date) -> DataFrame:
    """``publisher, users``: estimated users from ``first`` to ``last``, each counted once, from saved sketches alone."""
    days = daily.where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.groupBy("publisher").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users"))


def publisher_reach(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Users of every publisher and day, and of the week that ends with it."""
    path = scratch_path(spark, "daily-users")
    save_daily_users(read_impressions(spark, tables_dir), path)
    daily = spark.read.parquet(path)
    # Every sketch counts for its own day and those after it, as far as the publisher has them.
    ahead = daily.select("publisher", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "users", (F.col("day")).alias("of"))
    week = ahead.groupBy("publisher", "day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users_week"),
        F.max(F.when(F.col("day") == F.col("of"), F.hll_sketch_estimate("users"))).cast("double").alias("users_day"),
    )
    return week.where(F.col("users_day").isNotNull()).select("publisher", "day", "users_day", "users_week")


def click_report_with_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks by interest group, placement and day, and every subtotal, in one aggregate."""
    return click_report(read_impressions(spark, tables_dir), taxonomy_lookup(spark, tables_dir))


def click_report(imps: DataFrame, lookup: TaxonomyLookup) -> DataFrame:
    """See :func:`click_report_with_subtotals`.  An impression counts once in each of its
    groups and once in each total, because it also comes as a row of its own without a group."""
    once = imps.select("imp_id", "interests", "placement", "ts", "label").dropDuplicates(["imp_id"])
    codes = F.filter(split_tokens("interests"), lambda t: looks_like_code(t) & lookup.label_of(t).isNotNull())
    groups = F.array_distinct(F.transform(codes, lambda t: F.substring_index(t, "-", 1)))
    groups = F.when(F.size(groups) > 0, groups).otherwise(F.array(F.lit(None).cast("string")))
    member = F.concat(F.array(F.struct(F.lit(False).alias("by_group"), F.lit(None).cast("string").alias("interest_group"))),
                      F.transform(groups, lambda g: F.struct(F.lit(True).alias("by_group"), g.alias("interest_group"))))
    rows = once.select(F.explode(member).alias("m"), "placement", utc_day("ts").alias("day"), "label").select("m.*", "placement", "day", "label")
    group = [F.col("by_group"), F.col("interest_group")]
    sets = [[*group, *map(F.col, more)] for more in (["placement", "day"], ["placement"], ["day"], [])]
    report = rows.groupingSets(sets, *group, "placement", "day").agg(
        (F.grouping("placement") == 0).alias("by_placement"), (F.grouping("day") == 0).alias("by_day"), *click_stats()
    )
    names = F.broadcast(lookup.table.select(F.col("code").alias("interest_group"), F.col("interest").alias("group_interest")))  # a few hundred
    return with_click_rate(report.join(names, "interest_group", "left")).select(
        "by_group", "by_placement", "by_day", "interest_group", "placement", "day", "group_interest",
        F.col("rows").alias("impressions"), "labelled", "clicks", "click_rate",
    )


# Reference SQL (DuckDB, over views named after the tables) for the report above.
_COUNTS = """count(*) AS impressions, count(label) AS labelled, count(*) FILTER (label) AS clicks,
       count(*) FILTER (label) / nullif(count(label), 0) AS click_rate"""
CLICK_REPORT_WITH_SUBTOTALS_SQL = f"""
WITH once AS (
  SELECT DISTINCT imp_id, interests, placement, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, label FROM impressions
), tokens AS (SELECT imp_id, unnest(string_split(interests, ',')) AS token FROM once),
grouped AS (
  SELECT DISTINCT imp_id, split_part(token, '-', 1) AS interest_group
  FROM tokens WHERE starts_with(token, 'IAB') AND token IN (SELECT code FROM interest_taxonomy)
), members AS (SELECT once.*, interest_group FROM once LEFT JOIN grouped USING (imp_id)),
report AS (
  SELECT true AS by_group, GROUPING(placement) = 0 AS by_placement, GROUPING(day) = 0 AS by_day, interest_group, placement, day, {_COUNTS}
  FROM members GROUP BY GROUPING SETS ((interest_group, placement, day), (interest_group, placement), (interest_group, day), (interest_group))
  UNION ALL
  SELECT false, GROUPING(placement) = 0, GROUPING(day) = 0, NULL, placement, day, {_COUNTS}
  FROM once GROUP BY GROUPING SETS ((placement, day), (placement), (day), ())
)
SELECT by_group, by_placement, by_day, interest_group, placement, day, t.interest AS group_interest, impressions, labelled, clicks, click_rate
FROM report LEFT JOIN (SELECT DISTINCT code, interest FROM interest_taxonomy) t ON t.code = interest_group
"""


def frequent_together(rows: DataFrame, items: str, label: str, percent: int) -> DataFrame:
    """Sets of two or more ``items`` that ``percent`` of all rows hold: ``items, rows, labelled, clicks``.

    ``items`` is an array without repeats.  A frequent-pattern tree finds the
    sets.  Rows are then reduced to their frequent items and counted by these,
    so that each different combination is compared with the sets once.
    """
    total = rows.count()
    least = max(-(-total * percent // 100), 1)
    # Between two whole numbers of rows, so that rounding can't move the limit.
    mined = FPGrowth(itemsCol=items, minSupport=min((least - 0.5) / max(total, 1), 1.0)).fit(rows.select(items)).freqItemsets
    sets = mined.where(F.size("items") > 1).select(F.array_sort("items").alias("wanted")).withColumn("item", F.col("wanted")[0])
    single = [r["item"] for r in mined.where(F.size("items") == 1).select(F.col("items")[0].alias("item")).collect()]  # at most 100 / percent times the items of a row
    frequent = F.array(*map(F.lit, single)).cast("array<string>")
    patterns = rows.select(F.array_sort(F.array_intersect(items, frequent)).alias("held"), label).where(F.size("held") > 1)
    patterns = patterns.groupBy("held").agg(*click_stats(label))
    held = patterns.select("*", F.explode("held").alias("item")).join(sets, "item").where(F.size(F.array_except("wanted", "held")) == 0)
    return held.groupBy(F.col("wanted").alias("items")).agg(*[F.sum(c).alias(c) for c in ("rows", "labelled", "clicks")])


def interests_together(spark: SparkSession, tables_dir: str, percent: int = 1) -> DataFrame:
    """Sets of taxonomy interests that at least ``percent`` of all impressions carry, with their click rates."""
    lookup = taxonomy_lookup(spark, tables_dir)
    tagged = with_tags(read_impressions(spark, tables_dir).select("interests", "label"), lookup, tags="tags")
    known = F.filter(F.coalesce("tags", F.array().cast("array<string>")), lambda t: lookup.index_of(t).isNotNull())
    found = frequent_together(tagged.select(known.alias("items"), "label"), "items", "label", percent)
    return with_click_rate(found.withColumnRenamed("items", "interests"))
