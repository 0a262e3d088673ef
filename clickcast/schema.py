"""Declared schemas and the column roles shared by every job."""

from dataclasses import dataclass

from pyspark.sql import types as T

# Category columns, in feature-vector order (ranks occupy positions 0..10).
CATEGORY_COLUMNS = [
    "app_or_site", "bid_floor", "city", "exchange", "media", "network",
    "os", "placement", "publisher", "ts", "user_id",
]

# Impression columns in table order.
IMPRESSION_COLUMNS = [
    "imp_id", "ts", "app_or_site", "bid_floor", "city", "exchange", "media",
    "network", "os", "placement", "publisher", "user_id", "interests", "size", "label",
]

IMPRESSIONS = T.StructType([
    T.StructField("imp_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("app_or_site", T.StringType()),
    T.StructField("bid_floor", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("media", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("placement", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("interests", T.StringType()),
    T.StructField("size", T.ArrayType(T.LongType())),
    T.StructField("label", T.BooleanType()),
])

# A bid request carries the impression fields except the label.
REQUEST_FIELDS = [f for f in IMPRESSIONS.fields if f.name != "label"]
REQUEST = T.StructType(REQUEST_FIELDS)
REQUEST_FIELD_NAMES = [f.name for f in REQUEST_FIELDS]

REQUEST_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("body", T.StringType()),
])

TAXONOMY = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("interest", T.StringType()),
])


@dataclass(frozen=True)
class FeatureColumns:
    """Which columns of a log the click model reads, and how it reads them.

    ``ranked`` columns become frequency ranks, ``numeric`` ones go in as plain
    numbers (null and NaN as 0.0), and ``tags`` holds comma-separated interests.
    ``unknown_codes`` says what an interest code missing from the taxonomy
    does: ``fail``, ``keep`` (as free text) or ``drop``.
    """

    key: str = "imp_id"
    target: str = "label"
    tags: str = "interests"
    ranked: tuple[str, ...] = tuple(CATEGORY_COLUMNS)
    numeric: tuple[str, ...] = ()
    unknown_codes: str = "fail"

    @property
    def inputs(self) -> list[str]:
        """The key and every column that features come from."""
        return list(dict.fromkeys([self.key, *self.ranked, *self.numeric, self.tags]))

    def require(self, available: list[str]) -> None:
        """Fail when a named column is missing."""
        missing = [c for c in [*self.inputs, self.target] if c not in available]
        if missing:
            raise ValueError(f"columns named for the model but missing from the data: {', '.join(missing)}")
