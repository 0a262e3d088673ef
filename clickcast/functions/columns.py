"""Column-level cleaning and formatting, all as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from clickcast.schema import CATEGORY_COLUMNS, IMPRESSIONS

WINDOWS = "windows"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_windows(c) -> Column:
    """'windows' when the value contains the lower-case text 'windows' (case-sensitive)."""
    c = _col(c)
    return F.when(c.contains(WINDOWS), F.lit(WINDOWS)).otherwise(c)


def normalize_os(c) -> Column:
    """Lower-case (Unicode, untrimmed), then fold every Windows variant into 'windows'."""
    return collapse_windows(F.lower(_col(c)))


def type_zero(dtype: T.DataType) -> Column:
    """The zero a null of this type is replaced by before encoding."""
    if isinstance(dtype, T.StringType):
        return F.lit("0")
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_seconds(F.lit(0))
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def fill_null_scalar(c, dtype: T.DataType) -> Column:
    return F.coalesce(_col(c), type_zero(dtype))


def fill_null_array(c, dtype: T.ArrayType) -> Column:
    return F.coalesce(_col(c), F.array().cast(dtype))


def bool_to_int(c) -> Column:
    """1 for true; 0 for false and for null."""
    return F.when(_col(c), F.lit(1)).otherwise(F.lit(0))


def label_index(c) -> Column:
    """Training target: 1.0 for a click, 0.0 for no click or no label."""
    return F.when(_col(c), F.lit(1.0)).otherwise(F.lit(0.0))


def prediction_to_bool(c) -> Column:
    """False exactly when the predicted class equals 0.0; true otherwise, null and NaN included."""
    c = _col(c)
    return F.when(c == F.lit(0.0), F.lit(False)).otherwise(F.lit(True))


def format_size_text(c) -> Column:
    """'[w,h]' with no blanks; a null element reads 'null'; a null array stays null."""
    c = _col(c)
    return F.when(
        c.isNotNull(),
        F.concat(F.lit("["), F.array_join(c.cast("array<string>"), ",", "null"), F.lit("]")),
    )


def split_tokens(c) -> Column:
    """Split at every comma, keeping empty and untrimmed tokens; null stays null."""
    return F.split(_col(c), ",", -1)


def utc_text(c) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss[.f]' in UTC, trailing fraction zeros dropped."""
    seconds = (F.unix_micros(_col(c)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return (F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)).cast("string")


def utc_day(c) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    micros, day = F.unix_micros(_col(c)), F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


_CATEGORY_TYPES = {f.name: f.dataType for f in IMPRESSIONS.fields if f.name in CATEGORY_COLUMNS}


def category_type(name: str) -> T.DataType:
    return _CATEGORY_TYPES[name]


def prepared_category(name: str, source=None, dtype: T.DataType | None = None) -> Column:
    """A category column as the encoders see it: os harmonised, then nulls set to zero."""
    c = _col(source if source is not None else name)
    if name == "os":
        c = normalize_os(c)
    return fill_null_scalar(c, dtype or category_type(name))


def category_text(name: str, prepared: Column, dtype: T.DataType | None = None) -> Column:
    """The dictionary text of a prepared value: strings as they are, doubles as their
    shortest decimal, timestamps as UTC text (which sorts chronologically)."""
    dtype = dtype or category_type(name)
    if isinstance(dtype, T.TimestampType):
        return utc_text(prepared)
    if isinstance(dtype, T.StringType):
        return prepared
    return prepared.cast("string")


def category_value_texts(columns=CATEGORY_COLUMNS, types: dict[str, T.DataType] | None = None) -> list[Column]:
    """One prepared-value text column per category column, named after it.

    ``types`` gives the types of columns that the impressions table lacks."""
    types = types or {}
    return [category_text(c, prepared_category(c, dtype=types.get(c)), types.get(c)).alias(c) for c in columns]
