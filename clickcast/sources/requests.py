"""Raw bid-request lines: strict parsing with the declared schema, quarantine
of lines that cannot be scored, and schema-drift reports.

A line is accepted when its body is exactly one JSON object and none of its
interest tokens that begin with 'IAB' is missing from the taxonomy.  Each
declared field is read from a VARIANT by its JSON type: a value of the wrong
type (a number sent as text, a non-ISO timestamp) becomes null rather than
being coerced.  Everything is a per-line projection, so parsing never
shuffles; repeated lines are kept, each under its own (source_file, line_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from clickcast.functions.columns import split_tokens
from clickcast.functions.json_check import strict_json_object
from clickcast.operators.tags import unknown_codes_expr
from clickcast.schema import REQUEST, REQUEST_FIELD_NAMES
from clickcast.sources.taxonomy import TaxonomyLookup

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# ISO-8601 date-time with a zone offset, e.g. 2026-03-08T00:00:20.920Z or ...+02:00.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

MALFORMED = "malformed"
UNKNOWN_CODE = "unknown_code"


def _field(name: str) -> Column:
    """The raw field as a VARIANT; SQL null when the key is absent."""
    return F.expr(f"variant_get(_v, '$.{name}')")


def _kind(name: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{name}'))")


def _valid(name: str, dtype: T.DataType | None = None) -> Column:
    """Whether the field holds a value of its declared JSON type."""
    kind, dtype = _kind(name), dtype or REQUEST[name].dataType
    if isinstance(dtype, T.StringType):
        return kind == F.lit("STRING")
    if isinstance(dtype, T.BooleanType):
        return kind == F.lit("BOOLEAN")
    if isinstance(dtype, T.IntegralType):
        return kind.isin(*INTEGER_TYPES)
    if isinstance(dtype, T.NumericType):
        return kind.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    if isinstance(dtype, T.TimestampType):
        text = F.expr(f"try_variant_get(_v, '$.{name}', 'string')")
        return (kind == F.lit("STRING")) & text.rlike(ISO_TIMESTAMP) & text.try_cast("timestamp").isNotNull()
    if dtype == T.ArrayType(T.LongType()):
        elements = F.expr(
            f"transform(try_variant_get(_v, '$.{name}', 'array<variant>'), e -> schema_of_variant(e))"
        )
        return kind.startswith("ARRAY") & F.forall(elements, lambda k: k.isin(*INTEGER_TYPES, "VOID"))
    raise TypeError(f"request field {name} has an unsupported type: {dtype.simpleString()}")


def typed_field(name: str, dtype: T.DataType | None = None) -> Column:
    """A declared field of the parsed body ``_v``; null when absent or of another type."""
    dtype = dtype or REQUEST[name].dataType
    if isinstance(dtype, T.TimestampType):
        value = F.expr(f"try_variant_get(_v, '$.{name}', 'string')").try_cast("timestamp")
    else:
        value = F.expr(f"try_variant_get(_v, '$.{name}', '{dtype.simpleString()}')")
    return F.when(_valid(name, dtype), value).alias(name)


def is_object() -> Column:
    """Whether the line's body is exactly one JSON object."""
    return F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))


def with_variant(lines: DataFrame) -> DataFrame:
    """Add ``_v``, the parsed body as a VARIANT, null for a malformed line."""
    return lines.withColumn("_v", F.try_parse_json(strict_json_object(F.col("body"))))


def classify(lines: DataFrame, lookup: TaxonomyLookup, tags: str = "interests", unknown: str = "fail") -> DataFrame:
    """Lines with ``_v`` and ``reason``: null when accepted, else 'malformed' or 'unknown_code'.

    A code missing from the taxonomy is a reason only where ``unknown`` is 'fail'."""
    parsed = with_variant(lines)
    reason = F.when(~is_object(), F.lit(MALFORMED))
    if unknown != "fail":
        return parsed.withColumn("reason", reason)
    unknown_codes = unknown_codes_expr(split_tokens(typed_field(tags, T.StringType())), lookup)
    parsed = parsed.withColumn("_unknown", F.coalesce(F.size(unknown_codes) > 0, F.lit(False)))
    return parsed.withColumn("reason", reason.when(F.col("_unknown"), F.lit(UNKNOWN_CODE))).drop("_unknown")


def accepted_and_quarantined(classified: DataFrame, declared: T.StructType = REQUEST) -> tuple[DataFrame, DataFrame]:
    """Classified lines as accepted rows (the line's own columns but ``body``, and the
    declared fields) and quarantined lines (the line's columns and ``reason``)."""
    origin = [c for c in classified.columns if c not in ("body", "_v", "reason")]
    fields = [typed_field(f.name, f.dataType) for f in declared]
    accepted = classified.where(F.col("reason").isNull()).select(*origin, *fields)
    quarantined = classified.where(F.col("reason").isNotNull()).select(*origin, "body", "reason")
    return accepted, quarantined


def parse_request_lines(lines: DataFrame, lookup: TaxonomyLookup) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) of raw lines; see ``accepted_and_quarantined``."""
    return accepted_and_quarantined(classify(lines, lookup))


def field_report(lines: DataFrame) -> DataFrame:
    """Per declared field over well-formed lines: ``field, valid, absent, nulls, wrong_type``."""
    objects = with_variant(lines).where(is_object())
    aggs = []
    for name in REQUEST_FIELD_NAMES:
        value, kind, valid = _field(name), _kind(name), _valid(name)
        aggs += [
            F.count(F.when(value.isNotNull() & valid, 1)).alias(f"{name}__valid"),
            F.count(F.when(value.isNull(), 1)).alias(f"{name}__absent"),
            F.count(F.when(kind == F.lit("VOID"), 1)).alias(f"{name}__nulls"),
            F.count(F.when(value.isNotNull() & (kind != F.lit("VOID")) & ~valid, 1)).alias(f"{name}__wrong"),
        ]
    wide = objects.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("field"),
            F.col(f"{name}__valid").alias("valid"),
            F.col(f"{name}__absent").alias("absent"),
            F.col(f"{name}__nulls").alias("nulls"),
            F.col(f"{name}__wrong").alias("wrong_type"),
        )
        for name in REQUEST_FIELD_NAMES
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def undeclared_fields(lines: DataFrame) -> DataFrame:
    """Top-level keys outside the declared schema: ``field, lines``."""
    objects = with_variant(lines).where(is_object())
    keys = objects.select(F.explode(F.array_distinct(F.expr("json_object_keys(to_json(_v))"))).alias("field"))
    return keys.where(~F.col("field").isin(*REQUEST_FIELD_NAMES)).groupBy("field").agg(
        F.count("*").alias("lines")
    )
