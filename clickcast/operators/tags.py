"""Interest tags: split, decode against the taxonomy, de-duplicate, indicate.

Tokens are the comma-separated pieces of ``interests``, untrimmed.  A token
that begins with 'IAB' (case-sensitive) is a taxonomy code and becomes its
lower-cased label; any other token is lower-cased free text.  A code missing
from the taxonomy fails the plan, stays as free text or is dropped, as the
caller chooses.  Tags are
the decoded tokens without repeats, in first-occurrence order, and a row's
indicators are the vocabulary positions of the tags that equal a label.

All of this is one projection with higher-order functions: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from clickcast.functions.columns import split_tokens
from clickcast.sources.taxonomy import TaxonomyLookup

CODE_PREFIX = "IAB"


def _unknown_code_error(token: Column) -> Column:
    return F.raise_error(F.concat(F.lit("interest code missing from the taxonomy: '"), token, F.lit("'")))


def looks_like_code(token: Column) -> Column:
    return token.startswith(CODE_PREFIX)


#: What becomes of a code that the taxonomy lacks.
UNKNOWN_CODES = {"fail": _unknown_code_error, "keep": F.lower, "drop": lambda token: F.lit(None).cast("string")}


def decode_tokens_expr(tokens: Column, lookup: TaxonomyLookup, unknown: str = "fail") -> Column:
    """Decoded tokens in their order; an unknown code does as ``unknown`` says (see ``UNKNOWN_CODES``)."""
    instead = UNKNOWN_CODES[unknown]
    decoded = F.transform(
        tokens,
        lambda t: F.when(looks_like_code(t), F.coalesce(lookup.label_of(t), instead(t))).otherwise(F.lower(t)),
    )
    return F.array_compact(decoded) if unknown == "drop" else decoded


def unknown_codes_expr(tokens: Column, lookup: TaxonomyLookup) -> Column:
    """Tokens that begin with 'IAB' and are no taxonomy code."""
    return F.filter(tokens, lambda t: looks_like_code(t) & lookup.label_of(t).isNull())


def indicator_indices_expr(tags: Column, lookup: TaxonomyLookup) -> Column:
    """Ascending vocabulary positions of the (distinct) tags that equal a label."""
    return F.array_sort(F.array_compact(F.transform(tags, lookup.index_of)))


def with_tags(
    df: DataFrame,
    lookup: TaxonomyLookup,
    interests: str = "interests",
    decoded: str | None = None,
    tags: str | None = "tags",
    indices: str | None = None,
    unknown: str = "fail",
) -> DataFrame:
    """Add decoded tokens (``decoded``), distinct tags (``tags``) and indicator
    positions (``indices``); null interests give null arrays."""
    out = df.withColumn("_decoded", decode_tokens_expr(split_tokens(interests), lookup, unknown))
    out = out.withColumn("_tags", F.array_distinct("_decoded"))
    if indices:
        out = out.withColumn("_indices", indicator_indices_expr(F.col("_tags"), lookup))
    renames = {"_decoded": decoded, "_tags": tags, "_indices": indices}
    for tmp, name in renames.items():
        if tmp in out.columns:
            out = out.withColumnRenamed(tmp, name) if name else out.drop(tmp)
    return out
