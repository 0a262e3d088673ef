"""Strict JSON object check for raw request lines.

Spark's JSON functions stop after the first value and ignore what follows,
so ``{"a": 1}}`` would pass.  This Arrow-batched helper applies RFC 8259
exactly: one JSON object, optionally surrounded by blanks, with no NaN or
Infinity literals.  It returns the text Spark should parse: the line itself,
or, when a key repeats, the object re-serialised with each key's last value
(Spark's own parser rejects repeated keys).  Malformed lines give null.
All field extraction and typing happen afterwards in Spark.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F, types as T

# Ship this helper's code with the plan, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Repeated(Exception):
    pass


def _reject_constant(name):
    raise ValueError(f"not a JSON number: {name}")


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Repeated()
    return dict(pairs)


def _strict_object(body):
    if body is None:
        return None
    try:
        value = json.loads(body, object_pairs_hook=_no_repeats, parse_constant=_reject_constant)
    except _Repeated:
        try:
            value = json.loads(body, parse_constant=_reject_constant)
        except ValueError:
            return None
        return json.dumps(value, ensure_ascii=False) if isinstance(value, dict) else None
    except (ValueError, RecursionError):
        return None
    return body if isinstance(value, dict) else None


@F.pandas_udf(T.StringType())
def strict_json_object(bodies: pd.Series) -> pd.Series:
    """The parseable text of a line holding exactly one JSON object, else null."""
    return bodies.map(_strict_object)


# Spark repeats a deterministic function wherever its result is used, once for the filter and once for the fields.
strict_json_object = strict_json_object.asNondeterministic()
