"""Reproducible train/test assignment from a hash of the row key.

``randomSplit`` depends on partitioning, so the same seed gives different
sides on a different cluster.  A bucket taken from the MD5 of
``'<seed>:<key>'`` depends on the key alone and is computed row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# (name, seed, share of buckets that train) for the three trainers.
LOGISTIC = ("logistic", 11, 80)
LBFGS = ("lbfgs", 11, 70)
MLP = ("mlp", 1234, 70)
SPLITS = [LOGISTIC, LBFGS, MLP]


def bucket(key, seed: int) -> Column:
    """First 8 hex digits of md5('<seed>:' + key), read unsigned, mod 100."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(100)).cast("int")


def is_train(key, seed: int, train_buckets: int) -> Column:
    return bucket(key, seed) < F.lit(train_buckets)


def side(key, seed: int, train_buckets: int) -> Column:
    return F.when(is_train(key, seed, train_buckets), F.lit("train")).otherwise(F.lit("test"))
