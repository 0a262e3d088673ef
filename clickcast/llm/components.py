"""Connected components of a link table that may be larger than any one machine.

Alternates two rewritings of the links until nothing changes: every node's
larger neighbours are attached to its smallest neighbour, then its smaller
neighbours and itself are.  The link count never grows, the number of rounds
grows with the logarithm of the longest chain, and every round is a map-side
minimum and a join whose hot keys Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.rows import checkpointed


def _attached(links: DataFrame, larger: bool) -> DataFrame:
    """One rewriting; ``links`` has (node, other) rows with node > other."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))) if larger else links
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    if larger:
        kept = both.filter("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        kept = both.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            least.select("node", F.col("least").alias("other"))
        )
    return kept.filter("node <> other").distinct()


def component_roots(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every linked node but the roots themselves.

    Links may repeat, run either way or join a node to itself; null ends are
    ignored.  No links give an empty table.
    """
    found = checkpointed(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
        .filter(F.col(left).isNotNull() & F.col(right).isNotNull())
        .filter("node <> other")
        .distinct()
    )
    before = None
    while True:
        state = found.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return found.select("node", F.col("other").alias("root"))
        before = state
        found = checkpointed(_attached(_attached(found, larger=True), larger=False))
