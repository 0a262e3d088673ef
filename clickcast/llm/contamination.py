"""Benchmark passages in documents, found by Wu-Manber search over words.

The test strings are all windows of consecutive benchmark words.  The search
reads a document's words through a table that tells, for the last block of
words under the window, how far the window may move without missing a test
string; most words are never looked at.  Where it may not move, the block's
bucket names the candidates, and a direct comparison confirms them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.rows import stored, text_bytes

#: ASCII letters in lower case, digits and all bytes of other characters make words; the rest separates them.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(128)).lower() + bytes(range(128, 256))


def words_of(text: bytes) -> list[bytes]:
    """Words of UTF-8 text: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()


class PassageSearch:
    """Wu-Manber tables for the word windows of a set of benchmark items, one set of tables per window length."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = 13):
        owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            words = words_of(text)
            size = min(window, len(words))
            for at in range(len(words) - size + 1 if size else 0):
                owners[tuple(words[at : at + size])].add(item_id)
        self.tables = []
        for size in sorted({len(w) for w in owners}):
            block = min(2, size)
            shift: dict[tuple[bytes, ...], int] = {}
            bucket: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
            for passage in (w for w in owners if len(w) == size):
                for end in range(block, size + 1):
                    key = passage[end - block : end]
                    shift[key] = min(shift.get(key, size), size - end)
                bucket[passage[size - block :]][passage] = owners[passage]
            self.tables.append((size, block, shift, dict(bucket)))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges (start, end) that lie in benchmark windows, and the items those come from."""
        ranges: list[tuple[int, int]] = []
        items: set[str] = set()
        for size, block, shift, bucket in self.tables:
            free = size - block + 1
            jump = shift.get
            end, last = size, len(words)
            while end <= last:
                key = tuple(words[end - block : end])
                step = jump(key, free)
                if step:
                    end += step
                    continue
                found = bucket[key].get(tuple(words[end - size : end]))
                if found:
                    ranges.append((end - size, end))
                    items |= found
                end += 1
        return merged(ranges), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges without overlaps; ranges that touch become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_FOUND = "n_words long, starts array<int>, ends array<int>, items array<string>"


def _search(text: Column, passages) -> Column:
    @F.pandas_udf(_FOUND)
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        search = passages.value
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                ranges, items = search.find(words)
                rows.append((len(words), [a for a, _ in ranges], [b for _, b in ranges], sorted(i for i in items if i is not None)))
            yield pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return searched.asNondeterministic()(text)


def _gathered(parts: DataFrame) -> DataFrame:
    """One ``found`` per ``number`` from what each block of test strings found in that row."""
    every = lambda column: F.flatten(F.collect_list(f"found.{column}"))
    return parts.groupBy("number").agg(
        F.struct(F.max("found.n_words").alias("n_words"), every("starts").alias("starts"), every("ends").alias("ends"), F.array_sort(F.array_distinct(every("items"))).alias("items")).alias("found")
    )


def _searched(documents: DataFrame, benchmark: DataFrame, window: int, block_chars: int) -> DataFrame:
    """Every document as ``row``, with the columns that ``benchmark_overlap`` adds."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), text_bytes().alias("text"))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    spark = documents.sparkSession

    def found_by(block: int) -> Column:
        mine = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        return _search(F.col("text"), spark.sparkContext.broadcast(PassageSearch([(r.item_id, bytes(r.text)) for r in mine.toLocalIterator()], window))).alias("found")

    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), text_bytes().alias("text"))
    if blocks == 1:
        found = rows.select("row", found_by(0))
    else:  # a written number tells rows apart, also those that are equal
        rows = stored(rows.withColumn("number", F.monotonically_increasing_id()), "numbered-documents")
        parts = reduce(DataFrame.unionByName, (rows.select("number", found_by(block)) for block in range(blocks)))
        found = rows.select("number", "row").join(_gathered(parts), "number")
    ranges = F.array_sort(F.arrays_zip("found.starts", "found.ends"))
    found = found.select("row", F.col("found.n_words").alias("n_words"), F.array_compact("found.items").alias("items"), F.transform(ranges, lambda r: F.struct(r["starts"].alias("start"), r["ends"].alias("end"))).alias("ranges"))
    covered = F.aggregate(
        "ranges",
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach")),
        lambda seen, r: F.struct(
            (seen["hit"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], seen["reach"]))).alias("hit"),
            F.greatest(seen["reach"], r["end"]).alias("reach"),
        ),
    )
    return found.withColumn("n_hit", covered["hit"].cast("long")).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 13, block_chars: int = 2_000_000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside benchmark windows), ``items``, ``ranges`` and ``contaminated``.

    ``items`` are the item_ids (as text, sorted) with an occurring window,
    ``ranges`` the word ranges (start, end) they cover.  A document is
    contaminated if at least a twentieth of its words are hit.  A window is
    ``window`` consecutive words of an item; a shorter item is one window, an
    item without words none.  Null texts have no words.  Items with a null
    item_id are searched but not named.  Rows with equal doc_ids each get a row.

    The benchmark is searched in blocks of about ``block_chars`` characters,
    so that the tables sent to executors stay within a few hundred MB while
    every item is searched; an empty benchmark leaves every document clean.
    """
    return _searched(documents, benchmark, window, block_chars).select("row.doc_id", "n_words", "n_hit", "items", "ranges", "contaminated")


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 13, block_chars: int = 2_000_000) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return _searched(documents, benchmark, window, block_chars).filter("not contaminated").select("row.*")
