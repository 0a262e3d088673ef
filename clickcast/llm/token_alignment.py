"""Which tokens of two tokenizers cover the same text, and how often they do so across a corpus.

Both tokenizers cut a text into runs of bytes.  All tokens are sorted by their
start, and the largest end so far is carried along: where a token starts at
it, both tokenizers have just ended a token, and a new group begins.  The
tokens of a group cover the same bytes, and each of one side is linked with
each of the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcast.llm.rows import stored
from clickcast.llm.vocabularies import ByteLevel, Pieces, encoder, read_byte_level, shared

#: Pairs of token ids whose counts are sent to every executor; with more of them, the documents' pairs are shuffled instead.
BROADCAST_PAIRS = 2_000_000
_STEP = 2_000_000  # characters aligned at once, unless one text is longer


def coalesced(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A and every B token, from their sizes in bytes; both sides cover the same bytes."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    starts, ends = np.concatenate([a_ends - a_sizes, b_ends - b_sizes]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((starts,))
    reach = np.maximum.accumulate(ends[order])
    fresh = np.ones(len(order), dtype=np.int64)
    fresh[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), dtype=np.int64)
    groups[order] = np.cumsum(fresh) - 1
    return groups[: len(a_sizes)], groups[len(a_sizes) :]


def linked(a_ids: np.ndarray, b_ids: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id pair (``a * base + b``) and number of every link.

    In a group with many tokens on both sides, equal ids are counted before
    they are paired, so that a long run without a common end stays small.
    """
    n_groups = int(a_groups[-1]) + 1 if len(a_groups) else 0
    n_a, n_b = np.bincount(a_groups, minlength=n_groups), np.bincount(b_groups, minlength=n_groups)
    first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    links, long = n_a * n_b, np.zeros(n_groups, dtype=bool)
    long[links > 4096] = True
    links[long] = 0
    group = np.repeat(np.arange(n_groups), links)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    to_a, to_b = np.divmod(nth, n_b[group])
    found = [(group, a_ids[first_a[group] + to_a] * base + b_ids[first_b[group] + to_b], np.ones(len(group), dtype=np.int64))]
    for g in np.flatnonzero(long).tolist():
        a, times_a = np.unique(a_ids[first_a[g] : first_a[g] + n_a[g]], return_counts=True)
        b, times_b = np.unique(b_ids[first_b[g] : first_b[g] + n_b[g]], return_counts=True)
        found.append((np.full(len(a) * len(b), g), np.add.outer(a * base, b).ravel(), np.multiply.outer(times_a, times_b).ravel()))
    return tuple(np.concatenate(column) for column in zip(*found))


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (A) and a sentencepiece model (B)."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.a, self.b = ByteLevel(ranks, {}), Pieces(model)
        self.base = len(self.b.tokens)
        # What is written for a token: its id and the mark after it, by side and by whether it ends its side of the group.
        written = [[f"{i}{mark}" for i in range(n)] for n, marks in ((len(self.a.sizes), ",|"), (self.base, ",;")) for mark in marks]
        self.written = [text for texts in written for text in texts]
        self.written_from = np.cumsum([0, *map(len, written)])

    def align(self, texts: list[str]) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text: tokens of A and B, groups and links; the groups written out; and text, id pair and number of all links."""
        spaced = [f" {t}" if t else "" for t in texts]
        a = [self.a.ids(t).astype(np.int64) for t in spaced]
        b = self.b.ids(texts)
        same = [b"".join(map(self.b.tokens.__getitem__, ids)) == t.encode() for ids, t in zip(b, spaced)]
        a = [ids if s else ids[:0] for ids, s in zip(a, same)]
        b = [np.array(ids if s else [], dtype=np.int64) for ids, s in zip(b, same)]
        n_a, n_b = (np.array([len(ids) for ids in side], dtype=np.int64) for side in (a, b))
        a_ids, b_ids = np.concatenate(a), np.concatenate(b)
        a_groups, b_groups = coalesced(self.a.sizes[a_ids], self.b.sizes[b_ids])

        # A group's tokens of A stand before its tokens of B, after all tokens of earlier groups.
        groups = np.arange(int(a_groups[-1]) + 1 if len(a_groups) else 0)
        a_at = np.arange(len(a_ids)) + np.searchsorted(b_groups, a_groups)
        b_at = np.arange(len(b_ids)) + np.searchsorted(a_groups, b_groups, side="right")
        a_last, b_last = np.r_[a_groups[1:] != a_groups[:-1], [True] * bool(len(a_ids))], np.r_[b_groups[1:] != b_groups[:-1], [True] * bool(len(b_ids))]
        codes = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
        codes[a_at] = self.written_from[a_last.astype(np.int64)] + a_ids
        codes[b_at] = self.written_from[2 + b_last.astype(np.int64)] + b_ids
        words, ends = codes.tolist(), np.cumsum(n_a + n_b).tolist()
        lists = ["".join(map(self.written.__getitem__, words[end - n : end]))[:-1] for end, n in zip(ends, (n_a + n_b).tolist())]

        text_of_group = np.searchsorted(a_groups[np.cumsum(n_a)[n_a > 0] - 1], groups) if len(groups) else groups
        text_of_group = np.flatnonzero(n_a > 0)[text_of_group]
        group, pairs, times = linked(a_ids, b_ids, a_groups, b_groups, self.base)
        text = text_of_group[group]
        n_groups = np.bincount(text_of_group, minlength=len(texts))
        n_links = np.bincount(text, weights=times, minlength=len(texts)).astype(np.int64)
        return [n_a, n_b, n_groups, n_links], lists, text, pairs, times


def _steps(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have about ``_STEP`` characters together."""
    start = size = 0
    for n, text in enumerate(texts):
        if size and size + len(text) > _STEP:
            yield start, n
            start, size = n, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def token_alignment(
    documents: DataFrame, byte_level_path: str, pieces_path: str, key: str = "doc_id", text: str = "text", digests: bool = False,
    broadcast_pairs: int = BROADCAST_PAIRS,
) -> DataFrame:
    """Per row how the tokens of a byte-level vocabulary (A) and a sentencepiece model (B) line up.

    A reads each text with the space before it that B adds.  Returns the
    ``key``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``groups`` (the ids of each, as ``a1,a2|b1;a3|b2``), ``n_best`` and
    ``count_sum``.  The count of an id pair is the number of rows that hold it
    linked; ``n_best`` is how many links have the highest count of their A
    token's id, and ``count_sum`` adds up the counts of all links.  With
    ``digests`` the groups come as the SHA-256 of that text, which is shorter
    than the text for most rows.

    Special tokens in texts are ordinary text.  Null and empty texts, and those
    that B does not keep byte for byte, have no tokens: zeros and empty
    ``groups``.  Rows with equal or null keys count each for themselves; other
    columns are ignored; an empty table gives an empty one.
    """
    spark = documents.sparkSession
    with open(pieces_path, "rb") as file:
        model = file.read()
    vocabularies = shared(spark, (read_byte_level(byte_level_path)[0], model))
    columns = T.StructType([
        T.StructField("row", T.LongType()), T.StructField("key", documents.schema[key].dataType),
        *[T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")], T.StructField("groups", T.StringType()),
        T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType())),
    ])

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = encoder(vocabularies, Aligner)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for start, end in _steps(texts):
                numbers, groups, of, pairs, times = aligner.align(texts[start:end])
                # Equal pairs of one text become one entry.
                order = np.lexsort((pairs, of))
                of, pairs, times = of[order], pairs[order], times[order]
                first = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (pairs[1:] != pairs[:-1])]) if len(of) else np.zeros(0, dtype=np.int64)
                times = np.add.reduceat(times, first) if len(first) else times
                offsets = pa.array(np.searchsorted(of[first], np.arange(end - start + 1)).astype(np.int32))
                if digests:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + end - start)), batch.column("key").slice(start, end - start), *map(pa.array, numbers), pa.array(groups, pa.string()),
                    pa.ListArray.from_arrays(offsets, pa.array(pairs[first])), pa.ListArray.from_arrays(offsets, pa.array(times)),
                ], names=columns.names)
                row += end - start

    texts = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    rows = stored(texts.mapInArrow(aligned, columns), "aligned-tokens")

    base = len(Pieces(model).tokens)
    counts = stored(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").count(), "token-pairs")
    highest = counts.groupBy(F.expr(f"pair div {base}").alias("a")).agg(F.max("count").alias("highest"))
    judged = counts.withColumn("a", F.expr(f"pair div {base}")).join(highest, "a").select(
        F.col("pair"), F.col("count"), (F.col("count") == F.col("highest")).cast("long").alias("best")
    )
    if counts.count() <= broadcast_pairs:
        judged = F.broadcast(judged)
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    sums = links.join(judged, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    return rows.join(sums, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "groups",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")],
    )
