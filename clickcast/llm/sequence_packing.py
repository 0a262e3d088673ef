"""Documents packed into training sequences of a fixed number of tokens.

Only lengths matter for packing, and there are no more of them than a sequence
has tokens.  So the corpus is reduced to one count per length, the sequences
are planned from these counts by minimum bin slack, and every piece finds its
place in the plan by its number among the pieces of its length.  Counts and
plan have a size that does not depend on the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcast.llm.rows import stored
from clickcast.llm.vocabularies import ByteLevel, encoder, read_byte_level, shared

SEQUENCE = 1024


def fullest(counts: dict[int, int], size: int) -> dict[int, int]:
    """The longest piece left and the other pieces that best fill the rest of its sequence: length to number.

    Bit n of ``reached[i]`` says that pieces of the ``i`` longest usable
    lengths can add up to n.  Among equally full choices, the one with the
    fewest short pieces wins, because short pieces fill later gaps best.
    """
    longest = max(counts)
    room = size - longest
    usable = [(n, min(counts[n] - (n == longest), room // n)) for n in sorted(counts, reverse=True) if n <= room]
    reached, within = [1], (1 << room + 1) - 1
    for length, copies in usable:
        sums, step = reached[-1], 1
        while copies:
            step = min(step, copies)
            sums |= sums << step * length & within
            copies, step = copies - step, 2 * step
        reached.append(sums)
    chosen, total = {longest: 1}, reached[-1].bit_length() - 1
    for (length, copies), longer in zip(reversed(usable), reversed(reached[:-1])):
        taken = next(k for k in range(copies + 1) if longer >> total - k * length & 1)
        if taken:
            chosen[length] = chosen.get(length, 0) + taken
            total -= taken * length
    return chosen


def minimum_slack(counts: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how many sequences use each, until no piece is left.

    Taking pieces away never makes a fuller combination possible, so each one
    is used as often as the counts allow before the next is looked for.  That
    leaves some length with too few pieces for it, so there are at most
    ``size`` times the logarithm of ``size`` combinations, however many pieces.
    """
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        chosen = fullest(left, size)
        times = min(left[n] // k for n, k in chosen.items())
        plan.append((chosen, times))
        for n, k in chosen.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
    return plan


class Places:
    """Sequence and offset of the n-th piece of each length under a plan."""

    def __init__(self, plan: list[tuple[dict[int, int], int]]):
        given, rows, first = {}, [], 0
        for chosen, times in plan:
            offset = 0
            for length, copies in chosen.items():
                for _ in range(copies):
                    before = given.get(length, 0)
                    rows.append((length, before, first, offset))
                    given[length] = before + times
                    offset += length
            first += times
        self.lengths, self.before, self.first, self.offsets = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T

    def of(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted(self.lengths << 48 | self.before, lengths << 48 | numbers, side="right") - 1
        return self.first[row] + numbers - self.before[row], self.offsets[row]


def numbered(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each row's number among the rows of its length; ``seen`` counts those of earlier batches and is brought up to date."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, dtype=np.int64)
    runs = np.diff(np.r_[starts, len(ordered)])
    numbers = np.empty(len(lengths), dtype=np.int64)
    numbers[order] = np.arange(len(ordered)) - np.repeat(starts, runs) + seen[ordered]
    seen[ordered[starts]] += runs
    return numbers


def packed(
    documents: DataFrame, tokenizer_path: str, end_id: int, size: int = SEQUENCE, key: str = "doc_id", text: str = "text", keep_ids: bool = True
) -> DataFrame:
    """Every document's tokens as pieces with a place in a sequence of at most ``size`` tokens.

    A document is its token ids and ``end_id``; a null text counts as empty.
    One longer than ``size`` is cut into pieces of ``size``, of which the first
    may be shorter.  Returns per piece the ``key``, ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit numbers), ``sequence_id`` and
    ``offset``; with ``keep_ids`` also those ``ids`` themselves, packed.  Pieces fill
    each sequence from offset 0 without gaps.  Rows with equal or null keys
    are packed each for itself; other columns are ignored; an empty table
    gives an empty one.
    """
    spark = documents.sparkSession
    vocabulary = shared(spark, read_byte_level(tokenizer_path))
    columns = [
        T.StructField("key", documents.schema[key].dataType), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
        *([T.StructField("ids", T.BinaryType())] if keep_ids else []), T.StructField("task", T.IntegerType()), T.StructField("nth", T.LongType()),
    ]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(vocabulary, ByteLevel)
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            ids = [np.append(tokenizer.ids(t or ""), np.uint32(end_id)).astype("<u4") for t in batch.column("text").to_pylist()]
            totals = np.array([len(i) for i in ids], dtype=np.int64)
            pieces = -(-totals // size)
            row = np.repeat(np.arange(len(ids)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            ends = totals[row] - (pieces[row] - 1 - piece) * size
            starts = np.where(piece == 0, 0, ends - size)
            parts = [ids[r][a:b].tobytes() for r, a, b in zip(row.tolist(), starts.tolist(), ends.tolist())]
            lengths = ends - starts
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(starts), pa.array(lengths),
                pa.array(map(zlib.crc32, parts), pa.int64()), *([pa.array(parts, pa.binary())] if keep_ids else []),
                pa.array(np.full(len(row), task, dtype=np.int32)), pa.array(numbered(lengths, seen)),
            ], names=[c.name for c in columns])

    texts = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    pieces = stored(texts.mapInArrow(cut, T.StructType(columns)), "pieces")

    # A piece's number in the corpus: the pieces of its length in earlier tasks, and those before it in its own.
    by_task = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["pieces"] for r in by_task.groupBy("length").agg(F.sum("count").alias("pieces")).collect()}  # at most ``size`` rows
    places = spark.sparkContext.broadcast(Places(minimum_slack(counts, size)))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequences, offsets = places.value.of(lengths.to_numpy(), numbers.to_numpy())
        return pd.DataFrame({"sequence_id": sequences, "offset": offsets})

    found = pieces.join(before, ["length", "task"]).withColumn("place", placed("length", F.col("before") + F.col("nth")))
    return found.select(
        F.col("key").alias(key), "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else []), "place.sequence_id", "place.offset"
    )


def training_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` (packed) of every sequence, from pieces that kept their ids."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(in_order["ids"], F.lit(b""), lambda whole, part: F.concat(whole, part))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))
