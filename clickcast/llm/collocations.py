"""Phrases that occur together more often than their parts suggest, counted over a whole corpus.

Words that are frequent enough to be part of a phrase get numbers, so that a
phrase of up to four words is a packed number.  An invertible permutation
scatters these numbers evenly.  The leading bits then say where a phrase
belongs, and only the remainder is written down, next to its count: a counting
quotient filter without loss.  Filters are sorted, so those of different
documents merge by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcast.llm.rows import stored
from clickcast.operators.ranking import dense_positions

MAX_WORDS = 4
_TOKENS = re.compile(rb"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]")
_BREAKS = dict.fromkeys((bytes([b]) for b in b".,;:!?\n\v\f\r"), 0)
_BLOCK = 6_000_000  # bytes of text whose words are numbered together, unless one text is longer
_SHARD = 2_000_000  # words of the corpus per shard of the filters


class _Numbers(dict):
    """Numbers words in the order in which they come; 0 stands for the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - len(_BREAKS) + 1
        return number


def scattered(left: np.ndarray, right: np.ndarray, bits: tuple[int, int], back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """An invertible permutation of pairs of numbers with ``bits`` bits each (at most 64), and its inverse."""
    low = [np.uint64((1 << b) - 1) for b in bits]
    rounds = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]  # odd constants that mix well

    def mixed(x: np.ndarray, by: np.uint64, within: np.uint64) -> np.ndarray:
        x = (x + np.uint64(1)) * by
        x = (x ^ x >> np.uint64(29)) * by
        return (x ^ x >> np.uint64(32)) & within

    for n, by in list(enumerate(rounds))[:: -1 if back else 1]:
        if n % 2:
            left = left ^ mixed(right, by, low[0])
        else:
            right = right ^ mixed(left, by, low[1])
    return left, right


def summed(left: np.ndarray, right: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys, each once, with the sum of their counts."""
    if not len(left):
        return left, right, times
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])])
    return left[first], right[first], np.add.reduceat(times[order], first)


def _narrow(numbers: np.ndarray, bits: int) -> bytes:
    """The low ``bits`` of each number in as few whole bytes."""
    width = -(-bits // 8)
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _wide(packed: bytes, bits: int, n: int) -> np.ndarray:
    width, wide = -(-bits // 8), np.zeros((n, 8), dtype=np.uint8)
    wide[:, :width] = np.frombuffer(packed, np.uint8).reshape(n, width)
    return wide.view("<u8").ravel().astype(np.uint64)


def filter_shards(left: np.ndarray, right: np.ndarray, times: np.ndarray, bits: tuple[int, int], shard_bits: int) -> Iterator[dict]:
    """Sorted, scattered keys as one counting quotient filter per shard.

    The first ``shard_bits`` of ``left`` choose the shard and the next ones
    the quotient, which is written as the number of keys that share it.  The
    remainder is all other bits, of both numbers together where they fit into
    64.  Counts take a byte; those from 255 on stand in a list of their own.
    """
    below = bits[0] - shard_bits
    edges = np.searchsorted((left >> np.uint64(below)).astype(np.int64), np.arange((1 << shard_bits) + 1))
    for shard in np.flatnonzero(np.diff(edges)).tolist():
        a, b = edges[shard], edges[shard + 1]
        quotient_bits = min(below, max(int(b - a).bit_length() - 1, 0))
        rest_bits = below - quotient_bits
        rest, end = left[a:b] & np.uint64((1 << below) - 1), right[a:b]
        runs = np.bincount((rest >> np.uint64(rest_bits)).astype(np.int64), minlength=1 << quotient_bits)
        rest = rest & np.uint64((1 << rest_bits) - 1)
        if not rest_bits:
            packed = _narrow(end, bits[1])
        elif rest_bits + bits[1] <= 64:
            packed = _narrow(rest << np.uint64(bits[1]) | end, rest_bits + bits[1])
        else:
            packed = _narrow(end, bits[1]) + _narrow(rest, rest_bits)
        large = np.flatnonzero(times[a:b] >= 255)
        run_bytes = 1 if runs.max() < 256 else 4
        yield {
            "shard": shard, "keys": int(b - a), "quotient_bits": quotient_bits, "run_bytes": run_bytes, "runs": runs.astype(f"<u{run_bytes}").tobytes(),
            "rest": packed,
            "counts": np.minimum(times[a:b], 255).astype(np.uint8).tobytes(), "large": np.r_[large, times[a:b][large]].astype("<i8").tobytes(),
        }


def read_filter(row: dict, bits: tuple[int, int], shard_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The scattered keys and counts of one filter, in order."""
    n, rest_bits = row["keys"], bits[0] - shard_bits - row["quotient_bits"]
    runs = np.frombuffer(row["runs"], f"<u{row['run_bytes']}")
    quotients = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
    if not rest_bits:
        right, rest = _wide(row["rest"], bits[1], n), np.uint64(0)
    elif rest_bits + bits[1] <= 64:
        whole = _wide(row["rest"], rest_bits + bits[1], n)
        right, rest = whole & np.uint64((1 << bits[1]) - 1), whole >> np.uint64(bits[1])
    else:
        cut = n * -(-bits[1] // 8)
        right, rest = _wide(row["rest"][:cut], bits[1], n), _wide(row["rest"][cut:], rest_bits, n)
    left = np.uint64(row["shard"] << bits[0] - shard_bits) | quotients << np.uint64(rest_bits) | rest
    times = np.frombuffer(row["counts"], np.uint8).astype(np.int64)
    large = np.frombuffer(row["large"], "<i8").reshape(2, -1)
    times[large[0]] = large[1]
    return left, right, times


_FILTER = "size long, shard long, keys long, quotient_bits long, run_bytes long, runs binary, rest binary, counts binary, large binary"


def _numbered_texts(documents: DataFrame, lang: str, text: str) -> DataFrame:
    """Texts as numbers of words, which hold within a ``block``, and per block its words with their counts."""
    columns = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("stream", T.BinaryType()), T.StructField("lang", T.StringType()),
        T.StructField("words", T.ArrayType(T.BinaryType())), T.StructField("times", T.ArrayType(T.LongType())),
    ])
    empty = pa.array([None], pa.binary())

    def numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, langs = TaskContext.get().partitionId() << 32, 0, {}

        def closed() -> Iterator[pa.RecordBatch]:
            nonlocal block
            for name, (numbers, streams) in langs.items():
                words = list(numbers)[len(_BREAKS) :]
                times = np.bincount(np.concatenate(streams), minlength=len(words) + 1)[1:]
                narrow = np.uint16 if len(words) < 1 << 16 else np.uint32
                yield pa.RecordBatch.from_arrays([
                    pa.array([block] * len(streams), pa.int64()), pa.array([bytes([narrow().itemsize]) + s.astype(narrow).tobytes() for s in streams], pa.binary()),
                    *(pa.nulls(len(streams), c.type) for c in (pa.array([name], pa.string()), pa.array([[b""]], pa.list_(pa.binary())), pa.array([[0]], pa.list_(pa.int64())))),
                ], names=columns.names)
                yield pa.RecordBatch.from_arrays([
                    pa.array([block], pa.int64()), empty, pa.array([name], pa.string()), pa.array([words], pa.list_(pa.binary())), pa.array([times], pa.list_(pa.int64())),
                ], names=columns.names)
                block += 1
            langs.clear()

        for batch in batches:
            for name, said in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                if size and size + len(said) > _BLOCK:
                    yield from closed()
                    size = 0
                numbers, streams = langs.setdefault(name, (_Numbers(_BREAKS), []))
                words = _TOKENS.findall(said.lower())  # of bytes: only A-Z change
                streams.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                size += len(said)
        yield from closed()

    texts = documents.select(
        F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    return stored(texts.mapInArrow(numbered, columns), "numbered-texts")


def phrase_counts(texts: DataFrame, numbers: DataFrame, n_words: int, n_numbers: int, least: int) -> DataFrame:
    """``phrase`` (array of word numbers) and ``count`` of all phrases of 2 to 4 words that occur ``least`` times or more.

    ``texts`` has ``block, stream``, and ``numbers`` says which ``number`` in
    the corpus a ``word`` has ``in_block``; phrases with other words are not counted.
    """
    word_bits = max(int(n_numbers).bit_length(), 1)
    if word_bits > 32:
        raise ValueError(f"{n_numbers} different words are too many to pack two of them into 64 bits")
    shift, low = np.uint64(word_bits), np.uint64((1 << word_bits) - 1)
    # A phrase is two numbers: its first word or, from three words on, the first two; and the rest.
    bits = {n: (word_bits * min(n - 1, 2), word_bits * (n - min(n - 1, 2))) for n in range(2, MAX_WORDS + 1)}
    shard_bits = min(max((n_words // _SHARD).bit_length(), 2), word_bits)

    def counted(streams: pa.Table, known: pa.Table) -> pa.Table:
        local, corpus = known.column("word").to_numpy(), known.column("number").to_numpy()
        parts = [np.frombuffer(s, np.uint16 if s[0] == 2 else np.uint32, offset=1) for s in streams.column("stream").to_pylist()]
        ids = np.concatenate([x for part in parts for x in (part, np.zeros(1, part.dtype))])
        table = np.zeros(max(int(ids.max()), int(local.max()) if len(local) else 0) + 1, dtype=np.uint64)
        table[local] = corpus
        ids = table[ids]
        rows, there = [], ids > 0
        for n in range(2, min(MAX_WORDS, len(ids)) + 1):
            whole = np.flatnonzero(np.logical_and.reduce([there[i : len(ids) - n + 1 + i] for i in range(n)]))
            words = [ids[whole + i] for i in range(n)]
            left = words[0] if n == 2 else words[0] << shift | words[1]
            right = words[2] << shift | words[3] if n == 4 else words[-1]
            keys = summed(*scattered(left, right, bits[n]), np.ones(len(whole), dtype=np.int64))
            rows += [{"size": n, **row} for row in filter_shards(*keys, bits[n], shard_bits)]
        return pa.Table.from_pylist(rows, schema=_arrow(_FILTER))

    def merged(filters: pa.Table) -> pa.Table:
        n = filters.column("size")[0].as_py()
        left, right, times = summed(*(np.concatenate(c) for c in zip(*(read_filter(row, bits[n], shard_bits) for row in filters.to_pylist()))))
        often = times >= least
        first, last = scattered(left[often], right[often], bits[n], back=True)
        words = np.stack([*([first] if n == 2 else [first >> shift, first & low]), *([last >> shift, last & low] if n == 4 else [last])], axis=1)
        offsets = pa.array((np.arange(len(words) + 1) * n).astype(np.int32))
        return pa.table({"phrase": pa.ListArray.from_arrays(offsets, pa.array(words.astype(np.int64).ravel())), "count": times[often]})

    filters = texts.groupBy("block").cogroup(numbers.groupBy("in_block")).applyInArrow(counted, _FILTER)
    return filters.groupBy("size", "shard").applyInArrow(merged, "phrase array<long>, count long")


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    Texts are lower-cased (A to Z) and cut into pieces at ``.,;:!?`` and line
    ends, and these into words at blanks and tabs.  A phrase has 2 to 4 words
    of one piece and occurs ``least`` times or more.  Cut in two, with counts l
    and r of its parts, it scores 2,000,000 a / (l + r), rounded down, for the
    cut that scores lowest (the first such).  A phrase is left out where one
    longer phrase holds it and occurs ``covered_percent`` as often or more.

    Returns ``lang``, ``rank`` (from 1, by score, count, then phrase), ``phrase``,
    its count ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    A null language counts as ``und``, a null text as empty; other columns are
    ignored; an empty table gives an empty one.  Every language with a phrase
    has rows.
    """
    texts = _numbered_texts(documents, lang, text)
    in_blocks = texts.filter("words is not null").select("block", "lang", F.posexplode(F.arrays_zip("words", "times"))).select(
        "block", "lang", (F.col("pos") + 1).alias("word"), F.col("col.words").alias("text"), F.col("col.times").alias("times")
    )
    counted = stored(in_blocks.groupBy("lang", "text").agg(F.sum("times").alias("count")), "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = counted.filter(F.col("count") >= least).withColumn("all", F.lit(0))
    words = stored(dense_positions(frequent, "all", [F.col("lang"), F.col("text")], "number").withColumn("number", F.col("number") + 1).drop("all"), "frequent-words")
    n_words = counted.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    numbers = in_blocks.join(words, ["lang", "text"]).select(F.col("block").alias("in_block"), "word", "number")
    found = stored(phrase_counts(texts.filter("stream is not null").select("block", "stream"), numbers, n_words, words.count(), least), "phrase-counts")

    # Every cut of a phrase, with the counts of its parts.
    parts = found.unionByName(words.select(F.array("number").alias("phrase"), "count"))
    cuts = found.select("phrase", "count", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("slice(phrase, 1, k)")).withColumn("rest", F.expr("slice(phrase, k + 1, size(phrase) - k)"))
    cuts = cuts.join(parts.select(F.col("phrase").alias("first"), F.col("count").alias("l")), "first")
    cuts = cuts.join(parts.select(F.col("phrase").alias("rest"), F.col("count").alias("r")), "rest")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    score = cuts.withColumn("product", exact("count") * F.lit(2_000_000)).withColumn("sum", exact("l") + exact("r"))
    scored = score.withColumn("score", F.expr("product div sum")).groupBy("phrase").agg(F.min(F.struct("score", "k", "l", "r", "count")).alias("cut"))

    # Every phrase within a longer one, with the highest count of those.
    inner = found.filter(F.size("phrase") > 2).select("count", F.explode(F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), n -> transform(sequence(1, size(phrase) - n + 1), i -> slice(phrase, i, n))))"
    )).alias("phrase")).groupBy("phrase").agg(F.max("count").alias("within"))
    covered = exact("within") * 100 >= F.col("cut.count").cast("decimal(19,0)") * covered_percent
    kept = scored.join(inner, "phrase", "left").filter(F.coalesce(~covered, F.lit(True))).select("phrase", "cut.*")

    # First the best of many small shares of each language, then the best of those.
    in_lang = kept.withColumn("number", F.col("phrase")[0]).join(words.select("number", "lang"), "number")
    by_score = [F.desc("score"), F.desc("count")]
    share = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64)))
    best = in_lang.withColumn("place", F.rank().over(share.orderBy(*by_score))).filter(F.col("place") <= top)
    best = best.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*by_score))).filter(F.col("place") <= top).drop("place", "number")
    spelled = best.select("*", F.posexplode("phrase").alias("at", "number")).join(words.select("number", "text"), "number")
    spelled = spelled.groupBy("lang", "phrase", "score", "count", "l", "r").agg(F.array_sort(F.collect_list(F.struct("at", F.col("text").cast("string").alias("text")))).alias("words"))
    spelled = spelled.withColumn("phrase", F.array_join("words.text", " ")).drop("words")
    ranked = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*by_score, "phrase")).cast("long"))
    return ranked.filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", F.col("count").alias("a"), "l", "r", "n", "score"
    )
