"""Passages that several documents share, by a sparse suffix array.

Only suffixes that start at content-selected positions are kept: the smallest
hash of eight words within every stretch of 17 starts.  Copies of a passage
select the same positions, so a passage of ``min_words`` always holds a kept
suffix that runs on for at least ``min_words - 16`` of its words, its head.

Most heads occur once.  They are put aside by a hash, which never separates
equal heads; the others are fetched from the texts with their words.  These
suffixes are sorted by their words, so that equal ones come to stand next to
each other.  Neighbours are compared word by word, and matches are extended to
the right and to the left.

The sort splits the rows by range, so suffixes of a very common passage are
shared out over many tasks.  What such a cut separates is compared once more
by the SHA-256 digest of its words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.components import component_roots
from clickcast.llm.rows import stored, text_bytes, whole_groups

_AROUND = 16  # words compared on either side; starts per window less one
_GRAM = 8
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_COLUMNS = ["doc_id", "place", "head", "after", "before"]
_SPACES = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_LETTERS = np.where(_SPACES, 0, np.arange(1, 257)).astype(np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of the base and of its inverse, extended as longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE, np.uint64)])
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _INVERSE, np.uint64)])
        return self.up, self.down


_POWERS = _Powers()


def word_codes(text: bytes, step: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of every word; words are runs without ASCII white space."""
    found, at = [], 0
    while at < len(text):
        end = min(at + step, len(text))
        while end < len(text) and not _SPACES[text[end]]:
            end += 1
        letters = np.frombuffer(text, np.uint8, end - at, at)
        inside = ~_SPACES[letters]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        starts = np.flatnonzero(starts)
        if len(starts):
            up, down = _POWERS.upto(len(letters))
            terms = up[: len(letters)] * _LETTERS[letters]
            found.append(_mixed(np.add.reduceat(terms, starts) * down[starts]))
        at = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _stretches(sums: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` words from each position, from prefix sums of the word codes."""
    return _mixed((sums[at + size] - sums[at]) * _POWERS.down[at])


def kept_suffixes(text: bytes, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in words) of the kept suffixes of a text, and a hash of each one's head; none if the text is too short."""
    codes = word_codes(text)
    n, run = len(codes), min_words - _AROUND
    if n < min_words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    up, _ = _POWERS.upto(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * up[:n], out=sums[1:])
    grams = _stretches(sums, np.arange(n - _GRAM + 1), _GRAM)
    windows = np.ndarray((len(grams) - _AROUND, _AROUND + 1), np.uint64, grams, strides=(8, 8))
    at = windows.argmin(axis=1) + np.arange(len(windows))  # never falls, so equal positions are neighbours
    new = at[1:] != at[:-1]
    at = np.concatenate((at[:1], at[1:][new]))
    at = at[at + run <= n]
    return at, _stretches(sums, at, run).view(np.int64)


def _joined(words: list[bytes]) -> bytes:
    """Words with a blank after each, so that texts with the same first words are neighbours in byte order."""
    return b" ".join([*words, b""])


def suffix_words(text: bytes, places: Iterable[int], min_words: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """(position, head, up to 16 words after it, up to 16 words before it from the nearest on) of suffixes of a text."""
    words, run = text.split(), min_words - _AROUND
    for at in places:
        if at + run <= len(words):
            yield at, _joined(words[at : at + run]), _joined(words[at + run : at + min_words]), _joined(words[max(at - _AROUND, 0) : at][::-1])


def _common_words(a: bytes, b: bytes) -> int:
    """How many words two different texts share from their start."""
    n = 0
    for x, y in zip(a.split(b" "), b.split(b" ")):
        if x != y:
            break
        n += 1
    return n


def _extended(heads: np.ndarray, side: pd.Series) -> np.ndarray:
    """Row k numbers the suffixes so that equal numbers mean an equal head and k equal words on this side of it.

    Suffixes are put in order and each is compared with its neighbour.
    """
    codes, texts = pd.factorize(side, sort=True)
    order = np.lexsort((codes, heads))
    same_head = heads[order][1:] == heads[order][:-1]
    left, right = codes[order][:-1], codes[order][1:]
    common = np.where(same_head, _AROUND + 1, -1)
    for i in np.flatnonzero(same_head & (left != right)):
        common[i] = _common_words(texts[left[i]], texts[right[i]])
    numbers = np.zeros((_AROUND + 1, len(heads)), np.int64)
    for k in range(_AROUND + 1):
        numbers[k, order[1:]] = np.cumsum(common < k)
    return numbers


def _digest(head: bytes, after: bytes, before: bytes, left: int) -> bytes:
    """SHA-256 of the stretch that starts ``left`` words before a head."""
    words = before.split(b" ")[:left][::-1] + [head[:-1]] + after.split(b" ")[: _AROUND - left]
    return hashlib.sha256(b" ".join(words)).digest()


def _compared(rows: pd.DataFrame, outer: np.ndarray, min_words: int) -> Iterator[pd.DataFrame]:
    """Shared stretches among sorted suffixes; those of ``outer`` rows may have copies in other tasks."""
    docs, at = rows["doc_id"].to_numpy(), rows["place"].to_numpy().astype(np.int64)
    heads, texts = pd.factorize(rows["head"])[0], [rows[c].to_numpy() for c in ("head", "after", "before")]
    n_after, n_before = (np.array([t.count(b" ") for t in side]) for side in texts[1:])
    after, before = _extended(heads, rows["after"]), _extended(heads, rows["before"])
    low, high = np.full(len(rows), _AROUND + 1), np.full(len(rows), -1)
    other = np.zeros(len(rows), np.int64)

    def settled(hit: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": docs[hit], "start": at[hit] - high[hit], "end": at[hit] - low[hit] + min_words, "other_id": other[hit], "stretch": None})

    for left in range(_AROUND + 1):
        there = np.flatnonzero((left <= n_before) & (_AROUND - left <= n_after))
        if not len(there):
            continue
        stretch = before[left, there] * len(rows) + after[_AROUND - left, there]
        order = np.lexsort((docs[there], stretch))
        there, stretch = there[order], stretch[order]
        starts = np.flatnonzero(np.r_[True, stretch[1:] != stretch[:-1]])
        sizes = np.diff(np.r_[starts, len(stretch)])
        least, most = np.minimum.reduceat(docs[there], starts), np.maximum.reduceat(docs[there], starts)
        shared, least_each, most_each = np.repeat(least != most, sizes), np.repeat(least, sizes), np.repeat(most, sizes)
        hit = there[shared]
        partner = np.where(docs[hit] == least_each[shared], most_each[shared], least_each[shared])
        # Stretches around one position may have different partners; each of them is a link of its own.
        turned = (high[hit] >= 0) & (other[hit] != partner)
        if turned.any():
            yield settled(hit[turned])
            low[hit[turned]] = left
        low[hit] = np.minimum(low[hit], left)
        high[hit] = left
        other[hit] = partner
        # The smallest and the largest document stand for a stretch that is settled here; all rows of an unsettled one are passed on.
        ends = np.zeros(len(there), bool)
        ends[starts] = ends[starts + sizes - 1] = True
        open_rows = np.flatnonzero(outer[there] & (ends | ~shared))
        if len(open_rows):
            mine = there[open_rows]
            digests = [_digest(*(t[i] for t in texts), left) for i in mine]
            yield pd.DataFrame({"doc_id": docs[mine], "start": at[mine] - left, "end": at[mine] - left + min_words, "other_id": docs[mine], "stretch": digests})
    yield settled(np.flatnonzero(high >= 0))


def _repeated_heads(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of suffixes sorted by the hash of their head, those with an equal neighbour, and both ends of the partition."""
    last, matched = None, True
    for batch in batches:
        if batch.empty:
            continue
        rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
        same = rows["head"].to_numpy()[1:] == rows["head"].to_numpy()[:-1]
        kept = np.r_[matched, same] | np.r_[same, False]
        yield rows[:-1].loc[kept[:-1], ["doc_id", "place"]]
        last, matched = rows[-1:], bool(kept[-1])
    if last is not None:
        yield last[["doc_id", "place"]]


def repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Documents that share a passage of at least ``min_words`` words with another document.

    One row per such document: ``doc_id``, ``spans`` (start and exclusive end,
    in words, of all shared stretches, merged), ``n_repeated`` (their words),
    ``other_id``, the smallest other doc_id found with one of them, and
    ``component_id``, the smallest doc_id that can be reached from document to
    document over shared passages, the document itself included.  Words are
    runs without ASCII white space and compare exactly.  Repeats inside one
    document do not count, nor do rows with the same doc_id; rows with a null
    doc_id are ignored.  Null, empty and short texts share nothing.
    """
    if min_words < _AROUND + _GRAM + 1:
        raise ValueError(f"min_words must be at least {_AROUND + _GRAM + 1}")

    def sampled(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                places, heads = kept_suffixes(text, min_words)
                parts.append(np.c_[heads, np.full(len(heads), doc_id), places])
                size += len(heads)
                if size > 100_000:
                    yield pd.DataFrame(np.concatenate(parts), columns=["head", "doc_id", "place"])
                    parts, size = [], 0
            if parts:
                yield pd.DataFrame(np.concatenate(parts), columns=["head", "doc_id", "place"])

    def fetched(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"]):
                for suffix in suffix_words(text, places, min_words):
                    rows.append((doc_id, *suffix))
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=_COLUMNS)
                        rows = []
        if rows:
            yield pd.DataFrame(rows, columns=_COLUMNS)

    def matched(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, first = None, None
        for rows in whole_groups(batches, ["head"]):
            if held is not None:
                yield from compare(held, first, None)
            first = rows["head"].iloc[0] if held is None else first
            held = rows
        if held is not None:
            yield from compare(held, first, held["head"].iloc[-1])

    def compare(rows: pd.DataFrame, first: bytes, last: bytes | None) -> Iterator[pd.DataFrame]:
        head = rows["head"].to_numpy()
        outer = (head == first) | ((head == last) if last is not None else False)
        same = head[1:] == head[:-1]
        several = np.r_[False, same] | np.r_[same, False] | outer
        if several.any():
            yield from _compared(rows[several], outer[several], min_words)

    texts = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    places = (
        texts.mapInPandas(sampled, "head long, doc_id long, place int")
        .repartitionByRange("head", "doc_id", "place").sortWithinPartitions("head")
        .mapInPandas(_repeated_heads, "doc_id long, place int")
        .groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    )
    found = (
        texts.join(places, "doc_id").mapInPandas(fetched, "doc_id long, place int, head binary, after binary, before binary")
        .repartitionByRange(*[F.col(c) for c in ("head", "after", "before", "doc_id", "place")]).sortWithinPartitions("head", "after")
        .mapInPandas(matched, "doc_id long, start int, end int, other_id long, stretch binary")
    )
    found = stored(found, "shared-stretches")
    torn = found.filter("stretch is not null")
    ends = torn.groupBy("stretch").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least <> most")
    torn = torn.drop("other_id").join(ends, "stretch").select(
        "doc_id", "start", "end", F.when(F.col("doc_id") == F.col("least"), F.col("most")).otherwise(F.col("least")).alias("other_id")
    )
    spans = found.filter("stretch is null").drop("stretch").unionByName(torn)
    merged = F.aggregate(
        F.array_sort("all"), F.expr("cast(array() as array<struct<start: int, end: int>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))),
    )
    roots = component_roots(spans, "doc_id", "other_id")
    found = (
        spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("all"), F.min("other_id").alias("other_id"))
        .select("doc_id", merged.alias("spans"), "other_id")
        .select("doc_id", "spans", F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long").alias("n_repeated"), "other_id")
    )
    return found.join(roots, F.col("doc_id") == F.col("node"), "left").select(*found.columns, F.coalesce("root", "doc_id").alias("component_id"))
