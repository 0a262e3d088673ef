"""Near-duplicate documents by SimHash and an inverted index of fingerprint bytes.

A fingerprint is eight positional bytes.  Two fingerprints that differ in at
most ``8 - shared`` bits still agree in ``shared`` of the eight positions, so
the pair must meet in a posting list of some choice of that many positions:
membership of such a list is the count filter.  A list fixes all but a few
bytes, so it has at most 65,536 different members at the default distance of
two bits, however many documents there are.  Members of a list are verified
bit by bit, and a list gives a star of links instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.components import component_roots
from clickcast.llm.rows import stored, text_bytes, unused_name, whole_groups

SEED = 42
#: From this many members on, a posting list looks its neighbours up instead of comparing members.
_LOOKUP_FROM = 96


def simhash(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; no words give 0.

    Words are runs without ASCII white space, A-Z in lower case.  A text of
    fewer words than ``shingle`` is one shingle.
    """
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    if len(gaps) < shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    starts = [0, *(gaps[: len(gaps) + 1 - shingle] + 1).tolist()]
    ends = [*gaps[shingle - 1 :].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a binary text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((simhash(t, shingle) for t in texts), np.uint64, len(texts)).view(np.int64))

    return computed(text)


def _masks(shared: int) -> list[int]:
    """For every choice of ``shared`` byte positions, the mask that keeps them, as a signed 64-bit number."""
    masks = [sum(0xFF << 8 * p for p in kept) for kept in combinations(range(8), shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _joined(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row number each of ``n`` rows reaches over the given links."""
    label = np.arange(n)
    while len(left):
        least = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
        if (label == before).all():
            break
    return label


def _close_pairs(lists: np.ndarray, prints: np.ndarray, distance: int, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of one posting list that share enough bytes and differ in few enough bits.

    ``lists`` numbers the posting list of each row, in order; rows of a list
    are sorted by fingerprint.
    """
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    starts = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]])
    sizes = np.diff(np.r_[starts, len(lists)])
    small = np.flatnonzero(np.repeat(sizes < _LOOKUP_FROM, sizes) & np.repeat(sizes > 1, sizes))
    for step in range(1, _LOOKUP_FROM):
        small = small[small + step < len(lists)]
        small = small[lists[small] == lists[small + step]]
        if not len(small):
            break
        differ = prints[small] ^ prints[small + step]
        tally = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        close = (tally >= shared) & (np.bitwise_count(differ) <= distance)
        left.append(small[close])
        right.append(small[close] + step)
    for start, size in zip(starts[sizes >= _LOOKUP_FROM], sizes[sizes >= _LOOKUP_FROM]):
        members = prints[start : start + size]
        free = [b for b in range(64) if (np.bitwise_or.reduce(members ^ members[0]) >> np.uint64(b)) & np.uint64(1)]
        for bits in range(1, distance + 1):
            for flipped in combinations(free, bits):
                wanted = members ^ np.uint64(sum(1 << b for b in flipped))
                at = np.minimum(np.searchsorted(members, wanted), size - 1)
                found = np.flatnonzero((members[at] == wanted) & (wanted > members))
                left.append(start + found)
                right.append(start + at[found])
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` has one row per different ``fingerprint``.  Every returned link
    lies in a chain of verified pairs, and every close pair is in one
    connected component of the result.
    """
    if not 1 <= distance <= 6:
        raise ValueError("distance must be 1 to 6 bits: beyond that no choice of bytes is surely shared")
    shared = 8 - distance
    postings = prints.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _masks(shared)])).alias("positions", "kept"))

    def linked(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["positions", "kept"]):
            positions, kept = rows["positions"].to_numpy(), rows["kept"].to_numpy()
            values = rows["fingerprint"].to_numpy().view(np.uint64)
            lists = np.cumsum(np.r_[0, (positions[1:] != positions[:-1]) | (kept[1:] != kept[:-1])])
            order = np.lexsort((values, lists))
            values, lists = values[order], lists[order]
            label = _joined(len(values), *_close_pairs(lists, values, distance, shared))
            moved = np.flatnonzero(label != np.arange(len(label)))
            yield pd.DataFrame({"a": values[moved].view(np.int64), "b": values[label[moved]].view(np.int64)})

    return (
        postings.repartition("positions", "kept")
        .sortWithinPartitions("positions", "kept")
        .mapInPandas(linked, "a long, b long")
    )


def _placed(found: DataFrame, first: Column, distance: int) -> DataFrame:
    """Every different ``fingerprint`` with the ``root`` of its group and the smallest ``first`` of its rows."""
    prints = found.groupBy("fingerprint").agg(F.min(first).alias("first"))
    roots = component_roots(fingerprint_links(prints.select("fingerprint"), distance), "a", "b")
    return prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest doc_id that can be reached over pairs of
    documents whose fingerprints differ in at most ``distance`` bits, the
    document itself included.  Null and empty texts have fingerprint zero and
    are linked like any other.  Rows with equal doc_id each get a row; a null
    doc_id joins a group but never names it.  Other columns are ignored.
    """
    found = stored(documents.select("doc_id", fingerprint(text_bytes(), shingle).alias("fingerprint")), "fingerprints")
    placed = _placed(found, F.col("doc_id"), distance)
    groups = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(groups, "root").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The documents with one of each near-duplicate group kept: that with the smallest doc_id.

    All columns are kept.  Rows count one by one, also those that share a
    doc_id; a row with a null doc_id is kept only if its group has no other.
    """
    row = unused_name(documents, "row")
    rows = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = stored(rows.select(F.col(row).alias("row"), "doc_id", fingerprint(text_bytes(), shingle).alias("fingerprint")), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = _placed(found, first, distance).groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    gone = found.join(kept, "row", "left_anti").select(F.col("row").alias(row))
    return rows.join(gone, row, "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
