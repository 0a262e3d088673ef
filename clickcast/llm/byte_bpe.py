"""Byte-level BPE token ids by a finite-state transducer, and their streaming decoding.

The merge ranks are compiled into a transducer over bytes.  Every prefix of a
text has exactly one last token under the merge rules: the one that the last
token before it tolerates as its right neighbour.  A state holds the bytes not
yet settled with their last tokens; it is settled once every way in which the
text can go on agrees on it, which is after fewer bytes than the longest token
has.  States and moves are made when a text first needs them and then reused,
so the part of the automaton that real text visits is a table.
"""

from __future__ import annotations

import base64
from bisect import insort
from collections.abc import Iterator
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.rows import kept

#: How a text is split before merging; no token crosses a split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_START = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file: base64 and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class Transducer:
    """Token ids of byte strings under merge ranks; grows its table as it meets new text."""

    #: States and remembered words kept at most; beyond that a table starts afresh, which costs time only.
    max_states, max_words = 300_000, 500_000

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        # The tokens as a tree of bytes: node and byte to the next node, the rank that ends at a node, and whether longer tokens go on.
        self.next_nodes: dict[int, int] = {}
        self.node_ranks: list[int] = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.next_nodes.setdefault(node << 8 | byte, len(self.node_ranks))
                if node == len(self.node_ranks):
                    self.node_ranks.append(-1)
            self.node_ranks[node] = rank
        self.goes_on = bytearray(len(self.node_ranks))
        for key in self.next_nodes:
            self.goes_on[key >> 8] = 1
        self.spines: dict[tuple[int, bool], list[tuple[bytes, float]]] = {}
        self.tolerated: dict[tuple[int, int], bool] = {}
        # Ids of pieces, and of words with a blank before them, which is left out of the key.
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self._restart()

    def _restart(self) -> None:
        # Of each state: the last settled token, the last token of each prefix of the unsettled bytes,
        # and where a longer token may still start, followed by the nodes that these have reached.
        self.states: list[tuple[int, tuple[int, ...], tuple[int, ...]]] = [(_START, (), ())]
        self.settled: dict[tuple[int, tuple[int, ...]], int] = {}
        self.moves: dict[int, int] = {}  # state and byte to the next state, negative where tokens are emitted
        self.emitted: dict[int, tuple[int, ...]] = {}  # tuples of numbers, unlike lists, cost the garbage collector nothing

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [(self.ranks.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            at = min(ranked)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _spine(self, token: int, right: bool) -> list[tuple[bytes, float]]:
        """The parts that stand at one edge of a token while it is merged, each with the rank that ends it."""
        found = self.spines.get((token, right))
        if found is None:
            part, until = self.tokens[token], float("inf")
            found = [(part, until)]
            while halves := self._halves(part):
                until, part = self.ranks[part], halves[right]
                found.append((part, until))
            self.spines[token, right] = found
        return found

    def _tolerates(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side: no merge across their border comes before their own merges."""
        rank = self.ranks.get
        found = self.tolerated[left, right] = not any(
            (merge := rank(a + b)) is not None and merge < a_until and merge <= b_until
            for a, a_until in self._spine(left, True)
            for b, b_until in self._spine(right, False)
        )
        return found

    def _path(self, last: tuple[int, ...], end: int) -> tuple[int, ...]:
        """Tokens of the first ``end`` unsettled bytes."""
        out = []
        while end:
            token = last[end - 1]
            out.append(token)
            end -= self.sizes[token]
        return tuple(out[::-1])

    def _move(self, state: int, byte: int) -> int:
        before, last, starts = self.states[state]
        following_node, node_ranks, goes_on = self.next_nodes.get, self.node_ranks, self.goes_on
        token, open_starts, reached = -1, [], []
        for at, node in zip((*starts[: len(starts) // 2], len(last)), (*starts[len(starts) // 2 :], 0)):
            node = following_node(node << 8 | byte)
            if node is None:
                continue
            if token < 0 <= (found := node_ranks[node]):
                left = last[at - 1] if at else before
                fits = left == _START or self.tolerated.get((left, found))
                if fits or (fits is None and self._tolerates(left, found)):
                    token = found
            if goes_on[node]:
                open_starts.append(at)
                reached.append(node)
        if token < 0:
            raise ValueError("the ranks lack single bytes or tokens that other tokens are merged from")
        last += (token,)
        cut = self._agreed(last, open_starts)
        key, following = state << 8 | byte, len(self.states)
        if not cut:
            self.states.append((before, last, (*open_starts, *reached)))
            self.moves[key] = following
            return following
        before, rest = last[cut - 1], last[cut:]
        following = self.settled.setdefault((before, rest), following)
        if following == len(self.states):
            self.states.append((before, rest, (*[at - cut for at in open_starts], *reached)))
        self.emitted[key] = self._path(last, cut)
        self.moves[key] = -following
        return -following

    def _agreed(self, last: tuple[int, ...], open_starts: list[int]) -> int:
        """How many leading bytes have tokens that stay whatever follows.

        Later tokens start at an open start or at the end; followed back, the
        tokens before those places meet where the text is settled.
        """
        if not open_starts:
            return len(last)
        if not open_starts[0]:
            return 0
        places = [*open_starts, len(last)]
        while len(places) > 1:
            end = places.pop()
            start = end - self.sizes[last[end - 1]]
            if start not in places:
                insort(places, start)
        return places[0]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text."""
        if len(self.states) > self.max_states:
            self._restart()
        state, out, moves = 0, [], self.moves.get
        for byte in piece:
            following = moves(state << 8 | byte)
            if following is None:
                following = self._move(state, byte)
            if following < 0:
                out += self.emitted[state << 8 | byte]
                following = -following
            state = following
        last = self.states[state][1]
        out += self._path(last, len(last))
        return out

    def _encode_pieces(self, text: str) -> bytes:
        out = []
        for piece in _PIECES(text):
            known, key = (self.words, piece[1:]) if piece[0] == " " else (self.pieces, piece)
            ids = known.get(key)
            if ids is None:
                ids = self.older_words.get(key) if known is self.words else None
                if ids is None:
                    ids = self.encode(piece.encode("utf-8"))
                    ids = pack(f"<{len(ids)}I", *ids)
                if len(piece) < 40:
                    known[key] = ids
            out.append(ids)
        return b"".join(out)

    def encode_text(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit numbers.

        Where single blanks part the words, every word is split and encoded
        alike wherever it stands, so its ids are looked up.
        """
        if len(self.pieces) > self.max_words:
            self.pieces.clear()
        if len(self.words) > self.max_words // 2:  # words that come up again move on to the new table
            self.words, self.older_words = {}, self.words
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self._encode_pieces(text)
        known, out = self.words, [self._encode_pieces(first)]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                if not word or word[0].isspace() or word[-1].isspace():
                    return self._encode_pieces(text)
                ids = self.older_words.get(word) or self._encode_pieces(" " + word)
                if len(word) < 24 and "\n" not in word:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


_PIECES = regex.compile(SPLIT).findall


class Utf8Stream:
    """Incremental UTF-8 decoder: turns byte chunks into text and holds back a character that is not complete yet."""

    def __init__(self) -> None:
        self.held = b""

    def feed(self, chunk: bytes) -> str:
        data = self.held + chunk
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # a lead byte: does its character end within the data?
                if back < (2 if byte < 0xE0 else 3 if byte < 0xF0 else 4):
                    cut -= back
                break
            if byte < 0x80:
                break
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        """The text of bytes that never became a whole character."""
        rest, self.held = self.held.decode("utf-8", "replace"), b""
        return rest


def decode_stream(ids: bytes, tokens: dict[int, bytes], step: int = 4096) -> Iterator[str]:
    """The text of packed token ids, ``step`` tokens at a time; characters may be split across tokens."""
    stream = Utf8Stream()
    numbers = np.frombuffer(ids, "<u4")
    for at in range(0, len(numbers), step):
        yield stream.feed(b"".join(map(tokens.__getitem__, numbers[at : at + step].tolist())))
    yield stream.close()


def _transducer(shared) -> Transducer:
    """One transducer per Python worker, so that what it has learnt serves later tasks; by a hash of the ranks."""
    key, ranks = shared.value
    return kept(("ranks", key), lambda: Transducer(ranks))


class Tokenizer:
    """Column functions for one vocabulary of merge ranks.

    Ids are kept packed: little-endian unsigned 32-bit numbers in one binary
    value.  Null texts encode like empty ones, to no ids.  Special tokens are
    ordinary text.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        ranks = read_ranks(ranks_path)
        self.shared = spark.sparkContext.broadcast((hash(frozenset(ranks.items())), ranks))

    def encode(self, text: Column) -> Column:
        shared = self.shared

        @F.pandas_udf("binary")
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            transducer = _transducer(shared)
            for texts in batches:
                yield pd.Series([transducer.encode_text(t) for t in texts], dtype=object)

        return encoded(F.coalesce(text.cast("string"), F.lit("")))

    def decode(self, ids: Column) -> Column:
        shared = self.shared

        @F.pandas_udf("string")
        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            tokens = {rank: token for token, rank in shared.value[1].items()}
            for packed in batches:
                yield pd.Series(["".join(decode_stream(p, tokens)) for p in packed], dtype=object)

        return decoded(ids)

    def round_trip(self, text: Column) -> Column:
        """Struct of ``ids`` and ``decoded``, the text that these ids give back: both from one pass over the text."""
        shared = self.shared

        @F.pandas_udf("ids binary, decoded string")
        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            transducer = _transducer(shared)
            for texts in batches:
                ids = [transducer.encode_text(t) for t in texts]
                yield pd.DataFrame({"ids": ids, "decoded": ["".join(decode_stream(i, transducer.tokens)) for i in ids]}, dtype=object)

        return both.asNondeterministic()(F.coalesce(text.cast("string"), F.lit("")))


def tokenised(documents: DataFrame, ranks_path: str) -> DataFrame:
    """The documents with ``token_ids`` (packed) and ``n_tokens`` in place of ``text``; all other columns stay."""
    tokenizer = Tokenizer(documents.sparkSession, ranks_path)
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "token_ids", "n_tokens")]
    encoded = documents.select(*others, tokenizer.encode(F.col("text")).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.expr("cast(length(token_ids) / 4 as bigint)"))
