"""Token ids of public vocabularies inside Spark tasks.

The caller's process reads a vocabulary file once and broadcasts its contents
(about a megabyte, whatever the corpus); every Python worker builds one encoder
from them and keeps it for later tasks.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

import numpy as np
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Splits text like the pattern that byte-level vocabularies are trained with, without backtracking.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: The encoder of a Python worker, with the mark of the broadcast it came from.
_ENCODER: list = [None, None]


def shared(spark: SparkSession, value: tuple) -> Broadcast:
    """What an encoder is built from, for all tasks, with a mark of its own."""
    return spark.sparkContext.broadcast((uuid.uuid4().hex, value))


def encoder(sent: Broadcast, build: Callable):
    """``build`` applied to the shared values, once per Python worker."""
    mark, value = sent.value
    if _ENCODER[0] != mark:
        _ENCODER[:] = [mark, build(*value)]
    return _ENCODER[1]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself where it prints, else the next free one from 256."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printed)]
    return {chr(b): b for b in printed} | {chr(256 + n): b for n, b in enumerate(others)}


def read_byte_level(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes with their ids, and the special tokens, of a ``tokenizers`` file with a byte-level vocabulary.

    Fails unless ids follow the order of the merges, because encoding then
    merges by id.
    """
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    special = {t["content"]: t["id"] for t in found["added_tokens"] if t["special"]}
    letters, vocabulary = byte_letters(), found["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in found["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: token ids do not follow the order of the merges")
    return {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}, special


class ByteLevel:
    """Encoder of a byte-level vocabulary; ``special`` tokens are found in texts unless there are none."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.allowed = set(special)
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]

    def ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())


class Pieces:
    """Encoder of a sentencepiece model, with the bytes that each of its pieces stands for."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [
            bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        ]
        self.sizes = np.array([len(token) for token in self.tokens], dtype=np.int64)

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)
