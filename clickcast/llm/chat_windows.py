"""Conversations as training windows under a token budget.

Prefix sums of turn tokens decide where a window ends, always between turns.
Every window starts with the system turn, repeats a limited stretch of earlier
turns as context, and adds new ones.  Only the assistant texts among the new
turns are targets, so a repeated text is never learnt twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>"
# Strings that this template or common chat formats give a meaning.  Inside a
# text a backslash goes after the bracket; one that is already there is doubled
# in number by one, which makes the change reversible.
_CONTROL = r"(?=\|(?:turn|end|im_start|im_end|endoftext|system|user|assistant)\|>|/?s>|/?INST\]|/?SYS>>)"
_ESCAPE = re.compile(r"([<\[]\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[]\\*)\\" + _CONTROL)
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE), re.DOTALL)
_TOKENS = re.compile(r"\w+|[^\w\s]")


def escaped(text: str) -> str:
    return _ESCAPE.sub(r"\1\\", text)


def unescaped(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def _role_line(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(line))


def count_tokens(text: str) -> int:
    """Words and punctuation marks: a fast stand-in for the length under a tokenizer."""
    return len(_TOKENS.findall(text))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of formatted text, as they were before formatting."""
    return [(_role_of(m[1]), unescaped(m[2])) for m in _TURN.finditer(text)]


class _Window:
    """The window being filled for one conversation."""

    def __init__(self, budget: int, history: int, count: Callable[[str], int]):
        self.budget, self.history, self.count = budget, history, count
        self.system: tuple[str, int] | None = None
        self.turns: list[tuple[str, int, int]] = []  # formatted turn, its tokens, where its target starts (-1: none)
        self.sums = [0]
        self.new_from = 0
        self.number = 0

    def add(self, role: str, text: str) -> tuple | None:
        """Take the next turn; returns the finished window that it no longer fits, if any."""
        head = f"{OPEN}{_role_line(role)}\n"
        turn = (head + escaped(text) + CLOSE, self.count(text), len(head) if role == "assistant" else -1)
        if role == "system" and self.system is None and not self.turns and not self.number:
            self.system = turn[:2]
            return None
        fixed = self.system[1] if self.system else 0
        done = None
        if len(self.turns) > self.new_from and fixed + self.sums[-1] + turn[1] > self.budget:
            done = self.finished()
            keep = len(self.turns)
            while keep and self.sums[-1] - self.sums[keep - 1] <= min(self.history, self.budget - fixed - turn[1]):
                keep -= 1
            self.turns = self.turns[keep:]
            self.new_from = len(self.turns)
            self.sums = [0]
            for _, tokens, _ in self.turns:
                self.sums.append(self.sums[-1] + tokens)
        self.turns.append(turn)
        self.sums.append(self.sums[-1] + turn[1])
        return done

    def finished(self) -> tuple:
        text, at = [self.system[0]] if self.system else [], len(self.system[0]) if self.system else 0
        fresh, targets = 0 if not self.number else None, []
        for n, (turn, _, target) in enumerate(self.turns):
            if n == self.new_from and fresh is None:
                fresh = at
            if n >= self.new_from and target >= 0:
                targets.append({"start": at + target, "end": at + len(turn) - len(CLOSE)})
            text.append(turn)
            at += len(turn)
        self.number += 1
        tokens = self.sums[-1] + (self.system[1] if self.system else 0)
        return self.number - 1, "".join(text), fresh or 0, targets, tokens, tokens > self.budget


WINDOW_SCHEMA = "window int, text string, new_from int, targets array<struct<start: int, end: int>>, n_tokens long, over_budget boolean"


def chat_windows(conversations: DataFrame, budget: int = 2048, history: int = 512, count: Callable[[str], int] = count_tokens) -> DataFrame:
    """Formatted windows of all conversations, one row each.

    ``conv_id``; ``window`` counts from 0; ``text``; ``new_from`` is the
    character from which the turns are new (the first window is all new);
    ``targets`` are the character ranges of new assistant texts, escaped;
    ``n_tokens``; ``over_budget`` marks a window whose single new turn alone
    exceeds the budget: turns are never cut or left out.

    Turns come in order of ``turn``, those without a number last; where it is
    equal, system turns come first, then role and text decide.  Null roles and
    texts count as empty, repeated rows as repeated turns.  Turns with a null
    ``conv_id`` are one conversation of their own.  A conversation is
    streamed turn by turn, never held whole; its windows are in one partition,
    together and in order.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    turns = conversations.select(
        F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )

    def windowed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, window, size, rows = None, None, 0, []
        for batch in batches:
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if window is None or conv != current:
                    if window is not None:
                        rows.append((current, *window.finished()))
                    current, window = conv, _Window(budget, history, count)
                done = window.add(role, text)
                if done:
                    rows.append((conv, *done))
                    size += len(done[1])
                if len(rows) >= 2000 or size > 8_000_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
        if window is not None:
            rows.append((current, *window.finished()))
        yield pd.DataFrame(rows, columns=columns)

    columns = ["conv_id", "window", "text", "new_from", "targets", "n_tokens", "over_budget"]
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), F.col("role") != "system", "role", "text")
    # As text, a null id stays apart from numbers, which pandas would turn into floats beside it.
    return ordered.mapInPandas(windowed, f"conv_id string, {WINDOW_SCHEMA}").withColumn("conv_id", F.col("conv_id").cast(id_type))
