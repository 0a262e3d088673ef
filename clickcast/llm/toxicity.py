"""Toxic words in context by a linear-chain conditional random field.

Document labels are turned into token labels first: words, word beginnings and
pairs of words that occur in toxic documents far more often than chance allows
are cues, and a cue inside a toxic document is a toxic token.  The field then
learns from each word, its beginnings, its form and the words beside it, so
that the same word can be an insult in one place and harmless in another.
Forward-backward marginals give every word a probability; the expected number
of toxic words, seen against the length of the text, gives the document's
score, and words above one half are its offending spans.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.rows import forget_kept, stored

_WORDS = re.compile(r"\w+")
#: Lengths of the word beginnings that can be cues: stems of inflected words.
_STEMS = (4, 5, 6)
_CHUNK = 64
#: Twice the log-likelihood ratio from which a word or a word beginning is a cue.
_SURPRISING = 14.0
#: Documents whose words and pairs of words are counted together in memory.
_COUNTED_TOGETHER = 250


def _lowered(word: str) -> str:
    """Lower case, with the dotted capital I as a plain i."""
    return word.replace("İ", "i").lower()


def _stems(word: str) -> Iterator[str]:
    yield word
    for n in _STEMS:
        if len(word) > n:
            yield word[:n] + "*"


def _form(word: str) -> str:
    if word.isalpha():
        return "=upper" if len(word) > 1 and word.isupper() else "=title" if word[0].isupper() else "=lower"
    return "=mixed"


def _own(word: str) -> list[str]:
    """Features of a word itself; those of its neighbours are ``<word`` (before it) and ``>word`` (after it)."""
    return [*_stems(_lowered(word)), _form(word)]


@dataclass
class ToxicityModel:
    """The field's weights for a toxic word, its transitions (from, to), and the calibration of document scores."""

    weights: dict[str, float] = field(default_factory=dict)
    transition: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    calibration: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def __post_init__(self) -> None:
        self.known: dict[str, int]  # rows of the table
        self.forget_words()

    def _parts(self, word: str) -> tuple[float, float, float]:
        """What a word adds to the evidence at its own place, at the next word and at the word before."""
        get, low = self.weights.get, _lowered(word)
        own = get(low, 0.0) + get(_form(word), 0.0)
        for n in _STEMS:
            if len(low) <= n:
                break
            own += get(low[:n] + "*", 0.0)
        return own, get("<" + low, 0.0), get(">" + low, 0.0)

    def forget_words(self) -> None:
        """Free the table of words met so far; it fills again when it is needed."""
        self.known, self.table = {}, np.zeros((0, 3))

    def evidence(self, words: list[str]) -> np.ndarray:
        """The log-odds that each word is toxic, as its features and neighbours have it."""
        fresh = set(words).difference(self.known)
        if len(self.known) + len(fresh) > len(self.table):
            self.known, fresh = {}, set(words)
            self.table = np.zeros((max(300_000, len(fresh)), 3))
        if fresh:
            start = len(self.known)
            self.known.update(zip(fresh, range(start, start + len(fresh))))
            self.table[start : len(self.known)] = [self._parts(word) for word in fresh]
        own, after, before = self.table[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].T
        own[1:] += after[:-1]
        own[:-1] += before[1:]
        return own

    def marginals(self, words: list[str]) -> list[float]:
        """The probability of every word to be toxic, by one pass ahead and one back over the ratio of both states."""
        (stay, enter), (leave, remain) = np.exp(self.transition).tolist()
        odds = np.exp(np.clip(self.evidence(words), -50, 50)).tolist()
        ahead, ratio = [], 0.0
        for e in odds:
            ratio = e * (enter + ratio * remain) / (stay + ratio * leave)
            ahead.append(ratio)
        behind, back = [], 1.0
        for e in reversed(odds):
            behind.append(back)
            back *= e
            back = (leave + remain * back) / (stay + enter * back)
        both = np.array(ahead) * np.array(behind[::-1])
        return (both / (1.0 + both)).tolist()

    def score(self, expected: float, length: int) -> float:
        """Probability that a document of ``length`` words is toxic, given its expected number of toxic words."""
        offset, slope, dilution = self.calibration
        return 1.0 / (1.0 + math.exp(-max(-500.0, min(500.0, offset + slope * math.log1p(expected) + dilution * math.log1p(length)))))


def _fit_field(model: ToxicityModel, chunks: list[list[str]], labels: list[bytes], weight: np.ndarray, steps: int = 100) -> None:
    """Maximum likelihood of the token labels by gradient ascent over weighted stretches of text.

    Features seen fewer than three times are left out.
    """
    shape = (len(chunks), _CHUNK)
    width = len(_STEMS) + 4
    names = []
    for words in chunks:
        low = [_lowered(w) for w in words]
        for at, word in enumerate(words):
            names.append(_own(word) + (["<" + low[at - 1]] if at else []) + ([">" + low[at + 1]] if at + 1 < len(low) else []))
    counts = Counter(f for features in names for f in features)
    index = {f: n for n, f in enumerate((f for f, n in counts.items() if n >= 3), 1)}  # 0: no feature
    ids, seen, toxic = np.zeros((*shape, width), np.int32), np.zeros(shape, bool), np.zeros(shape, bool)
    every = iter(names)
    for row, marks in enumerate(labels):
        seen[row, : len(marks)] = True
        toxic[row, : len(marks)] = np.frombuffer(marks, np.uint8) == 1
        for at in range(len(marks)):
            found = [index[f] for f in next(every) if f in index]
            ids[row, at, : len(found)] = found
    before = np.c_[np.zeros(len(chunks), bool), toxic[:, :-1]]
    each = weight[:, None] * seen
    true_moves = np.array([[(each * ((before == a) & (toxic == b))).sum() for b in (0, 1)] for a in (0, 1)])
    flat, total = ids.reshape(-1), each.sum()
    size = len(index) + 1
    theta, speed, power = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for step in range(1, steps + 1):
        moves = np.exp(theta[size:].reshape(2, 2))
        odds = np.exp(np.clip(theta[:size][ids].sum(axis=2), -50, 50))
        alphas, ahead = [], np.tile([1.0, 0.0], (len(chunks), 1))
        for t in range(_CHUNK):
            alphas.append(ahead)
            following = ahead @ moves
            following[:, 1] *= odds[:, t]
            ahead = np.where(seen[:, t, None], following / following.sum(axis=1, keepdims=True), ahead)
        back, found, expected_moves = np.ones((len(chunks), 2)), np.zeros(shape), np.zeros((2, 2))
        for t in reversed(range(_CHUNK)):
            out = back * np.c_[np.ones(len(chunks)), odds[:, t]]
            pair = alphas[t][:, :, None] * moves[None] * out[:, None, :]
            pair /= pair.sum(axis=(1, 2))[:, None, None]
            expected_moves += (pair * each[:, t, None, None]).sum(axis=0)
            found[:, t] = pair[:, :, 1].sum(axis=1)
            earlier = out @ moves.T
            back = np.where(seen[:, t, None], earlier / earlier.sum(axis=1, keepdims=True), back)
        missing = np.repeat((each * (toxic - found)).reshape(-1), width)
        grad = np.r_[np.bincount(flat, missing, size), (true_moves - expected_moves).ravel()] / total - 1e-6 * theta
        grad[0] = 0.0
        speed, power = 0.9 * speed + 0.1 * grad, 0.99 * power + 0.01 * grad**2
        theta += 0.1 * speed / (1 - 0.9**step) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    model.weights = {f: float(theta[n]) for f, n in index.items()}
    model.transition = theta[size:].reshape(2, 2)


def _sketch(text: str) -> int:
    """The smallest hash of five words in a row: near copies of a text mostly have the same one."""
    words = _WORDS.findall(text.lower())
    return min((xxhash.xxh64_intdigest(" ".join(words[at : at + 5])) >> 1 for at in range(max(1, len(words) - 4))), default=0)


def _fit_calibration(model: ToxicityModel, expected: np.ndarray, length: np.ndarray, toxic: np.ndarray) -> None:
    """Logistic curve from the logarithms of expected toxic words and all words to the label, with a small ridge, by Newton steps."""
    x = np.c_[np.ones(len(expected)), np.log1p(expected), np.log1p(length)]
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        grad = x.T @ (toxic - p) - 0.01 * beta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), grad)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    model.calibration = tuple(beta.tolist())


def _marked(words: list[str], cues: set[str]) -> bytes:
    """1 for every word that is a cue by itself, or with the word beside it where neither is one alone."""
    low = [_lowered(w) for w in words]
    marks = bytearray(any(f in cues for f in _stems(w)) for w in low)
    alone = bytes(marks)
    for at in range(1, len(low)):
        if not alone[at] and not alone[at - 1] and f"{low[at - 1]} {low[at]}" in cues:
            marks[at - 1] = marks[at] = 1
    return bytes(marks)


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_per_class: int = 3000, max_chunks: int = 2500) -> ToxicityModel:
    """Fit on labelled documents: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; nulls are ignored).

    At most ``max_per_class`` toxic and twice as many other documents are
    used, chosen by a hash of their id, with their whole texts; near copies
    count once, or the rare words they share would look like cues.  The field
    learns from at most ``max_chunks`` stretches of 64 words with cues and as
    many without, weighted to stand for all of them.  Without toxic or without
    other examples every document scores 0.
    """
    marked = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter("doc_id is not null and toxic is not null")
    some = lambda value, n: marked.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = some(1, max_per_class).unionByName(some(0, 2 * max_per_class))
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")

    @F.pandas_udf("long")
    def sketch(column: pd.Series) -> pd.Series:
        forget_kept()
        return column.map(_sketch)

    sample = stored(texts.select("toxic", "text", sketch("text").alias("sketch")).dropDuplicates(["toxic", "sketch"]).drop("sketch"), "toxicity-sample")

    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_kept()
        for rows in (batch.iloc[at : at + _COUNTED_TOGETHER] for batch in batches for at in range(0, len(batch), _COUNTED_TOGETHER)):
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for toxic, text in zip(rows["toxic"], rows["text"]):
                words = [_lowered(w) for w in _WORDS.findall(text)]
                counts[toxic].update({f for w in set(words) for f in _stems(w)})
                counts[toxic].update({f"{a} {b}" for a, b in zip(words, words[1:])})
            names = [*counts[1], *(f for f in counts[0] if f not in counts[1])]
            yield pd.DataFrame({"feature": names, "in_toxic": [counts[1][f] for f in names], "in_other": [counts[0][f] for f in names]})

    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    model = ToxicityModel()
    if not size.get(1) or not size.get(0):
        model.calibration = (-500.0, 0.0, 0.0)
        return model
    usual = size[1] / (size[0] + size[1])
    seen = F.col("in_toxic") + F.col("in_other")
    share = F.col("in_toxic") / seen
    # Twice the log-likelihood ratio of the feature's share of toxic documents against the usual share.
    surprise = 2 * (F.col("in_toxic") * F.log(share / usual) + F.when(share < 1, F.col("in_other") * F.log((1 - share) / (1 - usual))).otherwise(0.0))
    totals = (
        sample.mapInPandas(counted, "feature string, in_toxic long, in_other long")
        .groupBy("feature").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_other").alias("in_other"))
        .filter(seen >= 3).withColumn("pair", F.col("feature").contains(" "))
    )
    candidates = stored(totals, "toxicity-features")
    # So many pairs are compared that some are surprising by chance: less than one, from twice the logarithm of their number on.
    enough = F.when(F.col("pair"), 2 * math.log(max(1, candidates.filter("pair").count()))).otherwise(_SURPRISING)
    cues = {r.feature for r in candidates.filter((F.col("in_toxic") >= 3) & (share > 0.8) & (surprise > enough)).select("feature").collect()}

    def chunked(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for toxic, text in zip(rows["toxic"], rows["text"]):
                words = _WORDS.findall(text)
                marks = _marked(words, cues)
                for at in range(0, len(words), _CHUNK):
                    part = marks[at : at + _CHUNK]
                    out.append((1 in part, " ".join(words[at : at + _CHUNK]), part if toxic else bytes(len(part))))
            yield pd.DataFrame(out, columns=["cued", "words", "labels"])

    chunks = stored(sample.mapInPandas(chunked, "cued boolean, words string, labels binary"), "toxicity-chunks")
    number = {r.cued: r["count"] for r in chunks.groupBy("cued").count().collect()}
    part = lambda cued: chunks.filter(F.col("cued") == cued).orderBy(F.xxhash64("words"), "words", "labels").limit(max_chunks)
    learnt = part(True).unionByName(part(False)).collect()
    if learnt:
        weight = np.array([max(1.0, number[r.cued] / max_chunks) for r in learnt])
        _fit_field(model, [r.words.split(" ") for r in learnt], [bytes(r.labels) for r in learnt], weight)
    scored = sample.select("toxic", toxicity(F.col("text"), model, documents).alias("found")).select("toxic", "found.expected", "found.n_words").toPandas()
    _fit_calibration(model, *(scored[c].to_numpy(float) for c in ("expected", "n_words", "toxic")))
    return model


def toxicity(text: Column, model: ToxicityModel, frame: DataFrame) -> Column:
    """Struct of ``score``, ``expected`` (number of toxic words), ``n_words`` and ``spans`` for a text column of ``frame``.

    ``spans`` has start and exclusive end, in characters, of every word that is
    toxic with a probability of at least one half.  Null and empty texts have
    no words and get the score of a text without toxic words.
    """
    shared = frame.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, expected double, n_words long, spans array<struct<start: int, end: int>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget_kept()
        model = shared.value
        for texts in batches:
            out = []
            for text in texts:
                found = model.marginals(_WORDS.findall(text))
                spans = [{"start": m.start(), "end": m.end()} for m, p in zip(_WORDS.finditer(text), found) if p >= 0.5] if found and max(found) >= 0.5 else []
                expected = sum(found)
                out.append((model.score(expected, len(found)), expected, len(found), spans))
            yield pd.DataFrame(out, columns=["score", "expected", "n_words", "spans"])
        model.forget_words()

    return scored.asNondeterministic()(F.coalesce(text.cast("string"), F.lit("")))


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents whose toxicity score is below ``threshold``, with all their columns."""
    kept = [F.col(f"`{c}`") for c in documents.columns]
    return documents.select(F.struct(*kept).alias("row"), toxicity(F.col("text"), model, documents).alias("toxicity")).filter(F.col("toxicity.score") < threshold).select("row.*")
