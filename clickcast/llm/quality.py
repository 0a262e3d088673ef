"""Document quality from rule statistics and an isolation forest.

The rules measure a text: its words, symbols, repeated lines and repeated word
sequences.  Plain limits settle the clear cases.  For the rest a forest of
random splits, grown on measures of good documents, isolates what is unlike
them: the shorter the path to a leaf, the odder the text.  The path length
below which a document is rejected is calibrated on labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.llm.rows import stored, text_bytes

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SPACE = b" \t\n\r\x0b\x0c"
N_MEASURES = 8
_UPPER, _DIGITS, _MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?.,;:"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper", "n_digits", "n_marks", "n_lines")


def _count(text: bytes, of: bytes) -> int:
    return len(text) - len(text.translate(None, of))


def rule_counts(text: bytes) -> tuple[int, ...]:
    """The COUNTS of a UTF-8 text; words are runs without ASCII white space.

    ``n_dup_lines``: lines with a word that equal an earlier line.
    ``n_repeat_words``: words inside a sequence of three that occurs at least twice.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    threes = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(threes)) < len(threes):
        often, reach = Counter(threes), 0
        for at, three in enumerate(threes):
            if often[three] > 1:
                repeated += at + 3 - max(at, reach)
                reach = at + 3
    return (
        len(words), len(text) - _count(text, _CONTINUATION) - _count(text, _SPACE), _count(text, _SYMBOLS),
        len(lines) - len(set(lines)), repeated, len(set(words)), _count(text, _UPPER), _count(text, _DIGITS), _count(text, _MARKS), len(lines),
    )


def quality_counts(text: Column) -> Column:
    """``rule_counts`` of a binary text column as a struct."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([rule_counts(t) for t in texts], columns=list(COUNTS))

    return counted.asNondeterministic()(text)


def measures(counts: pd.DataFrame) -> np.ndarray:
    """Measures that do not depend on a text's length, one row per document."""
    c = {name: counts[name].to_numpy(float) for name in COUNTS}
    words, chars, lines = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1), np.maximum(c["n_lines"], 1)
    return np.c_[
        c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
        c["n_distinct_words"] / words**0.9, c["n_upper"] / chars, c["n_digits"] / chars, c["n_marks"] / words,
    ]


def _usual_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    return 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


class IsolationForest:
    """Random splits over rows of measures; ``threshold`` is the highest anomaly score of an accepted row."""

    def __init__(self, drawn: list[np.ndarray], low: np.ndarray, high: np.ndarray, seed: int = 11):
        """One tree for each array of rows; ``low`` and ``high`` bound the measures of all rows they were drawn from."""
        random = np.random.default_rng(seed)
        self.size = len(drawn[0])
        self.low, self.high = low, high
        self.trees = [self._grown(rows, random) for rows in drawn]
        self.threshold = 1.0

    def _grown(self, rows: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, ...]:
        """One tree as arrays: split column (-1: leaf), split value, left child, path length at a leaf."""
        nodes: list[list[float]] = [[]]
        todo = [(0, rows, 0)]
        limit = math.ceil(math.log2(max(self.size, 2))) + 4
        while todo:
            at, mine, depth = todo.pop()
            # The range is widened beyond the rows, so that values never seen can be cut off at once.
            low, high = mine.min(axis=0), mine.max(axis=0)
            margin = 0.1 * (self.high - self.low) + 1e-9
            if len(mine) <= 1 or depth >= limit or (low == high).all():
                nodes[at] = [-1, 0.0, 0, depth + _usual_path(len(mine))]
                continue
            column = int(random.integers(rows.shape[1]))
            value = random.uniform(low[column] - margin[column], high[column] + margin[column])
            nodes[at] = [column, value, len(nodes), 0.0]
            left = mine[:, column] < value
            for part in (mine[left], mine[~left]):
                nodes.append([-1, 0.0, 0, depth + 1.0] if not len(part) else [])
                if len(part):
                    todo.append((len(nodes) - 1, part, depth + 1))
        table = np.array(nodes)
        return table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, from 0 (usual) to 1 (isolated at once)."""
        total = np.zeros(len(rows))
        for column, value, child, path in self.trees:
            at = np.zeros(len(rows), int)
            while (inner := np.flatnonzero(column[at] >= 0)).size:
                here = at[inner]
                at[inner] = child[here] + (rows[inner, column[here]] >= value[here])
            total += path[at]
        return 2.0 ** (-total / len(self.trees) / max(_usual_path(self.size), 1.0))


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for counts in batches:
        counts = counts[~_fails_base(counts)]
        yield pd.DataFrame({"doc_id": counts["doc_id"], "good": counts["quality"].astype("int64"), "m": pd.Series(list(measures(counts)), counts.index, object)})


def _drawn(good: DataFrame, n: int, trees: int, sample: int) -> list[np.ndarray]:
    """For each tree the measures of ``sample`` of all ``n`` good documents, by a hash of tree and id."""
    # Four times the rows needed are ranked, so that no tree lacks any.
    last = int(-(2**63) + min(1.0, 4 * sample / n) * (2**64 - 2**12))
    places = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.struct(t.alias("tree"), F.xxhash64("doc_id", t).alias("place")))
    near = good.select("doc_id", "m", F.explode(F.filter(places, lambda p: p["place"] <= F.lit(last if 4 * sample < n else 2**63 - 1))).alias("p"))
    first = F.row_number().over(Window.partitionBy("p.tree").orderBy("p.place", "doc_id"))
    rows = near.select("p.tree", "m", first.alias("n")).filter(F.col("n") <= sample).orderBy("tree", "n").toPandas()
    return [np.stack(mine) for _, mine in rows.groupby("tree")["m"]]


def _best_threshold(scored: DataFrame) -> float:
    """The score up to which the share of good documents most exceeds that of bad ones; ``scored`` has ``anomaly, good``."""
    each = stored(scored.groupBy("anomaly").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")), "quality-scores")
    each = each.withColumn("part", F.floor(F.col("anomaly") * 4096))
    n_good, n_bad = each.agg(F.sum("good"), F.sum("bad")).first()
    if not n_bad:
        return 1.0
    gain = (F.col("good") * F.lit(n_bad) - F.col("bad") * F.lit(n_good)).cast("decimal(38,0)")
    # Running sums within each part of the scores, and over the few parts.
    parts = each.groupBy("part").agg(F.sum(gain).alias("all"))
    before = parts.select("part", F.coalesce(F.sum("all").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    running = F.sum(gain).over(Window.partitionBy("part").orderBy("anomaly")) + F.col("before")
    best = each.join(F.broadcast(before), "part").select("anomaly", running.alias("gain")).orderBy(F.desc("gain"), "anomaly").first()["anomaly"]
    after = each.filter(F.col("anomaly") > best).agg(F.min("anomaly")).first()[0]
    return (best + (best if after is None else after)) / 2


def fit_quality(documents: DataFrame, labels: DataFrame, trees: int = 100, sample: int = 256) -> IsolationForest | None:
    """A forest grown on good documents, with its threshold set on all good and bad ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; nulls are
    ignored).  As isolation forests do, every tree draws its own ``sample`` of
    rows, here from all good documents.  The threshold maximises the sum of
    the shares of good documents kept and bad ones rejected; without bad ones
    nothing is rejected.  Without good ones there is no forest.
    """
    marked = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("doc_id is not null and quality in (0, 1)")
    # Texts are counted where they are read, so that only their counts meet the labels.
    counts = documents.select("doc_id", quality_counts(text_bytes()).alias("c")).join(marked, "doc_id").select("doc_id", "quality", "c.*")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    measured = stored(counts.mapInPandas(_measured, f"doc_id {id_type}, good long, m array<double>"), "quality-measures")
    good = measured.filter("good = 1")
    n, *bounds = good.agg(F.count("*"), *[f(F.col("m")[i]) for f in (F.min, F.max) for i in range(N_MEASURES)]).first()
    if not n:
        return None
    forest = IsolationForest(_drawn(good, n, trees, sample), *np.array(bounds).reshape(2, N_MEASURES))
    shared = documents.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def anomaly(rows: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(np.stack(rows)) if len(rows) else [], dtype=float)

    forest.threshold = _best_threshold(measured.select(anomaly("m").alias("anomaly"), "good"))
    return forest


def _fails_base(counts):
    """Too few words, or more than half of them in repeated sequences; for a pandas frame."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def quality_verdicts(documents: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """Per document: ``doc_id``, the COUNTS, ``base_failed``, ``anomaly`` (0 to 1) and ``kept``.

    A document is kept if it passes the plain limits and its anomaly is at
    most the forest's threshold.  Null and empty texts have no words and fail.
    Without a forest only the plain limits decide and ``anomaly`` is 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, anomaly double, kept boolean")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forest = shared.value
        for texts in batches:
            out = pd.DataFrame([rule_counts(t) for t in texts], columns=list(COUNTS))
            out["base_failed"] = _fails_base(out)
            out["anomaly"] = forest.scores(measures(out)) if forest and len(out) else 0.0
            out["kept"] = ~out["base_failed"] & (out["anomaly"] <= (forest.threshold if forest else 1.0))
            yield out

    judged = judged.asNondeterministic()
    return documents.select("doc_id", judged(text_bytes()).alias("verdict")).select("doc_id", "verdict.*")
