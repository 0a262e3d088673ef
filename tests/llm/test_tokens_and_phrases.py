"""Packing, token alignment and phrases against plain versions.  All texts here are made up for the tests."""

import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from clickcast.llm.collocations import collocations, filter_shards, read_filter, scattered, summed
from clickcast.llm.sequence_packing import minimum_slack, packed, training_sequences
from clickcast.llm.token_alignment import linked, token_alignment
from clickcast.llm.vocabularies import ByteLevel, read_byte_level

ODD = ["", None, " ", "a", "  two  blanks ", "tab\tand\nline \r\n", "ünïcödé 漢字 🙂🙂", "<|endoftext|>", "x <|endoftext|> y", "▁under", "don't we'll I'D",
       "   odd blanks　", "0123456789" * 30, "=" * 300, "same text", "same text", "end  "]


@pytest.fixture(scope="module")
def byte_level():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts():
    rng = random.Random(5)
    parts = ["a", "the", " ", "  ", "\n", "\t", ".", "é", "ß", "'s", "'re", "12", "漢", "🙂", "<|endoftext|>", " ", "-", "Word"]
    return ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)]


@pytest.mark.parametrize("special", [True, False])
def test_ids_are_those_of_the_tokenizers_library(byte_level, special):
    ranks, names = read_byte_level(byte_level)
    ours, theirs = ByteLevel(ranks, names if special else {}), tokenizers.Tokenizer.from_file(byte_level)
    theirs.encode_special_tokens = not special
    for text in filter(None, _texts()):
        assert ours.ids(text).tolist() == theirs.encode(text, add_special_tokens=False).ids, text


def test_plan_uses_every_piece_once_and_few_sequences():
    rng = random.Random(2)
    for size, n in [(10, 40), (100, 500), (1024, 5000), (1024, 0), (7, 1)]:
        counts = Counter(min(size, 1 + int(rng.expovariate(3 / size))) for _ in range(n))
        plan = minimum_slack(counts, size)
        used = Counter()
        for chosen, times in plan:
            assert times > 0 and sum(k * c for k, c in chosen.items()) <= size
            used.update({k: c * times for k, c in chosen.items()})
        assert used == counts
        least = -(-sum(k * c for k, c in counts.items()) // size)
        assert sum(times for _, times in plan) <= least * 1.02 + 2
    # With many pieces of each length, the plan stays as short.
    assert len(minimum_slack({n: 10**12 + n for n in range(1, 1025)}, 1024)) < 10_000


def test_packing_round_trip(spark, documents, byte_level):
    texts = ODD + ["word " * n for n in (5, 62, 63, 64, 65, 200)] + ["last"]
    frame = documents(texts).withColumn("length", F.lit("x")).withColumn("sequence_id", F.lit(1)).repartition(3)
    pieces = packed(frame, byte_level, end_id=2, size=64)
    rows = pieces.collect()
    theirs = tokenizers.Tokenizer.from_file(byte_level)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
    for doc, text in enumerate(texts):
        found = sorted(by_doc[doc], key=lambda r: r.piece)
        ids = b"".join(r.ids for r in found)
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.piece for r in found] == list(range(len(found)))
        assert [r.start for r in found] == [sum(p.length for p in found[:n]) for n in range(len(found))]
        assert all(r.length == 64 for r in found[1:])
    whole = {r.sequence_id: r.ids for r in training_sequences(pieces).collect()}
    for sequence, held in by_sequence.items():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at and whole[sequence][4 * at : 4 * (at + r.length)] == r.ids
            at += r.length
        assert at <= 64 and len(whole[sequence]) == 4 * at
    assert packed(frame.limit(0), byte_level, end_id=2).count() == 0


def _slow_alignment(texts, byte_level, pieces):
    a_side, b_side = tokenizers.Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
    a_side.encode_special_tokens = True
    ranks = {i: t for t, i in read_byte_level(byte_level)[0].items()}
    b_bytes = lambda i: bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()
    found, holders = [], Counter()
    for text in texts:
        a = [(i, ranks[i]) for i in a_side.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, b_bytes(i)) for i in b_side.encode(text)] if text else []
        if not text or b"".join(x[1] for x in a) != f" {text}".encode() or b"".join(x[1] for x in b) != f" {text}".encode():
            found.append(([], 0, 0, []))
            continue
        ends = [list(itertools.accumulate(len(x[1]) for x in side)) for side in (a, b)]
        both = sorted(set(ends[0]) & set(ends[1]))
        groups = [tuple([i for (i, _), e in zip(side, at) if low < e <= high] for side, at in zip((a, b), ends)) for low, high in zip([0, *both], both)]
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        holders.update(set(links))
        found.append((groups, len(a), len(b), links))
    best = defaultdict(int)
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    return [(n_a, n_b, len(groups), len(links), ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups),
             sum(holders[p] == best[p[0]] for p in links), sum(holders[p] for p in links)) for groups, n_a, n_b, links in found]


@pytest.mark.parametrize("broadcast_pairs", [0, 10**6])
def test_alignment_equals_a_plain_one(documents, byte_level, pieces, broadcast_pairs):
    texts = _texts()
    frame = documents(texts).withColumn("pairs", F.lit(1)).repartition(3)
    rows = sorted(token_alignment(frame, byte_level, pieces, broadcast_pairs=broadcast_pairs).collect(), key=lambda r: r.doc_id)
    expected = _slow_alignment(texts, byte_level, pieces)
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in rows] == expected
    assert sum(not e[0] for e in expected) >= 3  # null, empty and a text that the second tokenizer changes
    assert token_alignment(frame.limit(0), byte_level, pieces).count() == 0


def test_links_of_long_groups():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 5, 90), rng.integers(0, 7, 80)
    group, pairs, times = linked(a, b, np.r_[np.zeros(85, int), np.ones(5, int)], np.r_[np.zeros(78, int), np.ones(2, int)], 100)
    found = Counter()
    for g, p, t in zip(group.tolist(), pairs.tolist(), times.tolist()):
        found[g, p] += t
    expected = Counter((0, x * 100 + y) for x in a[:85].tolist() for y in b[:78].tolist()) + Counter((1, x * 100 + y) for x in a[85:].tolist() for y in b[78:].tolist())
    assert found == expected and len(pairs) < 60


@pytest.mark.parametrize("bits", [(6, 6), (17, 17), (34, 17), (34, 34), (64, 64)])
def test_filters_lose_nothing(bits):
    rng = np.random.default_rng(bits)
    left, right = (rng.integers(0, (1 << b) - 1, 3000, dtype=np.uint64, endpoint=True) for b in bits)
    assert all((x == y).all() for x, y in zip((left, right), scattered(*scattered(left, right, bits), bits, back=True)))
    keys = summed(*scattered(left, right, bits), rng.integers(1, 600, 3000))
    for shard_bits in (0, 3, 6):
        rows = list(filter_shards(*keys, bits, shard_bits))
        back = [np.concatenate(c) for c in zip(*(read_filter(row, bits, shard_bits) for row in rows))]
        assert all((x == y).all() for x, y in zip(keys, back))


def _slow_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        found = []
        for p, a in phrases.items():
            if any(100 * b >= 80 * a and inside(p, q) for q, b in phrases.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, n, p.decode(), -a, left, right, totals[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(8)
    words = ["new", "York", "city", "of", "the", "é", "a", "A", "\x01x", "times", "rare"]
    said = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randrange(80)))
    rows = [(rng.choice(["en", "en", "de", None, "und"]), said()) for _ in range(200)]
    rows += [("en", None), (None, ""), ("fr", "one two"), ("en", "new york city " * 300), ("es", "uno dos " * 40)] + [("en", "same words again here and there")] * 35
    frame = spark.createDataFrame(rows, "lang string, text string").withColumn("words", F.lit(1)).withColumn("n", F.lit("x")).repartition(4)
    for least, top in ((3, 2000), (30, 7)):
        found = sorted(tuple(r) for r in collocations(frame, least=least, top=top).collect())
        assert found == _slow_collocations(rows, least, top)
        assert len(found) > 10
    assert collocations(frame.limit(0)).count() == 0
