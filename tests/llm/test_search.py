"""Duplicate, passage and contamination search against brute force over small made-up texts."""

import random
import re
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from clickcast.llm.components import component_roots
from clickcast.llm.contamination import benchmark_overlap, without_contaminated
from clickcast.llm.near_duplicates import fingerprint_links, near_duplicate_groups, without_near_duplicates
from clickcast.llm.repeated_passages import repeated_passages, word_codes


def _words(rng, n, size=4000):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def _slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _slow_groups(prints, distance):
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= distance)
    return group


def test_near_duplicate_groups_match_brute_force(documents):
    rng = random.Random(3)
    base = _words(rng, 300)
    texts = [None, "", " \n", "One two", "one  TWO", "Ünï cödé straße", " ".join(base), " ".join(base)]
    for _ in range(40):
        copy = list(base)
        copy[rng.randrange(300)] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(_words(rng, 40)) for _ in range(20)]
    docs = documents(texts).withColumn("fingerprint", F.lit("mine"))
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    prints = {n: _slow_simhash(t) for n, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == _slow_groups(prints, 2)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.component_id == i}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rows = [(1, "a b c d", 0), (5, "a b c d", 1), (5, "other words than these", 2), (7, "other words than these", 3), (8, "twice the same", 4), (8, "twice the same", 5)]
    rows += [(None, "no name at all", 6), (None, "no name at all", 7), (None, "a b c d", 8)]
    kept = [(r.doc_id, r.text) for r in without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, row int")).collect()]
    assert sorted(kept, key=str) == sorted([(1, "a b c d"), (5, "other words than these"), (8, "twice the same"), (None, "no name at all")], key=str)


def test_crowded_posting_lists_lose_no_link(spark):
    """Many fingerprints that share six bytes, so that members are looked up instead of compared."""
    rng = random.Random(5)
    prints = sorted({0x0123456789AB0000 | rng.randrange(1 << 16) for _ in range(500)} | {rng.getrandbits(62) for _ in range(50)})
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    roots = {r.node: r.root for r in component_roots(links, "a", "b").collect()}
    assert {p: roots.get(p, p) for p in prints} == _slow_groups({p: p for p in prints}, 2) or _same_parts(roots, prints)


def _same_parts(roots, prints):
    slow = _slow_groups({p: p for p in prints}, 2)
    return len({(roots.get(p, p), slow[p]) for p in prints}) == len({roots.get(p, p) for p in prints}) == len(set(slow.values()))


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(200)] + [(500, 500), (None, 7)], "a long, b long")
    assert {(r.node, r.root) for r in component_roots(links, "a", "b").collect()} == {(n, 0) for n in range(1, 201)}


def test_repeated_passages_match_brute_force(documents):
    rng = random.Random(7)
    passages = [_words(rng, n) for n in (49, 50, 51, 80, 130)]
    texts = [None, "", "short text", "again " * 200, "again " * 120]
    for n in range(60):
        words = _words(rng, rng.randrange(20, 200))
        at = rng.randrange(len(words))
        texts.append(" ".join(words[:at] + passages[n % 5][rng.randrange(3) :] + words[at:]))
    owners = defaultdict(set)
    split = {n: (t or "").split() for n, t in enumerate(texts)}
    for n, words in split.items():
        for at in range(len(words) - 49):
            owners[tuple(words[at : at + 50])].add(n)
    want = {}
    for n, words in split.items():
        inside = {k for at in range(len(words) - 49) if len(owners[tuple(words[at : at + 50])]) > 1 for k in range(at, at + 50)}
        if inside:
            want[n] = inside
    rows = repeated_passages(documents(texts)).collect()
    assert {r.doc_id: {k for s in r.spans for k in range(s.start, s.end)} for r in rows} == want
    group = {n: n for n in want}
    for _ in want:
        for held in owners.values():
            if len(held) > 1:
                group |= dict.fromkeys(held, min(group[n] for n in held))
    assert {r.doc_id: r.component_id for r in rows} == group


def test_49_shared_words_are_no_passage_even_next_to_words_with_similar_hashes(documents):
    rng, seen, pairs = random.Random(17), {}, []
    for n in range(4000):
        word = f"x{n}"
        code = int(word_codes(word.encode())[0]) >> 48
        if code in seen:
            pairs.append((seen[code], word))
        seen[code] = word
    assert len(pairs) > 20
    texts = []
    for n, (one, other) in enumerate(pairs):
        said = _words(rng, 49)
        texts += [" ".join([*said, one, f"a{n}"]), " ".join([*said, other, f"b{n}"])] if n % 2 else [" ".join([f"a{n}", one, *said]), " ".join([f"b{n}", other, *said])]
    assert repeated_passages(documents(texts)).count() == 0


def test_documents_are_connected_over_different_passages(spark):
    rng = random.Random(11)
    p, q, r = (" ".join(_words(rng, 60)) for _ in range(3))
    docs = spark.createDataFrame([(1, p), (10, f"{p} and {q}"), (2, f"{q} or {r}"), (3, r), (4, "alone")], "doc_id long, text string")
    assert {(x.doc_id, x.component_id) for x in repeated_passages(docs).collect()} == {(1, 1), (10, 1), (2, 1), (3, 1)}


def test_second_copies_in_one_document_are_found_in_other_tasks(spark):
    """Many small partitions, so that equal suffixes are split between tasks at many places."""
    rng, texts = random.Random(13), []
    for n in range(0, 400, 2):
        said = " ".join(_words(rng, 50))
        around = [f"{n}{x}" for x in "abcde"]
        texts += [(n, f"{around[0]} {said} {around[1]} {said} {around[2]}"), (n + 1, f"{around[3]} {said} {around[4]}")]
    settings = {"spark.sql.shuffle.partitions": "150", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = {r.doc_id: r.n_repeated for r in repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {n: 50 if n % 2 else 100 for n in range(400)}


def _slow_overlap(text, items, window):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, said in items:
        mine = split(said)
        size = min(window, len(mine))
        for at in range(len(mine) - size + 1 if size else 0):
            for start in range(len(words) - size + 1):
                if words[start : start + size] == mine[at : at + size]:
                    hit |= set(range(start, start + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_benchmark_overlap_matches_brute_force(spark, documents):
    rng = random.Random(9)
    word = lambda: rng.choice("a b c D é 7".split())
    items = [(10, " ".join(word() for _ in range(16))), (9, "a, B-c"), (2, None), (3, "!!"), (4, " ".join("xyz"[i % 3] for i in range(15))), (5, "Zürich")]
    texts = [None, "", "a b c", "x-Y z " * 9, "in ZüRICH", items[0][1] + " end " + items[0][1]] + [" ".join(word() for _ in range(60)) for _ in range(20)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for blocks in (10**6, 20):  # one block of test strings, then several
        got = {r.doc_id: r for r in benchmark_overlap(documents(texts), benchmark, 13, blocks).collect()}
        assert [(got[n].n_words, got[n].n_hit, got[n].items) for n in range(len(texts))] == [_slow_overlap(t, items, 13) for t in texts]
        assert not got[0].contaminated and got[2].contaminated
        kept = without_contaminated(documents(texts), benchmark, 13, blocks)
        assert {r.doc_id for r in kept.collect()} == {n for n, r in got.items() if not r.contaminated}
    unnamed = spark.createDataFrame([(None, "a b c"), (1, "b c d")], "item_id long, text string")
    assert benchmark_overlap(documents(["a b c d"]), unnamed).select("n_hit", "items").first() == (4, ["1"])
    assert benchmark_overlap(documents(texts[:9]).selectExpr("1 as doc_id", "text"), benchmark, 13, 20).count() == 9


def test_empty_tables(spark, documents):
    none = documents([])
    assert near_duplicate_groups(none).count() == repeated_passages(none).count() == 0
    assert without_contaminated(documents(["a b"]), spark.createDataFrame([], "item_id long, text string")).count() == 1
