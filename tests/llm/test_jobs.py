"""The corpus jobs' columns against plain versions, and all stages in a row, on a small tables folder."""

import hashlib
import os
import re
import struct

import pytest
import tiktoken

import corpus_pipeline
from clickcast.llm import queries
from clickcast.llm.byte_bpe import SPLIT, read_ranks
from clickcast.llm.rows import read_table
from test_search import _slow_simhash
from test_texts import _slow_counts, _slow_plain

# Made-up texts: nothing to find, nulls, disguised and plain data, repeated lines.
ODD = [None, "", " \n\t ", "x", "Write to jo at mail dot example.org or jo@example.org", "a b c\n" * 60, "1.2.3.4, +49 151 2345678", "\u0130 \U0001f600 é" * 30]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The smallest tables with odd rows and a column of the caller's own."""
    folder, source = str(tmp_path_factory.mktemp("tables")), os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, source, "documents")
    odd = spark.createDataFrame([(10_000 + n, text, None, None, None) for n, text in enumerate(ODD)], docs.schema)
    docs.unionByName(odd).selectExpr("*", "1 as n_tokens").write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark", "pages"):
        read_table(spark, source, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_personal_data(spark, tables, texts):
    rows = queries.personal_data_report(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        plain = _slow_plain(texts[r.doc_id])
        assert r.base_sha256 == _sha(",".join(f"{k}:{a}:{b}" for k, a, b in plain))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in plain) for kind in ("email", "ip", "card", "phone")]
        assert {f"{k}:{a}:{b}" for k, a, b in plain} <= set(r.spans.split(","))


def test_near_duplicates(spark, tables, texts):
    prints = {i: _slow_simhash(t) for i, t in texts.items()}
    rows = queries.near_duplicate_documents(spark, tables).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    group, changed = {i: i for i in prints}, True
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    assert {r.doc_id: r.component_id for r in rows} == group


def test_contamination(spark, tables, texts):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for r in read_table(spark, tables, "benchmark").collect():
        words = split(r.text)
        size = min(13, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(str(r.item_id))
    sizes = {len(w) for w in windows}
    rows = {r.doc_id: r for r in queries.contaminated_documents(spark, tables).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words, hit, found = split(text), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if items := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    found |= items
        r = rows[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(words), len(hit), len(found), _sha(",".join(sorted(found))))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_quality_counts(spark, tables, texts):
    for r in queries.document_quality(spark, tables).collect():
        if len(texts[r.doc_id]) < 3000:  # the plain version takes quadratic time
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _slow_counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept)


def test_tokens(spark, tables, texts):
    encoder = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(queries.ranks_path()), special_tokens={})
    for r in queries.document_tokens(spark, tables).collect():
        ids = encoder.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest())
        assert r.decoded_sha256 == _sha(texts[r.doc_id])


def test_all_stages_in_a_row(spark, tables, texts):
    kept = [r.doc_id for r in corpus_pipeline.run(spark, tables).select("doc_id").collect()]
    assert len(kept) == len(set(kept)) > len(texts) / 2 and set(kept) <= texts.keys()
