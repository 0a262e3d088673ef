"""Text operators against plain versions, round trips and held-out rows.  All texts here are made up for the tests."""

import gzip
import hashlib
import itertools
import os
import random
import re
import time
import weakref

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from clickcast.llm import quality
from clickcast.llm.byte_bpe import SPLIT, Tokenizer, Transducer, Utf8Stream, read_ranks, tokenised
from clickcast.llm.chat_windows import chat_windows, escaped, read_turns, unescaped
from clickcast.llm.main_text import fit_main_text, main_text, parse
from clickcast.llm.personal_data import disguised_spans, plain_spans, without_personal_data
from clickcast.llm.quality import _best_threshold, fit_quality, quality_verdicts, rule_counts
from clickcast.llm.queries import conversation_digests
from clickcast.llm.rows import forget_kept, kept, stored
from clickcast.llm.toxicity import ToxicityModel, fit_toxicity, toxicity, without_toxic
from clickcast.llm.web_archive import LoserTree, capture_index, read_records, url_key, write_archives


def _slow_plain(text):
    luhn = lambda d: sum(int(c) if n % 2 == 0 else sum(divmod(2 * int(c), 10)) for n, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, good) in tests.items() for m in re.finditer(pattern, text) if good(m)]


@pytest.mark.parametrize("text", [
    "0" * 5000 + ".1.1.1", "x dot " + " " * 200_000, "x at" + " " * 200_000 + "y", "( at" + " " * 200_000, "one" + " " * 200_000 + "two three four",
    "a@b.cc " * 20_000, "jo [at] example [dot] com, " * 10_000, "+1" + " " * 200_000, "plus" + " " * 200_000 + "1", "1 " * 100_000, "a" * 200_000 + "@",
])
def test_no_text_takes_long(text):
    began = time.process_time()
    disguised_spans(text, plain_spans(text))
    assert time.process_time() - began < 3


def test_leading_zeros_belong_to_an_address():
    assert plain_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]


@pytest.mark.parametrize("text", ["look at this dot com bubble", "we met at the dot painting show", "stay at one dot for now"])
def test_ordinary_words_are_no_address(text):
    assert disguised_spans(text, plain_spans(text)) == []


def test_plain_identifiers_match_the_patterns():
    rng = random.Random(1)
    pieces = ["a", "b.c", "@", "@x", ".com", "-", " ", "+", "4", "4111 1111 1111 1111", "10.0.0.1", ".", "(555)", "255", "é", "\n", "_"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert plain_spans(text) == _slow_plain(text), text


@pytest.mark.parametrize("text, kind, found", [
    ("mail me at jo.doe [at] example [dot] com now", "email", "jo.doe [at] example [dot] com"),
    ("jo at example dot org", "email", "jo at example dot org"),
    ("write jane at mail.example dot com", "email", "jane at mail.example dot com"),
    ("jо@exаmple.com", "email", "jо@exаmple.com"),  # Cyrillic letters
    ("call plus four nine one five one two three four five six", "phone", "plus four nine one five one two three four five six"),
    ("call +1-555-one-two-three-4567 or not", "phone", "+1-555-one-two-three-4567"),  # made up, as all of these
    ("call plus 49 151 23456789", "phone", "plus 49 151 23456789"),
    ("ip one nine two dot one six eight dot zero dot one ok", "ip", "one nine two dot one six eight dot zero dot one"),
    # The end or the start of each of these is an identifier as written.
    ("mail jоhn@example.com now", "email", "jоhn@example.com"),  # one Cyrillic letter
    ("mail john dot doe@example.com now", "email", "john dot doe@example.com"),
    ("call +49 151 23456 seven eight nine or not", "phone", "+49 151 23456 seven eight nine"),
])
def test_disguised_identifiers_map_to_their_source(text, kind, found):
    assert [(k, text[a:b]) for k, a, b in disguised_spans(text, plain_spans(text))] == [(kind, found)]


def test_ordinary_text_has_no_disguised_identifiers():
    for text in ("Look at example.com or the dot in it.", "one two three go", "He sat at a point near the end.", "sept six deux fois dos tres"):
        assert disguised_spans(text, plain_spans(text)) == []


def test_redaction_keeps_rows_and_columns(documents):
    docs = documents([None, "", "write a@b.org or 10.0.0.1", "x" * 300_000, "jо@b.org, jo dot e@b.org"])
    rows = without_personal_data(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [None, "", "write <EMAIL> or <IP>", "x" * 300_000, "<EMAIL>, <EMAIL>"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_token_ids_equal_those_of_a_reference_encoder(ranks):
    table = read_ranks(ranks)
    own, other = Transducer(table), tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    rng, tokens = random.Random(2), list(table)
    texts = ["", " ", " a", "a  b \n c ", "<|endoftext|>", "don't 123", "a" * 5000, "　漢字 été"]
    texts += [b"".join(rng.choices(tokens, k=rng.randrange(1, 6))).decode("utf-8", "ignore") for _ in range(5000)]
    own.max_states = own.max_words = 3000  # tables start afresh several times
    for text in texts:
        assert np.frombuffer(own.encode_text(text), "<u4").tolist() == other.encode_ordinary(text), text


def test_tokens_decode_to_the_text(spark, documents, ranks):
    texts = [None, "", "naïve café 漢字 🙂 ok", "plain text\n" * 3000]
    tokenizer = Tokenizer(spark, ranks)
    docs = tokenised(documents(texts), ranks)
    assert docs.columns == ["doc_id", "lang", "source", "n_chars", "token_ids", "n_tokens"]
    assert [r[0] for r in docs.orderBy("doc_id").select(tokenizer.decode(F.col("token_ids"))).collect()] == [t or "" for t in texts]
    both = documents(texts).orderBy("doc_id").select(tokenizer.round_trip(F.col("text")).alias("both")).select("both.*").collect()
    assert [(r.ids, r.decoded) for r in both] == [(r.token_ids, t or "") for r, t in zip(docs.orderBy("doc_id").collect(), texts)]


def test_utf8_stream_holds_incomplete_characters():
    data, stream = "aé漢🙂b".encode(), Utf8Stream()
    assert "".join(stream.feed(data[n : n + 1]) for n in range(len(data))) + stream.close() == "aé漢🙂b"
    assert stream.feed(b"\xe6\xbc") == "" and stream.close() == "�"


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(4)
    pieces = ["<", "|", "end", "|>", "\\", "</s>", "[INST]", "[/INST]", "<|turn|>", "<|end|>", "<<SYS>>", "x", "\n", "s>"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(8)))
        safe = escaped(text)
        assert unescaped(safe) == text
        assert not any(c in safe for c in ("<|turn|>", "<|end|>", "</s>", "[INST]", "[/INST]"))


def test_windows_hold_every_turn_once(spark):
    rng = random.Random(6)
    turns = []
    for conv in range(30):
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * rng.randrange(1, 12)
        turns += [(conv, n, role, " ".join(["word"] * rng.randrange(60)) + rng.choice(["", "<|end|>", "</s>"])) for n, role in enumerate(roles)]
    turns += [(99, None, None, None), (98, 0, "us\ner\\", "a"), (98, 0, "us\ner\\", "a")]
    rows = chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=100, history=30).orderBy("conv_id", "window").collect()
    got, targets = {}, {}
    for r in rows:
        got.setdefault(r.conv_id, []).extend(read_turns(r.text[r.new_from :]))
        targets.setdefault(r.conv_id, []).extend(unescaped(r.text[t.start : t.end]) for t in r.targets)
        assert r.over_budget == (r.n_tokens > 100)
        if r.conv_id % 2 and r.conv_id < 30:
            assert read_turns(r.text)[0][0] == "system"
    want = {}
    for conv, _, role, text in turns:
        want.setdefault(conv, []).append((role or "", text or ""))
    assert got == want
    assert all(targets[c] == [t for role, t in said if role == "assistant"] for c, said in want.items())
    assert any(r.new_from for r in rows)


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    big = 2**60 + 1  # not exact as a float
    turns = spark.createDataFrame([(None, 0, "user", "hi"), (None, 1, "assistant", "yes"), (big, 0, "user", "a")], "conv_id long, turn long, role string, text string").coalesce(1)
    assert {r.conv_id: read_turns(r.text) for r in chat_windows(turns).collect()} == {None: [("user", "hi"), ("assistant", "yes")], big: [("user", "a")]}
    assert {(r.conv_id, r.n_turns) for r in conversation_digests(turns).collect()} == {(None, 2), (big, 1)}


def test_turns_without_a_number_come_last(spark):
    turns = [(1, None, "user", "late"), (1, -3, "user", "a"), (1, 2, "assistant", "b"), (2, None, "assistant", "yes"), (2, None, "system", "be kind")]
    rows = chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    said = {r.conv_id: [text for _, text in read_turns(r.text)] for r in rows}
    assert said == {1: ["a", "b", "late"], 2: ["be kind", "yes"]}


def _slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    threes = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {k for i, t in enumerate(threes) if threes.count(t) > 1 for k in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_rule_counts_match_their_definitions():
    rng = random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "b", "é", "#", " ", "\n", "\t", " ", "a b c ", "\x0b"]) for _ in range(rng.randrange(40)))
        assert rule_counts(text.encode())[:5] == _slow_counts(text)


def test_forest_rejects_what_is_unlike_good_documents(spark, documents):
    rng = random.Random(10)
    good = [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(60, 300))) + "." for _ in range(150)]
    bad = [" ".join(f"W{rng.randrange(900)}!!###" for _ in range(rng.randrange(60, 300))) for _ in range(60)]
    docs = documents(good + bad + [None, "few words"])
    labels = spark.createDataFrame([(n, int(n < 150)) for n in range(0, 210, 2)] + [(1, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_verdicts(docs, fit_quality(docs, labels)).collect()}
    unseen = range(1, 210, 2)
    assert sum(rows[n].kept == (n < 150) for n in unseen) >= 0.9 * len(unseen)
    assert rows[210].base_failed and rows[211].base_failed
    assert fit_quality(docs, labels.filter("quality = 0")) is None


def test_only_counts_of_texts_meet_the_quality_labels(spark, documents, monkeypatch):
    plans = {}

    def noted(frame, name):
        plans[name] = frame._jdf.queryExecution().optimizedPlan().toString()
        return stored(frame, name)

    monkeypatch.setattr(quality, "stored", noted)
    fit_quality(documents([f"{n} " * 60 for n in range(4)]), spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int"))
    plan = plans["quality-measures"]
    assert plan.index("Join") < plan.index("ArrowEvalPython")  # inputs stand below


def test_quality_threshold_weighs_every_score(spark):
    random = np.random.default_rng(5)
    rows = [(float(s) / 5000, int(g)) for s, g in zip(random.integers(1500, 3500, 30_000), random.random(30_000) < 0.6)]
    rows = [(s, int(g or s < 0.45)) for s, g in rows]
    good, bad = sum(g for _, g in rows), sum(1 - g for _, g in rows)
    steps = {}
    for s, g in rows:
        steps[s] = steps.get(s, 0) + (bad if g else -good)
    scores, gains = sorted(steps), np.cumsum([steps[s] for s in sorted(steps)])
    best = int(np.argmax(gains))
    assert _best_threshold(spark.createDataFrame(rows, "anomaly double, good long")) == (scores[best] + scores[best + 1]) / 2


def test_toxic_words_are_learnt_and_located(spark, documents):
    rng = random.Random(12)
    words = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    texts = []
    for n in range(300):
        said = words(rng.randrange(20, 80))
        if n % 3 == 0:
            for at in (3, 9):
                said[at] = rng.choice(["vilething", "vilestuff", "Rotter"])  # made-up insults
        texts.append(" ".join(said))
    docs = documents(texts + [None, ""])
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(0, 200)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    rows = {r.doc_id: r for r in docs.select("doc_id", "text", toxicity(F.col("text"), model, docs).alias("t")).select("doc_id", "text", "t.*").collect()}
    assert sum((rows[n].score >= 0.5) == (n % 3 == 0) for n in range(200, 300)) >= 97
    assert {rows[201].text[s.start : s.end] for s in rows[201].spans} <= {"vilething", "vilestuff", "Rotter"} and rows[201].spans
    assert rows[300].score == rows[301].score < 0.5
    shifted = documents(["\u0130 \u0130zmir " + rows[201].text]).select(toxicity(F.col("text"), model, docs)["spans"]).first()[0]
    assert [(s.start - 8, s.end - 8) for s in shifted] == [(s.start, s.end) for s in rows[201].spans]
    assert without_toxic(docs, model).columns == docs.columns
    assert without_toxic(docs, fit_toxicity(docs, labels.filter("toxic = 0"))).count() == docs.count()


def test_workers_hold_the_tables_of_one_operator():
    first = weakref.ref(kept("first", set))
    assert kept("first", set) is first()
    assert kept("second", lambda: first() is None)  # freed before the next is built
    last = weakref.ref(kept("third", set))
    forget_kept()
    assert last() is None


def test_marginals_equal_a_sum_over_all_labellings():
    model = ToxicityModel({"ba": 1.5, "<ba": 0.7, ">du": -0.4, "=title": 0.3}, np.array([[0.5, -0.5], [-0.2, 0.4]]))
    words = ["ba", "Du", "ko", "ba", "ba", "du", "Ko"]
    evidence, total, toxic = model.evidence(words), 0.0, np.zeros(len(words))
    assert evidence[:2] == pytest.approx([1.5 - 0.4, 0.3 + 0.7])
    for labels in itertools.product((0, 1), repeat=len(words)):
        weight = np.exp(sum(e * y for e, y in zip(evidence, labels)) + sum(model.transition[a, b] for a, b in zip((0, *labels), labels)))
        total += weight
        toxic += weight * np.array(labels)
    assert model.marginals(words) == pytest.approx(list(toxic / total))
    assert model.marginals([]) == []


def test_a_word_is_judged_by_its_neighbours(spark, documents):
    rng = random.Random(21)
    texts = []
    for n in range(400):
        said = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(20, 60))]
        said[5:7] = [["the", "you"][n % 4 == 0], "trash"]  # made-up insult, and the harmless use of its word
        said[12] = "you" if n % 3 else "the"
        texts.append(" ".join(said))
    docs = documents(texts)
    model = fit_toxicity(docs, spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(300)], "doc_id long, toxic int"))
    harmless, insult = (model.marginals(f"w1 w2 {word} trash w3 w4".split())[3] for word in ("the", "you"))
    assert harmless < 0.1 and insult > 0.9
    unseen = docs.filter("doc_id >= 300").select("doc_id", toxicity(F.col("text"), model, docs)["score"].alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in unseen) >= 97


def test_main_text_without_surroundings(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    model = fit_main_text(pages, max_pages=50, trees=8)
    rest = "<nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>A &amp; B</h1><p>First\n part<br>here.<p>Last, one &lt;x&gt;.</article><footer>end</footer>"
    sources = spark.createDataFrame([(0, rest), (1, None), (2, ""), (3, "<nav><a href='/'>only</a></nav>"), (4, rest[:-60])], "n long, html string")
    got = {r.n: r.t for r in sources.select("n", main_text(F.col("html"), model, sources).alias("t")).collect()}
    assert got[0] == "A & B\n\nFirst part here.\n\nLast, one <x>."
    assert got[1] == got[2] == got[3] == ""


def test_pages_go_on_after_unclosed_elements_and_keep_formulas():
    said = lambda source: [text for _, text in parse(source).blocks]
    for name in ("button", "object", "video"):
        assert said(f"<p>One</p><{name}><p>Two</p><{name}><p>Three</p>")[-2:] == ["Two", "Three"]
    assert said("<p>One</p><script>var x<p>Two</p>") == ["One"]
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>"
    assert said(f"<p>Let {formula} here</p>") == ["Let x=2 here"]


def test_archives_read_back(spark, scratch):
    page, other = "<p>" + "é" * 600, "WARC/1.1\r\n\r\n" * 100
    rows = [(1, "http://b.org/x", page), (2, "http://www.a.org/", page), (5, "http://a.org/?q=1", page), (3, None, None), (4, "http://a.org/\r\nX: y", "short"), (6, "http://a.org", "short"), (7, "http://a.org", other)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch, archive_bytes=700)
    index = capture_index(spark, scratch).collect()
    assert [(r.url_key, r.captured) for r in index] == sorted((r.url_key, r.captured) for r in index)
    got = {r.page_id: r for r in index}
    assert len(index) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 5, 2: 5}
    files = {r.path.rsplit("/", 1)[1]: r.content for r in spark.read.format("binaryFile").load(scratch).collect()}
    for r in index:  # the offset alone finds the record, and any gzip reader can unpack the archive
        _, headers, block = next(read_records(files[r.archive], r.offset))
        assert headers["warc-record-id"] == f"<urn:page:{r.page_id}>" and (r.record_type == "revisit" or len(block) > r.payload_bytes)
    assert sum(gzip.decompress(content).count(b"WARC-Record-ID") for content in files.values()) == len(rows)


def test_records_longer_than_a_gzip_member(spark, scratch):
    long = "".join(chr(97 + n % 26) for n in range(1 << 16)) * 300  # 19 MB
    write_archives(spark.createDataFrame([(1, "a.org", long), (2, "b.org", "x")], "page_id long, url string, html string").coalesce(1), scratch)
    assert {r.page_id: r.payload_bytes for r in capture_index(spark, scratch).collect()} == {1: len(long), 2: 1}


def test_histories_are_in_order_over_many_archives(spark, scratch):
    rng = random.Random(19)
    rows = [(None if n % 50 == 0 else n - 100, f"http://a{rng.randrange(4)}.org/{rng.randrange(3)}", "x", rng.randrange(5)) for n in range(300)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, captured long").repartition(5), scratch, archive_bytes=2500)
    found = [(r.url_key, r.captured, r.page_id is not None, r.page_id or 0) for r in capture_index(spark, scratch).collect()]
    assert found == sorted((url_key(url), at, i is not None, i or 0) for i, url, _, at in rows)


def test_loser_tree_merges_runs():
    rng = random.Random(14)
    for k in range(12):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(20))) for _ in range(k)]
        assert list(LoserTree(runs, key=lambda x: x)) == sorted(x for r in runs for x in r)
    assert url_key("HTTPS://user@www.News.Example.org:8080/A?b#c") == "org,example,news)/a?b"


# Whole pages made up for the tests, with the blocks that belong to their articles.
_MENU = '<nav><a href="/">Home</a> <a href="/b">News</a></nav>'
_WHOLE_PAGES = {
    "list": (f"<body>{_MENU}<article><h1>How to bake bread</h1><p>Bread needs only four things, and patience.</p><ul><li>Five cups of flour</li><li>Salt</li></ul>"
             "<p>Mix them, wait, and bake for an hour.</p></article><footer>Copyright 2020</footer></body>",
             ["How to bake bread", "Bread needs only four things, and patience.", "Five cups of flour", "Salt", "Mix them, wait, and bake for an hour."]),
    "table": ('<body><div class="menu"><ul><li><a href="/a">Start</a></li></ul></div><article><p>The results of the race are shown here, as they were measured.</p>'
              '<table><tr><th>Ann</th><td>3:20</td></tr></table><figure><img src="a.png"><figcaption>The winner at the line.</figcaption></figure></article>'
              '<aside class="sidebar"><p>Read more about running in our shop.</p></aside></body>',
              ["The results of the race are shown here, as they were measured.", "Ann", "3:20", "The winner at the line."]),
    "plain": ('<body><ul class="nav"><li><a href="/a">Home</a></li></ul><div><h1>The well</h1><p>A short note about the village well, which is dry.</p>'
              '<p>It rained later, and all was fine.</p></div><div class="footer">Copyright</div></body>',
              ["The well", "A short note about the village well, which is dry.", "It rained later, and all was fine."]),
    "empty": (None, []),
}


def test_articles_come_back_whole(spark, mid_dir):
    model = fit_main_text(spark.read.parquet(f"{mid_dir}/pages.parquet"))
    frame = spark.createDataFrame([(name, page) for name, (page, _) in _WHOLE_PAGES.items()], "name string, html string")
    found = {r[0]: r[1] for r in frame.select("name", main_text(F.col("html"), model, frame)).collect()}
    assert found == {name: "\n\n".join(blocks) for name, (_, blocks) in _WHOLE_PAGES.items()}


@pytest.mark.parametrize("source", ["<a " * 200_000, "<div>" * 20_000 + "</p>" * 20_000, "<p>x" * 50_000, "<!" * 100_000, "<a " * 100_000 + ">"])
def test_no_page_takes_long_to_parse(source):
    began = time.process_time()
    parse(source)
    assert time.process_time() - began < 3
