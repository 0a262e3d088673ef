"""Main text of web pages: boosted trees over DOM nodes and a decoding that respects the tree.

Every block element of a page becomes a row of measures: what it is, what its
class, id and role say, how deep it stands, how its text and links are spread
over its subtree and among its siblings.  Gradient-boosted trees turn a row
into the odds that the element belongs to the article.  The decoding then
picks, over the whole tree, the best set of elements in which no element is
kept below one that is dropped.

The trees learn from pages that mark their article.  Each of those is also
read in other dress: with plain containers in place of the telling elements,
and with sidebars, notices, forms and comments made from its other parts.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.DOTALL)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_TOKEN = re.compile(r"[a-z]+")
# Elements whose content is never text of the page.
_SKIPPED = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "textarea", "select", "button", "annotation", "annotation-xml", "canvas", "video", "audio"}
# Those that run to the end of the page when their end tag is missing; after the others the page goes on.
_RAW = {"script", "style", "title", "textarea"}
_VOID = {"img", "input", "meta", "link", "hr", "source", "wbr", "col", "area", "base", "embed", "track", "param"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "ruby", "rt", "rp", "picture", "map",
    "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "mfrac", "msqrt", "mroot", "mstyle", "merror", "mpadded", "mphantom", "menclose",
    "msub", "msup", "msubsup", "munder", "mover", "munderover", "mmultiscripts", "mtable", "mtr", "mtd",
}
_CLOSES_P = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "div", "article", "section", "table", "blockquote", "pre", "form", "footer", "header", "nav", "aside", "main", "figure", "dl", "hr"}
# Kinds of elements, each with the names of elements and the words in class, id or role that tell it.
_KINDS = {
    "article": "article main content post entry story text body",
    "menu": "nav menu navigation breadcrumb breadcrumbs toc pagination pager",
    "header": "header masthead banner topbar hero logo",
    "footer": "footer foot copyright colophon contentinfo legal",
    "side": "aside sidebar side widget rail related recommended complementary",
    "advert": "ad ads advert advertisement adsense sponsor sponsored promo promotion",
    "notice": "cookie cookies consent notice gdpr popup modal overlay alert dialog",
    "comment": "comment comments reply replies discussion disqus respond feedback",
    "form": "form fieldset subscribe newsletter signup login search",
    "share": "share social tools toolbar meta byline tags",
}
_KIND_OF = {word: n for n, words in enumerate(_KINDS.values()) for word in words.split()}
_SHAPES = {"p": 1, "pre": 1, "blockquote": 1, "h1": 2, "h2": 2, "h3": 2, "h4": 2, "ul": 3, "ol": 3, "li": 3, "div": 4, "section": 4, "table": 5, "tr": 5, "td": 5, "th": 5}
N_MEASURES = 2 * len(_KINDS) + 13


@dataclass
class Page:
    """Block elements in page order with their parents, and the text blocks with the element each lies in."""

    parents: list[int]
    names: list[str]
    words: list[str]
    blocks: list[tuple[int, str]]
    links: list[int]


def parse(source: str) -> Page:
    """The block elements and text blocks of a page; unclosed and misplaced tags are tolerated."""
    page = Page([-1], ["html"], [""], [], [0])
    stack, held, at, in_link, linked = [0], [], 0, 0, 0
    unclosed, opened = set(), Counter()

    def end_block() -> None:
        nonlocal linked
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            if text:
                page.blocks.append((stack[-1], text))
                page.links[stack[-1]] += linked
            held.clear()
        linked = 0

    def leave() -> str:
        name = page.names[stack.pop()]
        opened[name] -= 1
        return name

    def close(name: str) -> None:
        if opened[name]:
            end_block()
            while leave() != name:
                pass

    size, last = len(source), source.rfind(">") + 1
    if "<!--" in source[last:]:  # an unclosed comment needs no bracket
        last = size
    while at < size:
        tag = _TAG.search(source, at, last)
        text = source[at : tag.start() if tag else size]
        if text:
            held.append(text)
            if in_link:
                linked += len(text)
        if not tag:
            break
        at = tag.end()
        closing, name, rest = tag.groups()
        if not name:
            continue
        name = name.lower()
        if name in _INLINE:
            if name == "a":
                in_link = not closing
        elif name == "br":
            held.append(" ")
        elif closing:
            in_link = 0
            close(name)
        elif name in _SKIPPED:
            if not rest.endswith("/") and name not in unclosed:
                found = re.compile(f"</{name}[^>]*>", re.IGNORECASE).search(source, at)
                if found:
                    at = found.end()
                elif name in _RAW:
                    at = size
                else:
                    unclosed.add(name)
        elif name in _VOID:
            if name == "hr":
                end_block()
        elif name not in ("html", "body"):
            end_block()
            in_link = 0
            if name in _CLOSES_P and page.names[stack[-1]] == "p":
                leave()
            elif name == page.names[stack[-1]] and name in ("li", "td", "th", "tr", "dt", "dd", "option"):
                leave()
            page.parents.append(stack[-1])
            page.names.append(name)
            page.words.append(" ".join("".join(m) for m in _NAMED.findall(rest)).lower() if rest else "")
            page.links.append(0)
            stack.append(len(page.names) - 1)
            opened[name] += 1
    end_block()
    return page


def node_measures(page: Page) -> np.ndarray:
    """One row of N_MEASURES numbers for every element of the page."""
    n = len(page.names)
    own, marks, blocks = [0] * n, [0] * n, [0] * n
    for node, text in page.blocks:
        own[node] += len(text)
        marks[node] += text.count(".") + text.count(",")
        blocks[node] += 1
    chars, links, nodes, points, children = own[:], page.links[:], [1] * n, marks[:], [0] * n
    for node in range(n - 1, 0, -1):  # children come after their parents
        parent = page.parents[node]
        chars[parent] += chars[node]
        links[parent] += links[node]
        nodes[parent] += nodes[node]
        points[parent] += points[node]
        children[parent] += 1
    total, depth, place, rows = max(chars[0], 1), [0] * n, [0] * n, []
    kinds, inherited, seen = [[0] * len(_KINDS)] * n, [[0] * len(_KINDS)] * n, [0] * n
    for node, name in enumerate(page.names):
        parent = page.parents[node]
        told = [0] * len(_KINDS)
        for word in (name, *_TOKEN.findall(page.words[node])) if page.words[node] else (name,):
            if word in _KIND_OF:
                told[_KIND_OF[word]] = 1
        kinds[node] = told
        if parent >= 0:
            depth[node] = depth[parent] + 1
            place[node] = seen[parent]
            seen[parent] += 1
            inherited[node] = [a or b for a, b in zip(inherited[parent], kinds[parent])]
        size = max(chars[node], 1)
        rows.append(
            told + inherited[node]
            + [
                _SHAPES.get(name, 0), depth[node], own[node], chars[node], chars[node] / total, links[node] / size, chars[node] / nodes[node],
                100 * points[node] / size, children[node], blocks[node], children[parent] if parent >= 0 else 0, place[node],
                chars[node] / max(chars[parent], 1) if parent >= 0 else 1.0,
            ]
        )
    return np.array(rows, float)


@dataclass
class BoostedTrees:
    """Fitted trees as arrays: split column (-1: leaf), threshold, left child, leaf value; with their weights."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    weights: list[float]

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds that each row is article text."""
        total = np.zeros(len(rows))
        for (column, threshold, child, value), weight in zip(self.trees, self.weights):
            at = np.zeros(len(rows), int)
            while (inner := np.flatnonzero(column[at] >= 0)).size:
                here = at[inner]
                at[inner] = child[here] + (rows[inner, column[here]] > threshold[here])
            total += weight * value[at]
        return 2 * total


def _as_arrays(root) -> tuple[np.ndarray, ...]:
    nodes, todo = [None], [(0, root)]
    while todo:
        at, node = todo.pop()
        if node.getClass().getSimpleName() == "LeafNode":
            nodes[at] = (-1, 0.0, 0, node.prediction())
            continue
        split = node.split()
        nodes[at] = (split.featureIndex(), split.threshold(), len(nodes), 0.0)
        todo += [(len(nodes), node.leftChild()), (len(nodes) + 1, node.rightChild())]
        nodes += [None, None]
    column, threshold, child, value = zip(*nodes)
    return np.array(column), np.array(threshold), np.array(child), np.array(value)


def chosen_nodes(parents: list[int], own: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The best set of elements that is closed upwards: nothing is kept below a dropped element.

    An element counts by its odds times its own text, a container without
    text like a single character.
    """
    gain = odds * np.maximum(own, 1)
    for node in range(len(parents) - 1, 0, -1):
        if gain[node] > 0:
            gain[parents[node]] += gain[node]
    kept = gain > 0
    for node in range(1, len(parents)):
        kept[node] &= kept[parents[node]]
    return kept


_ARTICLE = re.compile(r"<article\b[^>]*>(.*?)</article>", re.DOTALL | re.IGNORECASE)
_PARAGRAPH = re.compile(r"<p\b[^>]*>([^<]{20,400})", re.IGNORECASE)
#: Marks article elements of training pages; a role that tells nothing.
_ROLE = "trainedon"
_MARK = f'role="{_ROLE}"'


def _varied(paragraphs: list[str], rng: random.Random) -> list[str]:
    """The paragraphs of an article, some as the lists, tables, captions and other elements that articles have."""
    out = []
    for source in paragraphs:
        text = re.sub(r"<[^>]*>", " ", source).strip()
        parts = [p.strip() for p in re.split(r"(?<=[.,;:!?])\s", text) if p.strip()] or ["."]
        each = lambda opened, closed: "".join(f"{opened}{p}{closed}" for p in parts)
        out.append(rng.choice([source] * 6 + [
            f"<ul>{each('<li>', '</li>')}</ul>", f"<ol>{each('<li><p>', '</p></li>')}</ol>", f"<table>{each('<tr><th>1</th><td>', '</td></tr>')}</table>",
            f'<table><tr>{each("<td>", "</td>")}</tr></table>', f'<figure><img src="a"><figcaption>{parts[0]}</figcaption></figure>', f"<dl>{each('<dt>1</dt><dd>', '</dd>')}</dl>",
            f"<blockquote><p>{text}</p></blockquote>", f"<h2>{parts[0]}</h2>", f"<div>{text}</div>", f"<section><h3>{parts[0]}</h3>{source}</section>", f"<pre>{text}</pre>",
        ]))
    return out


def _redressed(source: str, body: str, rng: random.Random) -> str:
    """The page with another container around its article and with further parts beside and inside it."""
    texts = _PARAGRAPH.findall(body) or ["."]
    some = lambda: rng.choice(texts)
    name, attribute = rng.choice([("article", ""), ("main", ""), ("div", 'class="post-content"'), ("div", 'id="content"'), ("section", 'class="entry story"'), ("div", 'class="article-body"'), ("div", ""), ("div", ""), *[("", "")] * 5])
    parts = [
        f'<aside class="sidebar"><h3>{some()[:30]}</h3><ul><li><a href="/a">{some()[:40]}</a></li></ul><p>{some()}</p></aside>',
        f'<div class="{rng.choice(["cookie-notice", "consent popup", "notice"])}"><p>{some()}</p></div>',
        f'<section id="comments"><h2>{some()[:20]}</h2><div class="comment"><p>{some()}</p></div><div class="comment"><p>{some()}</p><p>{some()}</p></div></section>',
        f'<form class="newsletter"><label>{some()[:40]}</label><p>{some()[:80]}</p><input name="e"></form>',
        f'<div class="{rng.choice(["ad", "advertisement", "sponsored promo"])}"><p>{some()}</p></div>',
        f'<header class="masthead"><p>{some()[:60]}</p></header>',
        f'<div class="related-posts widget"><ul><li><a href="/b">{some()[:60]}</a></li><li><a href="/c">{some()[:60]}</a></li></ul></div>',
    ]
    rng.shuffle(parts)
    inside = parts[0] if rng.random() < 0.5 else ""
    paragraphs = re.split(r"(?=<(?:p|h[1-6])\b)", body)
    if rng.random() < 0.6:  # short articles
        paragraphs = paragraphs[: rng.randint(2, 5)]
        if rng.random() < 0.5:  # of short paragraphs
            paragraphs = [re.sub(r"(>[^<]{20,}?[.,;:!?])\s[^<]*", r"\1", p) for p in paragraphs]
    paragraphs = _varied([p for p in paragraphs if p.startswith("<")], rng)
    if name:
        body = f"<{name} {attribute} {_MARK}>{''.join(paragraphs)}{inside}</{name}>"
    else:  # an article without an element of its own
        body = "".join(re.sub(r"^<(\w+)", rf"<\1 {_MARK}", p) for p in paragraphs)
    before, after = source.split("<article", 1)[0], source.rsplit("</article>", 1)[-1]
    wraps = rng.choice([0, 0, 1, 2])
    opened, closed = f'<div class="{rng.choice(["wrap", "container", "page", "row"])}">' * wraps, "</div>" * wraps
    if rng.random() < 0.4:  # without the menu, the advert and the foot of the page itself
        before, after = "", ""
    if rng.random() < 0.3:  # little or nothing but the article
        return f"{before}{opened}{body}{closed}{after}"
    return f"{before}{parts[1]}{opened}{body}{parts[2]}{closed}{parts[3]}{after}"


def _training_rows(source: str, seed: int) -> list[tuple[float, list[float]]]:
    """Labelled element measures of one page that marks its article, as it is and in two other dresses."""
    found = _ARTICLE.search(source)
    if not found:
        return []
    rng, out = random.Random(seed), []
    for page_source in (source.replace("<article", f"<article {_MARK}", 1), _redressed(source, found[1], rng), _redressed(source, found[1], rng)):
        page = parse(page_source)
        marked = [False] * len(page.names)
        for node, row in enumerate(node_measures(page)):
            parent = page.parents[node]
            told = row[: len(_KINDS)]
            marked[node] = _ROLE in page.words[node] or (parent >= 0 and marked[parent] and not told[1:].any())
            out.append((float(marked[node]), row.tolist()))
    return out


def fit_main_text(pages: DataFrame, max_pages: int = 300, trees: int = 15, max_chars: int = 100_000) -> BoostedTrees:
    """Fit on at most ``max_pages`` pages with an ``<article>`` and fewer than ``max_chars`` characters, chosen by a hash of their id.

    These bounds hold for fitting only; every page is read whole.  Without such pages every element counts as article text.
    """
    marked = pages.select("page_id", "html").filter(F.col("html").rlike("(?is)<article\\b.*</article>") & (F.length("html") < max_chars))
    sample = marked.orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)

    def rows(batches):
        for batch in batches:
            found = [r for page, source in enumerate(batch["html"]) for r in _training_rows(source, page)]
            yield pd.DataFrame(found, columns=["label", "measures"])

    nodes = sample.mapInPandas(rows, "label double, measures array<double>").select("label", array_to_vector("measures").alias("features")).cache()
    try:
        if nodes.select("label").distinct().count() < 2:
            return BoostedTrees([(np.array([-1]), np.array([0.0]), np.array([0]), np.array([1.0]))], [1.0])
        model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=7, maxBins=32).fit(nodes)
        return BoostedTrees([_as_arrays(t._java_obj.rootNode()) for t in model.trees], list(model.treeWeights))
    finally:
        nodes.unpersist()


def main_text(source: Column, model: BoostedTrees, frame: DataFrame) -> Column:
    """The article text of an html column of ``frame``.

    Character references are decoded, white space inside a block becomes one
    blank, blocks are joined by an empty line.  Null, empty and article-free
    pages give the empty string.
    """
    shared = frame.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for sources in batches:
            texts: list[str] = []
            for at in range(0, len(sources), 256):
                parsed = [parse(s) for s in sources.iloc[at : at + 256]]
                measured = [node_measures(p) for p in parsed]
                odds = np.split(model.odds(np.concatenate(measured)), np.cumsum([len(m) for m in measured])[:-1])
                for page, rows, odd in zip(parsed, measured, odds):
                    kept = chosen_nodes(page.parents, rows[:, 2 * len(_KINDS) + 2], odd)
                    texts.append("\n\n".join(text for node, text in page.blocks if kept[node]))
            yield pd.Series(texts, dtype=object)

    return extracted(F.coalesce(source.cast("string"), F.lit("")))
