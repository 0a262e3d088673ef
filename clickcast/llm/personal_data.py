"""Personal data in text, also where it is disguised, with spans into the source text.

Plain identifiers are matched in the text as it stands.  Disguised ones are
matched in a normalised copy that two small transducers write: the first maps
look-alike characters one to one, the second rewrites spelled digits and
"(at)", "[dot]" and the like.  Both keep the source position of every written
character, so a match maps back to exactly the characters it came from.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long runs of letters cost one look each."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    return found


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the identifiers in ``text`` as written: by kind, then by start."""
    spans = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 13 and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


# Look-alikes of ASCII characters, one character each: Cyrillic, Greek, other digits and punctuation.
_ALIKE = str.maketrans(
    "аеорсухіјѕԁһѵԝАВЕКМНОРСТУХІЈЅαοινκρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ․。·＋\u2010\u2011\u2012\u2013\u2212\u00a0\u2009\u202f",
    "aeopcyxijsdhvwABEKMHOPCTYXIJSaoivkpuABEZHIKMNOPTYX...+-----   ",
) | {0xFF01 + i: 0x21 + i for i in range(94)} | {base + d: 0x30 + d for base in (0x660, 0x6F0, 0x966, 0x1D7CE, 0x1D7D8, 0x1D7E2, 0x1D7EC, 0x1D7F6) for d in range(10)}
_ALIKE_FOUND = re.compile("[" + "".join(map(chr, _ALIKE)) + "]")
_UNSEEN = "\u200b\u200c\u200d\u2060\ufeff\u00ad"

# Digit words of English, German, French and Spanish.
_DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
_ONE_DIGIT = "(?:" + "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True)) + ")"
_DIGIT_WORD = re.compile(rf"\b{_ONE_DIGIT}\b")
_AT_WORD, _DOT_WORD = "(?:at|arroba|ät)", "(?:dot|punkt|point|punto)"
_SPACED_DOT = "(?:dot|punkt)"  # the others are too common as words of their own
#: Blanks are read from their first one on and never given back, so that long runs of them cost one look.
_BRACKETED = r"(?<![ \t])[ \t]*+[\[({{<][ \t]*+{}[ \t]*+[\])}}>][ \t]*+"
#: After a spaced "at", these don't name a mail server: "look at this dot com bubble".
_NO_NAME = "(?:the|this|that|these|those|an?|any|some|every|each|all|one|my|your|his|her|its|our|their|der|die|das|den|dem|les?|la|el|los|las)"
_REWRITTEN = re.compile(
    "(?P<at>" + _BRACKETED.format("(?:@|" + _AT_WORD + ")") + rf"|(?<![ \t])[ \t]++{_AT_WORD}[ \t]++(?!{_NO_NAME}[ \t])(?=[\w.-]++(?:[ \t]*+[\[({{<][ \t]*+{_DOT_WORD}|[ \t]++{_SPACED_DOT})\b)|(?<![ \t])[ \t]++@[ \t]++)"
    "|(?P<dot>" + _BRACKETED.format(r"(?:\.|" + _DOT_WORD + ")") + rf"|(?<=\w)[ \t]++{_SPACED_DOT}[ \t]++(?=\w))"
    rf"|(?P<plus>\bplus[ \t]++(?=[0-9]|{_ONE_DIGIT}\b))"
    rf"|(?P<digits>\b{_ONE_DIGIT}(?:[ \t,-]++{_ONE_DIGIT})*\b)"
    f"|(?P<unseen>[{_UNSEEN}]+)",
    re.IGNORECASE,
)
_BRACKET_HINT = re.compile(rf"[\[({{<][ \t]*+(?:@|\.|{_AT_WORD}|{_DOT_WORD})[ \t]*+[\])}}>]", re.IGNORECASE)
_SPACED_HINTS = (" @ ", " dot ", " punkt ")
#: The shortest identifier that can be spelled out, an IP address, has four digits; one digit word may complete written digits.
_LEAST_DIGITS = 4


def _latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _alike(text: str) -> bool:
    """Whether the text has look-alike characters; most texts are settled without a search."""
    if text.isascii():
        return False
    if _latin(text):
        return "\u00b7" in text or "\u00a0" in text
    return bool(_ALIKE_FOUND.search(text))


def _rewritable(text: str) -> bool:
    """Whether the second transducer could write an identifier: a cheap test that never misses one."""
    lowered = text.lower().replace("\t", " ").replace(",", " ").replace("-", " ")
    if any(h in lowered for h in _SPACED_HINTS) or _BRACKET_HINT.search(text):
        return True
    if not text.isascii() and any(u in text for u in _UNSEEN):
        return True
    if _DIGIT.search(text):
        return "plus " in lowered or _DIGIT_WORD.search(lowered) is not None
    return sum(1 for _ in islice(_DIGIT_WORD.finditer(lowered), _LEAST_DIGITS)) == _LEAST_DIGITS


def normalised(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and its rewritten pieces as (start, end, source start, source end)."""
    if _alike(text):
        text = text.translate(_ALIKE)
    if not _rewritable(text):
        return text, []
    out: list[str] = []
    pieces: list[tuple[int, int, int, int]] = []
    read = written = 0
    for m in _REWRITTEN.finditer(text):
        kind = m.lastgroup
        if kind == "digits":
            new = "".join(_DIGIT_WORDS[w] for w in re.findall(_ONE_DIGIT, m[0].lower()))
        else:
            new = {"at": "@", "dot": ".", "plus": "+", "unseen": ""}[kind]
        written += m.start() - read
        out += [text[read : m.start()], new]
        pieces.append((written, written + len(new), *m.span()))
        written += len(new)
        read = m.end()
    out.append(text[read:])
    return "".join(out), pieces


def _source_span(start: int, end: int, pieces: list[tuple[int, int, int, int]]) -> tuple[int, int]:
    """Source characters of the normalised span; a rewritten piece counts whole."""
    first = bisect_right(pieces, start, key=itemgetter(1))  # the first piece that ends after the span's start
    last = bisect_left(pieces, end, key=itemgetter(1))  # the first piece that reaches the span's end
    moved = lambda n: pieces[n - 1][3] - pieces[n - 1][1] if n else 0
    return (
        pieces[first][2] if first < len(pieces) and pieces[first][0] <= start else start + moved(first),
        pieces[last][3] if last < len(pieces) and pieces[last][0] < end else end + moved(last),
    )


def disguised_spans(text: str, plain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Identifiers that only the normalised text shows; those that lie in one plain span of their kind are left out."""
    clean, pieces = normalised(text)
    if not pieces and clean == text:
        return []
    found, known = [], {kind: [s for s in plain if s[0] == kind] for kind in KINDS}
    for kind, start, end in plain_spans(clean):
        a, b = _source_span(start, end, pieces)
        before = bisect_right(known[kind], a, key=itemgetter(1))  # plain spans of a kind never overlap
        if not before or known[kind][before - 1][2] < b:
            found.append((kind, a, b))
    return found


def personal_spans(text: Column) -> Column:
    """Struct of two arrays of (kind, start, end) for a text column: ``plain`` and ``disguised``.

    Positions count code points, the end is exclusive.  Null and empty texts
    have no spans.
    """
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"plain {span}, disguised {span}")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain = plain_spans(text)
            rows.append((plain, disguised_spans(text, plain)))
        as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        return pd.DataFrame({"plain": [as_rows(p) for p, _ in rows], "disguised": [as_rows(d) for _, d in rows]})

    return found.asNondeterministic()(F.coalesce(text.cast("string"), F.lit("")))


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, read = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= read:
            out += [text[read:start], f"<{kind.upper()}>"]
        read = max(read, end)
    return "".join([*out, text[read:]])


def without_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Rows, their order of columns and all other columns stay; a null text stays
    null and an empty one empty.
    """

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            if text:
                plain = plain_spans(text)
                text = redacted(text, plain + disguised_spans(text, plain))
            out.append(text)
        return pd.Series(out, dtype=object)

    return documents.withColumn("text", cleaned(F.col("text").cast("string")))
