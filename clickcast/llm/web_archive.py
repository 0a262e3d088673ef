"""Web pages as WARC archives, and the merged index of what they hold.

Every record is compressed by itself, so its offset is enough to fetch it.
Spark's own text writer stores the archives, so they can lie on any file
system that Spark reaches; their names end in .txt, their content is gzip.  A
payload that was stored before is referred to, not stored again.
Reading an archive gives one capture run, sorted by URL key and time; runs are
split into key ranges.  Spark's sort, which spills to disk, hands every range
its pieces run by run and in order, and a loser tree merges them into one
ordered history.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.rows import stored, text_bytes

_END = "\r\n\r\n"
# A gzip member ends with the length of its content, lowest byte first.  Below 16 MiB the last byte is zero, and the
# writer adds that byte as its line separator.  Longer records take several members.
_LONGEST_MEMBER = (1 << 24) - 1
_HOST = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^@/?#]*@)?([^:/?#]*)(?::\d*)?([^#]*)", re.DOTALL)
INDEX_SCHEMA = (
    "url_key string, captured long, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, offset long"
)
_COLUMNS = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top domain down, then path and query, in lower case."""
    host, rest = _HOST.match(url.lower()).groups()
    return ",".join(reversed(host.removeprefix("www.").split("."))) + ")" + (rest or "/")


def write_archives(pages: DataFrame, path: str, least_shared: int = 1000, archive_bytes: int = 16_000_000, broadcast_digests: int = 500_000) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) into gzipped WARC archives below ``path``.

    An archive is closed once it has ``archive_bytes``, so it exceeds them by
    less than one record.

    Of pages with equal payloads of at least ``least_shared`` bytes, that with
    the largest page_id is stored as a response and the others revisit it.
    A column ``captured`` (seconds since 1970) dates the records; without it,
    page_id stands for the order of capture, one second apart.  Null html is an
    empty payload, a null url an empty one; rows with a null page_id are
    written but never referred to.
    """
    captured = F.coalesce(F.col("captured").cast("long"), F.lit(0)) if "captured" in pages.columns else F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(4_000_000_000))
    payload = text_bytes("html")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", "").alias("url"),
        captured.alias("captured"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        F.octet_length(payload).cast("long").alias("size"), F.sha1(payload).alias("digest"),
    )
    originals = stored(
        rows.filter(F.col("size") >= least_shared).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1 and original is not null").drop("n"),
        "shared-payloads",
    )
    few = originals.limit(broadcast_digests + 1).count() <= broadcast_digests
    placed = rows.join(F.broadcast(originals) if few else originals, "digest", "left")
    revisit = F.coalesce((F.col("size") >= least_shared) & ~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull(), F.lit(False))
    date = F.expr("""date_format(timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, captured), "yyyy-MM-dd'T'HH:mm:ss'Z'")""")
    answer = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END)
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", urn(F.col("page_id"))), line("WARC-Date", date), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", urn(F.col("original"))), line("X-Payload-Length", F.col("size").cast("string")),
        )).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(answer) + F.when(revisit, F.lit(0)).otherwise(F.col("size"))).cast("string")),
        F.lit(_END), answer, F.when(revisit, F.lit("")).otherwise(F.col("html")), F.lit(_END),
    )

    def archives(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members, size = [], 0
        for batch in batches:
            for content in batch["record"]:
                for at in range(0, len(content), _LONGEST_MEMBER):
                    members.append(gzip.compress(content[at : at + _LONGEST_MEMBER], 6, mtime=0))
                    size += len(members[-1])
                if size >= archive_bytes:
                    yield pd.DataFrame({"archive": [b"".join(members)[:-1]]})
                    members, size = [], 0
        if members:
            yield pd.DataFrame({"archive": [b"".join(members)[:-1]]})

    packed = placed.select(record.cast("binary").alias("record")).mapInPandas(archives, "archive binary")
    packed.select(F.col("archive").cast("string").alias("value")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def _members(archive: bytes, at: int) -> Iterator[tuple[int, bytes]]:
    """(place, unpacked content) of every gzip member from ``at`` on."""
    view = memoryview(archive)
    while at < len(view):
        start, member, parts = at, zlib.decompressobj(31), []
        while not member.eof:
            if at >= len(view):
                raise ValueError(f"the archive ends within the record at {start}")
            piece = view[at : at + 65_536]
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        yield start, b"".join(parts)


def read_records(archive: bytes, offset: int = 0) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, block) of every record of a packed archive, from the record at ``offset`` on; lengths alone tell where records end."""
    start, held = offset, b""
    for place, content in _members(archive, offset):
        if not held:
            start = place
        held += content
        if not held.startswith(b"WARC/"):
            raise ValueError(f"no record starts at {start}")
        block_from = held.find(b"\r\n\r\n") + 4
        if block_from < 4:
            continue
        lines = (line.decode("utf-8", "replace").partition(":") for line in held[: block_from - 4].split(b"\r\n")[1:])
        headers = {name.lower(): value.strip() for name, _, value in lines}
        end = block_from + int(headers["content-length"])
        if len(held) < end + 4:
            continue
        if held[end:] != b"\r\n\r\n":
            raise ValueError(f"the record at {start} is longer than it says")
        yield start, headers, held[block_from:end]
        held = b""
    if held:
        raise ValueError(f"the record at {start} is cut short")


def _captures(name: str, content: bytes) -> list[tuple]:
    """The sorted capture run of one archive; the digest of every stored payload is checked."""
    run = []
    for offset, headers, block in read_records(content):
        page = lambda header: int(p) if (p := headers.get(header, "")[10:-1]) else None
        kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
        size = int(headers.get("x-payload-length", 0))
        if kind == "response":
            payload = memoryview(block)[block.index(b"\r\n\r\n") + 4 :]
            size = len(payload)
            if hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"{name}: the payload of the record at {offset} does not match its digest")
        seconds = int(pd.Timestamp(headers["warc-date"]).timestamp())
        url = headers["warc-target-uri"]
        run.append((url_key(url), seconds, page("warc-record-id"), url, kind, page("warc-refers-to"), size, digest, name, offset))
    return sorted(run, key=_order)


def _order(capture: Sequence) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0, capture[8], capture[9]


class LoserTree:
    """Merges sorted runs: each inner node remembers the loser of its match, so a new head plays one match per level."""

    def __init__(self, runs: Iterable[Iterable], key=_order):
        self.runs, self.key = [iter(r) for r in runs], key
        self.size = 1
        while self.size < max(len(self.runs), 1):
            self.size *= 2
        self.heads = [self._next(n) for n in range(self.size)]
        self.losers = [0] * self.size
        winners = [0] * self.size + list(range(self.size))
        for node in range(self.size - 1, 0, -1):
            winners[node], self.losers[node] = self._match(winners[2 * node], winners[2 * node + 1])
        self.winner = winners[1] if self.size > 1 else 0

    def _next(self, run: int) -> tuple | None:
        row = next(self.runs[run], None) if run < len(self.runs) else None
        return None if row is None else (self.key(row), row)

    def _match(self, a: int, b: int) -> tuple[int, int]:
        left, right = self.heads[a], self.heads[b]
        return (a, b) if right is None or (left is not None and left[0] <= right[0]) else (b, a)

    def __iter__(self) -> Iterator:
        while (head := self.heads[self.winner]) is not None:
            yield head[1]
            self.heads[self.winner] = self._next(self.winner)
            node, winner = (self.winner + self.size) // 2, self.winner
            while node:
                winner, self.losers[node] = self._match(winner, self.losers[node])
                node //= 2
            self.winner = winner


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives below ``path``, ordered by URL key, time and page_id across the whole table.

    Columns are those of INDEX_SCHEMA: a revisit has the digest and size of the
    payload it refers to; ``offset`` is where the record starts in its archive.
    No archives give an empty table.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")

    def runs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                yield _frame(_captures(name, content))

    def merged(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces: dict[str, list[pd.DataFrame]] = {}
        for batch in batches:
            names = batch["archive"].to_numpy()
            starts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)]
            for start, end in zip(starts[:-1], starts[1:]):
                if end > start:
                    pieces.setdefault(names[start], []).append(batch.iloc[start:end])
        ordered, rows = LoserTree(_captures_of(run) for run in pieces.values()), []
        for row in ordered:
            rows.append(row)
            if len(rows) == 10_000:
                yield _frame(rows)
                rows = []
        yield _frame(rows)

    found = stored(archives.mapInPandas(runs, INDEX_SCHEMA), "capture-runs")
    ranges = found.repartitionByRange("url_key", "captured", "page_id", "archive", "offset")
    return ranges.sortWithinPartitions("archive", "url_key", "captured", "page_id", "offset").mapInPandas(merged, INDEX_SCHEMA)


def _captures_of(run: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    """The rows of a run's pieces one by one, with None for nulls."""
    for piece in run:
        yield from piece.astype(object).where(piece.notna(), None).itertuples(index=False, name=None)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=_COLUMNS)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})
