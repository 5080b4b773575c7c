"""WARC archives of web pages, and capture histories merged from them.

Writing: pages with equal payloads share one response record, the others are
revisits. Records are text, and two line ends close each, so Spark's own text
writer makes the files. Reading: each archive gives a run of captures, sorted
by URL key, time and page. Runs are range-partitioned; each range merges its
runs with a loser tree, so the ranges together are the history of all captures
in order.
"""

from __future__ import annotations

import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.storage import cut_lineage, run_folder

#: Smaller payloads are always stored in full.
REVISIT_BYTES = 100
#: Payload bytes of an archive file, roughly; a reader holds one compressed file at a time.
ARCHIVE_BYTES = 32 << 20
#: Capture time of pages that carry none.
UNDATED = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n"


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: Column | None = None
) -> None:
    """Write one record per page to gzip files under ``path``, a new folder.

    Of pages with equal payloads of at least REVISIT_BYTES, the one with the
    smallest id is the response. A null page body is an empty payload, a page
    without URL has no target; repeated ids give a record for each row.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.regexp_replace(url_col, r"[\r\n]", "").alias("url"), html.alias("html"),
        F.octet_length(html).alias("n"), F.sha2(html.cast("binary"), 256).alias("digest"),
        F.coalesce(date.cast("string") if date is not None else F.lit(None), F.lit(UNDATED)).alias("date"),
    )
    several = rows.filter(F.col("n") >= REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    marked = rows.join(several.filter("copies > 1").drop("copies"), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit(_END))
    only = lambda test, text: F.when(test, text).otherwise("")
    number = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"), line("Content-Length", number("n")), F.lit(_END)
    )
    block = F.concat(http, only(~revisit, F.col("html")))
    record = F.concat(
        F.lit(f"WARC/1.1{_END}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit("<urn:page:"), number("id"), F.lit(">")),
        only(F.col("url").isNotNull(), line("WARC-Target-URI", F.coalesce("url", F.lit("")))),
        line("WARC-Date", F.col("date")), line("WARC-Payload-Digest", F.lit("sha256:"), F.col("digest")),
        only(revisit, F.concat(line("WARC-Refers-To", F.lit("<urn:page:"), number("first_id"), F.lit(">")), line("WARC-Profile", F.lit(_PROFILE)))),
        line("Content-Type", F.lit("application/http;msgtype=response")), line("Content-Length", F.octet_length(block).cast("string")), F.lit(_END), block,
    )
    mean = pages.agg(F.avg(F.octet_length(html_col))).first()[0] or 1
    writer = marked.select(record.alias("value")).write.mode("errorifexists").option("compression", "gzip")
    writer.option("lineSep", _END * 2).option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / max(mean, 1)))).text(path)


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that captures of a site sort together; empty for none."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return url.lower()
    port = f":{port}" if port and port not in (80, 443) else ""
    return ",".join(reversed(host.split("."))) + f"{port})" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


class _Inflated(io.RawIOBase):
    """A gzip file's content, inflated piece by piece."""

    def __init__(self, raw: bytes) -> None:
        self.rest, self.opener = raw, zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        while True:
            out = self.opener.decompress(self.rest, len(into))
            self.rest = self.opener.unconsumed_tail or self.opener.unused_data
            if self.opener.eof and self.rest:
                self.opener = zlib.decompressobj(31)
            if out or not self.rest:
                into[: len(out)] = out
                return len(out)


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().rstrip(_END).partition(": ")
        found[name] = value
    return found


def read_records(raw: bytes) -> Iterator[dict]:
    """The captures of one archive file. Payloads of responses are measured; revisits state theirs."""
    stream = io.BufferedReader(_Inflated(raw), 1 << 16)
    offset = 0
    page = lambda name: name.removeprefix("<urn:page:").removesuffix(">") or None
    while stream.readline():
        warc = _headers(stream)
        block = stream.read(int(warc["Content-Length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        stream.read(4)
        kept = warc["WARC-Type"] == "response"
        length = len(payload) if kept else int(http.rpartition(b"Content-Length: ")[2])
        url = warc.get("WARC-Target-URI")
        yield {
            "url_key": url_key(url), "captured_at": warc["WARC-Date"], "page": page(warc["WARC-Record-ID"]), "url": url,
            "payload_bytes": length, "payload_digest": hashlib.sha256(payload).hexdigest() if kept else warc["WARC-Payload-Digest"].removeprefix("sha256:"),
            "record_type": warc["WARC-Type"], "refers": page(warc.get("WARC-Refers-To", "")), "record": offset,
        }
        offset += 1


_RUN = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers", pa.string()), ("record", pa.int64()), ("archive", pa.string()),
])
_RUN_DDL = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in _RUN)
_ORDER = ["url_key", "captured_at", "page"]
#: Captures that one task merges, roughly; a history has as many ranges as that takes.
RANGE_CAPTURES = 200_000


def _sorted_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, raw in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            rows = [r | {"archive": path.rpartition("/")[2]} for r in read_records(raw.as_py())]
            rows.sort(key=lambda r: (r["url_key"], r["captured_at"], r["page"] or ""))
            yield pa.RecordBatch.from_pylist(rows, _RUN)


class LoserTree:
    """Merges sorted runs; each inner node keeps the run that lost there."""

    def __init__(self, runs: list[list]) -> None:
        self.runs, self.at = runs, [0] * len(runs)
        n = len(runs)
        winner = [0] * n + list(range(n))
        self.losers = [0] * n
        for node in range(n - 1, 0, -1):
            a, b = winner[2 * node], winner[2 * node + 1]
            winner[node], self.losers[node] = (a, b) if self._first(a, b) else (b, a)
        self.best = winner[1] if n > 1 else 0

    def _first(self, a: int, b: int) -> bool:
        """Whether run ``a`` goes before run ``b``; runs at their end go last."""
        if self.at[a] >= len(self.runs[a]) or self.at[b] >= len(self.runs[b]):
            return self.at[a] < len(self.runs[a])
        return self.runs[a][self.at[a]] <= self.runs[b][self.at[b]]

    def __iter__(self) -> Iterator:
        for _ in range(sum(map(len, self.runs))):
            run = self.best
            yield self.runs[run][self.at[run]]
            self.at[run] += 1
            node = (run + len(self.runs)) // 2
            while node:
                if self._first(self.losers[node], run):
                    self.losers[node], run = run, self.losers[node]
                node //= 2
            self.best = run


def merge_order(keys: list[tuple]) -> list[int]:
    """The places of ``keys`` in sorted order; rising stretches of ``keys`` are the runs that are merged."""
    runs: list[list] = []
    for place, key in enumerate(keys):
        if not runs or key < runs[-1][-1][0]:
            runs.append([])
        runs[-1].append((key, place))
    return [place for _, place in LoserTree(runs)] if runs else []


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = [b for b in batches if b.num_rows]
    if found:
        table = pa.Table.from_batches(found)
        keys = list(zip(*(table[c].fill_null("").to_pylist() for c in _ORDER), strict=True))
        yield from table.take(pa.array(merge_order(keys), pa.int64())).combine_chunks().to_batches()


def capture_history(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """All captures of the archives under ``path``, in order of URL key, time and page.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to,
    url_key, url, captured_at, archive (file name) and record (its place there).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    runs = cut_lineage(spark, files.mapInArrow(_sorted_runs, _RUN_DDL), run_folder(spark, "capture_runs"))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // RANGE_CAPTURES))
    # A record's own place comes last in the order, so that captures equal in all else can lie in several ranges.
    merged = runs.repartitionByRange(ranges, *_ORDER, "archive", "record").mapInArrow(_merged, _RUN_DDL)
    return merged.select(
        F.col("page").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers").cast(id_type).alias("refers_to"), "url_key", "url", "captured_at", "archive", "record",
    )
