"""Web captures as WARC archives, and one index of capture histories over all of them.

Every archive is indexed by itself into a run sorted by URL key and time.  The runs are
cut at common keys, and each slice of the key range merges its parts of all runs with a
loser tree, so the index is in one global order and no task holds more than a slice.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
# Captures in an archive file; it bounds what a task holds when it reads the file.
RECORDS_PER_FILE = 5_000

INDEX_SCHEMA = (
    "url_key string, captured_at timestamp, page_id long, url string, record_type string, "
    "refers_to long, payload_bytes long, payload_digest string, archive string, offset long, length long"
)


def write_archives(captures: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write a WARC record for every row of ``captures`` to gzipped archive files in ``folder``.

    ``captures`` needs a unique ``page_id``, ``url``, ``html`` and ``captured_at``; other
    columns are ignored.  The payload is the HTML in UTF-8; null is an empty page.  Of
    equal payloads of at least ``min_revisit_bytes`` the smallest ``page_id`` is a response
    and the others are revisits that refer to it and carry no payload.  A null URL
    becomes a URN of the page, line breaks in a URL are escaped, and a null time is the start
    of 1970.  A row without ``page_id`` is a response.  An empty table gives a folder without
    records.
    """
    pages = captures.select(
        "page_id",
        "url",
        F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))).alias("captured_at"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    digests = pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("bytes"))
    first = (
        digests.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "refers_to")
    )
    revisits = digests.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to")
    (
        pages.join(revisits, "page_id", "left")
        .select(_record().alias("value"))
        .write.option("lineSep", CRLF * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(folder)
    )


def _record() -> Column:
    """A WARC record without the two line breaks that end it."""
    revisit = F.col("refers_to").isNotNull()
    payload = F.when(revisit, "").otherwise(F.col("html"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(CRLF * 2),
    )
    urn = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    url = F.coalesce(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), urn)
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), urn, F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {profile}")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), _base32(F.sha1("html"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(
            F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(payload)).cast("string")
        ),
    )
    return F.concat(lines, F.lit(CRLF * 2), http, payload)


def _base32(sha1_hex: Column) -> Column:
    """40 hexadecimal digits in base 32: every 10 digits are 8 letters."""
    parts = [F.lpad(F.conv(F.substring(sha1_hex, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row for every record of the archives in ``folder``, each archive sorted by URL key and time.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base 32) describe the full payload;
    for a response they are taken from the payload itself, for a revisit from its headers.
    ``offset`` and ``length`` locate the record in the unpacked archive.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(_index, INDEX_SCHEMA)


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"captured_at": pa.timestamp("us", "UTC")}
    names = [column.split()[0] for column in INDEX_SCHEMA.split(", ")]
    texts = {"url_key", "url", "record_type", "payload_digest", "archive"}
    fields = [kinds.get(n, pa.string() if n in texts else pa.int64()) for n in names]
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows = sorted(read_records(gzip.decompress(content.as_buffer()), path), key=_order)
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, fields)], names=names)


def read_records(archive: bytes, name: str) -> Iterator[tuple]:
    """The index rows of an unpacked archive."""
    start = 0
    while start < len(archive):
        body = archive.index(b"\r\n\r\n", start) + 4
        head = dict(re.findall(r"^([\w-]+): (.*)\r$", archive[start:body].decode(), re.MULTILINE))
        end = body + int(head["Content-Length"])
        payload = archive.index(b"\r\n\r\n", body) + 4
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(re.search(rb"Content-Length: (\d+)", archive[body:payload])[1])
        if head["WARC-Type"] == "response":
            digest = base64.b32encode(hashlib.sha1(archive[payload:end]).digest()).decode()
            size = end - payload
        refers_to = head.get("WARC-Refers-To")
        url = head["WARC-Target-URI"]
        yield (
            url_key(url),
            datetime.strptime(head["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc),
            _page(head["WARC-Record-ID"]),
            url,
            head["WARC-Type"],
            refers_to and _page(refers_to),
            size,
            digest,
            name,
            start,
            end - start,
        )
        start = end + 4


def _page(urn: str) -> int | None:
    number = urn.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def _order(row: tuple) -> tuple:
    """URL key, time and page, rows without a page first."""
    return row[0], row[1], row[2] is not None, row[2] or 0


def url_key(url: str) -> str:
    """A URL in the order of archive indexes: host parts reversed, then path and query.

    Scheme, user, ``www.``, port, fragment and a closing slash do not count, nor does
    upper case.
    """
    found = re.match(r"[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)(?::\d*)?([^#]*)", url.lower(), re.DOTALL)
    if not found:
        return url.lower()
    host = found[1].removeprefix("www.").split(".")
    return ",".join(reversed(host)) + ")" + (found[2].rstrip("/") or "/")


def merge_histories(runs: DataFrame) -> DataFrame:
    """All rows of the sorted ``runs`` of ``index_archives`` in one order, with their ``position`` in it.

    ``runs`` is read twice and should be stored.  The order is by URL key, time and page, so
    the captures of a URL follow each other; positions rise with it but have gaps.
    A URL with very many captures spreads over several slices.
    """
    order = ["url_key", "captured_at", "page_id"]
    return (
        runs.repartitionByRange(*order)
        .sortWithinPartitions("archive", *order)
        .mapInArrow(_merge, INDEX_SCHEMA + ", position long")
    )


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    keys = [*map(_order, zip(*(rows.column(c).to_pylist() for c in ("url_key", "captured_at", "page_id"))))]
    archives = rows.column("archive").to_pylist()
    starts = [i for i in range(len(keys)) if not i or archives[i] != archives[i - 1]]
    merged = list(merge_sorted(keys, [*zip(starts, [*starts[1:], len(keys)])]))
    first = TaskContext.get().partitionId() << 40
    position = pa.array(range(first, first + len(merged)), pa.int64())
    yield from rows.take(pa.array(merged)).append_column("position", position).combine_chunks().to_batches()


def merge_sorted(keys: list, runs: list[tuple[int, int]]) -> Iterator[int]:
    """Indexes of ``keys`` in order, where every run [start, end) is sorted already.

    A loser tree: each inner node remembers the run that lost there, so the next
    key is found by one comparison on each level.
    """
    count = len(runs)
    at = [start for start, _ in runs]

    def beats(a: int, b: int) -> bool:
        if at[a] == runs[a][1] or at[b] == runs[b][1]:
            return at[b] == runs[b][1]
        return keys[at[a]] <= keys[at[b]]

    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if count > 1 else 0
    for _ in range(sum(end - start for start, end in runs)):
        yield at[winner]
        at[winner] += 1
        node = (winner + count) // 2
        while node:
            if not beats(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2
