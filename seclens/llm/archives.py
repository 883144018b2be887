"""Write web pages to WARC archives that store equal payloads once, read them back, and index their captures.

Archives are plain WARC 1.1 files: records follow each other, each one closed by two line breaks. Of all pages with the
same payload one is stored whole, as a response; the others are revisits that refer to it. Each archive read back gives
a run of captures in order. The runs are then merged into one index ordered by URL key and time, the captures' history.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha1
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seclens.llm.common import maybe_broadcast, stored

# An archive is read by one task as a whole, so this bounds its memory.
ARCHIVE_BYTES = 32_000_000
# Captures that one task merges.
MERGED_CAPTURES = 200_000
# Tasks over which the pages with one payload are dealt.
SALTS = 64

BREAK = b"\r\n"
VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
TIME = "%Y-%m-%dT%H:%M:%S.%fZ"

CAPTURES = ("url_key string, captured timestamp, page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
            "payload_digest string, archive string, position bigint, length bigint")
ORDER = ["url_key", "captured", "page_id", "archive", "position"]


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    number = (record or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def header(first: bytes, fields: Iterable[tuple[str, Any]]) -> bytes:
    """A header block: its first line, the fields that have a value, and an empty line."""
    return BREAK.join([first, *(f"{name}: {value}".encode() for name, value in fields if value is not None), b"", b""])


def read_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Fields of the header block that begins at ``start``, and where it ends."""
    end = data.index(BREAK * 2, start)
    fields = (line.split(b": ", 1) for line in data[start:end].split(BREAK)[1:])
    return {name.decode(): value.decode() for name, value in fields}, end + 2 * len(BREAK)


def write_record(page_id: int | None, url: str | None, captured: datetime, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit if ``refers_to`` names the page that has the same payload."""
    revisit = refers_to is not None
    block = header(b"HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    block += b"" if revisit else payload
    # White space and control characters would end the field or the line.
    target = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    return header(VERSION, [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", captured.astimezone(UTC).strftime(TIME)),
        ("WARC-Target-URI", target), ("WARC-Profile", SAME_PAYLOAD if revisit else None),
        ("WARC-Refers-To", record_id(refers_to) if revisit else None), ("WARC-Payload-Digest", f"sha1:{b32encode(sha1(payload).digest()).decode()}"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]) + block


def write_archives(pages: DataFrame, folder: str, captured: Column, min_revisit_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to WARC files in the new folder ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the largest page_id is the response that the others
    refer to; smaller payloads are always stored whole. A null html is an empty payload. Rows without a page_id
    cannot be referred to and are responses, as are all rows that repeat the largest page_id. ``captured`` gives the
    time of a row's capture; null is the beginning of 1970. Other columns are ignored. An empty table gives no records.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"), F.coalesce(captured, F.timestamp_seconds(F.lit(0))).alias("captured"),
                         F.sha1(payload.cast("binary")).alias("digest"),
                         F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).alias("salt"))
    # A payload's pages are counted by salt first, and meet their response by salt too, so a very frequent payload is spread.
    parts = (keyed.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest", "salt")
             .agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")))
    equal = parts.groupBy("digest").agg(F.max("last").alias("response"), F.sum("n").alias("n"), F.collect_list("salt").alias("salts"))
    repeated = stored(equal.where("n > 1").select("digest", F.explode("salts").alias("salt"), "response"), "repeated")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            made, archive = [], []
            for page_id, url, html, when, response in zip(*(c.to_pylist() for c in batch.columns)):
                earlier = None not in (page_id, response) and page_id < response
                made.append(write_record(page_id, url, when, html.encode(), response if earlier else None))
                archive.append(written // ARCHIVE_BYTES)
                written += len(made[-1])
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary()), pa.array(archive, pa.int32())], ["record", "archive"])

    told = (keyed.join(maybe_broadcast(repeated, 100), ["digest", "salt"], "left").select("page_id", "url", "html", "captured", "response")
            .mapInArrow(records, "record binary, archive int"))
    # Each task writes archives of its own and begins the next one when one is full.
    # A text file whose lines end with two line breaks is what the format asks for.
    (told.select(F.col("record").cast("string"), "archive")
     .write.partitionBy("archive").option("lineSep", (BREAK * 2).decode()).text(folder))


def url_key(url: str | None) -> str:
    """What captures of one address have in common: host from the top domain down, then port, path and query.

    Scheme, user, letter case of the host, a leading ``www.`` and the fragment don't count. Null is the empty key.
    """
    parts = urlsplit(re.sub(r"^(?![a-zA-Z][a-zA-Z0-9+.-]*://)", "//", url or ""))
    host, _, port = parts.netloc.rpartition("@")[2].lower().partition(":")
    key = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{key}{':' + port if port not in ('', '80', '443') else ''}){parts.path or '/'}{'?' + parts.query if parts.query else ''}" if url else ""


def read_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str], dict[str, str], bytes]]:
    """Position, length, record fields, HTTP fields and payload of every record of an archive."""
    start = 0
    while start < len(data):
        fields, body = read_header(data, start)
        end = body + int(fields["Content-Length"])
        http, payload = read_header(data, body)
        yield start, end - start, fields, http, data[payload:end]
        start = end + 2 * len(BREAK)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One capture for every record of the archives in ``folder``, with its place there.

    Size and digest are those of the whole payload: of a response as it is stored, of a revisit as its record states them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in ((p.as_py(), c.as_py()) for b in batches for p, c in zip(*b.columns)):
            rows = []
            for position, length, fields, http, payload in read_records(content):
                whole, url = fields["WARC-Type"] == "response", fields.get("WARC-Target-URI")
                rows.append((url_key(url), datetime.strptime(fields["WARC-Date"], TIME).replace(tzinfo=UTC), page_of(fields["WARC-Record-ID"]), url,
                             fields["WARC-Type"], page_of(fields.get("WARC-Refers-To")), len(payload) if whole else int(http["Content-Length"]),
                             b32encode(sha1(payload).digest()).decode() if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                             path, position, length))
            yield captures_batch(rows)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, CAPTURES)


def captures_batch(rows: list[tuple]) -> pa.RecordBatch:
    text, number = pa.string(), pa.int64()
    kinds = [text, pa.timestamp("us", "UTC"), number, text, text, number, number, text, text, number, number]
    names = [field.split()[0] for field in CAPTURES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(kinds), kinds)], names)


def merge_runs(runs: list[list], key: Callable[[Any], Any]) -> Iterator[Any]:
    """Merge ordered runs with a loser tree.

    The runs are the leaves. Each inner node keeps the loser of the match played there, and the winner goes up. After the overall winner's
    first item is taken, its run only replays the matches on its own way up: one comparison a level.
    """
    size = len(runs)
    iterators = [iter(run) for run in runs]
    heads = [next(run, None) for run in iterators]
    keys = [(head is None, None if head is None else key(head), i) for i, head in enumerate(heads)]
    winners = [*[0] * size, *range(size)]
    losers = [0] * size
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] < keys[b] else (b, a)
    best = winners[1] if size > 1 else 0
    while size and not keys[best][0]:
        yield heads[best]
        heads[best] = next(iterators[best], None)
        keys[best] = (True, None, best) if heads[best] is None else (False, key(heads[best]), best)
        node = (best + size) // 2
        while node:
            if keys[losers[node]] < keys[best]:
                losers[node], best = best, losers[node]
            node //= 2


def ascending_runs(rows: Iterable[Any], key: Callable[[Any], Any]) -> list[list]:
    """Cut rows wherever the order falls back."""
    runs, last = [], None
    for row in rows:
        now = key(row)
        if last is None or now < last:
            runs.append([])
        runs[-1].append(row)
        last = now
    return runs


def capture_index(captures: DataFrame, merged_captures: int = MERGED_CAPTURES) -> DataFrame:
    """All captures, ordered by URL key and time across the partitions of the result.

    Every task sorts the captures it read and stores them as a run. A task then takes one range of the order
    from all runs, which arrive one after the other, and merges them. Ranges are cut by the whole order down to the
    place in the archive, so one URL with very many captures is spread over tasks too.
    """
    runs = stored(captures.sortWithinPartitions(*ORDER), "captures")
    places = [runs.columns.index(c) for c in ORDER]

    def key(row: tuple) -> tuple:
        return tuple((row[i] is not None, row[i]) for i in places)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        merged = []
        for row in merge_runs(ascending_runs(rows, key), key):
            merged.append(row)
            if len(merged) == 10_000:
                yield captures_batch(merged)
                merged = []
        yield captures_batch(merged)

    return runs.repartitionByRange(runs.count() // merged_captures + 1, *ORDER).mapInArrow(merge, CAPTURES)
