"""WARC archives of web pages: writing with revisit records, and reading by
boundary chains.

Archives are read in byte ranges by many tasks.  A task cannot know whether
the record mark it finds starts a record or stands inside a page that quotes
one, so it reports every candidate with the offset at which the next record
would start; within its range it follows these offsets at once, up to the
first record beyond.  Pointer jumping from the start of each file then keeps
the candidates at which the chain of records enters a range; each round
doubles the length of the jumps.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.llm.common import broadcast_if_small, open_fs, rows, settle, write_then_publish

MARK = b"WARC/1.1\r\n"
SPLIT_BYTES = 8 << 20
#: Bytes read past a range to see its last header; longer ones are read on.
HEADER_BYTES = 64 << 10
_BLANK = b"\r\n\r\n"
_LENGTH = re.compile(rb"^content-length:\s*(\d+)\s*$", re.I | re.M)
_RECORD = "type string, record_id string, url string, refers_to string, digest string, payload_bytes long, payload binary"


def _record(fields: dict[str, str], body: bytes) -> bytes:
    head = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields.items() if v)
    return MARK + f"{head}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None,
                date: str) -> bytes:
    """The record of one page: a response with its payload, or a revisit that
    keeps the HTTP header and names the page ``first`` holding the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _record({
        "WARC-Type": "response" if first is None else "revisit", "WARC-Date": date,
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Target-URI": url or "",
        "WARC-Refers-To": "" if first is None else f"<urn:page:{first}>",
        "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response",
    }, http.encode() + (payload if first is None else b""))


def write_archives(pages: DataFrame, folder: str, date: str, min_shared_bytes: int = 100,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write a record for every page, one archive for each task.

    Of pages with equal payloads of at least ``min_shared_bytes`` the one with
    the smallest id holds the payload, the others revisit it.  A null payload
    counts as empty.  Pages without an id can revisit but are not revisited;
    rows that repeat the smallest id are all responses.  The ``archives``
    table in the folder lists the files."""
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(payload_col, F.lit("")).alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    shared = settle(pages.filter(F.octet_length("payload") >= min_shared_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1 and first is not null")
        .select("digest", "first"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"pages-{task.partitionId():06d}.warc"
        fs, path = open_fs(f"{folder}/{name}")
        size = 0

        def write(out):
            nonlocal size
            size += out.write(_record({"WARC-Type": "warcinfo", "WARC-Date": date, "WARC-Filename": name,
                                       "WARC-Record-ID": f"<urn:archive:{name}>"}, b"format: WARC File Format 1.1\r\n"))
            for page_id, url, payload, digest, first in rows(batches, "page_id", "url", "payload", "digest", "first"):
                size += out.write(page_record(page_id, url, payload.encode("utf-8", "replace"), digest,
                                              None if first == page_id else first, date))

        write_then_publish(fs, path, task.taskAttemptId(), write)
        yield pa.record_batch({"name": [name], "size": [size]})

    pages.join(broadcast_if_small(shared), "digest", "left") \
        .select("page_id", "url", "payload", "digest", "first") \
        .mapInArrow(run, "name string, size long").write.parquet(f"{folder}/archives")


def candidates(data: bytes, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Offsets of the marks in ``data`` that begin before ``end`` and read as a
    record header, and of the record that would follow; ``data`` begins at
    ``start`` in its file."""
    at, stop, length = data.find(MARK), -1, None
    while 0 <= at < end - start:
        # Marks before the same blank line share what was found for the first.
        fresh = stop < at
        if fresh:
            stop = data.find(_BLANK, at)
            if stop < 0:
                return
        if fresh or length and length.start() < at:
            length = _LENGTH.search(data, at, stop + 1)
        if length:
            yield start + at, start + stop + 4 + int(length[1]) + 4
        at = data.find(MARK, at + 1)


def read_range(f: pa.NativeFile, start: int, end: int) -> bytes:
    """The bytes from ``start`` to ``end`` and on to the end of the header that
    the last mark before ``end`` begins."""
    f.seek(start)
    data = f.read(end - start + HEADER_BYTES)
    last = data.rfind(MARK, 0, end - start + len(MARK) - 1)
    while last >= 0 and data.find(_BLANK, last) < 0 and (more := f.read(len(data))):
        data += more
    return data


def exits(found: Iterable[tuple[int, int]], end: int) -> dict[int, int]:
    """For each candidate of a range, the offset of the first record beyond
    ``end`` on its chain.  A chain that breaks off is none and is left out."""
    out: dict[int, int] = {}
    for at, following in sorted(found, reverse=True):
        beyond = following if following >= end else out.get(following)
        if beyond is not None:
            out[at] = beyond
    return out


def reachable(links: DataFrame) -> DataFrame:
    """Candidates that the chain from the start of each file reaches.

    ``links`` has ``name``, ``at`` and ``next``; the result has the same rows
    without those that no chain reaches."""
    links = settle(links)
    jumps = links.select("name", "at", F.col("next").alias("to"))
    reached = settle(links.filter("at = 0").select("name", "at"))
    n = reached.count()
    while True:
        further = reached.join(jumps, ["name", "at"]).select("name", F.col("to").alias("at"))
        reached = settle(reached.union(further.join(links, ["name", "at"], "left_semi")))
        before, n = n, reached.count()
        if n == before:
            return links.join(reached, ["name", "at"], "left_semi")
        onward = jumps.select("name", F.col("at").alias("to"), F.col("to").alias("onward"))
        jumps = settle(jumps.join(onward, ["name", "to"]).select("name", "at", F.col("onward").alias("to")))


def _parse(record: bytes) -> dict:
    """Fields of one whole record."""
    head, _, body = record[len(MARK):-4].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)
    http, _, payload = body.partition(b"\r\n\r\n")
    size = _LENGTH.search(http)
    kind = fields.get("WARC-Type")
    return {"type": kind, "record_id": fields.get("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "refers_to": fields.get("WARC-Refers-To"),
            "digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha256:") or None,
            "payload_bytes": int(size[1]) if size else None, "payload": payload if kind == "response" else None}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder of archives: ``type``, ``record_id``, ``url``,
    ``refers_to``, ``digest``, ``payload_bytes`` and ``payload`` (responses
    only).  An archive without records, or an empty list, gives no rows; one
    whose records do not follow each other up to its end is an error."""
    archives = spark.read.parquet(f"{folder}/archives")
    splits = archives.select("name", "size", F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(SPLIT_BYTES))).alias("start"))
    n_splits = max(1, splits.count())

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, size, start in rows(batches, "name", "size", "start"):
            fs, path = open_fs(f"{folder}/{name}")
            end = min(start + SPLIT_BYTES, size)
            with fs.open_input_file(path) as f:
                found = exits(candidates(read_range(f, start, end), start, end), end)
            yield pa.record_batch([pa.array([name] * len(found), pa.string()), pa.array(found.keys(), pa.int64()),
                                   pa.array(found.values(), pa.int64())], ["name", "at", "next"])

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
                             [c.split()[1]]) for c in _RECORD.split(", ")])
        for name, at, end in rows(batches, "name", "at", "next"):
            fs, path = open_fs(f"{folder}/{name}")
            with fs.open_input_file(path) as f:
                f.seek(at)
                data = f.read(end - at)
            records, here = [], 0
            while here < len(data):
                stop = data.index(_BLANK, here)
                following = stop + 4 + int(_LENGTH.search(data, here, stop + 1)[1]) + 4
                records.append(_parse(data[here:following]))
                here = following
            for start in range(0, len(records), 256):
                yield pa.RecordBatch.from_pylist(records[start:start + 256], schema)

    links = splits.repartition(n_splits).mapInArrow(scan, "name string, at long, next long")
    found = reachable(links)
    broken = archives.filter("size > 0").join(found.select("name", F.col("next").alias("size")), ["name", "size"],
                                              "left_anti").first()
    if broken:
        raise ValueError(f"The records of {folder}/{broken['name']} break off before its end")
    return found.repartition(n_splits).mapInArrow(load, _RECORD)
