"""WARC archives with a two-level capture index.

Every page becomes a WARC record in its own gzip member.  Pages whose payload
equals that of another page are revisit records of the one with the largest id.

Captures are sorted by URL key, with the host reversed so that a site's pages
lie together, and stored in compressed blocks.  A sparse directory holds the
first key of each block.  A lookup searches the directory, reads one block,
searches it and reads the record's bytes.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline import paths
from scrubline.llm.columns import broadcast_if_small, save, table
from scrubline.llm.token_files import store
from scrubline.llm.url_rules import url_parts

MIN_REVISIT_BYTES = 1000
BLOCK_LINES = 1000
DATE = "2026-01-01T00:00:00Z"
RECORD = "urn:page:"
CAPTURES = "key string, page_id long, path string, offset long, length long"
DIRECTORY = "first_key string, path string, offset long, length long"


def url_key(url: Column) -> Column:
    """``com,example,www)/path?query``: host labels reversed, then the rest."""
    host, path = url_parts(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path, query)


def plan_records(pages: DataFrame) -> DataFrame:
    """Key, payload and, for revisits, the page that holds the payload."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", url_key(F.col("url")).alias("key"), html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    large = rows.filter(F.octet_length("html") >= MIN_REVISIT_BYTES)
    shared = large.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1").select("digest", "holder")
    joined = rows.join(broadcast_if_small(save(shared, "warc-shared"), 64), "digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("holder") != F.col("page_id"), F.col("holder"))).drop("holder")


def record(page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None) -> bytes:
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD}{'' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {'about:blank' if not url else ''.join(c if c > ' ' else f'%{ord(c):02X}' for c in url)}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one gzip member."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = lambda b: dict(x.split(": ", 1) for x in b.decode().split("\r\n")[1:])
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def _writer(folder: str, suffix: str):
    """A new file of this task, its path, and its file system's stream."""
    system, root = store(folder)
    system.create_dir(root, recursive=True)
    path = f"{root}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    return path, system.open_output_stream(path, compression=None)


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    names, kinds = zip(*(x.split() for x in ddl.split(", ")), strict=True)
    types = [pa.string() if k == "string" else pa.int64() for k in kinds]
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], list(names))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write WARC files under ``folder``; one row per capture with its place."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, at = None, "", 0
        for batch in batches:
            if out is None:
                path, out = _writer(folder, ".warc.gz")
            rows = []
            for r in batch.to_pylist():
                member = record(r["page_id"], r["url"], r["html"], r["digest"], r["refers_to"])
                out.write(member)
                rows.append((r["key"], r["page_id"], path, at, len(member)))
                at += len(member)
            yield _batch(rows, CAPTURES)
        if out is not None:
            out.close()

    return save(plan_records(pages).mapInArrow(write, CAPTURES), "warc-captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write sorted captures in compressed blocks; returns the block directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, at, waiting = None, "", 0, []

        def block(rows: list[list]) -> tuple:
            nonlocal at
            data = gzip.compress("\n".join(json.dumps(x) for x in rows).encode(), 6, mtime=0)
            out.write(data)
            at += len(data)
            return rows[0][0], path, at - len(data), len(data)

        for batch in batches:
            if out is None:
                path, out = _writer(folder, ".index.gz")
            waiting += [list(r.values()) for r in batch.to_pylist()]
            full = len(waiting) - len(waiting) % BLOCK_LINES
            yield _batch([block(waiting[i : i + BLOCK_LINES]) for i in range(0, full, BLOCK_LINES)], DIRECTORY)
            waiting = waiting[full:]
        if out is not None:
            if waiting:
                yield _batch([block(waiting)], DIRECTORY)
            out.close()

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return save(ordered.mapInArrow(write, DIRECTORY), "warc-directory")


def read_range(folder: str, path: str, offset: int, length: int) -> bytes:
    with store(folder)[0].open_input_file(path) as f:
        return f.read_at(length, offset)


def read_block(folder: str, path: str, offset: int, length: int) -> list[list]:
    return [json.loads(x) for x in gzip.decompress(read_range(folder, path, offset, length)).decode().split("\n")]


class CaptureIndex:
    """Lookups by URL key; holds only the sparse directory."""

    def __init__(self, folder: str, directory: DataFrame) -> None:
        self.folder = folder
        self.blocks = sorted((r.first_key.encode(), r.path, r.offset, r.length) for r in directory.toLocalIterator())

    def find(self, key: str) -> list[bytes]:
        """The records (gzip members) of all captures with this key."""
        wanted, found = key.encode(), []
        # Captures of the key may start in the block before the first that begins with it.
        at = max(0, bisect.bisect_left(self.blocks, (wanted,)) - 1)
        while at < len(self.blocks) and self.blocks[at][0] <= wanted:
            lines = read_block(self.folder, *self.blocks[at][1:])
            i = bisect.bisect_left(lines, wanted, key=lambda x: x[0].encode())
            while i < len(lines) and lines[i][0] == key:
                found.append(read_range(self.folder, *lines[i][2:]))
                i += 1
            at += 1
        return found


def read_captures(directory: DataFrame, folder: str) -> DataFrame:
    """Every capture of the index, from its record's own bytes."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, key string"

    def number(x: str) -> int | None:
        return int(x[len(RECORD) + 1 : -1]) if x[len(RECORD) + 1 : -1] else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                rows, opened = [], (None, None)
                for key, _, path, offset, length in sorted(read_block(folder, b["path"], b["offset"], b["length"]), key=lambda x: x[2:4]):
                    if opened[0] != path:
                        opened = path, store(folder)[0].open_input_file(path)
                    warc, http, payload = parse_record(opened[1].read_at(length, offset))
                    stored = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    refers = warc.get("WARC-Refers-To")
                    if refers is None and hashlib.sha1(payload).hexdigest() != stored:
                        raise ValueError(f"damaged record in {path} at {offset}")
                    rows.append((number(warc["WARC-Record-ID"]), int(http["Content-Length"]), stored, warc["WARC-Type"], refers and number(refers), key))
                yield _batch(rows, schema)

    return directory.repartition(max(1, min(directory.count(), 10_000)), "path", "offset").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index them, and list what the archives hold."""
    folder = paths.new_workspace(spark, "warc")
    captures = write_archives(table(spark, data_dir, "pages"), folder)
    return read_captures(write_index(captures, folder), folder)
