"""A deterministic sharded WARC writer, and its reader.

Records are sorted by a hash of their page and dealt into ranges of equal width, which
hold equal shares without sampling: the same pages always give the same files, byte for
byte. Each record is a gzip member of its own, so a file can be rolled as soon as its
compressed size is reached and read from any record on. Tasks write under temporary
names; once all have finished, the driver gives the files of the successful attempts
their final names and publishes them in a manifest. Readers follow the manifest, so what
a lost or repeated task left behind is never read.

A null payload is an empty one. A page without an address has no target header; a page
without an id is a record of its own. Rows that repeat the smallest id of a payload are
all stored in full. An empty table gives an archive without files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.llm.text import Scratch

_FILES = "name string, temporary string, records long, bytes long"
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, payload binary")
_PAGE = "urn:page:"


def _member(headers: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode("utf-8") + block + b"\r\n\r\n", 6, mtime=0)


def record(page_id: int | None, url: str | None, payload: bytes, size: int, sha1: bytes, refers_to: int | None,
           captured: str) -> bytes:
    """One page as a compressed record; a revisit has the headers of the full payload only."""
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>", "WARC-Date": captured}
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)
    headers["WARC-Payload-Digest"] = f"sha1:{base64.b32encode(sha1).decode()}"
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<{_PAGE}{refers_to}>"
    headers["Content-Type"] = "application/http;msgtype=response"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return _member(headers, http.encode() + payload)


class _RollingFile:
    """Writes members to one shard's files, starting a new file before a limit is passed."""

    def __init__(self, folder: str, shard: int, file_bytes: int, captured: str):
        self.store, self.path = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.captured = shard, file_bytes, captured
        self.number, self.out, self.done = 0, None, []

    def write(self, member: bytes) -> None:
        if self.out and self.size + len(member) > self.file_bytes:
            self.close()
        if not self.out:
            self.name = f"pages-{self.shard:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.name}.{uuid.uuid4().hex}.tmp"
            self.out, self.size, self.count = self.store.open_output_stream(f"{self.path}/{self.temporary}", compression=None), 0, 0
            self._put(_member({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{self.name}>",
                               "WARC-Date": self.captured, "Content-Type": "application/warc-fields"},
                              b"format: WARC File Format 1.1\r\n"))
        self._put(member)
        self.count += 1

    def _put(self, member: bytes) -> None:
        self.out.write(member)
        self.size += len(member)

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.done.append((self.name, self.temporary, self.count, self.size))
            self.out, self.number = None, self.number + 1


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  captured: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 0, shard_bytes: int = 64 << 20,
                  file_bytes: int = 8 << 20) -> str:
    """Write ``pages`` as WARC files under the new ``folder`` and return the manifest's path.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the smallest
    id is stored and the others refer to it. A shard holds about ``shard_bytes`` of
    payload and is one task's work; files are rolled at ``file_bytes`` compressed. Raise
    both for large crawls.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark, "warc")
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), body.alias("html"),
                        F.unhex(F.sha1(body)).alias("digest"))
    # Only payloads that occur again are looked up later, so the table is as small as it can be.
    repeated = scratch.keep(rows.groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n"), F.max(F.octet_length("html")).alias("size"))
        .where((F.col("n") > 1) & (F.col("size") >= revisit_bytes)).select("digest", "first"), "repeated")
    total = rows.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    shards = 1 + total // shard_bytes
    later = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    # Copies travel without their payload: their records need its size and digest only.
    linked = rows.join(repeated, "digest", "left").select(
        "page_id", "url", F.when(~later, F.col("html").cast("binary")).alias("html"), "digest",
        F.octet_length("html").alias("size"), F.when(later, F.col("first")).alias("refers_to"))
    place = F.shiftrightunsigned(F.xxhash64("page_id", "url"), 32)
    sorted_rows = linked.withColumn("place", place).withColumn(
        "shard", F.floor(F.col("place") * F.lit(int(shards)) / F.lit(1 << 32)).cast("int")) \
        .repartitionById(int(shards), "shard").sortWithinPartitions("shard", "place", "page_id", "url")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or out.shard != row["shard"]:
                    if out:
                        out.close()
                    out = _RollingFile(folder, row["shard"], file_bytes, captured)
                    done.append(out)
                out.write(record(row["page_id"], row["url"], row["html"] or b"", row["size"], row["digest"],
                                 row["refers_to"], captured))
        if out:
            out.close()
            files = [f for shard in done for f in shard.done]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*files)], ["name", "temporary", "records", "bytes"])

    files = sorted(tuple(r) for r in sorted_rows.mapInArrow(write, _FILES).collect())
    for name, temporary, _, _ in files:
        store.move(f"{path}/{temporary}", f"{path}/{name}")
    manifest = {"files": [{"name": n, "records": r, "bytes": b} for n, _, r, b in files]}
    with store.open_output_stream(f"{path}/manifest.json.tmp") as out:
        out.write(json.dumps(manifest, indent=1).encode())
    store.move(f"{path}/manifest.json.tmp", f"{path}/manifest.json")
    return f"{folder}/manifest.json"


def _members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one at a time."""
    engine, parts = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(engine.decompress(data))
            data = engine.unused_data
            if engine.eof:
                yield b"".join(parts)
                engine, parts = zlib.decompressobj(31), []


def parse(member: bytes) -> tuple | None:
    """The fields of a page's record, or None for a file's own description."""
    head, _, block = member.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    if headers["WARC-Type"] == "warcinfo":
        return None
    block = block[:int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    stored = headers["WARC-Type"] == "response"
    if stored and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    number = lambda name: int(m[1]) if (m := re.search(r"(\d+)>$", headers.get(name, ""))) else None
    return (number("WARC-Record-ID"), headers.get("WARC-Target-URI"), headers["WARC-Type"], number("WARC-Refers-To"),
            size, digest, payload if stored else None)


def read_archive(spark: SparkSession, manifest: str) -> DataFrame:
    """One row per page of the archive; every stored payload is checked against its digest."""
    store, path = fs.FileSystem.from_uri(manifest)
    with store.open_input_stream(path) as file:
        names = [f["name"] for f in json.loads(file.read())["files"]]
    folder = manifest.rsplit("/", 1)[0]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("payload", pa.binary())])

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for row in filter(None, map(parse, _members(stream))):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if held > 16 << 20:
                            yield table(rows)
                            rows, held = [], 0
                if rows:
                    yield table(rows)

    files = spark.createDataFrame([(n,) for n in names], "name string")
    return files.repartition(max(1, len(names)), "name").mapInArrow(read, _RECORDS)
