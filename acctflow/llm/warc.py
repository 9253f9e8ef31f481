"""WARC archives: written by tasks, and read again in byte ranges.

Every record is a gzip member of its own. A reading task gets a byte range of
an archive. It looks for gzip's magic number, decodes the start of each
candidate, and accepts it if a WARC header comes out. From there it reads
record after record; those that start inside the range are its own, also if
they end beyond it. So one large archive spreads over many tasks without an
index.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm.common import checkpointed, sized

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20
# Payloads from this size on are stored once.
MIN_SHARED_BYTES = 1000
RANGE_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _file(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or local path, and the path in it."""
    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def record(page: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A WARC record as a gzip member; a revisit (`refers_to` given) leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": refers_to and f"<urn:page:{refers_to}>",
        "WARC-Profile": refers_to and PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    z = zlib.compressobj(4, zlib.DEFLATED, 31)
    return z.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n") + z.flush()


def with_originals(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """(id, url, payload, refers_to) from (id, url, payload): where an equal payload is stored.

    Of pages with equal payloads of `min_bytes` or more, the one with the
    largest id stores it, and the others refer to it.
    """
    hashed = pages.withColumn("digest", F.when(F.octet_length("payload") >= min_bytes, F.sha1("payload")))
    shared = (hashed.filter("digest is not null").groupBy(F.col("digest").alias("_digest"))
                    .agg(F.count("*").alias("n"), F.max("id").alias("original")).filter("n > 1"))
    shared = checkpointed(shared)
    refers = F.when(F.col("original") != F.col("id"), F.col("original"))
    return (hashed.join(sized(shared, 80), F.col("digest") == F.col("_digest"), "left")
                  .select("id", "url", "payload", refers.alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> list[tuple[str, int]]:
    """Write a record per row of `pages` into archives in `folder`; their paths and sizes.

    `folder` is shared by all executors. A null page is an empty one. Each
    attempt of a task writes a file of its own, and only the files of the
    attempts that counted are returned. Other columns are left out.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"),
                        F.encode(F.coalesce(F.col(html_col), F.lit("")), "utf-8").alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, where = _file(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        size = 0
        store.create_dir(where.rpartition("/")[0], recursive=True)
        with store.open_output_stream(where, compression=None) as out:
            for batch in batches:
                for id_, url, payload, refers in zip(*(c for c in batch.columns), strict=True):
                    original = refers.as_py()
                    page = "" if id_.as_py() is None else str(id_)
                    size += out.write(record(page, url.as_py(), payload.as_py(), None if original is None else str(original), date))
        yield pa.RecordBatch.from_pydict({"path": [where if where.startswith("/") else f"{folder}/{where.rpartition('/')[2]}"], "size": [size]})

    files = with_originals(rows).mapInArrow(write, "path string, size bigint")
    return [tuple(r) for r in files.collect()]


class Bytes:
    """Reads of a file through one block that is kept."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.at, self.block = file, file.size(), 0, b""

    def read(self, at: int) -> bytes:
        """Some bytes from `at` on; none at the end."""
        if not self.at <= at < self.at + len(self.block):
            self.file.seek(at)
            self.at, self.block = at, self.file.read(BLOCK)
        return self.block[at - self.at:]

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The record in the gzip member at `at` and the member's end; None if there is no whole one."""
        z, parts, end = zlib.decompressobj(31), [], at
        while not z.eof:
            data = self.read(end)
            try:
                parts.append(z.decompress(data))
            except zlib.error:
                return None
            if not data or len(parts) == 1 and len(parts[0]) >= 5 and not parts[0].startswith(b"WARC/"):
                return None
            end += len(data) - len(z.unused_data)
        whole = b"".join(parts)
        return (whole, end) if whole.startswith(b"WARC/") else None

    def candidate(self, at: int, stop: int) -> int:
        """The first magic number from `at` on that starts before `stop`, else `stop`."""
        while at < stop:
            data = self.read(at)
            if len(data) < len(MAGIC):
                data += self.read(at + len(data)) if data else b""
                if len(data) < len(MAGIC):
                    return stop
            found = data.find(MAGIC)
            if found >= 0:
                return min(at + found, stop)
            at += len(data) - len(MAGIC) + 1
        return stop


def records(file: pa.NativeFile, start: int, stop: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of the records that start in a byte range; damaged members are passed over."""
    data = Bytes(file)
    at = data.candidate(start, stop)
    while at < stop:
        found = data.member(at)
        if found:
            yield at, found[0]
        at = data.candidate(found[1] if found else at + 1, stop)


def parsed(content: bytes) -> dict:
    """The fields of a response or revisit record; the digest is hexadecimal, of the full payload."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    page = lambda name: (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) and int(m[1])
    stored = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload_bytes": int(size[1]) if revisit and size else len(payload),
            "payload_digest": stored if revisit else hashlib.sha1(payload).hexdigest(),
            "intact": revisit or stored == hashlib.sha1(payload).hexdigest(),
            "refers_to": page("WARC-Refers-To"), "payload": None if revisit else payload}


def read_archives(spark: SparkSession, files: list[tuple[str, int]], range_bytes: int = RANGE_BYTES,
                  payload: bool = True) -> DataFrame:
    """One row per record of the archives (path, size): page_id, url, record_type, payload_bytes, payload_digest,
    intact (the payload has its digest), refers_to and, if asked for, payload (null in a revisit).

    No archives give no rows.
    """
    ranges = [(p, a, min(a + range_bytes, size)) for p, size in files for a in range(0, size, range_bytes)]
    schema = ("page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
              "intact boolean, refers_to bigint" + ", payload binary" * payload)
    types = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    arrow = pa.schema([(n, types[t]) for n, t in (x.split() for x in schema.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, stop in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, where = _file(path)
                with store.open_input_file(where) as file:
                    rows = []
                    for _, content in records(file, start, stop):
                        rows.append(parsed(content))
                        if len(rows) == 200:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    parts = spark.createDataFrame(ranges, "path string, start bigint, stop bigint")
    return parts.repartition(max(1, len(ranges))).mapInArrow(read, schema)
