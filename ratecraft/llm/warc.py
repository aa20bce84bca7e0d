"""WARC archives: written by Spark tasks, indexed first, then read by byte ranges.

Each record is a gzip member of its own, so any record can be read alone.  The
index has one row per record with its file, offset and length.  To read
records, their index rows are sorted by place, and neighbouring ranges are
fetched together.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import rows
from ratecraft.session import new_path, stash

# Payloads from this size on are stored once; their copies refer to it.
REVISIT_BYTES = 1000
# A task starts a new archive beyond this size.
ARCHIVE_BYTES = 1 << 30
# Ranges are read together up to this size, if no more than GAP bytes lie between them.
READ_BYTES = 8 << 20
GAP = 64 << 10
# Bytes unpacked at a time while indexing; what lies behind a record's end is copied.
FED_BYTES = 16 << 10
# Archived bytes that one task reads.
TASK_BYTES = 128 << 20
INDEX = "file string, offset long, length long, record_id string, record_type string, url string, digest string, refers_to string"
_HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "url": "WARC-Target-URI", "digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}


def _record(name: str, url: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """One response, or a revisit of the record ``first``, which keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if first else 'response'}", f"WARC-Record-ID: <urn:record:{name}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~-._' + chr(39))}")
    if first:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:record:{first}>")
    lines.append(f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}")
    lines.append(f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 3, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Archive ``pages`` (``name``, ``url``, ``html``, ``first``) under ``folder``; returns the files written.

    ``first`` names the record that holds the same payload, or is null.  A
    task that is run again writes files with new names, and only those of the
    attempt that succeeded are returned.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, files = None, []
        for batch in batches:
            for name, url, html, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    files.append(f"{uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{path}/{files[-1]}", compression=None)
                out.write(_record(name, url, (html or "").encode(), first, stamp))
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{f}" for f in files], pa.string())], ["file"])

    return stash(pages.select("name", "url", "html", "first").mapInArrow(write, "file string"), "archives")


def _members(store: FileSystem, path: str) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and WARC header, however long, of each gzip member of a file."""
    with store.open_input_stream(path, compression=None) as f:
        at, data = 0, memoryview(f.read(READ_BYTES))
        while data:
            member, head, length, whole = zlib.decompressobj(31), bytearray(), 0, False
            while not member.eof and data:
                text = member.decompress(data[:FED_BYTES])
                if not whole:
                    seen = max(0, len(head) - 3)
                    head += text
                    end = head.find(b"\r\n\r\n", seen)
                    whole = end >= 0
                    del head[end if whole else len(head) :]
                used = min(len(data), FED_BYTES) - len(member.unused_data)
                length += used
                data = data[used:] or memoryview(f.read(READ_BYTES))
            yield at, length, bytes(head)
            at += length


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return dict(x.split(": ", 1) for x in lines if ": " in x)


def index_archives(files: DataFrame) -> DataFrame:
    """One row per record of the archives named in ``file``, in the columns of ``INDEX``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                found = []
                for offset, length, header in _members(*FileSystem.from_uri(file)):
                    head = _headers(header)
                    found.append({"file": file, "offset": offset, "length": length} | {k: head.get(h) for k, h in _HEADERS.items()})
                types = [(k, pa.int64() if k in ("offset", "length") else pa.string()) for k in ["file", "offset", "length", *_HEADERS]]
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema(types))

    # A fixed number of partitions, as a few short names would be put into one task.
    return files.select("file").repartition(max(1, files.count())).mapInArrow(scan, INDEX)


def grouped_ranges(places: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Places in order, grouped into those read together."""
    group: list[tuple[str, int, int]] = []
    for p in places:
        if group and (p[0] != group[0][0] or p[1] - sum(group[-1][1:]) > GAP or sum(p[1:]) - group[0][1] > READ_BYTES):
            yield group
            group = []
        group.append(p)
    if group:
        yield group


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` select, with their HTTP ``length`` and ``payload``.

    A revisit has no payload of its own (null); its length is that of the
    payload it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in grouped_ranges(list(zip(*(c.to_pylist() for c in batch.columns)))):
                store, path = FileSystem.from_uri(group[0][0])
                first = group[0][1]
                with store.open_input_file(path) as f:
                    f.seek(first)
                    data = f.read(sum(group[-1][1:]) - first)
                out = []
                for file, offset, length in group:
                    head, _, block = gzip.decompress(data[offset - first : offset - first + length]).partition(b"\r\n\r\n")
                    http, _, payload = block[:-4].partition(b"\r\n\r\n")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    revisit = b"\r\nWARC-Type: revisit\r\n" in head
                    out.append({"f": file, "o": offset, "payload_bytes": size, "payload": None if revisit else payload})
                types = [("f", pa.string()), ("o", pa.int64()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema(types))

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    places = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
    return places.sortWithinPartitions("file", "offset").mapInArrow(
        read, "f string, o long, payload_bytes long, payload binary"
    )


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) with each large payload stored once.

    Of equal payloads of at least ``REVISIT_BYTES`` the page with the largest id
    holds the payload, and the others revisit it.  A null html is an empty
    payload.  Rows that share an id and a payload are all stored.
    """
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("payload_key", F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha1(F.col("html").cast("binary"))))
    copies = page.where("payload_key is not null").groupBy("payload_key").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n"))
    copies = copies.where("n > 1").select(F.col("payload_key").alias("k"), "first_id")
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id").cast("string"))
    named = page.join(copies, F.col("payload_key") == F.col("k"), "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("name"), "url", "html", first.alias("first")
    )
    return write_archives(named, folder)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All ``pages`` written to archives under the shared folder, indexed and read back."""
    files = archive_pages(rows.read(spark, folder, "pages"), new_path(spark, "warc"))
    index = stash(index_archives(files), "warc-index")
    read = read_records(index).select("f", "o", "payload_bytes", F.sha1("payload").alias("sha1"))
    number = r"<urn:record:(-?\d+)>"
    return index.join(read, (F.col("file") == F.col("f")) & (F.col("offset") == F.col("o"))).select(
        F.regexp_extract("record_id", number, 1).try_cast("long").alias("page_id"),
        "payload_bytes",
        F.coalesce("sha1", F.substring_index("digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", number, 1).try_cast("long").alias("refers_to"),
        "url",
    )
