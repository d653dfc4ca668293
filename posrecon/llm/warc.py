"""Web archives: write pages as WARC files with an index, then read selected records by byte range.

Each task writes archives of its own below a shared folder, one compressed
member per record, and returns an index row per record: file, offset, length,
URL and payload digest.  Only what the index names counts, so a file left by a
lost task is never read.  Readers sort the selected index rows by file and
offset and join neighbouring ranges into one read.

A payload that occurs several times is stored once, as the response of its
smallest page id.  The other pages get revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrecon.session import run_dir

ARCHIVE_BYTES = 1 << 30  # a task starts a new file beyond this size
READ_BYTES = 8 << 20     # the most that one read takes
GAP_BYTES = 64 << 10     # unselected bytes between two records that are read along

INDEX = "page_id {id}, url string, payload_digest string, file string, offset long, length long"
RECORD = "page_id {id}, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def _record(page_id, url: str | None, payload: bytes, digest: str, first, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers of the page and leaves its payload out."""
    revisit = first is not None
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block += b"" if revisit else payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}:{digest}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '', url or '')}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{first}:{digest}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _writing(root: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(root)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, payload, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid4().hex}.warc.gz", 0
                    store.create_dir(folder, recursive=True)
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                member = zlib.compress(_record(page_id, url, payload, digest, first, date), 3, wbits=31)
                out.write(member)
                rows.append((page_id, url, digest, name, at, len(member)))
                at += len(member)
            names = ("page_id", "url", "payload_digest", "file", "offset", "length")
            types = (batch.schema.field(0).type, pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, types)], names)
        if out:
            out.close()

    return write


def write_archives(pages: DataFrame, root: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``root`` and return the index, read back from there.

    The payload is the html in UTF-8; null counts as empty.  Payloads of fewer
    than ``min_revisit_bytes`` are always stored.  Rows that repeat a page are
    written as often as they occur.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    keys = (pages.where(F.octet_length("payload") >= min_revisit_bytes)
            .select("page_id", F.sha1("payload").alias("digest")))
    firsts = (keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
              .where("pages > 1").drop("pages"))
    revisits = keys.join(firsts, "digest").where("page_id != first").distinct()
    # The payloads are dealt by page, not by digest: one payload may belong to very many pages.
    pages = (pages.withColumn("digest", F.sha1("payload")).join(revisits, ["page_id", "digest"], "left")
             .select("page_id", "url", "payload", "first"))
    index = INDEX.format(id=pages.schema["page_id"].dataType.simpleString())
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages.mapInArrow(_writing(f"{root}/archives", date), index).write.parquet(f"{root}/index")
    return spark.read.schema(index).parquet(f"{root}/index")


def _parse(member: bytes) -> tuple:
    record = zlib.decompress(member, wbits=31)
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "revisit":
        first = fields["WARC-Refers-To"].removeprefix("<urn:page:").rpartition(":")[0]
        return "revisit", first, size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    return "response", None, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), payload


def _reading(root: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(root)
        for batch in batches:
            rows, group = batch.to_pylist(), []
            for row in [*rows, None]:
                last = group[-1] if group else None
                if last and (row is None or row["file"] != last["file"]
                             or row["offset"] - last["offset"] - last["length"] > GAP_BYTES
                             or row["offset"] + row["length"] - group[0]["offset"] > READ_BYTES):
                    start = group[0]["offset"]
                    with store.open_input_file(f"{folder}/{last['file']}") as f:
                        data = f.read_at(last["offset"] + last["length"] - start, start)
                    found = [(r["page_id"], r["url"], *_parse(data[r["offset"] - start:r["offset"] - start + r["length"]]))
                             for r in group]
                    types = (batch.schema.field(0).type, pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
                    names = ("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload")
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                    group = []
                group.append(row)

    return read


def read_records(index: DataFrame, root: str) -> DataFrame:
    """The records that ``index``, or any selection of its rows, names.

    Length and digest of a response come from the payload as read, those of a
    revisit from its headers.
    """
    kind = index.schema["page_id"].dataType.simpleString()
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (index.select("page_id", "url", "file", "offset", "length")
               .repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset"))
    return (ordered.mapInArrow(_reading(f"{root}/archives"), RECORD.format(id=kind))
            .withColumn("refers_to", F.col("refers_to").cast(kind)))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives below the shared folder, then read every record back."""
    root = run_dir(spark, "warc")
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), root)
    return read_records(index, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
