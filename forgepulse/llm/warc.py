"""Writes web pages as WARC archives that come out the same on every run, and reads them back.

Pages are sorted by id over all tasks. A task starts a new archive once the
compressed size passes a limit. Headers, record ids and digests are made from
the pages alone. Archives appear under their name when complete, and a manifest
lists those that count.

A payload that occurs on several pages is stored once, with the largest page
id; the others are ``revisit`` records that refer to it. Short payloads are
always stored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import bytesops as B
from forgepulse.llm.files import committed, locate
from forgepulse.llm.tables import join_slim, read, save
from forgepulse.session import fresh_work_folder

#: Payloads below this many bytes are always stored in full.
REVISIT_BYTES = 1000
#: Compressed size after which the next record starts a new archive.
ARCHIVE_BYTES = 64 << 20
#: Text of a shard, on average, unless that makes more than MAX_SHARDS; and rows whose ids decide where each begins.
SHARD_BYTES, MAX_SHARDS, BOUND_ROWS = 16 << 20, 10_000, 20
#: Date of the records of pages that have no date of their own.
DATE = "1970-01-01T00:00:00Z"
MANIFEST = "part int, number int, file string, records long, bytes long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest.hex()}')}>"


def _labelled(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One compressed record. A revisit keeps the HTTP headers, with the payload's length, and no payload."""
    digest = hashlib.sha1(payload).digest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page_id, digest), "WARC-Date": DATE,
        "WARC-Target-URI": urllib.parse.quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%"), "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": _labelled(digest), "WARC-Block-Digest": _labelled(hashlib.sha1(block).digest()),
    }
    if page_id is not None:
        headers["Page-ID"] = str(page_id)
    if revisit:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(refers_to, digest), "Refers-To-Page-ID": str(refers_to),
        }
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _with_shard(pages: DataFrame) -> DataFrame:
    """Adds ``shard``: ranges of ``page_id``, then ``order``, of about equal size.

    The bounds come from the rows with the smallest hashes, not from a random
    sample, so the same pages always get the same shards. Rows alike in both
    columns share one.
    """
    n = min(MAX_SHARDS, (pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0) // SHARD_BYTES + 1)
    sample = pages.select("page_id", "order", F.xxhash64("page_id", "order").alias("h")).orderBy("h", "page_id", "order").limit(n * BOUND_ROWS)

    def keys(page_id: pa.Array, order: pa.Array) -> np.ndarray:
        """Both numbers as bytes that compare like them; pages without an id come first."""
        out = np.zeros((len(page_id), 3), ">u8")
        for k, column in enumerate((page_id, order)):
            out[:, k + 1] = pc.fill_null(column, 0).to_numpy(zero_copy_only=False).view(np.uint64) ^ np.uint64(1 << 63)
        out[:, 0] = page_id.is_valid().to_numpy(zero_copy_only=False)
        return out.view("S24").ravel()

    sample = sample.toArrow()
    bounds = np.sort(keys(sample["page_id"].combine_chunks(), sample["order"].combine_chunks()))
    bounds = bounds[[len(bounds) * k // n for k in range(1, n)]]

    @F.arrow_udf("int")
    def shard(page_id: pa.Array, order: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys(page_id, order), "left").astype(np.int32))

    return pages.withColumn("shard", shard("page_id", "order"))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes a record for each row of ``pages`` (``page_id``, ``url``, ``html``, any others); returns the manifest.

    A null ``html`` is an empty payload and a null ``url`` is about:blank. Rows that repeat
    both id and payload count as several pages: the first is the response.
    Records without an id come first and are always stored in full.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.unhex(F.sha1("html")))
    long_ = F.octet_length("html") >= REVISIT_BYTES
    originals = pages.where(long_ & F.col("page_id").isNotNull()).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    pages = join_slim(pages, save(originals.where("n > 1").drop("n"), "repeated-payloads"), "digest", "left").drop("digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, last = None, 0, None
        columns = ("shard", "page_id", "url", "html", "original")
        rows = (row for batch in batches for piece in B.slices(batch, "html") for row in zip(*(piece[c].to_pylist() for c in columns)))
        row = next(rows, None)
        while row:
            if row[0] != part:
                part, number, last = row[0], 0, None
            name, size, records = f"part-{part:06d}-{number:04d}.warc.gz", 0, 0
            with committed(folder, name) as out:
                while row and row[0] == part and size < archive_bytes:
                    _, page_id, url, html, original = row
                    revisit = page_id is not None and original is not None and (page_id != original or last == (page_id, html))
                    last = (page_id, html) if page_id is not None and page_id == original else None
                    data = record(page_id, url, html.encode(), original, revisit)
                    out.write(data)
                    size, records = size + len(data), records + 1
                    row = next(rows, None)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "file": [name], "records": [records], "bytes": [size],
            })
            number += 1

    pages = _with_shard(pages.withColumn("order", F.xxhash64("html")))
    pages.repartition("shard").sortWithinPartitions("shard", "page_id", "order", "url").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _members(source: pa.NativeFile) -> Iterator[bytes]:
    """The decompressed records of an archive, one at a time."""
    open_, parts = zlib.decompressobj(31), []
    while data := source.read(1 << 20):
        while data:
            parts.append(open_.decompress(data))
            data = open_.unused_data
            if open_.eof:
                yield b"".join(parts)
                open_, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends within a record")


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def parse(data: bytes) -> tuple:
    """Page id, url, payload length, digest, type, page referred to, and the payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = _headers(head)
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind, number = headers["WARC-Type"], lambda name: int(headers[name]) if name in headers else None
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't have its digest")
    return (number("Page-ID"), headers["WARC-Target-URI"], int(_headers(http)["Content-Length"]), digest, kind,
            number("Refers-To-Page-ID"), payload if kind == "response" else None)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives that the manifest lists; digests of stored payloads are checked."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    names = [f.split()[0] for f in RECORDS.split(", ")][: 7 if payloads else 6]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = locate(folder)
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        make = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows))[: len(names)], types)], names=names)
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{path}/{name}", compression=None) as source:
                    for data in _members(source):
                        rows.append(parse(data))
                        held += len(data)
                        if held > B.SLICE_BYTES:
                            yield make(rows)
                            rows, held = [], 0
                if rows:
                    yield make(rows)

    schema = ", ".join(RECORDS.split(", ")[: len(names)])
    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(scan, schema)


def archived_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archives all pages and returns what the archives hold of each."""
    folder = folder or fresh_work_folder(spark, "archives")
    write_archives(read(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
