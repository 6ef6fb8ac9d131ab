"""Web archives (WARC 1.1) written and read as tables of chunks.

A payload travels as rows of a record id, a chunk number and at most
`CHUNK_BYTES` of data, in order within a task. The writer puts each chunk into
the archive as it comes. The reader gives chunks again, each with the number of
bytes and the SHA-1 digest up to there, so neither holds a whole record.
Payloads that are stored already are replaced by `revisit` records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postledger.llm.staging import stage
from postledger.session import new_workspace

CHUNK_BYTES = 1 << 20
#: A new archive begins when one has reached this size.
ARCHIVE_BYTES = 1 << 30
#: Equal payloads from this size on are stored once.
LEAST_SHARED = 1000
BATCH_ROWS, BATCH_BYTES = 5_000, 8 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_chunks(pages: DataFrame, id: str = "page_id", url: str = "url", payload: str = "html", least_shared: int = LEAST_SHARED, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of all records, as `write_archives` takes it.

    Of rows with equal payloads of `least_shared` bytes or more, that with the
    largest id is the response and the others refer to it (`refers_to`); rows
    that share the largest id are all responses. A null payload is empty.
    """
    data = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    sized = pages.select(F.col(id).alias("id"), F.col(url).cast("string").alias("url"), data.alias("data"), F.unhex(F.sha1(data)).alias("sha1"), F.octet_length(data).alias("bytes"))
    shared = sized.where(F.col("bytes") >= least_shared).groupBy("sha1").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null")
    refers = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    records = sized.join(shared, "sha1", "left").withColumn("refers_to", refers)
    stored = F.when(F.col("refers_to").isNull(), F.col("bytes")).otherwise(0)
    chunks = F.greatest(F.ceil(stored / chunk_bytes), F.lit(1)).cast("int")
    return records.select(
        F.col("id").cast("string").alias("record_id"), "url", F.col("refers_to").cast("string"), "sha1", F.col("bytes").cast("long"), stored.alias("stored"), "data",
        chunks.alias("chunks"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"),
    ).withColumn("data", F.expr(f"substring(data, chunk * {chunk_bytes} + 1, least({chunk_bytes}, stored - chunk * {chunk_bytes}))")).drop("stored")


def record_head(row: dict, date: str) -> bytes:
    """All that stands before a record's payload."""
    name = lambda x: f"<urn:record:{quote(x, safe='')}>" if x is not None else "<urn:record>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(row['record_id'])}", f"WARC-Date: {date}"]
    if row["url"] is not None:
        lines.append("WARC-Target-URI: " + quote(row["url"], safe="".join(map(chr, range(33, 127)))))
    lines.append(f"WARC-Payload-Digest: sha1:{base64.b32encode(row['sha1']).decode()}")
    if revisit:
        lines += [f"WARC-Refers-To: {name(row['refers_to'])}", f"WARC-Profile: {SAME_PAYLOAD}"]
    length = len(http) + (0 if revisit else row["bytes"])
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {length}", "", http]
    return "\r\n".join(lines).encode()


def write_archives(chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a chunk table as `.warc.gz` files and return their paths (`file`) and numbers of `records`.

    `folder` must be one that all executors share. A task that is repeated
    writes files of its own; those of its earlier attempts are in no list.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, file, records = None, "", 0
        for batch in batches:
            for row in (r for part in range(0, batch.num_rows, 16) for r in batch.slice(part, 16).to_pylist()):
                if not row["chunk"]:
                    if out and out.tell() >= archive_bytes:
                        out.close()
                        yield pa.record_batch({"file": [file], "records": [records]})
                        out = None
                    if not out:
                        file, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                        system, path = FileSystem.from_uri(file)
                        system.create_dir(path.rpartition("/")[0])
                        out = system.open_output_stream(path, compression=None)
                    member = zlib.compressobj(6, zlib.DEFLATED, 31)
                    out.write(member.compress(record_head(row, date)))
                    records += 1
                out.write(member.compress(row["data"]))
                if row["chunk"] == row["chunks"] - 1:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out:
            out.close()
            yield pa.record_batch({"file": [file], "records": [records]})

    return stage(chunks.mapInArrow(write, "file string, records long"), "archives")


def read_chunks(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[tuple]:
    """The chunks of all records of an archive, in order; at least one for each record."""
    while stream.readline():
        yield from read_record(stream, chunk_bytes)


def read_record(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[tuple]:
    """The chunks of a record whose first line has been read."""

    def fields() -> dict[str, str]:
        lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
        return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}

    name = lambda x: unquote(x[len("<urn:record:") : -1]) if x and x != "<urn:record>" else None
    head = fields()
    stream.readline()
    http = fields()
    kind, said = head["warc-type"], base64.b32decode(head["warc-payload-digest"].partition(":")[2]).hex()
    fixed = (name(head["warc-record-id"]), kind, name(head.get("warc-refers-to")))
    if kind == "revisit":
        yield (*fixed, 0, True, int(http["content-length"]), said, b"", True)
    else:
        left, so_far, digest, chunk = int(http["content-length"]), 0, hashlib.sha1(), 0
        while left or not chunk:
            data = stream.read(min(left, chunk_bytes))
            if len(data) < min(left, chunk_bytes):
                raise EOFError(f"The archive ends within record {fixed[0]}")
            left, so_far = left - len(data), so_far + len(data)
            digest.update(data)
            yield (*fixed, chunk, not left, so_far, digest.hexdigest(), data, bool(left) or digest.hexdigest() == said)
            chunk += 1
    stream.read(4)


CHUNKS = "record_id string, record_type string, refers_to string, chunk int, last boolean, payload_bytes long, payload_digest string, data binary, intact boolean"
CHUNK_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("chunk", pa.int32()), ("last", pa.bool_()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("data", pa.binary()), ("intact", pa.bool_()),
])


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), CHUNK_SCHEMA)], schema=CHUNK_SCHEMA)


def read_archives(files: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of archives that `write_archives` has listed.

    `payload_bytes` and `payload_digest` (hexadecimal SHA-1) hold for the
    payload up to the end of the chunk, so those of the `last` chunk are the
    payload's own. A revisit has one chunk without data, with the size and
    digest of the payload it stands for. `intact` is false on the last chunk of
    a payload that doesn't match the digest in its head. Without `with_data`
    only last chunks are returned, and `data` is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for file in (f for batch in batches for f in batch.column("file").to_pylist()):
            system, path = FileSystem.from_uri(file)
            with system.open_input_stream(path, compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 18) as stream:
                for row in read_chunks(stream, chunk_bytes):
                    if with_data or row[4]:
                        rows.append(row if with_data else (*row[:7], None, row[8]))
                        size += len(row[7]) if with_data else 0
                    if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
        if rows:
            yield as_batch(rows)

    listed = files.select("file")
    return listed.repartition(max(1, listed.count())).mapInArrow(read, CHUNKS)


def archive_pages(pages: DataFrame, folder: str | None = None, **columns) -> DataFrame:
    """Write a record for each page and return the list of archives; see `record_chunks` for the arguments."""
    return write_archives(record_chunks(pages, **columns), folder or new_workspace(pages.sparkSession, "warc"))
