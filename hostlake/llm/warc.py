"""WARC archives as a Spark data source, for writing and reading.

Each task writes archives of about ``ARCHIVE_BYTES``.  A record is a block of headers in
plain text and, for responses, an HTTP message whose body is compressed.  When reading, every
archive is a partition; conditions on header columns are tested on the headers alone, and the
bodies of records that fail them, or of all records with ``payload=false``, are
stepped over without being decoded.

Archives of other crawlers can be read too, also as ``.warc.gz``.  The payload of an HTTP
record is its body without chunking and gzip; that of any other record is its whole block.
``payload_length`` is null where an archive does not give it.

Paths may be on any file system that pyarrow knows (local or shared folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_length long, payload binary"
#: Header of each column but the payload.  The length is that of the payload before compression, also in revisits.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest", "payload_length": "X-Payload-Length",
}
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\nContent-Length: %d\r\n\r\n"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of payload in one batch of rows.
BATCH_BYTES = 8 << 20
#: Bytes after which a task begins a new archive, so that readers can share the work.
ARCHIVE_BYTES = 1 << 30


def _clean(value: object) -> str:
    """A header value on one line: control characters and other than ASCII are percent-encoded."""
    return quote(str(value), safe="".join(map(chr, range(32, 127))))


def encode_record(row: dict, date: str) -> bytes:
    """One record with its headers, block and closing lines.  Null columns have no header."""
    block = b""
    if row["record_type"] != "revisit":
        body = gzip.compress(row["payload"] or b"", 6, mtime=0)
        block = _HTTP % len(body) + body
    head = [f"{name}: {_clean(row[column])}" for column, name in HEADERS.items() if row[column] is not None]
    head += [f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if row["record_type"] == "revisit":
        head.append(f"WARC-Profile: {_SAME}")
    return "\r\n".join(["WARC/1.1", *head]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(stream) -> dict[str, str]:
    """Header lines up to the next empty line, with names in lower case."""
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _unchunked(body: bytes) -> bytes:
    """Body sent in chunks, put together.  Archives often hold bodies already put together; these stay as they are."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            return body
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    return b"".join(parts) if parts and at >= len(body) else body


def http_body(message: bytes) -> bytes:
    """Body of an HTTP message.  A compressed body that was cut off gives what can be read of it."""
    stream = io.BytesIO(message)
    stream.readline()
    headers = _headers(stream)
    body = stream.read()
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    if "gzip" not in headers.get("content-encoding", "").lower() or not body.startswith(b"\x1f\x8b"):
        return body
    try:
        return gzip.decompress(body)
    except (EOFError, OSError, zlib.error):
        return zlib.decompressobj(wbits=31).decompress(body)


def read_records(stream, wanted, payload: bool) -> Iterator[dict]:
    """Records of an open archive whose headers ``wanted`` accepts; other blocks are skipped."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {stream.tell() - len(line)}")
        headers = _headers(stream)
        length = int(headers.get("content-length", 0))
        row = {column: headers.get(name.lower()) for column, name in HEADERS.items()} | {"payload": None}
        if row["payload_length"] is not None:
            row["payload_length"] = int(row["payload_length"])
        kept = wanted(row)
        if kept and payload and length:
            block = stream.read(length)
            row["payload"] = http_body(block) if headers.get("content-type", "").startswith("application/http") else block
        else:
            stream.seek(length, 1)
        if kept:
            yield row


class _Committed(WriterCommitMessage):
    """Names of a task's archives."""

    def __init__(self, names: list[str]):
        self.names = names


class WarcWriter(DataSourceArrowWriter):
    """Writes archives under temporary names; only those of tasks that count get their final ones."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        names, out, date = [], None, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        try:
            for batch in iterator:
                for row in range(batch.num_rows):
                    if out is None or out.tell() >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        names.append(f"{root}/{uuid.uuid4().hex}.warc")
                        out = files.open_output_stream(f"{names[-1]}.open")
                    out.write(encode_record({c: batch.column(c)[row].as_py() for c in batch.schema.names}, date))
        finally:
            if out is not None:
                out.close()
        return _Committed(names)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, _ = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m is not None for n in m.names):
            files.move(f"{name}.open", name)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        files, _ = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m is not None for n in m.names):
            files.delete_file(f"{name}.open")


class WarcReader(DataSourceReader):
    """A partition per archive; equality conditions on header columns are tested while reading headers."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.conditions = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = None if isinstance(f, IsNotNull) else [f.value] if isinstance(f, EqualTo) else list(f.value)
                self.conditions.append((f.attribute[0], values))
            else:
                yield f

    def wanted(self, row: dict) -> bool:
        return all(row[c] is not None and (values is None or row[c] in values) for c, values in self.conditions)

    def partitions(self) -> list[InputPartition]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(root, allow_not_found=True))
        return [InputPartition(f.path) for f in sorted(found, key=lambda f: -f.size) if f.path.endswith((".warc", ".warc.gz"))] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        files, _ = fs.FileSystem.from_uri(self.path)
        kinds = [(c, pa.int64() if c == "payload_length" else pa.string()) for c in HEADERS] + [("payload", pa.binary())]
        archive = files.open_input_file(partition.value)
        with io.BufferedReader(gzip.GzipFile(fileobj=archive) if partition.value.endswith(".gz") else archive, 1 << 18) as stream:
            rows, size = [], 0
            for row in read_records(stream, self.wanted, self.payload):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))


class WarcSource(DataSource):
    """``format("warc")`` with the archives' folder as ``path``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, not replaced")
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives in a folder; an empty or missing folder has none."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Add archives with the given records, whose columns are those of ``SCHEMA``, to a folder."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def as_records(pages: DataFrame, key: str, payload: Column, url: Column, smallest: int = 100) -> DataFrame:
    """Pages as records in which equal payloads are stored once.

    Of pages with equal payloads of ``smallest`` bytes or more, that with the smallest
    key is a response and the others are revisits of it; rows that share the smallest
    key are all responses.  Smaller payloads are always stored.  A null payload is empty.
    """
    rows = pages.select(F.col(key).alias("page"), F.encode(F.coalesce(payload, F.lit("")), "UTF-8").alias("payload"), url.alias("target_uri"))
    rows = rows.withColumns({"payload_digest": F.sha2("payload", 256), "payload_length": F.octet_length("payload").cast("long")})
    large = rows.where(F.col("payload_length") >= smallest)
    first = large.groupBy("payload_digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1").select("payload_digest", "first")
    again = F.coalesce((F.col("payload_length") >= smallest) & (F.col("page") > F.col("first")), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    return rows.join(first, "payload_digest", "left").select(
        name("page").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(again, name("first")).alias("refers_to"), F.concat(F.lit("sha256:"), "payload_digest").alias("payload_digest"), "payload_length",
        F.when(~again, F.col("payload")).alias("payload"),
    )
