"""Reading archives as other crawlers write them; all records are made up for the test."""

import gzip

import pytest
from pyspark.sql import functions as F

from hostlake.llm import warc

HTML = ("<p>café</p>" * 40).encode()
CHUNKED = b"5\r\n<p>ca\r\n" + f"{len(HTML) - 5:x};x=1\r\n".encode() + HTML[5:] + b"\r\n0\r\n\r\n"
PACKED = gzip.compress(HTML)


def http(*headers, body=HTML):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers]).encode() + b"\r\n\r\n" + body


#: Record id to type, content type, block and the payload that it holds.
RECORDS = {
    "info": ("warcinfo", "application/warc-fields", b"software: test\r\n\r\n", b"software: test\r\n\r\n"),
    "plain": ("response", "application/http; msgtype=response", http("Content-Type: text/html"), HTML),
    "packed": ("response", "application/http;msgtype=response", http("content-encoding:gzip", body=PACKED), HTML),
    "unpacked": ("response", "application/http;msgtype=response", http("Content-Encoding: gzip"), HTML),
    "chunked": ("response", "application/http;msgtype=response", http("Transfer-Encoding: chunked", body=CHUNKED), HTML),
    "joined": ("response", "application/http;msgtype=response", http("Transfer-Encoding: chunked"), HTML),
    "bare": ("resource", "text/html", HTML + b"\r\n\r\n" + HTML, HTML + b"\r\n\r\n" + HTML),
    "bodyless": ("response", "application/http;msgtype=response", http(body=b""), b""),
    "empty": ("metadata", "text/plain", b"", None),
}


def encoded(name):
    kind, content, block, _ = RECORDS[name]
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", f"Content-Type: {content}", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\nX-Odd: \xff\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_outside_archives(spark, tmp_path, packed):
    for part, names in enumerate([list(RECORDS)[:5], list(RECORDS)[5:]]):
        data = b"".join(gzip.compress(encoded(n)) if packed else encoded(n) for n in names)
        (tmp_path / f"{part}.warc{'.gz' * packed}").write_bytes(data)
    read = warc.read_warc(spark, f"file://{tmp_path}")
    assert {r.record_id: r.payload and bytes(r.payload) for r in read.collect()} == {n: r[3] for n, r in RECORDS.items()}
    assert [r.record_id for r in read.where("record_type = 'resource'").collect()] == ["bare"]


def test_a_truncated_body_gives_what_is_left():
    assert HTML.startswith(warc.http_body(http("Content-Encoding: gzip", body=PACKED[:-12])))


def test_archives_have_a_bounded_size(tmp_path, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2000)
    row = dict.fromkeys(warc.HEADERS, "x") | {"record_type": "response", "payload_length": 1, "payload": b"x"}
    writer = warc.WarcWriter(f"file://{tmp_path}")
    done = writer.write(iter([pa.RecordBatch.from_pylist([row] * 20)]))
    writer.commit([done, None])
    archives = list(tmp_path.glob("*.warc"))
    assert len(archives) == len(done.names) > 2 and not list(tmp_path.glob("*.open"))
    counts = []
    for archive in archives:
        with archive.open("rb") as stream:
            counts.append(len(list(warc.read_records(stream, lambda r: True, True))))
    assert sum(counts) == 20


def test_an_empty_table_gives_no_records(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string, payload string")
    warc.write_warc(warc.as_records(pages, "page_id", F.col("html"), F.col("url")), f"file://{tmp_path}/none")
    assert warc.read_warc(spark, f"file://{tmp_path}/none").isEmpty()
