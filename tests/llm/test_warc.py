"""Derived records keep their link to the response, and files written from them can be read record by record."""

from __future__ import annotations

import gzip
import json
import zlib
from pathlib import Path

from orgspark.llm.warc import decoded_body, derived_records, write_warc

# Made-up responses.
PAGE = "<title>T</title><p>Grüße, <a href='/x?a=1&amp;b=2'>Link</a></p><p>two\r\n\r\nlines</p>".encode()
ROWS = [
    ("<urn:uuid:1>", "http://a.example/", "2026-01-01T00:00:00Z", b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: b: c\r\n\r\n" + PAGE, 7),
    ("<urn:uuid:2>", None, None, None, None), ("<urn:uuid:3>", "u", "d", b"HTTP/1.1 204 No Content", 1),
    ("<urn:uuid:4>", "u", "d", b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n" + "é".encode("latin-1"), 1),
]


def _records(data: bytes):
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(x.split(": ", 1) for x in lines)
        n = int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[n : n + 4] == b"\r\n\r\n"
        yield fields, data[:n]
        data = data[n + 4 :]


def test_round_trip(spark, tmp_path):
    responses = spark.createDataFrame(ROWS, "record_id string, target_uri string, warc_date string, message binary, block long")
    records = derived_records(responses.withColumnRenamed("block", "n"), keep=("n",))
    write_warc(records, str(tmp_path / "out"))
    read = [r for p in sorted(Path(tmp_path / "out").glob("*.gz")) for r in _records(gzip.decompress(p.read_bytes()))]
    assert len(read) == 2 * len(ROWS)
    by = {(f["WARC-Refers-To"], f["WARC-Type"]): (f, b) for f, b in read}
    fields, text = by["<urn:uuid:1>", "conversion"]
    assert text.decode() == "Grüße, Link\ntwo lines" and fields["WARC-Target-URI"] == "http://a.example/"
    facts = json.loads(by["<urn:uuid:1>", "metadata"][1])
    assert facts["http"]["headers"][1] == ["X-A", "b: c"] and facts["links"] == ["/x?a=1&b=2"]
    assert facts["conversion"] == fields["WARC-Record-ID"] and facts["source"]["payload_digest"] == fields["WARC-Source-Payload-Digest"]
    assert by["<urn:uuid:4>", "conversion"][1].decode() == "é" and by["<urn:uuid:2>", "conversion"][1] == b""


def test_chunked_and_compressed_bodies():
    page = "<p>Grüße</p>".encode()
    packed = gzip.compress(page)
    chunks = b"".join(b"%x;note\r\n%s\r\n" % (len(p), p) for p in (packed[:7], packed[7:])) + b"0\r\n\r\n"
    both = [("Transfer-Encoding", "chunked"), ("content-encoding", "GZIP")]
    assert decoded_body(both, chunks) == page and decoded_body(both, packed) == page and decoded_body(both, page) == page
    assert decoded_body([("Content-Encoding", "deflate")], zlib.compress(page)) == page and decoded_body([], page) == page


def test_empty_table(spark):
    assert derived_records(spark.createDataFrame([], "record_id string, target_uri string, warc_date string, message binary")).collect() == []
