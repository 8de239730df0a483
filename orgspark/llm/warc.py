"""Derived records of web archives: for each response, a metadata record and a plain-text conversion record."""

from __future__ import annotations

import base64
import contextlib
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgspark.llm.html_text import parse

RECORD = (
    "record_id string, refers_to string, warc_type string, target_uri string, warc_date string, content_type string, "
    "source_digest string, block_digest string, content_length long, block string"
)


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def split_response(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP message. One without an empty line after its headers has no body."""
    head, _, body = message.partition(b"\r\n\r\n")
    first, *lines = head.decode("latin-1").split("\r\n")
    return first, [(k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in lines) if k.strip()], body


def decoded_body(headers: list[tuple[str, str]], body: bytes) -> bytes:
    """The body without its chunks and compression, as far as it can be read; a body that does not keep to its headers stays as it is."""
    said = {k.lower(): v.lower() for k, v in headers}
    if "chunked" in said.get("transfer-encoding", ""):
        parts, rest = [], body
        while (found := re.match(rb"\s*([0-9A-Fa-f]+)[^\r\n]*\r\n", rest)) and (size := int(found[1], 16)):
            parts.append(rest[found.end() : found.end() + size])
            rest = rest[found.end() + size :]
        body = b"".join(parts) if parts or found else body
    coding = said.get("content-encoding", "")
    for bits in {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}.get(coding, ()):
        unpack = zlib.decompressobj(bits)
        with contextlib.suppress(zlib.error):
            return unpack.decompress(body)
    return body


def _charset(headers: list[tuple[str, str]]) -> str:
    kind = next((v for k, v in headers if k.lower() == "content-type"), "")
    name = kind.lower().partition("charset=")[2].split(";")[0].strip(" \"'") or "utf-8"
    try:
        "".encode(name)
    except LookupError:
        return "utf-8"
    return name


def derive(record_id: str | None, uri: str | None, date: str | None, message: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response; both refer to it and to each other by stable ids."""
    status, headers, body = split_response(message or b"")
    page = parse(decoded_body(headers, body).decode(_charset(headers), "replace"))
    digest, made = _digest(body), []
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id} {digest}')}>" for kind in ("metadata", "conversion")}
    facts = {
        "source": {"record_id": record_id, "target_uri": uri, "date": date, "payload_digest": digest, "payload_length": len(body)},
        "http": {"status": status, "headers": headers}, "conversion": ids["conversion"], "links": page.links,
    }
    blocks = {"metadata": ("application/json", json.dumps(facts, ensure_ascii=False)), "conversion": ("text/plain", "\n".join(b for _, b in page.blocks))}
    for kind, (content, block) in blocks.items():
        data = block.encode("utf-8", "replace")
        made.append(
            {
                "record_id": ids[kind], "refers_to": record_id, "warc_type": kind, "target_uri": uri, "warc_date": date, "content_type": content,
                "source_digest": digest, "block_digest": _digest(data), "content_length": len(data), "block": data.decode(),
            }
        )
    return made


def derived_records(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two records per row of ``responses`` (record_id, target_uri, warc_date, message), after the ``keep`` columns.

    ``message`` is the archived HTTP response in bytes. Every record refers to its response by ``refers_to``
    and carries the digest of the response's body. A NULL or empty message gives records of an empty page, and
    repeated rows give equal records.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made = [r for row in zip(*(part.column(i).to_pylist() for i in range(4))) for r in derive(*row)]
                twice = pa.array([i // 2 for i in range(len(made))])
                columns = [part.column(4 + i).take(twice) for i in range(len(keep))]
                names = [x.split()[0] for x in RECORD.split(", ")]
                kinds = {"content_length": pa.int64()}
                columns += [pa.array([r[n] for r in made], kinds.get(n, pa.string())) for n in names]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, *names])

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in responses.select(*keep).schema), RECORD])
    return responses.select("record_id", "target_uri", "warc_date", "message", *keep).mapInArrow(work, schema)


def write_warc(records: DataFrame, path: str) -> None:
    """Writes records as WARC 1.1 files to the folder ``path``, one per partition, compressed."""
    fields = {
        "WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri", "WARC-Date": "warc_date",
        "WARC-Block-Digest": "block_digest", "WARC-Source-Payload-Digest": "source_digest", "Content-Type": "content_type", "Content-Length": "content_length",
    }
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in fields.items()]
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), "block")
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
