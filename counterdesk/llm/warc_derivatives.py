"""Derive metadata and plain-text records from archived web responses.

Every response record gives a ``metadata`` record (title, links, HTTP status
and headers as JSON) and a ``conversion`` record (the page as plain text).
Both name the response in WARC-Refers-To and keep its target, date and payload
digest, so derived files can be joined with the archive they come from.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from counterdesk.llm.html_blocks import parse_page
from counterdesk.llm.text_hashing import slices

PIECE_BYTES = 65_536
CHUNK_HEAD = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")

SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "content_type string, source_payload_digest string, block_digest string, record binary"
)


def digest(data: bytes) -> str:
    """A SHA-1 digest as WARC files write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record; headers without a value are left out."""
    lines = ["WARC/1.1", *(f"{k}: {' '.join(v.split())}" for k, v in headers.items() if v is not None)]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def parse_response(message: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Status, headers (names in lower case, repeats joined) and body of an HTTP response."""
    head, found, body = message.partition(b"\r\n\r\n")
    if not message.startswith(b"HTTP/") or not found:
        return None, {}, message
    first, *lines = head.decode("latin-1").split("\r\n")
    status = first.split(" ")[1] if " " in first else ""
    headers: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        key = name.strip().lower()
        headers[key] = f"{headers[key]}, {value.strip()}" if key in headers else value.strip()
    return int(status) if status.isdigit() else None, headers, body


def _joined_chunks(body: bytes) -> bytes:
    """A chunked body in one piece; a body that was stored in one piece stays as it is."""
    parts, at = [], 0
    while head := CHUNK_HEAD.match(body, at):
        size = int(head[1], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[head.end() : head.end() + size])
        at = head.end() + size + 2
    # Without the closing chunk, the body was cut off if all of it was chunks.
    return b"".join(parts) if parts and at >= len(body) else body


def _inflated(body: bytes, wbits: int) -> bytes | None:
    """The content of all compressed members up to the first damage, or None if there is none."""
    parts, at, ended = [], 0, False
    member = zlib.decompressobj(wbits)
    while at < len(body):
        piece = body[at : at + PIECE_BYTES]
        try:
            parts.append(member.decompress(piece))
        except zlib.error:
            break
        at += len(piece) - len(member.unused_data)
        if member.eof:
            ended, member = True, zlib.decompressobj(wbits)
    return b"".join(parts) if ended or any(parts) else None


def page_bytes(headers: dict[str, str], body: bytes) -> bytes:
    """The body without the transfer and content encodings that the headers name.

    Chunked, gzip and deflate are undone.  Archives often store bodies already
    decoded under their old headers, so a body that isn't in the named form is
    returned as it is, as is one in any other encoding.
    """
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _joined_chunks(body)
    for encoding in reversed(headers.get("content-encoding", "").lower().split(",")):
        forms = {"gzip": [31], "x-gzip": [31], "deflate": [15, -15]}.get(encoding.strip(), [])
        decoded = (_inflated(body, wbits) for wbits in forms)
        body = next((d for d in decoded if d is not None), body)
    return body


def _charset(headers: dict[str, str]) -> str:
    name = headers.get("content-type", "").lower().partition("charset=")[2].partition(";")[0].strip("\"' ")
    try:
        b"a".decode(name, "replace")
    except (LookupError, ValueError):
        return "utf-8"
    return name


def derive(row: dict) -> list[dict]:
    """The metadata and conversion records of one response."""
    status, http_headers, body = parse_response(row["block"] or b"")
    page = parse_page(page_bytes(http_headers, body).decode(_charset(http_headers), "replace"))
    source_digest = row["payload_digest"] or digest(body)
    description = {
        "http-status": status,
        "http-headers": http_headers,
        "title": page.title,
        "links": page.links,
        "payload-digest": source_digest,
    }
    made = {
        "metadata": ("application/json", json.dumps(description, ensure_ascii=False).encode()),
        "conversion": ("text/plain; charset=utf-8", "\n".join(b.text for b in page.blocks).encode("utf-8", "replace")),
    }
    records = []
    for kind, (content_type, block) in made.items():
        name = f"{kind} {row['record_id']} {source_digest} {row['target_uri']} {row['warc_date']}"
        record = {
            "warc_type": kind,
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>",
            "refers_to": row["record_id"],
            "target_uri": row["target_uri"],
            "warc_date": row["warc_date"],
            "content_type": content_type,
            "source_payload_digest": source_digest,
            "block_digest": digest(block),
        }
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": record["record_id"],
            "WARC-Refers-To": record["refers_to"],
            "WARC-Target-URI": record["target_uri"],
            "WARC-Date": record["warc_date"],
            "WARC-Block-Digest": record["block_digest"],
            "WARC-Source-Payload-Digest": source_digest,
            "Content-Type": content_type,
        }
        records.append(record | {"record": record_bytes(headers, block)})
    return records


def derive_records(responses: DataFrame) -> DataFrame:
    """Derive two records from every response record.

    ``responses`` needs record_id, target_uri, warc_date, payload_digest
    (strings) and block (the HTTP message as bytes); other columns are ignored.
    A missing digest is computed from the body as stored.  Chunked, gzip and
    deflate bodies are decoded for the text.  A null block counts as empty,
    and a block without an HTTP head is taken as the body.  Record ids are
    derived from the source, so a second run gives the same ids, and equal
    input rows give equal records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 100):
                records = [record for row in part.to_pylist() for record in derive(row)]
                columns = [c.split(" ") for c in SCHEMA.split(", ")]
                types = {"string": pa.string(), "binary": pa.binary()}
                yield pa.record_batch({name: pa.array([r[name] for r in records], types[kind]) for name, kind in columns})

    wanted = ("record_id", "target_uri", "warc_date", "payload_digest", "block")
    return responses.select(*wanted).mapInArrow(run, SCHEMA)
