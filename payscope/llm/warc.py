"""Derived records of a web archive: linked metadata and plain-text conversion records.

For every ``response`` record of an archive in the WARC 1.1 format, two records
are built: ``metadata``, which keeps the HTTP status and source headers, and
``conversion``, which holds the page as plain text.  Both name the response in
``WARC-Refers-To`` and keep its target, date and digests.  Record ids are
derived from the response's id, so a repeated run writes the same records.

The work is a map over the response table: no shuffle, one batch in memory.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from payscope.llm.text import slices

SCHEMA = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
    "content_type string, payload_digest string, block_digest string, block binary"
)
_FIELDS = [f.split()[0] for f in SCHEMA.split(", ")]

_DROP = re.compile(r"<!--.*?-->|<(script|style|head|noscript|template)\b.*?</\1\s*>", re.DOTALL | re.IGNORECASE)
_BREAK = re.compile(r"<(?:/?(?:p|div|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|aside|blockquote|pre|form)\b[^>]*|br\b[^>]*)>", re.IGNORECASE)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_BLANK = re.compile(r"[^\S\n]+")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)


def digest(data: bytes) -> str:
    """The digest in the notation that web archives use: base-32 SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived_id(record_id: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}')}>"


def http_message(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of a stored HTTP response; without an empty line all is header."""
    head, _, body = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("latin-1").split("\r\n")
    return first, [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines) if k.strip()], body


def plain_text(body: bytes, content_type: str) -> str:
    """The text of a page with its block structure as lines; other text types are kept as they are."""
    charset = _CHARSET.search(content_type) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    if "html" not in content_type.lower() and content_type:
        return text
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _DROP.sub(" ", text))))
    return "\n".join(line for line in (x.strip() for x in _BLANK.sub(" ", text).split("\n")) if line)


def derive(record: dict) -> list[dict]:
    """The metadata record of a response, and its conversion record if the payload is text."""
    status, headers, body = http_message(record["block"] or b"")
    names = {k.lower(): v for k, v in reversed(headers)}
    content_type = names.get("content-type", "")
    payload = record["payload_digest"] or digest(body)
    lines = [("http-status", status), *((f"http-{k.lower()}", v) for k, v in headers), ("source-block-digest", record["block_digest"] or digest(record["block"] or b""))]
    shared = {"refers_to": record["record_id"], "target_uri": record["target_uri"], "warc_date": record["warc_date"], "payload_digest": payload}
    out = [{"warc_type": "metadata", "content_type": "application/warc-fields", "block": "".join(f"{k}: {v}\r\n" for k, v in lines).encode()} | shared]
    if not content_type or content_type.lower().startswith("text/") or "html" in content_type.lower():
        out.append({"warc_type": "conversion", "content_type": "text/plain; charset=utf-8", "block": plain_text(body, content_type).encode()} | shared)
    for row in out:
        row["record_id"] = derived_id(record["record_id"] or "", row["warc_type"])
        row["block_digest"] = digest(row["block"])
    return out


def serialize(record: dict) -> bytes:
    """A record as it stands in an archive file: version, header fields, block and two empty lines."""
    named = {
        "WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri", "WARC-Date": "warc_date",
        "WARC-Payload-Digest": "payload_digest", "WARC-Block-Digest": "block_digest", "Content-Type": "content_type",
    }
    fields = [f"{k}: {record[v]}" for k, v in named.items() if record[v] is not None]
    head = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(record['block'])}"])
    return head.encode() + b"\r\n\r\n" + record["block"] + b"\r\n\r\n"


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of every response.

    ``responses`` has record_id, target_uri, warc_date, payload_digest,
    block_digest and ``block`` (the stored HTTP message); further columns are
    ignored.  Missing digests are computed.  A null block gives a metadata
    record without headers and an empty conversion.  Responses that are not
    text get a metadata record only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "block"):
            rows = [row for record in batch.to_pylist() for row in derive(record)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([(f, pa.binary() if f == "block" else pa.string()) for f in _FIELDS]))

    return responses.select("record_id", "target_uri", "warc_date", "payload_digest", "block_digest", "block").mapInArrow(run, SCHEMA)
