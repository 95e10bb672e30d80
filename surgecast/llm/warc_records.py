"""Serialize and parse WARC 1.1 records. Each is a separate gzip member, so readers can seek to any record."""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

PAGE_ID_HEADER = "X-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MISSING_URL = "about:blank"

_VERSION_LINE = b"WARC/1.1\r\n"
_RECORD_TERMINATOR = b"\r\n\r\n"
# Non-alphanumeric characters allowed in a URI.
_URI_SAFE_CHARS = "!#$%&'()*+,-./:;=?@[]_~"
_GZIP_LEVEL = 4
_GZIP_WINDOW_BITS = 31


def sha1_base32(content: bytes) -> str:
    """Return the base32-encoded SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else MISSING_URL


def _compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    )
    return zlib.compress(
        b"".join(
            [
                _VERSION_LINE,
                header.encode(),
                _RECORD_TERMINATOR,
                block,
                _RECORD_TERMINATOR,
            ]
        ),
        _GZIP_LEVEL,
        _GZIP_WINDOW_BITS,
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of an archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        fields, b"software: surgecast\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record with the page's ``payload``, or a headers-only revisit if ``original`` is set."""
    digest = page["payload_digest"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % page["payload_bytes"]
    )
    if not original:
        return _compress_record(
            fields, http_headers + _RECORD_TERMINATOR + page["payload"]
        )
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _compress_record(fields | revisit_fields, http_headers + _RECORD_TERMINATOR)


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and HTTP payload of each record in a gzipped archive. Raise on corrupt input."""
    stream = io.BufferedReader(pa.CompressedInputStream(file, "gzip"), 1 << 20)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
            raise ValueError(f"WARC record {fields.get('WARC-Record-ID')} is cut off")
        yield fields, block.partition(_RECORD_TERMINATOR)[2]
