"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f<>]")


def compute_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the Base32 format used by web archives."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def sanitize_uri(url: str | None) -> str:
    """Percent-encode unsafe characters to prevent header injection. A missing URL becomes ``about:blank``."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def serialize_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as ``Name: value`` lines, skipping ``None`` values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return b"WARC/1.1\r\n%b\r\n%b%b" % (
        serialize_fields({**fields, "Content-Length": len(block)}),
        block,
        _BLANK_LINE,
    )


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse an uncompressed stream one record at a time. Raises ``ValueError`` if it is malformed or truncated."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        length = int(dict(headers).get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError("a WARC record has no length or is cut off")
        yield _parse_record(headers, block)


def _parse_record(headers: list[tuple[str, str]], block: bytes) -> dict:
    header_map = dict(headers)
    record_type = header_map.get("warc-type")
    content_type = header_map.get("content-type", "")
    start_line, fields, payload = None, [], block
    if content_type.startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        first_line, *header_lines = http_head.split(b"\r\n")
        start_line = first_line.decode(errors="replace")
        fields = _fields(header_lines)
    elif content_type.startswith("application/warc-fields"):
        fields, payload = _fields(block.splitlines()), b""
    return {
        "record_id": header_map.get("warc-record-id"),
        "record_type": record_type,
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "refers_to": header_map.get("warc-refers-to"),
        "target_uri": header_map.get("warc-target-uri"),
        "date": header_map.get("warc-date"),
        "page_id": (
            int(header_map["page-id"])
            if re.fullmatch("-?[0-9]{1,19}", header_map.get("page-id", ""))
            else None
        ),
        "start_line": start_line,
        "fields": fields,
        "payload_bytes": len(payload),
        "payload_digest": (
            hashlib.sha1(payload).hexdigest()
            if payload or record_type == "response"
            else None
        ),
        "payload": payload,
    }


def _fields(lines: Iterable[bytes]) -> list[tuple[str, str]]:
    """Parse header lines into (lowercase name, value) pairs, unfolding indented continuation lines."""
    fields: list[tuple[str, str]] = []
    for line in lines:
        text = line.decode(errors="replace")
        if fields and text.startswith((" ", "\t")):
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {text.strip()}")
        elif text:
            name, _, value = text.partition(":")
            fields.append((name.lower(), value.strip(" \t")))
    return fields
