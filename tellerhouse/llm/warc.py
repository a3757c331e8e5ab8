"""Serialise and parse individual WARC records (ISO 28500) containing HTTP responses."""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Mapping
from typing import NamedTuple

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names and the raw, undecoded payload."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def digest(content: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def format_record(
    headers: Mapping[str, str], html: bytes, revisit_of: str | None
) -> bytes:
    """Serialise a response record with the given additional WARC headers.

    If ``revisit_of`` is set, return a revisit record that refers to that record for its payload.
    """
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (
        b"" if revisit_of else html
    )
    fields = {"WARC-Type": REVISIT if revisit_of else RESPONSE, **headers}
    if revisit_of:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": revisit_of,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_head("WARC/1.1", fields) + block + b"\r\n\r\n"


def parse_record(content: bytes) -> Record:
    """Parse one record. Raise ValueError if it is truncated or a response fails its SHA-1 check."""
    if not content.startswith(b"WARC/"):
        raise ValueError("No WARC record starts here")
    headers, body = _parse_head(content)
    length = int(headers.get("content-length", -1))
    if not 0 <= length <= len(body):
        raise ValueError("The WARC record is cut off")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_head(body[:length]) if is_http else ({}, body[:length])
    )
    algorithm, _, expected_digest = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    # Skip verification of chunked bodies: some crawlers hash them as sent, others after dechunking.
    is_verifiable = algorithm == "sha1" and "transfer-encoding" not in http_headers
    if is_verifiable and headers.get("warc-type") == RESPONSE:
        actual_digest = hashlib.sha1(payload).digest()
        if expected_digest not in (
            b32encode(actual_digest).decode().lower(),
            actual_digest.hex(),
        ):
            raise ValueError("The payload does not match its digest")
    return Record(headers, http_headers, payload)


def _format_head(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _parse_head(content: bytes) -> tuple[dict[str, str], bytes]:
    head, *body = _BLANK_LINE.split(content, maxsplit=1)
    _, *lines = _HEADER_CONTINUATION.sub(" ", head.decode(errors="replace")).split("\n")
    fields = (line.partition(":") for line in lines)
    return {
        name.lower(): value.strip() for name, colon, value in fields if colon
    }, b"".join(body)
