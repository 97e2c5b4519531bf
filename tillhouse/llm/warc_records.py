"""Serialize and parse WARC 1.1 records (ISO 28500). Each record is a separate gzip member to allow random access."""

import base64
import gzip
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_TERMINATOR = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def escape_header_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters for use in a header. A null or empty URL becomes `about:blank`."""
    return (
        _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def pack_record(
    fields: Mapping[str, object], payload_bytes: int, payload: bytes
) -> bytes:
    """Serialize an HTTP response with body length `payload_bytes` as a gzipped record. Revisits have an empty `payload`."""
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    block = _encode_header("HTTP/1.1 200 OK", http_fields) + payload
    block_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _encode_header("WARC/1.1", {**fields, **block_fields})
        + block
        + _HEADER_TERMINATOR,
        compresslevel=3,
        mtime=0,
    )


def unpack_record(gzip_member: bytes) -> Record:
    """Parse one gzip member. Raise if it is corrupt, is not exactly one complete record, or fails the digest check."""
    header, _, rest = gzip.decompress(gzip_member).partition(_HEADER_TERMINATOR)
    fields = _fields(header)
    block = rest.removesuffix(_HEADER_TERMINATOR)
    if not header.startswith(b"WARC/1.") or int(fields["Content-Length"]) + len(
        _HEADER_TERMINATOR
    ) != len(rest):
        raise ValueError("not one whole WARC record")
    http_header, _, payload = block.partition(_HEADER_TERMINATOR)
    if (
        fields["WARC-Type"] == "response"
        and fields["WARC-Payload-Digest"] != f"sha1:{sha1_base32(payload)}"
    ):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return Record(fields, _fields(http_header), payload)


def _encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
