"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PLACEHOLDER_URL = "about:blank"

_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_RECORD_TERMINATOR = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


class Capture(NamedTuple):
    """The identity of a page's record. `repeat` distinguishes duplicate rows."""

    page_id: int | None
    url: str | None
    payload_digest: str
    repeat: int = 0


class Record(NamedTuple):
    """A parsed response or revisit. The size and digest always describe the full payload."""

    page_id: int | None
    url: str
    record_id: str
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of a file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: paymart\r\nformat: WARC File Format 1.1\r\n"
    return _build_record(
        "warcinfo", _build_record_id(date, file_name), date, headers, block
    )


def build_page_record(
    page: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Build a response record, or a revisit record without the payload if `original` is given."""
    headers = {
        "WARC-Target-URI": _encode_target_uri(page.url),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page.payload_digest)),
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEADER_TEMPLATE % len(payload)
    if original is None:
        return _build_record(
            "response",
            _build_record_id(date, *page),
            date,
            headers,
            http_header + payload,
        )
    headers |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _build_record_id(date, *original),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original.url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_record(
        "revisit", _build_record_id(date, *page), date, headers, http_header
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield responses and revisits from an uncompressed stream, validating lengths and digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {version[:20]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR or headers[
            "WARC-Block-Digest"
        ] != _compute_digest(block):
            raise CorruptArchiveError(
                f"the block of {headers['WARC-Record-ID']} is damaged"
            )
        if headers["WARC-Type"] in ("response", "revisit"):
            yield _parse_page_record(headers, block)


def _parse_page_record(headers: dict[str, str], block: bytes) -> Record:
    http_header, _, payload = block.partition(_RECORD_TERMINATOR)
    is_response = headers["WARC-Type"] == "response"
    digest = headers["WARC-Payload-Digest"]
    if is_response and digest != _compute_digest(payload):
        raise CorruptArchiveError(
            f"the payload of {headers['WARC-Record-ID']} is damaged"
        )
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return Record(
        page_id=int(page_id) if page_id else None,
        url=headers["WARC-Target-URI"],
        record_id=headers["WARC-Record-ID"],
        record_type=headers["WARC-Type"],
        payload_bytes=(
            len(payload)
            if is_response
            else int(http_header.rpartition(b"Content-Length:")[2])
        ),
        payload_digest=base64.b32decode(digest.removeprefix("sha1:")).hex(),
        refers_to=int(refers_to) if refers_to else None,
        payload=payload if is_response else None,
    )


def _build_record(
    record_type: str, record_id: str, date: str, headers: dict, block: bytes
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **headers,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _RECORD_TERMINATOR
        + block
        + _RECORD_TERMINATOR
    )


def _build_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, ascii(key_parts))}>"


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url or PLACEHOLDER_URL)


def _compute_digest(content: bytes) -> str:
    return _format_digest(hashlib.sha1(content).digest())


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
