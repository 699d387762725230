"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

LINE_END = b"\r\n"
RECORD_END = b"\r\n\r\n"
_CONTROL = re.compile(r"[\x00-\x1F\x7F]")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class MalformedRecordError(ValueError):
    """Raised when a WARC record or HTTP message cannot be parsed."""


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null headers and percent-encoding header control codes."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None)]
    if _CONTROL.search("".join(lines)):
        lines = [
            _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", line) for line in lines
        ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a WARC stream. Header names are lowercased."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecordError("a record does not start with a version")
        headers = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) != int(
            length
        ):
            raise MalformedRecordError("a record is not as long as it says")
        yield headers, block


def format_response(payload: bytes, content_type: str, chunk_bytes: int) -> bytes:
    """Serialize an HTTP response, using chunked encoding if the payload exceeds ``chunk_bytes``."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n".encode()
    if len(payload) <= chunk_bytes:
        return b"%sContent-Length: %d\r\n\r\n%s" % (header, len(payload), payload)
    chunks = [
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    ]
    body = b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return b"%sTransfer-Encoding: chunked\r\n\r\n%s" % (header, body)


def response_payload(message: bytes) -> bytes:
    """Extract the body of an HTTP message, stripping chunk sizes, chunk extensions and trailers."""
    header, separator, body = message.partition(RECORD_END)
    if not separator:
        raise MalformedRecordError("the HTTP headers do not end")
    transfer_encoding = _parse_headers(header.split(LINE_END)[1:]).get(
        "transfer-encoding", ""
    )
    if not transfer_encoding.lower().endswith("chunked"):
        return body
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE.match(body, pos):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != LINE_END:
            break
        chunks.append(body[size_match.end() : end])
        pos = end + 2
    raise MalformedRecordError("the chunked framing is broken")


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    text = re.sub(r"\n[ \t]+", " ", b"\n".join(lines).decode(errors="replace"))
    fields = (line.partition(":") for line in text.split("\n"))
    return {name.lower(): value.strip(" \t") for name, colon, value in fields if colon}
