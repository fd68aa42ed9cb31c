"""Serialisation and parsing of WARC 1.1 records and the HTTP responses they contain."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

CRLF = b"\r\n"
BLANK_LINE = CRLF * 2
VERSION = b"WARC/1.1"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    + BLANK_LINE
)
HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_target_uri(url: str) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return HTTP_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_response_payload(block: bytes) -> bytes:
    """Return an HTTP response's body, decoding any chunked transfer encoding. Raises ``ValueError`` if malformed."""
    headers, separator, body = block.partition(BLANK_LINE)
    if not separator:
        raise ValueError("no HTTP header")
    if not CHUNKED.search(headers):
        return body
    chunks, position = [], 0
    while size_match := CHUNK_SIZE.match(body, position):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        end = size_match.end() + size
        if body[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(body[size_match.end() : end])
        position = end + len(CRLF)
    raise ValueError("broken chunked framing")


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting header fields whose value is None."""
    lines = (
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    )
    return (
        CRLF.join([VERSION, *lines, b"Content-Length: %d" % len(block)])
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def segment_record(
    fields: dict[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a first segment and its continuation records, or one plain record if the block fits in a segment."""
    if len(block) <= segment_bytes:
        yield record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid3(uuid.NAMESPACE_URL, f'{origin_id}/{segment_number}').urn}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield record(continuation, block[start : start + segment_bytes])


def parsed(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Parsing stops at the first corrupt record, which is yielded with a block of None.
    """
    fields = {}
    try:
        for line in stream:
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("no record starts here")
            while (line := stream.readline()).strip():
                name, _, value = line.partition(b":")
                fields[name.decode().lower()] = value.strip().decode(errors="replace")
            length = int(fields["content-length"])
            block = stream.read(length)
            if len(block) != length or stream.read(len(BLANK_LINE)) != BLANK_LINE:
                raise ValueError("the block does not have the stated length")
            yield fields, block
            fields = {}
    except (ValueError, KeyError, EOFError, OSError, OverflowError, zlib.error):
        yield fields, None
