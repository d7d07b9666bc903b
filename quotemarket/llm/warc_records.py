"""Build and parse WARC records (ISO 28500), which consist of a header, a content block and a blank-line terminator."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

PAGE_ID_HEADER = "WARC-Page-ID"
ORIGINAL_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"

_RECORD_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**26


class RecordHeader(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]

    @property
    def payload_digest(self) -> str | None:
        """The payload digest declared in the header, without the algorithm prefix."""
        return self.fields.get("warc-payload-digest", "").rpartition(":")[2] or None


class RecordContent(NamedTuple):
    """A parsed record. Revisit records have no ``payload`` and report the size and digest of the original."""

    page_id: int | None
    url: str | None
    record_type: str | None
    refers_to: int | None
    payload: bytes | None
    payload_bytes: int | None
    payload_digest: str | None
    intact: bool


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: Mapping | None,
) -> bytes:
    """Build a response record, or a revisit if ``original`` holds the ``page_id`` and ``url`` of a duplicate page."""
    digest = payload_digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block += _RECORD_TERMINATOR + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        PAGE_ID_HEADER: page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            ORIGINAL_PAGE_ID_HEADER: original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), _RECORD_TERMINATOR, block, _RECORD_TERMINATOR]
    )


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode everything except visible ASCII, which also prevents header injection through line breaks."""
    return quote(url, safe=punctuation) if url else "about:blank"


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record header, skipping leading blank lines. Return None at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"A record starts with {line[:40]!r}")
    raw, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES - len(raw))) not in (
        b"\r\n",
        b"\n",
    ):
        if not line.endswith(b"\n"):
            raise ValueError("A record's header does not end")
        raw += line
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("A record has no Content-Length")
    return RecordHeader(bytes(raw + line), fields)


def read_body_chunks(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield the content block and terminator of the record whose header was just read, in bounded-size chunks."""
    remaining = int(header.fields["content-length"])
    while remaining and (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
        remaining -= len(chunk)
        yield chunk
    if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
        raise ValueError("A record does not end where its Content-Length says")
    yield _RECORD_TERMINATOR


def read_content(stream: BinaryIO) -> RecordContent:
    """Parse the next record. ``intact`` is false only if the payload doesn't match a SHA-1 digest in the header."""
    if (header := read_header(stream)) is None:
        raise ValueError("There is no record here")
    fields = header.fields
    http_headers = b""
    payload = b"".join(read_body_chunks(stream, header)).removesuffix(
        _RECORD_TERMINATOR
    )
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(_RECORD_TERMINATOR)
    if fields.get("warc-type") == "revisit":
        length_match = re.search(rb"(?im)^content-length: *(\d+)", http_headers)
        payload = None
        size = length_match and int(length_match[1])
        digest = header.payload_digest
    else:
        size = len(payload)
        digest = payload_digest(payload)
    intact = (
        not fields.get("warc-payload-digest", "").startswith("sha1:")
        or header.payload_digest == digest
    )
    page_id, refers_to = (
        fields.get(name.lower()) for name in (PAGE_ID_HEADER, ORIGINAL_PAGE_ID_HEADER)
    )
    metadata = (
        page_id and int(page_id),
        fields.get("warc-target-uri"),
        fields.get("warc-type"),
    )
    return RecordContent(
        *metadata, refers_to and int(refers_to), payload, size, digest, intact
    )
