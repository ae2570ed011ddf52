"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_MAX_LINE_BYTES = 1 << 24
_CHUNK_LINE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEADERS_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked\b")


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting header fields whose value is None."""
    headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + CRLF * 2
    )


def segment_record(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, using continuation records if its block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield serialize_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield serialize_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        is_last = start + segment_bytes >= len(block)
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}#{number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if is_last else None,
        }
        yield serialize_record(continuation, block[start : start + segment_bytes])


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive.

    Field names are lowercased. On corrupt input, parsing stops with a final item whose block is None.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    fields = {}
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("not the start of a record")
            fields = _read_fields(stream)
            length = int(fields["content-length"])
            if len(block := stream.read(length)) != length:
                raise EOFError
            yield fields, block
            fields = {}
    except (
        EOFError,
        KeyError,
        MemoryError,
        OSError,
        OverflowError,
        ValueError,
        zlib.error,
    ):
        yield fields, None


def _read_fields(stream: io.IOBase) -> dict[str, str]:
    fields, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` with HTTP chunked transfer encoding."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked encoding removed, or None if the framing is invalid."""
    headers_end = _HEADERS_END.search(message)
    if not headers_end:
        return None
    offset = headers_end.end()
    if not _IS_CHUNKED.search(message, 0, offset):
        return message[offset:]
    chunks = []
    while chunk_header := _CHUNK_LINE.match(message, offset):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(message[chunk_header.end() : chunk_header.end() + size])
        if not (chunk_end := _LINE_END.match(message, chunk_header.end() + size)):
            break
        offset = chunk_end.end()
    return None
