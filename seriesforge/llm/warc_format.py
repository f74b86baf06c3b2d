"""Parse WARC record boundaries and headers from a byte stream."""

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_READ_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 64 << 20


class CorruptArchiveError(ValueError):
    """Raised for a malformed or truncated WARC record. Unlike an I/O error, it is not retryable."""


def open_decompressed(file: BinaryIO) -> BinaryIO:
    """Return a decompressed stream for a plain, single-stream gzip or multi-member gzip file."""
    reader = io.BufferedReader(file, _READ_CHUNK_BYTES)
    return (
        gzip.GzipFile(fileobj=reader)
        if reader.peek().startswith(_GZIP_MAGIC)
        else reader
    )


def members(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and the record as a gzip member, reading blocks in chunks."""
    try:
        while parsed_header := read_header(stream):
            raw_header, headers = parsed_header
            compressor = zlib.compressobj(wbits=31)
            chunks, remaining_bytes = [compressor.compress(raw_header)], int(
                headers["content-length"]
            )
            while remaining_bytes:
                chunk = stream.read(min(remaining_bytes, _READ_CHUNK_BYTES))
                if not chunk:
                    raise CorruptArchiveError("the archive ends inside a record")
                chunks.append(compressor.compress(chunk))
                remaining_bytes -= len(chunk)
            yield headers, b"".join(
                [*chunks, compressor.compress(RECORD_END), compressor.flush()]
            )
    except (EOFError, gzip.BadGzipFile, zlib.error) as exc:
        raise CorruptArchiveError(str(exc)) from exc


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and fields keyed by lower-case name, or None at EOF."""
    line = b"\n"
    while line.isspace():
        line = stream.readline(_READ_CHUNK_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not start with a WARC version")

    raw_header = bytearray(line)
    headers = {}
    name = ""
    while (line := stream.readline(_MAX_HEADER_BYTES - len(raw_header))) not in (
        b"\r\n",
        b"\n",
    ):
        if not line:
            raise CorruptArchiveError("a record's head does not end")
        raw_header += line
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            headers[name] += f" {text.strip()}"
        else:
            raw_name, _, value = text.partition(":")
            name = raw_name.strip().lower()
            headers[name] = value.strip()
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no valid Content-Length")
    return bytes(raw_header + line), headers
