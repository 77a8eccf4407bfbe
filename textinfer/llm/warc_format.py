"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import io
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Terminates a WARC header, an HTTP header, and the record itself.
BLANK_LINE = b"\r\n\r\n"

# Maximum size of a single value in a Spark row.
MAX_BLOCK_BYTES = 2**31 - 1

_GZIP_WBITS = 31


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )


def gzip_member(record: bytes, level: int) -> bytes:
    return zlib.compress(record, level, _GZIP_WBITS)


class Record(NamedTuple):
    """A parsed record: header values keyed by lowercase name, content block and any parse error."""

    fields: dict[str, list[str]]
    block: bytes
    problem: str | None = None

    def field(self, name: str) -> str | None:
        return self.fields[name][0] if name in self.fields else None


class _ChunkedStream(io.RawIOBase):
    """A readable file-like wrapper around an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _read_header_fields(stream: io.BufferedReader) -> dict[str, list[str]]:
    fields: dict[str, list[str]] = {}
    values = [""]
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip())
    return fields


def _read_record(stream: io.BufferedReader) -> Record:
    fields = _read_header_fields(stream)
    length = fields.get("content-length", [""])[0]
    if not length.isdecimal() or int(length) > MAX_BLOCK_BYTES:
        return Record(fields, b"", "unusable length")
    block = stream.read(int(length))
    has_terminator = stream.read(len(BLANK_LINE)) == BLANK_LINE
    return Record(fields, block, None if has_terminator else "wrong length")


def parse_records(chunks: Iterator[bytes]) -> Iterator[Record]:
    """Parse records from a file's chunks, resynchronizing at the next record after corrupt data.

    Blocks are read by their declared length, so they may contain anything, even another record.
    """
    stream = io.BufferedReader(_ChunkedStream(chunks))
    is_resyncing = False
    for line in stream:
        if line.startswith(b"WARC/"):
            yield (record := _read_record(stream))
            is_resyncing = record.problem is not None
        elif line.strip() and not is_resyncing:
            yield Record({}, line, "no record header")
            is_resyncing = True
