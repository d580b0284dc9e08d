"""Serialize and parse WARC records (ISO 28500), and recover them from corrupt archives."""

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import pyarrow as pa

# The version line, the gzip magic bytes, and the headers required in every record.
_VERSION_PATTERN = rb"WARC/1\.[01]\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_RECORD_TERMINATOR = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(
    _VERSION_PATTERN + rb"((?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*)"
)
_START_MARKER_PATTERN = re.compile(_VERSION_PATTERN + b"|" + re.escape(_GZIP_MAGIC))
_MAX_START_MARKER_BYTES = len("WARC/1.1\r\n")

# A record must fit in one column value. Gzip members that decompress beyond this are rejected.
MAX_RECORD_BYTES = 2**30
_MAX_HEADER_BYTES = 2**24
_STEP_BYTES = 2**12
_BUFFER_BYTES = 2**22


@dataclass(frozen=True)
class Record:
    """A validated record and its byte range in the file."""

    offset: int
    length: int
    headers: Mapping[str, str]
    block: bytes


@dataclass(frozen=True)
class CorruptRange:
    """A byte range with no valid record, and the check that failed at its start."""

    offset: int
    length: int
    fault: str


class _CorruptRecordError(Exception):
    """Raised when validation fails. The message names the failed check."""


def compute_labelled_digest(content: bytes) -> str:
    """Return the digest in the conventional WARC header format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_digest(labelled_digest: str) -> tuple[str, bytes] | None:
    """Parse a hex or base32 digest into (algorithm, value), or return None if unrecognized."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        return None


def parse_headers(lines: bytes) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase header name."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", lines.decode("utf-8", "replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n"))
    return {name.lower(): value.strip(" \t") for name, colon, value in fields if colon}


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length to the given headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _RECORD_TERMINATOR


class _BufferedSource:
    """A random-access file reader backed by a single buffer."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file = file
        self._offset = 0
        self._buffer = b""

    def read(self, offset: int, n_bytes: int) -> bytes:
        stop = min(offset + n_bytes, self.size)
        if offset < stop and not self._offset <= offset <= stop <= self._offset + len(
            self._buffer
        ):
            read_size = min(max(n_bytes, _BUFFER_BYTES), self.size - offset)
            self._offset, self._buffer = offset, self._file.read_at(read_size, offset)
        return self._buffer[offset - self._offset : stop - self._offset]


def recover_records(
    file: pa.NativeFile,
    start: int = 0,
    stop: float = math.inf,
    inside_member: bool = False,
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records of a plain or gzipped archive, and the corrupt ranges between them.

    After a failed check, scanning resumes at the next byte and continues to the next gzip member or
    version line that passes validation. Entries inside a member report that member's offset and
    length. Only entries that start in [start, stop) are yielded, but each is yielded in full.
    """
    source, offset, corrupt_range = _BufferedSource(file), start, None
    while offset < source.size and (corrupt_range or offset < stop):
        try:
            if (
                not inside_member
                and source.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            ):
                content, length = _read_gzip_member(source, offset)
                member_entries = recover_records(
                    pa.BufferReader(content), inside_member=True
                )
                entries = (
                    replace(entry, offset=offset, length=length)
                    for entry in member_entries
                )
            else:
                entries = [_read_record(source, offset)]
                length = entries[0].length
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = _find_next_start(source, offset + 1)
            continue
        if corrupt_range:
            yield replace(corrupt_range, length=offset - corrupt_range.offset)
        if offset < stop:
            yield from entries
        offset, corrupt_range = offset + length, None
    if corrupt_range:
        yield replace(corrupt_range, length=source.size - corrupt_range.offset)


def _find_next_start(source: _BufferedSource, offset: int) -> int:
    for pos in range(offset, source.size, _STEP_BYTES):
        if match := _START_MARKER_PATTERN.search(
            source.read(pos, _STEP_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return pos + match.start()
    return source.size


def _read_gzip_member(source: _BufferedSource, offset: int) -> tuple[bytearray, int]:
    """Return a gzip member's content and compressed length, verifying its checksum."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = bytearray()
    pos = offset
    while not decompressor.eof:
        if not (chunk := source.read(pos, _STEP_BYTES)):
            raise _CorruptRecordError("truncated_member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            raise _CorruptRecordError("corrupt_member") from None
        if len(content) > MAX_RECORD_BYTES:
            raise _CorruptRecordError("oversized")
        pos += len(chunk)
    return content, pos - len(decompressor.unused_data) - offset


def _read_headers(source: _BufferedSource, offset: int) -> tuple[dict[str, str], int]:
    """Return a record's headers and the offset of its content block."""
    read_size = _STEP_BYTES
    while match := _HEADER_PATTERN.match(chunk := source.read(offset, read_size)):
        if chunk.startswith(b"\r\n", match.end()):
            return parse_headers(match[1]), offset + match.end() + 2
        if (
            b"\n" in chunk[match.end() :]
            or len(chunk) < read_size
            or read_size >= _MAX_HEADER_BYTES
        ):
            raise _CorruptRecordError("bad_header")
        read_size *= 4
    raise _CorruptRecordError("no_version_line")


def _read_record(source: _BufferedSource, offset: int) -> Record:
    headers, start = _read_headers(source, offset)
    if any(name not in headers for name in _REQUIRED_HEADERS):
        raise _CorruptRecordError("bad_header")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("bad_length")
    size = int(headers["content-length"])
    if start + size + len(_RECORD_TERMINATOR) > source.size:
        raise _CorruptRecordError("truncated_record")
    if source.read(start + size, len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
        raise _CorruptRecordError("bad_length")
    if size > MAX_RECORD_BYTES:
        raise _CorruptRecordError("oversized")
    block = source.read(start, size)
    if expected_digest := parse_digest(headers.get("warc-block-digest", "")):
        if hashlib.new(expected_digest[0], block).digest() != expected_digest[1]:
            raise _CorruptRecordError("bad_digest")
    return Record(
        offset, start + size + len(_RECORD_TERMINATOR) - offset, headers, block
    )
