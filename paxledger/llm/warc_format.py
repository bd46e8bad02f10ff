"""Serialise and parse WARC records (ISO 28500), recovering valid records from corrupt files."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START_PATTERN = re.compile(_VERSION_LINE.pattern + b"|" + _GZIP_MAGIC)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_HEADER_FIELD = re.compile(rb"([\w!#$%&'*+.^`|~-]+):(.*)\r\n")
_HTTP_LENGTH = re.compile(
    rb"^content-length: *(\d{1,18})\r?$", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")


class Record(NamedTuple):
    """A parsed record. ``offset`` and ``length`` locate it, or its gzip member, in the file."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    def content(self) -> tuple[bytes | None, int | None, str | None]:
        """Return the payload, its size and its SHA-1. Revisits have only a declared size and SHA-1."""
        http_headers, payload = b"", self.block
        if self.headers.get("content-type", "").startswith("application/http"):
            http_headers, _, payload = self.block.partition(_BLANK_LINE)
        if self.headers["warc-type"] != "revisit":
            return payload, len(payload), hashlib.sha1(payload).hexdigest()
        length_match = _HTTP_LENGTH.search(http_headers)
        algorithm, digest = _parse_digest(self.headers.get("warc-payload-digest", ""))
        return (
            None,
            length_match and int(length_match[1]),
            digest.hex() if algorithm == "sha1" and digest else None,
        )


class CorruptRange(NamedTuple):
    """A byte range that contains no valid record, with its first validation error."""

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when the bytes at an offset fail validation."""


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def format_record(
    headers: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialise a record with its length and block digest, as a gzip member if a level is given."""
    integrity_headers = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    fields = {
        name: value
        for name, value in {**headers, **integrity_headers}.items()
        if value is not None
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def scan_records(
    stream: BinaryIO, max_bytes: int, *, in_member: bool = False
) -> Iterator[Record | CorruptRange]:
    """Yield every valid record and corrupt byte range in a seekable file, plain or gzipped.

    After a validation failure, reading resumes at the next valid gzip member or record. Only one
    record or member, of at most ``max_bytes``, is held in memory at a time.
    """
    size = stream.seek(0, io.SEEK_END)
    offset, corrupt_range = 0, None
    while offset < size:
        try:
            stream.seek(offset)
            if stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC and not in_member:
                entries = _read_gzip_member(stream, offset, max_bytes)
            else:
                entries = [_read_record(stream, offset, size, max_bytes)]
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = _find_next_record_start(stream, offset + 1, size)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        yield from entries
        offset = offset + entries[0].length
        corrupt_range = None
    if corrupt_range:
        yield corrupt_range._replace(length=size - corrupt_range.offset)


def _find_next_record_start(stream: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _READ_BYTES):
        stream.seek(start)
        if match := _RECORD_START_PATTERN.search(
            stream.read(_READ_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return start + match.start()
    return size


def _read_gzip_member(
    stream: BinaryIO, offset: int, max_bytes: int
) -> list[Record | CorruptRange]:
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = io.BytesIO()
    while not decompressor.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise _CorruptRecordError("gzip member is cut short")
        try:
            content.write(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("gzip member is corrupt") from error
        if content.tell() > max_bytes:
            raise _CorruptRecordError(f"gzip member inflates to over {max_bytes} bytes")
    length = stream.tell() - len(decompressor.unused_data) - offset
    entries = list(scan_records(content, max_bytes, in_member=True)) or [
        CorruptRange(0, 0, "no record")
    ]
    for index, entry in enumerate(entries):
        if isinstance(entry, CorruptRange):
            location = f"inflated bytes {entry.offset} to {entry.offset + entry.length}"
            entries[index] = CorruptRange(
                offset, length, f"{entry.problem}, in {location}"
            )
        else:
            entries[index] = entry._replace(offset=offset, length=length)
    return entries


def _read_record(stream: BinaryIO, offset: int, size: int, max_bytes: int) -> Record:
    stream.seek(offset)
    if not _VERSION_LINE.fullmatch(stream.read(_MAX_START_MARKER_BYTES)):
        raise _CorruptRecordError("no version line")
    headers = _read_headers(stream, max_bytes)
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("content length is not a number")
    start = stream.tell()
    length = int(headers["content-length"])
    end = start + length + len(_BLANK_LINE)
    if end > size:
        raise _CorruptRecordError("record is cut short")
    stream.seek(start + length)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("record does not end at its content length")
    if length > max_bytes:
        raise _CorruptRecordError(f"record is over {max_bytes} bytes")
    stream.seek(start)
    block = stream.read(length)
    algorithm, expected_digest = _parse_digest(headers.get("warc-block-digest", ""))
    if (
        algorithm in _DIGEST_ALGORITHMS
        and hashlib.new(algorithm, block).digest() != expected_digest
    ):
        raise _CorruptRecordError("block digest differs")
    return Record(offset, end - offset, headers, block)


def _read_headers(stream: BinaryIO, max_bytes: int) -> dict[str, str]:
    headers: dict[str, str] = {}
    name = None
    while (line := stream.readline(max_bytes)) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            headers[name] += f" {line.strip().decode(errors='replace')}"
            continue
        if not (field := _HEADER_FIELD.fullmatch(line)):
            raise _CorruptRecordError("header line is malformed")
        name, value = field[1].decode().lower(), field[2].strip().decode(
            errors="replace"
        )
        # A truncated header runs into the next record's header, which repeats required fields.
        if name in headers and name in _REQUIRED_FIELDS:
            raise _CorruptRecordError(f"header repeats {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in _REQUIRED_FIELDS if name not in headers]:
        raise _CorruptRecordError(f"header lacks {missing[0]}")
    return headers


def _parse_digest(labelled_digest: str) -> tuple[str, bytes]:
    """Parse ``algorithm:value``, decoding the base32 or hex value. Invalid values give empty bytes."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return algorithm, b""
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        return algorithm, b""
