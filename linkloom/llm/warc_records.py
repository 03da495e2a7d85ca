"""Serialisation and corruption-tolerant parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_INFLATE_STEP = 1 << 14
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(rb"([!-9;-~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcRecord(NamedTuple):
    """A parsed record with lowercase field names. ``start`` and ``end`` span the enclosing gzip member, if any."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class CorruptRange(NamedTuple):
    """A byte range that could not be parsed, with its first validation error."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    pass


class _ReadBuffer:
    """A lazily filled buffer of archive bytes starting at ``offset``."""

    def __init__(self, chunks: Iterable[bytes]):
        self.data = bytearray()
        self.offset = 0
        self._chunks = iter(chunks)

    def reach(self, length: int) -> bool:
        """Fill ``data`` to at least ``length`` bytes. Return False if the archive ends first."""
        while (
            len(self.data) < length and (chunk := next(self._chunks, None)) is not None
        ):
            self.data += chunk
        return len(self.data) >= length

    def reach_blank_line(self) -> None:
        search_start = 0
        while self.data.find(_BLANK_LINE, search_start) < 0:
            search_start = max(0, len(self.data) - len(_BLANK_LINE))
            if not self.reach(len(self.data) + 1):
                return

    def skip(self, count: int) -> None:
        del self.data[:count]
        self.offset += count

    def skip_to_next_start(self) -> None:
        """Advance to the next gzip header or version line, or to EOF if there is none."""
        self.skip(1)
        while not (match := _RECORD_START.search(self.data)):
            self.skip(max(0, len(self.data) - _VERSION_BYTES))
            if not self.reach(len(self.data) + 1):
                break
        self.skip(match.start() if match else len(self.data))


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record, adding the block's length and digest to the header fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in all_fields.items())
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, _BLANK_LINE])


def format_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_member(data: bytes, level: int) -> bytes:
    return zlib.compress(data, level, _GZIP_FORMAT)


def recover_records(
    archive: bytes | Iterable[bytes],
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield the valid records of a compressed or uncompressed archive, and the corrupt ranges between them.

    A record is valid if its gzip checksum, version line, fields, length, trailing blank lines and block
    digest are correct. After a validation error, scanning resumes at the next gzip header or version line
    that starts a valid record. If a valid gzip member contains corrupt records, the whole member is reported
    as a corrupt range and its valid records are still yielded.

    The input may be chunked at arbitrary boundaries. Only the current record or member is buffered.
    """
    return _scan(
        _ReadBuffer([archive] if isinstance(archive, bytes) else archive),
        in_member=False,
    )


def _scan(buffer: _ReadBuffer, in_member: bool) -> Iterator[WarcRecord | CorruptRange]:
    corrupt_range = None
    while buffer.reach(1):
        is_member = buffer.data[0] == _GZIP_MAGIC[0] and not in_member
        try:
            items, length = _read_member(buffer) if is_member else _read(buffer)
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(
                buffer.offset, buffer.offset, str(error)
            )
            buffer.skip_to_next_start()
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=buffer.offset)
        yield from items
        buffer.skip(length)
        corrupt_range = None
    if corrupt_range:
        yield corrupt_range._replace(end=buffer.offset)


def _read_member(
    buffer: _ReadBuffer,
) -> tuple[Iterator[WarcRecord | CorruptRange], int]:
    """Decompress the gzip member at the start of the buffer and return its parsed contents and compressed length."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    parts = []
    pos = 0
    while not decompressor.eof:
        buffer.reach(pos + _INFLATE_STEP)
        if not (chunk := buffer.data[pos : pos + _INFLATE_STEP]):
            raise _CorruptRecordError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        pos += len(chunk)
    start = buffer.offset
    length = pos - len(decompressor.unused_data)
    return (
        item._replace(start=start, end=start + length)
        for item in _scan(_ReadBuffer(parts), in_member=True)
    ), length


def _read(buffer: _ReadBuffer) -> tuple[list[WarcRecord], int]:
    """Parse the uncompressed record at the start of the buffer and return it with its length."""
    buffer.reach(_VERSION_BYTES)
    if not _VERSION_LINE.match(buffer.data):
        raise _CorruptRecordError("no version line")
    buffer.reach_blank_line()
    fields, pos = {}, _VERSION_BYTES
    while field := _FIELD.match(buffer.data, pos):
        name, pos = field[1].decode().lower(), field.end()
        # A duplicate required field indicates a truncated header running into the next record's header.
        if name in fields and name in _REQUIRED_FIELDS:
            raise _CorruptRecordError("malformed header")
        fields[name] = b" ".join(field[2].split()).decode(errors="replace")
    length_match = re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
    if not (
        buffer.data.startswith(b"\r\n", pos)
        and length_match
        and fields.keys() >= set(_REQUIRED_FIELDS)
    ):
        raise _CorruptRecordError("malformed header")
    block_end = pos + 2 + int(length_match[0])
    length = block_end + len(_BLANK_LINE)
    if not (buffer.reach(length) and buffer.data.startswith(_BLANK_LINE, block_end)):
        raise _CorruptRecordError("wrong content length")
    record = WarcRecord(
        buffer.offset,
        buffer.offset + length,
        fields,
        bytes(buffer.data[pos + 2 : block_end]),
    )
    if not _digest_matches(record):
        raise _CorruptRecordError("wrong block digest")
    return [record], length


def _digest_matches(record: WarcRecord) -> bool:
    """Verify the base32 or hex block digest. Return True if it is missing or uses an unknown algorithm."""
    algorithm, _, expected = (
        record.fields.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, record.block).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
