"""Encode and parse WARC records (ISO 28500), recovering all valid records from corrupt files."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 2**14


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record or gzip member."""


class Record(NamedTuple):
    """A WARC record's headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    def split(self) -> tuple[bytes | None, bytes]:
        """Split the block into its HTTP head (None if absent) and payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, self.block
        http_head, _, payload = self.block.partition(_BLANK_LINE)
        return http_head, payload


class Entry(NamedTuple):
    """A byte range holding either a valid `record` or corrupt data, with the first validation error in `damage`."""

    offset: int
    length: int
    record: Record | None = None
    damage: str | None = None


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting headers whose value is None and adding the block's length and digest."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    )
    return b"".join(
        [_VERSION_LINES[-1], lines.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def gzip_member(data: bytes, level: int) -> bytes:
    """Compress `data` into a standalone gzip member."""
    return zlib.compress(data, level, _GZIP_WBITS)


def scan(file: BinaryIO, max_record_bytes: int) -> Iterator[Entry]:
    """Yield an entry for every valid record and corrupt byte range in a plain or gzipped WARC file.

    After a validation error, scanning resumes at the next gzip signature or version line, even within the corrupt
    record's declared length. All bytes up to the next valid record are reported as a single corrupt range.
    """
    size, position, corrupt_range = file.seek(0, io.SEEK_END), 0, None
    while position < size:
        try:
            records = _read_records_at(file, position, max_record_bytes)
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or Entry(position, 0, damage=str(error))
            position = _find_next_record_start(file, position + 1, size)
            continue
        end = file.tell()
        if corrupt_range:
            yield corrupt_range._replace(length=position - corrupt_range.offset)
        yield from (Entry(position, end - position, record) for record in records)
        position, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range._replace(length=size - corrupt_range.offset)


def _find_next_record_start(file: BinaryIO, position: int, size: int) -> int:
    for start in range(position, size, _READ_BYTES):
        file.seek(start)
        if match := _RECORD_START_PATTERN.search(
            file.read(_READ_BYTES + len(_VERSION_LINES[0]))
        ):
            return start + match.start()
    return size


def _read_records_at(file: BinaryIO, position: int, max_bytes: int) -> list[Record]:
    """Read the plain record, or all records in the gzip member, at `position`, leaving the cursor just after them."""
    file.seek(position)
    is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(position)
    if not is_compressed:
        return [_read_record(file, max_bytes)]
    content = _inflate(file, max_bytes)
    member, records = io.BytesIO(content), []
    while member.tell() < len(content):
        records.append(_read_record(member, max_bytes))
    return records


def _inflate(file: BinaryIO, max_bytes: int) -> bytes:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    size = 0
    while not decompressor.eof:
        if not (data := file.read(_READ_BYTES)):
            raise CorruptRecordError("gzip member is cut off")
        try:
            parts.append(decompressor.decompress(data))
        except zlib.error as error:
            raise CorruptRecordError("gzip member is corrupt") from error
        size += len(parts[-1])
        if size > max_bytes:
            raise CorruptRecordError("record is too large")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(parts)


def _read_record(file: BinaryIO, max_bytes: int) -> Record:
    if file.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise CorruptRecordError("no version line")
    headers = _read_headers(file, max_bytes)
    if not _REQUIRED_HEADERS <= headers.keys() or not re.fullmatch(
        r"[0-9]{1,18}", headers["content-length"]
    ):
        raise CorruptRecordError("required header is missing or unreadable")
    length = int(headers["content-length"])
    if length > max_bytes:
        raise CorruptRecordError("record is too large")
    record = Record(headers, file.read(length))
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("record does not end where it should")
    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], record.block)
    elif (
        "warc-payload-digest" in headers
        and headers["warc-type"] != "revisit"
        and "warc-truncated" not in headers
    ):
        _check_digest(headers["warc-payload-digest"], record.split()[1])
    return record


def _read_headers(file: BinaryIO, max_bytes: int) -> dict[str, str]:
    headers, name = {}, ""
    while (line := file.readline(max_bytes).decode(errors="replace")) != "\r\n":
        if not line.endswith("\r\n"):
            raise CorruptRecordError("header line is malformed")
        if name and line[0] in " \t":
            headers[name] += " " + line.strip()
            continue
        field, colon, value = line.partition(":")
        name = field.lower()
        # A duplicate required header indicates a truncated record running into the next one.
        if not colon or (name in headers and name in _REQUIRED_HEADERS):
            raise CorruptRecordError("header line is malformed")
        headers[name] = (
            f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
        )
    return headers


def _check_digest(digest_header: str, data: bytes) -> None:
    """Validate `data` against a hex or Base32 digest, skipping the check if the algorithm is unknown."""
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError("digest does not match")
