"""Serialize and parse WARC records (ISO 28500), with recovery from corrupt archives."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import new as new_hash
from typing import NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW_BITS = 31
_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_PATTERN.pattern
)
_HEADER_FIELD_PATTERN = re.compile(
    rb"([!#-'*+.0-9A-Z^-z|~-]++):((?:[^\r\n]++|\r\n[ \t])*+)\r\n"
)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_READ_BYTES = 1 << 14


class Record(NamedTuple):
    """A validated record. The byte range [`start`, `end`) covers the record or its enclosing gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range that could not be parsed as a record, with its first validation error."""

    start: int
    end: int
    problem: str


class _CorruptRecordError(Exception):
    pass


def build_record_member(
    headers: Mapping[str, str], block: bytes, compression_level: int = 6
) -> bytes:
    """Serialize a record as a single gzip member, adding the content length and block digest headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_bytes = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE,
        compression_level,
        _GZIP_WINDOW_BITS,
    )


def build_empty_member() -> bytes:
    """Return an empty gzip member, which readers skip."""
    return zlib.compress(b"", wbits=_GZIP_WINDOW_BITS)


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 of `data` in the conventional WARC header format, `sha1:<base32>`."""
    return "sha1:" + b32encode(new_hash("sha1", data).digest()).decode()


def recover_records(archive: bytes, inflate: bool = True) -> Iterator[Record | Gap]:
    """Yield an archive's valid records in order, along with the gaps between them.

    The archive may be uncompressed or have any number of records per gzip member. After a validation error, the
    parser scans from the next byte for a gzip header or version line. The gap ends at the first one that validates.
    """
    offset, gap = 0, None
    while offset < len(archive):
        try:
            is_gzip_member = inflate and archive.startswith(_GZIP_MAGIC, offset)
            entries, end = (
                _read_member(archive, offset)
                if is_gzip_member
                else _read_plain(archive, offset)
            )
        except _CorruptRecordError as error:
            error_message, *recovered_records = error.args
            yield from recovered_records
            gap = gap or Gap(offset, len(archive), error_message)
            next_match = _RECORD_START_PATTERN.search(archive, offset + 1)
            offset = next_match.start() if next_match else len(archive)
            continue
        if gap:
            yield gap._replace(end=offset)
        yield from entries
        offset, gap = end, None
    if gap:
        yield gap


def _read_member(archive: bytes, start: int) -> tuple[list[Record | Gap], int]:
    decompressor, chunks, end, error_message = (
        zlib.decompressobj(_GZIP_WINDOW_BITS),
        [],
        start,
        "truncated gzip member",
    )
    try:
        while not decompressor.eof and end < len(archive):
            compressed = archive[end : end + _READ_BYTES]
            chunks.append(decompressor.decompress(compressed))
            end += len(compressed) - len(decompressor.unused_data)
    except zlib.error:
        error_message = "corrupt gzip member"
    entries = [
        entry._replace(start=start, end=end)
        for entry in recover_records(b"".join(chunks), inflate=False)
    ]
    if decompressor.eof:
        return entries, end
    # Without the gzip checksum, only records with their own block digest can be verified.
    verified_records = [
        entry
        for entry in entries
        if isinstance(entry, Record) and "warc-block-digest" in entry.fields
    ]
    raise _CorruptRecordError(error_message, *verified_records)


def _read_plain(archive: bytes, start: int) -> tuple[list[Record], int]:
    line = _VERSION_LINE_PATTERN.match(archive, start)
    headers = {}
    if not line:
        raise _CorruptRecordError("no version line")
    while field := _HEADER_FIELD_PATTERN.match(archive, line.end()):
        line, name = field, field[1].decode().lower()
        if name in _REQUIRED_FIELDS and name in headers:
            raise _CorruptRecordError("malformed header")
        headers[name] = (
            re.sub(rb"\r\n[ \t]+", b" ", field[2]).strip().decode(errors="replace")
        )
    if (
        not archive.startswith(b"\r\n", line.end())
        or not _REQUIRED_FIELDS <= headers.keys()
    ):
        raise _CorruptRecordError("malformed header")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("wrong content length")
    block_start = line.end() + 2
    block_end = block_start + int(headers["content-length"])
    if not archive.startswith(_BLANK_LINE, block_end):
        raise _CorruptRecordError("wrong content length")

    block = payload = archive[block_start:block_end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], block, "wrong block digest")
    elif headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(
            headers.get("warc-payload-digest", ""), payload, "wrong payload digest"
        )
    end = block_end + len(_BLANK_LINE)
    return [Record(start, end, headers, payload)], end


def _check_digest(digest_header: str, data: bytes, error_message: str) -> None:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = new_hash(algorithm, data).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            b32encode(digest).decode().lower().rstrip("="),
        ):
            raise _CorruptRecordError(error_message)
