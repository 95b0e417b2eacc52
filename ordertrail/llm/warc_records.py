"""Read and write WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, is malformed or fails digest verification."""


@dataclass(frozen=True)
class Record:
    """A WARC record and its gzip member offset. Corrupt records set only `offset` and `problem`."""

    offset: int
    # Keyed by lowercase header name.
    headers: Mapping[str, str] = field(default_factory=dict)
    http_headers: bytes | None = None
    payload: bytes | None = None
    problem: str | None = None


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a conventional `sha1:<base32>` header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(header: str) -> tuple[str, bytes] | None:
    """Parse a base32 or hex digest into (algorithm, value), or None for an unknown algorithm."""
    label, _, value = header.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise CorruptRecordError(f"unreadable digest {header}") from error


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, adding its length and block digest and omitting None headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable archive in order, holding only one in memory at a time.

    Each corrupt region yields one record with `problem` set. Reading resumes at the next valid
    gzip member.
    """
    offset, pending, recovering = 0, b"", False
    while pending := pending or file.read(_READ_BYTES):
        member = _GzipMemberReader(file, pending)
        try:
            record = _parse_record(member, offset)
        except (CorruptRecordError, zlib.error) as error:
            if not recovering or member.finished:
                yield Record(offset, problem=str(error))
            recovering = not member.finished
        else:
            yield record
            recovering = False
        pending = (
            member.surplus
            if member.finished
            else _scan_to_next_member(file, offset + 1)
        )
        offset = file.tell() - len(pending)


class _GzipMemberReader:
    """Streaming reader that decompresses one gzip member in bounded chunks."""

    def __init__(self, file: BinaryIO, pending: bytes):
        self._file, self._pending = file, pending
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def finished(self) -> bool:
        return self._inflater.eof

    @property
    def surplus(self) -> bytes:
        """Unused bytes read past the end of the gzip member."""
        return self._inflater.unused_data

    def inflate(self) -> bytes:
        """Return the next decompressed chunk, or empty bytes at the end of the member."""
        while not self.finished:
            compressed = self._pending or self._file.read(_READ_BYTES)
            content = self._inflater.decompress(compressed, _INFLATE_BYTES)
            self._pending = self._inflater.unconsumed_tail
            if content:
                return content
            if not compressed and not self.finished:
                raise CorruptRecordError("the archive ends within a record")
        return b""


def _parse_record(member: _GzipMemberReader, offset: int) -> Record:
    content = bytearray()
    while (header_size := content.find(_BLANK_LINE)) < 0:
        if len(content) > _MAX_HEADER_BYTES or not (chunk := member.inflate()):
            raise CorruptRecordError("the header does not end")
        content += chunk
    headers = _parse_headers(content[:header_size].decode(errors="replace"))
    start = header_size + len(_BLANK_LINE)
    end = start + int(headers["content-length"])
    while len(content) <= end + len(_BLANK_LINE) and (chunk := member.inflate()):
        content += chunk
    if content[end:] != _BLANK_LINE:
        raise CorruptRecordError("the record does not end where Content-Length says")

    block = bytes(memoryview(content)[start:end])
    http_headers, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload, *_ = *re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""
    _verify_digest(headers, "warc-block-digest", block)
    partial_markers = {"warc-truncated", "warc-segment-number"} & headers.keys()
    payload_incomplete = partial_markers or headers.get("warc-type") == "revisit"
    _verify_digest(
        headers, "warc-payload-digest", None if payload_incomplete else payload
    )
    return Record(offset, headers, http_headers, payload)


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")
    if not version.startswith("WARC/"):
        raise CorruptRecordError("not a WARC record")
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip(" \t") for name, _, value in fields}
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise CorruptRecordError("no valid Content-Length")
    return headers


def _verify_digest(
    headers: Mapping[str, str], name: str, content: bytes | None
) -> None:
    """Parse the digest header, if present, and verify it against `content` unless that is None."""
    expected = parse_digest(headers.get(name, ""))
    if (
        expected
        and content is not None
        and hashlib.new(expected[0], content).digest() != expected[1]
    ):
        raise CorruptRecordError(f"{name} does not match")


def _scan_to_next_member(file: BinaryIO, position: int) -> bytes:
    """Scan from `position` for the gzip magic number and return the buffered bytes from there."""
    file.seek(position, io.SEEK_SET)
    window = b""
    while chunk := file.read(_READ_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            return window[magic_index:]
    return b""
