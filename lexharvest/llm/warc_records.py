"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_COMPRESSION_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8 << 10
_INFLATE_BYTES = 1 << 20


class Record(NamedTuple):
    """A WARC record, or a corrupt byte range, which has an ``error`` and no content.

    Keys in ``headers`` and ``http_headers`` are lowercase.
    """

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    error: str | None


class _CorruptRecordError(Exception):
    pass


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Encode the header section of a WARC record or HTTP message, omitting None values."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode ``headers`` and ``block`` as one gzip member, adding length and digest headers."""
    block_headers = {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    record = (
        encode_headers("WARC/1.1", {**headers, **block_headers}) + block + _BLANK_LINE
    )
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Read a buffered, seekable archive sequentially, holding one record in memory at a time.

    After corrupt data, reading resumes at the next valid gzip member.
    """
    size = archive.seek(0, io.SEEK_END)
    offset = 0
    in_corrupt_range = False
    while offset < size:
        archive.seek(offset)
        try:
            headers, block = _parse_member(_inflate(archive))
        except _CorruptRecordError as exc:
            if not in_corrupt_range:
                yield Record(offset, {}, {}, None, str(exc))
            offset, in_corrupt_range = _find_next_member(archive, offset + 1), True
        else:
            yield _build_verified_record(offset, headers, block)
            offset, in_corrupt_range = archive.tell(), False


def _inflate(archive: BinaryIO) -> Iterator[bytes]:
    """Decompress the current gzip member in chunks, leaving ``archive`` at the member's end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or archive.read(_READ_BYTES)
        try:
            chunk = decompressor.decompress(compressed, _INFLATE_BYTES)
        except zlib.error:
            raise _CorruptRecordError("bad_gzip") from None
        if not (compressed or chunk or decompressor.eof):
            raise _CorruptRecordError("truncated")
        yield chunk
    archive.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _parse_member(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Parse a member's headers and block. Decompression stops once past the declared length."""
    content, header_end = bytearray(), -1
    for chunk in chunks:
        content += chunk
        header_end = content.find(
            _BLANK_LINE, max(0, len(content) - len(chunk) - len(_BLANK_LINE))
        )
        if header_end >= 0 or not b"WARC/".startswith(content[:5]):
            break
    is_record = header_end >= 0 and content.startswith(b"WARC/")
    headers = _parse_headers(content[:header_end]) if is_record else {}
    if not headers.get("content-length", "").isdecimal():
        raise _CorruptRecordError("bad_header")
    start = header_end + len(_BLANK_LINE)
    end = start + int(headers["content-length"])
    for chunk in chunks:
        content += chunk
        if len(content) > end + len(_BLANK_LINE):
            break
    if content[end:] != _BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    return headers, bytes(memoryview(content)[start:end])


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    unfolded = (
        header_bytes.decode("utf-8", "replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _build_verified_record(
    offset: int, headers: dict[str, str], block: bytes
) -> Record:
    http_headers, payload, error = {}, block, None
    if headers.get("content-type", "").startswith("application/http"):
        header_bytes, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_headers(header_bytes)
    if headers.get("warc-type") == "revisit":
        payload = None
    if not _matches_digest(block, headers.get("warc-block-digest")):
        error = "bad_block_digest"
    elif payload is not None and not _matches_digest(
        payload, headers.get("warc-payload-digest")
    ):
        error = "bad_payload_digest"
    return Record(offset, headers, http_headers, payload, error)


def _matches_digest(data: bytes, expected: str | None) -> bool:
    """Check ``data`` against a base32 or hex digest. Digests are optional, so None passes."""
    if expected is None:
        return True
    algorithm, _, value = expected.upper().partition(":")
    if algorithm not in ("MD5", "SHA1", "SHA256", "SHA512"):
        return False
    actual = hashlib.new(algorithm.lower(), data).digest()
    if len(value) == 2 * len(actual) and not value.endswith("="):
        return value == actual.hex().upper()
    return value.rstrip("=") == base64.b32encode(actual).decode().rstrip("=")


def _find_next_member(archive: BinaryIO, offset: int) -> int:
    """Return the offset of the next gzip magic bytes, or the end of the archive if none remain."""
    while True:
        archive.seek(offset)
        chunk = archive.read(_READ_BYTES)
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return offset + magic_index
        if len(chunk) < _READ_BYTES:
            return offset + len(chunk)
        offset += _READ_BYTES - len(_GZIP_MAGIC)
