"""Serialization and parsing of WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")

# zlib copies any input past the end of a member, so feed it small chunks.
_FEED_BYTES = 16 << 10


class Record(NamedTuple):
    """A WARC record whose gzip member starts at `offset`. Header names are lowercased.

    `problem` is None if the framing and digests are valid. A corrupt member produces a record with no headers.
    """

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    problem: str | None


def compute_digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, prefixed with `sha1:`."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding the block's digest and length and omitting headers set to None."""
    headers = headers | {
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return gzip_member(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    )


def gzip_member(content: bytes) -> bytes:
    """Compress `content` without a timestamp, so that task retries write identical bytes."""
    return zlib.compress(content, 3, _GZIP_WBITS)


def read_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Stream an archive's records, buffering one gzip member at a time. Reading resumes after corrupt data."""
    for offset, content in _read_gzip_members(iter(chunks)):
        if content is None:
            yield Record(offset, {}, {}, None, "damaged gzip member")
            continue
        position = 0
        while position < len(content):
            record, position = _parse_record(content, position, offset)
            yield record


def _read_gzip_members(chunks: Iterator[bytes]) -> Iterator[tuple[int, bytes | None]]:
    """Yield each member's offset and content. Corrupt data up to the next valid member yields one `(offset, None)`."""
    buffer = bytearray()
    offset = 0
    is_resyncing = False

    def fill_buffer(min_bytes: int) -> bool:
        while len(buffer) < min_bytes and (chunk := next(chunks, None)) is not None:
            buffer.extend(chunk)
        return len(buffer) >= min_bytes

    while fill_buffer(1):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        bytes_fed = 0
        try:
            while not decompressor.eof and fill_buffer(bytes_fed + 1):
                parts.append(
                    decompressor.decompress(
                        compressed := buffer[bytes_fed : bytes_fed + _FEED_BYTES]
                    )
                )
                bytes_fed += len(compressed)
        except zlib.error:
            parts.clear()
        if decompressor.eof:
            yield offset, b"".join(parts)
            bytes_consumed = bytes_fed - len(decompressor.unused_data)
        else:
            if not is_resyncing:
                yield offset, None
            next_magic = buffer.find(_GZIP_MAGIC, 1)
            bytes_consumed = (
                next_magic
                if next_magic > 0
                else max(len(buffer) - len(_GZIP_MAGIC) + 1, 1)
            )
        del buffer[:bytes_consumed]
        offset = offset + bytes_consumed
        is_resyncing = not decompressor.eof


def _parse_record(content: bytes, start: int, offset: int) -> tuple[Record, int]:
    """Parse the record at `start` and return it with its end position.

    A block may contain arbitrary bytes, so only `Content-Length` determines where it ends.
    """
    header_end = content.find(_BLANK_LINE, start)
    if header_end < 0 or not content.startswith(b"WARC/", start):
        return Record(offset, {}, {}, None, "not a WARC record"), len(content)
    headers = _fields(content[start:header_end])
    block_start = header_end + len(_BLANK_LINE)
    length = parse_long(headers.get("content-length"))
    if (
        length is None
        or length < 0
        or not content.startswith(_BLANK_LINE, block_start + length)
    ):
        return Record(offset, headers, {}, None, "wrong Content-Length"), len(content)

    block = payload = content[block_start : block_start + length]
    http_headers, problem = {}, None
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = _fields(raw_http_headers)
    if not _digest_matches(block, headers.get("warc-block-digest")):
        problem = "wrong block digest"
    elif headers.get("warc-type") != "revisit" and not _digest_matches(
        payload, headers.get("warc-payload-digest")
    ):
        problem = "wrong payload digest"
    return Record(
        offset, headers, http_headers, payload, problem
    ), block_start + length + len(_BLANK_LINE)


def parse_long(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if it is missing or invalid."""
    number = int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def _fields(raw_headers: bytes) -> dict[str, str]:
    lines = _HEADER_FOLD_PATTERN.sub(" ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _digest_matches(content: bytes, expected_digest: str | None) -> bool:
    """Verify a Base32 or hex digest, as writers use either. A missing digest passes; an unknown algorithm fails."""
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
