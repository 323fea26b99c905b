"""Decompress Zarr chunks with standard library and Arrow codecs, falling back to the optional `numcodecs` package."""

from __future__ import annotations

import bz2
import json
import zlib

import pyarrow as pa

from gridclime.sources.formats.cf import MissingDecoderError, UnreadableGridError


def decompress(content: bytes, compressor: str | None, expected_size: int) -> bytes:
    """Decompress a chunk and validate its size in bytes. `compressor` is the codec's JSON from the array metadata."""
    config = json.loads(compressor) if compressor else None
    try:
        decompressed = (
            _decompress(content, config, expected_size) if config else content
        )
    except (OSError, ValueError, zlib.error) as error:
        raise UnreadableGridError(f"damaged chunk: {error}") from error
    if len(decompressed) != expected_size:
        raise UnreadableGridError(
            f"chunk holds {len(decompressed)} bytes instead of {expected_size}"
        )
    return decompressed


def _decompress(content: bytes, config: dict, expected_size: int) -> bytes:
    codec = config.get("id")
    if codec in ("zlib", "gzip", "bz2", "zstd"):
        return _decompress_with_arrow(codec, content, expected_size)
    if codec == "lz4":
        return _decompress_with_arrow("lz4_raw", content[4:], expected_size)
    try:
        import numcodecs
    except ImportError as error:
        raise MissingDecoderError(
            f"Install the numcodecs package on the executors to read chunks of {config}"
        ) from error
    return bytes(numcodecs.get_codec(config).decode(content))


def _decompress_with_arrow(codec: str, content: bytes, expected_size: int) -> bytes:
    if codec in ("zlib", "gzip"):
        return zlib.decompress(content, wbits=zlib.MAX_WBITS | 32)
    if codec == "bz2":
        return bz2.decompress(content)
    return pa.decompress(content, expected_size, codec, asbytes=True)
