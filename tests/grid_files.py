"""NetCDF and Zarr writers that follow the format specifications, used for round-trip tests of the scans."""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import product

import numpy as np

AXES = ("time", "lat", "lon")
NETCDF_TYPES = {"int8": 1, "int16": 3, "int32": 4, "float32": 5, "float64": 6}


@dataclass
class Array:
    """Raw array values with their dimensions and attributes. The remaining fields apply only to Zarr."""

    dimensions: Sequence[str]
    values: np.ndarray
    attributes: dict = field(default_factory=dict)
    chunks: Sequence[int] | None = None
    order: str = "C"
    separator: str = "."
    fill_value: float | str | None = None
    compressor: dict | None = None
    compress: Callable[[bytes], bytes] = bytes


def make_axes(
    time: Sequence[float], lat: Sequence[float], lon: Sequence[float], units: str
) -> dict[str, Array]:
    return {
        "time": Array(["time"], np.asarray(time, "float64"), {"units": units}),
        "lat": Array(["lat"], np.asarray(lat, "float64")),
        "lon": Array(["lon"], np.asarray(lon, "float64")),
    }


def variable(
    cube: np.ndarray,
    dimensions: Sequence[str] = AXES,
    attributes: dict | None = None,
    **options,
) -> Array:
    """Build an `Array` from a (time, lat, lon) cube, transposed to the order of `dimensions`."""
    return Array(
        dimensions,
        cube.transpose([AXES.index(name) for name in dimensions]),
        attributes or {},
        **options,
    )


def netcdf_bytes(
    arrays: dict[str, Array],
    version: int = 1,
    unlimited: str | None = None,
    history: str = "",
) -> bytes:
    """Serialize arrays as a classic NetCDF file."""
    sizes = {
        name: size
        for a in arrays.values()
        for name, size in zip(a.dimensions, a.values.shape, strict=True)
    }
    num_records = sizes.get(unlimited, 0)
    record_vars = {
        name: a for name, a in arrays.items() if list(a.dimensions[:1]) == [unlimited]
    }
    pad_records = _pad_bytes if len(record_vars) > 1 else bytes
    blocks = {
        name: _pad_bytes(_to_big_endian(a.values))
        for name, a in arrays.items()
        if name not in record_vars
    }
    data = b"".join(blocks.values())
    data += b"".join(
        pad_records(_to_big_endian(a.values[i]))
        for i in range(num_records)
        for a in record_vars.values()
    )
    blocks |= {
        name: pad_records(_to_big_endian(a.values[0]))
        for name, a in record_vars.items()
    }

    def encode_header(data_offset: int) -> bytes:
        offsets = dict(
            zip(blocks, data_offset + np.cumsum([0, *map(len, blocks.values())]))
        )
        var_entries = [
            _encode_string(name)
            + _pack_ints(
                len(a.dimensions),
                *(list(sizes).index(dimension) for dimension in a.dimensions),
            )
            + _encode_attributes(a.attributes)
            + _pack_ints(NETCDF_TYPES[a.values.dtype.name], len(blocks[name]))
            + int(offsets[name]).to_bytes(4 * version, "big")
            for name, a in arrays.items()
        ]
        dim_entries = [
            _encode_string(name) + _pack_ints(0 if name == unlimited else size)
            for name, size in sizes.items()
        ]
        metadata = (
            _encode_tagged_list(10, dim_entries)
            + _encode_attributes({"history": history} if history else {})
            + _encode_tagged_list(11, var_entries)
        )
        return b"CDF" + bytes([version]) + _pack_ints(num_records) + metadata

    return encode_header(len(encode_header(0))) + data


def _pack_ints(*values: int) -> bytes:
    return struct.pack(f">{len(values)}I", *values)


def _pad_bytes(content: bytes) -> bytes:
    return content + bytes(-len(content) % 4)


def _encode_string(text: str) -> bytes:
    return _pack_ints(len(text.encode())) + _pad_bytes(text.encode())


def _to_big_endian(values: np.ndarray) -> bytes:
    values = np.asarray(values)
    return values.astype(values.dtype.newbyteorder(">")).tobytes()


def _encode_tagged_list(tag: int, items: list[bytes]) -> bytes:
    return _pack_ints(tag if items else 0, len(items)) + b"".join(items)


def _encode_attributes(attributes: dict) -> bytes:
    def encode_value(value) -> bytes:
        if isinstance(value, str):
            return _pack_ints(2) + _encode_string(value)
        value = np.atleast_1d(value)
        return _pack_ints(NETCDF_TYPES[value.dtype.name], len(value)) + _pad_bytes(
            _to_big_endian(value)
        )

    return _encode_tagged_list(
        12,
        [
            _encode_string(name) + encode_value(value)
            for name, value in attributes.items()
        ],
    )


def zarr_objects(store: str, arrays: dict[str, Array]) -> dict[str, bytes]:
    """Serialize arrays as a Zarr v2 store with consolidated metadata, returning its objects by key."""
    objects = {}
    metadata = {".zgroup": {"zarr_format": 2}}
    for name, array in arrays.items():
        shape = array.values.shape
        chunks = list(array.chunks or shape)
        metadata[f"{name}/.zattrs"] = {
            "_ARRAY_DIMENSIONS": list(array.dimensions),
            **array.attributes,
        }
        metadata[f"{name}/.zarray"] = {
            "zarr_format": 2,
            "shape": shape,
            "chunks": chunks,
            "dtype": array.values.dtype.str,
            "order": array.order,
            "compressor": array.compressor,
            "filters": None,
            "fill_value": array.fill_value,
            "dimension_separator": array.separator,
        }
        for index in product(
            *(
                range(-(-length // size))
                for length, size in zip(shape, chunks, strict=True)
            )
        ):
            chunk = array.values[
                tuple(
                    slice(i * size, (i + 1) * size)
                    for i, size in zip(index, chunks, strict=True)
                )
            ]
            padded = np.full(chunks, 77, array.values.dtype)
            padded[tuple(map(slice, chunk.shape))] = chunk
            chunk_key = array.separator.join(map(str, index))
            objects[f"{store}/{name}/{chunk_key}"] = array.compress(
                padded.tobytes(array.order)
            )
    objects[f"{store}/.zmetadata"] = json.dumps(
        {"zarr_consolidated_format": 1, "metadata": metadata}
    ).encode()
    return objects


ZLIB = {"compressor": {"id": "zlib", "level": 1}, "compress": zlib.compress}
