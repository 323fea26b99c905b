"""Brute-force reference readers that look up each value by index. They share no code with the scans under test."""

from __future__ import annotations

import json
import math
import struct
import zlib
from datetime import datetime, timedelta
from io import BytesIO
from itertools import product

AXES = ("time", "lat", "lon")


def haversine_m(lon_a: float, lat_a: float, lon_b: float, lat_b: float) -> float:
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (lon_a, lat_a, lon_b, lat_b))
    h = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(h)))


def netcdf_rows(content: bytes | None) -> list[tuple] | None:
    """Parse classic NetCDF into (variable, time, lat, lon, value) rows. Return None if unrecognized or truncated."""
    if not content or content[:4] not in (b"CDF\x01", b"CDF\x02"):
        return None
    try:
        return _parse_netcdf_rows(content)
    except struct.error:
        return None


def _parse_netcdf_rows(content: bytes) -> list[tuple]:
    stream = BytesIO(content[4:])

    def read_values(format_code: str, count: int = 1) -> tuple:
        size = struct.calcsize(f">{count}{format_code}")
        return struct.unpack_from(
            f">{count}{format_code}", stream.read(size + -size % 4)
        )

    def read_int() -> int:
        return read_values("i")[0]

    def read_name() -> str:
        return read_values("s", read_int())[0].decode()

    def read_attributes() -> dict:
        return {
            read_name(): read_values(" bshifd"[read_int()], read_int())[0]
            for _ in range(read_values("i", 2)[1])
        }

    num_records = read_int()
    dimensions = [(read_name(), read_int()) for _ in range(read_values("i", 2)[1])]
    read_attributes()
    variables = {
        read_name(): {
            "dimensions": dict(
                dimensions[index] for index in read_values("i", read_int())
            ),
            "attributes": read_attributes(),
            "code": ">" + " bshifd"[read_int()],
            "size": read_int(),
            "start": read_values("q" if content[3] == 2 else "i")[0],
        }
        for _ in range(read_values("i", 2)[1])
    }
    record_size = sum(
        v["size"] for v in variables.values() if 0 in v["dimensions"].values()
    )

    def get_value(variable: dict, index: dict) -> float | None:
        offset, flat_index = variable["start"], 0
        for dimension, length in variable["dimensions"].items():
            if length == 0:
                offset += index[dimension] * record_size
            else:
                flat_index = flat_index * length + index[dimension]
        (raw_value,) = struct.unpack_from(
            variable["code"],
            content,
            offset + flat_index * struct.calcsize(variable["code"]),
        )
        return _unpack_value(
            raw_value, variable["attributes"].get("_FillValue"), variable["attributes"]
        )

    rows = []
    for positions in product(
        *(range(dict(dimensions)[axis] or num_records) for axis in AXES)
    ):
        index = dict(zip(AXES, positions, strict=True))
        time, lat, lon = (get_value(variables[axis], index) for axis in AXES)
        time = _decode_time(time, variables["time"]["attributes"]["units"].decode())
        rows += [
            (name, time, lat, lon, get_value(v, index))
            for name, v in variables.items()
            if len(v["dimensions"]) == 3
        ]
    return rows


def zarr_rows(objects: dict[str, bytes], array_names: list[str]) -> list[tuple]:
    """Return (store, time, lat, lon, *values) rows for every Zarr store in `objects`."""
    rows = []
    for store in (key.split("/")[0] for key in objects if key.endswith("/.zmetadata")):
        metadata = json.loads(objects[f"{store}/.zmetadata"])["metadata"]
        for positions in product(
            *(range(metadata[f"{axis}/.zarray"]["shape"][0]) for axis in AXES)
        ):
            index = dict(zip(AXES, positions, strict=True))
            time, *rest = (
                _zarr_value(objects, store, metadata, name, index)
                for name in [*AXES, *array_names]
            )
            rows.append(
                (store, _decode_time(time, metadata["time/.zattrs"]["units"]), *rest)
            )
    return rows


def _zarr_value(
    objects: dict[str, bytes], store: str, metadata: dict, array_name: str, index: dict
) -> float | None:
    zarray = metadata[f"{array_name}/.zarray"]
    attributes = metadata[f"{array_name}/.zattrs"]
    axes = [
        (index[name], size)
        for name, size in zip(
            attributes["_ARRAY_DIMENSIONS"], zarray["chunks"], strict=True
        )
    ]
    chunk_key = zarray.get("dimension_separator", ".").join(
        str(position // size) for position, size in axes
    )
    chunk = objects.get(f"{store}/{array_name}/{chunk_key}")
    if chunk is None:
        return None
    flat_index = 0
    for position, size in axes if zarray["order"] == "C" else reversed(axes):
        flat_index = flat_index * size + position % size
    format_code = (
        zarray["dtype"][0]
        + {"i2": "h", "i4": "i", "i8": "q", "f4": "f", "f8": "d"}[zarray["dtype"][1:]]
    )
    decompressed = zlib.decompress(chunk) if zarray["compressor"] else chunk
    return _unpack_value(
        struct.unpack_from(
            format_code, decompressed, flat_index * struct.calcsize(format_code)
        )[0],
        zarray["fill_value"],
        attributes,
    )


def _unpack_value(raw_value: float, fill_value, attributes: dict) -> float | None:
    if math.isnan(raw_value) or raw_value == fill_value:
        return None
    return raw_value * attributes.get("scale_factor", 1.0) + attributes.get(
        "add_offset", 0.0
    )


def _decode_time(value: float, units: str) -> datetime:
    unit, origin = units.split(" since ")
    return datetime.fromisoformat(origin) + timedelta(**{unit: value})
