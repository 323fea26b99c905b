"""Points, distances and point encodings. Coordinates are degrees, and longitude always comes first."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asin,
    concat,
    cos,
    lit,
    radians,
    raise_error,
    sin,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import BinaryType

from gridclime.functions.text import format_decimal
from gridclime.functions.values import as_column, is_finite
from gridclime.session import register_pickle_by_value

# The mean radius of the Earth.
EARTH_RADIUS_M = 6_371_008.8

# A well-known binary point: byte order flag (1 is little-endian), geometry type (1 is a point), x and y.
_WKB_POINT = np.dtype(
    [("byte_order", "u1"), ("geometry", "<u4"), ("x", "<f8"), ("y", "<f8")]
)


def is_valid_coordinate(lon: Column | str, lat: Column | str) -> Column:
    """True if the pair names a place: any finite longitude, and a latitude within ±90."""
    return as_column(lat).between(-90.0, 90.0) & is_finite(lon)


def wrap_longitude(lon: Column | str) -> Column:
    """Bring a longitude beyond ±180 into that range. Others, 180 and -180 too, keep their exact value."""
    lon = as_column(lon)
    rest = lon % 360.0
    return (
        when(F.abs(lon) <= 180.0, lon)
        .when(rest >= 180.0, rest - 360.0)
        .when(rest < -180.0, rest + 360.0)
        .otherwise(rest)
    )


def geo_point(lon: Column | str, lat: Column | str, strict: bool = False) -> Column:
    """A `struct<lon, lat>`, or null if the pair names no place. With `strict`, a latitude beyond ±90 is an error."""
    lat = as_column(lat)
    point = when(
        is_valid_coordinate(lon, lat),
        struct(wrap_longitude(lon).alias("lon"), lat.alias("lat")),
    )
    if strict:
        complaint = concat(lit("Latitude beyond ±90: "), lat)
        point = point.when(is_finite(lat) & (F.abs(lat) > 90.0), raise_error(complaint))
    return point


def unit_vector(lon: Column | str, lat: Column | str) -> list[Column]:
    """The point as x, y, z on the unit sphere.

    The chord between two such vectors grows with the surface distance, so a join can compute them once per
    row and then compare pairs without trigonometry.
    """
    lon, lat = radians(lon), radians(lat)
    return [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]


def squared_distance(a: Sequence[Column | str], b: Sequence[Column | str]) -> Column:
    """The squared Euclidean distance between two points with any number of coordinates."""
    differences = (as_column(p) - as_column(q) for p, q in zip(a, b, strict=True))
    return reduce(add, (difference * difference for difference in differences))


def distance_to_chord(metres: float, earth_radius_m: float = EARTH_RADIUS_M) -> float:
    """The chord of the unit sphere that spans a surface distance; unbounded from half the circumference on."""
    angle = metres / earth_radius_m
    return 2.0 * math.sin(angle / 2.0) if angle < math.pi else math.inf


def haversine_m(
    a: Sequence[Column | str],
    b: Sequence[Column | str],
    earth_radius_m: float = EARTH_RADIUS_M,
) -> Column:
    """Metres over the sphere between two (longitude, latitude) pairs. It keeps its precision for tiny distances."""
    (lon_a, lat_a), (lon_b, lat_b) = map(as_column, a), map(as_column, b)
    north, east = (
        F.pow(sin(radians(difference) / 2.0), 2)
        for difference in (lat_a - lat_b, lon_a - lon_b)
    )
    half_chord = sqrt(north + cos(radians(lat_a)) * cos(radians(lat_b)) * east)
    return asin(when(half_chord > 1.0, 1.0).otherwise(half_chord)) * (
        2.0 * earth_radius_m
    )


def great_circle_distance(
    a: Column, b: Column, earth_radius_m: float = EARTH_RADIUS_M
) -> Column:
    """Metres over the sphere between two `struct<lon, lat>` values; null unless both are on the globe."""
    here = (a["lon"], a["lat"])
    there = (b["lon"], b["lat"])
    return when(
        is_valid_coordinate(*here) & is_valid_coordinate(*there),
        haversine_m(here, there, earth_radius_m),
    )


def within_distance(a: Column, b: Column, metres: float) -> Column:
    """True if two points are at most `metres` apart. To join on this, use `radius_join`."""
    return great_circle_distance(a, b) <= metres


def planar_distance(a: Column, b: Column) -> Column:
    """The Euclidean distance in degrees between two `struct<lon, lat>` values, without wrapping at ±180."""
    return sqrt(squared_distance([a["lon"], a["lat"]], [b["lon"], b["lat"]]))


def point_wkt(lon: Column | str, lat: Column | str) -> Column:
    """Well-known text like `POINT (-74.5 4)` of the coordinates as they are; null if either is."""
    return concat(
        lit("POINT ("), format_decimal(lon), lit(" "), format_decimal(lat), lit(")")
    )


def point_geojson(point: Column) -> Column:
    """A `geo_point` like `{"type":"Point","coordinates":[-74.5,4.0]}`."""
    lon, lat = (format_decimal(point[axis], keep_point=True) for axis in ("lon", "lat"))
    return concat(lit('{"type":"Point","coordinates":['), lon, lit(","), lat, lit("]}"))


def point_wkb(point: Column) -> Column:
    """A `geo_point` as 21 bytes of little-endian well-known binary.

    No built-in exposes the bits of a double, so whole Arrow batches are packed with NumPy.
    """
    register_pickle_by_value()
    return when(
        point.isNotNull(),
        arrow_udf(_pack_points, BinaryType())(point["lon"], point["lat"]),
    )


def _pack_points(lon: pa.Array, lat: pa.Array) -> pa.Array:
    points = np.ones(len(lon), _WKB_POINT)
    points["x"] = lon.to_numpy(zero_copy_only=False)
    points["y"] = lat.to_numpy(zero_copy_only=False)
    packed = pa.Array.from_buffers(
        pa.binary(_WKB_POINT.itemsize), len(lon), [None, pa.py_buffer(points.tobytes())]
    )
    return packed.cast(pa.binary())
