"""Spatial distance join: match each point to every centre within a given radius on the sphere.

Spark plans a join on distance alone as a nested loop join. To avoid that, each point is assigned to one grid cell
and each centre to the few cells its circle overlaps, so distance is only evaluated within an equi-join on the cell
(filter and refine: Patel and DeWitt, SIGMOD 1996).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    broadcast,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    when,
)

from gridclime.functions.geo import (
    EARTH_RADIUS_M,
    distance_to_chord,
    haversine_m,
    is_valid_coordinate,
    squared_distance,
    unit_vector,
)
from gridclime.functions.values import quoted
from gridclime.operators.joins import skew_aware_join, fits_broadcast

_POINT_VECTOR = ("_point_x", "_point_y", "_point_z")
_CENTRE_VECTOR = ("_centre_x", "_centre_y", "_centre_z")

# Pad the radius by a centimetre when selecting cells, so floating-point error cannot drop a match.
_MARGIN_DEGREES = 1e-7
_MAX_BANDS = 1 << 28


@dataclass(frozen=True)
class _CellGrid:
    """A grid of equal-height latitude bands, with fewer cells per band towards the poles.

    Cells stay roughly square, so a circle overlaps only a few of them at any latitude.
    """

    bands: int

    @classmethod
    def for_reach(cls, radius_deg: float) -> _CellGrid:
        return cls(max(1, min(_MAX_BANDS, int(90.0 / radius_deg))))

    def band(self, lat: Column) -> Column:
        return least(
            greatest(floor((lat + 90.0) * (self.bands / 180.0)), lit(0)),
            lit(self.bands - 1),
        )

    def slots(self, band: Column) -> Column:
        """Return the number of cells in a band."""
        return least(band, self.bands - 1 - band) * 4 + 2

    def slot(self, band: Column, lon: Column) -> Column:
        """Return a longitude's cell index within its band, before wraparound."""
        return floor(lon / 360.0 * self.slots(band))

    def cell(self, band: Column, slot: Column) -> Column:
        return band * (2 * self.bands + 2) + pmod(slot, self.slots(band))


def radius_join(
    points: DataFrame,
    centres: DataFrame,
    radius_m: float,
    point_coords: tuple[str, str],
    centre_coords: tuple[str, str],
    distance_col: str | None = None,
    earth_radius_m: float = EARTH_RADIUS_M,
    even_out: bool = True,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join each row of `points` to every row of `centres` at most `radius_m` metres away.

    The coordinate arguments name each side's longitude and latitude columns; the sides must not share column
    names. Rows with invalid coordinates never match, and duplicates are preserved. Pass the smaller side
    as `centres`: it is broadcast if it fits the threshold, and otherwise both sides are shuffled with
    hot cells salted. `even_out=False` skips the partition skew check on `points`, for callers that have
    already aggregated their hot keys.

    `prepare` is an expensive transformation of `points`, such as hashing or grouping, that preserves coordinates.
    It runs before the join fan-out and, if the centres are broadcast, only on points in a centre's candidate cells.
    """
    if not radius_m >= 0:
        raise ValueError(f"The radius must not be negative, got {radius_m}")
    if common_cols := set(points.columns) & set(centres.columns):
        raise ValueError(
            f"Rename the columns that both sides have: {sorted(common_cols)}"
        )

    radius_deg = math.degrees(min(radius_m / earth_radius_m, math.pi)) + _MARGIN_DEGREES
    grid = _CellGrid.for_reach(radius_deg)
    centre_cells = _explode_overlapping_cells(centres, centre_coords, grid, radius_deg)
    can_broadcast = fits_broadcast(centre_cells)
    if prepare and can_broadcast:
        nearby_points = _assign_cell(points, point_coords, grid).join(
            broadcast(centre_cells), "_cell", "left_semi"
        )
        points = nearby_points.select(*map(quoted, points.columns))
    points = prepare(points) if prepare else points
    point_cells = _assign_cell(points, point_coords, grid)
    candidates = skew_aware_join(
        point_cells,
        centre_cells,
        ["_cell"],
        multiplies=even_out,
        is_small=can_broadcast,
    )
    max_chord = distance_to_chord(radius_m, earth_radius_m)
    pairs = candidates.filter(
        squared_distance(_POINT_VECTOR, _CENTRE_VECTOR) <= max_chord**2
    )
    distance = (
        [haversine_m(point_coords, centre_coords, earth_radius_m).alias(distance_col)]
        if distance_col
        else []
    )
    return pairs.select(*map(quoted, points.columns + centres.columns), *distance)


def _with_unit_vector(
    df: DataFrame, coords: tuple[str, str], vector_cols: tuple[str, ...]
) -> DataFrame:
    return df.filter(is_valid_coordinate(*coords)).withColumns(
        dict(zip(vector_cols, unit_vector(*coords), strict=True))
    )


def _longitude_mod_360(lon: str) -> Column:
    """Return the longitude modulo 360. Floating-point modulo is slow, so it is skipped for values already in range."""
    return when(F.abs(lon) < 360.0, col(lon)).otherwise(col(lon) % 360.0)


def _assign_cell(
    points: DataFrame, coords: tuple[str, str], grid: _CellGrid
) -> DataFrame:
    lon = _longitude_mod_360(coords[0])
    lat = col(coords[1])
    band = grid.band(lat)
    return _with_unit_vector(points, coords, _POINT_VECTOR).withColumn(
        "_cell", grid.cell(band, grid.slot(band, lon))
    )


def _explode_overlapping_cells(
    centres: DataFrame, coords: tuple[str, str], grid: _CellGrid, radius_deg: float
) -> DataFrame:
    """Explode each centre into one row per cell that overlaps the bounding box of its circle."""
    lon = _longitude_mod_360(coords[0])
    lat = col(coords[1])
    band = col("_band")
    sin_half_width = math.sin(math.radians(radius_deg)) / cos(radians(lat))
    covers_pole = (F.abs(lat) + radius_deg >= 90.0) | (sin_half_width >= 1.0)
    half_width = when(covers_pole, 180.0).otherwise(degrees(asin(sin_half_width)))
    first_slot = grid.slot(band, lon - col("_half_width"))
    last_slot = least(
        grid.slot(band, lon + col("_half_width")), first_slot + grid.slots(band) - 1
    )
    bands = sequence(grid.band(lat - radius_deg), grid.band(lat + radius_deg))
    return (
        _with_unit_vector(centres, coords, _CENTRE_VECTOR)
        .select("*", half_width.alias("_half_width"), explode(bands).alias("_band"))
        .select("*", explode(sequence(first_slot, last_slot)).alias("_slot"))
        .select(
            *map(quoted, centres.columns),
            *_CENTRE_VECTOR,
            grid.cell(band, col("_slot")).alias("_cell"),
        )
    )
