"""Exact nearest-neighbour joins between two tables of any size.

Targets are partitioned into compact tiles of bounded size by their nearest sampled pivot (Lu et al., VLDB
2012). Each query point is routed to the few tiles whose bounding boxes could contain its nearest neighbour, and
tiles with many queries are replicated across tasks. A k-d tree finds the nearest targets within each tile, and a
window selects the nearest across tiles. This avoids quadratic work for both dense clusters and distant
outliers, without ever truncating the candidate set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    sqrt,
)
from pyspark.sql.types import StructType

from gridclime.functions.geo import (
    EARTH_RADIUS_M,
    distance_to_chord,
    haversine_m,
    is_valid_coordinate,
    squared_distance,
    unit_vector,
)
from gridclime.functions.values import is_finite, long_array, quoted
from gridclime.operators.box_tree import BoxTree
from gridclime.operators.joins import skew_aware_join
from gridclime.operators.ordering import first_per_group
from gridclime.session import checkpoint, register_pickle_by_value

Coords = tuple[str, str]

# Session config key: the approximate number of targets, and the maximum number of queries, per group.
POINTS_PER_TILE = "spark.gridclime.nearest.pointsPerTile"
_DEFAULT_POINTS_PER_TILE = 120_000

# Only the pivots and their bounding boxes are collected and sent to all tasks. This cap keeps them under 50 MB.
_MAX_PIVOTS = 1 << 19
_PIVOTS_PER_TILE = 128

# Upper bound on the floating-point error in the chord length between two unit vectors.
_UNIT_VECTOR_ERROR = 1e-14

_QUERY_COLS = ("_search_lon", "_search_lat")
_TARGET_COLS = ("_target_lon", "_target_lat")


@dataclass(frozen=True)
class Planar:
    """Euclidean distance in degrees on the stored coordinates, with no wraparound at the antimeridian."""

    def accepts(self, lon: str, lat: str) -> Column:
        """Return whether the coordinates are valid for this metric."""
        return is_finite(lon) & is_finite(lat)

    def embed(self, lon: str, lat: str) -> list[Column]:
        """Embed the coordinates in a Euclidean space that preserves the ordering of distances."""
        return [col(lon), col(lat)]

    def length(self, distance: float) -> float:
        """Convert a distance to the equivalent length in the embedding space."""
        return distance

    def distance(self, a: Coords, b: Coords) -> Column:
        """Return the distance between two points, as reported in the join output."""
        return sqrt(squared_distance(a, b))


@dataclass(frozen=True)
class GreatCircle:
    """Great-circle distance in metres, using chord length for the search. Has the same interface as `Planar`."""

    earth_radius_m: float = EARTH_RADIUS_M

    def accepts(self, lon: str, lat: str) -> Column:
        return is_valid_coordinate(lon, lat)

    def embed(self, lon: str, lat: str) -> list[Column]:
        return unit_vector(lon, lat)

    def length(self, distance: float) -> float:
        return distance_to_chord(distance, self.earth_radius_m) + _UNIT_VECTOR_ERROR

    def distance(self, a: Coords, b: Coords) -> Column:
        return haversine_m(a, b, self.earth_radius_m)


Metric = Planar | GreatCircle
PLANAR = Planar()
GREAT_CIRCLE = GreatCircle()


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    left_coords: Coords = ("lon", "lat"),
    right_coords: Coords = ("lon", "lat"),
    *,
    metric: Metric = PLANAR,
    how: str = "inner",
    max_distance: float = math.inf,
    tolerance: float = 0.0,
    tie_break: tuple[str, ...] = (),
    distance_col: str | None = None,
    suffixes: tuple[str, str] = ("_left", "_right"),
) -> DataFrame:
    """Join each row of `left` to its nearest rows in `right`.

    Rows within `tolerance` of the minimum distance are ties. All ties match, unless `tie_break` lists columns
    of `right` to sort by, in which case only the first row matches. Rows beyond `max_distance`, or with
    coordinates that are invalid for the metric, never match. With `how="left"`, unmatched rows of `left`
    are preserved. `suffixes` are appended to column names present on both sides.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', got {how!r}")
    common_cols = set(left.columns) & set(right.columns)
    left_names = {
        name: name + suffixes[0] if name in common_cols else name
        for name in left.columns
    }
    right_names = {
        name: name + suffixes[1] if name in common_cols else name
        for name in right.columns
    }

    queries = _with_valid_location(
        left, left_coords, metric, _QUERY_COLS
    ).withColumnsRenamed(left_names)
    targets = _with_valid_location(
        right, right_coords, metric, _TARGET_COLS
    ).withColumnsRenamed(right_names)
    order_by = [right_names[name] for name in tie_break]

    # Grid points repeat daily and any location may be a hot key, so deduplicate both sides by location first.
    find_nearest = partial(
        _find_nearest_rows,
        queries.select(*_QUERY_COLS).distinct(),
        metric,
        max_distance,
        tolerance,
    )
    if order_by:
        matches = checkpoint(
            first_per_group(
                find_nearest(first_per_group(targets, _TARGET_COLS, order_by)),
                _QUERY_COLS,
                order_by,
            )
        )
    else:
        matches = skew_aware_join(
            targets,
            checkpoint(find_nearest(targets.select(*_TARGET_COLS).distinct())),
            _TARGET_COLS,
        )
    joined = skew_aware_join(
        queries, matches, _QUERY_COLS, how, multiplies=not order_by
    )

    distance = [col("_distance").alias(distance_col)] if distance_col else []
    joined = joined.select(
        *map(quoted, [*left_names.values(), *right_names.values()]), *distance
    )
    if how == "left":
        invalid_rows = left.filter(
            ~metric.accepts(*left_coords).eqNullSafe(True)
        ).withColumnsRenamed(left_names)
        joined = joined.unionByName(invalid_rows, allowMissingColumns=True)
    return joined


def _with_valid_location(
    df: DataFrame, coords: Coords, metric: Metric, output_cols: Coords
) -> DataFrame:
    columns = {
        name: col(coord).cast("double")
        for name, coord in zip(output_cols, coords, strict=True)
    }
    return df.filter(metric.accepts(*coords)).withColumns(columns)


def _find_nearest_rows(
    searches: DataFrame,
    metric: Metric,
    max_distance: float,
    tolerance: float,
    targets: DataFrame,
) -> DataFrame:
    """Return the nearest targets and their `_distance` for each query. Locations must be unique on each side."""
    register_pickle_by_value()
    tile_size = int(
        searches.sparkSession.conf.get(POINTS_PER_TILE, str(_DEFAULT_POINTS_PER_TILE))
    )
    bounds = {"slack": metric.length(tolerance), "limit": metric.length(max_distance)}

    searches = searches.withColumn("_at", array(*metric.embed(*_QUERY_COLS)))
    targets = checkpoint(targets).withColumn("_at", array(*metric.embed(*_TARGET_COLS)))
    if (num_targets := targets.count()) > tile_size:
        searches, targets = _assign_tiles(
            searches, targets, num_targets, math.ceil(num_targets / tile_size), bounds
        )
    else:
        searches, targets = (
            side.withColumn("_tile", lit(0)) for side in (searches, targets)
        )

    # With zero tolerance, compare squared lengths: rounding in the square root could create false ties.
    rank_distance = col("_distance" if tolerance else "_squared")
    return (
        _nearest_per_tile(checkpoint(searches), targets, tile_size, bounds)
        .withColumn("_distance", metric.distance(_QUERY_COLS, _TARGET_COLS))
        .filter(col("_distance") <= max_distance)
        .withColumn(
            "_least", F.min(rank_distance).over(Window.partitionBy(*_QUERY_COLS))
        )
        .filter(rank_distance <= col("_least") + tolerance)
        .drop("_squared", "_least")
    )


def _assign_tiles(
    searches: DataFrame,
    targets: DataFrame,
    num_targets: int,
    num_tiles: int,
    bounds: dict,
) -> tuple[DataFrame, DataFrame]:
    """Assign each target to one `_tile`, and replicate each query to every tile that may contain its nearest target."""
    fraction = min(num_tiles * _PIVOTS_PER_TILE, _MAX_PIVOTS, num_targets) / num_targets
    pivots = _to_coordinate_matrix(
        targets.select("_at")
        .sample(fraction, seed=0)
        .limit(_MAX_PIVOTS)
        .toArrow()["_at"]
    )
    pivots = pivots[:, BoxTree(pivots, pivots).order]
    pivots_per_tile = max(pivots.shape[1] // num_tiles, 1)
    pivot_tree = BoxTree(pivots, pivots)

    @arrow_udf("long")
    def nearest_pivot(points: pa.Array) -> pa.Array:
        pivot_ids = np.empty(len(points), np.int64)
        for point_idx, box_idx in pivot_tree.candidates(
            _to_coordinate_matrix(points), slack=0.0, limit=math.inf
        ):
            pivot_ids[point_idx] = box_idx
        return pa.array(pivot_ids)

    targets = checkpoint(targets.withColumn("_pivot", nearest_pivot("_at")))
    targets = targets.withColumn("_tile", floor(col("_pivot") / pivots_per_tile))
    low, high = (
        array(*(agg_fn(col("_at")[axis]) for axis in range(len(pivots))))
        for agg_fn in (F.min, F.max)
    )
    boxes = (
        targets.groupBy("_pivot", "_tile")
        .agg(low.alias("low"), high.alias("high"))
        .toArrow()
    )
    box_tree = BoxTree(
        _to_coordinate_matrix(boxes["low"]), _to_coordinate_matrix(boxes["high"])
    )
    box_to_tile = boxes["_tile"].to_numpy()

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for point_idx, box_idx in box_tree.candidates(
                _to_coordinate_matrix(batch["_at"]), **bounds
            ):
                point_idx, tile_ids = np.divmod(
                    np.unique(point_idx * _MAX_PIVOTS + box_to_tile[box_idx]),
                    _MAX_PIVOTS,
                )
                yield batch.take(point_idx).append_column("_tile", pa.array(tile_ids))

    schema = searches.withColumn("_tile", lit(None).cast("long")).schema
    return searches.mapInArrow(route_queries, schema), targets.drop("_pivot")


def _nearest_per_tile(
    searches: DataFrame, targets: DataFrame, tile_size: int, bounds: dict
) -> DataFrame:
    """Return the nearest targets per query and tile, with their `_squared` distance in the embedding space.

    Each tile's queries are split into groups based on their count, and its targets are replicated to every group.
    """
    counts = dict(searches.groupBy("_tile").count().collect())
    group_size = min(
        sum(counts.values()) // searches.sparkSession.sparkContext.defaultParallelism
        + 1,
        tile_size,
    )
    groups_per_tile = (
        math.ceil(counts.get(tile, 0) / group_size)
        for tile in range(max(counts, default=0) + 1)
    )
    offsets = list(accumulate(groups_per_tile, initial=0))
    group_start, group_end = (
        get(long_array(offsets), col("_tile").cast("int") + step) for step in (0, 1)
    )

    def partition_by_group(df: DataFrame, group_id: Column) -> GroupedData:
        df = (
            df.filter(group_start < group_end)
            .withColumn("_group", group_id)
            .drop("_tile")
        )
        df = df.withColumn("_group", col("_group").cast("int"))
        return df.repartitionById(max(offsets[-1], 1), "_group").groupBy("_group")

    target_schema = targets.drop("_at", "_tile").schema
    schema = StructType([*searches.select(*_QUERY_COLS).schema, *target_schema]).add(
        "_squared", "double"
    )

    def search_tile(queries: pa.Table, tile: pa.Table) -> pa.Table:
        query_idx = np.zeros(0, np.int64)
        target_idx = np.zeros(0, np.int64)
        squared = np.zeros(0)
        if queries.num_rows and tile.num_rows:
            query_coords = _to_coordinate_matrix(queries["_at"])
            target_coords = _to_coordinate_matrix(tile["_at"])
            query_idx, target_idx = map(
                np.concatenate,
                zip(
                    *BoxTree(target_coords, target_coords).candidates(
                        query_coords, **bounds
                    ),
                    strict=True,
                ),
            )
            squared = np.square(
                query_coords[:, query_idx] - target_coords[:, target_idx]
            ).sum(axis=0)
        columns = [
            *queries.select(_QUERY_COLS).take(query_idx).columns,
            *tile.select(target_schema.names).take(target_idx).columns,
        ]
        return pa.table([*columns, squared], names=schema.names)

    query_group = group_start + pmod(F.hash(*_QUERY_COLS), group_end - group_start)
    target_groups = explode(sequence(group_start, group_end - 1))
    return (
        partition_by_group(searches, query_group)
        .cogroup(partition_by_group(targets, target_groups))
        .applyInArrow(search_tile, schema)
    )


def _to_coordinate_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of coordinate arrays to a matrix with one row per axis."""
    return np.ascontiguousarray(
        pc.list_flatten(points).to_numpy().reshape(len(points), -1).T
    )
