"""Grid coverage reports: nearest-neighbour matches, uncovered cities, and cities that share grid points."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from gridclime.functions.dates import month_start
from gridclime.functions.values import nan_to_null
from gridclime.operators.components import with_component
from gridclime.operators.joins import skew_aware_join
from gridclime.operators.nearest import GREAT_CIRCLE, nearest_join
from gridclime.operators.radius import radius_join
from gridclime.plans.cities import (
    CITY_COORDS,
    DEFAULT_RADIUS_M,
    PRODUCTION_RADIUS_M,
    select_city_attributes,
    join_city_readings,
)
from gridclime.products import GRID_KEY, Product
from gridclime.session import checkpoint

# Grid points within a millimetre of the minimum distance are treated as ties.
_TIE_TOLERANCE_M = 0.001

# 2**14 registers give HyperLogLog a standard error of about 0.8%.
_LOG2_REGISTERS = 14


def join_nearest_cities(grid: DataFrame, cities: DataFrame) -> DataFrame:
    """Join each grid row to its nearest city, with no distance limit. `dist` is the planar distance in degrees.

    All tied cities match. The two latitudes are returned as `lat_left` and `lat_right`.
    """
    locations = cities.select(
        col("id").alias("city_id"), "city", "country", "lng", "lat"
    )
    return nearest_join(
        nan_to_null(grid),
        locations,
        ("lon", "lat"),
        ("lng", "lat"),
        distance_col="dist",
    )


def count_nearest_cities(grid: DataFrame, cities: DataFrame) -> DataFrame:
    """Count the distinct names (including null) and IDs of the cities nearest to at least one grid point."""
    return join_nearest_cities(grid.select("lon", "lat").distinct(), cities).agg(
        count_distinct(struct("city")).alias("city_names"),
        count_distinct("city_id").alias("city_ids"),
    )


def join_nearest_grid_points(
    cities: DataFrame, grid: DataFrame, measure: str
) -> DataFrame:
    """Join each city to its nearest grid point and that point's mean, by great-circle distance with no radius limit.

    Ties go to the southernmost point, then the westernmost.
    """
    locations = (
        select_city_attributes(cities).select("city_id", *CITY_COORDS).distinct()
    )
    point_means = checkpoint(
        nan_to_null(grid).groupBy("lon", "lat").agg(avg(measure).alias(measure))
    )
    return nearest_join(
        locations,
        point_means,
        CITY_COORDS,
        metric=GREAT_CIRCLE,
        tolerance=_TIE_TOLERANCE_M,
        tie_break=("lat", "lon"),
        distance_col="distance_m",
    ).select("city_id", "lon", "lat", "distance_m", measure)


def compute_coverage_by_radius(
    cities: DataFrame,
    grids: Mapping[Product, DataFrame],
    radii_m: Sequence[int] = (DEFAULT_RADIUS_M, PRODUCTION_RADIUS_M),
) -> DataFrame:
    """Count the distinct grid points around each city per product and radius, in columns such as `flux_50km`.

    A city is `covered` if every product has a point within the largest radius. All counts use one join at that radius.
    """
    locations = (
        select_city_attributes(cities)
        .select("city_id", "country", *CITY_COORDS)
        .distinct()
    )
    point_dfs = (
        grid.select("lon", "lat", lit(product.name).alias("product"))
        for product, grid in grids.items()
    )
    points = reduce(DataFrame.union, point_dfs).distinct()
    joined = radius_join(
        points,
        locations,
        max(radii_m),
        ("lon", "lat"),
        CITY_COORDS,
        "distance_m",
        even_out=False,
    )

    def column_name(product: Product, radius: int) -> str:
        return f"{product.name}_{radius // 1000}km"

    count_exprs = {
        column_name(product, radius): count_if(
            (col("product") == product.name) & (col("distance_m") <= radius)
        )
        for product in grids
        for radius in radii_m
    }
    point_counts = joined.groupBy("city_id").agg(
        *(expr.alias(column) for column, expr in count_exprs.items())
    )
    is_covered = reduce(
        and_, (col(column_name(product, max(radii_m))) > 0 for product in grids)
    )
    coverage = locations.drop(*CITY_COORDS).join(point_counts, "city_id", "left")
    return coverage.fillna(0, list(count_exprs)).withColumn("covered", is_covered)


def estimate_model_cardinalities(
    cities: DataFrame, grid: DataFrame, radius_m: float = PRODUCTION_RADIUS_M
) -> DataFrame:
    """Count a city model's rows (exact) and its distinct city names and readings (approximate) per country and month.

    Sketches are built once per grid point and month, before the join. Merging is idempotent, so repeats are harmless.
    """
    point_sketches = (
        grid.filter(isnotnull("time"))
        .groupBy("lon", "lat", month_start().alias("dt"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64(*GRID_KEY), _LOG2_REGISTERS).alias("readings"),
        )
    )
    name_hash = when(isnotnull("city_name"), xxhash64("city_name"))
    return (
        join_city_readings(cities, point_sketches, radius_m, is_reduced=True)
        .groupBy("country", "dt")
        .agg(
            F.sum("rows").alias("model_rows"),
            hll_sketch_estimate(hll_sketch_agg(name_hash, _LOG2_REGISTERS)).alias(
                "city_names"
            ),
            hll_sketch_estimate(hll_union_agg("readings")).alias("grid_readings"),
        )
    )


def cluster_cities(
    cities: DataFrame, grid: DataFrame, radius_m: float = PRODUCTION_RADIUS_M
) -> DataFrame:
    """Group cities into connected components linked by shared grid points. `cluster_id` is the lowest city ID.

    A point's cities link only to its hub (the lowest city ID), so a point with `n` cities gives `n` edges, not `n**2`.
    """
    point_keys = ["lon", "lat"]
    city_points = join_city_readings(
        cities, grid.select(point_keys).distinct(), radius_m, is_reduced=True
    )
    city_points = checkpoint(city_points.select("city_id", *point_keys))
    hubs = city_points.groupBy(point_keys).agg(F.min("city_id").alias("hub"))
    edges = (
        skew_aware_join(city_points, hubs, point_keys)
        .select("city_id", "hub")
        .distinct()
    )

    # Attribute each point to its hub so that it is counted only once per cluster.
    point_counts = city_points.select("city_id", lit(0).alias("points")).union(
        hubs.select("hub", lit(1))
    )
    nodes = point_counts.groupBy("city_id").agg(F.sum("points").alias("points"))
    members = checkpoint(with_component(nodes, "city_id", edges))
    clusters = members.groupBy("component").agg(
        F.min("city_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.sum("points").alias("cluster_points"),
    )
    return skew_aware_join(members.drop("points"), clusters, ["component"]).drop(
        "component"
    )
