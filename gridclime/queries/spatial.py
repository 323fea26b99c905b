"""Spatial queries: distance joins, nearest-neighbour searches and grid coverage of cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridclime.operators.lookup import first_match
from gridclime.operators.nearest import GREAT_CIRCLE, nearest_join
from gridclime.operators.radius import radius_join
from gridclime.plans import coverage
from gridclime.products import FLUX, GRID_KEY, PRODUCTS
from gridclime.queries import sql_parts as sql
from gridclime.sources.tables import read_deliveries, read_table, read_tables

_ALL_DISTANCES_SQL = f"""(
    SELECT query_id, point_id, zone, {sql.metres("q.lon", "q.lat", "z.lon", "z.lat")} AS metres
    FROM {sql.QUERY_POINTS} q, {sql.ZONE_POINTS} z)"""


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row of the monthly grid to its nearest city."""
    grid, cities = read_tables(spark, data_dir, "radiation_monthly", "cities")
    return coverage.join_nearest_cities(
        grid.select(*GRID_KEY, grid["allsky_sfc_par_tot"].cast("double")), cities
    )


NEAREST_CITIES_SQL = f"""
    WITH nearest AS (
        SELECT p.lon, p.lat, id AS city_id, city, country, lng, c.lat AS lat_right,
               (p.lon - lng) * (p.lon - lng) + (p.lat - c.lat) * (p.lat - c.lat) AS squared
        FROM (SELECT DISTINCT lon, lat FROM {sql.MONTHLY_ROWS}) p, {sql.CITIES} c
        QUALIFY squared = min(squared) OVER (PARTITION BY p.lon, p.lat))
    SELECT lon, lat AS lat_left, time, allsky_sfc_par_tot::DOUBLE AS allsky_sfc_par_tot,
           city_id, city, country, lng, lat_right, sqrt(squared) AS dist
    FROM {sql.MONTHLY_ROWS} JOIN nearest USING (lon, lat)"""


def count_nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct cities that are nearest to at least one monthly grid point."""
    return coverage.count_nearest_cities(
        *read_tables(spark, data_dir, "radiation_monthly", "cities")
    )


COUNT_NEAREST_CITIES_SQL = f"""
    SELECT count(DISTINCT [city]) AS city_names, count(DISTINCT city_id) AS city_ids FROM ({NEAREST_CITIES_SQL})"""


def closest_point_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each query point the zone of its nearest zone point, breaking ties by lowest `point_id`."""
    query_points, zone_points = read_tables(
        spark, data_dir, "query_points", "zone_points"
    )
    nearest = nearest_join(
        query_points,
        zone_points,
        how="left",
        tie_break=("point_id",),
        distance_col="dist",
    )
    return nearest.selectExpr(
        "query_id",
        "point_id AS closest_id",
        "lon_right AS closest_lon",
        "lat_right AS closest_lat",
        "zone",
        "dist",
    )


CLOSEST_POINT_ZONE_SQL = f"""
    WITH closest AS (
        SELECT query_id, min(((q.lon - z.lon) * (q.lon - z.lon) + (q.lat - z.lat) * (q.lat - z.lat), point_id)) AS best
        FROM {sql.QUERY_POINTS} q, {sql.ZONE_POINTS} z
        WHERE q.lon + q.lat IS NOT NULL AND z.lon + z.lat IS NOT NULL GROUP BY 1)
    SELECT query_id, point_id AS closest_id, z.lon AS closest_lon, z.lat AS closest_lat, zone, sqrt(best[1]) AS dist
    FROM query_points LEFT JOIN closest USING (query_id) LEFT JOIN zone_points z ON point_id = best[2]"""


def zones_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each query point to all zone points within 100 m."""
    query_points, zone_points = read_tables(
        spark, data_dir, "query_points", "zone_points"
    )
    zone_points = zone_points.withColumnsRenamed({"lon": "zone_lon", "lat": "zone_lat"})
    pairs = radius_join(
        query_points,
        zone_points,
        100,
        ("lon", "lat"),
        ("zone_lon", "zone_lat"),
        "distance_m",
    )
    return pairs.select("query_id", "point_id", "zone", "distance_m")


ZONES_WITHIN_RADIUS_SQL = f"SELECT * RENAME (metres AS distance_m) FROM {_ALL_DISTANCES_SQL} WHERE metres <= 100"


def nearest_zones_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each query point to its nearest zone points within 1 km, keeping ties. Unmatched points get nulls."""
    query_points, zone_points = read_tables(
        spark, data_dir, "query_points", "zone_points"
    )
    nearest = nearest_join(
        query_points,
        zone_points,
        metric=GREAT_CIRCLE,
        how="left",
        max_distance=1_000,
        tolerance=1e-6,
        distance_col="dist",
    )
    return nearest.select("query_id", "point_id", "zone", "dist")


NEAREST_ZONES_WITHIN_SQL = f"""
    SELECT query_id, point_id, zone, metres AS dist
    FROM query_points LEFT JOIN (
        SELECT * FROM {_ALL_DISTANCES_SQL} WHERE metres <= 1000
        QUALIFY metres <= min(metres) OVER (PARTITION BY query_id) + 1e-6) USING (query_id)"""


def nearest_grid_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's nearest solar grid point and that point's mean irradiance."""
    return coverage.join_nearest_grid_points(
        *read_tables(spark, data_dir, "cities", "flux_daily"), FLUX.lead_measure
    )


NEAREST_GRID_POINT_SQL = f"""
    WITH tied AS (
        SELECT id AS city_id, p.lon, p.lat, {sql.metres("c.lng", "c.lat", "p.lon", "p.lat")} AS distance_m, irradiance
        FROM (SELECT DISTINCT id, lng, lat FROM {sql.CITIES}) c,
             (SELECT lon, lat, avg(allsky_sfc_sw_dwn) AS irradiance FROM {sql.FLUX_ROWS} GROUP BY 1, 2) p
        QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY id) + 0.001)
    SELECT * RENAME (irradiance AS allsky_sfc_sw_dwn) FROM tied
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY lat, lon) = 1"""


def first_match_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each query point's zone by exact coordinates, taking the match with the lowest `point_id`."""
    query_points, zone_points = read_tables(
        spark, data_dir, "query_points", "zone_points"
    )
    return first_match(
        query_points, zone_points, ["lat", "lon"], "point_id", ["zone"]
    ).drop("lat", "lon")


FIRST_MATCH_LOOKUP_SQL = f"""
    SELECT query_id, count(point_id) AS matches, min(point_id) AS point_id, first(zone ORDER BY point_id) AS zone
    FROM {sql.QUERY_POINTS} LEFT JOIN {sql.ZONE_POINTS} USING (lat, lon) GROUP BY 1"""


def city_coverage_by_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's grid points within the default and production radii of each city."""
    grids = {product: read_deliveries(spark, data_dir, product) for product in PRODUCTS}
    return coverage.compute_coverage_by_radius(
        read_table(spark, data_dir, "cities"), grids
    )


CITY_COVERAGE_BY_RADIUS_SQL = f"""
    SELECT id AS city_id, country,
           count(*) FILTER (is_flux AND metres <= 50000) AS flux_50km,
           count(*) FILTER (is_flux AND metres <= 70000) AS flux_70km,
           count(*) FILTER (NOT is_flux AND metres <= 50000) AS geos_50km,
           count(*) FILTER (NOT is_flux AND metres <= 70000) AS geos_70km,
           flux_70km > 0 AND geos_70km > 0 AS covered
    FROM (SELECT id, country, is_flux, {sql.metres("c.lng", "c.lat", "p.lon", "p.lat")} AS metres
          FROM (SELECT DISTINCT id, country, lng, lat FROM {sql.CITIES}) c
          LEFT JOIN (SELECT true AS is_flux, lon, lat FROM {sql.FLUX_ROWS}
                     UNION SELECT false, lon, lat FROM {sql.GEOS_ROWS}) p ON true)
    GROUP BY 1, 2"""


def city_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into connected components linked by shared weather grid points."""
    return coverage.cluster_cities(
        *read_tables(spark, data_dir, "cities", "geos_daily")
    )


CITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE paired AS MATERIALIZED (SELECT DISTINCT city_id, lon, lat FROM {sql.WEATHER_PAIRS}),
    links AS MATERIALIZED (SELECT DISTINCT a.city_id AS a, b.city_id AS b FROM paired a JOIN paired b USING (lon, lat)),
    reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
    SELECT a AS city_id, min(b) AS cluster_id, count(DISTINCT b) AS cluster_size,
           count(DISTINCT (lon, lat)) AS cluster_points
    FROM reach JOIN paired ON b = paired.city_id GROUP BY 1"""


def model_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of city names and grid readings in the weather model, by country and month."""
    return coverage.estimate_model_cardinalities(
        *read_tables(spark, data_dir, "cities", "geos_daily")
    )
