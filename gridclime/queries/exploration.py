"""Exploratory queries: lookups, filters, summary statistics and table shapes."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridclime.functions.values import nan_to_null
from gridclime.plans import explore
from gridclime.plans.climate import DEFAULT_MIN_POPULATION
from gridclime.products import GEOS, GRID_KEY
from gridclime.queries import sql_parts as sql
from gridclime.sources.tables import read_table

GRID_TABLES = ("geos_daily", "flux_daily", "radiation_hourly", "radiation_monthly")
SAMPLE_HOUR = datetime(2022, 12, 30, 15, tzinfo=UTC)

_WEATHER_NUMERIC_COLUMNS = ("lon", "lat", *GEOS.measures, "ps", "t2mdew")


def _read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union two lookups of the same city: by accented name, and by ASCII name and country."""
    cities = read_table(spark, data_dir, "cities").drop("iso2", "admin_name")
    by_name = explore.filter_by_values(cities, city="Quorabá")
    by_ascii_name = explore.filter_by_values(
        cities, city_ascii="Quoraba", country="Velmoria"
    )
    return by_name.select(lit("city").alias("lookup"), "*").union(
        by_ascii_name.select(lit("city_ascii"), "*")
    )


FILTER_EQUALS_SQL = f"""
    SELECT 'city' AS lookup, * EXCLUDE (iso2, admin_name) FROM {sql.CITIES} WHERE city = 'Quorabá'
    UNION ALL
    SELECT 'city_ascii', * EXCLUDE (iso2, admin_name) FROM {sql.CITIES}
    WHERE city_ascii = 'Quoraba' AND country = 'Velmoria'"""


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities with a population over 10,000."""
    large_cities = read_table(spark, data_dir, "cities").filter(
        explore.is_above("population", DEFAULT_MIN_POPULATION)
    )
    return nan_to_null(
        large_cities.select("id", "city", "country", "population", "lat", "lng")
    )


FILTER_THRESHOLD_SQL = f"SELECT id, city, country, population, lat, lng FROM {sql.CITIES} WHERE population > 10000"


def filter_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop night-time rows (zero `toa_sw_dni`) from the hourly cube. Rows with missing readings are kept."""
    return nan_to_null(
        read_table(spark, data_dir, "radiation_hourly").filter(
            explore.is_not_zero("toa_sw_dni")
        )
    )


FILTER_NONZERO_SQL = (
    f"SELECT * FROM {sql.HOURLY_ROWS} WHERE toa_sw_dni IS DISTINCT FROM 0"
)


def filtered_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and matching rows for `filter_nonzero` and `filter_threshold`."""
    nonzero_counts = explore.count_matching_rows(
        read_table(spark, data_dir, "radiation_hourly"),
        explore.is_not_zero("toa_sw_dni"),
    )
    city_counts = explore.count_matching_rows(
        read_table(spark, data_dir, "cities"),
        explore.is_above("population", DEFAULT_MIN_POPULATION),
    )
    return nonzero_counts.select(lit("nonzero_dni").alias("filter_name"), "*").union(
        city_counts.select(lit(f"population_over_{DEFAULT_MIN_POPULATION}"), "*")
    )


FILTERED_COUNT_SQL = f"""
    SELECT 'nonzero_dni' AS filter_name, count(*) AS total_rows,
           count(*) FILTER (toa_sw_dni IS DISTINCT FROM 0) AS kept_rows
    FROM {sql.HOURLY_ROWS}
    UNION ALL SELECT 'population_over_10000', count(*), count(*) FILTER (population > 10000) FROM {sql.CITIES}"""


def grid_point_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up photosynthetic radiation for a single grid point at `SAMPLE_HOUR`."""
    cube = read_table(spark, data_dir, "radiation_hourly").select(
        *GRID_KEY, "allsky_sfc_par_tot"
    )
    return explore.filter_by_values(cube, time=SAMPLE_HOUR, lon=0.5, lat=4.5)


GRID_POINT_SELECT_SQL = f"""
    SELECT lon, lat, time, allsky_sfc_par_tot FROM {sql.HOURLY_ROWS}
    WHERE time = '2022-12-30 15:00:00' AND lon = 0.5 AND lat = 4.5"""


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric column of the weather grid."""
    return explore.describe(read_table(spark, data_dir, "geos_daily"))


DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
               min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
               quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT {name} AS x FROM {sql.GEOS_ROWS})"""
    for name in _WEATHER_NUMERIC_COLUMNS
)


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly summary statistics for the weather measures, using approximate quartiles for speed."""
    return explore.describe_by_month(
        read_table(spark, data_dir, "geos_daily"), GEOS.measures
    )


def time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest timestamps of each grid table."""
    return explore.time_extent(_read_tables(spark, data_dir, *GRID_TABLES))


TIME_EXTENT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, min(time) AS first_time, max(time) AS last_time,
               count(DISTINCT time) AS distinct_times, count(*) AS row_count
        FROM {sql.cleaned_table(table)}""" for table in GRID_TABLES
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of every column in the grid and city tables."""
    return explore.profile_columns(
        _read_tables(spark, data_dir, *GRID_TABLES, "cities")
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, name AS column_name, cid::INTEGER AS position,
               CASE WHEN type LIKE '%INT%' THEN 'INTEGER' WHEN type IN ('FLOAT', 'DOUBLE') THEN 'FLOAT'
                    WHEN type LIKE 'TIMESTAMP%' THEN 'TIMESTAMP' WHEN type = 'BOOLEAN' THEN type ELSE 'STRING'
               END AS warehouse_type,
               non_null, (SELECT count(*) FROM {table}) AS row_count
        FROM (SELECT count(COLUMNS(*)) FROM {sql.cleaned_table(table)}) UNPIVOT (non_null FOR name IN (COLUMNS(*)))
        JOIN pragma_table_info('{table}') USING (name)"""
    for table in (*GRID_TABLES, "cities")
)


def grid_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values and lengths of each grid table's longitude, latitude and time axes."""
    return explore.list_grid_axes(_read_tables(spark, data_dir, *GRID_TABLES))


_AXIS_VALUES_SQL = " UNION ".join(
    f"""SELECT '{table}' AS table_name, unnest(['lon', 'lat', 'time']) AS axis, unnest([lon, lat, NULL]) AS coordinate,
               unnest([NULL, NULL, time]) AS instant
        FROM {sql.cleaned_table(table)}"""
    for table in GRID_TABLES
)
GRID_AXES_SQL = f"""
    SELECT table_name, axis,
           row_number() OVER (PARTITION BY table_name, axis ORDER BY coordinate, instant) - 1 AS position,
           count(*) OVER (PARTITION BY table_name, axis) AS axis_length, coordinate, instant
    FROM ({_AXIS_VALUES_SQL}) WHERE coordinate IS NOT NULL OR instant IS NOT NULL"""


def grid_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return photosynthetic radiation at `SAMPLE_HOUR` as a latitude-by-longitude matrix."""
    return explore.build_grid_matrix(
        read_table(spark, data_dir, "radiation_hourly"),
        "allsky_sfc_par_tot",
        SAMPLE_HOUR,
    )


GRID_MATRIX_SQL = f"""
    WITH points AS (
        SELECT lat, lon, max(allsky_sfc_par_tot)::DOUBLE AS value FROM {sql.HOURLY_ROWS}
        WHERE time = '2022-12-30 15:00:00' AND lon + lat IS NOT NULL GROUP BY 1, 2)
    SELECT lat, list(lon ORDER BY lon) AS lons, list(value ORDER BY lon) AS cells
    FROM (SELECT * FROM (SELECT DISTINCT lat FROM points), (SELECT DISTINCT lon FROM points))
    LEFT JOIN points USING (lat, lon) GROUP BY 1"""


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the weather grid, transposed."""
    return explore.transposed_head(
        read_table(spark, data_dir, "geos_daily"), ["time", "lat", "lon", "landed_at"]
    )


HEAD_SQL = f"""
    SELECT column_name, {", ".join(f"max(value) FILTER (place = {n + 1}) AS row_{n}" for n in range(5))}
    FROM (SELECT *, row_number() OVER (ORDER BY time, lat, lon, landed_at, {", ".join(_WEATHER_NUMERIC_COLUMNS)}) AS place
          FROM {sql.GEOS_ROWS} QUALIFY place <= 5 UNION ALL BY NAME SELECT 0 AS place)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_WEATHER_NUMERIC_COLUMNS)})) GROUP BY 1"""
