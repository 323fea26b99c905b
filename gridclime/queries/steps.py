"""Individual pipeline steps, each run over a full table so that one stage can be inspected in isolation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
)

from gridclime.functions import dates, geo
from gridclime.functions.text import reading_key
from gridclime.functions.values import nan_to_null
from gridclime.operators.evaluation import ensure_parallelism
from gridclime.operators.nearest import nearest_join
from gridclime.operators.ordering import with_ordinal
from gridclime.operators.totals import mean_from_totals
from gridclime.plans import cities, export, load, models
from gridclime.products import FLUX, GEOS, GRID_KEY, PRODUCTS, Product
from gridclime.queries import sql_parts as sql
from gridclime.queries.loading import LOAD_CITIES_SQL
from gridclime.queries.models import read_climate
from gridclime.queries.parameters import HISTORY, split_at_morning_load
from gridclime.sources import city_csv, manifest
from gridclime.sources.tables import (
    read_deliveries,
    read_table,
    read_tables,
    table_path,
)
from gridclime.storage.lake import FlatLake, Lake
from gridclime.storage.warehouse import Warehouse


def _read_query_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, data_dir, "query_points"))


def _read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_to_null(read_deliveries(spark, data_dir, GEOS))


def _count_rows_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


# Storage


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the city CSV lines into typed columns, with the rejection reason for each invalid line."""
    return city_csv.parse_lines(read_table(spark, data_dir, "city_csv_lines")).drop(
        "line"
    )


def lake_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the solar deliveries to a lake and count its rows per day."""
    lake = Lake.temporary(spark)
    lake.write_by_time(FLUX, read_deliveries(spark, data_dir, FLUX))
    return _count_rows_by(lake.read(FLUX), "file_date")


LAKE_WRITE_SQL = f"""
    SELECT time::DATE AS file_date, count(*) AS row_count FROM {sql.FLUX_ROWS} WHERE time IS NOT NULL GROUP BY 1"""


def create_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the fact tables, load the weather table, and count its rows per partition."""
    warehouse = Warehouse.temporary(spark)
    load.initialize_tables(warehouse)
    load.append_facts(warehouse, GEOS, read_deliveries(spark, data_dir, GEOS))
    return _count_rows_by(warehouse.read(GEOS.fact_table), "dt")


CREATE_PARTITIONED_TABLE_SQL = (
    f"SELECT {sql.DT} AS dt, count(*) AS row_count FROM {sql.GEOS_ROWS} GROUP BY 1"
)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the solar deliveries in two loads and count rows per month. Overlapping days are not deduplicated."""
    warehouse = Warehouse.temporary(spark)
    for deliveries_df in split_at_morning_load(read_deliveries(spark, data_dir, FLUX)):
        load.append_facts(warehouse, FLUX, deliveries_df)
    return _count_rows_by(warehouse.read(FLUX.fact_table), "dt")


TABLE_APPEND_SQL = (
    f"SELECT {sql.DT} AS dt, count(*) AS row_count FROM {sql.FLUX_ROWS} GROUP BY 1"
)


def load_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both products in one run and count the fact rows per product and month."""
    warehouse = Warehouse.temporary(spark)
    load.load_range(
        FlatLake(spark, table_path(data_dir, "{product}_daily")), warehouse, *HISTORY
    )

    def count_rows_by_month(product: Product) -> DataFrame:
        return _count_rows_by(
            warehouse.read(product.fact_table), lit(product.name).alias("product"), "dt"
        )

    return reduce(DataFrame.union, map(count_rows_by_month, PRODUCTS))


LOAD_FROM_LAKE_SQL = " UNION ALL ".join(
    f"""SELECT '{product.name}' AS product, dt, count(*) AS row_count FROM ({sql.select_fact_rows(product)})
        WHERE time::DATE BETWEEN '{HISTORY[0]}' AND '{HISTORY[1]}' GROUP BY dt"""
    for product in PRODUCTS
)


def materialize_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the solar model for all cities at the default radius and count its rows per city."""
    model_df = models.city_flux_model(
        *read_tables(spark, data_dir, "cities", "flux_daily"), is_test_run=False
    )
    return _count_rows_by(
        models.store_city_model(
            Warehouse.temporary(spark), models.FLUX_MODEL, model_df
        ),
        "city_id",
    )


MATERIALIZE_MODEL_SQL = f"SELECT city_id, count(*) AS row_count FROM {sql.pairs(sql.FLUX_ROWS, 50_000)} GROUP BY 1"


# Projections


def select_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather deliveries without the lake-only variables."""
    return load.fact_rows(GEOS, read_deliveries(spark, data_dir, GEOS)).drop("dt")


SELECT_MEASURES_SQL = f"SELECT * EXCLUDE (dt) FROM ({sql.select_fact_rows(GEOS)})"


def city_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the valid city export rows to the columns used by the models."""
    return cities.select_city_attributes(
        csv_scan(spark, data_dir).filter(isnull("problem"))
    )


CITY_PROJECTION_SQL = f"""
    SELECT id AS city_id, city AS city_name, city_ascii, country, population, lng AS city_lon, lat AS city_lat
    FROM ({LOAD_CITIES_SQL})"""


def limited_city_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather model rows per city in a test run, which is limited to the 100 lowest city IDs."""
    return _count_rows_by(
        models.city_geos_model(*read_tables(spark, data_dir, "cities", "geos_daily")),
        "city_id",
    )


TRIAL_MODEL_SQL = f"""
    SELECT city_id, count(*) AS row_count FROM {sql.pairs(sql.GEOS_ROWS, 50_000, sql.TEST_RUN_CITIES)} GROUP BY 1"""


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each weather row a zero-based row number, ordered by time, latitude and longitude."""
    return with_ordinal(
        _read_weather(spark, data_dir).select(*GRID_KEY),
        ["time", "lat", "lon"],
        "geo_id",
    )


ROW_ORDINAL_SQL = f"""
    SELECT lon, lat, time, row_number() OVER (ORDER BY time NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) - 1 AS geo_id
    FROM {sql.GEOS_ROWS}"""


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the monthly cube's columns to SQL warehouse types."""
    return export.conform_types(
        nan_to_null(read_table(spark, data_dir, "radiation_monthly"))
    )


CONFORM_TYPES_SQL = f"""
    SELECT * REPLACE (allsky_sfc_par_tot::DOUBLE AS allsky_sfc_par_tot, airmass::DOUBLE AS airmass,
                      toa_sw_dni::DOUBLE AS toa_sw_dni, clrsky_days::BIGINT AS clrsky_days)
    FROM {sql.MONTHLY_ROWS}"""


def cast_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the hourly cube's `clrsky_days` column to string."""
    cube_df = nan_to_null(read_table(spark, data_dir, "radiation_hourly"))
    return export.conform_types(
        cube_df.select(*GRID_KEY, "clrsky_days"), as_text=["clrsky_days"]
    )


CAST_TO_STRING_SQL = (
    f"SELECT lon, lat, time, clrsky_days::VARCHAR AS clrsky_days FROM {sql.HOURLY_ROWS}"
)


def kelvin_to_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert both weather temperature columns from Kelvin to Celsius."""
    return models.add_celsius_columns(_read_weather(spark, data_dir)).select(
        *GRID_KEY, "t2m_celcius", "t10m_celcius"
    )


KELVIN_TO_CELSIUS_SQL = f"""
    SELECT lon, lat, time, t2m - 273.15 AS t2m_celcius, t10m - 273.15 AS t10m_celcius FROM {sql.GEOS_ROWS}"""


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surrogate key that the models assign to each weather row."""
    return ensure_parallelism(
        _read_weather(spark, data_dir).select(*GRID_KEY), *GRID_KEY
    ).withColumn("geo_id", reading_key())


SURROGATE_KEY_SQL = (
    f"SELECT lon, lat, time, {sql.READING_KEY} AS geo_id FROM {sql.GEOS_ROWS}"
)


# Joins and aggregates


def city_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match counts and means for the join of the two city models on city and time."""
    totals = models.aggregate_climate_totals(read_climate(spark, data_dir), ["country"])
    return models.compute_matched_means(totals, ["city_id", "time"]).drop(
        "country", "matched_times"
    )


CITY_TIME_JOIN_SQL = f"""
    SELECT city_id, time, count(*) AS matches, avg(t2m - 273.15) AS t2m_celcius, avg(ws2m) AS ws2m,
           avg(prectotcorr) AS prectotcorr, avg(allsky_sfc_lw_dwn) AS allsky_sfc_lw_dwn,
           avg(allsky_sfc_sw_dwn) AS allsky_sfc_sw_dwn
    FROM {sql.WEATHER_PAIRS} JOIN {sql.SOLAR_PAIRS} USING (city_id, time) GROUP BY 1, 2"""


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the weather measures per city name and calendar month, regardless of solar grid coverage."""
    cities_df, geos_df = read_tables(spark, data_dir, "cities", "geos_daily")
    weather_df = (
        models.add_celsius_columns(geos_df)
        .filter(isnotnull("time"))
        .withColumn("month_name", dates.month_name())
    )
    measures = list(models.MONTHLY_WEATHER)
    totals = cities.aggregate_city_totals(
        cities_df, weather_df, ["city_name"], ["month_name"], measures
    )
    return totals.select(
        "city_name",
        "month_name",
        *(mean_from_totals(measure).alias(measure) for measure in measures),
    )


MONTHLY_AVERAGE_SQL = f"""
    SELECT city_name, monthname(time) AS month_name, avg(t2m - 273.15) AS t2m_celcius, avg(ws2m) AS ws2m,
           avg(prectotcorr) AS prectotcorr
    FROM {sql.WEATHER_PAIRS} WHERE time IS NOT NULL GROUP BY 1, 2"""


def city_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a representative country and the distinct city and country counts for each exported city name."""
    return (
        city_projection(spark, data_dir)
        .groupBy("city_name")
        .agg(
            F.min("country").alias("country"),
            count_distinct("city_id").alias("cities"),
            count_distinct("country").alias("countries"),
        )
    )


NAMESAKES_SQL = f"""
    SELECT city AS city_name, min(country) AS country, count(DISTINCT id) AS cities,
           count(DISTINCT country) AS countries
    FROM ({LOAD_CITIES_SQL}) GROUP BY 1"""


def closest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each city to its nearest monthly grid point in planar degrees; null if it lacks coordinates."""
    cities_df, cube_df = read_tables(spark, data_dir, "cities", "radiation_monthly")
    cities_df = cities.select_city_attributes(cities_df).select(
        "city_id", "city_lon", "city_lat"
    )
    nearest_df = nearest_join(
        cities_df,
        cube_df.select("lon", "lat"),
        cities.CITY_COORDS,
        how="left",
        tie_break=("lat", "lon"),
    )
    return nearest_df.select("city_id", "lon", "lat")


CLOSEST_POINT_SQL = f"""
    SELECT id AS city_id, best[3] AS lon, best[2] AS lat
    FROM cities LEFT JOIN (
        SELECT id, min(((lng - p.lon) * (lng - p.lon) + (c.lat - p.lat) * (c.lat - p.lat), p.lat, p.lon)) AS best
        FROM {sql.CITIES} c, (SELECT DISTINCT lon, lat FROM {sql.MONTHLY_ROWS}) p
        WHERE lng + c.lat + p.lon + p.lat IS NOT NULL GROUP BY 1) USING (id)"""


# Geometry


def geo_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query point with its longitude wrapped, or null if its coordinates are invalid."""
    points_df = _read_query_points(spark, data_dir).withColumn(
        "point", geo.geo_point("lon", "lat")
    )
    return points_df.select("query_id", "point.*")


GEO_POINT_SQL = f"""
    SELECT query_id, if(is_valid, {sql.wrap_longitude("lon")}, NULL) AS lon, if(is_valid, lat, NULL) AS lat
    FROM (SELECT *, abs(lat) <= 90 AND isfinite(lon) AS is_valid FROM {sql.QUERY_POINTS})"""


def _select_point_column(
    spark: SparkSession, data_dir: str, name: str, value: Column
) -> DataFrame:
    return _read_query_points(spark, data_dir).select("query_id", value.alias(name))


def point_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each query point as well-known text (WKT)."""
    return _select_point_column(spark, data_dir, "coords", geo.point_wkt("lon", "lat"))


POINT_WKT_SQL = f"""
    SELECT query_id, 'POINT (' || {sql.format_decimal("lon")} || ' ' || {sql.format_decimal("lat")} || ')' AS coords
    FROM {sql.QUERY_POINTS}"""


def point_wkb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each query point as hex-encoded well-known binary (WKB)."""
    return _select_point_column(
        spark, data_dir, "coords", F.hex(geo.point_wkb(geo.geo_point("lon", "lat")))
    )


POINT_WKB_SQL = (
    f"SELECT query_id, {sql.point_wkb('lon', 'lat')} AS coords FROM {sql.QUERY_POINTS}"
)


def point_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each query point as GeoJSON."""
    return _select_point_column(
        spark, data_dir, "coords", geo.point_geojson(geo.geo_point("lon", "lat"))
    )


POINT_GEOJSON_SQL = f"SELECT query_id, {sql.point_geojson('lon', 'lat')} AS coords FROM {sql.QUERY_POINTS}"


def _point_and_cell_centre() -> tuple[Column, Column]:
    return struct("lon", "lat"), struct(
        *((floor(axis) + 0.5).alias(axis) for axis in ("lon", "lat"))
    )


_WITH_CELL_CENTRE = (
    f"(SELECT *, floor(lon) + 0.5 AS x, floor(lat) + 0.5 AS y FROM {sql.QUERY_POINTS})"
)


def within_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each query point is within the default radius of the centre of its solar grid cell."""
    is_within_radius = geo.within_distance(
        *_point_and_cell_centre(), cities.DEFAULT_RADIUS_M
    )
    return _select_point_column(spark, data_dir, "is_reached", is_within_radius)


WITHIN_DISTANCE_SQL = f"""
    SELECT query_id, {sql.metres("lon", "lat", "x", "y")} <= 50000 AS is_reached FROM {_WITH_CELL_CENTRE}"""


def planar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planar distance in degrees from each query point to the centre of its solar grid cell."""
    return _select_point_column(
        spark, data_dir, "degrees", geo.planar_distance(*_point_and_cell_centre())
    )


PLANAR_DISTANCE_SQL = f"SELECT query_id, sqrt(pow(lon - x, 2) + pow(lat - y, 2)) AS degrees FROM {_WITH_CELL_CENTRE}"


# Dates


def month_trunc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month partition of each weather row."""
    return _read_weather(spark, data_dir).select(
        *GRID_KEY, dates.month_start().alias("dt")
    )


MONTH_TRUNC_SQL = f"SELECT lon, lat, time, {sql.DT} AS dt FROM {sql.GEOS_ROWS}"


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather rows per month name."""
    return _count_rows_by(
        _read_weather(spark, data_dir), dates.month_name().alias("month_name")
    )


MONTH_NAME_SQL = f"SELECT monthname(time) AS month_name, count(*) AS row_count FROM {sql.GEOS_ROWS} GROUP BY 1"


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather rows per lake partition (year, month and day)."""
    partition_columns = dates.date_parts("time")
    return _count_rows_by(
        _read_weather(spark, data_dir).withColumns(partition_columns),
        *partition_columns,
    )


DATE_PARTS_SQL = f"""
    SELECT year(time)::INTEGER AS year, month(time)::INTEGER AS month, day(time)::INTEGER AS day, count(*) AS row_count
    FROM {sql.GEOS_ROWS} GROUP BY 1, 2, 3"""


def parse_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first and last day of each run request. Invalid dates become null."""
    requests_df = read_table(spark, data_dir, "run_requests")
    return manifest.resolve_requests(requests_df).select(
        "run_id", "first_day", "last_day"
    )


PARSE_RUN_DATE_SQL = f"SELECT * FROM {sql.REQUESTED_RANGES}"


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the run requests that cover each day."""
    days_df = manifest.explode_requested_days(
        read_table(spark, data_dir, "run_requests")
    )
    return days_df.groupBy("file_date").agg(count("*").alias("requests"))


DATE_RANGE_SQL = (
    f"SELECT file_date, count(*) AS requests FROM {sql.REQUESTED_DAYS} GROUP BY 1"
)
