"""City model queries: full builds, test runs, end-to-end builds from source files and incremental refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from gridclime.plans import models
from gridclime.plans.backfill import run_full_pipeline
from gridclime.plans.cities import CITIES_TABLE, PRODUCTION_RADIUS_M
from gridclime.plans.revisions import refresh_city_model
from gridclime.products import FLUX, PRODUCTS
from gridclime.queries import sql_parts as sql
from gridclime.queries.parameters import split_at_morning_load
from gridclime.sources.tables import read_table, read_tables, table_path
from gridclime.storage.lake import Lake
from gridclime.storage.warehouse import Warehouse


def read_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather and solar readings within the production radius of each city."""
    cities, geos, flux = read_tables(
        spark, data_dir, "cities", "geos_daily", "flux_daily"
    )
    return models.join_climate_readings(cities, models.union_grids(geos, flux))


def _create_warehouse_from_dir(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with the city and grid tables in `data_dir` linked under their logical names."""
    warehouse = Warehouse.temporary(spark)
    warehouse.link(CITIES_TABLE, table_path(data_dir, "cities"))
    for product in PRODUCTS:
        warehouse.link(
            product.fact_table, table_path(data_dir, f"{product.name}_daily")
        )
    return warehouse


def _model_sql(pairs_sql: str, measures_sql: str) -> str:
    return f"""
        SELECT city_id, city_name, city_ascii, country, population, {sql.wrap_longitude("city_lon")} AS city_lon, city_lat,
               {sql.READING_KEY} AS geo_id, time, {measures_sql}, {sql.wrap_longitude("lon")} AS metric_lon, lat AS metric_lat
        FROM {pairs_sql}"""


def _monthly_sql(weather_sql: str, solar_sql: str) -> str:
    return f"""
        SELECT w.city_name, monthname(time) AS month_name, min(w.country) AS country,
               avg(t2m - 273.15) AS monthly_average_temperature,
               avg(ws2m) AS monthly_average_windspeed,
               avg(prectotcorr) AS monthly_average_precipitations,
               avg(allsky_sfc_lw_dwn) AS mothly_average_termal_irradiance_lw,
               avg(allsky_sfc_sw_dwn) AS mothly_average_termal_irradiance_sw
        FROM {weather_sql} w JOIN {solar_sql} s USING (city_id, time)
        GROUP BY 1, 2"""


def city_flux_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the solar time series for each city, using the production radius."""
    cities, flux = read_tables(spark, data_dir, "cities", "flux_daily")
    model = models.city_flux_model(
        cities, flux, join_radius=PRODUCTION_RADIUS_M, is_test_run=False
    )
    return models.store_city_model(Warehouse.temporary(spark), models.FLUX_MODEL, model)


CITY_FLUX_MODEL_SQL = _model_sql(sql.SOLAR_PAIRS, ", ".join(FLUX.measures))


def city_geos_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the weather time series for each city, using the production radius."""
    cities, geos = read_tables(spark, data_dir, "cities", "geos_daily")
    model = models.city_geos_model(
        cities, geos, join_radius=PRODUCTION_RADIUS_M, is_test_run=False
    )
    return models.store_city_model(Warehouse.temporary(spark), models.GEOS_MODEL, model)


CITY_GEOS_MODEL_SQL = _model_sql(
    sql.WEATHER_PAIRS,
    "t2m - 273.15 AS t2m_celcius, t10m - 273.15 AS t10m_celcius, ws2m, ws10m, prectotcorr",
)


def city_monthly_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store climate averages by city and calendar month, without materializing the two city models."""
    monthly_agg = models.city_monthly_agg(read_climate(spark, data_dir))
    return Warehouse.temporary(spark).rebuild(models.MONTHLY_MODEL, monthly_agg)


CITY_MONTHLY_AGG_SQL = _monthly_sql(sql.WEATHER_PAIRS, sql.SOLAR_PAIRS)


def city_year_month_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate climate by city ID, year and month, so same-named cities and different years are not merged."""
    return models.aggregate_city_year_month(read_climate(spark, data_dir))


CITY_YEAR_MONTH_AGG_SQL = f"""
    SELECT city_id, {sql.DT} AS dt, min(w.country) AS country, count(*) AS matches,
           count(DISTINCT time) AS matched_times, avg(t2m - 273.15) AS temperature, avg(ws2m) AS windspeed,
           avg(prectotcorr) AS precipitation, avg(allsky_sfc_lw_dwn) AS irradiance_lw,
           avg(allsky_sfc_sw_dwn) AS irradiance_sw
    FROM {sql.WEATHER_PAIRS} w JOIN {sql.SOLAR_PAIRS} s USING (city_id, time)
    GROUP BY 1, 2"""


def city_daily_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather and solar averages in one row per city and timestamp."""
    return models.aggregate_city_daily_climate(read_climate(spark, data_dir))


CITY_DAILY_CLIMATE_SQL = f"""
    SELECT city_id, time, coalesce(w.n, 0) AS weather_rows, coalesce(s.n, 0) AS solar_rows,
           t2m_celcius, ws2m, prectotcorr, allsky_sfc_lw_dwn, allsky_sfc_sw_dwn
    FROM (SELECT city_id, time, count(*) AS n, avg(t2m - 273.15) AS t2m_celcius, avg(ws2m) AS ws2m,
                 avg(prectotcorr) AS prectotcorr
          FROM {sql.WEATHER_PAIRS} GROUP BY 1, 2) w
    FULL JOIN (SELECT city_id, time, count(*) AS n, avg(allsky_sfc_lw_dwn) AS allsky_sfc_lw_dwn,
                      avg(allsky_sfc_sw_dwn) AS allsky_sfc_sw_dwn
               FROM {sql.SOLAR_PAIRS} GROUP BY 1, 2) s USING (city_id, time)
    WHERE time IS NOT NULL"""


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three models with production settings and return the key validation report."""
    return models.build_models(
        _create_warehouse_from_dir(spark, data_dir),
        join_radius=PRODUCTION_RADIUS_M,
        is_test_run=False,
    )


BUILD_MODELS_SQL = f"""
    WITH keys AS (
        SELECT 'city_flux_model' AS model, count(*) AS n FROM {sql.SOLAR_PAIRS} GROUP BY lon, lat, time
        UNION ALL SELECT 'city_geos_model', count(*) FROM {sql.WEATHER_PAIRS} GROUP BY lon, lat, time
        UNION ALL VALUES ('city_flux_model', 0), ('city_geos_model', 0))
    SELECT model, sum(n)::BIGINT AS model_rows, count(*) FILTER (n > 1) AS repeated_keys, 0::BIGINT AS null_keys,
           if(max(n) > 1, 'warn', 'pass') AS status
    FROM keys GROUP BY model
    UNION ALL SELECT 'city_monthly_agg', count(*), NULL, NULL, NULL FROM ({CITY_MONTHLY_AGG_SQL})"""


def build_models_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models with default parameters (100 cities, default radius) and return the monthly model."""
    warehouse = _create_warehouse_from_dir(spark, data_dir)
    models.build_models(warehouse)
    return warehouse.read(models.MONTHLY_MODEL)


BUILD_MODELS_TEST_RUN_SQL = _monthly_sql(
    sql.pairs(sql.GEOS_ROWS, 50_000, sql.TEST_RUN_CITIES),
    sql.pairs(sql.FLUX_ROWS, 50_000, sql.TEST_RUN_CITIES),
)


def source_to_monthly_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (downloads, lake, fact tables, city models) and return the monthly model."""
    warehouse = Warehouse.temporary(spark)
    warehouse.link(CITIES_TABLE, table_path(data_dir, "cities"))
    run_full_pipeline(
        read_table(spark, data_dir, "source_files"), Lake.temporary(spark), warehouse
    )
    return warehouse.read(models.MONTHLY_MODEL)


def refreshed_city_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather model as of the morning load, refresh it with later data, and summarise by city and month."""
    cities, geos = read_tables(spark, data_dir, "cities", "geos_daily")
    warehouse = Warehouse.temporary(spark)
    refresh_city_model(warehouse, cities, split_at_morning_load(geos)[0])
    refresh_id = refresh_city_model(warehouse, cities, geos)
    return (
        warehouse.read(models.GEOS_MODEL)
        .groupBy("city_id", "dt")
        .agg(
            count("*").alias("model_rows"),
            count_if(col("refresh") == refresh_id).alias("added_rows"),
            avg("t2m_celcius").alias("avg_t2m_celcius"),
        )
    )


REFRESHED_CITY_MODEL_SQL = f"""
    SELECT city_id, {sql.DT} AS dt, count(*) AS model_rows,
           count(*) FILTER (landed_at >= '2023-04-13 07:00:00') AS added_rows, avg(t2m - 273.15) AS avg_t2m_celcius
    FROM {sql.WEATHER_PAIRS} GROUP BY 1, 2"""
