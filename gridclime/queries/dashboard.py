"""Queries for the dashboard's predefined views."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridclime.periods import Day, start_of_day
from gridclime.plans import dashboard, grids, models
from gridclime.plans.cities import join_city_readings, join_city_totals
from gridclime.products import FLUX, GEOS, GRID_KEY, Product
from gridclime.queries import sql_parts as sql
from gridclime.queries.models import CITY_MONTHLY_AGG_SQL, read_climate
from gridclime.queries.parameters import REPORTING_PERIOD, RUN_DAY
from gridclime.session import run_concurrently
from gridclime.sources.tables import read_deliveries, read_table, read_tables

HOME_COUNTRY = "Velmoria"
WATCHED_CITIES = ("Ondrávik", "Halumbe")
PIVOT_COLUMNS = {
    "Quorabá": "quoraba",
    "Tessiné": "tessine",
    "Ondrávik": "ondravik",
    "Halumbe": "halumbe",
    "Ysolm": "ysolm",
}
RANKED_MEASURES = {
    "precipitation": "monthly_average_precipitations",
    "temperature": "monthly_average_temperature",
    "radiation": "mothly_average_termal_irradiance_sw",
}
WORLD_MAP_MEASURES = {
    GEOS: ("t2m", "ws2m", "prectotcorr", "rh2m"),
    FLUX: ("allsky_sfc_lw_dwn", "allsky_sfc_sw_dwn"),
}


def _read_weather_totals(
    spark: SparkSession,
    data_dir: str,
    countries: Collection[str] = (),
    names: Collection[str] = (),
    day: Day | None = None,
) -> DataFrame:
    cities, geos = read_tables(spark, data_dir, "cities", "geos_daily")
    cities = dashboard.filter_by_location(cities, countries, names)
    geos = dashboard.filter_by_date_range(geos, day, day)
    return join_city_totals(
        cities, models.add_celsius_columns(geos), models.WEATHER_MEASURES
    )


def region_time_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the solar readings for `HOME_COUNTRY` and `WATCHED_CITIES` within the reporting period."""
    cities, flux = read_tables(spark, data_dir, "cities", "flux_daily")
    cities = dashboard.filter_by_location(cities, [HOME_COUNTRY], WATCHED_CITIES)
    city_readings = join_city_readings(
        cities, dashboard.filter_by_date_range(flux, *REPORTING_PERIOD)
    )
    return city_readings.select(
        "city_id", "city_name", "country", *GRID_KEY, *models.MONTHLY_SOLAR
    )


REGION_TIME_FILTER_SQL = f"""
    SELECT city_id, city_name, country, lon, lat, time, allsky_sfc_lw_dwn, allsky_sfc_sw_dwn FROM {sql.SOLAR_PAIRS}
    WHERE (country = '{HOME_COUNTRY}' OR city_name IN {WATCHED_CITIES})
      AND time::DATE BETWEEN '{REPORTING_PERIOD[0]}' AND '{REPORTING_PERIOD[1]}'"""


def city_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the weather measures by city name and timestamp."""
    return dashboard.build_city_time_series(
        _read_weather_totals(spark, data_dir), models.WEATHER_MEASURES
    )


CITY_TIME_SERIES_SQL = f"""
    SELECT city_name, time, count(*) AS readings, avg(t2m - 273.15) AS t2m_celcius, avg(t10m - 273.15) AS t10m_celcius,
           avg(ws2m) AS ws2m, avg(ws10m) AS ws10m, avg(prectotcorr) AS prectotcorr
    FROM {sql.WEATHER_PAIRS} WHERE time IS NOT NULL GROUP BY 1, 2"""


def region_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the irradiance readings near cities by country and timestamp."""
    solar_totals = join_city_totals(
        *read_tables(spark, data_dir, "cities", "flux_daily"), FLUX.measures
    )
    return dashboard.build_country_time_series(solar_totals, FLUX.measures)


REGION_TIME_SERIES_SQL = f"""
    SELECT country, time, count(DISTINCT city_id) AS city_count, count(*) AS readings,
           {", ".join(f"avg({measure}) AS {measure}" for measure in FLUX.measures)}
    FROM {sql.SOLAR_PAIRS} WHERE time IS NOT NULL GROUP BY 1, 2"""


def top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top three calendar months for each of precipitation, temperature and radiation."""
    return dashboard.rank_top_months(
        models.city_monthly_agg(read_climate(spark, data_dir)), RANKED_MEASURES
    )


TOP_MONTHS_SQL = f"""
    SELECT city_name, measure,
           row_number() OVER (PARTITION BY city_name, measure ORDER BY round(value, 6) DESC, month_name)::INTEGER
               AS position,
           month_name, value
    FROM ({CITY_MONTHLY_AGG_SQL})
    UNPIVOT (value FOR measure IN ({", ".join(f"{column} AS {label}" for label, column in RANKED_MEASURES.items())}))
    QUALIFY position <= 3"""


def city_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean temperature to one row per timestamp and one column per city in `PIVOT_COLUMNS`."""
    return dashboard.pivot_by_city(
        _read_weather_totals(spark, data_dir, names=PIVOT_COLUMNS),
        "t2m_celcius",
        PIVOT_COLUMNS,
    )


CITY_PIVOT_SQL = f"""
    SELECT time,
           {", ".join(f"avg(t2m - 273.15) FILTER (city_name = '{c}') AS {name}" for c, name in PIVOT_COLUMNS.items())}
    FROM {sql.WEATHER_PAIRS} WHERE time IS NOT NULL AND city_name IN {tuple(PIVOT_COLUMNS)} GROUP BY 1"""


def map_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather for each city in `HOME_COUNTRY` on `RUN_DAY`."""
    weather = _read_weather_totals(spark, data_dir, [HOME_COUNTRY], day=RUN_DAY)
    return dashboard.build_map_snapshot(
        weather, HOME_COUNTRY, start_of_day(RUN_DAY), list(models.MONTHLY_WEATHER)
    )


MAP_SNAPSHOT_SQL = f"""
    SELECT city_id, city_name, city_lon AS lng, city_lat AS lat, count(*) AS readings,
           avg(t2m - 273.15) AS t2m_celcius, avg(ws2m) AS ws2m, avg(prectotcorr) AS prectotcorr
    FROM {sql.WEATHER_PAIRS} WHERE country = '{HOME_COUNTRY}' AND time = '{RUN_DAY}' GROUP BY 1, 2, 3, 4"""


def latest_world_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full grid of each product at that product's latest timestamp."""

    def read_latest(product: Product) -> DataFrame:
        snapshot = grids.get_latest_snapshot(
            read_deliveries(spark, data_dir, product), WORLD_MAP_MEASURES[product]
        )
        return snapshot.select(lit(product.name).alias("product"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(read_latest, product) for product in WORLD_MAP_MEASURES)
        ),
    )


LATEST_WORLD_MAP_SQL = " UNION ALL ".join(
    f"""SELECT '{product.name}' AS product, lon, lat, measure, time, avg(value) AS value
        FROM (SELECT * FROM {sql.cleaned_table(f"{product.name}_daily")} WHERE lon + lat IS NOT NULL
              QUALIFY time = max(time) OVER ())
        UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(measures)})) GROUP BY ALL"""
    for product, measures in WORLD_MAP_MEASURES.items()
)


def map_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly weather maps at cell sizes of 2, 10 and 30 degrees."""
    return grids.build_zoom_levels(read_table(spark, data_dir, "geos_daily"))


MAP_ZOOM_LEVELS_SQL = f"""
    SELECT cell_size, {sql.DT} AS dt, (floor(lon / cell_size) * cell_size)::INTEGER AS cell_lon,
           (floor(lat / cell_size) * cell_size)::INTEGER AS cell_lat, count(*) AS readings,
           avg(t2m) - 273.15 AS t2m_celcius, avg(prectotcorr) AS prectotcorr
    FROM (SELECT *, unnest([2, 10, 30]) AS cell_size FROM {sql.GEOS_ROWS})
    WHERE time IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90 GROUP BY 1, 2, 3, 4"""
