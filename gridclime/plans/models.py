"""Build the city models: solar time series, weather time series, and climate by calendar month.

The spellings `celcius`, `mothly` and `termal` are part of the published schema that dashboards depend on.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, when

from gridclime.functions.dates import month_name, month_start
from gridclime.functions.geo import wrap_longitude
from gridclime.functions.values import all_not_null, kelvin_to_celsius
from gridclime.operators.totals import (
    to_totals,
    mean_from_totals,
    agg_mean_from_totals,
    rollup_aggregates,
    agg_weighted_totals,
)
from gridclime.plans.cities import (
    CITIES_TABLE,
    DEFAULT_RADIUS_M,
    PRODUCTION_RADIUS_M,
    join_city_readings_with_geo_id,
    join_city_totals,
)
from gridclime.plans.quality import check_key
from gridclime.products import FLUX, GEOS, GRID_KEY
from gridclime.session import run_concurrently, create_local_df
from gridclime.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

FLUX_MODEL = "city_flux_model"
GEOS_MODEL = "city_geos_model"
MONTHLY_MODEL = "city_monthly_agg"

# The number of city rows in a test run.
TEST_RUN_CITIES = 100

# The measures of the weather model.
WEATHER_MEASURES = ("t2m_celcius", "t10m_celcius", "ws2m", "ws10m", "prectotcorr")

# Climate measures, mapped to their column names in the monthly model.
MONTHLY_WEATHER = {
    "t2m_celcius": "monthly_average_temperature",
    "ws2m": "monthly_average_windspeed",
    "prectotcorr": "monthly_average_precipitations",
}
MONTHLY_SOLAR = {
    "allsky_sfc_lw_dwn": "mothly_average_termal_irradiance_lw",
    "allsky_sfc_sw_dwn": "mothly_average_termal_irradiance_sw",
}
CLIMATE_MEASURES = (*MONTHLY_WEATHER, *MONTHLY_SOLAR)


def add_celsius_columns(geos: DataFrame) -> DataFrame:
    """Add Celsius versions of the weather grid's two temperature columns."""
    return geos.withColumns(
        {
            "t2m_celcius": kelvin_to_celsius("t2m"),
            "t10m_celcius": kelvin_to_celsius("t10m"),
        }
    )


def _select_test_run_cities(cities: DataFrame) -> DataFrame:
    """Select the cities with the lowest ids for a test run, so that both models use the same subset."""
    return cities.orderBy(asc_nulls_last("id")).limit(TEST_RUN_CITIES)


def city_flux_model(
    cities: DataFrame,
    flux: DataFrame,
    join_radius: float = DEFAULT_RADIUS_M,
    is_test_run: bool = True,
) -> DataFrame:
    """Join each city to all solar readings within `join_radius` metres. Test runs use the 100 lowest city ids."""
    return _build_city_model(cities, flux, FLUX.measures, join_radius, is_test_run)


def city_geos_model(
    cities: DataFrame,
    geos: DataFrame,
    join_radius: float = DEFAULT_RADIUS_M,
    is_test_run: bool = True,
    extra_measures: Sequence[str] = (),
) -> DataFrame:
    """Like `city_flux_model`, but for weather, in Celsius. Use `extra_measures` to add humidity or degree days."""
    return _build_city_model(
        cities,
        add_celsius_columns(geos),
        [*WEATHER_MEASURES, *extra_measures],
        join_radius,
        is_test_run,
    )


def _build_city_model(
    cities: DataFrame,
    grid: DataFrame,
    measures: Sequence[str],
    join_radius: float,
    is_test_run: bool,
) -> DataFrame:
    if is_test_run:
        cities = _select_test_run_cities(cities)
    return join_city_readings_with_geo_id(
        cities, grid.select(*GRID_KEY, *measures), join_radius
    ).select(
        "city_id",
        "city_name",
        "city_ascii",
        "country",
        "population",
        wrap_longitude("city_lon").alias("city_lon"),
        "city_lat",
        "geo_id",
        "time",
        *measures,
        wrap_longitude("lon").alias("metric_lon"),
        col("lat").alias("metric_lat"),
    )


def store_city_model(warehouse: Warehouse, table: str, model: DataFrame) -> DataFrame:
    """Rebuild a city model's table, partitioned by month (`dt`), and return the stored rows without `dt`.

    The fact tables use the same partitioning and the join preserves their order, so the write needs no shuffle.
    """
    return warehouse.rebuild(table, model.withColumn("dt", month_start()), ["dt"]).drop(
        "dt"
    )


def rebuild_monthly_model(warehouse: Warehouse) -> DataFrame:
    """Rebuild the monthly model from the two stored city models, and return it."""
    readings = union_models(warehouse.read(GEOS_MODEL), warehouse.read(FLUX_MODEL))
    return warehouse.rebuild(MONTHLY_MODEL, city_monthly_agg(readings))


def _union_products(
    weather: DataFrame, solar: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the weather and solar rows, with columns `keys`, `is_weather` and the climate measures."""
    weather = weather.select(*keys, lit(True).alias("is_weather"), *MONTHLY_WEATHER)
    solar = solar.select(*keys, lit(False).alias("is_weather"), *MONTHLY_SOLAR)
    return weather.unionByName(solar, allowMissingColumns=True)


def union_models(weather_model: DataFrame, solar_model: DataFrame) -> DataFrame:
    """Union the two stored city models and convert their climate readings to totals."""
    keys = ["city_id", "city_name", "country", "time"]
    return to_totals(
        _union_products(weather_model, solar_model, keys),
        [*keys, "is_weather"],
        CLIMATE_MEASURES,
    )


def union_grids(geos: DataFrame, flux: DataFrame) -> DataFrame:
    """Union the two grids, batch or streaming, into the schema that `join_climate_readings` expects."""
    return _union_products(add_celsius_columns(geos), flux, GRID_KEY)


def join_climate_readings(
    cities: DataFrame, grids: DataFrame, join_radius: float = PRODUCTION_RADIUS_M
) -> DataFrame:
    """Compute the equivalent of `union_models` directly from `union_grids` output, with a single distance join."""
    return join_city_totals(
        cities, grids, CLIMATE_MEASURES, join_radius, labels=["is_weather"]
    )


def aggregate_climate_totals(
    readings: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Aggregate climate readings by city and time into `weather_rows`, `solar_rows` and totals for each measure.

    Joining the two models on city and time would produce `weather_rows * solar_rows` matches per key. These totals
    are enough to average over those matches, using one map-side aggregation instead of a join.
    `attributes` are additional city columns to keep; they must be constant for each city id.
    """
    weather_rows = F.sum(when(col("is_weather"), col("readings")).otherwise(0))
    return (
        readings.filter(all_not_null(["city_id", "time"]))
        .groupBy("city_id", *attributes, "time")
        .agg(weather_rows.alias("weather_rows"), *rollup_aggregates(CLIMATE_MEASURES))
        .withColumn("solar_rows", col("readings") - col("weather_rows"))
    )


def aggregate_matched_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `aggregate_climate_totals` output over all matching pairs of weather and solar rows, grouped by `keys`.

    Each weather row is weighted by the number of solar rows for its city and time, and vice versa, so timestamps
    missing from either product are excluded. `country` is the alphabetically first country in the group.
    """
    weights = dict.fromkeys(MONTHLY_WEATHER, "solar_rows") | dict.fromkeys(
        MONTHLY_SOLAR, "weather_rows"
    )
    return (
        totals.filter((col("weather_rows") > 0) & (col("solar_rows") > 0))
        .groupBy(*keys)
        .agg(
            F.min("country").alias("country"),
            F.sum(col("weather_rows") * col("solar_rows")).alias("matches"),
            count("*").alias("matched_times"),
            *(
                total
                for measure, weight in weights.items()
                for total in agg_weighted_totals(measure, weight)
            ),
        )
    )


def compute_matched_means(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply `aggregate_matched_totals` and compute the mean of each measure."""
    means = (mean_from_totals(measure).alias(measure) for measure in CLIMATE_MEASURES)
    return aggregate_matched_totals(totals, keys).select(
        *keys, "country", "matches", "matched_times", *means
    )


def rollup_to_monthly_model(matched_totals: DataFrame) -> DataFrame:
    """Roll up finer-grained `aggregate_matched_totals` output to the monthly model, by city name and month name."""
    means = (
        agg_mean_from_totals(measure).alias(name)
        for measure, name in (MONTHLY_WEATHER | MONTHLY_SOLAR).items()
    )
    return matched_totals.groupBy("city_name", "month_name").agg(
        F.min("country").alias("country"), *means
    )


def city_monthly_agg(readings: DataFrame) -> DataFrame:
    """Compute mean temperature, wind speed, precipitation and irradiance by city name and month name.

    Each group combines all years and all cities with the same name.
    """
    totals = aggregate_climate_totals(readings, ["city_name", "country"]).withColumn(
        "month_name", month_name()
    )
    means = compute_matched_means(totals, ["city_name", "month_name"])
    return means.drop("matches", "matched_times").withColumnsRenamed(
        MONTHLY_WEATHER | MONTHLY_SOLAR
    )


def aggregate_city_year_month(readings: DataFrame) -> DataFrame:
    """Compute the monthly model's means and their match counts by city id, year and month."""
    totals = aggregate_climate_totals(readings, ["country"]).withColumn(
        "dt", month_start()
    )
    names = (
        "temperature",
        "windspeed",
        "precipitation",
        "irradiance_lw",
        "irradiance_sw",
    )
    return compute_matched_means(totals, ["city_id", "dt"]).withColumnsRenamed(
        dict(zip(CLIMATE_MEASURES, names, strict=True))
    )


def aggregate_city_daily_climate(readings: DataFrame) -> DataFrame:
    """Compute weather and solar means by city and time, including timestamps present in only one product."""
    means = (mean_from_totals(measure).alias(measure) for measure in CLIMATE_MEASURES)
    return aggregate_climate_totals(readings).select(
        "city_id", "time", "weather_rows", "solar_rows", *means
    )


def build_models(
    warehouse: Warehouse,
    join_radius: float = DEFAULT_RADIUS_M,
    is_test_run: bool = True,
) -> DataFrame:
    """Rebuild the three model tables from the cities and the fact tables, and return a report with a row for each.

    The `geo_id` key is checked in both city models. Duplicates are expected when two cities share a grid point, so
    a failed check only logs a warning. Production runs pass `join_radius=70_000, is_test_run=False`.
    """
    spark = warehouse.spark
    cities = warehouse.read(CITIES_TABLE)
    if is_test_run:
        logger.warning(
            "Trial build: the models in %s will hold only %d cities",
            warehouse.root,
            TEST_RUN_CITIES,
        )

    def rebuild(table: str, build_model, source_table: str) -> DataFrame:
        return store_city_model(
            warehouse,
            table,
            build_model(cities, warehouse.read(source_table), join_radius, is_test_run),
        )

    solar, weather = run_concurrently(
        spark,
        partial(rebuild, FLUX_MODEL, city_flux_model, FLUX.fact_table),
        partial(rebuild, GEOS_MODEL, city_geos_model, GEOS.fact_table),
    )

    def rebuild_monthly() -> tuple:
        return MONTHLY_MODEL, rebuild_monthly_model(warehouse).count(), None, None, None

    checks = partial(check_key, FLUX_MODEL, solar, "geo_id"), partial(
        check_key, GEOS_MODEL, weather, "geo_id"
    )
    report = [tuple(row) for row in run_concurrently(spark, *checks, rebuild_monthly)]
    schema = "model string, model_rows long, repeated_keys long, null_keys long, status string"
    return create_local_df(spark, report, schema)
