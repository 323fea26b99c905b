"""Forecasting, estimation and clustering jobs. Each job writes a result table and an evaluation table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gridclime.plans import forecast, zones
from gridclime.queries.parameters import HOLDOUT_START
from gridclime.sources.tables import read_table, read_tables
from gridclime.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _store_predictions_and_rmse(
    table_name: str, predictions: DataFrame, prediction_col: str
) -> DataFrame:
    warehouse = Warehouse.temporary(predictions.sparkSession)
    stored_predictions = warehouse.rebuild(table_name, predictions)
    rmse = warehouse.rebuild(
        f"{table_name}_error",
        forecast.compute_holdout_rmse(stored_predictions, prediction_col),
    )
    logger.info("%s: %s", table_name, rmse.first().asDict())
    return stored_predictions


def forecast_city_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's daily temperature for the holdout year from the preceding years."""
    predictions = forecast.forecast_city_temperature(
        *read_tables(spark, data_dir, "cities", "geos_daily"), HOLDOUT_START
    )
    return _store_predictions_and_rmse(
        "city_temperature_forecast", predictions, "forecast"
    )


def forecast_solar_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day irradiance at each solar grid point for the holdout year."""
    predictions = forecast.forecast_next_day_irradiance(
        read_table(spark, data_dir, "flux_daily"), HOLDOUT_START
    )
    return _store_predictions_and_rmse("irradiance_forecast", predictions, "forecast")


def estimate_solar_from_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate irradiance at each solar grid point for the holdout year from same-day weather."""
    geos, flux = read_tables(spark, data_dir, "geos_daily", "flux_daily")
    predictions = forecast.estimate_irradiance_from_weather(geos, flux, HOLDOUT_START)
    return _store_predictions_and_rmse("irradiance_estimate", predictions, "estimate")


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the weather grid points into six climate zones and write centroids and sizes to `zone_centres`."""
    warehouse = Warehouse.temporary(spark)
    zoned_points = warehouse.rebuild(
        "climate_zones", zones.climate_zones(read_table(spark, data_dir, "geos_daily"))
    )
    warehouse.rebuild("zone_centres", zones.zone_centres(zoned_points))
    return zoned_points
