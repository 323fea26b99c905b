"""Forecasting and estimation models, trained on dates before a cutoff and evaluated on dates on or after it.

Each model returns the holdout rows with their `actual` value, a naive `baseline` and the prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    datediff,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    log1p,
    sin,
    sqrt,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from gridclime.functions.solar import top_of_atmosphere_irradiance, year_angle
from gridclime.functions.values import (
    all_not_null,
    is_finite,
    kelvin_to_celsius,
    nan_to_null,
)
from gridclime.operators.joins import skew_aware_join
from gridclime.operators.regression import fit_ridge, predict_ridge
from gridclime.periods import Day, parse_day
from gridclime.plans.cities import PRODUCTION_RADIUS_M
from gridclime.plans.climate import IRRADIANCE, compute_daily_means
from gridclime.products import GRID_KEY
from gridclime.session import checkpoint

# Values outside these ranges are leftover fill values. They are evaluated, but excluded from training.
_CELSIUS_RANGE = (-100.0, 70.0)
_IRRADIANCE_RANGE = (0.0, 1500.0)
_HUMIDITY_RANGE = (0.0, 110.0)
_RAIN_RANGE = (0.0, 2000.0)

# Clearness index, the ratio of surface to top-of-atmosphere (TOA) irradiance, for a clear sky and an average day.
_CLEAR_SKY_CLEARNESS = 0.75
_PRIOR_CLEARNESS = 0.5
# Weight of the prior when smoothing a point's clearness index: about one day of TOA irradiance.
_PRIOR_TOA_IRRADIANCE = 400.0

# Ridge penalty that shrinks a pooled model towards its base prediction, with about the weight of one row.
_POOLED_PENALTY = 1e5

_POINT_COLUMNS = ["lon", "lat"]


def forecast_city_temperature(
    cities_df: DataFrame,
    geos_df: DataFrame,
    cutoff: Day,
    radius_m: float = PRODUCTION_RADIUS_M,
) -> DataFrame:
    """Return a daily temperature `forecast` from a seasonal model per city. The baseline is the city's training mean.

    The model uses annual and semiannual harmonics. The latter are scaled down to regularise them more strongly.
    """
    angle = year_angle("obs_date")
    harmonics = {
        "year_sin": sin(angle),
        "year_cos": cos(angle),
        "half_year_sin": 0.1 * sin(2 * angle),
        "half_year_cos": 0.1 * cos(2 * angle),
    }
    means_df = compute_daily_means(cities_df, geos_df, ["t2m"], radius_m).filter(
        isnotnull("t2m")
    )
    daily_df = means_df.select(
        "city_id", "obs_date", kelvin_to_celsius("t2m").alias("actual")
    )
    daily_df = checkpoint(daily_df).withColumns(harmonics)
    is_train = _before(cutoff)
    train_df = daily_df.filter(is_train).withColumn(
        "label", _null_if_out_of_range("actual", _CELSIUS_RANGE)
    )
    models_df = fit_ridge(
        train_df,
        ["city_id"],
        list(harmonics),
        "label",
        0.5,
        avg("actual").alias("baseline"),
    )
    holdout_df = skew_aware_join(
        daily_df.filter(~is_train), checkpoint(models_df), ["city_id"]
    )
    return holdout_df.select(
        "city_id",
        "obs_date",
        "actual",
        "baseline",
        predict_ridge(list(harmonics)).alias("forecast"),
    )


def forecast_next_day_irradiance(flux_df: DataFrame, cutoff: Day) -> DataFrame:
    """Return a day-ahead irradiance `forecast` for each point. The baseline is the previous day's value.

    Cloud cover only partly persists into the next day, so a regression pooled over all points learns how far the
    previous value reverts towards the level implied by clear-sky irradiance and the point's historical clearness.
    """
    point_window = Window.partitionBy(_POINT_COLUMNS).orderBy("obs_date")
    history_window = point_window.rowsBetween(Window.unboundedPreceding, -1)
    clear_sky = avg(
        _null_if_out_of_range("clrsky_sfc_sw_dwn", _IRRADIANCE_RANGE)
    ).alias("clear_sky")
    expected_irradiance = col("sunlight") * _clearness_index(
        F.sum("label").over(history_window),
        F.sum(_null_if_unlabelled("sunlight")).over(history_window),
    )
    features = {
        "usual": expected_irradiance,
        "yesterday": coalesce(lag("label").over(point_window), expected_irradiance),
        "clear_yesterday": coalesce(
            lag("clear_sky").over(point_window), col("sunlight") * _CLEAR_SKY_CLEARNESS
        ),
    }
    daily_df = checkpoint(
        _prepare_daily_irradiance(flux_df, clear_sky)
        .withColumns(
            {
                "baseline": lag("actual").over(point_window),
                "eve": lag("obs_date").over(point_window),
                **features,
            }
        )
        .filter(datediff("obs_date", "eve") == 1)
    )
    base_prediction = (col("usual") + col("yesterday")) / 2
    forecast = _fit_pooled_model(
        daily_df.filter(_before(cutoff)), list(features), base_prediction
    ).alias("forecast")
    return daily_df.filter(~_before(cutoff)).select(
        *_POINT_COLUMNS, "obs_date", "actual", "baseline", forecast
    )


def estimate_irradiance_from_weather(
    geos_df: DataFrame, flux_df: DataFrame, cutoff: Day
) -> DataFrame:
    """Return an irradiance `estimate` for each solar grid point from the same day's weather in its cell.

    TOA irradiance is computed from latitude and date. A regression pooled over all points predicts the fraction
    reaching the surface from humidity, precipitation and the point's clearness index before the cutoff. The
    baseline is the point's training mean.
    """
    cell_columns = {"cell_lon": floor("lon"), "cell_lat": floor("lat")}
    weather_df = (
        nan_to_null(geos_df)
        .filter(all_not_null(GRID_KEY))
        .withColumns(cell_columns)
        .groupBy(*cell_columns, to_date("time").alias("obs_date"))
        .agg(
            avg(_null_if_out_of_range("rh2m", _HUMIDITY_RANGE)).alias("humidity"),
            avg(_null_if_out_of_range("prectotcorr", _RAIN_RANGE)).alias("rain"),
        )
    )
    solar_df = checkpoint(_prepare_daily_irradiance(flux_df))
    point_stats_df = (
        solar_df.filter(_before(cutoff))
        .groupBy(_POINT_COLUMNS)
        .agg(
            avg("actual").alias("baseline"),
            _clearness_index(
                F.sum("label"), F.sum(_null_if_unlabelled("sunlight"))
            ).alias("clearness"),
        )
    )
    base_features = {
        "clearness": col("clearness"),
        "humid": zeroifnull("humidity") / 10.0,
        "humidity_unknown": isnull("humidity").cast("double"),
        "rainy": log1p(zeroifnull("rain")),
        "rain_unknown": isnull("rain").cast("double"),
    }
    features = {
        f"sunlight_{name}": col("sunlight") * value
        for name, value in base_features.items()
    }
    joined_df = skew_aware_join(
        solar_df.withColumns(cell_columns),
        checkpoint(weather_df),
        [*cell_columns, "obs_date"],
    )
    daily_df = skew_aware_join(joined_df, point_stats_df, _POINT_COLUMNS).withColumns(
        features
    )
    base_prediction = col("sunlight_clearness")
    estimate = _fit_pooled_model(
        daily_df.filter(_before(cutoff)), ["sunlight", *features], base_prediction
    ).alias("estimate")
    return daily_df.filter(~_before(cutoff)).select(
        *_POINT_COLUMNS, "obs_date", "actual", "baseline", estimate
    )


def compute_holdout_rmse(
    predictions_df: DataFrame, prediction_column: str
) -> DataFrame:
    """Compute the RMSE of `prediction_column`, the RMSE of the baseline, and their ratio."""
    model_rmse, baseline_rmse = (
        sqrt(avg(F.pow(col(name) - col("actual"), 2)))
        for name in (prediction_column, "baseline")
    )
    return predictions_df.agg(
        count("*").alias("held_out_rows"),
        model_rmse.alias("model_rmse"),
        baseline_rmse.alias("baseline_rmse"),
        try_divide(model_rmse, baseline_rmse).alias("rmse_ratio"),
    )


def _prepare_daily_irradiance(flux_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `actual` irradiance, the training `label` and TOA irradiance (`sunlight`) per point and date."""
    toa_irradiance = when(
        is_finite("lat"), top_of_atmosphere_irradiance("lat", "obs_date")
    ).otherwise(0.0)
    return (
        nan_to_null(flux_df)
        .filter(all_not_null([*GRID_KEY, IRRADIANCE]))
        .groupBy(*_POINT_COLUMNS, to_date("time").alias("obs_date"))
        .agg(
            avg(IRRADIANCE).alias("actual"),
            avg(_null_if_out_of_range(IRRADIANCE, _IRRADIANCE_RANGE)).alias("label"),
            *extra_aggs,
        )
        .withColumn("sunlight", toa_irradiance)
    )


def _fit_pooled_model(
    train_df: DataFrame, features: list[str], base_prediction: Column
) -> Column:
    """Fit one ridge model to the residuals of `base_prediction` and return the corrected prediction, floored at 0."""
    residuals_df = train_df.withColumn("miss", col("label") - base_prediction)
    weights = (
        fit_ridge(residuals_df, [], features, "miss", _POOLED_PENALTY).first().weights
    )
    return greatest(base_prediction + predict_ridge(features, lit(weights)), lit(0.0))


def _clearness_index(surface_irradiance: Column, toa_irradiance: Column) -> Column:
    return (
        zeroifnull(surface_irradiance) + _PRIOR_CLEARNESS * _PRIOR_TOA_IRRADIANCE
    ) / (zeroifnull(toa_irradiance) + _PRIOR_TOA_IRRADIANCE)


def _null_if_unlabelled(column: str) -> Column:
    return when(isnotnull("label"), col(column))


def _null_if_out_of_range(column: str, bounds: tuple[float, float]) -> Column:
    return when(col(column).between(*bounds), col(column))


def _before(cutoff: Day) -> Column:
    return col("obs_date") < parse_day(cutoff)
