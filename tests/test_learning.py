"""Tests for forecast accuracy against baselines, holdout data leakage and climate zone clustering quality."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from gridclime.plans import forecast, zones
from gridclime.queries import learning
from gridclime.queries import sql_parts as sql
from gridclime.sources.tables import read_tables
from tests.builders import NAN, at, city, parse_date, reading, table
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb

SOLAR_DAYS = f"""(
    SELECT lon, lat, time::DATE AS obs_date, avg(allsky_sfc_sw_dwn) AS actual FROM {sql.FLUX_ROWS}
    WHERE lon + lat + allsky_sfc_sw_dwn IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2, 3)"""

# Maps each query to SQL for its expected rows (with actuals and baselines) and its maximum allowed RMSE ratio.
CASES = {
    learning.forecast_city_temperature: (
        f"""SELECT *, avg(actual) FILTER (obs_date < '2024-01-01') OVER (PARTITION BY city_id) AS baseline
            FROM (SELECT city_id, time::DATE AS obs_date, avg(t2m) - 273.15 AS actual FROM {sql.WEATHER_PAIRS}
                  WHERE t2m IS NOT NULL GROUP BY 1, 2)
            QUALIFY obs_date >= '2024-01-01' AND baseline IS NOT NULL""",
        0.7,
    ),
    learning.forecast_solar_next_day: (
        f"""SELECT today.*, eve.actual AS baseline FROM {SOLAR_DAYS} today JOIN {SOLAR_DAYS} eve USING (lon, lat)
            WHERE eve.obs_date + 1 = today.obs_date AND today.obs_date >= '2024-01-01'""",
        0.98,
    ),
    learning.estimate_solar_from_weather: (
        f"""SELECT * FROM (
                SELECT *, avg(actual) FILTER (obs_date < '2024-01-01') OVER (PARTITION BY lon, lat) AS baseline
                FROM {SOLAR_DAYS} QUALIFY obs_date >= '2024-01-01' AND baseline IS NOT NULL) s
            SEMI JOIN {sql.GEOS_ROWS} g
                ON floor(s.lon) = floor(g.lon) AND floor(s.lat) = floor(g.lat) AND obs_date = g.time::DATE""",
        0.7,
    ),
}


@pytest.mark.parametrize("query", CASES)
def test_model_outperforms_baseline(spark, small_dir, query):
    scored_df = query(spark, small_dir)
    metrics = forecast.compute_holdout_rmse(scored_df, scored_df.columns[-1]).first()
    assert metrics.held_out_rows >= 1_000
    assert metrics.rmse_ratio <= CASES[query][1]


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", CASES)
def test_every_holdout_row_has_finite_prediction(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    scored_df = query(spark, data_dir)
    assert_matches_sql(
        scored_df.drop(scored_df.columns[-1]), connect_duckdb(data_dir), CASES[query][0]
    )
    predictions = scored_df.toArrow().columns[-1].to_numpy()
    assert np.isfinite(predictions).all()
    assert query is learning.forecast_city_temperature or (predictions >= 0).all()


def _double_measures_from(df, start_date, *measures):
    return df.withColumns(
        {
            m: when(col("time") >= at(start_date), col(m) * 2).otherwise(col(m))
            for m in measures
        }
    )


def test_temperature_forecast_does_not_leak_holdout_year(spark, tiny_dir):
    cities_df, geos_df = read_tables(spark, tiny_dir, "cities", "geos_daily")
    perturbed_df = _double_measures_from(geos_df, "2024-01-01", "t2m")
    results = (
        forecast.forecast_city_temperature(cities_df, df, "2024-01-01")
        for df in (geos_df, perturbed_df)
    )
    assert_same_rows(*(df.drop("actual") for df in results))


def test_next_day_forecast_does_not_leak_same_day_or_future_data(spark, small_dir):
    (flux_df,) = read_tables(spark, small_dir, "flux_daily")
    scored_df = forecast.forecast_next_day_irradiance(flux_df, "2024-01-01")
    day = sorted({row.obs_date for row in scored_df.collect()})[5]
    perturbed_df = _double_measures_from(
        flux_df,
        str(day),
        "allsky_sfc_sw_dwn",
        "clrsky_sfc_sw_dwn",
        "toa_sw_dwn",
        "cloud_amt",
    )
    results = scored_df, forecast.forecast_next_day_irradiance(
        perturbed_df, "2024-01-01"
    )
    assert_same_rows(
        *(df.where(col("obs_date") <= day).drop("actual") for df in results)
    )


def test_irradiance_estimate_does_not_leak_holdout_solar_readings(spark, tiny_dir):
    geos_df, flux_df = read_tables(spark, tiny_dir, "geos_daily", "flux_daily")
    perturbed_df = _double_measures_from(
        flux_df,
        "2024-01-01",
        "allsky_sfc_sw_dwn",
        "clrsky_sfc_sw_dwn",
        "toa_sw_dwn",
        "cloud_amt",
    )
    results = (
        forecast.estimate_irradiance_from_weather(geos_df, df, "2024-01-01")
        for df in (flux_df, perturbed_df)
    )
    assert_same_rows(*(df.drop("actual") for df in results))


def test_temperature_forecast_ignores_unmasked_fill_value(spark):
    rows = [
        reading("2023-01-01", t2m=283.15),
        reading("2023-06-01", t2m=-999.0),
        reading("2024-06-01", t2m=290.0),
    ]
    cities_df = table(spark, "cities", city(1))
    geos_df = table(spark, "geos_daily", *rows)
    scored_df = forecast.forecast_city_temperature(cities_df, geos_df, "2024-01-01")
    assert_same_rows(
        scored_df.select("obs_date", "forecast"), [(parse_date("2024-06-01"), 10.0)]
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir"])
def test_climate_zones_converge_with_low_within_cluster_variance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    zones_df = learning.climate_zones(spark, data_dir)
    means_sql = f"""
        SELECT lon, lat, avg(t2m) AS t2m, avg(prectotcorr) AS prectotcorr, avg(ws2m) AS ws2m FROM {sql.GEOS_ROWS}
        GROUP BY 1, 2 HAVING lon + lat + avg(t2m) + avg(prectotcorr) + avg(ws2m) IS NOT NULL"""
    assert_matches_sql(zones_df.drop("zone"), connect_duckdb(data_dir), means_sql)

    points_pdf = zones_df.toPandas()
    features = points_pdf[list(zones.ZONE_MEASURES)].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(points_pdf.zone) == set(range(6))
    centroids = np.array(
        [features[points_pdf.zone == zone].mean(axis=0) for zone in range(6)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points_pdf)), points_pdf.zone]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.35 * (features**2).sum()


def test_six_distinct_climates_yield_six_zones_despite_skew(spark):
    temperatures = [280.0] * 200 + [281.0, 282.0, 283.0, 284.0, 284.001, NAN]
    rows = [
        reading("2022-01-01", lon=float(i), t2m=t, prectotcorr=1.0, ws2m=2.0)
        for i, t in enumerate(temperatures)
    ]
    centroids_df = zones.zone_centres(
        zones.climate_zones(table(spark, "geos_daily", *rows))
    )
    assert sorted(row.points for row in centroids_df.collect()) == [1, 1, 1, 1, 1, 200]


def test_fewer_climates_than_zones(spark, empty_dir):
    single_point_df = table(
        spark, "geos_daily", reading("2022-01-01", t2m=280.0, prectotcorr=1.0, ws2m=2.0)
    )
    assert [row.zone for row in zones.climate_zones(single_point_df).collect()] == [0]
    assert learning.climate_zones(spark, empty_dir).isEmpty()
