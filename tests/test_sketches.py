"""Tests that approximate reports match exact results within their stated error bounds."""

import numpy as np
import pytest

from gridclime.plans import coverage, explore
from gridclime.products import GEOS
from gridclime.queries import climate, exploration, spatial
from gridclime.queries import sql_parts as sql
from tests.builders import city, table
from tests.compare import connect_duckdb


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_ranks_within_a_percent(values, estimates: dict[float, float]) -> None:
    values = np.array(values)
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
        assert (values > estimate).sum() <= (1.01 - quantile) * len(values) + 1


def _is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_monthly_summaries(spark, data_dir):
    grouped_values = connect_duckdb(data_dir).sql(
        f"""
        SELECT {sql.DT}, measure, list(value) FROM {sql.GEOS_ROWS}
        UNPIVOT (value FOR measure IN ({", ".join(GEOS.measures)})) WHERE time IS NOT NULL GROUP BY 1, 2"""
    )
    expected = {
        (dt, measure): values for dt, measure, values in grouped_values.fetchall()
    }
    for row in exploration.describe_approx(spark, data_dir).collect():
        values = expected.pop((row.dt, row.measure))
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        _assert_ranks_within_a_percent(
            values,
            {quantile: row[name] for name, quantile in explore.QUARTILES.items()},
        )
    assert not expected


def test_city_solar_percentiles(spark, data_dir):
    query = f"""
        SELECT city_id, list(allsky_sfc_sw_dwn) FROM {sql.SOLAR_PAIRS} WHERE allsky_sfc_sw_dwn IS NOT NULL GROUP BY 1"""
    expected = dict(connect_duckdb(data_dir).sql(query).fetchall())
    for row in climate.city_solar_percentiles(spark, data_dir).collect():
        values = expected.pop(row.city_id)
        assert row.value_count == len(values)
        _assert_ranks_within_a_percent(
            values, {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}
        )
    assert not expected


def test_model_cardinalities(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(f"""
        SELECT country, {sql.DT}, count(*), count(DISTINCT city_name), count(DISTINCT (lon, lat, time))
        FROM {sql.WEATHER_PAIRS} WHERE time IS NOT NULL GROUP BY 1, 2""")
    expected = {row[:2]: row[2:] for row in exact_counts.fetchall()}
    for row in spatial.model_cardinalities(spark, data_dir).collect():
        row_count, name_count, reading_count = expected.pop((row.country, row.dt))
        assert (
            row.model_rows == row_count
            and _is_within_tolerance(row.city_names, name_count)
            and _is_within_tolerance(row.grid_readings, reading_count)
        )
    assert not expected


def test_cardinalities_beyond_exact_sketch_range(spark):
    grid_df = spark.range(60_000).selectExpr(
        "id % 20 / 100D AS lon", "0D AS lat", "timestamp_seconds(id DIV 20) AS time"
    )
    cities_df = table(spark, "cities", city(1, "One"), city(2, "Two"), city(3, None))
    row = coverage.estimate_model_cardinalities(
        cities_df, grid_df.union(grid_df)
    ).first()
    assert (row.model_rows, row.city_names) == (360_000, 2)
    assert _is_within_tolerance(row.grid_readings, 60_000)
