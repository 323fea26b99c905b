"""Tests for the city models, covering hand-calculated results and query plan structure."""

import re

import pyarrow.parquet as pq
import pytest

from gridclime.operators.totals import find_skewed_days
from gridclime.plans import dashboard, explore, load, models
from gridclime.plans.cities import CITIES_TABLE, join_city_totals
from gridclime.products import FLUX, GEOS
from gridclime.queries import climate, exploration
from gridclime.queries import dashboard as dashboard_queries
from gridclime.queries.models import read_climate
from gridclime.session import checkpoint, create_local_df
from gridclime.sources.tables import read_tables
from tests.builders import (
    at,
    city,
    list_data_files,
    parse_date,
    explain_plan,
    reading,
    table,
)
from tests.compare import assert_same_rows

CITY_TIME_SCHEMA = "city_id long, city_name string, country string, time timestamp"


def test_monthly_means_are_weighted_by_many_to_many_join_cardinality(spark):
    city_a = (1, "Twin", "AA")
    same_name_city = (2, "Twin", "BB")
    other_city = (3, "Solo", "CC")
    weather_rows = [
        (*city_a, at("2022-01-02"), 10.0, 1.0, 0.0),
        (*city_a, at("2022-01-02"), 20.0, 3.0, 2.0),
        (*same_name_city, at("2023-01-02"), 40.0, 6.0, None),
        (*city_a, at("2022-02-01"), 99.0, 9.0, 9.0),
        (*other_city, at("2022-01-02"), 5.0, 1.0, 1.0),
    ]
    solar_rows = [
        (*city_a, at("2022-01-02"), 300.0, 100.0),
        (*same_name_city, at("2023-01-02"), 200.0, None),
        (*same_name_city, at("2023-01-02"), 400.0, 40.0),
    ]
    readings_df = models.union_models(
        create_local_df(
            spark,
            weather_rows,
            f"{CITY_TIME_SCHEMA}, t2m_celcius double, ws2m double, prectotcorr double",
        ),
        create_local_df(
            spark,
            solar_rows,
            f"{CITY_TIME_SCHEMA}, allsky_sfc_lw_dwn double, allsky_sfc_sw_dwn double",
        ),
    )
    assert_same_rows(
        models.city_monthly_agg(readings_df),
        [("Twin", "January", "AA", 27.5, 4.0, 1.0, 300.0, 80.0)],
    )


def test_averages_forty_billion_join_matches_without_materializing_them(spark):
    geos_df = table(spark, "geos_daily", reading("2022-01-02", t2m=274.15)).selectExpr(
        "*", "explode(sequence(1, 200000))"
    )
    flux_df = table(spark, "flux_daily", reading("2022-01-02")).selectExpr(
        "*", "explode(sequence(1, 200000))"
    )
    other_day_dfs = (
        table(spark, name, reading("2022-01-03"))
        for name in ("geos_daily", "flux_daily")
    )
    grids_df = models.union_grids(geos_df, flux_df).union(
        models.union_grids(*other_day_dfs)
    )
    readings_df = models.join_climate_readings(
        table(spark, "cities", city(1)), grids_df
    )
    assert readings_df.count() == 4
    assert_same_rows(
        models.aggregate_city_year_month(readings_df).select("matches", "temperature"),
        [(40_000_000_001, 1.0)],
    )


def test_charts_match_between_materialized_and_on_the_fly_models(spark, odd_dir):
    cities_df, geos_df = read_tables(spark, odd_dir, "cities", "geos_daily")
    measures = models.WEATHER_MEASURES
    materialized_df = checkpoint(
        models.city_geos_model(cities_df, geos_df, 70_000, is_test_run=False)
    )
    on_the_fly_df = join_city_totals(
        cities_df, models.add_celsius_columns(geos_df), measures
    )
    for build_chart in (
        lambda df: dashboard.build_city_time_series(df, measures),
        lambda df: dashboard.build_country_time_series(df, measures),
        lambda df: dashboard.pivot_by_city(df, "ws2m", dashboard_queries.PIVOT_COLUMNS),
        lambda df: dashboard.build_map_snapshot(
            df, "Velmoria", at("2023-04-12"), measures
        ).drop("lng"),
    ):
        assert not build_chart(materialized_df).isEmpty()
        assert_same_rows(build_chart(materialized_df), build_chart(on_the_fly_df))


def test_build_defaults_to_test_run_and_overwrites_previous_build(
    spark, warehouse, caplog
):
    near_and_far_cities = (
        city(id, f"Town {id}", lat=0.1 if id % 2 else 0.55) for id in range(120)
    )
    warehouse.append(CITIES_TABLE, table(spark, "cities", *near_and_far_cities))
    for product in (FLUX, GEOS):
        load.append_facts(
            warehouse,
            product,
            table(spark, f"{product.name}_daily", reading("2022-01-02")),
        )

    production_report_df = models.build_models(
        warehouse, join_radius=70_000, is_test_run=False
    )
    assert production_report_df.collect() == [
        (models.FLUX_MODEL, 120, 1, 0, "warn"),
        (models.GEOS_MODEL, 120, 1, 0, "warn"),
        (models.MONTHLY_MODEL, 120, None, None, None),
    ]
    assert (
        "city_geos_model.geo_id has 1 repeated values" in caplog.text
        and "Trial build" not in caplog.text
    )
    assert [row.model_rows for row in models.build_models(warehouse).collect()] == [
        50
    ] * 3
    assert "Trial build" in caplog.text
    assert (
        dashboard.filter_by_region_and_dates(
            warehouse.read(models.GEOS_MODEL), cities=["Town 99", "Town 101"]
        ).count()
        == 1
    )


def test_weather_model_includes_humidity_only_when_requested(spark):
    inputs = table(spark, "cities", city(1, lng=360.25)), table(
        spark, "geos_daily", reading("2022-01-02", rh2m=80.0)
    )
    assert "rh2m" not in models.city_geos_model(*inputs).columns
    with_humidity_df = models.city_geos_model(*inputs, extra_measures=["rh2m"])
    assert with_humidity_df.select("city_lon", "rh2m").collect() == [(0.25, 80.0)]


def test_in_period_filters_flattened_grid_by_partial_timestamp(spark):
    timestamps = ["2021-12-31T23:59", "2022-01-01", "2022-01-31T23:00", "2022-02-01"]
    grid_df = table(spark, "flux_daily", *map(reading, timestamps))
    assert grid_df.filter(explore.in_period("2022-01")).count() == 2


def test_monthly_model_uses_single_inner_hash_join_on_pruned_inputs(spark, tiny_dir):
    plan = explain_plan(models.city_monthly_agg(read_climate(spark, tiny_dir)))
    assert re.findall(r"Join type: (\w+)", plan) == ["LeftSemi", "LeftSemi", "Inner"]
    assert set(re.findall(r"^\(\d+\) (\w*Join)", plan, re.MULTILINE)) == {
        "BroadcastHashJoin"
    }
    assert not re.search("Python|Arrow|SinglePartition|md5|rh2m|toa_sw_dwn", plan)


@pytest.mark.parametrize(
    ("query", "filters"),
    [
        (
            dashboard_queries.map_snapshot,
            ["EqualTo(country,Velmoria)", "EqualTo(time,"],
        ),
        (
            dashboard_queries.region_time_filter,
            ["In(city,", "GreaterThanOrEqual(time,", "LessThan(time,"],
        ),
        (dashboard_queries.latest_world_map, ["EqualTo(time,"]),
        (
            exploration.grid_point_select,
            ["EqualTo(time,", "EqualTo(lon,0.5)", "EqualTo(lat,4.5)"],
        ),
        (climate.solar_city_ranking, ["GreaterThan(population,10000.0)"]),
    ],
)
def test_filters_are_pushed_down_to_scans(spark, tiny_dir, query, filters):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", explain_plan(query(spark, tiny_dir)))
    )
    assert [expected for expected in filters if expected not in pushed_filters] == []


def test_pre_aggregates_only_skewed_days_even_when_far_apart(spark):
    day = "CASE WHEN id < 2000 THEN id DIV 2 WHEN id % 2 = 0 THEN 0 ELSE 999 END"
    grid_df = spark.range(62_000).selectExpr(
        "0D AS lon", "0D AS lat", f"timestamp_seconds(86400 * {day}) AS time", "id"
    )
    assert sorted(find_skewed_days(grid_df, "time", ["lon", "lat"])) == [
        parse_date("1970-01-01"),
        parse_date("1972-09-26"),
    ]
    totals_df = join_city_totals(table(spark, "cities", city(1)), grid_df, ["id"])
    assert_same_rows(totals_df.groupBy("readings").count(), [(30_002, 2), (1, 1_996)])


def test_model_hashes_only_rows_near_cities_and_is_partitioned_by_month(
    spark, tiny_dir, warehouse
):
    model_df = models.city_geos_model(
        *read_tables(spark, tiny_dir, "cities", "geos_daily"), is_test_run=False
    )
    assert re.findall(r"md5\(|Join type: \w+", explain_plan(model_df)) == [
        "Join type: LeftSemi",
        "md5(",
        "Join type: Inner",
    ]
    assert (
        models.store_city_model(warehouse, models.GEOS_MODEL, model_df).columns
        == model_df.columns
    )
    assert all(
        file.startswith("dt=")
        for file in list_data_files(warehouse.location(models.GEOS_MODEL))
    )
    stored_df = warehouse.read(models.GEOS_MODEL)
    snapshot_df = dashboard.build_map_snapshot(
        stored_df, "Velmoria", at("2023-04-12"), ["ws2m"]
    )
    for chart_df in (
        snapshot_df,
        dashboard.filter_by_region_and_dates(
            stored_df, start="2023-04-12", end="2023-04-12"
        ),
    ):
        assert re.search(
            r"PartitionFilters: .*dt#\d+ >?= 2023-04-01", explain_plan(chart_df)
        )


@pytest.mark.parametrize(
    ("query", "day"),
    [
        (dashboard_queries.map_snapshot, "2023-04-12"),
        (dashboard_queries.region_time_filter, "2022-06-01"),
    ],
)
def test_filtered_view_never_scans_rows_outside_date_range(spark, tmp_path, query, day):
    pq.write_table(
        table(spark, "cities", city(1, country="Velmoria")).toArrow(),
        tmp_path / "cities.parquet",
    )
    for name in ("geos_daily", "flux_daily"):
        (table_dir := tmp_path / f"{name}.parquet").mkdir()
        pq.write_table(
            table(spark, name, reading(day)).toArrow(), table_dir / "wanted.parquet"
        )
        pq.write_table(
            table(spark, name, reading("2024-01-01")).toArrow(),
            corrupt_path := table_dir / "other.parquet",
        )
        # Corrupt the data pages but keep the footer valid, so any job that reads this file's rows fails.
        content = corrupt_path.read_bytes()
        footer_size = pq.read_metadata(corrupt_path).serialized_size + 8
        corrupt_path.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - footer_size - 4)
            + content[-footer_size:]
        )
    assert len(query(spark, str(tmp_path)).collect()) == 1
