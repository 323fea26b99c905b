"""Tests for late-arriving, duplicate and revised deliveries."""

import pytest

from gridclime.plans import load, models, quality, revisions
from gridclime.plans.cities import CITIES_TABLE
from gridclime.products import FLUX, GEOS
from tests.builders import NAN, at, city, list_data_files, reading, table
from tests.compare import assert_same_rows


def _filter_january_files(files: set[str]) -> set[str]:
    return {file for file in files if file.startswith("dt=2022-01-01")}


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_latest_delivery_overwrites_only_its_day_partition(spark, warehouse, order):
    days = "2022-02-01", "2022-02-02"
    initial_rows = [
        reading(day, lon, landed="2022-03-01", t2m=1.0)
        for day in days
        for lon in (0.0, 1.0)
    ]
    revised_rows = [reading("2022-02-01T12:00", landed="2022-04-01", t2m=2.0)] * 2 + [
        reading(None)
    ]
    batches = table(spark, "geos_daily", *initial_rows), table(
        spark, "geos_daily", *revised_rows
    )
    for batch_index in order:
        revisions.replace_days(warehouse, GEOS, batches[batch_index])
    expected = [(at("2022-02-01T12:00"), 2.0), (at("2022-02-02"), 1.0)] * 2
    assert_same_rows(warehouse.read(GEOS.fact_table).select("time", "t2m"), expected)

    files_before = list_data_files(warehouse.location(GEOS.fact_table))
    revisions.replace_days(warehouse, GEOS, batches[0].union(batches[1]))
    assert list_data_files(warehouse.location(GEOS.fact_table)) == files_before


def test_replace_days_rejects_table_partitioned_only_by_month(spark, warehouse):
    load.initialize_tables(warehouse)
    with pytest.raises(ValueError, match="would lose rows"):
        revisions.replace_days(
            warehouse, GEOS, table(spark, "geos_daily", reading("2022-02-01"))
        )


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_upsert_replaces_entire_row_with_latest_version(spark, warehouse, order):
    days = "2022-01-31", "2022-02-01"
    initial_rows = [
        reading(day, lon, landed="2022-03-01", t2m=5.0)
        for day in days
        for lon in (0.0, 1.0)
    ]
    revised_rows = [
        reading("2022-02-01", t2m=NAN, t10m=t10m) for t10m in (None, 2.0, 1.0)
    ]
    revised_rows += [reading("2022-02-01", lon=NAN)] * 2
    batches = table(spark, "geos_daily", *initial_rows), table(
        spark, "geos_daily", *revised_rows
    )
    for batch_index in order:
        january_files = _filter_january_files(
            list_data_files(warehouse.location(revisions.current_table_name(GEOS)))
        )
        revisions.upsert_readings(warehouse, GEOS, batches[batch_index])

    current_df = warehouse.read(revisions.current_table_name(GEOS))
    february_df = current_df.filter("dt = '2022-02-01'").select("lon", "t2m", "t10m")
    assert_same_rows(february_df, [(0.0, None, 2.0), (1.0, 5.0, None)])
    assert (
        january_files
        and _filter_january_files(
            list_data_files(warehouse.location(revisions.current_table_name(GEOS)))
        )
        == january_files
    )
    assert warehouse.read(revisions.null_key_table_name(GEOS)).count() == 2


@pytest.fixture
def cities(spark):
    return table(spark, "cities", city(1), city(2, lng=0.1))


@pytest.fixture
def deliveries(spark):
    """Return two cumulative snapshots; the second adds three rows, one with a backdated landing timestamp."""
    initial_df = table(
        spark,
        "geos_daily",
        *(reading(day, landed="2022-03-01") for day in ("2022-01-05", "2022-02-05")),
    )
    new_rows = (
        reading("2022-02-05"),
        reading("2022-02-06", landed="2022-02-07"),
        reading(None),
    )
    return initial_df, initial_df.union(table(spark, "geos_daily", *new_rows))


def _assert_matches_full_rebuild(warehouse, cities_df, geos_df):
    refreshed_df = warehouse.read(models.GEOS_MODEL).drop("dt", "refresh")
    assert_same_rows(
        refreshed_df,
        models.city_geos_model(cities_df, geos_df, 70_000, is_test_run=False),
    )


def test_incremental_refresh_appends_only_new_rows(warehouse, cities, deliveries):
    assert revisions.refresh_city_model(warehouse, cities, deliveries[0]) == 0
    files_before = list_data_files(warehouse.location(models.GEOS_MODEL))
    for _ in range(2):
        revisions.refresh_city_model(warehouse, cities, deliveries[1])
    assert files_before < list_data_files(warehouse.location(models.GEOS_MODEL))
    _assert_matches_full_rebuild(warehouse, cities, deliveries[1])


def test_incremental_refresh_after_full_build_updates_monthly_model(
    spark, warehouse, cities, deliveries
):
    warehouse.append(CITIES_TABLE, cities)
    load.append_facts(warehouse, GEOS, deliveries[0])
    load.append_facts(
        warehouse, FLUX, table(spark, "flux_daily", reading("2022-02-06"))
    )
    models.build_models(warehouse, 70_000, is_test_run=False)
    assert warehouse.read(models.MONTHLY_MODEL).isEmpty()
    assert [
        revisions.refresh_city_model(warehouse, cities, geos_df)
        for geos_df in deliveries
    ] == [0, 1]
    _assert_matches_full_rebuild(warehouse, cities, deliveries[1])
    assert warehouse.read(models.MONTHLY_MODEL).select("month_name").collect() == [
        ("February",)
    ]


def test_retrying_uncommitted_refresh_does_not_duplicate_rows(
    warehouse, cities, deliveries, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "append", simulate_crash)
        revisions.refresh_city_model(warehouse, cities, deliveries[0])
    revisions.refresh_city_model(warehouse, cities, deliveries[1])
    _assert_matches_full_rebuild(warehouse, cities, deliveries[1])


def test_quarantine_preserves_rows_and_records_first_failure_reason(spark, warehouse):
    rows = [
        reading(None, lon=None, ps=1.0),
        reading("2022-01-01", lon=NAN, lat=99.0, ps=2.0),
        reading("2022-01-01", lat=-90.5, t2m=-999.0, ps=3.0),
        reading("2022-01-01", cdd10=-999.0, ps=4.0),
        reading("2022-01-01", lat=90.0, ps=-999.0),
    ]
    quality.load_with_quarantine(warehouse, GEOS, table(spark, "geos_daily", *rows))
    quarantined_df = warehouse.read(quality.quarantine_table_name(GEOS)).select(
        "ps", "outcome"
    )
    assert_same_rows(
        quarantined_df,
        [
            (1.0, "no_time"),
            (2.0, "no_coordinates"),
            (3.0, "bad_latitude"),
            (4.0, "fill_value"),
        ],
    )
    assert warehouse.read(GEOS.fact_table).count() == 1
