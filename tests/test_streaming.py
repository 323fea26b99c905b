"""Tests that streaming jobs are independent of arrival order and batching, and idempotent under batch replay."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from gridclime.plans import ingest, load, models
from gridclime.products import FLUX, GEOS
from gridclime.sources.tables import SCHEMAS
from gridclime.storage.warehouse import Warehouse
from gridclime.streaming import loads, views
from gridclime.streaming.runner import read_landing_stream
from tests.builders import NAN, at, city, download, parse_date, reading, table
from tests.compare import assert_same_rows


@pytest.fixture(params=["in_order", "reversed"])
def run_waves(request, spark, warehouse, tmp_path):
    """Run the job after writing each batch, then delete the last commit to simulate a crash and rerun it twice."""

    def run(job, batches: list[dict[str, list[dict]]]) -> None:
        table_names = sorted(
            {name for batch in batches for name in batch}, reverse=True
        )
        for name in table_names:
            (tmp_path / name).mkdir()

        def process_available() -> None:
            job(
                *(
                    read_landing_stream(spark, str(tmp_path / name), SCHEMAS[name])
                    for name in table_names
                )
            ).awaitTermination()

        for batch in batches if request.param == "in_order" else reversed(batches):
            for name, rows in batch.items():
                table(spark, name, *rows).write.parquet(str(tmp_path / name), "append")
            process_available()
        last_commit = max(
            Path(warehouse.root.removeprefix("file:")).glob("_streams/*/commits/[0-9]")
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()
        process_available()
        process_available()

    return run


def test_rows_are_loaded_exactly_once_into_month_partitions(
    spark, warehouse, run_waves
):
    duplicate_rows = [reading("2022-02-01", t2m=NAN)] * 2
    batches = [
        {"geos_daily": duplicate_rows},
        {"geos_daily": [reading("2021-01-31", t2m=1.0), reading(None)]},
    ]
    run_waves(partial(loads.load_facts, warehouse, GEOS), batches)
    expected = [(parse_date("2022-02-01"), None)] * 2 + [
        (parse_date("2021-01-01"), 1.0)
    ]
    for reader in (
        warehouse,
        Warehouse(spark, warehouse.root, database=f"{warehouse.database}_again"),
    ):
        assert_same_rows(reader.read(GEOS.fact_table).select("dt", "t2m"), expected)
    with pytest.raises(ValueError, match="written by a stream"):
        load.append_facts(warehouse, GEOS, table(spark, "geos_daily", *duplicate_rows))


def test_streaming_load_rejects_batch_loaded_table(spark, warehouse, tmp_path):
    load.append_facts(
        warehouse, GEOS, table(spark, "geos_daily", reading("2022-02-01"))
    )
    with pytest.raises(ValueError, match="would hide"):
        loads.load_facts(
            warehouse,
            GEOS,
            read_landing_stream(spark, str(tmp_path), SCHEMAS["geos_daily"]),
        )


def test_revised_file_overwrites_tile_but_failed_download_does_not(
    lake, warehouse, run_waves
):
    day = "2022-01-30"
    initial_downloads = [
        download(1, GEOS, day, 1.0, "2022-02-01"),
        download(2, GEOS, day, 2.0, "2022-02-01", tile="east"),
    ]
    revised_downloads = [
        download(3, GEOS, day, 3.0, "2022-03-01"),
        download(4, FLUX, day, 4.0, "2022-03-01"),
    ]
    # The HTML error page is synthetic test data.
    failed_downloads = [
        download(5, GEOS, day, content=b"<html>Oops</html>"),
        download(6, FLUX, day, status=404),
    ]
    batches = [
        {"source_files": downloads}
        for downloads in (initial_downloads, revised_downloads, failed_downloads)
    ]
    run_waves(partial(loads.ingest_downloads, lake, warehouse), batches)
    tiles_df = ingest.summarise_lake_by_tile(lake, GEOS).drop("file_date")
    assert_same_rows(tiles_df, [("west", 3, 12, 11, 33.0), ("east", 2, 12, 11, 22.0)])
    assert lake.read(FLUX).filter("extra = 4").count() == 11
    assert_same_rows(
        warehouse.read(loads.DOWNLOAD_PROBLEMS_TABLE).select("file_id"), [(5,), (6,)]
    )


def test_city_flux_model_appends_joined_rows_per_batch(
    spark, warehouse, run_waves, either_join_path
):
    cities_df = table(spark, "cities", city(1), city(2, lng=0.9))
    batches = [
        {"flux_daily": [reading("2022-01-02", 0.5)]},
        {"flux_daily": [reading(None), reading("2022-01-02", 50.0)]},
    ]
    run_waves(partial(loads.extend_city_flux_model, warehouse, cities_df), batches)
    assert_same_rows(
        warehouse.read(loads.LIVE_FLUX_MODEL).select("city_id", "lon"),
        [(1, 0.5), (2, 0.5), (1, 0.0)],
    )


def test_streaming_city_join_distributes_hot_key_across_tasks(
    spark, warehouse, tmp_path, monkeypatch, no_broadcast
):
    monkeypatch.setattr(
        loads, "clustered", lambda df, _: df.withColumn("task", spark_partition_id())
    )
    table(spark, "flux_daily", *[reading("2022-01-02")] * 2_000).coalesce(
        1
    ).write.parquet(str(tmp_path / "landed"))
    stream_df = read_landing_stream(
        spark, str(tmp_path / "landed"), SCHEMAS["flux_daily"]
    )
    loads.extend_city_flux_model(
        warehouse, table(spark, "cities", *map(city, range(5))), stream_df
    ).awaitTermination()
    rows_per_task = [
        row["count"]
        for row in warehouse.read(loads.LIVE_FLUX_MODEL)
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 10_000 and max(rows_per_task) < 2_500


def test_streaming_monthly_climate_matches_batch_model(spark, warehouse, run_waves):
    cities_df = table(
        spark,
        "cities",
        city(1, country="BB"),
        city(2, lng=0.3, country="AA"),
        city(3, None, lng=-0.6),
    )
    days = ["2022-01-02", "2022-02-01", "2022-01-02"]
    weather_rows = [
        reading(day, t2m=280.0 + n, ws2m=float(n)) for n, day in enumerate(days)
    ]
    solar_rows = [
        reading(day, 0.1 * n, allsky_sfc_sw_dwn=100.0 * n)
        for n, day in enumerate(sorted(days))
    ]
    batches = [
        {"geos_daily": weather_rows[:2]},
        {"flux_daily": solar_rows[1:]},
        {"geos_daily": weather_rows[2:], "flux_daily": solar_rows[:1]},
    ]
    run_waves(partial(views.maintain_monthly_climate, warehouse, cities_df), batches)
    grids_df = models.union_grids(
        table(spark, "geos_daily", *weather_rows),
        table(spark, "flux_daily", *solar_rows),
    )
    expected_df = models.city_monthly_agg(
        models.join_climate_readings(cities_df, grids_df)
    )
    assert expected_df.count() == 3
    assert_same_rows(
        warehouse.read(views.LIVE_MONTHLY_MODEL).select(expected_df.columns),
        expected_df,
    )


def test_deduplication_drops_duplicates_and_keeps_revisions(warehouse, run_waves):
    initial_rows = [
        reading("2022-01-02", t2m=1.0, ws2m=NAN),
        reading("2022-01-02", t2m=1.0, ps=5.0),
        reading(None),
    ]
    later_rows = [
        reading("2022-01-02", landed="2026-01-01", t2m=1.0),
        reading("2022-01-02", t2m=2.0),
        reading("2022-03-01"),
    ]
    run_waves(
        partial(loads.keep_distinct_readings, warehouse, GEOS),
        [{"geos_daily": initial_rows}, {"geos_daily": later_rows}],
    )
    assert_same_rows(
        warehouse.read(loads.distinct_table_name(GEOS)).select("t2m"),
        [(1.0,), (2.0,), (None,)],
    )


def test_latest_map_ignores_late_arriving_older_readings(warehouse, run_waves):
    newer_rows = [
        reading("2022-05-01", landed="2022-05-02", t2m=t2m)
        for t2m in (274.15, 275.15, NAN)
    ]
    late_rows = [reading("2022-01-01", landed="2023-01-01", t2m=300.0)]
    run_waves(
        partial(views.maintain_latest_map, warehouse),
        [{"geos_daily": newer_rows}, {"geos_daily": late_rows}],
    )
    assert_same_rows(
        warehouse.read(views.LATEST_MAP_TABLE),
        [(0.0, 0.0, at("2022-05-01"), at("2022-05-02"), 2.0, 3)],
    )


def test_day_is_ready_once_both_products_have_landed(warehouse, run_waves):
    weather_rows = [
        reading("2022-01-01", landed="2022-01-02"),
        reading("2022-01-01"),
        reading("2022-01-02"),
        reading(None),
    ]
    solar_rows = [reading("2022-01-01T12:00", lon=None, landed="2022-01-05")]
    run_waves(
        partial(views.track_readiness, warehouse),
        [{"geos_daily": weather_rows}, {"flux_daily": solar_rows}],
    )
    readiness_df = warehouse.read(views.READINESS_TABLE).select(
        "obs_date", "geos_rows", "flux_rows", "ready_at"
    )
    assert_same_rows(
        readiness_df,
        [
            (parse_date("2022-01-01"), 2, 1, at("2022-01-05")),
            (parse_date("2022-01-02"), 1, 0, None),
        ],
    )
