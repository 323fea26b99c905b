"""Tests for ingesting downloads into the lake and loading fact tables. All files, even corrupt ones, are synthetic."""

from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count, lit, to_date

from gridclime.plans import backfill, ingest, load
from gridclime.plans.backfill import ResumableBackfill
from gridclime.products import FLUX, GEOS
from gridclime.storage.lake import FlatLake
from tests.builders import (
    at,
    list_data_files,
    download,
    make_grid_file,
    parse_date,
    reading,
    table,
)
from tests.compare import assert_same_rows

DATE_RANGE = ("2022-01-30", "2022-02-02")
DELIVERED_DAYS = ["2022-01-30", "2022-02-01", "2022-02-02"]


@pytest.fixture
def downloads(spark):
    """Downloads for three weather days and one solar day, plus one failed download. Each file has 12 grid points."""
    successful = [
        download(file_id, GEOS, day, float(file_id))
        for file_id, day in enumerate(DELIVERED_DAYS)
    ]
    failed = download(9, GEOS, "2022-01-31", status=404)
    return table(
        spark, "source_files", *successful, download(8, FLUX, "2022-02-01"), failed
    )


def _count_rows_per_day(warehouse, product) -> dict[str, int]:
    return dict(
        warehouse.read(product.fact_table)
        .groupBy(to_date("time").cast("string"))
        .count()
        .collect()
    )


def test_ingest_selects_latest_complete_file_per_tile(
    spark, lake, warehouse, either_join_path
):
    day = "2022-01-30"
    attempts_df = table(
        spark,
        "source_files",
        download(7, GEOS, day, fetched="2022-02-01"),
        download(1, GEOS, day, fetched="2022-02-02"),
        download(2, GEOS, day, fetched="2022-02-02"),
        download(
            3,
            GEOS,
            day,
            fetched="2022-03-01",
            content=make_grid_file(day, 9.0, GEOS.measures)[:-1],
        ),
        download(4, GEOS, day, fetched="2022-03-02", status=503),
        download(5, GEOS, day, fetched="2022-01-31", tile="east"),
        {**download(6, GEOS, day), "product": "Geos"},
    )
    ingest.ingest_day(attempts_df, lake, warehouse, day)
    tiles_df = ingest.summarise_lake_by_tile(lake, GEOS).select(
        "tile", "file_id", "lake_rows", "lead_values"
    )
    assert_same_rows(tiles_df, [("west", 2, 12, 11), ("east", 5, 12, 11)])
    problems_df = warehouse.read(ingest.PROBLEMS_TABLE).select("file_id", "problem")
    assert_same_rows(
        problems_df,
        [
            (3, "cut off in the data of CDD10"),
            (4, "status 503"),
            (6, "unknown product"),
        ],
    )


def test_ingest_is_idempotent_and_warns_for_each_skipped_day(
    downloads, lake, warehouse, caplog
):
    ingest.ingest_range(downloads, lake, warehouse, *DATE_RANGE)
    caplog.clear()
    reports = ingest.ingest_range(downloads, lake, warehouse, *DATE_RANGE)
    assert lake.read(GEOS).count() == 36
    assert reports[GEOS] == load.DayReport(
        [parse_date(day) for day in DELIVERED_DAYS], [parse_date("2022-01-31")]
    )
    assert (
        caplog.text.count("Skipped geos of"),
        caplog.text.count("Skipped flux of"),
    ) == (1, 3)


def test_backfill_writes_all_variables_to_lake_and_only_measures_to_fact_tables(
    downloads, lake, warehouse
):
    backfill.backfill(downloads, lake, warehouse, *DATE_RANGE)
    facts_df = warehouse.read(GEOS.fact_table)
    assert "extra" in lake.read(GEOS).columns and facts_df.schema == GEOS.fact_schema
    monthly_counts_df = facts_df.groupBy("dt").agg(count("*"), count("t2m"))
    assert_same_rows(
        monthly_counts_df,
        [(parse_date("2022-01-01"), 12, 11), (parse_date("2022-02-01"), 24, 22)],
    )

    report = load.load_day(lake, warehouse, "2022-02-02")
    assert (report[GEOS].done, report[FLUX].skipped) == (
        [parse_date("2022-02-02")],
    ) * 2
    assert _count_rows_per_day(warehouse, GEOS) == {
        "2022-01-30": 12,
        "2022-02-01": 12,
        "2022-02-02": 24,
    }


def test_replace_load_includes_all_tiles_for_day_and_preserves_rest_of_month(
    spark, downloads, lake, warehouse
):
    ingest.ingest_range(downloads, lake, warehouse, *DATE_RANGE)
    load.initialize_tables(warehouse)
    for _ in range(2):
        load.load_range(lake, warehouse, *DATE_RANGE)
    load.load_range(lake, warehouse, *DATE_RANGE, replace=True)
    second_tile_df = table(
        spark,
        "source_files",
        download(20, GEOS, "2022-02-01", fetched="2025-06-01", tile="east"),
    )
    ingest.ingest_day(downloads.union(second_tile_df), lake, warehouse, "2022-02-01")
    for _ in range(2):
        load.load_day(lake, warehouse, "2022-02-01", replace=True)
    assert _count_rows_per_day(warehouse, GEOS) == {
        "2022-01-30": 12,
        "2022-02-01": 24,
        "2022-02-02": 12,
    }


@pytest.mark.parametrize("replace", [False, True])
def test_loads_flat_lake_of_daily_files_written_by_pandas(
    spark, warehouse, tmp_path, replace
):
    measures = {measure.upper(): np.float32([1.5, np.nan]) for measure in FLUX.measures}
    day_pdf = pd.DataFrame(
        {
            "time": pd.Timestamp("2022-01-02").as_unit("us"),
            "lat": 0.5,
            "lon": [0.5, 1.5],
            **measures,
        }
    )
    (tmp_path / "flux/2022/01").mkdir(parents=True)
    day_pdf.to_parquet(
        tmp_path / "flux/2022/01/flux_2022_01_02.parquet", compression="gzip"
    )

    flat_lake = FlatLake(spark, f"{tmp_path}/{{product}}/*/*/*.parquet")
    load.load_day(flat_lake, warehouse, "2022-01-02", replace=replace)
    loaded_df = warehouse.read(FLUX.fact_table).select("time", "lon", "toa_sw_dwn")
    assert_same_rows(
        loaded_df, [(at("2022-01-02"), 0.5, 1.5), (at("2022-01-02"), 1.5, None)]
    )


def test_reversed_date_range_loads_nothing(downloads, lake, warehouse):
    backfill.backfill(downloads, lake, warehouse, *reversed(DATE_RANGE))
    assert lake.read(GEOS).isEmpty() and warehouse.read(GEOS.fact_table).isEmpty()


def test_daily_run_defaults_to_today_and_loads_products_independently(
    spark, lake, warehouse
):
    today = datetime.now(UTC).date().isoformat()
    attempts_df = table(
        spark, "source_files", download(1, GEOS, today), download(2, GEOS, "2022-01-01")
    )
    backfill.daily_run(attempts_df, lake, warehouse)
    assert (
        _count_rows_per_day(warehouse, GEOS),
        _count_rows_per_day(warehouse, FLUX),
    ) == ({today: 12}, {})
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        backfill.daily_run(attempts_df, lake, warehouse, "01/02/2022")


def test_load_fails_on_missing_measure(spark, downloads, lake, warehouse):
    invalid_download = download(
        20,
        GEOS,
        "2022-01-31",
        content=make_grid_file("2022-01-31", 1.0, GEOS.measures[1:]),
    )
    downloads = downloads.union(table(spark, "source_files", invalid_download))
    with pytest.raises(load.SchemaMismatchError, match="t2m"):
        backfill.backfill(downloads, lake, warehouse, *DATE_RANGE)

    ingest.ingest_range(downloads, lake, warehouse, *DATE_RANGE)
    for date_range in (("2022-01-31", "2022-01-31"), DATE_RANGE):
        with pytest.raises(load.SchemaMismatchError, match="t2m"):
            load.load_range(lake, warehouse, *date_range, [GEOS])
    assert warehouse.read(GEOS.fact_table).isEmpty()


def test_backfill_fails_before_writing_when_one_tile_lacks_a_measure(
    spark, downloads, lake, warehouse
):
    invalid_tile = download(
        20,
        GEOS,
        DELIVERED_DAYS[0],
        tile="east",
        content=make_grid_file(DELIVERED_DAYS[0], 1.0, GEOS.measures[1:]),
    )
    with pytest.raises(load.SchemaMismatchError, match="t2m"):
        backfill.backfill(
            downloads.union(table(spark, "source_files", invalid_tile)),
            lake,
            warehouse,
            *DATE_RANGE,
        )
    assert not list_data_files(lake.root) and warehouse.read(GEOS.fact_table).isEmpty()


def test_load_reads_only_files_in_date_range_and_validates_each_schema(
    spark, warehouse, tmp_path
):
    (lake_dir := tmp_path / "day files").mkdir()
    for day, measures in ((1, FLUX.measures), (2, FLUX.measures[1:])):
        columns = {
            "time": pd.Timestamp(2022, 1, day).as_unit("us"),
            "lat": 0.5,
            "lon": [0.5],
        }
        day_pdf = pd.DataFrame(
            columns | dict.fromkeys(map(str.upper, measures), np.nan)
        )
        day_pdf.to_parquet(lake_dir / f"flux_2022_01_0{day}.parquet")
    # This file is deliberately corrupt, so any attempt to read it fails.
    (lake_dir / "flux_2022_01_03.parquet").write_bytes(b"not Parquet")

    flat_lake = FlatLake(spark, f"{lake_dir}/{{product}}_*.parquet")
    with pytest.raises(
        load.SchemaMismatchError, match="toa_sw_dwn in .*flux_2022_01_02"
    ):
        load.load_range(flat_lake, warehouse, "2022-01-01", "2022-01-02")
    assert not list_data_files(warehouse.root)
    load.load_day(flat_lake, warehouse, "2022-01-01")
    assert _count_rows_per_day(warehouse, FLUX) == {"2022-01-01": 1}


def test_unsorted_input_partitions_write_one_file_per_output_partition(
    spark, lake, warehouse
):
    value_exprs = (f"double(id) AS {name}" for name in ("lon", "lat", *FLUX.measures))
    df = spark.range(0, 5_000, 1, 40).selectExpr(
        "timestamp_seconds(id % 40 * 86400) AS time", *value_exprs
    )
    lake.write_by_time(FLUX, df)
    load.append_facts(warehouse, FLUX, df)
    assert (len(list_data_files(lake.root)), len(list_data_files(warehouse.root))) == (
        40,
        2,
    )


def test_catch_up_is_idempotent_and_leaves_other_products_unchanged(
    downloads, lake, warehouse, caplog
):
    backfill.backfill(downloads.where("product = 'geos'"), lake, warehouse, *DATE_RANGE)
    geos_files = list_data_files(lake.location(GEOS)), list_data_files(
        warehouse.location(GEOS.fact_table)
    )
    caplog.clear()
    loaded_days = [
        backfill.catch_up(downloads, lake, warehouse, *DATE_RANGE, [FLUX])[FLUX].done
        for _ in range(2)
    ]
    assert loaded_days == [[parse_date("2022-02-01")], []] and _count_rows_per_day(
        warehouse, FLUX
    ) == {"2022-02-01": 12}
    assert (
        list_data_files(lake.location(GEOS)),
        list_data_files(warehouse.location(GEOS.fact_table)),
    ) == geos_files
    assert (
        caplog.text.count("Skipped flux of") == 6 and "Skipped geos" not in caplog.text
    )


def test_load_fails_on_measure_type_mismatch(spark):
    with pytest.raises(load.SchemaMismatchError, match="rh2m as string"):
        load.fact_rows(
            GEOS,
            table(spark, "geos_daily", reading("2022-01-01")).withColumn(
                "rh2m", lit("damp")
            ),
        )


def test_resumed_backfill_processes_only_unfinished_days(downloads, lake, warehouse):
    job = ResumableBackfill(downloads, lake, warehouse)
    assert job.run(*DATE_RANGE, pause_at="2022-02-01") == {
        FLUX: [],
        GEOS: [parse_date("2022-01-30")],
    }
    assert lake.read(GEOS).count() == 24
    files_before_resume = list_data_files(lake.root)

    assert job.run(*DATE_RANGE, days_per_step=2) == {
        FLUX: [parse_date("2022-02-01")],
        GEOS: [parse_date("2022-02-01"), parse_date("2022-02-02")],
    }
    assert files_before_resume < list_data_files(lake.root)
    assert job.run(*DATE_RANGE) == {FLUX: [], GEOS: []}
    assert _count_rows_per_day(warehouse, GEOS) == dict.fromkeys(DELIVERED_DAYS, 12)


def test_resume_does_not_duplicate_committed_files_missing_from_catalog(
    downloads, lake, warehouse
):
    job = ResumableBackfill(downloads, lake, warehouse)
    job.run(*DATE_RANGE, pause_at=DELIVERED_DAYS[0])
    load.fact_rows(GEOS, lake.read(GEOS)).write.parquet(
        warehouse.location(GEOS.fact_table), "append", "dt"
    )
    job.run(*DATE_RANGE)
    assert _count_rows_per_day(warehouse, GEOS) == dict.fromkeys(DELIVERED_DAYS, 12)


@pytest.mark.parametrize("rows_committed", [0, 17, 36])
def test_interrupted_append_recovers_without_data_loss_or_duplicates(
    downloads, lake, warehouse, monkeypatch, rows_committed
):
    def append_then_crash(target_warehouse, product, df):
        load.append_facts(target_warehouse, product, df.limit(rows_committed))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "append_facts", append_then_crash)
        ResumableBackfill(downloads, lake, warehouse).run(*DATE_RANGE)
    ResumableBackfill(downloads, lake, warehouse).run(*DATE_RANGE)
    for product in (FLUX, GEOS):
        assert_same_rows(
            warehouse.read(product.fact_table),
            load.fact_rows(product, lake.read(product)),
        )
    assert _count_rows_per_day(warehouse, GEOS) == dict.fromkeys(DELIVERED_DAYS, 12)
