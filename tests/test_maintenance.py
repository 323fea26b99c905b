"""Tests for fact table compaction and schema evolution. All files are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gridclime.plans import backfill, load, maintenance
from gridclime.products import GEOS
from gridclime.session import checkpoint
from tests.builders import (
    list_data_files,
    download,
    make_grid_file,
    parse_date,
    reading,
    table,
)
from tests.compare import assert_same_rows


@pytest.fixture
def facts(spark, warehouse):
    """A fact table with five three-row January files, two one-row February files and two rows with null timestamps."""
    rows = [reading(f"2022-01-0{day}", t2m=float(day)) for day in range(1, 6)] * 3
    rows += [reading("2022-02-01"), reading("2022-02-02"), reading(None), reading(None)]
    load.append_facts_by_day(warehouse, GEOS, table(spark, "geos_daily", *rows))
    return checkpoint(warehouse.read(GEOS.fact_table))


def test_compaction_minimizes_file_count_only_in_selected_partitions(warehouse, facts):
    table_dir = warehouse.location(GEOS.fact_table)
    other_files = {
        file for file in list_data_files(table_dir) if not file.startswith("dt=2022-01")
    }
    report_df = maintenance.compact(
        warehouse, GEOS.fact_table, [parse_date("2022-01-20")], rows_per_file=7
    )
    assert report_df.collect() == [
        (parse_date("2022-01-01"), 5, 15, 3, 15)
    ] and other_files < list_data_files(table_dir)

    report_df = maintenance.compact(warehouse, GEOS.fact_table, rows_per_file=7)
    assert_same_rows(
        report_df,
        [
            (parse_date("2022-01-01"), 3, 15, 3, 15),
            (parse_date("2022-02-01"), 2, 2, 1, 2),
            (None, 1, 2, 1, 2),
        ],
    )
    compacted_files = list_data_files(table_dir)
    maintenance.compact(warehouse, GEOS.fact_table, rows_per_file=7)
    assert list_data_files(table_dir) == compacted_files

    assert (
        maintenance.compact(warehouse, GEOS.fact_table, rows_per_file=1)
        .agg(F.sum("files_after"))
        .first()[0]
        == 19
    )
    load.append_facts(warehouse, GEOS, facts)
    assert_same_rows(warehouse.read(GEOS.fact_table), facts.union(facts))


@pytest.mark.parametrize("rows_left", [0, 4, 15])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    warehouse, facts, monkeypatch, rows_left
):
    def crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "replace_partitions", crash)
        maintenance.compact(warehouse, GEOS.fact_table)
    january_df = facts.filter("dt = '2022-01-01'")
    warehouse.replace_rows(
        GEOS.fact_table,
        january_df.limit(rows_left),
        [parse_date("2022-01-01")],
        lit(True),
    )
    assert warehouse.read(GEOS.fact_table).count() == rows_left + 4

    maintenance.compact(warehouse, GEOS.fact_table)
    assert_same_rows(warehouse.read(GEOS.fact_table), facts)
    assert len(list_data_files(warehouse.location(GEOS.fact_table))) == 3


def test_added_measure_preserves_existing_rows_and_is_populated_by_later_loads(
    spark, lake, warehouse
):
    without_extra = download(
        1, GEOS, "2022-01-01", content=make_grid_file("2022-01-01", 1.0, GEOS.measures)
    )
    downloads_df = table(
        spark,
        "source_files",
        without_extra,
        *(download(n, GEOS, f"2022-01-0{n}", float(n)) for n in (2, 3)),
    )
    backfill.backfill(downloads_df, lake, warehouse, "2022-01-01", "2022-01-02")
    load.load_day(lake, warehouse, "2022-01-02")
    original_df = checkpoint(warehouse.read(GEOS.fact_table))

    for _ in range(2):
        assert maintenance.add_measures(lake, warehouse, GEOS, ["EXTRA"]).collect() == [
            (parse_date("2022-01-01"), "extra")
        ]
        assert_same_rows(warehouse.read(GEOS.fact_table).drop("extra"), original_df)
    backfill.daily_run(downloads_df, lake, warehouse, "2022-01-03")
    load.load_day(lake, warehouse, "2022-01-01", replace=True)
    value_counts_df = (
        warehouse.read(GEOS.fact_table)
        .filter("t2m IS NOT NULL")
        .groupBy("t2m", "extra")
        .count()
    )
    assert_same_rows(value_counts_df, [(1.0, None, 11), (2.0, 2.0, 22), (3.0, 3.0, 11)])


def test_add_measures_matches_duplicate_facts_to_lake_rows_one_to_one(
    spark, lake, warehouse, either_join_path
):
    geos_df = table(
        spark,
        "geos_daily",
        *(reading("2022-01-01", lon=None, ps=value) for value in (1.0, 1.0, 2.0, None)),
    )
    lake.write_by_time(GEOS, geos_df)
    load.append_facts(
        warehouse,
        GEOS,
        geos_df.union(table(spark, "geos_daily", reading("2022-01-02"))),
    )
    maintenance.add_measures(lake, warehouse, GEOS, ["ps"])
    assert_same_rows(
        warehouse.read(GEOS.fact_table).select("ps"),
        [(1.0,), (1.0,), (2.0,), (None,), (None,)],
    )
