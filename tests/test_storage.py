"""Tests for the data lake, warehouse and shared workspace directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from gridclime.periods import day_range
from gridclime.plans.load import append_facts, initialize_tables
from gridclime.products import FLUX, GEOS
from gridclime.session import (
    CHECKPOINT_DIR,
    LOCAL_WORK_DIR,
    TABLES_DIR,
    create_local_df,
    new_workspace_path,
    get_shared_root,
)
from gridclime.storage.lake import FlatLake
from gridclime.storage.warehouse import Warehouse
from tests.builders import (
    NAN,
    at,
    list_data_files,
    parse_date,
    reading,
    session_settings,
    table,
)
from tests.compare import assert_same_rows


def _make_daily_df(spark, *days: str, column: str = "v", value: float = 1.0):
    return create_local_df(
        spark,
        [(value, parse_date(day)) for day in days],
        f"{column} double, file_date date",
    )


def _corrupt_partition(location: str, partition_dir: str) -> None:
    """Overwrite a partition's Parquet files with invalid bytes so that reading any of them fails."""
    files = list(Path(location.removeprefix("file:"), partition_dir).rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not parquet")


def test_lake_write_overwrites_only_matching_day_partitions(spark, lake):
    lake.write(GEOS, _make_daily_df(spark, "2022-01-31", "2022-02-01", "2022-02-02"))
    lake.write(FLUX, _make_daily_df(spark, "2022-02-01", value=NAN))
    lake.write(GEOS, _make_daily_df(spark, "2022-02-01", column="added", value=2.0))
    expected = [
        (parse_date("2022-01-31"), 1.0, None),
        (parse_date("2022-02-01"), None, 2.0),
        (parse_date("2022-02-02"), 1.0, None),
    ]
    assert_same_rows(lake.read(GEOS).select("file_date", "v", "added"), expected)
    assert_same_rows(lake.read(FLUX), [(None, parse_date("2022-02-01"))])
    (file,) = list_data_files(lake.location(FLUX))
    assert file.startswith("year=2022/month=2/day=1/") and file.endswith(".gz.parquet")


def test_lake_read_prunes_day_partitions(spark, lake):
    days_in_range = ["2022-11-30", "2022-12-15", "2023-06-01", "2024-01-01"]
    lake.write(GEOS, _make_daily_df(spark, "2022-11-29", *days_in_range, "2024-01-10"))
    _corrupt_partition(lake.location(GEOS), "year=2022/month=11/day=29")
    _corrupt_partition(lake.location(GEOS), "year=2024/month=1/day=10")
    assert_same_rows(
        lake.read(GEOS, day_range("2022-11-30", "2024-01-01")),
        [(1.0, parse_date(day)) for day in days_in_range],
    )


def test_lake_read_returns_empty_df_for_missing_days(spark, lake):
    assert lake.read(GEOS).isEmpty()
    lake.write(GEOS, _make_daily_df(spark, "2022-01-01"))
    assert lake.read(GEOS, []).isEmpty()
    assert lake.read(GEOS, [parse_date("2022-01-02")], "v double").dtypes == [
        ("v", "double"),
        ("file_date", "date"),
    ]


def test_flat_lake_filters_by_row_timestamp(spark, tmp_path):
    for day in ("2022-01-31", "2022-02-01T12:00", "2022-02-02"):
        table(spark, "flux_daily", reading(day), reading(None)).write.parquet(
            f"{tmp_path}/flux/{day[:7]}/{day[:10]}"
        )
    lake = FlatLake(spark, f"{tmp_path}/{{product}}/*/*")
    assert_same_rows(
        lake.read(FLUX, [parse_date("2022-02-01")]).select("time"),
        [(at("2022-02-01T12:00"),)],
    )
    assert (lake.read(FLUX).count(), lake.read(GEOS).count()) == (3, 0)


def test_new_catalog_recovers_existing_tables(spark, warehouse):
    initialize_tables(warehouse)
    append_facts(
        warehouse,
        FLUX,
        table(spark, "flux_daily", reading("2022-01-31"), reading(None)),
    )

    restarted_warehouse = Warehouse(spark, warehouse.root, database="after_restart")
    initialize_tables(restarted_warehouse)
    append_facts(
        restarted_warehouse, FLUX, table(spark, "flux_daily", reading("2022-02-01"))
    )
    months_df = spark.sql("SELECT dt FROM after_restart.flux_table_partitioned")
    assert_same_rows(
        months_df, [(parse_date("2022-01-01"),), (parse_date("2022-02-01"),), (None,)]
    )
    assert restarted_warehouse.read(FLUX.fact_table).schema == FLUX.fact_schema


def test_read_period_prunes_month_partitions(spark, warehouse):
    days = ["2022-02-28", "2022-03-01", "2022-03-31T23:00", "2022-04-01"]
    append_facts(warehouse, FLUX, table(spark, "flux_daily", *map(reading, days)))
    for partition_dir in ("dt=2022-02-01", "dt=2022-04-01"):
        _corrupt_partition(warehouse.location(FLUX.fact_table), partition_dir)
    assert (
        warehouse.read_period(
            FLUX.fact_table, at("2022-03-01"), at("2022-04-01")
        ).count()
        == 2
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    skewed_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "xxhash64(id) AS value", "if(id % 3 = 0, 0, id % 50) AS part"
    )
    warehouse.append("skewed", skewed_df, ["part"])
    partition_dirs = [
        file.split("/")[0] for file in list_data_files(warehouse.location("skewed"))
    ]
    assert partition_dirs.count("part=0") > 2


def test_warehouse_rejects_writes_that_would_corrupt_table(spark, warehouse):
    df = spark.range(3).withColumns({"month": lit(1), "day": lit(2)})
    warehouse.append("by_month", df, ["month"])
    with pytest.raises(ValueError, match="would lose rows"):
        warehouse.replace_partitions("by_month", df, ["month", "day"])
    df.write.saveAsTable(warehouse.identifier("made_elsewhere"), partitionBy="month")
    with pytest.raises(ValueError, match="would lose rows"):
        warehouse.replace_partitions("made_elsewhere", df, ["month"])
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.append("by_month", df.withColumnRenamed("id", "other"), ["month"])
    with pytest.raises(LookupError):
        warehouse.read("never_created")


def test_report_overwrites_rows_and_schema_and_stores_all_findings(
    spark, warehouse, caplog
):
    warehouse.rebuild("findings", spark.range(5))
    findings_df = warehouse.report("findings", spark.range(25).toDF("finding"))
    assert (findings_df.columns, findings_df.count()) == (["finding"], 25)
    assert "findings: 25 in all" in caplog.text


def test_rebuild_drops_stale_partitions_and_rejects_overwriting_source_table(
    spark, warehouse
):
    warehouse.rebuild(
        "numbers", spark.range(4).selectExpr("id", "id % 2 AS part"), ["part"]
    )
    rebuilt_df = warehouse.rebuild(
        "numbers", spark.range(1).selectExpr("id", "id AS part"), ["part"]
    )
    with pytest.raises(AnalysisException, match="also being read"):
        warehouse.rebuild("numbers", rebuilt_df, ["part"])
    assert (
        rebuilt_df.collect() == [(0, 0)]
        and len(list_data_files(warehouse.location("numbers"))) == 1
    )


def test_workspace_path_uses_configured_checkpoint_dir(spark):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_DIR: "hdfs://shared/scratch/"}):
            assert new_workspace_path(spark).startswith(
                "hdfs://shared/scratch/gridclime-"
            )


@pytest.mark.parametrize(
    ("named", "expected"),
    [("/callers/folder", "/callers/folder"), ("", "file:/tables/work")],
)
def test_local_shared_root_falls_back_to_env_var_then_warehouse_dir(
    monkeypatch, named, expected
):
    monkeypatch.setenv(LOCAL_WORK_DIR, named)
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[8]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/tables"}, sparkContext=context
    )
    assert get_shared_root(session) == get_shared_root(session) == expected


def test_temporary_warehouse_uses_configured_tables_dir(spark, tmp_path):
    with session_settings(spark, {TABLES_DIR: str(tmp_path)}):
        assert Warehouse.temporary(spark).root.startswith(f"file:{tmp_path}/run-")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
