"""End-to-end CLI tests, from a local mirror of synthetic grid files to the monthly table."""

import numpy as np
import pytest

from gridclime.cli import main
from gridclime.plans.fetch import DOWNLOADS_TABLE
from gridclime.plans.models import MONTHLY_MODEL
from gridclime.products import GEOS, PRODUCTS
from gridclime.storage.warehouse import Warehouse
from tests.builders import make_grid_file
from tests.compare import assert_same_rows
from tests.grid_files import make_axes, variable, zarr_objects


@pytest.fixture
def addresses(tmp_path) -> list[str]:
    for product in PRODUCTS:
        for day in ("2022-01-31", "2022-02-01"):
            (tmp_path / f"{product.name}_{day}.nc").write_bytes(
                make_grid_file(day, 300.0, product.measures)
            )
    return [
        f"--address={product.name}={tmp_path.as_uri()}/{{product}}_{{yyyy-MM-dd}}.nc"
        for product in PRODUCTS
    ]


def test_builds_monthly_table_from_downloads(spark, tmp_path, addresses, capsys):
    root_arg = f"--root={tmp_path}/store"
    cities_csv = (
        "city,city_ascii,lat,lng,country,population,id\nÁlta,Alta,1.5,1.5,Norland,5,1\n"
    )
    (tmp_path / "cities.csv").write_text(cities_csv, "utf-8")
    main(["init", root_arg])
    main(["load-cities", root_arg, str(tmp_path / "cities.csv")])
    main(
        [
            "run",
            root_arg,
            *addresses,
            "--start=2022-01-30",
            "--end=2022-01-31",
            "--resumable",
        ]
    )
    main(["ingest", root_arg, *addresses, "--date=2022-02-01"])
    main(["load", root_arg, "--date=2022-02-01"])
    main(["build-models", root_arg, "--join-radius=70000", "--all-cities"])

    monthly_df = Warehouse(spark, f"{tmp_path}/store/warehouse").read(MONTHLY_MODEL)
    assert_same_rows(
        monthly_df,
        [
            ("Álta", month, "Norland", 26.85, *[300.0] * 4)
            for month in ("January", "February")
        ],
    )
    assert "pass" in capsys.readouterr().out


def test_run_filters_products_and_skips_completed_downloads(spark, tmp_path, addresses):
    run_args = [
        "run",
        f"--root={tmp_path}/store",
        *addresses,
        "--start=2022-01-31",
        "--end=2022-02-01",
        "--resumable",
    ]
    warehouse = Warehouse(spark, f"{tmp_path}/store/warehouse")
    main([*run_args, "--products", "flux"])
    assert warehouse.read(DOWNLOADS_TABLE).count() == 2 and not warehouse.exists(
        GEOS.fact_table
    )
    for arguments in (run_args, run_args, [*run_args[:-1], "--catch-up"]):
        main(arguments)
        assert warehouse.read(DOWNLOADS_TABLE).count() == 4
    main(["load", run_args[1], "--date=2022-02-01", "--replace"])
    main(["add-measures", run_args[1], "geos", "T2MDEW"])
    main(["compact", run_args[1]])
    assert [warehouse.read(product.fact_table).count() for product in PRODUCTS] == [
        24,
        24,
    ]


def test_loads_hourly_table_from_cube_store_uri(spark, tmp_path):
    arrays = make_axes([0, 1], [0.5], [0.5], "hours since 2022-10-01") | {
        "AIRMASS": variable(np.ones((2, 1, 1)))
    }
    for key, content in zarr_objects("hourly.zarr", arrays).items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(content)
    main(["fetch-cubes", f"--root={tmp_path}/store", tmp_path.as_uri(), "hourly.zarr"])
    main(["load-radiation", f"--root={tmp_path}/store", "hourly", "--period=2022-10"])
    assert (
        Warehouse(spark, f"{tmp_path}/store/warehouse")
        .read("radiation_hourly")
        .filter("airmass = 1")
        .count()
        == 2
    )


def test_stream_loads_new_lake_days_exactly_once(spark, tmp_path, addresses):
    root_arg = f"--root={tmp_path}/store"
    for day in ("2022-02-01", "2022-01-31"):
        main(["ingest", root_arg, *addresses, f"--date={day}"])
        main(["stream", root_arg])
    main(["stream", root_arg, "--products", "geos"])
    assert (
        Warehouse(spark, f"{tmp_path}/store/warehouse").read(GEOS.fact_table).count()
        == 24
    )


def test_stream_with_replace_overwrites_reingested_day(spark, tmp_path, addresses):
    root_arg = f"--root={tmp_path}/store"
    main(["ingest", root_arg, *addresses, "--start=2022-01-31", "--end=2022-02-01"])
    main(["stream", root_arg, "--replace"])
    (tmp_path / "geos_2022-01-31.nc").write_bytes(
        make_grid_file("2022-01-31", 310.0, GEOS.measures)
    )
    main(["ingest", root_arg, *addresses, "--date=2022-01-31"])
    main(["stream", root_arg, "--replace"])
    facts_df = Warehouse(spark, f"{tmp_path}/store/warehouse").read(GEOS.fact_table)
    assert_same_rows(
        facts_df.groupBy("t2m").count(), [(300.0, 11), (310.0, 11), (None, 2)]
    )


def test_query_writes_result_to_parquet(spark, tmp_path, tiny_dir):
    main(["query", "exploration.time_extent", tiny_dir, f"--output={tmp_path}/extent"])
    assert spark.read.parquet(f"{tmp_path}/extent").count() == 4


@pytest.mark.parametrize(
    "arguments",
    [
        "load --root=unused --date=tomorrow",
        "load --root=unused --start=2022-01-01",
        "load --root=unused --products aerosol",
        "run --root=unused",
        "query models.nothing unused",
    ],
)
def test_invalid_arguments_fail_fast(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
