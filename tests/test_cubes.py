"""Tests for fetching cube stores by URI and loading the radiation tables. Stores and corruption are synthetic."""

from contextlib import nullcontext
from functools import partial

import numpy as np

from gridclime.periods import period_bounds
from gridclime.plans import cubes, radiation
from gridclime.session import create_local_df
from gridclime.sources import zarr
from tests.builders import at
from tests.compare import assert_same_rows
from tests.grid_files import ZLIB, make_axes, netcdf_bytes, variable, zarr_objects


def _make_arrays(value: float, days=(0, 1, 2, 3, 4), name: str = "AIRMASS") -> dict:
    """Build arrays for two grid points at day offsets from 30 January, chunked by two days and one point."""
    cube = np.full((len(days), 1, 2), value)
    chunked_array = variable(
        cube, ("lon", "time", "lat"), chunks=(1, 2, 1), separator="/", **ZLIB
    )
    return make_axes(
        list(days), [0.5], [0.5, 1.5], "days since 2022-01-30 00:00:00"
    ) | {name: chunked_array}


def _make_objects_df(spark, objects):
    return create_local_df(
        spark, list(objects.items()), "object_key string, content binary"
    )


def test_fetches_only_chunks_for_selected_period_and_variables(spark, warehouse):
    remote_objects = zarr_objects(
        "good", _make_arrays(1.0) | _make_arrays(2.0, name="OTHER")
    ) | zarr_objects("no_axis", _make_arrays(1.0))
    del remote_objects["good/AIRMASS/0/2/0"], remote_objects["no_axis/lon/0"]
    remote_objects["good/AIRMASS/1/2/0"] = b"damaged"

    def fake_get(uri: str) -> tuple[int, bytes | None]:
        key = uri.removeprefix("made-up:/")
        if "OTHER" in key or key.endswith("/0/0") or key.startswith("no_axis/AIRMASS"):
            raise PermissionError(key)
        return (200, remote_objects[key]) if key in remote_objects else (404, None)

    stores_df = create_local_df(
        spark, [("good",), ("good",), ("no_axis",), ("nowhere",)], "store string"
    )
    fetch_objects = partial(
        cubes.request, "made-up:/", client=lambda: nullcontext(fake_get)
    )
    chunks_df = cubes.fetch_stores(
        warehouse, stores_df, fetch_objects, ["AIRMASS"], period_bounds("2022-02")
    )
    expected = [
        *(
            (f"good/AIRMASS/{lon}/1/0", at("2022-02-01"), at("2022-02-02"), "fetched")
            for lon in (0, 1)
        ),
        ("good/AIRMASS/0/2/0", at("2022-02-03"), at("2022-02-03"), "absent"),
        ("good/AIRMASS/1/2/0", at("2022-02-03"), at("2022-02-03"), "damaged"),
    ]
    assert_same_rows(
        chunks_df.select("object_key", "first_time", "last_time", "outcome"), expected
    )
    problem_counts_df = warehouse.read(cubes.PROBLEMS_TABLE).groupBy("store").count()
    assert_same_rows(problem_counts_df, [("good", 2), ("no_axis", 1), ("nowhere", 1)])
    assert (
        zarr.scan_stores(warehouse.read(cubes.OBJECTS_TABLE), ["AIRMASS"])
        .filter("airmass = 1")
        .count()
        == 4
    )


def test_load_overwrites_only_target_period(spark, warehouse):
    store_names = ("hourly_a", "monthly_a", "stray")
    objects_df = _make_objects_df(
        spark,
        {
            key: content
            for name in store_names
            for key, content in zarr_objects(name, _make_arrays(1.0)).items()
        },
    )
    for _ in range(2):
        radiation.load_stores(warehouse, "hourly", objects_df)
    assert warehouse.read("radiation_hourly").count() == 10
    assert warehouse.read("radiation_hourly_problems").collect() == [
        ("stray", "its name has no cadence")
    ]

    revised_content = netcdf_bytes(_make_arrays(7.0, days=(2, 2.5, 3), name="NEW"))
    files_df = create_local_df(
        spark,
        [("revised.nc", revised_content), ("cut.nc", revised_content[:9])],
        "path string, content binary",
    )
    for period in ("2022-02-01", "2022-01"):
        radiation.load_files(warehouse, "hourly", files_df, period_bounds(period))
    loaded_df = (
        warehouse.read("radiation_hourly")
        .filter("lon = 0.5")
        .select("time", "airmass", "new")
    )
    unchanged_rows = [(at(day), 1.0, None) for day in ("2022-02-02", "2022-02-03")]
    assert_same_rows(
        loaded_df,
        [
            (at("2022-02-01"), None, 7.0),
            (at("2022-02-01T12:00"), None, 7.0),
            *unchanged_rows,
        ],
    )
    assert warehouse.read("radiation_hourly_problems").select("path").collect() == [
        ("cut.nc",)
    ]
