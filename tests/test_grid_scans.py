"""Tests that NetCDF and Zarr scans return the same rows for any layout, and none for unreadable files or stores."""

import importlib.util
import json
from datetime import timedelta
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    every,
    isnotnull,
    unix_seconds,
)

from gridclime.periods import period_bounds
from gridclime.session import create_local_df
from gridclime.sources import netcdf, zarr
from gridclime.sources.formats.cf import MissingDecoderError, to_epoch_micros
from gridclime.sources.formats.compression import decompress
from tests.builders import at, explain_plan
from tests.compare import assert_same_rows
from tests.grid_files import (
    AXES,
    ZLIB,
    Array,
    make_axes,
    netcdf_bytes,
    variable,
    zarr_objects,
)

HOURS = [0, 12, 24, 36, 48]
LATS = [-1.5, 0.5, 2.5]
LONS = [170.0, 175.0, 180.0, -175.0, -170.0, -165.0, -160.0]
UNITS = "hours since 2022-01-31 00:00:00"

CUBE = np.arange(5 * 3 * 7).reshape(5, 3, 7) / 4 + 10
CUBE[1, 2, 3] = np.nan
PACKED = np.nan_to_num((CUBE - 10) * 4, nan=-32768).astype("int16")
PACKING = {"scale_factor": 0.25, "add_offset": 10.0}

EXPECTED_ROWS = [
    (
        at("2022-01-31") + timedelta(hours=hour),
        lat,
        lon,
        None if np.isnan(value) else float(value),
    )
    for (hour, lat, lon), value in zip(
        product(HOURS, LATS, LONS), CUBE.ravel(), strict=True
    )
]


def _make_files_df(spark, contents):
    return create_local_df(spark, list(enumerate(contents)), "file int, content binary")


def _make_objects_df(spark, objects):
    return create_local_df(
        spark, list(objects.items()), "object_key string, content binary"
    )


def _make_default_store(name: str = "s") -> dict[str, bytes]:
    coordinates = make_axes(HOURS, LATS, LONS, UNITS)
    coordinates["time"].chunks = [2]
    return zarr_objects(
        name, coordinates | {"V": variable(CUBE, chunks=(2, 2, 4), **ZLIB)}
    )


def test_netcdf_scan_is_layout_independent(spark):
    encodings = [
        (CUBE, {}),
        (
            np.nan_to_num(CUBE, nan=-999.9).astype("float32"),
            {"_FillValue": np.float32(-999.9)},
        ),
        (PACKED, {"_FillValue": np.int16(-32768), **PACKING}),
    ]
    contents = [
        netcdf_bytes(
            make_axes(HOURS, LATS[::lat_step], LONS, UNITS)
            | {"V": variable(values[:, ::lat_step], dimensions, attributes)},
            version,
            unlimited=dimensions[0] if has_record_dim else None,
            history="x" * 50_001,
        )
        for dimensions, (values, attributes), has_record_dim, (
            version,
            lat_step,
        ) in product(permutations(AXES), encodings, [False, True], [(1, 1), (2, -1)])
    ]
    expected = [
        (file_id, "V", *row)
        for file_id in range(len(contents))
        for row in EXPECTED_ROWS
    ]
    assert_same_rows(netcdf.scan_values(_make_files_df(spark, contents)), expected)


def test_scan_cells_returns_one_column_per_requested_variable(spark, tmp_path):
    arrays = {
        "V": variable(CUBE),
        "OTHER": variable(CUBE),
        "lat_weight": Array(["lat"], np.ones(3)),
    }
    (tmp_path / "day.nc").write_bytes(
        netcdf_bytes(make_axes(HOURS, LATS, LONS, UNITS) | arrays)
    )
    files_df = netcdf.read_files(spark, f"{tmp_path}/*.nc")
    assert_same_rows(
        netcdf.inspect_files(files_df).drop("path"), [(None, ["V", "OTHER"], 105)]
    )
    assert_same_rows(
        netcdf.scan_cells(files_df.drop("path"), ["v", "absent"]),
        [(*row, None) for row in EXPECTED_ROWS],
    )


def test_scans_file_larger_than_one_batch(spark):
    cube = np.arange(2 * 361 * 576, dtype="int32").reshape(2, 361, 576)
    arrays = make_axes([0, 1], range(361), range(576), "seconds since 1970-01-01") | {
        "V": variable(cube, AXES[::-1])
    }
    cells_df = netcdf.scan_cells(_make_files_df(spark, [netcdf_bytes(arrays)]), ["v"])
    matches_index = col("v") == (unix_seconds("time") * 361 + col("lat")) * 576 + col(
        "lon"
    )
    assert cells_df.agg(
        count("*"), count_distinct("v"), every(matches_index)
    ).first() == (cube.size, cube.size, True)


@pytest.mark.parametrize("unlimited", [None, "time"])
def test_truncated_or_invalid_files_return_no_rows(spark, unlimited):
    valid_content = netcdf_bytes(
        make_axes(HOURS, LATS, LONS, UNITS) | {"V": variable(CUBE)}, unlimited=unlimited
    )
    # The error page and corrupt files are synthetic.
    contents = [
        None,
        b"<html>Try again later</html>",
        b"CDF\x05" + valid_content[4:],
        *(valid_content[:n] for n in range(len(valid_content))),
    ]
    assert netcdf.scan_values(_make_files_df(spark, contents)).isEmpty()
    assert netcdf.inspect_files(_make_files_df(spark, contents)).filter(
        isnotnull("problem")
    ).count() == len(contents)


@pytest.mark.parametrize(
    ("value", "units"),
    [
        (1.5, "days since 2022-01-01 00:00:00"),
        (30, "hours since 2022-1-1T06:00Z"),
        (-720, "minutes since 2022-01-03"),
        (1_641_124_800, "Seconds since 1970-01-01 00:00:00.0 UTC"),
    ],
)
def test_converts_cf_time_units_to_epoch_micros(value, units):
    assert (
        to_epoch_micros(np.array([value], float), units)[0]
        == at("2022-01-02T12:00").timestamp() * 1e6
    )


@pytest.mark.skipif(
    importlib.util.find_spec("netCDF4") is not None, reason="the decoder is installed"
)
def test_missing_netcdf4_package_is_reported_without_raising(spark):
    assert (
        "needs the netCDF4 package"
        in netcdf.inspect_files(_make_files_df(spark, [b"\x89HDF\r\n\x1a\n"]))
        .first()
        .problem
    )


@pytest.mark.skipif(
    importlib.util.find_spec("numcodecs") is not None, reason="the decoder is installed"
)
def test_missing_codec_package_raises_instead_of_returning_nulls():
    with pytest.raises(MissingDecoderError, match="numcodecs"):
        decompress(bytes(8), '{"id": "zfpy"}', 8)


@pytest.mark.parametrize("block_shape", [zarr.BLOCK_SHAPE, (3, 2, 3)])
def test_zarr_scan_is_layout_independent(spark, block_shape):
    layouts = list(product(permutations(AXES), "CF", "./"))
    objects = {}
    for index, (dimensions, order, separator) in enumerate(layouts):
        arrays = make_axes(HOURS, LATS, LONS, UNITS)
        arrays["time"].chunks, arrays["lon"].chunks = [2], [4]
        arrays["V"] = variable(
            CUBE.astype(">f4"),
            dimensions,
            chunks=(2, 3, 4),
            order=order,
            fill_value="NaN",
            **ZLIB,
        )
        arrays["W"] = variable(
            PACKED,
            dimensions[::-1],
            PACKING,
            chunks=(9, 1, 2),
            separator=separator,
            fill_value=-32768,
        )
        objects |= zarr_objects(f"s{index}", arrays)
    expected = [
        (f"s{index}", *row, row[-1])
        for index in range(len(layouts))
        for row in EXPECTED_ROWS
    ]
    assert_same_rows(
        zarr.scan_stores(
            _make_objects_df(spark, objects), ["V", "W"], block_shape=block_shape
        ),
        expected,
    )


def test_missing_chunks_return_nulls_and_corrupt_stores_return_no_rows(spark):
    store_names = [
        "holes",
        "no_data",
        "no_metadata",
        "cut_metadata",
        "no_axis_chunk",
        "bad_axis_chunk",
    ]
    objects = {
        key: content
        for name in store_names
        for key, content in _make_default_store(name).items()
        if "no_data/V" not in key
    }
    # Simulate missing and corrupt objects.
    del (
        objects["holes/V/2.0.0"],
        objects["no_metadata/.zmetadata"],
        objects["no_axis_chunk/time/1"],
    )
    objects["holes/V/2.1.0"] = objects["bad_axis_chunk/lat/0"] = b"damaged"
    objects["holes/V/7.0.0"] = objects["holes/V/0.0.0"]
    objects["cut_metadata/.zmetadata"] = objects["cut_metadata/.zmetadata"][:-1]

    last_time = EXPECTED_ROWS[-1][0]
    rows_with_nulls = [
        ("holes", t, lat, lon, None if t == last_time and lon in LONS[:4] else value)
        for t, lat, lon, value in EXPECTED_ROWS
    ]
    objects_df = _make_objects_df(spark, objects)
    expected = rows_with_nulls + [("no_data", *row[:3], None) for row in EXPECTED_ROWS]
    assert_same_rows(
        zarr.scan_stores(objects_df, ["V"], block_shape=(2, 2, 2)), expected
    )
    with pytest.raises(PySparkException, match="holes/V is unreadable"):
        zarr.scan_stores(
            objects_df.filter("object_key LIKE 'holes/%'"), ["V"], strict=True
        ).count()


@pytest.mark.parametrize(
    ("period", "steps"),
    [("2022", 5), ("2022-02", 3), ("2022-02-01", 2), ("2022-01-31T12", 1), ("2021", 0)],
)
def test_zarr_scan_filters_by_period(spark, period, steps):
    start, end = period_bounds(period)
    expected = [("s", *row) for row in EXPECTED_ROWS if start <= row[0] < end]
    assert len(expected) == steps * 21
    filtered_df = zarr.scan_stores(
        _make_objects_df(spark, _make_default_store()),
        ["V"],
        (start, end),
        block_shape=(3, 8, 8),
    )
    assert_same_rows(filtered_df, expected)


@pytest.mark.parametrize("time_chunks", [[2], [5]])
def test_chunks_outside_the_period_are_not_decoded(spark, time_chunks):
    arrays = make_axes(HOURS, LATS, LONS, UNITS) | {
        "V": variable(CUBE, chunks=(2, 2, 4), **ZLIB)
    }
    arrays["time"].chunks = time_chunks
    objects = zarr_objects("s", arrays) | {
        "s/V/0.0.0": b"damaged",
        "s/V/2.1.1": b"damaged",
    }
    assert (
        zarr.scan_stores(
            _make_objects_df(spark, objects),
            ["V"],
            period_bounds("2022-02-01"),
            strict=True,
        ).count()
        == 42
    )


def test_zarr_scan_reads_objects_twice_and_reports_corruption(spark, warehouse):
    objects = (
        _make_default_store("holes")
        | _make_default_store("no_axis")
        | _make_default_store("no_metadata")
    )
    # Simulate corrupt chunks and metadata.
    objects |= {
        "holes/V/0.1.0": b"damaged",
        "no_axis/lat/0": b"damaged",
        "no_metadata/.zmetadata": b"{",
    }
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = _make_objects_df(spark, objects).mapInArrow(
        count_rows, "object_key string, content binary"
    )
    cells_df = zarr.scan_stores(
        source_df, ["V"], report=partial(warehouse.report, "damage")
    )
    assert cells_df.count() == len(EXPECTED_ROWS) and rows_read.value == 2 * len(
        objects
    )
    problems = dict(warehouse.read("damage").collect())
    assert "[0, 1, 0] of holes/V" in problems.pop("holes")
    assert (
        "axis" in problems.pop("no_axis")
        and "metadata" in problems.pop("no_metadata")
        and not problems
    )


def test_store_and_array_filters_are_pushed_down(spark, tmp_path):
    _make_objects_df(spark, _make_default_store()).write.parquet(
        str(tmp_path / "objects")
    )
    plan = explain_plan(
        zarr.scan_stores(spark.read.parquet(str(tmp_path / "objects")), ["V"])
    )
    assert (
        "StringContains(object_key,/V/)" in plan
        and "GreaterThanOrEqual(object_key,s/)" in plan
    )


def test_missing_value_masking_is_opt_in(spark):
    arrays = make_axes(HOURS, LATS, LONS, UNITS) | {
        "V": variable(CUBE, attributes={"missing_value": 10.0})
    }
    files_df = _make_files_df(spark, [netcdf_bytes(arrays)])
    assert netcdf.scan_values(files_df).filter("value = 10").count() == 1
    assert (
        netcdf.scan_values(files_df, gaps=["_FillValue", "missing_value"])
        .filter("value = 10")
        .count()
        == 0
    )


def test_reads_zarr_store_from_filesystem(spark, tmp_path):
    arrays = make_axes(HOURS, LATS, LONS, UNITS) | {
        "T2M": variable(CUBE, chunks=(4, 3, 5), separator="/", **ZLIB)
    }
    for key, content in zarr_objects("cube.zarr", arrays).items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(content)
    objects_df = zarr.read_objects(spark, f"{tmp_path}/cube.zarr", ["T2M"])
    assert_same_rows(
        zarr.scan_stores(objects_df, ["T2M"]),
        [("cube.zarr", *row) for row in EXPECTED_ROWS],
    )


@pytest.mark.parametrize("codec", ["gzip", "zstd"])
def test_decompresses_gzip_and_zstd(codec):
    raw_bytes = bytes(range(256)) * 4
    assert (
        decompress(
            pa.compress(raw_bytes, codec, asbytes=True),
            json.dumps({"id": codec}),
            len(raw_bytes),
        )
        == raw_bytes
    )
