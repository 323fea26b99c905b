"""Tests for column expressions and parameter parsing."""

import struct
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gridclime.functions import dates, geo, text
from gridclime.functions.solar import top_of_atmosphere_irradiance
from gridclime.functions.values import nan_to_null
from gridclime.periods import day_range, parse_day, period_bounds
from gridclime.products import FLUX, product_named
from gridclime.session import create_local_df
from tests.builders import INF, NAN, at, parse_date


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, *rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in create_local_df(spark, rows, schema).select(expression).collect()
        ]

    return evaluate_expression


def test_format_decimal_uses_shortest_form_without_exponent(evaluate):
    rng = np.random.default_rng(1)
    numbers = [
        0.0,
        4.0,
        100.0,
        -74.5,
        0.0003,
        -1e-7,
        0.001,
        0.1 + 0.2,
        12345678.25,
        1e7,
        1e21,
        1.5e-300,
    ]
    numbers += [
        *rng.uniform(-180, 180, 2000).round(4),
        *rng.uniform(-0.002, 0.002, 500).round(7),
    ]
    numbers += [*rng.uniform(-180, 180, 2000)]
    expected = [np.format_float_positional(number, trim="-") for number in numbers]
    assert evaluate(text.format_decimal("x"), "x double", *numbers, None) == [
        *expected,
        None,
    ]


def test_reading_key(evaluate):
    day = at("2022-01-02")
    rows = (-74.5, 4.5, day), (10.0, 0.0, day), (10.0, -0.0, day), (None, 4.5, day)
    assert evaluate(
        text.reading_key(), "lon double, lat double, time timestamp", *rows
    ) == [
        "00c2b60c40eefade84fd3b5fe8782411",
        "ed0bb73f4d24952711c3643d78f5355a",
        "ed0bb73f4d24952711c3643d78f5355a",
        "348422c0e6d8c1ad1917d311ddb6f11a",
    ]


def test_point_encodings_put_longitude_first(evaluate):
    rows = (-74.5, 4.0), (180.75, 0.0003), (1.0, 91.0), (None, 1.0)
    schema = "lon double, lat double"
    point = geo.geo_point("lon", "lat")
    expected_wkt = ["POINT (-74.5 4)", "POINT (180.75 0.0003)", "POINT (1 91)", None]
    assert evaluate(geo.point_wkt("lon", "lat"), schema, *rows) == expected_wkt
    assert evaluate(geo.point_geojson(point), schema, *rows) == [
        '{"type":"Point","coordinates":[-74.5,4.0]}',
        '{"type":"Point","coordinates":[-179.25,0.0003]}',
        None,
        None,
    ]
    expected_wkb = [
        struct.pack("<BIdd", 1, 1, *coords)
        for coords in ((-74.5, 4.0), (-179.25, 0.0003))
    ]
    assert evaluate(geo.point_wkb(point), schema, *rows) == [*expected_wkb, None, None]


def test_only_longitudes_out_of_range_are_wrapped(evaluate):
    wrapped = evaluate(
        geo.wrap_longitude("x"),
        "x double",
        180.0,
        -180.0,
        180.5,
        -181.0,
        360.0,
        725.0,
        None,
    )
    assert wrapped == [180.0, -180.0, -179.5, 179.0, 0.0, 5.0, None]


def test_strict_geo_point_rejects_out_of_range_latitude(evaluate):
    strict_point = geo.geo_point("lon", "lat", strict=True)
    schema = "lon double, lat double"
    assert (
        evaluate(strict_point, schema, (0.0, NAN), (INF, 0.0), (0.0, None))
        == [None] * 3
    )
    with pytest.raises(PySparkException, match="Latitude beyond"):
        evaluate(strict_point, schema, (0.0, 90.5))


def test_distances(evaluate):
    origin = geo.geo_point(lit(0.0), lit(0.0))
    point = F.struct("lon", "lat")
    schema = "lon double, lat double"
    rows = [(0.0, 0.4496), (0.0, 0.4497), (180.0, 0.0), (0.0, 99.0), (None, 0.0)]
    distances_m = evaluate(
        F.round(geo.great_circle_distance(origin, point), 1), schema, *rows
    )
    assert distances_m == [49_993.3, 50_004.4, 20_015_114.4, None, None]
    assert evaluate(geo.within_distance(origin, point, 50_000), schema, *rows) == [
        True,
        False,
        False,
        None,
        None,
    ]
    assert evaluate(
        geo.planar_distance(origin, point), schema, (3.0, -4.0), (359.0, 0.0)
    ) == [5.0, 359.0]


def test_invalid_or_malformed_dates_and_hours_parse_to_null(evaluate):
    invalid_dates = [
        "2023-02-29",
        "2022-1-5",
        "2022-01-05 ",
        "2022-01-05\n",
        "20220105",
        "2022-13-01",
        "",
        None,
    ]
    assert evaluate(
        dates.parse_date("x"), "x string", "2024-02-29", *invalid_dates
    ) == [parse_date("2024-02-29"), *[None] * 8]
    hour = dates.parse_hour("x").cast("string")
    invalid_hours = ["2022110124", "2023022900", "202211011", "2022-11-01", "x"]
    assert evaluate(hour, "x string", "2022110123", *invalid_hours) == [
        "2022-11-01 23:00:00",
        *[None] * 5,
    ]


def test_month_name_and_month_start(evaluate):
    timestamps = at("2022-02-01"), at("2022-09-30T23:59:59"), None
    assert evaluate(dates.month_name(), "time timestamp", *timestamps) == [
        "February",
        "September",
        None,
    ]
    assert evaluate(dates.month_start(), "time timestamp", *timestamps) == [
        parse_date("2022-02-01"),
        parse_date("2022-09-01"),
        None,
    ]


def test_nan_to_null_preserves_types_and_special_column_names(spark):
    df = create_local_df(
        spark,
        [(NAN, NAN, "NaN"), (INF, 1.5, None)],
        "`a.b` double, `c d` float, e string",
    )
    assert nan_to_null(df).dtypes == df.dtypes
    assert nan_to_null(df).collect() == [(None, None, "NaN"), (INF, 1.5, None)]


def test_top_of_atmosphere_irradiance(evaluate):
    rows = (
        (-20.0, parse_date("2023-09-03")),
        (89.5, parse_date("2023-12-21")),
        (90.0, parse_date("2023-06-21")),
    )
    irradiance = top_of_atmosphere_irradiance("lat", "day")
    tropics, polar_night, polar_day = evaluate(
        irradiance, "lat double, day date", *rows
    )
    # The worked example in FAO paper 56 gives 32.2 MJ/m² for this date and latitude.
    assert tropics == pytest.approx(32.2e6 / 86_400, rel=0.01)
    assert polar_night == 0 and polar_day > 500


def test_parse_day_and_day_range():
    assert (
        parse_day("2022-03-01")
        == parse_day(datetime(2022, 3, 1, 12))
        == date(2022, 3, 1)
    )
    assert abs(parse_day() - datetime.now(UTC).date()).days <= 1
    assert len(day_range("2022-03-01", "2023-04-01")) == 397
    assert day_range("2023-04-01", "2022-03-01") == []
    for invalid_date in (
        "",
        "yesterday",
        "20220301",
        "2022-3-1",
        "2022-03-01 ",
        "2023-02-29",
    ):
        with pytest.raises(ValueError):
            parse_day(invalid_date)


@pytest.mark.parametrize(
    ("period", "start", "end"),
    [
        ("2001", "2001-01-01", "2002-01-01"),
        ("2001-02", "2001-02-01", "2001-03-01"),
        ("2001-12", "2001-12-01", "2002-01-01"),
        ("2024-02-29", "2024-02-29", "2024-03-01"),
        ("2022-12-31T23", "2022-12-31T23:00", "2023-01-01"),
        ("2022-12-30T15:00", "2022-12-30T15:00", "2022-12-30T15:01"),
    ],
)
def test_period_bounds_parses_partial_timestamps(period, start, end):
    assert period_bounds(period) == (at(start), at(end))


def test_rejects_invalid_periods_and_unknown_products():
    assert product_named("flux") is FLUX
    for parse, invalid_value in (
        (period_bounds, "2001-1"),
        (period_bounds, "2001-13"),
        (product_named, "Flux"),
    ):
        with pytest.raises(ValueError):
            parse(invalid_value)
