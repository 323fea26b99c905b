"""Report tests on small inputs with hand-computed results, covering ties, gaps and the antimeridian."""

import re

import numpy as np
import pytest

from gridclime.operators.neighbours import nearest_in_other_groups
from gridclime.plans import (
    climate,
    dashboard,
    explore,
    grids,
    interpolation,
    quality,
    revisions,
)
from gridclime.products import FLUX, GEOS
from gridclime.queries import loading, steps
from gridclime.session import TABLES_DIR, create_local_df
from gridclime.sources.tables import read_table
from tests.builders import (
    NAN,
    at,
    city,
    parse_date,
    explain_plan,
    reading,
    session_settings,
    table,
)
from tests.compare import assert_same_rows


def _january_date(day: int) -> str:
    return f"2022-01-{day:02}"


def _make_hourly_df(spark, *rows: tuple):
    columns = ("time", "lon", "lat", "allsky_sfc_par_tot")
    records = (
        dict(zip(columns, (at(time), *rest), strict=True)) for time, *rest in rows
    )
    return table(spark, "radiation_hourly", *records)


def test_dry_spells_end_on_wet_or_missing_day_and_break_ties_by_earliest_start(spark):
    rain_by_day = {1: 0.0, 2: 0.9, 3: 0.9999999, 4: 0.0, 5: 0.0, 7: 0.0, 8: NAN, 9: 0.0}
    geos_df = table(
        spark,
        "geos_daily",
        *(
            reading(_january_date(day), prectotcorr=mm)
            for day, mm in rain_by_day.items()
        ),
    )
    spells_df = climate.compute_dry_spells(
        table(spark, "cities", city(1), city(2, lng=50.0)), geos_df
    )
    assert spells_df.collect() == [
        (1, 6, 4, 2, parse_date("2022-01-01"), parse_date("2022-01-02"))
    ]


def test_rain_areas_connect_across_antimeridian_but_not_diagonally(spark):
    points = [
        (179.375, 0.0, 1.0),
        (179.375, 0.0, 9.0),
        (-180.0, 0.0, 2.0),
        (-180.0, 0.5, 3.0),
        (-179.375, 1.0, 4.0),
    ]
    rows = [
        reading(_january_date(1), lon, lat, prectotcorr=mm)
        for lon, lat, mm in [*points, (-180.0, 1.0, 0.99)]
    ]
    areas_df = grids.find_rain_areas(
        table(
            spark,
            "geos_daily",
            *rows,
            reading(_january_date(2), -180.0, 1.0, prectotcorr=5.0),
        )
    )
    first_day = at(_january_date(1))
    second_day = at(_january_date(2))
    expected = [
        (first_day, -180.0, 0.0, 3, 9.0),
        (first_day, -179.375, 1.0, 1, 4.0),
        (second_day, -180.0, 1.0, 1, 5.0),
    ]
    assert_same_rows(areas_df, expected)


def test_months_tied_at_six_decimals_rank_alphabetically(spark):
    means = {"May": 2.0000001, "April": 2.0, "June": 3.0, "July": 1.0, "March": None}
    rows = [(None, *row) for row in means.items()]
    monthly_df = create_local_df(
        spark, rows, "city_name string, month_name string, mm double"
    )
    top_months_df = dashboard.rank_top_months(monthly_df, {"rain": "mm"}).select(
        "position", "month_name"
    )
    assert_same_rows(top_months_df, [(1, "June"), (2, "April"), (3, "May")])


def test_hourly_axis_fills_missing_hour_with_null(spark):
    rows = [
        ("2022-12-31T23:30", 2.0),
        ("2022-12-31T23:00", 4.0),
        ("2023-01-01T01:59", NAN),
    ]
    axis_df = grids.fill_hourly_axis(
        _make_hourly_df(spark, *((time, 0.5, 0.5, value) for time, value in rows)),
        "allsky_sfc_par_tot",
    )
    expected = [
        (at("2022-12-31T23"), 0, 2, 3.0),
        (at("2023-01-01T00"), 1, 0, None),
        (at("2023-01-01T01"), 2, 1, None),
    ]
    assert_same_rows(axis_df.drop("lon", "lat"), expected)


def test_grid_matrix_rows_span_full_longitude_axis(spark, either_join_path):
    points = [
        (179.5, 0.5, 1.0),
        (179.5, 0.5, 2.0),
        (-179.5, 1.5, 3.0),
        (0.5, 1.5, NAN),
        (NAN, 2.5, 4.0),
    ]
    hourly_df = _make_hourly_df(
        spark,
        *((_january_date(1), *point) for point in points),
        (_january_date(2), 9.5, 9.5, 5.0),
    )
    lons = [-179.5, 0.5, 179.5]
    matrix_df = explore.build_grid_matrix(
        hourly_df, "allsky_sfc_par_tot", at(_january_date(1))
    )
    assert_same_rows(
        matrix_df, [(0.5, lons, [None, None, 2.0]), (1.5, lons, [3.0, None, None])]
    )


def test_missing_day_ranges_include_period_boundaries(spark):
    geos_df = table(
        spark,
        "geos_daily",
        reading("2022-01-02T23:59", lon=None),
        reading(_january_date(5)),
        reading(None),
    )
    gaps_df = quality.missing_days(
        {GEOS: geos_df, FLUX: table(spark, "flux_daily")},
        _january_date(1),
        _january_date(6),
    )
    expected = [
        ("geos", 1, 1, 1),
        ("geos", 3, 4, 2),
        ("geos", 6, 6, 1),
        ("flux", 1, 6, 6),
    ]
    assert_same_rows(
        gaps_df,
        [
            (name, parse_date(_january_date(start)), parse_date(_january_date(end)), n)
            for name, start, end, n in expected
        ],
    )


def test_audit_counts_only_changed_values_as_revisions_and_flags_five_day_lag_as_late(
    spark,
):
    versions = [
        (0.0, 6, 1.0),
        (0.0, 9, 2.0),
        (1.0, 6, 1.0),
        (1.0, 9, NAN),
        (2.0, 6, 1.0),
        (None, 2, 1.0),
    ]
    rows = (
        reading(_january_date(1), lon, landed=_january_date(landed_day), t2m=value)
        for lon, landed_day, value in versions
    )
    audit_df = quality.audit_deliveries({GEOS: table(spark, "geos_daily", *rows)})
    assert audit_df.collect() == [
        ("geos", parse_date(_january_date(1)), 5, 2, 3, 2, 1, 5, True)
    ]


def test_pole_and_negative_coordinates_map_to_correct_cells(spark):
    geos_df = table(
        spark,
        "geos_daily",
        reading(_january_date(1), -0.625, 90.0),
        reading(_january_date(1), 180.0, -0.5),
    )
    cells_df = grids.regrid_to_solar(
        geos_df, table(spark, "flux_daily", reading(_january_date(1), -0.5, 89.5))
    )
    assert cells_df.select("lon", "lat", "weather_rows", "solar_rows").collect() == [
        (-0.5, 89.5, 1, 1)
    ]
    assert_same_rows(
        grids.build_zoom_levels(geos_df, [30]).select("cell_lon", "cell_lat"),
        [(-30, 90), (180, -30)],
    )


def test_gap_filling_interpolates_short_gaps_per_measure_and_skips_long_gaps(spark):
    values_by_day = {1: (0.0, 1.0), 3: (-999.0, 3.0), 5: (8.0, None), 10: (1.0, 9.0)}
    geos_df = table(
        spark,
        "geos_daily",
        *(
            reading(_january_date(day), t2m=t2m, ws2m=ws2m)
            for day, (t2m, ws2m) in values_by_day.items()
        ),
    )
    filled_df = interpolation.fill_missing_days(geos_df, ["t2m", "ws2m"])
    expected = [
        (1, 0.0, 1.0, 1, 0),
        (2, 2.0, 2.0, 0, 2),
        (3, 4.0, 3.0, 1, 1),
        (4, 6.0, None, 0, 1),
    ]
    expected += [(5, 8.0, None, 1, 0), (10, 1.0, 9.0, 1, 0)]
    assert_same_rows(
        filled_df.selectExpr(
            "day(obs_date)", "t2m", "ws2m", "readings", "filled_values"
        ),
        expected,
    )
    assert (
        interpolation.fill_missing_days(geos_df, ["t2m"], longest_gap=4).count() == 10
    )


def test_gap_filling_uses_one_shuffle_and_one_sort(spark):
    geos_df = table(
        spark,
        "geos_daily",
        reading(_january_date(1), t2m=1.0),
        reading(_january_date(3), t2m=3.0),
    )
    plan = explain_plan(interpolation.fill_missing_days(geos_df, GEOS.measures))
    expensive_operators = re.findall(
        r"^\(\d+\) (Exchange|\w*Aggregate|Sort|Window|Generate)\b", plan, re.MULTILINE
    )
    assert expensive_operators == [
        "Exchange",
        "HashAggregate",
        "HashAggregate",
        "Sort",
        "Window",
        "Generate",
    ]


@pytest.mark.parametrize("points", [600, 1_800])
def test_gap_filling_scales_partition_count_and_bounds_partition_size(spark, points):
    rows = (
        reading(_january_date(day), point / 10, t2m=float(day))
        for point in range(points)
        for day in (1, 3)
    )
    filled_df = interpolation.fill_missing_days(
        table(spark, "geos_daily", *rows), ["t2m"], rows_per_task=100
    )
    partition_ids, errors = zip(
        *filled_df.selectExpr("spark_partition_id()", "t2m - day(obs_date)").collect(),
        strict=True,
    )
    assert errors == (0.0,) * 3 * points
    assert len(set(partition_ids)) == points / 50
    assert np.bincount(partition_ids).max() < 250


def test_gap_filling_counts_all_hot_key_duplicates_and_normalises_signed_zero(spark):
    duplicates_df = (
        table(spark, "geos_daily", reading(_january_date(1), t2m=1.0))
        .crossJoin(spark.range(29_999))
        .drop("id")
    )
    other_rows = [
        reading(_january_date(1), -0.0, t2m=30_001.0),
        reading(_january_date(1), t2m=-999.0),
    ]
    other_rows += [
        reading(_january_date(3), 0.0, -0.0, t2m=6.0),
        reading(_january_date(1), 5.0, t2m=NAN),
    ]
    filled_df = interpolation.fill_missing_days(
        duplicates_df.union(table(spark, "geos_daily", *other_rows)), ["t2m"]
    )
    expected = [
        (0.0, 1, 2.0, 30_001),
        (0.0, 2, 4.0, 0),
        (0.0, 3, 6.0, 1),
        (5.0, 1, None, 1),
    ]
    assert_same_rows(
        filled_df.selectExpr("lon", "day(obs_date)", "t2m", "readings"), expected
    )


def test_gap_filling_preserves_hot_key_on_max_date(spark):
    duplicates_df = table(
        spark, "geos_daily", reading("9999-12-31", t2m=1.0)
    ).crossJoin(spark.range(30_000))
    assert interpolation.fill_missing_days(duplicates_df, ["t2m"]).collect() == [
        (0, 0, parse_date("9999-12-31"), 1, 30_000, 0, False)
    ]


def test_inverse_distance_weights_are_unaffected_by_duplicates(spark):
    points = [
        (179.9, 4.0),
        (179.9, 6.0),
        (179.9, -999.0),
        (-179.7, 1.0),
        (-179.6, None),
    ]
    geos_df = table(
        spark,
        "geos_daily",
        *(reading(_january_date(1), lon, ws2m=wind) for lon, wind in points),
    )
    weather_df = interpolation.interpolate_city_weather(
        table(spark, "cities", *[city(1, lng=180.0)] * 2), geos_df
    )
    assert_same_rows(
        weather_df.select("grid_points", "ws2m", "t2m_celcius"), [(3, 4.0, None)]
    )


def test_typical_year_selects_most_representative_year_and_breaks_ties_by_earliest(
    spark,
):
    values = {
        "2022-01-01": 1.0,
        "2023-01-01": 2.0,
        "2024-01-01": 3.0,
        "2023-02-01": 5.0,
        "2024-02-01": 5.0,
    }
    geos_df = table(
        spark,
        "geos_daily",
        reading("2022-02-01", t2m=5.0),
        *(reading(d, t2m=v) for d, v in values.items()),
    )
    flux_df = table(
        spark,
        "flux_daily",
        *(reading(day, allsky_sfc_sw_dwn=value) for day, value in values.items()),
    )
    typical_year_df = climate.build_typical_year(
        table(spark, "cities", city(1)), geos_df, flux_df
    )
    assert_same_rows(
        typical_year_df,
        [
            (1, parse_date("2023-01-01"), 2.0, 2.0, 2 / 9),
            (1, parse_date("2023-02-01"), 5.0, 5.0, 0.0),
        ],
    )


def test_similar_cities_exclude_same_country_and_ignore_constant_measures(spark):
    locations = [
        (1, 0.0, "A"),
        (2, 0.0, "A"),
        (3, 10.0, "B"),
        (4, 10.0, "C"),
        (5, 0.0, None),
        (6, 20.0, "D"),
    ]
    cities_df = table(
        spark,
        "cities",
        *(
            city(city_id, lng=lng, country=country)
            for city_id, lng, country in locations
        ),
    )
    rows = [
        reading(f"2022-{m:02}-01", lon, t2m=280 + lon, prectotcorr=0.1)
        for m in range(1, 13)
        for lon in (0.0, 10.0)
    ]
    geos_df = table(
        spark,
        "geos_daily",
        *rows,
        reading(_january_date(1), 20.0, t2m=1.0, prectotcorr=1.0),
    )
    distance = 48**0.5
    expected = [
        (1, 1, 3, "B", distance),
        (2, 1, 3, "B", distance),
        (3, 1, 4, "C", 0.0),
        (4, 1, 3, "B", 0.0),
    ]
    assert_same_rows(climate.find_similar_cities(cities_df, geos_df, k=1), expected)


def test_nearest_neighbours_across_multiple_blocks_match_brute_force(spark):
    vectors = np.random.default_rng(0).integers(0, 3, (90, 4)).astype(float)
    rows = [
        (row_id, str(row_id % 4), vector.tolist())
        for row_id, vector in enumerate(vectors)
    ]
    neighbours_df = nearest_in_other_groups(
        create_local_df(spark, rows, "id long, group string, vector array<double>"),
        3,
        6,
        20,
    )
    expected = []
    for row_id, group, _ in rows:
        candidates = sorted(
            (float(np.linalg.norm(vectors[row_id] - v)), other_id, g)
            for other_id, g, v in rows
            if g != group
        )
        expected += [
            (row_id, rank, other_id, g, distance)
            for rank, (distance, other_id, g) in enumerate(candidates[:3], 1)
        ]
    assert_same_rows(neighbours_df, expected)


def test_as_of_query_marks_single_latest_version_as_current(spark):
    versions = [
        (0.0, 2, 9.0),
        (0.0, 3, 1.0),
        (0.0, 3, 1.0),
        (0.0, 3, NAN),
        (0.0, 4, 5.0),
        (None, 2, 7.0),
    ]
    rows = (
        reading(_january_date(1), lon, landed=_january_date(landed_day), t2m=value)
        for lon, landed_day, value in versions
    )
    snapshot_df = revisions.get_readings_as_of(
        GEOS, table(spark, "geos_daily", *rows), at(_january_date(3))
    )
    expected = [(9.0, False), (1.0, True), (1.0, False), (None, False), (7.0, False)]
    assert_same_rows(snapshot_df.select("t2m", "is_current"), expected)


def test_closest_point_preserves_cities_without_coordinates(spark, tiny_dir):
    cities_df = read_table(spark, tiny_dir, "cities")
    closest_df = steps.closest_point(spark, tiny_dir)
    assert (
        closest_df.count()
        == cities_df.count()
        > closest_df.filter("lon IS NOT NULL").count()
    )


@pytest.mark.parametrize(
    ("column", "declared"), [("geo_id", "INTEGER"), ("coords_wkb", "GEOGRAPHY")]
)
def test_export_writes_warehouse_schema(spark, tiny_dir, tmp_path, column, declared):
    with session_settings(spark, {TABLES_DIR: str(tmp_path)}):
        export_df = loading.hourly_geo_export(spark, tiny_dir)
    schema_rows = sorted(
        spark.read.parquet(f"{tmp_path}/*/hourly_export_schema").collect()
    )
    assert [row.column_name for row in schema_rows] == export_df.columns
    assert schema_rows[export_df.columns.index(column)].warehouse_type == declared
