"""Tests that radius and nearest-neighbour joins match brute-force results across the globe."""

import math
import random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from gridclime.operators.lookup import first_match
from gridclime.operators.nearest import (
    GREAT_CIRCLE,
    PLANAR,
    POINTS_PER_TILE,
    nearest_join,
)
from gridclime.operators.radius import radius_join
from gridclime.session import create_local_df
from tests.brute_force import haversine_m
from tests.builders import INF, NAN, explain_plan, session_settings
from tests.compare import assert_same_rows

LEFT = "a long, lon double, lat double"
RIGHT_SCHEMA = "b long, x double, y double"
COORDS = ("lon", "lat"), ("x", "y")

EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (180.0, -60.0),
    (-180.0, 10.0),
    (15.0, 90.0),
    (100.0, -89.9),
    (359.9, 45.0),
]
INVALID_COORDINATES = [(None, 0.0), (0.0, None), (NAN, 0.0), (0.0, NAN), (INF, 0.0)]


def generate_clustered_points(
    seed: int, count: int, spread_degrees: float
) -> list[tuple]:
    """Generate (id, lon, lat) points clustered at the origin, poles, antimeridian and a longitude above 180."""
    rng = random.Random(seed)
    centres = (rng.choice(EDGE_CASE_COORDINATES) for _ in range(count))
    jittered_points = [
        (
            rng.gauss(lon, spread_degrees if abs(lat) < 89 else 90),
            rng.gauss(lat, spread_degrees),
        )
        for lon, lat in centres
    ]
    return [
        (index, lon, max(-90.0, min(90.0, lat)))
        for index, (lon, lat) in enumerate(jittered_points)
    ]


@given(
    seed=st.integers(0, 1_000),
    radius=st.floats(0, 7.3).map(lambda exponent: 10**exponent),
)
@example(seed=1, radius=100.0)
@example(seed=2, radius=70_000.0)
@example(seed=3, radius=9_000_000.0)
@example(seed=4, radius=25_000_000.0)
def test_radius_join_matches_brute_force(spark, either_join_path, seed, radius):
    points, centres = (
        generate_clustered_points(seed + offset, 150, min(radius / 111_000, 30))
        for offset in (0, 1)
    )
    distances = (
        (a, b, haversine_m(*point, *centre))
        for a, *point in points
        for b, *centre in centres
    )
    pairs_df = radius_join(
        create_local_df(spark, points, LEFT),
        create_local_df(spark, centres, RIGHT_SCHEMA),
        radius,
        *COORDS,
        "metres",
    )
    assert_same_rows(
        pairs_df.select("a", "b", "metres"),
        [pair for pair in distances if pair[2] <= radius],
    )


@pytest.mark.parametrize(
    ("radius", "solar_points", "weather_points"),
    [
        (50_000, [1, 0, 1, 2, 3, 110], [1, 1, 2, 3, 12, 751]),
        (70_000, [1, 0, 2, 2, 5, 360], [4, 5, 6, 10, 18, 1152]),
    ],
)
def test_radius_join_match_counts_per_city_on_full_grids(
    spark, radius, solar_points, weather_points
):
    city_coords = [
        (-74.5, 4.5),
        (0.0, 0.0),
        (-0.3, 39.46),
        (179.95, -60.5),
        (15.6, 78.2),
        (0.0, 89.9),
    ]
    centres_df = create_local_df(
        spark,
        [(index, *coords) for index, coords in enumerate(city_coords)],
        RIGHT_SCHEMA,
    )
    solar_df = spark.range(360 * 180).selectExpr(
        "id % 360 - 179.5D AS lon", "id DIV 360 - 89.5D AS lat"
    )
    weather_df = spark.range(576 * 361).selectExpr(
        "id % 576 * 0.625D - 180 AS lon", "(id DIV 576) * 0.5D - 90 AS lat"
    )
    for grid_df, expected in ((solar_df, solar_points), (weather_df, weather_points)):
        counts = dict(
            radius_join(grid_df, centres_df, radius, *COORDS)
            .groupBy("b")
            .count()
            .collect()
        )
        assert [counts.get(index, 0) for index in range(len(city_coords))] == expected


def test_radius_join_preserves_duplicates_and_excludes_invalid_coordinates(
    spark, either_join_path
):
    rows = [
        (1, 0.0, 0.0),
        (1, 0.0, 0.0),
        (2, 0.0, 90.01),
        *((3, *coords) for coords in INVALID_COORDINATES),
    ]
    pairs_df = radius_join(
        create_local_df(spark, rows, LEFT),
        create_local_df(spark, rows, RIGHT_SCHEMA),
        0,
        *COORDS,
    )
    assert_same_rows(pairs_df.select("a", "b"), [(1, 1)] * 4)
    assert "NestedLoop" not in explain_plan(
        pairs_df
    ) and "Cartesian" not in explain_plan(pairs_df)


def test_radius_join_rejects_invalid_arguments(spark):
    points_df = create_local_df(spark, [], LEFT)
    centres_df = create_local_df(spark, [], RIGHT_SCHEMA)
    with pytest.raises(ValueError, match="negative"):
        radius_join(points_df, centres_df, -1, *COORDS)
    with pytest.raises(ValueError, match="both sides"):
        radius_join(points_df, points_df, 1, COORDS[0], COORDS[0])


def _brute_force_nearest(
    distance_fn, queries, targets, tolerance=0.0, max_distance=INF
):
    matches = []
    for a, *query_coords in queries:
        distances = [
            (a, b, distance_fn(*query_coords, *target_coords))
            for b, *target_coords in targets
        ]
        min_distance = min(distance for *_, distance in distances)
        matches += [
            pair
            for pair in distances
            if pair[2] <= min(min_distance + tolerance, max_distance)
        ]
    return matches


@given(seed=st.integers(0, 1_000), spread=st.sampled_from([1e-7, 1e-4, 0.05, 20.0]))
def test_planar_nearest_join_matches_brute_force(spark, either_join_path, seed, spread):
    outliers = [
        *((200 + a, x, y) for a, x, y in generate_clustered_points(seed, 50, 40.0)),
        (999, 9e8, -3e3),
    ]
    queries = generate_clustered_points(seed, 150, spread) + outliers
    targets = [*generate_clustered_points(seed + 1, 1_500, spread), (9999, -7e5, 99.0)]
    input_dfs = create_local_df(spark, queries, LEFT), create_local_df(
        spark, targets, RIGHT_SCHEMA
    )
    nearest_df = nearest_join(*input_dfs, *COORDS, distance_col="d")
    expected = _brute_force_nearest(
        lambda x1, y1, x2, y2: (x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2),
        queries,
        targets,
    )
    assert_same_rows(
        nearest_df.select("a", "b", "d"),
        [(a, b, math.sqrt(distance_sq)) for a, b, distance_sq in expected],
    )


@given(
    seed=st.integers(0, 1_000),
    spread=st.sampled_from([1e-3, 0.05, 20.0]),
    limit=st.sampled_from([30.0, 5e4, INF]),
)
def test_great_circle_nearest_join_matches_brute_force(
    spark, either_join_path, seed, spread, limit
):
    queries = [
        *generate_clustered_points(seed, 150, spread),
        *((200 + a, x, y) for a, x, y in generate_clustered_points(seed, 50, 40.0)),
    ]
    targets = generate_clustered_points(seed + 1, 1_000, spread)
    input_dfs = create_local_df(spark, queries, LEFT), create_local_df(
        spark, targets, RIGHT_SCHEMA
    )
    nearest_df = nearest_join(
        *input_dfs,
        *COORDS,
        metric=GREAT_CIRCLE,
        tolerance=0.01,
        max_distance=limit,
        distance_col="d",
    )
    assert_same_rows(
        nearest_df.select("a", "b", "d"),
        _brute_force_nearest(haversine_m, queries, targets, 0.01, limit),
    )


def test_tiled_nearest_join_with_many_points_per_pivot_matches_single_tile(spark):
    queries_df = spark.range(3_000).selectExpr(
        "id AS a", "rand(1) * 400 - 200 AS lon", "rand(2) * 180 - 90 AS lat"
    )
    clustered_x_expr = "id % 7 * 50 + randn(3) / (1 + id % 3 * 99)"
    targets_df = spark.range(30_000).selectExpr(
        "id AS b", f"{clustered_x_expr} AS x", "randn(4) AS y"
    )
    for metric in (PLANAR, GREAT_CIRCLE):
        expected_df = nearest_join(
            queries_df, targets_df, *COORDS, metric=metric, distance_col="d"
        )
        with session_settings(spark, {POINTS_PER_TILE: 2_500}):
            assert_same_rows(
                nearest_join(
                    queries_df, targets_df, *COORDS, metric=metric, distance_col="d"
                ),
                expected_df,
            )


def test_each_grid_cell_centre_has_four_nearest_corners(spark, either_join_path):
    corners_df = spark.range(41 * 41).selectExpr(
        "id AS b", "id % 41 / 8D AS x", "(id DIV 41) / 8D AS y"
    )
    centres_df = spark.range(40 * 40).selectExpr(
        "id AS a", "(id % 40 + 0.5D) / 8 AS lon", "(id DIV 40 + 0.5D) / 8 AS lat"
    )
    assert_same_rows(
        nearest_join(centres_df, corners_df, *COORDS).groupBy("a").count(),
        [(a, 4) for a in range(1_600)],
    )


def test_nearest_join_handles_ties_longitude_wrapping_and_unmatched_rows(spark):
    zones = [
        (0, 0.0, 0.0, "A"),
        (1, 2.0, 0.0, "B"),
        (2, 170.0, 0.0, "C"),
        (3, -179.0, 0.0, "D"),
        (4, NAN, 0.0, "E"),
    ]
    zones = create_local_df(
        spark, zones, "place long, lon double, lat double, zone string"
    )
    queries_df = create_local_df(
        spark,
        [
            (1, 0.5, 0.0),
            (2, 1.0, 0.0),
            (3, 179.0, 0.0),
            *((4, *coords) for coords in INVALID_COORDINATES),
        ],
        LEFT,
    )

    def match_zones(**options):
        return nearest_join(queries_df, zones, **options).select("a", "zone")

    assert_same_rows(match_zones(), [(1, "A"), (2, "A"), (2, "B"), (3, "C")])
    assert_same_rows(match_zones(tie_break=("place",)), [(1, "A"), (2, "A"), (3, "C")])
    assert_same_rows(
        match_zones(metric=GREAT_CIRCLE, tolerance=1e-6),
        [(1, "A"), (2, "A"), (2, "B"), (3, "D")],
    )
    assert_same_rows(
        match_zones(how="left", max_distance=0.5),
        [(1, "A"), (2, None), (3, None), *[(4, None)] * 5],
    )
    unmatched_df = nearest_join(queries_df, zones.limit(0), how="left")
    assert unmatched_df.columns == [
        "a",
        "lon_left",
        "lat_left",
        "place",
        "lon_right",
        "lat_right",
        "zone",
    ]
    assert unmatched_df.count() == 8


def test_nearest_join_tie_break_avoids_row_explosion_on_duplicate_points(spark):
    duplicates_df = spark.range(100_000).selectExpr("id", "1D AS lon", "2D AS lat")
    nearest_df = nearest_join(duplicates_df, duplicates_df, tie_break=("id",))
    assert_same_rows(nearest_df.groupBy("id_right").count(), [(0, 100_000)])


def test_first_match(spark, either_join_path):
    lookup = [
        (7, 0.0, "late"),
        (3, -0.0, None),
        (5, 1.0, "only"),
        (1, NAN, "never"),
        (2, None, "never"),
    ]
    lookup = create_local_df(spark, lookup, "place long, key double, zone string")
    df = create_local_df(
        spark,
        [(1, 0.0), (2, 1.0), (3, 2.0), (4, NAN), (5, None)],
        "id long, key double",
    )
    assert_same_rows(
        first_match(df, lookup, ["key"], "place", ["zone"]).drop("key"),
        [
            (1, 2, 3, None),
            (2, 1, 5, "only"),
            *((row_id, 0, None, None) for row_id in (3, 4, 5)),
        ],
    )
    assert (
        first_match(
            df.filter("id < 3"), lookup, ["key"], "place", ["zone"], strict=True
        ).count()
        == 2
    )
    with pytest.raises(PySparkException, match="No match for"):
        first_match(df, lookup, ["key"], "place", ["zone"], strict=True).count()
