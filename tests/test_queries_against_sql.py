"""Check that every built-in query with a reference `_SQL` statement matches that statement's result in DuckDB."""

import importlib
import pkgutil

import pytest

from gridclime import queries
from gridclime.queries import dashboard, loading, models, spatial
from tests.builders import session_settings
from tests.compare import assert_matches_sql, connect_duckdb


def _collect_sql_query_cases() -> list:
    modules = (
        importlib.import_module(f"{queries.__name__}.{m.name}")
        for m in pkgutil.iter_modules(queries.__path__)
    )
    return [
        pytest.param(function, getattr(module, f"{name.upper()}_SQL"), id=name)
        for module in modules
        for name, function in vars(module).items()
        if getattr(function, "__module__", None) == module.__name__
        and hasattr(module, f"{name.upper()}_SQL")
    ]


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "statement"), _collect_sql_query_cases())
def test_query_matches_reference_sql(spark, request, folder, query, statement):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), connect_duckdb(data_dir), statement)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (models.city_monthly_agg, models.CITY_MONTHLY_AGG_SQL),
        (models.refreshed_city_model, models.REFRESHED_CITY_MODEL_SQL),
        (loading.fetch_files, loading.FETCH_FILES_SQL),
        (loading.replace_days_load, loading.REPLACE_DAYS_LOAD_SQL),
        (spatial.city_clusters, spatial.CITY_CLUSTERS_SQL),
        (spatial.closest_point_zone, spatial.CLOSEST_POINT_ZONE_SQL),
        (spatial.first_match_lookup, spatial.FIRST_MATCH_LOOKUP_SQL),
        (spatial.zones_within_radius, spatial.ZONES_WITHIN_RADIUS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, odd_dir, query, statement
):
    assert_matches_sql(query(spark, odd_dir), connect_duckdb(odd_dir), statement)


def test_months_use_utc_when_session_time_zone_is_behind_utc(spark, tiny_dir):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        zoom_levels_df = dashboard.map_zoom_levels(spark, tiny_dir)
        assert_matches_sql(
            zoom_levels_df, connect_duckdb(tiny_dir), dashboard.MAP_ZOOM_LEVELS_SQL
        )
