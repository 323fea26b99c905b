"""Load the cities table and join cities to the grid readings within a radius."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from gridclime.functions.dates import month_start
from gridclime.functions.geo import point_wkt
from gridclime.functions.text import reading_key
from gridclime.functions.values import quoted, nan_to_null
from gridclime.operators.evaluation import evaluate_once, ensure_parallelism
from gridclime.operators.ordering import with_ordinal
from gridclime.operators.radius import radius_join
from gridclime.operators.totals import (
    find_skewed_days,
    rollup_aggregates,
    aggregate_skewed_days,
    total_aggregates,
)
from gridclime.session import run_concurrently
from gridclime.sources import city_csv
from gridclime.storage.warehouse import Warehouse

CITIES_TABLE = "cities"
REJECTED_LINES_TABLE = "cities_rejected_lines"

# Maximum distance from a city to a grid point. The larger production radius leaves fewer cities unmatched.
DEFAULT_RADIUS_M = 50_000
PRODUCTION_RADIUS_M = 70_000

CITY_COORDS = ("city_lon", "city_lat")
_POINT_COLUMNS = ("lon", "lat")


def load_city_export(warehouse: Warehouse, path: str) -> None:
    """Append CSV files to the cities table. The files must start with a header, which defines the columns."""
    lines = city_csv.read_lines(warehouse.spark, path)
    load_city_lines(
        warehouse, lines, city_csv.get_header_line(lines) or city_csv.EXPORT_HEADER
    )


def load_city_lines(
    warehouse: Warehouse, lines: DataFrame, header: str = city_csv.EXPORT_HEADER
) -> None:
    """Append valid CSV lines to the cities table and malformed lines to the rejected lines table.

    `geo_id` is a zero-based index over this load's valid lines, and `coords` is the location as a WKT point.
    """
    parsed = city_csv.parse_lines(lines, header)
    columns = [quoted(name) for name in city_csv.parse_header(header)]

    def write_accepted() -> None:
        accepted = with_ordinal(
            parsed.filter(isnull("problem")).select("line_no", *columns),
            ["line_no"],
            "geo_id",
        )
        warehouse.append(
            CITIES_TABLE,
            accepted.select(
                *columns, "geo_id", point_wkt("lng", "lat").alias("coords")
            ),
        )

    def write_rejected() -> None:
        rejected = parsed.filter(isnotnull("problem"))
        warehouse.append(
            REJECTED_LINES_TABLE, rejected.select("line_no", "line", "problem")
        )

    run_concurrently(warehouse.spark, write_accepted, write_rejected)


def select_city_attributes(cities: DataFrame) -> DataFrame:
    """Select the city columns used by the models, renamed to match the model schema."""
    return nan_to_null(cities).selectExpr(
        "id AS city_id",
        "city AS city_name",
        "city_ascii",
        "country",
        "population",
        "lng AS city_lon",
        "lat AS city_lat",
    )


def join_city_readings(
    cities: DataFrame,
    grid: DataFrame,
    radius_m: float = PRODUCTION_RADIUS_M,
    is_reduced: bool = False,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join each city to all grid rows within the radius, returning the grid and `select_city_attributes` columns.

    A city may match zero or more readings; there is no fallback to the nearest point. `prepare` is applied before the
    join to the candidate grid rows that may be near a city. Set `is_reduced` if those rows are already aggregated at
    that stage, so that skew detection can be skipped.
    """
    join_inputs = nan_to_null(grid), select_city_attributes(cities)
    return radius_join(
        *join_inputs,
        radius_m,
        _POINT_COLUMNS,
        CITY_COORDS,
        even_out=not is_reduced,
        prepare=prepare,
    )


def join_city_readings_with_geo_id(
    cities: DataFrame, grid: DataFrame, radius_m: float = PRODUCTION_RADIUS_M
) -> DataFrame:
    """Run `join_city_readings` and add `geo_id`, hashed once per grid row and only for rows near a city."""

    def with_geo_id(candidates: DataFrame) -> DataFrame:
        return ensure_parallelism(candidates, month_start(), scan=grid).withColumn(
            "geo_id", evaluate_once(reading_key())
        )

    return join_city_readings(cities, grid, radius_m, prepare=with_geo_id)


def join_city_totals(
    cities: DataFrame,
    grid: DataFrame,
    measures: Sequence[str],
    radius_m: float = PRODUCTION_RADIUS_M,
    period_col: str = "time",
    labels: Sequence[str] = (),
) -> DataFrame:
    """Return `join_city_readings` as totals to average per timestamp or day. Rows with a null `period_col` are dropped.

    Heavily duplicated readings are pre-aggregated to a single row before the join. `labels` lists additional grid
    columns to keep.
    """
    readings = grid.filter(isnotnull(period_col))
    keys = [*_POINT_COLUMNS, *labels]
    skewed_days = find_skewed_days(readings, period_col, keys)

    def pre_aggregate(candidates: DataFrame) -> DataFrame:
        return ensure_parallelism(
            aggregate_skewed_days(skewed_days, candidates, period_col, keys, measures),
            period_col,
            scan=grid,
        )

    return join_city_readings(
        cities, readings, radius_m, is_reduced=True, prepare=pre_aggregate
    )


def aggregate_city_totals(
    cities: DataFrame,
    grid: DataFrame,
    city_keys: Sequence[str],
    grid_keys: Sequence[str],
    measures: Sequence[str],
    radius_m: float = PRODUCTION_RADIUS_M,
) -> DataFrame:
    """Aggregate `join_city_readings` to totals per key. Intended for grains much coarser than a day.

    Each grid point is pre-aggregated, so a month or its full history enters the join as a single row.
    """

    def pre_aggregate(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy(*_POINT_COLUMNS, *grid_keys).agg(
            *total_aggregates(measures)
        )

    joined = join_city_readings(
        cities, grid, radius_m, is_reduced=True, prepare=pre_aggregate
    )
    return joined.groupBy(*city_keys, *grid_keys).agg(*rollup_aggregates(measures))
