"""Exploratory analysis: filters, counts, column profiles, previews and the axes of a flattened cube."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from gridclime.functions.dates import month_start
from gridclime.functions.values import all_not_null, quoted, nan_to_null
from gridclime.operators.joins import skew_aware_join
from gridclime.operators.ordering import with_ordinal
from gridclime.operators.quantiles import summary_statistics
from gridclime.periods import period_bounds
from gridclime.plans.export import warehouse_type
from gridclime.products import GRID_KEY
from gridclime.session import checkpoint, get_parallelism

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Limits the relative rank error of the quantile sketch to 0.1%.
SKETCH_ACCURACY = 1_000


def filter_by_values(df: DataFrame, **values: Any) -> DataFrame:
    """Return rows where each named column equals its value. Matching is sensitive to case, whitespace and accents."""
    return nan_to_null(
        df.filter(reduce(and_, (col(name) == value for name, value in values.items())))
    )


def is_above(column: str, threshold: float) -> Column:
    """Match values strictly above `threshold`, excluding null and NaN (which Spark orders above every number)."""
    return (col(column) > threshold) & ~isnan(column)


def is_not_zero(column: str) -> Column:
    """Match every value except positive and negative zero. Null and NaN also match."""
    return ~F.abs(column).eqNullSafe(0)


def in_period(period: str, column: str = "time") -> Column:
    """Match timestamps within the year, month, day or hour given by a partial timestamp such as `2001-01`."""
    start, end = period_bounds(period)
    return (col(column) >= start) & (col(column) < end)


def count_matching_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Count all rows (`total_rows`) and those matching `condition` (`kept_rows`) in a single pass."""
    return df.agg(
        count("*").alias("total_rows"), count_if(condition).alias("kept_rows")
    )


def describe(df: DataFrame) -> DataFrame:
    """Return one row per numeric column with its exact count, mean, standard deviation, min, max and quartiles."""
    return summary_statistics(df, _get_columns_of_type(df, NumericType), QUARTILES)


def describe_by_month(grid_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute exact count, min and max and approximate quartiles per month and measure.

    Uses mergeable sketches, so a single pass is enough.
    """

    def build_summary(measure: str) -> Column:
        return struct(
            lit(measure).alias("measure"),
            count(measure).alias("value_count"),
            F.min(measure).alias("min_value"),
            percentile_approx(measure, list(QUARTILES.values()), SKETCH_ACCURACY).alias(
                "quartiles"
            ),
            F.max(measure).alias("max_value"),
        )

    quartiles = (
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return (
        nan_to_null(grid_df.filter(isnotnull("time")))
        .groupBy(month_start().alias("dt"))
        .agg(array(*map(build_summary, measures)).alias("summaries"))
        .select("dt", inline("summaries"))
        .filter(col("value_count") > 0)
        .select("dt", "measure", "value_count", "min_value", *quartiles, "max_value")
    )


def time_extent(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's earliest and latest timestamp, distinct timestamp count and row count."""
    return _summarise_tables(
        tables,
        lambda df: df.groupBy("time")
        .count()
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("time").alias("distinct_times"),
            zeroifnull(F.sum("count")).alias("row_count"),
        ),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, warehouse type and count of non-null, non-NaN values for each column of each table."""

    def profile_table(df: DataFrame) -> DataFrame:
        counts = array(*(count(quoted(name)) for name in df.columns))
        types = [warehouse_type(field.dataType) for field in df.schema]
        return (
            nan_to_null(df)
            .agg(counts.alias("counts"), count("*").alias("row_count"))
            .select(posexplode("counts").alias("position", "non_null"), "row_count")
            .select(
                lit(df.columns)[col("position")].alias("column_name"),
                "position",
                lit(types)[col("position")].alias("warehouse_type"),
                "non_null",
                "row_count",
            )
        )

    return _summarise_tables(tables, profile_table)


def list_grid_axes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct values of each table's three axes, with their ascending `position` and `axis_length`.

    Irregular data can have as many coordinates as rows, so positions come from a distributed sort, not a window.
    """
    unpivot_expr = "stack(3, 'lon', lon, NULL, 'lat', lat, NULL, 'time', NULL, time) AS (axis, coordinate, instant)"
    values_df = _summarise_tables(
        tables, lambda df: nan_to_null(df.select(*GRID_KEY)).selectExpr(unpivot_expr)
    )
    values_df = values_df.filter(
        isnotnull("coordinate") | isnotnull("instant")
    ).distinct()
    indexed_df = with_ordinal(values_df, values_df.columns, "ordinal")
    axis_key = ["table_name", "axis"]
    # Three rows per table, so always small enough to broadcast.
    extents_df = indexed_df.groupBy(axis_key).agg(
        F.min("ordinal").alias("first"), count("*").alias("axis_length")
    )
    position = (col("ordinal") - col("first")).alias("position")
    return indexed_df.join(broadcast(extents_df), axis_key).select(
        *axis_key, position, "axis_length", "coordinate", "instant"
    )


def build_grid_matrix(grid_df: DataFrame, variable: str, time: datetime) -> DataFrame:
    """Return `variable` at `time` as a matrix: one row per `lat`, with ascending `lons` and the matching `cells`.

    Duplicate rows for a point are reduced to their maximum. Points without a value are null.
    """
    points_df = checkpoint(
        nan_to_null(grid_df.filter(col("time") == time))
        .filter(all_not_null(["lon", "lat"]))
        .groupBy("lat", "lon")
        .agg(F.max(variable).cast("double").alias("value"))
    )
    lon_axis_df = with_ordinal(points_df.select("lon").distinct(), ["lon"], "slot")
    lon_indices = explode(sequence(lit(0), lit(lon_axis_df.count() - 1))).alias("slot")
    dense_grid_df = (
        points_df.select("lat")
        .distinct()
        .repartition(get_parallelism(grid_df.sparkSession), "lat")
        .select("lat", lon_indices)
    )
    return (
        skew_aware_join(dense_grid_df, lon_axis_df, ["slot"])
        .join(points_df, ["lat", "lon"], "left")
        .groupBy("lat")
        .agg(sort_array(collect_list(struct("lon", "value"))).alias("row"))
        .select("lat", col("row.lon").alias("lons"), col("row.value").alias("cells"))
    )


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows, sorted ascending by `order_by` and then all other columns, with null and NaN last."""
    return (
        nan_to_null(df)
        .orderBy(*map(asc_nulls_last, _get_sort_columns(df, order_by)))
        .limit(n)
    )


def transposed_head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Transpose `head` into one row per floating-point column, with its values in `row_0`, `row_1` and so on."""
    sort_key = struct(
        *(struct(isnull(name), name) for name in _get_sort_columns(df, order_by))
    )
    float_columns = _get_columns_of_type(df, (DoubleType, FloatType))
    first_rows = sort_array(
        collect_list(
            struct(sort_key, array(*map(quoted, float_columns)).alias("values"))
        )
    )
    cells = (
        get("first_rows", index)["values"][col("slot")].alias(f"row_{index}")
        for index in range(n)
    )
    return (
        head(df, order_by, n)
        .agg(first_rows.alias("first_rows"))
        .select(
            "first_rows", posexplode(lit(float_columns)).alias("slot", "column_name")
        )
        .select("column_name", *cells)
    )


def _get_sort_columns(df: DataFrame, order_by: Sequence[str]) -> list[str]:
    return [quoted(name) for name in dict.fromkeys([*order_by, *df.columns])]


def _get_columns_of_type(
    df: DataFrame, data_types: type[DataType] | tuple[type[DataType], ...]
) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def _summarise_tables(
    tables: Mapping[str, DataFrame], summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    summary_dfs = (
        summarise(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, summary_dfs)
