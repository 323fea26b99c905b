"""Temporal interpolation of gaps in daily series, and spatial interpolation from grid points to cities."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    nullif,
    sequence,
    to_date,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from gridclime.functions.values import (
    UNDECODED_FILL,
    all_not_null,
    kelvin_to_celsius,
    quoted,
    nan_to_null,
)
from gridclime.operators.radius import radius_join
from gridclime.operators.totals import (
    find_skewed_days,
    agg_mean_from_totals,
    aggregate_skewed_days,
)
from gridclime.plans.cities import (
    CITY_COORDS,
    PRODUCTION_RADIUS_M,
    select_city_attributes,
)
from gridclime.products import GRID_KEY
from gridclime.session import get_parallelism

_TEMPERATURE_MEASURES = ("t2m", "t10m")
_WIND_AND_RAIN_MEASURES = ("ws2m", "ws10m", "prectotcorr")


def fill_missing_days(
    grid_df: DataFrame,
    measures: Sequence[str],
    longest_gap: int = 3,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Compute each point's daily means and linearly interpolate gaps of up to `longest_gap` days.

    Measures are interpolated independently and never extrapolated. `filled_values` counts a row's interpolated
    measures and `readings` its input rows. Window partitions hold one row per day, so the date range bounds their
    size. Both boundaries of every gap are found in a single sort, before the missing days are added.
    `rows_per_task` only affects partitioning.
    """
    point_window = Window.partitionBy("point_hash", "lon", "lat").orderBy("day")
    running_window = point_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    observed_days = {
        f"{name}_day": when(isnotnull(name), col("day")) for name in measures
    }
    gap_bounds = {"next_day": lead("day").over(point_window)}
    for name in (*measures, *observed_days):
        gap_bounds[f"{name}_before"] = last(name, ignorenulls=True).over(running_window)
        gap_bounds[f"{name}_after"] = expr(f"lead({quoted(name)}) IGNORE NULLS").over(
            point_window
        )
    daily_df = (
        _compute_daily_means(grid_df, measures, rows_per_task)
        .withColumns(observed_days)
        .withColumns(gap_bounds)
    )

    days_to_next = datediff("next_day", "day")
    fill_end_date = date_add(
        "day", when(days_to_next <= longest_gap + 1, days_to_next - 1).otherwise(0)
    )
    is_observed = col("obs_date") == col("day")
    series_df = daily_df.withColumn("obs_date", explode(sequence("day", fill_end_date)))
    series_df = series_df.withColumns(
        {name: when(is_observed, col(name)) for name in ("readings", *measures)}
    )

    def interpolate(name: str) -> Column:
        prev_value = col(f"{name}_before")
        next_value = col(f"{name}_after")
        span_days = datediff(f"{name}_day_after", f"{name}_day_before")
        interpolated = (
            prev_value
            + (next_value - prev_value)
            * datediff("obs_date", f"{name}_day_before")
            / span_days
        )
        return when(isnull(name) & (span_days <= longest_gap + 1), interpolated)

    filled_df = series_df.select(
        "lon",
        "lat",
        "obs_date",
        *(coalesce(name, interpolate(name)).alias(name) for name in measures),
        zeroifnull("readings").alias("readings"),
        sum(isnotnull(interpolate(name)).cast("int") for name in measures).alias(
            "filled_values"
        ),
    )
    return filled_df.withColumn("is_filled", col("filled_values") > 0).filter(
        "readings > 0 OR is_filled"
    )


def interpolate_city_weather(
    cities_df: DataFrame, geos_df: DataFrame, radius_m: float = PRODUCTION_RADIUS_M
) -> DataFrame:
    """Interpolate each city's weather per timestamp by inverse distance weighting of nearby grid points.

    Distances are floored at one metre, and `grid_points` counts the points used. Rows are averaged per point and
    timestamp before the join, so duplicates carry no extra weight.
    """

    def average_by_point(nearby_df: DataFrame) -> DataFrame:
        return nearby_df.groupBy(*GRID_KEY).agg(
            *_mean_aggs([*_TEMPERATURE_MEASURES, *_WIND_AND_RAIN_MEASURES])
        )

    def compute_weighted_mean(name: str) -> Column:
        weight = when(isnotnull(name), 1 / greatest("metres", lit(1.0)))
        return F.sum(weight * col(name)) / F.sum(weight)

    city_coords_df = (
        select_city_attributes(cities_df).select("city_id", *CITY_COORDS).distinct()
    )
    join_inputs = nan_to_null(geos_df.filter(isnotnull("time"))), city_coords_df
    pairs_df = radius_join(
        *join_inputs,
        radius_m,
        ("lon", "lat"),
        CITY_COORDS,
        "metres",
        even_out=False,
        prepare=average_by_point,
    )
    return pairs_df.groupBy("city_id", "time").agg(
        count("*").alias("grid_points"),
        *(
            kelvin_to_celsius(compute_weighted_mean(name)).alias(f"{name}_celcius")
            for name in _TEMPERATURE_MEASURES
        ),
        *(compute_weighted_mean(name).alias(name) for name in _WIND_AND_RAIN_MEASURES),
    )


def _compute_daily_means(
    grid_df: DataFrame, measures: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Compute `readings` and means per point and `day`, partitioned by `point_hash`.

    Partitions average at most `rows_per_task` rows. Adaptive query execution would size them by compressed bytes,
    which greatly underestimates a grid's in-memory size. Only days with a hot key are pre-aggregated before the
    shuffle: the others would fill a hash table with little reduction in row count.
    """
    values = (nullif(name, lit(UNDECODED_FILL)).alias(name) for name in measures)
    readings_df = (
        nan_to_null(grid_df)
        .filter(all_not_null(GRID_KEY))
        .select("lon", "lat", to_date("time").alias("day"), *values)
    )
    num_partitions = max(
        math.ceil(grid_df.count() / rows_per_task),
        get_parallelism(grid_df.sparkSession),
    )
    # Skewed days are collected as Python dates. Rows at or beyond that type's limits are aggregated after the shuffle.
    skewed_days = find_skewed_days(
        readings_df.filter(year("day").between(MINYEAR, MAXYEAR - 1)),
        "day",
        ["lon", "lat"],
    )
    # A window can reuse partitioning on an integer key. With floating-point keys Spark would shuffle again.
    return (
        aggregate_skewed_days(skewed_days, readings_df, "day", ["lon", "lat"], measures)
        .withColumn("point_hash", xxhash64("lon", "lat"))
        .repartition(num_partitions, "point_hash")
        .groupBy("point_hash", "lon", "lat", "day")
        .agg(
            F.sum("readings").alias("readings"),
            *(agg_mean_from_totals(name).alias(name) for name in measures),
        )
    )


def _mean_aggs(measures: Sequence[str]) -> list[Column]:
    return [avg(nullif(name, lit(UNDECODED_FILL))).alias(name) for name in measures]
