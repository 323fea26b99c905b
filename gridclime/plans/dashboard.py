"""Queries for the dashboard's filters and charts.

`model` is a stored city model (pruned to the requested monthly partitions) or `join_city_totals` computed on the fly.
That join sizes and samples its inputs, so filter them first with `filter_by_location` and `filter_by_date_range`.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, lit

from gridclime.functions.dates import month_start
from gridclime.operators.ordering import top_per_group
from gridclime.operators.totals import to_totals, agg_mean_from_totals
from gridclime.periods import Day, end_of_day, parse_day, start_of_day

# Round means to this precision before comparing, so floating-point summation order cannot affect rankings.
RANKING_DECIMALS = 6


def filter_by_region_and_dates(
    model: DataFrame,
    countries: Collection[str] = (),
    cities: Collection[str] = (),
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Filter to any of the given countries or cities, from `start` to `end` inclusive. Empty filters match all rows."""
    return filter_by_date_range(
        filter_by_location(model, countries, cities, "city_name"), start, end
    )


def filter_by_location(
    df: DataFrame,
    countries: Collection[str] = (),
    cities: Collection[str] = (),
    city_col: str = "city",
) -> DataFrame:
    """Return the rows matching any of the given countries or cities, or all rows if none are given."""
    if not countries and not cities:
        return df
    return df.filter(
        col("country").isin(list(countries)) | col(city_col).isin(list(cities))
    )


def filter_by_date_range(
    df: DataFrame, start: Day | None = None, end: Day | None = None
) -> DataFrame:
    """Filter a grid or model to the dates from `start` to `end` inclusive. Both bounds are optional."""
    month = col("dt") if "dt" in df.columns else month_start()
    if start is not None:
        df = df.filter(
            (col("time") >= start_of_day(start))
            & (month >= parse_day(start).replace(day=1))
        )
    if end is not None:
        df = df.filter((col("time") < end_of_day(end)) & (month <= parse_day(end)))
    return df


def build_city_time_series(model: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the mean of each measure and the `readings` count per city name and timestamp."""
    return _build_time_series(model, "city_name", measures)


def build_country_time_series(model: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Like `build_city_time_series`, but per country and with `city_count`. A reading counts once per nearby city."""
    return _build_time_series(
        model, "country", measures, count_distinct("city_id").alias("city_count")
    )


def _build_time_series(
    model: DataFrame, region_col: str, measures: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    totals = to_totals(
        model.filter(isnotnull("time")), ["city_id", region_col, "time"], measures
    )
    return totals.groupBy(region_col, "time").agg(
        *extra_aggs, *_count_and_mean_aggs(measures)
    )


def rank_top_months(
    monthly_model: DataFrame,
    measures: Mapping[str, str],
    k: int = 3,
    region_col: str = "city_name",
) -> DataFrame:
    """Return the top `k` months by value per region and measure, breaking ties alphabetically by month name.

    `measures` maps each measure's label to its column in the monthly model.
    """
    value_cols = [col(column).alias(label) for label, column in measures.items()]
    unpivoted = monthly_model.unpivot(
        [region_col, "month_name"], value_cols, "measure", "value"
    ).filter(isnotnull("value"))
    order_by = [F.round("value", RANKING_DECIMALS).desc(), "month_name"]
    top_months = top_per_group(unpivoted, [region_col, "measure"], order_by, k)
    return top_months.select(region_col, "measure", "position", "month_name", "value")


def pivot_by_city(
    model: DataFrame, measure: str, city_columns: Mapping[str, str]
) -> DataFrame:
    """Pivot a measure's mean per timestamp into one column per city. `city_columns` maps city names to column names."""
    filtered = model.filter(
        col("city_name").isin(list(city_columns)) & isnotnull("time")
    )
    mean_aggs = (
        agg_mean_from_totals(measure, col("city_name") == city).alias(name)
        for city, name in city_columns.items()
    )
    return (
        to_totals(filtered, ["city_name", "time"], [measure])
        .groupBy("time")
        .agg(*mean_aggs)
    )


def build_map_snapshot(
    model: DataFrame, country: str, time: datetime, measures: Sequence[str]
) -> DataFrame:
    """Return the coordinates and the mean of each measure for every city in a country at the given time."""
    city_keys = ["city_id", "city_name", "city_lon", "city_lat"]
    if "dt" in model.columns:
        model = model.filter(col("dt") == month_start(lit(time)))
    return (
        to_totals(
            model.filter((col("country") == country) & (col("time") == time)),
            city_keys,
            measures,
        )
        .groupBy(city_keys)
        .agg(*_count_and_mean_aggs(measures))
        .withColumnsRenamed({"city_lon": "lng", "city_lat": "lat"})
    )


def _count_and_mean_aggs(measures: Sequence[str]) -> list[Column]:
    return [
        F.sum("readings").alias("readings"),
        *(agg_mean_from_totals(measure).alias(measure) for measure in measures),
    ]
