"""Partial aggregates (sum and count) for means, which can be computed before a join and merged after it.

This is eager aggregation (Yan and Larson, VLDB 1995): rows are pre-aggregated into totals ahead of a fan-out join.
A totals table has `readings` (the row count), plus `<measure>_sum` and `<measure>_count` for each measure.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, to_date, try_divide, when

from gridclime.functions.dates import is_timestamp_in_dates

# At this sample fraction, a key that reaches the threshold has several thousand rows in the full table.
_SAMPLE_FRACTION = 0.001
_HOT_KEY_SAMPLE_ROWS = 5


def total_aggregates(measures: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that compute totals from raw rows."""
    exprs = (
        f"{agg}({measure}) AS {measure}_{agg}"
        for measure in measures
        for agg in ("sum", "count")
    )
    return [F.expr(expr) for expr in ("count(*) AS readings", *exprs)]


def rollup_aggregates(measures: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that roll totals up to a coarser grain."""
    names = [
        "readings",
        *(f"{measure}_{agg}" for measure in measures for agg in ("sum", "count")),
    ]
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def to_totals(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Convert each row to the totals schema without aggregating. An existing totals table is returned unchanged."""
    if "readings" in df.columns:
        return df
    exprs = (
        expr
        for m in measures
        for expr in (f"double({m}) AS {m}_sum", f"bigint({m} IS NOT NULL) AS {m}_count")
    )
    return df.selectExpr(*keys, "1L AS readings", *exprs)


def find_skewed_days(
    df: DataFrame, period_col: str, other_keys: Sequence[str]
) -> list[date]:
    """Sample `df` to find the days on which some (`period_col`, `other_keys`) key has thousands of rows."""
    keys = [period_col, *other_keys]
    counts = df.select(keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(keys).count()
    return (
        counts.filter(col("count") >= _HOT_KEY_SAMPLE_ROWS)
        .agg(collect_set(to_date(period_col)))
        .first()[0]
    )


def aggregate_skewed_days(
    days: Collection[date],
    df: DataFrame,
    period_col: str,
    other_keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return totals keyed by a non-null `period_col` and `other_keys`, aggregating only the rows on `days`.

    Other rows pass through as single-row totals, since grouping by mostly unique keys would be a wasted shuffle.
    """
    keys = [period_col, *other_keys]
    if not days:
        return to_totals(df, keys, measures)
    grouped = (
        df.filter(is_timestamp_in_dates(period_col, days))
        .groupBy(keys)
        .agg(*total_aggregates(measures))
    )
    return to_totals(
        df.filter(~is_timestamp_in_dates(period_col, days)), keys, measures
    ).unionByName(grouped)


def mean_from_totals(measure: str) -> Column:
    """Return the mean for a single row of totals, or null if its count is zero."""
    return try_divide(f"{measure}_sum", f"{measure}_count")


def agg_mean_from_totals(measure: str, condition: Column | None = None) -> Column:
    """Return an aggregate expression for the mean over a group's totals, optionally filtered by `condition`."""
    columns = (col(f"{measure}_{agg}") for agg in ("sum", "count"))
    return try_divide(
        *(
            F.sum(column if condition is None else when(condition, column))
            for column in columns
        )
    )


def agg_weighted_totals(measure: str, weight_col: str) -> list[Column]:
    """Return aggregate expressions that roll up a measure's sum and count, weighting each row by `weight_col`."""
    names = [f"{measure}_{agg}" for agg in ("sum", "count")]
    return [F.expr(f"sum(double({weight_col}) * {name}) AS {name}") for name in names]
