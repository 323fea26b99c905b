"""Exact summary statistics and quantiles, without loading a whole column into a single task.

Spark's exact `percentile` holds every distinct value in one buffer. This module uses two passes instead. The first
builds a fine-grained histogram to locate the bin containing each target rank. The second filters to the values in
those bins, usually a fraction of a percent, and finds the ranks among them with a distributed sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from gridclime.functions.values import long_array, quoted, nan_to_null
from gridclime.operators.evaluation import ensure_parallelism
from gridclime.operators.ordering import with_running_total
from gridclime.session import create_local_df

# Values are binned by this many significant bits, giving a relative bin width of about 0.1%.
_BIN_BITS = 11
_MAX_BINNED_VALUE = 1e290


def summary_statistics(
    df: DataFrame, columns: Sequence[str], quantiles: dict[str, float]
) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, named quantiles and max.

    Nulls and NaN are ignored. Quantile `p` of `n` values lies at position `p * (n - 1)` in ascending order,
    linearly interpolated between the two adjacent values. Only a few rows per column are collected to the driver.
    """
    numeric_df = ensure_parallelism(
        nan_to_null(df.select(*(col(quoted(name)).cast("double") for name in columns)))
    )
    quantile_bins = _find_quantile_bins(
        _unpivot(numeric_df, [col(quoted(name)) for name in columns]),
        quantiles.values(),
    )
    bins_by_col = [
        [bin_row for bin_row in quantile_bins if bin_row.column == col_idx]
        for col_idx in range(len(columns))
    ]

    # Map each target (column, rank) to its global rank after filtering to the quantile bins.
    global_ranks, offset = {}, 0
    for bin_row in quantile_bins:
        for rank in _bracketing_ranks(quantiles.values(), bin_row.total):
            if bin_row.below <= rank < bin_row.below + bin_row.size:
                global_ranks[bin_row.column, rank] = offset + rank - bin_row.below
        offset += bin_row.size
    candidates = _unpivot(
        numeric_df,
        [
            _mask_outside_bins(name, bins)
            for name, bins in zip(columns, bins_by_col, strict=True)
        ],
    )
    value_by_rank = _values_at_ranks(candidates, set(global_ranks.values()))

    def interpolate_quantile(col_idx: int, position: float) -> float:
        lower, upper = (
            value_by_rank[global_ranks[col_idx, round_fn(position)]]
            for round_fn in (math.floor, math.ceil)
        )
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    def summarise_column(col_idx: int) -> tuple:
        if not bins_by_col[col_idx]:
            return 0, *[None] * (len(quantiles) + 4)
        stats = bins_by_col[col_idx][0]
        quantile_values = (
            interpolate_quantile(col_idx, p * (stats.total - 1))
            for p in quantiles.values()
        )
        return (
            stats.total,
            stats.mean,
            stats.deviation,
            stats.least,
            *quantile_values,
            stats.greatest,
        )

    stats_ddl = ", ".join(
        f"{name} double"
        for name in ("mean_value", "std_value", "min_value", *quantiles, "max_value")
    )
    rows = [(name, *summarise_column(col_idx)) for col_idx, name in enumerate(columns)]
    return create_local_df(
        df.sparkSession, rows, f"column_name string, value_count long, {stats_ddl}"
    )


def _bracketing_ranks(probabilities: Iterable[float], count: int) -> set[int]:
    return {
        round_fn(p * (count - 1))
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
    }


def _unpivot(df: DataFrame, columns: list[Column]) -> DataFrame:
    return df.select(posexplode(array(*columns)).alias("column", "value")).filter(
        isnotnull("value")
    )


def _bin_value() -> Column:
    """Round `value` to `_BIN_BITS` significant bits using Veltkamp splitting. The mapping is non-decreasing."""
    value = least(greatest("value", lit(-_MAX_BINNED_VALUE)), lit(_MAX_BINNED_VALUE))
    scaled = value * (2.0 ** (53 - _BIN_BITS) + 1)
    return scaled - (scaled - value)


def _find_quantile_bins(df: DataFrame, probabilities: Iterable[float]) -> list[Row]:
    """Return the bins containing the values that bracket each quantile, in ascending order, with column-level stats."""
    window = Window.partitionBy("column")
    bin_size = col("size")
    bin_mean = col("centre")
    positions = (p * (col("total") - 1) - col("below") for p in probabilities)
    sum_of_squares = F.sum(
        bin_size * (col("variance") + F.pow(bin_mean - col("mean"), 2))
    ).over(window)
    bins = (
        df.groupBy("column", _bin_value())
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
            avg("value").alias("centre"),
            var_pop("value").alias("variance"),
        )
        .withColumns(
            {
                "below": F.sum(bin_size).over(window.orderBy("low")) - bin_size,
                "total": F.sum(bin_size).over(window),
                "mean": F.sum(bin_size * bin_mean).over(window)
                / F.sum(bin_size).over(window),
                "least": F.min("low").over(window),
                "greatest": F.max("high").over(window),
            }
        )
        .withColumn("deviation", sqrt(try_divide(sum_of_squares, col("total") - 1)))
        .filter(
            reduce(
                or_, ((position > -1) & (position < bin_size) for position in positions)
            )
        )
    )
    return sorted(bins.collect(), key=lambda bin_row: (bin_row.column, bin_row.low))


def _mask_outside_bins(col_name: str, bins: list[Row]) -> Column:
    value = col(quoted(col_name))
    return when(
        reduce(
            or_,
            (value.between(bin_row.low, bin_row.high) for bin_row in bins),
            lit(False),
        ),
        value,
    )


def _values_at_ranks(df: DataFrame, ranks: set[int]) -> dict[int, float]:
    """Return the value at each zero-based rank, ordering by `column` and then `value`."""
    if not ranks:
        return {}
    cumulative_counts = with_running_total(
        df.groupBy("column", "value").count(), ["column", "value"], "count", "through"
    )
    matching_ranks = F.filter(
        long_array(ranks), lambda rank: (col("through") - rank).between(1, col("count"))
    )
    return dict(cumulative_counts.select(explode(matching_ranks), "value").collect())
