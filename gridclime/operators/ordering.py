"""Global row numbers, running totals, top-k per group and consecutive-day runs, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from gridclime.functions.values import as_column, long_array
from gridclime.session import checkpoint

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_ordinal(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a contiguous, zero-based row number in the given order. Tied rows get consecutive numbers."""
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    sorted_df = checkpoint(
        _range_partition_and_sort(df, order_by).withColumn(output_col, position)
    )
    return sorted_df.withColumn(
        output_col, col(output_col) + _partition_offset(sorted_df, lit(1))
    ).drop("_range")


def with_running_total(
    df: DataFrame, order_by: Order, weight_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer `weight_col` in the given order, including the current row."""
    sorted_df = checkpoint(_range_partition_and_sort(df, order_by))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(weight_col).over(window) + _partition_offset(
        sorted_df, col(weight_col)
    )
    return sorted_df.withColumn(output_col, total).drop("_range")


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort `df`, storing the partition id in `_range`.

    Range boundaries are sampled, so callers must checkpoint the result. The input partition id breaks ties,
    which lets a large group of equal rows span several partitions.
    """
    tagged = df.withColumn("_range", spark_partition_id())
    return tagged.orderBy(*order_by, "_range").withColumn(
        "_range", spark_partition_id()
    )


def _partition_offset(sorted_df: DataFrame, weight: Column) -> Column:
    """Return the sum of `weight` over all preceding partitions. Collects one value per partition to the driver."""
    totals = dict(sorted_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(index) or 0 for index in range(max(totals, default=0))), initial=0
    )
    return long_array(offsets)[col("_range")]


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    Spark applies the limit within each input partition before the shuffle, so even very large groups are cheap.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, position).filter(col(output_col) <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group in the given order."""
    return top_per_group(df, group_cols, order_by, 1, "_position").drop("_position")


def consecutive_runs(
    df: DataFrame, group_cols: Sequence[str], date_col: Column | str
) -> DataFrame:
    """Merge each group's consecutive dates into maximal runs (gaps and islands).

    Each run has a `start_date`, an inclusive `end_date` and a length in `days`. The input must have at most one
    row per group and date, so each window partition is bounded by the date range.
    """
    date_col = as_column(date_col)
    run_key = date_sub(
        date_col, row_number().over(Window.partitionBy(*group_cols).orderBy(date_col))
    )
    return (
        df.withColumn("_run", run_key)
        .groupBy(*group_cols, "_run")
        .agg(
            F.min(date_col).alias("start_date"),
            F.max(date_col).alias("end_date"),
            count("*").alias("days"),
        )
        .drop("_run")
    )
