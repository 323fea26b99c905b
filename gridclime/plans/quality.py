"""Data-quality checks and audits. Failed checks log a warning and never fail the job."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    lag,
    lit,
    to_date,
    when,
)

from gridclime.functions.dates import month_start
from gridclime.functions.text import reading_key
from gridclime.functions.values import UNDECODED_FILL, all_not_null, nan_to_null
from gridclime.periods import Day, end_of_day, parse_day, start_of_day
from gridclime.plans.cities import PRODUCTION_RADIUS_M, join_city_readings
from gridclime.plans.explore import profile_columns
from gridclime.plans.load import append_facts
from gridclime.products import GRID_KEY, Product
from gridclime.session import run_concurrently, create_local_df
from gridclime.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Source SLA: each day's grid is delivered in under five days.
LATE_AFTER_DAYS = 5


class KeyCheckResult(NamedTuple):
    """The result of `check_key`. `status` is `pass` or `warn`."""

    table: str
    rows: int
    repeated_keys: int
    null_keys: int
    status: str


def check_key(table: str, rows: DataFrame, key: str) -> KeyCheckResult:
    """Check in one pass that a column is unique and non-null."""
    row_count = col("count")
    key_counts = rows.groupBy(key).count()
    counts = key_counts.agg(
        F.sum(row_count),
        count_if(isnotnull(key) & (row_count > 1)),
        F.sum(when(isnull(key), row_count)),
    )
    total_rows, duplicate_keys, null_keys = (
        count or 0 for count in counts.collect()[0]
    )
    if duplicate_keys or null_keys:
        logger.warning(
            "%s.%s has %d repeated values and is null in %d rows",
            table,
            key,
            duplicate_keys,
            null_keys,
        )
    return KeyCheckResult(
        table,
        total_rows,
        duplicate_keys,
        null_keys,
        "warn" if duplicate_keys or null_keys else "pass",
    )


def find_duplicate_reading_keys(
    cities: DataFrame, grid: DataFrame, radius_m: float = PRODUCTION_RADIUS_M
) -> DataFrame:
    """Find the `geo_id` values that would be duplicated in a city model, without building the model.

    Duplicates are harmless when cities share a grid point. `has_repeats` flags keys with more rows than
    cities, which means that a day or a city was loaded twice.
    """
    reading_counts = grid.groupBy(*GRID_KEY).agg(F.count("*").alias("copies"))
    return (
        join_city_readings(cities, reading_counts, radius_m, is_reduced=True)
        .groupBy(*GRID_KEY)
        .agg(
            F.sum("copies").alias("n_records"),
            count_distinct("city_id").alias("n_cities"),
        )
        .filter(col("n_records") > 1)
        .select(reading_key().alias("geo_id"), "n_records", "n_cities")
        .withColumn("has_repeats", col("n_records") > col("n_cities"))
    )


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and NaN values in every column of the given tables, in one pass per table."""
    failures = col("row_count") - col("non_null")
    status = when(failures > 0, "warn").otherwise("pass").alias("status")
    checks = profile_columns(tables).select(
        "table_name", "column_name", failures.alias("failures"), "row_count", status
    )
    results = checks.collect()
    for result in results:
        if result.failures:
            logger.warning("%s.%s is missing in %d of %d rows", *result[:4])
    return create_local_df(checks.sparkSession, results, checks.schema)


def quarantine_table_name(product: Product) -> str:
    """Return the name of the table for rows rejected by `load_with_quarantine`."""
    return f"{product.name}_quarantine"


def validation_outcome(measures: Sequence[str]) -> Column:
    """Return `loaded` for a valid row, otherwise the first rejection reason.

    Expects NaN to have been converted to null. Null measures and duplicates are allowed.
    """
    return (
        when(isnull("time"), "no_time")
        .when(~all_not_null(["lon", "lat"]), "no_coordinates")
        .when(F.abs("lat") > 90.0, "bad_latitude")
        .when(lit(UNDECODED_FILL).isin(*map(col, measures)), "fill_value")
        .otherwise("loaded")
    )


def load_with_quarantine(
    warehouse: Warehouse, product: Product, rows: DataFrame
) -> None:
    """Append valid rows to the fact table, and quarantine invalid rows with all their columns and their `outcome`."""
    validated = nan_to_null(rows).withColumn(
        "outcome", validation_outcome(product.measures)
    )
    is_valid = col("outcome") == "loaded"
    run_concurrently(
        warehouse.spark,
        lambda: append_facts(warehouse, product, validated.filter(is_valid)),
        lambda: warehouse.append(
            quarantine_table_name(product), validated.filter(~is_valid)
        ),
    )


def count_load_outcomes(warehouse: Warehouse, product: Product) -> DataFrame:
    """Count rows by month and outcome across the fact and quarantine tables."""
    loaded = warehouse.read(product.fact_table).select(
        "dt", lit("loaded").alias("outcome")
    )
    quarantined = warehouse.read(quarantine_table_name(product)).select(
        month_start().alias("dt"), "outcome"
    )
    return (
        loaded.union(quarantined)
        .groupBy("dt", "outcome")
        .agg(F.count("*").alias("row_count"))
    )


def missing_days(grids: Mapping[Product, DataFrame], start: Day, end: Day) -> DataFrame:
    """Return each product's contiguous ranges of missing dates from `start` to `end`, for use in a backfill."""
    in_range = (col("time") >= start_of_day(start)) & (col("time") < end_of_day(end))
    # Add a sentinel day on each side of the range, so that every gap lies between two present days.
    before = parse_day(start) - timedelta(days=1)
    after = parse_day(end) + timedelta(days=1)
    sentinel_days = lit([before, max(before, after)])

    def get_present_days(product: Product, grid: DataFrame) -> DataFrame:
        days = grid.filter(in_range).select(to_date("time").alias("day"))
        return days.union(grid.sparkSession.tvf.explode(sentinel_days)).withColumn(
            "product", lit(product.name)
        )

    previous_day = lag("day").over(Window.partitionBy("product").orderBy("day"))
    return (
        reduce(
            DataFrame.union,
            (get_present_days(product, grid) for product, grid in grids.items()),
        )
        .distinct()
        .select(
            "product",
            date_add(previous_day, 1).alias("start_date"),
            date_sub("day", 1).alias("end_date"),
        )
        .withColumn("missing_days", datediff("end_date", "start_date") + 1)
        .filter(col("missing_days") > 0)
    )


def audit_deliveries(deliveries: Mapping[Product, DataFrame]) -> DataFrame:
    """Report first-arrival delay and counts of deliveries, duplicate keys and revised keys by product and day."""
    rows = reduce(
        DataFrame.union,
        (
            nan_to_null(grid).select(
                lit(product.name), *GRID_KEY, "landed_at", product.lead_measure
            )
            for product, grid in deliveries.items()
        ),
    )
    rows = rows.toDF("product", *GRID_KEY, "landed_at", "value").filter(
        all_not_null(GRID_KEY)
    )
    group_columns = ["product", to_date("time").alias("obs_date")]
    key_stats = (
        rows.groupBy("product", *GRID_KEY)
        .agg(
            F.count("*").alias("copies"),
            (F.min("value") != F.max("value")).alias("is_revised"),
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_keys"),
            count_if(col("copies") > 1).alias("repeated_keys"),
            count_if("is_revised").alias("revised_keys"),
        )
    )
    arrival_stats = rows.groupBy(*group_columns).agg(
        count_distinct("landed_at").alias("deliveries"),
        F.min("landed_at").alias("first"),
    )
    delay = datediff(to_date("first"), "obs_date")
    return key_stats.join(arrival_stats, ["product", "obs_date"]).select(
        "product",
        "obs_date",
        "row_count",
        "deliveries",
        "distinct_keys",
        "repeated_keys",
        "revised_keys",
        delay.alias("delay_days"),
        (delay >= LATE_AFTER_DAYS).alias("is_late"),
    )
