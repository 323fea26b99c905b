"""Streaming jobs that maintain summary tables. Late data is never dropped, and arrival order does not matter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gridclime.functions.dates import is_in_dates, month_name, month_start
from gridclime.functions.values import all_not_null, kelvin_to_celsius, nan_to_null
from gridclime.operators.evaluation import clustered
from gridclime.operators.totals import rollup_aggregates
from gridclime.plans.cities import PRODUCTION_RADIUS_M
from gridclime.plans.models import (
    CLIMATE_MEASURES,
    join_climate_readings,
    aggregate_climate_totals,
    aggregate_matched_totals,
    rollup_to_monthly_model,
    union_grids,
)
from gridclime.products import FLUX, GEOS, GRID_KEY
from gridclime.storage.warehouse import Warehouse
from gridclime.streaming.runner import start

LIVE_MONTHLY_MODEL = "city_monthly_agg_live"
CITY_TOTALS_TABLE = "city_climate_totals"
MONTH_TOTALS_TABLE = "city_month_totals"
LATEST_MAP_TABLE = "latest_temperature_map"
READINESS_TABLE = "day_readiness"


def maintain_monthly_climate(
    warehouse: Warehouse,
    cities: DataFrame,
    geos: DataFrame,
    flux: DataFrame,
    join_radius: float = PRODUCTION_RADIUS_M,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the monthly city climate model as the two products arrive independently.

    A stream-stream join without a watermark would need unbounded state. Instead, each micro-batch stores partial
    aggregates per city and time. Only the affected year-month partitions are re-aggregated from those; other years
    of the same calendar month reuse their stored totals.
    """
    city_cols = ["city_name", "country"]

    def update_aggregates(batch_df: DataFrame, batch_id: int) -> None:
        partition_cols = {"dt": month_start(), "batch": lit(batch_id)}
        batch_totals_df = aggregate_climate_totals(
            join_climate_readings(cities, batch_df, join_radius), city_cols
        ).withColumns(partition_cols)
        warehouse.replace_partitions(
            CITY_TOTALS_TABLE, clustered(batch_totals_df, "dt"), list(partition_cols)
        )

        city_totals_df = warehouse.read(CITY_TOTALS_TABLE)
        affected_months = [
            row.dt
            for row in city_totals_df.filter(col("batch") == batch_id)
            .select("dt")
            .distinct()
            .collect()
        ]
        row_counts = (
            F.sum(name).alias(name) for name in ("weather_rows", "solar_rows")
        )
        merged_df = (
            city_totals_df.filter(is_in_dates("dt", affected_months))
            .groupBy("city_id", *city_cols, "time", "dt")
            .agg(*row_counts, *rollup_aggregates(CLIMATE_MEASURES))
        )
        month_totals_df = aggregate_matched_totals(merged_df, ["city_name", "dt"])
        warehouse.replace_partitions(
            MONTH_TOTALS_TABLE, clustered(month_totals_df, "dt"), ["dt"]
        )

        all_years_df = warehouse.read(MONTH_TOTALS_TABLE).filter(
            F.month("dt").isin([month.month for month in affected_months])
        )
        model_df = rollup_to_monthly_model(
            all_years_df.withColumn("month_name", month_name("dt"))
        )
        warehouse.replace_partitions(
            LIVE_MONTHLY_MODEL, clustered(model_df, "month_name"), ["month_name"]
        )

    return start(
        union_grids(geos, flux).writeStream.foreachBatch(update_aggregates),
        warehouse,
        LIVE_MONTHLY_MODEL,
        every,
    )


def maintain_latest_map(
    warehouse: Warehouse, geos: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest temperature by event time for each grid point. State holds one row per point."""
    latest_df = (
        nan_to_null(geos)
        .filter(all_not_null([*GRID_KEY, "t2m"]))
        .groupBy("lon", "lat")
        .agg(
            F.max(struct("time", "landed_at", "t2m")).alias("newest"),
            count("*").alias("readings"),
        )
    )
    celsius = kelvin_to_celsius("newest.t2m").alias("t2m_celcius")
    output_df = latest_df.select(
        "lon", "lat", "newest.time", "newest.landed_at", celsius, "readings"
    )
    return _write_aggregate_stream(warehouse, LATEST_MAP_TABLE, output_df, every)


def track_readiness(
    warehouse: Warehouse, geos: DataFrame, flux: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track daily row counts and arrival times per product, and when both were ready. State holds one row per day."""
    grids = {GEOS.name: geos, FLUX.name: flux}
    tagged_dfs = (
        df.select("time", "landed_at", lit(name).alias("product"))
        for name, df in grids.items()
    )
    landed_at_cols = [f"{name}_landed_at" for name in grids]
    readiness_df = (
        reduce(DataFrame.union, tagged_dfs)
        .filter(isnotnull("time"))
        .groupBy(to_date("time").alias("obs_date"))
        .agg(
            *(count_if(col("product") == name).alias(f"{name}_rows") for name in grids),
            *(
                F.min(when(col("product") == name, col("landed_at"))).alias(
                    f"{name}_landed_at"
                )
                for name in grids
            ),
        )
        .withColumn(
            "ready_at", when(all_not_null(landed_at_cols), greatest(*landed_at_cols))
        )
    )
    return _write_aggregate_stream(warehouse, READINESS_TABLE, readiness_df, every)


def _write_aggregate_stream(
    warehouse: Warehouse, table: str, agg_df: DataFrame, every: str | None
) -> StreamingQuery:
    """Overwrite a table with the complete result of a streaming aggregation after each micro-batch."""

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.rebuild(table, batch_df)

    return start(
        agg_df.writeStream.outputMode("complete").foreachBatch(overwrite_table),
        warehouse,
        table,
        every,
    )
