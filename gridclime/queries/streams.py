"""Replay historical data through the streaming jobs, stopping at a morning load cutoff and restarting for the rest."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from gridclime.plans.ingest import summarise_lake_by_tile
from gridclime.plans.models import MONTHLY_SOLAR, MONTHLY_WEATHER
from gridclime.products import FLUX, GEOS, PRODUCTS, Product
from gridclime.queries import sql_parts as sql
from gridclime.queries.models import CITY_MONTHLY_AGG_SQL
from gridclime.queries.parameters import MORNING_LOAD_TIME
from gridclime.session import run_concurrently
from gridclime.sources.tables import read_table, read_tables
from gridclime.storage.lake import Lake
from gridclime.storage.warehouse import Warehouse
from gridclime.streaming import loads, views
from gridclime.streaming.runner import replay


def _replay_deliveries(
    job: Callable[..., StreamingQuery], spark: SparkSession, data_dir: str, *tables: str
) -> None:
    replay(job, read_tables(spark, data_dir, *tables), "landed_at", [MORNING_LOAD_TIME])


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather fact table incrementally as files land, and return it."""
    warehouse = Warehouse.temporary(spark)
    _replay_deliveries(
        partial(loads.load_facts, warehouse, GEOS), spark, data_dir, "geos_daily"
    )
    return warehouse.read(GEOS.fact_table)


INCREMENTAL_LOAD_SQL = f"{sql.select_fact_rows(GEOS)} WHERE time IS NOT NULL"


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest downloads as they arrive and return a summary of each file in the lake."""
    lake = Lake.temporary(spark)
    job = partial(loads.ingest_downloads, lake, Warehouse.temporary(spark))
    replay(
        job,
        [read_table(spark, data_dir, "source_files")],
        "fetched_at",
        [MORNING_LOAD_TIME],
    )

    def summarise_files(product: Product) -> DataFrame:
        return summarise_lake_by_tile(lake, product).select(
            lit(product.name).alias("product"),
            "file_date",
            "tile",
            "file_id",
            "lake_rows",
            try_divide("lead_sum", "lead_values").alias("lead_mean"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(summarise_files, product) for product in PRODUCTS)
        ),
    )


def stream_city_flux_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each city's solar time series incrementally as grids land."""
    warehouse = Warehouse.temporary(spark)
    job = partial(
        loads.extend_city_flux_model, warehouse, read_table(spark, data_dir, "cities")
    )
    _replay_deliveries(job, spark, data_dir, "flux_daily")
    return warehouse.read(loads.LIVE_FLUX_MODEL).drop("dt", "batch")


STREAM_CITY_FLUX_MODEL_SQL = f"""
    SELECT city_id, city_name, country, {sql.READING_KEY} AS geo_id, lon, lat, time, {", ".join(FLUX.measures)}
    FROM {sql.SOLAR_PAIRS}"""


def stream_city_monthly_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each city's monthly climate averages incrementally as both products land."""
    warehouse = Warehouse.temporary(spark)
    job = partial(
        views.maintain_monthly_climate, warehouse, read_table(spark, data_dir, "cities")
    )
    _replay_deliveries(job, spark, data_dir, "geos_daily", "flux_daily")
    mean_columns = (MONTHLY_WEATHER | MONTHLY_SOLAR).values()
    return warehouse.read(views.LIVE_MONTHLY_MODEL).select(
        "city_name", "month_name", "country", *mean_columns
    )


STREAM_CITY_MONTHLY_AGG_SQL = CITY_MONTHLY_AGG_SQL


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the weather stream, keeping each distinct version of a reading."""
    warehouse = Warehouse.temporary(spark)
    _replay_deliveries(
        partial(loads.keep_distinct_readings, warehouse, GEOS),
        spark,
        data_dir,
        "geos_daily",
    )
    return warehouse.read(loads.distinct_table_name(GEOS)).drop("dt", "batch")


STREAM_DISTINCT_READINGS_SQL = f"""
    SELECT DISTINCT * EXCLUDE (ps, t2mdew, landed_at) FROM {sql.GEOS_ROWS}
    WHERE lon + lat IS NOT NULL AND time IS NOT NULL"""


def stream_latest_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest temperature for each grid point."""
    warehouse = Warehouse.temporary(spark)
    _replay_deliveries(
        partial(views.maintain_latest_map, warehouse), spark, data_dir, "geos_daily"
    )
    return warehouse.read(views.LATEST_MAP_TABLE)


STREAM_LATEST_MAP_SQL = f"""
    SELECT lon, lat, time, landed_at, t2m - 273.15 AS t2m_celcius, count(*) OVER (PARTITION BY lon, lat) AS readings
    FROM {sql.GEOS_ROWS} WHERE lon + lat + t2m IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lon, lat ORDER BY time DESC, landed_at DESC, t2m DESC) = 1"""


def stream_day_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each day, when each product first landed and when both became available."""
    warehouse = Warehouse.temporary(spark)
    _replay_deliveries(
        partial(views.track_readiness, warehouse),
        spark,
        data_dir,
        "geos_daily",
        "flux_daily",
    )
    return warehouse.read(views.READINESS_TABLE)


STREAM_DAY_READINESS_SQL = f"""
    SELECT obs_date, coalesce(g.n, 0) AS geos_rows, coalesce(f.n, 0) AS flux_rows, g.landed AS geos_landed_at,
           f.landed AS flux_landed_at, if(g.n > 0 AND f.n > 0, greatest(g.landed, f.landed), NULL) AS ready_at
    FROM (SELECT time::DATE AS obs_date, count(*) AS n, min(landed_at) AS landed FROM {sql.GEOS_ROWS} GROUP BY 1) g
    FULL JOIN (SELECT time::DATE AS obs_date, count(*) AS n, min(landed_at) AS landed FROM {sql.FLUX_ROWS} GROUP BY 1) f
        USING (obs_date)
    WHERE obs_date IS NOT NULL"""
