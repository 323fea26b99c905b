"""Streaming jobs that load rows into the lake or a warehouse table.

Daily data can arrive weeks late and be revised a year later, so these jobs use no watermarks and keep no rows in the
state store. Exactly-once semantics come from either the file sink's metadata log or idempotent batch overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from gridclime.functions.dates import is_in_dates, month_start
from gridclime.functions.values import all_not_null
from gridclime.operators.evaluation import clustered
from gridclime.periods import end_of_day, start_of_day
from gridclime.plans.cities import PRODUCTION_RADIUS_M, join_city_readings_with_geo_id
from gridclime.plans.ingest import merge_downloads
from gridclime.plans.load import fact_rows, load_days
from gridclime.products import FLUX, GRID_KEY, Product
from gridclime.storage.lake import Lake, extract_file_date
from gridclime.storage.warehouse import Warehouse
from gridclime.streaming.runner import read_landing_stream, start

DOWNLOAD_PROBLEMS_TABLE = "download_problems"
LIVE_FLUX_MODEL = "city_flux_model_live"


def load_facts(
    warehouse: Warehouse, product: Product, rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a stream of lake rows to the product's fact table, partitioned by event-time month."""
    facts_df = fact_rows(product, rows).filter(isnotnull("time"))
    return start(
        warehouse.stream_writer(product.fact_table, facts_df, ["dt"]),
        warehouse,
        product.fact_table,
        every,
    )


def sync_from_lake(
    lake: Lake, warehouse: Warehouse, product: Product, every: str | None = None
) -> StreamingQuery:
    """Keep a fact table in sync with the lake by reloading and overwriting each day that receives new files.

    Use this when days can be re-ingested, since `load_facts` would append their files as new rows.
    """

    def reload_days(batch_df: DataFrame, _batch_id: int) -> None:
        days = (
            batch_df.distinct()
            .select(extract_file_date("file_path"))
            .distinct()
            .collect()
        )
        load_days(lake, warehouse, [product], [day for (day,) in days], replace=True)

    # A file may be replaced between listing and reading. Its replacement is picked up in a later micro-batch.
    stream_df = read_landing_stream(
        lake.spark, lake.location(product), "time timestamp", ignoreMissingFiles="true"
    )
    writer = stream_df.select("_metadata.file_path").writeStream.foreachBatch(
        reload_days
    )
    return start(writer, warehouse, f"follow_{product.name}_lake", every)


def ingest_downloads(
    lake: Lake, warehouse: Warehouse, downloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Decode a stream of downloads into the lake. Revised files overwrite their tiles; invalid files do not."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        problems_df = merge_downloads(batch_df, lake).withColumn("batch", lit(batch_id))
        warehouse.replace_partitions(DOWNLOAD_PROBLEMS_TABLE, problems_df, ["batch"])

    return start(
        downloads.writeStream.foreachBatch(merge_batch),
        warehouse,
        "ingest_downloads",
        every,
    )


def extend_city_flux_model(
    warehouse: Warehouse,
    cities: DataFrame,
    flux: DataFrame,
    join_radius: float = PRODUCTION_RADIUS_M,
    every: str | None = None,
) -> StreamingQuery:
    """Join streaming solar readings to cities by distance and append the matches, partitioned by month and batch.

    Each micro-batch is joined as a static DataFrame so that skewed keys can be detected and split.
    """

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = join_city_readings_with_geo_id(cities, batch_df, join_radius)
        model_df = joined_df.select(
            "city_id", "city_name", "country", "geo_id", *GRID_KEY, *FLUX.measures
        )
        partition_cols = {"dt": month_start(), "batch": lit(batch_id)}
        warehouse.replace_partitions(
            LIVE_FLUX_MODEL,
            clustered(model_df.withColumns(partition_cols), "dt"),
            list(partition_cols),
        )

    return start(
        flux.writeStream.foreachBatch(append_matches), warehouse, LIVE_FLUX_MODEL, every
    )


def distinct_table_name(product: Product) -> str:
    """Return the name of the table that `keep_distinct_readings` appends to."""
    return f"{product.name}_distinct"


def keep_distinct_readings(
    warehouse: Warehouse, product: Product, rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate a stream of readings, appending each version once regardless of how late duplicates arrive.

    `dropDuplicates` without a watermark would keep the full history in state. The target table already stores that
    history, so each micro-batch is anti-joined against the existing rows for the same days.
    """
    table = distinct_table_name(product)

    def append_new_readings(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        days = [row[0] for row in batch_df.select(to_date("time")).distinct().collect()]
        if days and warehouse.exists(table):
            existing_df = warehouse.read_months(table, days).filter(
                col("batch") < batch_id
            )
            existing_df = existing_df.filter(
                col("time").between(start_of_day(min(days)), end_of_day(max(days)))
            )
            same_days_df = existing_df.withColumn("day", to_date("time")).filter(
                is_in_dates("day", days)
            )
            join_conditions = [
                new_df[name].eqNullSafe(same_days_df[name]) for name in batch_df.columns
            ]
            new_df = new_df.join(same_days_df, join_conditions, "left_anti")
        output_df = clustered(new_df, "dt").withColumn("batch", lit(batch_id))
        warehouse.replace_partitions(table, output_df, ["dt", "batch"])

    readings_df = fact_rows(product, rows).filter(all_not_null(GRID_KEY))
    return start(
        readings_df.writeStream.foreachBatch(append_new_readings),
        warehouse,
        table,
        every,
    )
