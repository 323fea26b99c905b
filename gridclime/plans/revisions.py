"""Idempotent jobs for ingesting late-arriving, duplicate or revised data.

All take grid rows with a `landed_at` column. A delivery is the set of rows that share a UTC day and a `landed_at`.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc_nulls_last,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    timestamp_micros,
    to_date,
    to_json,
    unix_micros,
)

from gridclime.functions.dates import is_in_dates, month_start
from gridclime.functions.values import all_not_null, nan_to_null
from gridclime.operators.evaluation import clustered
from gridclime.operators.joins import skew_aware_join
from gridclime.operators.ordering import first_per_group
from gridclime.plans.cities import PRODUCTION_RADIUS_M
from gridclime.plans.load import (
    DAY_PARTITION_COLUMNS,
    fact_rows,
    to_day_partitioned_facts,
)
from gridclime.plans.models import (
    FLUX_MODEL,
    GEOS_MODEL,
    city_geos_model,
    rebuild_monthly_model,
)
from gridclime.products import GRID_KEY, Product
from gridclime.session import (
    checkpoint,
    run_concurrently,
    create_local_df,
    materialize_parquet,
)
from gridclime.storage.warehouse import Warehouse

APPLIED_DELIVERIES_TABLE = "city_geos_model_deliveries"
FINISHED_REFRESHES_TABLE = "city_geos_model_refreshes"

# Sentinel that replaces a null day in a join key.
_NULL_DAY_SENTINEL = date.max


def replace_days(warehouse: Warehouse, product: Product, deliveries: DataFrame) -> None:
    """Overwrite each day in the fact table with its latest delivery, if that is newer than the stored data.

    The table is partitioned by `dt` and then `day`, so only the replaced days are rewritten. It also stores
    `landed_at`. A table partitioned only by month is rejected, since an overwrite would drop the month's other days.
    A day's tiles land in the lake at different times, so use `load_days` with `replace` for lake data instead.
    """
    table = product.fact_table
    rows = to_day_partitioned_facts(product, deliveries)
    warehouse.create(table, rows.schema, DAY_PARTITION_COLUMNS)
    warehouse.require_layout(table, DAY_PARTITION_COLUMNS)

    incoming = checkpoint(
        rows.groupBy("day").agg(F.max("landed_at").alias("landed_at"))
    )
    existing = warehouse.read(table).filter(
        is_in_dates("day", (row.day for row in incoming.select("day").collect()))
    )
    newer_deliveries = (
        incoming.join(
            existing.groupBy("day").agg(F.max("landed_at").alias("stored_at")),
            "day",
            "left",
        )
        .filter(isnull("stored_at") | (col("landed_at") > col("stored_at")))
        .drop("stored_at")
    )
    latest_rows = skew_aware_join(
        rows, checkpoint(newer_deliveries), newer_deliveries.columns, "left_semi"
    )
    warehouse.replace_partitions(
        table, clustered(latest_rows, "day"), DAY_PARTITION_COLUMNS
    )


def current_table_name(product: Product) -> str:
    """Return the name of the target table for `upsert_readings`."""
    return f"{product.name}_current"


def null_key_table_name(product: Product) -> str:
    """Return the name of the table for rows with null keys, which `upsert_readings` cannot merge."""
    return f"{product.name}_without_key"


def upsert_readings(
    warehouse: Warehouse, product: Product, deliveries: DataFrame
) -> None:
    """Upsert rows into a month-partitioned table keyed by grid point and time, rewriting only the affected months.

    The entire row with the latest `landed_at` is kept. Ties are broken by the highest measure values, so the result
    does not depend on merge order. Rows with a null in any key column are written to a separate table.
    """
    deliveries = nan_to_null(deliveries)
    has_key = all_not_null(GRID_KEY)

    def upsert_keyed_rows() -> None:
        table, rows = current_table_name(product), fact_rows(
            product, deliveries.filter(has_key), "landed_at"
        )
        if warehouse.exists(table):
            months = (row.dt for row in rows.select("dt").distinct().collect())
            rows = rows.unionByName(warehouse.read_months(table, months))
        latest_first = [
            desc_nulls_last(name) for name in ("landed_at", *product.measures)
        ]
        latest_rows = first_per_group(rows, ["time", "lat", "lon"], latest_first)
        warehouse.replace_partitions(table, clustered(latest_rows, "dt"), ["dt"])

    def append_null_key_rows() -> None:
        table = null_key_table_name(product)
        rows = deliveries.filter(~has_key)
        if warehouse.exists(table):
            row_hash = md5(
                concat(to_json(struct(*rows.columns)), unix_micros("landed_at"))
            ).alias("_row")
            existing_hashes = checkpoint(
                warehouse.read(table).select(row_hash).distinct()
            )
            rows = skew_aware_join(
                rows.select("*", row_hash), existing_hashes, ["_row"], "left_anti"
            ).drop("_row")
        warehouse.append(table, rows)

    run_concurrently(warehouse.spark, upsert_keyed_rows, append_null_key_rows)


def refresh_city_model(
    warehouse: Warehouse,
    cities: DataFrame,
    geos: DataFrame,
    join_radius: float = PRODUCTION_RADIUS_M,
) -> int:
    """Incrementally refresh the weather city model with the deliveries in `geos` that have not been applied yet.

    Returns the refresh id, which is 0 for the first build. The model and its applied-deliveries table are
    partitioned by this id (`refresh`). Completed refreshes are never rewritten. A refresh is committed by appending a
    single marker row, so retrying an interrupted refresh reuses its id and overwrites its partial output.

    A model created by `build_models` does not track its deliveries, so it is fully rebuilt. If the solar model
    exists, the monthly model is rebuilt too.
    """
    delivery_key = ["delivery_day", "landed_at"]
    geos = geos.withColumn(
        "delivery_day", coalesce(to_date("time"), lit(_NULL_DAY_SENTINEL))
    )
    if not (
        warehouse.exists(GEOS_MODEL) and "refresh" in warehouse.read(GEOS_MODEL).columns
    ):
        warehouse.rebuild(
            FINISHED_REFRESHES_TABLE,
            create_local_df(warehouse.spark, [], "refresh int"),
        )
    refresh_id = warehouse.read(FINISHED_REFRESHES_TABLE).count()
    pending = geos.select(delivery_key).distinct()
    if refresh_id:
        applied = warehouse.read(APPLIED_DELIVERIES_TABLE).filter(
            col("refresh") < refresh_id
        )
        pending = pending.join(applied, delivery_key, "left_anti")
    pending = checkpoint(pending)

    # A literal bound enables predicate pushdown, skipping row groups older than the earliest pending delivery.
    earliest_micros = pending.agg(unix_micros(F.min("landed_at"))).collect()[0][0]
    recent_rows = geos.filter(
        col("landed_at") >= timestamp_micros(lit(earliest_micros).cast("long"))
    )
    new_rows = skew_aware_join(recent_rows, pending, delivery_key, "left_semi")
    model_rows = city_geos_model(
        cities, new_rows, join_radius, is_test_run=False
    ).withColumn("dt", month_start())

    refresh_column = {"refresh": lit(refresh_id)}
    write = warehouse.replace_partitions if refresh_id else warehouse.rebuild
    run_concurrently(
        warehouse.spark,
        lambda: write(
            GEOS_MODEL, model_rows.withColumns(refresh_column), ["dt", "refresh"]
        ),
        lambda: write(
            APPLIED_DELIVERIES_TABLE, pending.withColumns(refresh_column), ["refresh"]
        ),
    )
    warehouse.append(
        FINISHED_REFRESHES_TABLE,
        create_local_df(warehouse.spark, [(refresh_id,)], "refresh int"),
    )
    if warehouse.exists(FLUX_MODEL):
        rebuild_monthly_model(warehouse)
    return refresh_id


def get_readings_as_of(
    product: Product, deliveries: DataFrame, as_of: datetime
) -> DataFrame:
    """Return all rows that had landed by `as_of`. `is_current` flags those that `upsert_readings` would have kept.

    The latest rows are joined back on a unique row id, which avoids skew when a reading has many duplicates.
    """
    snapshot = fact_rows(
        product, deliveries.filter(col("landed_at") <= as_of), "landed_at"
    ).drop("dt")
    snapshot = materialize_parquet(
        snapshot.withColumn("row", monotonically_increasing_id())
    )
    latest_first = [
        desc_nulls_last(name) for name in ("landed_at", *product.measures, "row")
    ]
    latest_rows = first_per_group(
        snapshot.filter(all_not_null(GRID_KEY)), GRID_KEY, latest_first
    )
    flagged = snapshot.join(
        latest_rows.select("row", lit(True).alias("is_current")), "row", "left"
    )
    return flagged.drop("row").fillna({"is_current": False})
