"""Multi-stage jobs: the daily run, backfills, and the end-to-end pipeline that builds the models."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
)

from gridclime.functions.dates import month_start
from gridclime.periods import Day, day_range, parse_day
from gridclime.plans.cities import PRODUCTION_RADIUS_M
from gridclime.plans.ingest import ingest_days
from gridclime.plans.load import (
    DayReport,
    append_facts,
    initialize_tables,
    conform_to_stored_schema,
    get_stored_schema,
)
from gridclime.plans.models import build_models
from gridclime.products import PRODUCTS, Product
from gridclime.session import checkpoint, run_concurrently, create_local_df
from gridclime.storage.lake import Lake
from gridclime.storage.warehouse import Warehouse

PROGRESS_TABLE = "backfill_progress"
SKIPPED_DAYS_TABLE = "skipped_days"

ProductDays = Mapping[Product, Collection[date]]

# A download log, or a function that downloads the given product-days and returns the log.
Downloads = DataFrame | Callable[[ProductDays], DataFrame]


def daily_run(
    downloads: Downloads,
    lake: Lake,
    warehouse: Warehouse,
    day: Day | None = None,
    products: Sequence[Product] = PRODUCTS,
) -> dict[Product, DayReport]:
    """Run the scheduled job: ingest one day (today by default) into the lake and append it to the fact tables."""
    day = parse_day(day)
    return backfill(downloads, lake, warehouse, day, day, products)


def backfill(
    downloads: Downloads,
    lake: Lake,
    warehouse: Warehouse,
    start: Day,
    end: Day,
    products: Sequence[Product] = PRODUCTS,
) -> dict[Product, DayReport]:
    """Ingest a date range into the lake and append it to the fact tables. Each file is decoded only once.

    Not idempotent: previously loaded days are appended again. Use `catch_up` or `ResumableBackfill` to avoid this.
    """
    return _ingest_and_append(
        downloads, lake, warehouse, dict.fromkeys(products, day_range(start, end))
    )


def backfill_all(
    downloads: DataFrame, lake: Lake, warehouse: Warehouse
) -> dict[Product, DayReport]:
    """Run `backfill` over the full date range of a download log."""
    min_date, max_date = downloads.agg(
        F.min("file_date"), F.max("file_date")
    ).collect()[0]
    # An empty log gives a reversed range, which creates the tables but loads nothing.
    return backfill(
        downloads, lake, warehouse, min_date or date.max, max_date or date.min
    )


def catch_up(
    downloads: Downloads,
    lake: Lake,
    warehouse: Warehouse,
    start: Day,
    end: Day,
    products: Sequence[Product] = PRODUCTS,
) -> dict[Product, DayReport]:
    """Backfill only the days that are entirely missing from the lake, such as late-arriving solar data.

    If a run stops between the lake write and the fact table append, recover its days using `load_range` with `replace`.
    """
    missing_days = {
        product: set(day_range(start, end)) - lake.days(product) for product in products
    }
    return _ingest_and_append(downloads, lake, warehouse, missing_days)


def run_full_pipeline(
    downloads: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    join_radius: float = PRODUCTION_RADIUS_M,
    is_test_run: bool = False,
) -> DataFrame:
    """Backfill all downloads, then build the models. Expects a warehouse with only the cities loaded.

    Returns the report from `build_models`. Days without a valid file are written to the `skipped_days` table.
    """
    reports = backfill_all(downloads, lake, warehouse)
    skipped_days = _product_days_to_df(
        warehouse, {product: report.skipped for product, report in reports.items()}
    )
    warehouse.rebuild(SKIPPED_DAYS_TABLE, skipped_days)
    return build_models(warehouse, join_radius, is_test_run)


class ResumableBackfill:
    """An idempotent backfill that can be interrupted at any point and rerun without losing or duplicating data.

    The `backfill_progress` table records each product-day when it is staged in the lake and again when it is loaded.
    A day that is staged but not marked as loaded is pending: its append may have committed fully, partly or not at all.
    Its lake rows are compared with the fact table, and only the missing rows are appended.
    """

    def __init__(self, downloads: Downloads, lake: Lake, warehouse: Warehouse):
        self.downloads = downloads
        self.lake = lake
        self.warehouse = warehouse

    def run(
        self,
        start: Day,
        end: Day,
        products: Sequence[Product] = PRODUCTS,
        days_per_step: int = 31,
        pause_at: Day | None = None,
    ) -> dict[Product, list[date]]:
        """Load the rest of the range and return the newly loaded product-days. Days without a file stay unfinished.

        Each batch downloads only its own unstaged days. If `pause_at` is set, the run stops once that day is staged
        in the lake, so it can be inspected before it is loaded.
        """
        initialize_tables(self.warehouse, products)
        stages = self._stages()
        pause_date = parse_day(pause_at or date.max)
        remaining_days = [
            day
            for day in day_range(start, min(parse_day(end), pause_date))
            if any(stages.get((product.name, day)) != "loaded" for product in products)
        ]
        loaded = {product: [] for product in products}
        for batch in batched(remaining_days, days_per_step):
            pending = {
                p: [
                    d
                    for d in batch
                    if stages.get((p.name, d)) == "in_lake" and d < pause_date
                ]
                for p in products
            }
            self._complete(pending)
            staged = self._stage(
                {
                    p: [day for day in batch if (p.name, day) not in stages]
                    for p in products
                }
            )
            to_load = {
                product: [day for day in days if day < pause_date]
                for product, days in staged.items()
            }
            _append_from_lake(self.lake, self.warehouse, to_load)
            completed = {
                product: sorted(pending[product] + to_load[product])
                for product in products
            }
            self._record(completed, "loaded")
            for product in products:
                loaded[product] += completed[product]
        return loaded

    def _stage(self, days: ProductDays) -> dict[Product, list[date]]:
        """Ingest the given days into the lake, record the progress, and return the days that had a file."""
        if not any(days.values()):
            return {product: [] for product in days}
        reports = _ingest(self.downloads, self.lake, self.warehouse, days)
        staged = {product: report.done for product, report in reports.items()}
        self._record(staged, "in_lake")
        return staged

    def _complete(self, pending: ProductDays) -> None:
        """For the pending days, append the lake rows that are missing from the fact table."""

        def append_missing_rows(product: Product) -> None:
            lake_df = self.lake.read(
                product, pending[product], get_stored_schema(self.warehouse, product)
            )
            expected = conform_to_stored_schema(self.warehouse, product, lake_df)
            min_ts, max_ts = expected.agg(
                unix_micros(F.min("time")), unix_micros(F.max("time"))
            ).collect()[0]
            bounds = timestamp_micros(lit(min_ts)), timestamp_micros(lit(max_ts))
            self.warehouse.recover_partitions(product.fact_table)
            existing = self.warehouse.read(product.fact_table)
            existing = existing.filter(
                col("dt").between(*map(month_start, bounds))
                & col("time").between(*bounds)
            )
            append_facts(
                self.warehouse,
                product,
                checkpoint(expected.exceptAll(existing.select(expected.columns))),
            )

        run_concurrently(
            self.lake.spark,
            *(
                partial(append_missing_rows, product)
                for product, days in pending.items()
                if days
            ),
        )

    def _stages(self) -> dict[tuple[str, date], str]:
        """Return the latest stage of each product-day. The table has at most two rows per product and calendar day."""
        if not self.warehouse.exists(PROGRESS_TABLE):
            return {}
        rows = sorted(
            self.warehouse.read(PROGRESS_TABLE).collect(),
            key=lambda row: row.stage == "loaded",
        )
        return {(row.product, row.file_date): row.stage for row in rows}

    def _record(self, days: ProductDays, stage: str) -> None:
        if any(days.values()):
            self.warehouse.append(
                PROGRESS_TABLE,
                _product_days_to_df(self.warehouse, days).withColumn(
                    "stage", lit(stage)
                ),
            )


def reconcile_row_counts(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Compare lake and fact table row counts per product and month. They should match after a backfill."""

    def compare_counts(product: Product) -> DataFrame:
        lake_counts = lake.read(product, schema="time timestamp").groupBy(
            month_start().alias("dt")
        )
        lake_counts = lake_counts.agg(count("*").alias("lake_rows"))
        fact_stats = warehouse.read(product.fact_table).groupBy("dt")
        fact_stats = fact_stats.agg(
            count("*").alias("fact_rows"),
            count_distinct(to_date("time")).alias("loaded_days"),
            avg(product.lead_measure).alias("lead_mean"),
        )
        joined = lake_counts.join(fact_stats, "dt", "full").fillna(
            0, ["lake_rows", "fact_rows", "loaded_days"]
        )
        return joined.select(lit(product.name).alias("product"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            lake.spark, *(partial(compare_counts, product) for product in PRODUCTS)
        ),
    )


def _ingest_and_append(
    downloads: Downloads, lake: Lake, warehouse: Warehouse, days: ProductDays
) -> dict[Product, DayReport]:
    initialize_tables(warehouse, list(days))
    reports = _ingest(downloads, lake, warehouse, days)
    _append_from_lake(
        lake, warehouse, {product: report.done for product, report in reports.items()}
    )
    return reports


def _ingest(
    downloads: Downloads, lake: Lake, warehouse: Warehouse, days: ProductDays
) -> dict[Product, DayReport]:
    download_log = downloads if isinstance(downloads, DataFrame) else downloads(days)
    return ingest_days(download_log, lake, warehouse, days, require_measures=True)


def _append_from_lake(lake: Lake, warehouse: Warehouse, days: ProductDays) -> None:
    def append_product(product: Product) -> None:
        append_facts(
            warehouse,
            product,
            lake.read(product, days[product], get_stored_schema(warehouse, product)),
        )

    run_concurrently(
        lake.spark,
        *(partial(append_product, product) for product in days if days[product]),
    )


def _product_days_to_df(warehouse: Warehouse, days: ProductDays) -> DataFrame:
    rows = [(product.name, day) for product in days for day in days[product]]
    return create_local_df(
        warehouse.spark, rows, "product string, file_date date"
    ).coalesce(1)
