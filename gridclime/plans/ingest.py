"""Ingest downloaded grid files into the lake.

The input is a download log: `file_id`, `product`, `file_date`, `tile`, `fetched_at`, `status` and `content`.
The most recently fetched complete file is ingested for each product, date and tile. Files are validated from
their headers and selected by ID, so only selected files are decoded and file content stays out of aggregations.
Every row in the lake keeps its `tile`, `file_id` and download timestamp (`landed_at`).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_sort,
    col,
    collect_set,
    concat,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from gridclime.functions.dates import is_in_dates
from gridclime.operators.evaluation import clustered
from gridclime.operators.joins import skew_aware_join
from gridclime.operators.ordering import first_per_group
from gridclime.periods import Day, day_range, parse_day
from gridclime.plans.load import MISSING_MEASURES, DayReport, SchemaMismatchError
from gridclime.products import PRODUCTS, Product, product_named
from gridclime.session import checkpoint, run_concurrently
from gridclime.sources import netcdf
from gridclime.sources.download import OK, join_content
from gridclime.sources.manifest import date_range
from gridclime.storage.lake import Lake
from gridclime.storage.warehouse import Warehouse

PROBLEMS_TABLE = "ingest_problems"

_TILE_KEY = ["product", "file_date", "tile"]
_FILE_KEY = [*_TILE_KEY, "file_id", "landed_at"]


class _DayVariables(NamedTuple):
    variables: set[str]
    in_every_file: set[str]


def ingest_day(
    downloads_df: DataFrame, lake: Lake, warehouse: Warehouse, day: Day | None = None
) -> dict[Product, DayReport]:
    """Ingest both products for a single day, defaulting to today."""
    day = parse_day(day)
    return ingest_range(downloads_df, lake, warehouse, day, day)


def ingest_range(
    downloads_df: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    start: Day,
    end: Day,
    products: Sequence[Product] = PRODUCTS,
) -> dict[Product, DayReport]:
    """Ingest every day from `start` to `end` inclusive."""
    return ingest_days(
        downloads_df, lake, warehouse, dict.fromkeys(products, day_range(start, end))
    )


def ingest_days(
    downloads_df: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    days: Mapping[Product, Collection[date]],
    require_measures: bool = False,
) -> dict[Product, DayReport]:
    """Overwrite the given days of each product in the lake, skipping those without a valid file.

    Invalid downloads are reported in the warehouse. With `require_measures`, nothing is written if
    any selected file is missing a fact table measure.
    """
    product_filters = (
        _matches_product_days(product, dates) for product, dates in days.items()
    )
    all_days = {day for dates in days.values() for day in dates}
    downloads_df = downloads_df.filter(
        reduce(
            or_,
            product_filters,
            ~_is_known_product() & is_in_dates("file_date", all_days),
        )
    )
    inspected_df = inspect_downloads(downloads_df)
    latest_df = _get_latest_per_tile(inspected_df.filter(isnull("problem")))
    variables_by_product = _collect_variables_by_day(latest_df)
    if require_measures:
        _check_measures(variables_by_product)

    def write_product(product: Product) -> None:
        lake.write(
            product,
            _decoded(product, latest_df, downloads_df, variables_by_product[product]),
        )

    report_problems = partial(
        warehouse.report, PROBLEMS_TABLE, find_invalid_downloads(inspected_df)
    )
    run_concurrently(
        lake.spark,
        report_problems,
        *(partial(write_product, product) for product in variables_by_product),
    )
    return {
        p: DayReport.of(
            p, days[p], variables_by_product.get(p, ()), "no good file was downloaded"
        )
        for p in days
    }


def merge_downloads(downloads_df: DataFrame, lake: Lake) -> DataFrame:
    """Upsert downloads into the lake by tile, and return the invalid downloads.

    A file replaces the stored file for its tile only if it was fetched later, so the merge is idempotent
    and independent of the order in which downloads are merged.
    """
    inspected_df = inspect_downloads(downloads_df)
    valid_df = inspected_df.filter(isnull("problem"))

    def upsert_product(product: Product, days: Collection[date]) -> None:
        existing_df = lake.read(product, days)
        files_df = valid_df.filter(col("product") == product.name).select(
            *_FILE_KEY, "variables"
        )
        if "file_id" in existing_df.columns:
            existing_files_df = (
                existing_df.withColumn("product", lit(product.name))
                .select(*_FILE_KEY)
                .distinct()
            )
            files_df = files_df.unionByName(existing_files_df, allowMissingColumns=True)
        # Already ingested files are skipped: the existing record has null `variables`, so it wins the tie-break.
        incoming_df = checkpoint(
            _get_latest_per_tile(files_df).filter(isnotnull("variables"))
        )
        if changed_days := _collect_variables_by_day(incoming_df).get(product):
            output_df = _decoded(product, incoming_df, downloads_df, changed_days)
            if "file_id" in existing_df.columns:
                affected_df = existing_df.filter(is_in_dates("file_date", changed_days))
                unchanged_df = skew_aware_join(
                    affected_df,
                    incoming_df.select(_TILE_KEY[1:]),
                    _TILE_KEY[1:],
                    "left_anti",
                )
                output_df = output_df.unionByName(
                    unchanged_df, allowMissingColumns=True
                )
            lake.write(product, output_df)

    run_concurrently(
        lake.spark,
        *(
            partial(upsert_product, product, days)
            for product, days in _collect_variables_by_day(valid_df).items()
        ),
    )
    return find_invalid_downloads(inspected_df)


def inspect_downloads(downloads_df: DataFrame) -> DataFrame:
    """Return one metadata row per download, with its `variables` or the `problem` that makes it invalid."""
    is_ok = col("status") == OK
    files_df = downloads_df.withColumnRenamed("fetched_at", "landed_at").select(
        *_FILE_KEY,
        "status",
        when(is_ok & _is_known_product(), col("content")).alias("content"),
    )
    problem = (
        when(~_is_known_product(), "unknown product")
        .when(~is_ok, concat(lit("status "), "status"))
        .otherwise(col("problem"))
    )
    return checkpoint(netcdf.inspect_files(files_df).withColumn("problem", problem))


def find_invalid_downloads(inspected_df: DataFrame) -> DataFrame:
    """Return the downloads that failed, are unreadable or belong to an unknown product."""
    return inspected_df.filter(isnotnull("problem")).select(
        "file_id", *_TILE_KEY, "problem"
    )


def summarise_lake_by_day(lake: Lake, start: Day, end: Day) -> DataFrame:
    """Return the lake's tile and row counts and the lead measure's mean for every product and date in a range."""

    def summarise_product(product: Product) -> DataFrame:
        daily_totals_df = (
            summarise_lake_by_tile(lake, product, day_range(start, end))
            .groupBy("file_date")
            .agg(
                count("*").alias("tiles"),
                *(
                    F.sum(name).alias(name)
                    for name in ("lake_rows", "lead_values", "lead_sum")
                ),
            )
        )
        return (
            date_range(lake.spark, start, end)
            .join(daily_totals_df, "file_date", "left")
            .select(
                lit(product.name).alias("product"),
                "file_date",
                when(isnull("tiles"), "skipped").otherwise("written").alias("outcome"),
                *(
                    zeroifnull(name).alias(name)
                    for name in ("tiles", "lake_rows", "lead_values")
                ),
                try_divide("lead_sum", "lead_values").alias("lead_mean"),
            )
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            lake.spark, *(partial(summarise_product, product) for product in PRODUCTS)
        ),
    )


def summarise_lake_by_tile(
    lake: Lake, product: Product, days: Collection[date] | None = None
) -> DataFrame:
    """Return the row count (`lake_rows`) and the lead measure's count and sum for each ingested file."""
    return (
        lake.read(
            product, days, f"tile string, file_id long, {product.lead_measure} double"
        )
        .groupBy("file_date", "tile", "file_id")
        .agg(
            count("*").alias("lake_rows"),
            count(product.lead_measure).alias("lead_values"),
            F.sum(product.lead_measure).alias("lead_sum"),
        )
    )


def _is_known_product() -> Column:
    return col("product").isin([product.name for product in PRODUCTS])


def _matches_product_days(product: Product, days: Collection[date]) -> Column:
    return (col("product") == product.name) & is_in_dates("file_date", days)


def _get_latest_per_tile(files_df: DataFrame) -> DataFrame:
    return first_per_group(
        files_df,
        _TILE_KEY,
        [desc("landed_at"), desc("file_id"), isnotnull("variables")],
    )


def _collect_variables_by_day(
    files_df: DataFrame,
) -> dict[Product, dict[date, _DayVariables]]:
    """Collect the variable names per product and day, since the output schema must be known before decoding."""
    names_df = files_df.select(
        *_TILE_KEY[:2], array_sort(transform("variables", lower)).alias("names")
    )
    variables_by_product = defaultdict(dict)
    for product, day, variable_sets in (
        names_df.groupBy(_TILE_KEY[:2]).agg(collect_set("names")).collect()
    ):
        variable_sets = list(map(set, variable_sets))
        variables_by_product[product_named(product)][day] = _DayVariables(
            set.union(*variable_sets), set.intersection(*variable_sets)
        )
    return dict(variables_by_product)


def _check_measures(
    variables_by_product: dict[Product, dict[date, _DayVariables]],
) -> None:
    for product, variables_by_day in variables_by_product.items():
        for day in sorted(variables_by_day):
            if missing := [
                measure
                for measure in product.measures
                if measure not in variables_by_day[day].in_every_file
            ]:
                raise SchemaMismatchError(
                    f"A {product.name} file of {day} lacks the measures {missing}"
                )


def _decoded(
    product: Product,
    selected_df: DataFrame,
    downloads_df: DataFrame,
    variables_by_day: dict[date, _DayVariables],
) -> DataFrame:
    """Decode the selected files, clustering them by date first to avoid shuffling the decoded rows."""
    product_filter = _matches_product_days(product, variables_by_day)
    missing_measures = array_except(
        lit(list(product.measures)), transform("variables", lower)
    )
    missing_measures = nullif(array_join(missing_measures, ", "), lit("")).alias(
        MISSING_MEASURES
    )
    files_df = join_content(
        selected_df.filter(product_filter).select(*_FILE_KEY[1:], missing_measures),
        downloads_df.filter(product_filter),
    )
    variables = sorted(
        {
            name
            for day_variables in variables_by_day.values()
            for name in day_variables.variables
        }
    )
    return netcdf.scan_cells(clustered(files_df, "file_date"), variables)
