"""Load data from the lake into the month-partitioned fact tables."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    explode,
    input_file_name,
    isnotnull,
    least,
    lit,
    spark_partition_id,
    to_date,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from gridclime.functions.dates import is_timestamp_in_dates, month_start
from gridclime.functions.values import quoted, nan_to_null
from gridclime.operators.evaluation import clustered
from gridclime.periods import Day, day_range, parse_day
from gridclime.products import PRODUCTS, Product
from gridclime.session import run_concurrently, create_local_df
from gridclime.storage.lake import FlatLake, Lake
from gridclime.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Lake column listing the measures missing from a source file, usually null. Lake files share one schema, so null
# values alone do not show that a measure was missing.
MISSING_MEASURES = "lacked_measures"

# Partition columns that allow a single day of a fact table to be overwritten without rewriting its month.
DAY_PARTITION_COLUMNS = ("dt", "day")


class SchemaMismatchError(ValueError):
    """Raised when a fact table column is missing from the input or has an incompatible type."""


@dataclass(frozen=True)
class DayReport:
    """The requested days that a job processed, and those it skipped because of missing data."""

    done: list[date]
    skipped: list[date]

    @classmethod
    def of(
        cls,
        product: Product,
        requested: Collection[date],
        found: Collection[date],
        reason: str,
    ) -> DayReport:
        """Build a report from the requested and found days, logging a warning for each skipped day."""
        report = cls(
            sorted(set(requested) & set(found)), sorted(set(requested) - set(found))
        )
        for day in report.skipped:
            logger.warning("Skipped %s of %s: %s", product.name, day, reason)
        return report


def initialize_tables(
    warehouse: Warehouse, products: Sequence[Product] = PRODUCTS
) -> None:
    """Create empty fact tables partitioned by month. Existing tables keep their rows."""
    for product in products:
        warehouse.create(product.fact_table, product.fact_schema, ["dt"])


def fact_rows(product: Product, rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Project rows onto the fact schema plus `extra_columns`, converting NaN to null and adding the month as `dt`."""
    types = {field.name.lower(): field.dataType for field in rows.schema}
    schema = product.grid_schema
    for field in schema:
        if field.name not in types:
            raise SchemaMismatchError(
                f"The {product.name} rows have no column {field.name}"
            )
        allowed_types = (
            (TimestampType, TimestampNTZType) if field.name == "time" else NumericType
        )
        if not isinstance(types[field.name], allowed_types):
            raise SchemaMismatchError(
                f"The {product.name} rows hold {field.name} as {types[field.name].simpleString()}"
            )
    typed = rows.select(
        *(col(field.name).cast(field.dataType).alias(field.name) for field in schema),
        *extra_columns,
    )
    return nan_to_null(typed).withColumn("dt", month_start())


def get_stored_schema(warehouse: Warehouse, product: Product) -> StructType:
    """Return the product's grid schema followed by any measures later added to its fact table."""
    columns = (
        warehouse.read(product.fact_table).columns
        if warehouse.exists(product.fact_table)
        else []
    )
    added_measures = [
        name
        for name in columns
        if name not in (*product.grid_schema.names, *DAY_PARTITION_COLUMNS, "landed_at")
    ]
    return StructType(
        [
            *product.grid_schema,
            *(StructField(name, DoubleType()) for name in added_measures),
        ]
    )


def conform_to_stored_schema(
    warehouse: Warehouse, product: Product, rows: DataFrame
) -> DataFrame:
    """Apply `fact_rows`, including measures later added to the table. These are null if missing from `rows`."""
    added_measures = get_stored_schema(warehouse, product).names[
        len(product.grid_schema) :
    ]
    input_columns = {name.lower() for name in rows.columns}
    values = {
        name: (col(quoted(name)) if name in input_columns else lit(None)).cast("double")
        for name in added_measures
    }
    return fact_rows(product, rows.withColumns(values), *map(quoted, added_measures))


def append_facts(warehouse: Warehouse, product: Product, rows: DataFrame) -> None:
    """Append grid rows to the product's fact table without deduplicating."""
    warehouse.append(
        product.fact_table,
        clustered(conform_to_stored_schema(warehouse, product, rows), "dt"),
        ["dt"],
    )


def append_facts_by_day(
    warehouse: Warehouse,
    product: Product,
    rows: DataFrame,
    rows_per_task: int = 500_000,
) -> None:
    """Like `append_facts`, but write each day to separate files, as if it had been loaded on its own.

    Each day gets dedicated tasks, and their number scales with its row count.
    """
    facts = conform_to_stored_schema(warehouse, product, rows).withColumn(
        "_day", coalesce(to_date("time"), lit(date.max))
    )
    tasks_per_day = {
        day: math.ceil(count / rows_per_task)
        for day, count in facts.groupBy("_day").count().collect()
    }
    *task_offsets, num_tasks = accumulate(tasks_per_day.values(), initial=0)
    task_ranges = list(
        zip(tasks_per_day, tasks_per_day.values(), task_offsets, strict=True)
    )
    assigned = facts.join(
        broadcast(
            create_local_df(
                warehouse.spark, task_ranges, "_day date, _tasks int, _task int"
            )
        ),
        "_day",
    )
    assigned = assigned.withColumn(
        "_task", col("_task") + spark_partition_id() % col("_tasks")
    )
    by_day = assigned.repartitionById(num_tasks or 1, "_task").drop(
        "_day", "_tasks", "_task"
    )
    warehouse.append(product.fact_table, by_day, ["dt"])


def replace_facts(warehouse: Warehouse, product: Product, rows: DataFrame) -> None:
    """Overwrite the fact table's data for the days present in `rows`.

    The affected months are rewritten, preserving their other days. If the table is partitioned by
    `DAY_PARTITION_COLUMNS`, only the affected days are rewritten.
    """
    table = product.fact_table
    if warehouse.exists(table) and "day" in warehouse.read(table).columns:
        warehouse.replace_partitions(
            table,
            clustered(to_day_partitioned_facts(product, rows), "day"),
            DAY_PARTITION_COLUMNS,
        )
        return
    rows = conform_to_stored_schema(warehouse, product, rows).filter(isnotnull("time"))
    days = rows.agg(collect_set(to_date("time"))).first()[0]
    warehouse.replace_rows(table, rows, days, is_timestamp_in_dates("time", days))


def to_day_partitioned_facts(product: Product, rows: DataFrame) -> DataFrame:
    """Return `fact_rows` with `landed_at` and `day`, for a table partitioned by `DAY_PARTITION_COLUMNS`."""
    if "landed_at" not in rows.columns:
        rows = rows.withColumn("landed_at", current_timestamp())
    return (
        fact_rows(product, rows, "landed_at")
        .filter(isnotnull("time"))
        .withColumn("day", to_date("time"))
    )


def load_days(
    lake: Lake | FlatLake,
    warehouse: Warehouse,
    products: Sequence[Product],
    days: Collection[date],
    replace: bool = False,
) -> dict[Product, DayReport]:
    """Append days from the lake to the fact tables, in one job per product. Missing days are skipped.

    If any file for these days is missing a measure, nothing is loaded. With `replace`, each loaded day overwrites
    the existing rows for that day.
    """

    def read_and_validate(product: Product) -> tuple[DataFrame, list[date]]:
        rows = lake.read(product, days)
        return rows, _validate_and_list_days(product, rows)

    validated = dict(
        zip(
            products,
            run_concurrently(
                lake.spark, *(partial(read_and_validate, p) for p in products)
            ),
            strict=True,
        )
    )
    write = replace_facts if replace else append_facts
    run_concurrently(
        lake.spark,
        *(
            partial(write, warehouse, product, rows)
            for product, (rows, _) in validated.items()
        ),
    )
    return {
        p: DayReport.of(p, days, found_days, "it is not in the lake")
        for p, (_, found_days) in validated.items()
    }


def _validate_and_list_days(product: Product, rows: DataFrame) -> list[date]:
    """Validate that each lake file contains every measure, and return the days present in `rows`.

    Files are read with a merged schema, so a column missing from a file appears as all nulls. Only files with an
    all-null measure are reopened to check their own schema.
    """
    fact_rows(product, rows)
    missing_measures = (
        col(MISSING_MEASURES)
        if MISSING_MEASURES in rows.columns
        else lit(None).cast("string")
    )
    files = rows.select("*", input_file_name().alias("_file")).groupBy(
        "_file", "file_date"
    )
    files = files.agg(
        F.max(missing_measures).alias("lacked"),
        *(F.count(name).alias(name) for name in product.measures),
    )
    files = files.groupBy("_file").agg(
        collect_set("file_date").alias("days"),
        F.max("lacked").alias("lacked"),
        least(*map(F.sum, product.measures)).alias("values"),
    )
    suspect_path = when(col("values") == 0, col("_file"))
    files = files.select(
        explode("days").alias("day"), "lacked", suspect_path.alias("doubt")
    )
    days, missing_measures, suspect_paths = files.agg(
        collect_set("day"), F.max("lacked"), collect_set("doubt")
    ).first()
    if missing_measures:
        raise SchemaMismatchError(
            f"A {product.name} source file lacks the measures {missing_measures}"
        )
    for path in suspect_paths:
        try:
            fact_rows(product, rows.sparkSession.read.parquet(unquote(path)))
        except SchemaMismatchError as error:
            raise SchemaMismatchError(f"{error} in {path}") from None
    return days


def load_range(
    lake: Lake | FlatLake,
    warehouse: Warehouse,
    start: Day,
    end: Day,
    products: Sequence[Product] = PRODUCTS,
    replace: bool = False,
) -> dict[Product, DayReport]:
    """Load every day from `start` to `end` inclusive."""
    return load_days(lake, warehouse, products, day_range(start, end), replace)


def load_day(
    lake: Lake | FlatLake,
    warehouse: Warehouse,
    day: Day | None = None,
    products: Sequence[Product] = PRODUCTS,
    replace: bool = False,
) -> dict[Product, DayReport]:
    """Load a single day, defaulting to today."""
    day = parse_day(day)
    return load_range(lake, warehouse, day, day, products, replace)
