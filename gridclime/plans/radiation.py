"""Load all variables from hourly and monthly radiation cubes into month-partitioned tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, isnotnull, lit, lower

from gridclime.functions.dates import month_start
from gridclime.functions.values import quoted
from gridclime.operators.evaluation import clustered
from gridclime.products import GRID_KEY
from gridclime.session import checkpoint
from gridclime.sources import netcdf, zarr
from gridclime.storage.warehouse import Warehouse

CADENCES = ("hourly", "monthly")

# Columns that reports depend on. Both tables include them even if their sources do not.
MEASURES = ("airmass", "allsky_sfc_par_tot")

Period = tuple[datetime, datetime]


def cadence_table_name(cadence: str) -> str:
    """Return the table name for a cadence. Inputs skipped by the last load are listed in `<table>_problems`."""
    if cadence not in CADENCES:
        raise ValueError(f"Unknown cadence {cadence!r}; choose from {CADENCES}")
    return f"radiation_{cadence}"


def load_stores(
    warehouse: Warehouse, cadence: str, objects: DataFrame, period: Period | None = None
) -> None:
    """Overwrite a half-open period (by default the whole table) from the Zarr stores prefixed with `cadence`."""
    table = cadence_table_name(cadence)
    object_key = col("object_key")
    cadence_objects = objects.filter(object_key.startswith(cadence))
    variables = (
        zarr.describe_arrays(cadence_objects)
        .filter(zarr.is_variable())
        .agg(collect_set("array"))
        .first()[0]
    )
    unmatched_stores = (
        objects.filter(~object_key.rlike(f"^({'|'.join(CADENCES)})"))
        .select(zarr.extract_store("object_key"))
        .distinct()
    )

    def report_problems(problems: DataFrame) -> None:
        warehouse.report(
            f"{table}_problems",
            problems.union(
                unmatched_stores.select("*", lit("its name has no cadence"))
            ),
        )

    _replace(
        warehouse,
        table,
        zarr.scan_stores(
            cadence_objects, sorted(variables), period, report=report_problems
        ).drop("store"),
        period,
    )


def load_files(
    warehouse: Warehouse, cadence: str, files: DataFrame, period: Period | None = None
) -> None:
    """Like `load_stores`, but for NetCDF files given as `path` and `content` columns.

    A file might contain, for example, one day of hourly data or one year of monthly data.
    """
    table = cadence_table_name(cadence)
    file_metadata = checkpoint(netcdf.inspect_files(files))
    warehouse.report(
        f"{table}_problems",
        file_metadata.filter(isnotnull("problem")).select("path", "problem"),
    )
    variables = (
        file_metadata.select(explode("variables").alias("name"))
        .agg(collect_set(lower("name")))
        .first()[0]
    )
    cells = netcdf.scan_cells(files.select("content"), sorted(variables))
    _replace(
        warehouse,
        table,
        cells.filter(_is_in_period(period)) if period else cells,
        period,
    )


def _is_in_period(period: Period) -> Column:
    return (col("time") >= period[0]) & (col("time") < period[1])


def _replace(
    warehouse: Warehouse, table: str, cells: DataFrame, period: Period | None
) -> None:
    is_partial_overwrite = period and warehouse.exists(table)
    measures = {
        *MEASURES,
        *cells.columns,
        *(warehouse.read(table).columns if is_partial_overwrite else ()),
    } - {*GRID_KEY, "dt"}
    missing_columns = dict.fromkeys(
        measures - set(cells.columns), lit(None).cast("double")
    )
    rows = cells.withColumns(missing_columns).select(
        *GRID_KEY, *map(quoted, sorted(measures)), month_start().alias("dt")
    )
    if is_partial_overwrite:
        warehouse.add_columns(table, sorted(measures))
        months = (
            row.dt
            for row in warehouse.read(table)
            .filter(_partition_overlaps_period(period))
            .select("dt")
            .distinct()
            .collect()
        )
        warehouse.replace_rows(table, rows, months, _is_in_period(period))
    else:
        warehouse.rebuild(table, clustered(rows, "dt"), ["dt"])


def _partition_overlaps_period(period: Period) -> Column:
    return (col("dt") >= month_start(lit(period[0]))) & (col("dt") < period[1])
