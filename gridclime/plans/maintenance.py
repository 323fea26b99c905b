"""Fact table maintenance jobs that preserve existing rows: compacting small files and adding measures."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    to_date,
    transform,
    zeroifnull,
)

from gridclime.functions.values import quoted
from gridclime.operators.evaluation import clustered
from gridclime.operators.joins import skew_aware_join
from gridclime.plans.load import fact_rows
from gridclime.products import Product
from gridclime.session import checkpoint, create_local_df, materialize_parquet
from gridclime.storage.lake import Lake
from gridclime.storage.warehouse import Warehouse

ROWS_PER_FILE = 500_000


def compact(
    warehouse: Warehouse,
    table: str,
    months: Collection[date] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact each month partition into the fewest files that `rows_per_file` allows.

    If `months` is given, only the partitions containing those dates are considered. Partitions that are already
    compacted are skipped. Returns the file and row counts per month, before and after.

    Overwriting a partition is not atomic, so the partitions are backed up first. If the job is interrupted, rerun it
    before any other write: it starts by restoring missing rows from the backup.
    """
    backup_table = f"{table}_being_compacted"
    if warehouse.exists(backup_table):
        _restore_from_backup(warehouse, table, warehouse.read(backup_table))

    def read_selected_months() -> DataFrame:
        rows = warehouse.read(table).select(
            "*", "_metadata.file_path", "_metadata.row_index"
        )
        return (
            rows
            if months is None
            else rows.filter(_is_in_months([month.replace(day=1) for month in months]))
        )

    file_stats = _compute_file_stats(read_selected_months())
    before = _summarise_files_by_month(file_stats)
    months_to_compact = [
        month for month in before.collect() if not _is_compacted(month, rows_per_file)
    ]
    if months_to_compact:
        assigned, num_files = _assign_output_files(
            read_selected_months(), file_stats, months_to_compact, rows_per_file
        )
        backup = warehouse.rebuild(backup_table, assigned)
        compacted = (
            backup.repartitionById(num_files, "new_file")
            .sortWithinPartitions("dt", "time")
            .drop("new_file")
        )
        warehouse.replace_partitions(table, compacted, ["dt"])
    if warehouse.exists(backup_table):
        warehouse.rebuild(
            backup_table,
            create_local_df(warehouse.spark, [], warehouse.read(backup_table).schema),
        )

    after = _summarise_files_by_month(
        _compute_file_stats(read_selected_months())
    ).selectExpr("dt AS month", "files AS files_after", "rows AS rows_after")
    before = before.selectExpr("dt", "files AS files_before", "rows AS rows_before")
    return warehouse.rebuild(
        f"{table}_compaction",
        before.join(after, expr("dt <=> month"), "left").drop("month"),
    )


def add_measures(
    lake: Lake, warehouse: Warehouse, product: Product, variables: Sequence[str]
) -> DataFrame:
    """Add source variables to a fact table and backfill them from the lake. Later loads also populate them.

    Fact rows are matched to lake rows on all grid columns, with duplicates paired round-robin. This preserves the
    table's rows even if a day was loaded twice or exists only in the lake. Returns the all-null days per variable.
    """
    table = product.fact_table
    new_measures = sorted(
        {name.lower() for name in variables} - set(product.fact_schema.names)
    )
    if not new_measures:
        raise ValueError(
            f"Name at least one variable that {table} does not have from the start"
        )
    schema = product.grid_schema
    for name in new_measures:
        schema.add(name, "double")
    join_key = struct(*product.grid_schema.names).alias("reading")
    new_columns = list(map(quoted, new_measures))
    lake_rows = fact_rows(product, lake.read(product, schema=schema), *new_columns)

    warehouse.add_columns(table, new_measures)
    facts = warehouse.read(table).drop(*new_measures)
    backfilled = _match_facts_to_sources(
        facts.select("*", join_key),
        lake_rows.select(join_key, struct(*new_columns).alias("source")),
    )
    backfilled = backfilled.select(*map(quoted, facts.columns), "source.*")
    warehouse.replace_partitions(table, clustered(backfilled, "dt"), ["dt"])

    unpivoted = warehouse.read(table).unpivot(
        to_date("time").alias("obs_date"), new_columns, "variable", "value"
    )
    daily_counts = unpivoted.groupBy("obs_date", "variable").agg(
        count("value").alias("values")
    )
    return warehouse.report(
        f"{table}_days_without_values", daily_counts.filter("values = 0").drop("values")
    )


def _match_facts_to_sources(facts: DataFrame, sources: DataFrame) -> DataFrame:
    """Join a `source` to each fact row on `reading`. Only keys with conflicting sources need the window shuffle."""
    versions = (
        sources.groupBy("reading", "source")
        .agg(count("*").cast("int").alias("copies"))
        .groupBy("reading")
    )
    versions = materialize_parquet(
        versions.agg(
            sort_array(collect_list(struct("source", "copies"))).alias("versions")
        )
    )
    is_unambiguous = zeroifnull(array_size("versions")) <= 1
    unambiguous = skew_aware_join(facts, versions, ["reading"], "left").filter(
        is_unambiguous
    )
    ambiguous = skew_aware_join(facts, versions.filter(~is_unambiguous), ["reading"])

    candidates = flatten(
        transform(
            "versions", lambda version: array_repeat(version.source, version.copies)
        )
    )
    index = row_number().over(Window.partitionBy("reading").orderBy("dt")) % array_size(
        candidates
    )
    return unambiguous.withColumn("source", get("versions", 0).source).union(
        ambiguous.withColumn("source", candidates[index])
    )


def _is_in_months(months: Collection[date | None]) -> Column:
    return col("dt").isin([month for month in months if month]) | (
        isnull("dt") & lit(None in months)
    )


def _compute_file_stats(rows: DataFrame) -> DataFrame:
    return checkpoint(
        rows.groupBy("dt", "file_path").agg(
            count("*").alias("rows"), F.min("time").alias("start")
        )
    )


def _summarise_files_by_month(file_stats: DataFrame) -> DataFrame:
    aggregates = (
        count("*").alias("files"),
        F.sum("rows").alias("rows"),
        F.max("rows").alias("most"),
    )
    return file_stats.groupBy("dt").agg(*aggregates)


def _is_compacted(month_stats: Row, rows_per_file: int) -> bool:
    return (
        month_stats.files == math.ceil(month_stats.rows / rows_per_file)
        and month_stats.most <= rows_per_file
    )


def _assign_output_files(
    rows: DataFrame, file_stats: DataFrame, months: list[Row], rows_per_file: int
) -> tuple[DataFrame, int]:
    """Return the rows in `months` with an output file id in `new_file`, and the number of output files.

    A row's position within its month is its source file's offset plus its row index, which avoids a window over
    all of the month's rows.
    """
    *first_file_ids, num_files = accumulate(
        (math.ceil(month.rows / rows_per_file) for month in months), initial=0
    )
    dates = [month.dt for month in months]
    first_file_ids = create_local_df(
        rows.sparkSession,
        list(zip(dates, first_file_ids, strict=True)),
        "month date, first_file int",
    )
    row_offset = F.sum("rows").over(
        Window.partitionBy("dt").orderBy("start", "file_path")
    ) - col("rows")
    offsets = file_stats.join(first_file_ids, expr("dt <=> month")).select(
        "file_path", "first_file", row_offset.alias("earlier")
    )
    rows_with_offsets = skew_aware_join(
        rows.filter(_is_in_months(dates)), checkpoint(offsets), ["file_path"]
    )
    file_id = expr(f"int(first_file + (earlier + row_index) DIV {rows_per_file})")
    return (
        rows_with_offsets.withColumn("new_file", file_id).drop(
            *offsets.columns, "row_index"
        ),
        num_files,
    )


def _restore_from_backup(warehouse: Warehouse, table: str, backup: DataFrame) -> None:
    if months := [row.dt for row in backup.select("dt").distinct().collect()]:
        existing = warehouse.read(table).filter(_is_in_months(months))
        warehouse.append(
            table,
            checkpoint(backup.select(existing.columns).exceptAll(existing)),
            ["dt"],
        )
