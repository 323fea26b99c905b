"""Data lake of flattened grids with all their source variables, partitioned by product and day."""

from __future__ import annotations

import calendar
import re
from collections import Counter
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, make_date, regexp_extract, to_date
from pyspark.sql.types import StructType

from gridclime.functions.dates import date_parts, is_timestamp_in_dates
from gridclime.functions.values import nan_to_null
from gridclime.operators.evaluation import clustered
from gridclime.products import Product
from gridclime.session import configure, create_local_df, new_storage_path
from gridclime.storage.files import glob_paths, read_if_present, read_paths

_PARTITION_COLUMNS = ("year", "month", "day")
_DAY_IN_FILE_NAME = re.compile(r"_(\d{4}_\d\d_\d\d)\.parquet$")


class Lake:
    """A data lake stored as gzip-compressed Parquet under `<root>/<product>/year=/month=/day=`.

    The `file_date` column holds the partition date on both read and write. Variables may differ between days;
    reading multiple days merges their schemas and fills missing columns with null.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in a new directory for a single run."""
        return cls(spark, new_storage_path(spark))

    def location(self, product: Product) -> str:
        """Return the directory of a product."""
        return f"{self.root}/{product.name}"

    def days(self, product: Product) -> set[date]:
        """Return a product's partition dates by listing directories, without reading any data."""
        partition_dirs = glob_paths(
            self.spark, f"{self.location(product)}/year=*/month=*/day=*"
        )
        return {
            date(*(int(part.partition("=")[2]) for part in path.split("/")[-3:]))
            for path in partition_dirs
        }

    def write(self, product: Product, df: DataFrame) -> None:
        """Overwrite only the day partitions present in `df`. Rows with a null `file_date` are dropped.

        There is no shuffle: each task writes one file per day in its data.
        """
        dated_df = (
            nan_to_null(df)
            .filter(isnotnull("file_date"))
            .withColumns(date_parts("file_date"))
        )
        (
            dated_df.drop("file_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(
                self.location(product),
                partitionBy=list(_PARTITION_COLUMNS),
                compression="gzip",
            )
        )

    def write_by_time(self, product: Product, df: DataFrame) -> None:
        """Write already flattened rows as in `write`, partitioned by the UTC date of `time`."""
        self.write(
            product, clustered(df.withColumn("file_date", to_date("time")), "file_date")
        )

    def read(
        self,
        product: Product,
        days: Collection[date] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the given days (default: all). Only their partitions are listed and scanned; missing days are skipped.

        Passing a `schema` selects exactly its columns and avoids a schema merging job.
        """
        location = self.location(product)
        stored_df = None
        if days is None or days:
            partition_glob = (
                "year=*"
                if days is None
                else "{" + ",".join(_get_covering_partitions(days)) + "}"
            )
            stored_df = read_if_present(
                self.spark,
                f"{location}/{partition_glob}",
                schema,
                basePath=location,
                mergeSchema="true",
            )
        if stored_df is None:
            return _create_empty_df(self.spark, schema or product.grid_schema)
        return stored_df.withColumn("file_date", make_date(*_PARTITION_COLUMNS)).drop(
            *_PARTITION_COLUMNS
        )


def extract_file_date(path: Column | str) -> Column:
    """Extract the partition date from the path of a `Lake` file."""
    pattern = "/".join(rf"{name}=(\d+)" for name in _PARTITION_COLUMNS)
    return make_date(
        *(
            regexp_extract(path, f"/{pattern}/[^/]+$", group).cast("int")
            for group in (1, 2, 3)
        )
    )


class FlatLake:
    """A read-only lake of unpartitioned Parquet files. A row's `file_date` is the UTC date of its `time`.

    `pattern` is a path or glob with a `{product}` placeholder, such as `/lake/{product}/*/*/*.parquet`.
    A file whose name ends in a date, such as `flux_2022_01_02.parquet`, is read only when that day is requested.
    """

    def __init__(self, spark: SparkSession, pattern: str):
        self.spark = configure(spark)
        self.pattern = pattern

    def read(self, product: Product, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days (default: all). In files with undated names, row groups are pruned by date range."""
        paths = glob_paths(self.spark, self.pattern.replace("{product}", product.name))
        if days is not None:
            requested_days = {f"{day:%Y_%m_%d}" for day in days}
            paths = [
                path
                for path in paths
                if days and requested_days.issuperset(_DAY_IN_FILE_NAME.findall(path))
            ]
        if (stored_df := read_paths(self.spark, paths, mergeSchema="true")) is None:
            return _create_empty_df(self.spark, product.grid_schema)
        filtered_df = stored_df.filter(
            isnotnull("time") if days is None else is_timestamp_in_dates("time", days)
        )
        return nan_to_null(filtered_df.withColumn("file_date", to_date("time")))


def _create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return create_local_df(spark, [], schema).withColumn(
        "file_date", lit(None).cast("date")
    )


def _get_covering_partitions(days: Collection[date]) -> list[str]:
    """Return the minimal set of year, month and day partition paths that covers exactly the given days."""
    days = set(days)
    days_per_year = Counter(day.year for day in days)
    days_per_month = Counter((day.year, day.month) for day in days)
    partition_dirs = set()
    for day in days:
        partition_dir = f"year={day.year}"
        if days_per_year[day.year] < 365 + calendar.isleap(day.year):
            partition_dir += f"/month={day.month}"
            if (
                days_per_month[day.year, day.month]
                < calendar.monthrange(day.year, day.month)[1]
            ):
                partition_dir += f"/day={day.day}"
        partition_dirs.add(partition_dir)
    return sorted(partition_dirs)
