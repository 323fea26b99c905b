"""Manage external Parquet tables in a Spark catalog database under a single root directory."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gridclime.functions.dates import is_in_dates, month_start
from gridclime.functions.values import quoted
from gridclime.operators.evaluation import clustered
from gridclime.session import checkpoint, configure, new_storage_path
from gridclime.storage.files import (
    glob_paths,
    get_partition_columns,
    qualify_path,
    read_if_present,
)

logger = logging.getLogger(__name__)

_LOGGED_EXAMPLES = 10


class TableColumn(NamedTuple):
    """Catalog metadata for a table column."""

    name: str
    data_type: str
    is_partition: bool


class Warehouse:
    """Access tables by logical name: `warehouse.read("cities")`, or `SELECT * FROM <database>.cities` in SQL.

    Each table is an external table stored at `<root>/<name>`. If a table is missing from the session's catalog,
    as happens without a shared metastore, it is registered from that directory on first use. Plain Parquet has no
    transactions, so a table must have one writer at a time.

    Each task writes one file per table partition it holds, so callers should apply `clustered` before writing.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = configure(spark)
        self.root = qualify_path(spark, root)
        self.database = (
            database
            or "gridclime_" + hashlib.sha256(self.root.encode()).hexdigest()[:16]
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {_quote_sql_literal(self.root)}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in a new directory for a single run."""
        warehouse = cls(spark, new_storage_path(spark))
        logger.info("Tables and reports of this run go to %s", warehouse.root)
        return warehouse

    def location(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{name}"

    def identifier(self, name: str) -> str:
        """Return the table's quoted, database-qualified SQL identifier."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def exists(self, name: str) -> bool:
        """Return whether the table exists, registering it in the catalog if it is only found in storage."""
        if self.spark.catalog.tableExists(self.identifier(name)):
            return True
        existing_df = read_if_present(self.spark, self.location(name))
        if existing_df is None:
            return False
        if self._is_stream_sink(name):
            self.link(name, self.location(name))
        else:
            self._register(
                name,
                existing_df.schema,
                get_partition_columns(self.spark, self.location(name)),
            )
            self.recover_partitions(name)
        return True

    def create(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist. Existing data at its location is preserved."""
        if not self.exists(name):
            self._register(name, schema, partition_by)

    def link(self, name: str, path: str) -> None:
        """Create or replace a read-only view over the Parquet data at `path`."""
        source = f"parquet.{quoted(qualify_path(self.spark, path))}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.identifier(name)} AS SELECT * FROM {source}"
        )

    def recover_partitions(self, name: str) -> None:
        """Register partition directories missing from the catalog, for example after an interrupted write."""
        if get_partition_columns(self.spark, self.location(name)):
            self.spark.catalog.recoverPartitions(self.identifier(name))

    def columns(self, name: str) -> list[TableColumn]:
        """Return catalog metadata for the table's columns, in schema order."""
        partition_cols = self._description(name).get("partition_columns", [])
        return [
            TableColumn(*column, column[0] in partition_cols)
            for column in self.spark.table(self.identifier(name)).dtypes
        ]

    def require_layout(self, name: str, partition_by: Sequence[str]) -> None:
        """Raise unless the table is partitioned by exactly these columns and uses dynamic partition overwrite."""
        metadata = self._description(name)
        partition_cols = metadata.get("partition_columns", [])
        if not partition_cols or partition_cols != list(partition_by):
            raise ValueError(
                f"{name} is partitioned by {partition_cols}; replacing by {list(partition_by)} would lose rows"
            )
        options = {
            key.lower(): value.lower()
            for key, value in metadata.get("storage_properties", {}).items()
        }
        if options.get("partitionoverwritemode") != "dynamic":
            raise ValueError(
                f"{name} lacks the option partitionOverwriteMode 'dynamic'; an overwrite would lose rows"
            )

    def read(self, name: str) -> DataFrame:
        """Refresh and read the table, so that streaming writes since the last read are included."""
        self._require(name)
        self.spark.catalog.refreshTable(self.identifier(name))
        return self.spark.table(self.identifier(name))

    def read_period(self, name: str, start: datetime, end: datetime) -> DataFrame:
        """Read rows with `start <= time < end` from a month-partitioned table, pruning all other partitions."""
        partition_filter = col("dt").between(
            month_start(lit(start)), month_start(lit(end - datetime.resolution))
        )
        return self.read(name).filter(
            partition_filter & (col("time") >= start) & (col("time") < end)
        )

    def read_months(self, name: str, months: Iterable[date]) -> DataFrame:
        """Read the full partitions for `months` from a month-partitioned table."""
        return self.read(name).filter(
            is_in_dates("dt", (month.replace(day=1) for month in months))
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows without deduplicating, creating the table if needed."""
        self._insert(name, df, partition_by, overwrite=False)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in `df`, which may be derived from the target table."""
        self.create(name, df.schema, partition_by)
        self.require_layout(name, partition_by)
        self._insert(name, df, partition_by, overwrite=True)

    def replace_rows(
        self, name: str, df: DataFrame, months: Iterable[date], replace_where: Column
    ) -> None:
        """Replace the rows matching `replace_where` with `df` by rewriting the `months` that contain them."""
        self.create(name, df.schema, ["dt"])
        months = {month.replace(day=1) for month in months}
        merged_df = checkpoint(
            clustered(
                self.read_months(name, months).filter(~replace_where).unionByName(df),
                "dt",
            )
        )
        self.replace_partitions(name, merged_df, ["dt"])
        for month in months - {
            row.dt for row in merged_df.select("dt").distinct().collect()
        }:
            empty_query = (
                f"SELECT {', '.join(['NULL'] * (len(df.columns) - 1))} WHERE false"
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.identifier(name)} PARTITION (dt = '{month}') {empty_query}"
            )

    def add_columns(self, name: str, columns: Iterable[str]) -> None:
        """Add any missing `columns` to the table as doubles. They are null in existing rows."""
        existing_cols = self.read(name).columns
        if column_defs := [
            f"{quoted(column)} double"
            for column in columns
            if column not in existing_cols
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.identifier(name)} ADD COLUMNS ({', '.join(column_defs)})"
            )

    def rebuild(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the entire table, including its schema and partitioning, and return the new table."""
        table = self.identifier(name)
        options = {"path": self.location(name), "partitionOverwriteMode": "static"}
        df.write.saveAsTable(
            table, "parquet", "overwrite", list(partition_by) or None, **options
        )
        if partition_by:
            self.spark.sql(
                f"ALTER TABLE {table} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')"
            )
        return self.spark.table(table)

    def stream_writer(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataStreamWriter:
        """Return a writer that appends a stream to the table with exactly-once semantics.

        Readers only see files listed in the sink's metadata log, so a table cannot mix streaming and batch writes.
        """
        self.create(name, df.schema, partition_by)
        if not self._is_stream_sink(name) and not self.read(name).isEmpty():
            raise ValueError(
                f"{name} holds rows from batch loads, which a stream's log of files would hide"
            )
        return (
            df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", self.location(name))
        )

    def report(self, name: str, findings_df: DataFrame) -> DataFrame:
        """Save `findings_df` as a table and, if it is not empty, log warnings with the row count and sample rows."""
        report_df = self.rebuild(name, findings_df)
        if examples := report_df.take(_LOGGED_EXAMPLES + 1):
            row_count = (
                len(examples)
                if len(examples) <= _LOGGED_EXAMPLES
                else report_df.count()
            )
            logger.warning(
                "%s: %d in all, listed in %s", name, row_count, self.location(name)
            )
            for example in examples[:_LOGGED_EXAMPLES]:
                logger.warning("%s: %.300s", name, example.asDict())
        return report_df

    def _require(self, name: str) -> None:
        if not self.exists(name):
            raise LookupError(f"There is no table {name!r} in {self.root}")

    def _description(self, name: str) -> dict:
        self._require(name)
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.identifier(name)} AS JSON"
            ).first()[0]
        )

    def _is_stream_sink(self, name: str) -> bool:
        return bool(glob_paths(self.spark, f"{self.location(name)}/_spark_metadata"))

    def _register(
        self, name: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        column_defs = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier(name)} ({column_defs}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION {_quote_sql_literal(self.location(name))}"
        )

    def _insert(
        self, name: str, df: DataFrame, partition_by: Sequence[str], overwrite: bool
    ) -> None:
        if self._is_stream_sink(name):
            raise ValueError(
                f"{name} is written by a stream, and readers would not see rows added in any other way"
            )
        self.create(name, df.schema, partition_by)
        target_cols = self.spark.table(self.identifier(name)).columns
        if {column.lower() for column in target_cols} != {
            column.lower() for column in df.columns
        }:
            raise ValueError(
                f"{name} has the columns {target_cols}, but the new rows have {df.columns}"
            )
        df.select(*map(quoted, target_cols)).write.insertInto(
            self.identifier(name), overwrite
        )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
