"""SparkSession configuration and helpers for the shared working directory."""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Spark config key: where predefined runs store lakes and tables that must outlive the working directory.
TABLES_DIR = "spark.gridclime.tables.dir"

# Environment variable: the working directory for a local session with no checkpoint directory.
LOCAL_WORK_DIR = "GRIDCLIME_WORK_DIR"

# A grid's `time` represents a date. In a time zone west of UTC, the first of a month would fall in the previous month.
_REQUIRED_CONFIG = {"spark.sql.session.timeZone": "UTC"}

# Static configs, which can only be set when the session is created.
_STARTUP_CONFIG = {
    # Jobs with many short steps repeat their plans, and the default cache of 100 classes would force recompilation.
    "spark.sql.codegen.cache.maxEntries": 2_000,
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "gridclime",
    master: str | None = None,
    settings: dict[str, Any] | None = None,
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_CONFIG | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and default configs to an existing session. Idempotent."""
    for key, value in _REQUIRED_CONFIG.items():
        spark.conf.set(key, value)
    for key, value in _get_default_config(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _get_default_config(spark: SparkSession) -> dict[str, Any]:
    """Return config defaults, which apply only to keys the session has not set."""
    return {
        # The default, INT96, has no statistics, so time filters could not skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # By default, row group size is first checked after 100 rows, which can be gigabytes of file content.
        "parquet.page.size.row.check.min": 1,
        # The JVM and the Python worker each buffer a few batches, which default to as much as 64 MB each.
        "spark.sql.execution.arrow.maxBytesPerBatch": "4000k",
        # HotSpot won't JIT-compile larger methods, making them several times slower than skipping whole-stage codegen.
        "spark.sql.codegen.hugeMethodLimit": 8_000,
        # Grids compress so well that a 1 MB shuffle partition can hold hundreds of days of output.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # By default, partition discovery would launch one listing task per daily directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }


def get_shared_root(spark: SparkSession) -> str:
    """The work folder that every executor can reach: `spark.checkpoint.dir`.

    Where that is unset, a local session takes the folder that the caller names in `GRIDCLIME_WORK_DIR`, or else
    one in its SQL warehouse. On a cluster either could be a different folder on each machine, so there the setting
    is required.
    """
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(
        os.environ.get(LOCAL_WORK_DIR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/work"
    )
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession) -> str:
    """Return a unique directory path under the shared root."""
    return f"{get_shared_root(spark)}/gridclime-{uuid.uuid4().hex}"


def new_storage_path(spark: SparkSession) -> str:
    """Return a unique path for a run's lake or tables, under `TABLES_DIR` if set, otherwise under the shared root."""
    root = spark.conf.get(TABLES_DIR, None)
    return (
        f"{root.rstrip('/')}/run-{uuid.uuid4().hex}"
        if root
        else new_workspace_path(spark)
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Prefer this to `checkpoint` when wide rows need column pruning."""
    spark = df.sparkSession
    path = new_workspace_path(df.sparkSession)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_parallelism(spark: SparkSession) -> int:
    """Return a partition count for stages that AQE must not coalesce because input size understates their cost."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and avoids starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so that it does not need to be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
