"""Helpers to stream from a landing directory, start streaming queries and replay historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gridclime.session import run_concurrently, configure, new_workspace_path
from gridclime.storage.warehouse import Warehouse

# Cap the micro-batch size so that a failure while processing a backlog repeats a bounded amount of work.
MAX_BYTES_PER_BATCH = 256 << 30


def read_landing_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories. Each file is read once, regardless of age.

    `options` are passed to Spark's file source and override the defaults.
    """
    defaults = {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": MAX_BYTES_PER_BATCH,
        "maxFileAge": "36500d",
    }
    return (
        configure(spark)
        .readStream.schema(schema)
        .options(**(defaults | options))
        .parquet(path)
    )


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query, checkpointing to the warehouse so that a restart resumes where it stopped.

    With a trigger interval such as `"10 minutes"` it keeps running. Otherwise it processes available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def replay(
    job: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    arrival_col: str,
    cutoffs: Sequence[datetime],
) -> None:
    """Replay stored tables through a streaming job in arrival order, stopping and restarting it at each cutoff.

    `job` receives one stream per table. `arrival_col` is the name of the arrival timestamp column.
    """
    spark = tables[0].sparkSession
    tables_by_path = {new_workspace_path(spark): df for df in tables}
    arrival_bucket = sum(
        (
            (col(arrival_col) >= cutoff).eqNullSafe(True).cast("int")
            for cutoff in cutoffs
        ),
        lit(0),
    )
    for bucket in range(len(cutoffs) + 1):
        writers = {
            path: df.filter(arrival_bucket == bucket).write.mode("append")
            for path, df in tables_by_path.items()
        }
        run_concurrently(
            spark, *(partial(writer.parquet, path) for path, writer in writers.items())
        )
        job(
            *(
                read_landing_stream(spark, path, df.schema)
                for path, df in tables_by_path.items()
            )
        ).awaitTermination()
