"""Control partitioning and expression evaluation for expensive per-row operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id, when


def ensure_parallelism(
    df: DataFrame, *keys: Column | str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition `df` across all cores if it has too few partitions to use most of them.

    Call this before exploding or decoding rows, where a few compressed megabytes can cause one long-running task.
    Other inputs are returned unchanged. If `df` is the result of a join or aggregation, pass the upstream `scan`,
    whose partitions can be counted without triggering a job.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or 2 * (df if scan is None else scan).rdd.getNumPartitions() > num_cores
    ):
        return df
    return df.repartition(num_cores, *keys)


def clustered(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance rows by partition columns before a write. AQE splits large partitions and coalesces small ones."""
    return df.hint("rebalance", *partition_by)


def evaluate_once(expr: Column) -> Column:
    """Force Spark to evaluate an expensive expression once, in the projection that selects it.

    By default, Catalyst inlines an expression into every filter that uses it, and code generation defers it past
    a join, where it is re-evaluated for each match. Neither applies to expressions that depend on the partition id,
    so this wraps `expr` in an always-true condition on that id.
    """
    return when(spark_partition_id() >= 0, expr)
