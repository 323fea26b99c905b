"""Skew-aware equi-joins: broadcast a side whose measured size is small enough, otherwise salt the hot keys.

Sampling only affects partitioning. The result is always identical to that of a plain join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from gridclime.functions.values import all_not_null, quoted
from gridclime.session import checkpoint, get_parallelism

# Session config keys. A broadcast threshold of -1 forces every join in this module to shuffle.
BROADCAST_BYTES = "spark.gridclime.join.broadcastBytes"
PAIRS_PER_TASK = "spark.gridclime.join.pairsPerTask"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_DEFAULT_PAIRS_PER_TASK = 2_000_000
_HOT_KEY_SAMPLE_ROWS = 50

# A shuffle is only worth its cost once a task's output exceeds this multiple of the average pairs per core.
_MAX_SKEW_FACTOR = 2.5


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the in-memory size of `df`, measured with one aggregation, is within the broadcast threshold.

    Catalyst's size estimate is unreliable for these join inputs because it does not account for exploded rows.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (
        threshold >= 0
        and (df.agg(F.sum(_estimate_row_bytes(df))).collect()[0][0] or 0) <= threshold
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    size = lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += coalesce(octet_length(quoted(field.name)), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size += coalesce(octet_length(to_json(quoted(field.name))), lit(0)) * 4
    return size


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    multiplies: bool = False,
    is_small: bool | None = None,
) -> DataFrame:
    """Compute `left.join(right, keys, how)`, broadcasting `right` if it fits and salting hot keys otherwise.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. Set `multiplies` if a left row can have many matches, since
    that fan-out can skew even a broadcast join. `is_small` accepts a precomputed `fits_broadcast(right)`.
    Streaming DataFrames cannot be sampled for hot keys, so join each micro-batch instead.
    """
    keys = list(keys)
    if fits_broadcast(right) if is_small is None else is_small:
        return (_rebalance_if_skewed(left, right, keys) if multiplies else left).join(
            broadcast(right), keys, how
        )
    return salted_join(left, right, keys, how)


def _rebalance_if_skewed(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Repartition `left` if a sample shows that one partition would produce a disproportionate share of the output.

    Duplicate rows compress very well, so a single file split can contain millions of them.
    """
    spark = left.sparkSession
    fraction = _get_sample_fraction(spark)
    sample = (
        left.select(*keys)
        .sample(fraction, seed=0)
        .withColumn("_partition", spark_partition_id())
    )
    match_counts = broadcast(right.groupBy(keys).count())
    per_partition = (
        sample.join(match_counts, keys)
        .groupBy("_partition")
        .agg(F.sum("count").alias("pairs"))
    )
    max_pairs, total = (
        value or 0
        for value in per_partition.agg(F.max("pairs"), F.sum("pairs")).first()
    )
    if max_pairs <= max(
        _get_pairs_per_task(spark) * fraction,
        _MAX_SKEW_FACTOR * total / spark.sparkContext.defaultParallelism,
    ):
        return left
    return left.repartition(get_parallelism(spark))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its estimated output size.

    Adaptive query execution (AQE) splits partitions by input size, so it misses keys with small input but high
    fan-out. This join samples the keys of both sides first. For each hot key, the larger side is split into salt
    buckets and the smaller side is replicated to every bucket, so each pair is still produced exactly once. Outer,
    semi and anti joins always split the left side. Null keys can also be salted when the join preserves their rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Cannot salt a {how} join")
    keys, num_partitions = list(keys), get_parallelism(left.sparkSession)
    right = right.filter(all_not_null(keys))
    if how in ("inner", "left_semi"):
        left = left.filter(all_not_null(keys))
    hot_keys = checkpoint(
        _find_hot_keys(left, right, keys, may_cut_right=how == "inner")
    )
    if hot_keys.isEmpty():
        return left.join(_disable_broadcast(right), keys, how)
    key_aliases = {key: f"_hot_{index}" for index, key in enumerate(keys)}
    hot_keys = hot_keys.withColumnsRenamed(key_aliases)
    # The lookup join has no fan-out, so AQE's size-based skew handling is enough if it has to shuffle.
    lookup = (
        broadcast(hot_keys)
        if fits_broadcast(hot_keys)
        else _disable_broadcast(hot_keys)
    )

    def add_salt(df: DataFrame, is_split_side: Column) -> DataFrame:
        columns = [quoted(name) for name in df.columns]
        tagged = df.join(
            lookup,
            [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()],
            "left",
        )
        # Assign salts round-robin so duplicate rows are spread too. Sorting keeps this deterministic on task retry.
        row_counter = monotonically_increasing_id() + F.hash(spark_partition_id())
        salts = (
            when(isnull("_parts"), array(lit(0)))
            .when(is_split_side, array("_own_part"))
            .otherwise(sequence(lit(0), col("_parts") - 1))
        )
        return (
            tagged.sortWithinPartitions(when(is_split_side, _row_hash(df)))
            .withColumn("_own_part", pmod(row_counter, col("_parts")).cast("int"))
            .select(*columns, explode(salts).alias("_salt"))
            .repartition(num_partitions, *keys, "_salt")
        )

    split_left = col("_cut_left")
    return (
        add_salt(left, split_left)
        .join(_disable_broadcast(add_salt(right, ~split_left)), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark's hash skips nulls and rejects maps, so add null flags and serialise maps to JSON."""
    values = [
        to_json(quoted(name)) if "map<" in dtype else col(quoted(name))
        for name, dtype in df.dtypes
    ]
    return xxhash64(*values, *map(isnull, values))


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark estimates from compressed file sizes and may broadcast an oversized input."""
    return df.hint("merge")


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str], may_cut_right: bool
) -> DataFrame:
    """Return the keys that need salting, each with its number of salt buckets and the side to split."""
    spark = left.sparkSession
    pairs_per_task = _get_pairs_per_task(spark)
    fraction = _get_sample_fraction(spark)
    all_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    counts = (
        all_keys.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(
            count_if("_is_left").alias("_left"),
            count_if(~col("_is_left")).alias("_right"),
        )
    )
    left_rows, right_rows = (
        greatest(side, lit(1)) / fraction for side in ("_left", "_right")
    )
    split_left = (left_rows >= right_rows) | lit(not may_cut_right)
    num_salts = least(
        left_rows * right_rows / pairs_per_task,
        when(split_left, left_rows).otherwise(right_rows),
    )
    return counts.filter(num_salts > 1).select(
        *keys,
        ceil(num_salts).cast("int").alias("_parts"),
        split_left.alias("_cut_left"),
    )


def _get_pairs_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(PAIRS_PER_TASK, str(_DEFAULT_PAIRS_PER_TASK)))


def _get_sample_fraction(spark: SparkSession) -> float:
    """Return the sample fraction for detecting hot keys, which have at least sqrt(pairs per task) rows on one side."""
    return min(_HOT_KEY_SAMPLE_ROWS / math.sqrt(_get_pairs_per_task(spark)), 1.0)
