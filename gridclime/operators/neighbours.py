"""Exact k-nearest-neighbour search for vectors with too many dimensions for a spatial index.

Rows are hash-partitioned into blocks, and one distance matrix is computed per pair of blocks. Only the top `k`
candidates are emitted, so the shuffle contains `k` rows per input row and block instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from gridclime.operators.ordering import top_per_group
from gridclime.session import register_pickle_by_value, get_parallelism


def nearest_in_other_groups(
    df: DataFrame, k: int, decimals: int, rows_per_block: int = 1_000
) -> DataFrame:
    """Return the `k` nearest neighbours of each `id` that belong to a different `group`.

    The output columns are `id`, `position`, `other_id`, `other_group` and `distance`. `df` must have unique ids,
    string groups and a fixed-length `vector`; it is evaluated more than once. Euclidean distances are rounded to
    `decimals` places for comparison, and ties are broken by lowest id.
    """
    register_pickle_by_value()
    num_blocks = max(math.ceil(df.count() / rows_per_block), 1)
    num_partitions = get_parallelism(df.sparkSession)
    blocks = df.groupBy(pmod(F.hash("id"), lit(num_blocks)).alias("own"))
    blocks = blocks.agg(
        sort_array(collect_list(struct("id", "group", "vector"))).alias("rows")
    )
    blocks = blocks.withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
    join_keys = ["searching", "searched"]
    queries = blocks.selectExpr(
        "own AS searching", "other AS searched", "rows AS seekers"
    ).repartition(num_partitions, *join_keys)
    targets = blocks.selectExpr(
        "other AS searching", "own AS searched", "rows AS targets"
    ).repartition(num_partitions, *join_keys)

    schema = (
        "id long, other_id long, other_group string, distance double, rounded double"
    )
    candidates = queries.join(targets.hint("merge"), join_keys).mapInArrow(
        partial(_top_k_per_tile, k, decimals), schema
    )
    nearest = top_per_group(candidates, ["id"], ["rounded", "other_id"], k)
    return nearest.select("id", "position", "other_id", "other_group", "distance")


def _top_k_per_tile(
    k: int, decimals: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        (ids, groups, vectors), (other_ids, other_groups, other_vectors) = map(
            _unpack_block, (tile["seekers"], tile["targets"])
        )
        distances = np.sqrt(
            sum(
                (a[:, None] - b) ** 2
                for a, b in zip(vectors.T, other_vectors.T, strict=True)
            )
        )
        rounded = np.where(
            groups[:, None] != other_groups, distances.round(decimals), np.inf
        )
        nearest = np.argsort(rounded, axis=1, kind="stable")[:, :k]
        row_idx, rank = np.nonzero(
            np.take_along_axis(rounded, nearest, axis=1) < np.inf
        )
        other_idx = nearest[row_idx, rank]
        columns = [
            ids[row_idx],
            other_ids[other_idx],
            pa.array(other_groups[other_idx], pa.string()),
        ]
        names = ["id", "other_id", "other_group", "distance", "rounded"]
        yield pa.record_batch(
            [*columns, distances[row_idx, other_idx], rounded[row_idx, other_idx]],
            names=names,
        )


def _unpack_block(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, groups, vectors = block.values.flatten()
    return (
        ids.to_numpy(),
        groups.to_numpy(zero_copy_only=False),
        vectors.flatten().to_numpy().reshape(len(ids), -1),
    )
