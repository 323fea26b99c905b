"""Connected components by iterative graph contraction.

Each iteration splits the edges into range partitions of bounded size, contracts each partition's local components,
and keeps only the edges that link components across partitions. The graph shrinks to a fraction of its size
regardless of diameter, and a high-degree node simply spans several partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, first, row_number

from gridclime.operators.joins import skew_aware_join
from gridclime.session import checkpoint, register_pickle_by_value

# The multiplier is odd, so multiplication is a bijection on 64-bit integers.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_component(
    nodes: DataFrame,
    node_col: str,
    edges: DataFrame,
    output_col: str = "component",
    edges_per_task: int = 1_000_000,
) -> DataFrame:
    """Add a component label to `nodes`. Two nodes share a label if and only if a path in `edges` connects them.

    `edges` is undirected and has two columns of 64-bit node ids. Each label is the id of an arbitrary node in the
    component; an isolated node is labelled with its own id.
    """
    register_pickle_by_value()
    edges = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .select(col("a").cast("long"), col("b").cast("long"))
    )
    mappings = []
    for seed in count():
        edges = checkpoint(edges)
        num_partitions = math.ceil(edges.count() / edges_per_task)
        if num_partitions == 0:
            break
        local_components = checkpoint(
            _components_by_partition(edges, num_partitions, seed)
        )
        mappings.append(local_components.filter("is_owner").select("node", "label"))
        if num_partitions == 1:
            break
        # The first iteration assumes that nearby ids are connected. Later ones store each edge in both directions,
        # so that every node is co-located with all its neighbours in its owner partition.
        edges = (
            local_components.filter("piece <> label")
            .selectExpr("stack(2, piece, label, label, piece) AS (a, b)")
            .distinct()
        )

    labelled_df = nodes.withColumn(output_col, col(node_col).cast("long"))
    if not mappings:
        return labelled_df
    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        labels = checkpoint(_relabel(previous_mapping, "label", labels))
    return _relabel(labelled_df, output_col, labels)


def _components_by_partition(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Return one row per node and partition it appears in.

    `piece` is the node's local component in that partition, and `label` is its local component in its owner partition.
    """
    partitioned_edges = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.repartition(1)
    )
    local_components = partitioned_edges.mapInArrow(
        partial(_label_local_components, seed),
        "node long, piece long, is_source boolean",
    )
    owner_window = Window.partitionBy("node").orderBy(desc("is_source"), "piece")
    return local_components.select(
        "node",
        "piece",
        first("piece").over(owner_window).alias("label"),
        (row_number().over(owner_window) == 1).alias("is_owner"),
    )


def _relabel(df: DataFrame, label_col: str, mapping: DataFrame) -> DataFrame:
    lookup_df = mapping.select(
        col("node").alias(label_col), col("label").alias("_new_label")
    )
    joined_df = skew_aware_join(df, lookup_df, [label_col], "left")
    return joined_df.withColumn(label_col, coalesce("_new_label", label_col)).select(
        *df.columns
    )


def _label_local_components(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label each connected component in a partition with the id of its minimum-hash node.

    All partitions in an iteration use the same seed, so adjacent components often get the same label. The seed
    changes every iteration, which keeps contraction fast regardless of the id distribution.
    """
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes = (endpoints.view(np.uint64) * _HASH_MULTIPLIER) + np.uint64(seed)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER
    _, first_idx, node_idx = np.unique(hashes, return_index=True, return_inverse=True)
    nodes = endpoints[first_idx]
    sources, targets = np.split(node_idx, 2)
    is_source = np.zeros(len(nodes), bool)
    is_source[sources] = True
    yield pa.record_batch(
        {
            "node": nodes,
            "piece": nodes[_find_roots(len(nodes), sources, targets)],
            "is_source": is_source,
        }
    )


def _find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, using root hooking and pointer jumping."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parents
