"""Exact top-k inner product search over a bit-sliced index of quantised vectors.

The index is a table of blocks, each with one bitmap per vector component and bit position. A search sums the bitmaps
weighted by the query, selects each block's top rows starting from the most significant slice, and breaks ties at
the cutoff by id. The per-block results are then merged.

Every query is scored against every row, so the work is a cross product. It is partitioned into tiles of one index
shard and one query block; neither side is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from gridclime.llm import bit_slices
from gridclime.llm.frames import bounded_batches
from gridclime.operators.ordering import top_per_group
from gridclime.session import (
    register_pickle_by_value,
    materialize_parquet,
    get_parallelism,
)

_INDEX_SCHEMA = "ids array<long>, lowest array<long>, slices binary"
_COMPONENTS_PER_BLOCK = 1 << 20

# Query batches are sized to keep this many 64-bit words of each slice in the CPU cache.
_WORDS_PER_BATCH = 1 << 16

# By the Cauchy-Schwarz inequality, two vectors with squared norms below this limit cannot overflow a 64-bit score.
_MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)


def quantise_vectors(
    vectors: DataFrame,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return `id` and `vector`, with each component `x` quantised to the integer `floor(scale * x)`.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the squared norm would
    overflow 64 bits. Other columns are ignored.
    """
    scaled = transform(vector_col, lambda component: component.cast("double") * scale)
    scaled_df = vectors.select(
        col(id_col).cast("long").alias("id"), scaled.alias("vector")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_df = scaled_df.filter(isnotnull("id") & (squared_norm < _MAX_SQUARED_NORM))
    return valid_df.withColumn("vector", transform("vector", lambda x: floor(x)))


def build_index(vectors: DataFrame) -> DataFrame:
    """Index the output of `quantise_vectors` without a shuffle. The result can be stored and appended to as a table."""
    register_pickle_by_value()
    return vectors.select("id", "vector").mapInArrow(_index_blocks, _INDEX_SCHEMA)


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, queries_per_block: int = 4_096
) -> DataFrame:
    """Return up to `k` top matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    `queries` is the output of `quantise_vectors`. A query never matches its own id, and ties go to the smaller id.
    Shorter vectors are zero-padded. A row indexed twice is returned twice; queries are deduplicated by id, keeping
    the minimum vector. The result is empty if either input is empty.
    """
    register_pickle_by_value()
    num_partitions = get_parallelism(index.sparkSession)
    queries = materialize_parquet(
        queries.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    num_blocks = max(math.ceil(queries.count() / queries_per_block), 1)
    num_shards = math.ceil(8 * num_partitions / num_blocks)

    query_blocks = queries.groupBy(
        pmod(xxhash64("id"), lit(num_blocks)).cast("int").alias("block")
    )
    query_blocks = query_blocks.agg(
        collect_list(struct("id", "vector")).alias("queries")
    )
    query_blocks = query_blocks.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    index_shards = index.withColumn("shard", pmod(F.hash("ids"), lit(num_shards)))
    index_shards = index_shards.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    join_keys = ["shard", "block"]
    tiles = index_shards.repartition(num_partitions, *join_keys).join(
        query_blocks.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )

    candidates_df = tiles.mapInArrow(
        partial(_search_tiles, k), "query_id long, vec_id long, score long"
    )
    top_k_df = top_per_group(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _to_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), min_width, 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield index blocks with rows sorted by id. Each component is an offset from its block minimum, `lowest`."""
    for batch in bounded_batches(batches, "vector", _COMPONENTS_PER_BLOCK):
        batch = batch.sort_by("id")
        matrix = _to_matrix(batch["vector"])
        min_values = matrix.min(axis=0)
        slices = bit_slices.to_slices((matrix - min_values).T)
        yield pa.record_batch(
            {
                "ids": [batch["id"].to_numpy()],
                "lowest": [min_values],
                "slices": [slices.tobytes()],
            }
        )


def _search_tiles(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        ids = tile["ids"].values.to_numpy()
        min_values = tile["lowest"].values.to_numpy()
        queries = tile["queries"].values
        num_words = -(-len(ids) // 64)
        slices = np.frombuffer(tile["slices"].as_py(), np.uint64).reshape(
            -1, len(min_values), num_words
        )
        query_ids = queries.field("id").to_numpy()
        weights = _to_matrix(queries.field("vector"), len(min_values))
        batch_size = max(_WORDS_PER_BATCH // (len(min_values) * num_words), 1)
        for start in range(0, len(queries), batch_size):
            query_range = slice(start, start + batch_size)
            yield _block_top_k(
                ids,
                min_values,
                slices,
                query_ids[query_range],
                weights[query_range, : len(min_values)],
                k,
            )


def _block_top_k(
    ids: np.ndarray,
    min_values: np.ndarray,
    slices: np.ndarray,
    query_ids: np.ndarray,
    weights: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    sums, constants = bit_slices.weighted_sums(slices, weights)
    eligible = bit_slices.to_bitmaps(ids != query_ids[:, None])
    above_cutoff, at_cutoff = map(
        bit_slices.to_flags, bit_slices.top_rows(sums, eligible, k)
    )
    remaining_slots = k - above_cutoff.sum(axis=1, keepdims=True)
    query_idx, row_idx = np.nonzero(
        above_cutoff | (at_cutoff & (at_cutoff.cumsum(axis=1) <= remaining_slots))
    )
    scores = (
        bit_slices.values_at(sums, query_idx, row_idx)
        + (constants + weights @ min_values)[query_idx]
    )
    return pa.record_batch(
        {"query_id": query_ids[query_idx], "vec_id": ids[row_idx], "score": scores}
    )
