"""Bottom-k fingerprints: the `k` smallest hashes of a text's word shingles (Broder, 1997).

A fingerprint is a uniform sample of the shingle set, stored as an ascending `array<long>`. Fingerprints are
mergeable, so they can be rolled up (e.g. pages into sites, chapters into books) without rereading the text.
Estimates are exact for sets with fewer than `k` shingles; for larger sets the error is about `1 / sqrt(k)`.
Everything except hashing uses native Spark expressions. Use the same `k` and `width` throughout.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from gridclime.functions.values import as_column
from gridclime.llm.frames import batched_function
from gridclime.llm.words import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    shingle_sets,
)
from gridclime.operators.ordering import top_per_group

SKETCH_SIZE = 128
_HASH_RANGE = 2.0**63


def fingerprint(text: Column | str, k: int = SKETCH_SIZE, width: int = 5) -> Column:
    """Compute the fingerprint of the full text from `width`-word shingles, with ASCII letters lowercased.

    A text shorter than `width` words is a single shingle. Null, empty or blank text yields an empty fingerprint.
    The result is deterministic and has at most `k` hashes regardless of text length.
    """
    return batched_function(partial(_bottom_k_hashes, k, width), "array<long>")(text)


def merge_fingerprints(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Return the fingerprint of the union of two shingle sets. This module treats null fingerprints as empty."""
    return F.slice(sort_array(array_union(_or_empty(left), _or_empty(right))), 1, k)


def merge_fingerprints_by_key(
    df: DataFrame,
    keys: Sequence[str],
    column: str = "fingerprint",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Group by `keys`, including null keys, and merge each group's fingerprints into one row.

    To reproduce the fingerprint of a full text, its chunks must overlap by `width - 1` words. Each task emits at
    most `k` hashes per group, so groups can be arbitrarily large.
    """
    hashes = df.select(
        struct(*keys).alias("whole"), explode_outer(column).alias("hash")
    ).distinct()
    bottom_k = top_per_group(hashes, ["whole"], [asc_nulls_last("hash")], k)
    merged = bottom_k.groupBy("whole").agg(
        sort_array(collect_list("hash")).alias("hashes")
    )
    return merged.select("whole.*", col("hashes").alias(column))


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate Jaccard similarity as the fraction of the merged fingerprint in both inputs, or 1 if both are empty."""
    union = merge_fingerprints(left, right, k)
    intersection = array_intersect(
        array_intersect(_or_empty(left), _or_empty(right)), union
    )
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in `query` that also occur in `reference`, or 1 if `query` is empty.

    If `reference` has `k` hashes, only hashes up to its maximum can be compared. Returns null if `query` has none.
    """
    query = _or_empty(query)
    reference = _or_empty(reference)
    max_hash = coalesce(get(reference, k - 1), lit(2**63 - 1))
    n_comparable = size(F.filter(query, lambda value: value <= max_hash))
    return when(size(query) == 0, 1.0).otherwise(
        try_divide(size(array_intersect(query, reference)), n_comparable)
    )


def estimate_cardinality(sketch: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the `k`-th smallest hash (Beyer et al., 2007)."""
    sketch = _or_empty(sketch)
    return coalesce(
        try_divide(lit((k - 1) * _HASH_RANGE), get(sketch, k - 1)),
        size(sketch).cast("double"),
    )


def format_fingerprint(sketch: Column | str) -> Column:
    """Format a fingerprint as dot-separated base-36 hashes."""
    return array_join(
        transform(_or_empty(sketch), lambda value: conv(value.cast("string"), 10, 36)),
        ".",
    )


def _or_empty(sketch: Column | str) -> Column:
    return coalesce(as_column(sketch), array().cast("array<long>"))


def _bottom_k_hashes(k: int, width: int, texts: pa.Array) -> pa.Array:
    hashes, offsets = shingle_sets(texts, width)
    lengths = np.minimum(np.diff(offsets), k)
    return to_list_array(
        (hashes[concat_ranges(offsets[:-1], lengths)] >> np.uint64(1)).view(np.int64),
        lengths_to_offsets(lengths),
    )
