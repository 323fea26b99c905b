"""Helpers for adding computed columns to document DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from gridclime.functions.values import quoted
from gridclime.operators.joins import skew_aware_join
from gridclime.session import register_pickle_by_value

# Kernels use tens of bytes of memory per byte of text, and Spark batches can be as large as 64 MB.
SLICE_SIZE = 2 << 20


def batched_function(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `kernel` to a string or array column in size-bounded slices.

    Values are never split, so task memory scales with the larger of `slice_size` and the longest value.
    """
    register_pickle_by_value()

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in (
            values for batch in batches for values in bounded_slices(batch, slice_size)
        ):
            yield kernel(values)
            # NumPy cannot reuse memory retained by Arrow's pool, and Python workers persist across tasks.
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)


def bounded_slices(
    values: pa.Array, slice_size: int = SLICE_SIZE
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `slice_size` bytes or list items, not counting each slice's first value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // slice_size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    return (values[start:end] for start, end in pairwise(boundaries))


def bounded_batches(
    batches: Iterator[pa.RecordBatch], column: str, slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split record batches at the boundaries that `bounded_slices` computes for `column`."""
    for batch in batches:
        for values in bounded_slices(batch[column], slice_size):
            yield batch[: len(values)]
            batch = batch[len(values) :]


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the given struct fields as top-level columns with the same names. Spark evaluates the struct once."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def join_on_expression(
    df: DataFrame, key: Column, other: DataFrame, how: str, **columns: Column
) -> DataFrame:
    """Join `df` on the expression `key` to the `key` column of `other`, and add `columns` computed from `other`.

    The columns of `df` are packed into a struct to avoid name collisions. `other` is read more than once.
    """
    packed = df.select(struct(*map(quoted, df.columns)).alias("row"), key.alias("key"))
    original_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in columns
    ]
    added_cols = [value.alias(name) for name, value in columns.items()]
    return skew_aware_join(packed, other, ["key"], how).select(
        *original_cols, *added_cols
    )
