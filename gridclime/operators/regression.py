"""Grouped ridge regression: fit one small model per group.

The normal equations consist of sums, so Spark aggregates them map-side regardless of group size. NumPy is only
used to solve one small linear system per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.types import ArrayType, DoubleType

from gridclime.session import register_pickle_by_value


def fit_ridge(
    df: DataFrame,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float,
    *extra_aggs: Column,
) -> DataFrame:
    """Fit a ridge regression per group, returning one row per group with its `weights` and any `extra_aggs`.

    `weights` holds the intercept followed by one coefficient per feature. They minimise the sum of squared errors
    plus `penalty` times the sum of squared coefficients. A positive penalty guarantees a solution, even for a
    single-row group. Rows with a null label are excluded from the fit; features must not be null.
    """
    if penalty <= 0:
        raise ValueError(f"The penalty must be positive, got {penalty}")
    register_pickle_by_value()
    terms = ["1D", *feature_cols, label_col]
    products = (f"{a} * {b}" for a, b in combinations_with_replacement(terms, 2))
    sums = ", ".join(
        f"coalesce(sum({product}) FILTER (WHERE {label_col} IS NOT NULL), 0D)"
        for product in products
    )

    @arrow_udf(ArrayType(DoubleType()))
    def solve(group_sums: pa.Array) -> pa.Array:
        return _solve(len(terms), penalty, group_sums)

    moments = df.groupBy(*group_cols).agg(
        expr(f"array({sums})").alias("weights"), *extra_aggs
    )
    return moments.withColumn("weights", solve("weights"))


def predict_ridge(feature_cols: Sequence[str], weights: Column | None = None) -> Column:
    """Return the prediction from applying the `weights` of `fit_ridge` to the feature columns."""
    weights = col("weights") if weights is None else weights
    return reduce(
        add,
        (weights[index] * col(name) for index, name in enumerate(feature_cols, 1)),
        weights[0],
    )


def _solve(num_terms: int, penalty: float, sums: pa.Array) -> pa.Array:
    num_groups, num_weights = len(sums), num_terms - 1
    row_idx, col_idx = np.triu_indices(num_terms)
    moments = np.empty((num_groups, num_terms, num_terms))
    moments[:, row_idx, col_idx] = moments[:, col_idx, row_idx] = (
        sums.flatten().to_numpy().reshape(num_groups, len(row_idx))
    )
    # The tiny intercept penalty only matters for groups with no training rows, which get zero weights.
    gram = moments[:, :-1, :-1] + np.diag([1e-12] + [penalty] * (num_weights - 1))
    weights = np.linalg.solve(gram, moments[:, :-1, -1:])
    return pa.ListArray.from_arrays(
        np.arange(num_groups + 1, dtype=np.int32) * num_weights, weights.ravel()
    )
