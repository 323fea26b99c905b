"""Joins against lookup tables that may contain duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
)

from gridclime.functions.values import all_not_null, nan_to_null
from gridclime.operators.joins import skew_aware_join


def first_match(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Enrich each row with `value_cols` from the first matching `lookup` row, ordered by `order_col`.

    Also adds that row's `order_col` and a `matches` count. Null and NaN keys never match. Unmatched rows get
    nulls, or fail the job if `strict` is set. The lookup is deduplicated by key before the join, so duplicate
    keys on both sides cannot cause fan-out.
    """
    deduplicated = (
        nan_to_null(lookup)
        .filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("matches"),
            F.min(order_col).alias(order_col),
            *(min_by(name, order_col).alias(name) for name in value_cols),
        )
    )
    joined = skew_aware_join(df, deduplicated, keys, "left")
    if strict:
        error_message = concat(lit("No match for "), to_json(struct(*keys)))
        joined = joined.filter(isnull(assert_true(isnotnull("matches"), error_message)))
    return joined.fillna({"matches": 0})
