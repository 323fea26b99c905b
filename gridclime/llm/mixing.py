"""Mix sources to target weights using hash-based sampling, without sorting or shuffling the documents.

Each source is repeated for as many full passes as fit in its target. To fill the remainder, a document gets one
extra copy if its id hash is below the source's threshold. A histogram of sizes by source and hash prefix locates
the bucket containing the threshold; only that bucket is refined, by the next bits, until it holds one document.

Thresholds increase with the budget, so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gridclime.functions.values import quoted
from gridclime.llm.frames import join_on_expression
from gridclime.operators.joins import skew_aware_join
from gridclime.operators.ordering import with_ordinal
from gridclime.session import checkpoint, materialize_parquet

_HASH_BITS = 60
_BITS_PER_LEVEL = 10
_SEARCH_KEYS = ["key", "budget"]


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def measure(
    docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Materialize each row's `id`, `source` and `size` (in words or tokens). Null or negative sizes become 0."""
    size = greatest(size.cast("long"), lit(0))
    return materialize_parquet(
        docs.select(
            col(id_col).alias("id"), col(source_col).alias("source"), size.alias("size")
        )
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in `pattern` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_ordinal(
        sizes.select("source").distinct(), [asc_nulls_last("source")], "turn"
    )
    weights = lit([float(weight) for weight in pattern])
    return sources.select("source", weights[col("turn") % len(pattern)].alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with `source_size`, `target`, full `passes` and hash `threshold` per source and budget.

    `sizes` comes from `measure`; `weights` has `source` and `weight`. A budget is a fraction of the total size,
    allocated to sources by weight. Targets are capped at `max_epochs` times the source size, and the excess is
    redistributed by weight. Null is a valid source. Sources without a positive weight get a target of 0.

    Documents are never split, so each source is within half a document of its target. Rows with the same source
    and id, including a null id, count as one document. Empty input yields an empty plan.
    """
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("key", _null_safe_key("source"))
    )
    weights = weights.groupBy(_null_safe_key("source").alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = checkpoint(
        totals.join(weights, "key", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )

    targets = reduce(
        DataFrame.union,
        (
            _compute_target_sizes(sources, budget, max_epochs)
            for budget in sorted(set(budgets))
        ),
    )
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumns({"passes": passes, "seed": lit(seed)})
    remainders = targets.select(
        *_SEARCH_KEYS,
        (col("target") - col("passes") * col("source_size")).alias("wanted"),
    )
    hashed = sizes.select(
        _null_safe_key("source").alias("key"),
        _hash("id", lit(seed)).alias("hash"),
        "size",
    )
    thresholds = _find_hash_thresholds(
        hashed.filter("size > 0"), remainders.filter("wanted > 0")
    )
    return checkpoint(
        targets.join(thresholds, _SEARCH_KEYS, "left")
        .fillna({"threshold": 0})
        .drop("key")
    )


def with_copies(
    df: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Add the number of `copies` of each row in the mix, along with its source's `source_size` and `target`.

    `plan` must be filtered to a single budget. Sources missing from the plan get 0 copies.
    """
    is_below_threshold = _hash(col("row")[id_col], col("seed")) < col("threshold")
    return join_on_expression(
        df,
        _null_safe_key(source_col),
        plan.withColumn("key", _null_safe_key("source")),
        "left",
        source_size=col("source_size"),
        target=col("target"),
        copies=coalesce(col("passes") + is_below_threshold.cast("long"), lit(0)),
    )


def mix(
    df: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Emit each row as many times as `plan` specifies, preserving all columns regardless of their names."""
    packed = df.select(
        struct(*map(quoted, df.columns)).alias("doc"),
        col(id_col).alias("id"),
        col(source_col).alias("source"),
    )
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return with_copies(packed, plan, "id").select("doc", repeats).select("doc.*")


def _null_safe_key(source_col: str) -> Column:
    """Build a null-safe join key from the source column."""
    return coalesce(concat(lit("="), col(source_col).cast("string")), lit(""))


def _hash(doc_id: Column | str, seed: Column) -> Column:
    return shiftrightunsigned(xxhash64(seed, doc_id), 64 - _HASH_BITS)


def _compute_target_sizes(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling, redistributing the excess from capped sources by weight.

    Each iteration runs one aggregation over the sources, and the size per unit of weight only increases.
    """
    max_size = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = max_size <= col("weight") * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_size).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget * total_size - capped_size) / uncapped_weight)
            <= level
        ):
            break
        level = next_level
    return sources.withColumns(
        {"budget": lit(float(budget)), "target": least(col("weight") * level, max_size)}
    )


def _find_hash_thresholds(hashed: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each source and budget, find the hash threshold whose cumulative size is closest to `wanted`."""
    searches = remainders.withColumn("prefix", lit(0).cast("long"))
    thresholds = []
    for shift in range(_HASH_BITS, 0, -_BITS_PER_LEVEL):
        boundaries = checkpoint(_find_boundary_buckets(hashed, searches, shift))
        has_single_hash = col("lowest") == col("highest")
        include_boundary = (2 * col("wanted") >= col("size")).cast("long")
        thresholds.append(
            boundaries.filter(has_single_hash).select(
                *_SEARCH_KEYS, (col("lowest") + include_boundary).alias("threshold")
            )
        )
        searches = boundaries.filter(~has_single_hash).select(
            *_SEARCH_KEYS, "wanted", col("bucket").alias("prefix")
        )
        if searches.count() == 0:
            break
    return reduce(DataFrame.union, thresholds)


def _find_boundary_buckets(
    hashed: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Return the bucket in each search's `prefix` where the cumulative size reaches `wanted`, with the remainder.

    The histogram is aggregated map-side, and each window partition has one row per bucket regardless of source size.
    """
    prefix_matches = skew_aware_join(
        hashed.withColumn("prefix", shiftright("hash", shift)),
        searches,
        ["key", "prefix"],
    )
    histogram = prefix_matches.groupBy(
        *_SEARCH_KEYS,
        "wanted",
        shiftright("hash", shift - _BITS_PER_LEVEL).alias("bucket"),
    ).agg(
        F.sum("size").alias("size"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy(*_SEARCH_KEYS).orderBy("bucket")
    ) - col("size")
    return histogram.withColumn("wanted", col("wanted") - preceding_size).filter(
        "wanted > 0 AND wanted <= size"
    )
