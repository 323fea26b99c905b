"""Near-duplicate detection using MinHash LSH candidates, odd-sketch filtering and exact Jaccard verification.

A bucket of `n` near-duplicates has `n * n` pairs, but `n` edges are enough to connect it. The search therefore
looks only for edges that would merge groups (connected components):

1. Link documents with identical shingle sets by digest, and keep one representative of each set.
2. Compare each member of an LSH bucket with the bucket's centre. This resolves groups of near-duplicates of any
   size.
3. Partition buckets that still span multiple groups into tiles, and compare members of different groups per tile.
   In large buckets (e.g. shared licence boilerplate), first prune members that share too few shingles with other
   groups. Neither this bound nor the parity-bitmap bound introduces false negatives.

Bucket sizes, candidates and comparisons are never capped. Text is shuffled only for documents that share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gridclime.functions.values import quoted
from gridclime.llm.frames import bounded_batches, join_on_expression, with_struct_fields
from gridclime.llm.odd_sketch import Sketcher
from gridclime.llm.words import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    shingle_sets,
)
from gridclime.operators.components import with_component
from gridclime.operators.joins import skew_aware_join
from gridclime.operators.ordering import first_per_group
from gridclime.session import materialize_parquet, get_parallelism

_CROWDED_BUCKET = 64
_MEMBERS_PER_BLOCK = 1_000
_PAIRS_AT_ONCE = 100_000


def near_duplicate_groups(
    docs: DataFrame,
    sketcher: Sketcher | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id`, `kept` and `n_rows` per integer id.

    By default, documents are linked at a Jaccard similarity of 0.8 or more on five-word shingles. `component_id` is
    the smallest id in the connected component, and only that document is `kept`. Null or blank texts never match.
    Rows with a null id are dropped; the `n_rows` rows sharing an id are one document that can match on any of its
    texts. Texts are never truncated, other columns are ignored, and empty input yields empty output.
    """
    sketcher = sketcher or Sketcher()
    texts = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    ).dropna(subset="id")
    sketches = with_struct_fields(
        texts,
        sketcher.sketch("text"),
        "n_shingles",
        "digest",
        "bands",
        "odd_sketch",
        "parity",
    )
    sketches = materialize_parquet(sketches.drop("text"))

    nonempty_sketches = sketches.filter("n_shingles > 0")
    representatives = nonempty_sketches.groupBy("digest").agg(
        F.min("id").alias("a"), F.max("id").alias("last"), first("bands").alias("bands")
    )
    duplicate_digests = representatives.filter("a < last").select("digest", "a")
    edges = exact_edges = _join_summary(
        nonempty_sketches, duplicate_digests, "digest"
    ).select("a", col("id").alias("b"))
    members = materialize_parquet(
        _find_candidate_buckets(representatives.select(col("a").alias("id"), "bands"))
    )

    if not members.isEmpty():
        candidates, texts = _filter_to_members(
            members, nonempty_sketches.drop("digest", "bands"), texts
        )
        centre_edges = materialize_parquet(
            _confirmed(
                _pairs_with_centres(members, candidates, sketcher), texts, sketcher
            )
        )
        candidates = with_component(candidates, "id", centre_edges, "group")
        cross_group_pairs = _find_cross_group_pairs(
            members, candidates, texts, sketcher
        )
        edges = exact_edges.union(centre_edges).union(
            _confirmed(cross_group_pairs, texts, sketcher)
        )

    documents = sketches.groupBy("id").agg(
        F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows")
    )
    documents = materialize_parquet(with_component(documents, "id", edges, "group"))
    component_ids = documents.groupBy("group").agg(F.min("id").alias("component_id"))
    return _join_summary(documents, component_ids, "group").select(
        col("id").alias("doc_id"),
        "n_shingles",
        "component_id",
        expr("id = component_id AS kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    sketcher: Sketcher | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate by keeping each group's row with the smallest id, unchanged. Ties go to the smallest text.

    Rows with a null id and documents without words are always kept.
    """
    groups = near_duplicate_groups(docs, sketcher, id_col, text_col)
    affected_ids = materialize_parquet(
        groups.filter("NOT kept OR n_rows > 1").select(
            col("doc_id").alias("key"), "kept"
        )
    )
    key = col(id_col).cast("long")
    unique_docs = join_on_expression(docs, key, affected_ids.select("key"), "left_anti")
    if (repeated_ids := affected_ids.filter("kept").select("key")).isEmpty():
        return unique_docs
    repeated_docs = join_on_expression(docs, key, repeated_ids, "left_semi")
    packed = repeated_docs.select(
        struct(*map(quoted, docs.columns)).alias("row"), key.alias("id")
    )
    return unique_docs.union(
        first_per_group(packed, ["id"], [col("row")[text_col]]).select("row.*")
    )


def _join_summary(df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join `df` to a one-row-per-key summary, materialized because AQE splits skewed joins only between plain tables."""
    return df.join(materialize_parquet(summary), key)


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return one row per bucket and member, with the bucket's `size`, excluding singleton buckets."""
    members = representatives.select("id", explode("bands").alias("bucket"))
    return _join_summary(
        members,
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1"),
        "bucket",
    )


def _filter_to_members(members: DataFrame, *tables: DataFrame) -> Iterator[DataFrame]:
    """Filter each table to the documents that share a bucket, and deduplicate its rows."""
    ids = materialize_parquet(members.select("id").distinct())
    n_ids = ids.count()
    for table in tables:
        filtered = materialize_parquet(skew_aware_join(table, ids, ["id"], "left_semi"))
        yield (
            filtered
            if filtered.count() == n_ids
            else materialize_parquet(filtered.distinct())
        )


def _pairs_with_centres(
    members: DataFrame, candidates: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Pair each member with the centres of its buckets, keeping pairs that pass the odd-sketch filter.

    The centre is the member with the most collisions across all bands. Among edited copies, this is the least edited.
    """
    members = members.withColumn(
        "company", F.sum(col("size") - 1).over(Window.partitionBy("id"))
    )
    centres = members.groupBy("bucket").agg(
        max_by("id", struct("company", "id")).alias("a")
    )
    pairs = (
        _join_summary(members, centres, "bucket")
        .select("a", col("id").alias("b"))
        .filter("a <> b")
        .distinct()
    )
    is_close = (
        sketcher.odd_bits("odd_sketch_a", "odd_sketch_b") <= sketcher.most_odd_bits
    )
    return (
        _join_pair_documents(pairs, candidates, "odd_sketch")
        .filter(is_close)
        .select("a", "b")
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold."""
    pair_shingles = _join_pair_documents(pairs, texts, "text").select(
        "a",
        "b",
        sketcher.shingles("text_a").alias("first"),
        sketcher.shingles("text_b").alias("second"),
    )
    intersection_size = size(array_intersect("first", "second"))
    total_size = size("first") + size("second")
    return pair_shingles.filter(
        sketcher.is_similar(intersection_size.cast("long"), total_size)
    ).select("a", "b")


def _join_pair_documents(
    pairs: DataFrame, documents: DataFrame, column: str
) -> DataFrame:
    for side in ("b", "a"):
        pairs = pairs.join(
            documents.select(
                col("id").alias(side), col(column).alias(f"{column}_{side}")
            ),
            side,
        )
    return pairs


def _find_cross_group_pairs(
    members: DataFrame, candidates: DataFrame, texts: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Find candidate pairs that share a bucket, belong to different groups and pass the odd-sketch filter."""
    has_one_text = (count("*").over(Window.partitionBy("id")) == 1).alias(
        "has_one_text"
    )
    members = materialize_parquet(
        members.join(candidates.select("id", "group", "n_shingles", has_one_text), "id")
    )
    has_multiple_groups = (F.min("group") != F.max("group")).alias("is_mixed")
    buckets = members.groupBy("bucket").agg(
        has_multiple_groups, F.min("n_shingles").alias("smallest")
    )
    members = materialize_parquet(
        _join_summary(members, buckets.filter("is_mixed"), "bucket")
    )

    is_large_bucket = col("size") > _CROWDED_BUCKET
    exclusive_counts = _count_exclusive_shingles(
        members.filter(is_large_bucket).select("id", "group").distinct(),
        texts,
        sketcher.width,
    )
    max_overlap = col("n_shingles") - zeroifnull(
        when(is_large_bucket & col("has_one_text"), col("private"))
    )
    members = members.join(exclusive_counts, "id", "left").withColumn(
        "reach", max_overlap
    )
    # Prune by upper bound: the best possible match shares `max_overlap` shingles and is as small as the bucket allows.
    members = members.filter(
        sketcher.is_similar(
            col("reach"), col("n_shingles") + greatest("reach", "smallest")
        )
    )

    tiles = _tiles(
        materialize_parquet(members.select("bucket", "id", "group", "reach")),
        candidates.drop("group"),
    )
    return tiles.mapInArrow(
        partial(_filter_tile_pairs, sketcher), "a long, b long"
    ).distinct()


def _count_exclusive_shingles(
    doc_groups: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """For each document in `doc_groups`, count its shingles that occur in no other group of `doc_groups`.

    The number of remaining shingles (`reach`) bounds its overlap with any document in those other groups.
    """
    schema = "shingle long, low long, high long, holders array<long>"
    postings = materialize_parquet(
        texts.join(doc_groups, "id").mapInArrow(
            partial(_aggregate_shingles, width), schema
        )
    )
    group_ranges = postings.groupBy("shingle").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    exclusive_postings = _join_summary(
        postings.filter("low = high"),
        group_ranges.filter("low = high").select("shingle"),
        "shingle",
    )
    return (
        exclusive_postings.select(explode("holders").alias("id"))
        .groupBy("id")
        .agg(count("*").alias("private"))
    )


def _aggregate_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each shingle once per batch with its min and max group, plus its document ids if the two are equal."""
    for batch in bounded_batches(batches, "text"):
        hashes, offsets = shingle_sets(batch["text"], width)
        row_indices = offsets_to_run_ids(offsets)[np.argsort(hashes)]
        shingles, counts = np.unique(hashes, return_counts=True)
        starts = lengths_to_offsets(counts)[:-1]
        groups = batch["group"].to_numpy()[row_indices]
        min_group = np.minimum.reduceat(groups, starts)
        max_group = np.maximum.reduceat(groups, starts)
        posting_lengths = counts * (min_group == max_group)
        doc_ids = to_list_array(
            batch["id"].take(row_indices[concat_ranges(starts, posting_lengths)]),
            lengths_to_offsets(posting_lengths),
        )
        yield pa.record_batch(
            {
                "shingle": shingles.view(np.int64),
                "low": min_group,
                "high": max_group,
                "holders": doc_ids,
            }
        )


def _tiles(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Partition buckets into blocks and return one row per block pair (tile) to compare, with the `members` of both.

    A bucket's largest group gets dedicated blocks, which are numbered last and never compared with each other.
    """
    group_sizes = members.groupBy("bucket", "group").count()
    n_other_blocks = ceil((F.sum("count") - F.max("count")) / _MEMBERS_PER_BLOCK)
    layouts = group_sizes.groupBy("bucket").agg(
        max_by("group", struct("count", "group")).alias("largest"),
        ceil(F.max("count") / _MEMBERS_PER_BLOCK).alias("own_blocks"),
        n_other_blocks.alias("other_blocks"),
    )
    block = when(
        col("group") == col("largest"),
        col("other_blocks") + pmod(xxhash64("id"), col("own_blocks")),
    ).otherwise(pmod(xxhash64("id"), col("other_blocks")))
    n_paired_blocks = col("other_blocks") + when(
        col("group") != col("largest"), col("own_blocks")
    ).otherwise(0)
    members = _join_summary(members, layouts.filter("other_blocks > 0"), "bucket").join(
        sketches, "id"
    )
    replicated = members.select(
        "bucket",
        struct(
            block.alias("block"),
            "id",
            "group",
            "n_shingles",
            "reach",
            "odd_sketch",
            "parity",
        ).alias("member"),
        explode(sequence(lit(0), n_paired_blocks - 1)).alias("partner"),
    )
    tile_keys = {
        "low": least("member.block", "partner"),
        "high": greatest("member.block", "partner"),
    }
    partitioned = replicated.withColumns(tile_keys).repartition(
        get_parallelism(members.sparkSession), "bucket", *tile_keys
    )
    return partitioned.groupBy("bucket", *tile_keys).agg(
        sort_array(collect_list("member")).alias("members")
    )


def _filter_tile_pairs(
    sketcher: Sketcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs by comparing members across a tile's two blocks, or within the block of a diagonal tile."""
    max_distance = sketcher.most_odd_bits
    for tiles in batches:
        members, offsets = (
            tiles["members"].flatten(),
            tiles["members"].offsets.to_numpy(),
        )
        block, ids, group, n_shingles, max_overlap = (
            members.field(index).to_numpy() for index in range(5)
        )
        tile_ids = offsets_to_run_ids(offsets)
        low = tiles["low"].to_numpy()
        high = tiles["high"].to_numpy()
        ends = offsets[1:][tile_ids]
        in_low_block = block == low[tile_ids]
        high_block_starts = offsets[:-1] + np.bincount(
            tile_ids[in_low_block], minlength=len(low)
        )
        starts = np.where(
            (low == high)[tile_ids],
            np.arange(len(members)) + 1,
            np.where(in_low_block, high_block_starts[tile_ids], ends),
        )

        pair_counts = ends - starts
        for chunk in np.split(
            np.arange(len(members)),
            np.flatnonzero(np.diff(pair_counts.cumsum() // _PAIRS_AT_ONCE)) + 1,
        ):
            a = np.repeat(chunk, pair_counts[chunk])
            b = concat_ranges(starts[chunk], pair_counts[chunk])
            is_candidate = (group[a] != group[b]) & sketcher.is_similar(
                np.minimum(max_overlap[a], max_overlap[b]),
                n_shingles[a] + n_shingles[b],
            )
            a, b = a[is_candidate], b[is_candidate]
            is_close = (
                _hamming_distances(members.field("odd_sketch"), a, b) <= max_distance
            )
            a, b = a[is_close], b[is_close]
            total_size = n_shingles[a] + n_shingles[b]
            is_candidate = sketcher.is_similar(
                (total_size - _hamming_distances(members.field("parity"), a, b)) // 2,
                total_size,
            )
            a, b = ids[a[is_candidate]], ids[b[is_candidate]]
            yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _hamming_distances(bitmaps: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    words = bitmaps.flatten().to_numpy().view(np.uint64).reshape(len(bitmaps), -1)
    return np.bitwise_count(words.take(a, axis=0) ^ words.take(b, axis=0)).sum(
        axis=1, dtype=np.int64
    )
