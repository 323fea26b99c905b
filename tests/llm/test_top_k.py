"""Test bit-sliced arithmetic against integer arithmetic, and top-k search against brute force."""

import math
import random

import duckdb
import numpy as np
import pytest

from gridclime.llm import bit_slices, queries, top_k
from gridclime.session import create_local_df
from gridclime.sources.tables import table_path
from tests.builders import INF, NAN, explain_plan
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns


def _search(spark, rows, k, **options):
    vectors_df = with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )
    vectors_df = top_k.quantise_vectors(vectors_df.repartition(3))
    return top_k.search(top_k.build_index(vectors_df), vectors_df, k, **options)


def _brute_force_top_k(rows, k):
    rows = [
        (vec_id, [math.floor(1024 * value) for value in vector])
        for vec_id, vector in rows
    ]
    matches = []
    for query_id, query in dict(rows).items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return matches


@pytest.mark.parametrize(
    ("rows", "width", "largest"),
    [(1, 1, 1), (64, 3, 2), (130, 37, 2_000), (70, 5, 2**28)],
)
def test_bit_sliced_weighted_sums_match_integer_arithmetic(rows, width, largest):
    rng = np.random.default_rng(0)
    values = rng.integers(0, largest + 1, (width, rows))
    weights = rng.integers(-largest, largest + 1, (6, width))
    weights[0] = 0
    sums, constants = bit_slices.weighted_sums(bit_slices.to_slices(values), weights)
    query_idx, row_idx = np.indices((6, rows)).reshape(2, -1)
    assert np.array_equal(
        bit_slices.values_at(sums, query_idx, row_idx) + constants[query_idx],
        (weights @ values).ravel(),
    )


def test_top_rows_separates_rows_above_cutoff_from_ties():
    values = np.array([[5, 9, 7, 7, 1, 7, 12]])
    eligible = bit_slices.to_bitmaps(values < 12)
    above_cutoff, at_cutoff = map(
        bit_slices.to_flags,
        bit_slices.top_rows(bit_slices.to_slices(values), eligible, 3),
    )
    assert (
        np.flatnonzero(above_cutoff).tolist(),
        np.flatnonzero(at_cutoff).tolist(),
    ) == ([1], [2, 3, 5])


@pytest.mark.usefixtures("no_broadcast")
def test_search_is_exact_with_multiple_query_blocks_and_duplicate_vectors(spark):
    rng = random.Random(0)
    ids = rng.sample(range(-500, 500), 300)
    rows = [
        (n, [rng.uniform(-1, 1) for _ in range(7)] if n % 3 else [0.5] * 7) for n in ids
    ]
    matches_df = _search(spark, rows, 10, queries_per_block=40)
    assert_same_rows(matches_df, _brute_force_top_k(rows, 10))
    assert not any(
        node in explain_plan(matches_df) for node in ("Cartesian", "Broadcast")
    )


def test_search_excludes_invalid_vectors_and_keeps_valid_edge_cases(spark):
    valid_rows = [
        (1, [1.0, -2.5]),
        (2, [1e6, -1e6]),
        (3, []),
        (4, [0.0, 0.0]),
        (5, [-1e-9, 1.0, 3.0]),
        (1, [1.0, -2.5]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [NAN, 1.0]),
        (9, [-INF, 1.0]),
        (None, [1.0, 1.0]),
        (10, [1e300, 0.0]),
    ]
    assert_same_rows(
        _search(spark, valid_rows + invalid_rows, 10),
        _brute_force_top_k(valid_rows, 10),
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_returns_no_matches_for_empty_or_single_row_input(spark, rows):
    assert _search(spark, rows, 10).collect() == []


def test_best_matches_query_equals_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(table_path(medium_dir, "embeddings")).create_view(
        "embeddings"
    )
    assert_matches_sql(
        queries.best_matches(spark, medium_dir), connection, queries.BEST_MATCHES_SQL
    )
