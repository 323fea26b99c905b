"""Test mix targets against hand-computed water-filling, and sampling thresholds against a sort by hash."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from gridclime.llm import mixing, queries
from gridclime.session import create_local_df
from tests.builders import explain_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    with_conflicting_columns,
)


def _make_docs(spark, rows):
    return create_local_df(spark, rows, "doc_id long, source string, tokens long")


def _plan_mix(docs, weights=None, **options):
    sizes = mixing.measure(docs, col("tokens"))
    if weights is None:
        return mixing.plan_mix(
            sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1)), **options
        )
    weights = create_local_df(
        docs.sparkSession, list(weights.items()), "source string, weight int"
    )
    return mixing.plan_mix(sizes, weights, **options)


def test_word_count_splits_on_ascii_whitespace(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "a\u00a0b\x0bc"]).withColumn(
        "words", mixing.word_count("text")
    )
    assert in_order(docs, "words") == [0, 0, 0, 2, 1, 1, 3, 2, 2, 450_000, 2]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weights are 5, 2, 1, 5. Z hits its cap immediately, null only after receiving Z's excess; the rest split 520.
    docs = _make_docs(
        spark, [(1, "Z", 10), (2, "a", 440), (3, "é", 400), (4, None, 150)]
    )
    targets = dict(_plan_mix(docs).select("source", "target").collect())
    assert targets == pytest.approx(
        {"Z": 30, "a": 520 * 2 / 3, "é": 520 / 3, None: 450}
    )


@pytest.mark.usefixtures("either_join_path")
def test_thresholds_select_optimal_hash_ordered_prefix_and_samples_nest_across_budgets(
    spark,
):
    rng = random.Random(0)
    docs = _make_docs(
        spark,
        [
            (n, rng.choice(["hot", "hot", "b", None]), rng.randrange(60))
            for n in range(12_000)
        ],
    )
    plan = _plan_mix(docs, budgets=(0.3, 1.0))
    copies = {}
    for budget in (0.3, 1.0):
        mixed_df = mixing.with_copies(docs, plan.filter(col("budget") == budget))
        rows = mixed_df.orderBy(
            shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4)
        ).collect()
        for source in ("hot", "b", None):
            source_rows = [row for row in rows if row.source == source]
            prefix_sums = accumulate([row.tokens for row in source_rows] * 3, initial=0)
            min_error = min(abs(total - source_rows[0].target) for total in prefix_sums)
            assert abs(
                sum(row.tokens * row.copies for row in source_rows)
                - source_rows[0].target
            ) == pytest.approx(min_error)
            assert [row.copies for row in source_rows] == sorted(
                (row.copies for row in source_rows), reverse=True
            )
        copies[budget] = [row.copies for row in rows]
    assert all(
        small <= large <= 3
        for small, large in zip(copies[0.3], copies[1.0], strict=True)
    )


def test_upsamples_edge_case_rows_unchanged_without_shuffle(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 5),
        (2, "a", None),
        (3, "empty", 0),
        (4, "other", 100),
        (5, "", 9),
    ]
    docs = with_conflicting_columns(_make_docs(spark, rows)).withColumn(
        "copies", lit("mine")
    )
    mixed_df = mixing.mix(
        docs, _plan_mix(docs, {"a": 1, "empty": 1, "absent": 9, None: 9, "": 0})
    )
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.collect()) == Counter(
        docs.filter("source = 'a'").collect() * 3
    )
    assert "Sort" not in explain_plan(
        mixed_df
    ) and "hashpartitioning" not in explain_plan(mixed_df)


def test_empty_input_returns_empty_mix(spark):
    docs = _make_docs(spark, [])
    assert mixing.mix(docs, _plan_mix(docs)).collect() == []


def test_source_mix_query_meets_each_target_within_tolerance(spark, small_dir):
    docs = queries.read_corpus_table(spark, small_dir)
    rows = queries.source_mix(spark, small_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(
        row.size == len(row.text.split()) for row in rows
    )
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)
