"""Test near-duplicate groups against brute force, and Odd Sketch estimates against exact Jaccard similarity."""

import random

import pytest
from pyspark.sql.functions import lit

from gridclime.llm import near_duplicates, queries
from gridclime.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from gridclime.llm.odd_sketch import Sketcher
from gridclime.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_duplicate_groups,
    replace_words,
    generate_text,
    shingles,
    with_conflicting_columns,
)


def _assert_matches_brute_force(spark, texts, width=5):
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts)), Sketcher(width)
    )
    assert_same_rows(
        groups_df.drop("n_rows"),
        brute_force_duplicate_groups(dict(enumerate(texts)), width),
    )


def _make_numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    at_threshold = [_make_numbered_words(0, 104), _make_numbered_words(0, 84)]
    below_threshold = [
        _make_numbered_words(0, 104, "v"),
        _make_numbered_words(0, 83, "v"),
    ]
    chain = [
        _make_numbered_words(start, start + 100, "c") for start in range(0, 200, 8)
    ]
    short_texts = [
        "One two",
        "ONE\ttwo ",
        "one two three",
        "École",
        "école",
        "a b",
        "a b",
    ]
    _assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_TEXTS,
            EDGE_CASE_TEXTS[-1] + " more",
            *at_threshold,
            *below_threshold,
            *chain[::-1],
            *short_texts,
        ],
    )


@pytest.mark.usefixtures("either_join_path")
def test_groups_match_brute_force_with_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_MEMBERS_PER_BLOCK", 12)
    monkeypatch.setattr(near_duplicates, "_CROWDED_BUCKET", 8)
    rng = random.Random(0)
    template = generate_text(150, 1)
    boilerplate = generate_text(120, 2)
    variants = [replace_words(template, rng.randrange(7), seed) for seed in range(90)]
    variants += [
        replace_words(variant, 2, 100 + seed)
        for seed, variant in enumerate(variants[:40])
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(rng.randint(5, 60), 200 + seed % 50)}"
        for seed in range(90)
    ]
    _assert_matches_brute_force(
        spark, rng.sample(variants + boilerplate_texts + [template] * 100, 320), width=4
    )


def test_finds_duplicate_pairs_not_involving_a_bucket_centre(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_MEMBERS_PER_BLOCK", 5)
    monkeypatch.setattr(near_duplicates, "_CROWDED_BUCKET", 4)
    monkeypatch.setattr(
        near_duplicates,
        "_pairs_with_centres",
        lambda *_: create_local_df(spark, [], "a long, b long"),
    )
    _assert_matches_brute_force(
        spark,
        [
            replace_words(generate_text(120, seed % 3), seed % 5, seed)
            for seed in range(75)
        ],
    )


def test_candidate_pair_count_is_bounded_for_large_duplicate_group(spark, monkeypatch):
    original_confirmed = near_duplicates._confirmed
    pair_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_confirmed",
        lambda *args: pair_counts.append(args[0].count()) or original_confirmed(*args),
    )
    template = generate_text(200, 3)
    texts = [
        replace_words(template, 1 if seed % 2 else 8, seed) for seed in range(3_000)
    ]
    assert (
        near_duplicate_groups(documents(spark, texts))
        .filter("component_id = 1")
        .count()
        >= 1_500
    )
    assert sum(pair_counts) < 4 * len(texts)


def test_skips_pairwise_comparison_of_templated_texts_just_below_threshold(
    spark, monkeypatch
):
    original_tiles = near_duplicates._tiles
    member_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: member_counts.append(args[0].count()) or original_tiles(*args),
    )
    texts = [
        f"{generate_text(200, 10)} {_make_numbered_words(0, 26, f'form{number}x')}"
        for number in range(2_000)
    ]
    assert near_duplicate_groups(documents(spark, texts)).filter("NOT kept").isEmpty()
    assert (
        member_counts[0] < len(texts) / 100
    ), "only members of small buckets that arise by chance"


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = generate_text(100, 4)
    other_text = generate_text(100, 5)
    rows = [
        (3, text),
        (3, text),
        (7, text + " end"),
        (1, other_text),
        (None, other_text),
    ]
    rows += [(5, None), (6, None), (8, "b"), (8, "a")]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (3, text),
        (1, other_text),
        (None, other_text),
        (5, None),
        (6, None),
        (8, "a"),
    ]
    assert_same_rows(
        deduplicated_df,
        [(*row, *["mine"] * (len(docs.columns) - 2)) for row in expected],
    )


def test_skewed_buckets_handle_duplicate_rows_and_multiple_texts_per_id(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_CROWDED_BUCKET", 1)
    monkeypatch.setattr(
        near_duplicates,
        "_pairs_with_centres",
        lambda *_: create_local_df(spark, [], "a long, b long"),
    )
    text = generate_text(100, 8)
    rows = [
        (1, text),
        *[(2, replace_words(text, 1, 1))] * 9,
        (3, replace_words(text, 1, 2)),
        (3, generate_text(100, 9)),
    ]
    groups_df = near_duplicate_groups(
        create_local_df(spark, rows, "doc_id long, text string")
    )
    assert_same_rows(
        groups_df.select("doc_id", "component_id", "n_rows"),
        [(1, 1, 1), (2, 1, 9), (3, 1, 2)],
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_odd_sketch_estimates_high_similarity_within_tolerance(spark):
    sketcher = Sketcher()
    text = generate_text(1_000, 6)
    other_texts = [
        replace_words(text, num_edits, num_edits) for num_edits in range(25)
    ] + [generate_text(1_000, 7)]
    doc_sketch, reference_sketch = (
        sketcher.sketch(column)["odd_sketch"] for column in ("text", lit(text))
    )
    sketches_df = documents(spark, other_texts).select(
        "doc_id", doc_sketch.alias("a"), reference_sketch.alias("b")
    )
    estimates = dict(
        sketches_df.select("doc_id", sketcher.similarity("a", "b")).collect()
    )
    for doc_id, other_text in enumerate(other_texts[:-1]):
        a, b = shingles(text, 5), shingles(other_text, 5)
        assert estimates[doc_id] == pytest.approx(len(a & b) / len(a | b), abs=0.06)
    assert estimates[0] == 1 and estimates[25] < 0.3


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="bands"):
        Sketcher(percent=10)


def test_near_duplicates_query_matches_brute_force(spark, small_dir):
    texts = dict(
        queries.read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    )
    assert_same_rows(
        queries.near_duplicates(spark, small_dir),
        brute_force_duplicate_groups(texts, 4),
    )
