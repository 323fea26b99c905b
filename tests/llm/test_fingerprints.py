"""Test bottom-k sketch estimates against exact metrics computed from shingle sets."""

import pytest
from pyspark.sql.functions import array

from gridclime.llm import fingerprints
from gridclime.llm.fingerprints import (
    estimate_containment,
    estimate_cardinality,
    fingerprint,
    merge_fingerprints_by_key,
    estimate_jaccard,
)
from gridclime.session import create_local_df
from tests.builders import explain_plan
from tests.llm.corpus import (
    check_edge_case_output,
    documents,
    replace_words,
    in_order,
    make_edge_case_documents,
    generate_text,
    shingles,
    with_conflicting_columns,
)


def _estimate_metrics(spark, pairs, k=fingerprints.SKETCH_SIZE):
    docs = documents(
        spark, [first for first, _ in pairs], other=[second for _, second in pairs]
    )
    sketches_df = docs.select(
        "doc_id", fingerprint("text", k).alias("a"), fingerprint("other", k).alias("b")
    )
    metrics = array(
        estimate_jaccard("a", "b", k),
        estimate_containment("a", "b", k),
        estimate_cardinality("a", k),
    )
    return in_order(sketches_df.withColumn("found", metrics), "found")


def _compute_exact_metrics(first, second):
    a, b = shingles(first, 5), shingles(second, 5)
    return [len(a & b) / len(a | b), len(a & b) / len(a), len(a)]


def test_estimates_are_exact_for_small_sets(spark):
    text = generate_text(50, 0)
    pairs = [
        (text, replace_words(text, 3, 1)),
        (text[:100], text),
        (f"{text} {text}", text.upper()),
        ("a b", "a b c"),
    ]
    assert _estimate_metrics(spark, pairs) == [
        pytest.approx(_compute_exact_metrics(*pair)) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    text = generate_text(20_000, 2)
    pairs = [
        (text, replace_words(text, 1_000, 3)),
        (text[: len(text) // 3], text),
        (text, generate_text(20_000, 4)),
    ]
    for estimates, pair in zip(
        _estimate_metrics(spark, pairs, k=1_024), pairs, strict=True
    ):
        assert estimates == pytest.approx(
            _compute_exact_metrics(*pair), abs=0.05, rel=0.1
        )


def test_estimates_handle_empty_and_null_fingerprints(spark):
    assert _estimate_metrics(spark, [(None, ""), ("", "word"), ("word", None)]) == [
        [1, 1, 0],
        [0, 1, 0],
        [0, 0, 1],
    ]
    df = create_local_df(
        spark, [(None, [1, 2]), ([9], [1, 2])], "a array<long>, b array<long>"
    )
    assert df.select(
        estimate_jaccard("a", "b", 2), estimate_containment("a", "b", 2)
    ).collect() == [(0, 1), (0, None)]


def test_merging_overlapping_chunks_matches_full_text_fingerprint(spark):
    words = generate_text(5_000, 5).split()
    chunks = [" ".join(words[start : start + 104]) for start in range(0, 5_000, 100)]
    docs = documents(
        spark, [*chunks, chunks[0], "alone", None], book=["big"] * 51 + [None, "empty"]
    )
    merged_df = merge_fingerprints_by_key(
        with_conflicting_columns(docs).withColumn("fingerprint", fingerprint("text")),
        ["book"],
    )
    full_text_df = documents(spark, [" ".join(words), "alone", ""]).withColumn(
        "fingerprint", fingerprint("text")
    )
    assert dict(merged_df.collect()) == dict(
        zip(["big", None, "empty"], in_order(full_text_df, "fingerprint"), strict=True)
    )
    assert "WindowGroupLimit" in explain_plan(merged_df)


def test_fingerprints_match_for_equal_texts_and_preserve_edge_case_columns(spark):
    docs = make_edge_case_documents(spark).withColumn(
        "print", fingerprints.format_fingerprint(fingerprint("text"))
    )
    actual = check_edge_case_output(docs, "print")
    assert (
        actual[:3] == ["", "", ""]
        and actual[7] == actual[8]
        and len(set(actual)) == len(actual) - 3
    )
    assert len(actual[-1].split(".")) == fingerprints.SKETCH_SIZE
    assert docs.limit(0).collect() == []
