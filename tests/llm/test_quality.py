"""Test the compression-based quality classifier on synthetic low-quality text and held-out documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from gridclime.llm import queries
from gridclime.llm.quality import fit_quality, filter_by_quality, with_quality
from tests.llm.corpus import (
    check_edge_case_output,
    documents,
    in_order,
    make_edge_case_documents,
    generate_text,
)


def _make_text(seed: int) -> str:
    """Generate text, corrupting it for odd seeds with menu separators, all-caps exclamations or repeated words."""
    text = generate_text(20 + seed % 200, seed)
    if seed % 2 == 0:
        return text
    repetitive_text = " ".join(word for word in text.split() for _ in range(4))
    return (
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        repetitive_text,
    )[seed % 3]


def _make_labels(docs):
    return docs.select("doc_id", (1 - col("doc_id") % 2).alias("quality"))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [_make_text(seed) for seed in range(600)])
    return fit_quality(docs, _make_labels(docs))


def test_filter_keeps_only_high_quality_unseen_texts(spark, model):
    texts = [_make_text(seed) for seed in range(1_000, 1_200)]
    assert (
        in_order(filter_by_quality(documents(spark, texts), model), "text")
        == texts[::2]
    )


def test_quality_score_is_based_on_full_text(spark, model):
    texts = [
        generate_text(300, 1) + " " + generate_text(20_000, 2).replace(" ", " | "),
        generate_text(20_000, 3),
    ]
    scores = in_order(with_quality(documents(spark, texts), model), "quality")
    assert scores[0] < 0.2 and scores[1] > 0.8


def test_scores_blank_texts_zero_and_preserves_edge_case_columns(spark, model):
    scores = check_edge_case_output(
        with_quality(make_edge_case_documents(spark), model), "quality"
    )
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[7] == pytest.approx(scores[8]) and scores[-1] > 0.5


def test_fit_handles_single_class_and_empty_training_sets(spark):
    docs = documents(spark, [_make_text(0), _make_text(1), _make_text(2), None])
    positive_only_model = fit_quality(docs, _make_labels(docs).filter("quality = 1"))
    empty_model = fit_quality(docs.limit(0), _make_labels(docs))
    assert min(in_order(with_quality(docs, positive_only_model), "quality")[:3]) > 0.5
    assert in_order(with_quality(docs, empty_model), "quality") == [0.5, 0.5, 0.5, 0]
    assert filter_by_quality(docs.limit(0), empty_model).collect() == []


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    rows = (
        queries.quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    confusion_matrix = Counter((row.quality, row.predicted) for row in rows)
    assert (
        confusion_matrix[1, 1] > 99 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 15 * confusion_matrix[0, 1]
    )
    assert sum(row.score for row in rows) == pytest.approx(
        sum(row.quality for row in rows), rel=0.01
    )
