"""Test forward-backward against brute force, and language identification on synthetic and held-out text."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count

from gridclime.llm import queries
from gridclime.llm.crf import forward_backward
from gridclime.llm.language import fit_languages, with_language, with_word_languages
from tests.llm.corpus import (
    check_edge_case_output,
    documents,
    in_order,
    make_edge_case_documents,
    generate_text,
)

# Two synthetic languages that share the word "la".
NORTH = "kr sk jor vik ul la la".split()
SOUTH = "ma ción ella do ñi la la".split()


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(80, seed, SOUTH if seed % 2 else NORTH) for seed in range(60)
    ] + [None, "123", "unlabelled"]
    return fit_languages(
        documents(
            spark, texts, lang=["north", "south"] * 30 + ["north", "digits", None]
        )
    )


def test_marginals_and_expected_transitions_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 4, 4, 5, 10, 14])
    emissions = rng.normal(size=(14, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((14, 3))
    expected_transitions = np.zeros((3, 3))
    for start, end in itertools.pairwise(offsets):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)), int)
        positions = np.arange(start, end)
        weights = np.exp(
            [
                emissions[positions, path].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[positions, path] += probability
            np.add.at(expected_transitions, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, offsets, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        expected_transitions
    )


def test_detects_code_switching_and_labels_shared_words_from_context(spark, model):
    text = "krvik skjor la ulkr jorvik mación ellado la ñima doción"
    (words,) = in_order(with_word_languages(documents(spark, [text]), model), "words")
    assert [word["word"] for word in words] == text.split()
    assert [word["language"] for word in words] == ["north"] * 5 + ["south"] * 5
    assert (
        model.languages == ["north", "south"]
        and model.transitions[0, 0] > model.transitions[0, 1]
    )


def test_dominant_language_is_based_on_full_text(spark, model):
    text = f"{generate_text(1_000, 100, NORTH)}\n{generate_text(3_000, 101, SOUTH).upper()}"
    (row,) = with_language(documents(spark, [text]), model).collect()
    assert (row.language, row.language_share) == (
        "south",
        pytest.approx(0.75, abs=0.02),
    )


def test_marks_texts_without_letters_undetermined_and_preserves_edge_case_columns(
    spark, model
):
    actual = check_edge_case_output(
        with_language(make_edge_case_documents(spark), model),
        "language",
        "language_share",
    )
    assert [index for index, result in enumerate(actual) if result == ("und", 0)] == [
        0,
        1,
        2,
        3,
        5,
    ]
    assert all(
        language in ("north", "south", "und") and 0 <= share <= 1
        for language, share in actual
    )
    assert in_order(
        with_word_languages(documents(spark, [None, "?"]), model), "words"
    ) == [[], []]


def test_handles_empty_and_single_language_training_sets(spark):
    docs = documents(spark, ["some words"], lang=["only"])
    assert in_order(with_language(docs, fit_languages(docs.limit(0))), "language") == [
        "und"
    ]
    assert in_order(
        with_language(docs, monolingual_model := fit_languages(docs)), "language"
    ) == ["only"]
    assert with_language(docs.limit(0), monolingual_model).collect() == []


def test_language_accuracy_on_held_out_documents(spark, small_dir):
    predictions_df = queries.languages(spark, small_dir).join(
        queries.read_corpus_table(spark, small_dir), "doc_id"
    )
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    held_out_count, accuracy = (
        predictions_df.filter("held_out").agg(count("*"), avg(is_correct)).first()
    )
    assert 200 < held_out_count < 300 and accuracy > 0.98
