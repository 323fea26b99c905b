"""Test deobfuscation against brute force, and toxicity on held-out and obfuscated text. Toxic examples are synthetic."""

import itertools
import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gridclime.llm import deobfuscation, queries
from gridclime.llm.toxicity import fit_toxicity, with_toxicity
from gridclime.session import create_local_df
from tests.llm.corpus import (
    check_edge_case_output,
    documents,
    in_order,
    make_edge_case_documents,
    generate_text,
)

INSULTS = ["idiot", "stupid", "loser", "worthless", "crétin"]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(30, n)} {INSULTS[n % 5] if n < 80 else 'friend'} {generate_text(30, -n)}"
        for n in range(400)
    ]
    labels = [(n, int(n < 80)) for n in range(400)] + [(0, None), (None, 1)]
    return fit_toxicity(
        documents(spark, texts),
        create_local_df(spark, labels, "doc_id long, toxic int"),
    )


def _text_cost(costs: np.ndarray, text: str) -> float:
    total = 0.0
    for word in text.split():
        symbols = [
            0,
            0,
            0,
            *(string.ascii_lowercase.find(letter) + 1 or 27 for letter in word),
            0,
        ]
        total += sum(
            costs.reshape((28,) * 4)[tuple(symbols[start : start + 4])]
            for start in range(len(word) + 1)
        )
    return total


def test_viterbi_finds_minimum_cost_lattice_path(model):
    rng = random.Random(0)
    costs = model.characters.costs
    for _ in range(150):
        token = "".join(rng.choices("idotté1037$!*. -", k=rng.randint(1, 7)))
        paths = itertools.product(*deobfuscation.build_lattice(token))
        min_cost = min(
            sum(cost for _, cost in path)
            + _text_cost(costs, "".join(text for text, _ in path))
            for path in paths
        )
        assert model.characters.decode(token)[1] == pytest.approx(min_cost, rel=1e-4)


def test_deobfuscates_leetspeak_spacing_and_repeated_characters(spark, model):
    cases = {
        "1d10t": "idiot",
        "5TUP!D!!": "stupid",
        "bade l o s e r, bade": "bade loser bade",
        "s.t.u.p.1.d": "stupid",
        "w0rthle$$": "worthless",
        "iiiidiooooot": "idiot",
        "st*pid": "stupid",
        "c r é t 1 n": "crétin",
        "ｌｏ\u200bser": "loser",
        "Plain words, 2024.": "plain words",
    }
    deobfuscated_df = deobfuscation.with_deobfuscated_text(
        documents(spark, list(cases)), model.characters
    )
    assert in_order(deobfuscated_df, "restored") == list(cases.values())


def test_character_model_uses_all_texts_and_normalizes_probabilities(spark):
    texts = [generate_text(40, seed) for seed in range(50)] + ["zyxw"]
    full_costs, repartitioned_costs, costs_without_last = (
        deobfuscation.fit_character_model(docs).costs
        for docs in (
            documents(spark, texts),
            documents(spark, texts).repartition(5),
            documents(spark, texts[:-1]),
        )
    )
    assert np.array_equal(full_costs, repartitioned_costs)
    assert _text_cost(full_costs, "zyxw") < _text_cost(costs_without_last, "zyxw") - 5
    assert np.exp(-full_costs.reshape(-1, 28)[1:]).sum(axis=1) == pytest.approx(
        1, rel=1e-4
    )


def test_long_text_is_toxic_only_with_trailing_obfuscated_insult(spark, model):
    long_text = generate_text(60_000, 1_000)
    scores = in_order(
        with_toxicity(documents(spark, [long_text, f"{long_text} 1 d i 0 t"]), model),
        "toxicity",
    )
    assert scores[0] < 0.1 and scores[1] > 0.9


def test_edge_case_rows_score_leak_probability_and_preserve_columns(spark, model):
    scores = check_edge_case_output(
        with_toxicity(make_edge_case_documents(spark), model), "toxicity"
    )
    assert scores == pytest.approx([model.leak] * len(scores))


def test_scores_default_to_one_half_with_empty_training_set(spark):
    empty_df = make_edge_case_documents(spark).limit(0)
    empty_model = fit_toxicity(empty_df, empty_df.withColumn("toxic", lit(1)))
    assert in_order(
        with_toxicity(documents(spark, ["1d10t", None]), empty_model), "toxicity"
    ) == [0.5, 0.5]
    assert with_toxicity(empty_df, empty_model).count() == 0


def test_held_out_predictions_are_accurate(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir)
    assert scores_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out_df = scores_df.filter("held_out").join(
        queries.read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        map(tuple, held_out_df.select("toxic", "predicted").collect())
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 100 * confusion_matrix[0, 1]
    )
