"""Toxicity scoring for deobfuscated text.

Text is first normalised by `gridclime.llm.deobfuscation`. The resulting words and their stems are independent
features in a noisy-OR model: one insult makes a text toxic regardless of its length, and a long non-toxic text
does not accumulate a score. The features and their probabilities are learned from document labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridclime.llm.deobfuscation import CharacterModel, fit_character_model
from gridclime.llm.frames import batched_function, bounded_slices
from gridclime.llm.sampling import sample_labelled_texts
from gridclime.llm.words import TokenizedTexts, offsets_to_run_ids, concat_ranges

_STEM_LENGTHS = (4, 5, 6, 7)

# A form may only be predictive when repeated, so each of its first few occurrences is a separate feature.
_MAX_COUNTED_OCCURRENCES = 3

# Minimum log-likelihood ratio, in nats, to select a feature. Few of 100,000 forms reach it by chance.
_MIN_LIKELIHOOD_RATIO_SCORE = 10.0
_MIN_DOC_FREQUENCY = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier over `forms`, which are words or stems ending in `*`.

    `strengths[f, n]` is the probability that occurrence `n` of form `f` is toxic. `leak` is the probability that a
    text containing none of the forms is toxic.
    """

    characters: CharacterModel
    forms: list[str]
    strengths: np.ndarray
    leak: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        text_ids, feature_ids = _extract_features(
            self.characters.restored_words(texts), pa.array(self.forms, pa.string())
        )
        return pa.array(
            _noisy_or(
                text_ids, self.strengths.ravel()[feature_ids], self.leak, len(texts)
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the character model on all `docs` and the classifier on `labels` (1 toxic, 0 non-toxic, null unknown).

    The training sample is limited to `max_rows` texts and `max_bytes` in total. With no labelled examples, every
    text scores 0.5.
    """
    character_model = fit_character_model(docs, text_col)
    sample = sample_labelled_texts(
        docs, labels, label_col, max_rows, max_bytes, id_col, text_col
    ).without_near_copies()
    is_toxic = sample.labels == 1
    forms = _find_frequent_forms(
        character_model, sample.texts.filter(pa.array(is_toxic, pa.bool_()))
    )

    text_ids = [np.zeros(0, np.int32)]
    feature_ids = [np.zeros(0, np.int32)]
    offset = 0
    for texts in bounded_slices(sample.texts):
        batch_text_ids, batch_feature_ids = _extract_features(
            character_model.restored_words(texts), forms
        )
        text_ids.append(batch_text_ids + offset)
        feature_ids.append(batch_feature_ids)
        offset += len(texts)
    text_ids = np.concatenate(text_ids)
    feature_ids = np.concatenate(feature_ids)

    is_selected = _is_predictive(
        is_toxic[text_ids],
        feature_ids,
        is_toxic,
        sample.weights,
        len(forms) * _MAX_COUNTED_OCCURRENCES,
    )
    text_ids = text_ids[is_selected[feature_ids]]
    feature_ids = feature_ids[is_selected[feature_ids]]
    strengths, leak = _fit_noisy_or(
        text_ids, feature_ids, is_toxic, sample.weights, len(is_selected)
    )
    strengths = (strengths * is_selected).reshape(-1, _MAX_COUNTED_OCCURRENCES)
    selected_form_ids = np.flatnonzero(strengths.any(axis=1))
    return ToxicityModel(
        character_model,
        forms.take(selected_form_ids).to_pylist(),
        strengths[selected_form_ids],
        leak,
    )


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    name: str = "toxicity",
) -> DataFrame:
    """Add a column with each text's toxicity probability, without truncating texts or shuffling.

    Null or empty texts get the model's leak probability. All rows, including duplicates, and all columns are
    preserved, except that an existing `name` column is replaced. Empty input produces empty output.
    """
    return docs.withColumn(name, batched_function(model.scores, "double")(text_col))


def _extract_forms(words: pa.Array) -> pa.Array:
    """Return all words followed by their stems of each length, with null where a word is too short."""
    words, lengths = words.cast(pa.string()), pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_replace_slice(words, length, 2**31 - 1, "*"),
            None,
        )
        for length in _STEM_LENGTHS
    ]
    return pa.concat_arrays([words, *stems])


def _extract_features(
    words: TokenizedTexts, forms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and feature ids. Features are numbered by form, then by occurrence."""
    form_ids = (
        pc.index_in(_extract_forms(words.distinct), forms).fill_null(-1).to_numpy()
    )
    form_ids = form_ids.reshape(1 + len(_STEM_LENGTHS), len(words.distinct))
    positions = np.flatnonzero((form_ids >= 0).any(axis=0)[words.codes])
    form_ids = form_ids[:, words.codes[positions]]
    pairs, counts = np.unique(
        ((offsets_to_run_ids(words.offsets)[positions] << 32) + form_ids)[
            form_ids >= 0
        ],
        return_counts=True,
    )
    counts = np.minimum(counts, _MAX_COUNTED_OCCURRENCES)
    feature_ids = concat_ranges(
        pairs.astype(np.int32) * _MAX_COUNTED_OCCURRENCES, counts
    )
    return np.repeat(pairs >> 32, counts).astype(np.int32), feature_ids.astype(np.int32)


def _find_frequent_forms(
    character_model: CharacterModel, toxic_texts: pa.Array
) -> pa.Array:
    batch_counts = [
        pa.table({"form": pa.array([], pa.string()), "texts": pa.array([], pa.int64())})
    ]
    for texts in bounded_slices(toxic_texts):
        words = character_model.restored_words(texts)
        forms = _extract_forms(words.distinct).drop_null().unique()
        doc_frequencies = np.bincount(
            _extract_features(words, forms)[1],
            minlength=len(forms) * _MAX_COUNTED_OCCURRENCES,
        )[::_MAX_COUNTED_OCCURRENCES]
        batch_counts.append(pa.table({"form": forms, "texts": doc_frequencies}))
    totals = (
        pa.concat_tables(batch_counts)
        .group_by("form", use_threads=False)
        .aggregate([("texts", "sum")])
    )
    return (
        totals.filter(pc.field("texts_sum") >= _MIN_DOC_FREQUENCY)["form"]
        .combine_chunks()
        .sort()
    )


def _is_predictive(
    in_toxic_text: np.ndarray,
    feature_ids: np.ndarray,
    is_toxic: np.ndarray,
    weights: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Return a mask of the features that occur mostly in toxic texts and pass a likelihood-ratio test."""
    toxic_counts, non_toxic_counts = (
        np.bincount(feature_ids[mask], minlength=num_features)
        for mask in (in_toxic_text, ~in_toxic_text)
    )
    rate = (toxic_counts + 0.01) / (toxic_counts + non_toxic_counts + 0.02)
    base_rate = (is_toxic.sum() + 0.5) / (len(is_toxic) + 1)
    log_likelihood_ratio = toxic_counts * np.log(
        rate / base_rate
    ) + non_toxic_counts * np.log((1 - rate) / (1 - base_rate))
    toxic_weight, non_toxic_weight = (
        weights[mask].max(initial=0.0) for mask in (is_toxic, ~is_toxic)
    )
    return (
        (log_likelihood_ratio >= _MIN_LIKELIHOOD_RATIO_SCORE)
        & (rate > base_rate)
        & (toxic_counts * toxic_weight > non_toxic_counts * non_toxic_weight)
    )


def _fit_noisy_or(
    text_ids: np.ndarray,
    feature_ids: np.ndarray,
    is_toxic: np.ndarray,
    weights: np.ndarray,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Fit by expectation maximisation, splitting responsibility for each toxic text among its features and the leak."""
    strengths, leak = np.full(num_features, 0.5), 0.5
    weighted_counts = np.bincount(feature_ids, weights[text_ids], num_features)
    for _ in range(30):
        posterior_scale = (
            weights
            * is_toxic
            / _noisy_or(text_ids, strengths[feature_ids], leak, len(is_toxic))
        )
        strengths = (
            strengths
            * np.bincount(feature_ids, posterior_scale[text_ids], num_features)
            + 0.25
        ) / (weighted_counts + 0.5)
        leak = (leak * posterior_scale.sum() + 0.25) / (weights.sum() + 0.5)
    return strengths, float(leak)


def _noisy_or(
    text_ids: np.ndarray, strengths: np.ndarray, leak: float, num_texts: int
) -> np.ndarray:
    return 1 - (1 - leak) * np.exp(
        np.bincount(text_ids, np.log1p(-strengths), num_texts)
    )
