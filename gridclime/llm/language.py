"""Word- and document-level language identification with a linear-chain conditional random field (CRF).

Each line is a sequence of words. A word's features are its prefixes, suffixes, inner character n-grams and its
entry in a hashed lexicon. Learned transitions let high-confidence words disambiguate their neighbours while still
detecting a clause in another language. Only document-level labels are required: training concatenates document
segments into synthetic code-switched sequences, from which the model learns language switches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridclime.llm.crf import forward_backward
from gridclime.llm.frames import SLICE_SIZE, batched_function, with_struct_fields
from gridclime.llm.sampling import sample_labelled_texts
from gridclime.llm.words import (
    HASH_BASE,
    TokenizedTexts,
    to_list_array,
    code_points,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_sums,
    string_hashes,
)

UNDETERMINED = "und"

_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 4

# Training uses AdaGrad on mini-batches of chains, each built by concatenating a few segments of consecutive words.
_NUM_BATCHES = 150
_CHAINS_PER_BATCH = 96
_SEGMENTS_PER_CHAIN = 3
_MAX_SEGMENT_LENGTH = 20
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """CRF log potentials, indexed as `weights[hashed feature, language]` and `transitions[language, next language]`."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    @property
    def slice_size(self) -> int:
        """Slice size for inference, scaled down because memory per word grows with the number of languages."""
        return 4 * SLICE_SIZE // max(len(self.languages), 4)

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's dominant language and the expected fraction of its words in that language."""
        words, marginals = self._marginals(texts)
        word_counts = np.diff(words.offsets)
        shares = (
            run_sums(marginals.astype(float), words.offsets)
            / np.maximum(word_counts, 1)[:, None]
        )
        predictions = np.where(
            word_counts > 0,
            np.array(self.languages)[shares.argmax(axis=1)],
            UNDETERMINED,
        )
        top_shares = np.where(
            predictions == UNDETERMINED, 0.0, np.minimum(shares.max(axis=1), 1.0)
        )
        return pa.StructArray.from_arrays(
            [pa.array(predictions), pa.array(top_shares)],
            ["language", "language_share"],
        )

    def label_words(self, texts: pa.Array) -> pa.Array:
        """Return each text's words with their most likely language and its probability."""
        words, marginals = self._marginals(texts)
        columns = {
            "word": words.distinct.take(words.codes).cast(pa.string()),
            "language": pa.array(self.languages).take(marginals.argmax(axis=1)),
            "probability": pa.array(
                np.minimum(marginals.max(axis=1), 1.0), pa.float32()
            ),
        }
        return to_list_array(
            pa.StructArray.from_arrays(list(columns.values()), list(columns)),
            words.offsets,
        )

    def _marginals(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        lines, text_offsets = _tokenize_lines(texts)
        emissions = _compute_emissions(self.weights, *_extract_features(lines.distinct))
        marginals, _ = forward_backward(
            emissions.take(lines.codes, axis=0), lines.offsets, self.transitions
        )
        return (
            TokenizedTexts(lines.distinct, lines.codes, lines.offsets[text_offsets]),
            marginals,
        )


def fit_languages(
    docs: DataFrame,
    label_col: str = "lang",
    max_rows: int = 4_000,
    max_bytes: int = 12 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Train a model on rows with a non-null label, sampling at most `max_rows` texts and `max_bytes` in total.

    If there are no labelled words, the model classifies every text as undetermined.
    """
    sample = sample_labelled_texts(
        docs, docs, label_col, max_rows, max_bytes, id_col, text_col
    )
    lines, text_offsets = _tokenize_lines(sample.texts)
    texts = TokenizedTexts(lines.distinct, lines.codes, lines.offsets[text_offsets])
    languages = sorted(set(sample.labels[np.diff(texts.offsets) > 0].tolist()))
    n_languages = max(len(languages), 1)
    model = LanguageModel(
        languages or [UNDETERMINED],
        np.zeros((1 << _FEATURE_BITS, n_languages), np.float32),
        np.zeros((n_languages, n_languages)),
    )
    if n_languages > 1:
        _train(model, texts, np.searchsorted(languages, sample.labels))
    return model


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the dominant `language` of each full text and its `language_share` of words. Ties go to the first language.

    Null texts and texts without letters get `und` with a share of 0. Preserves all rows, including duplicates, and
    all other columns. Empty input yields empty output. Does not shuffle.
    """
    identify_udf = batched_function(
        model.identify,
        "struct<language string, language_share double>",
        model.slice_size,
    )
    return with_struct_fields(
        docs, identify_udf(text_col), "language", "language_share"
    )


def with_word_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    output_col: str = "words",
) -> DataFrame:
    """Add an array of `(word, language, probability)` structs. Words are lowercased and stripped of non-letters."""
    return_type = "array<struct<word string, language string, probability float>>"
    return docs.withColumn(
        output_col,
        batched_function(model.label_words, return_type, model.slice_size)(text_col),
    )


def _tokenize_lines(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized lines and the offset of each text's first line."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    words = TokenizedTexts.split(lines.flatten())
    letters = pc.replace_substring_regex(words.distinct, r"^\PL+|[^\pL\pM]+", "")
    normalized = pc.utf8_lower(letters).dictionary_encode()
    words = TokenizedTexts(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.offsets
    )
    return words.without_empty(), lines.offsets.to_numpy()


def _extract_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed feature indices, one row per n-gram length, and each word's column offset. Index 0 is padding.

    Each word is wrapped in boundary markers, so n-grams that include a marker are its prefixes and suffixes. The
    whole-word (lexicon) feature replaces the unigram of the leading marker.
    """
    characters, offsets = code_points(words)
    padded_offsets = lengths_to_offsets(np.diff(offsets) + 2)
    padded_chars = np.ones(padded_offsets[-1] + _MAX_NGRAM_LENGTH, np.uint64)
    padded_chars[concat_ranges(padded_offsets[:-1] + 1, np.diff(offsets))] = characters
    remaining_chars = np.repeat(
        padded_offsets[1:], np.diff(padded_offsets)
    ) - np.arange(padded_offsets[-1])

    features = np.empty((_MAX_NGRAM_LENGTH, padded_offsets[-1]), np.int64)
    ngram_hashes = 0
    shift = np.uint64(64 - _FEATURE_BITS)
    for i in range(_MAX_NGRAM_LENGTH):
        ngram_hashes = (
            ngram_hashes + padded_chars[i : i + padded_offsets[-1]]
        ) * HASH_BASE
        features[i] = (ngram_hashes >> shift) * (remaining_chars > i)
    features[0, padded_offsets[:-1]] = string_hashes(words) >> shift
    return features, padded_offsets


def _compute_emissions(
    weights: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return run_sums(sum(weights.take(row, axis=0) for row in features), offsets)


def _train(model: LanguageModel, texts: TokenizedTexts, labels: np.ndarray) -> None:
    """Maximise the conditional likelihood of synthetic chains. The gradient is observed minus expected counts."""
    rng = np.random.default_rng(0)
    n_languages = len(model.languages)
    word_counts = np.diff(texts.offsets)
    nonempty_indices = np.flatnonzero(word_counts)
    sampling_probs = 1 / (
        np.bincount(labels[nonempty_indices])[labels[nonempty_indices]] * n_languages
    )
    squared_grad_sums = [
        np.full_like(parameters, 1e-2)
        for parameters in (model.weights, model.transitions)
    ]

    for _ in range(_NUM_BATCHES):
        sampled_indices = rng.choice(
            nonempty_indices, _CHAINS_PER_BATCH * _SEGMENTS_PER_CHAIN, p=sampling_probs
        )
        lengths = np.minimum(
            rng.integers(1, _MAX_SEGMENT_LENGTH + 1, len(sampled_indices)),
            word_counts[sampled_indices],
        )
        starts = texts.offsets[sampled_indices] + rng.integers(
            0, word_counts[sampled_indices] - lengths + 1
        )
        targets = np.repeat(labels[sampled_indices], lengths)
        chain_offsets = lengths_to_offsets(lengths)[::_SEGMENTS_PER_CHAIN]
        features, offsets = _extract_features(
            texts.distinct.take(texts.codes[concat_ranges(starts, lengths)])
        )

        marginals, expected_counts = forward_backward(
            _compute_emissions(model.weights, features, offsets),
            chain_offsets,
            model.transitions,
        )
        errors = (np.eye(n_languages)[targets] - marginals)[
            np.tile(offsets_to_run_ids(offsets), _MAX_NGRAM_LENGTH)
        ]
        active_features, inverse = np.unique(features.ravel(), return_inverse=True)
        gradient = (
            np.column_stack([np.bincount(inverse, column) for column in errors.T])
            * (active_features > 0)[:, None]
        )
        squared_grad_sums[0][active_features] += gradient**2
        model.weights[active_features] += (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[0][active_features])
        )

        transition_ids = np.delete(
            targets[:-1] * n_languages + targets[1:], chain_offsets[1:-1] - 1
        )
        gradient = (
            np.bincount(transition_ids, minlength=n_languages**2).reshape(
                n_languages, n_languages
            )
            - expected_counts
        )
        squared_grad_sums[1] += gradient**2
        model.transitions[:] += (
            5 * _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[1])
        )
