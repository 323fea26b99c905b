"""Compression-based quality scoring: good text compresses better with a dictionary trained on good text than on bad.

Zstandard dictionaries are trained for each label on two views: the raw text and its shape, which maps all letters
of the same case to one symbol. The shape captures layout regardless of language. Text is compressed in short windows
so that savings come from the dictionary rather than from earlier content in the same text. A logistic regression,
fitted on examples held out from dictionary training, converts per-byte size differences to log odds. Each of three
folds trains its own dictionaries, and their log odds are averaged to reduce the variance due to dictionary contents.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from gridclime.llm.frames import batched_function
from gridclime.llm.sampling import sample_labelled_texts
from gridclime.llm.words import lengths_to_offsets, run_sums

_WINDOW_BYTES = 256
_DICTIONARY_BYTES = 16 << 10
_COMPRESSION_LEVEL = 3
_FRAME_HEADER_BYTES = 9
_NUM_FEATURES = 5
_NUM_FOLDS = 3

# Byte translation tables for the raw and shape views. Non-ASCII bytes are treated as lowercase letters.
_VIEWS = (
    None,
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
)


class _Windows(NamedTuple):
    """Evenly split text windows per view, with each text's window offset and byte length (at least 1)."""

    views: list[list[bytes]]
    offsets: np.ndarray
    lengths: np.ndarray


class Fold(NamedTuple):
    """A (good, bad) dictionary pair per view, and calibration coefficients: feature weights, then the intercept."""

    dictionaries: list[tuple[bytes, bytes]]
    calibration: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its dictionaries (up to about 200 KB) are serialised with the tasks."""

    folds: list[Fold]

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good quality."""
        windows = _split_into_windows(encoded := _encode_texts(texts))
        log_odds = [
            _extract_features(windows, dictionaries) @ coef[:-1] + coef[-1]
            for dictionaries, coef in self.folds
        ]
        return pa.array(
            np.where(
                [bool(text.strip()) for text in encoded],
                _sigmoid(np.mean(log_odds, axis=0)),
                0.0,
            )
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a model to `labels` (1 good, 0 bad, null unknown), using at most `max_rows` texts and `max_bytes` in total.

    If only one class is present, all scores are biased towards it. With no examples, every non-blank text scores 0.5.
    """
    sample = sample_labelled_texts(
        docs, labels, label_col, max_rows, max_bytes, id_col, text_col
    )
    texts = np.array(_encode_texts(sample.texts), object)
    is_good = sample.labels == 1

    def fit_fold(fold_index: int) -> Fold:
        good_idx, bad_idx = (
            np.flatnonzero(label_mask)[fold_index::_NUM_FOLDS]
            for label_mask in (is_good, ~is_good)
        )
        dictionaries = list(
            map(
                _train_dictionaries,
                _split_into_windows(texts[good_idx]).views,
                _split_into_windows(texts[bad_idx]).views,
            )
        )
        holdout_idx = np.setdiff1d(np.arange(len(texts)), [*good_idx, *bad_idx])
        features = _extract_features(
            _split_into_windows(texts[holdout_idx]), dictionaries
        )
        return Fold(
            dictionaries,
            _fit_logistic(features, is_good[holdout_idx], sample.weights[holdout_idx]),
        )

    return QualityModel([fit_fold(fold_index) for fold_index in range(_NUM_FOLDS)])


def with_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", name: str = "quality"
) -> DataFrame:
    """Add the probability that each text is good quality, scored without truncation. No shuffle is required.

    Null, empty or blank text scores 0. All rows, including duplicates, and all columns are preserved, except that
    an existing `name` column is replaced.
    """
    return docs.withColumn(name, batched_function(model.scores, "double")(text_col))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return rows scoring at least `threshold` unchanged, including duplicates. Empty input yields no rows."""
    return docs.filter(batched_function(model.scores, "double")(text_col) >= threshold)


def _encode_texts(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def _split_into_windows(texts: list[bytes]) -> _Windows:
    window_counts = [max(-(-len(text) // _WINDOW_BYTES), 1) for text in texts]
    windows = [
        text[start:end]
        for text, count in zip(texts, window_counts, strict=True)
        for start, end in pairwise(
            len(text) * index // count for index in range(count + 1)
        )
    ]
    views = [[window.translate(view) for window in windows] for view in _VIEWS]
    return _Windows(
        views,
        lengths_to_offsets(window_counts),
        np.maximum([len(text) for text in texts], 1),
    )


def _train_dictionaries(good: list[bytes], bad: list[bytes]) -> tuple[bytes, bytes]:
    """Train both dictionaries on equal numbers of windows; otherwise the one with more data always compresses better."""
    rng = np.random.default_rng(0)
    sample_size = min(len(good), len(bad))
    samples = [
        [windows[index] for index in rng.permutation(len(windows))[:sample_size]]
        for windows in (good, bad)
    ]
    return _train_dictionary(samples[0]), _train_dictionary(samples[1])


def _train_dictionary(windows: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, or use the raw text if it already fits within the dictionary size."""
    if sum(map(len, windows)) <= _DICTIONARY_BYTES:
        return b"".join(windows)
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, windows, k=64, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _extract_features(
    windows: _Windows, dictionaries: list[tuple[bytes, bytes]]
) -> np.ndarray:
    """Compute the good dictionary's savings over the bad one and its compressed size, per view and input byte.

    The compressed size and the first feature, which flags texts shorter than a window, help calibrate the savings.
    """
    features = [np.sqrt(np.diff(windows.offsets) / windows.lengths)]
    for view, pair in zip(windows.views, dictionaries, strict=True):
        good_sizes, bad_sizes = (
            run_sums(_compressed_sizes(view, dictionary), windows.offsets)
            for dictionary in pair
        )
        features += [
            (bad_sizes - good_sizes) / windows.lengths,
            good_sizes / windows.lengths,
        ]
    return np.column_stack(features)


def _compressed_sizes(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    ).compress
    return (
        np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))
        - _FRAME_HEADER_BYTES
    )


def _fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float = 0.05,
) -> np.ndarray:
    """Fit a logistic regression with Newton's method on standardised features.

    L2 regularisation keeps the coefficients finite when the classes are separable.
    """
    coefficients = np.zeros(_NUM_FEATURES + 1)
    if len(features) == 0:
        return coefficients
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    for _ in range(60):
        predicted = _sigmoid(design @ coefficients)
        gradient = (
            design.T @ (weights * (predicted - targets)) + l2_penalty * coefficients
        )
        hessian = (
            design.T * (weights * predicted * (1 - predicted))
        ) @ design + l2_penalty * np.eye(_NUM_FEATURES + 1)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1.0)
    slopes = coefficients[:-1] / scale
    return np.append(slopes, coefficients[-1] - slopes @ mean)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
