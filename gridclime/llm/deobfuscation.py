"""Deobfuscate leetspeak, letter spacing and character repetition with a noisy-channel model.

The channel model assigns a cost to each way of obfuscating a letter, producing a lattice of candidate decodings for
a token. A character language model fitted on the whole corpus scores each candidate, and the Viterbi algorithm
finds the one with the lowest combined cost. Unambiguous tokens skip the search.

Restored text is intended for scoring, not display: it is lowercased and contains only words.
"""

from __future__ import annotations

import math
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridclime.llm.frames import batched_function, bounded_slices
from gridclime.llm.words import (
    TokenizedTexts,
    code_points,
    join_runs,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from gridclime.session import register_pickle_by_value

# Symbol IDs: 0 is a word boundary, 1-26 are a to z, and 27 is any other letter. The context is the last three symbols.
_NUM_SYMBOLS = 28
_OTHER_LETTER = 27
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)
_BYTE_TO_SYMBOL = bytes.maketrans(
    f" {string.ascii_lowercase}?".encode(), bytes(range(_NUM_SYMBOLS))
)

# Maps each character to the letters it may substitute for.
_LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
_SEPARATORS = " ._-*~/"
_PUNCTUATION = (
    "".join(char for char in string.punctuation if char not in "@$") + " «»“”‘’¡¿…"
)

# Channel cost of each obfuscation type, as a negative log probability.
_SUBSTITUTION_COST = 1.5
_REPETITION_COST = 1.0
_DOUBLING_COST = 5.0
_SPACING_COST = 0.3
_INSERTION_COST = 5.0
# Penalties for treating an out-of-place symbol as literal, and for a word break between spaced-out letters.
_UNMATCHED_SYMBOL_COST = 9.0
_WORD_BREAK_COST = 1.0

_DOUBLE_LETTER_PATTERN = "|".join(
    f"{letter}{letter}" for letter in string.ascii_lowercase + "àáâäçèéêëíîïñóôöùúûüß"
)
_AMBIGUOUS_TOKEN_PATTERN = (
    rf"[0-9@$€]|[!|+*]\pL|\pL[ ._*~/-]+\pL|{_DOUBLE_LETTER_PATTERN}"
)
_NON_LETTER_PATTERN = r"[^\pL\pM]+"
# Matches a run of non-repeating letters, a repeated letter, or a run of the same non-letter character.
_TOKEN_PART_PATTERN = regex.compile(
    r"(?s)(?P<plain>(?:([\pL\pM])(?!\2))++)|(?P<repeat>([\pL\pM])\4++)|(?P<signs>(.)\6*+)"
)
_TOKEN_CACHE_SIZE = 200_000
_MAX_CACHED_TOKEN_LENGTH = 40

# The (candidate string, cost) pairs at one lattice position. A space marks a word boundary.
_LatticeStep = list[tuple[str, float]]


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram language model. `costs[context * 28 + symbol]` is -log P(symbol | previous three symbols)."""

    costs: np.ndarray
    _decoded: dict[str, str] = field(default_factory=dict, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {"costs": self.costs, "_decoded": {}}

    def restored_words(self, texts: pa.Array) -> TokenizedTexts:
        """Return the most likely deobfuscated words for each text."""
        tokens = _tokenize(texts)
        is_ambiguous = pc.and_(
            pc.match_substring_regex(tokens.distinct, _AMBIGUOUS_TOKEN_PATTERN),
            pc.match_substring_regex(tokens.distinct, r"\pL"),
        )
        decoded_tokens = [
            self._remembered(token)
            for token in tokens.distinct.filter(is_ambiguous).to_pylist()
        ]
        restored = pc.replace_with_mask(
            tokens.distinct,
            is_ambiguous,
            pa.array(decoded_tokens, tokens.distinct.type),
        )
        words = TokenizedTexts.split(
            pc.replace_substring_regex(restored, _NON_LETTER_PATTERN, " ")
        )
        words_per_token = np.diff(words.offsets)[tokens.codes]
        codes = words.codes[concat_ranges(words.offsets[tokens.codes], words_per_token)]
        return TokenizedTexts(
            words.distinct, codes, lengths_to_offsets(words_per_token)[tokens.offsets]
        )

    def decode(self, token: str) -> tuple[str, float]:
        """Return the Viterbi decoding of a lowercase token and its cost. Each state is the last three symbols."""
        costs = memoryview(self.costs)
        states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for step in [*build_lattice(token), [(" ", 0.0)]]:
            next_states = {}
            for candidate, channel_cost in step:
                symbols = candidate.encode("ascii", "replace").translate(
                    _BYTE_TO_SYMBOL
                )
                for context, (cost, path) in states.items():
                    cost += channel_cost
                    for symbol in symbols:
                        cost += costs[ngram_id := context * _NUM_SYMBOLS + symbol]
                        context = symbol and ngram_id % _NUM_CONTEXTS
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = (cost, (candidate, path))
            states = next_states

        (cost, path), backtrace = states[0], []
        while path:
            candidate, path = path
            backtrace.append(candidate)
        return " ".join("".join(reversed(backtrace)).split()), cost

    def _remembered(self, token: str) -> str:
        if (decoded := self._decoded.get(token)) is None:
            if len(self._decoded) >= _TOKEN_CACHE_SIZE:
                self._decoded.clear()
            decoded = self.decode(token)[0]
            if len(token) <= _MAX_CACHED_TOKEN_LENGTH:
                self._decoded[token] = decoded
        return decoded


def fit_character_model(docs: DataFrame, text_col: str = "text") -> CharacterModel:
    """Fit a character 4-gram model on the alphabetic words in the corpus. An empty corpus yields a uniform model.

    Each task pre-aggregates its counts. There are only 28 ** 4 possible 4-grams, bounding the shuffle and result size.
    """
    register_pickle_by_value()
    partial_counts_df = docs.select(text_col).mapInArrow(
        _count_ngrams, "gram long, count long"
    )
    totals = (
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel(_smoothed_costs(counts))


def with_deobfuscated_text(
    docs: DataFrame,
    model: CharacterModel,
    text_col: str = "text",
    output_col: str = "restored",
) -> DataFrame:
    """Add a column with the full deobfuscated text as space-separated words. Null text yields an empty string."""
    deobfuscate = batched_function(
        lambda texts: model.restored_words(texts).joined(), "string"
    )
    return docs.withColumn(output_col, deobfuscate(text_col))


def build_lattice(token: str) -> list[_LatticeStep]:
    """Return the candidate decodings and their channel costs for each part of a token."""
    body = token.strip(_PUNCTUATION)
    body_start = token.find(body)
    num_separators = sum(map(body.count, _SEPARATORS))
    is_spaced_out = num_separators >= 2 and 3 * num_separators >= len(body)

    steps: list[_LatticeStep] = []
    for match in _TOKEN_PART_PATTERN.finditer(token):
        part = match[0]
        if match["plain"]:
            steps.append([(part, 0.0)])
        elif match["repeat"]:
            collapse_cost = _DOUBLING_COST if len(part) == 2 else _REPETITION_COST
            steps.append(
                [
                    (part, 0.0),
                    *(
                        (part[:length], collapse_cost)
                        for length in range(1, min(len(part), 3))
                    ),
                ]
            )
        else:
            is_trailing = match.start() >= body_start + len(body)
            steps.append(
                _symbol_candidates(
                    part, match.start() > body_start, is_trailing, is_spaced_out
                )
            )
    return steps


def _symbol_candidates(
    run: str, is_inside: bool, is_trailing: bool, is_spaced_out: bool
) -> _LatticeStep:
    """Return candidate decodings for a run of non-letters: a word boundary, padding to drop, or one or two letters."""
    char = run[0]
    if is_trailing or (char not in _LOOKALIKES and char not in _SEPARATORS):
        return [(" ", 0.0)]
    if char in _SEPARATORS and is_inside and is_spaced_out:
        return [(" ", _WORD_BREAK_COST), ("", _SPACING_COST)]
    is_likely_substitution = (
        char in _LOOKALIKES and (is_inside or char not in _SEPARATORS) and len(run) < 3
    )
    candidates = [(" ", _UNMATCHED_SYMBOL_COST * is_likely_substitution)]
    if char in _SEPARATORS and is_inside:
        candidates.append(("", _INSERTION_COST))
    letters = _LOOKALIKES.get(char, "")
    for letter in letters:
        for length in range(1, min(len(run), 2) + 1):
            cost = (
                _SUBSTITUTION_COST
                + math.log(len(letters))
                + _DOUBLING_COST * (length < len(run))
            )
            candidates.append((letter * length, cost))
    return candidates


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase words, strip invisible characters and merge single-character runs into spaced tokens."""
    # Arrow's own normalisation leaves accented letters decomposed.
    normalised_texts = [
        unicodedata.normalize("NFKC", text or "") for text in texts.to_pylist()
    ]
    words = TokenizedTexts.split(pa.array(normalised_texts, pa.string()))
    cleaned_words = pc.utf8_lower(
        pc.replace_substring_regex(words.distinct, r"\p{Cf}", "")
    )
    is_single_char, can_end_run = (
        pc.match_substring_regex(cleaned_words, pattern).to_numpy(zero_copy_only=False)[
            words.codes
        ]
        for pattern in (r"^[\"'(]?[\pL0-9@$€!]$", r"^[\pL0-9@$€!]\pP*$")
    )
    is_token_start = np.ones(len(words.codes) + 1, bool)
    is_token_start[1:-1] = ~(is_single_char[:-1] & can_end_run[1:])
    is_token_start[words.offsets] = True

    boundaries = np.flatnonzero(is_token_start)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    is_run = lengths > 1
    runs = join_runs(
        cleaned_words.take(words.codes[concat_ranges(starts[is_run], lengths[is_run])]),
        lengths_to_offsets(lengths[is_run]),
        " ",
    )
    codes = words.codes[starts]
    codes[is_run] = len(cleaned_words) + np.arange(len(runs))
    return TokenizedTexts(
        pa.concat_arrays([cleaned_words, runs]),
        codes,
        np.searchsorted(boundaries, words.offsets),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS, np.int64)
    for texts in (texts for batch in batches for texts in bounded_slices(batch[0])):
        words = TokenizedTexts.split(texts)
        cleaned_words = pc.utf8_lower(pc.ascii_trim(words.distinct, ".,;:!?\"'()"))
        is_alpha = pc.utf8_is_alpha(cleaned_words)
        characters, offsets = code_points(cleaned_words.filter(is_alpha))
        is_ascii_letter = (characters >= ord("a")) & (characters <= ord("z"))

        # Pad each word with three leading boundary symbols and one trailing boundary symbol.
        lengths = np.diff(offsets)
        padded_offsets = lengths_to_offsets(lengths + _NGRAM_ORDER)
        symbols = np.zeros(padded_offsets[-1], np.int32)
        symbols[concat_ranges(padded_offsets[:-1] + _NGRAM_ORDER - 1, lengths)] = (
            np.where(is_ascii_letter, characters - 96, _OTHER_LETTER)
        )
        ngram_starts = concat_ranges(padded_offsets[:-1], lengths + 1)
        ngram_ids = sum(
            symbols[ngram_starts + i] * _NUM_SYMBOLS ** (_NGRAM_ORDER - 1 - i)
            for i in range(_NGRAM_ORDER)
        )
        word_counts = np.bincount(words.codes, minlength=len(cleaned_words))[
            is_alpha.to_numpy(zero_copy_only=False)
        ]
        np.add.at(
            counts,
            ngram_ids,
            word_counts[offsets_to_run_ids(lengths_to_offsets(lengths + 1))],
        )
    observed_ids = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed_ids, "count": counts[observed_ids]})


def _smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Compute Witten-Bell interpolated costs. Contexts with more distinct successors weight the lower order more."""
    probs = np.full((1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
    for order in range(1, _NGRAM_ORDER + 1):
        ngram_counts = counts.reshape(
            -1, _NUM_SYMBOLS ** (order - 1), _NUM_SYMBOLS
        ).sum(axis=0)
        num_successors = np.maximum(np.count_nonzero(ngram_counts, axis=1), 1)[:, None]
        lower_order_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
        probs = (ngram_counts + num_successors * lower_order_probs) / (
            ngram_counts.sum(axis=1, keepdims=True) + num_successors
        )
    costs = -np.log(probs).astype(np.float32).ravel()
    costs[0] = 0.0
    return costs
