"""Words, characters and shingle hashes of a batch of texts, as flat arrays with offsets."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd 64-bit multiplier for polynomial hashes, and the two multipliers of the SplitMix64 finaliser.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    Most words repeat, so processing `distinct` is much cheaper than processing every occurrence.
    Text `i` consists of the words `distinct[codes[offsets[i]:offsets[i + 1]]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. Null texts produce no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        return cls.encode(
            word_lists.flatten(), word_lists.offsets.to_numpy()
        ).without_empty()

    @classmethod
    def encode(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        """Dictionary-encode a flat array of words, with `offsets` marking the text boundaries."""
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets.astype(np.int64)
        )

    def without_empty(self) -> TokenizedTexts:
        """Return a copy with empty words removed."""
        is_non_empty = (pc.binary_length(self.distinct).to_numpy() > 0)[self.codes]
        return TokenizedTexts(
            self.distinct,
            self.codes[is_non_empty],
            lengths_to_offsets(is_non_empty)[self.offsets],
        )

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return join_runs(self.distinct.take(self.codes), self.offsets, " ")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_non_empty = np.diff(offsets) > 0
    sums[is_non_empty] = np.add.reduceat(values, offsets[:-1][is_non_empty])
    return sums


def to_list_array(
    values: pa.Array | np.ndarray, offsets: np.ndarray, is_null: pa.Array | None = None
) -> pa.Array:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=is_null)


def join_runs(strings: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    """Join the strings in each run with `separator`."""
    return pc.binary_join(
        to_list_array(strings, offsets), pa.scalar(separator, strings.type)
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of code points and the offsets of each string. Strings must be non-null."""
    concatenated = join_runs(strings, np.array([0, len(strings)]), "")[0].as_py()
    return np.frombuffer(
        concatenated.encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(pc.utf8_length(strings).to_numpy())


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Strings must be non-null."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return hashes ^ (hashes >> np.uint64(31))


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and the offsets of each text.

    ASCII letters are lowercased. A text with fewer than `shingle_size` words has one shingle, or none if it has no
    words.
    """
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = string_hashes(
        words.distinct
    )[words.codes]

    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * HASH_BASE
            + padded_hashes[position : position + padded_offsets[-1]]
        )
    shingle_counts = np.where(
        word_counts > 0, np.diff(padded_offsets) - shingle_size + 1, 0
    )
    hashes = mix_hashes(
        rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    )
    offsets = lengths_to_offsets(shingle_counts)

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
