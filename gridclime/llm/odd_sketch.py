"""MinHash LSH bands and odd sketches of shingle sets (Mitzenmacher, Pagh and Pham, 2014).

Each MinHash sample of a set flips one bit of a bitmap. Samples shared by two sets cancel in the XOR of their
bitmaps, so the Hamming distance reflects only the samples that differ. For similar sets, this is nearly as accurate
as comparing the MinHash signatures directly and uses one sixteenth of the space.

A second bitmap stores the parity of all shingles instead of samples. The Hamming distance between two such bitmaps is
a lower bound on the sets' symmetric difference, which prunes most pairs just below the threshold with no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, greatest, lit, log

from gridclime.functions.values import as_column
from gridclime.llm.frames import batched_function
from gridclime.llm.words import (
    HASH_BASE,
    to_list_array,
    offsets_to_run_ids,
    mix_hashes,
    shingle_sets,
)

_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches of `width`-word shingle sets to find pairs with a Jaccard similarity of at least `percent`.

    For a pair exactly at the threshold, LSH banding and the sketch comparison each have a false negative rate of at
    most `miss_rate`. Both rates drop sharply as similarity increases.
    """

    width: int = 5
    percent: int = 80
    samples: int = 512
    bits: int = 1024
    bands: int = 40
    miss_rate: float = 2e-7

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100 or self.bits % 64:
            raise ValueError(
                "The width must be positive, the percentage from 1 to 100 and the bits whole words"
            )
        if self.band_rows == 0:
            raise ValueError(
                f"A similarity of {self.percent}% needs more than {self.bands} bands at this miss rate"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies `miss_rate`, which minimises false positives."""
        row_counts = range(1, self.samples // self.bands + 1)
        return sum(
            (1 - (self.percent / 100) ** rows) ** self.bands <= self.miss_rate
            for rows in row_counts
        )

    @property
    def most_odd_bits(self) -> int:
        """The maximum Hamming distance between odd sketches at which a pair remains a candidate.

        Derived from the exact distribution of the distance: samples differ independently, and each mismatch flips two bits.
        """
        set_bit_fractions = np.arange(self.bits + 1) / self.bits
        pmf = np.append(1.0, np.zeros(self.bits))
        for _ in range(self.samples):
            flipped_pmf = pmf
            for _ in range(2):
                flipped_pmf = np.roll(
                    flipped_pmf * (1 - set_bit_fractions), 1
                ) + np.roll(flipped_pmf * set_bit_fractions, -1)
            pmf = (self.percent * pmf + (100 - self.percent) * flipped_pmf) / 100
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.miss_rate))

    def sketch(self, text: Column | str) -> Column:
        """Sketch a text's shingle set as a struct of `n_shingles`, a 128-bit `digest`, `bands`, `odd_sketch` and `parity`."""
        fields = "n_shingles long, digest binary, bands array<long>, odd_sketch array<long>, parity array<long>"
        return batched_function(self.sketch_batch, f"struct<{fields}>")(text)

    def shingles(self, text: Column | str) -> Column:
        """Return the full shingle set as an array of 64-bit hashes."""
        return batched_function(self._shingle_lists, "array<long>")(text)

    def odd_bits(self, left: Column | str, right: Column | str) -> Column:
        """Return the Hamming distance between two odd sketches."""
        left, right = as_column(left), as_column(right)
        return sum(
            bit_count(left[i].bitwiseXOR(right[i])) for i in range(self.bits // 64)
        )

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity from two odd sketches. Accurate only for high similarities."""
        parity_bias = 1 - 2 * self.odd_bits(left, right) / self.bits
        return greatest(1 + self.bits / (4 * self.samples) * log(parity_bias), lit(0.0))

    def is_similar(
        self, intersection_size: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def sketch_batch(self, texts: pa.Array) -> pa.Array:
        """Compute the `sketch` struct for each text in an Arrow array."""
        hashes, offsets = shingle_sets(texts, self.width)
        sample_hashes = mix_hashes(
            self._minima(hashes, offsets)
            + np.arange(self.samples, dtype=np.uint64) * HASH_BASE
        )
        bands = (
            sample_hashes[:, : self.bands * self.band_rows]
            .reshape(len(texts), self.bands, -1)
            .sum(axis=2)
        )
        fields = {
            "n_shingles": pa.array(np.diff(offsets)),
            "digest": pa.array(
                [
                    xxhash.xxh3_128_digest(hashes[start:end])
                    for start, end in pairwise(offsets)
                ]
            ),
            "bands": to_list_array(
                bands.ravel().view(np.int64), self.bands * np.arange(len(offsets))
            ),
            "odd_sketch": _parity_bitmaps(
                sample_hashes.ravel(), self.samples * np.arange(len(offsets)), self.bits
            ),
            "parity": _parity_bitmaps(hashes, offsets, 2 * self.bits),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures. Each sample permutes the odd 32-bit integers using its own multiplier."""
        multipliers = (
            mix_hashes(np.arange(1, self.samples + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        values = (hashes.astype(np.uint32) | 1)[:, None]
        signatures = np.full((len(offsets) - 1, self.samples), 2**32 - 1, np.uint32)
        scratch = np.empty((_SHINGLE_BATCH_SIZE, self.samples), np.uint32)
        for signature, (start, end) in zip(
            signatures, pairwise(offsets.tolist()), strict=True
        ):
            for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
                batch = values[
                    batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end)
                ]
                np.minimum(
                    signature,
                    np.multiply(batch, multipliers, out=scratch[: len(batch)]).min(
                        axis=0
                    ),
                    out=signature,
                )
        return signatures.astype(np.uint64)

    def _shingle_lists(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(texts, self.width)
        return to_list_array(hashes.view(np.int64), offsets)


def _parity_bitmaps(hashes: np.ndarray, offsets: np.ndarray, n_bits: int) -> pa.Array:
    """Build one parity bitmap per run of hashes, where each hash flips one bit."""
    n_words = n_bits // 64
    bit_positions = (hashes % np.uint64(n_bits)).view(np.int64)
    bitmaps = np.zeros((len(offsets) - 1) * n_words, np.int64)
    np.bitwise_xor.at(
        bitmaps,
        offsets_to_run_ids(offsets) * n_words + (bit_positions >> 6),
        1 << (bit_positions & 63),
    )
    return to_list_array(bitmaps, n_words * np.arange(len(offsets)))
