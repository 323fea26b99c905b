"""Bit-sliced index arithmetic (Rinfret, O'Neil and O'Neil, 2001).

A bit-sliced number is an array of bitmaps along its first axis, least significant bit first. The last axis packs 64
rows per word, and operations are vectorised over any intermediate axes.
"""

from __future__ import annotations

import numpy as np


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags along the last axis into 64-bit words, one bit per row."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), np.uint8)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def to_flags(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack bitmaps into boolean flags along the last axis."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def to_slices(values: np.ndarray) -> np.ndarray:
    """Convert non-negative integers to bit slices, using the bit width of the largest value."""
    bit_width = max(int(values.max(initial=0)).bit_length(), 1)
    return np.stack([to_bitmaps(values >> bit & 1) for bit in range(bit_width)])


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers using ripple carry. The sum has one more slice than the wider operand."""
    if len(left) < len(right):
        left, right = right, left
    total = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = total[-1]
    carry[...] = 0
    for bit, left_slice in enumerate(left):
        partial_sum = left_slice ^ right[bit] if bit < len(right) else left_slice
        np.bitwise_xor(partial_sum, carry, out=total[bit])
        carry &= partial_sum
        if bit < len(right):
            carry |= left_slice & right[bit]
    return total


def sum_slices(terms: np.ndarray) -> np.ndarray:
    """Sum along the second axis by pairwise reduction. The axis must be non-empty."""
    unpaired_terms = []
    while (half := terms.shape[1] // 2) > 0:
        if terms.shape[1] % 2:
            unpaired_terms.append(terms[:, -1])
        terms = add(terms[:, :half], terms[:, half : 2 * half])
    total = terms[:, 0]
    for term in unpaired_terms:
        total = add(total, term)
    return total


def weighted_sums(
    attributes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted sum of the attributes for each row of integer `weights`, as slices and an additive offset.

    `attributes` has shape (slices, attributes, words). A negative weight uses the attribute's bitwise complement,
    which equals its negation plus a constant. Multiplication uses shift-and-add, most significant weight bit first.
    """
    bit_width, num_attributes, num_words = attributes.shape
    terms = np.concatenate(
        [attributes, ~attributes, np.zeros((bit_width, 1, num_words), np.uint64)],
        axis=1,
    )
    term_indices = np.arange(num_attributes) + num_attributes * (weights < 0)
    magnitudes = np.abs(weights)
    total = zero = np.zeros((1, len(weights), num_words), np.uint64)
    for bit in reversed(range(int(magnitudes.max(initial=0)).bit_length())):
        total = np.concatenate([zero, total])
        is_set = (magnitudes >> bit & 1).astype(bool)
        if max_terms := is_set.sum(axis=1).max():
            selected_indices = np.sort(
                np.where(is_set, term_indices, 2 * num_attributes), axis=1
            )[:, :max_terms]
            total = _trim_slices(
                add(total, sum_slices(terms.take(selected_indices.T, axis=1)))
            )
    return total, np.minimum(weights, 0).sum(axis=1) * (2**bit_width - 1)


def top_rows(
    slices: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bitmaps of the rows guaranteed to be in the top `k` and the rows tied at the cutoff.

    Slices are scanned from the most significant bit. The tied rows are candidates for any remaining top-k slots.
    """
    confirmed = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in slices[::-1]:
        tentative = confirmed | (tied & bit_slice)
        is_within_k = np.bitwise_count(tentative).sum(axis=-1, keepdims=True) <= k
        confirmed = np.where(is_within_k, tentative, confirmed)
        tied = tied & np.where(is_within_k, ~bit_slice, bit_slice)
    return confirmed, tied


def values_at(
    slices: np.ndarray, batch_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Decode selected rows of a bit-sliced array of shape (slices, batch, words). Values wrap on int64 overflow."""
    bits = slices[:64, batch_indices, row_indices // 64] >> (row_indices % 64).astype(
        np.uint64
    ) & np.uint64(1)
    return (
        (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
        .sum(axis=0)
        .view(np.int64)
    )


def _trim_slices(slices: np.ndarray) -> np.ndarray:
    while len(slices) > 1 and not slices[-1].any():
        slices = slices[:-1]
    return slices
