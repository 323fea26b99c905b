"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

import numpy as np

from gridclime.llm.words import lengths_to_offsets, offsets_to_run_ids, concat_ranges


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected transition counts summed over all sequences.

    `emissions` has one row of log potentials per position; sequence `i` spans the rows from `offsets[i]` to
    `offsets[i + 1]`. `transitions[a, b]` is the log potential of label `b` following label `a`.

    Positions are packed in time-major order, longest sequence first, so each time step is one matrix product over
    the active sequences. Messages are normalised at every step to stay numerically stable at any sequence length.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1][1:]
    packed_order = offsets[longest_first][
        concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ] + offsets_to_run_ids(lengths_to_offsets(batch_sizes))
    steps = list(
        zip(
            lengths_to_offsets(batch_sizes)[:-1].tolist(),
            batch_sizes.tolist(),
            strict=True,
        )
    )

    emission_potentials = emissions.take(packed_order, axis=0)
    emission_potentials = np.exp(
        emission_potentials
        - np.ascontiguousarray(emission_potentials.T).max(axis=0)[:, None]
    )
    transition_potentials = np.exp(transitions - transitions.max()).astype(
        emission_potentials.dtype
    )
    ones = np.ones((len(transition_potentials), 1), emission_potentials.dtype)

    alpha = emission_potentials.copy()
    for step, (start, batch_size) in enumerate(steps):
        current_alpha = alpha[start : start + batch_size]
        if step:
            current_alpha *= (
                alpha[steps[step - 1][0] :][:batch_size] @ transition_potentials
            )
        current_alpha /= current_alpha @ ones

    beta = np.ones_like(emission_potentials)
    transition_stats = np.zeros_like(transition_potentials)
    for (start, batch_size), (prev_start, _) in zip(
        steps[:0:-1], steps[-2::-1], strict=True
    ):
        weighted_beta = (
            emission_potentials[start : start + batch_size]
            * beta[start : start + batch_size]
        )
        prev_alpha = alpha[prev_start : prev_start + batch_size]
        message = weighted_beta @ transition_potentials.T
        normaliser = (prev_alpha * message) @ ones
        transition_stats += (prev_alpha / normaliser).T @ weighted_beta
        beta[prev_start : prev_start + batch_size] = message / normaliser

    marginals = np.empty_like(emission_potentials)
    marginals[packed_order] = alpha * beta
    return marginals, transition_stats * transition_potentials
