"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np

from rosterflow.llm.texts import lengths_to_offsets, concat_ranges, segment_sums

BLOCK_POSITIONS = 2048

# Maximum batch size, measured in positions times labels.
MAX_CELLS = 2**22

# A log message that changes by less than this has converged to the precision of the scores.
_CONVERGENCE_TOLERANCE = 1e-4


def forward_backward(
    scores: np.ndarray, codes: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected transition counts.

    Chain `i` spans positions `offsets[i]` to `offsets[i + 1]`. The label log potentials at
    position `p` are `scores[codes[p]]`.

    Positions are packed in time-major order, longest chain first. The chains active at a time step
    therefore form a contiguous block of rows, and are a prefix of those in the previous block.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    step_offsets = lengths_to_offsets(batch_sizes).tolist()
    positions = offsets[order][concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
    positions += np.repeat(np.arange(len(batch_sizes)), batch_sizes)

    potentials = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))
    emissions = potentials.take(codes[positions], axis=0)
    transition_potentials = np.exp(transitions - transitions.max()).astype(
        emissions.dtype
    )
    ones = np.ones_like(transition_potentials)
    step_slices = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for prev_start, (start, stop) in zip(step_offsets, pairwise(step_offsets[1:]))
    ]

    # Scale both passes by each step's total so that forward * backward stays a probability.
    forward = emissions / emissions.dot(ones)
    for prev, curr in step_slices:
        step_emissions = emissions[curr]
        propagated = forward[prev].dot(transition_potentials)
        step_emissions /= (propagated * step_emissions).dot(ones)
        np.multiply(propagated, step_emissions, out=forward[curr])

    backward = np.ones_like(forward)
    expected_counts = np.zeros_like(transition_potentials)
    transition_potentials_t = transition_potentials.T.copy()
    for prev, curr in reversed(step_slices):
        weighted_backward = emissions[curr] * backward[curr]
        weighted_backward.dot(transition_potentials_t, out=backward[prev])
        expected_counts += forward[prev].T.dot(weighted_backward)

    forward *= backward
    unpack_indices = np.empty_like(positions)
    unpack_indices[positions] = np.arange(len(positions))
    return forward.take(unpack_indices, axis=0), expected_counts * transition_potentials


def label_chains(
    score_fn: Callable[[np.ndarray], np.ndarray],
    codes: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    block_positions: int = BLOCK_POSITIONS,
    max_cells: int = MAX_CELLS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most likely label per position and summed marginals per chain, in bounded memory.

    `score_fn` maps an array of distinct codes to log potentials. Chains are split into blocks that
    are processed in batches. Adjacent blocks exchange forward and backward messages, and a block
    is recomputed when an incoming message changes. This converges to the full-chain marginals,
    usually in two passes and in at most one pass per block of the chain.
    """
    block_counts = -(-np.diff(offsets) // block_positions)
    index_in_chain = concat_ranges(np.zeros_like(block_counts), block_counts)
    starts = np.repeat(offsets[:-1], block_counts) + block_positions * index_in_chain
    sizes = np.diff(starts, append=offsets[-1])
    labels = np.zeros(len(codes), np.int32)
    marginal_sums = np.zeros((len(starts), len(transitions)))
    transition_potentials = np.exp(
        np.maximum(transitions - transitions.max(), -30), dtype=float
    )

    # Axis 0 selects the block boundary: 0 for the first position, 1 for the last.
    messages = np.zeros((2, *marginal_sums.shape))
    beliefs = np.ones((2, *marginal_sums.shape))
    pending = np.arange(len(starts))
    successors = np.flatnonzero(index_in_chain)
    for _ in range(block_counts.max(initial=0)):
        split_points = (
            np.flatnonzero(
                np.diff(np.cumsum(sizes[pending]) * len(transitions) // max_cells)
            )
            + 1
        )
        for batch in np.split(pending, split_points):
            positions = concat_ranges(starts[batch], sizes[batch])
            batch_offsets = lengths_to_offsets(sizes[batch])
            boundaries = np.stack([batch_offsets[:-1], batch_offsets[1:] - 1])
            scores, row_indices = _scores_with_messages(
                score_fn, codes[positions], boundaries, messages[:, batch]
            )
            marginals, _ = forward_backward(
                scores, row_indices, batch_offsets, transitions
            )
            labels[positions], marginal_sums[batch] = marginals.argmax(1), segment_sums(
                marginals, batch_offsets
            )
            beliefs[:, batch] = marginals[boundaries] / np.exp(messages[:, batch])
        sent = np.log(
            [
                beliefs[1, successors - 1] @ transition_potentials,
                beliefs[0, successors] @ transition_potentials.T,
            ]
        )
        sent -= sent.max(2, keepdims=True)
        receivers = np.stack([successors, successors - 1])
        sides = [[0], [1]]
        changed = (
            np.abs(sent - messages[sides, receivers]).max(2) > _CONVERGENCE_TOLERANCE
        )
        messages[sides, receivers], pending = sent, np.unique(receivers[changed])
        if not len(pending):
            break
    return labels, segment_sums(marginal_sums, lengths_to_offsets(block_counts))


def _scores_with_messages(
    score_fn: Callable[[np.ndarray], np.ndarray],
    codes: np.ndarray,
    boundaries: np.ndarray,
    messages: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a score table and each position's row index, adding a row per incoming message."""
    is_present = np.bincount(codes) > 0
    scores = score_fn(np.flatnonzero(is_present))
    row_indices = (np.cumsum(is_present) - 1)[codes]
    for positions, log_messages in zip(boundaries, messages):
        boundary_scores = scores[row_indices[positions]] + log_messages.astype(
            scores.dtype
        )
        row_indices[positions] = len(scores) + np.arange(len(positions))
        scores = np.vstack([scores, boundary_scores])
    return scores, row_indices
