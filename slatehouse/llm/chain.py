"""Forward-backward algorithm for a linear-chain conditional random field (Lafferty et al., 2001).

Sequences are concatenated into one array, and ``start_mask`` marks the first position of each.
"""

from dataclasses import dataclass

import numpy as np

_CHUNK_LENGTH = 64
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Posterior:
    """Marginal label probabilities per position and expected transition counts."""

    marginals: np.ndarray
    transition_counts: np.ndarray


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> Posterior:
    """Compute the posterior marginals and expected transition counts.

    ``emissions`` (labels x positions) and ``transitions`` (from x to) are log potentials.
    """
    potentials = np.exp(emissions - emissions.max(axis=0), dtype=np.float32)
    trans_matrix = np.exp(transitions - transitions.max(), dtype=np.float32)
    forward = _forward_messages(potentials, trans_matrix, start_mask) * potentials
    backward = _forward_messages(
        potentials[:, ::-1], trans_matrix.T, np.roll(start_mask, -1)[::-1]
    )[:, ::-1]
    marginals = forward * backward
    marginals /= marginals.sum(axis=0)

    prev_forward = forward[:, :-1]
    next_backward = (potentials * backward)[:, 1:]
    weights = ~start_mask[1:] / (trans_matrix.T @ prev_forward * next_backward).sum(
        axis=0
    )
    return Posterior(
        marginals, trans_matrix * (prev_forward * weights @ next_backward.T)
    )


def _forward_messages(
    potentials: np.ndarray, trans_matrix: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Compute the unnormalized forward message into each position of each sequence.

    Looping over a million positions would be slow, so the array is split into chunks that are
    processed in one vectorized pass. Each chunk starts from a uniform message and is recomputed
    from the previous chunk's final message until convergence. The chain mixes quickly, so two
    passes are usually enough.
    """
    num_labels, length = potentials.shape
    num_chunks = -(-length // _CHUNK_LENGTH)
    padding = num_chunks * _CHUNK_LENGTH - length
    potentials = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    potentials = (
        potentials.reshape(num_labels, num_chunks, _CHUNK_LENGTH)
        .transpose(2, 0, 1)
        .copy()
    )
    start_mask = (
        np.pad(start_mask, (0, padding)).reshape(num_chunks, _CHUNK_LENGTH).T.copy()
    )

    messages = np.empty_like(potentials)
    incoming = np.ones((num_labels, num_chunks + 1), np.float32)
    stale = np.arange(num_chunks)
    while len(stale):
        chunks = slice(stale[0], stale[-1] + 1)
        next_chunks = slice(stale[0] + 1, stale[-1] + 2)
        message = incoming[:, chunks].copy()
        for step in range(_CHUNK_LENGTH):
            message[:, start_mask[step, chunks]] = 1
            messages[step, :, chunks] = message
            belief = message * potentials[step, :, chunks]
            message = trans_matrix.T @ (belief / belief.sum(axis=0))
        changed = (
            np.abs(message - incoming[:, next_chunks]) > _TOLERANCE * message
        ).any(axis=0)
        incoming[:, next_chunks] = message
        stale = next_chunks.start + np.flatnonzero(changed)
        stale = stale[stale < num_chunks]
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :length]
