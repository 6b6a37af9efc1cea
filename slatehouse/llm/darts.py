"""DartMinHash (Christiani, 2020): weighted MinHash signatures in time linear in the set size.

Each element defines a region whose width is its weight. Darts are pseudorandom (rank, position)
points derived by hashing the region, so they are the same for every set. Each dart is assigned to
one signature coordinate, which keeps the lowest-ranked dart that hits the set. Two sets agree in a
coordinate with probability equal to their weighted Jaccard similarity.

Only darts below a per-set rank limit are generated: about ``k log k`` for ``k`` coordinates,
whereas classic MinHash computes ``k`` hashes for every element.
"""

import math

import numpy as np

from slatehouse.llm.batches import repeat_indices
from slatehouse.llm.words import mix_hash

_NO_DART = np.uint64(2**64 - 1)

# A dart's rank and identity are packed into 64 bits, so a single minimum yields both.
_IDENTITY_MASK = np.uint64(2**24 - 1)

# Inverse CDF of Poisson(1): maps a 16-bit hash to the number of darts in a unit-area cell.
_POISSON_COUNT_TABLE = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(n) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
)


def compute_dart_signatures(
    elements: np.ndarray,
    weights: np.ndarray,
    set_ids: np.ndarray,
    num_sets: int,
    signature_length: int,
) -> np.ndarray:
    """Compute a ``(num_sets, signature_length)`` array of weighted MinHash signatures.

    Set ``set_ids[i]`` contains the 64-bit hash ``elements[i]`` with positive weight ``weights[i]``.
    Cost scales with the total weight, so weights should be on the order of counts. All empty sets
    get the same signature.
    """
    signatures = np.full(num_sets * signature_length, _NO_DART)
    total_weights = np.bincount(set_ids, weights, minlength=num_sets)
    # Split each region into strips of width 1; the last strip may be narrower.
    element_idx, strip_offset = repeat_indices(np.ceil(weights).astype(np.int64))
    strip_hashes = mix_hash(elements[element_idx], strip_offset)
    widths = weights[element_idx] - strip_offset
    set_ids = set_ids[element_idx]
    num_darts = signature_length * (math.log(signature_length) + 2)
    while len(strip_hashes):
        strip_idx, values = _generate_darts(
            strip_hashes, widths, num_darts / total_weights[set_ids]
        )
        coordinate = (values & _IDENTITY_MASK).astype(np.int64) * signature_length >> 24
        np.minimum.at(
            signatures, set_ids[strip_idx] * signature_length + coordinate, values
        )
        # Retry sets that still have an empty coordinate with twice the rank limit.
        needs_retry = (signatures.reshape(num_sets, signature_length) == _NO_DART).any(
            axis=1
        )[set_ids]
        strip_hashes = strip_hashes[needs_retry]
        widths = widths[needs_retry]
        set_ids = set_ids[needs_retry]
        num_darts = 2 * num_darts
    return signatures.reshape(num_sets, signature_length)


def _generate_darts(
    strip_hashes: np.ndarray, widths: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the strip index and a rank-ordered value for each hit below its strip's rank limit."""
    cell_strip_idx, cell_ranks = repeat_indices(np.ceil(rank_limits).astype(np.int64))
    cell_hashes = mix_hash(strip_hashes[cell_strip_idx], cell_ranks)
    cell_idx, dart_idx = repeat_indices(
        _POISSON_COUNT_TABLE[cell_hashes.astype(np.uint16)]
    )
    dart_hashes = mix_hash(cell_hashes[cell_idx], dart_idx)
    strip_idx = cell_strip_idx[cell_idx]
    ranks = (
        cell_ranks[cell_idx]
        + (dart_hashes >> np.uint64(40)).astype(np.int64) * 2.0**-24
    )
    positions = (dart_hashes >> np.uint64(24)).astype(np.uint16) * 2.0**-16
    hits = np.flatnonzero(
        (ranks < rank_limits[strip_idx]) & (positions < widths[strip_idx])
    )
    # Positive doubles sort in the same order as their bit patterns.
    values = (
        ranks[hits].view(np.uint64) & ~_IDENTITY_MASK
        | dart_hashes[hits] & _IDENTITY_MASK
    )
    return strip_idx[hits], values
