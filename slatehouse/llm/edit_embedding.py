"""CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) of edit distance into Hamming distance.

A random walk scans a text from the start. At each step it emits the current character, and a
random bit that depends only on the step and that character decides whether to advance. All texts
share the same random bits. After an edit, two walks diverge briefly and then resynchronize, so
texts with a small edit distance produce outputs with a small Hamming distance.

Only a sample of the output is kept: ``NUM_SAMPLES`` evenly spaced steps, ``2 ** level`` apart,
using the lowest level at which they span the whole walk. The samples at one level include those at
all higher levels, so texts of different lengths can be compared.
"""

from functools import cache

import numpy as np

from slatehouse.llm.batches import lengths_to_offsets, repeat_indices
from slatehouse.llm.words import to_code_points, mix_hash

NUM_WALKS = 4
NUM_SAMPLES = 64

# Characters are hashed to symbols 1 to 255. This symbol pads a walk past the end of its text.
END_SYMBOL = 0

# A walk averages two steps per character and very rarely needs as many as three.
_STEPS_PER_CHARACTER = 3

# The random bits repeat with this prime period, which is far larger than the drift between two
# walks. Each walk starts at a different offset in the cycle.
_PERIOD = 1021
_WALK_OFFSETS = np.arange(NUM_WALKS)[:, None] * (_PERIOD // NUM_WALKS)

# Texts are processed in fixed-size chunks; the transition table covers any walk over one chunk.
_CHUNK_BITS = 7
_CHUNK_SIZE = 1 << _CHUNK_BITS
_TABLE_STEPS = 5 * _PERIOD


def get_sampling_level(length: int) -> int:
    """Return the log2 of the sampling stride for a text of ``length`` characters."""
    return (max(_STEPS_PER_CHARACTER * length - 1, 0) // NUM_SAMPLES).bit_length()


def embed_texts(texts: list[str]) -> np.ndarray:
    """Return the sampled symbols of each walk, with shape (len(texts), NUM_WALKS, NUM_SAMPLES)."""
    chunk_counts = np.array([-(-len(text) // _CHUNK_SIZE) for text in texts], np.int64)
    levels = np.array([get_sampling_level(len(text)) for text in texts], np.int64)
    chunk_offsets = lengths_to_offsets(chunk_counts)
    symbols = np.full(chunk_offsets[-1] * _CHUNK_SIZE, END_SYMBOL, np.uint8)
    for text, start in zip(texts, (chunk_offsets * _CHUNK_SIZE).tolist()):
        code_points = to_code_points(text)
        symbols[start : start + len(text)] = code_points - code_points // 255 * 255 + 1

    # Process all texts in lockstep, longest first, so finished texts can be sliced off the end.
    samples = np.full((len(texts), NUM_WALKS, NUM_SAMPLES), END_SYMBOL, np.uint8)
    active_texts, steps = np.argsort(-chunk_counts), np.zeros(
        (NUM_WALKS, len(texts)), np.int64
    )
    for chunk_idx in range(chunk_counts.max(initial=0)):
        active_texts = active_texts[chunk_counts[active_texts] > chunk_idx]
        steps, active_levels = steps[:, : len(active_texts)], levels[active_texts]
        chunk = symbols.reshape(-1, _CHUNK_SIZE)[
            chunk_offsets[active_texts] + chunk_idx
        ]
        arrivals = _compute_arrival_steps(chunk, (steps + _WALK_OFFSETS) % _PERIOD)
        next_steps = steps + arrivals[-1] - arrivals[0]

        sample_start, sample_end = (
            np.minimum(-(-bound >> active_levels), NUM_SAMPLES)
            for bound in (steps, next_steps)
        )
        flat_idx, sample_idx = repeat_indices((sample_end - sample_start).ravel())
        walk_idx, active_idx = np.divmod(flat_idx, len(active_texts))
        sample_idx += sample_start.ravel()[flat_idx]
        sample_steps = (sample_idx << active_levels[active_idx]) + (
            arrivals[0] - steps
        ).ravel()[flat_idx]
        samples[active_texts[active_idx], walk_idx, sample_idx] = chunk[
            active_idx, _find_walk_positions(arrivals, flat_idx, sample_steps)
        ]
        steps = next_steps
    return samples


def downsample_to_level(
    samples: np.ndarray, level: int, target_level: int
) -> np.ndarray:
    """Return the samples the same walks would produce at ``target_level``, which must be >= ``level``."""
    if level == target_level:
        return samples
    downsampled = samples[:, :: min(1 << (target_level - level), NUM_SAMPLES)]
    result = np.full_like(samples, END_SYMBOL)
    result[:, : downsampled.shape[1]] = downsampled
    return result


def _compute_arrival_steps(chunk: np.ndarray, start_steps: np.ndarray) -> np.ndarray:
    """Return the table step at which each walk reaches each position, as (positions, walks, texts)."""
    transitions = _build_transition_table().ravel()
    row_offsets = chunk.T.astype(np.int64, order="C") * _TABLE_STEPS
    arrivals = np.empty((_CHUNK_SIZE + 1, *start_steps.shape), np.int64)
    arrivals[0] = start_steps
    for row_offset, current_steps, next_steps in zip(
        row_offsets, arrivals, arrivals[1:]
    ):
        transitions.take(current_steps + row_offset, out=next_steps, mode="clip")
    return arrivals


def _find_walk_positions(
    arrivals: np.ndarray, flat_idx: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Binary search for the chunk position at ``steps`` of each (walk, text) pair in ``flat_idx``."""
    arrivals = arrivals.reshape(_CHUNK_SIZE + 1, -1)
    positions = np.zeros_like(flat_idx)
    for bit in reversed(range(_CHUNK_BITS)):
        positions += (arrivals[positions + (1 << bit), flat_idx] <= steps) << bit
    return positions


@cache
def _build_transition_table() -> np.ndarray:
    """Map each (symbol, arrival step) to the step at which the walk reaches the next position."""
    random_bits = mix_hash(np.arange(256 * _PERIOD, dtype=np.uint64)).reshape(
        256, _PERIOD
    ) & np.uint64(1)
    should_advance = np.tile(random_bits.astype(bool), _TABLE_STEPS // _PERIOD)
    next_steps = np.where(should_advance, np.arange(1, _TABLE_STEPS + 1), _TABLE_STEPS)
    return np.minimum.accumulate(next_steps[:, ::-1], axis=1)[:, ::-1].copy()
