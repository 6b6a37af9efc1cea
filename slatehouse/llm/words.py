"""Vectorised 64-bit hashing of words and word shingles for batches of texts."""

import sys
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from slatehouse.llm.batches import lengths_to_offsets

SHINGLE_WORDS = 5

LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Large enough for a typical batch of texts, so the hash base powers are computed only once.
_TYPICAL_CHARACTER_COUNT = 3 << 18


def mix_hash(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Mix 64-bit values with SplitMix64; each ``salt`` gives an independent hash function."""
    mixed = (
        values + (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)) * _GOLDEN_RATIO
    )
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order.

    Word ``i`` is ``characters[starts[i]:ends[i]]``, where ``characters`` holds the concatenated
    lowercased texts, with 0 for non-word characters. Text ``t`` starts at ``text_starts[t]`` in
    that array and contains the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    characters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all ``width``-word shingle hashes, sorted within each text, and their offsets."""
        num_shingles = max(len(self.hashes) - width + 1, 0)
        shingle_hashes = np.zeros(num_shingles, np.uint64)
        for position in range(width):
            shingle_hashes *= _MULTIPLIERS[0]
            shingle_hashes += self.hashes[position : position + num_shingles]
        shingle_hashes = mix_hash(shingle_hashes)
        by_text = [
            np.sort(shingle_hashes[start : max(end - width + 1, start)])
            for start, end in pairwise(self.offsets.tolist())
        ]
        return np.concatenate(by_text), lengths_to_offsets(list(map(len, by_text)))


def split_words(texts: list[str], alphabet: str = LETTERS_AND_DIGITS) -> Words:
    """Split ``texts`` into lowercased words, each a maximal run of ``alphabet`` characters."""
    characters = _lower_case_table(alphabet).take(
        to_code_points(" ".join(["", *texts, ""]))
    )
    is_word_char = characters != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    hashes = _span_hashes(characters, starts, ends)
    offsets = np.searchsorted(starts, text_starts)
    return Words(characters, starts, ends, hashes, text_starts[:-1], offsets)


def _span_hashes(
    characters: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each span's polynomial hash from prefix sums, avoiding a loop over the words."""
    powers, inverses = _hash_base_powers(max(len(characters), _TYPICAL_CHARACTER_COUNT))
    sums = powers[: len(characters)] * characters
    np.cumsum(sums, out=sums)
    return mix_hash(
        (sums[ends - 1] - sums[starts - 1]) * inverses[starts], ends - starts
    )


@lru_cache(maxsize=1)
def _hash_base_powers(count: int) -> tuple[np.ndarray, ...]:
    """Return the first ``count`` powers of the hash base and their inverses modulo 2 ** 64."""
    bases = int(_GOLDEN_RATIO), pow(int(_GOLDEN_RATIO), -1, 1 << 64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


@cache
def _lower_case_table(alphabet: str) -> np.ndarray:
    """Build a table mapping each code point in ``alphabet`` to lowercase and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    # Surrogates are not valid characters and cannot be decoded.
    code_points[0xD800:0xE000] = 0
    all_chars = code_points.tobytes().decode("utf-32-le")
    # Unlike Python's, Arrow's lowercasing always maps one character to one character.
    lowercase = to_code_points(pc.utf8_lower(pa.scalar(all_chars)).as_py())
    table = np.zeros_like(code_points)
    for match in regex.finditer(alphabet + "+", all_chars):
        table[match.start() : match.end()] = lowercase[match.start() : match.end()]
    return table
