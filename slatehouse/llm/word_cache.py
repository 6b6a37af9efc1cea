"""Tokenize each distinct word once, for tokenizers whose tokens never span word boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slatehouse.llm.batches import lengths_to_offsets

_SPACE = ord(" ")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def split_before_spaces(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into words with their leading spaces; return the words and per-text offsets.

    Splits occur only before a space that is known to follow a non-whitespace character, so runs of
    whitespace stay intact. Concatenating a text's words reproduces the text.
    """
    encoded = [text.encode() for text in texts]
    content = b"".join(encoded)
    data = np.frombuffer(content, np.uint8)
    text_offsets = lengths_to_offsets(list(map(len, encoded)))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] > _SPACE)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]
    ] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(boundaries), pa.py_buffer(content)
    words = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
    return words, np.searchsorted(boundaries, text_offsets)


class WordCache:
    """Caches the results of ``compute`` for up to ``max_bytes`` of words.

    Frequent words tend to appear early, so a full cache stops growing instead of evicting entries.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 8 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._values = compute([])

    def values_of(self, words: pa.Array) -> pa.Array:
        """Return the value for each of ``words`` in input order, computing any cache misses."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        # Probing with the cached words is cheaper than rebuilding a hash table from them.
        match_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        is_new = cache_indices < 0
        new_words = distinct.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        new_values = self._compute(new_words.to_numpy(zero_copy_only=False).tolist())
        values = pa.concat_arrays([self._values, new_values])
        if self._words.nbytes + new_words.nbytes <= self._max_bytes:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values.take(cache_indices[encoded.indices.to_numpy()])
