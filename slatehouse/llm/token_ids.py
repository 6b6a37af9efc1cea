"""Batch-encode texts to token ids with a ``tokenizers`` definition, caching frequent words."""

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from slatehouse.llm.batches import to_list_array, lengths_to_offsets
from slatehouse.llm.word_cache import WordCache, split_before_spaces

_PHRASE_LENGTH = 2048


class TextEncoder:
    """Produces exactly the same ids as the underlying tokenizer, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        # Spark gives a task one core, so the tokenizer must not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = None
        if _splits_at_spaces(self._tokenizer):
            # A byte-level vocabulary represents each byte as one character.
            vocab = self._tokenizer.get_vocab()
            self._token_bytes = np.bincount(
                list(vocab.values()), list(map(len, vocab))
            ).astype(int)
            self._cache = WordCache(self._encode_words)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self._cache is None:
            return [np.array(self._ids_of(text), np.uint32) for text in texts]
        words, word_offsets = split_before_spaces(texts)
        ids = self._cache.values_of(words)
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets[1:-1]]
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words as phrases to amortise call overhead, then split the ids by byte offset."""
        ids = np.fromiter(
            chain.from_iterable(map(self._ids_of, _iter_phrases(words))), np.uint32
        )
        word_starts = lengths_to_offsets([len(word.encode()) for word in words])
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_starts)
            ),
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce a text's bytes exactly and never span a word boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    affixes = ("continuing_subword_prefix", "end_of_word_suffix")
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(getattr(tokenizer.model, affix, None) for affix in affixes)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all(
            token.content.isascii() and " " not in token.content
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _iter_phrases(words: list[str]) -> Iterator[str]:
    """Concatenate ``words`` into phrases, only where the tokenizer is guaranteed to split them."""
    phrase = ""
    for word in words:
        if len(phrase) > _PHRASE_LENGTH or word[0] != " " or phrase[-1:].isspace():
            yield phrase
            phrase = ""
        phrase += word
    yield phrase
