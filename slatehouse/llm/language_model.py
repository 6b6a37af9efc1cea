"""A conditional random field (CRF) for word-level language identification.

A word's features are its prefixes, suffixes and character n-grams, which are hashed into a weight
table, and its membership in each language's lexicon of frequent words. Documents have only one
label each, so the transitions are learned from synthetic code-switched text: short segments of the
labelled documents, shuffled and concatenated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slatehouse.llm.batches import lengths_to_offsets, repeat_indices, segment_sums
from slatehouse.llm.chain import forward_backward
from slatehouse.llm.words import LETTERS, Words, split_words

_TABLE_BITS = 18
_MAX_NGRAM_LENGTH = 4
_LEXICON_SIZE = 2000

# The 32-bit Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_MEAN_SEGMENT_WORDS = 16
_SEGMENTS_PER_SEQUENCE = 4
_EPOCHS = 2
_NUM_BATCHES = 24
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with one lexicon of frequent words and one row of each weight matrix per language."""

    languages: tuple[str, ...]
    lexicons: tuple[np.ndarray, ...]
    gram_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(cls, examples: dict[str, list[str]], seed: int = 0) -> "LanguageModel":
        """Train on texts keyed by language, maximising the conditional likelihood with AdaGrad."""
        words_by_language = {
            name: split_words(texts, LETTERS) for name, texts in examples.items()
        }
        languages = tuple(
            sorted(
                name for name, words in words_by_language.items() if len(words.hashes)
            )
        )
        num_languages = len(languages)
        lexicons = tuple(
            _most_frequent_words(words_by_language[name].hashes) for name in languages
        )
        shapes = (
            (num_languages, 1 << _TABLE_BITS),
            (num_languages, num_languages),
            (num_languages, num_languages),
        )
        model = cls(
            languages, lexicons, *(np.zeros(shape, np.float32) for shape in shapes)
        )
        if num_languages > 1:
            words = split_words(
                [" ".join(examples[name]) for name in languages], LETTERS
            )
            model._fit(
                words, np.repeat(np.arange(num_languages), np.diff(words.offsets)), seed
            )
        return model

    def word_probabilities(self, words: Words) -> np.ndarray:
        """Return the (language, word) matrix of marginals, conditioned on each word's full text."""
        if not (len(words.hashes) and self.languages):
            return np.zeros((len(self.languages), len(words.hashes)), np.float32)
        is_start = np.zeros(len(words.hashes) + 1, bool)
        is_start[words.offsets] = True
        features = _Features(words, np.arange(len(words.hashes)), self.lexicons)
        return forward_backward(
            self._emissions(features), self.transitions, is_start[:-1]
        ).marginals

    def _emissions(self, features: "_Features") -> np.ndarray:
        scores = self.lexicon_weights @ features.in_lexicon
        for score, weights in zip(scores, self.gram_weights):
            position_scores = sum(weights.take(slots) for slots in features.slots)
            score += segment_sums(position_scores, features.offsets)
        return scores.take(features.word_no, axis=1)

    def _fit(self, words: Words, labels: np.ndarray, seed: int) -> None:
        rng = np.random.default_rng(seed)
        parameters = self.gram_weights, self.lexicon_weights, self.transitions
        rates = _LEARNING_RATE, _LEARNING_RATE, _TRANSITION_LEARNING_RATE
        accumulators = [np.full_like(weights, 1e-2) for weights in parameters]
        for _ in range(_EPOCHS):
            order, is_start = _shuffle_segments(len(labels), rng)
            for batch in np.array_split(
                np.arange(len(order)), min(_NUM_BATCHES, len(order))
            ):
                is_start[batch[0]] = True
                features = _Features(words, order[batch], self.lexicons)
                gradients = self._gradients(
                    features, labels[order[batch]], is_start[batch]
                )
                for weights, rate, accumulator, gradient in zip(
                    parameters, rates, accumulators, gradients
                ):
                    accumulator += gradient**2
                    weights += rate * gradient / np.sqrt(accumulator)

    def _gradients(
        self, features: "_Features", labels: np.ndarray, is_start: np.ndarray
    ) -> list:
        """Return each weight matrix's gradient: observed minus expected feature counts."""
        posterior = forward_backward(
            self._emissions(features), self.transitions, is_start
        )
        residuals = -posterior.marginals
        residuals[labels, np.arange(len(labels))] += 1
        word_residuals = np.array(
            [np.bincount(features.word_no, row) for row in residuals]
        )
        ngram_gradient = np.zeros_like(self.gram_weights)
        for gradient, row in zip(ngram_gradient, word_residuals):
            position_residuals = np.tile(
                np.repeat(row, np.diff(features.offsets)), _MAX_NGRAM_LENGTH
            )
            gradient += np.bincount(
                features.slots.ravel(), position_residuals, len(gradient)
            )
        ngram_gradient[:, _Features.UNUSED] = 0
        transition_gradient = -posterior.transition_counts
        np.add.at(transition_gradient, (labels[:-1], labels[1:]), ~is_start[1:])
        return [
            ngram_gradient,
            word_residuals @ features.in_lexicon.T,
            transition_gradient,
        ]


class _Features:
    """Features of the words at ``word_indices``, computed once per distinct word.

    Each word is padded with a boundary marker on both sides, so n-grams that contain a marker are
    its prefixes and suffixes. ``slots[n - 1]`` holds the hash slot of the n-gram at each position,
    and the positions of distinct word ``w`` run from ``offsets[w]`` to ``offsets[w + 1]``.
    """

    # Slot for n-grams that would extend past the end of their word. Its weights stay 0.
    UNUSED = 0

    def __init__(
        self, words: Words, word_indices: np.ndarray, lexicons: tuple[np.ndarray, ...]
    ):
        encoded = pa.array(words.hashes[word_indices]).dictionary_encode()
        self.word_no = encoded.indices.to_numpy()
        hashes = encoded.dictionary
        distinct_indices = np.empty(len(hashes), np.int64)
        distinct_indices[self.word_no] = word_indices
        masks = [
            pc.is_in(hashes, pa.array(lexicon)).to_numpy(zero_copy_only=False)
            for lexicon in lexicons
        ]
        self.in_lexicon = np.array(masks, np.float32)

        lengths = words.ends[distinct_indices] - words.starts[distinct_indices] + 2
        self.offsets = lengths_to_offsets(lengths)
        word_ids, positions = repeat_indices(lengths)
        padded = words.characters[
            (words.starts[distinct_indices] - 1)[word_ids] + positions
        ] + np.uint32(1)
        remaining = lengths[word_ids] - positions
        ngram_hashes = np.zeros(len(padded), np.uint32)
        self.slots = np.empty((_MAX_NGRAM_LENGTH, len(padded)), np.int64)
        for shift, slots in enumerate(self.slots):
            ngram_hashes = (
                ngram_hashes ^ (ngram_hashes >> 15) ^ np.roll(padded, -shift)
            ) * _HASH_MULTIPLIER
            slots[:] = (ngram_hashes >> (32 - _TABLE_BITS)) * (remaining > shift)


def _most_frequent_words(hashes: np.ndarray) -> np.ndarray:
    """Return the most frequent words, excluding singletons to avoid overfitting to the lexicon."""
    distinct, counts = np.unique(hashes, return_counts=True)
    top_indices = np.argsort(-counts, kind="stable")[:_LEXICON_SIZE]
    return distinct[top_indices[counts[top_indices] > 1]]


def _shuffle_segments(
    num_words: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle random-length segments; return the word order and a mask of sequence starts."""
    split_points = np.flatnonzero(rng.random(num_words) < 1 / _MEAN_SEGMENT_WORDS)
    bounds = np.union1d(split_points, [0, num_words])
    segment_order = rng.permutation(len(bounds) - 1)
    segment_ids, positions = repeat_indices(np.diff(bounds)[segment_order])
    is_start = (positions == 0) & (segment_ids % _SEGMENTS_PER_SEQUENCE == 0)
    return bounds[segment_order][segment_ids] + positions, is_start
