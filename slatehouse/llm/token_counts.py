"""Count unigram tokenizer tokens without materializing them.

A unigram tokenizer segments a text into the pieces with the highest total score. An Aho-Corasick
automaton finds every occurrence of every piece, and the Viterbi pass then tracks only two values
per position: the best score and its piece count. No path is stored or backtracked.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from slatehouse.llm.batches import TextFunction, segment_sums, apply_text_udf
from slatehouse.llm.word_cache import WordCache, split_before_spaces

# The unigram space marker, and the penalty below the lowest piece score for unknown characters.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True, eq=False)
class UnigramVocabulary:
    """The pieces of a unigram vocabulary and their scores.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte; otherwise a run
    of unknown characters counts as one token. Texts are normalised by the serialised SentencePiece
    model in ``normalizer``, or only prefixed with a space if there is none.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the pieces and scores from a SentencePiece model file of any model type."""
        model_proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (i for i in ids if not any(check(i) for check in special_checks))
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        return cls(scores, any(map(model.is_byte, ids)), model_proto)

    def with_zipf_scores(self) -> "UnigramVocabulary":
        """Return a copy with the same piece ranking, scored by log probability under Zipf's law.

        A BPE model's scores are only ranks. Summing them favours many common pieces over one rare
        piece, whereas Zipf scores give about the same token count as the BPE tokenizer.
        """
        ranked = dict(
            enumerate(sorted(self.scores, key=self.scores.get, reverse=True), start=1)
        )
        total = sum(1 / rank for rank in ranked)
        # Multiples of 1/64 sum without rounding error, so ties do not depend on text position.
        scores = {
            ranked[rank]: -round(64 * math.log(rank * total)) / 64 for rank in ranked
        }
        return replace(self, scores=scores)


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return (``doc_id``, ``n_tokens``) for every row, including duplicates, without a shuffle.

    A null or empty text has zero tokens, and other columns are ignored. Ties between segmentations
    go to the one with the longest final piece, as in SentencePiece and the ``tokenizers`` library.
    Scores are summed in double precision, as in ``tokenizers``.
    """
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)
    counts = apply_text_udf(
        "text", lambda: _get_token_counter(vocab_bc.value), "n_tokens long", 2 << 20
    )
    return documents.select("doc_id", counts["n_tokens"].alias("n_tokens"))


class PieceCounter:
    """Counts the pieces in the best segmentation of a normalised text that uses plain spaces."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        self._characters = set()
        for piece, score in vocabulary.scores.items():
            piece = piece.replace(_SPACE_MARK, " ")
            self._automaton.add_word(piece, (len(piece), score))
            if len(piece) == 1:
                self._characters.add(piece)
        self._automaton.make_automaton()

    def count(self, text: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(text)
        piece_counts = [0] * (len(text) + 1)
        unknown_run_end = -1
        for last_index, (length, score) in self._matches(text):
            end = last_index + 1
            start = end - length
            total = best_scores[start] + score
            # Longer matches come first, so the strict comparison keeps the longer one on a tie.
            if total > best_scores[end]:
                best_scores[end], piece_counts[end] = total, piece_counts[start] + 1
                if score == self._unknown_score:
                    if self._byte_fallback:
                        unknown_char = text[last_index].replace(" ", _SPACE_MARK)
                        piece_counts[end] = piece_counts[start] + len(
                            unknown_char.encode()
                        )
                    elif unknown_run_end == start:
                        piece_counts[end] = piece_counts[start]
                    unknown_run_end = end
        return piece_counts[-1]

    def _matches(self, text: str) -> Iterable[tuple[int, tuple[int, float]]]:
        """Return (last index, (length, score)) per candidate piece, by index, longest first."""
        matches = self._automaton.iter(text)
        if self._characters.issuperset(text):
            return matches
        unknown = (1, self._unknown_score)
        oov_matches = [
            (i, unknown) for i, char in enumerate(text) if char not in self._characters
        ]
        return sorted(
            [*matches, *oov_matches], key=lambda match: (match[0], -match[1][0])
        )


@lru_cache(maxsize=1)
def _get_token_counter(vocabulary: UnigramVocabulary) -> TextFunction:
    """Return a token counter, cached across tasks so a worker counts each frequent word once."""
    counter = PieceCounter(vocabulary)
    cache = WordCache(lambda words: pa.array(map(counter.count, words), pa.int64()))
    normalize = " {}".format
    if vocabulary.normalizer:
        normalize = SentencePieceProcessor(model_proto=vocabulary.normalizer).normalize
    # Words can be counted independently unless some piece spans a word boundary.
    spans_words = any(
        _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in vocabulary.scores
    )

    def count_batch(texts: list[str]) -> dict:
        texts = [text and normalize(text).replace(_SPACE_MARK, " ") for text in texts]
        if spans_words:
            return {"n_tokens": list(map(counter.count, texts))}
        words, offsets = split_before_spaces(texts)
        return {"n_tokens": segment_sums(cache.values_of(words).to_numpy(), offsets)}

    return count_batch
