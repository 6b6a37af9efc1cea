"""Test token counts against the unigram models of ``tokenizers`` and ``sentencepiece``."""

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from slatehouse.llm.queries import (
    read_corpus_table,
    resolve_tokenizer_path,
    unigram_token_counts,
)
from slatehouse.llm.token_counts import PieceCounter, UnigramVocabulary, count_tokens
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, prose
from tests.support import to_multiset, make_df, collect_as_dict

# Appending these bytes to a serialized SentencePiece model sets its type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )


def make_reference_counter(vocabulary):
    """Return a function that counts the tokens of an entire normalized text using ``tokenizers``."""
    min_score = min(vocabulary.scores.values())
    pieces = [("<unk>", min_score), *vocabulary.scores.items()]
    pieces += [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    model = Unigram(pieces, 0, vocabulary.byte_fallback)
    return lambda text: len(model.tokenize(text.replace(" ", "▁")))


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_tie_breaking_and_unknown_characters_match_reference(byte_fallback):
    rng = random.Random(1)
    for _ in range(150):
        pieces = {"".join(rng.choices("abé▁", k=rng.randint(1, 4))) for _ in range(14)}
        # Length-based scores produce many ties between segmentations.
        scores = {
            piece: -len(piece) - rng.choice([0.0, 0, 1]) for piece in sorted(pieces)
        }
        vocabulary = UnigramVocabulary(scores, byte_fallback)
        counter = PieceCounter(vocabulary).count
        reference_counter = make_reference_counter(vocabulary)
        for _ in range(20):
            text = "".join(rng.choices("aaabbbé 語", k=rng.randint(1, 25)))
            assert counter(text) == reference_counter(text), (text, scores)


def test_document_token_counts_match_reference(spark, sample_dir, vocabulary):
    model = SentencePieceProcessor(model_proto=vocabulary.normalizer)
    reference_counter = make_reference_counter(vocabulary.with_zipf_scores())
    texts = collect_as_dict(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = {
        doc_id: reference_counter(model.normalize(text))
        for doc_id, text in texts.items()
    }
    assert (
        collect_as_dict(unigram_token_counts(spark, sample_dir), "doc_id", "n_tokens")
        == expected
    )
    bpe_token_count = sum(len(model.encode(text)) for text in texts.values())
    assert sum(expected.values()) == pytest.approx(bpe_token_count, rel=0.03)


def test_edge_case_token_counts_match_sentencepiece(spark, vocabulary):
    model = SentencePieceProcessor(
        model_proto=vocabulary.normalizer + UNIGRAM_MODEL_OVERRIDE
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1, 40)),
        (9, "twice"),
        (9, "twice"),
    ]
    corpus = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumn("n_tokens", F.lit(0))
    counts_df = count_tokens(corpus, vocabulary)
    expected = [(doc_id, len(model.encode(text or ""))) for doc_id, text in rows]
    assert sorted(to_multiset(counts_df).elements(), key=str) == sorted(
        expected, key=str
    )
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_handles_multi_word_pieces_and_very_long_words(spark):
    vocabulary = UnigramVocabulary(
        {"▁": -1.0, "a": -1.0, "aa": -1.5, "b": -1.0, "▁a▁b": -1.0}
    )
    counts_df = count_tokens(documents(spark, ["a b a b", "a" * 400_000]), vocabulary)
    assert collect_as_dict(counts_df, "doc_id", "n_tokens") == {0: 2, 1: 200_001}
