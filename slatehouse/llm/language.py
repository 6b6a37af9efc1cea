"""Identify the language of documents and of spans within mixed-language documents."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.llm.batches import segment_sums, apply_text_udf
from slatehouse.llm.language_model import LanguageModel
from slatehouse.llm.sampling import SampleLimits, sample_texts
from slatehouse.llm.words import LETTERS, split_words

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double"
_SPANS_SCHEMA = "spans array<struct<start long, end long, lang string, score double>>"

# Memory per slice scales with words times languages, so models with more languages use smaller slices.
_SLICE_LENGTH_TIMES_LANGUAGES = 1 << 21


def fit_language_model(
    documents: DataFrame,
    sample_limits: SampleLimits = SampleLimits(
        texts_per_label=500, characters=1_600_000
    ),
) -> LanguageModel:
    """Train a model on a bounded sample of the documents that have both ``lang`` and ``text``.

    The model uses 1 MB per language.
    """
    labels = documents.select("doc_id", F.col("lang").alias("label"))
    return LanguageModel.train(sample_texts(documents, labels, sample_limits))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (``doc_id``, ``lang_pred``, ``score``) for every row, including duplicates.

    ``lang_pred`` is the language with the largest expected fraction of the text's words, with ties
    broken alphabetically, and ``score`` is that fraction. The prediction is ``und`` with a score of
    0 if the text is null or has no letters, or if the model has no languages. Prediction uses the
    full text and no other columns, and requires no shuffle.
    """
    prediction = _apply_model(documents, model, _predict_languages, _PREDICTION_SCHEMA)
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def detect_language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (``doc_id``, ``start``, ``end``, ``lang``, ``score``) for each single-language span.

    Offsets are zero-based code points, and ``end`` is exclusive. ``score`` is the mean probability
    of the language over the span's words. Texts with no words produce no rows.
    """
    spans = _apply_model(documents, model, _spans, _SPANS_SCHEMA)["spans"]
    return documents.select("doc_id", spans.alias("spans")).select(
        "doc_id", F.inline("spans")
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, score_threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose top language score is strictly greater than ``score_threshold``.

    Texts with no letters are dropped as well. If the model has no languages, only those are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    return documents.filter(
        _apply_model(documents, model, _predict_languages, _PREDICTION_SCHEMA)["score"]
        > score_threshold
    )


def _apply_model(
    documents: DataFrame, model: LanguageModel, predict_fn: Callable, schema: str
) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    slice_length = _SLICE_LENGTH_TIMES_LANGUAGES // max(len(model.languages), 4)
    return apply_text_udf(
        "text", lambda: partial(predict_fn, broadcast_model.value), schema, slice_length
    )


def _predict_languages(model: LanguageModel, texts: list[str]) -> dict:
    words = split_words(texts, LETTERS)
    expected_word_counts = segment_sums(
        model.word_probabilities(words).T.astype(float), words.offsets
    )
    expected_word_counts[[not any(map(str.isalpha, text)) for text in texts]] = 0
    # Prepend a zero column so that argmax selects UNDETERMINED when every language scores zero.
    scores = np.column_stack([np.zeros(len(texts)), expected_word_counts])
    scores /= np.maximum(scores.sum(axis=1, keepdims=True), np.finfo(float).tiny)
    labels = np.array([UNDETERMINED, *model.languages], object)
    return {"lang_pred": labels[scores.argmax(axis=1)], "score": scores.max(axis=1)}


def _spans(model: LanguageModel, texts: list[str]) -> dict:
    words = split_words(texts, LETTERS)
    probabilities = model.word_probabilities(words)
    if not probabilities.size:
        return {"spans": [[]] * len(texts)}
    labels = probabilities.argmax(axis=0)
    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.offsets)
    first_word_idx = boundaries[:-1]
    last_word_idx = boundaries[1:] - 1
    text_starts = words.text_starts[
        np.searchsorted(words.offsets, first_word_idx, "right") - 1
    ]
    columns = {
        "start": words.starts[first_word_idx] - text_starts,
        "end": words.ends[last_word_idx] - text_starts,
        "lang": pa.array(model.languages).take(labels[first_word_idx]),
        "score": segment_sums(probabilities.max(axis=0).astype(float), boundaries)
        / np.diff(boundaries),
    }
    spans = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    offsets = np.searchsorted(boundaries, words.offsets).astype(np.int32)
    return {"spans": pa.ListArray.from_arrays(offsets, spans)}
