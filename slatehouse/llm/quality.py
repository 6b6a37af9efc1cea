"""Score the quality of a text by which of two Zstandard dictionaries compresses it better.

One dictionary is trained on good text and one on bad. A text's margin is the difference between its
two compressed sizes, divided by its uncompressed size. Platt scaling (Platt, 1999), fitted on
held-out labelled documents, converts the margin into the probability that the text is good.
"""

from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.llm.batches import TextFunction, apply_text_udf
from slatehouse.llm.joins import LookupTable
from slatehouse.llm.sampling import SampleLimits, sample_texts
from slatehouse.sources.scratch import materialize_as_parquet

# On long texts, the compressor soon matches against earlier input rather than the dictionary. Each
# window is therefore compressed independently, which makes margins comparable across lengths.
_WINDOW_BYTES = 1024
_COMPRESSION_LEVEL = 3

# Margins lie between -1 and 1, so rounding bounds the size of the calibration histogram.
_MARGIN_DIGITS = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the calibration curve ``1 / (1 + exp(-slope * margin - intercept))``."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(
        texts_per_label=2000, characters=8_000_000
    ),
    dictionary_bytes: int = 1 << 18,
) -> QualityModel:
    """Fit a model to ``labels`` (``doc_id``, ``quality``), where 1 is good and 0 is bad.

    The dictionaries are trained on a sample of one half of the labelled documents, and the curve is
    calibrated on all of the other half. Other label values, including null, are ignored, and
    duplicate labels count once. Without any labels, every score is 0.5.
    """
    texts = documents.select("doc_id", "text")
    labels = labels.select("doc_id", F.col("quality").alias("label")).filter(
        "label IN (0, 1)"
    )
    labels = materialize_as_parquet(
        labels.join(texts, "doc_id", "left_semi").distinct()
    )
    is_holdout = F.pmod(F.hash("doc_id"), F.lit(2)) == 0
    examples = sample_texts(texts, labels.filter(~is_holdout), sample_limits)
    good_dictionary, bad_dictionary = (
        _train_dictionary(examples.get(label, []), dictionary_bytes) for label in (1, 0)
    )
    model = QualityModel(good_dictionary, bad_dictionary)

    holdout_labels = LookupTable(labels.filter(is_holdout), "doc_id")
    holdout_texts = holdout_labels.concerning(texts).join(holdout_labels.rows, "doc_id")
    margins = holdout_texts.select(
        F.round(_margin_column(texts, model), _MARGIN_DIGITS).alias("margin"), "label"
    )
    histogram = np.array(
        sorted(margins.groupBy("margin", "label").count().collect()), float
    )
    slope, intercept = _fit_logistic_curve(*histogram.reshape(-1, 3).T)
    return replace(model, slope=slope, intercept=intercept)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score each row's full text and return (``doc_id``, ``margin``, ``score``), keeping duplicates.

    A null or empty text has a margin of 0. Other columns are ignored. No shuffle is needed.
    """
    score = 1 / (1 + F.exp(-model.slope * F.col("margin") - model.intercept))
    margins = documents.select(
        "doc_id", _margin_column(documents, model).alias("margin")
    )
    return margins.withColumn("score", score)


def _margin_column(documents: DataFrame, model: QualityModel) -> Column:
    model_broadcast = documents.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        "text", lambda: _make_margin_function(model_broadcast.value), "margin double"
    )["margin"]


def _make_margin_function(model: QualityModel) -> TextFunction:
    compress_good = _make_compressor(model.good).compress
    compress_bad = _make_compressor(model.bad).compress

    def compute_margin(text: str) -> float:
        windows = _split_windows(text)
        good_size, bad_size = (
            sum(len(compress(window)) for window in windows)
            for compress in (compress_good, compress_bad)
        )
        return (bad_size - good_size) / max(sum(map(len, windows)), 1)

    return lambda texts: {"margin": list(map(compute_margin, texts))}


def _split_windows(text: str) -> list[bytes]:
    data = text.encode()
    return [
        data[offset : offset + _WINDOW_BYTES]
        for offset in range(0, len(data), _WINDOW_BYTES)
    ]


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _train_dictionary(texts: list[str], dictionary_bytes: int) -> bytes:
    windows = [window for text in texts for window in _split_windows(text)]
    # With too little text to train on, use the raw content as the dictionary.
    if sum(map(len, windows)) <= 16 * _WINDOW_BYTES:
        return b"".join(windows)
    return zstandard.train_dictionary(
        dictionary_bytes, windows, k=200, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _fit_logistic_curve(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression by damped Newton steps; label smoothing keeps the slope finite."""
    num_good = counts[labels == 1].sum()
    num_bad = counts[labels == 0].sum()
    targets = np.where(labels == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    features = np.column_stack([margins, np.ones_like(margins)])

    def log_loss(params: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ params) - targets * (features @ params)
        )

    params = np.zeros(2)
    for _ in range(100):
        scores = np.exp(-np.logaddexp(0, -features @ params))
        hessian = features.T * (
            counts * scores * (1 - scores)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (targets - scores)))
        params = min(
            (params + step / 2**halvings for halvings in range(20)), key=log_loss
        )
        if np.abs(step).max() < 1e-6:
            break
    return float(params[0]), float(params[1])
