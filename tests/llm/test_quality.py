"""Test the compression-based quality classifier on held-out labels. The junk text is synthetic."""

import pytest
from pyspark.sql import functions as F

from slatehouse.llm.quality import fit_quality_model, score_quality
from slatehouse.llm.queries import quality_scores, read_corpus_table
from slatehouse.llm.sampling import SampleLimits, sample_texts
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, prose
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, count):
    return prose(seed, count).upper().replace(" ", "!!! ")


def test_classifies_held_out_documents_with_calibrated_scores(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    eval_pdf = (
        quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (eval_pdf.predicted == eval_pdf.quality).mean() > 0.95
    assert eval_pdf.score.mean() == pytest.approx(eval_pdf.quality.mean(), abs=0.05)


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark):
    texts = [(prose, junk)[i % 2](i, 80) for i in range(60)] + [None, ""]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(70)] * 2 + [
        (1, None),
        (None, 1),
        (2, 7),
    ]
    model = fit_quality_model(
        documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(99, 80)),
        (8, junk(99, 80)),
        (8, junk(99, 80)),
    ]
    rows.append((9, prose(98, 2000) + junk(98, 100_000)))
    corpus = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict(score=F.lit(7), margin=F.lit(7))
    )
    scored_rows = score_quality(corpus, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        scores[0] == scores[1]
        and scores[None] > 0.8
        and max(scores[8], scores[9]) < 0.2
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), (range(20), 0.7, 1)]
)
def test_score_falls_back_to_base_rate_when_a_class_is_missing(
    spark, labels, low, high
):
    corpus = documents(spark, ["the same " * 3000] * 20)
    model = fit_quality_model(
        corpus, make_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in labels])
    )
    assert all(
        low <= row.score <= high for row in score_quality(corpus, model).collect()
    )
    assert score_quality(corpus.limit(0), model).isEmpty()


def test_sampling_respects_count_and_character_limits_without_truncating(spark):
    corpus = documents(spark, ["x" * (10, 100, 1000)[i % 3] for i in range(300)])
    labels_df = corpus.select("doc_id", (F.col("doc_id") % 3).alias("label"))
    sample = sample_texts(
        corpus, labels_df, SampleLimits(texts_per_label=20, characters=1500)
    )
    assert sample == {0: ["x" * 10] * 20, 1: ["x" * 100] * 5}
