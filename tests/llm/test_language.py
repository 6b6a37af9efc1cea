"""Test forward-backward against a sum over all paths, and the language model on held-out text."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from slatehouse.llm.chain import forward_backward
from slatehouse.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    detect_language_spans,
)
from slatehouse.llm.language_model import LanguageModel
from slatehouse.llm.queries import document_languages, read_corpus_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
)
from tests.support import to_multiset, make_df, collect_as_dict


@pytest.fixture(scope="module")
def model():
    examples = {
        lang: [prose(seed, 300, lang) for seed in range(9)] for lang in SYLLABLES
    }
    return LanguageModel.train(examples)


def test_marginals_and_transition_counts_match_brute_force():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    starts = np.array([True, False, False, False, True, False])
    marginals = np.zeros((3, 6))
    counts = np.zeros((3, 3))
    for path in product(range(3), repeat=6):
        steps = [
            step for step, is_start in zip(pairwise(path), starts[1:]) if not is_start
        ]
        weight = np.exp(
            emissions[path, range(6)].sum() + sum(transitions[step] for step in steps)
        )
        marginals[path, range(6)] += weight
        np.add.at(counts, tuple(zip(*steps)), weight)
    actual = forward_backward(emissions, transitions, starts)
    total_weight = marginals[:, 0].sum()
    assert actual.marginals == pytest.approx(marginals / total_weight, abs=1e-5)
    assert actual.transition_counts == pytest.approx(counts / total_weight, abs=1e-5)


def test_evidence_propagates_through_self_transitions_and_stops_at_sequence_boundary():
    emissions = np.zeros((2, 1000))
    starts = np.isin(np.arange(1000), [0, 900])
    emissions[0, 450] = 3
    actual = forward_backward(emissions, 7 * np.eye(2), starts).marginals[0]
    expected = 0.5 + np.tanh(1.5) / 2 * np.tanh(3.5) ** np.abs(np.arange(900) - 450)
    assert actual == pytest.approx([*expected, *[0.5] * 100], abs=1e-3)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = document_languages(spark, sample_dir).where("held_out")
    eval_pdf = held_out_df.join(labels_df, "doc_id").toPandas()
    assert (eval_pdf.lang == eval_pdf.lang_pred).mean() > 0.98


def test_detects_language_switches_at_exact_word_boundaries(spark, model):
    segments = {
        "bb": prose(50, 12, "bb"),
        "aa": prose(51, 40, "aa"),
        "cc": prose(52, 8, "cc"),
    }
    text = "😀 " + ". ".join(segments.values())
    corpus = documents(spark, [None, segments["cc"], text])
    spans = detect_language_spans(corpus, model).where("doc_id = 2").collect()
    assert [(span.lang, text[span.start : span.end]) for span in spans] == list(
        segments.items()
    )
    prediction = identify_languages(corpus, model).collect()[2]
    assert prediction == (2, "aa", pytest.approx(40 / 60, abs=0.02))
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    mixed_text = " ".join(prose(1, 30, lang) for lang in SYLLABLES)
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:5]),
        (5, "\u0301"),
        (6, mixed_text),
        (7, "kalo"),
        (7, "kalo"),
    ]
    rows.append((None, prose(2, 20_000, "aa") + " " + prose(2, 200_000, "bb")))
    corpus = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict(score=F.lit(7), verdict=F.lit(7))
    )
    predictions = identify_languages(corpus, model).collect()
    assert [row[1:] for row in predictions[:6]] == [("und", 0.0)] * 6
    assert [row.lang_pred for row in predictions[7:]] == ["aa", "aa", "bb"]
    assert to_multiset(filter_by_language_score(corpus, model), "doc_id", "score") == {
        (7, 7): 2,
        (None, 7): 1,
    }


@pytest.mark.parametrize(("lang", "expected"), [(None, "und"), ("aa", "aa")])
def test_model_trained_on_zero_or_one_language(spark, lang, expected):
    corpus = make_df(
        spark, f"{DOCUMENTS_SCHEMA}, lang string", [(1, "kalo", lang), (2, None, "bb")]
    )
    model = fit_language_model(corpus)
    actual = collect_as_dict(identify_languages(corpus, model), "doc_id", "lang_pred")
    assert actual == {1: expected, 2: "und"}
    assert to_multiset(filter_by_language_score(corpus, model), "doc_id") == {(1,): 1}
    assert identify_languages(corpus.limit(0), model).isEmpty()
