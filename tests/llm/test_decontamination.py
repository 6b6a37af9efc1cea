"""Test the containment search against a brute-force comparison of all document-item pairs."""

import numpy as np
from pyspark.sql import functions as F

from slatehouse.catalog import get_expected_sql
from slatehouse.llm import decontamination
from slatehouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    compute_signature_bits,
)
from slatehouse.llm.queries import benchmark_leaks
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    shingles,
    words,
)
from tests.support import assert_matches_sql, to_multiset, make_df

ITEMS_SCHEMA = "item_id long, text string"


def test_finds_full_and_partial_matches_in_documents_of_any_size(spark):
    items = [prose(i, size) for i, size in enumerate([5, 6, 14, 40, 70, 300, 2000])]
    texts = []
    for i, item in enumerate(items):
        item_words = item.split()
        for size in (0, 30, 900, 60_000 if i % 3 == 0 else 3000):
            filler = words(1000 + size + i, size)
            for fraction in (0.3, 0.55, 0.7, 1.0):
                excerpt = item_words[: round(len(item_words) * fraction)]
                texts.append(
                    " ".join(filler[: size // 2] + excerpt + filler[size // 2 :])
                )
        swapped_halves = (
            item_words[len(item_words) // 2 :]
            + words(i + 99, 50)
            + item_words[: len(item_words) // 2]
        )
        texts += [" ".join(swapped_halves), ", ".join(item_words).upper()]
    texts, items = texts + EDGE_CASE_TEXTS, items + EDGE_CASE_TEXTS + [
        "four words are few"
    ]

    shingles_by_item = [shingles(item).keys() for item in items]
    expected = {
        (doc_id, item_id, len(doc_shingles & item_shingles), len(item_shingles))
        for doc_id, doc_shingles in enumerate(shingles(text).keys() for text in texts)
        for item_id, item_shingles in enumerate(shingles_by_item)
        if item_shingles and 2 * len(doc_shingles & item_shingles) >= len(item_shingles)
    }
    matches_df = find_contamination(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, list(enumerate(items)))
    )
    assert len(expected) > 70
    assert to_multiset(matches_df.drop("containment")) == dict.fromkeys(expected, 1)


def test_common_phrase_does_not_cause_candidate_explosion(spark, monkeypatch):
    candidate_dfs = []
    original_candidates = decontamination._candidates

    def record_candidates(*args):
        candidate_dfs.append(original_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(decontamination, "_candidates", record_candidates)
    phrase = "which of the following statements is true"
    items = [f"{phrase} {prose(i, 20)}" for i in range(200)]
    texts = [f"{prose(1000 + i, 50)} {phrase}" for i in range(300)] + [items[7]]
    matches_df = find_contamination(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, list(enumerate(items)))
    )
    assert to_multiset(matches_df, "doc_id", "item_id") == {(300, 7): 1}
    assert candidate_dfs[0].count() <= len(items)


def test_benchmark_leaks_matches_reference_sql(spark, sample_dir):
    leaks_df = benchmark_leaks(spark, sample_dir)
    assert_matches_sql(leaks_df, get_expected_sql(benchmark_leaks), sample_dir)


def test_signature_bits_increase_with_document_size_and_decrease_with_item_size():
    bits = compute_signature_bits(0.5, 1e-9)
    assert (np.diff(bits[5:, 3]) >= 0).all() and (np.diff(bits[20, :15]) <= 0).all()
    assert bits[20, 12] < 16


def test_handles_duplicates_null_ids_and_column_name_collisions(
    spark, without_broadcasts
):
    item = prose(1, 20)
    rows = [(1, item)] * 2 + [(None, item), (2, prose(2, 20))] * 2 + [(3, None)]
    corpus = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict(item_id=F.lit(9), sketch=F.lit("s"))
    )
    benchmark = make_df(spark, ITEMS_SCHEMA, [(None, item), (5, item), (5, item)])
    matches = to_multiset(
        find_contamination(corpus, benchmark.withColumn("doc_id", F.lit(0))),
        "doc_id",
        "item_id",
    )
    assert matches == {(1, None): 1, (1, 5): 1, (None, None): 1, (None, 5): 1}
    clean_rows = to_multiset(
        drop_contaminated(corpus, benchmark), "doc_id", "item_id", "sketch"
    )
    assert clean_rows == {(2, 9, "s"): 2, (3, 9, "s"): 1}


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    text = prose(1, 20)
    assert find_contamination(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, text)])
    ).isEmpty()
    assert find_contamination(
        documents(spark, [text]), make_df(spark, ITEMS_SCHEMA, [])
    ).isEmpty()
