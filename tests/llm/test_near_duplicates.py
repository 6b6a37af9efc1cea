"""Test DartMinHash against its definition, and clustering against a brute-force pairwise comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from slatehouse.llm.darts import compute_dart_signatures
from slatehouse.llm.near_duplicates import (
    ShingleSimilarity,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from slatehouse.llm.words import mix_hash
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    documents,
    prose,
    shingles,
    replace_random_words,
)
from tests.support import to_multiset, make_df, collect_as_dict


def are_alike(first, second):
    intersection_size = (first & second).total()
    return intersection_size > 0 and intersection_size / (first | second).total() >= 0.8


@pytest.mark.parametrize("elements", [1, 5, 300, 30_000])
def test_signature_collision_rate_matches_weighted_jaccard_similarity(elements):
    weights = np.random.default_rng(elements).uniform(0.1, 4, (2, elements))
    hashes = np.tile(mix_hash(np.arange(elements, dtype=np.uint64)), 2)
    first, second = compute_dart_signatures(
        hashes, weights.ravel(), np.repeat([0, 1], elements), 2, 4000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (first == second).mean() == pytest.approx(similarity, abs=0.03)


@pytest.fixture(scope="module")
def families():
    """Return test texts and their expected clusters.

    Covers loosely similar groups, a transitive chain, a shared template with unique content,
    exact duplicates and a pair of very long texts.
    """
    texts = []
    for group_id, size in enumerate([2, 5, 90]):
        base_text = prose(group_id, 150)
        texts += [
            replace_random_words(base_text, 1 + i % 5, 100 * group_id + i)
            for i in range(size)
        ]
    texts += [replace_random_words(text, 1, i) for i, text in enumerate(texts[-40:])]
    for step in range(25):
        texts.append(replace_random_words(texts[-1], 2, step + 500))
    texts += [f"{prose(7, 100)} {prose(i + 900, 20)}" for i in range(30)]
    long_text = prose(8, 60_000)
    texts += texts[:20] + [
        long_text,
        replace_random_words(long_text, 900, 0),
        "la " * 99,
        "la " * 30,
    ]
    return texts, brute_force_clusters(list(map(shingles, texts)), are_alike)


def test_clusters_match_brute_force(spark, families):
    texts, expected = families
    assert 40 < len(set(expected.values())) < 120
    assert (
        collect_as_dict(
            cluster_near_duplicates(documents(spark, texts)), "doc_id", "class_id"
        )
        == expected
    )


def test_large_cluster_stays_connected_across_blocks(
    spark, families, without_broadcasts
):
    texts, expected = families
    clusters_df = cluster_near_duplicates(documents(spark, texts), block_documents=8)
    assert collect_as_dict(clusters_df, "doc_id", "class_id") == expected


def test_prunes_candidates_that_only_share_a_template(spark):
    texts = [f"{prose(7, 100)} {prose(i, 20)}" for i in range(10, 40)]
    candidates_df = documents(spark, [*texts, texts[0] + " more"]).withColumn(
        "circle", F.lit(0)
    )
    assert sorted(ShingleSimilarity().may_link(candidates_df).collect()) == [
        (0, 0),
        (0, 30),
    ]


def test_keeps_one_document_per_cluster_for_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "Few words."),
        (11, "few WORDS"),
        (12, "few others"),
    ]
    rows += [(20, prose(1, 40))] * 3 + [(21, prose(1, 40)), (None, "x"), (None, "x")]
    colliding_columns = dict.fromkeys(
        ("class_id", "count", "row", "keys"), F.lit("mine")
    )
    corpus = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(colliding_columns)
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    expected_unique = dict.fromkeys(
        ((doc_id, "mine") for doc_id in (0, 2, 3, 4, 5, 6, 10, 12, 20)), 1
    )
    assert to_multiset(deduplicated_df, "doc_id", "class_id") == expected_unique | {
        (None, "mine"): 2
    }


def test_empty_corpus_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
