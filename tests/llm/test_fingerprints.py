"""Test the edit-distance embedding, LSH banding and candidate verification against plain Python."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slatehouse.llm.edit_embedding import embed_texts
from slatehouse.llm.fingerprints import (
    Fingerprint,
    bounded_edit_distance,
    compare_texts,
    cluster_by_edit_distance,
    fingerprint_documents,
)
from slatehouse.llm.successors import with_next_text
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, prose
from tests.support import to_multiset, make_df, collect_as_dict


def apply_random_edits(text, num_edits, seed):
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


def levenshtein(text, other):
    row = list(range(len(other) + 1))
    for i, char in enumerate(text, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    prev_row[j] + (char != other_char), prev_row[j + 1] + 1, row[-1] + 1
                )
            )
    return row[-1]


def test_embedding_is_independent_of_batching():
    texts = [prose(i, i * i) for i in range(60)] + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert (
        embed_texts(texts) == np.concatenate([embed_texts([text]) for text in texts])
    ).all()


def test_similarity_decreases_with_edit_count_including_insertions_and_deletions():
    def mean_similarity(transform):
        texts = [prose(i, 1500) for i in range(20)]
        fingerprints = Fingerprint.of_all(texts), Fingerprint.of_all(
            list(map(transform, texts, range(20)))
        )
        return np.mean(list(map(Fingerprint.likeness, *fingerprints)))

    few_edits, many_edits = (
        mean_similarity(lambda text, seed: apply_random_edits(text, n, seed))
        for n in (3, 100)
    )
    assert (
        few_edits
        > 0.9
        > many_edits
        > 0.15
        > mean_similarity(lambda _, seed: prose(seed + 50, 1500))
    )


def test_fingerprints_of_different_levels_are_comparable():
    text = prose(1, 3000)
    serialized = map(str, Fingerprint.of_all([text, text[: len(text) // 2]]))
    full, half = map(Fingerprint.parse, serialized)
    assert full.level == half.level + 1
    assert full.likeness(half) == half.likeness(full) == pytest.approx(0.5, abs=0.05)


def test_bounded_edit_distance_matches_levenshtein():
    rng = random.Random(2)
    for _ in range(2000):
        text, other = (
            "".join(rng.choices("ab😀", k=rng.randrange(9))) for _ in range(2)
        )
        limit = rng.randrange(6)
        distance = levenshtein(text, other)
        expected = distance if distance <= limit else None
        assert bounded_edit_distance(text, other, limit) == expected


def test_clusters_only_texts_within_small_edit_distance(spark):
    originals = [prose(i, 200 + 40 * i) for i in range(40)]
    lightly_edited = [
        apply_random_edits(text, 1 + i % 4, i) for i, text in enumerate(originals)
    ]
    heavily_edited = [text[:-40] + "#" * 40 for text in originals]
    clusters_df = cluster_by_edit_distance(
        documents(spark, originals + lightly_edited + heavily_edited + EDGE_CASE_TEXTS)
    )
    expected = {
        i: i - 40 * (40 <= i < 80) for i in range(120 + len(EDGE_CASE_TEXTS))
    } | {121: 120}
    assert collect_as_dict(clusters_df, "doc_id", "class_id") == expected


def test_fingerprints_edge_cases_and_very_long_texts(spark):
    long_text = prose(1, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (8, long_text),
        (8, long_text),
        (9, long_text[:-50_000] + "#"),
    ]
    corpus = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumn("fingerprint", F.lit(0))
    actual = fingerprint_documents(corpus).collect()
    fingerprints = dict(actual)
    assert (
        len(actual) == len(rows)
        and len(set(fingerprints.values())) == len(EDGE_CASE_TEXTS) + 1
    )
    assert fingerprints[0] == fingerprints[1] and fingerprints[None] == fingerprints[8]
    assert fingerprint_documents(corpus.limit(0)).isEmpty()


def test_compare_texts_uses_first_column_as_reference(spark):
    text = prose(1, 400)
    pairs_df = make_df(
        spark, "a string, b string", [(text, "#" + text), (None, ""), (text, None)]
    )
    result_df = pairs_df.select(compare_texts("a", "b")[1].alias("b")).select(
        "b.likeness", "b.edits"
    )
    shifted_similarity = Fingerprint.likeness(*Fingerprint.of_all([text, "#" + text]))
    assert result_df.collect() == [(shifted_similarity, 1), (1.0, 0), (0.0, None)]


@pytest.mark.parametrize("ids", [[], [5], [-(2**63), *range(-50, 900, 7), 2**63 - 1]])
def test_next_text_follows_id_order_and_wraps_around(spark, ids):
    corpus = make_df(
        spark, DOCUMENTS_SCHEMA, [(doc_id, str(doc_id)) for doc_id in ids]
    ).withColumn("own", F.lit(0))
    expected = dict(zip(ids, map(str, ids[1:] + ids[:1])))
    assert (
        collect_as_dict(
            with_next_text(corpus, range_documents=4), "doc_id", "next_text"
        )
        == expected
    )


def test_next_text_handles_duplicate_and_null_ids(spark):
    corpus = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, "a"), (1, "a"), (None, "n"), (2, None)]
    )
    actual = to_multiset(with_next_text(corpus, range_documents=1))
    assert set(actual) == {(None, "n", "a"), (1, "a", "a"), (1, "a", ""), (2, "", "n")}
