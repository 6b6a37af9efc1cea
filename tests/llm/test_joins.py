"""Test that broadcast, Bloom-filtered and plain shuffle lookup joins return the same rows."""

import pytest
from pyspark.sql import functions as F

from slatehouse.llm.joins import (
    BROADCAST_BYTES_SETTING,
    SCREEN_BYTES_SETTING,
    LookupTable,
)
from slatehouse.session import temporary_settings
from tests.llm.support import get_executed_plan
from tests.support import to_multiset, make_df

JOIN_STRATEGIES = {
    "broadcast": {},
    "screened": {BROADCAST_BYTES_SETTING: "-1"},
    "screened by one crowded block": {
        BROADCAST_BYTES_SETTING: "-1",
        SCREEN_BYTES_SETTING: "128",
    },
    "shuffled": {BROADCAST_BYTES_SETTING: "-1", SCREEN_BYTES_SETTING: "0"},
}


@pytest.mark.parametrize("way", JOIN_STRATEGIES)
def test_matches_null_duplicate_and_narrower_typed_join_keys(spark, way):
    doc_ids = [None, None, 3, 4, *range(-150, 150)]
    lookup_ids = [None, 2**40, *range(-150, 150, 3)]
    colliding_columns = dict.fromkeys(("block", "words"), F.lit("mine"))
    corpus = make_df(spark, "doc_id int", [(key,) for key in doc_ids]).withColumns(
        colliding_columns
    )
    with temporary_settings(spark, JOIN_STRATEGIES[way]):
        lookup = LookupTable(
            make_df(spark, "doc_id long", [(key,) for key in lookup_ids]), "doc_id"
        )
    join_condition = corpus["doc_id"].eqNullSafe(lookup.rows["doc_id"])
    unmatched_df = lookup.applied(
        corpus, lambda df: df.join(lookup.rows, join_condition, "left_anti")
    )
    expected = {
        (key, "mine", "mine"): doc_ids.count(key)
        for key in doc_ids
        if key not in lookup_ids
    }
    assert to_multiset(unmatched_df, *corpus.columns) == expected


def test_bloom_filter_prunes_most_unmatched_rows_before_shuffle(
    spark, without_broadcasts
):
    corpus = spark.range(100_000).toDF("doc_id")
    lookup = LookupTable(spark.range(0, 100_000, 10).toDF("doc_id"), "doc_id")
    assert lookup.joined(corpus).count() == 10_000
    assert lookup.concerning(corpus).count() < 10_200
    assert "hashpartitioning" not in get_executed_plan(lookup.concerning(corpus))


def test_skips_bloom_filter_when_key_count_exceeds_capacity(spark, without_broadcasts):
    corpus = spark.range(2000).toDF("doc_id")
    with temporary_settings(spark, {SCREEN_BYTES_SETTING: "128"}):
        joined_df = LookupTable(spark.range(1000).toDF("doc_id"), "doc_id").joined(
            corpus
        )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert joined_df.count() == 1000
