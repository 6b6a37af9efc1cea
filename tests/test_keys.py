"""Tests for surrogate key maintenance and user erasure on the published fact table."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from slatehouse.catalog import discover_queries
from slatehouse.cli import main
from slatehouse.functions.times import END_OF_TIME
from slatehouse.plans.loading import keys, raw, staged, upkeep
from slatehouse.plans.users import erasure, updates
from slatehouse.session import temporary_settings
from tests.support import (
    at,
    to_multiset,
    event,
    make_df,
    collect_as_dict,
    raw_rows,
    staged_rows,
    write_tables,
)

MON, TUE = "2023-01-02", "2023-01-03"


@pytest.fixture
def keyed(spark, warehouse):
    scd_fields = dict(
        effective_date=at("2020-01-01"), expiration_date=END_OF_TIME, is_current=True
    )
    users = [
        dict(user_sk=1, user_id="u", **scd_fields),
        dict(user_sk=2, user_id="v", **scd_fields),
    ]
    events = [event(event_id, MON, user_id="u") for event_id in "ab"] + [
        event("c", TUE, user_id="v")
    ]
    tables = {
        "dim_user_type2": make_df(spark, "dim_user_type2", users),
        "dim_verb": make_df(spark, "dim_verb", [(7, "x", None, True)]),
        "fact_events": make_df(spark, "fact_events", events),
    }
    upkeep.bootstrap(warehouse, tables)
    keys.add_keys(warehouse)
    return warehouse


def test_merge_recomputes_keys_only_for_upserted_rows(spark, keyed):
    staged.merge_staged(keyed, staged_rows(spark, ("x", "a", MON)))
    actual = to_multiset(keyed.fact.read(), "id", "user_sk", "verb_sk")
    assert sorted(actual) == [("a", -1, 7), ("b", 1, -1), ("c", 2, -1)]


def test_load_assigns_keys_to_new_rows_without_rewriting_other_partitions(spark, keyed):
    previous_version = keyed.fact.version()
    raw.load_raw(
        keyed, raw_rows(spark, ("d", TUE, f"{TUE} 08:00:00.0"), user_id="u"), None
    )
    assert collect_as_dict(keyed.fact.read(), "id", "user_sk") == dict(
        a=1, b=1, c=2, d=1
    )
    assert set(previous_version.folders) < set(keyed.fact.version().folders)


def test_backdated_change_rewrites_only_partitions_with_changed_keys(spark, keyed):
    changes = [
        dict(change_id=1, user_id="v", grade_level="1", changed_at=at(MON)),
        dict(change_id=2, user_id="u", grade_level="1", changed_at=at(TUE)),
    ]
    previous_users_df = keyed.users.read()
    previous_version = keyed.fact.version()
    updates.apply_late_changes(keyed, make_df(spark, "user_changes", changes))
    assert keys.rekey_users(keyed, previous_users_df) == [TUE]
    assert collect_as_dict(keyed.fact.read(), "id", "user_sk") == dict(a=1, b=1, c=3)
    assert keyed.fact.version().differing_partitions(previous_version) == {TUE}


def test_rekeying_computes_histories_once_and_does_not_materialize_counts(
    spark, keyed, actions
):
    changes = [dict(change_id=1, user_id="v", grade_level="1", changed_at=at(MON))]
    previous_users_df = keyed.users.read()
    updates.apply_late_changes(keyed, make_df(spark, "user_changes", changes))
    (users_write,) = (
        action for action in actions if action.target.startswith(keyed.users.path)
    )
    assert "Window" not in users_write.plan

    actions.clear()
    assert keys.rekey_users(keyed, previous_users_df) == [TUE]
    assert not any("is_followed" in action.plan for action in actions)
    # Two writes scan the fact table: one for the changed keys and one for the corrected partitions.
    assert (
        sum(action.reads(keyed.fact.path) for action in actions if action.target) == 2
    )


def test_rekeying_preserves_duplicates_and_rows_with_null_user_id_or_batch_date(
    spark, keyed
):
    duplicate = event("d", TUE, user_id="v")
    null_batch_event = event("e", TUE, user_id="v", batch_date=None)
    wrong_batch_event = event("f", "2022-12-01", user_id="v", batch_date=TUE)
    edge_cases = [
        duplicate,
        duplicate,
        null_batch_event,
        wrong_batch_event,
        event(None, TUE),
    ]
    keyed.fact.append(keys.as_stored(keyed, make_df(spark, "fact_events", edge_cases)))
    previous_users_df = keyed.users.read()
    assert keys.rekey_users(keyed, previous_users_df) == []
    changes = [dict(change_id=1, user_id="v", grade_level="1", changed_at=at(MON))]
    updates.apply_late_changes(keyed, make_df(spark, "user_changes", changes))
    assert keys.rekey_users(keyed, previous_users_df) == [TUE, None]
    unique_rows = [("a", 1), ("b", 1), ("c", 3), ("e", 3), ("f", 2), (None, -1)]
    assert to_multiset(keyed.fact.read(), "id", "user_sk") == dict.fromkeys(
        unique_rows, 1
    ) | {("d", 3): 2}


@pytest.mark.parametrize(
    ("query", "writes", "first_key"),
    [("rekey_facts_after_user_changes", 2, 5000), ("add_surrogate_keys", 1, 0)],
)
def test_facts_are_shuffled_once_per_write_when_users_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch, capsys, query, writes, first_key
):
    user_ids = [f"user {i}" for i in range(5000)]
    scd_fields = dict(
        effective_date=at("2020-01-01"), expiration_date=END_OF_TIME, is_current=True
    )
    change = dict(grade_level="1", changed_at=at(MON))
    tables = {
        "dim_user_type2": [
            dict(user_sk=i, user_id=uid, **scd_fields) for i, uid in enumerate(user_ids)
        ],
        "user_changes": [
            dict(change_id=i, user_id=uid, **change) for i, uid in enumerate(user_ids)
        ],
        "fact_events": [event(uid, TUE, user_id=uid) for uid in user_ids],
    }
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        facts_df = discover_queries()[query](spark, write_tables(tmp_path, tables))
    shuffles = re.findall(
        r"\) Exchange\nInput .*elt_created_at", capsys.readouterr().out
    )
    assert len(shuffles) == writes
    assert collect_as_dict(facts_df, "id", "user_sk") == {
        uid: sk for sk, uid in enumerate(user_ids, first_key)
    }


def test_new_dimension_member_rekeys_only_partitions_that_reference_it(spark, keyed):
    staged.merge_staged(keyed, staged_rows(spark, ("y", "d", TUE)))
    previous_version = keyed.fact.version()
    main(["insert", keyed.location, "dim_verb", "VALUES (8, 'y', NULL, true)"])
    assert collect_as_dict(keyed.fact.read(), "id", "verb_sk") == dict(
        a=-1, b=-1, c=-1, d=8
    )
    assert keyed.fact.version().differing_partitions(previous_version) == {TUE}


def test_erasure_purges_user_from_all_files_without_rewriting_other_partitions(
    spark, warehouse
):
    fact_table = warehouse.fact
    events = [event("a", MON, user_id="stays"), event("b", TUE, user_id="left")]
    fact_table.overwrite(make_df(spark, "fact_events", events))
    monday_files = fact_table.read([MON]).inputFiles()
    assert (
        erasure.erase_users([fact_table], make_df(spark, "user_id string", [("left",)]))
        == []
    )
    files = Path(fact_table.path).rglob("*.parquet")
    stored_user_ids = [
        uid
        for path in files
        for uid in pq.ParquetFile(path).read()["user_id"].to_pylist()
    ]
    assert sorted(stored_user_ids, key=str) == [None, "stays"]
    assert fact_table.read([MON]).inputFiles() == monday_files


def test_quarantine_keeps_distinct_rejected_rows_with_same_roster_no(spark, warehouse):
    for name in ("Ada", "Ben", "Ben"):
        roster_df = make_df(
            spark, "user_roster", [{"roster_no": 7, "first_name": name}]
        )
        updates.initialize_from_roster(warehouse, roster_df, at(MON))
    rejected_df = warehouse.quarantine("user_roster").read()
    assert collect_as_dict(rejected_df, "first_name", "roster_no") == {
        "Ada": 7,
        "Ben": 7,
    }
