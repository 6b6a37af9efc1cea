"""Tests for the warehouse state after a load: published, held and quarantined rows, and statuses."""

from datetime import timedelta
from pathlib import Path

import pytest

from slatehouse.operators.merge import merge_into
from slatehouse.plans.loading import amendments, publish, queries, raw, staged, upkeep
from slatehouse.plans.reports import summaries
from slatehouse.schemas import EVENT_KEY
from tests.support import (
    LOAD_TIME,
    at,
    to_multiset,
    event,
    event_file,
    make_df,
    manifest,
    collect_as_dict,
    raw_rows,
    record,
    staged_rows,
    write_tables,
)

MON = "2023-01-02"
TUE = "2023-01-03"
WED = "2023-01-04"


def ingest(warehouse, expected_counts, *files):
    spark = warehouse.spark
    manifest_df = None if expected_counts is None else manifest(spark, expected_counts)
    statuses = raw.ingest_files(
        warehouse, make_df(spark, "event_files", files), LOAD_TIME, manifest_df
    )
    return collect_as_dict(statuses, "batch_date", "status")


def published_ids(warehouse):
    return sorted(key for (key,) in warehouse.fact.read().select("id").collect())


def test_batch_with_only_a_truncated_file_is_reported_empty(warehouse):
    # The malformed JSON is synthetic test data.
    truncated_file = event_file(f"{MON}_a.json", TUE) | {"content": '[{"id": '}
    assert ingest(warehouse, None, truncated_file, event_file("notes.json", TUE)) == {
        MON: "EMPTY"
    }


def test_latest_arriving_file_takes_precedence_regardless_of_load_order(warehouse):
    for name, arrived_at in (("new", WED), ("old", TUE)):
        event_record = record("a", f"{MON} 08:00:00.0", verb=name)
        ingest(
            warehouse, None, event_file(f"{MON}_{name}.json", arrived_at, event_record)
        )
    assert collect_as_dict(warehouse.fact.read(), "id", "verb") == {"a": "new"}


def test_incremental_load_merges_only_new_and_superseding_files(spark, warehouse):
    def ingest_file(name, hour, *keys):
        records = (record(key, f"{MON} 08:00:00.0", verb=name) for key in keys)
        source_file = event_file(f"{MON}_{name}.json", f"{TUE} {hour}:00", *records)
        files_df = make_df(spark, "event_files", [source_file])
        return raw.ingest_increment(warehouse, files_df, LOAD_TIME).first().source_rows

    assert ingest_file("first", "01", "a", "b") == 2
    initial_files = set(warehouse.fact.read().inputFiles())
    assert ingest_file("newest", "05", "c") == 1
    assert initial_files < set(warehouse.fact.read().inputFiles())
    assert ingest_file("delayed", "03", "b", "c") == 3
    assert collect_as_dict(warehouse.fact.read(), "id", "verb") == dict(
        a="first", b="delayed", c="newest"
    )


def test_batch_held_for_deleted_event_is_published_with_replace_days(spark, warehouse):
    def make_file(*keys):
        return event_file(
            f"{MON}_a.json", TUE, *(record(key, f"{MON} 08:00:00.0") for key in keys)
        )

    ingest(warehouse, {MON: 2}, make_file("a", "b"))
    assert ingest(warehouse, {MON: 1}, make_file("a")) == {MON: "HELD"}
    raw.load_from_raw_zone(
        warehouse, [MON], manifest(spark, {MON: 7}), replace_days=True
    )
    assert published_ids(warehouse) == ["a", "b"]
    raw.load_from_raw_zone(warehouse, [MON], replace_days=True)
    assert published_ids(warehouse) == ["a"]


def test_invalid_raw_rows_are_quarantined_once_with_original_values(spark, warehouse):
    raw_df = raw_rows(
        spark,
        ("a", MON, f"{MON} 08:00:00.0"),
        (None, MON, f"{MON} 09:00:00.0"),
        ("b", TUE, "noon"),
        ("c", None, None),
    )
    for _ in range(2):
        statuses = raw.load_raw(warehouse, raw_df, manifest(spark, {MON: 1, TUE: 0}))
        assert collect_as_dict(statuses, "batch_date", "status") == {
            MON: "PUBLISHED",
            TUE: "EMPTY",
        }
    assert collect_as_dict(
        warehouse.quarantine("raw_events").read(), "reason", "time_stamp"
    ) == {
        "NO_ID": f"{MON} 09:00:00.0",
        "BAD_TIME": "noon",
        "NO_BATCH": None,
    }


def test_merge_action_counts_exclude_previous_loads(spark, warehouse):
    raw.load_raw(warehouse, raw_rows(spark, ("a", MON, f"{MON} 08:00:00.0")), None)
    statuses = raw.load_raw(warehouse, raw_rows(spark, (None, MON, None)), None)
    assert to_multiset(statuses, "status", "inserted_rows", "row_count") == {
        ("EMPTY", 0, 1): 1
    }


def test_strict_load_checks_row_count_of_batch_without_valid_rows(spark, warehouse):
    warehouse.fact.overwrite(make_df(spark, "fact_events", [event("a", MON)]))
    raw_df = raw_rows(spark, (None, MON, f"{MON} 08:00:00.0"), ("b", TUE, None))
    raw.load_raw_strict(warehouse, raw_df, manifest(spark, {MON: 1, TUE: 1}))
    statuses = collect_as_dict(warehouse.batch_status.read(), "batch_date", "status")
    assert statuses == {MON: "PUBLISHED", TUE: "HELD"}


def test_reverting_noop_publish_preserves_previous_publish(spark, tmp_path):
    rows = [
        event("b", MON, stage_no=1, branch_name="x"),
        event(None, MON, stage_no=2, branch_name="y"),
    ]
    data_dir = write_tables(
        tmp_path, {"fact_events": [event("a", MON)], "staged_events": rows}
    )
    assert to_multiset(queries.revert_last_publish(spark, data_dir), "id") == {
        ("a",): 1,
        ("b",): 1,
    }


def test_held_batches_are_quarantined_and_every_batch_gets_a_status(spark, warehouse):
    staged_df = staged_rows(spark, ("x", "a", MON), ("x", None, MON), ("y", "b", TUE))
    staged.publish_passing_batches(
        warehouse, staged_df, manifest(spark, {MON: 1, TUE: 5})
    )
    assert published_ids(warehouse) == ["a"]
    quarantined_df = warehouse.quarantine("staged_events").read()
    assert collect_as_dict(quarantined_df, "id", "reason") == {
        None: "NO_ID",
        "b": "HELD",
    }
    statuses = collect_as_dict(warehouse.batch_status.read(), "branch_name", "status")
    assert statuses == {"x": "PUBLISHED", "y": "HELD"}


def test_restart_resumes_interrupted_batch_and_skips_completed_batches(
    spark, warehouse
):
    staged_df = staged_rows(spark, ("x", "a", MON), ("x", "b", MON), ("y", "a", MON))
    manifest_df = manifest(spark, {MON: 2})
    publish_calls = []

    def fail_on_second_publish(days):
        publish_calls.append(days)
        if len(publish_calls) == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        staged.publish_in_order(
            warehouse, staged_df, manifest_df, fail_on_second_publish
        )
    assert to_multiset(warehouse.batch_status.read(), "branch_name") == {("x",): 1}
    staged.publish_in_order(warehouse, staged_df, manifest_df, fail_on_second_publish)
    assert len(publish_calls) == 3
    assert collect_as_dict(warehouse.fact.read(), "id", "verb") == {"a": "y", "b": "x"}
    assert collect_as_dict(
        warehouse.batch_status.read(), "branch_name", "row_count"
    ) == {"x": 2, "y": 2}


def test_first_publish_commits_one_batch_after_recording_earlier_held_batches(
    spark, warehouse
):
    staged_df = staged_rows(
        spark, ("w", "a", WED), ("x", "b", TUE), ("y", "c", MON), ("z", "d", WED)
    )

    def fail_on_publish(days):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        staged.publish_in_order(
            warehouse,
            staged_df,
            manifest(spark, {MON: 1, TUE: 1, WED: 9}),
            fail_on_publish,
        )
    assert published_ids(warehouse) == ["b"]
    assert collect_as_dict(warehouse.batch_status.read(), "branch_name", "status") == {
        "w": "HELD"
    }


def test_second_merge_labels_unmatched_existing_rows_as_kept(spark, warehouse):
    staged.merge_staged(warehouse, staged_rows(spark, ("x", "a", MON), ("x", "b", MON)))
    warehouse.table("staged_events").overwrite(
        staged_rows(spark, ("y", "b", MON), ("y", "c", MON))
    )
    actions = collect_as_dict(
        queries.merge_upsert_events(spark, warehouse.location), "id", "action"
    )
    assert actions == {"a": "KEPT", "b": "UPDATED", "c": "INSERTED"}
    assert "action" not in warehouse.fact.read().columns


def test_unchanged_redelivery_does_not_rewrite_partitions(spark, warehouse):
    files_after_load = []
    for name in ("first", "again"):
        source_file = event_file(
            f"{MON}_{name}.json", TUE, record("a", f"{MON} 08:00:00.0")
        )
        raw.ingest_increment(warehouse, make_df(spark, "event_files", [source_file]))
        files_after_load.append(warehouse.fact.read().inputFiles())
    assert files_after_load[0] == files_after_load[1] != []


def test_amendment_deletes_and_moves_events_unless_malformed(spark, warehouse):
    def make_upload(upload_no, *keys_and_days):
        records = (record(key, f"{day} 08:00:00.0") for key, day in keys_and_days)
        return event_file(f"{MON}_a.json", WED, *records) | {"upload_no": upload_no}

    def reload(expected_counts, *uploads):
        uploads_df = make_df(spark, "file_uploads", uploads)
        manifest_df = manifest(spark, expected_counts)
        statuses = amendments.reload_amended(
            warehouse, uploads_df, manifest_df, LOAD_TIME
        )
        return collect_as_dict(statuses, "batch_date", "status")

    assert reload({MON: 2}, make_upload(1, ("a", MON), ("b", MON))) == {
        MON: "PUBLISHED"
    }
    # The malformed JSON is synthetic test data.
    malformed_upload = make_upload(3) | {"content": '[{"id": '}
    statuses = reload(
        {MON: 0, TUE: 1, WED: 4}, make_upload(2, ("a", TUE)), malformed_upload
    )
    assert statuses == {MON: "EMPTIED", TUE: "PUBLISHED", WED: "EMPTY"}
    assert collect_as_dict(warehouse.fact.read(), "id", "batch_date") == {"a": TUE}
    assert to_multiset(warehouse.quarantine("file_uploads").read(), "upload_no") == {
        (3,): 1
    }


def test_nightly_loads_avoid_repeated_export_scans_and_deduplication(
    spark, tmp_path, actions
):
    def make_nightly_file(day, *keys):
        records = (record(key, f"{MON} 08:00:00.0", verb=day) for key in keys)
        return event_file(f"{day}_a.json", day, *records)

    tables = {
        "fact_events": [event(key, MON) for key in ("a", "a", None)]
        + [event("z", TUE)],
        "event_files": [
            make_nightly_file(TUE, "a", "b", "b", None),
            make_nightly_file(WED, "b", "c"),
        ],
        "batch_manifest": [(1, "hub", MON, 5)],
    }
    statuses = queries.release_held_batches(spark, write_tables(tmp_path, tables))
    # One scan lists the dates in the export, and one reads Monday's rows.
    assert sum(action.reads("fact_events.parquet") for action in actions) == 2
    assert sum("max_by" in action.plan for action in actions) == 2
    outcomes = to_multiset(statuses, "status", "waiting_events", "row_count")
    assert outcomes == {("HELD", 2, 4): 1, ("RELEASED", 3, 5): 1}


def test_revert_skips_versions_that_only_materialize_partitions(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path, {"fact_events": [event("a", MON), event("b", TUE)]}
    )
    fact = warehouse.fact
    fact.adopt(f"{data_dir}/fact_events.parquet")
    fact.append(make_df(spark, "fact_events", [event("c", MON)]))
    fact.give_own_files([MON, WED])
    assert all(fact.path in file for file in fact.read([MON]).inputFiles())
    assert published_ids(warehouse) == ["a", "b", "c"]
    fact.revert()
    assert published_ids(warehouse) == ["a", "b"]


def test_merge_joins_late_rows_but_skips_join_for_new_partition(
    spark, warehouse, actions
):
    fact = warehouse.fact
    fact.overwrite(
        make_df(spark, "fact_events", [event(key, MON) for key in ("a", "a", None)])
    )
    keys = [("a", MON), ("b", MON), ("c", None), *((str(i), TUE) for i in range(40))]
    rows = [event(key, TUE, verb="new") | {"batch_date": day} for key, day in keys]
    merge_into(fact, make_df(spark, "fact_events", rows), EVENT_KEY)
    assert actions[-1].plan.count("Join ") == 2
    expected = {(*key, "new"): 1 for key in keys} | {
        ("a", MON, "new"): 2,
        (None, MON, None): 1,
    }
    assert to_multiset(fact.read(), *EVENT_KEY, "verb") == expected


def test_insert_only_merge_does_not_rewrite_files(spark, warehouse):
    warehouse.fact.overwrite(
        make_df(spark, "fact_events", [event("a", MON, verb="kept")])
    )
    files_before = set(warehouse.fact.read().inputFiles())
    staged_df = staged_rows(spark, ("x", "a", MON), ("x", "b", MON))
    staged.merge_staged(warehouse, staged_df, update=False)
    assert files_before < set(warehouse.fact.read().inputFiles())
    assert collect_as_dict(warehouse.fact.read(), "id", "verb") == {
        "a": "kept",
        "b": "x",
    }


def test_expire_branches_drops_stale_branches_and_is_idempotent(spark, warehouse):
    rows = [
        event("a", MON, branch_name=name, elt_created_at=at(day))
        for name, day in (("old", MON), ("mixed", MON), ("mixed", TUE))
    ]
    staging = warehouse.table("staged_events")
    staging.overwrite(make_df(spark, "staged_events", rows))
    reports = [
        staged.expire_branches(staging, at(WED), timedelta(days=1)) for _ in range(2)
    ]
    staging.free_own_folders(keep=staging.version().folders)
    assert collect_as_dict(reports[0], "branch_name", "rows_left") == {
        "old": 0,
        "mixed": 2,
    }
    assert collect_as_dict(reports[1], "branch_name", "action") == {"mixed": "KEPT"}
    partition_dirs = {
        path.parent.name for path in Path(staging.path).rglob("*.parquet")
    }
    assert partition_dirs == {"branch_name=mixed"}


def test_bootstrap_resets_dimensions_and_preserves_facts(spark, warehouse):
    for verb_sk, verb in enumerate(["first", "second"]):
        seed_tables = {
            "dim_verb": make_df(spark, "dim_verb", [(verb_sk, verb, None, True)]),
            "fact_events": make_df(spark, "fact_events", [event(verb, MON)]),
        }
        upkeep.bootstrap(warehouse, seed_tables)
    assert to_multiset(warehouse.table("dim_verb").read(), "verb") == {("second",): 1}
    assert published_ids(warehouse) == ["first"]
    assert warehouse.users.exists() and warehouse.users.read().isEmpty()


def test_maintenance_rewrites_only_affected_partitions(spark, warehouse):
    rows = [
        ("a", MON, "opened"),
        ("b", TUE, "opened"),
        ("b", TUE, "opened"),
        ("c", WED, " Opened"),
    ]
    seed_tables = {
        "dim_verb": make_df(spark, "dim_verb", [(1, "opened", None, True)]),
        "fact_events": make_df(
            spark, "fact_events", [event(k, day, verb=v) for k, day, v in rows]
        ),
    }
    upkeep.bootstrap(warehouse, seed_tables)
    for maintenance_job, day in (
        (upkeep.remove_repeats, TUE),
        (upkeep.repair_spelling, WED),
    ):
        previous_version = warehouse.fact.version()
        maintenance_job(warehouse)
        assert warehouse.fact.version().differing_partitions(previous_version) == {day}
    assert collect_as_dict(warehouse.fact.read(), "id", "verb") == dict.fromkeys(
        "abc", "opened"
    )


def test_summary_refresh_overwrites_only_merged_partitions(spark, warehouse):
    warehouse.fact.overwrite(
        make_df(spark, "fact_events", [event("a", MON), event("b", TUE)])
    )
    summary = summaries.daily_summary_table(warehouse)
    summaries.refresh_summary_partitions(warehouse)
    monday_files = summary.read([MON]).inputFiles()
    merged_days = staged.merge_staged(warehouse, staged_rows(spark, ("x", "b", TUE)))
    summaries.refresh_summary_partitions(warehouse, merged_days)
    assert collect_as_dict(summary.read(), "batch_date", "verb") == {
        MON: None,
        TUE: "x",
    }
    assert summary.read([MON]).inputFiles() == monday_files
