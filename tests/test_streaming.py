"""Tests for streaming jobs with different micro-batch splits, late data and crash recovery."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from slatehouse.catalog import discover_queries, get_expected_sql
from slatehouse.functions.times import END_OF_TIME
from slatehouse.schemas import SCHEMAS
from slatehouse.session import temporary_settings
from slatehouse.sources.table import Table
from slatehouse.streaming import activity, backfill, dedupe, ingest, users
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    event,
    event_file,
    make_df,
    manifest,
    collect_as_dict,
    record,
    run_cases_concurrently,
)

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}
DAY = "2023-01-02"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a file source and runs a job from its checkpoint."""

    def run(table_name, rows, job):
        source_path = str(tmp_path / "feed")
        make_df(spark, table_name, rows).write.mode("append").parquet(source_path)
        stream_df = spark.readStream.schema(SCHEMAS[table_name]).parquet(source_path)
        query = job(stream_df).trigger(availableNow=True).start()
        query.awaitTermination()
        return query.lastProgress

    return run


def visits(*timestamps):
    return [event("e", timestamp, user_id="u", product="p") for timestamp in timestamps]


def make_raw_event(record_no, event_id, event_date=DAY, ingested_at=DAY):
    timestamp = f"{event_date} 08:00:00.0"
    return dict(
        record_no=record_no,
        id=event_id,
        time_stamp=timestamp,
        batch_id=event_date,
        elt_created_at=at(ingested_at),
    )


@pytest.fixture(scope="module")
def crash_drills(request, spark, messy_dir):
    """Run each streaming query in four increments, crashing after its first commit to each table."""
    original_commit = Table._commit
    original_drain = backfill.drain
    crashed_paths = set()

    def commit_then_crash(table, *args):
        original_commit(table, *args)
        streaming_query_id = spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if (
            streaming_query_id
            and type(table) is Table
            and table.path not in crashed_paths
        ):
            crashed_paths.add(table.path)
            raise OSError("simulated crash")

    def drain_with_retries(writer):
        while True:
            try:
                return original_drain(writer)
            except StreamingQueryException as error:
                assert "simulated crash" in str(error)

    def check_crash_recovery(query_name):
        result_df = STREAMING_QUERIES[query_name](spark, messy_dir, increments=4)
        assert any(path in result_df.inputFiles()[0] for path in crashed_paths.copy())
        assert_matches_sql(
            result_df, get_expected_sql(STREAMING_QUERIES[query_name]), messy_dir
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_commit", commit_then_crash)
        patch.setattr(backfill, "drain", drain_with_retries)
        return run_cases_concurrently(request, check_crash_recovery)


def test_ingest_numbers_records_logs_files_and_counts_rows_in_one_pass(
    spark, warehouse, deliver, actions, monkeypatch
):
    records = [
        record(event_id, f"{DAY} 08:00:00.0") for event_id in ("a", "a", "b", None)
    ]
    # The invalid timestamp and the malformed JSON document are synthetic test data.
    files = [
        event_file(f"{DAY}_a.json", DAY, *records, record("c", "noon")),
        event_file("2023-01-03_a.json", DAY) | {"content": '[{"id": '},
        event_file("blank.json", DAY) | {"content": None},
        event_file("empty.json", DAY) | {"content": "[]".center(2**20)},
    ]
    count_calls = []
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda df: count_calls.append(df)
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        deliver(
            "event_files",
            files,
            lambda files_df: ingest.ingest_arriving_files(files_df, warehouse),
        )
    (parse_action,) = (action for action in actions if "from_json" in action.plan)
    (aggregate_action,) = (action for action in actions if "sum(sound" in action.plan)

    assert to_multiset(warehouse.fact.read(), "id") == {("a",): 1, ("b",): 1}
    statuses = to_multiset(
        warehouse.batch_status.read(), "status", "source_rows", "rejected_rows"
    )
    assert statuses == {("PUBLISHED", 4, 1): 1, ("EMPTY", 0, 0): 1}
    logged_files = to_multiset(warehouse.landed_files.read(), "file_no", "batch_id")
    assert logged_files == dict.fromkeys([(1, DAY), (1, None), (2, None), (3, None)], 1)
    assert "BroadcastHashJoin" in parse_action.plan
    assert not aggregate_action.reads("/temporary-")
    assert count_calls == []


def test_late_event_merges_sessions_across_week_boundary(warehouse, deliver):
    def job(events_df):
        return activity.track_sessions(events_df, warehouse)

    table = activity.sessions_table(warehouse)
    sunday = "2023-01-08 23:40"
    monday = "2023-01-09 00:40"
    deliver("fact_events", visits("2022-11-02 10:00", sunday, monday), job)
    old_files = table.read(["2022-10-31_2022-10-31"]).inputFiles()
    assert table.read().count() == 3
    deliver("fact_events", visits("2023-01-09 00:10"), job)
    sessions = to_multiset(
        table.read().filter("event_count > 1"), "session_start", "session_end"
    )
    assert (sessions, table.read().count()) == ({(at(sunday), at(monday)): 1}, 2)
    assert old_files and set(old_files) < set(table.read().inputFiles())


def test_late_event_moves_qualified_at_earlier(warehouse, deliver):
    def job(events_df):
        return activity.flag_active_users(events_df, warehouse, threshold=2)

    table = activity.weekly_activity_table(warehouse)
    snapshots = []
    for hours in (["10", "11"], ["12"], ["09"]):
        deliver("fact_events", visits(*(f"{DAY} {hour}:00" for hour in hours)), job)
        snapshots += to_multiset(table.read(), "event_count", "qualified_at")
    assert snapshots == [(2, None), (3, at(f"{DAY} 12:00")), (4, at(f"{DAY} 11:00"))]


def test_backdated_change_turns_no_op_change_into_new_version(warehouse, deliver):
    def job(changes_df):
        return users.maintain_versions(changes_df, warehouse)

    def make_change(change_id, grade, change_date):
        return dict(
            change_id=change_id,
            user_id="u",
            grade_level=grade,
            changed_at=at(change_date),
        )

    table = users.live_users_table(warehouse)
    deliver(
        "user_changes",
        [make_change(1, "K", "2023-01-01"), make_change(2, "K", "2023-03-01")],
        job,
    )
    assert collect_as_dict(table.read(), "user_sk", "expiration_date") == {
        1: END_OF_TIME
    }
    deliver(
        "user_changes",
        [make_change(3, "1", "2023-02-01"), make_change(1, "K", "2023-01-01")],
        job,
    )
    expirations = collect_as_dict(table.read(), "user_sk", "expiration_date")
    assert expirations == {1: at("2023-02-01"), 3: at("2023-03-01"), 2: END_OF_TIME}


def test_batch_status_transitions_from_waiting_to_complete_to_over(
    spark, warehouse, deliver
):
    published_df = make_df(spark, "fact_events", [event("a", DAY)])
    manifest_df = manifest(spark, {DAY: 3})

    def job(events_df):
        return ingest.track_completeness(
            events_df, warehouse, published_df, manifest_df
        )

    statuses = []
    for event_ids in ("ab", "bc", "d"):
        deliver(
            "raw_events", [make_raw_event(0, event_id) for event_id in event_ids], job
        )
        statuses += to_multiset(
            ingest.completeness_table(warehouse).read(), "received_rows", "status"
        )
    assert statuses == [(2, "WAITING"), (4, "COMPLETE"), (5, "OVER")]


def test_watermark_bounds_dedupe_state_and_tolerates_future_timestamps(
    warehouse, deliver
):
    def job(events_df):
        return dedupe.dedupe_within(events_df, warehouse, timedelta(days=2))

    later_date = "2023-02-01"
    deliver(
        "raw_events",
        [
            make_raw_event(1, "a"),
            make_raw_event(2, "a"),
            make_raw_event(3, "clock", "2030-01-01"),
        ],
        job,
    )
    deliver("raw_events", [make_raw_event(4, "a"), make_raw_event(5, "b")], job)
    progress = deliver(
        "raw_events",
        [
            make_raw_event(6, "a", DAY, later_date),
            make_raw_event(7, "c", later_date, later_date),
        ],
        job,
    )
    deduplicated_df = dedupe.first_deliveries_table(warehouse).read()
    assert to_multiset(deduplicated_df, "record_no") == Counter([(1,), (5,), (7,)])
    quarantine_reasons = collect_as_dict(
        warehouse.quarantine("raw_events").read(), "record_no", "reason"
    )
    assert quarantine_reasons == {3: "FUTURE_TIME", 6: "TOO_LATE"}
    assert progress.stateOperators[0].numRowsTotal == 1

    # This event arrived on time, but is processed after the state for its date has been evicted.
    deliver("raw_events", [make_raw_event(8, "overtaken")], job)
    assert (
        collect_as_dict(
            warehouse.quarantine("raw_events").read(), "record_no", "reason"
        )[8]
        == "TOO_LATE"
    )
    assert dedupe.first_deliveries_table(warehouse).read().count() == 3


def make_events_for_users(num_users):
    return [
        event("e", f"{DAY} 10:00", user_id=str(i), product="p")
        for i in range(num_users)
    ]


def make_profile_changes(grade, change_date, num_users, first_no):
    return [
        dict(
            change_id=first_no + i,
            user_id=str(i),
            grade_level=grade,
            changed_at=at(change_date),
        )
        for i in range(num_users)
    ]


@pytest.mark.parametrize(
    ("job", "result", "source", "history", "one_more", "entries"),
    [
        (
            activity.track_sessions,
            activity.sessions_table,
            "fact_events",
            make_events_for_users(300),
            make_events_for_users(1),
            2,
        ),
        (
            activity.flag_active_users,
            activity.weekly_activity_table,
            "fact_events",
            make_events_for_users(300),
            make_events_for_users(1),
            2,
        ),
        (
            users.maintain_versions,
            users.live_users_table,
            "user_changes",
            make_profile_changes("K", DAY, 300, first_no=0),
            make_profile_changes("1", "2023-02-01", 1, first_no=300),
            3,
        ),
    ],
)
def test_single_event_writes_few_rows_regardless_of_table_size(
    warehouse, deliver, job, result, source, history, one_more, entries
):
    table = result(warehouse)
    deliver(source, history, lambda df: job(df, warehouse))
    files_before = set(table.read().inputFiles())
    deliver(source, one_more, lambda df: job(df, warehouse))
    assert files_before < set(table.read().inputFiles())
    assert table.entries.read().count() == 300 + entries

    expected_rows = sorted(table.read().collect(), key=str)
    table.fold()
    assert sorted(table.read().collect(), key=str) == expected_rows
    assert table.entries.read().count() == len(expected_rows)


def test_directory_source_is_streamed_in_place(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(backfill, "run_in_slices")
    events_df = make_df(spark, "fact_events", make_events_for_users(1) * 9).repartition(
        3
    )
    events_df.write.parquet(str(tmp_path / "fact_events.parquet"))
    active_users_df = STREAMING_QUERIES["stream_weekly_active_users"](
        spark, str(tmp_path), increments=3
    )
    assert collect_as_dict(active_users_df, "user_id", "event_count") == {"0": 9}
    assert len(active_users_df.inputFiles()) == 3
