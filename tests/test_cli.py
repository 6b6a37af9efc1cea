"""End-to-end tests of the warehouse CLI, using JSON files on disk."""

import json
from pathlib import Path

import pytest

from slatehouse.cli import main
from slatehouse.commands import MAINTENANCE_TASKS, STREAMS
from slatehouse.sources.datasets import read_table
from tests.support import (
    at,
    to_multiset,
    manifest,
    collect_as_dict,
    record,
    write_tables,
)

MON, TUE = "2023-01-02", "2023-01-03"


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    write_event_file(landing_dir, MON, "a", "b")
    write_event_file(landing_dir, TUE, "c")
    return landing_dir


def write_event_file(landing_dir, day, *event_ids):
    records = [
        record(event_id, f"{day} 08:00:00.00", userId="007", product="art")
        for event_id in event_ids
    ]
    (landing_dir / f"{day}_{event_ids[0]}.json").write_text(
        json.dumps(records, indent=2)
    )


def test_watch_processes_each_file_once(warehouse, landing):
    main(["watch", warehouse.location, str(landing), "--max-files", "1"])
    write_event_file(landing, MON, "d")
    main(["watch", warehouse.location, str(landing)])
    assert collect_as_dict(warehouse.fact.read(), "id", "batch_date") == dict(
        a=MON, b=MON, c=TUE, d=MON
    )
    assert warehouse.batch_status.read().count() == 3


@pytest.mark.parametrize("command", ["ingest", "watch"])
def test_quarantines_empty_file_and_loads_uppercase_extension(
    warehouse, landing, command
):
    (landing / "2023-01-04_a.json").touch()
    valid_record = record("d", "2023-01-05 08:00:00.0", durationMs=7)
    (landing / "2023-01-05_a.JSON").write_text(json.dumps([valid_record]))
    main([command, warehouse.location, str(landing)])
    statuses = collect_as_dict(warehouse.batch_status.read(), "batch_date", "status")
    assert statuses.pop("2023-01-04") == "EMPTY"
    assert statuses == dict.fromkeys([MON, TUE, "2023-01-05"], "PUBLISHED")
    rejected_df = warehouse.rejected_records.read()
    assert collect_as_dict(rejected_df, "reason", "unreadable_content") == {
        "UNREADABLE_FILE": ""
    }
    assert (
        collect_as_dict(warehouse.raw_zone.read(), "id", "common_durationMs")["d"]
        == "7"
    )


def test_reload_drops_events_removed_from_source_and_leaves_unused_directories(
    warehouse, landing, capsys
):
    location = warehouse.location
    main(["ingest", location, str(landing)])
    write_event_file(landing, MON, "a")
    main(["ingest", location, str(landing / f"{MON}_a.json"), "--declared-only"])
    assert main(["reload", location, MON, "--replace"]) == 0
    assert collect_as_dict(warehouse.fact.read(), "id", "batch_date") == dict(
        a=MON, c=TUE
    )
    capsys.readouterr()
    main(["unused", location, "--undo-steps", "0"])
    assert [path[-10:] for path in capsys.readouterr().out.split()] == [MON, MON]


def test_erase_users_lists_directories_from_previous_runs(
    warehouse, landing, tmp_path, capsys
):
    location = warehouse.location
    main(["ingest", location, str(landing / f"{TUE}_c.json"), "--declared-only"])
    main(["tidy", location, "missing-users"])
    capsys.readouterr()
    main(["erase-users", location, f"{write_tables(tmp_path, {})}/user_roster.parquet"])
    tables = {
        Path(path).relative_to(location).parts[0]
        for path in capsys.readouterr().out.split()
    }
    assert tables >= {"dim_user_type2", "fact_events", "raw_events"}
    main(["revert", location])
    assert collect_as_dict(warehouse.fact.read(), "id", "user_id") == {"c": None}
    assert warehouse.users.read().isEmpty()


def test_insert_and_update_support_manual_scd2_versioning(warehouse):
    location = warehouse.location
    users_table = "dim_user_type2"
    scd_values = "'2023-01-01', '9999-12-31 23:59:59', true, '2023-01-01', '2023-01-01'"
    main(["bootstrap", location, "--empty"])
    main(
        [
            "insert",
            location,
            users_table,
            f"VALUES (1, '007', NULL, NULL, NULL, NULL, 'K', 's', {scd_values})",
        ]
    )
    expire_args = ["--set", f"expiration_date='{TUE}'", "--set", "is_current=false"]
    main(
        [
            "update",
            location,
            users_table,
            *expire_args,
            "--where",
            "user_id = '007' AND is_current",
        ]
    )
    new_version_sql = f"SELECT * EXCEPT (user_sk, is_current), 2 user_sk, true is_current FROM {users_table}"
    main(["insert", location, users_table, new_version_sql, "--by-name"])
    actual = to_multiset(
        warehouse.users.read(), "user_sk", "expiration_date", "is_current"
    )
    assert sorted(actual) == [(1, at(TUE), False), (2, at(TUE), True)]


def test_all_maintenance_tasks_run_on_loaded_warehouse(warehouse, landing):
    main(["ingest", warehouse.location, str(landing)])
    main(["insert", warehouse.location, "fact_events", "SELECT * FROM fact_events"])
    main(["tidy", warehouse.location, *MAINTENANCE_TASKS])
    assert collect_as_dict(warehouse.fact.read(), "id", "batch_date") == dict(
        a=MON, b=MON, c=TUE
    )
    assert collect_as_dict(warehouse.users.read(), "user_sk", "user_id") == {1: "007"}


@pytest.mark.parametrize("job", STREAMS)
def test_streaming_job_processes_source_directory(
    spark, warehouse, messy_dir, tmp_path, job
):
    source_dir, (table, _) = str(tmp_path / "feed"), STREAMS[job]
    read_table(spark, messy_dir, table).write.parquet(source_dir)
    main(["stream", warehouse.location, job, source_dir, "--max-files", "5"])
    assert list(Path(warehouse.location).glob("*/data/**/*.parquet"))


def test_update_users_from_roster(warehouse, tmp_path):
    write_tables(tmp_path, {"user_roster": [{"roster_no": 1, "user_id": "007"}]})
    main(
        [
            "update-users",
            warehouse.location,
            "--roster",
            str(tmp_path / "user_roster.parquet"),
        ]
    )
    assert collect_as_dict(warehouse.users.read(), "user_sk", "user_id") == {1: "007"}


def test_publishing_unknown_branch_fails(warehouse, caplog):
    assert main(["branches", warehouse.location, "--publish", "absent"]) == 1
    assert "no open branch absent" in caplog.text


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["run", "--help"])
    assert "approx_heavy_users" in capsys.readouterr().out
