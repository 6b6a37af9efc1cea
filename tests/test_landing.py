"""Tests for ingesting files into the raw zone. The malformed documents are synthetic."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slatehouse.plans.landing.discovery import (
    flat_records_table,
    store_flat,
    read_stored_cells,
)
from slatehouse.plans.landing.drift import infer_record_schema, profile_fields
from slatehouse.plans.landing.queries import flatten_discovered_fields
from slatehouse.plans.landing.raw_zone import (
    land_files,
    read_undeclared,
    replace_batches,
)
from slatehouse.plans.landing.records import flatten_documents, build_file_inventory
from slatehouse.plans.landing.senders import reconcile_senders, find_redeliveries
from slatehouse.schemas import LONG
from slatehouse.sources.datasets import read_table
from slatehouse.sources.documents import (
    EVENT_RECORD_SCHEMA,
    EXTENDED_EVENT_RECORD_SCHEMA,
    read_event_files,
    with_parsed_records,
)
from tests.messy_tables import INVALID_DOCUMENTS
from tests.support import (
    LOAD_TIME,
    at,
    to_multiset,
    event,
    event_file,
    make_df,
    manifest,
    collect_as_dict,
    record,
)

MONDAY, TUESDAY = "2023-01-02", "2023-01-03"


def documents(spark, *contents):
    rows = [(f"{i}.json", LOAD_TIME, content) for i, content in enumerate(contents)]
    return make_df(spark, "event_files", rows)


def land(warehouse, *files):
    return land_files(
        warehouse, make_df(warehouse.spark, "event_files", files), LOAD_TIME
    )


def test_readable_file_requires_single_complete_array_of_objects(spark):
    malformed = [
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        "[{},]",
        "[{'id': 1}]",
        '[{"id": NaN}]',
        "[{}, 2]",
    ]
    malformed += [
        '[{"id":"a"}],null],"closed":true} garbage',
        '[{}],null],"seal":"guessed"} x',
    ]
    statuses = to_multiset(
        build_file_inventory(
            documents(spark, *INVALID_DOCUMENTS, *malformed, " [{}]\n", "[]")
        ),
        "status",
    )
    assert statuses == {
        ("UNREADABLE",): len(INVALID_DOCUMENTS + malformed),
        ("OK",): 1,
        ("EMPTY",): 1,
    }


def reference_record_count(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    is_readable = isinstance(value, list) and all(
        isinstance(item, dict) for item in value
    )
    return len(value) if is_readable else None


@pytest.mark.parametrize("schema", [EVENT_RECORD_SCHEMA, EXTENDED_EVENT_RECORD_SCHEMA])
def test_parser_matches_python_json_on_truncated_and_mutated_documents(spark, schema):
    extras = {"context": {"device": {"kind": "k"}, "tags": ["x", None]}}
    valid_json = json.dumps(
        [record("a", "t\n", userId=12) | extras, record(None, "t", verb=True)]
    )
    mutated_docs = {"[{}],null]"}
    for offset in range(len(valid_json)):
        head = valid_json[:offset]
        tail = valid_json[offset:]
        mutated_docs |= {head, tail}
        for char in ["", *'"{}[],:\\x0\n']:
            mutated_docs |= {head + char + tail, head + char + tail[1:]}
    parsed_df = with_parsed_records(documents(spark, *mutated_docs), schema)
    actual = collect_as_dict(
        parsed_df.withColumn("records", F.array_size("records")), "content", "records"
    )
    assert actual == {text: reference_record_count(text) for text in mutated_docs}


def test_type_mismatch_nulls_only_the_affected_field(spark):
    records = [
        {
            "common": {"durationMs": "long", "userId": 42},
            "context": {"tags": 1},
            "id": "a",
        },
        {"common": [{"userId": "x"}], "id": "b"},
    ]
    flattened_df = flatten_documents(documents(spark, json.dumps(records)))
    actual = to_multiset(
        flattened_df, "position", "id", "common_userId", "common_durationMs"
    )
    assert actual == Counter([(0, "a", "42", None), (1, "b", None, None)])


def test_profile_fields_handles_deep_nesting_and_keeps_last_duplicate_key(spark):
    nested_json = (
        '[{"a": {"b": {"c": {"d": {"e": {"f": 1e400}}}}}, "id": 1, "id": "x"}]'
    )
    actual = to_multiset(
        profile_fields(documents(spark, nested_json)),
        "column_name",
        "json_type",
        "is_known",
    )
    assert actual == Counter([("a_b_c_d_e_f", "number", False), ("id", "string", True)])


def test_inferred_schema_preserves_undeclared_fields(spark):
    records = [
        {"id": 7, "app": {"OBJECT": {"a b": [1, 2]}, "unset": None}},
        {"id": "x", "app": {"beta": True}},
    ]
    files_df = documents(spark, json.dumps(records), '{"lone": 1}')
    flattened_df = (
        flatten_documents(files_df, infer_record_schema(files_df))
        .drop("file_path")
        .orderBy("position")
    )
    assert flattened_df.columns == [
        "position",
        "app_OBJECT_a b",
        "app_beta",
        "app_unset",
        "id",
    ]
    assert flattened_df.collect() == [
        (0, [1, 2], None, None, "7"),
        (1, None, True, None, "x"),
    ]
    assert infer_record_schema(documents(spark, "[]")) == EVENT_RECORD_SCHEMA


def test_read_event_files_returns_one_row_per_file_with_utc_modification_time(
    spark, tmp_path
):
    path = tmp_path / "hub=1" / f"{MONDAY}_a.json"
    path.parent.mkdir()
    path.write_text('[\n  {"id": "é"}\n]', encoding="utf-8")
    os.utime(path, (1_672_617_600.5, 1_672_617_600.5))
    (tmp_path / "_SUCCESS").touch()
    ((file_path, arrived_at, content),) = read_event_files(
        spark, str(tmp_path)
    ).collect()
    assert file_path.endswith(f"hub=1/{MONDAY}_a.json")
    assert arrived_at == at(f"{MONDAY} 00:00:00.5")
    assert json.loads(content) == [{"id": "é"}]


def test_read_event_files_includes_empty_files_any_extension_and_explicit_hidden_paths(
    spark, tmp_path
):
    contents = {
        "100% empty+.json": "",
        "loud.JSON": "[]",
        "notes.txt": "x",
        "_named": "[{}]",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    files_df = read_event_files(spark, str(tmp_path), str(tmp_path / "_named"))
    actual = collect_as_dict(files_df, "file_path", "content")
    assert actual == {
        f"file:{tmp_path / name}": content for name, content in contents.items()
    }


def test_raw_zone_schema_evolves_without_rewriting_existing_files(spark, warehouse):
    def ingest_file(name, **fields):
        file = event_file(name, TUESDAY, record(name, f"{MONDAY} 10:00:00.0") | fields)
        land_files(
            warehouse,
            make_df(spark, "event_files", [file]),
            LOAD_TIME,
            keep_undeclared=True,
        )

    ingest_file("a", app={"size": 1})
    initial_files = set(warehouse.raw_zone.read().inputFiles())
    ingest_file(
        "b",
        app={"size": "big", "Size": 2, "a.b c": [1, {"y": "é", "x": None}]},
        batch_id=3,
    )
    raw_df = warehouse.raw_zone.read()
    assert initial_files < set(raw_df.inputFiles())
    undeclared_df = raw_df.drop(*warehouse.raw_zone.schema.names)
    assert [name.partition("~")[0] for name in undeclared_df.columns] == [
        "app_size",
        "app_Size",
        "app_a.b c",
        "batch_id",
    ]
    array_json = '[1,{"x":null,"y":"é"}]'
    assert to_multiset(undeclared_df) == Counter(
        [("1", None, None, None), ("big", "2", array_json, "3")]
    )

    ingest_file("a", app={"size": 5})
    typed_df = read_undeclared(warehouse, app_size=LONG, never_sent=LONG)
    assert set(to_multiset(typed_df, "id", "app_size", "never_sent")) == {
        ("a", 5, None),
        ("b", None, None),
    }
    assert collect_as_dict(
        read_undeclared(warehouse, app_Size=LONG), "id", "app_Size"
    ) == {"a": None, "b": 2}


def test_discovered_column_types_are_inferred_from_all_values(spark, warehouse):
    files_df = documents(
        spark,
        '[{"n": 9007199254740993, "x": 1, "mixed": 7.10, "a": {"b": true}, "none": null, "e": {}}]',
        '[{}, {"N": "\\u00e9", "x": 2.5, "mixed": false, "a_b": false, "position": [1.0, {}]}]',
        '[{"n": NaN}]',
    )
    store_flat(warehouse, files_df)
    assert sorted(
        read_stored_cells(warehouse).drop("file_path").collect(), key=str
    ) == [
        (0, "a_b", "boolean", "true", None),
        (0, "mixed", "string", "7.10", None),
        (0, "n", "bigint", "9007199254740993", None),
        (0, "x", "double", None, 1.0),
        (1, "N", "string", "é", None),
        (1, "a_b", "boolean", "false", None),
        (1, "mixed", "string", "false", None),
        (1, "position", "array", "[1.0,{}]", None),
        (1, "x", "double", None, 2.5),
    ]
    assert flat_records_table(warehouse).read().count() == 3
    assert to_multiset(warehouse.quarantine("app_event_files").read(), "file_path") == {
        ("2.json",): 1
    }


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
def test_discovered_fields_match_python_reference(spark, request, tables):
    def iter_column_names(fields, prefix=""):
        for name, value in fields.items():
            if isinstance(value, dict):
                yield from iter_column_names(value, f"{prefix}{name}_")
            elif value is not None:
                yield prefix + name

    data_dir = request.getfixturevalue(tables)
    expected = {
        (path, position, name)
        for path, _, content in read_table(spark, data_dir, "app_event_files").collect()
        if reference_record_count(content or "")
        for position, fields in enumerate(json.loads(content))
        for name in iter_column_names(fields)
    }
    cells_df = flatten_discovered_fields(spark, data_dir)
    assert to_multiset(cells_df, "file_path", "position", "column_name") == Counter(
        expected
    )


def test_redelivery_is_skippable_only_if_not_superseded_and_in_same_batch(spark):
    def make_file(name, hour, event_id, verb):
        event_record = record(event_id, f"{MONDAY} 10:00:00.0", verb=verb)
        return event_file(f"hub/{name}.json", f"{TUESDAY} 0{hour}:00", event_record)

    files = [
        make_file(f"{MONDAY}_first", 1, "a", "old"),
        make_file(f"{MONDAY}_amended", 2, "a", "new"),
        make_file(f"{MONDAY}_taken-back", 3, "a", "old"),
        make_file("misnamed", 4, "b", "old"),
        make_file(f"{MONDAY}_renamed", 5, "b", "old"),
        make_file(f"{MONDAY}_copy", 6, "a", "old"),
    ]
    skippable = collect_as_dict(
        find_redeliveries(make_df(spark, "event_files", files)),
        "file_path",
        "first_path",
    )
    assert skippable == {files[-1]["file_path"]: files[0]["file_path"]}


def test_reconciliation_reports_each_cause_of_blocked_batch(spark):
    on_time = record("a", f"{MONDAY} 10:00:00.0")
    late = record("b", f"{MONDAY} 23:00:00.0")
    files = [
        event_file(f"hub/{MONDAY}_a.json", TUESDAY, on_time),
        event_file(
            f"hub/{TUESDAY}_a.json", TUESDAY, late, record("c", f"{TUESDAY} 10:00:00.0")
        ),
    ]
    report_df = reconcile_senders(
        make_df(spark, "event_files", files),
        manifest(spark, {MONDAY: 2, TUESDAY: 1, "2023-01-04": 3}),
        make_df(spark, "fact_events", [event("c", TUESDAY)] * 2),
    )
    assert to_multiset(
        report_df, "batch_id", "sender", "status", "day_difference"
    ) == Counter(
        [
            (MONDAY, "hub", "LATE", -1),
            (TUESDAY, "hub", "MATCH", 1),
            (TUESDAY, None, "STORED_SURPLUS", 1),
            ("2023-01-04", "hub", "MISSING", -3),
        ]
    )


def test_reingesting_file_replaces_only_its_own_rows(warehouse):
    initial_records = [
        record("a", f"{MONDAY} 10:00:00.0"),
        record("stray", f"{TUESDAY} 10:00:00.0"),
    ]
    land(
        warehouse,
        event_file(
            f"{MONDAY}_x.json", TUESDAY, *initial_records, record("undated", "soon")
        ),
        event_file(f"{MONDAY}_y.json", TUESDAY, record("b", f"{MONDAY} 11:00:00.0")),
    )
    assert collect_as_dict(warehouse.rejected_records.read(), "id", "reason") == {
        "stray": "OTHER_DAY",
        "undated": "BAD_TIME",
    }
    land(
        warehouse,
        event_file(f"{MONDAY}_x.json", TUESDAY, record("c", f"{MONDAY} 12:00:00.0")),
    )
    assert collect_as_dict(warehouse.raw_zone.read(), "id", "batch_id") == {
        "b": MONDAY,
        "c": MONDAY,
    }
    assert warehouse.rejected_records.read().isEmpty()


def test_unreadable_file_is_quarantined_and_logged(warehouse, caplog):
    malformed_file = event_file(f"{MONDAY}_x.json", TUESDAY) | {"content": '[{"id": '}
    assert land(warehouse, malformed_file) == [MONDAY]
    rejected_df = warehouse.rejected_records.read()
    assert collect_as_dict(rejected_df, "reason", "unreadable_content") == {
        "UNREADABLE_FILE": '[{"id": '
    }
    assert "1 unreadable files and unfit records" in caplog.text


def test_record_numbers_increase_in_ingestion_order_after_imported_rows(
    spark, warehouse
):
    imported_row = {"record_no": 2**50, "id": "0", "batch_id": MONDAY}
    warehouse.table("raw_events").overwrite(
        make_df(spark, "raw_events", [imported_row])
    )
    event_time = f"{MONDAY} 10:00:00.0"
    land(
        warehouse,
        event_file("a.json", f"{TUESDAY} 02:00", record("3", event_time)),
        event_file(
            "b.json",
            f"{TUESDAY} 01:00",
            record("1", event_time),
            record("2", event_time),
        ),
    )
    land(warehouse, event_file("c.json", MONDAY, record("4", event_time)))
    ids_by_record_no = collect_as_dict(warehouse.raw_zone.read(), "record_no", "id")
    assert [
        ids_by_record_no[record_no] for record_no in sorted(ids_by_record_no)
    ] == list("01234")


def test_replace_batches_does_not_rewrite_other_partitions(spark, warehouse):
    existing_records = [
        record("a", f"{MONDAY} 10:00:00.0"),
        record("b", f"{TUESDAY} 10:00:00.0"),
    ]
    land(warehouse, event_file("old.json", TUESDAY, *existing_records))
    monday_files = warehouse.raw_zone.read([MONDAY]).inputFiles()
    new_files = [event_file("new.json", TUESDAY, record("c", f"{TUESDAY} 11:00:00.0"))]
    for _ in range(2):
        report_df = replace_batches(
            warehouse, make_df(spark, "event_files", new_files), LOAD_TIME
        )
        assert collect_as_dict(report_df, "batch_id", "action") == {
            MONDAY: "KEPT",
            TUESDAY: "REPLACED",
        }
        assert collect_as_dict(warehouse.raw_zone.read(), "id", "batch_id") == {
            "a": MONDAY,
            "c": TUESDAY,
        }
    assert warehouse.raw_zone.read([MONDAY]).inputFiles() == monday_files
