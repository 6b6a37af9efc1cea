"""Tests for versioned tables and their shallow clones."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from slatehouse.operators.merge import MergeStats, merge_into, update_table
from slatehouse.plans.loading.upkeep import compact, find_unreferenced_paths
from slatehouse.schemas import STRING
from slatehouse.session import temporary_settings
from slatehouse.sources.folders import Folder
from slatehouse.sources.scratch import temporary_table
from slatehouse.sources.table import SINGLE_WRITER_SETTING, Table, WriteConflict
from slatehouse.sources.versions import MicroBatchId
from tests.support import at, to_multiset, make_df

SCHEMA = "v int, day string"


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, SCHEMA, list(records))


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA), "day")
    table.overwrite(rows((1, "mon"), (2, "tue")))
    return table


def values(table):
    return sorted(v for (v,) in table.read().select("v").collect())


def list_parquet_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def test_arbitrary_string_partition_values_round_trip(table, rows):
    partition_values = [None, "", " ", "007", "2023-01-01", "a/b=c%20", "日", "~41"]
    partition_values.append("__HIVE_DEFAULT_PARTITION__")
    table.overwrite(rows(*enumerate(partition_values)))
    assert table.partitions() == set(partition_values)
    assert to_multiset(table.read()) == Counter(enumerate(partition_values))
    assert to_multiset(table.read([None, "", "absent"])) == Counter(
        [(0, None), (1, "")]
    )


def test_replace_partitions_preserves_files_in_other_partitions(table, rows):
    monday_files = table.read(["mon"]).inputFiles()
    assert table.replace_partitions(rows((3, "tue"), (4, "wed"))) == {"tue", "wed"}
    assert values(table) == [1, 3, 4]
    assert table.read(["mon"]).inputFiles() == monday_files


def test_append_matches_columns_by_name_without_rewriting_files(spark, table):
    files_before = set(table.read().inputFiles())
    table.append(make_df(spark, "day string, extra int, v int", [("mon", 0, 3)]))
    assert values(table) == [1, 2, 3]
    assert files_before < set(table.read().inputFiles())


def test_merge_modifies_only_partitions_present_in_source(table, rows):
    monday_files = table.read(["mon"]).inputFiles()
    merge_stats = merge_into(table, rows((2, "tue"), (3, "tue")), ["v", "day"])
    assert merge_stats == {"tue": MergeStats(inserted_rows=1, updated_rows=1)}
    assert values(table) == [1, 2, 3]
    assert table.read(["mon"]).inputFiles() == monday_files
    with pytest.raises(ValueError, match="partition column"):
        merge_into(table, rows(), ["v"])


def test_merge_rewrites_partition_only_when_existing_value_changes(spark, table):
    monday_files, tuesday_files = (
        set(table.read([day]).inputFiles()) for day in ("mon", "tue")
    )
    source = [(1, "mon", None), (5, "mon", "new"), (2, "tue", "changed")]
    source = make_df(spark, f"{SCHEMA}, note string", source)
    merge_into(table.with_columns(note=STRING), source, ["v", "day"])
    files_after = set(table.read().inputFiles())
    assert values(table) == [1, 2, 5]
    assert monday_files < files_after and tuesday_files.isdisjoint(files_after)


def test_insert_conflicts_when_partitions_it_read_have_changed(table, rows):
    base_version = table.version()
    table.append(rows((5, "mon")))
    with pytest.raises(WriteConflict):
        table.write(rows((5, "mon")), base_version, read=["mon"], replaced=())
    table.write(rows((6, "tue")), base_version, read=["tue"], replaced=())
    assert values(table) == [1, 2, 5, 6]


def test_update_moves_rows_without_rewriting_unmatched_partitions(table):
    monday_files = set(table.read(["mon"]).inputFiles())
    update_table(table, F.col("v") == 2, {"v": F.lit("20"), "day": F.lit("mon")})
    assert to_multiset(table.read()) == Counter([(1, "mon"), (20, "mon")])
    assert monday_files < set(table.read().inputFiles())


@pytest.mark.parametrize("from_export", [True, False])
def test_shallow_clone_copies_only_modified_partitions(
    spark, tmp_path, table, rows, from_export
):
    table.append(rows((3, None), (4, "")))
    source = str(tmp_path / "export") if from_export else table
    if from_export:
        table.read().write.parquet(source)
    clone = Table(spark, str(tmp_path / "copy"), table.schema, "day")
    clone.adopt(source)
    table.append(rows((9, "mon")))
    assert (values(clone), list_parquet_files(clone)) == ([1, 2, 3, 4], set())
    assert to_multiset(clone.read([None, ""])) == Counter([(3, None), (4, "")])

    clone.rewrite(lambda df: df.withColumn("v", F.col("v") * 10), ["tue", None])
    clone.append(rows((5, "mon")))
    assert (values(clone), values(table)) == ([1, 4, 5, 20, 30], [1, 2, 3, 4, 9])
    assert len(list_parquet_files(clone)) == 3
    with pytest.raises(FileExistsError):
        clone.adopt(source)


def test_compaction_merges_small_files_and_preserves_rows(table, rows):
    for value in (3, 3):
        table.append(rows((value, "tue")))
    version_before = table.version().number
    monday_files = table.read(["mon"]).inputFiles()
    for _ in range(2):
        compact(table)
    assert (values(table), table.version().number) == ([1, 2, 3, 3], version_before + 1)
    assert table.read(["mon"]).inputFiles() == monday_files
    assert len(table.read(["tue"]).inputFiles()) == 1


def test_compaction_depends_on_file_size_not_write_count(spark, table, rows):
    def make_partition_df(day, num_rows, num_files):
        return spark.range(num_rows, numPartitions=num_files).selectExpr(
            "hash(id) v", f"'{day}' day"
        )

    table.overwrite(make_partition_df("mon", 25, num_files=25), sizes={"mon": 25})
    table.append(make_partition_df("tue", 20_000, num_files=1))
    (large_file,) = table.read(["tue"]).inputFiles()
    table.append(rows((1, "tue")))
    assert compact(table, small_bytes=10_000) == ["mon"]
    assert len(table.read(["mon"]).inputFiles()) == 1
    table.append(rows((2, "tue")))
    assert compact(table, small_bytes=10_000) == ["tue"]
    assert (
        len(table.read(["tue"]).inputFiles()) == 2
        and large_file in table.read().inputFiles()
    )
    assert table.read().count() == 20_027


def test_storage_without_atomic_create_requires_single_writer_setting(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(Folder, "has_exclusive_names", lambda _: False)
    with pytest.raises(WriteConflict, match=SINGLE_WRITER_SETTING):
        table.append(rows((3, "mon")))
    with temporary_settings(spark, {SINGLE_WRITER_SETTING: "true"}):
        table.append(rows((4, "mon")))
    assert values(table) == [1, 2, 4]


def test_temporary_table_is_cleaned_up_on_error(rows):
    with pytest.raises(OSError), temporary_table(rows((1, "mon"))) as temp_df:
        files = [Path(uri.removeprefix("file:")) for uri in temp_df.inputFiles()]
        assert temp_df.collect() == [(1, "mon")] and files[0].exists()
        raise OSError
    assert not files[0].parent.exists()


def test_reads_use_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.overwrite(rows((9, "mon")))
    assert to_multiset(snapshot_df) == Counter([(1, "mon"), (2, "tue")])


def test_rewrite_drops_emptied_partition(table):
    table.rewrite(lambda df: df.filter("v > 1"), ["mon"])
    assert table.partitions() == {"tue"}


def test_failed_write_raises_and_leaves_table_unchanged(table, rows):
    failing_df = rows((3, "mon")).withColumn("v", F.raise_error("the disk is full"))
    with pytest.raises(SparkRuntimeException, match="the disk is full"):
        table.overwrite(failing_df)
    assert values(table) == [1, 2]


def test_revert_rolls_back_one_commit_at_a_time(table, rows):
    table.append(rows((3, "wed")))
    table.replace_partitions(rows((4, "mon")))
    table.revert()
    assert values(table) == [1, 2, 3]
    table.revert()
    assert values(table) == [1, 2]


def test_micro_batch_writes_are_idempotent(table, rows):
    for micro_batch_id in [
        MicroBatchId("a", 0),
        MicroBatchId("a", 0),
        MicroBatchId("b", 0),
        MicroBatchId("a", 1),
    ]:
        table.append(rows((7, "mon")), micro_batch_id)
    table.rewrite(lambda df: df.limit(0), increment=MicroBatchId("a", 1))
    assert values(table) == [1, 2, 7, 7, 7]


def test_added_columns_are_null_in_existing_rows_and_preserved_by_other_writers(
    table, rows
):
    evolved_table = table.with_columns(note=STRING)
    evolved_table.append(rows((3, "mon")).withColumn("note", F.lit("new")))
    table.rewrite(lambda df: df.withColumn("v", -F.col("v")), ["mon"])
    table.append(rows((4, "mon")))
    assert to_multiset(table.read(["mon"]), "v", "note") == Counter(
        [(-1, None), (-3, "new"), (4, None)]
    )


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        created_flags = list(
            pool.map(
                lambda writer_id: folder.create_text("claim", str(writer_id)), range(32)
            )
        )
    assert created_flags.count(True) == 1
    assert folder.read_text("claim") == str(created_flags.index(True))
    assert [path.name for path in tmp_path.iterdir()] == ["claim"]


def test_concurrent_appends_are_all_committed(table, rows):
    append_dfs = [rows((v, "mon")) for v in range(3, 11)]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(table.append, append_dfs))
    assert values(table) == list(range(1, 11))
