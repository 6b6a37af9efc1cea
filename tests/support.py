"""Helpers for building test tables and comparing Spark results against DuckDB."""

import json
from collections import Counter
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slatehouse.schemas import SCHEMAS

LOAD_TIME = datetime(2023, 3, 1)

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


class Action(NamedTuple):
    """The physical plan, input files and output path (if any) of a Spark write or collect."""

    plan: str
    files: list[str]
    target: str

    @classmethod
    def of(cls, df: DataFrame, target: str = "") -> "Action":
        return cls(
            df._jdf.queryExecution().sparkPlan().toString(), df.inputFiles(), target
        )

    def reads(self, path: str) -> bool:
        return any(path in file for file in self.files)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def event(event_id: str | None, event_time: str, **values) -> dict:
    """Build a typed event row whose batch date defaults to its event date."""
    time_fields = {
        "time_stamp": at(event_time),
        "batch_date": event_time[:10],
        "elt_created_at": LOAD_TIME,
    }
    return {"id": event_id, **time_fields, **values}


def record(event_id: str | None, event_time: str, **common) -> dict:
    """Build an event record in the source JSON format."""
    return {"id": event_id, "common": {"timestamp": event_time, **common}}


def event_file(name: str, arrived_at: str, *records: dict) -> dict:
    content = json.dumps(records, indent=2)
    return {
        "file_path": f"landing/{name}",
        "arrived_at": at(arrived_at),
        "content": content,
    }


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts, given a standard table name or a DDL schema."""
    struct = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def manifest(spark: SparkSession, expected_counts: dict[str, int]) -> DataFrame:
    rows = [
        (i, "hub", day, count) for i, (day, count) in enumerate(expected_counts.items())
    ]
    return make_df(spark, "batch_manifest", rows)


def raw_rows(spark: SparkSession, *rows: tuple, **values) -> DataFrame:
    """Create a raw events DataFrame from (id, batch ID, timestamp string) tuples."""
    row_dicts = [
        dict(
            record_no=i,
            id=event_id,
            batch_id=day,
            batch_date=day,
            time_stamp=event_time,
            **values,
        )
        for i, (event_id, day, event_time) in enumerate(rows)
    ]
    return make_df(spark, "raw_events", row_dicts)


def staged_rows(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a staged events DataFrame from (branch, id, day) tuples, with the branch name as verb."""
    row_dicts = [
        event(event_id, day, stage_no=i, branch_name=branch, verb=branch)
        for i, (branch, event_id, day) in enumerate(rows)
    ]
    return make_df(spark, "staged_events", row_dicts)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    rows = df.select(key_col, value_col).collect()
    assert len(dict(rows)) == len(rows), f"{key_col} is not unique in {rows}"
    return dict(rows)


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all standard tables as Parquet files; tables not in ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> dict[str, Future]:
    """Call ``run_case`` with the parameters of each selected test that uses the calling fixture.

    A single small job leaves most cores idle, so cases run in a thread pool. Returns the futures
    keyed by test node ID.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            test.nodeid: pool.submit(run_case, **test.callspec.params) for test in tests
        }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the DuckDB query result, ignoring row order."""
    cursor = connect_duckdb(data_dir).execute(sql)
    columns = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in result_df.dtypes
    ]
    assert columns == [(name, str(dtype)) for name, dtype, *_ in cursor.description]
    expected = sorted(map(_split_floats, cursor.fetchall()))
    actual = sorted(map(_split_floats, result_df.collect()))
    count_diffs = Counter(non_floats for non_floats, _ in actual)
    count_diffs.subtract(non_floats for non_floats, _ in expected)
    assert [item for item in count_diffs.items() if item[1]][:10] == []
    assert [x for _, floats in actual for x in floats] == pytest.approx(
        [x for _, floats in expected for x in floats], rel=1e-9
    )


def _split_floats(row: tuple) -> tuple[str, list[float]]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _to_arrow_table(schema: StructType, rows: list) -> pa.Table:
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
