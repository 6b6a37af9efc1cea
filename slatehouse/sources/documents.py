"""Read and parse landed event files, each containing a single JSON array of objects.

Each file is represented as a (``file_path``, ``arrived_at``, ``content``) row, whether it comes
from a folder, a stream or an archive table. JSON arrays are not splittable, so parallelism depends
on the number of files.
"""

import secrets
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from slatehouse.operators.layout import ensure_parallelism
from slatehouse.operators.shape import literal_dataframe
from slatehouse.schemas import LONG, SCHEMAS, STRING, build_schema
from slatehouse.sources.folders import read_single_file

# Fields sent by every producer, named as in the source JSON.
_COMMON_SCHEMA = build_schema(
    userId=STRING, verb=STRING, object=STRING, product=STRING, timestamp=STRING
)
EVENT_RECORD_SCHEMA = build_schema(id=STRING, common=_COMMON_SCHEMA)

# The base schema plus the fields added by newer apps.
EXTENDED_EVENT_RECORD_SCHEMA = build_schema(
    id=STRING,
    common=build_schema(_COMMON_SCHEMA, durationMs=LONG),
    context=build_schema(
        device=build_schema(kind=STRING, build=STRING), tags=ArrayType(STRING)
    ),
)

# Random, so that file content cannot forge the end of the wrapper object it is parsed in.
_PARSE_SENTINEL = secrets.token_hex(8)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def read_event_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read every file at or under ``paths`` as one row, regardless of extension or size.

    Within folders, names starting with a dot or underscore are treated as in progress and skipped.
    """
    files_df = _configure_whole_file_reader(spark.read).load(list(paths))
    hidden_paths = [
        path for path in paths if path.rpartition("/")[2].startswith((".", "_"))
    ]
    return _to_file_rows(files_df).union(
        _read_individual_files(spark, _find_empty_paths(files_df) + hidden_paths)
    )


def find_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a row for each zero-byte file under ``path``, since Spark's readers skip them."""
    return _read_individual_files(
        spark, _find_empty_paths(_configure_whole_file_reader(spark.read).load(path))
    )


def stream_event_files(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the files arriving under ``path``, at most ``max_files`` per micro-batch.

    An empty file triggers a micro-batch but produces no row; use ``find_empty_files`` for those.
    """
    reader = _configure_whole_file_reader(spark.readStream)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _to_file_rows(reader.load(path))


def _configure_whole_file_reader(reader):
    """Configure a recursive ``binaryFile`` reader, which opens files only to read ``content``."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (
        reader.format("binaryFile").schema(schema).option("recursiveFileLookup", True)
    )


def _find_empty_paths(files_df: DataFrame) -> list[str]:
    """Return the paths of files that Spark listed but produced no row for."""
    uris = [{"uri": uri} for uri in files_df.inputFiles()]
    # Normalize the join key: inputFiles() returns file:///a whereas row metadata has file:/a.
    uri = F.regexp_replace("uri", "^([^:/]+):///", "$1:/").alias("uri")
    listed_df = literal_dataframe(
        files_df.sparkSession, build_schema(uri=STRING), uris
    ).select(uri)
    non_empty_df = files_df.select(F.col("_metadata.file_path").alias("uri"))
    return [
        unquote(row.uri)
        for row in listed_df.join(non_empty_df, "uri", "left_anti").collect()
    ]


def _read_individual_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    rows_by_path = {
        row["file_path"]: row
        for path in paths
        if (row := read_single_file(spark, path))
    }
    return literal_dataframe(spark, SCHEMAS["event_files"], list(rows_by_path.values()))


def _to_file_rows(files_df: DataFrame) -> DataFrame:
    epoch_seconds = F.unix_micros("modificationTime").cast("decimal(20)") / 1_000_000
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return files_df.select(
        F.col("path").alias("file_path"),
        (epoch + F.make_dt_interval(secs=epoch_seconds)).alias("arrived_at"),
        F.col("content").cast("string"),
    )


def with_parsed_records(
    files_df: DataFrame, record_schema: DataType = EVENT_RECORD_SCHEMA
) -> DataFrame:
    """Parse ``content`` into a ``records`` column, null unless it is one complete array of records.

    A type mismatch nulls only the affected field. Spark tolerates some syntax errors the same way,
    so any file flagged as corrupt is re-parsed with an empty schema to distinguish the two cases.
    """
    # JSON compresses so well that a table of documents can have fewer input splits than cores.
    files_df = ensure_parallelism(files_df, "file_path")
    # A generator is evaluated once per file; a plain column would be re-parsed by each filter.
    files_df = files_df.withColumn(
        "_parsed", F.explode(F.array(_parse_content(record_schema)))
    )
    documents = F.col("_parsed.documents")
    records = F.get(documents, 0)
    has_sentinel = F.col("_parsed.seal") == _PARSE_SENTINEL
    is_single_document = (
        has_sentinel & (F.size(documents) == 2) & F.get(documents, 1).isNull()
    )
    has_no_null_records = F.forall(records, lambda element: element.isNotNull())
    is_valid_json = (
        F.col("_parsed.flaw").isNull() | _parse_content(build_schema())["flaw"].isNull()
    )
    valid_records = F.when(
        is_single_document & has_no_null_records & is_valid_json, records
    )
    return files_df.withColumn("records", valid_records).drop("_parsed")


def _parse_content(record_schema: DataType) -> Column:
    """Parse ``content`` inside a wrapper whose ``seal`` sentinel shows the parser reached the end.

    Without the wrapper, ``from_json`` accepts a single object as an array and ignores trailing data.
    """
    wrapped_json = F.concat(
        F.lit('{"documents":['),
        "content",
        F.lit(f',null],"seal":"{_PARSE_SENTINEL}"}}'),
    )
    wrapper_schema = build_schema(
        documents=ArrayType(ArrayType(record_schema)), seal=STRING, flaw=STRING
    )
    return F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
