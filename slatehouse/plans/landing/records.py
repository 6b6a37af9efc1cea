"""Parse landed files into flat records, and tag invalid ones with a rejection reason."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slatehouse.functions.labels import first_matching_label
from slatehouse.functions.text import batch_of_file, staging_table_name
from slatehouse.functions.times import (
    day_text,
    is_day,
    parse_event_time,
    timestamp_literal,
)
from slatehouse.operators.shape import flatten, iter_leaf_paths, rename
from slatehouse.schemas import STRING, build_schema
from slatehouse.sources.cells import extract_record_cells
from slatehouse.sources.documents import (
    EVENT_RECORD_SCHEMA,
    EXTENDED_EVENT_RECORD_SCHEMA,
    with_parsed_records,
)

# Maps flattened field names to warehouse column names.
WAREHOUSE_COLUMN_NAMES = {
    "common_userId": "user_id",
    "common_verb": "verb",
    "common_object": "object",
    "common_product": "product",
    "common_timestamp": "time_stamp",
}


def flatten_documents(
    files: DataFrame, record_schema: StructType = EXTENDED_EVENT_RECORD_SCHEMA
) -> DataFrame:
    """Return one flat row per record of each readable file, with its ``position`` in the file."""
    elements = F.posexplode("records").alias("position", "record")
    records = with_parsed_records(files, record_schema).select("file_path", elements)
    return flatten(records.select("file_path", "position", "record.*"))


def validate_files(
    files: DataFrame,
    run_time: datetime,
    *,
    accept_late: bool = False,
    keep_undeclared: bool = False,
) -> DataFrame:
    """Parse ``files`` into raw zone records, and set a rejection ``reason`` on invalid ones.

    An unreadable file produces one row with its content and a null ``position``. A record's batch
    is its event date, which must match the date in the file name unless ``accept_late`` is set.
    With ``keep_undeclared``, fields outside the declared schema are kept in the ``undeclared`` map.
    """
    files = with_parsed_records(files)
    is_unreadable = F.col("records").isNull()
    if keep_undeclared:
        files = _with_undeclared_fields(files)
    rows = (
        files.filter(is_unreadable | (F.size("records") > 0))
        .withColumn("unreadable_content", F.when(is_unreadable, F.col("content")))
        .select("*", F.posexplode_outer("records").alias("position", "record"))
        .select(
            F.col("file_path").alias("source_file"),
            "arrived_at",
            "position",
            "record.*",
            F.col("record.common").isNull().alias("_lacks_common"),
            "unreadable_content",
        )
    )
    batch_id = F.col("batch_id")
    rejection_rules = {
        "UNREADABLE_FILE": F.col("position").isNull(),
        "NO_ID": F.col("id").isNull(),
        "NO_COMMON": F.col("_lacks_common"),
        "BAD_TIME": batch_id.isNull(),
    }
    if not accept_late:
        rejection_rules["OTHER_DAY"] = batch_id != batch_of_file(F.col("source_file"))
    return (
        rename(flatten(rows), WAREHOUSE_COLUMN_NAMES)
        .withColumn("batch_id", day_text(parse_event_time(F.col("time_stamp"))))
        .withColumns(
            {"batch_date": batch_id, "elt_created_at": timestamp_literal(run_time)}
        )
        .withColumn("reason", first_matching_label(rejection_rules))
        .drop("_lacks_common")
    )


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Return one row per file with the batch ID from its name, its status and its record counts."""
    batch_id = batch_of_file(F.col("file_path"))
    record_count = F.array_size("records")
    status = first_matching_label(
        {"UNREADABLE": record_count.isNull(), "EMPTY": record_count == 0},
        otherwise="OK",
    )
    return with_parsed_records(files, build_schema(id=STRING)).select(
        "file_path",
        batch_id.alias("batch_id"),
        staging_table_name(batch_id).alias("staging_table"),
        is_day(batch_id).alias("named_by_day"),
        status.alias("status"),
        record_count.cast("bigint").alias("records"),
        F.array_size(F.array_compact(F.array_distinct("records.id")))
        .cast("bigint")
        .alias("distinct_ids"),
    )


def _with_undeclared_fields(files: DataFrame) -> DataFrame:
    """Add an ``undeclared`` map to each record, holding its fields outside the declared schema."""
    files = files.withColumn(
        "_cells",
        extract_record_cells(
            "content", without=[*iter_leaf_paths(EVENT_RECORD_SCHEMA)]
        ),
    )
    extended_records = F.transform(
        "records",
        lambda record, index: record.withField("undeclared", F.get("_cells", index)),
    )
    return files.withColumn("records", F.explode(F.array(extended_records))).drop(
        "_cells"
    )
