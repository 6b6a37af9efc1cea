"""Explicit schemas for the star schema and its source tables.

Schemas are never inferred on read: inference costs an extra pass over the data, and would parse
partition values as dates and user ids as numbers. Timestamps have no time zone, matching what the
devices send.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()

EVENT_COLUMNS = ("id", "user_id", "verb", "object", "product")
EVENT_KEY = ("id", "batch_date")
EVENT_VALUE_COLUMNS = ("user_id", "verb", "object", "product", "time_stamp")
USER_ATTRIBUTES = (
    "first_name",
    "last_name",
    "email",
    "user_type",
    "grade_level",
    "school_id",
)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if any, followed by the given columns."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or ()), *new_fields])


_EVENT_FIELDS = dict.fromkeys(EVENT_COLUMNS, STRING)
_PROFILE_FIELDS = dict.fromkeys(("user_id", *USER_ATTRIBUTES), STRING)
_FACT_FIELDS = dict(
    _EVENT_FIELDS,
    time_stamp=TIMESTAMP_NTZ,
    batch_date=STRING,
    elt_created_at=TIMESTAMP_NTZ,
)
_FILE_FIELDS = dict(file_path=STRING, arrived_at=TIMESTAMP_NTZ, content=STRING)
_MANIFEST_FIELDS = dict(
    manifest_id=LONG, sender=STRING, batch_id=STRING, expected_results=LONG
)

SCHEMAS = {
    "event_files": build_schema(**_FILE_FIELDS),
    "app_event_files": build_schema(**_FILE_FIELDS),
    "file_uploads": build_schema(upload_no=LONG, **_FILE_FIELDS),
    "raw_events": build_schema(
        record_no=LONG,
        **_EVENT_FIELDS,
        time_stamp=STRING,
        batch_id=STRING,
        batch_date=STRING,
        elt_created_at=TIMESTAMP_NTZ,
        source_file=STRING,
    ),
    "staged_events": build_schema(stage_no=LONG, branch_name=STRING, **_FACT_FIELDS),
    "batch_manifest": build_schema(**_MANIFEST_FIELDS),
    "amended_manifest": build_schema(**_MANIFEST_FIELDS),
    "user_changes": build_schema(
        change_id=LONG,
        **_PROFILE_FIELDS,
        changed_at=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
    ),
    "user_roster": build_schema(roster_no=LONG, **_PROFILE_FIELDS),
    "fact_events": build_schema(**_FACT_FIELDS),
    "dim_user_type2": build_schema(
        user_sk=LONG,
        **_PROFILE_FIELDS,
        effective_date=TIMESTAMP_NTZ,
        expiration_date=TIMESTAMP_NTZ,
        is_current=BOOLEAN,
        created_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
    ),
    "dim_product": build_schema(
        product_sk=LONG,
        product_id=STRING,
        product_name=STRING,
        subject_area=STRING,
        grade_range=STRING,
        is_active=BOOLEAN,
        created_at=TIMESTAMP_NTZ,
    ),
    "dim_object": build_schema(
        object_sk=LONG,
        object_type=STRING,
        object_category=STRING,
        is_interactive=BOOLEAN,
    ),
    "dim_verb": build_schema(
        verb_sk=LONG, verb=STRING, verb_category=STRING, is_active=BOOLEAN
    ),
}

FACT_COLUMNS = tuple(_FACT_FIELDS)
DIMENSION_TABLES = ("dim_product", "dim_object", "dim_verb", "dim_user_type2")
