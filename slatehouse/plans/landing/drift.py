"""Detect schema drift (new fields and changed types) without knowing the fields in advance."""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from slatehouse.functions.labels import first_matching_label
from slatehouse.functions.times import to_event_date
from slatehouse.operators.shape import iter_leaf_paths
from slatehouse.session import temporary_settings
from slatehouse.sources.documents import EVENT_RECORD_SCHEMA, with_parsed_records
from slatehouse.sources.scratch import materialize

# Loads accept duplicate JSON keys and keep the last value, so such records must parse here too.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Maps variant type names to DDL types. Mixed-type and all-null fields become strings.
_COLUMN_TYPES = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}

# Matches a quoted field name, an unquoted field name with its colon, or a type name.
_SCHEMA_TOKEN_PATTERN = re.compile(r"`(?:[^`]|``)*`|\w+:?")


def infer_record_schema(files: DataFrame) -> StructType:
    """Infer the merged schema of all records in the readable ``files``, including nested fields."""
    with temporary_settings(files.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        (variant_schema,) = (
            _parse_records(files).agg(F.schema_of_variant_agg("value")).first()
        )
    if not variant_schema.startswith("OBJECT"):
        return EVENT_RECORD_SCHEMA
    return StructType.fromDDL(
        _SCHEMA_TOKEN_PATTERN.sub(
            lambda token: _COLUMN_TYPES.get(token[0], token[0]), variant_schema
        )
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Count values and files per arrival date, flattened field and JSON type."""
    known_columns = ["_".join(path) for path in iter_leaf_paths(EVENT_RECORD_SCHEMA)]
    with temporary_settings(files.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        leaves = _explode_leaf_fields(_group_records_by_shape(files))
    return leaves.groupBy("arrival_date", "column_name", "json_type").agg(
        F.sum("records").alias("leaf_count"),
        F.count_distinct("file_path").alias("file_count"),
        F.col("column_name").isin(known_columns).alias("is_known"),
    )


def _parse_records(files: DataFrame) -> DataFrame:
    """Return one row per record of each readable file, parsed as a variant in ``value``."""

    def is_object(record: Column) -> Column:
        return record.try_cast("struct<id: string>").isNotNull()

    readable = with_parsed_records(files, VariantType()).filter(
        F.forall("records", is_object)
    )
    arrival_date = to_event_date(F.col("arrived_at")).alias("arrival_date")
    return readable.select(
        "file_path", arrival_date, F.explode("records").alias("value")
    )


def _group_records_by_shape(files: DataFrame) -> DataFrame:
    """Return a sample ``value`` and a ``records`` count for each record schema in each file.

    Records with the same schema share their fields and types, so only the samples need exploding.
    """
    samples = (
        _parse_records(files)
        .groupBy(
            "file_path", "arrival_date", F.schema_of_variant("value").alias("shape")
        )
        .agg(F.count("*").alias("records"), F.any_value("value").alias("value"))
    )
    return samples.drop("shape")


def _explode_leaf_fields(objects: DataFrame) -> DataFrame:
    """Explode nested objects one level at a time, and return one row per leaf field."""
    passthrough_columns = ["file_path", "arrival_date", "records"]
    objects = objects.withColumn("column_name", F.lit(None).cast("string"))
    is_object = F.col("json_type") == "object"
    levels = []
    while not levels or not objects.isEmpty():
        entries = F.explode(F.col("value").cast("map<string, variant>")).alias(
            "name", "value"
        )
        fields = objects.select(*passthrough_columns, "column_name", entries).select(
            *passthrough_columns,
            F.concat_ws("_", "column_name", "name").alias("column_name"),
            _json_type(F.col("value")).alias("json_type"),
            "value",
        )
        levels.append(materialize(fields))
        objects = levels[-1].filter(is_object)
    return reduce(DataFrame.union, levels).filter(~is_object)


def _json_type(value: Column) -> Column:
    variant_schema = F.schema_of_variant(value)
    type_conditions = {
        "object": variant_schema.startswith("OBJECT"),
        "array": variant_schema.startswith("ARRAY"),
        "string": variant_schema == "STRING",
        "boolean": variant_schema == "BOOLEAN",
        "null": value.isNull() | (variant_schema == "VOID"),
    }
    return first_matching_label(type_conditions, otherwise="number")
