"""Query entry points for the landing jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from slatehouse.functions.times import timestamp_literal
from slatehouse.plans.defaults import RUN_TIME
from slatehouse.plans.landing import discovery, drift, raw_zone, records, senders
from slatehouse.schemas import LONG, STRING
from slatehouse.sources.datasets import read_table, read_tables, create_working_copy
from slatehouse.sources.documents import EXTENDED_EVENT_RECORD_SCHEMA


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files with the batch ID from their name and whether they are readable."""
    return records.build_file_inventory(read_table(spark, data_dir, "event_files"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files that duplicate an earlier file from their sender and can be skipped."""
    return senders.find_redeliveries(read_table(spark, data_dir, "event_files"))


def audit_sender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sender's landed events with its manifest count to show why a day is held."""
    table_names = ("event_files", "batch_manifest", "fact_events")
    return senders.reconcile_senders(*read_tables(spark, data_dir, *table_names))


def flatten_event_documents(
    spark: SparkSession, data_dir: str, *, discover_fields: bool = False
) -> DataFrame:
    """Flatten the landed records using the declared schema, or one inferred from the data."""
    files = read_table(spark, data_dir, "event_files")
    record_schema = (
        drift.infer_record_schema(files)
        if discover_fields
        else EXTENDED_EVENT_RECORD_SCHEMA
    )
    return records.flatten_documents(files, record_schema)


def flatten_discovered_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write app records to a flat table with an inferred schema, and return it unpivoted."""
    warehouse = create_working_copy(spark, data_dir)
    discovery.store_flat(warehouse, read_table(spark, data_dir, "app_event_files"))
    return discovery.read_stored_cells(warehouse)


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landed files' fields and value types per day, and flag unexpected fields."""
    return drift.profile_fields(read_table(spark, data_dir, "event_files"))


def quarantine_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the files and records that the daily load rejects, and list the reasons."""
    validated = records.validate_files(
        read_table(spark, data_dir, "event_files"), RUN_TIME
    )
    quarantine = create_working_copy(spark, data_dir).rejected_records
    quarantine.overwrite(validated.dropna(subset="reason"))
    file_path = F.col("source_file").alias("file_path")
    return quarantine.read().select(file_path, "position", "id", "reason")


def land_raw_zone(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write the landed files to an empty raw zone, and read it back."""
    warehouse = create_working_copy(spark, data_dir)
    raw_zone.land_files(warehouse, read_table(spark, data_dir, "event_files"), run_time)
    return warehouse.raw_zone.read().drop("record_no", "arrived_at")


def evolve_raw_zone(
    spark: SparkSession,
    data_dir: str,
    *,
    second_from: datetime = datetime(2023, 2, 17),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Land two deliveries with schema evolution, and read newer apps' fields from both."""
    warehouse = create_working_copy(spark, data_dir)
    files = read_table(spark, data_dir, "event_files")
    is_first_delivery = F.col("arrived_at") < timestamp_literal(second_from)
    for delivery in (files.filter(is_first_delivery), files.filter(~is_first_delivery)):
        raw_zone.land_files(warehouse, delivery, run_time, keep_undeclared=True)
    fields = {
        "common_durationMs": LONG,
        "context_device_kind": STRING,
        "context_device_build": STRING,
        "context_tags": ArrayType(STRING),
    }
    rows = raw_zone.read_undeclared(warehouse, **fields)
    return rows.select(
        "source_file", raw_zone.position(), "batch_id", "id", "user_id", *fields
    )


def replace_raw_partitions(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Overwrite the matching raw zone partitions with the landed files, and report per batch."""
    warehouse = create_working_copy(
        spark, data_dir, "raw_events", partition_exports=True
    )
    return raw_zone.replace_batches(
        warehouse, read_table(spark, data_dir, "event_files"), run_time
    )
