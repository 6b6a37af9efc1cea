"""A nightly load that carries incomplete days forward until later files complete them."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from slatehouse.operators.keyed import latest_per_key
from slatehouse.operators.partitions import list_partitions
from slatehouse.plans.landing.raw_zone import quarantine_records
from slatehouse.plans.landing.records import validate_files
from slatehouse.plans.loading.publish import write_audit_publish
from slatehouse.plans.loading.statuses import (
    HELD,
    PUBLISHED,
    RELEASED,
    days_with_status,
    record_statuses,
)
from slatehouse.schemas import EVENT_KEY, SCHEMAS, STRING, TIMESTAMP_NTZ, build_schema
from slatehouse.sources.scratch import temporary_table
from slatehouse.sources.table import Table
from slatehouse.sources.warehouse import Warehouse

# Ordering columns for deduplication: the latest delivery of each event is kept.
_DELIVERY_COLUMNS = {
    "arrived_at": TIMESTAMP_NTZ,
    "source_file": STRING,
    "position": IntegerType(),
}


def held_events_table(warehouse: Warehouse) -> Table:
    """Return the table with the latest delivery of each event whose day has yet to pass audit."""
    schema = build_schema(SCHEMAS["fact_events"], **_DELIVERY_COLUMNS)
    return warehouse.declare("held_events", schema, partition_by="batch_date")


def run_nightly_load(
    warehouse: Warehouse,
    files: DataFrame,
    manifest: DataFrame,
    run_time: datetime,
    name: str,
) -> DataFrame:
    """Merge one night's ``files`` with the held events for the same days, and audit each day.

    A day that passes is published. If it had held events, it is marked ``RELEASED`` and they are
    removed from the held table. A day that fails is held in full. Late records count toward their
    event date. Only these files and the held events for their days are read. Statuses are recorded
    under ``name`` and returned.
    """
    held_table = held_events_table(warehouse)
    base_version = held_table.version()
    with temporary_table(validate_files(files, run_time, accept_late=True)) as records:
        quarantine_records(warehouse, records)
        valid_records = records.filter(F.col("reason").isNull())
        valid_records = valid_records.withColumn(
            "time_stamp", F.col("time_stamp").cast(TIMESTAMP_NTZ)
        )
        days = list_partitions(valid_records, "batch_date")
        # Give these partitions their own data files: the merge and the audit scan them several
        # times, and held days are scanned again on later nights.
        warehouse.fact.give_own_files(days)
        deliveries = held_table.read(days, base_version).union(
            valid_records.select(*held_table.schema.names)
        )
        with temporary_table(
            latest_per_key(deliveries, EVENT_KEY, *_DELIVERY_COLUMNS)
        ) as pending:
            valid_events = pending.withColumn("reason", F.lit(None).cast(STRING))
            batches = write_audit_publish(
                warehouse,
                valid_events,
                order=(),
                manifest=manifest,
                days=days,
                keep_held=False,
            )
            still_held = pending.filter(
                F.col("batch_date").isin(days_with_status(batches, HELD))
            )
            held_table.write(still_held, base_version, read=days, replaced=days)

    released_days = base_version.partitions().intersection(
        days_with_status(batches, PUBLISHED)
    )
    statuses = [
        replace(
            batch,
            branch_name=name,
            status=RELEASED if batch.batch_date in released_days else batch.status,
        )
        for batch in batches
    ]
    return record_statuses(warehouse, statuses)
