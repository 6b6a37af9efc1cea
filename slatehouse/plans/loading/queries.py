"""Load jobs exposed as runnable queries. Jobs that write data run against a working copy."""

import logging
from contextlib import suppress
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatehouse.functions.times import (
    subtract_period,
    to_event_date,
    day_text,
    in_period,
    start_of_day,
    timestamp_literal,
)
from slatehouse.operators.merge import KEPT, with_merge_actions
from slatehouse.operators.partitions import list_partitions
from slatehouse.plans.defaults import RUN_TIME
from slatehouse.plans.loading import (
    amendments,
    keys,
    nightly,
    raw,
    review,
    staged,
    upkeep,
)
from slatehouse.plans.loading.publish import BatchFailed, count_rows_per_day
from slatehouse.plans.reports import activity
from slatehouse.schemas import DIMENSION_TABLES, EVENT_KEY, BOOLEAN
from slatehouse.sources.datasets import read_table, read_tables, create_working_copy
from slatehouse.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the star schema twice to exercise idempotency, then profile its tables' columns."""
    warehouse = create_working_copy(spark, data_dir)
    table_names = (*DIMENSION_TABLES, "fact_events")
    seed_data = dict(
        zip(table_names, read_tables(spark, data_dir, *table_names), strict=True)
    )
    upkeep.bootstrap(warehouse, seed_data)
    upkeep.bootstrap(warehouse, seed_data)

    def profile_table(table_name: str) -> DataFrame:
        column_stats = upkeep.profile_columns(warehouse.table(table_name).read())
        return column_stats.select(F.lit(table_name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(profile_table, table_names))


def ingest_event_files(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full daily load, from landing JSON files to publishing, and return the fact table."""
    warehouse = create_working_copy(
        spark, data_dir, "fact_events", partition_exports=True
    )
    files, manifest = read_tables(spark, data_dir, "event_files", "batch_manifest")
    raw.ingest_files(warehouse, files, run_time, manifest)
    return warehouse.fact.read()


def reload_amended_files(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Overwrite days that pass the audit from amended files, and return the fact table.

    Events withdrawn from the amended files are deleted.
    """
    warehouse = create_working_copy(
        spark, data_dir, "fact_events", partition_exports=True
    )
    uploads, manifest = read_tables(spark, data_dir, "file_uploads", "amended_manifest")
    amendments.reload_amended(warehouse, uploads, manifest, run_time)
    return warehouse.fact.read()


def release_held_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nightly run's statuses, retrying held days until late files complete them."""
    warehouse = create_working_copy(spark, data_dir, "fact_events")
    files, manifest = read_tables(spark, data_dir, "event_files", "batch_manifest")
    arrived_at = F.col("arrived_at")
    for day in list_partitions(files, to_event_date(arrived_at)):
        day_end = start_of_day(day) + timedelta(days=1)
        daily_files = files.filter(in_period(arrived_at, start_of_day(day), day_end))
        nightly.run_nightly_load(
            warehouse, daily_files, manifest, day_end, name=day.isoformat()
        )
    return warehouse.batch_status.read().select(
        F.col("branch_name").cast("date").alias("run_date"),
        "batch_date",
        F.col("source_rows").alias("waiting_events"),
        "row_count",
        "expected_results",
        "status",
    )


def load_keyed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an audited load of the raw zone and return the fact table with its surrogate keys.

    The load looks up surrogate keys only for the incoming rows.
    """
    warehouse = _keyed_working_copy(spark, data_dir)
    raw.load_raw(
        warehouse, *read_tables(spark, data_dir, "raw_events", "batch_manifest")
    )
    return warehouse.fact.read()


def load_raw_batch(
    spark: SparkSession, data_dir: str, *, batch_id: str = "2023-01-23"
) -> DataFrame:
    """Load one raw partition onto an unpublished branch and return that day from the branch."""
    warehouse = create_working_copy(spark, data_dir, "fact_events", "raw_events")
    return raw.stage_raw_batch(warehouse, batch_id).read([batch_id])


def run_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, audit and publish every batch in the raw zone, and return the batch statuses."""
    warehouse = create_working_copy(spark, data_dir, "fact_events")
    raw.load_raw(
        warehouse, *read_tables(spark, data_dir, "raw_events", "batch_manifest")
    )
    return warehouse.batch_status.read().select(
        F.col("batch_date").alias("batch_id"),
        F.col("source_rows").alias("raw_rows"),
        "rejected_rows",
        "inserted_rows",
        "updated_rows",
        "row_count",
        "expected_results",
        "status",
    )


def abort_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch statuses of a strict load, which aborts at the first malformed timestamp."""
    warehouse = create_working_copy(spark, data_dir, "fact_events")
    raw_events, manifest = read_tables(spark, data_dir, "raw_events", "batch_manifest")
    try:
        raw.load_raw_strict(warehouse, raw_events, manifest)
    except BatchFailed as error:
        _log.error("the load stopped: %s", error)
    statuses = _statuses_with_row_counts(warehouse, "published_rows")
    return statuses.select(
        F.col("batch_date").alias("batch_id"), "status", "published_rows"
    )


def rerun_load_without_duplicates(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return daily row counts before a load, after it, and after rerunning it a day later."""
    warehouse = create_working_copy(spark, data_dir, "fact_events")
    raw_events = read_table(spark, data_dir, "raw_events")
    rerun_time = run_time + timedelta(days=1)
    initial_counts = count_rows_per_day(warehouse.fact.read(), "rows_before")
    raw.merge_raw(warehouse, raw_events, run_time)
    first_run_counts = count_rows_per_day(warehouse.fact.read(), "rows_after_first")
    raw.merge_raw(warehouse, raw_events, rerun_time)
    is_reloaded = F.col("elt_created_at") == timestamp_literal(rerun_time)
    rerun_counts = (
        warehouse.fact.read()
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("rows_after_second"),
            F.count_if(is_reloaded).alias("renewed_rows"),
        )
    )
    return (
        initial_counts.join(first_run_counts, "batch_date", "right")
        .join(rerun_counts, "batch_date", "right")
        .fillna(0)
    )


def append_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-insert the raw zone and return the fact table."""
    warehouse = create_working_copy(
        spark, data_dir, "fact_events", partition_exports=True
    )
    raw.append_raw(warehouse, read_table(spark, data_dir, "raw_events"))
    return warehouse.fact.read()


def compact_fact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-insert the raw zone, then compact small files in the existing partitions it changed."""
    warehouse = create_working_copy(spark, data_dir, "fact_events")
    base_version = warehouse.fact.version()
    raw.append_raw(warehouse, read_table(spark, data_dir, "raw_events"))
    appended_days = (
        warehouse.fact.version().differing_partitions(base_version)
        & base_version.partitions()
    )
    is_compacted = F.col("batch_date").isin(
        upkeep.compact(warehouse.fact, appended_days)
    )
    return count_rows_per_day(warehouse.fact.read(), "row_count").withColumn(
        "compacted", is_compacted
    )


def active_users_after_load(
    spark: SparkSession, data_dir: str, *, as_of: datetime = datetime(2023, 2, 13)
) -> DataFrame:
    """Load the raw zone, then count active users per product in the published data."""
    warehouse = create_working_copy(spark, data_dir, "fact_events")
    raw_events, manifest, products = read_tables(
        spark, data_dir, "raw_events", "batch_manifest", "dim_product"
    )
    raw.load_raw(warehouse, raw_events, manifest, day="batch_date")
    return activity.active_users(
        warehouse.fact.read_between(subtract_period(as_of, days=7)), products
    )


def merge_upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged events and return the fact table with each row's merge action."""
    return _merge_staged_into_fact(spark, data_dir, update=True, insert=True)


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged events without updating existing rows, and return the fact table."""
    return _merge_staged_into_fact(spark, data_dir, update=False, insert=True)


def merge_update_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply staged updates to existing events without inserting any, and return the fact table."""
    return _merge_staged_into_fact(spark, data_dir, update=True, insert=False)


def replace_fact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each staged day with its latest batch and return the fact table."""
    warehouse = create_working_copy(
        spark, data_dir, "fact_events", partition_exports=True
    )
    staged.replace_days(warehouse, read_table(spark, data_dir, "staged_events"))
    return warehouse.fact.read()


def audit_branch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the row counts of every open branch without publishing anything."""
    table_names = ("staged_events", "fact_events", "batch_manifest")
    return review.audit_batches(*read_tables(spark, data_dir, *table_names))


def review_branch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events each open branch would insert or update, with the changed columns."""
    return review.pending_changes(
        *read_tables(spark, data_dir, "staged_events", "fact_events")
    )


def last_publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a downstream changelog of fact rows added and removed by publishing open branches."""
    return review.net_changes(
        *read_tables(spark, data_dir, "staged_events", "fact_events")
    )


def branch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of open branches that write the same events, where publish order matters."""
    return review.find_branch_conflicts(read_table(spark, data_dir, "staged_events"))


def publish_audited_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the open branches that pass their audit and return the fact table."""
    warehouse = create_working_copy(
        spark, data_dir, "fact_events", partition_exports=True
    )
    staged_events, manifest = read_tables(
        spark, data_dir, "staged_events", "batch_manifest"
    )
    staged.publish_passing_batches(warehouse, staged_events, manifest)
    return warehouse.fact.read()


def resume_publish_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between the first publish and its status write, then resume the load."""
    warehouse = create_working_copy(
        spark, data_dir, "fact_events", partition_exports=True
    )
    staged_events, manifest = read_tables(
        spark, data_dir, "staged_events", "batch_manifest"
    )

    def simulate_crash(days: list[str]) -> None:
        raise InterruptedError(f"stopped after publishing {days}")

    with suppress(InterruptedError):
        staged.publish_in_order(
            warehouse, staged_events, manifest, on_publish=simulate_crash
        )
    restarted_warehouse = Warehouse(spark, warehouse.location)
    staged.publish_in_order(restarted_warehouse, staged_events, manifest)
    statuses = _statuses_with_row_counts(restarted_warehouse, "final_rows")
    return statuses.select(
        "branch_name", "batch_date", "row_count", "status", "final_rows"
    )


def publish_concurrent_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit and publish the open branches concurrently, and return the batch statuses."""
    warehouse = create_working_copy(spark, data_dir, "fact_events")
    staged_events, manifest = read_tables(
        spark, data_dir, "staged_events", "batch_manifest"
    )
    staged.publish_concurrently(warehouse, staged_events, manifest)
    return _statuses_with_row_counts(warehouse, "final_rows").select(
        "branch_name",
        "batch_date",
        "row_count",
        "expected_results",
        "status",
        "final_rows",
    )


def revert_last_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all open branches in order, roll back the last one, and return the fact table."""
    warehouse = create_working_copy(spark, data_dir, "fact_events")
    staged_events = read_table(spark, data_dir, "staged_events")
    is_latest_branch = F.col("branch_name") == _latest_branch_name(staged_events)
    staged.publish_unaudited(warehouse, staged_events.filter(~is_latest_branch))
    staged.publish_unaudited(warehouse, staged_events.filter(is_latest_branch))
    warehouse.fact.revert()
    return warehouse.fact.read()


def expire_stale_branches(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = datetime(2023, 2, 10),
    retention_days: int = 7,
) -> DataFrame:
    """Drop staged data for branches with no writes in ``retention_days``; report on each branch."""
    staging_table = create_working_copy(spark, data_dir).table("staged_events")
    staging_table.overwrite(read_table(spark, data_dir, "staged_events"))
    report = staged.expire_branches(
        staging_table, as_of, timedelta(days=retention_days)
    )
    staging_table.free_own_folders(keep=staging_table.version().folders)
    return report


def dedupe_fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table by merge key and return it."""
    fact = create_working_copy(spark, data_dir).fact
    fact.overwrite(upkeep.without_repeats(read_table(spark, data_dir, "fact_events")))
    return fact.read()


def repair_event_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize case and whitespace in the fact table's dimension values and return the table."""
    table_names = ("fact_events", "dim_verb", "dim_object", "dim_product")
    fact = create_working_copy(spark, data_dir).fact.with_columns(repaired=BOOLEAN)
    events, *dimensions = read_tables(spark, data_dir, *table_names)
    fact.overwrite(upkeep.normalize_dimension_values(events, *dimensions))
    return fact.read()


def add_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact table with surrogate keys for its four dimensions and return it."""
    return _keyed_working_copy(spark, data_dir).fact.read()


def partition_fact_by_day(
    spark: SparkSession, data_dir: str, *, since: datetime = datetime(2023, 1, 25, 12)
) -> DataFrame:
    """Partition events by day and return per-partition stats, with row counts from ``since`` on."""
    fact = create_working_copy(
        spark, data_dir, "fact_events", partition_exports=True
    ).fact
    event_day = day_text(F.col("time_stamp")).alias("event_day")
    recent_by_day = fact.read_between(since).groupBy(event_day)
    return (
        fact.read()
        .groupBy(event_day)
        .agg(
            F.count("*").alias("row_count"),
            F.min("time_stamp").alias("first_event"),
            F.max("time_stamp").alias("last_event"),
        )
        .join(recent_by_day.agg(F.count("*").alias("recent_rows")), "event_day", "left")
        .fillna(0, subset="recent_rows")
    )


def _merge_staged_into_fact(
    spark: SparkSession, data_dir: str, *, update: bool, insert: bool
) -> DataFrame:
    warehouse = create_working_copy(
        spark, data_dir, "fact_events", partition_exports=True
    )
    fact = warehouse.fact
    staged_events = read_table(spark, data_dir, "staged_events")
    base_version = fact.version()
    days = staged.merge_staged(warehouse, staged_events, update=update, insert=insert)
    merged = with_merge_actions(
        fact.read(days),
        fact.read(days, base_version),
        staged_events,
        EVENT_KEY,
        update=update,
    )
    return merged.union(
        fact.read(fact.partitions() - set(days)).withColumn("action", F.lit(KEPT))
    )


def _keyed_working_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a working copy whose fact table has surrogate keys.

    Source partitions that already have the keys are shared rather than rewritten.
    """
    if Warehouse(spark, data_dir).fact.exists():
        warehouse = create_working_copy(
            spark, data_dir, "fact_events", *DIMENSION_TABLES
        )
        keys.add_keys(warehouse)
    else:
        warehouse = create_working_copy(spark, data_dir, *DIMENSION_TABLES)
        events = keys.with_surrogate_keys(
            warehouse, read_table(spark, data_dir, "fact_events"), by_day=True
        )
        keys.keyed_fact_table(warehouse).overwrite(events, arranged=True)
    return warehouse


def _statuses_with_row_counts(warehouse: Warehouse, count_column: str) -> DataFrame:
    row_counts = count_rows_per_day(warehouse.fact.read(), count_column)
    return (
        warehouse.batch_status.read()
        .join(row_counts, "batch_date", "left")
        .fillna(0, subset=count_column)
    )


def _latest_branch_name(staged_events: DataFrame) -> str:
    """Return the latest branch name. Names start with a timestamp, so they sort chronologically."""
    (branch_name,) = staged_events.agg(F.max("branch_name")).first()
    return branch_name or ""
