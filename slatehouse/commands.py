"""CLI command handlers. The first line of each handler's docstring is its help text."""

from argparse import Namespace
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from slatehouse.catalog import get_query_options
from slatehouse.functions.times import utc_now
from slatehouse.operators.merge import update_table
from slatehouse.operators.shape import conform_to_schema
from slatehouse.plans.loading import keys, nightly, raw, upkeep
from slatehouse.plans.loading.statuses import EMPTIED, PUBLISHED
from slatehouse.plans.users import erasure, updates
from slatehouse.schemas import DIMENSION_TABLES, SCHEMAS
from slatehouse.sources.branch import Branch, drop_idle_branches, open_branches
from slatehouse.sources.datasets import read_export, read_table
from slatehouse.sources.documents import read_event_files
from slatehouse.sources.folders import Folder
from slatehouse.sources.warehouse import Warehouse
from slatehouse.streaming import activity, dedupe, users
from slatehouse.streaming.increments import drain
from slatehouse.streaming.ingest import (
    completeness_table,
    enrich_events,
    track_completeness,
    watch_folder,
)

# Exit status for a load that completed but left a batch unpublished.
EXIT_BATCH_HELD = 3

_LIVE_TABLES = (
    activity.hourly_counts_table,
    activity.weekly_activity_table,
    activity.sessions_table,
    completeness_table,
    users.live_users_table,
)


def _compact_live_tables(warehouse: Warehouse) -> None:
    for get_table in _LIVE_TABLES:
        get_table(warehouse).fold()
        upkeep.compact(get_table(warehouse).entries)


MAINTENANCE_TASKS: dict[str, Callable[[Warehouse], None]] = {
    "surrogate-keys": keys.add_keys,
    "stream-results": _compact_live_tables,
    "compact": upkeep.compact_all,
    "repeats": upkeep.remove_repeats,
    "spelling": upkeep.repair_spelling,
    "user-intervals": lambda warehouse: updates.repair_user_dimension(
        warehouse, utc_now()
    ),
    "missing-users": lambda warehouse: updates.add_inferred_members(
        warehouse, warehouse.fact.read(), utc_now()
    ),
}


def _enrich(rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    products_df = warehouse.table("dim_product").read()
    return enrich_events(rows, warehouse, warehouse.users.read(), products_df)


def _track_completeness(rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    manifest_df = warehouse.table("batch_manifest").read()
    return track_completeness(rows, warehouse, warehouse.fact.read(), manifest_df)


def _count_by_hour(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    return activity.count_by_hour(
        events, warehouse, warehouse.table("dim_product").read()
    )


# Streaming job name -> (table that defines the input schema, job function).
STREAMS: dict[str, tuple[str, Callable[[DataFrame, Warehouse], DataStreamWriter]]] = {
    "dedupe": ("raw_events", dedupe.dedupe_forever),
    "dedupe-within-a-week": ("raw_events", dedupe.dedupe_within),
    "enrich": ("raw_events", _enrich),
    "completeness": ("raw_events", _track_completeness),
    "hourly-counts": ("fact_events", _count_by_hour),
    "active-users": ("fact_events", activity.flag_active_users),
    "sessions": ("fact_events", activity.track_sessions),
    "user-versions": ("user_changes", users.maintain_versions),
}


def bootstrap(warehouse: Warehouse, args: Namespace) -> None:
    """Recreate the dimensions, empty or from Parquet exports, and create the fact table if missing."""
    spark, table_names = warehouse.spark, ()
    if args.exports:
        has_facts = Folder(spark, args.exports).contains("fact_events.parquet")
        table_names = DIMENSION_TABLES + (("fact_events",) if has_facts else ())
    upkeep.bootstrap(
        warehouse, {name: read_table(spark, args.exports, name) for name in table_names}
    )


def ingest(warehouse: Warehouse, args: Namespace) -> int:
    """Ingest JSON event files into the raw zone, then audit and publish their batches."""
    files_df = read_event_files(warehouse.spark, *args.paths)
    manifest_df = _read_manifest(warehouse, args)
    options = {
        "accept_late": args.accept_late,
        "keep_undeclared": not args.declared_only,
    }
    return _report_statuses(
        raw.ingest_files(warehouse, files_df, utc_now(), manifest_df, **options), args
    )


def reload(warehouse: Warehouse, args: Namespace) -> int:
    """Reload batches from the raw zone, then audit and publish them."""
    options = {"accept_late": args.accept_late, "replace_days": args.replace}
    status_df = raw.load_from_raw_zone(
        warehouse, args.days, _read_manifest(warehouse, args), **options
    )
    return _report_statuses(status_df, args)


def watch(warehouse: Warehouse, args: Namespace) -> None:
    """Watch a landing directory and ingest each new JSON file once."""
    _start(watch_folder(args.folder, warehouse, args.max_files), args)


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a directory."""
    table_name, job = STREAMS[args.job]
    reader = warehouse.spark.readStream.schema(SCHEMAS[table_name])
    if args.max_files:
        reader = reader.option("maxFilesPerTrigger", args.max_files)
    _start(job(reader.parquet(args.folder), warehouse), args)


def update_users(warehouse: Warehouse, args: Namespace) -> None:
    """Apply profile changes or a roster to the user dimension and refresh the facts' user keys."""
    spark = warehouse.spark
    if args.changes:
        updates.take_changes(
            warehouse, read_export(spark, "user_changes", args.changes)
        )
    elif args.late_changes:
        updates.apply_late_changes(
            warehouse, read_export(spark, "user_changes", args.late_changes)
        )
    else:
        updates.update_from_roster(
            warehouse, read_export(spark, "user_roster", args.roster), utc_now()
        )


def erase_users(warehouse: Warehouse, args: Namespace) -> None:
    """Erase users missing from a full roster and list the obsolete directories to delete."""
    roster_df = read_export(warehouse.spark, "user_roster", args.roster)
    table_names = erasure.ERASED_TABLES
    tables = [*map(warehouse.quarantine, table_names), warehouse.rejected_records]
    tables += [nightly.held_events_table(warehouse), *map(warehouse.table, table_names)]
    for path in erasure.erase_users(
        tables, erasure.find_departed_users(warehouse.users.read(), roster_df)
    ):
        print(path)


def insert(warehouse: Warehouse, args: Namespace) -> None:
    """Insert rows from a VALUES list or a SELECT statement into a table."""
    warehouse.register_views()
    table = warehouse.table(args.table)
    df = warehouse.spark.sql(args.statement)
    df = conform_to_schema(df, table.schema, by_position=not args.by_name)
    table.append(keys.as_stored(warehouse, df) if args.table == "fact_events" else df)


def update(warehouse: Warehouse, args: Namespace) -> None:
    """Update columns in the table rows that match a condition."""
    assignments = (text.split("=", 1) for text in args.set)
    values = {name.strip(): F.expr(value) for name, value in assignments}
    derive_columns = (
        partial(keys.as_stored, warehouse) if args.table == "fact_events" else None
    )
    update_table(
        warehouse.table(args.table), F.expr(args.where), values, derive_columns
    )


def tidy(warehouse: Warehouse, args: Namespace) -> None:
    """Run maintenance tasks on the warehouse tables."""
    for task in args.chores:
        MAINTENANCE_TASKS[task](warehouse)


def branches(warehouse: Warehouse, args: Namespace) -> None:
    """Optionally publish or drop fact table branches, then list those still open."""
    if args.publish:
        Branch.open(warehouse.fact, args.publish).publish()
    if args.drop:
        Branch.open(warehouse.fact, args.drop).drop()
    if args.drop_idle is not None:
        drop_idle_branches(warehouse.fact, utc_now() - timedelta(days=args.drop_idle))
    for name in open_branches(warehouse.fact):
        print(name)


def revert(warehouse: Warehouse, args: Namespace) -> None:
    """Roll back the latest change to a table."""
    warehouse.table(args.table).revert()


def unused(warehouse: Warehouse, args: Namespace) -> None:
    """List a table's unreferenced directories. Run only while no job is writing."""
    for path in upkeep.find_unreferenced_paths(
        warehouse.table(args.table), args.undo_steps
    ):
        print(path)


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Query the star schema and load history with Spark SQL."""
    warehouse.register_views()
    if args.branch:
        Branch.open(warehouse.fact, args.branch).read().createOrReplaceTempView(
            "fact_events"
        )
    _output_result(warehouse.spark.sql(args.statement), args)


def run(source: Warehouse, args: Namespace) -> None:
    """Run a query on Parquet exports or a warehouse; 'run --help' lists the queries."""
    parameters = {
        option.name: getattr(args, option.name)
        for option in get_query_options(args.query)
    }
    _output_result(args.query(source.spark, source.location, **parameters), args)


# Commands that may modify a dimension and require refreshing the fact table's surrogate keys.
DIMENSION_WRITE_COMMANDS = (bootstrap, update_users, insert, update, tidy, revert)


def _read_manifest(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    return (
        read_export(warehouse.spark, "batch_manifest", args.manifest)
        if args.manifest
        else None
    )


def _report_statuses(status_df: DataFrame, args: Namespace) -> int:
    status_df.drop("branch_name", "error", "recorded_at").show(
        args.rows, truncate=False
    )
    unpublished_df = status_df.filter(~F.col("status").isin(PUBLISHED, EMPTIED))
    return 0 if unpublished_df.isEmpty() else EXIT_BATCH_HELD


def _start(writer: DataStreamWriter, args: Namespace) -> None:
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        drain(writer)


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)
