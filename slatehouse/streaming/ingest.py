"""Ingest files and raw events as they arrive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from slatehouse.functions.labels import first_matching_label
from slatehouse.operators.keyed import anti_join, skew_join
from slatehouse.operators.partitions import list_partitions
from slatehouse.plans.dimensions import PRODUCT, with_user_version
from slatehouse.plans.loading.publish import expected_rows_per_day, count_rows_per_day
from slatehouse.plans.loading.raw import ingest_increment, parse_times_or_quarantine
from slatehouse.schemas import EVENT_KEY, LONG, SCHEMAS, STRING, build_schema
from slatehouse.sources.documents import find_empty_files, stream_event_files
from slatehouse.sources.scratch import cached, temporary_table
from slatehouse.sources.table import Table
from slatehouse.sources.versions import MicroBatchId
from slatehouse.sources.warehouse import Warehouse
from slatehouse.streaming.increments import for_each_micro_batch
from slatehouse.streaming.live import ChangelogTable


def ingest_arriving_files(
    files: DataFrame, warehouse: Warehouse, run_time: datetime | None = None
) -> DataStreamWriter:
    """Land, stage, audit and publish each micro-batch of files.

    Late records are written to the partition for their own date. Without ``run_time``, each
    micro-batch is stamped with its processing time.
    """

    def process_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        # The landing step's first pass scans all files, so no extra action is needed to cache them.
        with cached(batch_df):
            ingest_increment(warehouse, batch_df, run_time)

    return for_each_micro_batch(
        files, warehouse.checkpoint_path("ingest_files"), process_batch
    )


def watch_folder(
    path: str, warehouse: Warehouse, max_files: int | None = None
) -> DataStreamWriter:
    """Ingest a landing directory like ``ingest_arriving_files``, preserving undeclared fields.

    Zero-byte files are quarantined like any other unreadable file.
    """

    def process_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        empty_files_df = find_empty_files(warehouse.spark, path)
        landed_files_df = warehouse.landed_files.read().withColumnRenamed(
            "source_file", "file_path"
        )
        batch_df = batch_df.union(
            anti_join(empty_files_df, landed_files_df, ["file_path"])
        )
        ingest_increment(warehouse, batch_df, keep_undeclared=True)

    files = stream_event_files(warehouse.spark, path, max_files)
    return for_each_micro_batch(
        files, warehouse.checkpoint_path("ingest_files"), process_batch, cache=True
    )


def enriched_events_table(warehouse: Warehouse) -> Table:
    extra_columns = dict(
        record_no=LONG,
        user_sk=LONG,
        grade_level=STRING,
        school_id=STRING,
        subject_area=STRING,
    )
    schema = build_schema(SCHEMAS["fact_events"], **extra_columns)
    return warehouse.declare("enriched_events", schema, partition_by="batch_date")


def enrich_events(
    raw: DataFrame, warehouse: Warehouse, users: DataFrame, products: DataFrame
) -> DataStreamWriter:
    """Parse raw events and enrich them with the subject area and the user version at event time.

    The dimensions are snapshots taken when the job starts.
    """
    add_user_attributes = with_user_version(users, "grade_level", "school_id")

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        table = enriched_events_table(warehouse)
        events_df = parse_times_or_quarantine(warehouse, batch_df)
        enriched_df = PRODUCT.look_up(events_df, products, "subject_area").transform(
            add_user_attributes
        )
        table.append(enriched_df, micro_batch_id, table.sizes_of(events_df))

    return for_each_micro_batch(
        raw, warehouse.checkpoint_path("enrich_events"), process_batch, cache=True
    )


def completeness_table(warehouse: Warehouse) -> ChangelogTable:
    count_columns = (
        "received_rows",
        "new_events",
        "published_rows",
        "expected_results",
    )
    schema = build_schema(
        batch_id=STRING, **dict.fromkeys(count_columns, LONG), status=STRING
    )
    return ChangelogTable(warehouse.declare("batch_completeness", schema))


def track_completeness(
    raw: DataFrame, warehouse: Warehouse, published: DataFrame, manifest: DataFrame
) -> DataStreamWriter:
    """Track whether each batch is below, at or above the row count declared in the manifest.

    A ledger table stores the new ids of each batch. Each micro-batch checks its ids against the
    ledger and the published events, then adds its counts to the per-batch totals.
    """
    schema = build_schema(id=STRING, batch_date=STRING)
    ledger = warehouse.declare(
        "batch_completeness_ledger", schema, partition_by="batch_date"
    )

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        keys = batch_df.dropna(subset="batch_id").groupBy(
            "id", F.col("batch_id").alias("batch_date")
        )
        with temporary_table(keys.agg(F.count("*").alias("received_rows"))) as keys:
            batch_dates = list_partitions(keys, "batch_date")
            published_keys = published.filter(
                F.col("batch_date").isin(batch_dates)
            ).select(*EVENT_KEY)
            existing_keys = skew_join(
                published_keys.union(ledger.read(batch_dates)),
                keys,
                EVENT_KEY,
                "left_semi",
            )
            with temporary_table(
                anti_join(keys.dropna(), existing_keys, EVENT_KEY)
            ) as new_keys:
                # Write the ledger last, so that a replayed micro-batch finds the same new ids.
                completeness_table(warehouse).update(
                    keys.select(F.col("batch_date").alias("batch_id")),
                    lambda existing_df: _update_completeness(
                        existing_df, keys, new_keys, published_keys, manifest
                    ),
                    None,
                    micro_batch_id,
                )
                ledger.append(new_keys, micro_batch_id)

    return for_each_micro_batch(
        raw, warehouse.checkpoint_path("batch_completeness"), process_batch
    )


def _update_completeness(
    existing_df: DataFrame,
    keys: DataFrame,
    new_keys: DataFrame,
    published: DataFrame,
    manifest: DataFrame,
) -> DataFrame:
    """Add the counts of ``keys`` and ``new_keys`` to ``existing_df`` and recompute each status."""
    actual_count = F.col("published_rows") + F.col("new_events")
    expected_count = F.col("expected_results")
    status_rules = {
        "NO_MANIFEST": expected_count.isNull(),
        "WAITING": actual_count < expected_count,
        "OVER": actual_count > expected_count,
    }
    count_columns = ("received_rows", "new_events")
    return (
        existing_df.select(F.col("batch_id").alias("batch_date"), *count_columns)
        .union(keys.select("batch_date", "received_rows", F.lit(0)))
        .union(new_keys.select("batch_date", F.lit(0), F.lit(1)))
        .groupBy("batch_date")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .join(count_rows_per_day(published, "published_rows"), "batch_date", "left")
        .fillna(0)
        .join(expected_rows_per_day(manifest), "batch_date", "left")
        .withColumn("status", first_matching_label(status_rules, otherwise="COMPLETE"))
        .withColumnRenamed("batch_date", "batch_id")
    )
