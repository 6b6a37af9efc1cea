"""Reconcile deliveries per sender, to identify which sender caused a day to be held."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.functions.labels import first_matching_label
from slatehouse.functions.text import batch_of_file, extract_sender
from slatehouse.functions.times import day_text, parse_event_time
from slatehouse.operators.keyed import anti_join, skew_join
from slatehouse.operators.ordering import with_neighbours
from slatehouse.operators.partitions import list_partitions
from slatehouse.plans.landing.records import flatten_documents
from slatehouse.schemas import STRING, build_schema
from slatehouse.sources.scratch import materialize

_ID_AND_TIME_SCHEMA = build_schema(id=STRING, common=build_schema(timestamp=STRING))
_EVENT_KEYS = ["batch_id", "id"]


def reconcile_senders(
    files: DataFrame, manifest: DataFrame, published: DataFrame
) -> DataFrame:
    """Reconcile each day's row count after a load of ``files`` with the manifest, per sender.

    ``loadable_events`` arrived in files named for their event date. ``late_events`` arrived only
    in other days' files, so the daily load rejects them. A row with a null sender holds the day's
    ``stored_surplus``: published rows (including duplicates) not accounted for by a loadable event,
    minus events duplicated across senders. Per day, loadable events plus surplus minus the declared
    counts equals ``day_difference``, and the day is held unless that is 0.
    """
    sender = extract_sender(F.col("file_path")).alias("sender")
    group_keys = ["batch_id", "sender"]
    is_loadable = F.col("batch_id") == batch_of_file(F.col("file_path"))
    events = (
        _extract_event_keys(files)
        .groupBy(*_EVENT_KEYS, sender)
        .agg(F.some(is_loadable).alias("loadable"))
    )
    events = materialize(events)
    delivered_counts = events.groupBy(*group_keys).agg(
        F.count_if("loadable").alias("loadable_events"),
        F.count_if(~F.col("loadable")).alias("late_events"),
    )
    declared_counts = manifest.groupBy(*group_keys).agg(
        F.sum("expected_results").alias("expected_results")
    )
    sender_counts = materialize(
        delivered_counts.join(declared_counts, group_keys, "full")
    )

    row_count = F.zeroifnull("rows")
    daily_totals = (
        sender_counts.groupBy("batch_id")
        .agg(
            F.sum("loadable_events").alias("sent"),
            F.sum("expected_results").alias("declared"),
        )
        .join(
            _count_rows_after_load(events.filter("loadable"), published),
            "batch_id",
            "left",
        )
        .select(
            "batch_id",
            (row_count - F.zeroifnull("sent")).alias("stored_surplus"),
            (row_count - F.col("declared")).alias("day_difference"),
        )
    )
    daily_totals = materialize(daily_totals)
    count_columns = ["loadable_events", "late_events", "stored_surplus"]
    loadable, late, surplus, expected = map(F.col, [*count_columns, "expected_results"])
    status_rules = {
        "STORED_SURPLUS": surplus > 0,
        "SHARED_EVENTS": surplus < 0,
        "UNDECLARED": expected.isNull(),
        "MATCH": loadable == expected,
        "EXCESS": loadable > expected,
        "ALREADY_STORED": F.col("day_difference") == 0,
        "MISSING": loadable + late == 0,
        "LATE": loadable + late >= expected,
    }
    return (
        skew_join(sender_counts, daily_totals.drop("stored_surplus"), ["batch_id"])
        .unionByName(daily_totals.filter(surplus != 0), allowMissingColumns=True)
        .fillna(0, count_columns)
        .select(*group_keys, *count_columns, "expected_results", "day_difference")
        .withColumn("status", first_matching_label(status_rules, otherwise="SHORT"))
    )


def find_redeliveries(files: DataFrame) -> DataFrame:
    """Return the duplicate files that a load can skip, each with its first delivery.

    A file is skippable if its sender already sent identical content for the same batch, and no file
    with different content delivered any of its events in between. Content is compared by SHA-256.
    """
    path = F.col("file_path")
    dedup_keys = ["sender", "text"]
    fingerprint = F.struct(batch_of_file(path), F.sha2("content", 256)).alias("text")
    sender = extract_sender(path).alias("sender")
    digests = materialize(
        files.dropna(subset="content").select(path, sender, "arrived_at", fingerprint)
    )
    first_deliveries = digests.groupBy(*dedup_keys).agg(
        F.min(F.struct("arrived_at", "file_path")).alias("first")
    )
    duplicates = skew_join(digests, first_deliveries, dedup_keys).filter(
        path != F.col("first.file_path")
    )
    return anti_join(
        duplicates, _find_overriding_files(files, digests), ["file_path"]
    ).select(
        "file_path",
        "sender",
        "arrived_at",
        F.col("first.file_path").alias("first_path"),
        F.col("first.arrived_at").alias("first_arrived_at"),
    )


def _extract_event_keys(files: DataFrame) -> DataFrame:
    """Return (``file_path``, ``batch_id``, ``id``) of the usable records, batched by event date."""
    batch_id = day_text(parse_event_time(F.col("common_timestamp"))).alias("batch_id")
    return (
        flatten_documents(files, _ID_AND_TIME_SCHEMA)
        .select("file_path", batch_id, "id")
        .dropna()
    )


def _count_rows_after_load(loadable: DataFrame, published: DataFrame) -> DataFrame:
    """Count published rows plus new events per day. IDs are read only for the days being loaded."""
    published_keys = published.select(F.col("batch_date").alias("batch_id"), "id")
    pruned_keys = published_keys.filter(
        F.col("batch_id").isin(list_partitions(loadable, "batch_id"))
    )
    new_keys = anti_join(
        loadable.select(*_EVENT_KEYS).distinct(), pruned_keys, _EVENT_KEYS
    )
    return (
        published_keys.union(new_keys)
        .groupBy("batch_id")
        .agg(F.count("*").alias("rows"))
    )


def _find_overriding_files(files: DataFrame, digests: DataFrame) -> DataFrame:
    """Find the files with an event whose previous delivery has a different file fingerprint."""
    deliveries = materialize(
        skew_join(_extract_event_keys(files).distinct(), digests, ["file_path"])
    )
    conflict_flags = deliveries.groupBy(*_EVENT_KEYS).agg(
        (F.min("text") != F.max("text")).alias("differ")
    )
    conflicting = skew_join(
        deliveries, conflict_flags.filter("differ"), _EVENT_KEYS, "left_semi"
    )
    with_previous = with_neighbours(
        conflicting, _EVENT_KEYS, ["arrived_at", "file_path"], ["text"]
    )
    return with_previous.filter(F.col("text") != F.col("previous.text"))
