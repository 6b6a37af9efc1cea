"""Load landed files and raw zone data into the fact table."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.functions.labels import first_matching_label
from slatehouse.functions.text import batch_of_file
from slatehouse.functions.times import (
    day_text,
    parse_event_time,
    timestamp_literal,
    utc_now,
)
from slatehouse.operators.merge import merge_into
from slatehouse.plans.landing.raw_zone import land_files, read_landed_since
from slatehouse.plans.loading.keys import as_stored
from slatehouse.plans.loading.publish import (
    BatchFailed,
    load_batches,
    deduplicate_events,
    write_audit_publish,
)
from slatehouse.plans.loading.statuses import FAILED, summarize_batches, record_statuses
from slatehouse.schemas import EVENT_KEY, FACT_COLUMNS, SCHEMAS
from slatehouse.sources.branch import Branch, new_branch_name
from slatehouse.sources.scratch import cached
from slatehouse.sources.warehouse import Warehouse

# A raw row has two batch dates: its partition directory (batch_id) and a column (batch_date). A
# load can use either one, or accept only the rows where both match.
BatchDateSource = Literal["batch_id", "batch_date", "both"]

BAD_TIME = "BAD_TIME"

# Sort order for deduplicating landed records; later records take precedence.
_ARRIVAL_ORDER_COLUMNS = ("arrived_at", "source_file", "record_no")


def ingest_files(
    warehouse: Warehouse,
    files: DataFrame,
    run_time: datetime,
    manifest: DataFrame | None = None,
    *,
    accept_late: bool = False,
    keep_undeclared: bool = False,
) -> DataFrame:
    """Run the daily load: land ``files``, then merge, audit and publish their batches.

    Each batch is loaded from its entire raw partition, so a day held because of a missing file is
    published once that file lands. Duplicate events resolve to the latest arrival, regardless of
    file processing order. Records found in another day's file are quarantined, unless
    ``accept_late`` loads them into their own day. See ``land_files`` for ``keep_undeclared``.
    Returns the batches' status rows.
    """
    batch_ids = land_files(
        warehouse,
        files,
        run_time,
        accept_late=accept_late,
        keep_undeclared=keep_undeclared,
    )
    return load_from_raw_zone(warehouse, batch_ids, manifest, accept_late=accept_late)


def load_from_raw_zone(
    warehouse: Warehouse,
    batch_ids: Collection[str],
    manifest: DataFrame | None = None,
    *,
    accept_late: bool = False,
    replace_days: bool = False,
    order: Sequence[str] = _ARRIVAL_ORDER_COLUMNS,
) -> DataFrame:
    """Merge, audit and publish already landed batches, for example after a manifest correction.

    A merge never deletes rows. ``replace_days`` instead rebuilds each day from the raw zone alone,
    so events removed from an amended file are deleted from the fact table. Events that arrived in
    another day's file are deleted too, unless ``accept_late`` is set.
    """

    def read_landed_events() -> DataFrame:
        raw = warehouse.raw_zone.read(batch_ids)
        matches_file_batch = F.col("batch_id") == batch_of_file(F.col("source_file"))
        return _prepare_landed_events(
            raw if accept_late else raw.filter(matches_file_batch)
        )

    return load_batches(
        warehouse,
        read_landed_events,
        order,
        manifest,
        days=batch_ids,
        replace_days=replace_days,
    )


def ingest_increment(
    warehouse: Warehouse,
    files: DataFrame,
    run_time: datetime | None = None,
    *,
    keep_undeclared: bool = False,
) -> DataFrame:
    """Run ``ingest_files`` incrementally, assuming all earlier files are already published.

    Instead of merging the whole day again, this merges only ``files`` and any file that arrived
    after the earliest of them, since it may supersede them. A day is incomplete while files are
    still arriving, so the audit uses source counts, and late records are loaded into their own day.

    Without ``run_time``, the load timestamp is the current time, and no partition is rewritten
    just to update that timestamp.
    """
    ignored_columns, run_time = (
        () if run_time else ("elt_created_at",)
    ), run_time or utc_now()
    batch_ids = land_files(
        warehouse, files, run_time, accept_late=True, keep_undeclared=keep_undeclared
    )
    (first_arrival,) = files.agg(F.min("arrived_at")).first()

    def read_landed_events() -> DataFrame:
        return _prepare_landed_events(
            read_landed_since(warehouse, batch_ids, first_arrival or run_time)
        )

    return load_batches(
        warehouse,
        read_landed_events,
        _ARRIVAL_ORDER_COLUMNS,
        None,
        days=batch_ids,
        ignoring=ignored_columns,
    )


def load_raw(
    warehouse: Warehouse,
    raw: DataFrame,
    manifest: DataFrame | None,
    day: BatchDateSource = "both",
) -> DataFrame:
    """Merge, audit and publish every batch in ``raw``, quarantining invalid rows."""
    with _validate_and_quarantine(warehouse, raw, day) as events:
        return load_batches(warehouse, events, ["record_no"], manifest)


def load_raw_strict(
    warehouse: Warehouse, raw: DataFrame, manifest: DataFrame | None
) -> None:
    """Like ``load_raw``, but raise ``BatchFailed`` at the first batch with a malformed timestamp.

    Earlier batches are still audited and published. The failing batch is recorded as failed, with
    the error message, and later batches are recorded as not run.
    """
    order = ["record_no"]
    with _validate_and_quarantine(warehouse, raw, "batch_id") as events:
        try:
            batches = write_audit_publish(
                warehouse, events, order, manifest, fail_on=BAD_TIME
            )
        except BatchFailed as error:
            is_before_failure = F.col("batch_date") < error.batch
            loaded = write_audit_publish(
                warehouse, events.filter(is_before_failure), order, manifest
            )
            failed, *not_run = summarize_batches(events.filter(~is_before_failure))
            failed = replace(failed, status=FAILED, error=str(error))
            record_statuses(warehouse, [*loaded, failed, *not_run])
            raise
    record_statuses(warehouse, batches)


def stage_raw_batch(warehouse: Warehouse, batch_id: str) -> Branch:
    """Merge one partition of the raw zone into the fact table on a new, unpublished branch."""
    with (
        Branch.create(warehouse.fact, new_branch_name()) as branch,
        _validate_and_quarantine(
            warehouse, warehouse.raw_zone.read([batch_id]), "both"
        ) as events,
    ):
        merge_into(
            branch,
            _deduplicate_valid_events(warehouse, events),
            EVENT_KEY,
            partitions=[batch_id],
        )
    return branch


def merge_raw(warehouse: Warehouse, raw: DataFrame, run_time: datetime) -> None:
    """Upsert ``raw`` without an audit. Idempotent apart from the load timestamp."""
    with _validate_and_quarantine(warehouse, raw, "batch_date") as events:
        timestamped = events.withColumn("elt_created_at", timestamp_literal(run_time))
        merge_into(
            warehouse.fact, _deduplicate_valid_events(warehouse, timestamped), EVENT_KEY
        )


def append_raw(warehouse: Warehouse, raw: DataFrame) -> None:
    """Bulk-insert raw rows, partitioned by event date, with no key matching and no audit."""
    events = parse_times_or_quarantine(warehouse, raw)
    warehouse.fact.append(
        as_stored(warehouse, events), sizes=warehouse.fact.sizes_of(events)
    )


def parse_times_or_quarantine(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Parse ``time_stamp`` and derive ``batch_date`` from it, quarantining unparseable rows."""
    event_time = parse_event_time(F.col("time_stamp"))
    warehouse.set_aside(
        "raw_events", raw.withColumn("reason", F.when(event_time.isNull(), BAD_TIME))
    )
    parsed = raw.withColumns(
        {"time_stamp": event_time, "batch_date": day_text(event_time)}
    )
    return parsed.dropna(subset="time_stamp")


def _prepare_landed_events(raw: DataFrame) -> DataFrame:
    """Validate and parse raw zone rows, keeping the ``_ARRIVAL_ORDER_COLUMNS``."""
    # Rows imported into the raw zone have no arrival time; they rank lowest, by record_no alone.
    raw = raw.withColumn(
        "source_file", F.when(F.isnotnull("arrived_at"), F.col("source_file"))
    )
    return _to_typed_events(_screen(raw, "both"), *_ARRIVAL_ORDER_COLUMNS)


@contextmanager
def _validate_and_quarantine(
    warehouse: Warehouse, raw: DataFrame, day: BatchDateSource
) -> Iterator[DataFrame]:
    """Yield all rows, validated and parsed once; quarantine invalid rows in their original form."""
    with cached(_screen(raw.select(*SCHEMAS["raw_events"].names), day)) as validated:
        warehouse.set_aside("raw_events", validated)
        yield _to_typed_events(validated, "record_no")


def _screen(raw: DataFrame, day: BatchDateSource) -> DataFrame:
    """Add the parsed timestamp, the batch date, and a rejection ``reason`` for invalid rows."""
    rejection_rules = {
        "NO_BATCH": F.col("_day").isNull(),
        "NO_TIME": F.col("time_stamp").isNull(),
        BAD_TIME: F.col("_time").isNull(),
        "NO_ID": F.col("id").isNull(),
    }
    if day == "both":
        rejection_rules["OTHER_DAY"] = ~F.col("batch_date").eqNullSafe(
            F.col("batch_id")
        )
    derived_columns = {
        "_time": parse_event_time(F.col("time_stamp")),
        "_day": F.col("batch_id" if day == "both" else day),
    }
    return raw.withColumns(derived_columns).withColumn(
        "reason", first_matching_label(rejection_rules)
    )


def _to_typed_events(validated: DataFrame, *order: str) -> DataFrame:
    typed = validated.withColumns(
        {"time_stamp": F.col("_time"), "batch_date": F.col("_day")}
    )
    return typed.select(*FACT_COLUMNS, *order, "reason")


def _deduplicate_valid_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    return deduplicate_events(
        warehouse, events.filter(F.col("reason").isNull()), "record_no"
    )
