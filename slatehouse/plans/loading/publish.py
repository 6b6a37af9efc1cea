"""The write-audit-publish (WAP) workflow shared by all audited loads.

All batches in a load share one branch and one set of Spark jobs. The merge key includes the day,
so batches for different days are independent, and each is still published or held individually.
"""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.operators.keyed import latest_per_key
from slatehouse.operators.merge import MergeStats, merge_into
from slatehouse.operators.partitions import (
    row_count_metric,
    sum_by_partition,
    list_partitions,
)
from slatehouse.plans.loading.keys import as_stored
from slatehouse.plans.loading.statuses import (
    EMPTIED,
    EMPTY,
    HELD,
    PUBLISHED,
    Batch,
    days_with_status,
    received_rows,
    record_statuses,
)
from slatehouse.schemas import EVENT_KEY, FACT_COLUMNS
from slatehouse.sources.branch import Branch, new_branch_name
from slatehouse.sources.table import WriteConflict
from slatehouse.sources.versions import Version
from slatehouse.sources.warehouse import Warehouse

# The input rows of a load. If other loads append to the same source, pass a callable that reads its
# current state: it runs after the branch is created, so it sees all rows published from the source.
ValidatedRows = DataFrame | Callable[[], DataFrame]

_MAX_ATTEMPTS = 20

_log = logging.getLogger(__name__)


class BatchFailed(RuntimeError):
    """Raised when a batch contains rows whose rejection reason is configured to fail the load."""

    def __init__(self, batch: str, reason: str):
        super().__init__(f"batch {batch} can't be loaded: it has rows with {reason}")
        self.batch = batch


def deduplicate_events(
    warehouse: Warehouse, events: DataFrame, *order: Column | str
) -> DataFrame:
    """Return the latest row per merge key by ``order``, in the fact table's schema.

    Rows with a null id are dropped. Without ``order``, the input must already be unique by key.
    """
    events = events.dropna(subset="id")
    deduplicated = latest_per_key(events, EVENT_KEY, *order) if order else events
    return as_stored(warehouse, deduplicated.select(*FACT_COLUMNS))


def count_rows_per_day(events: DataFrame, count_column: str) -> DataFrame:
    return events.groupBy("batch_date").agg(F.count("*").alias(count_column))


def expected_rows_per_day(manifest: DataFrame) -> DataFrame:
    """Return each day's expected event count, summed over its senders' manifest entries."""
    by_day = manifest.groupBy(F.col("batch_id").alias("batch_date"))
    return by_day.agg(F.sum("expected_results").alias("expected_results"))


def load_batches(
    warehouse: Warehouse,
    screened: ValidatedRows,
    order: Sequence[Column | str],
    manifest: DataFrame | None,
    *,
    name: str | None = None,
    **options,
) -> DataFrame:
    """Run ``write_audit_publish``, then record and return the batch statuses.

    If given, ``name`` is recorded as the branch name. A batch with no valid rows is marked
    ``EMPTY`` rather than successful, regardless of its day's row count, unless it intentionally
    emptied that day.
    """
    batches = [
        replace(
            batch,
            status=(
                EMPTY if batch.is_empty and batch.status != EMPTIED else batch.status
            ),
            branch_name=batch.branch_name if name is None else name,
        )
        for batch in write_audit_publish(
            warehouse, screened, order, manifest, **options
        )
    ]
    return record_statuses(warehouse, batches)


def write_audit_publish(
    warehouse: Warehouse,
    screened: ValidatedRows,
    order: Sequence[Column | str],
    manifest: DataFrame | None,
    *,
    days: Collection[str] | None = None,
    replace_days: bool = False,
    keep_held: bool = True,
    ignoring: Collection[str] = (),
    fail_on: str | None = None,
) -> list[Batch]:
    """Merge events on a branch, audit each day's row count there, and publish the days that pass.

    ``screened`` contains the fact columns, the ``order`` columns, and a ``reason`` that is set on
    rejected rows. A day passes if its row count matches ``manifest`` or, when there is no manifest,
    its previous count plus its new keys. With ``keep_held``, failed days stay on the branch for
    review. Passing the full list of ``days`` saves a scan, and those days are audited even if they
    have no rows. If the input is already deduplicated and persisted, pass an empty ``order`` to
    avoid a shuffle and a copy.

    With ``replace_days``, each day's existing rows are deleted first; a day with no valid input
    rows is only cleared if there is a manifest to verify the result. A day is not rewritten if its
    only changes are in the ``ignoring`` columns.

    Any error drops the branch. So does a row whose reason is ``fail_on``, which raises
    ``BatchFailed`` for the earliest such batch. If a concurrent load publishes one of the days
    first, this load is retried on top of the new version.
    """
    for _ in range(_MAX_ATTEMPTS):
        try:
            with Branch.create(warehouse.fact, new_branch_name()) as branch:
                rows = screened() if callable(screened) else screened
                if fail_on:
                    _raise_if_rejected(rows, fail_on)
                target_days = (
                    list_partitions(received_rows(rows), "batch_date")
                    if days is None
                    else days
                )
                valid_rows = rows.filter(F.col("reason").isNull())
                if replace_days:
                    days_to_drop = (
                        target_days
                        if manifest is not None
                        else list_partitions(valid_rows, "batch_date")
                    )
                    branch.drop_partitions(days_to_drop)
                base_version, events = branch.version(), deduplicate_events(
                    warehouse, valid_rows, *order
                )
                # Deduplication and surrogate key lookups are both too expensive to recompute.
                is_stored = not order and tuple(events.columns) == FACT_COLUMNS
                merge_stats = merge_into(
                    branch,
                    events,
                    EVENT_KEY,
                    ignoring=ignoring,
                    partitions=target_days,
                    source_is_stored=is_stored,
                )
                batches = _audit_row_counts(
                    branch,
                    base_version,
                    sorted(set(target_days)),
                    rows,
                    merge_stats,
                    manifest,
                )
                branch.publish(days_with_status(batches, PUBLISHED, EMPTIED))
                if not keep_held:
                    branch.drop()
                    return [replace(batch, held_on=None) for batch in batches]
                return batches
        except WriteConflict:
            _log.info("another load published the same days first; staging again")
    raise WriteConflict(
        f"other loads published the same days first, {_MAX_ATTEMPTS} times over"
    )


def _raise_if_rejected(screened: DataFrame, reason: str) -> None:
    (first_failed_day,) = (
        screened.filter(F.col("reason") == reason).agg(F.min("batch_date")).first()
    )
    if first_failed_day is not None:
        raise BatchFailed(first_failed_day, reason)


def _audit_row_counts(
    branch: Branch,
    base_version: Version,
    days: list[str],
    screened: DataFrame,
    merge_stats: Mapping[str, MergeStats],
    manifest: DataFrame | None,
) -> list[Batch]:
    """Audit each day using the actual row count of the branch's data files after the merge."""
    changed_days = branch.changed_partitions()
    if manifest is None:
        baseline = row_count_metric(
            branch.read(days, base_version), "batch_date", "rows_before"
        )
    else:
        baseline = manifest.filter(F.col("batch_id").isin(days))
        baseline = baseline.selectExpr(
            "batch_id AS batch_date", "expected_results", "1 AS senders"
        )
    staged_counts = row_count_metric(branch.read(days), "batch_date", "row_count")
    totals = sum_by_partition(
        "batch_date", received_rows(screened), staged_counts, baseline
    )

    def audit_day(day: str) -> Batch:
        day_stats = merge_stats.get(day, MergeStats())
        metrics = Counter(totals[day].asDict() if day in totals else {})
        if manifest is None:
            expected = metrics["rows_before"] + day_stats.inserted_rows
        else:
            expected = metrics["expected_results"] if metrics["senders"] else None
        passed = metrics["row_count"] == expected
        success_status = EMPTIED if day in changed_days and not expected else PUBLISHED
        return Batch(
            day,
            metrics["source_rows"],
            metrics["rejected_rows"],
            **day_stats._asdict(),
            branch_name=branch.name,
            row_count=metrics["row_count"],
            expected_results=expected,
            status=success_status if passed else HELD,
            held_on=branch.name if day in changed_days and not passed else None,
        )

    return list(map(audit_day, days))
