"""Track the status of each batch in a load and persist it to the warehouse."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.functions.times import timestamp_literal, utc_now
from slatehouse.operators.partitions import sum_by_partition
from slatehouse.operators.shape import literal_dataframe, add_missing_columns
from slatehouse.sources.warehouse import Warehouse

PUBLISHED = "PUBLISHED"
HELD = "HELD"
EMPTY = "EMPTY"
FAILED = "FAILED"
NOT_RUN = "NOT_RUN"

# Publish variants: a day overwritten with zero rows, and a previously held day that was released.
EMPTIED, RELEASED = "EMPTIED", "RELEASED"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """A single day within a load. ``row_count`` is the day's total row count after the merge."""

    batch_date: str
    source_rows: int
    rejected_rows: int | None = None
    branch_name: str | None = None
    status: str = NOT_RUN
    inserted_rows: int | None = None
    updated_rows: int | None = None
    row_count: int | None = None
    expected_results: int | None = None
    held_on: str | None = None
    error: str | None = None

    @property
    def is_empty(self) -> bool:
        """Whether the batch has no valid rows."""
        return self.rejected_rows == self.source_rows


def received_rows(validated: DataFrame) -> DataFrame:
    """Return per-row source and rejected counters for ``sum_by_partition`` to aggregate.

    A row counts as rejected if it has a ``reason``.
    """
    return validated.dropna(subset="batch_date").selectExpr(
        "batch_date", "1 AS source_rows", "int(reason IS NOT NULL) AS rejected_rows"
    )


def summarize_batches(validated: DataFrame) -> list[Batch]:
    """Return a not-yet-loaded ``Batch`` for each day in ``validated``, sorted by date."""
    totals = sum_by_partition("batch_date", received_rows(validated))
    return [Batch(*totals[day]) for day in sorted(totals)]


def days_with_status(batches: Iterable[Batch], *statuses: str) -> list[str]:
    return sorted({batch.batch_date for batch in batches if batch.status in statuses})


def record_statuses(warehouse: Warehouse, batches: Sequence[Batch]) -> DataFrame:
    """Append ``batches`` to the status table and return the appended rows."""
    table = warehouse.batch_status
    audit_fields = {"recorded_at": utc_now()}
    rows = literal_dataframe(
        table.spark, table.schema, [asdict(batch) | audit_fields for batch in batches]
    )
    table.append(rows.coalesce(1))
    if held_days := days_with_status(batches, HELD):
        _log.warning(
            "held for review after a failed row count audit: %s", ", ".join(held_days)
        )
    return rows


def record_status_rows(warehouse: Warehouse, batches: DataFrame) -> None:
    """Append a DataFrame of batches to the status table.

    Like ``record_statuses``, but scales to any number of batches. The columns may be a subset of
    the ``Batch`` fields.
    """
    table = warehouse.batch_status
    timestamped = batches.withColumn("recorded_at", timestamp_literal(utc_now()))
    table.append(add_missing_columns(timestamped, table.schema).hint("rebalance"))
    if held_count := batches.filter(F.col("status") == HELD).count():
        _log.warning("%d batches are held for review; see %s", held_count, table.path)
