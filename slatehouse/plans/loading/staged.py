"""Merge, publish and expire staged events. See ``review`` for branch and batch definitions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.functions.labels import first_matching_label
from slatehouse.functions.times import timestamp_literal
from slatehouse.operators.keyed import anti_join, skew_join
from slatehouse.operators.merge import merge_into
from slatehouse.operators.partitions import list_partitions
from slatehouse.plans.loading.publish import deduplicate_events, write_audit_publish
from slatehouse.plans.loading.review import BATCH_KEY, audit_batches
from slatehouse.plans.loading.statuses import (
    EMPTY,
    HELD,
    PUBLISHED,
    Batch,
    days_with_status,
    record_status_rows,
    record_statuses,
)
from slatehouse.schemas import EVENT_KEY
from slatehouse.sources.branch import Branch, new_branch_name
from slatehouse.sources.scratch import materialize
from slatehouse.sources.table import Table, WriteConflict
from slatehouse.sources.warehouse import Warehouse


def merge_staged(
    warehouse: Warehouse, staged: DataFrame, *, update: bool = True, insert: bool = True
) -> list[str]:
    """Merge all of ``staged`` without an audit, and return the days that may have changed.

    Rows with a null id are quarantined, because later merges could never match them.
    """
    if not (update or insert):
        raise ValueError("a merge must update, insert or both")
    warehouse.set_aside("staged_events", _screen(staged))
    events = deduplicate_events(warehouse, staged, "stage_no")
    return sorted(
        merge_into(warehouse.fact, events, EVENT_KEY, update=update, insert=insert)
    )


def replace_days(warehouse: Warehouse, staged: DataFrame) -> None:
    """Overwrite each staged day with its latest batch, deleting events missing from that batch."""
    staged = staged.dropna(subset="id")
    latest_batches = staged.groupBy("batch_date").agg(
        F.max_by("branch_name", "stage_no").alias("branch_name")
    )
    latest_batch_rows = skew_join(staged, latest_batches, BATCH_KEY, "left_semi")
    warehouse.fact.replace_partitions(
        deduplicate_events(warehouse, latest_batch_rows, "stage_no")
    )


def stage_branch(warehouse: Warehouse, staged: DataFrame, branch_name: str) -> None:
    """Merge the rows staged under ``branch_name`` into a new, unpublished branch of that name."""
    branch_rows = staged.filter(F.col("branch_name") == branch_name)
    with Branch.create(warehouse.fact, branch_name) as branch:
        merge_into(
            branch, deduplicate_events(warehouse, branch_rows, "stage_no"), EVENT_KEY
        )


def publish_unaudited(warehouse: Warehouse, staged: DataFrame) -> None:
    """Publish branches in one commit that ``revert`` can undo; later branch names take priority."""
    events = deduplicate_events(warehouse, staged, "branch_name", "stage_no")
    merge_into(warehouse.fact, events, EVENT_KEY)


def publish_passing_batches(
    warehouse: Warehouse, staged: DataFrame, manifest: DataFrame
) -> None:
    """Audit each batch against the current table, and publish all passing batches in one commit.

    Rows of held batches are quarantined for review, and a status is recorded for every batch.
    Raises ``WriteConflict`` if another load publishes one of the days after the audit.
    """
    with Branch.create(warehouse.fact, new_branch_name()) as branch:
        audit_results = materialize(audit_batches(staged, branch.read(), manifest))
        audited_rows = skew_join(
            _screen(staged), audit_results.select(*BATCH_KEY, "passed"), BATCH_KEY
        )
        reason = F.when(F.col("passed"), F.col("reason")).otherwise(HELD)
        warehouse.set_aside("staged_events", audited_rows.withColumn("reason", reason))
        merge_into(
            branch,
            deduplicate_events(warehouse, audited_rows.filter("passed"), "stage_no"),
            EVENT_KEY,
        )
        branch.publish()
    statuses = audit_results.withColumn(
        "status", F.when(F.col("passed"), PUBLISHED).otherwise(HELD)
    )
    record_status_rows(
        warehouse, statuses.withColumnRenamed("staged_rows", "source_rows")
    )


def publish_in_order(
    warehouse: Warehouse,
    staged: DataFrame,
    manifest: DataFrame,
    on_publish: Callable[[list[str]], None] | None = None,
) -> None:
    """Audit and publish batches in branch name order, each against the latest published data.

    The first passing batch is published alone as a canary, after all earlier batches have been
    held, so that a failure affects only one batch. After that, different days are processed
    together, since they are independent. ``on_publish`` is called with the days of each publish.

    Statuses are recorded last, so rerunning after an interruption skips batches that already have
    one. A batch that was published before its status was recorded passes the audit again with the
    same count, and merging it again is idempotent.
    """
    warehouse.set_aside("staged_events", _screen(staged))
    pending_rows = anti_join(staged, warehouse.batch_status.read(), BATCH_KEY)
    batch_key = F.struct(*BATCH_KEY)
    passing_batches = audit_batches(
        pending_rows, warehouse.fact.read(), manifest
    ).filter("passed")
    phase_filters = [F.lit(True)]
    if canary_key := passing_batches.agg(F.min(batch_key)).first()[0]:
        canary_key = F.struct(
            *(F.lit(canary_key[name]).alias(name) for name in BATCH_KEY)
        )
        phase_filters = [
            batch_key < canary_key,
            batch_key == canary_key,
            batch_key > canary_key,
        ]
    for phase_filter in phase_filters:
        for batches in _publish_in_rounds(
            warehouse, pending_rows.filter(phase_filter), manifest
        ):
            if on_publish and (days := days_with_status(batches, PUBLISHED)):
                on_publish(days)
            record_statuses(warehouse, batches)


def publish_concurrently(
    warehouse: Warehouse, staged: DataFrame, manifest: DataFrame, num_workers: int = 4
) -> None:
    """Audit and publish batches concurrently on ``num_workers`` threads.

    Each publish is atomic and is retried on a write conflict, so other writers may run at the same
    time. Days are hash-partitioned across workers, and each worker processes a day's batches in
    order: running them concurrently would waste a merge and could overwrite a correction with
    stale values.
    """
    if not warehouse.fact.allows_concurrent_writers():
        raise WriteConflict(
            f"the file system of {warehouse.location} allows only one writer"
        )

    def publish_shard(shard: int) -> None:
        shard_rows = staged.filter(
            F.pmod(F.hash("batch_date"), F.lit(num_workers)) == shard
        )
        for batches in _publish_in_rounds(warehouse, shard_rows, manifest):
            statuses = [
                replace(batch, status=EMPTY) if batch.is_empty else batch
                for batch in batches
            ]
            record_statuses(warehouse, statuses)

    warehouse.set_aside("staged_events", _screen(staged))
    with ThreadPoolExecutor(num_workers) as pool:
        inherit_session = inheritable_thread_target(warehouse.spark)
        futures = [
            pool.submit(inherit_session(publish_shard), shard)
            for shard in range(num_workers)
        ]
    for future in futures:
        future.result()


def expire_branches(
    staging_table: Table, as_of: datetime, retention: timedelta
) -> DataFrame:
    """Drop branches with no writes within ``retention``, and return a report on every branch.

    ``staging_table`` is partitioned by branch, so the other branches' files are not touched.
    """
    is_stale = F.col("last_written") < timestamp_literal(as_of - retention)
    branch_stats = materialize(
        staging_table.read()
        .groupBy("branch_name")
        .agg(
            F.max("elt_created_at").alias("last_written"),
            F.count("*").alias("staged_rows"),
        )
        .withColumn(
            "action", first_matching_label({"DROPPED": is_stale}, otherwise="KEPT")
        )
    )
    staging_table.drop_partitions(
        list_partitions(branch_stats.filter(is_stale), "branch_name")
    )
    remaining_counts = (
        staging_table.read().groupBy("branch_name").agg(F.count("*").alias("rows_left"))
    )
    return branch_stats.join(remaining_counts, "branch_name", "left").fillna(
        0, subset="rows_left"
    )


def _publish_in_rounds(
    warehouse: Warehouse, staged: DataFrame, manifest: DataFrame
) -> Iterator[list[Batch]]:
    """Load one batch per day in each round, in branch name order, yielding each round's results."""
    pending_batches = staged.select(*BATCH_KEY).distinct()
    while True:
        pending_batches = materialize(pending_batches, eager=False)
        next_batches = pending_batches.groupBy("batch_date").agg(
            F.min("branch_name").alias("branch_name")
        )
        branch_by_day = dict(next_batches.collect())
        if not branch_by_day:
            return
        rows = _screen(skew_join(staged, next_batches, BATCH_KEY, "left_semi"))
        batches = write_audit_publish(
            warehouse, rows, ["stage_no"], manifest, days=branch_by_day
        )
        yield [
            replace(batch, branch_name=branch_by_day[batch.batch_date])
            for batch in batches
        ]
        pending_batches = anti_join(pending_batches, next_batches, BATCH_KEY)


def _screen(staged: DataFrame) -> DataFrame:
    return staged.withColumn("reason", F.when(F.col("id").isNull(), "NO_ID"))
