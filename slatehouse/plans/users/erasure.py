"""Erase users from a warehouse. Their events are kept with a null user id so audits still pass."""

import logging
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.operators.keyed import anti_join, skew_join
from slatehouse.operators.partitions import list_partitions
from slatehouse.operators.shape import update_where
from slatehouse.plans.loading.keys import UNKNOWN_MEMBER
from slatehouse.sources.scratch import temporary_table
from slatehouse.sources.table import Table

# Tables that contain user ids. The dimension is erased last, so that a retry after an interrupted
# run can still use it to find the departed users.
ERASED_TABLES = (
    "fact_events",
    "raw_events",
    "staged_events",
    "user_changes",
    "dim_user_type2",
)

_log = logging.getLogger(__name__)


def find_departed_users(users: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each ``user_id`` that has a version in the dimension but is not in the roster."""
    return anti_join(users.select("user_id").dropna().distinct(), roster, ["user_id"])


def erase_users(tables: Collection[Table], users: DataFrame) -> list[str]:
    """Erase ``users`` from ``tables`` and verify that none of them remain.

    Their events are kept with a null user id, and their other rows are deleted. Unaffected
    partitions are not rewritten. The change can't be rolled back. Old files are deleted if they
    were written through these same ``Table`` instances; all other old paths, including those of
    open branches, are returned for manual cleanup.
    """
    with temporary_table(users) as users:
        for table in tables:
            _erase_user_rows(table, users)
        remaining_ids = reduce(
            DataFrame.union, (table.read().select("user_id") for table in tables)
        )
        if not filter_to_users(remaining_ids, users).isEmpty():
            raise RuntimeError(
                "rows of these users were written during the erasure; repeat it"
            )
    stale_paths = []
    for table in tables:
        current_folders = set(table.version().folders)
        table.free_own_folders(keep=current_folders)
        stale_paths += [
            path
            for name, path in table.stored_folders().items()
            if name not in current_folders
        ]
    if stale_paths:
        _log.warning(
            "%d earlier folders may still hold the erased users", len(stale_paths)
        )
    return sorted(stale_paths)


def filter_to_users(df: DataFrame, users: DataFrame) -> DataFrame:
    return skew_join(df, users, ["user_id"], "left_semi")


def summarize_erasure(
    table_name: str, erased: DataFrame, remaining: DataFrame
) -> DataFrame:
    """Count a table's ``erased`` rows and its ``remaining`` rows and users per batch date.

    A table without a ``batch_date`` column is treated as a single group.
    """
    batch_date = (
        F.col("batch_date") if "batch_date" in remaining.columns else F.lit(None)
    ).cast("string")
    user_id = F.col("user_id")
    is_remaining = F.col("is_left")
    return (
        remaining.select(
            batch_date.alias("batch_date"), user_id, F.lit(True).alias("is_left")
        )
        .union(erased.select(batch_date, F.lit(None), F.lit(False)))
        .groupBy(F.lit(table_name).alias("table_name"), "batch_date")
        .agg(
            F.count_if(~is_remaining).alias("erased_rows"),
            F.count_if(is_remaining).alias("rows_after"),
            F.count_if(is_remaining & user_id.isNull()).alias("null_user_rows"),
            F.count_distinct(user_id).alias("user_count"),
        )
    )


def _erase_user_rows(table: Table, users: DataFrame) -> None:
    def delete_or_anonymize(df: DataFrame) -> DataFrame:
        if "time_stamp" not in df.columns:
            return skew_join(df, users, ["user_id"], "left_anti")
        anonymized_values = {"user_id": F.lit(None), "user_sk": F.lit(UNKNOWN_MEMBER)}
        flagged = skew_join(
            df, users.withColumn("_erased", F.lit(True)), ["user_id"], "left"
        )
        updates = {
            name: value
            for name, value in anonymized_values.items()
            if name in df.columns
        }
        return update_where(flagged, F.col("_erased"), updates)

    affected_rows = filter_to_users(table.read(), users)
    if partitions := list_partitions(affected_rows, table.partition_by or F.lit(None)):
        table.rewrite(delete_or_anonymize, partitions)
        table.make_final()
