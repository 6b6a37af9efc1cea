"""SQL ``MERGE`` and ``UPDATE`` for Parquet tables, rewriting only the affected partitions."""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.operators.keyed import anti_join, skew_join
from slatehouse.operators.layout import build_for_write
from slatehouse.operators.partitions import (
    row_count_metric,
    sum_by_partition,
    list_partitions,
)
from slatehouse.operators.shape import update_where
from slatehouse.sources.scratch import temporary_table
from slatehouse.sources.table import Table
from slatehouse.sources.versions import Partitions

KEPT = "KEPT"
UPDATED = "UPDATED"
INSERTED = "INSERTED"


class MergeStats(NamedTuple):
    """Counts of the rows that a merge inserted and updated in one partition."""

    inserted_rows: int = 0
    updated_rows: int = 0


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update: bool = True,
    insert: bool = True,
) -> DataFrame:
    """Upsert ``source`` into ``target`` and record each row's outcome in ``action``.

    ``source`` keys must be unique and non-null. Matched rows take all source values, including
    nulls, and duplicate target rows are preserved. This uses a left join and an anti join, since
    Spark can neither broadcast a full outer join nor split its hot keys.
    """
    merged = _tag_action(target, KEPT)
    if update:
        merged = _update_matched(merged, _tag_action(source, UPDATED), keys)
    if insert:
        merged = merged.unionByName(
            _tag_action(anti_join(source, target, keys), INSERTED)
        )
    return merged


def merge_into(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update: bool = True,
    insert: bool = True,
    ignoring: Collection[str] = (),
    partitions: Partitions = None,
    source_is_stored: bool = False,
) -> dict[str, MergeStats]:
    """Upsert ``source`` into ``table`` in one commit and return stats for each merged partition.

    The partition column is part of the merge key, so only partitions present in ``source`` are
    read; passing these as ``partitions`` saves a scan. A small source is broadcast. A partition is
    rewritten only if an update changes a value in a column not listed in ``ignoring``, so
    late-arriving inserts only append a small file, and redelivered rows write no files.
    Target columns missing from ``source`` keep their values. Because ``source`` is read several
    times, it is first staged in a temporary table unless ``source_is_stored`` is set.
    """
    partition_col = _get_partition_column(table, keys)
    base_version = table.version()
    with ExitStack() as stack:
        if not source_is_stored:
            source = stack.enter_context(temporary_table(source))
        if partitions is None:
            partitions = list_partitions(source, partition_col)
        target = table.read(partitions, base_version)
        compare_cols = [
            name for name in source.columns if update and name not in (*keys, *ignoring)
        ]
        existing_partitions = base_version.partitions().intersection(partitions)
        matches = _matches(
            target,
            _filter_partitions(source, partition_col, existing_partitions),
            keys,
            compare_cols,
        )
        if existing_partitions:
            matches = stack.enter_context(temporary_table(matches))
        totals = sum_by_partition(
            partition_col,
            row_count_metric(source, partition_col, "offered"),
            row_count_metric(target, partition_col, "stored"),
            matches.select(
                partition_col, F.lit(1).alias("known"), "matched", "differing"
            ),
        )
        partition_stats = {
            name: MergeStats(
                insert * (counts.offered - counts.known), update * counts.matched
            )
            for name, counts in totals.items()
        }
        insert_partitions = {
            name for name, stats in partition_stats.items() if stats.inserted_rows
        }
        rewrite_partitions = {
            name for name, counts in totals.items() if counts.differing
        }
        sizes = Counter(
            {name: partition_stats[name].inserted_rows for name in insert_partitions}
        )
        sizes.update({name: totals[name].stored for name in rewrite_partitions})

        def build_rows(partition_names: set) -> DataFrame:
            """Build the rows to write to the given partitions, skipping unnecessary joins."""
            df = _filter_partitions(
                source, partition_col, partition_names & insert_partitions
            )
            if any(totals[name].known for name in partition_names & insert_partitions):
                df = skew_join(df, matches, keys, "left_anti")
            if changed_partitions := partition_names & rewrite_partitions:
                updates = _filter_partitions(source, partition_col, changed_partitions)
                updated = _update_matched(
                    table.read(changed_partitions, base_version), updates, keys
                )
                df = df.unionByName(updated, allowMissingColumns=True)
            return df

        output_df = build_for_write(build_rows, partition_col, sizes)
        table.write(
            output_df,
            base_version,
            read=partitions,
            replaced=rewrite_partitions,
            arranged=True,
        )
    return {name: stats for name, stats in partition_stats.items() if any(stats)}


def with_merge_actions(
    merged: DataFrame,
    pre_merge: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update: bool,
) -> DataFrame:
    """Add ``action`` to ``merged``, inferred from the keys in ``pre_merge`` and ``source``."""
    source_keys = source.select(*keys).distinct()
    matched_keys = skew_join(pre_merge.select(*keys), source_keys, keys, "left_semi")
    flagged_keys = source_keys.withColumn("known", F.lit(False)).union(
        matched_keys.withColumn("known", F.lit(True))
    )
    action = F.when(F.some("known"), UPDATED if update else KEPT).otherwise(INSERTED)
    actions = flagged_keys.groupBy(*keys).agg(action.alias("action"))
    return skew_join(merged, actions, keys, "left").fillna(KEPT, "action")


def update_table(
    table: Table,
    condition: Column,
    assignments: Mapping[str, Column],
    derive_columns: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Apply ``update_where`` to ``table``, rewriting only the partitions with matching rows.

    ``derive_columns`` can recompute columns that depend on the updated ones, in the same commit.
    """
    schema, partitions = table.stored_schema(), None
    typed_assignments = {
        name: value.cast(schema[name].dataType) for name, value in assignments.items()
    }
    if table.partition_by:
        partitions = list_partitions(table.read().filter(condition), table.partition_by)

    def apply_update(df: DataFrame) -> DataFrame:
        updated = update_where(df, condition, typed_assignments)
        return derive_columns(updated) if derive_columns else updated

    table.rewrite(apply_update, partitions)


def _matches(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """For each key on both sides, count the matched target rows and those with different values."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = F.xxhash64(F.lit(0), *compare_cols, *map(F.isnull, compare_cols))
    source_hashes = source.select(*keys, row_hash.alias("_offered"))
    is_changed = F.col("_stored") != F.col("_offered")
    return (
        skew_join(target.select(*keys, row_hash.alias("_stored")), source_hashes, keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("matched"), F.count_if(is_changed).alias("differing"))
    )


def _update_matched(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    value_cols = [name for name in source.columns if name not in keys]
    updates = source.select(*keys, F.struct(*value_cols).alias("_new"))
    return update_where(
        skew_join(target, updates, keys, "left"),
        F.col("_new").isNotNull(),
        {name: F.col(f"_new.{name}") for name in value_cols},
    ).drop("_new")


def _filter_partitions(df: DataFrame, partition_col: str, partitions: set) -> DataFrame:
    in_partitions = F.col(partition_col).isin(sorted(partitions - {None}))
    return df.filter(
        in_partitions | F.col(partition_col).isNull()
        if None in partitions
        else in_partitions
    )


def _tag_action(df: DataFrame, action: str) -> DataFrame:
    return df.withColumn("action", F.lit(action))


def _get_partition_column(table: Table, keys: Sequence[str]) -> str:
    if table.partition_by not in keys:
        raise ValueError(
            f"the merge key must hold the partition column {table.partition_by}"
        )
    return table.partition_by
