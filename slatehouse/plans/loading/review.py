"""Read-only previews of how staged events would change the fact table.

Staged events are typed, unpublished rows grouped by ``branch_name``. A batch is one day of one
branch. Within a batch, the row with the highest ``stage_no`` takes precedence for each id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.functions.labels import all_matching_labels, first_matching_label
from slatehouse.operators.keyed import latest_per_key, skew_join
from slatehouse.operators.overlap import count_cooccurrences
from slatehouse.operators.partitions import list_partitions
from slatehouse.plans.loading.publish import expected_rows_per_day, count_rows_per_day
from slatehouse.schemas import EVENT_KEY, EVENT_VALUE_COLUMNS, FACT_COLUMNS

BATCH_KEY = ("branch_name", "batch_date")


def audit_batches(
    staged: DataFrame, events: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Check whether each batch, merged on its own, would give its day the manifest's row count.

    A merge never deletes, so the resulting count is the existing rows plus the batch's new ids.
    This needs only the key columns, and a single pass covers any number of branches.
    """
    events = _filter_to_staged_days(events, staged)
    stored_keys = events.select(*EVENT_KEY, F.lit(True).alias("_stored")).distinct()
    staged_keys = staged.groupBy(*BATCH_KEY, "id").agg(F.count("*").alias("copies"))
    is_new = F.col("id").isNotNull() & F.col("_stored").isNull()
    row_count = F.coalesce("stored_rows", F.lit(0)) + F.col("new_rows")
    return (
        skew_join(staged_keys, stored_keys, EVENT_KEY, "left")
        .groupBy(*BATCH_KEY)
        .agg(F.sum("copies").alias("staged_rows"), F.count_if(is_new).alias("new_rows"))
        .join(count_rows_per_day(events, "stored_rows"), "batch_date", "left")
        .join(expected_rows_per_day(manifest), "batch_date", "left")
        .select(
            *BATCH_KEY,
            "staged_rows",
            row_count.alias("row_count"),
            "expected_results",
            row_count.eqNullSafe(F.col("expected_results")).alias("passed"),
        )
    )


def pending_changes(staged: DataFrame, events: DataFrame) -> DataFrame:
    """Return the events each branch would insert or update, with the columns that would change."""

    # Aggregate duplicates of a stored key to each column's min and max: a new value matches every
    # duplicate if and only if it equals both. Wrapping values in a struct makes this null-safe.
    def min_max(col_name: str) -> Column:
        return F.array(F.min(F.struct(col_name)), F.max(F.struct(col_name))).alias(
            col_name
        )

    def has_changed(col_name: str) -> Column:
        return F.col("_stored")[col_name] != F.array(
            F.struct(col_name), F.struct(col_name)
        )

    stored_bounds = (
        _filter_to_staged_days(events, staged)
        .groupBy(*EVENT_KEY)
        .agg(F.struct(*map(min_max, EVENT_VALUE_COLUMNS)).alias("_stored"))
    )
    change_type = first_matching_label(
        {"ADDED": F.col("_stored").isNull(), "CHANGED": F.size("changed_columns") > 0}
    )
    return (
        skew_join(_deduplicate_per_branch(staged), stored_bounds, EVENT_KEY, "left")
        .withColumn(
            "changed_columns",
            all_matching_labels(
                {col_name: has_changed(col_name) for col_name in EVENT_VALUE_COLUMNS}
            ),
        )
        .select(
            "branch_name", *EVENT_KEY, change_type.alias("change"), "changed_columns"
        )
        .dropna(subset="change")
    )


def net_changes(staged: DataFrame, events: DataFrame) -> DataFrame:
    """Return the rows added or removed by publishing all branches, with a signed ``row_change``.

    An update appears as a delete of the old row and an insert of the new one, unless the two are
    identical. Later branch names override earlier ones.
    """
    latest_staged = latest_per_key(
        staged.dropna(subset="id"), EVENT_KEY, "branch_name", "stage_no"
    )
    stored = _filter_to_staged_days(events, staged)
    removed = skew_join(
        stored, staged.select(*EVENT_KEY).distinct(), EVENT_KEY, "left_semi"
    )
    match_counts = removed.groupBy(*EVENT_KEY).agg(F.count("*").alias("row_change"))
    added = latest_staged.join(match_counts, [*EVENT_KEY], "left").fillna(
        1, "row_change"
    )
    return (
        added.select(*FACT_COLUMNS, "row_change")
        .union(removed.select(*FACT_COLUMNS, F.lit(-1)))
        .groupBy(*FACT_COLUMNS)
        .agg(F.sum("row_change").alias("row_change"))
        .filter(F.col("row_change") != 0)
    )


def find_branch_conflicts(staged: DataFrame) -> DataFrame:
    """Count the shared keys, and those with conflicting values, per overlapping branch pair."""
    deduplicated = _deduplicate_per_branch(staged)

    def count_shared(match_columns: tuple[str, ...], count_column: str) -> DataFrame:
        pairs = count_cooccurrences(deduplicated, match_columns, "branch_name")
        pairs = pairs.filter(F.col("item_a") < F.col("item_b")).select(
            "item_a", "item_b", "shared"
        )
        return pairs.toDF("branch_a", "branch_b", count_column)

    conflict_count = F.col("shared_keys") - F.coalesce("agreed_keys", F.lit(0))
    return (
        count_shared(EVENT_KEY, "shared_keys")
        .join(
            count_shared(EVENT_KEY + EVENT_VALUE_COLUMNS, "agreed_keys"),
            ["branch_a", "branch_b"],
            "left",
        )
        .select(
            "branch_a",
            "branch_b",
            "shared_keys",
            conflict_count.alias("conflicting_keys"),
        )
    )


def _deduplicate_per_branch(staged: DataFrame) -> DataFrame:
    valid_rows = staged.dropna(subset="id").drop("elt_created_at")
    return latest_per_key(valid_rows, ["branch_name", *EVENT_KEY], "stage_no")


def _filter_to_staged_days(events: DataFrame, staged: DataFrame) -> DataFrame:
    """Filter ``events`` to the staged days, using a literal list to enable partition pruning."""
    return events.filter(
        F.col("batch_date").isin(list_partitions(staged, "batch_date"))
    )
