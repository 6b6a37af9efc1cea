"""Runnable query entry points for the user dimension. Jobs that write use a working copy."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatehouse.plans.defaults import AS_OF, RUN_TIME
from slatehouse.plans.loading import keys
from slatehouse.plans.users import erasure, history, updates, versions
from slatehouse.schemas import DIMENSION_TABLES, LONG
from slatehouse.sources.datasets import read_table, read_tables, create_working_copy

_USERS = "dim_user_type2"


def initial_user_dimension(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a new user dimension with one open version for each user in the roster."""
    warehouse = create_working_copy(spark, data_dir)
    updates.initialize_from_roster(
        warehouse, read_table(spark, data_dir, "user_roster"), run_time
    )
    return warehouse.users.read()


def apply_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension after expiring changed users' versions and inserting new ones."""
    warehouse = create_working_copy(spark, data_dir, _USERS)
    updates.take_changes(warehouse, read_table(spark, data_dir, "user_changes"))
    return warehouse.users.read()


def sync_user_roster(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the user dimension after a full roster sync, with departed users expired."""
    warehouse = create_working_copy(spark, data_dir, _USERS)
    updates.update_from_roster(
        warehouse, read_table(spark, data_dir, "user_roster"), run_time
    )
    return warehouse.users.read()


def preview_roster_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users that a roster sync would add, expire and update, per school (dry run)."""
    return versions.preview_roster_changes(
        *read_tables(spark, data_dir, _USERS, "user_roster")
    )


def splice_late_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild user histories with all changes in chronological order, including backdated ones."""
    warehouse = create_working_copy(spark, data_dir, _USERS)
    updates.apply_late_changes(warehouse, read_table(spark, data_dir, "user_changes"))
    return warehouse.users.read().drop("created_at", "updated_at")


def rekey_facts_after_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's user surrogate key before and after applying backdated changes."""
    warehouse = create_working_copy(spark, data_dir, *DIMENSION_TABLES)
    events = keys.with_surrogate_keys(
        warehouse, read_table(spark, data_dir, "fact_events"), by_day=True
    )
    fact = keys.keyed_fact_table(warehouse).with_columns(old_user_sk=LONG)
    fact.overwrite(events.withColumn("old_user_sk", F.col("user_sk")), arranged=True)
    users_before = warehouse.users.read()
    updates.apply_late_changes(warehouse, read_table(spark, data_dir, "user_changes"))
    keys.rekey_users(warehouse, users_before)
    return fact.read().select(
        "id", "user_id", "time_stamp", "batch_date", "old_user_sk", "user_sk"
    )


def erase_departed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase departed users and count the erased and remaining rows per table and batch date."""
    warehouse = create_working_copy(spark, data_dir)
    source_dfs = {
        name: read_table(spark, data_dir, name) for name in erasure.ERASED_TABLES
    }
    tables = {name: warehouse.table(name) for name in source_dfs}
    staged_schema = tables["staged_events"].schema
    tables["staged_events"] = warehouse.declare(
        "staged_days", staged_schema, partition_by="batch_date"
    )
    for name, table in tables.items():
        table.overwrite(source_dfs[name])
    departed_users = erasure.find_departed_users(
        source_dfs[_USERS], read_table(spark, data_dir, "user_roster")
    )
    erasure.erase_users(tables.values(), departed_users)
    summaries = (
        erasure.summarize_erasure(
            name,
            erasure.filter_to_users(source_dfs[name], departed_users),
            table.read(),
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, summaries)


def repair_user_intervals(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the user dimension after making each user's validity intervals contiguous."""
    warehouse = create_working_copy(spark, data_dir, _USERS)
    updates.repair_user_dimension(warehouse, run_time)
    return warehouse.users.read()


def infer_missing_users(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the user dimension with inferred members for users with events but no profile yet."""
    warehouse = create_working_copy(spark, data_dir, _USERS)
    updates.add_inferred_members(
        warehouse, read_table(spark, data_dir, "fact_events"), run_time
    )
    return warehouse.users.read()


def current_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current view of the user dimension, one row per user."""
    return history.current_profiles(read_table(spark, data_dir, _USERS))


def user_version_history(
    spark: SparkSession, data_dir: str, *, user_id: str | None = None
) -> DataFrame:
    """Return the versions of all users, or only of ``user_id``, ordered by effective date."""
    output_columns = ["first_name", "last_name", "email", "grade_level", "school_id"]
    output_columns += ["effective_date", "expiration_date", "is_current"]
    users = read_table(spark, data_dir, _USERS).select(
        "user_sk", "user_id", *output_columns
    )
    if user_id is not None:
        users = users.filter(F.col("user_id") == user_id)
    key_columns = ["user_id", "version_no"]
    return (
        history.with_version_numbers(users)
        .select(*key_columns, *output_columns)
        .orderBy(*key_columns)
    )


def monthly_user_headcount(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, months: int = 4
) -> DataFrame:
    """Count users by school, type and grade at the start of each of the last ``months`` months."""
    month_index = as_of.year * 12 + as_of.month - 1
    month_starts = [
        date(i // 12, i % 12 + 1, 1)
        for i in range(month_index, month_index - months, -1)
    ]
    return history.headcounts(read_table(spark, data_dir, _USERS), month_starts)


def validate_user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps, inverted intervals and incorrect current flags in the user dimension."""
    return history.find_scd2_violations(read_table(spark, data_dir, _USERS))


def user_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of user attributes, with change times and old and new values."""
    return history.attribute_changes(read_table(spark, data_dir, _USERS))


def school_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user transfers between schools, by month."""
    return history.school_transfers(read_table(spark, data_dir, _USERS))


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids linked by shared email addresses, such as those of re-enrolled learners."""
    return history.find_linked_accounts(read_table(spark, data_dir, _USERS))
