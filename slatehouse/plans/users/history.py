"""Query and validate the SCD Type 2 user dimension."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.functions.labels import all_matching_labels
from slatehouse.functions.times import END_OF_TIME, month_text, timestamp_literal
from slatehouse.operators.graph import connected_components
from slatehouse.operators.keyed import latest_per_key, skew_join
from slatehouse.operators.ordering import with_row_number_per_key, with_neighbours
from slatehouse.schemas import USER_ATTRIBUTES


def current_profiles(users: DataFrame) -> DataFrame:
    """Return one row per user with a current version, breaking ties by highest surrogate key."""
    profile = F.struct("user_sk", *USER_ATTRIBUTES, "effective_date")
    return (
        users.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.max_by(profile, F.when(F.col("is_current"), F.col("user_sk"))).alias(
                "profile"
            ),
            F.count_if("is_current").alias("current_rows"),
            F.count("*").alias("version_count"),
        )
        .filter(F.col("current_rows") > 0)
        .select("user_id", "profile.*", "current_rows", "version_count")
    )


def with_version_numbers(users: DataFrame) -> DataFrame:
    """Add ``version_no``, which numbers each user's stored versions by effective date."""
    order_by = [F.asc_nulls_last("effective_date"), "user_sk"]
    numbered = with_row_number_per_key(
        users.dropna(subset="user_id"), ["user_id"], order_by, "version_no"
    )
    return numbered.withColumn("version_no", F.col("version_no").cast("int"))


def headcounts(users: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Count users by school, type and grade at the start of each day in ``snapshot_dates``."""
    group_columns = ["school_id", "user_type", "grade_level"]
    snapshot_time = F.col("snapshot_date").cast("timestamp_ntz")
    valid_versions = (
        users.dropna(subset="user_id")
        .withColumn("snapshot_date", F.explode(F.lit(list(snapshot_dates))))
        .filter(
            snapshot_time.between(F.col("effective_date"), F.col("expiration_date"))
        )
        .select("snapshot_date", "user_id", "effective_date", "user_sk", *group_columns)
    )
    latest = latest_per_key(
        valid_versions, ["snapshot_date", "user_id"], "effective_date", "user_sk"
    )
    return latest.groupBy("snapshot_date", *group_columns).agg(
        F.count("*").alias("user_count")
    )


def find_scd2_violations(users: DataFrame) -> DataFrame:
    """Return one row for each version and SCD Type 2 rule that it violates."""
    start = F.col("effective_date")
    end = F.col("expiration_date")
    is_current = F.col("is_current")
    has_null = (
        F.col("user_id").isNull() | start.isNull() | end.isNull() | is_current.isNull()
    )
    complete = users.filter(~has_null).select(
        "user_sk", "user_id", start, end, is_current
    )
    multiple_current = (
        complete.filter(is_current)
        .groupBy("user_id")
        .count()
        .filter(F.col("count") > 1)
    )
    violations = all_matching_labels(
        {
            "INVERTED": end < start,
            "FLAG_MISMATCH": is_current != (end == timestamp_literal(END_OF_TIME)),
            "MULTIPLE_CURRENT": is_current & F.col("count").isNotNull(),
            "OVERLAP": end > F.col("next.effective_date"),
            "GAP": end < F.col("next.effective_date"),
        }
    )
    joined = skew_join(
        _with_adjacent_versions(complete, "effective_date"),
        multiple_current,
        ["user_id"],
        "left",
    )
    return joined.select(
        "user_sk", F.explode(violations).alias("problem"), "user_id"
    ).union(users.filter(has_null).select("user_sk", F.lit("NULL_FIELD"), "user_id"))


def attribute_changes(users: DataFrame) -> DataFrame:
    """Return a change log with the time, old value and new value of each attribute change."""
    versions = users.dropna(subset=["user_id", "effective_date"])
    versions = versions.select("user_sk", "user_id", "effective_date", *USER_ATTRIBUTES)
    comparisons = (
        F.struct(
            F.lit(name).alias("attribute"),
            F.col("previous")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in USER_ATTRIBUTES
    )
    changed_at = F.col("effective_date").alias("changed_at")
    return (
        _with_adjacent_versions(versions, *USER_ATTRIBUTES)
        .filter(F.col("previous").isNotNull())
        .select("user_sk", "user_id", changed_at, F.inline(F.array(*comparisons)))
        .filter(~F.equal_null("old_value", "new_value"))
        .select(
            "user_sk", "attribute", "user_id", "changed_at", "old_value", "new_value"
        )
    )


def school_transfers(users: DataFrame) -> DataFrame:
    """Count transfers between schools per month, ignoring versions with a null school."""
    enrolled = users.select(
        "user_sk", "user_id", "effective_date", "school_id"
    ).dropna()
    return (
        _with_adjacent_versions(enrolled, "school_id")
        .filter(F.col("school_id") != F.col("previous.school_id"))
        .groupBy(
            month_text(F.col("effective_date")).alias("year_month"),
            F.col("previous.school_id").alias("from_school"),
            F.col("school_id").alias("to_school"),
        )
        .agg(
            F.count("*").alias("transfer_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def find_linked_accounts(users: DataFrame) -> DataFrame:
    """Group users who have ever shared an email address, directly or transitively."""
    users = users.dropna(subset="user_id")
    normalized_email = F.lower(F.trim("email")).alias("address")
    user_emails = users.select("user_id", normalized_email).filter(
        F.col("address") != ""
    )
    # Link each user to the address's lowest user id, which needs one edge per user, not per pair.
    min_user_ids = user_emails.groupBy("address").agg(F.min("user_id").alias("target"))
    edges = skew_join(user_emails, min_user_ids, ["address"]).withColumnRenamed(
        "user_id", "source"
    )
    non_root_members = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        users.select("user_id")
        .distinct()
        .join(non_root_members, "user_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "user_id"))
    )
    return skew_join(members, group_sizes, ["group_id"], "left").fillna(
        1, subset="group_size"
    )


def _with_adjacent_versions(versions: DataFrame, *columns: str) -> DataFrame:
    return with_neighbours(
        versions, ["user_id"], ["effective_date", "user_sk"], columns
    )
