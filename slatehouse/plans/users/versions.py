"""SCD Type 2 transformations for the user dimension. Updates return the full updated dimension.

A version expires when the next one takes effect, and an open version at ``END_OF_TIME``. New
surrogate keys continue from the current maximum without gaps.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.functions.labels import first_matching_label
from slatehouse.functions.times import END_OF_TIME, timestamp_literal
from slatehouse.operators.keyed import latest_per_key, anti_join, skew_join
from slatehouse.operators.ordering import with_row_number, with_neighbours
from slatehouse.operators.shape import update_where
from slatehouse.schemas import USER_ATTRIBUTES
from slatehouse.sources.scratch import materialize


def build_initial_versions(roster: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build one open version per roster user, with surrogate keys from 1 in user id order."""
    keyed = with_row_number(_deduplicate_roster(roster), ["user_id"], "user_sk")
    return _to_dimension_rows(keyed, timestamp_literal(loaded_at))


def validate_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` (null if valid) and the user's current attributes to changes."""
    user_state = users.groupBy("user_id").agg(
        F.max("effective_date").alias("_latest"),
        _current_attributes_agg().alias("_current"),
    )
    rejection_rules = {
        "NO_USER": F.col("user_id").isNull(),
        "NO_TIME": F.col("changed_at").isNull(),
        "BACKDATED": F.col("changed_at") <= F.col("_latest"),
    }
    joined = skew_join(changes, user_state, ["user_id"], "left")
    return joined.withColumn("reason", first_matching_label(rejection_rules))


def apply_changes(
    users: DataFrame, changes: DataFrame, *, touch_updated_at: bool = True
) -> DataFrame:
    """Expire the current version of each changed user and insert a version per change.

    No-op changes, which repeat the user's attributes, are ignored. Backdated changes are skipped,
    which also makes reruns idempotent; ``rebuild_history`` handles those. If ``touch_updated_at``
    is false, existing rows keep their ``updated_at`` when they expire.
    """
    valid_changes = validate_changes(users, changes).filter(F.col("reason").isNull())
    deduplicated = latest_per_key(
        valid_changes.select(
            "user_id", "changed_at", "change_id", "_current", _attributes_struct()
        ),
        ["user_id", "changed_at"],
        "change_id",
    )
    previous_attributes = F.coalesce("previous.attributes", "_current")
    changed = with_neighbours(
        deduplicated, ["user_id"], ["changed_at"], ["attributes"]
    ).filter(~F.col("attributes").eqNullSafe(previous_attributes))
    changed = changed.select("user_id", "changed_at", "change_id", "attributes")
    keyed = with_row_number(
        changed, ["changed_at", "change_id"], "user_sk", next_key(users)
    )
    windowed = with_neighbours(keyed, ["user_id"], ["changed_at"], ["changed_at"])
    new_versions = _to_dimension_rows(
        windowed, F.col("changed_at"), until=F.col("next.changed_at")
    )
    expirations = keyed.groupBy("user_id").agg(F.min("changed_at").alias("_ends_at"))
    return _expire_current_versions(users, expirations, touch_updated_at).unionByName(
        new_versions
    )


def sync_roster(users: DataFrame, roster: DataFrame, as_of: datetime) -> DataFrame:
    """Sync with a full roster: version changed users, insert new ones and expire departed ones."""
    changed = (
        _join_current_with_roster(users, roster)
        .filter(~F.col("attributes").eqNullSafe(F.col("_current")))
        .select("user_id", "attributes")
    )
    # Departed users get no new version, so sort them last to avoid gaps in the surrogate keys.
    is_departed = F.col("attributes").isNull()
    keyed = with_row_number(
        changed, [is_departed, "user_id"], "user_sk", next_key(users)
    )
    new_versions = _to_dimension_rows(
        keyed.filter(~is_departed), timestamp_literal(as_of)
    )
    expirations = keyed.select("user_id", timestamp_literal(as_of).alias("_ends_at"))
    return _expire_current_versions(users, expirations).unionByName(new_versions)


def preview_roster_changes(users: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the changes that ``sync_roster`` would make, per school.

    Users are grouped by their roster school, or by their current school if they have departed.
    This reveals a school that is missing from an export before all its users are expired.
    """
    current = F.col("_current")
    incoming = F.col("attributes")
    return (
        _join_current_with_roster(users, roster)
        .filter(current.isNotNull() | incoming.isNotNull())
        .groupBy(F.coalesce(incoming, current)["school_id"].alias("school_id"))
        .agg(
            F.count_if(current.isNull()).alias("joining_users"),
            F.count_if(incoming.isNull()).alias("leaving_users"),
            F.count_if(current != incoming).alias("changed_users"),
            F.count_if(current == incoming).alias("unchanged_users"),
        )
    )


def build_inferred_members(
    users: DataFrame, events: DataFrame, run_time: datetime
) -> DataFrame:
    """Return only the rows to append: a null-attribute version per user found only in events."""
    events_by_user = events.dropna(subset="user_id").groupBy("user_id")
    missing_users = anti_join(
        events_by_user.agg(F.min("time_stamp").alias("first_seen")), users, ["user_id"]
    )
    null_attributes = F.struct(
        *(F.lit(None).cast("string").alias(name) for name in USER_ATTRIBUTES)
    )
    keyed = with_row_number(missing_users, ["user_id"], "user_sk", next_key(users))
    new_versions = _to_dimension_rows(
        keyed.withColumn("attributes", null_attributes), F.col("first_seen")
    )
    return new_versions.withColumns(
        dict.fromkeys(("created_at", "updated_at"), timestamp_literal(run_time))
    )


def rebuild_history(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Rebuild each user's history from existing versions and all changes, including backdated ones.

    A change takes precedence over an existing version with the same timestamp. Existing versions
    keep their surrogate keys and audit timestamps, and a history that ends with an expired version
    stays expired.
    """
    existing = users.select(
        "user_id",
        F.col("effective_date").alias("changed_at"),
        F.lit(False).alias("is_change"),
        F.col("user_sk").alias("number"),
        _attributes_struct(),
        F.struct("expiration_date", "is_current", "created_at", "updated_at").alias(
            "stored"
        ),
    )
    incoming = changes.select(
        "user_id",
        "changed_at",
        F.lit(True).alias("is_change"),
        F.col("change_id").alias("number"),
        _attributes_struct(),
    )
    timeline = existing.unionByName(incoming, allowMissingColumns=True)
    timeline = _deduplicate_and_flag_unchanged(timeline, "is_change", "number")
    # Keep a user's final expired row for now, even if unchanged: it records when the user left.
    is_final_expired = F.col("next").isNull() & F.col("stored.is_current").eqNullSafe(
        False
    )
    timeline = timeline.withColumn("closes", is_final_expired).filter(
        ~F.col("repeats") | F.col("closes")
    )
    windowed = with_neighbours(
        timeline.drop("previous", "next"),
        ["user_id"],
        ["changed_at"],
        ["changed_at", "repeats", "stored"],
    )
    expiration = (
        F.when(F.col("closes"), F.col("stored.expiration_date"))
        .when(F.col("next.repeats"), F.col("next.stored.expiration_date"))
        .otherwise(F.coalesce("next.changed_at", timestamp_literal(END_OF_TIME)))
    )
    versions = windowed.filter(~F.col("repeats")).select(
        "is_change",
        "number",
        "user_id",
        "attributes.*",
        F.col("changed_at").alias("effective_date"),
        expiration.alias("expiration_date"),
        (F.col("next").isNull() & ~F.col("closes")).alias("is_current"),
        *(
            F.when(F.col("is_change"), F.col("changed_at"))
            .otherwise(F.col("stored")[name])
            .alias(name)
            for name in ("created_at", "updated_at")
        ),
    )
    # Materialize so that the two sides of the union don't each recompute the shuffles and windows.
    versions = materialize(versions)
    existing_versions = versions.filter(~F.col("is_change")).withColumn(
        "user_sk", F.col("number")
    )
    new_versions = with_row_number(
        versions.filter("is_change"),
        ["effective_date", "number"],
        "user_sk",
        next_key(users),
    )
    return existing_versions.unionByName(new_versions).select(*users.columns)


def build_versions_from_changes(changes: DataFrame) -> DataFrame:
    """Build full histories from changes alone. Each change must already have a ``user_sk``."""
    timeline = changes.select(
        "user_id", "changed_at", "change_id", "user_sk", _attributes_struct()
    )
    changed = (
        _deduplicate_and_flag_unchanged(timeline, "change_id")
        .filter(~F.col("repeats"))
        .select(*timeline.columns)
    )
    windowed = with_neighbours(changed, ["user_id"], ["changed_at"], ["changed_at"])
    return _to_dimension_rows(
        windowed, F.col("changed_at"), until=F.col("next.changed_at")
    )


def repair_intervals(users: DataFrame, run_time: datetime) -> DataFrame:
    """Make each user's validity intervals contiguous, with the last one open unless they left."""
    has_required_fields = (
        F.col("user_id").isNotNull() & F.col("effective_date").isNotNull()
    )
    windowed = with_neighbours(
        users.filter(has_required_fields),
        ["user_id"],
        ["effective_date", "user_sk"],
        ["effective_date"],
    )
    is_last = F.col("next").isNull()
    is_departed = is_last & F.col("is_current").eqNullSafe(False)
    expiration = F.coalesce("next.effective_date", timestamp_literal(END_OF_TIME))
    is_valid = expiration.eqNullSafe(F.col("expiration_date")) & is_last.eqNullSafe(
        F.col("is_current")
    )
    repaired = update_where(
        windowed,
        ~is_departed & ~is_valid,
        dict(
            expiration_date=expiration,
            is_current=is_last,
            updated_at=timestamp_literal(run_time),
        ),
    )
    return repaired.select(*users.columns).unionByName(
        users.filter(~has_required_fields)
    )


def next_key(users: DataFrame) -> int:
    (max_key,) = users.agg(F.max("user_sk")).first()
    return (max_key or 0) + 1


def _attributes_struct() -> Column:
    """Pack the tracked attributes into a struct, whose fields compare with null-safe equality."""
    return F.struct(*USER_ATTRIBUTES).alias("attributes")


def _current_attributes_agg() -> Column:
    """Aggregate to the attributes of the current version with the highest key, or null if none."""
    return F.max_by(
        F.struct(*USER_ATTRIBUTES), F.when(F.col("is_current"), F.col("user_sk"))
    )


def _deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Return each user's attributes from their row with the highest ``roster_no``."""
    roster_by_user = roster.dropna(subset="user_id").groupBy("user_id")
    return roster_by_user.agg(
        F.max_by(F.struct(*USER_ATTRIBUTES), "roster_no").alias("attributes")
    )


def _join_current_with_roster(users: DataFrame, roster: DataFrame) -> DataFrame:
    """Full outer join each user's ``_current`` and roster ``attributes``; either may be null."""
    versions_by_user = users.dropna(subset="user_id").groupBy("user_id")
    current = versions_by_user.agg(_current_attributes_agg().alias("_current"))
    return current.join(_deduplicate_roster(roster), "user_id", "full")


def _deduplicate_and_flag_unchanged(timeline: DataFrame, *order_by: str) -> DataFrame:
    """Deduplicate by user and timestamp; ``repeats`` flags rows unchanged from the previous one."""
    key_columns = ["user_id", "changed_at"]
    deduplicated = latest_per_key(
        timeline.dropna(subset=key_columns), key_columns, *order_by
    )
    windowed = with_neighbours(
        deduplicated, ["user_id"], ["changed_at"], ["attributes"]
    )
    return windowed.withColumn(
        "repeats", F.equal_null("attributes", "previous.attributes")
    )


def _to_dimension_rows(
    df: DataFrame, since: Column, until: Column | None = None
) -> DataFrame:
    """Build versions from ``user_sk``, ``user_id`` and ``attributes``, open if ``until`` is null."""
    until = F.lit(None).cast("timestamp_ntz") if until is None else until
    return df.select(
        "user_sk",
        "user_id",
        "attributes.*",
        since.alias("effective_date"),
        F.coalesce(until, timestamp_literal(END_OF_TIME)).alias("expiration_date"),
        until.isNull().alias("is_current"),
        since.alias("created_at"),
        F.coalesce(until, since).alias("updated_at"),
    )


def _expire_current_versions(
    users: DataFrame, expirations: DataFrame, touch_updated_at: bool = True
) -> DataFrame:
    """Expire all current versions of each user in ``expirations`` at that user's ``_ends_at``."""
    ends_at = F.col("_ends_at")
    updates = {"expiration_date": ends_at, "is_current": F.lit(False)}
    if touch_updated_at:
        updates["updated_at"] = ends_at
    joined = skew_join(users, expirations, ["user_id"], "left")
    return update_where(
        joined, F.col("is_current") & ends_at.isNotNull(), updates
    ).drop("_ends_at")
