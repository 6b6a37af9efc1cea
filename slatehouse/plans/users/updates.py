"""Apply the transformations in the ``versions`` module to a warehouse's user dimension.

Each job commits once, so expiring a version and inserting its successor is atomic for readers.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.functions.labels import first_matching_label
from slatehouse.plans.users import versions
from slatehouse.sources.warehouse import Warehouse


def initialize_from_roster(
    warehouse: Warehouse, roster: DataFrame, loaded_at: datetime
) -> None:
    """Overwrite the dimension with initial versions; rows with a null user id are quarantined."""
    _quarantine_missing_user_ids(warehouse, roster)
    warehouse.users.overwrite(versions.build_initial_versions(roster, loaded_at))


def update_from_roster(
    warehouse: Warehouse, roster: DataFrame, as_of: datetime
) -> None:
    """Sync the dimension with a full roster; rows with a null user id are quarantined."""
    _quarantine_missing_user_ids(warehouse, roster)
    warehouse.users.rewrite(lambda users: versions.sync_roster(users, roster, as_of))


def take_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Apply profile changes; incomplete and backdated ones are quarantined."""
    warehouse.set_aside(
        "user_changes", versions.validate_changes(warehouse.users.read(), changes)
    )
    warehouse.users.rewrite(lambda users: versions.apply_changes(users, changes))


def apply_late_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Rebuild user histories with all changes in chronological order.

    Versions and changes with a null user id or timestamp can't be ordered and are quarantined.
    """
    for source, df, time_column in (
        ("dim_user_type2", warehouse.users.read(), "effective_date"),
        ("user_changes", changes, "changed_at"),
    ):
        reason = first_matching_label(
            {"NO_USER": F.isnull("user_id"), "NO_TIME": F.isnull(time_column)}
        )
        warehouse.set_aside(source, df.withColumn("reason", reason))
    warehouse.users.rewrite(lambda users: versions.rebuild_history(users, changes))


def add_inferred_members(
    warehouse: Warehouse, events: DataFrame, run_time: datetime
) -> None:
    """Append an inferred member for each user whose events arrived before their profile."""
    warehouse.users.extend(
        lambda users: versions.build_inferred_members(users, events, run_time)
    )


def repair_user_dimension(warehouse: Warehouse, run_time: datetime) -> None:
    """Expire superseded versions that were left open, and remove overlaps and gaps."""
    warehouse.users.rewrite(lambda users: versions.repair_intervals(users, run_time))


def _quarantine_missing_user_ids(warehouse: Warehouse, roster: DataFrame) -> None:
    reason = F.when(F.col("user_id").isNull(), "NO_USER")
    warehouse.set_aside("user_roster", roster.withColumn("reason", reason))
