"""Maintain dimension surrogate keys on the fact table, so that dimension joins can't fan out.

Once ``add_keys`` has run, every load looks up the keys for its rows and publishes them together.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.operators.intervals import join_and_repartition, build_timeline
from slatehouse.operators.keyed import skew_join
from slatehouse.operators.partitions import list_partitions
from slatehouse.operators.shape import update_where
from slatehouse.plans.dimensions import OBJECT, PRODUCT, USER, VERB, with_user_version
from slatehouse.schemas import DIMENSION_TABLES, LONG
from slatehouse.sources.scratch import materialize, temporary_table
from slatehouse.sources.table import Table
from slatehouse.sources.warehouse import Warehouse

UNKNOWN_MEMBER = -1
SURROGATE_KEYS = tuple(
    dimension.surrogate_key for dimension in (PRODUCT, VERB, OBJECT, USER)
)

_USER_VERSION_COLUMNS = ("user_id", "user_sk", "effective_date", "expiration_date")


def keyed_fact_table(warehouse: Warehouse) -> Table:
    return warehouse.fact.with_columns(**dict.fromkeys(SURROGATE_KEYS, LONG))


def add_keys(warehouse: Warehouse) -> None:
    """Backfill surrogate keys on the fact table.

    The first run rewrites all days. Later runs rewrite only days with missing or stale keys.
    """
    fact, days = keyed_fact_table(warehouse), None
    if _has_surrogate_keys(warehouse):
        key_struct = F.struct(*SURROGATE_KEYS)
        rekeyed = with_surrogate_keys(
            warehouse, fact.read().withColumn("_stored", key_struct)
        )
        days = list_partitions(
            rekeyed.filter(key_struct != F.col("_stored")), "batch_date"
        )
    if days != []:
        fact.rewrite(
            lambda events: with_surrogate_keys(warehouse, events, by_day=True),
            days,
            arranged=True,
        )


@contextmanager
def keys_kept_current(warehouse: Warehouse) -> Iterator[None]:
    """Refresh the fact table's surrogate keys on exit if the block changed any dimension."""
    versions = {name: warehouse.table(name).version() for name in DIMENSION_TABLES}
    yield
    changed_tables = {
        name
        for name, version in versions.items()
        if warehouse.table(name).version() != version
    }
    if changed_tables == {"dim_user_type2"}:
        rekey_users(warehouse, warehouse.users.read(version=versions["dim_user_type2"]))
    elif changed_tables and _has_surrogate_keys(warehouse):
        add_keys(warehouse)


def with_surrogate_keys(
    warehouse: Warehouse, events: DataFrame, *, by_day: bool = False
) -> DataFrame:
    """Add one surrogate key per dimension to ``events``, or ``UNKNOWN_MEMBER`` if unmatched.

    With ``by_day``, the shuffle for the user lookup also partitions the rows for the fact table.
    """
    events = events.drop(*SURROGATE_KEYS)
    users = warehouse.users.read()
    if by_day:
        user_intervals = build_timeline(users, "user_id", USER.surrogate_key).drop(
            "matches"
        )
        keyed = join_and_repartition(events, user_intervals, "user_id", "batch_date")
    else:
        keyed = events.transform(with_user_version(users))
    for dimension in (PRODUCT, VERB, OBJECT):
        members = warehouse.table(f"dim_{dimension.name}").read()
        keyed = dimension.look_up(keyed, members, dimension.surrogate_key)
    return keyed.select(*events.columns, *SURROGATE_KEYS).fillna(
        UNKNOWN_MEMBER, SURROGATE_KEYS
    )


def as_stored(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Add surrogate keys to ``events`` if the fact table has them, else return them unchanged."""
    return (
        with_surrogate_keys(warehouse, events)
        if _has_surrogate_keys(warehouse)
        else events
    )


def rekey_users(warehouse: Warehouse, previous_users: DataFrame) -> list[str]:
    """Update ``user_sk`` after a change to the user dimension, and return the rewritten days.

    Only the events of users whose history differs from ``previous_users`` are looked up again, and
    only the days on which a key actually changes are rewritten.
    """
    if not _has_surrogate_keys(warehouse):
        return []
    fact = warehouse.fact
    users = warehouse.users.read()
    lookup_columns = ["user_id", "time_stamp", "batch_date"]
    with temporary_table(_find_changed_users(previous_users, users)) as changed_users:
        affected_events = skew_join(
            fact.read(), changed_users, ["user_id"], "left_semi"
        )
        versions = _trim_to_next_version(
            skew_join(users, changed_users, ["user_id"], "left_semi")
        )
        # Materialize the versions, because building their timeline scans them up to three times.
        versions = materialize(versions.select(*_USER_VERSION_COLUMNS))
        key_changes = (
            affected_events.select(*lookup_columns, F.col("user_sk").alias("stored_sk"))
            .transform(with_user_version(versions))
            .withColumn("new_sk", F.coalesce("user_sk", F.lit(UNKNOWN_MEMBER)))
            .filter(~F.col("new_sk").eqNullSafe(F.col("stored_sk")))
        )
        with temporary_table(
            key_changes.select(*lookup_columns, "new_sk").distinct()
        ) as key_changes:

            def apply_key_changes(events: DataFrame) -> DataFrame:
                bounds = dict.fromkeys(
                    ("effective_date", "expiration_date"), F.col("time_stamp")
                )
                point_intervals = key_changes.withColumns(bounds).drop("time_stamp")
                joined = join_and_repartition(
                    events, point_intervals, "user_id", "batch_date"
                )
                return joined.withColumn("user_sk", F.coalesce("new_sk", "user_sk"))

            if days := list_partitions(key_changes, "batch_date"):
                fact.rewrite(apply_key_changes, days, arranged=True)
    return days


def _has_surrogate_keys(warehouse: Warehouse) -> bool:
    return USER.surrogate_key in warehouse.fact.version().columns


def _find_changed_users(previous_users: DataFrame, users: DataFrame) -> DataFrame:
    """Find the users with an added, removed or re-dated version, or one that is never valid."""
    previous_valid = previous_users.filter(
        F.col("effective_date") <= F.col("expiration_date")
    )
    signed_versions = previous_valid.select(*_USER_VERSION_COLUMNS, F.lit(-1)).union(
        users.select(*_USER_VERSION_COLUMNS, F.lit(1))
    )
    net_changes = (
        signed_versions.toDF(*_USER_VERSION_COLUMNS, "sign")
        .groupBy(*_USER_VERSION_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
    )
    return net_changes.filter(F.col("sign") != 0).select("user_id").distinct()


def _trim_to_next_version(versions: DataFrame) -> DataFrame:
    """Expire a version one microsecond earlier if the next one starts at its expiration time.

    This applies even if the next version is never valid.
    """
    start_times = versions.select(
        "user_id", F.col("effective_date").alias("expiration_date")
    )
    start_times = start_times.distinct().withColumn("is_followed", F.lit(True))
    expiration_date = F.col("expiration_date")
    return update_where(
        skew_join(versions, start_times, ["user_id", "expiration_date"], "left"),
        F.col("is_followed") & (F.col("effective_date") < expiration_date),
        {"expiration_date": expiration_date - timedelta(microseconds=1)},
    )
