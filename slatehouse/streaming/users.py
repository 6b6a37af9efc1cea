"""Build the SCD Type 2 user dimension from changes that may be duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from slatehouse.operators.keyed import anti_join, skew_join
from slatehouse.operators.ordering import with_row_number
from slatehouse.operators.partitions import list_partitions
from slatehouse.plans.users.versions import build_versions_from_changes
from slatehouse.schemas import LONG, SCHEMAS, STRING, build_schema
from slatehouse.sources.scratch import temporary_table
from slatehouse.sources.versions import MicroBatchId
from slatehouse.sources.warehouse import Warehouse
from slatehouse.streaming.increments import for_each_micro_batch
from slatehouse.streaming.live import ChangelogTable


def live_users_table(warehouse: Warehouse) -> ChangelogTable:
    schema = build_schema(SCHEMAS["dim_user_type2"], user_group=STRING)
    return ChangelogTable(
        warehouse.declare("live_users", schema, partition_by="user_group")
    )


def maintain_versions(
    changes: DataFrame, warehouse: Warehouse, groups: int = 16
) -> DataStreamWriter:
    """Log each micro-batch's changes and rebuild the version history of the affected users.

    The log also retains no-op changes, because a backdated change can make them significant.
    Surrogate keys are assigned when a change is logged, so a version's key is stable. Only changed
    versions are written. Both tables are hash-partitioned by user into ``groups`` buckets, so that
    a small micro-batch reads less data. The bucket count must never change.
    """
    schema = build_schema(SCHEMAS["user_changes"], user_sk=LONG, user_group=STRING)
    change_log = warehouse.declare("user_change_log", schema, partition_by="user_group")
    user_group = F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("string")

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        partitions = list_partitions(batch_df, "user_group")
        with temporary_table(
            batch_df.select("user_id").distinct()
        ) as affected_users_df:

            def filter_affected_users(log_df: DataFrame) -> DataFrame:
                return skew_join(log_df, affected_users_df, ["user_id"], "left_semi")

            def build_new_entries(log_df: DataFrame) -> DataFrame:
                new_changes_df = anti_join(
                    batch_df.distinct(), filter_affected_users(log_df), ["change_id"]
                )
                numbered_df = with_row_number(
                    new_changes_df, ["change_id"], "user_sk", start=0
                )
                first_key = _reserve_surrogate_keys(
                    warehouse, numbered_df.count(), micro_batch_id
                )
                return numbered_df.withColumn("user_sk", F.col("user_sk") + first_key)

            change_log.extend(build_new_entries, partitions, micro_batch_id)
            versions_df = build_versions_from_changes(
                filter_affected_users(change_log.read(partitions))
            )
            versions_df = versions_df.withColumn("user_group", user_group)
            live_users_table(warehouse).update(
                affected_users_df, lambda _: versions_df, partitions, micro_batch_id
            )

    valid_df = changes.dropna(subset=["user_id", "changed_at"]).withColumn(
        "user_group", user_group
    )
    return for_each_micro_batch(
        valid_df, warehouse.checkpoint_path("user_versions"), process_batch
    )


def _reserve_surrogate_keys(
    warehouse: Warehouse, count: int, micro_batch_id: MicroBatchId
) -> int:
    """Reserve ``count`` unused surrogate keys and return the first. Idempotent per micro-batch."""
    counter = warehouse.declare(
        "user_key_counter", build_schema(first_key=LONG, next_key=LONG)
    )
    first_key = F.coalesce(F.max("next_key"), F.lit(1))
    counter.rewrite(
        lambda df: df.agg(
            first_key.alias("first_key"), (first_key + count).alias("next_key")
        ),
        increment=micro_batch_id,
    )
    return counter.read().first().first_key
