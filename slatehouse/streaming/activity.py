"""Real-time activity metrics computed from a stream of typed events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from slatehouse.functions.times import hour_start, month_text, week_start
from slatehouse.operators.keyed import top_n_per_key
from slatehouse.operators.partitions import list_partitions
from slatehouse.operators.sessions import SESSION_GAP, build_activity_spans, merge_spans
from slatehouse.plans.dimensions import PRODUCT
from slatehouse.plans.reports.activity import ACTIVE_THRESHOLD
from slatehouse.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from slatehouse.sources.versions import MicroBatchId
from slatehouse.sources.warehouse import Warehouse
from slatehouse.streaming.increments import for_each_micro_batch
from slatehouse.streaming.live import ChangelogTable


def hourly_counts_table(warehouse: Warehouse) -> ChangelogTable:
    schema = build_schema(
        hour_start=TIMESTAMP_NTZ,
        product_name=STRING,
        event_count=LONG,
        selected_events=LONG,
        year_month=STRING,
    )
    return ChangelogTable(
        warehouse.declare("hourly_product_counts", schema, partition_by="year_month")
    )


def count_by_hour(
    events: DataFrame, warehouse: Warehouse, products: DataFrame
) -> DataStreamWriter:
    """Maintain running event counts per event-time hour and product."""

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        def merge_counts(existing_df: DataFrame) -> DataFrame:
            grouped = existing_df.unionByName(batch_df).groupBy(
                "year_month", "hour_start", "product_name"
            )
            return grouped.agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("event_count", "selected_events")
                )
            )

        months = list_partitions(batch_df, "year_month")
        hourly_counts_table(warehouse).update(
            batch_df.select("hour_start"), merge_counts, months, micro_batch_id
        )

    counts_df = PRODUCT.look_up(events, products).select(
        month_text(F.col("time_stamp")).alias("year_month"),
        hour_start(F.col("time_stamp")).alias("hour_start"),
        PRODUCT.known_name,
        F.lit(1).alias("event_count"),
        F.col("verb").eqNullSafe("selected").cast("int").alias("selected_events"),
    )
    return for_each_micro_batch(
        counts_df, warehouse.checkpoint_path("hourly_counts"), process_batch
    )


def weekly_activity_table(warehouse: Warehouse) -> ChangelogTable:
    """Return weekly activity per user and product. ``qualified_at`` is set for active users."""
    schema = build_schema(
        week_start=STRING,
        product=STRING,
        user_id=STRING,
        event_count=LONG,
        qualified_at=TIMESTAMP_NTZ,
        first_times=ArrayType(TIMESTAMP_NTZ),
    )
    return ChangelogTable(
        warehouse.declare("weekly_activity", schema, partition_by="week_start")
    )


def flag_active_users(
    events: DataFrame, warehouse: Warehouse, threshold: int = ACTIVE_THRESHOLD
) -> DataStreamWriter:
    """Record when each user exceeded ``threshold`` events per week and product.

    A late event can move that timestamp earlier. Storing the earliest ``threshold + 1`` timestamps
    of each week is enough to recompute it, regardless of how many events the user has.
    """
    keys = ["week_start", "product", "user_id"]
    required_events = threshold + 1

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        counts_df = batch_df.groupBy(*keys).agg(F.count("*").alias("event_count"))
        earliest_df = top_n_per_key(batch_df, keys, ["time_stamp"], required_events)
        timestamps_df = earliest_df.select(
            *keys, F.array("time_stamp").alias("first_times")
        )
        first_times = F.slice(
            F.sort_array(F.flatten(F.collect_list("first_times"))), 1, required_events
        )

        def merge_activity(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(counts_df, allowMissingColumns=True)
                .unionByName(timestamps_df, allowMissingColumns=True)
                .groupBy(*keys)
                .agg(
                    F.sum("event_count").alias("event_count"),
                    first_times.alias("first_times"),
                )
                .withColumn("qualified_at", F.get("first_times", threshold))
            )

        weeks = list_partitions(batch_df, "week_start")
        weekly_activity_table(warehouse).update(
            batch_df.select(*keys), merge_activity, weeks, micro_batch_id
        )

    week_col = week_start(F.col("time_stamp")).cast("string").alias("week_start")
    activity_df = events.select(week_col, "product", "user_id", "time_stamp").dropna()
    return for_each_micro_batch(
        activity_df, warehouse.checkpoint_path("weekly_activity"), process_batch
    )


def sessions_table(warehouse: Warehouse) -> ChangelogTable:
    """Return the sessions table, partitioned by ``reach``.

    ``reach`` holds the first and last week in which an event could extend the session.
    """
    schema = build_schema(
        user_id=STRING,
        product=STRING,
        session_start=TIMESTAMP_NTZ,
        session_end=TIMESTAMP_NTZ,
        event_count=LONG,
        reach=STRING,
    )
    return ChangelogTable(
        warehouse.declare("product_sessions", schema, partition_by="reach")
    )


def track_sessions(
    events: DataFrame, warehouse: Warehouse, gap: timedelta = SESSION_GAP
) -> DataStreamWriter:
    """Sessionize events per user and product, merging sessions that a late event connects.

    Partition values identify the stored sessions that a micro-batch can affect, regardless of
    session length, so all other partitions are pruned.
    """
    keys = ["user_id", "product"]
    table = sessions_table(warehouse)
    lower_bound = F.col("session_start") - F.lit(gap)
    upper_bound = F.col("session_end") + F.lit(gap)
    week_range = F.concat_ws("_", week_start(lower_bound), week_start(upper_bound))

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        weeks = list_partitions(
            batch_df, week_start(F.col("time_stamp")).cast("string")
        )

        def is_affected(partition: str) -> bool:
            first_week, last_week = partition.split("_")
            return any(first_week <= week <= last_week for week in weeks)

        def merge_sessions(existing_df: DataFrame) -> DataFrame:
            spans_df = existing_df.drop("reach").unionByName(
                build_activity_spans(batch_df, keys, gap)
            )
            return merge_spans(spans_df, keys, gap).withColumn("reach", week_range)

        affected_partitions = set(filter(is_affected, table.entries.partitions()))
        table.update(
            batch_df.select(*keys), merge_sessions, affected_partitions, micro_batch_id
        )

    activity_df = events.select(*keys, "time_stamp").dropna()
    return for_each_micro_batch(
        activity_df, warehouse.checkpoint_path("product_sessions"), process_batch
    )
