"""The streaming jobs as runnable queries.

Each query backfills its job from a stored table in about ``increments`` micro-batches (see
``backfill``) and returns the job's final output.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatehouse.plans.defaults import RUN_TIME
from slatehouse.schemas import EVENT_KEY, EVENT_VALUE_COLUMNS, USER_ATTRIBUTES
from slatehouse.session import temporary_settings
from slatehouse.sources.datasets import read_table, read_tables, create_working_copy
from slatehouse.streaming import activity, dedupe, ingest, users
from slatehouse.streaming.backfill import backfill, state_partition_settings


def stream_ingest_event_files(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    increments: int = 2
) -> DataFrame:
    """Return the fact table after staging, auditing and publishing files as they arrive."""
    warehouse = create_working_copy(
        spark, data_dir, "fact_events", partition_exports=True
    )
    job = partial(ingest.ingest_arriving_files, warehouse=warehouse, run_time=run_time)
    backfill(spark, data_dir, "event_files", job, "arrived_at", increments)
    return warehouse.fact.read()


def stream_enrich_events(
    spark: SparkSession, data_dir: str, *, increments: int = 1
) -> DataFrame:
    """Return raw events, parsed on arrival and enriched with subject area and user version."""
    warehouse = create_working_copy(spark, data_dir)
    users_df, products_df = read_tables(
        spark, data_dir, "dim_user_type2", "dim_product"
    )
    job = partial(
        ingest.enrich_events, warehouse=warehouse, users=users_df, products=products_df
    )
    backfill(spark, data_dir, "raw_events", job, "record_no", increments)
    event_columns = ("record_no", "id", "user_id", "product", "time_stamp")
    dimension_columns = ("user_sk", "grade_level", "school_id", "subject_area")
    return (
        ingest.enriched_events_table(warehouse)
        .read()
        .select(*event_columns, *dimension_columns)
    )


def stream_batch_completeness(
    spark: SparkSession, data_dir: str, *, increments: int = 1
) -> DataFrame:
    """Return each batch's running event counts and whether it has reached its expected count."""
    warehouse = create_working_copy(spark, data_dir)
    fact_df, manifest_df = read_tables(spark, data_dir, "fact_events", "batch_manifest")
    job = partial(
        ingest.track_completeness,
        warehouse=warehouse,
        published=fact_df,
        manifest=manifest_df,
    )
    backfill(spark, data_dir, "raw_events", job, "record_no", increments)
    return ingest.completeness_table(warehouse).read()


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, *, increments: int = 2
) -> DataFrame:
    """Return the first delivery of each raw event, deduplicating with no lateness limit."""
    warehouse = create_working_copy(spark, data_dir)
    job = partial(dedupe.dedupe_forever, warehouse=warehouse)
    backfill(
        spark, data_dir, "raw_events", job, "record_no", increments, needs_order=True
    )
    deduped_df = dedupe.first_deliveries_table(warehouse).read()
    return deduped_df.select(*EVENT_KEY, "record_no", *EVENT_VALUE_COLUMNS)


def stream_dedupe_with_lateness_limit(
    spark: SparkSession, data_dir: str, *, lateness_days: int = 7, increments: int = 1
) -> DataFrame:
    """Return the first delivery of each on-time raw event, deduplicating with bounded state."""
    warehouse = create_working_copy(spark, data_dir)
    lateness = timedelta(days=lateness_days)
    job = partial(dedupe.dedupe_within, warehouse=warehouse, lateness=lateness)
    with temporary_settings(
        spark, state_partition_settings(read_table(spark, data_dir, "raw_events"))
    ):
        backfill(
            spark,
            data_dir,
            "raw_events",
            job,
            "elt_created_at",
            increments,
            needs_order=True,
        )
    deduped_df = dedupe.first_deliveries_table(warehouse).read()
    return deduped_df.select(*EVENT_KEY, "record_no", *EVENT_VALUE_COLUMNS)


def stream_hourly_product_counts(
    spark: SparkSession, data_dir: str, *, increments: int = 1
) -> DataFrame:
    """Return running event counts per event-time hour and product."""
    warehouse = create_working_copy(spark, data_dir)
    products_df = read_table(spark, data_dir, "dim_product")
    job = partial(activity.count_by_hour, warehouse=warehouse, products=products_df)
    backfill(spark, data_dir, "fact_events", job, "elt_created_at", increments)
    return activity.hourly_counts_table(warehouse).read().drop("year_month")


def stream_weekly_active_users(
    spark: SparkSession, data_dir: str, *, increments: int = 2
) -> DataFrame:
    """Return the users who exceeded five events per week and product, and when they qualified."""
    warehouse = create_working_copy(spark, data_dir)
    job = partial(activity.flag_active_users, warehouse=warehouse)
    backfill(spark, data_dir, "fact_events", job, "elt_created_at", increments)
    active_users_df = (
        activity.weekly_activity_table(warehouse).read().dropna(subset="qualified_at")
    )
    return active_users_df.withColumn(
        "week_start", F.col("week_start").cast("date")
    ).drop("first_times")


def stream_product_sessions(
    spark: SparkSession, data_dir: str, *, increments: int = 1
) -> DataFrame:
    """Return sessions per user and product, updated for late-arriving events."""
    warehouse = create_working_copy(spark, data_dir)
    job = partial(activity.track_sessions, warehouse=warehouse)
    backfill(spark, data_dir, "fact_events", job, "elt_created_at", increments)
    return activity.sessions_table(warehouse).read().drop("reach")


def stream_user_versions(
    spark: SparkSession, data_dir: str, *, increments: int = 2
) -> DataFrame:
    """Return an SCD Type 2 user dimension built from duplicate and out-of-order profile changes."""
    warehouse = create_working_copy(spark, data_dir)
    job = partial(users.maintain_versions, warehouse=warehouse)
    backfill(spark, data_dir, "user_changes", job, "change_id", increments)
    versions_df = users.live_users_table(warehouse).read()
    return versions_df.select(
        "user_id",
        "effective_date",
        "user_sk",
        *USER_ATTRIBUTES,
        "expiration_date",
        "is_current"
    )
