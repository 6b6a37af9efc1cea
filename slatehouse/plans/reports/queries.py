"""Runnable query entry points for the reports.

Reports on the last week or month prune earlier warehouse partitions. They have no upper time bound,
so future-dated events are included. With ``closed``, an event on the boundary between two user
versions matches both; otherwise it matches only the newer one.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from slatehouse.functions.times import subtract_period
from slatehouse.operators.intervals import join_valid_versions
from slatehouse.plans.defaults import AS_OF
from slatehouse.plans.loading.staged import merge_staged
from slatehouse.plans.reports import activity, engagement, estimates, summaries
from slatehouse.sources.datasets import (
    read_events,
    read_table,
    read_tables,
    create_working_copy,
)


def active_users_by_product(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = 7,
    threshold: int = activity.ACTIVE_THRESHOLD,
) -> DataFrame:
    """Count users with more than five events in the last week, by product."""
    recent_events = read_events(spark, data_dir, subtract_period(as_of, days=days))
    products = read_table(spark, data_dir, "dim_product")
    return activity.active_users(recent_events, products, threshold)


def events_per_user_product(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = 7,
    closed: bool = True,
) -> DataFrame:
    """Count the last week's events per user and product."""
    recent_events = read_events(spark, data_dir, subtract_period(as_of, days=days))
    products, users = read_tables(spark, data_dir, "dim_product", "dim_user_type2")
    return activity.events_by_user_and_product(
        recent_events, products, users, closed=closed
    )


def selected_events_by_product_month(
    spark: SparkSession, data_dir: str, *, verb: str = "selected"
) -> DataFrame:
    """Count events with the given verb ('selected' by default) by month and product."""
    tables = read_tables(spark, data_dir, "fact_events", "dim_product", "dim_verb")
    return activity.verb_events_by_month(*tables, verb)


def events_by_user_verb_object(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    months: int = 1,
    closed: bool = True,
) -> DataFrame:
    """Count the last month's events by user, verb and object, with the last name at event time."""
    recent_events = read_events(spark, data_dir, subtract_period(as_of, months=months))
    dimensions = read_tables(
        spark, data_dir, "dim_verb", "dim_object", "dim_user_type2"
    )
    return activity.events_by_user_and_action(recent_events, *dimensions, closed=closed)


def week_over_week_activity(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each product's last two weeks: events, and retained, gained and churned users."""
    fact = create_working_copy(
        spark, data_dir, "fact_events", partition_exports=True
    ).fact
    recent_events = fact.read_between(subtract_period(as_of, days=14), as_of)
    return activity.week_over_week(recent_events, subtract_period(as_of, days=7))


def top_users_by_product(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = 7,
    top_n: int = 10,
) -> DataFrame:
    """Return each product's most active users in the last week (the top ten by default)."""
    recent_events = read_events(spark, data_dir, subtract_period(as_of, days=days))
    products = read_table(spark, data_dir, "dim_product")
    return activity.top_users(recent_events, products, top_n)


def active_users_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the weekly active-users report for every day of history."""
    return activity.active_users_by_day(
        *read_tables(spark, data_dir, "fact_events", "dim_product")
    )


def events_with_user_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events to the user versions valid at event time; the newer one wins on a boundary."""
    events, users = read_tables(spark, data_dir, "fact_events", "dim_user_type2")
    user_columns = ("user_sk", "user_type", "grade_level", "school_id")
    versions = users.select(
        "user_id", "effective_date", "expiration_date", *user_columns
    )
    joined = join_valid_versions(events, versions, "user_id", closed=False)
    return joined.select("id", "user_id", "time_stamp", *user_columns)


def school_engagement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly events, users and interactive usage by school, grade and subject area."""
    table_names = ("fact_events", "dim_user_type2", "dim_product", "dim_object")
    return engagement.engagement_by_school_and_month(
        *read_tables(spark, data_dir, *table_names)
    )


def activity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users by subject area, verb category and object category, with subtotals."""
    table_names = ("fact_events", "dim_product", "dim_verb", "dim_object")
    return engagement.engagement_by_category(
        *read_tables(spark, data_dir, *table_names)
    )


def learner_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on more than 30 minutes of inactivity."""
    return engagement.sessions(read_table(spark, data_dir, "fact_events"))


def exercise_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each step of the open, attempt, finish funnel, per day and product."""
    return engagement.conversion_funnel(read_table(spark, data_dir, "fact_events"))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each product's cohorts of first-time users."""
    return engagement.retention_cohorts(read_table(spark, data_dir, "fact_events"))


def inactive_current_students(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List current students with no events in the last week, with school and last activity."""
    users, events = read_tables(spark, data_dir, "dim_user_type2", "fact_events")
    return engagement.inactive_students(users, events, since=as_of - timedelta(days=7))


def product_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users shared by each pair of products."""
    return engagement.audience_overlap(
        *read_tables(spark, data_dir, "fact_events", "dim_product")
    )


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged events and return the daily summary, recomputing only affected partitions."""
    warehouse = create_working_copy(spark, data_dir, "fact_events")
    summaries.refresh_summary_partitions(warehouse)
    merged_partitions = merge_staged(
        warehouse, read_table(spark, data_dir, "staged_events")
    )
    summaries.refresh_summary_partitions(warehouse, merged_partitions)
    return summaries.daily_summary_table(warehouse).read()


def approx_monthly_product_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per month and product."""
    events, products = read_tables(spark, data_dir, "fact_events", "dim_product")
    return estimates.monthly_product_users(events, products)


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week active users from one stored sketch per day."""
    sketch_table = summaries.user_sketch_table(create_working_copy(spark, data_dir))
    sketch_table.append(
        estimates.daily_user_sketches(read_table(spark, data_dir, "fact_events"))
    )
    return estimates.rolling_active_users(sketch_table.read())


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of events per user and week, to help choose the active-user threshold."""
    events, products = read_tables(spark, data_dir, "fact_events", "dim_product")
    return estimates.weekly_activity_quantiles(events, products)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with 1% or more of a month's events, such as shared logins."""
    return estimates.heavy_hitter_users(read_table(spark, data_dir, "fact_events"))
