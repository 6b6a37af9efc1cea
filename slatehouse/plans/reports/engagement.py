"""Product engagement reports. Each event is counted exactly once, with no join fan-out."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatehouse.functions.times import (
    to_event_date,
    month_text,
    timestamp_literal,
    week_start,
)
from slatehouse.operators.keyed import skew_join
from slatehouse.operators.overlap import count_cooccurrences, with_item_counts
from slatehouse.operators.sessions import SESSION_GAP, build_activity_spans, merge_spans
from slatehouse.plans.dimensions import OBJECT, PRODUCT, VERB, with_user_version
from slatehouse.plans.users.history import current_profiles


def engagement_by_school_and_month(
    events: DataFrame, users: DataFrame, products: DataFrame, objects: DataFrame
) -> DataFrame:
    """Aggregate monthly usage by subject area and the user's school and grade as of event time."""
    events = PRODUCT.look_up(events, products, "subject_area")
    events = OBJECT.look_up(events, objects, "is_interactive")
    events = events.transform(with_user_version(users, "school_id", "grade_level"))
    month = month_text(F.col("time_stamp")).alias("year_month")
    return events.groupBy(month, "school_id", "grade_level", "subject_area").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_if("is_interactive").alias("interactive_events"),
    )


def engagement_by_category(
    events: DataFrame, products: DataFrame, verbs: DataFrame, objects: DataFrame
) -> DataFrame:
    """Roll up event and user counts by subject area, verb category and object category.

    ``depth`` is the number of columns a row is grouped by, which distinguishes subtotal rows from
    groups with null values.
    """
    levels = ["subject_area", "verb_category", "object_category"]
    events = PRODUCT.look_up(events, products, "subject_area")
    events = VERB.look_up(events, verbs, "verb_category")
    events = OBJECT.look_up(events, objects, "object_category")
    depth = len(levels) - F.bit_count(F.grouping_id())
    # Pre-aggregate per user, because a rollup replicates its input once per grouping set.
    return (
        events.groupBy(*levels, "user_id")
        .agg(F.count("*").alias("event_count"))
        .rollup(*levels)
        .agg(
            depth.alias("depth"),
            F.sum("event_count").alias("event_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .select("depth", *levels, "event_count", "user_count")
    )


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events, grouping consecutive events at most ``gap`` apart."""
    spans = build_activity_spans(
        events.dropna(subset="user_id"), ["user_id", "product"], gap
    )
    return merge_spans(
        spans, ["user_id"], gap, F.count_distinct("product").alias("product_count")
    )


def conversion_funnel(
    events: DataFrame, steps: tuple[str, str, str] = ("opened", "attempted", "finished")
) -> DataFrame:
    """Count the users reaching each of three strictly ordered funnel steps, per day and product.

    A user completes the funnel if and only if a middle step falls between their earliest first
    step and their latest last step, so the events don't need to be sorted.
    """
    first_step, middle_step, last_step = steps
    keys = ["event_date", "product", "user_id"]
    event_time = F.col("time_stamp")
    verb = F.col("verb")
    events = events.dropna(subset=["user_id", "product"]).withColumn(
        "event_date", to_event_date(event_time)
    )

    def step_time(step: str) -> Column:
        return F.when(verb == step, event_time)

    funnel_entries = (
        events.filter(verb.isin(first_step, last_step))
        .groupBy(*keys)
        .agg(
            F.min(step_time(first_step)).alias("first_at"),
            F.max(step_time(last_step)).alias("last_at"),
        )
        .dropna(subset="first_at")
    )
    reached_middle = (verb == middle_step) & (event_time > F.col("first_at"))
    reached_last = reached_middle & (event_time < F.col("last_at"))
    return (
        skew_join(
            events.filter(verb.isin(first_step, middle_step)), funnel_entries, keys
        )
        .groupBy(*keys)
        .agg(
            F.bool_or(reached_middle).alias("went_on"),
            F.bool_or(reached_last).alias("completed"),
        )
        .groupBy("event_date", "product")
        .agg(
            F.count("*").alias(f"{first_step}_users"),
            F.count_if("went_on").alias(f"{middle_step}_users"),
            F.count_if("completed").alias(f"{last_step}_users"),
        )
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention per product, with cohorts defined by week of first use."""
    active_weeks = (
        events.dropna(subset=["user_id", "product"])
        .select("product", "user_id", week_start(F.col("time_stamp")).alias("week"))
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar week.
    cohort_week = F.min("week").over(Window.partitionBy("product", "user_id"))
    cohort_users = F.max("active_users").over(
        Window.partitionBy("product", "cohort_week")
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    return (
        active_weeks.withColumn("cohort_week", cohort_week)
        .groupBy("product", "cohort_week", week_offset)
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_users)
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def inactive_students(
    users: DataFrame, events: DataFrame, since: datetime
) -> DataFrame:
    """Return current students with no events at or after ``since``, including the never active."""
    students = current_profiles(users).filter(F.col("user_type") == "student")
    activity = events.groupBy("user_id").agg(
        F.count("*").alias("event_count"), F.max("time_stamp").alias("last_event_at")
    )
    last_event_at = F.col("last_event_at")
    return (
        students.select("user_id", "school_id", "grade_level")
        .join(activity, "user_id", "left")
        .filter(last_event_at.isNull() | (last_event_at < timestamp_literal(since)))
        .fillna(0, subset="event_count")
    )


def audience_overlap(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the shared user count and Jaccard similarity for pairs of known products."""
    interactions = PRODUCT.only_known(
        events.select("user_id", "product").dropna(), products
    ).distinct()
    union_size = F.col("holders_a") + F.col("holders_b") - F.col("shared")
    return (
        with_item_counts(count_cooccurrences(interactions, ["user_id"], "product"))
        .filter(F.col("item_a") < F.col("item_b"))
        .select(
            F.col("item_a").alias("product_a"),
            F.col("item_b").alias("product_b"),
            F.col("holders_a").alias("users_a"),
            F.col("holders_b").alias("users_b"),
            F.col("shared").alias("shared_users"),
            (F.col("shared") / union_size).alias("overlap"),
        )
    )
