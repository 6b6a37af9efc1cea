"""Standard activity reports.

The first four follow SQL left join semantics: an event is counted once per combination of matching
dimension rows, and unmatched values are grouped under null.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.functions.times import to_event_date, month_text, timestamp_literal
from slatehouse.operators.intervals import join_valid_versions
from slatehouse.operators.keyed import top_n_per_key
from slatehouse.plans.dimensions import OBJECT, PRODUCT, USER, VERB
from slatehouse.sources.scratch import materialize

# A user is active in a product if their weekly event count exceeds this threshold.
ACTIVE_THRESHOLD = 5


def active_users(
    events: DataFrame, products: DataFrame, threshold: int = ACTIVE_THRESHOLD
) -> DataFrame:
    """Count users with more than ``threshold`` events in each product, highest count first."""
    count_column = _active_users_column_name(threshold)
    return (
        PRODUCT.look_up(events, products)
        .groupBy("user_id", PRODUCT.known_name)
        .agg(F.sum(PRODUCT.weight).alias("event_count"))
        .filter(F.col("event_count") > threshold)
        .groupBy("product_name")
        .agg(F.count("user_id").alias(count_column))
        .orderBy(F.desc(count_column), *_asc_nulls_last("product_name"))
    )


def events_by_user_and_product(
    events: DataFrame, products: DataFrame, users: DataFrame, *, closed: bool = True
) -> DataFrame:
    """Count events per user and product.

    With ``closed``, an event on the boundary between two user versions is counted twice.
    """
    return (
        _join_user_version_counts(PRODUCT.look_up(events, products), users, closed)
        .groupBy("user_id", PRODUCT.known_name)
        .agg(F.sum(PRODUCT.weight * USER.weight).alias("event_count"))
        .orderBy(
            *_asc_nulls_last("product_name"),
            F.desc("event_count"),
            *_asc_nulls_last("user_id"),
        )
    )


def verb_events_by_month(
    events: DataFrame, products: DataFrame, verbs: DataFrame, verb: str
) -> DataFrame:
    """Count events with the given ``verb`` per month and product, latest month first."""
    verb_events = events.filter(F.col("verb") == verb)
    return (
        VERB.look_up(PRODUCT.look_up(verb_events, products), verbs)
        .groupBy(
            month_text(F.col("time_stamp")).alias("year_month"), PRODUCT.known_name
        )
        .agg(F.sum(PRODUCT.weight * VERB.weight).alias(f"{verb}_events"))
        .orderBy(F.desc("year_month"), *_asc_nulls_last("product_name"))
    )


def events_by_user_and_action(
    events: DataFrame,
    verbs: DataFrame,
    objects: DataFrame,
    users: DataFrame,
    *,
    closed: bool = True,
) -> DataFrame:
    """Count events per user, verb and object, using the user's last name as of the event time."""
    enriched = OBJECT.look_up(VERB.look_up(events, verbs), objects)
    tie_breakers = _asc_nulls_last("last_name", "verb", "object_type")
    return (
        _join_user_version_counts(enriched, users, closed, "last_name")
        .groupBy("user_id", "last_name", VERB.known_name, OBJECT.known_name)
        .agg(F.sum(VERB.weight * OBJECT.weight * USER.weight).alias("event_count"))
        .orderBy(*_asc_nulls_last("user_id"), F.desc("event_count"), *tie_breakers)
    )


def top_users(events: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` users by event count per known product; ties go to the lower user id."""
    counts = (
        PRODUCT.only_known(events.dropna(subset="user_id"), products)
        .groupBy(F.col("product").alias("product_name"), "user_id")
        .agg(F.count("*").alias("event_count"))
    )
    ranked = top_n_per_key(
        counts, ["product_name"], [F.desc("event_count"), "user_id"], top_n
    )
    return ranked.select("product_name", "place", "user_id", "event_count")


def active_users_by_day(
    events: DataFrame,
    products: DataFrame,
    window_days: int = 7,
    threshold: int = ACTIVE_THRESHOLD,
) -> DataFrame:
    """Compute ``active_users`` over a trailing window for each day with events, in one pass."""
    daily_counts = materialize(
        PRODUCT.look_up(events, products)
        .groupBy(
            "user_id",
            PRODUCT.known_name,
            to_event_date(F.col("time_stamp")).alias("day"),
        )
        .agg(F.sum(PRODUCT.weight).alias("event_count"))
    )
    report_dates = daily_counts.select(F.col("day").alias("report_date")).distinct()
    # Repartition before the explode so that the exploded rows, one per report date, aren't shuffled.
    return (
        daily_counts.dropna(subset="user_id")
        .repartition("user_id", "product_name")
        .withColumn(
            "report_date",
            F.explode(F.sequence("day", F.date_add("day", window_days - 1))),
        )
        .groupBy("user_id", "product_name", "report_date")
        .agg(F.sum("event_count").alias("event_count"))
        .filter(F.col("event_count") > threshold)
        .groupBy("report_date", "product_name")
        .agg(F.count("*").alias(_active_users_column_name(threshold)))
        .join(report_dates, "report_date", "left_semi")
    )


def week_over_week(
    events: DataFrame, week_start: datetime, threshold: int = ACTIVE_THRESHOLD
) -> DataFrame:
    """Compare each product's activity from ``week_start`` onward with its activity before then.

    A user is active in a period if they have more than ``threshold`` events in it. Users active in
    both periods count as kept, and those active in only one as gained or lost. Product names come
    directly from the events, without a dimension lookup.
    """
    is_latest_week = F.col("time_stamp") >= timestamp_literal(week_start)
    has_user_id = F.col("user_id").isNotNull()
    is_active, was_active = (
        has_user_id & (F.col(week) > threshold) for week in ("last", "previous")
    )
    return (
        events.groupBy("product", "user_id")
        .agg(
            F.count_if(is_latest_week).alias("last"),
            F.count_if(~is_latest_week).alias("previous"),
        )
        .groupBy("product")
        .agg(
            F.sum("last").alias("event_count"),
            F.sum("previous").alias("previous_event_count"),
            F.count_if(is_active & was_active).alias("kept_users"),
            F.count_if(is_active & ~was_active).alias("gained_users"),
            F.count_if(~is_active & was_active).alias("lost_users"),
        )
    )


def _join_user_version_counts(
    events: DataFrame, users: DataFrame, closed: bool, *columns: str
) -> DataFrame:
    """Join events to the user versions valid at event time.

    Versions with the same user, validity interval and ``columns`` are first aggregated into one
    row with a ``user_matches`` count.
    """
    versions = users.groupBy(
        "user_id", "effective_date", "expiration_date", *columns
    ).agg(F.count("*").alias("user_matches"))
    return join_valid_versions(events, versions, "user_id", closed=closed)


def _active_users_column_name(threshold: int) -> str:
    return f"users_with_more_than_{threshold}_events"


def _asc_nulls_last(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(column) for column in columns]
