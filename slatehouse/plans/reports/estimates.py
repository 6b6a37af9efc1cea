"""Approximate reports based on sketches, whose size does not grow with the number of users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.functions.times import to_event_date, month_text, week_start
from slatehouse.plans.dimensions import PRODUCT

# HyperLogLog with 2^14 registers: about 8 KB, and a standard error below 1%.
_HLL_PRECISION_BITS = 14
_QUANTILE_ACCURACY = 10_000
_MAX_TRACKED_USERS = 10_000


def monthly_product_users(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return exact event counts and approximate distinct user counts per month and product."""
    month = month_text(F.col("time_stamp")).alias("year_month")
    return (
        PRODUCT.look_up(events, products)
        .groupBy(month, PRODUCT.known_name)
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_estimate(_user_sketch_agg()).alias("approx_users"),
        )
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HLL sketch of user ids per day. Sketches can be merged across any set of days."""
    event_date = to_event_date(F.col("time_stamp")).alias("event_date")
    return events.groupBy(event_date).agg(_user_sketch_agg().alias("users"))


def rolling_active_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users in trailing windows ending on each day in ``daily_user_sketches``."""
    window_end_dates = F.sequence(
        "event_date", F.date_add("event_date", max(window_days) - 1)
    )

    def estimate_window_users(days: int) -> Column:
        merged_sketch = F.hll_union_agg(F.when(F.col("age") < days, F.col("users")))
        return F.hll_sketch_estimate(merged_sketch).alias(f"users_{days}d")

    return (
        sketches.select(
            "users", F.posexplode(window_end_dates).alias("age", "event_date")
        )
        .join(sketches.select("event_date"), "event_date", "left_semi")
        .groupBy("event_date")
        .agg(*map(estimate_window_users, window_days))
    )


def weekly_activity_quantiles(
    events: DataFrame, products: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the event count per user and active week, for each known product."""
    week = week_start(F.col("time_stamp"))
    probabilities = [pct / 100 for pct in percentiles]
    quantiles = F.percentile_approx("event_count", probabilities, _QUANTILE_ACCURACY)
    return (
        PRODUCT.only_known(events.dropna(subset="user_id"), products)
        .groupBy(F.col("product").alias("product_name"), "user_id", week)
        .agg(F.count("*").alias("event_count"))
        .groupBy("product_name")
        .agg(
            F.count("*").alias("user_weeks"),
            *(
                quantiles[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def heavy_hitter_users(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all users with at least ``share`` of a month's events, and none below half of that.

    The frequent-items sketch has an error below 0.05% of the month's events, so a threshold of
    three quarters of ``share`` satisfies both guarantees for any share of 0.2% or more.
    """
    if share < 0.002:
        raise ValueError("the sketch can't tell shares below 0.2% apart")
    threshold = 0.75 * share
    top_k = F.call_function(
        "approx_top_k",
        F.col("user_id"),
        F.lit(int(2 / share)),
        F.lit(_MAX_TRACKED_USERS),
    )
    return (
        events.dropna(subset="user_id")
        .groupBy(month_text(F.col("time_stamp")).alias("year_month"))
        .agg(F.count("*").alias("month_events"), top_k.alias("top"))
        .select(
            "year_month",
            "month_events",
            F.inline("top").alias("user_id", "approx_events"),
        )
        .filter(F.col("approx_events") >= threshold * F.col("month_events"))
        .select("year_month", "user_id", "month_events", "approx_events")
    )


def _user_sketch_agg() -> Column:
    # Hash the ids first: the sketch ignores empty strings, which are valid user ids.
    user_id_hash = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return F.hll_sketch_agg(user_id_hash, _HLL_PRECISION_BITS)
