"""Tests that compare sketch-based estimates against exact counts."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from slatehouse.plans.reports import estimates, queries
from tests.support import connect_duckdb, make_df, collect_as_dict


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_duckdb(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def approx_user_count(users):
    return pytest.approx(users, rel=0.05, abs=2 if users else 0)


def test_monthly_users_are_within_five_percent(spark, data_dir):
    exact_rows = query_duckdb(
        data_dir,
        """SELECT strftime(time_stamp, '%Y-%m'), product_name, count(*), count(DISTINCT user_id)
        FROM fact_events
        LEFT JOIN (SELECT DISTINCT product_name FROM dim_product) ON product_name = product
        GROUP BY ALL""",
    )
    actual = queries.approx_monthly_product_users(spark, data_dir).collect()
    expected = {
        (month, name): (events, approx_user_count(users))
        for month, name, events, users in exact_rows
    }
    assert (
        len(actual) == len(exact_rows)
        and {row[:2]: row[2:] for row in actual} == expected
    )


def test_rolling_users_are_within_five_percent(spark, data_dir):
    user_days = query_duckdb(
        data_dir, "SELECT DISTINCT CAST(time_stamp AS DATE), user_id FROM fact_events"
    )

    def get_active_users(end_date, window_days):
        return {
            user for day, user in user_days if 0 <= (end_date - day).days < window_days
        } - {None}

    actual = queries.approx_rolling_active_users(spark, data_dir).collect()
    days = sorted({day for day, _ in user_days})
    expected = [
        (day, *(approx_user_count(len(get_active_users(day, n))) for n in (1, 7, 28)))
        for day in days
    ]
    assert sorted(actual) == expected


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_rows = query_duckdb(
        data_dir,
        """SELECT product, list(events ORDER BY events)
        FROM (
            SELECT product, count(*) AS events FROM fact_events
            WHERE user_id IS NOT NULL AND product IN (SELECT product_name FROM dim_product)
            GROUP BY product, user_id, date_trunc('week', time_stamp)
        )
        GROUP BY product ORDER BY product""",
    )
    actual = sorted(queries.approx_activity_quantiles(spark, data_dir).collect())
    for row, (product, counts) in zip(actual, exact_rows, strict=True):
        assert (row.product_name, row.user_weeks) == (product, len(counts))
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in counts
            assert bisect_left(counts, value) / len(counts) <= quantile + 0.005
            assert bisect_right(counts, value) / len(counts) >= quantile - 0.005


def test_detects_all_heavy_hitters_and_excludes_low_activity_users(spark, data_dir):
    exact_rows = query_duckdb(
        data_dir,
        """SELECT strftime(time_stamp, '%Y-%m') AS month, user_id, count(*),
            sum(count(*)) OVER (PARTITION BY month)
        FROM fact_events WHERE user_id IS NOT NULL GROUP BY month, user_id""",
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_heavy_users(spark, data_dir).collect()
    }
    for month, user, event_count, total in exact_rows:
        if (month, user) in actual:
            assert actual.pop((month, user)) == (
                total,
                pytest.approx(event_count, abs=0.0025 * total),
            )
            assert event_count >= 0.005 * total
        else:
            assert event_count < 0.01 * total
    assert not actual


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    user_id = (
        F.when(row_id % 3 == 0, "guest")
        .when(row_id % 99 == 1, "kiosk")
        .otherwise(row_id.cast("string"))
    )
    events_df = spark.range(600_000).select(
        user_id.alias("user_id"),
        F.lit("algebra").alias("product"),
        F.lit("2023-01-05").cast("timestamp_ntz").alias("time_stamp"),
    )
    heavy_hitters = collect_as_dict(
        estimates.heavy_hitter_users(events_df), "user_id", "approx_events"
    )
    assert heavy_hitters == pytest.approx({"guest": 200_000, "kiosk": 6061}, abs=1500)
    (monthly_row,) = estimates.monthly_product_users(
        events_df, make_df(spark, "dim_product", [])
    ).collect()
    assert monthly_row.approx_users == approx_user_count(600_000 - 200_000 - 6061 + 2)
