"""Tests for the ML models: holdout accuracy, data leakage and edge-case input."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from slatehouse.plans.models import queries
from slatehouse.plans.models.disengagement import predict_churn_risk
from slatehouse.plans.models.segments import segment_users
from slatehouse.plans.models.volume import forecast_volume
from slatehouse.sources.datasets import read_table
from tests.support import connect_duckdb, event, make_df, collect_as_dict

CUTOFF = queries.CUTOFF


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def with_and_without_future(spark, sample_dir):
    events_df = read_table(spark, sample_dir, "fact_events")
    return events_df, events_df.where(F.col("time_stamp").cast("date") < CUTOFF)


def test_forecast_has_valid_prediction_interval_for_every_day(spark, data_dir):
    days = sorted(queries.forecast_batch_volume(spark, data_dir).collect())
    sql = "SELECT CAST(time_stamp AS DATE), count(*) FROM fact_events GROUP BY ALL"
    volumes = dict(connect_duckdb(data_dir).execute(sql).fetchall())
    assert [day.event_date for day in days] == [
        CUTOFF + timedelta(offset) for offset in range(14)
    ]
    for day in days:
        assert day.actual_rows == volumes.get(day.event_date, 0)
        assert (
            0 <= day.lower_rows <= day.predicted_rows <= day.upper_rows < float("inf")
        )
        assert day.in_range == (day.lower_rows <= day.actual_rows <= day.upper_rows)


def test_forecast_beats_mean_baseline_without_data_leakage(with_and_without_future):
    start = date(2022, 11, 1)
    full_df, train_only_df = (
        forecast_volume(df, start, CUTOFF, 14) for df in with_and_without_future
    )
    forecast_cols = ["event_date", "predicted_rows", "lower_rows", "upper_rows"]
    assert sorted(full_df.select(forecast_cols).collect()) == sorted(
        train_only_df.select(forecast_cols).collect()
    )
    training_df = with_and_without_future[1].where(
        F.col("time_stamp").cast("date") >= start
    )
    daily_mean = training_df.count() / (CUTOFF - start).days
    days = full_df.collect()
    total_abs_error = sum(abs(day.actual_rows - day.predicted_rows) for day in days)
    assert total_abs_error < 0.6 * sum(
        abs(day.actual_rows - daily_mean) for day in days
    )
    assert sum(day.in_range for day in days) >= 12


def test_every_recent_user_gets_a_churn_probability(spark, data_dir):
    sql = """SELECT user_id, count(*) FILTER (time_stamp < '2023-01-18') AS recent,
            recent = count(*)
        FROM fact_events
        WHERE user_id IS NOT NULL AND time_stamp >= '2022-12-21' AND time_stamp < '2023-02-01'
        GROUP BY user_id HAVING recent > 0"""
    predictions = queries.predict_disengaged_users(spark, data_dir).collect()
    expected = connect_duckdb(data_dir).execute(sql).fetchall()
    assert sorted(row[:3] for row in predictions) == sorted(expected)
    assert all(0 <= row.risk <= 1 for row in predictions)


def test_churn_model_meets_auc_threshold_without_data_leakage(with_and_without_future):
    full_df, train_only_df = (
        predict_churn_risk(df, CUTOFF) for df in with_and_without_future
    )
    assert collect_as_dict(full_df, "user_id", "risk") == pytest.approx(
        collect_as_dict(train_only_df, "user_id", "risk")
    )
    users = full_df.toPandas()
    risk_diffs = np.subtract.outer(
        *(users.risk[users.went_silent == label].values for label in (True, False))
    )
    assert np.mean((np.sign(risk_diffs) + 1) / 2) >= 0.75


def verb_profiles(data_dir):
    sql = """SELECT user_id, verb_category FROM fact_events
        JOIN (FROM dim_verb QUALIFY verb_sk = min(verb_sk) OVER (PARTITION BY verb)) USING (verb)
        WHERE user_id IS NOT NULL AND verb_category IS NOT NULL"""
    counts = Counter(connect_duckdb(data_dir).execute(sql).fetchall())
    categories = sorted({category for _, category in counts})
    return {
        user: np.array([counts[user, name] for name in categories])
        for user, _ in counts
    }


def test_distance_is_measured_to_segment_centroid(spark, data_dir):
    counts = verb_profiles(data_dir)
    users = queries.segment_learners(spark, data_dir).collect()
    assert sorted(row[:2] for row in users) == sorted(
        (u, c.sum()) for u, c in counts.items()
    )
    segment_profiles = defaultdict(list)
    for user in users:
        segment_profiles[user.segment].append(counts[user.user_id] / user.event_count)
    assert segment_profiles.keys() <= {0, 1, 2, 3}
    for user in users:
        offset = counts[user.user_id] / user.event_count - np.mean(
            segment_profiles[user.segment], axis=0
        )
        assert user.distance == pytest.approx(np.linalg.norm(offset), abs=1e-12)


def test_four_segments_explain_at_least_half_the_variance(spark, sample_dir):
    profiles = np.array(
        [counts / counts.sum() for counts in verb_profiles(sample_dir).values()]
    )
    users = queries.segment_learners(spark, sample_dir).collect()
    assert {user.segment for user in users} == {0, 1, 2, 3}
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert sum(user.distance**2 for user in users) <= total_sum_of_squares / 2


def test_users_with_identical_profiles_share_one_segment(spark):
    events = [event("e", "2023-01-02", user_id=user, verb="opened") for user in "abbc"]
    verbs_df = make_df(spark, "dim_verb", [(1, "opened", "Study", True)])
    users = segment_users(make_df(spark, "fact_events", events), verbs_df).collect()
    assert [(user.segment, user.distance) for user in users] == [(0, 0.0)] * 3


def get_product_usage(data_dir):
    """Return the active products and those each user used in the training and holdout periods."""
    conn = connect_duckdb(data_dir)
    sql = "SELECT product_name FROM dim_product WHERE is_active AND product_name IS NOT NULL"
    active_products = {name for (name,) in conn.execute(sql).fetchall()}
    train_usage = defaultdict(set)
    holdout_usage = defaultdict(set)
    sql = "SELECT user_id, product, time_stamp < '2023-01-01' FROM fact_events"
    for user, product, is_training in conn.execute(sql).fetchall():
        if user is not None and product in active_products:
            (train_usage if is_training else holdout_usage)[user].add(product)
    return active_products, train_usage, holdout_usage


def test_recommends_up_to_three_unused_products_ranked_by_score(spark, data_dir):
    active_products, train_usage, _ = get_product_usage(data_dir)
    recs_by_user = defaultdict(list)
    for row in sorted(queries.recommend_products(spark, data_dir).collect()):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() <= train_usage.keys()
    for user, products in train_usage.items():
        ranks = [row.place for row in recs_by_user[user]]
        scores = [row.score for row in recs_by_user[user]]
        names = {row.product_name for row in recs_by_user[user]}
        assert ranks == [1, 2, 3][: len(active_products - products)]
        assert len(names) == len(ranks) and names <= active_products - products
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    active_products, train_usage, holdout_usage = get_product_usage(sample_dir)
    user_counts = Counter(
        product for products in train_usage.values() for product in products
    )
    ranking = sorted(
        active_products, key=lambda product: (-user_counts[product], product)
    )
    baseline_hits = sum(
        not holdout_usage[user].isdisjoint(
            [name for name in ranking if name not in products][:3]
        )
        for user, products in train_usage.items()
    )
    recs = queries.recommend_products(spark, sample_dir).collect()
    hits = {
        row.user_id for row in recs if row.product_name in holdout_usage[row.user_id]
    }
    assert len(hits) > 1.5 * baseline_hits
