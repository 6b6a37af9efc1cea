"""Query entry points for the models. Models with a cutoff train only on events before it."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from slatehouse.functions.times import start_of_day
from slatehouse.plans.models import (
    disengagement,
    paths,
    recommendations,
    segments,
    volume,
)
from slatehouse.sources.datasets import read_events, read_table, read_tables

CUTOFF = date(2023, 1, 18)


def forecast_batch_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    train_from: date = date(2022, 11, 1),
    cutoff: date = CUTOFF,
    days: int = 14,
) -> DataFrame:
    """Forecast daily row counts, with lower and upper bounds for use in audits."""
    events = read_events(
        spark,
        data_dir,
        start_of_day(train_from),
        start_of_day(cutoff + timedelta(days)),
    )
    return volume.forecast_volume(events, train_from, cutoff, days)


def predict_disengaged_users(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each recently active user's risk of having no events in the next two weeks."""
    events = read_events(spark, data_dir, *disengagement.get_event_time_range(cutoff))
    return disengagement.predict_churn_risk(events, cutoff)


def segment_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their distribution of events across verb categories."""
    return segments.segment_users(
        *read_tables(spark, data_dir, "fact_events", "dim_verb")
    )


def recommend_products(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = datetime(2023, 1, 1)
) -> DataFrame:
    """Recommend to each user three active products that they haven't used."""
    training_events = read_events(spark, data_dir, None, cutoff)
    return recommendations.recommend(
        training_events, read_table(spark, data_dir, "dim_product")
    )


def next_verb_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute verb transition probabilities for each product."""
    return paths.verb_transitions(read_table(spark, data_dir, "fact_events"))


def content_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's content types by PageRank over learners' navigation paths."""
    return paths.content_rank(read_table(spark, data_dir, "fact_events"))
