"""Predict churn risk for recently active users."""

from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.functions.times import to_event_date, start_of_day
from slatehouse.sources.scratch import materialize

LOOKBACK, HORIZON, PAST_CUTOFFS = 28, 14, 3


def get_event_time_range(
    cutoff: date,
    lookback: int = LOOKBACK,
    horizon: int = HORIZON,
    past_cutoffs: int = PAST_CUTOFFS,
) -> tuple[datetime, datetime]:
    """Return the start and end of the event time range that ``predict_churn_risk`` needs."""
    history_length = timedelta(lookback + horizon * past_cutoffs)
    return start_of_day(cutoff - history_length), start_of_day(
        cutoff + timedelta(horizon)
    )


def predict_churn_risk(
    events: DataFrame,
    cutoff: date,
    lookback: int = LOOKBACK,
    horizon: int = HORIZON,
    past_cutoffs: int = PAST_CUTOFFS,
) -> DataFrame:
    """Predict churn ``risk`` for users active in the ``lookback`` days before ``cutoff``.

    Churn means having no events in the next ``horizon`` days. A logistic regression is trained on
    examples from earlier cutoffs, whose horizons all end by ``cutoff``. The returned
    ``went_silent`` column is the observed outcome and is included for evaluation only.
    """
    cutoffs = [
        cutoff - timedelta(days=horizon * offset) for offset in range(past_cutoffs + 1)
    ]
    examples = materialize(_build_examples(events, cutoffs, lookback, horizon))
    feature_columns = (
        "recent_events",
        "active_days",
        "idle_days",
        "active_days_lately",
    )
    examples = examples.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, feature_columns)))
    )
    training_set = examples.filter(F.col("cutoff") < cutoff)
    training_set = training_set.withColumn("label", F.col("went_silent").cast("double"))
    scoring_set = examples.filter(F.col("cutoff") == cutoff)

    total, churned = training_set.agg(F.count("*"), F.count_if("went_silent")).first()
    if 0 < churned < total:
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(
            training_set
        )
        scored = model.transform(scoring_set).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        scored = scoring_set.withColumn("risk", F.lit((churned + 1) / (total + 2)))
    return scored.select("user_id", "recent_events", "went_silent", "risk")


def _build_examples(
    events: DataFrame, cutoffs: list[date], lookback: int, horizon: int
) -> DataFrame:
    """Build features and a label per cutoff and recently active user, scanning the events once."""
    day = F.col("day")
    age_days = F.datediff("cutoff", "day")
    start_day = min(cutoffs) - timedelta(lookback)
    end_day = max(cutoffs) + timedelta(horizon)
    is_recent = age_days.between(1, lookback)
    return (
        events.select("user_id", to_event_date(F.col("time_stamp")).alias("day"))
        .filter(F.col("user_id").isNotNull() & (day >= start_day) & (day < end_day))
        .groupBy("user_id", "day")
        .count()
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("user_id", "cutoff")
        .agg(
            F.sum(F.when(is_recent, F.col("count"))).alias("recent_events"),
            F.count_if(is_recent).alias("active_days"),
            F.min(F.when(is_recent, age_days)).alias("idle_days"),
            F.count_if(age_days.between(1, lookback // 2)).alias("active_days_lately"),
            (F.count_if(age_days.between(1 - horizon, 0)) == 0).alias("went_silent"),
        )
        .filter(F.col("active_days") > 0)
    )
