"""Forecast daily row counts so that audits don't need hard-coded thresholds."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatehouse.functions.times import to_event_date
from slatehouse.sources.scratch import materialize

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def forecast_volume(
    events: DataFrame,
    train_from: date,
    forecast_from: date,
    days: int,
    num_sigmas: float = 3.0,
) -> DataFrame:
    """Forecast row counts for ``days`` days from ``forecast_from`` and compare with the actuals.

    School activity has weekly seasonality, so each prediction is the median for that weekday since
    ``train_from``. The bounds use the median relative error over all training days, because a
    single weekday has too few samples. Medians are robust to holidays and incomplete loads. The
    bounds are never tighter than the Poisson noise of the count.
    """
    day = F.col("event_date")
    actual = F.col("actual_rows")
    predicted = F.col("predicted_rows")
    last_day = forecast_from + timedelta(days=days - 1)
    date_spine = events.sparkSession.range(
        (last_day - train_from).days + 1, numPartitions=1
    ).select(F.date_add(F.lit(train_from), F.col("id").cast("int")).alias("event_date"))
    daily_counts = (
        events.select(to_event_date(F.col("time_stamp")).alias("event_date"))
        .filter(day.between(train_from, last_day))
        .groupBy("event_date")
        .agg(F.count("*").alias("actual_rows"))
    )
    weekday_window = Window.partitionBy(F.dayofweek(day))
    train_actual = F.when(day < forecast_from, actual)
    fitted = materialize(
        date_spine.join(daily_counts, "event_date", "left")
        .fillna(0)
        .withColumn(
            "predicted_rows",
            F.coalesce(F.median(train_actual).over(weekday_window), F.lit(0.0)),
        )
    )
    (relative_error,) = fitted.agg(
        F.median(F.try_divide(F.abs(train_actual - predicted), predicted))
    ).first()
    margin = num_sigmas * F.greatest(
        _MAD_TO_SIGMA * (relative_error or 0) * predicted, F.sqrt(predicted)
    )
    return (
        fitted.filter(day >= forecast_from)
        .withColumn("lower_rows", F.greatest(predicted - margin, F.lit(0.0)))
        .withColumn("upper_rows", predicted + margin)
        .withColumn(
            "in_range", actual.between(F.col("lower_rows"), F.col("upper_rows"))
        )
    )
