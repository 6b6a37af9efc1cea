"""Sessionize events by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatehouse.functions.times import time_bucket

SESSION_GAP = timedelta(minutes=30)


def build_activity_spans(
    events: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Aggregate events into one span per key and time bucket of length ``gap``.

    A session cannot break within a bucket, so the spans yield the same sessions as the raw events.
    Aggregation starts before the shuffle and reduces even a hot key to one row per bucket.
    """
    bucket = time_bucket(F.col("time_stamp"), gap).alias("_slot")
    spans = events.groupBy(*keys, bucket).agg(
        F.min("time_stamp").alias("session_start"),
        F.max("time_stamp").alias("session_end"),
        F.count("*").alias("event_count"),
    )
    return spans.drop("_slot")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart into sessions.

    Sessions are themselves spans, so stored sessions can be merged with the spans of new events.
    """
    window = Window.partitionBy(*keys).orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (
        F.col("session_start") - prev_max_end > F.lit(gap)
    )
    return (
        spans.withColumn("_start", F.when(is_new_session, F.col("session_start")))
        .withColumn("_start", F.max("_start").over(window))
        .groupBy(*keys, F.col("_start").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            *extra_aggs,
        )
    )
