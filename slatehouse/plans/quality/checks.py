"""Data quality checks on the raw zone and on the published fact table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatehouse.functions.labels import first_matching_label
from slatehouse.functions.text import batch_of_file
from slatehouse.functions.times import to_event_date, day_text, parse_event_time
from slatehouse.operators.keyed import anti_join, skew_join
from slatehouse.plans.dimensions import USER, Dimension, with_user_version
from slatehouse.plans.loading.publish import expected_rows_per_day, count_rows_per_day
from slatehouse.schemas import EVENT_VALUE_COLUMNS

DimensionMembers = Mapping[Dimension, DataFrame]


def check_raw_batches(raw_events: DataFrame, dimensions: DimensionMembers) -> DataFrame:
    """Run all data quality checks on every raw batch in a single pass.

    Null keys, duplicate keys and invalid timestamps fail a batch. Rows from another day's file and
    orphan dimension values are counted but do not fail it.
    """
    for dimension, members in dimensions.items():
        raw_events = dimension.look_up(raw_events, members)

    def count_orphans(dimension: Dimension) -> Column:
        is_orphan = F.col(dimension.event_column).isNotNull() & (dimension.matches == 0)
        return F.count_if(is_orphan).alias(f"orphan_{dimension.name}s")

    matches_file_batch = F.col("batch_id").eqNullSafe(
        batch_of_file(F.col("source_file"))
    )
    error_count = F.col("null_ids") + F.col("duplicate_rows") + F.col("bad_times")
    metrics = raw_events.groupBy("batch_id").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        (F.count("id") - F.count_distinct("id")).alias("duplicate_rows"),
        F.count_if(parse_event_time(F.col("time_stamp")).isNull()).alias("bad_times"),
        F.count_if(~matches_file_batch).alias("other_day_rows"),
        *map(count_orphans, dimensions),
    )
    return metrics.withColumn("passed", error_count == 0)


def reconcile_daily_counts(events: DataFrame, manifest: DataFrame) -> DataFrame:
    """Reconcile each day's published row count with the expected count in the manifest."""
    actual = F.col("row_count")
    expected = F.col("expected_results")
    status_conditions = {
        "NO_MANIFEST": expected.isNull(),
        "MATCH": actual == expected,
        "NOT_LOADED": actual == 0,
        "SHORT": actual < expected,
    }
    return (
        count_rows_per_day(events, "row_count")
        .join(expected_rows_per_day(manifest), "batch_date", "full")
        .fillna(0, subset="row_count")
        .withColumn(
            "status", first_matching_label(status_conditions, otherwise="EXCESS")
        )
    )


def check_event_dates(events: DataFrame) -> DataFrame:
    """Count, per partition, events dated on another day and events later than their load time."""
    event_time = F.col("time_stamp")
    return events.groupBy("batch_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(day_text(event_time) != F.col("batch_date")).alias("misfiled_rows"),
        F.count_if(event_time > F.col("elt_created_at")).alias("future_rows"),
    )


def find_orphan_values(events: DataFrame, dimensions: DimensionMembers) -> DataFrame:
    """Find event values missing from their dimension. Events are aggregated before the join."""
    join_keys = ["dimension", "orphan_value"]

    def to_key_struct(dimension: Dimension) -> Column:
        return F.struct(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.event_column).alias("orphan_value"),
        )

    known_values = (
        dimension.names(members).select(F.lit(dimension.name), "*").toDF(*join_keys)
        for dimension, members in dimensions.items()
    )
    observed_values = (
        events.select("time_stamp", F.inline(F.array(*map(to_key_struct, dimensions))))
        .dropna(subset="orphan_value")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("event_count"), *_first_and_last_seen())
    )
    return anti_join(observed_values, reduce(DataFrame.union, known_values), join_keys)


def measure_join_fanout(events: DataFrame, dimensions: DimensionMembers) -> DataFrame:
    """Count, per day and dimension, the events that a left join would leave unmatched or fan out.

    Matches are counted on the dimension side, so the fanned-out rows are never materialized.
    """
    for dimension, members in dimensions.items():
        if dimension == USER:
            events = events.transform(with_user_version(members))
        else:
            events = dimension.look_up(events, members)

    def build_metrics(dimension: Dimension) -> Column:
        return F.struct(
            F.lit(dimension.name).alias("dimension"),
            F.count("*").alias("fact_rows"),
            F.count_if(dimension.matches == 0).alias("unmatched_rows"),
            F.count_if(dimension.matches > 1).alias("multiplied_rows"),
            F.sum(dimension.weight).alias("joined_rows"),
        )

    daily_metrics = events.groupBy("batch_date").agg(
        F.array(*map(build_metrics, dimensions)).alias("measures")
    )
    return daily_metrics.select("batch_date", F.inline("measures"))


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Find duplicate event ids, with the number of distinct days and variants for each.

    Duplicates are rare, so they are identified from the id column alone before running the
    expensive distinct counts.
    """
    duplicate_ids = (
        events.dropna(subset="id").groupBy("id").count().filter(F.col("count") > 1)
    )
    return (
        skew_join(events, duplicate_ids.select("id"), ["id"], "left_semi")
        .groupBy("id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("batch_date").alias("day_count"),
            F.count_distinct(F.struct(*EVENT_VALUE_COLUMNS)).alias("variant_count"),
            *_first_and_last_seen(),
        )
    )


def count_by_arrival_lag(events: DataFrame) -> DataFrame:
    """Count events by load date and arrival lag in days."""
    load_date = to_event_date(F.col("elt_created_at"))
    lag_days = F.datediff(load_date, to_event_date(F.col("time_stamp")))
    daily_total = F.sum("event_count").over(Window.partitionBy("load_date"))
    return (
        events.groupBy(load_date.alias("load_date"), lag_days.alias("lag_days"))
        .agg(F.count("*").alias("event_count"))
        .withColumn("share", F.col("event_count") / daily_total)
    )


def _first_and_last_seen() -> list[Column]:
    return [
        F.min("time_stamp").alias("first_seen"),
        F.max("time_stamp").alias("last_seen"),
    ]
