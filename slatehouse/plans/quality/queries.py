"""Query entry points for the data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from slatehouse.plans.dimensions import OBJECT, PRODUCT, USER, VERB
from slatehouse.plans.quality import checks
from slatehouse.sources.datasets import read_table, read_tables


def audit_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit raw batches for null or duplicate keys, invalid times, misfiled rows and orphans."""
    raw_events = read_table(spark, data_dir, "raw_events")
    return checks.check_raw_batches(
        raw_events, _read_dimension_members(spark, data_dir)
    )


def audit_published_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published row counts with the manifest to find days that need a reload."""
    return checks.reconcile_daily_counts(
        *read_tables(spark, data_dir, "fact_events", "batch_manifest")
    )


def audit_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wrongly partitioned and future-dated events for each published day."""
    return checks.check_event_dates(read_table(spark, data_dir, "fact_events"))


def orphan_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, verbs, objects and products in the fact table with no matching dimension row."""
    events = read_table(spark, data_dir, "fact_events")
    return checks.find_orphan_values(events, _read_dimension_members(spark, data_dir))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day and dimension, the events that report joins leave unmatched or fan out."""
    return checks.measure_join_fanout(
        read_table(spark, data_dir, "fact_events"),
        _read_dimension_members(spark, data_dir),
    )


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids, within a day or across days."""
    return checks.find_duplicate_ids(read_table(spark, data_dir, "fact_events"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of the lag, in days, between event time and load time."""
    return checks.count_by_arrival_lag(read_table(spark, data_dir, "fact_events"))


def _read_dimension_members(
    spark: SparkSession, data_dir: str
) -> checks.DimensionMembers:
    table_names = {
        USER: "dim_user_type2",
        VERB: "dim_verb",
        OBJECT: "dim_object",
        PRODUCT: "dim_product",
    }
    return {
        dimension: read_table(spark, data_dir, name)
        for dimension, name in table_names.items()
    }
