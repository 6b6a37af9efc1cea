"""Pre-aggregated summary tables, so that dashboards don't need to scan the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from slatehouse.schemas import LONG, STRING, build_schema
from slatehouse.sources.table import Table
from slatehouse.sources.versions import Partitions
from slatehouse.sources.warehouse import Warehouse


def daily_summary_table(warehouse: Warehouse) -> Table:
    schema = build_schema(
        batch_date=STRING,
        product=STRING,
        verb=STRING,
        event_count=LONG,
        user_count=LONG,
    )
    return warehouse.declare("daily_summary", schema, partition_by="batch_date")


def user_sketch_table(warehouse: Warehouse) -> Table:
    """Return the ``daily_user_sketches`` table. A day may have many rows, so loads just append."""
    schema = build_schema(event_date=DateType(), users=BinaryType())
    return warehouse.declare("daily_user_sketches", schema)


def build_daily_summary(events: DataFrame) -> DataFrame:
    return events.groupBy("batch_date", "product", "verb").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("user_count"),
    )


def refresh_summary_partitions(
    warehouse: Warehouse, partitions: Partitions = None
) -> None:
    """Recompute the summary for ``partitions`` (default: all), reading no other fact partitions."""
    summary = build_daily_summary(warehouse.fact.read(partitions))
    daily_summary_table(warehouse).rewrite(lambda _: summary, partitions)
