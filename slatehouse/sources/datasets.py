"""Read query inputs from either a folder of Parquet exports or a warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slatehouse.functions.times import in_period
from slatehouse.schemas import SCHEMAS
from slatehouse.sources.scratch import new_scratch_path
from slatehouse.sources.warehouse import Warehouse


def read_export(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a Parquet file or folder using the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the published warehouse table if it exists, else ``<data_dir>/<name>.parquet``."""
    table = Warehouse(spark, data_dir).table(name)
    if table.exists():
        return table.read().select(*table.schema.names)
    return read_export(spark, name, export_path(data_dir, name))


def read_events(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None,
    end: datetime | None = None,
) -> DataFrame:
    """Read fact events in ``[start, end)``, pruning by event day when reading from a warehouse."""
    fact_table = Warehouse(spark, data_dir).fact
    if fact_table.exists():
        return fact_table.read_between(start, end).select(*fact_table.schema.names)
    events_df = read_export(spark, "fact_events", export_path(data_dir, "fact_events"))
    return events_df.filter(in_period(events_df["time_stamp"], start, end))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def create_working_copy(
    spark: SparkSession, data_dir: str, *names: str, partition_exports: bool = False
) -> Warehouse:
    """Create a scratch warehouse with shallow clones of the named tables in ``data_dir``.

    Queries write to this copy so their input is never modified. The clones share the source files,
    so only changed partitions are written. With ``partition_exports``, exports are first rewritten
    as partitioned tables, for queries whose output is the whole partitioned table.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    for name in names:
        source_table = Warehouse(spark, data_dir).table(name)
        target_table = warehouse.table(name)
        if source_table.exists():
            target_table.adopt(source_table)
        elif partition_exports:
            target_table.overwrite(read_table(spark, data_dir, name))
        else:
            target_table.adopt(export_path(data_dir, name))
    return warehouse


def export_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
