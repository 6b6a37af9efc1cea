"""Backfill a streaming job from a stored table."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from slatehouse.functions.times import to_seconds
from slatehouse.schemas import SCHEMAS, TIMESTAMP_NTZ
from slatehouse.sources.datasets import export_path, read_table
from slatehouse.sources.scratch import temporary_folder
from slatehouse.sources.warehouse import Warehouse
from slatehouse.streaming.increments import drain

StreamingJob = Callable[[DataFrame], DataStreamWriter]

_ROWS_PER_STATE_PARTITION = 1_000_000


def backfill(
    spark: SparkSession,
    data_dir: str,
    name: str,
    job: StreamingJob,
    arrival: str,
    increments: int = 1,
    *,
    needs_order: bool = False,
) -> None:
    """Run ``job`` over the table ``name`` in ``data_dir``, in about ``increments`` micro-batches.

    An export is streamed in place, a few files per trigger. File order is not guaranteed, so with
    ``needs_order`` all files go into one micro-batch. Only inputs that a file stream can't split
    (a single file or a warehouse table) are first copied in slices by the ``arrival`` column.
    """
    df = read_table(spark, data_dir, name)
    num_files = len(df.inputFiles())
    if Warehouse(spark, data_dir).table(name).exists() or num_files == 1 < increments:
        run_in_slices(df, job, arrival, increments)
        return
    reader = spark.readStream.schema(SCHEMAS[name])
    if not needs_order:
        reader = reader.option(
            "maxFilesPerTrigger", max(-(-num_files // increments), 1)
        )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    drain(job(reader.parquet(export_path(data_dir, f"{{{name}}}"))))


def run_in_slices(
    rows: DataFrame, job: StreamingJob, order_by: str, slices: int
) -> None:
    """Run ``job`` over ``rows`` in roughly equal slices, restarting the query between slices."""
    spark = rows.sparkSession
    probabilities = [i / slices for i in range(1, slices)]
    is_timestamp = rows.schema[order_by].dataType == TIMESTAMP_NTZ
    arrival_col = to_seconds(rows[order_by]) if is_timestamp else rows[order_by]
    arrivals_df = rows.select(arrival_col.alias("arrival"))
    boundaries = (
        arrivals_df.approxQuantile("arrival", probabilities, 0.01)
        if probabilities
        else []
    )
    with temporary_folder(spark) as staging_dir:
        for lower, upper in pairwise(
            [float("-inf"), *sorted(set(boundaries)), float("inf")]
        ):
            rows.filter((arrival_col > lower) & (arrival_col <= upper)).write.mode(
                "append"
            ).parquet(staging_dir)
            drain(job(spark.readStream.schema(rows.schema).parquet(staging_dir)))


def state_partition_settings(rows: DataFrame) -> dict[str, str]:
    """Return the Spark config that caps state partitions at what a backfill of ``rows`` needs.

    Spark fixes the partition count when a stream first starts and never coalesces state
    partitions. Each one costs a task and several files per micro-batch.
    """
    spark = rows.sparkSession
    config_key = "spark.sql.shuffle.partitions"
    target_partitions = max(
        rows.count() // _ROWS_PER_STATE_PARTITION, spark.sparkContext.defaultParallelism
    )
    return {config_key: str(min(target_partitions, int(spark.conf.get(config_key))))}
