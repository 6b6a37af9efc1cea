"""Run a job on each micro-batch of a stream."""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from slatehouse.sources.scratch import cached
from slatehouse.sources.versions import MicroBatchId


def for_each_micro_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame, MicroBatchId], None],
    *,
    cache: bool = False,
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch.

    After a crash Spark replays the last micro-batch. A non-idempotent write should pass the
    ``MicroBatchId`` to its table, which then commits it only once.

    With ``cache``, each micro-batch is materialized exactly once, however ``handler`` uses it.
    Stateful streams need this to advance, and it also helps when the source is slow to re-read.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch_df) if cache else nullcontext():
            if cache:
                batch_df.count()
            handler(batch_df, MicroBatchId(query_id, epoch_id))

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def drain(writer: DataStreamWriter) -> None:
    """Start a job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
