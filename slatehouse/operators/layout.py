"""Distribute rows across tasks to avoid task skew and small output files."""

from collections.abc import Callable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from slatehouse.operators.shape import literal_dataframe
from slatehouse.schemas import LONG, STRING, build_schema

# Estimated rows to write per partition. Bad estimates affect performance, not correctness.
PartitionSizes = Mapping[str | None, int] | None

# A partition with this share of the rows yields a reasonably sized file in every task holding it.
_HOT_PARTITION_SHARE = 1 / 8

# A task can sort this many events in memory; an eighth of that still makes a reasonably sized file.
ROWS_PER_TASK = 2**18

_SPANS_SCHEMA = build_schema(
    _partition=STRING, _offset=LONG, _rows=LONG, _busy_keys=ArrayType(LONG)
)


def repartition_for_write(
    df: DataFrame, partition_col: str, sizes: PartitionSizes = None
) -> DataFrame:
    """Rebalance the rows of small partitions, leaving those of hot partitions in place.

    The main day of a daily load, or a hot day of any size, is thus written by all tasks without a
    shuffle. Without ``sizes``, all rows are rebalanced and Spark splits oversized partitions.
    """
    hot_threshold = _HOT_PARTITION_SHARE * sum((sizes or {}).values())
    hot_partitions = {
        name for name, size in (sizes or {}).items() if size >= hot_threshold
    } - {None}
    if not hot_partitions:
        return df.hint("rebalance", partition_col)
    if len(hot_partitions) == len(sizes):
        return df
    is_hot = F.col(partition_col).isin(hot_partitions)
    small_df = df.filter(F.col(partition_col).isNull() | ~is_hot)
    return df.filter(is_hot).union(small_df.hint("rebalance", partition_col))


def build_for_write(
    build_rows: Callable[[set], DataFrame],
    partition_col: str,
    sizes: Mapping[str | None, int],
) -> DataFrame:
    """Like ``repartition_for_write``, for plans too expensive to run in both union branches.

    ``build_rows`` returns the rows of the given partitions. ``sizes`` must list every partition.
    """
    hot_threshold = _HOT_PARTITION_SHARE * sum(sizes.values())
    small_partitions = {
        name for name, size in sizes.items() if name is None or size < hot_threshold
    }
    rebalanced = repartition_for_write(build_rows(small_partitions), partition_col)
    return build_rows(set(sizes) - small_partitions).unionByName(
        rebalanced, allowMissingColumns=True
    )


class TaskLayout:
    """Assigns the rows of a partitioned table to balanced tasks that each hold few partitions.

    Partitions are mapped to consecutive row ranges, which are split into equal-sized tasks, so
    small partitions share a task and a hot one spans many. ``counts`` gives the number of ``_rows``
    per ``key`` and partition. Only the partition sizes and their hot keys, at most a few per task,
    are collected to the driver.
    """

    def __init__(
        self,
        counts: DataFrame,
        partition_col: str,
        key: str,
        task_rows: int = ROWS_PER_TASK,
    ):
        self._column, self._key = partition_col, key
        min_task_rows = max(task_rows // 8, 1)
        hot_keys = F.collect_set(
            F.when(F.col("_rows") > min_task_rows, F.xxhash64(key))
        )
        totals = counts.groupBy(F.col(partition_col).alias("_partition")).agg(
            F.sum("_rows").alias("_rows"), hot_keys.alias("_busy_keys")
        )
        partition_stats = sorted(
            totals.collect(), key=lambda row: row["_partition"] or ""
        )
        *offsets, total_rows = accumulate(
            (row["_rows"] for row in partition_stats), initial=0
        )
        spans = [
            dict(row.asDict(), _offset=offset)
            for row, offset in zip(partition_stats, offsets)
        ]
        self._spans = literal_dataframe(counts.sparkSession, _SPANS_SCHEMA, spans)
        cores = counts.sparkSession.sparkContext.defaultParallelism
        self._task_rows = max(min_task_rows, min(task_rows, total_rows // cores + 1))
        self.tasks = total_rows // self._task_rows + 1

    @property
    def is_busy(self) -> Column:
        """Whether the row's key is hot in its partition and needs salting. Use with ``assign``."""
        return F.array_contains("_busy_keys", F.xxhash64(self._key))

    def task_of(self, salt: Column) -> Column:
        """Return the task id of the row's key, adding ``salt`` to hot keys. Use with ``assign``."""
        salted_hash = F.xxhash64(self._key, F.when(self.is_busy, salt))
        return self._task_at(F.pmod(salted_hash, F.col("_rows")))

    def tasks_of_partition(self) -> Column:
        """Return the ids of all tasks holding part of the row's partition. Use with ``assign``."""
        return F.sequence(self._task_at(F.lit(0)), self._task_at(F.col("_rows") - 1))

    def assign(self, df: DataFrame, task_id: Column) -> DataFrame:
        """Add ``task_id`` to ``df`` as the ``_task`` column, without a shuffle."""
        same_partition = F.col(self._column).eqNullSafe(F.col("_partition"))
        joined = df.join(F.broadcast(self._spans), same_partition, "left")
        return joined.withColumn("_task", task_id).drop(*_SPANS_SCHEMA.names)

    def _task_at(self, position: Column) -> Column:
        return F.floor((F.col("_offset") + position) / self._task_rows).cast("int")


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a batch ``df`` by ``key`` if it has too few input splits to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
