"""Row numbering and lag/lead operators that avoid sending a whole table or key to one task.

A plain window puts all rows of a key, or of the whole table, into a single task. These operators
split the ordered rows into ranges first, then combine the results across range boundaries.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatehouse.functions.times import time_bucket
from slatehouse.operators.keyed import skew_join
from slatehouse.sources.scratch import materialize

# monotonically_increasing_id() puts the row index in the low bits and the partition id above them.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order_by`` must not have ties.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the
    preceding partitions. Range bounds are sampled, so the sorted rows are materialized to keep the
    bounds stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id()), eager=False
    )
    partition_id = F.shiftright(output_col, _ROW_BITS)
    row_index = F.col(output_col) % 2**_ROW_BITS
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    return sorted_df.withColumn(
        output_col, F.lit(list(offsets))[partition_id] + row_index
    )


def with_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number the rows of each non-null key from 1, however many rows a key has."""
    numbered = with_row_number(df, [*keys, *order_by], output_col)
    key_offsets = numbered.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    row_number = F.col(output_col) - F.col("_first") + 1
    return (
        skew_join(numbered, key_offsets, keys)
        .withColumn(output_col, row_number)
        .drop("_first")
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    block_rows: int = 4096,
) -> DataFrame:
    """Add the ``previous`` and ``next`` row of the same key, as structs of ``columns``.

    They are null for a key's first and last row, respectively. ``position`` is the global row
    number. Windows are partitioned into blocks of ``block_rows`` positions, and boundary rows are
    replicated to the adjacent block, so the work is balanced for any distribution of keys and sort
    values.
    """
    position = F.col("position")
    prev_block, current_block, next_block = (
        F.floor((position + offset) / block_rows) for offset in (-1, 0, 1)
    )
    window = Window.partitionBy("_block", *keys).orderBy(position)
    row = F.struct(*columns)
    return (
        with_row_number(df, [*keys, *order_by], "position")
        .withColumn("_block", F.explode(F.sequence(prev_block, next_block)))
        .withColumns(
            {"previous": F.lag(row).over(window), "next": F.lead(row).over(window)}
        )
        .filter(F.col("_block") == current_block)
        .drop("_block")
    )


def pair_consecutive_events(
    events: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_gap: timedelta,
    bucket_size: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Pair each event (``this``) with its key's ``next`` event, if at most ``max_gap`` apart.

    Both are structs of ``time_stamp`` and ``columns``, which also break timestamp ties. Events
    containing nulls and duplicate events are dropped. Unlike ``with_neighbours``, this materializes
    nothing, which suits the fact table: the first window covers one time bucket of one key, and
    only each bucket's first and last event reach the per-key window, whose size is therefore
    bounded by the time range.
    """
    order_by = ["time_stamp", *columns]
    event = F.struct(*order_by)
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(*order_by)
    bucket_pairs = (
        events.select(*keys, *order_by)
        .dropna()
        .distinct()
        .withColumn("_slot", time_bucket(F.col("time_stamp"), bucket_size))
        .select(
            *keys,
            event.alias("this"),
            F.lead(event).over(bucket_window).alias("next"),
            F.first(event)
            .over(bucket_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("_first"),
            "_slot",
        )
    )
    is_bucket_end = F.col("next").isNull()
    next_bucket_first = F.lead("_first").over(
        Window.partitionBy(*keys).orderBy("_slot")
    )
    pairs = bucket_pairs.filter(~is_bucket_end).union(
        bucket_pairs.filter(is_bucket_end).withColumn("next", next_bucket_first)
    )
    within_max_gap = F.col("next.time_stamp") - F.col("this.time_stamp") <= F.lit(
        max_gap
    )
    return pairs.filter(within_max_gap).select(*keys, "this", "next")
