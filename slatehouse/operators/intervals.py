"""Point-in-time joins: match events to the versions of their key that were valid at event time.

Events have a ``time_stamp``; versions have an ``effective_date`` and an ``expiration_date``.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatehouse.functions.times import to_seconds
from slatehouse.operators.keyed import skew_join
from slatehouse.operators.layout import ROWS_PER_TASK, TaskLayout
from slatehouse.operators.ordering import with_neighbours
from slatehouse.sources.scratch import materialize, materialize_as_parquet

# Up to this many versions, comparing an event with each version of its key is cheap.
SHORT_HISTORY_THRESHOLD = 64

_MAX_CELLS = 2**20
_MAX_BROADCAST_BYTES = 32 * 2**20
_GRID_ROW_BYTES = 64
_TICK = timedelta(microseconds=1)
_BLOCK_BITS = 5


def join_valid_versions(
    events: DataFrame, versions: DataFrame, key: str, **options
) -> DataFrame:
    """Left-join each event to every version of its ``key`` that is valid at event time."""
    return make_version_joiner(versions, key, **options)(events)


def make_version_joiner(
    versions: DataFrame,
    key: str,
    *,
    closed: bool = True,
    short_history: int = SHORT_HISTORY_THRESHOLD,
) -> Callable[[DataFrame], DataFrame]:
    """Prepare ``versions`` once and return a reusable ``join_valid_versions`` transform.

    With ``closed`` intervals, an event on the boundary of two versions matches both; otherwise it
    matches only the newer one. Null keys and null dates never match.

    Joining on the key alone would compare every event of a hot key with all of its versions. For
    keys with a long history, time is therefore bucketed into grid cells, and an event is compared
    only with the versions that overlap its cell.
    """
    time = F.col("time_stamp")
    start = F.col("effective_date")
    end = F.col("expiration_date")
    is_valid = (start <= time) & (time <= end if closed else time < end)
    versions = _filter_joinable_versions(versions, key)
    grids, grid_bytes = _build_time_grids(versions, key, short_history)
    if grid_bytes == 0:
        return lambda events: skew_join(events, versions, [key], "left", is_valid)
    if grid_bytes <= _MAX_BROADCAST_BYTES:
        grids = F.broadcast(grids)

    def assign_cells(df: DataFrame, cell_expr: Column) -> DataFrame:
        return (
            skew_join(df, grids, [key], "left")
            .withColumn("_cell", cell_expr)
            .drop("_grid")
        )

    version_cells = materialize_as_parquet(
        assign_cells(versions, F.explode(F.sequence(_cell(start), _cell(end))))
    )

    def join_versions(events: DataFrame) -> DataFrame:
        event_cells = assign_cells(events, _cell(time))
        return skew_join(
            event_cells, version_cells, [key, "_cell"], "left", is_valid
        ).drop("_cell")

    return join_versions


def join_and_repartition(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    partition_col: str,
    *,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left-join events to their interval and repartition them for a write by ``partition_col``.

    The intervals of a key are inclusive and must not overlap, as returned by ``build_timeline``.
    If they also have ``partition_col``, each applies only within that partition. Their remaining
    columns are added to the events.

    A regular join would shuffle the events by key, and the write would shuffle them again by
    partition. Instead, each interval is sent to the tasks that write its events, sorted ahead of
    them and forward-filled, so the events are shuffled only once.
    """
    time = F.col("time_stamp")
    start = F.col("effective_date")
    end = F.col("expiration_date")
    value_cols = intervals.drop(
        key, partition_col, "effective_date", "expiration_date"
    ).columns
    intervals = _filter_joinable_versions(intervals, key)
    row_count = F.count("*").alias("_rows")
    if partition_col in intervals.columns:
        event_counts = events.groupBy(partition_col, key).agg(row_count)
    else:
        # Materialize the counts, as they are reused to find the partitions each interval overlaps.
        day = time.cast("date").alias("_day")
        event_counts = materialize_as_parquet(
            events.groupBy(partition_col, key, day).agg(row_count)
        )
        overlaps_day = F.col("_day").between(start.cast("date"), end.cast("date"))
        intervals = skew_join(
            intervals, event_counts.drop("_rows"), [key], condition=overlaps_day
        )
    layout = TaskLayout(event_counts, partition_col, key, task_rows)
    task_ids = F.when(layout.is_busy & (start < end), layout.tasks_of_partition())
    task_ids = task_ids.otherwise(F.array(layout.task_of(start)))
    interval_starts = layout.assign(intervals, F.explode(task_ids)).select(
        "_task",
        partition_col,
        key,
        start.alias("time_stamp"),
        F.struct(end, *value_cols).alias("_opened"),
    )
    is_event = F.col("_opened").isNull()
    fill_window = Window.partitionBy("_task", partition_col, key).orderBy(
        time, is_event
    )
    fill_window = fill_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.col("_latest")
    return (
        layout.assign(events, layout.task_of(time))
        .unionByName(interval_starts, allowMissingColumns=True)
        .repartitionById(layout.tasks, "_task")
        .withColumn("_latest", F.last("_opened", ignorenulls=True).over(fill_window))
        .filter(is_event)
        .withColumns(
            {
                name: F.when(time <= latest["expiration_date"], latest[name])
                for name in value_cols
            }
        )
        .drop("_task", "_opened", "_latest")
    )


def _filter_joinable_versions(versions: DataFrame, key: str) -> DataFrame:
    has_valid_range = F.col("effective_date") <= F.col("expiration_date")
    return versions.filter(F.col(key).isNotNull() & has_valid_range)


def _build_time_grids(
    versions: DataFrame, key: str, short_history: int
) -> tuple[DataFrame, int]:
    """Return a time grid for each key with a long history, and their estimated total size in bytes.

    The cell width is the key's average version duration, so a version overlaps about two cells.
    """
    start = to_seconds(F.col("effective_date"))
    end = to_seconds(F.col("expiration_date"))
    long_histories = (
        versions.groupBy(key)
        .agg(
            F.count("*").alias("_size"),
            F.min(start).alias("_from"),
            F.max(start).alias("_to"),
        )
        .filter(F.col("_size") > short_history)
    )
    (grid_bytes,) = long_histories.agg(
        F.sum(F.octet_length(key) + _GRID_ROW_BYTES)
    ).first()
    min_width = (F.col("_to") - F.col("_from")) / F.least("_size", F.lit(_MAX_CELLS))
    width = F.greatest(F.avg(F.least(end, "_to") - start), min_width, F.lit(1))
    grids = (
        skew_join(versions, long_histories, [key])
        .groupBy(key, "_size", "_from", "_to")
        .agg(F.struct("_from", "_to", width.alias("width")).alias("_grid"))
        .select(key, "_grid")
    )
    return (materialize(grids), grid_bytes) if grid_bytes else (grids, 0)


def _cell(time: Column) -> Column:
    """Return the cell index of ``time``, clamped to the grid, or 0 for a key without a grid."""
    grid_start, grid_end, width = (
        F.col(f"_grid.{name}") for name in ("_from", "_to", "width")
    )
    clamped = F.greatest(grid_start, F.least(to_seconds(time), grid_end))
    return F.when(F.col("_grid").isNull(), 0).otherwise(
        F.floor((clamped - grid_start) / width)
    )


def build_timeline(
    versions: DataFrame,
    key: str,
    version_id: str,
    columns: Sequence[str] = (),
    *,
    short_history: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Split possibly overlapping versions into non-overlapping, inclusive intervals.

    Each interval has ``matches``, the number of versions valid throughout it, plus ``version_id``
    and ``columns`` from the one with the latest effective date, with ties broken by highest id.
    Resolving overlaps here means an event matches at most one interval, so the much larger event
    table needs no second shuffle to deduplicate its matches.
    """
    candidate = F.struct("effective_date", version_id, *columns).alias("choice")
    versions = _filter_joinable_versions(versions, key)
    versions = versions.select(
        key, version_id, "effective_date", "expiration_date", candidate
    )
    version_counts = versions.groupBy(key).count()
    long_history_keys = materialize(
        version_counts.filter(F.col("count") > short_history).select(key)
    )
    if long_history_keys.isEmpty():
        intervals = _build_short_timelines(versions, key)
    else:
        short_df = skew_join(versions, long_history_keys, [key], "left_anti")
        long_df = skew_join(versions, long_history_keys, [key], "left_semi")
        intervals = _build_short_timelines(short_df, key).unionByName(
            _build_long_timelines(long_df, key, version_id)
        )
    version_cols = (f"choice.{name}" for name in (version_id, *columns))
    return materialize_as_parquet(intervals.select("*", *version_cols).drop("choice"))


def _build_short_timelines(versions: DataFrame, key: str) -> DataFrame:
    """Build intervals for keys with few enough versions to collect into a single array."""
    version = F.struct(
        "choice", "effective_date", (F.col("expiration_date") + _TICK).alias("stop")
    )
    boundaries = F.sort_array(F.array_union("versions.effective_date", "versions.stop"))
    boundary = F.col("at")
    valid_versions = F.filter(
        "versions", lambda v: (v["effective_date"] <= boundary) & (boundary < v["stop"])
    )
    return (
        versions.groupBy(key)
        .agg(F.collect_list(version).alias("versions"))
        .withColumn("ends", boundaries)
        .select("*", F.posexplode("ends").alias("index", "at"))
        .select(
            key,
            boundary.alias("effective_date"),
            (F.get("ends", F.col("index") + 1) - _TICK).alias("expiration_date"),
            F.size(valid_versions).cast("bigint").alias("matches"),
            F.array_max(valid_versions)["choice"].alias("choice"),
        )
        .filter(F.col("matches") > 0)
    )


def _build_long_timelines(versions: DataFrame, key: str, version_id: str) -> DataFrame:
    """Build intervals for keys with any number of versions, balancing the work across tasks."""
    start_point = F.struct(
        F.col("effective_date").alias("at"), F.col("choice").alias("opened")
    )
    end_point = F.struct(
        (F.col("expiration_date") + _TICK).alias("at"), F.lit(None).alias("opened")
    )
    boundaries = versions.select(
        key, version_id, F.inline(F.array(start_point, end_point))
    )
    # An interval runs from one boundary to the next, so a version covers a range of positions.
    boundaries = with_neighbours(boundaries, [key], ["at", version_id], ["at"])
    ranges = boundaries.groupBy(version_id).agg(
        F.min("position").alias("low"),
        F.max("position").alias("high"),
        F.max("opened").alias("choice"),
    )
    intervals = boundaries.filter(F.col("next.at") > F.col("at")).select(
        "position",
        key,
        F.col("at").alias("effective_date"),
        (F.col("next.at") - _TICK).alias("expiration_date"),
    )
    return _aggregate_covering_ranges(intervals, materialize(ranges)).drop("position")


def _aggregate_covering_ranges(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each covered ``position``, return the count and maximum ``choice`` of its ranges.

    Ranges are half-open: ``[low, high)``. Exploding them into positions would be quadratic when
    many ranges overlap. Instead, each range is decomposed into aligned blocks of 1, 32, 1024, ...
    positions, as in a segment tree, and each point joins to the block of each size containing it.
    """
    (max_length,) = ranges.agg(F.max(F.col("high") - F.col("low"))).first()
    block_sizes = [
        2**bits for bits in range(0, (max_length or 1).bit_length(), _BLOCK_BITS)
    ]
    exploded_sizes = F.explode(F.lit(block_sizes).cast("array<bigint>"))
    block_size, fanout = F.col("size"), 2**_BLOCK_BITS

    def half_open_range(start: Column, stop: Column) -> Column:
        return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())

    # Keep the blocks that fit in the range, except those covered by a block of the next size up.
    start = F.ceil(F.col("low") / block_size)
    stop = F.floor(F.col("high") / block_size)
    parent_start = F.least(F.ceil(start / fanout) * fanout, stop)
    parent_stop = F.greatest(F.floor(stop / fanout) * fanout, parent_start)
    block_ids = F.concat(
        half_open_range(start, parent_start), half_open_range(parent_stop, stop)
    )
    blocks = (
        ranges.withColumn("size", exploded_sizes)
        .withColumn("block", F.explode(block_ids))
        .groupBy("size", "block")
        .agg(F.count("*").alias("matches"), F.max("choice").alias("choice"))
    )
    probes = points.withColumn("size", exploded_sizes).withColumn(
        "block", F.floor(F.col("position") / block_size)
    )
    return (
        skew_join(probes, blocks, ["size", "block"])
        .groupBy(*points.columns)
        .agg(F.sum("matches").alias("matches"), F.max("choice").alias("choice"))
    )
