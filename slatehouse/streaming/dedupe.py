"""Deduplicate a raw event stream, keeping the first delivery of each event."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from slatehouse.functions.labels import first_matching_label
from slatehouse.functions.times import day_text, parse_event_time, time_bucket
from slatehouse.operators.keyed import earliest_per_key, anti_join
from slatehouse.operators.merge import merge_into
from slatehouse.schemas import EVENT_KEY, FACT_COLUMNS, LONG, SCHEMAS, build_schema
from slatehouse.sources.table import Table
from slatehouse.sources.versions import MicroBatchId
from slatehouse.sources.warehouse import Warehouse
from slatehouse.streaming.increments import for_each_micro_batch

_DAY = timedelta(days=1)

# Event times are local and load times are UTC, so a valid event may appear this far in the future.
_CLOCK_SKEW_TOLERANCE = _DAY


def first_deliveries_table(warehouse: Warehouse) -> Table:
    schema = build_schema(SCHEMAS["fact_events"], record_no=LONG)
    return warehouse.declare("first_deliveries", schema, partition_by="batch_date")


def dedupe_forever(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate events with no lateness limit, using the output table as the state."""

    def insert_new_events(batch_df: DataFrame, _: MicroBatchId) -> None:
        deduped_df = earliest_per_key(batch_df, EVENT_KEY, "record_no")
        merge_into(
            first_deliveries_table(warehouse), deduped_df, EVENT_KEY, update=False
        )

    return for_each_micro_batch(
        _select_valid_events(raw),
        warehouse.checkpoint_path("dedupe"),
        insert_new_events,
    )


def dedupe_within(
    raw: DataFrame, warehouse: Warehouse, lateness: timedelta = timedelta(days=7)
) -> DataStreamWriter:
    """Deduplicate with bounded state. Each row is emitted, dropped as a duplicate or quarantined.

    A row is ``TOO_LATE`` if its event time is more than ``lateness`` before its load time, or if
    it is read after much newer rows and the watermark has already evicted its day's ids.
    Future-dated events are rejected before they reach the watermark; otherwise one incorrect
    device clock would make all valid events late.

    This uses an aggregation rather than ``dropDuplicatesWithinWatermark``, which would keep an
    arbitrary delivery within a micro-batch and shuffle all duplicates of an id to one task.
    """
    watermark_delay = lateness + _CLOCK_SKEW_TOLERANCE + _DAY
    # A watermark requires a zoned timestamp and starts in 1970. Counting days from year 1 gives a
    # timestamp that is independent of the session time zone and never precedes that start.
    day_no = time_bucket(parse_event_time(F.col("time_stamp")), _DAY) + 1
    day_timestamp = F.timestamp_seconds(F.col("day_no") * int(_DAY.total_seconds()))
    # In a stream, current_timestamp() is fixed per micro-batch, even when replayed after a crash.
    batch_timestamp = F.current_timestamp()
    is_valid = F.col("reason").isNull()
    validated_df = _validate_lateness(raw, lateness).withColumn("day_no", day_no)
    sort_key = F.struct("seen_in", "elt_created_at", "record_no")
    deduped_df = (
        validated_df.filter(is_valid)
        .withColumns({"day_clock": day_timestamp, "seen_in": batch_timestamp})
        .withWatermark("day_clock", f"{int(watermark_delay.total_seconds())} seconds")
        .groupBy("id", "day_clock")
        .agg(
            F.min_by(F.struct(*validated_df.columns, "seen_in"), sort_key).alias(
                "first"
            )
        )
        .select("first.*", (F.col("first.seen_in") == batch_timestamp).alias("is_new"))
    )

    def process_batch(batch_df: DataFrame, micro_batch_id: MicroBatchId) -> None:
        first_deliveries_table(warehouse).append(
            _select_valid_events(batch_df.filter("is_new")), micro_batch_id
        )
        # The aggregation emits a row for every key it accepted, so the rest were dropped as late.
        input_df = batch_df.filter("is_new IS NULL")
        aggregated_df = batch_df.filter("is_new IS NOT NULL")
        late_df = anti_join(input_df.filter(is_valid), aggregated_df, ["id", "day_no"])
        rejected_df = input_df.filter(~is_valid).union(
            late_df.withColumn("reason", F.lit("TOO_LATE"))
        )
        warehouse.quarantine("raw_events").append(rejected_df, micro_batch_id)

    combined_df = deduped_df.unionByName(validated_df, allowMissingColumns=True)
    checkpoint_path = warehouse.checkpoint_path("dedupe_within")
    return for_each_micro_batch(
        combined_df, checkpoint_path, process_batch, cache=True
    ).outputMode("update")


def _validate_lateness(raw: DataFrame, lateness: timedelta) -> DataFrame:
    event_time = parse_event_time(F.col("time_stamp"))
    load_time = F.col("elt_created_at")
    rejection_rules = {
        "BAD_TIME": event_time.isNull(),
        "NO_ID": F.col("id").isNull(),
        "TOO_LATE": event_time < load_time - F.lit(lateness),
        "FUTURE_TIME": event_time > load_time + F.lit(_CLOCK_SKEW_TOLERANCE),
    }
    return raw.withColumn("reason", first_matching_label(rejection_rules))


def _select_valid_events(raw: DataFrame) -> DataFrame:
    event_time = parse_event_time(F.col("time_stamp"))
    parsed_df = raw.withColumns(
        {"time_stamp": event_time, "batch_date": day_text(event_time)}
    )
    return parsed_df.dropna(subset=["id", "time_stamp"]).select(
        *FACT_COLUMNS, "record_no"
    )
