"""The warehouse: a directory containing the star schema, the raw zone and load metadata."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from slatehouse.operators.keyed import anti_join
from slatehouse.operators.shape import conform_to_schema
from slatehouse.schemas import (
    DIMENSION_TABLES,
    EVENT_COLUMNS,
    LONG,
    SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from slatehouse.sources.table import Table

_TABLE_LAYOUTS = {
    "fact_events": {"partition_by": "batch_date", "time_column": "time_stamp"},
    "raw_events": {"partition_by": "batch_id"},
    "staged_events": {"partition_by": "branch_name"},
}

_LANDED_FILES_SCHEMA = build_schema(
    file_no=LONG, source_file=STRING, arrived_at=TIMESTAMP_NTZ, batch_id=STRING
)

_REJECTED_RECORDS_SCHEMA = build_schema(
    source_file=STRING,
    position=IntegerType(),
    reason=STRING,
    **dict.fromkeys(EVENT_COLUMNS, STRING),
    time_stamp=STRING,
    batch_id=STRING,
    unreadable_content=STRING,
)

_BATCH_STATUS_SCHEMA = build_schema(
    branch_name=STRING,
    batch_date=STRING,
    status=STRING,
    source_rows=LONG,
    rejected_rows=LONG,
    inserted_rows=LONG,
    updated_rows=LONG,
    row_count=LONG,
    expected_results=LONG,
    held_on=STRING,
    error=STRING,
    recorded_at=TIMESTAMP_NTZ,
)


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``location``. A table that was never written reads as empty."""

    spark: SparkSession
    location: str

    def table(self, name: str) -> Table:
        """Return a table declared in ``slatehouse.schemas``."""
        return self.declare(name, SCHEMAS[name], **_TABLE_LAYOUTS.get(name, {}))

    def declare(self, name: str, schema: StructType, **layout: str) -> Table:
        """Declare a job-specific table next to the standard ones. See ``Table`` for ``layout``."""
        return Table(self.spark, f"{self.location}/{name}", schema, **layout)

    @property
    def fact(self) -> Table:
        return self.table("fact_events")

    @property
    def users(self) -> Table:
        return self.table("dim_user_type2")

    @property
    def raw_zone(self) -> Table:
        """Flattened records by batch. Records ingested here include their file's arrival time."""
        return self.table("raw_events").with_columns(arrived_at=TIMESTAMP_NTZ)

    @property
    def landed_files(self) -> Table:
        """The mapping from each landed file to the batches it wrote to."""
        return self.declare("landed_files", _LANDED_FILES_SCHEMA)

    @property
    def rejected_records(self) -> Table:
        """Landed files and records that could not be loaded, with the rejection reason."""
        return self.declare(
            "quarantine/event_files", _REJECTED_RECORDS_SCHEMA, partition_by="batch_id"
        )

    @property
    def batch_status(self) -> Table:
        """Load status, with one row per batch per load."""
        return self.declare("batch_status", _BATCH_STATUS_SCHEMA)

    def quarantine(self, source: str) -> Table:
        """Return the quarantine table for the table ``source``, partitioned by reason."""
        schema = build_schema(SCHEMAS[source], reason=STRING)
        return self.declare(f"quarantine/{source}", schema, partition_by="reason")

    def set_aside(self, source: str, df: DataFrame) -> None:
        """Idempotently quarantine the rows of ``df`` that have a non-null ``reason``.

        Whole rows are compared, as two deliveries may use the same line number for different rows.
        """
        quarantine = self.quarantine(source)
        rejected_df = conform_to_schema(
            df.filter(F.col("reason").isNotNull()), quarantine.schema
        )
        if quarantine.exists():
            row_struct = F.struct(*quarantine.schema.names).alias("row")
            existing_df = quarantine.read().select(row_struct)
            rejected_df = anti_join(
                rejected_df.select(row_struct), existing_df, ["row"]
            ).select("row.*")
        quarantine.append(rejected_df)

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the stream's checkpoint location, which is next to the tables it writes."""
        return f"{self.location}/streams/{stream_name}"

    def standard_tables(self) -> dict[str, Table]:
        """Return the star schema tables and the daily load's raw and metadata tables, by name."""
        return {
            name: self.table(name) for name in ("fact_events", *DIMENSION_TABLES)
        } | {
            "raw_events": self.raw_zone,
            "landed_files": self.landed_files,
            "rejected_records": self.rejected_records,
            "batch_status": self.batch_status,
        }

    def register_views(self) -> None:
        """Register the current snapshot of each standard table as a temp view for ``spark.sql``."""
        for name, table in self.standard_tables().items():
            table.read().createOrReplaceTempView(name)
