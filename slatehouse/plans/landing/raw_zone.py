"""Write landed files to the raw zone: flat, still untyped, and partitioned by batch."""

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from slatehouse.functions.labels import first_matching_label
from slatehouse.functions.text import batch_of_file
from slatehouse.functions.times import is_day, timestamp_literal
from slatehouse.operators.keyed import anti_join, skew_join
from slatehouse.operators.layout import PartitionSizes
from slatehouse.operators.ordering import with_row_number
from slatehouse.operators.partitions import row_count_metric, sum_by_partition
from slatehouse.operators.shape import conform_to_schema, quoted
from slatehouse.plans.landing.records import validate_files
from slatehouse.schemas import STRING
from slatehouse.session import run_concurrently
from slatehouse.sources.cells import resolve_column_names
from slatehouse.sources.scratch import materialize, temporary_table
from slatehouse.sources.table import Table
from slatehouse.sources.versions import Partitions
from slatehouse.sources.warehouse import Warehouse

# A record's number is its file's number followed by this many bits for its position in the file.
_POSITION_BITS = 30

_log = logging.getLogger(__name__)


class _LandingHistory(NamedTuple):
    """The highest file number in use, and the batches to which some files wrote before."""

    last_file_no: int
    batches: list[str | None]


def land_files(
    warehouse: Warehouse,
    files: DataFrame,
    run_time: datetime,
    *,
    accept_late: bool = False,
    keep_undeclared: bool = False,
    order_by: str = "arrived_at",
) -> list[str]:
    """Add all records of ``files`` to the raw zone, and name the batches that are due for a load.

    These are the batches that got sound records, and the days that a file is named for: one whose
    files are all unreadable has landed nothing, but must not go unreported.

    Unreadable files and unfit records go to ``warehouse.rejected_records``. A file that lands
    again replaces its own rows and no others, and only then are stored partitions rewritten.
    Records are numbered by the files' column ``order_by``, then by path and position.

    With ``keep_undeclared``, the zone gains a column for each field beyond the declared ones,
    named by its path joined with underscores. Like all that was sent it is kept as text, arrays as
    JSON, so neither a new field nor a new type rewrites an earlier row.
    """
    names = files.select(F.col("file_path").alias("source_file"))
    earlier, zone = _read_landing_history(warehouse, names), warehouse.raw_zone
    screened = validate_files(
        files, run_time, accept_late=accept_late, keep_undeclared=keep_undeclared
    )
    with _register_files(warehouse, files, screened, earlier, order_by) as (
        records,
        notes,
    ):
        amounts = notes.select("batch_id", "rows", "sound")
        claims = names.select(batch_of_file(F.col("source_file")).alias("batch_id"))
        claims = row_count_metric(
            claims.filter(is_day(F.col("batch_id"))), "batch_id", "claims"
        )
        tallies = sum_by_partition("batch_id", amounts, claims)
        landed, rejected = records.dropna(subset="position"), records.dropna(
            subset="reason"
        )
        if keep_undeclared:
            zone, landed = _evolve_schema(zone, landed)
        sizes = {batch: it.rows for batch, it in tallies.items() if it.rows}
        run_concurrently(
            files.sparkSession,
            lambda: _replace_files(zone, earlier.batches, names, landed, sizes),
            lambda: _replace_files(
                warehouse.rejected_records, earlier.batches, names, rejected
            ),
        )
    if unfit := sum(it.rows - it.sound for it in tallies.values()):
        path = warehouse.rejected_records.path
        _log.warning(
            "%d unreadable files and unfit records are quarantined in %s", unfit, path
        )
    return sorted(batch for batch, it in tallies.items() if it.sound or it.claims)


def quarantine_records(warehouse: Warehouse, screened: DataFrame) -> None:
    """Keep the ``screened`` rows that have a reason, without landing the others; once per file."""
    rejected = screened.dropna(subset="reason")
    table = warehouse.rejected_records
    table.append(anti_join(rejected, table.read(), ["source_file"]))


def read_undeclared(warehouse: Warehouse, **fields: DataType) -> DataFrame:
    """The whole raw zone with the given undeclared ``fields`` typed.

    A field is null where a record lacks it or has another type, also if no record ever had it.
    """
    zone = warehouse.raw_zone
    rows = zone.read()
    columns = resolve_column_names(fields, zone)

    def typed(name: str, kind: DataType) -> Column:
        if columns[name] not in rows.columns:
            return F.lit(None).cast(kind)
        text = F.col(quoted(columns[name]))
        return (
            F.from_json(text, kind)
            if isinstance(kind, ArrayType)
            else text.try_cast(kind)
        )

    return rows.select(
        *zone.schema.names, *(typed(it, fields[it]).alias(it) for it in fields)
    )


def position() -> Column:
    """A landed record's place in its file, from 0."""
    return (F.col("record_no") % (1 << _POSITION_BITS)).cast("int").alias("position")


def read_landed_since(
    warehouse: Warehouse, batches: Partitions, arrival: datetime
) -> DataFrame:
    """The raw rows of ``batches`` whose files arrived at or after ``arrival``."""
    is_recent = F.col("arrived_at") >= timestamp_literal(arrival)
    (first_file,) = (
        warehouse.landed_files.read().filter(is_recent).agg(F.min("file_no")).first()
    )
    # The bound on the number changes no result, but lets Parquet skip the files of older landings.
    may_be_recent = F.col("record_no") >= (first_file or 0) << _POSITION_BITS
    return warehouse.raw_zone.read(batches).filter(may_be_recent & is_recent)


def replace_batches(
    warehouse: Warehouse, files: DataFrame, run_time: datetime
) -> DataFrame:
    """Write ``files`` as one delivery that replaces each batch it has records for.

    Returns what happened to every batch of the zone, as counted in the stored files.
    """
    zone = warehouse.raw_zone
    before = zone.read().groupBy("batch_id").agg(F.count("*").alias("rows_before"))
    dated = validate_files(files, run_time).dropna(subset="batch_id")
    earlier = _read_landing_history(
        warehouse, files.select(F.col("file_path").alias("source_file"))
    )
    with _register_files(warehouse, files, dated, earlier, "arrived_at") as (
        records,
        _,
    ):
        delivered = zone.replace_partitions(records, zone.sizes_of(records))
    after = (
        zone.read()
        .groupBy(F.col("batch_id").alias("_batch"))
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("id").alias("distinct_ids"),
        )
    )
    action = first_matching_label(
        {
            "ADDED": F.col("rows_before").isNull(),
            "REPLACED": F.col("_batch").isin(delivered),
        },
        otherwise="KEPT",
    )
    return after.join(
        before, F.col("_batch").eqNullSafe(F.col("batch_id")), "left"
    ).select(
        F.col("_batch").alias("batch_id"),
        action.alias("action"),
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        "rows_after",
        "distinct_ids",
    )


def _read_landing_history(warehouse: Warehouse, names: DataFrame) -> _LandingHistory:
    """Both facts in one pass over the notes. A zone of imported rows has numbers but no notes."""
    if warehouse.landed_files.exists():
        named = names.distinct().withColumn("is_named", F.lit(True))
        notes = skew_join(warehouse.landed_files.read(), named, ["source_file"], "left")
        batches = F.collect_set(F.when(F.col("is_named"), F.struct("batch_id")))[
            "batch_id"
        ]
        last, batches = notes.agg(F.max("file_no"), batches).first()
        if last is not None:
            return _LandingHistory(last, batches)
    if warehouse.raw_zone.exists():
        (last,) = warehouse.raw_zone.read().agg(F.max("record_no")).first()
        return _LandingHistory((last or 0) >> _POSITION_BITS, [])
    return _LandingHistory(0, [])


@contextmanager
def _register_files(
    warehouse: Warehouse,
    files: DataFrame,
    records: DataFrame,
    earlier: _LandingHistory,
    order_by: str,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """``records``, parsed once and numbered by arrival, and a note of each file's batches.

    The same pass counts how many ``rows`` a file has for a batch, and how many are ``sound``.
    The note comes before the rows: after a crash it may name too many batches, but never too few.
    Landings that run at the same time may share numbers, so loads order by arrival and path first.
    """
    arrivals = files.groupBy(F.col("file_path").alias("source_file")).agg(
        F.max("arrived_at").alias("arrived_at"), F.max(order_by).alias("_turn")
    )
    order = ["_turn", "source_file"]
    numbered = with_row_number(
        arrivals, order, "file_no", start=earlier.last_file_no + 1
    )
    record_no = F.shiftleft("file_no", _POSITION_BITS) + F.col("position")
    with ExitStack() as temporaries:
        # Unless stored, the numbers seem as large as the files, and all records would be shuffled.
        numbered = temporaries.enter_context(temporary_table(numbered.drop("_turn")))
        records = skew_join(records, numbered, ["arrived_at", "source_file"])
        records = records.withColumn("record_no", record_no)
        stored = temporaries.enter_context(temporary_table(records))
        landed = warehouse.landed_files
        counts = F.count("*").alias("rows"), F.count_if(F.isnull("reason")).alias(
            "sound"
        )
        notes = materialize(stored.groupBy(*landed.schema.names).agg(*counts))
        landed.append(notes)
        yield stored, notes


def _evolve_schema(zone: Table, records: DataFrame) -> tuple[Table, DataFrame]:
    """``zone`` and ``records`` with a column for each of the records' ``undeclared`` fields."""
    undeclared = F.col("undeclared")
    fields = records.select(F.explode(F.map_keys(undeclared))).distinct()
    columns = resolve_column_names((name for (name,) in fields.collect()), zone)
    texts = (undeclared[name]["text"].alias(column) for name, column in columns.items())
    wider = zone.with_columns(**dict.fromkeys(columns.values(), STRING))
    return wider, records.select(*zone.schema.names, *texts)


def _replace_files(
    table: Table,
    batches: list,
    names: DataFrame,
    rows: DataFrame,
    sizes: PartitionSizes = None,
) -> None:
    """Add ``rows``, in the place of those that the named files wrote to ``batches`` before."""

    def swap(stored: DataFrame) -> DataFrame:
        others = anti_join(stored, names, ["source_file"])
        return others.unionByName(
            conform_to_schema(rows, table.schema), allowMissingColumns=True
        )

    if batches:
        table.rewrite(swap, batches)
    else:
        table.append(rows, sizes=sizes)
