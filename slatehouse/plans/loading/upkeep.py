"""Bootstrap the star schema and run maintenance on the published fact table."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.functions.text import plain_spelling
from slatehouse.operators.keyed import latest_per_key, skew_join
from slatehouse.operators.partitions import list_partitions
from slatehouse.operators.shape import empty_dataframe, update_where
from slatehouse.plans.dimensions import OBJECT, PRODUCT, VERB, Dimension
from slatehouse.plans.loading.keys import as_stored
from slatehouse.schemas import DIMENSION_TABLES, EVENT_KEY
from slatehouse.sources.branch import Branch, open_branches
from slatehouse.sources.table import Table
from slatehouse.sources.versions import Partitions, event_day_of, partition_of
from slatehouse.sources.warehouse import Warehouse

SMALL_FILE_BYTES = 8 << 20


def bootstrap(warehouse: Warehouse, seed_data: Mapping[str, DataFrame]) -> None:
    """Create the star schema from ``seed_data``. Tables without seed data are created empty.

    Rerunning overwrites the dimensions but leaves an existing fact table unchanged.
    """
    missing_fact_tables = () if warehouse.fact.exists() else ("fact_events",)
    for name in DIMENSION_TABLES + missing_fact_tables:
        table = warehouse.table(name)
        df = seed_data.get(name, empty_dataframe(table.spark, table.schema))
        table.overwrite(df, table.sizes_of(df))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count and null count, computed in a single pass."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def compact(
    table: Table, partitions: Partitions = None, small_bytes: int = SMALL_FILE_BYTES
) -> list[str | None]:
    """Compact small files in the given partitions and return the partitions that were compacted.

    A partition is compacted only if that reduces its file count. Folders whose average file size
    is at least ``small_bytes`` are skipped, so one late append does not rewrite a large partition.
    """
    version = table.version()
    folder_sizes = table.folder_sizes(version.only(version.folders_of(partitions)))
    small_folders = defaultdict(set)
    for folder, (file_count, total_bytes) in folder_sizes.items():
        if total_bytes < file_count * small_bytes:
            small_folders[partition_of(folder)].add(folder)

    def is_fragmented(folders: set[str]) -> bool:
        min_file_count = max(len(set(map(event_day_of, folders)) - {None}), 1)
        return sum(folder_sizes[folder][0] for folder in folders) > min_file_count

    if fragmented := [
        partition
        for partition, folders in small_folders.items()
        if is_fragmented(folders)
    ]:
        table.join_folders(
            version,
            set().union(*(small_folders[partition] for partition in fragmented)),
        )
    return fragmented


def compact_all(warehouse: Warehouse) -> None:
    """Compact the standard tables, most of which gain a folder on every load."""
    for table in warehouse.standard_tables().values():
        compact(table)


def find_unreferenced_paths(table: Table, rollback_steps: int) -> list[str]:
    """Return paths not needed by the table, an open branch or up to ``rollback_steps`` rollbacks.

    Deleting them is left to the operator. In-progress writes are not referenced anywhere yet, so
    call this only while no job is writing to the table.
    """
    referenced = table.folders_within_reach(rollback_steps)
    for name in open_branches(table):
        branch = Branch(table, name)
        referenced |= {*branch.version().folders, *branch.base.version().folders}
    return sorted(
        path
        for folder, path in table.stored_folders().items()
        if folder not in referenced
    )


def remove_repeats(warehouse: Warehouse) -> None:
    """Deduplicate the fact table, rewriting only the partitions that contain duplicate keys."""
    key_counts = warehouse.fact.read().dropna(subset="id").groupBy(*EVENT_KEY).count()
    if days := list_partitions(key_counts.filter(F.col("count") > 1), "batch_date"):
        warehouse.fact.rewrite(without_repeats, days)


def repair_spelling(warehouse: Warehouse) -> None:
    """Apply ``normalize_dimension_values``, rewriting only the affected fact partitions."""
    dimension_dfs = [
        warehouse.table(name).read()
        for name in ("dim_verb", "dim_object", "dim_product")
    ]

    def normalize(events: DataFrame) -> DataFrame:
        return normalize_dimension_values(events, *dimension_dfs)

    if days := list_partitions(
        normalize(warehouse.fact.read()).filter("repaired"), "batch_date"
    ):
        warehouse.fact.rewrite(
            lambda events: as_stored(warehouse, normalize(events)), days
        )


def without_repeats(events: DataFrame) -> DataFrame:
    """Deduplicate events by merge key, keeping the most recently loaded row.

    Rows with a null id can't be matched, so they are all kept.
    """
    order_by = ("elt_created_at", "time_stamp", "user_id", "verb", "object", "product")
    has_id = F.col("id").isNotNull()
    deduplicated = latest_per_key(events.filter(has_id), EVENT_KEY, *order_by)
    return deduplicated.unionByName(events.filter(~has_id))


def normalize_dimension_values(
    events: DataFrame, verbs: DataFrame, objects: DataFrame, products: DataFrame
) -> DataFrame:
    """Normalize values that differ from a dimension member only by case or surrounding whitespace.

    Changed rows are flagged in the ``repaired`` column.
    """
    events = events.withColumn("repaired", F.lit(False))
    for dimension, members in ((VERB, verbs), (OBJECT, objects), (PRODUCT, products)):
        events = _normalize_dimension_column(events, dimension, members)
    return events


def _normalize_dimension_column(
    events: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    column = dimension.event_column
    known_values = (
        dimension.names(members).toDF("_plain").withColumn("_is_known", F.lit(True))
    )
    normalized_value = F.when(dimension.matches == 0, plain_spelling(F.col(column)))
    candidates = dimension.look_up(events, members).withColumn(
        "_plain", normalized_value
    )
    updates = {column: F.col("_plain"), "repaired": F.lit(True)}
    joined = skew_join(candidates, known_values, ["_plain"], "left")
    return update_where(joined, F.col("_is_known"), updates).select(*events.columns)
