"""Versioned, partitioned Parquet tables with atomic commits.

Overwriting partitions in place exposes partial loads to readers, and a crash leaves the table in
that state. Instead, each write goes to a new folder and is committed by a small numbered manifest
that lists the folders making up the table::

    <table>/data/write=<id>/batch_date=2023-01-31/event_day=2023-01-31/part-*.parquet
    <table>/versions/7.json

Commits and rollbacks are therefore metadata-only, and a DataFrame keeps reading the snapshot it
was created from.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import asdict, replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from slatehouse.functions.times import in_period, to_sortable_date, utc_now
from slatehouse.operators.layout import PartitionSizes, repartition_for_write
from slatehouse.operators.partitions import (
    row_count_metric,
    sum_by_partition,
    list_partitions,
)
from slatehouse.operators.shape import (
    conform_to_schema,
    empty_dataframe,
    add_missing_columns,
    quoted,
)
from slatehouse.schemas import build_schema
from slatehouse.sources import folder_names
from slatehouse.sources.folders import Folder, OwnedFolder
from slatehouse.sources.versions import (
    EVENT_DAY,
    MicroBatchId,
    Partitions,
    Version,
    partition_of,
)

# Declares that only one job at a time writes to a table. Required on object stores.
SINGLE_WRITER_SETTING = "spark.slatehouse.singleWriter"

# Partition discovery derives these from folder names, so data columns cannot use them.
RESERVED_COLUMNS = ("write", EVENT_DAY)

# Prefix of manifest entries whose data is still read from the source of a shallow clone.
_ORIGIN = "origin"


class WriteConflict(RuntimeError):
    """A concurrent write conflict was detected or could not be ruled out; nothing was committed."""


class Table:
    """A Parquet table with a declared schema, optionally partitioned by one string column.

    With ``time_column``, each partition is subpartitioned by that column's date, so
    ``read_between`` can prune by day independently of the partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        time_column: str | None = None,
        versions_dir: str = "versions",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.time_column = time_column
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/{versions_dir}")
        self._own_writes: list[OwnedFolder] = []

    def with_columns(self, /, **columns: DataType) -> "Table":
        """Return this table with additional columns, which are null in rows written without them.

        The first write commits the schema change: from then on, all readers see the new columns
        and all rewrites preserve them.
        """
        schema = build_schema(self.schema, **columns)
        return Table(self.spark, self.path, schema, self.partition_by, self.time_column)

    def version(self) -> Version:
        return self._version(self._latest_number())

    def stored_schema(self, version: Version | None = None) -> StructType:
        """Return the declared columns followed by any added through schema evolution."""
        stored_types = (version or self.version()).columns
        declared_names = set(self.schema.names)
        added_columns = {
            name: DataType.fromDDL(stored_types[name])
            for name in stored_types
            if name not in declared_names
        }
        return build_schema(self.schema, **added_columns)

    def exists(self) -> bool:
        return self._versions.contains("1.json")

    def partitions(self) -> set[str | None]:
        return self.version().partitions()

    def allows_concurrent_writers(self) -> bool:
        return self._versions.has_exclusive_names()

    def read(
        self, partitions: Partitions = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions without listing or opening any other folder."""
        version = version or self.version()
        folders = version.folders_of(partitions)
        schema = self.stored_schema(version)
        cloned_folders = {folder for folder in folders if folder.startswith(_ORIGIN)}
        dfs = [self._read_adopted(cloned_folders, schema)] if cloned_folders else []
        if managed_folders := folders - cloned_folders:
            dfs.append(self._read_folders(managed_folders, schema))
        return (
            reduce(DataFrame.union, dfs) if dfs else empty_dataframe(self.spark, schema)
        )

    def read_between(
        self, start: datetime | None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows whose ``time_column`` is in ``[start, end)``; None means unbounded.

        Folders for other days are pruned without being listed or opened.
        """
        end_inclusive = datetime.max if end is None else end - timedelta(microseconds=1)
        version = self.version().on_days(
            (start or datetime.min).date(), end_inclusive.date()
        )
        return self.read(version=version).filter(
            in_period(F.col(self.time_column), start, end)
        )

    def adopt(self, source: "str | Table") -> None:
        """Create this table as a shallow clone of a Parquet export or another table.

        Partitions are copy-on-write: each is read from ``source`` until it is first rewritten.
        ``source`` is never written to, and a source export must not change afterwards.
        """
        is_table = isinstance(source, Table)
        source_metadata = {"table": source.path} if is_table else {"export": source}
        if self.exists() or not self._data.create_text(
            f"_{_ORIGIN}.json", json.dumps(source_metadata)
        ):
            raise FileExistsError(f"{self.path} exists already")
        base_version, folders = Version(), {_ORIGIN}
        if is_table:
            base_version = source.version()
            folders = {f"{_ORIGIN}:{folder}" for folder in base_version.folders}
        elif column := self.partition_by:
            values = list_partitions(
                self.spark.read.schema(self.schema).parquet(source), column
            )
            folders = {
                f"{_ORIGIN}/{column}={folder_names.encode(value)}" for value in values
            }
        self._commit(base_version.only([]), None, folders)

    def sizes_of(self, df: DataFrame) -> PartitionSizes:
        """Count rows per partition, for use as ``sizes`` to speed up writing ``df``.

        The extra scan is only worthwhile if ``df`` is cheap to read.
        """
        if not (column := self.partition_by):
            return None
        return dict(
            sum_by_partition(column, row_count_metric(df, column, "rows")).values()
        )

    def append(
        self,
        df: DataFrame,
        increment: MicroBatchId | None = None,
        sizes: PartitionSizes = None,
    ) -> None:
        """Append ``df``, matching columns by name, without reading or rewriting existing rows."""
        base_version = self.version()
        if not base_version.includes(increment):
            self.write(
                df, base_version, read=(), replaced=(), increment=increment, sizes=sizes
            )

    def extend(
        self,
        build_new_rows: Callable[[DataFrame], DataFrame],
        partitions: Partitions = None,
        increment: MicroBatchId | None = None,
    ) -> None:
        """Append rows that depend on existing data, e.g. to insert only new keys.

        ``build_new_rows`` receives the existing rows of ``partitions``, which are left unchanged.
        """
        base_version = self.version()
        if not base_version.includes(increment):
            df = build_new_rows(self.read(partitions, base_version))
            self.write(
                df, base_version, read=partitions, replaced=(), increment=increment
            )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Partitions = None,
        increment: MicroBatchId | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Overwrite the given partitions with the result of applying ``transform`` to their rows.

        Output rows that belong to other partitions are appended to those partitions.
        """
        base_version = self.version()
        if not base_version.includes(increment):
            df = transform(self.read(partitions, base_version))
            self.write(
                df,
                base_version,
                read=partitions,
                replaced=partitions,
                increment=increment,
                arranged=arranged,
            )

    def write(
        self,
        df: DataFrame,
        base_version: Version,
        *,
        read: Partitions,
        replaced: Partitions,
        increment: MicroBatchId | None = None,
        sizes: PartitionSizes = None,
        arranged: bool = False,
    ) -> None:
        """Add ``df`` and remove the existing rows of the ``replaced`` partitions in one commit.

        ``read`` lists the partitions of ``base_version`` that the write depends on, and must include
        ``replaced``. Raises ``WriteConflict`` if another writer has since changed any of them.
        Set ``arranged`` to skip the shuffle when ``df`` is already clustered by partition.
        """
        retained_folders = base_version.folders_of(read) - base_version.folders_of(
            replaced
        )
        self._commit(
            base_version,
            read,
            retained_folders | self._write_folders(df, base_version, sizes, arranged),
            increment,
        )

    def overwrite(
        self, df: DataFrame, sizes: PartitionSizes = None, *, arranged: bool = False
    ) -> None:
        """Overwrite the entire table with ``df``."""
        self.write(
            df, self.version(), read=None, replaced=None, sizes=sizes, arranged=arranged
        )

    def replace_partitions(
        self, df: DataFrame, sizes: PartitionSizes = None
    ) -> set[str | None]:
        """Overwrite only the partitions present in ``df`` (dynamic overwrite) and return them."""
        base_version = self.version()
        new_folders = self._write_folders(df, base_version, sizes)
        partitions = set(map(partition_of, new_folders))
        self._commit(base_version, partitions, new_folders)
        return partitions

    def join_folders(self, base_version: Version, folders: set[str]) -> None:
        """Compact ``folders`` into as few files as their size allows."""
        partitions = set(map(partition_of, folders))
        df = self.read(version=base_version.only(folders))
        new_folders = self._write_folders(
            df if self.partition_by else df.hint("rebalance"), base_version
        )
        self._commit(
            base_version,
            partitions,
            base_version.folders_of(partitions) - folders | new_folders,
        )

    def give_own_files(self, partitions: Partitions) -> None:
        """Materialize any of the given partitions that are still read from a cloned export.

        Exports do not support partition pruning, so this pays off for frequently read partitions.
        Open branches see it as a compaction. No data changes, so ``revert`` skips this commit, and
        if another writer commits first, the partitions simply remain in the export.
        """
        base_version = self.version()
        if export_folders := {
            folder
            for folder in base_version.folders_of(partitions)
            if folder.startswith(f"{_ORIGIN}/")
        }:
            new_folders = self._write_folders(
                self.read(version=base_version.only(export_folders)), base_version
            )
            new_version = base_version.only(
                set(base_version.folders) - export_folders | new_folders
            )
            self._add_version(replace(new_version, number=base_version.number + 1))

    def drop_partitions(self, partitions: Partitions) -> None:
        self._commit(self.version(), partitions, set())

    def revert(self) -> None:
        """Roll back the latest change by restoring the prior manifest; repeat to go further."""
        latest = self.version()
        if not self._add_version(
            replace(self._version(latest.previous), number=latest.number + 1)
        ):
            raise WriteConflict(
                f"{self.path} changed while its latest change was being undone"
            )

    def make_final(self) -> None:
        """Prevent ``revert`` from rolling back any change committed so far."""
        latest = self.version()
        next_number = latest.number + 1
        if not self._add_version(
            replace(latest, number=next_number, previous=next_number)
        ):
            raise WriteConflict(f"{self.path} changed while it was being made final")

    def folders_within_reach(self, undo_steps: int) -> set[str]:
        """Return the current folders plus those that up to ``undo_steps`` reverts would restore."""
        versions = [self.version()]
        for _ in range(undo_steps):
            versions.append(self._version(versions[-1].previous))
        return {folder for version in versions for folder in version.folders}

    def folder_sizes(self, version: Version) -> dict[str, tuple[int, int]]:
        """Return (file count, bytes) per folder. A cloned folder counts as one zero-byte file."""
        return {
            folder: (1, 0) if folder.startswith(_ORIGIN) else self._data.size_of(folder)
            for folder in version.folders
        }

    def stored_folders(self) -> dict[str, str]:
        """Return the full path of every data folder in storage, keyed by its manifest name."""
        return {
            folder: f"{self._data.path}/{folder}"
            for folder in self._folders_below("write=*")
        }

    def free_own_folders(self, keep: Collection[str]) -> None:
        """Delete the folders written by this instance, except those in ``keep``."""
        for write_folder in self._own_writes:
            folders = self._folders_below(write_folder.name)
            if folders.isdisjoint(keep):
                write_folder.remove()
            else:
                for folder in folders.difference(keep):
                    write_folder.remove(folder.partition("/")[2])

    def _folders_below(self, write_pattern: str) -> set[str]:
        partition_columns = [self.partition_by, self.time_column and EVENT_DAY]
        return set(
            self._data.matching(
                "/".join(
                    [
                        write_pattern,
                        *(f"{column}=*" for column in partition_columns if column),
                    ]
                )
            )
        )

    def _read_folders(self, folders: set[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        df = reader.parquet(
            *(f"{self._data.path}/{folder}" for folder in sorted(folders))
        )
        if self.partition_by:
            df = df.withColumn(
                self.partition_by,
                folder_names.decode_partition_value(self.partition_by),
            )
        return df.selectExpr(*map(quoted, schema.names))

    def _read_adopted(self, folders: set[str], schema: StructType) -> DataFrame:
        source_metadata = json.loads(self._data.read_text(f"_{_ORIGIN}.json"))
        if "table" in source_metadata:
            source_version = Version().only(
                [folder.partition(":")[2] for folder in folders]
            )
            return Table(
                self.spark, source_metadata["table"], schema, self.partition_by
            ).read(version=source_version)
        df = self.spark.read.schema(schema).parquet(source_metadata["export"])
        df = df.selectExpr(*map(quoted, schema.names))
        if self.partition_by is None:
            return df
        partition_column = F.col(self.partition_by)
        partitions = set(map(partition_of, folders))
        is_selected = partition_column.isin(partitions - {None})
        return df.filter(
            is_selected | partition_column.isNull()
            if None in partitions
            else is_selected
        )

    def _write_folders(
        self,
        df: DataFrame,
        base_version: Version,
        sizes: PartitionSizes = None,
        arranged: bool = False,
    ) -> set[str]:
        """Stage ``df`` in new folders, invisible to readers until committed, and return them."""
        write_folder = OwnedFolder(self._data, prefix="write=w")
        self._own_writes.append(write_folder)
        schema = self.stored_schema(base_version)
        df = conform_to_schema(
            add_missing_columns(df, schema[len(self.schema) :]), schema
        )
        partition_columns = {}
        if column := self.partition_by:
            df = df if arranged else repartition_for_write(df, column, sizes)
            partition_columns[column] = folder_names.encode_partition_value(column)
        if self.time_column:
            partition_columns[EVENT_DAY] = to_sortable_date(F.col(self.time_column))
        df.withColumns(partition_columns).write.partitionBy(*partition_columns).parquet(
            write_folder.path
        )
        return self._folders_below(write_folder.name)

    def _commit(
        self,
        base_version: Version,
        partitions: Partitions,
        folders: set[str],
        increment: MicroBatchId | None = None,
    ) -> None:
        """Replace ``partitions`` with ``folders`` if they are unchanged since ``base_version``."""
        write_schema = self.stored_schema(base_version)
        while True:
            latest = self.version()
            current_folders = latest.folders_of(partitions)
            if current_folders != base_version.folders_of(partitions):
                # Idempotent retry: an interrupted attempt has already committed this same change.
                if current_folders == folders:
                    return
                raise WriteConflict(
                    f"{self.path} changed in partitions that this write relies on"
                )
            manifest_folders = sorted(set(latest.folders) - current_folders | folders)
            increments = latest.increments | dict([increment] if increment else [])
            columns = latest.columns | {
                field.name: field.dataType.simpleString() for field in write_schema
            }
            new_version = Version(
                latest.number + 1, latest.number, manifest_folders, columns, increments
            )
            if self._add_version(new_version):
                return

    def _version(self, number: int) -> Version:
        if number == 0:
            return Version()
        return Version(**json.loads(self._versions.read_text(f"{number}.json")))

    def _add_version(self, version: Version) -> bool:
        is_single_writer = self.spark.conf.get(SINGLE_WRITER_SETTING, "false") == "true"
        if not (is_single_writer or self.allows_concurrent_writers()):
            raise WriteConflict(
                f"the file system of {self.path} can't tell which of two writers came first; "
                f"set {SINGLE_WRITER_SETTING}=true if only one job at a time writes there"
            )
        timestamped_version = replace(
            version, made_at=utc_now().isoformat(" ", "seconds")
        )
        return self._versions.create_text(
            f"{version.number}.json", json.dumps(asdict(timestamped_version))
        )

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Numbers are contiguous, so no listing is needed."""
        latest_number, step = 0, 1
        while step:
            if self._versions.contains(f"{latest_number + step}.json"):
                latest_number = latest_number + step
                step = step * 2
            else:
                step //= 2
        return latest_number
