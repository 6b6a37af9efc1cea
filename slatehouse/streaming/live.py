"""Incrementally maintained tables whose update cost scales with the micro-batch, not the history."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from slatehouse.operators.keyed import skew_join
from slatehouse.operators.partitions import list_partitions
from slatehouse.operators.shape import conform_to_schema
from slatehouse.sources.scratch import temporary_table
from slatehouse.sources.table import Table
from slatehouse.sources.versions import MicroBatchId, Partitions


class ChangelogTable:
    """A table of distinct rows, stored as an append-only changelog.

    A micro-batch appends new rows with ``sign`` 1 and retracts the rows they replace with -1.
    Matching pairs cancel out on read, and ``fold`` removes them permanently.
    """

    def __init__(self, table: Table):
        self.schema = table.schema
        self.entries = table.with_columns(sign=IntegerType())

    def read(self, partitions: Partitions = None) -> DataFrame:
        return self._net(self.entries.read(partitions)).drop("sign")

    def update(
        self,
        affected_keys: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        partitions: Partitions,
        micro_batch_id: MicroBatchId,
    ) -> None:
        """Replace the rows matching ``affected_keys`` with the result of ``update_fn`` on them.

        The update is applied once per micro-batch, and all matching rows must be in ``partitions``.
        The keys are materialized first so that Spark knows their size and can broadcast them, which
        avoids shuffling unaffected rows. Unaffected rows are never rewritten.
        """
        base_version = self.entries.version()
        if base_version.includes(micro_batch_id):
            return
        changelog_df = self.entries.read(partitions, base_version)
        if not base_version.folders_of(partitions):
            initial_df = self._signed(update_fn(changelog_df.drop("sign")), 1)
            self.entries.write(
                initial_df,
                base_version,
                read=partitions,
                replaced=(),
                increment=micro_batch_id,
            )
            return
        with temporary_table(affected_keys.distinct()) as keys_df:
            matched_df = self._net(
                skew_join(changelog_df, keys_df, keys_df.columns, "left_semi")
            )
            with temporary_table(matched_df.drop("sign")) as existing_df:
                changes_df = self._net(
                    self._signed(update_fn(existing_df), 1).union(
                        self._signed(existing_df, -1)
                    )
                )
                self.entries.write(
                    changes_df,
                    base_version,
                    read=partitions,
                    replaced=(),
                    increment=micro_batch_id,
                )

    def fold(self) -> None:
        """Compact the partitions that contain retractions, dropping the pairs that cancel out."""
        retractions_df = self.entries.read().filter(F.col("sign") < 0)
        if partitions := list_partitions(
            retractions_df, self.entries.partition_by or F.lit(None)
        ):
            self.entries.rewrite(self._net, partitions)

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        return conform_to_schema(df, self.schema).withColumn("sign", F.lit(sign))

    def _net(self, changelog_df: DataFrame) -> DataFrame:
        net_df = changelog_df.groupBy(*self.schema.names).agg(
            F.sum("sign").alias("sign")
        )
        return net_df.filter(F.col("sign") != 0)
