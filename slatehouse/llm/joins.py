"""Join a narrow lookup table to a corpus while shuffling as little corpus text as possible.

A small table is broadcast, so no text is shuffled. For a larger table, only a Bloom filter of its
join keys is broadcast, and only the corpus rows that pass the filter are shuffled. If the table
exceeds the filter's capacity, all rows are shuffled. All three strategies give the same result.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from slatehouse.operators.keyed import skew_join
from slatehouse.sources.scratch import materialize_as_parquet

BROADCAST_BYTES_SETTING = "spark.slatehouse.llm.broadcastBytes"
SCREEN_BYTES_SETTING = "spark.slatehouse.llm.screenBytes"
_DEFAULT_BYTES = {BROADCAST_BYTES_SETTING: 24 << 20, SCREEN_BYTES_SETTING: 32 << 20}

_ROW_BYTES, _VALUE_BYTES = 32, 8

# The split-block Bloom filter is stored as one row per block. A key sets one bit in each 64-bit
# word of its block. The false positive rate is below 0.1% at 32 keys per block, and 32% at 128.
_BLOCK_WORDS, _BLOCK_BYTES = 8, 128
_ROOMY_BLOCK_KEYS, _FULL_BLOCK_KEYS = 32, 128


class LookupTable:
    """A materialized lookup table that is joined to a corpus on the column ``key``.

    ``rows`` holds the data, with a broadcast hint if its measured size is small enough.
    """

    def __init__(self, lookup_df: DataFrame, key: str):
        self.rows, num_shuffle_rows = _stored(lookup_df)
        self._key = self.rows.schema[key]
        max_blocks = _get_byte_limit(lookup_df, SCREEN_BYTES_SETTING) // _BLOCK_BYTES
        self._blocks = min(num_shuffle_rows // _ROOMY_BLOCK_KEYS + 1, max_blocks)
        use_bloom_filter = 0 < num_shuffle_rows <= max_blocks * _FULL_BLOCK_KEYS
        self._screen = self._filled_blocks() if use_bloom_filter else None

    def concerning(self, corpus: DataFrame) -> DataFrame:
        """Prefilter ``corpus`` to a superset of the rows that match the lookup table."""
        return corpus if self._screen is None else self._screened(corpus, "left_semi")

    def joined(self, corpus: DataFrame) -> DataFrame:
        """Inner join ``corpus`` to the lookup table. The join key must have the same type in both."""
        return skew_join(self.concerning(corpus), self.rows, [self._key.name])

    def applied(
        self, corpus: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to ``corpus``. It must preserve the columns and all unmatched rows."""
        transformed = transform(self.concerning(corpus))
        if self._screen is None:
            return transformed
        return transformed.union(self._screened(corpus, "left_anti"))

    def _filled_blocks(self) -> DataFrame:
        block, bit_positions = self._place_of(F.col(self._key.name))
        bit_masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        words = F.array(*map(F.bit_or, bit_masks)).alias("words")
        return F.broadcast(
            materialize_as_parquet(self.rows.groupBy(block.alias("block")).agg(words))
        )

    def _screened(self, corpus: DataFrame, how: str) -> DataFrame:
        # Cast to the lookup key's type, because equal numbers of different types hash differently.
        block, bit_positions = self._place_of(
            corpus[self._key.name].try_cast(self._key.dataType)
        )
        bit_checks = (
            F.getbit(self._screen["words"][i], position) == 1
            for i, position in enumerate(bit_positions)
        )
        return corpus.join(
            self._screen, reduce(and_, bit_checks, self._screen["block"] == block), how
        )

    def _place_of(self, key: Column) -> tuple[Column, list[Column]]:
        """Return a key's Bloom filter block index and its bit position in each word of that block."""
        key_hash = F.xxhash64(key)
        shifted_hashes = (
            F.shiftright(F.xxhash64(key_hash), 6 * i) for i in range(_BLOCK_WORDS)
        )
        return F.pmod(key_hash, self._blocks), [
            shifted.bitwiseAND(63).cast("int") for shifted in shifted_hashes
        ]


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is small enough.

    Larger inputs use a shuffle join, where adaptive query execution splits skewed keys. The rows
    are the same either way.
    """
    return _stored(df)[0]


def _stored(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized join side and the number of rows to shuffle (0 if broadcast, else all)."""
    materialized = materialize_as_parquet(df)
    column_sizes = (
        _estimate_size(F.col(field.name), field.dataType)
        for field in materialized.schema
    )
    num_rows, total_bytes = materialized.agg(
        F.count("*"), F.zeroifnull(F.sum(sum(column_sizes, _ROW_BYTES)))
    ).first()
    can_broadcast = total_bytes <= _get_byte_limit(df, BROADCAST_BYTES_SETTING)
    return (F.broadcast(materialized), 0) if can_broadcast else (materialized, num_rows)


def _get_byte_limit(df: DataFrame, config_key: str) -> int:
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULT_BYTES[config_key])))


def _estimate_size(value: Column, data_type: DataType) -> Column:
    base_size = F.lit(_VALUE_BYTES).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_size(value[field.name], field.dataType) for field in data_type),
            base_size,
        )
    if isinstance(data_type, ArrayType):
        array_size = F.aggregate(
            value,
            base_size,
            lambda acc, x: acc + _estimate_size(x, data_type.elementType),
        )
        return F.coalesce(array_size, base_size)
    if isinstance(data_type, StringType | BinaryType):
        return base_size + F.zeroifnull(F.octet_length(value))
    return base_size
