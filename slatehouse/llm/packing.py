"""Tokenize documents and pack them into as few training sequences as possible.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Token ids are stored in binary columns as 4-byte little-endian integers.
"""

from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from slatehouse.llm.batches import TextFunction, lengths_to_offsets, apply_text_udf
from slatehouse.llm.bins import Items, best_fit_decreasing, improve_by_exchanges
from slatehouse.llm.token_ids import TextEncoder
from slatehouse.sources.scratch import materialize_as_parquet
from slatehouse.sources.shipping import ship_library

SEQUENCE_TOKENS = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")

# Sequences below this fill ratio after the first pass are repacked across groups.
_TARGET_FILL_RATIO = 0.98


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Encode documents with a ``tokenizers`` file, append ``end_id`` and split to fit a sequence.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. All pieces of a document except the first have ``capacity`` tokens. A null or empty
    text yields just ``end_id``. Duplicate rows are kept and other columns are ignored. No shuffle
    is needed.
    """
    definition_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    get_tokenizer = partial(_get_piece_tokenizer, end_id=end_id, capacity=capacity)
    pieces = apply_text_udf(
        "text",
        lambda: get_tokenizer(definition_broadcast.value),
        "pieces array<binary>",
        2 << 20,
    )

    def count_tokens(ids: Column | str) -> Column:
        return (F.octet_length(ids) / _TOKEN_ID_DTYPE.itemsize).cast("long")

    piece = F.col("piece")
    start = F.when(
        piece > 0, F.col("first") + (piece.cast("long") - 1) * capacity
    ).otherwise(0)
    return (
        documents.select("doc_id", pieces["pieces"].alias("pieces"))
        .withColumn("first", count_tokens(F.col("pieces")[0]))
        .select("doc_id", "first", F.posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            piece,
            start.alias("start"),
            count_tokens("ids").alias("length"),
            "ids",
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = 4096
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Pieces are hash-partitioned into groups of about ``group_pieces``, each packed by one task.
    Underfilled sequences are then repartitioned to exchange pieces across groups. Length ties are
    broken by input order, and the input is materialized first, so task retries are deterministic.
    All columns pass through, except that the two new ones replace any with the same names. A
    ``length`` that is null or outside 1 to ``capacity`` is an error.
    """
    ship_library(pieces.sparkSession)
    wrapped = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    # Start with each piece in its own sequence.
    initial_placement = {
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0),
    }
    unpacked = materialize_as_parquet(wrapped.withColumns(initial_placement))
    packed = materialize_as_parquet(
        _pack_groups(unpacked, capacity, group_pieces, afresh=True)
    )
    meets_fill_target = F.col("fill") >= _TARGET_FILL_RATIO * capacity
    repacked = _pack_groups(
        packed.filter(~meets_fill_target), capacity, group_pieces, afresh=False
    )
    return (
        packed.filter(meets_fill_target)
        .union(repacked)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into (``sequence_id``, ``ids``, ``doc_ids``, ``offsets``) rows.

    The input must include ``ids``. The offsets let a trainer mask attention across documents.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _pack_groups(
    pieces: DataFrame, capacity: int, group_pieces: int, afresh: bool
) -> DataFrame:
    """Hash sequences into groups and improve each packing, starting from best fit if ``afresh``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sizes = pc.struct_field(group["piece"], "length").to_pylist()
        if not all(size and 0 < size <= capacity for size in sizes):
            raise ValueError(f"every piece must be 1 to {capacity} tokens long")
        if afresh:
            bins = best_fit_decreasing(sizes, capacity)
        else:
            sequence_starts = np.flatnonzero(group["offset"].to_numpy() == 0)
            bins = [
                items.tolist()
                for items in np.split(np.arange(len(sizes)), sequence_starts[1:])
            ]
        # The upper 32 bits of a sequence id encode the group and the pass.
        first_id = (2 * group["group"][0].as_py() + afresh) << 32
        return _build_placement_table(
            group, improve_by_exchanges(bins, sizes, capacity), sizes, first_id
        )

    num_groups = max(-(-pieces.count() // group_pieces), 1)
    placement_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset", "fill")
    ]
    partitioned = pieces.withColumn(
        "group", F.pmod(F.xxhash64("sequence_id"), F.lit(num_groups))
    )
    return partitioned.groupBy("group").applyInArrow(
        pack_group, StructType([pieces.schema["piece"], *placement_fields])
    )


def _build_placement_table(
    group: pa.Table, bins: list[Items], sizes: list[int], first_id: int
) -> pa.Table:
    order = list(chain.from_iterable(bins))
    counts = list(map(len, bins))
    starts = lengths_to_offsets(np.take(sizes, order))
    bin_starts = starts[lengths_to_offsets(counts)]
    return pa.table(
        {
            "piece": group["piece"].take(order),
            "sequence_id": first_id + np.repeat(np.arange(len(bins)), counts),
            "offset": starts[:-1] - np.repeat(bin_starts[:-1], counts),
            "fill": np.repeat(np.diff(bin_starts), counts),
        }
    )


@lru_cache(maxsize=1)
def _get_piece_tokenizer(definition: str, end_id: int, capacity: int) -> TextFunction:
    """Return a tokenizer, cached across tasks so a worker encodes each frequent word only once."""
    encoder = TextEncoder(definition)
    end_token = np.array([end_id], _TOKEN_ID_DTYPE).tobytes()
    piece_bytes = capacity * _TOKEN_ID_DTYPE.itemsize

    def split_into_pieces(encoded: np.ndarray) -> list[bytes]:
        ids = encoded.astype(_TOKEN_ID_DTYPE, copy=False).tobytes() + end_token
        first_piece_bytes = (len(ids) - 1) % piece_bytes + 1
        offsets = range(first_piece_bytes, len(ids), piece_bytes)
        return [
            ids[:first_piece_bytes],
            *(ids[offset : offset + piece_bytes] for offset in offsets),
        ]

    return lambda texts: {"pieces": list(map(split_into_pieces, encoder.encode(texts)))}
