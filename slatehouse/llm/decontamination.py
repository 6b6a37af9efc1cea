"""Detect benchmark items in documents using a size-partitioned MinHash containment search.

An item of 10 shingles that is fully contained in a document of 20,000 has a Jaccard similarity of
only 0.0005 with it, so no single signature length suits all pairs. As in LSH Ensemble (Zhu et al.,
2016), sets are partitioned by size, and the size bounds of each pair of partitions determine the
signature length required for the containment threshold.

Signatures use one permutation hashing (Li et al., 2012): the leading bits of a hash select its
bin, and each bin keeps its minimum hash. A shorter signature is therefore a subset of every longer
one, so a single item index serves all lengths. A value's ``depth`` is the minimum number of
leading bits at which it is included in its set's signature.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.llm.batches import (
    TextFunction,
    to_list_array,
    segment_sums,
    apply_text_udf,
)
from slatehouse.llm.joins import LookupTable
from slatehouse.llm.words import SHINGLE_WORDS, split_words
from slatehouse.operators.keyed import skew_join
from slatehouse.sources.scratch import materialize_as_parquet

# Size partition p holds sets with 2 ** p to 2 ** (p + 1) - 1 shingles.
_NUM_SIZE_PARTITIONS = 31
_HASH_BITS = 64

_SKETCH_SCHEMA = (
    "size_partition int, signature array<long>, depth array<int>, shingles array<long>"
)
_MIN_SIZES_SCHEMA = "array<struct<item_partition: int, least: int>>"

# Each shingle sets four bits in one Bloom filter word, selected by these shifts of its hash.
_BLOOM_FILTER_SHIFTS = (24, 30, 36, 42)
_MAX_BLOOM_FILTER_WORDS = 1 << 22


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = 0.5,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = 1e-9,
) -> DataFrame:
    """Match each document to the ``benchmark`` items (``item_id``, ``text``) that it contains.

    Returns ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``,
    the exact fraction of the item's distinct shingles that occur anywhere in the document. A pair
    at ``min_containment`` is missed with probability below ``miss_rate``. Matching ignores case and
    punctuation. Texts that are null or have fewer than ``shingle_words`` words never match.
    Duplicate rows count once, null ids are passed through, and other columns are ignored.

    The corpus is scanned once and its text is not shuffled. The benchmark is joined, so it can be
    any size; only a Bloom filter of its shingles (at most 32 MB) is broadcast. Boilerplate shared
    by many items and documents does not produce a cross product of them.
    """
    bits = compute_signature_bits(min_containment, miss_rate)
    sketch_items = partial(
        _compute_sketches, width=shingle_words, bits=bits.max(axis=0)
    )
    item_sketches = _materialize_sketches(benchmark, "item", lambda: sketch_items)
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _Screen.of(item_sketches, "item_shingles")
    )
    sketch_documents = partial(
        _compute_sketches, width=shingle_words, bits=bits.max(axis=1)
    )
    doc_sketches = _materialize_sketches(
        documents, "doc", lambda: partial(sketch_documents, screen=bloom_filter.value)
    )

    pairs = _candidates(doc_sketches, item_sketches, bits, min_containment)
    pairs = skew_join(
        pairs, doc_sketches.select("doc_row", "doc_id", "doc_shingles"), ["doc_row"]
    )
    pairs = skew_join(
        pairs,
        item_sketches.select("item_row", "item_id", "item_shingles"),
        ["item_row"],
    )
    scored_pairs = pairs.select(
        "doc_id",
        "item_id",
        F.size(F.array_intersect("doc_shingles", "item_shingles")).alias(
            "shared_shingles"
        ),
        F.size("item_shingles").alias("item_shingles"),
    ).withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
    return scored_pairs.filter(F.col("containment") >= min_containment).distinct()


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Drop all rows whose ``doc_id`` is reported by ``find_contamination``.

    The remaining rows are unchanged. All rows with a null id are treated as one document.
    """
    matches = find_contamination(documents, benchmark, **search_options)
    contaminated_ids = LookupTable(matches.select("doc_id").distinct(), "doc_id")
    join_condition = documents["doc_id"].eqNullSafe(contaminated_ids.rows["doc_id"])
    return contaminated_ids.applied(
        documents,
        lambda df: df.join(contaminated_ids.rows, join_condition, "left_anti"),
    )


def compute_signature_bits(min_containment: float, miss_rate: float) -> np.ndarray:
    """Return the log2 signature length for each document (row) and item (column) size partition."""
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    bits = np.full((_NUM_SIZE_PARTITIONS, _NUM_SIZE_PARTITIONS), _HASH_BITS, np.int32)
    for doc_partition, item_partition in np.ndindex(bits.shape):
        min_shared = math.ceil(min_containment * 2**item_partition)
        max_union = 2 ** (doc_partition + 1) + 2 ** (item_partition + 1) - min_shared
        # A shared shingle collides if it has the minimum hash of the union's shingles in its bin.
        shingles_per_bin = max_union / 2.0 ** np.arange(_HASH_BITS)
        sufficient_bits = np.flatnonzero(
            (1 + np.expm1(-shingles_per_bin) / shingles_per_bin) ** min_shared
            <= miss_rate
        )
        bits[doc_partition, item_partition] = sufficient_bits.min(initial=_HASH_BITS)
    return bits


@dataclass(frozen=True)
class _Screen:
    """Blocked Bloom filter that prunes most non-matching values before the join, with no false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, items: DataFrame, shingles: str) -> "_Screen":
        num_shingles = items.agg(F.sum(F.size(shingles))).first()[0] or 1
        words = np.zeros(
            min(2 << num_shingles.bit_length(), _MAX_BLOOM_FILTER_WORDS), np.int64
        )
        bit_mask_exprs = (
            f"shiftleft(1L, int(shiftright(value, {n}) & 63))"
            for n in _BLOOM_FILTER_SHIFTS
        )
        populated_words = (
            items.select(F.explode(shingles).alias("value"))
            .groupBy(F.col("value").bitwiseAND(len(words) - 1))
            .agg(F.bit_or(F.expr(" | ".join(bit_mask_exprs))))
            .toArrow()
        )
        words[populated_words[0].to_numpy()] = populated_words[1].to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        values = hashes.view(np.int64)
        words = self.words[values & (len(self.words) - 1)]
        all_bits_set = np.ones(len(values), np.int64)
        for shift in _BLOOM_FILTER_SHIFTS:
            all_bits_set &= words >> (values >> shift & 63)
        return all_bits_set.astype(bool)


def _materialize_sketches(
    texts: DataFrame, prefix: str, start: Callable[[], TextFunction]
) -> DataFrame:
    """Materialize the non-empty sketches of ``texts``, using ``prefix`` for side-specific columns."""
    sketch = F.col("sketch")
    return materialize_as_parquet(
        texts.select(
            f"{prefix}_id",
            apply_text_udf("text", start, _SKETCH_SCHEMA).alias("sketch"),
        )
        .filter(F.size(sketch["signature"]) > 0)
        .select(
            f"{prefix}_id",
            F.monotonically_increasing_id().alias(f"{prefix}_row"),
            sketch["size_partition"].alias(f"{prefix}_partition"),
            sketch["shingles"].alias(f"{prefix}_shingles"),
            F.size(sketch["shingles"]).alias(f"{prefix}_size"),
            "sketch.signature",
            "sketch.depth",
        )
    )


def _candidates(
    suspects: DataFrame, items: DataFrame, bits: np.ndarray, min_containment: float
) -> DataFrame:
    """Return (``doc_row``, ``item_row``) pairs whose signatures collide at the length their sizes require.

    The number of a document's shingles that pass the Bloom filter is an upper bound on its overlap
    with any item. Each document therefore probes only the partitions with items small enough for
    that bound to reach ``min_containment``.
    """
    # Safe to collect: there are at most _NUM_SIZE_PARTITIONS rows.
    min_sizes = (
        items.groupBy("item_partition").agg(F.min("item_size").alias("least")).collect()
    )
    partitions = _json_literal([row.asDict() for row in min_sizes], _MIN_SIZES_SCHEMA)
    eligible_partitions = F.filter(
        partitions, lambda x: F.col("doc_size") / x["least"] >= min_containment
    )
    bits_matrix = _json_literal(bits.tolist(), "array<array<int>>")
    pair_bits = bits_matrix[F.col("doc_partition")][F.col("item_partition")]

    queries = suspects.withColumn(
        "item_partition", F.explode(eligible_partitions["item_partition"])
    )
    probes = _values(queries, "doc").filter(F.col("doc_depth") <= pair_bits)
    can_meet_threshold = F.col("doc_size") / F.col("item_size") >= min_containment
    join_condition = (F.col("item_depth") <= pair_bits) & can_meet_threshold
    item_index = _values(items, "item")
    collisions = skew_join(
        probes, item_index, ["value", "item_partition"], condition=join_condition
    )
    return collisions.select("doc_row", "item_row").distinct()


def _json_literal(value: list, kind: str) -> Column:
    """Pass ``value`` to Spark as a single JSON literal to avoid building one expression per entry."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _values(sketches: DataFrame, prefix: str) -> DataFrame:
    entries = F.inline(F.arrays_zip("signature", "depth")).alias(
        "value", f"{prefix}_depth"
    )
    return sketches.select("*", entries).drop(
        "signature", "depth", f"{prefix}_shingles"
    )


def _compute_sketches(
    texts: list[str], width: int, bits: np.ndarray, screen: _Screen | None = None
):
    """Compute each text's longest required signature and its shingles, filtered by ``screen`` if given."""
    hashes, offsets = split_words(texts).shingles(width)
    xor_with_previous = hashes ^ np.roll(hashes, 1)
    is_min_hash = np.zeros(len(hashes) + 1, bool)
    is_min_hash[offsets] = True
    is_distinct = is_min_hash[:-1] | (xor_with_previous != 0)
    sizes = segment_sums(is_distinct.astype(np.int32), offsets)
    partitions = _bit_lengths(np.maximum(sizes, 1).astype(np.uint64)) - 1

    selected_idx = np.flatnonzero(
        is_distinct & screen.may_hold(hashes) if screen else is_distinct
    )
    text_idx = np.searchsorted(offsets, selected_idx, "right") - 1
    # A hash is the minimum of its bin once the leading bits distinguish it from the next lower hash.
    depths = np.where(
        is_min_hash[selected_idx],
        0,
        _HASH_BITS + 1 - _bit_lengths(xor_with_previous[selected_idx]),
    )
    in_signature = depths <= bits[partitions[text_idx]]
    signature_sizes = np.bincount(text_idx[in_signature], minlength=len(texts))
    return {
        "size_partition": partitions,
        "signature": to_list_array(hashes[selected_idx[in_signature]], signature_sizes),
        "depth": to_list_array(depths[in_signature], signature_sizes),
        "shingles": to_list_array(
            hashes[selected_idx], np.bincount(text_idx, minlength=len(texts))
        ),
    }


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    powers_of_two = np.uint64(1) << np.arange(_HASH_BITS, dtype=np.uint64)
    return np.searchsorted(powers_of_two, values, "right")
