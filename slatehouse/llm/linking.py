"""Cluster similar documents from their LSH band keys, without enumerating each bucket's pairs.

1. Exact duplicates, identified by digest, are collapsed into the document with the smallest id.
2. Each bucket gets a leader: the member with the most bucket collisions. Buckets with the same
   leader merge into a candidate group (the ``circle`` column), so every candidate pair lies within
   a group, and a cluster of near duplicates yields a few groups rather than one bucket per band.
3. Groups are split into blocks of bounded size. A task computes a block's exact similarities and
   emits one edge per document, to the root of its component in the block. The leader is replicated
   to every block, which resolves a cluster of any size in linear time.
4. In a multi-block group, members not connected to the leader may still match a document in
   another block. Only these are compared with the other members, again in bounded blocks, so no
   edge is missed.
5. The clusters are the connected components of the resulting graph.
"""

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.llm.batches import apply_text_udf
from slatehouse.llm.joins import LookupTable, prepare_join_side
from slatehouse.operators.graph import connected_components
from slatehouse.operators.keyed import skew_join
from slatehouse.sources.scratch import materialize_as_parquet

DOCUMENTS_PER_BLOCK = 256

# When sizing blocks, a long text counts as one document per this many bytes.
_BYTES_PER_DOCUMENT = 8192


class SimilarityMeasure(Protocol):
    """Defines when two texts are similar and how to find candidate matches."""

    slice_length: int

    def keys(self, texts: list[str]) -> dict:
        """Return each text's ``digest`` (equal for duplicates) and ``bands`` (its bucket keys)."""

    def roots(self, texts: list[str]) -> np.ndarray:
        """Return, for each text, the index of the first text in its connected component."""

    def may_link(self, documents: DataFrame) -> DataFrame:
        """Return (``circle``, ``doc_id``) for a superset of the documents with an in-group match."""


def cluster_by_similarity(
    documents: DataFrame,
    measure: SimilarityMeasure,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return (``doc_id``, ``class_id``) per distinct id; ``class_id`` is the cluster's smallest id.

    Rows with a null id can't be linked and are dropped. Rows that share an id are treated as one
    document, which matches anything that one of its texts matches.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    key_schema = "digest binary, bands array<long>"
    keys = apply_text_udf(
        "text", lambda: measure.keys, key_schema, measure.slice_length
    )
    block_fraction = (
        F.greatest(F.lit(1.0), F.octet_length("text") / _BYTES_PER_DOCUMENT)
        / block_documents
    )
    keyed = documents.select("doc_id", block_fraction.alias("room"), keys.alias("keys"))
    keyed = materialize_as_parquet(keyed.select("doc_id", "room", "keys.*"))

    canonical_ids = keyed.groupBy("digest").agg(
        F.min("doc_id").alias("root"), F.count("*").alias("rows")
    )
    canonical_ids = canonical_ids.filter(F.col("rows") > 1).drop("rows")
    duplicates = skew_join(keyed.select("digest", "doc_id"), canonical_ids, ["digest"])
    duplicates = prepare_join_side(
        duplicates.filter(F.col("doc_id") != F.col("root")).distinct()
    )
    deduplicated = skew_join(keyed, duplicates, ["digest", "doc_id"], "left_anti")

    members = _build_candidate_groups(deduplicated)
    block_edges = materialize_as_parquet(
        _link_within_blocks(documents, _assign_leader_blocks(members), measure)
    )
    edges = duplicates.select("doc_id", "root").union(
        block_edges.select("doc_id", "root")
    )
    multi_block_members = members.filter(F.col("blocks") > 1)
    if not multi_block_members.isEmpty():
        assignments = _assign_unmatched_blocks(
            documents, multi_block_members, block_edges, measure
        )
        edges = edges.union(
            _link_within_blocks(documents, assignments, measure).drop("circle")
        )

    components = connected_components(
        materialize_as_parquet(edges.toDF("source", "target"))
    )
    singletons = keyed.select("doc_id", F.col("doc_id").alias("class_id"))
    return (
        singletons.union(components)
        .groupBy("doc_id")
        .agg(F.min("class_id").alias("class_id"))
    )


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the first node of each node's component, given a symmetric boolean matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _build_candidate_groups(deduplicated: DataFrame) -> DataFrame:
    """Return (``circle``, ``doc_id``, ``room``, ``blocks``); ``circle`` is the leader's id."""
    entries = deduplicated.select("doc_id", "room", F.explode("bands").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    entries = materialize_as_parquet(
        skew_join(entries, prepare_join_side(shared_buckets), ["bucket"])
    )
    collision_counts = entries.groupBy("doc_id").agg(
        F.sum(F.col("count") - 1).alias("reach")
    )
    # Invert the id's bits so that ties go to the smallest id.
    leader = F.max_by("doc_id", F.struct("reach", F.bitwise_not("doc_id"))).alias(
        "circle"
    )
    leaders = (
        skew_join(entries, collision_counts, ["doc_id"]).groupBy("bucket").agg(leader)
    )
    members = skew_join(entries, leaders, ["bucket"]).groupBy("circle", "doc_id")
    members = materialize_as_parquet(members.agg(F.max("room").alias("room")))
    block_counts = members.groupBy("circle").agg(
        _num_blocks(F.col("room")).alias("blocks")
    )
    multi_block_groups = prepare_join_side(block_counts.filter(F.col("blocks") > 1))
    return skew_join(members, multi_block_groups, ["circle"], "left").fillna(
        1, "blocks"
    )


def _assign_leader_blocks(members: DataFrame) -> DataFrame:
    block_ids = F.when(F.col("doc_id") == F.col("circle"), _all_block_ids("blocks"))
    block_ids = block_ids.otherwise(F.array(_hash_to_block("blocks")))
    return members.select("circle", "doc_id", F.explode(block_ids).alias("block"))


def _assign_unmatched_blocks(
    documents: DataFrame,
    members: DataFrame,
    edges: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Assign blocks that pair each member not linked to its leader with the rest of its group."""
    texts = LookupTable(members.select("circle", "doc_id"), "doc_id").joined(documents)
    members = skew_join(
        members, measure.may_link(texts), ["circle", "doc_id"], "left_semi"
    )
    leader_edges = edges.filter(F.col("root") == F.col("circle")).distinct()
    is_unmatched = F.col("root").isNull() & (F.col("doc_id") != F.col("circle"))
    members = members.join(leader_edges, ["circle", "doc_id"], "left")
    members = materialize_as_parquet(
        members.select("circle", "doc_id", "room", is_unmatched.alias("is_stray"))
    )
    block_counts = members.groupBy("circle").agg(
        _num_blocks(F.when(F.col("is_stray"), F.col("room"))).alias("strays"),
        _num_blocks(F.when(~F.col("is_stray"), F.col("room"))).alias("settled"),
    )
    block_counts = block_counts.filter(F.col("strays") > 0).withColumn(
        "all", F.col("strays") + F.col("settled")
    )
    # Blocks of unmatched members are numbered first. Two matched blocks need not be compared.
    own_block = F.when(F.col("is_stray"), _hash_to_block("strays"))
    own_block = own_block.otherwise(F.col("strays") + _hash_to_block("settled"))
    other_blocks = F.when(F.col("is_stray"), _all_block_ids("all")).otherwise(
        _all_block_ids("strays")
    )
    block_pair_id = F.least(own_block, "other") * F.col("all") + F.greatest(
        own_block, "other"
    )
    replicated = skew_join(members, block_counts, ["circle"]).withColumn(
        "other", F.explode(other_blocks)
    )
    return replicated.select("circle", "doc_id", block_pair_id.alias("block"))


def _link_within_blocks(
    documents: DataFrame, assignments: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Return (``circle``, ``doc_id``, ``root``) edges from documents to their per-block roots."""

    def link_block(block: pa.Table) -> pa.Table:
        doc_ids = block["doc_id"].to_numpy()
        leader_ids = block["circle"].to_numpy()
        # Sort the leader first so that it becomes the root of its component.
        order = np.lexsort((doc_ids, doc_ids != leader_ids))
        doc_ids = doc_ids[order]
        texts = block["text"].fill_null("").take(order).to_pylist()
        roots = doc_ids[measure.roots(texts)]
        return pa.table(
            {"circle": leader_ids, "doc_id": doc_ids, "root": roots}
        ).filter(doc_ids != roots)

    blocks = (
        LookupTable(assignments, "doc_id").joined(documents).groupBy("circle", "block")
    )
    return blocks.applyInArrow(link_block, "circle long, doc_id long, root long")


def _num_blocks(block_fraction: Column) -> Column:
    return F.least(F.ceil(F.sum(block_fraction)), F.count(block_fraction))


def _hash_to_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(num_blocks_col))


def _all_block_ids(num_blocks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_blocks_col) - 1)
