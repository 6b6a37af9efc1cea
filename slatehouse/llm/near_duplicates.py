"""Detect near-duplicate documents with weighted word shingles, DartMinHash and LSH banding.

A shingle's weight is its number of occurrences. Texts are compared by weighted Jaccard similarity:
the sum of the element-wise minimum weights divided by the sum of the element-wise maximum weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.llm.batches import to_list_array, repeat_indices, apply_text_udf
from slatehouse.llm.darts import compute_dart_signatures
from slatehouse.llm.joins import LookupTable
from slatehouse.llm.linking import (
    DOCUMENTS_PER_BLOCK,
    find_component_roots,
    cluster_by_similarity,
)
from slatehouse.llm.unshared import count_unshared_hashes
from slatehouse.llm.words import SHINGLE_WORDS, Words, mix_hash, split_words
from slatehouse.operators.keyed import skew_join
from slatehouse.sources.scratch import materialize_as_parquet

_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class ShingleSimilarity:
    """Match texts whose weighted Jaccard similarity is at least ``threshold``.

    Texts are candidates if their signatures agree on all ``band_rows`` rows of any of ``bands``
    bands. The defaults miss one in 300,000 pairs at 0.8, and fewer than one in 10 ** 8 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    band_rows: int = 5
    slice_length: int = 1 << 17

    def keys(self, texts: list[str]) -> dict:
        words = split_words(texts)
        shingles, weights, text_indices = self._weighted_shingles(words)
        signature_length = self.bands * self.band_rows
        signatures = compute_dart_signatures(
            shingles, weights, text_indices, len(texts), signature_length
        )
        # Each dart belongs to one signature position, so band keys need no per-band salt.
        band_keys = (
            mix_hash(signatures)
            .reshape(len(texts), self.bands, self.band_rows)
            .sum(axis=2)
        )
        has_shingles = np.bincount(text_indices, minlength=len(texts)) > 0
        return {
            "digest": list(_iter_digests(texts, words)),
            "bands": to_list_array(
                band_keys[has_shingles].ravel(), has_shingles * self.bands
            ),
        }

    def roots(self, texts: list[str]) -> np.ndarray:
        unit_hashes, text_indices = self._units(texts)
        sizes = np.bincount(text_indices, minlength=len(texts))
        intersection = _intersection_counts(unit_hashes, text_indices, len(texts))
        union = sizes[:, None] + sizes - intersection
        return find_component_roots(
            intersection / np.maximum(union, 1) >= self.threshold
        )

    def may_link(self, documents: DataFrame) -> DataFrame:
        """Filter out documents with too much weight that is unique within their candidate group.

        This prunes any number of pages that only share a template, without pairwise comparisons.
        """
        unit_hashes = apply_text_udf(
            "text", lambda: self._unit_lists, "units array<long>"
        )["units"]
        hash_sets = documents.select("circle", "doc_id", unit_hashes.alias("hashes"))
        set_columns = {
            "set_no": F.monotonically_increasing_id(),
            "size": F.size("hashes"),
        }
        hash_sets = materialize_as_parquet(hash_sets.withColumns(set_columns))
        min_sizes = hash_sets.groupBy("circle").agg(F.min("size").alias("smallest"))
        set_stats = skew_join(
            hash_sets.join(count_unshared_hashes(hash_sets), "set_no", "left"),
            min_sizes,
            ["circle"],
        )
        # Upper bound: the best match has all the shared weight and the smallest possible size.
        max_intersection = F.col("size") - F.zeroifnull("unshared")
        min_union = F.col("size") + F.greatest(
            F.col("smallest") - max_intersection, F.lit(0)
        )
        return set_stats.filter(
            F.try_divide(max_intersection, min_union) >= self.threshold
        ).select("circle", "doc_id")

    def _weighted_shingles(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingles, their counts in that text, and the text's index."""
        shingles, offsets = words.shingles(self.shingle_words)
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        text_indices = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(run_starts, offsets))
        )
        return shingles[run_starts[:-1]], np.diff(run_starts), text_indices

    def _units(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Expand weighted sets into unweighted ones, with one hash per unit of shingle weight."""
        shingles, weights, text_indices = self._weighted_shingles(split_words(texts))
        shingle_indices, occurrence_indices = repeat_indices(weights)
        return (
            mix_hash(shingles[shingle_indices], occurrence_indices),
            text_indices[shingle_indices],
        )

    def _unit_lists(self, texts: list[str]) -> dict:
        unit_hashes, text_indices = self._units(texts)
        return {
            "units": to_list_array(
                unit_hashes, np.bincount(text_indices, minlength=len(texts))
            )
        }


def cluster_near_duplicates(
    documents: DataFrame,
    measure: ShingleSimilarity = ShingleSimilarity(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return (``doc_id``, ``class_id``), where ``class_id`` is the smallest id in the cluster.

    Clusters are transitive, and every match is verified on the full texts, ignoring case and
    punctuation. A text too short for a shingle only matches texts with the same words, and one
    without words only matches identical texts; null counts as empty. The result has one row per
    distinct non-null id. Other columns are ignored.
    """
    return cluster_by_similarity(documents, measure, block_documents)


def drop_near_duplicates(
    documents: DataFrame, measure: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep each cluster's row with the smallest id, unchanged, and all rows with a null id.

    If several rows share the smallest id, keep the one whose JSON representation sorts first.
    """
    clusters = cluster_near_duplicates(documents, measure)
    rows_per_id = documents.select("doc_id").groupBy("doc_id").count()
    is_canonical = F.col("doc_id") == F.col("class_id")
    duplicates = clusters.join(rows_per_id, "doc_id").filter(
        ~is_canonical | (F.col("count") > 1)
    )
    duplicates = LookupTable(duplicates.select("doc_id", "class_id"), "doc_id")
    same_id = documents["doc_id"] == duplicates.rows["doc_id"]
    deduplicated = duplicates.applied(
        documents, lambda df: df.join(duplicates.rows, same_id, "left_anti")
    )
    if duplicates.rows.filter(is_canonical).isEmpty():
        return deduplicated
    tied_rows = duplicates.concerning(documents)
    tied_rows = tied_rows.join(
        duplicates.rows.filter(is_canonical), same_id, "left_semi"
    )
    grouped = tied_rows.select(F.struct("*").alias("row")).groupBy("row.doc_id")
    return deduplicated.union(
        grouped.agg(F.min_by("row", F.to_json("row")).alias("row")).select("row.*")
    )


def _iter_digests(texts: list[str], words: Words) -> Iterator[bytes]:
    for text, start, end in zip(texts, words.offsets[:-1], words.offsets[1:]):
        yield xxhash.xxh128_digest(words.hashes[start:end].tobytes() or text.encode())


def _intersection_counts(
    unit_hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the hashes shared by each pair of different texts, via an incidence matrix product."""
    _, inverse, text_counts = np.unique(
        unit_hashes, return_inverse=True, return_counts=True
    )
    is_shared = text_counts > 1
    shared_mask = is_shared[inverse]
    num_shared = int(is_shared.sum())
    rows = text_indices[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[inverse[shared_mask]]
    intersection = np.zeros((num_texts, num_texts))
    chunk_size = _MAX_MATRIX_CELLS // num_texts
    for start in range(0, num_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (num_texts, min(chunk_size, num_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection += incidence @ incidence.T
    return intersection
