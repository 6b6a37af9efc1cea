"""Edit-tolerant document fingerprints and near-duplicate clustering by edit distance.

A fingerprint has the form ``<level>:<hex>`` and holds the sampled output of the ``edit_embedding``
walks over the whole text. Each LSH band samples a few of its symbols, as in EmbedJoin (Zhang and
Zhang, 2017), and texts that share a band are verified by their exact edit distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.llm.batches import (
    to_list_array,
    prepare_workers,
    apply_text_udf,
    iter_text_slices,
)
from slatehouse.llm.edit_embedding import (
    NUM_SAMPLES,
    NUM_WALKS,
    downsample_to_level,
    embed_texts,
    get_sampling_level,
)
from slatehouse.llm.linking import DOCUMENTS_PER_BLOCK, cluster_by_similarity
from slatehouse.llm.words import mix_hash

# Walks are vectorized across texts, so they are most efficient on large batches.
_SLICE_LENGTH = 24 << 20

_COMPARISON_SCHEMA = "fingerprint string, likeness double, edits int"
_ARROW_COMPARISON_TYPE = pa.struct(
    {"fingerprint": pa.string(), "likeness": pa.float64(), "edits": pa.int32()}
)


@dataclass(frozen=True)
class Fingerprint:
    level: int
    samples: np.ndarray

    @classmethod
    def of_all(cls, texts: list[str]) -> list["Fingerprint"]:
        """Compute a fingerprint for each text, embedding duplicate texts only once."""
        unique_texts = list(dict.fromkeys(texts))
        by_text = {
            t: cls(get_sampling_level(len(t)), samples)
            for t, samples in zip(unique_texts, embed_texts(unique_texts))
        }
        return [by_text[text] for text in texts]

    @classmethod
    def parse(cls, serialized: str) -> "Fingerprint":
        level, symbols = serialized.split(":")
        return cls(
            int(level),
            np.frombuffer(bytes.fromhex(symbols), np.uint8).reshape(NUM_WALKS, -1),
        )

    def __str__(self) -> str:
        return f"{self.level}:{self.samples.tobytes().hex()}"

    def likeness(self, other: "Fingerprint") -> float:
        """Return the fraction of samples that match, up to the end of the longer text."""
        level = max(self.level, other.level)
        left, right = (
            downsample_to_level(fp.samples, fp.level, level) for fp in (self, other)
        )
        return 1 - np.count_nonzero(left != right) / max(
            np.count_nonzero(left | right), 1
        )


@dataclass(frozen=True)
class EditSimilarity:
    """Near-duplicate criterion based on edit distance.

    Two texts match if their distance is at most ``max_edits`` and at most ``max_share`` of the
    longer text's length. They are compared only if they agree in one of ``bands`` bands of
    ``band_symbols`` symbols. The embedding can distort ``k`` edits into about ``k * k`` differing
    positions, so recall improves as texts get longer relative to that.
    """

    max_edits: int = 16
    max_share: float = 0.05
    bands: int = 24
    band_symbols: int = 16
    slice_length: int = _SLICE_LENGTH

    def keys(self, texts: list[str]) -> dict:
        bands = list(map(self.band_keys, texts, Fingerprint.of_all(texts)))
        return {
            "digest": [xxhash.xxh128_digest(text.encode()) for text in texts],
            "bands": to_list_array(np.concatenate(bands), list(map(len, bands))),
        }

    def roots(self, texts: list[str]) -> np.ndarray:
        roots = np.arange(len(texts))
        bands = [
            set(keys) for keys in map(self.band_keys, texts, Fingerprint.of_all(texts))
        ]
        for i, text in enumerate(texts):
            for j in range(i):
                if roots[j] == roots[i] or bands[j].isdisjoint(bands[i]):
                    continue
                if self.edits(texts[j], text) is not None:
                    min_root, max_root = sorted(roots[[j, i]])
                    roots[roots == max_root] = min_root
        return roots

    def may_link(self, documents: DataFrame) -> DataFrame:
        return documents.select("circle", "doc_id")

    def band_keys(self, text: str, fingerprint: Fingerprint) -> np.ndarray:
        """Return a text's LSH keys for its length bucket, and for the next if within ``max_edits``."""
        bucket_width = 4 * (self.max_edits + 1)
        band_indices = _sample_band_indices(self.bands, self.band_symbols)
        keys = []
        for length_bucket in {
            len(text) // bucket_width,
            (len(text) + self.max_edits) // bucket_width,
        }:
            level = get_sampling_level((length_bucket + 1) * bucket_width)
            symbols = downsample_to_level(
                fingerprint.samples, fingerprint.level, level
            ).take(band_indices)
            hashes = mix_hash(
                symbols.astype(np.uint64),
                np.arange(band_indices.size).reshape(band_indices.shape),
            )
            keys.append(mix_hash(hashes.sum(axis=1), length_bucket))
        return np.concatenate(keys)

    def edits(self, text: str, other: str) -> int | None:
        """Return the edit distance between two texts, or None if it exceeds either threshold."""
        max_distance = min(
            self.max_edits, int(self.max_share * max(len(text), len(other)))
        )
        return bounded_edit_distance(text, other, max_distance)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return (``doc_id``, ``fingerprint``) for every row, including duplicates, without a shuffle.

    Identical texts have identical fingerprints, and null text is treated as empty. Other columns
    are ignored.
    """
    result = apply_text_udf(
        "text", lambda: _serialize_fingerprints, "fingerprint string", _SLICE_LENGTH
    )
    return documents.select("doc_id", result["fingerprint"].alias("fingerprint"))


def compare_texts(
    *texts: Column | str, similarity: EditSimilarity = EditSimilarity()
) -> Column:
    """Return an array column that compares each of a row's ``texts`` with the first.

    Each entry holds the text's ``fingerprint``, its ``likeness`` (similarity to the first
    fingerprint, from 0 to 1) and ``edits``, the exact distance if the two share a band and are
    within the thresholds. Null text is treated as empty, and two empty texts have a ``likeness``
    of 1.
    """
    prepare_workers()
    texts_per_row = len(texts)

    @F.arrow_udf(f"array<struct<{_COMPARISON_SCHEMA}>>")
    def compare_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for flat_texts in iter_text_slices(
            (batch.flatten() for batch in batches),
            similarity.slice_length,
            texts_per_row,
        ):
            fingerprints = Fingerprint.of_all(flat_texts)
            row_slices = (
                slice(start, start + texts_per_row)
                for start in range(0, len(flat_texts), texts_per_row)
            )
            comparisons = [
                list(
                    _compare_with_first(flat_texts[row], fingerprints[row], similarity)
                )
                for row in row_slices
            ]
            yield pa.array(comparisons, pa.list_(_ARROW_COMPARISON_TYPE))

    return compare_batches(F.array(*texts))


def cluster_by_edit_distance(
    documents: DataFrame,
    similarity: EditSimilarity = EditSimilarity(),
    documents_per_block: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents into connected components of verified near-duplicates.

    Returns one (``doc_id``, ``class_id``) row per distinct non-null id, where ``class_id`` is the
    smallest id in the component. Null text is treated as empty, and other columns are ignored.
    """
    return cluster_by_similarity(documents, similarity, documents_per_block)


def bounded_edit_distance(text: str, other: str, max_distance: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_distance`` (Ukkonen, 1985)."""
    target_diagonal = len(other) - len(text)
    if abs(target_diagonal) > max_distance:
        return None
    # Furthest position in ``text`` reachable on each diagonal with the current number of edits.
    furthest = {0: _common_prefix_length(text, other, 0, 0)}
    for edits in range(max_distance + 1):
        if furthest.get(target_diagonal) == len(text):
            return edits
        previous, furthest = furthest, {}
        for diagonal in range(
            max(-edits - 1, -len(text)), min(edits + 1, len(other)) + 1
        ):
            transitions = (diagonal, 1), (diagonal + 1, 1), (diagonal - 1, 0)
            position = max(
                previous[source] + advance
                for source, advance in transitions
                if source in previous
            )
            position = min(position, len(text), len(other) - diagonal)
            furthest[diagonal] = position + _common_prefix_length(
                text, other, position, position + diagonal
            )
    return None


def _common_prefix_length(text: str, other: str, start: int, other_start: int) -> int:
    """Return the common prefix length from the two start offsets, using exponential search."""
    matched = 0
    stride = 1
    max_length = min(len(text) - start, len(other) - other_start)
    while stride:
        end = matched + stride
        if (
            end <= max_length
            and text[start + matched : start + end]
            == other[other_start + matched : other_start + end]
        ):
            matched, stride = end, 2 * stride
        else:
            stride //= 2
    return matched


def _compare_with_first(
    texts: list[str], fingerprints: list[Fingerprint], similarity: EditSimilarity
) -> Iterator:
    first_text = texts[0]
    first_fingerprint = fingerprints[0]
    yield str(first_fingerprint), 1.0, 0
    for text, fingerprint in zip(texts[1:], fingerprints[1:]):
        edits = None
        if abs(len(text) - len(first_text)) <= similarity.max_edits:
            bands = set(similarity.band_keys(first_text, first_fingerprint).tolist())
            if not bands.isdisjoint(similarity.band_keys(text, fingerprint).tolist()):
                edits = similarity.edits(first_text, text)
        yield str(fingerprint), first_fingerprint.likeness(fingerprint), edits


def _serialize_fingerprints(texts: list[str]) -> dict:
    return {"fingerprint": list(map(str, Fingerprint.of_all(texts)))}


@cache
def _sample_band_indices(bands: int, symbols: int) -> np.ndarray:
    """Pick random positions from one walk for each band, as indices into the flattened samples."""
    # Most walks have ended after two thirds of the samples, so the rest are uninformative.
    num_informative = 2 * NUM_SAMPLES // 3
    permutations = (
        mix_hash(np.arange(bands * num_informative, dtype=np.uint64))
        .reshape(bands, num_informative)
        .argsort(axis=1)
    )
    return (
        permutations[:, :symbols]
        + (np.arange(bands) % NUM_WALKS * NUM_SAMPLES)[:, None]
    )
