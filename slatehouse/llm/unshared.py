"""Count the hashes in each set that occur in no other set of the same group (``circle``).

Exploding to one row per hash would dominate the cost, so hashes are shuffled as arrays. Each task
deduplicates its input first, which also avoids skew from hashes that occur in most sets.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.llm.batches import to_list_array
from slatehouse.llm.words import mix_hash

_HASHES_PER_RANGE = 1 << 19
_SETS_PER_BATCH = 1024
_MULTIPLE_OWNERS = -1


def count_unshared_hashes(sets: DataFrame) -> DataFrame:
    """Return (``set_no``, ``unshared``) for materialized (``set_no``, ``circle``, ``hashes``) rows.

    Sets with no unshared hashes are omitted.
    """
    total_hashes = sets.agg(F.sum(F.size("hashes"))).first()[0] or 0
    num_buckets = np.uint64(total_hashes // _HASHES_PER_RANGE + 1)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(
            pa.table(b).to_batches(_SETS_PER_BATCH) for b in batches
        ):
            row_indices = pc.list_parent_indices(batch["hashes"]).to_numpy()
            hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
            hashes = mix_hash(hashes, batch["circle"].to_numpy()[row_indices])
            hashes, owners = _find_unique_owners(
                hashes, batch["set_no"].to_numpy()[row_indices]
            )
            order = np.argsort(hashes % num_buckets)
            bucket_ids, sizes = np.unique(
                (hashes % num_buckets).view(np.int64), return_counts=True
            )
            columns = [
                bucket_ids,
                to_list_array(hashes[order], sizes),
                to_list_array(owners[order], sizes),
            ]
            yield pa.record_batch(columns, ["range_no", "hashes", "holders"])

    def count_unshared(bucket: pa.Table) -> pa.Table:
        columns = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("hashes", "holders")
        )
        _, owners = _find_unique_owners(*columns)
        set_ids, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table({"set_no": set_ids, "unshared": counts})

    return (
        sets.select("set_no", "circle", "hashes")
        .mapInArrow(
            pre_aggregate, "range_no long, hashes array<long>, holders array<long>"
        )
        .groupBy("range_no")
        .applyInArrow(count_unshared, "set_no long, unshared long")
        .groupBy("set_no")
        .agg(F.sum("unshared").alias("unshared"))
    )


def _find_unique_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct hash with its owner, or with ``_MULTIPLE_OWNERS`` if it is repeated."""
    distinct, first_indices, counts = np.unique(
        hashes, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_indices], _MULTIPLE_OWNERS)
