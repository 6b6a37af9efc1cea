"""Pair each document with its successor in id order, shuffling the text only once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_RANGES = 50_000


def with_next_text(documents: DataFrame, range_documents: int = 64) -> DataFrame:
    """Return (``doc_id``, ``text``, ``next_text``) per row, wrapping from the last to the first.

    Null text is treated as empty. Null ids sort first, and duplicate ids are ordered by text hash.
    Ids are range-partitioned on sampled boundaries, about ``range_documents`` ids apart, or further
    if needed to limit the number of ranges to 50,000. Each window covers one range plus a copy of
    the first row of the next range.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    sort_keys = documents.select(sort_key.alias("place"))
    count, min_key = sort_keys.agg(F.count("*"), F.min("place")).first()
    range_size = max(range_documents, count // _MAX_RANGES)
    sampled = sort_keys.filter(
        F.pmod(F.xxhash64("place"), F.lit(range_size)) == 0
    ).distinct()
    range_starts = sorted({min_key or 0, *(start for (start,) in sampled.collect())})

    # Pass the list as JSON so that Spark gets a single literal instead of one expression per id.
    own_range = F.col("own")
    bounds = F.from_json(F.lit(str(range_starts)), "array<long>")
    copy_flags = F.when(
        sort_key == bounds[own_range], F.array(F.lit(False), F.lit(True))
    )
    rows = documents.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        _find_range_index(sort_key, bounds, len(range_starts)).alias("own"),
    ).withColumn("visits", F.explode(copy_flags.otherwise(F.array(F.lit(False)))))
    range_id = F.pmod(own_range - F.col("visits").cast("int"), F.lit(len(range_starts)))
    window = Window.partitionBy(range_id).orderBy(
        "visits", sort_key, F.xxhash64("text")
    )
    paired = rows.withColumn("next_text", F.lead("text").over(window))
    return paired.filter(~F.col("visits")).select("doc_id", "text", "next_text")


def _find_range_index(key: Column, bounds: Column, num_bounds: int) -> Column:
    """Binary-search the sorted ``bounds`` for the index of the last one that is at most ``key``."""
    strides = F.lit([1 << bit for bit in reversed(range(num_bounds.bit_length()))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda idx, stride: F.when(
            F.get(bounds, idx + stride) <= key, idx + stride
        ).otherwise(idx),
    )
