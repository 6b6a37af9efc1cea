"""Co-occurrence counts: the number of groups that contain each pair of items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatehouse.operators.keyed import skew_join
from slatehouse.sources.scratch import materialize


def count_cooccurrences(
    df: DataFrame, group_keys: Sequence[str], item_col: str
) -> DataFrame:
    """Return (``item_a``, ``item_b``, ``shared``) for each pair of items that share a group.

    Both orderings and self-pairs are included. Pairs are generated per distinct basket rather than
    per group, and each task pre-aggregates its pairs before the shuffle.
    """
    return (
        df.groupBy(*group_keys)
        .agg(F.sort_array(F.collect_set(item_col)).alias("basket"))
        .groupBy("basket")
        .agg(F.count("*").alias("holders"))
        .withColumn("item_a", F.explode("basket"))
        .withColumn("item_b", F.explode("basket"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("holders").alias("shared"))
    )


def with_item_counts(pairs: DataFrame) -> DataFrame:
    """Add each item's group count, taken from its self-pair, as ``holders_a`` and ``holders_b``."""
    pairs = materialize(pairs)
    item_counts = pairs.filter(F.col("item_a") == F.col("item_b")).select(
        "item_a", "shared"
    )
    for side in "ab":
        pairs = skew_join(
            pairs, item_counts.toDF(f"item_{side}", f"holders_{side}"), [f"item_{side}"]
        )
    return pairs
