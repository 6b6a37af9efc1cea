"""Skew-tolerant joins, deduplication and top-N selection by key."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys`` so that adaptive execution (AQE) can always split a hot ``left`` key.

    AQE splits a skewed join only if the join has its own shuffles. It skips the optimization when
    an upstream or downstream aggregate shares the partitioning by ``keys``, which is the usual
    case. Also joining on a hash of the keys keeps the partitionings distinct. Spark still
    auto-broadcasts a small ``right``. The join keys appear once, with the values from ``left``.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    right = right.withColumn("_right_hash", F.xxhash64(*keys)).withColumnsRenamed(
        right_keys
    )
    predicates = [
        F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
    ]
    predicates.append(F.xxhash64(*keys) == F.col("_right_hash"))
    if condition is not None:
        predicates.append(condition)
    return left.join(right, reduce(and_, predicates), how).drop(
        "_right_hash", *right_keys.values()
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``left`` rows with no match in ``right``, whose keys are deduplicated pre-shuffle."""
    return skew_join(left, right.select(*keys).distinct(), keys, "left_anti")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Nulls sort lowest.

    Map-side aggregation means each task shuffles one row per key, however many duplicates it reads.
    """
    return _deduplicate_by_key(df, keys, F.max_by, order_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key."""
    return _deduplicate_by_key(df, keys, F.min_by, order_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order_by: Sequence[Column | str],
) -> DataFrame:
    # Keep the keys outside the struct so Spark knows the output partitioning and can reuse it.
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduped = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_chosen")
    )
    return deduped.select(
        *(name if name in keys else f"_chosen.{name}" for name in df.columns)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so no task receives a whole group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)
