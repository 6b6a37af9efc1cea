"""List the table partitions in a DataFrame and compute per-partition totals.

The results are used to plan writes, so they are collected to the driver. Partitions are days, weeks
or months, so there are few of them. Anything that grows with data volume stays in a DataFrame and
is joined.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def list_partitions(df: DataFrame, partition_col: Column | str) -> list:
    """The values of a partition column, in order with null last."""
    values = (value for (value,) in df.select(partition_col).distinct().collect())
    return sorted(values, key=lambda value: (value is None, value))


def sum_by_partition(partition_col: str, *metrics: DataFrame) -> dict[str | None, Row]:
    """Sum every non-partition column of all ``metrics`` by partition, in a single job.

    A column with no values in a partition sums to 0.
    """
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metrics)
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in df.columns
        if name != partition_col
    )
    return {
        row[partition_col]: row
        for row in df.groupBy(partition_col).agg(*sums).collect()
    }


def row_count_metric(df: DataFrame, partition_col: str, metric_name: str) -> DataFrame:
    """Return a ``sum_by_partition`` input that counts the rows of ``df`` as ``metric_name``."""
    return df.select(partition_col, F.lit(1).alias(metric_name))
