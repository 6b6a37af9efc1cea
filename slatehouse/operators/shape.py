"""Projections that conform DataFrames to a table schema. None of them causes a shuffle."""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into columns named by their path. Arrays are not exploded."""
    paths = list(iter_leaf_paths(df.schema))
    names = [separator.join(path) for path in paths]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"several fields flatten to the same name: {duplicates}")
    return df.select(*(".".join(map(quoted, path)) for path in paths)).toDF(*names)


def iter_leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    """Yield the path to each non-struct field."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *subpath) for subpath in iter_leaf_paths(field.dataType)
            )
        else:
            yield (field.name,)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, raising on missing ones, which Spark would silently ignore."""
    if missing := [name for name in mapping if name not in df.columns]:
        raise ValueError(f"no such columns to rename: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def conform_to_schema(
    df: DataFrame, schema: StructType, *, by_position: bool = False
) -> DataFrame:
    """Select and cast columns to match ``schema``, by name unless ``by_position`` is set."""
    if by_position:
        df = df.toDF(*schema.names)
    return df.selectExpr(
        *(_cast_to_field_sql(quoted(field.name), field) for field in schema)
    )


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed null column for each field of ``schema`` that is missing from ``df``."""
    missing = [field for field in schema if field.name not in df.columns]
    return (
        df.selectExpr("*", *(_cast_to_field_sql("NULL", field) for field in missing))
        if missing
        else df
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply a SQL-style ``UPDATE ... SET ... WHERE``. All expressions see the pre-update values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return (
        spark.range(1)
        .limit(0)
        .selectExpr(*(_cast_to_field_sql("NULL", field) for field in schema))
    )


def literal_dataframe(
    spark: SparkSession, schema: StructType, rows: list[dict]
) -> DataFrame:
    """Build a DataFrame like SQL ``VALUES``. Arrow inlines the rows in the plan with a known size."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def quoted(name: str) -> str:
    """Backtick-quote ``name`` as a SQL identifier, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _cast_to_field_sql(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
