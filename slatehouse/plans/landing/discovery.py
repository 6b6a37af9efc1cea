"""Flatten documents into a table whose schema is inferred from all their records."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.functions.labels import first_matching_label
from slatehouse.operators.layout import ensure_parallelism
from slatehouse.operators.shape import literal_dataframe, quoted
from slatehouse.schemas import STRING, build_schema
from slatehouse.sources.cells import resolve_column_names, extract_record_cells
from slatehouse.sources.scratch import temporary_table
from slatehouse.sources.table import Table
from slatehouse.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def flat_records_table(warehouse: Warehouse) -> Table:
    """Return the table of flattened records, with one row per record.

    Besides the two declared columns, it has those listed in ``discovered_columns_table``.
    """
    return warehouse.declare(
        "flat_records", build_schema(file_path=STRING).add("position", "integer")
    )


def discovered_columns_table(warehouse: Warehouse) -> Table:
    """Return the catalog of discovered fields: name, type and physical column (``stored_as``)."""
    schema = build_schema(column_name=STRING, column_type=STRING, stored_as=STRING)
    return warehouse.declare("discovered_columns", schema)


def store_flat(warehouse: Warehouse, files: DataFrame) -> None:
    """Overwrite the flat table with the records of ``files``, and quarantine unreadable files.

    Each file is parsed once. A column takes the type shared by all its cells. A mix of integers
    and floats is widened to double, and any other mix falls back to string.
    """
    records = F.col("records")
    parsed = ensure_parallelism(files, "file_path").withColumn(
        "records", extract_record_cells("content")
    )
    parsed = parsed.withColumn("content", F.when(records.isNull(), F.col("content")))
    with temporary_table(parsed) as parsed:
        unreadable = parsed.filter(records.isNull()).withColumn(
            "reason", F.lit("UNREADABLE_FILE")
        )
        if unreadable_count := unreadable.count():
            warehouse.set_aside("app_event_files", unreadable)
            _log.warning(
                "%d files are unreadable and were quarantined", unreadable_count
            )

        cells = parsed.select(
            "file_path", F.posexplode(records).alias("position", "cells")
        )
        flat_table = flat_records_table(warehouse)
        types = _infer_column_types(cells)
        columns = resolve_column_names(types, flat_table)
        typed_columns = (
            _cast_cell(F.col("cells")[name], types[name]).alias(columns[name])
            for name in columns
        )
        rows = cells.select(*flat_table.schema.names, *typed_columns)
        new_columns = {
            field.name: field.dataType
            for field in rows.schema[len(flat_table.schema) :]
        }
        flat_table.with_columns(**new_columns).overwrite(rows)

    catalog = discovered_columns_table(warehouse)
    entries = [
        dict(zip(catalog.schema.names, (name, types[name], columns[name])))
        for name in columns
    ]
    catalog.overwrite(
        literal_dataframe(warehouse.spark, catalog.schema, entries).coalesce(1)
    )


def read_stored_cells(warehouse: Warehouse) -> DataFrame:
    """Unpivot the flat table to one row per non-null value.

    Doubles are returned in ``number_value``, and all other types in ``text_value``.
    """

    def build_cell_struct(name: str, column_type: str, stored_as: str) -> Column:
        value = F.col(quoted(stored_as))
        null = F.lit(None)
        if column_type == "array":
            value = F.concat(F.lit("["), F.array_join(value, ","), F.lit("]"))
        text, number = (null, value) if column_type == "double" else (value, null)
        return F.struct(
            F.lit(name), F.lit(column_type), text.cast("string"), number.cast("double")
        )

    cell_ddl = (
        "column_name string, column_type string, text_value string, number_value double"
    )
    cells = (
        build_cell_struct(*column)
        for column in discovered_columns_table(warehouse).read().collect()
    )
    unpivoted = F.inline(F.array(*cells).cast(f"array<struct<{cell_ddl}>>"))
    rows = (
        flat_records_table(warehouse).read().select("file_path", "position", unpivoted)
    )
    return rows.dropna("all", subset=["text_value", "number_value"])


def _infer_column_types(cells: DataFrame) -> dict[str, str]:
    """Return a mapping from each field name to its inferred column type."""
    cell_type = F.col("cell.kind")
    type_conditions = {
        "bigint": F.every(cell_type == "bigint"),
        "double": F.every(cell_type.isin("bigint", "double")),
        "boolean": F.every(cell_type == "boolean"),
        "array": F.every(cell_type == "array"),
    }
    cells_by_name = cells.select(F.explode("cells").alias("name", "cell")).groupBy(
        "name"
    )
    return dict(
        cells_by_name.agg(
            first_matching_label(type_conditions, otherwise="string")
        ).collect()
    )


def _cast_cell(cell: Column, column_type: str) -> Column:
    return cell["items"] if column_type == "array" else cell["text"].cast(column_type)
