"""Flatten landed JSON records that have no declared schema into cells.

A cell is a non-null, non-object value, keyed by its field path joined with underscores.
Parsing runs in Python because Spark's VARIANT type would normalize numbers, e.g. 7.10 to 7.1.
"""

import json
import zlib
from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, MapType

from slatehouse.schemas import STRING, build_schema
from slatehouse.sources.shipping import ship_library
from slatehouse.sources.table import RESERVED_COLUMNS, Table

# A cell's ``kind`` is bigint, double, boolean, array or string. For arrays, ``text`` is compact
# JSON and ``items`` holds the JSON of each element.
CELLS_TYPE = MapType(
    STRING, build_schema(kind=STRING, text=STRING, items=ArrayType(STRING))
)


class _RawNumber(str):
    """A JSON number kept as its original source text."""


# NaN and Infinity are not valid JSON; ``parse_constant=int`` rejects them with a ValueError.
_DECODER = json.JSONDecoder(
    parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=int
)


def extract_record_cells(
    content: Column | str, without: Collection[tuple[str, ...]] = ()
) -> Column:
    """Parse a file's content into one ``CELLS_TYPE`` map per record, or null if it is malformed.

    Field paths listed in ``without`` are excluded.
    """
    ship_library(SparkSession.active())
    excluded_paths = frozenset(without)
    arrow_type = to_arrow_type(ArrayType(CELLS_TYPE))

    @F.arrow_udf(ArrayType(CELLS_TYPE))
    def parse_cells(contents: pa.Array) -> pa.Array:
        file_arrays = (
            pa.array([_parse_file_cells(text.as_py(), excluded_paths)], arrow_type)
            for text in contents
        )
        return pa.concat_arrays([pa.array([], arrow_type), *file_arrays])

    # Mark the UDF nondeterministic so the optimizer does not re-run it for each downstream filter.
    return parse_cells.asNondeterministic()(content)


def resolve_column_names(names: Iterable[str], table: Table) -> dict[str, str]:
    """Map each field name to a column name in ``table``, reusing existing dynamic columns.

    Spark column names are case-insensitive. A name that differs from another only by case, or that
    collides with a declared or reserved column, is suffixed with its CRC32 checksum.
    """
    reserved_names = {"", *table.schema.names, *RESERVED_COLUMNS}
    dynamic_columns = table.version().columns.keys() - reserved_names
    used_names = {name.casefold() for name in dynamic_columns | reserved_names}
    column_mapping = {}
    for name in sorted(names):
        is_available = name in dynamic_columns or name.casefold() not in used_names
        column_mapping[name] = (
            name if is_available else f"{name}~{zlib.crc32(name.encode()):08x}"
        )
        used_names.add(name.casefold())
    return column_mapping


def _parse_file_cells(
    content: str | None, excluded_paths: frozenset
) -> list[dict] | None:
    try:
        records = _DECODER.decode(content or "")
        if isinstance(records, list) and all(
            isinstance(record, dict) for record in records
        ):
            return [dict(_cells(record, (), excluded_paths)) for record in records]
    except (ValueError, RecursionError):
        pass
    return None


def _cells(
    fields: dict, parent_path: tuple[str, ...], excluded_paths: frozenset
) -> Iterator[tuple]:
    for name, value in fields.items():
        path = (*parent_path, name)
        if isinstance(value, dict):
            yield from _cells(value, path, excluded_paths)
        elif value is not None and path not in excluded_paths:
            yield _encode_utf8("_".join(path)), _cell(value)


def _cell(value) -> tuple[str, bytes, list[bytes] | None]:
    if isinstance(value, list):
        items = [_encode_utf8(_to_compact_json(item)) for item in value]
        return "array", b"[" + b",".join(items) + b"]", items
    if isinstance(value, bool):
        return "boolean", _encode_utf8(_to_compact_json(value)), None
    if not isinstance(value, _RawNumber):
        return "string", _encode_utf8(value), None
    is_bigint = (
        len(value) <= 20
        and value.lstrip("-").isdigit()
        and -(2**63) <= int(value) < 2**63
    )
    return "bigint" if is_bigint else "double", _encode_utf8(value), None


def _to_compact_json(value) -> str:
    """Serialize to JSON with no whitespace, sorted keys and the original number formatting."""
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(k)}:{_to_compact_json(value[k])}"
                for k in sorted(value)
            )
            + "}"
        )
    return (
        value
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing unpaired surrogates, which JSON allows but UTF-8 does not."""
    return text.encode(errors="replace")
