"""Encode partition values as safe folder names, and decode them again.

Spark stores an empty string as a null partition, and file systems differ in the characters they
allow. Simple values such as dates are used unchanged; any other value is encoded as a tilde
followed by its UTF-8 bytes in hex.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAFE_NAME_PATTERN = "[0-9A-Za-z][0-9A-Za-z_-]*"

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def encode(value: str | None) -> str:
    if value is None:
        return _NULL_PARTITION
    return (
        value
        if re.fullmatch(_SAFE_NAME_PATTERN, value)
        else "~" + value.encode().hex().upper()
    )


def decode(name: str) -> str | None:
    if name == _NULL_PARTITION:
        return None
    return bytes.fromhex(name[1:]).decode() if name.startswith("~") else name


def encode_partition_value(column: str) -> Column:
    value = F.col(column)
    return F.when(value.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), value).otherwise(
        F.concat(F.lit("~"), F.hex(value))
    )


def decode_partition_value(column: str) -> Column:
    name = F.col(column)
    decoded = F.unhex(F.substr(name, F.lit(2))).cast("string")
    return F.when(name.startswith("~"), decoded).otherwise(name)
