"""String expressions for parsing file paths and normalizing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDING_CHARS = " \N{NO-BREAK SPACE}"


def batch_of_file(path: Column) -> Column:
    """Extract the batch ID from a file path: the base name up to the first underscore."""
    return F.substring_index(F.substring_index(path, "/", -1), "_", 1)


def extract_sender(path: Column) -> Column:
    """Extract the sender from a file path: the parent directory name, or empty if there is none."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*\z", 1)


def staging_table_name(batch_id: Column) -> Column:
    """Build a batch's SQL staging table name, replacing hyphens to make a valid identifier."""
    return F.concat(F.lit("temp_fact_events_"), F.translate(batch_id, "-", "_"))


def plain_spelling(text: Column) -> Column:
    """Lowercase ``text`` and trim surrounding spaces, including non-breaking spaces."""
    return F.lower(F.btrim(text, F.lit(_PADDING_CHARS)))
