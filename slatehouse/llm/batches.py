"""Apply vectorized Python UDFs to a text column in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from slatehouse.sources.shipping import ship_library

# Maps a batch of texts to output columns keyed by field name, with one value per text.
TextFunction = Callable[[list[str]], Mapping[str, Sequence]]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fixed memory overhead per text, in characters. Applies even to empty strings.
_PER_TEXT_OVERHEAD = 256


def apply_text_udf(
    text: Column | str,
    init_fn: Callable[[], TextFunction],
    schema_ddl: str,
    slice_length: int = 1 << 19,
) -> Column:
    """Compute a ``schema_ddl`` struct from each full ``text`` value, treating null as empty.

    Each task calls ``init_fn`` once to load its resources, then applies the returned function to
    about ``slice_length`` characters at a time. Worker memory therefore scales with the longest
    single text rather than with the partition size.
    """
    prepare_workers()
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_batch = init_fn()
        for texts in iter_text_slices(batches, slice_length):
            values = process_batch(texts)
            columns = [
                _to_arrow_array(values[field.name], field.type)
                for field in arrow_fields
            ]
            yield pa.StructArray.from_arrays(columns, fields=arrow_fields)
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic. Marking it nondeterministic only stops the optimizer from inlining
    # the call into a filter and evaluating it twice.
    return text_udf.asNondeterministic()(text)


def prepare_workers() -> None:
    """Ship the library to the executors and reduce the Arrow batch size.

    At Spark's default of 64 MB, the JVM and Python copies of a batch use more memory than
    processing it does. An explicitly configured batch size is left unchanged.
    """
    spark = SparkSession.active()
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def iter_text_slices(
    batches: Iterable[pa.Array], slice_length: int, multiple_of: int = 1
) -> Iterator[list[str]]:
    """Yield texts in lists of about ``slice_length`` characters, treating null as empty."""
    texts, length = [], 0
    for batch in batches:
        for text in batch.fill_null("").to_numpy(zero_copy_only=False):
            texts.append(text)
            length += len(text) + _PER_TEXT_OVERHEAD
            if length >= slice_length and len(texts) % multiple_of == 0:
                yield texts
                texts, length = [], 0
    if texts:
        yield texts


def to_list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    """Split ``values`` into lists of ``lengths``, reinterpreting uint64 as Spark's signed long."""
    if values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's 0-based position."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - lengths_to_offsets(counts)[indices]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` between consecutive ``offsets``; empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def _to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
