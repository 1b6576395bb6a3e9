"""Apply vectorized transforms to text in size-bounded Arrow slices."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from scorebox.sources.shipping import ship_library

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchTransform = Callable[[pa.Array], Sequence[pa.Array]]


def map_texts(
    docs: DataFrame,
    transform: BatchTransform,
    result_schema: str,
    keep: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `map_slices` to `text`, treating null as empty and invalid UTF-8 as U+FFFD."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return map_slices(docs, text, transform, result_schema, keep, slice_bytes)


def map_slices(
    df: DataFrame,
    value_col: Column,
    transform: BatchTransform,
    result_schema: str,
    keep: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the `keep` columns followed by the `result_schema` (DDL) columns from `transform`.

    `transform` receives about `slice_bytes` of the string or binary `value_col` per call, so its
    memory usage is independent of the session's batch size. Oversized values are never split.
    """
    input_df = df.select(*keep, value_col.alias("_value"))
    schema = StructType(
        [*input_df.schema.fields[:-1], *StructType.fromDDL(result_schema).fields]
    )
    column_names = schema.names

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch, slice_bytes):
                *passthrough, values = batch_slice.columns
                yield pa.RecordBatch.from_arrays(
                    [*passthrough, *transform(values)], column_names
                )

    prepare_workers(df.sparkSession)
    return input_df.mapInArrow(transform_batches, schema.toNullable())


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the size of Arrow batches sent to Python.

    Each batch has several off-heap copies in transit, and both the JVM and Python retain that
    memory for later tasks. A batch size already set on the session is not overridden.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        # Spark ends a batch only after it exceeds the limit, so leave headroom for the last row.
        spark.conf.set(BATCH_BYTES_CONF, SLICE_BYTES * 7 // 8)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from `data` and `offsets`; the inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment `lengths` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _iter_slices(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(pc.binary_length(batch.columns[-1]).to_numpy())
    start = 0
    while start < batch.num_rows:
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right"))
            - 1
            - start
        )
        batch_slice = batch.slice(start, min(max(rows_within_limit, 1), SLICE_ROWS))
        yield batch_slice
        start += batch_slice.num_rows
