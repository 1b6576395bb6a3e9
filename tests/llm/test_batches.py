"""Tests for the batch size limits on how much text a task holds in memory."""

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from scorebox.llm.batches import BATCH_BYTES_CONF, SLICE_BYTES, map_texts
from tests.support.tables import rows_of

TEXT_BYTES = 100_000


def measure_batch_sizes(
    session, texts: int = 100, text_bytes: int = TEXT_BYTES
) -> list[tuple[int, int]]:
    """Return the size in bytes of each text's slice and of its parent Arrow batch."""

    def measure(values: pa.Array) -> list[pa.Array]:
        sizes = sum(map(len, values.to_pylist())), values.buffers()[-1].size
        return [pa.array([size] * len(values)) for size in sizes]

    docs = session.range(0, texts, 1, 1).select(
        repeat(lit("x"), text_bytes).alias("text")
    )
    return rows_of(map_texts(docs, measure, "slice long, batch long", []))


def test_default_batches_fit_within_slice_limit(spark):
    sizes = measure_batch_sizes(spark.newSession())

    assert len(sizes) == 100
    assert max(batch_size for _, batch_size in sizes) <= SLICE_BYTES


def test_respects_configured_batch_size_and_slices_batches(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "64m")

    slice_sizes, batch_sizes = zip(*measure_batch_sizes(session))

    assert min(batch_sizes) >= 100 * TEXT_BYTES
    assert max(slice_sizes) <= SLICE_BYTES


def test_oversized_text_is_not_split(spark):
    sizes = measure_batch_sizes(spark.newSession(), texts=2, text_bytes=3 * SLICE_BYTES)

    assert [size for size, _ in sizes] == [3 * SLICE_BYTES] * 2
