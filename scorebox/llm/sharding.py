"""Split documents into size-balanced shards by range partitioning on sampled splitters.

Documents are ordered by text hash, so identical texts are adjacent. Splitters are the quantiles of
a size-weighted sample of the sort keys. The resulting ranges are measured exactly, and oversized
ones are resampled and split again until consecutive ranges can be combined into balanced shards.
All row-level work uses built-in functions; only samples and per-range totals are collected.
"""

import bisect
import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    split,
    struct,
    when,
    xxhash64,
)

from scorebox.sources.scratch import Workspace, materialize

# `serial` breaks ties between duplicate rows, so any range with multiple rows can be split.
_SORT_KEY_COLUMNS = ("text_key", "id_key", "serial")
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

RECORD_OVERHEAD_BYTES = 8
_FAN_OUT = 16
_SAMPLES_PER_PART = 16

SortKey = tuple[int, int, int]


@dataclass(frozen=True)
class _KeyRange:
    """Statistics for the keys from `lower` up to the next range, starting at byte offset `before`."""

    lower: SortKey
    rows: int
    size: int
    before: int
    one_text: bool


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.005,
    range_rows: int = 4_000_000,
) -> DataFrame:
    """Assign each row to a shard and a slot within it, numbered consecutively from 0.

    Returns the columns `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    A row's size is its UTF-8 byte length plus `RECORD_OVERHEAD_BYTES`. A shard's size differs from
    the mean by at most `tolerance` times the mean or the largest row size, whichever is greater.
    Identical texts share a shard unless they span a shard boundary and their total size exceeds
    the tolerance. No task numbers more than `range_rows` rows, regardless of the shard count.

    Null text is treated as empty. Rows with null or duplicate IDs, and fully duplicate rows, each
    get their own slot. With fewer rows than shards, some shards stay empty; empty input produces
    empty output. A text larger than a shard is not split. Other columns are ignored.
    """
    records = materialize(
        _build_keyed_records(docs, "doc_id", _text_checksum()), "shard-records"
    )
    sharded_df = _assign_ranges_to_shards(
        records,
        _compute_balanced_ranges(records, num_shards, tolerance, range_rows),
        num_shards,
    )
    range_row_number = row_number().over(
        Window.partitionBy("range").orderBy(*_SORT_KEY_COLUMNS)
    )
    slot = col("first_slot") + range_row_number - 1
    return sharded_df.select(
        "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    tolerance: float = 0.005,
    range_rows: int = 4_000_000,
) -> None:
    """Write `docs` as Parquet to new `shard=N` directories under `path`.

    Rows are sharded as in `assign_shards`, and the texts are shuffled only once. An existing
    `shard` column in the input is replaced.
    """
    docs = docs.drop("shard")
    with Workspace(docs.sparkSession) as workspace:
        ranges = _compute_balanced_ranges(
            workspace.store(_build_keyed_records(docs)),
            num_shards,
            tolerance,
            range_rows,
        )
    sharded_df = _assign_ranges_to_shards(
        _build_keyed_records(docs, struct("*").alias("doc")), ranges, num_shards
    )
    sorted_df = sharded_df.hint("rebalance", "range").sortWithinPartitions(
        "shard", *_SORT_KEY_COLUMNS
    )
    sorted_df.select("doc.*", "shard").write.partitionBy("shard").parquet(path)


def _text_checksum() -> Column:
    return crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")


def _build_keyed_records(docs: DataFrame, *payload_cols: Column | str) -> DataFrame:
    size = coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES
    return docs.select(
        *payload_cols,
        size.alias("size"),
        xxhash64(coalesce("text", lit(""))).alias("text_key"),
        xxhash64("doc_id").alias("id_key"),
        monotonically_increasing_id().alias("serial"),
    )


def _compute_balanced_ranges(
    records: DataFrame, num_shards: int, tolerance: float, max_rows: int
) -> list[_KeyRange]:
    """Split ranges until none exceeds `max_rows` or extends too far across a shard boundary."""
    if num_shards < 1 or max_rows < 1:
        raise ValueError("shards and range_rows must be at least 1")
    ranges = _compute_range_stats(records, [(_LOWEST,) * len(_SORT_KEY_COLUMNS)])
    total_bytes = sum(key_range.size for key_range in ranges)

    def get_split_count(key_range: _KeyRange) -> int:
        boundaries_crossed = (
            key_range.before + key_range.size - 1
        ) * num_shards // total_bytes - key_range.before * num_shards // total_bytes
        is_oversized = (
            key_range.rows > 1 and key_range.size * num_shards > tolerance * total_bytes
        )
        row_limit_splits = (
            2 * math.ceil(key_range.rows / max_rows) if key_range.rows > max_rows else 1
        )
        return max(
            _FAN_OUT * boundaries_crossed if is_oversized else 1, row_limit_splits
        )

    for iteration in itertools.count():
        split_counts = [get_split_count(key_range) for key_range in ranges]
        if max(split_counts, default=1) == 1:
            return ranges
        splitters = {key_range.lower for key_range in ranges}
        for range_index, sample in _sample_range_keys(
            records, ranges, split_counts, iteration
        ).items():
            splitters.update(
                _choose_splitters(
                    sample, split_counts[range_index], ranges[range_index].one_text
                )
            )
        ranges = _compute_range_stats(records, sorted(splitters))


def _compute_range_stats(
    records: DataFrame, splitters: Sequence[SortKey]
) -> list[_KeyRange]:
    """Return the non-empty ranges between `splitters`, with exact row and byte counts."""
    has_single_text = F.min("text_key") == F.max("text_key")
    grouped = _with_range_index(records, splitters).groupBy("range")
    ranges, byte_offset = [], 0
    for range_index, num_rows, size, one_text in sorted(
        grouped.agg(F.count("*"), F.sum("size"), has_single_text).collect()
    ):
        ranges.append(
            _KeyRange(splitters[range_index], num_rows, size, byte_offset, one_text)
        )
        byte_offset += size
    return ranges


def _sample_range_keys(
    records: DataFrame,
    ranges: Sequence[_KeyRange],
    split_counts: Sequence[int],
    seed: int,
) -> dict[int, list[tuple[SortKey, int]]]:
    """Return a size-weighted sample of (key, weight in bytes) pairs for each range to be split.

    On average one key is sampled per `stride` bytes, so the sample size scales with
    `split_counts` rather than with the row count.
    """
    strides = [
        (
            math.ceil(key_range.size / (num_splits * _SAMPLES_PER_PART))
            if num_splits > 1
            else 0
        )
        for key_range, num_splits in zip(ranges, split_counts)
    ]
    indexed_df = _with_range_index(records, [key_range.lower for key_range in ranges])
    indexed_df = indexed_df.withColumn("stride", _array_literal(strides)[col("range")])
    sample_hash = pmod(
        xxhash64(*_SORT_KEY_COLUMNS, lit(seed)), greatest("stride", lit(1))
    )
    weight = when(
        (col("stride") > 0) & (sample_hash < col("size")), greatest("stride", "size")
    )
    # explode() blocks predicate pushdown, which would otherwise duplicate the range lookup.
    sampled_df = indexed_df.select(
        "range", explode(array(weight)).alias("weight"), *_SORT_KEY_COLUMNS
    )
    samples = defaultdict(list)
    for range_index, weight_bytes, *key in sampled_df.filter(
        col("weight").isNotNull()
    ).collect():
        samples[range_index].append((tuple(key), weight_bytes))
    return samples


def _choose_splitters(
    sample: list[tuple[SortKey, int]], num_splits: int, has_single_text: bool
) -> set[SortKey]:
    """Return weighted quantiles of `sample`, aligned to text boundaries for a multi-text range."""
    keys, weights = zip(*sorted(sample))
    cum_weights = list(itertools.accumulate(weights))
    quantiles = [
        keys[bisect.bisect_right(cum_weights, cum_weights[-1] * n // num_splits)]
        for n in range(1, num_splits)
    ]
    if has_single_text:
        return set(quantiles)
    quantile_counts = Counter(text_key for text_key, _, _ in quantiles)
    lower_bounds = {(text_key, _LOWEST, _LOWEST) for text_key in quantile_counts}
    return lower_bounds | {
        (text_key, _HIGHEST, _HIGHEST)
        for text_key, count in quantile_counts.items()
        if count > 1
    }


def _assign_ranges_to_shards(
    records: DataFrame, ranges: Sequence[_KeyRange], num_shards: int
) -> DataFrame:
    """Add `range`, the `shard` containing the range's midpoint, and its `first_slot` in that shard."""
    ranges = ranges or [_KeyRange((_LOWEST,) * len(_SORT_KEY_COLUMNS), 0, 1, 0, True)]
    total_bytes = sum(key_range.size for key_range in ranges)
    shard_ids = [
        (2 * key_range.before + key_range.size) * num_shards // (2 * total_bytes)
        for key_range in ranges
    ]
    rows_per_shard, first_slots = Counter(), []
    for key_range, shard_id in zip(ranges, shard_ids):
        first_slots.append(rows_per_shard[shard_id])
        rows_per_shard[shard_id] += key_range.rows
    return _with_range_index(
        records, [key_range.lower for key_range in ranges]
    ).withColumns(
        {
            "shard": _array_literal(shard_ids)[col("range")].cast("int"),
            "first_slot": _array_literal(first_slots)[col("range")],
        }
    )


def _with_range_index(records: DataFrame, splitters: Sequence[SortKey]) -> DataFrame:
    """Add `range`, the index of the last splitter <= the row's sort key, using binary search."""
    splitter_arrays = dict(zip(_SORT_KEY_COLUMNS, map(_array_literal, zip(*splitters))))

    def advance_index(index: Column, step: Column) -> Column:
        candidate = least(index + step, lit(len(splitters) - 1))
        splitter = struct(
            *(values[candidate].alias(name) for name, values in splitter_arrays.items())
        )
        return when(splitter <= struct(*_SORT_KEY_COLUMNS), candidate).otherwise(index)

    steps = lit([1 << bit for bit in reversed(range(len(splitters).bit_length()))])
    return records.withColumn("range", aggregate(steps, lit(0), advance_index))


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal that is sent to the JVM in one call instead of one per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
