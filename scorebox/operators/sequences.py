"""Skew-safe window computations over histories of any length.

A window partitioned by key sends a key's whole history to one task. Here the rows are range
partitioned on (key, order) into slices of about equal size, so a skewed key spans many slices.
Windows run within a slice, and the small state needed from earlier slices is joined in separately.

Keys may be null. The ordering columns must uniquely identify a row within its key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    last,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from scorebox.sources.scratch import materialize

SLICE_COLUMN = "slice_no"

_BLOCK_ROWS = 10_000


def slice_by_range(
    df: DataFrame, order_by: Sequence[str], slices: int | None = None
) -> DataFrame:
    """Range partition `df` and add `SLICE_COLUMN`, which is non-decreasing along `order_by`.

    By default Spark sizes the slices. Range boundaries are sampled, so the result is materialized:
    all downstream computations see the same slices, even after an executor is lost.
    """
    partitioned = df.repartitionByRange(*([slices] if slices else []), *order_by)
    return materialize(
        partitioned.withColumn(SLICE_COLUMN, spark_partition_id()), "slices"
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    slices: int | None = None,
) -> DataFrame:
    """Add a per-key cumulative sum column for each entry of `measures`."""
    return _add_running_totals(
        slice_by_range(df, [*keys, *order_by], slices), keys, order_by, measures
    )


def with_rolling_totals(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    window_size: int,
    measures: Mapping[str, Column],
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Add a rolling sum over the key's last `window_size` rows for each entry of `measures`.

    `row_number_col` must number each key's rows without gaps. Histories are split into blocks,
    and the trailing rows of each block are replicated into the next one.
    """
    block_rows = max(block_rows, window_size)
    own_block = floor(col(row_number_col) / block_rows)
    last_block = floor((col(row_number_col) + window_size - 1) / block_rows)
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(row_number_col)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        df.withColumn("_block", explode(sequence(own_block, last_block)))
        .withColumns(
            {name: F.sum(measure).over(window) for name, measure in measures.items()}
        )
        .filter(col("_block") == own_block)
        .drop("_block")
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with the same non-null `value_col`.

    The result has the keys, `run_no` (from 1), `value_col` and `length`, plus `run_start`,
    `run_end` and `next_start` (null for the last run), taken from the first `order_by` column.
    """
    sliced = slice_by_range(df, [*keys, *order_by], slices)
    last_value = max_by(value_col, struct(*order_by))
    with_prior = _add_prior_slice_aggregates(
        sliced, keys, {"_before": last_value}, last
    )
    previous_value = coalesce(
        lag(value_col).over(_slice_window(keys, order_by)), col("_before")
    )
    flagged = with_prior.withColumn(
        "_opens", ~col(value_col).eqNullSafe(previous_value)
    )
    numbered = _add_running_totals(
        flagged, keys, order_by, {"run_no": col("_opens").cast("long")}
    )

    # Copy the first row of each run into the previous run to supply its `next_start`.
    run_offsets = when(col("_opens") & (col("run_no") > 1), array(lit(0), lit(1)))
    is_in_run = col("_back") == 0
    order_value = col(order_by[0])
    return (
        numbered.withColumn("_back", explode(run_offsets.otherwise(array(lit(0)))))
        .groupBy(*keys, (col("run_no") - col("_back")).alias("run_no"))
        .agg(
            F.min(when(is_in_run, col(value_col))).alias(value_col),
            count_if(is_in_run).alias("length"),
            F.min(when(is_in_run, order_value)).alias("run_start"),
            F.max(when(is_in_run, order_value)).alias("run_end"),
            F.min(when(~is_in_run, order_value)).alias("next_start"),
        )
    )


def _slice_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(SLICE_COLUMN, *keys).orderBy(*order_by)


def _add_running_totals(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    slice_sums = {
        f"_before_{name}": F.sum(measure) for name, measure in measures.items()
    }
    cumulative_window = _slice_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = {
        name: zeroifnull(f"_before_{name}") + F.sum(measure).over(cumulative_window)
        for name, measure in measures.items()
    }
    return (
        _add_prior_slice_aggregates(sliced, keys, slice_sums, F.sum)
        .withColumns(totals)
        .drop(*slice_sums)
    )


def _add_prior_slice_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add each of `aggregates`, computed per slice and combined over the key's earlier slices."""
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = struct(SLICE_COLUMN, *keys)
    prior_aggregates = (
        sliced.groupBy(SLICE_COLUMN, *keys)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(
            join_key.alias("_place"),
            count(SLICE_COLUMN).over(prior_window).alias("_earlier_slices"),
            *(combine(name).over(prior_window).alias(name) for name in aggregates),
        )
        .filter(col("_earlier_slices") > 0)
    )
    # Only a slice's first key can span earlier slices, so at most one row per slice is broadcast.
    joined = sliced.join(broadcast(prior_aggregates), join_key == col("_place"), "left")
    return joined.drop("_place", "_earlier_slices")
