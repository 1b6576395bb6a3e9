"""Compact the small files produced by frequent loads into fewer, larger files."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit

from scorebox.operators.joins import skew_safe_join
from scorebox.operators.sequences import with_running_totals
from scorebox.sources.scratch import materialize
from scorebox.sources.table import Table

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000


def compact_table(table: Table, rows_per_file: int = ROWS_PER_FILE) -> tuple[int, int]:
    """Rewrite `table` into files of about `rows_per_file` rows.

    The data is unchanged, and loads committed during compaction are preserved. Rows with the same
    key, such as the deliveries of a match, share a file. A key with more rows than the target gets
    its own file, and all other files stay below twice the target.

    Returns the file counts before and after compaction.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    files_before = len(table.read().inputFiles())
    table.compact(lambda df: _repartition_for_files(df, table.key, rows_per_file))
    files_after = len(table.read().inputFiles())
    log.info("Compacted %s from %d files to %d", table.path, files_before, files_after)
    return files_before, files_after


def _repartition_for_files(
    df: DataFrame, key_cols: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Repartition `df` into one partition per output file."""
    if not key_cols:
        return df.repartition(max(1, math.ceil(df.count() / rows_per_file)))
    # Oversized keys sort first and count as exactly one full file, so other keys start a new file.
    capped_count = least(count("*"), lit(rows_per_file))
    key_sizes = df.groupBy(*key_cols).agg(
        capped_count.alias("_room"), (capped_count < rows_per_file).alias("_small")
    )
    cumulative_sizes = with_running_totals(
        key_sizes, [], ["_small", *key_cols], {"_filled": col("_room")}
    )
    file_id = floor((col("_filled") - col("_room")) / rows_per_file).cast("int")
    file_assignments = materialize(
        cumulative_sizes.select(*key_cols, file_id.alias("_file")), "file-numbers"
    )
    (max_file_id,) = file_assignments.agg(F.max("_file")).first()
    assigned_df = skew_safe_join(df, file_assignments, key_cols, nulls_match=True)
    return assigned_df.repartitionById(
        (max_file_id or 0) + 1, "_file"
    ).sortWithinPartitions(*key_cols)
