"""Build a generalized suffix array by prefix doubling, using only DataFrame operations.

A suffix's rank by its first `2h` symbols is determined by two ranks by `h` symbols: its own and
that of the suffix `h` positions later. Only distinct rank pairs are sorted, so a sequence that
occurs a million times is represented once in the array. A sequence is excluded from later passes
once its length is at most `h`, so a few very long sequences add little cost. Each suffix tracks its
rank history in `path`, which is the key for the final global sort.

Ranks are ordered but not consecutive: the high bits hold the index of the sorted partition
(`slice`), and the low bits hold the row number within it. This avoids global row numbering in
every pass.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
    zip_with,
)

from scorebox.operators.joins import skew_safe_join
from scorebox.sources.scratch import Workspace

_END_SENTINEL = -1
# Number of low bits in monotonically_increasing_id() that hold the row number within a partition.
_ROW_BITS = 33


def sort_suffixes(
    workspace: Workspace,
    symbols: DataFrame,
    sequence_cols: Sequence[str],
    position_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Sort the suffixes of all sequences in `symbols`, which has one row per position.

    `sequence_cols` identify the sequence, `position_col` orders its rows, and `rank` holds the
    non-negative symbol. Returns two tables stored in `workspace`. The first has the input rows with
    the `rank` of the suffix starting at each position (equal only for identical suffixes). The
    second has the `lcp` of each distinct `rank`: the length of its longest common prefix with the
    previous suffix in the array.
    """
    sequence_window = Window.partitionBy(*sequence_cols)

    def with_lookahead(df: DataFrame, offset: int) -> DataFrame:
        next_rank = lead("rank", offset, _END_SENTINEL).over(
            sequence_window.orderBy(position_col)
        )
        return df.withColumns(
            {"ahead": next_rank, "going_on": count("*").over(sequence_window) > offset}
        )

    def extend_path(rank: Column) -> Column:
        extended_path = when(col("ahead") != _END_SENTINEL, array_append("path", rank))
        return extended_path.otherwise(col("path"))

    passes = [
        workspace.store(with_lookahead(symbols.withColumn("path", array("rank")), 1))
    ]
    levels = []
    while True:
        active_df = passes[-1].filter("going_on")
        rank_pairs = (
            active_df.select("rank", "ahead").distinct().orderBy("rank", "ahead")
        )
        level = workspace.store(
            rank_pairs.withColumn("doubled", monotonically_increasing_id())
        )
        # If this pass distinguishes no additional suffixes, no later pass will either.
        if level.agg(count("*") == count_distinct("rank")).first()[0]:
            break
        levels.append(level)
        rank_updates = {"rank": col("doubled"), "path": extend_path(col("doubled"))}
        reranked_df = (
            skew_safe_join(active_df, level, ["rank", "ahead"])
            .withColumns(rank_updates)
            .drop("doubled")
        )
        passes.append(workspace.store(with_lookahead(reranked_df, 2 ** len(levels))))

    finished_dfs = [df.filter("NOT going_on") for df in passes[:-1]]
    finished_dfs.append(passes[-1].withColumn("path", extend_path(col("rank"))))
    suffixes = functools.reduce(DataFrame.unionByName, finished_dfs).drop(
        "rank", "ahead", "going_on"
    )
    sorted_paths = suffixes.select("path").distinct().orderBy("path")
    suffix_array = workspace.store(
        sorted_paths.withColumn("rank", monotonically_increasing_id())
    )
    suffixes = workspace.store(
        skew_safe_join(suffixes, suffix_array, "path").drop("path")
    )
    lcp = _compute_lcp(workspace, suffix_array, levels)
    workspace.discard(suffix_array, level, *levels, *passes)
    return suffixes, lcp


def assign_lcp_intervals(entries: DataFrame) -> DataFrame:
    """Add `interval` to `entries` (`rank`, `lcp`, `depth`), using the interval's first rank as its ID.

    An interval is a maximal run of suffixes in the array that share their first `depth` symbols.
    If a suffix is included at a given depth, its entire interval must be included at that depth.
    """
    return _with_running_max(
        entries, when(col("lcp") < col("depth"), col("rank")), "interval", 0
    )


def _compute_lcp(
    workspace: Workspace, suffix_array: DataFrame, levels: list[DataFrame]
) -> DataFrame:
    """Compute the longest common prefix (LCP) of adjacent suffixes by repeated halving.

    If the first halves match, the comparison continues with the second halves. It starts at the
    `height` where the paths diverge, which for most pairs is low enough to give the LCP directly.
    """
    adjacent_df = _with_running_max(
        suffix_array.withColumn("depth", lit(0)), col("path"), "before", -1
    )
    rank_matches = zip_with(
        "before", "path", lambda left, right: left.eqNullSafe(right)
    )
    height = coalesce(array_position(rank_matches, False).cast("int") - 1, lit(0))
    divergences = adjacent_df.withColumn("height", height).selectExpr(
        "rank", "height", "get(before, height) AS a", "get(path, height) AS b"
    )
    # If a path ends without diverging, its suffix is exactly as long as its last pass's prefix.
    is_resolved = (col("height") <= 1) | isnull("a")
    divergences, (max_height,) = workspace.measure(
        divergences, F.max(when(~is_resolved, col("height")))
    )

    def get_unresolved_pairs(height: int) -> DataFrame:
        unresolved_df = divergences.filter(~is_resolved & (col("height") == height))
        return unresolved_df.select("rank", "a", "b", lit(0).alias("lcp"))

    pairs = get_unresolved_pairs(0).limit(0)
    for height in range(max_height or 0, 0, -1):
        pairs = pairs.union(get_unresolved_pairs(height))
        for side in ("a", "b"):
            half_rank_exprs = (
                f"doubled AS {side}",
                f"rank AS {side}1",
                f"ahead AS {side}2",
            )
            pairs = pairs.join(
                levels[height - 1].selectExpr(*half_rank_exprs), side, "left"
            )
        first_halves_match = col("a1") == col("b1")
        pairs = pairs.select(
            "rank",
            when(first_halves_match, col("a2")).otherwise(col("a1")).alias("a"),
            when(first_halves_match, col("b2")).otherwise(col("b1")).alias("b"),
            (
                col("lcp") + when(first_halves_match, 2 ** (height - 1)).otherwise(0)
            ).alias("lcp"),
        )
    resolved_df = divergences.filter(is_resolved).selectExpr(
        "rank", "int(pow(2, height - 1)) AS lcp"
    )
    return workspace.replace(
        divergences, resolved_df.union(pairs.select("rank", "lcp"))
    )


def _with_running_max(
    entries: DataFrame, value: Column, output_col: str, frame_end: int
) -> DataFrame:
    """Add the running maximum of `value` per `depth`, ordered by `rank`, as `output_col`.

    The window frame ends `frame_end` rows from the current row. Each slice is windowed separately
    and joined to a single row that carries over the maximum of the preceding slices.
    """
    keys = ["depth", "slice"]
    sliced_df = entries.withColumns(
        {"slice": shiftright("rank", _ROW_BITS), "value": value}
    )
    slice_window = (
        Window.partitionBy(*keys)
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    preceding_window = (
        Window.partitionBy("depth")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_max_df = sliced_df.groupBy(*keys).agg(F.max("value").alias("value"))
    carry_df = slice_max_df.select(
        *keys, F.max("value").over(preceding_window).alias("carried")
    )
    joined_df = skew_safe_join(
        sliced_df.withColumn(output_col, F.max("value").over(slice_window)),
        carry_df,
        keys,
    )
    return joined_df.withColumn(output_col, coalesce(output_col, "carried")).drop(
        "slice", "value", "carried"
    )
