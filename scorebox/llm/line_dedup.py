"""Line-level deduplication: remove repeated runs of lines using a suffix array over line ids.

A line is removed if and only if it is in a run of consecutive lines that also starts earlier (in a
document with a smaller id or further up in the same one) and that contains a word (a letter or
digit in any script) or has at least `min_chars` characters, including line breaks. The first
occurrence is therefore always kept, and every later copy of a line with a word is removed, however
short. A blank line or a lone bracket counts as formatting and is removed only as part of such a
run. Lines are split on `\\n` and compared exactly, by a 128-bit hash. Only DataFrame operations
are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from scorebox.llm.documents import (
    ROW_KEY,
    corpus_sort_key,
    row_key,
    unwrap_with_text,
    wrap_rows,
)
from scorebox.llm.suffix_array import assign_lcp_intervals, sort_suffixes
from scorebox.operators.joins import skew_safe_join
from scorebox.sources.scratch import Workspace, materialize

_LINE_HASH_COLUMNS = ("high", "low")
_WORD_CHAR_PATTERN = r"[\p{L}\p{N}]"
# A repeat cannot contain a unique line, so only the segments between unique lines are sorted.
_SEGMENT_KEY = (*ROW_KEY, "stretch")


def find_duplicate_runs(docs: DataFrame, min_chars: int = 50) -> DataFrame:
    """Return the maximal runs to remove: `doc_id`, `ROW_KEY` and 0-based lines [`start`, `end`)."""
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    with Workspace(docs.sparkSession) as workspace:
        lines = workspace.store(_hash_lines(docs, min_chars))
        repeated = lines.groupBy(*_LINE_HASH_COLUMNS).count().filter(col("count") > 1)
        line_id = monotonically_increasing_id().alias("rank")
        ids = workspace.store(repeated.select(*_LINE_HASH_COLUMNS, line_id))
        symbols = _assign_segments(
            skew_safe_join(lines, ids, _LINE_HASH_COLUMNS).drop(*_LINE_HASH_COLUMNS),
            min_chars,
        )
        suffixes, lcp = sort_suffixes(workspace, symbols, _SEGMENT_KEY, "line_no")
        workspace.discard(lines, ids)

        suffixes = suffixes.filter("long_enough").withColumn(
            "place", corpus_sort_key("line_no")
        )
        repeats = _find_repeat_intervals(
            workspace.store(assign_lcp_intervals(_build_suffix_entries(suffixes, lcp)))
        )
        duplicates = skew_safe_join(suffixes, repeats, "rank").filter(
            col("place") > col("origin")
        )
        return materialize(_merge_overlapping_runs(duplicates), "repeated-runs")


def remove_duplicate_lines(docs: DataFrame, min_chars: int = 50) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, `n_lines`, `n_deleted` and removed `runs`.

    A null text stays null and has no lines; a text that loses all its lines becomes empty. Rows
    with the same id and text are one document and get the same result. Rows that share only an id
    are ordered by text hash, and null ids sort last. Empty input gives empty output.
    Texts are never truncated, and other columns are ignored.
    """
    rows = _with_duplicate_runs(docs.select("doc_id", "text"), min_chars)
    n_deleted = aggregate(
        "runs", lit(0), lambda total, run: total + run.end - run.start
    )
    return rows.select(
        "doc.doc_id",
        _remaining_text().alias("text"),
        coalesce(array_size(split("doc.text", "\n")), lit(0))
        .cast("long")
        .alias("n_lines"),
        n_deleted.cast("long").alias("n_deleted"),
        "runs",
    )


def apply_line_dedup(docs: DataFrame, min_chars: int = 50) -> DataFrame:
    """Deduplicate the texts of `docs` as in `remove_duplicate_lines`, dropping rows that become blank."""
    rows = _with_duplicate_runs(docs, min_chars)
    # Explode a single-element array so that the filter does not evaluate the expression again.
    rows = rows.withColumn("remaining", explode(array(_remaining_text())))
    should_keep = (size("runs") == 0) | col("remaining").rlike(r"\S")
    return unwrap_with_text(rows.filter(should_keep), col("remaining"))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Compute each line's hash and `weight`: its length, or `min_chars` if it is removable alone."""
    # Compute the keys in a generator, once per document, or they would be rehashed for every line.
    keyed = docs.select("doc_id", "text", inline(array(struct(*row_key()))))
    lines = keyed.select("doc_id", *ROW_KEY, posexplode(split("text", "\n")))
    n_chars = length("col") + 1
    is_removable = (n_chars >= min_chars) | col("col").rlike(_WORD_CHAR_PATTERN)
    return lines.select(
        "doc_id",
        *ROW_KEY,
        col("pos").alias("line_no"),
        when(is_removable, min_chars).otherwise(n_chars).alias("weight"),
        xxhash64("col").alias("high"),
        xxhash64(lit(1), "col").alias("low"),
    )


def _assign_segments(lines: DataFrame, min_chars: int) -> DataFrame:
    """Add each line's segment id (`stretch`) and the depths at which to compare its suffix.

    Any run to remove is covered by its shortest sub-runs whose weight reaches `min_chars`: one
    starting and one ending at each line. Those starting at a line have `least` to `most` lines.
    """
    lines = lines.distinct()
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("line_no")
    lines = lines.withColumns(
        {
            "stretch": col("line_no") - row_number().over(doc_window),
            "offset": F.sum("weight").over(doc_window) - col("weight"),
        }
    )
    segment_window = Window.partitionBy(*_SEGMENT_KEY)
    offset_window = segment_window.orderBy("offset")
    remaining_weight = F.max(col("offset") + col("weight")).over(segment_window) - col(
        "offset"
    )
    lines = lines.withColumns(
        {
            "length": F.max("line_no").over(segment_window) - col("line_no") + 1,
            "long_enough": remaining_weight >= min_chars,
            "least": count("*")
            .over(offset_window.rangeBetween(0, min_chars - 1))
            .cast("int"),
        }
    )
    next_min_depth = when(
        lead("long_enough").over(offset_window), lead("least").over(offset_window)
    )
    max_depth = greatest("least", next_min_depth.otherwise(col("length")))
    return lines.withColumn("most", max_depth).drop("weight", "offset")


def _build_suffix_entries(suffixes: DataFrame, lcp: DataFrame) -> DataFrame:
    """Return one row per distinct suffix and comparison `depth`, with its first position (`place`)."""
    distinct = suffixes.groupBy("rank").agg(
        F.min("place").alias("place"),
        *(F.max(n).alias(n) for n in ("length", "least", "most")),
    )
    depth = explode(sequence("least", "most")).alias("depth")
    return distinct.join(lcp, "rank").select("rank", "lcp", "place", "length", depth)


def _find_repeat_intervals(entries: DataFrame) -> DataFrame:
    """Return, per `rank` and LCP interval, the shared `run_length` and first position (`origin`)."""
    interval_key = ["interval", "depth"]
    prefix_length = when(col("rank") != col("interval"), col("lcp")).otherwise(
        col("length")
    )
    repeats = entries.groupBy(*interval_key).agg(
        F.min("place").alias("origin"), F.min(prefix_length).alias("run_length")
    )
    return skew_safe_join(entries, repeats, interval_key).select(
        "rank", "origin", "run_length"
    )


def _merge_overlapping_runs(duplicates: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping runs within each document."""
    runs = duplicates.groupBy("doc_id", *ROW_KEY, col("line_no").alias("start")).agg(
        F.max(col("line_no") + col("run_length")).alias("end")
    )
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = runs.withColumn("gap", col("start") > prev_max_end)
    runs = runs.withColumn("run", count_if("gap").over(doc_window))
    merged = runs.groupBy("doc_id", *ROW_KEY, "run")
    return merged.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _with_duplicate_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    """Apply `wrap_rows` and add each row's array of `runs`. This is the only shuffle of the texts."""
    runs = find_duplicate_runs(docs, min_chars).groupBy(*ROW_KEY)
    runs = runs.agg(sort_array(collect_list(struct("start", "end"))).alias("runs"))
    joined = skew_safe_join(
        wrap_rows(docs, *row_key()), runs.hint("shuffle_hash"), ROW_KEY, "left"
    )
    return joined.select("doc", coalesce("runs", array()).alias("runs"))


def _remaining_text() -> Column:
    """Return the text of `doc` without the lines in its `runs`."""

    def drop_runs(lines: Column) -> Column:
        starts = array_prepend("runs.end", 0)
        ends = array_append("runs.start", size(lines))
        parts = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(parts), "\n")

    deduplicated = transform(array(split("doc.text", "\n")), drop_runs)[0]
    return when(size("runs") > 0, deduplicated).otherwise(col("doc.text"))
