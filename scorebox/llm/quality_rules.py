"""Text quality filtering: fixed thresholds, then robust outlier detection per language and source.

Each text is reduced to a few statistics, transformed to be approximately normal. A minimum
covariance determinant (MCD) estimate gives each language and source a baseline that is robust to
low-quality texts, and outliers are rejected by Mahalanobis distance. All steps are DataFrame
operations, and evaluation shuffles only the statistics.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from scorebox.llm.documents import ROW_KEY, row_key, wrap_rows
from scorebox.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from scorebox.operators.joins import skew_safe_join
from scorebox.sources.scratch import Workspace, materialize

# Maps each transformed statistic to the deviation that is always tolerated for it.
STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_non_letters / word_chars))": 0.06,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.12,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Fixed quality thresholds and outlier detection settings."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # MCD support fraction: the share of each (language, source) group assumed to be inliers.
    support: float = 0.75
    # False positive rate for texts drawn from the fitted normal distribution.
    false_alarm: float = 1e-6
    # Smaller groups fall back to the language baseline, then to the corpus baseline.
    min_group: int = 30


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Evaluate the quality rules for each row of `docs` (`doc_id`, `text`, `lang`, `source`).

    Returns `doc_id`, the `COUNT_COLUMNS` from `text_counts`, `base_failed` (too few words or too
    much repetition), `kept`, the Mahalanobis `distance`, the `ROW_KEY` and the `group`. Baselines
    are fitted on all rows that pass the fixed thresholds, deduplicated by text within each group.

    A null text has no words and fails. A null language or source is treated as a regular value. If
    the corpus is smaller than `min_group`, only the fixed thresholds apply and `distance` is null.
    Every row produces a result, identical for duplicate rows; empty input gives empty output.
    Texts are never truncated, and other columns are ignored.
    """
    scope_keys = _scope_key("lang", "source"), _scope_key("lang", name="language")
    counts = docs.select("doc_id", *row_key(), *scope_keys, text_counts())
    is_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < max(thresholds.min_words, 1)) | is_repetitive
    features = when(~base_failed, array(*map(expr, STATISTICS)))
    stats = materialize(
        counts.withColumns({"base_failed": base_failed, "x": features}),
        "text-statistics",
    )

    squared_distance = squared_mahalanobis_distance(len(STATISTICS))
    is_outlier = squared_distance > chi_square_quantile(
        1 - thresholds.false_alarm, len(STATISTICS)
    )
    return skew_safe_join(
        stats, _fit_group_baselines(stats, thresholds), "group", "left"
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & ~is_outlier.eqNullSafe(True)).alias("kept"),
        sqrt(squared_distance).alias("distance"),
        *ROW_KEY,
        "group",
    )


def filter_by_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    join_keys = [*ROW_KEY, "group"]
    rejected = (
        evaluate_quality(docs, thresholds)
        .filter(~col("kept"))
        .select(*join_keys)
        .distinct()
    )
    keyed_docs = wrap_rows(docs, *row_key(), _scope_key("lang", "source"))
    return skew_safe_join(
        keyed_docs, rejected.hint("shuffle_hash"), join_keys, "left_anti"
    ).select("doc.*")


def text_counts() -> Column:
    """Build an expression that expands to count columns for `text`, split on ASCII whitespace.

    The columns are `n_words`; `word_chars` (code points in words); `n_symbols` (any of `#*$%&|<>`);
    `n_non_letters`; `n_capitals`; `n_lines` (non-blank lines); `n_dup_lines` (duplicates of an
    earlier line); and `n_repeat_words` (words in any trigram that occurs more than once).
    """
    text = coalesce("text", lit(""))
    parsed_text = struct(
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        # Keep only uppercase letters and non-letters so they are cheap to count.
        regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "").alias("marks"),
    )

    def compute_counts(parsed: Column) -> Column:
        n_capitals = regexp_count(parsed.marks, lit(r"\p{L}"))
        counts = {
            "n_words": size(parsed.words),
            "word_chars": length(concat_ws("", parsed.words)),
            "n_symbols": regexp_count(parsed.marks, lit("[#*$%&|<>]")),
            "n_non_letters": length(parsed.marks) - n_capitals,
            "n_capitals": n_capitals,
            "n_lines": size(parsed.lines),
            "n_dup_lines": size(parsed.lines) - size(array_distinct(parsed.lines)),
            "n_repeat_words": _count_repeated_words(parsed.words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return inline(transform(array(parsed_text), compute_counts))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams, sorting by hash to make duplicates adjacent."""
    trigrams = transform(
        sequence(lit(0), size(words) - 3),
        lambda pos: struct(
            xxhash64(words[pos], words[pos + 1], words[pos + 2]).alias("hash"),
            pos.alias("at"),
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        repeated = F.filter(
            sorted_trigrams,
            lambda trigram, i: (trigram.hash == get(sorted_trigrams, i - 1).hash)
            | (trigram.hash == get(sorted_trigrams, i + 1).hash),
        )
        positions = transform(
            repeated, lambda trigram: sequence(trigram.at, trigram.at + 2)
        )
        return size(array_distinct(flatten(positions)))

    count = transform(array(sort_array(trigrams)), count_covered_words)[0]
    return when(size(words) > 3, count).otherwise(0)


def _fit_group_baselines(stats: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Fit each group's baseline on the narrowest scope (group, language, corpus) with enough texts."""
    texts = stats.filter(~col("base_failed")).select(
        "group", "language", "text_key", "x"
    )
    corpus_key = lit(0).cast("long")
    scope_levels = posexplode(array("group", "language", corpus_key)).alias(
        "width", "scope"
    )
    with Workspace(stats.sparkSession) as workspace:
        texts = workspace.store(texts.distinct())
        group_scopes = (
            texts.groupBy("group", "language")
            .count()
            .select("group", "count", scope_levels)
        )
        scope_sizes = group_scopes.groupBy("scope").agg(F.sum("count").alias("size"))
        eligible_scopes = skew_safe_join(
            group_scopes,
            scope_sizes.filter(col("size") >= thresholds.min_group),
            "scope",
        )
        is_narrowest = col("width") == F.min("width").over(Window.partitionBy("group"))
        scopes = materialize(
            eligible_scopes.select("group", "scope", is_narrowest.alias("judges")),
            "scopes",
        )

        required_scopes = skew_safe_join(
            scopes, scopes.filter("judges").select("scope").distinct(), "scope"
        )
        points = workspace.replace(
            texts, skew_safe_join(texts, required_scopes, "group").select("scope", "x")
        )
        baselines = fit_mcd(
            points, list(STATISTICS.values()), thresholds.support, thresholds.min_group
        )
    return skew_safe_join(scopes.filter("judges"), baselines, "scope").select(
        "group", "center", "precision"
    )


def _scope_key(*columns: str, name: str = "group") -> Column:
    """Build a hash key from `columns` that also encodes which of them are null."""
    values = (col(column).cast("string") for column in columns)
    return xxhash64(*(struct(value.isNull(), value) for value in values)).alias(name)
