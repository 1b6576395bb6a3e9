"""Fuzzy matching of strings within edit distance 1, without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    sequence,
    substr,
)


def find_pairs_within_one_edit(
    df: DataFrame, group_cols: Sequence[str], name_col: str, text_col: str
) -> DataFrame:
    """Find pairs of rows in each group whose `text_col` values are within edit distance 1.

    An edit inserts, deletes or replaces one code point. Rows must be unique by `group_cols` and
    `name_col`. Returns `group_cols`, `name_a`, `name_b` (the greater) and `distance` (0 or 1).

    Each distinct string is indexed by its full value and by every single-character deletion. Two
    strings are one edit apart if and only if they match after deleting the same position, or one
    is a deletion of the other. The join therefore has no false positives, regardless of group size.
    """
    delete_pos = col("gap")
    texts = df.select(*group_cols, text_col).distinct()
    # A `gap` of 0 means no character is deleted.
    variants = texts.withColumn("gap", explode(sequence(lit(0), length(text_col))))
    variants = variants.withColumn(
        "rest", concat(left(text_col, delete_pos - 1), substr(text_col, delete_pos + 1))
    )
    probes = variants.select(
        *group_cols,
        "rest",
        explode(array_distinct(array(delete_pos, lit(0)))).alias("gap"),
        col(text_col).alias("other_text"),
    )
    # Force a sort-merge join: both exploded sides far exceed Spark's broadcast size estimate.
    text_pairs = variants.join(
        probes.hint("merge"), ["rest", "gap", *group_cols]
    ).select(
        *group_cols,
        least(text_col, "other_text").alias(text_col),
        greatest(text_col, "other_text").alias("other"),
    )
    name_lookup = df.select(*group_cols, name_col, text_col)
    is_exact_match = col(text_col) == col("other")
    return (
        text_pairs.distinct()
        .join(name_lookup, [*group_cols, text_col])
        .join(
            name_lookup.toDF(*group_cols, "other_name", "other"), [*group_cols, "other"]
        )
        .filter(~is_exact_match | (col(name_col) < col("other_name")))
        .select(
            *group_cols,
            least(name_col, "other_name").alias("name_a"),
            greatest(name_col, "other_name").alias("name_b"),
            (~is_exact_match).cast("int").alias("distance"),
        )
    )
