"""Top-N rows per group.

Filtering directly on the rank lets Spark limit each group before the shuffle, so a skewed
group sends only a few rows per input partition to the task that ranks it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, rank, row_number


def top_n_with_ties(
    df: DataFrame, group_cols: Sequence[str], order_by: Column, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, including ties, with their rank in `rank_col`."""
    ranked = df.withColumn(
        rank_col, rank().over(Window.partitionBy(*group_cols).orderBy(order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, numbered from 1 in `row_number_col`."""
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(row_number_col, row_number().over(window)).filter(
        col(row_number_col) <= n
    )


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by `order_by`, with all its columns."""
    return top_n_per_group(df, group_cols, order_by, 1, "_row_no").drop("_row_no")
