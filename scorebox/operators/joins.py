"""Joins for skewed keys, or for inputs of very different sizes.

None of them forces a broadcast: Spark picks one when it knows a side is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from scorebox.sources.scratch import materialize

_MAX_PUSHDOWN_KEYS = 200


def skew_safe_join(
    df: DataFrame,
    summary: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a `summary` that was aggregated on `keys`."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    summary = clear_partitioning(summary, keys)
    if not nulls_match:
        return clear_partitioning(df.join(summary, keys, how), keys)
    aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    joined = df.join(summary.withColumnsRenamed(aliases), join_conditions, how)
    return clear_partitioning(joined.drop(*aliases.values()), keys)


def clear_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with their partitioning by `keys` hidden from the planner.

    Adaptive query execution splits a skewed join key across tasks only if the join shares no
    shuffle with an aggregate before or after it. Recomputing the keys prevents that sharing, and
    costs nothing when one side is broadcast anyway.
    """
    return df.withColumns({key: expr(f"greatest({key}, {key})") for key in keys})


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows of `df` whose `keys` are in `keys_df`, which is derived from large tables.

    Spark would estimate `keys_df` to be as large as those tables and start shuffling `df` before
    runtime statistics arrive. Materialized, it has an accurate size and is broadcast if it fits.
    """
    return skew_safe_join(
        df, materialize(keys_df.select(*keys), "shortlist"), keys, "left_semi"
    )


def semi_join_batch(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `existing` rows whose `keys` are in `batch`. A small batch avoids shuffling them."""
    return skew_safe_join(existing, batch.select(*keys).distinct(), keys, "left_semi")


def semi_join_with_pushdown(
    existing: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Like `semi_join_batch`, using predicate pushdown if the materialized `batch` has few keys.

    For a table sorted by `key`, Parquet then reads only the pages that contain those keys.
    """
    distinct_keys = batch.select(key).distinct().take(_MAX_PUSHDOWN_KEYS + 1)
    if len(distinct_keys) > _MAX_PUSHDOWN_KEYS:
        return semi_join_batch(existing, batch, [key])
    return existing.filter(col(key).isin([value for (value,) in distinct_keys]))


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose `keys` are not in `existing`.

    An anti join cannot broadcast its left side, so on its own it would shuffle the keys of the
    whole table for every small batch.
    """
    return skew_safe_join(
        batch,
        semi_join_batch(existing.select(*keys), batch, keys).distinct(),
        keys,
        "left_anti",
    )
