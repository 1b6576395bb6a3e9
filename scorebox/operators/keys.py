"""Surrogate key generation without a sequence, a global sort or a single-task bottleneck."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, row_number, xxhash64

_NUM_BUCKETS = 16_384


def max_key(df: DataFrame, key_col: str) -> Column:
    """Return the maximum of `key_col` as a scalar subquery, with a lower bound of 0."""
    return df.select(greatest(F.max(key_col), lit(0))).scalar()


def assign_surrogate_keys(
    df: DataFrame, key_col: str, natural_key: str, above: Column
) -> DataFrame:
    """Add unique surrogate keys in `key_col`, all greater than `above`.

    `natural_key` must be unique. Rows are hashed on it into buckets; each bucket numbers its own
    rows with a stride of `_NUM_BUCKETS`. Keys therefore have gaps but are deterministic: a retried
    task or a rerun job assigns the same keys to the same input.
    """
    bucket = pmod(xxhash64(natural_key), lit(_NUM_BUCKETS))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(natural_key)).cast("long")
        - 1
    )
    return df.withColumn(key_col, row_index * _NUM_BUCKETS + bucket + 1).withColumn(
        key_col, col(key_col) + above
    )
