"""Helpers for reading documents and joining per-document results back to their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64

# Join key: never null, and equal only for rows with the same id and the same text.
ROW_KEY = ("id_key", "text_key")

_BYTES_PER_CORE = 4 << 20


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder` and apply `repartition_if_small`."""
    return repartition_if_small(
        spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small to give each core a split."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return df.repartition(cores) if size_bytes < cores * _BYTES_PER_CORE else df


def row_key() -> list[Column]:
    """Return the expressions that compute a document's `ROW_KEY` columns."""
    return [xxhash64("doc_id").alias("id_key"), xxhash64("text").alias("text_key")]


def corpus_sort_key(*tiebreakers: str) -> Column:
    """Return a key that sorts rows by `doc_id` (nulls last), then `ROW_KEY`, then `tiebreakers`."""
    return struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY, *tiebreakers
    )


def wrap_rows(docs: DataFrame, *keys: Column) -> DataFrame:
    """Nest each row in a `doc` struct next to `keys`, to avoid column name collisions in joins."""
    return docs.select(struct("*").alias("doc"), *keys)


def unwrap_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Undo `wrap_rows` and replace `text`, updating an integer `n_chars` where the text changed."""
    doc = col("doc").withField("text", col("new_text"))
    length_type = dict(df.select("doc.*").dtypes).get("n_chars")
    if length_type in ("int", "bigint"):
        changed = col("new_text") != col("doc.text")
        length = when(changed, F.length("new_text").cast(length_type))
        doc = doc.withField("n_chars", length.otherwise(col("doc.n_chars")))
    return (
        df.select("doc", text.alias("new_text"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )
