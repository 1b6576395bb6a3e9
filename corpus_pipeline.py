"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the columns of `docs`, including extra ones, and update `n_chars` when the text
changes. Extra columns may have any name, texts are never truncated, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from scorebox.llm.documents import repartition_if_small
from scorebox.llm.jaccard_join import drop_near_duplicates
from scorebox.llm.line_dedup import apply_line_dedup
from scorebox.llm.pii import redact, train_detector
from scorebox.llm.pii_examples import generate_synthetic_examples
from scorebox.llm.quality_rules import filter_by_quality
from scorebox.llm.queries import compute_sequence_layout
from scorebox.sources.scratch import Workspace, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers for their language and source.

    A null id, language or source is treated as a regular value. Duplicate rows are either all
    kept or all dropped.
    """
    return filter_by_quality(repartition_if_small(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of lines, keeping the first occurrence, and drop documents left empty.

    Null and empty input texts are kept. Null ids sort last. Duplicate rows count as one document.
    """
    return apply_line_dedup(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts without words never match. Null ids sort last. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(repartition_if_small(docs), width=5, percent=75)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type. All rows are kept and null texts stay null."""
    return redact(
        repartition_if_small(docs), train_detector(generate_synthetic_examples(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks into training sequences.

    Null text is treated as empty. Rows with a null id and duplicate rows are packed as usual.
    """
    return compute_sequence_layout(repartition_if_small(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table, staging intermediate results as scratch Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    intermediates = []
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.discard(*intermediates)
            intermediates = [docs]
        return materialize(final_stage(spark, docs, sf_dir), "sequence-layout")
