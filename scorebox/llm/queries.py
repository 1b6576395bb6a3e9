"""Text operators with production settings. Each query takes a SparkSession and a table directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from scorebox.llm import bpe
from scorebox.llm.documents import read_input
from scorebox.llm.jaccard_join import jaccard_groups
from scorebox.llm.language_id import identify_languages, train_language_model
from scorebox.llm.line_dedup import remove_duplicate_lines
from scorebox.llm.packing import tokenize_and_split, pack_pieces
from scorebox.llm.pii import detect_pii, train_detector
from scorebox.llm.pii_candidates import STRICT_KINDS
from scorebox.llm.pii_examples import generate_synthetic_examples
from scorebox.llm.quality_rules import COUNT_COLUMNS, evaluate_quality
from scorebox.llm.sharding import assign_shards
from scorebox.llm.tokenizing import TOKEN_ID_DTYPE, get_tokenizer_path
from scorebox.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from scorebox.llm.vector_search import build_index, search

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
SHARDS = 24
WORD_BPE_TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
EOD_TOKEN_ID = 2


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and Jaccard similarity >= 0.75."""
    groups = jaccard_groups(read_input(spark, sf_dir, "documents"), width=5, percent=75)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `compute_sequence_layout` on all documents."""
    return compute_sequence_layout(read_input(spark, sf_dir, "documents"))


def compute_sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each piece's position in `SEQUENCE_LENGTH`-token sequences and token ID checksum."""
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER_FILE), SEQUENCE_LENGTH, EOD_TOKEN_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove runs of lines that appear earlier in the corpus from each document."""
    return remove_duplicate_lines(read_input(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using `URL_RULES` or the host graph."""
    return classify_urls(read_input(spark, sf_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the `held_out` quarter."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_input(spark, sf_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out"))
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the training quality filter."""
    quality = evaluate_quality(read_input(spark, sf_dir, "documents"))
    return quality.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot across `SHARDS` shards balanced by byte size.

    Changing the shard count moves every boundary, so `grown_shard` cannot be precomputed.
    """
    return assign_shards(read_input(spark, sf_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    tokenized = bpe.round_trip(
        read_input(spark, sf_dir, "documents"),
        get_tokenizer_path(WORD_BPE_TOKENIZER_FILE),
    )
    return tokenized.select(
        "doc_id",
        (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose ID is divisible by 100."""
    vectors = read_input(spark, sf_dir, "embeddings")
    return search(
        build_index(vectors), vectors.filter(col("vec_id") % 100 == 0), neighbours=10
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its strict spans."""
    detector = train_detector(generate_synthetic_examples(spark))
    detections = detect_pii(read_input(spark, sf_dir, "documents"), detector)
    strict_spans = F.filter("spans", lambda span: span.strict)
    return detections.select(
        "doc_id",
        *(_count_spans(strict_spans, kind).alias(f"n_{kind}") for kind in STRICT_KINDS),
        sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _count_spans(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
