"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "id_key",
        "text_key",
        "size",
        "rank",
        "group",
        "x",
        "runs",
        "spans",
        "ids",
        "length",
    ),
    *(
        "serial",
        "range",
        "score",
        "kept",
        "shingles",
        "new_text",
        "pos",
        "col",
        "_value",
        "a.b",
    ),
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a `CORPUS_SCHEMA` DataFrame plus `CONFLICTING_COLUMNS`; trailing fields are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(CORPUS_SCHEMA.names, row)) for row in rows], CORPUS_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(num_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMNS`, each with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(
    rng: random.Random, num_words: int, consonants: str = "bcdfghlmnprst"
) -> str:
    """Generate `num_words` random words of one to four syllables each."""
    return " ".join(
        "".join(
            rng.choice(consonants) + rng.choice("aeiou")
            for _ in range(rng.randint(1, 4))
        )
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with up to `num_edits` words replaced at random."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return null, empty and very long texts, null and duplicate IDs, and duplicate rows."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 70)
    shared_text = generate_text(rng, 80)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r\n"),
        (9004, generate_text(rng, long_text_words)),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, shared_text),
        (9006, generate_text(rng, 90)),
        (None, shared_text),
        (None, generate_text(rng, 60)),
        (None, None),
        (-5, "𝔘ñé\u00a0x \u2003 É"),
    ]


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort `rows` in ascending order with nulls first, matching `sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
