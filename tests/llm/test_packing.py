"""Test that every token is packed exactly once and the genetic algorithm outperforms best fit."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorebox.llm import queries
from scorebox.llm.bin_genetics import Island
from scorebox.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from scorebox.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import rows_of, sorted_rows, read_table_rows

# Best-fit decreasing uses 11 bins of capacity 100 for these lengths; the optimum is 9.
BEST_FIT_WORST_CASE = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(queries.PACKING_TOKENIZER_FILE)


def get_expected_chunks(
    tokenizer_path: str, rows: list[tuple], capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


def get_sequence_lengths(packed) -> list[int]:
    """Return each sequence's token count, asserting its chunks are contiguous from offset 0."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def test_assembled_sequences_match_layout_with_edge_cases(spark, path):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, rng.randint(1, 90))) for n in range(200)
    ] + make_edge_case_rows(5_000)
    rows += [(300 + n, " a" * n) for n in (62, 63, 64, 127)]
    chunks = tokenize_and_split(documents(spark, rows), path, capacity=64, end_id=2)

    packed = pack_pieces(chunks, 64, EvolutionConfig(pool_size=50))

    layout = packed.toArrow()
    assert Counter(rows_of(layout, *chunks.columns)) == Counter(
        get_expected_chunks(path, rows, 64)
    )
    assert max(get_sequence_lengths(layout)) <= 64
    sequences = dict(rows_of(assemble_sequences(packed), "sequence_id", "ids"))
    for sequence_id, offset, ids in rows_of(layout, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_crossover_produces_valid_packings():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 100, 300)
    island = Island(lengths, 100, rng)
    packing, *_, other_parent = island.founders(12)

    for _ in range(200):
        packing = island.crossover(packing, other_parent)
        assert (np.bincount(packing.bin_of, lengths) == packing.loads).all()
        assert 0 < packing.loads.min() and packing.loads.max() <= 100


def test_genetic_algorithm_outperforms_best_fit(spark):
    lengths = BEST_FIT_WORST_CASE * 3
    (best_fit,) = Island(np.array(lengths), 100, np.random.default_rng(1)).founders(1)
    chunks = spark.createDataFrame([(length,) for length in lengths], "length long")

    sequence_lengths = get_sequence_lengths(pack_pieces(chunks, 100))

    assert len(best_fit.loads) == 33
    assert (
        len(sequence_lengths) <= 28
        and max(sequence_lengths) <= 100
        and sum(sequence_lengths) == sum(lengths)
    )


def test_chunks_with_invalid_lengths_are_unassigned(spark):
    chunks = spark.createDataFrame([(None,), (0,), (11,)], "tokens long")
    chunks = (
        with_conflicting_columns(chunks)
        .drop("length")
        .withColumnRenamed("tokens", "length")
    )

    assert (
        rows_of(pack_pieces(chunks, 10), "sequence_id", "offset") == [(None, None)] * 3
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.compute_sequence_layout(documents(spark, [])).isEmpty()


def test_sample_packing_is_within_half_percent_of_lower_bound(spark, sample, path):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    ]

    layout = queries.packed_sequences(spark, sample).toArrow()

    assert sorted_rows(
        layout, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in get_expected_chunks(path, rows, 1024)
    )
    sequence_lengths = get_sequence_lengths(layout)
    assert (
        max(sequence_lengths) <= 1024
        and len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 1024
    )
