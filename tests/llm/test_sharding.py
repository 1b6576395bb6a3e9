"""Test that shards are balanced and contiguous under skew, and that writes preserve all rows."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from scorebox.llm import queries
from scorebox.llm.__main__ import main
from scorebox.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support.tables import rows_of


def make_skewed_corpus(hot_row: tuple) -> list[tuple]:
    rng = random.Random(1)
    rows = [(n, generate_text(rng, rng.randint(1, 40))) for n in range(3000)]
    return rows + [(hot_row[0] or 5000 + n, hot_row[1]) for n in range(1500)]


def assert_balanced_and_contiguous(assignments, num_shards: int) -> None:
    sizes, slots = Counter(), defaultdict(list)
    for shard, slot, size in rows_of(assignments, "shard", "slot", "size"):
        sizes[shard] += size
        slots[shard].append(slot)
    mean = sizes.total() / num_shards
    tolerance = max(0.005 * mean, max(assignments["size"].to_pylist()))
    assert set(sizes) <= set(range(num_shards))
    assert all(abs(sizes[shard] - mean) <= tolerance for shard in range(num_shards))
    assert all(
        sorted(slot_ids) == list(range(len(slot_ids))) for slot_ids in slots.values()
    )


@pytest.mark.parametrize(
    "hot_row", [(None, "one text " * 12), (77, "one whole row " * 8)]
)
def test_hot_key_is_split_across_shards(spark, hot_row):
    assignments = assign_shards(
        documents(spark, make_skewed_corpus(hot_row)), 7, range_rows=200
    ).toArrow()

    assert len(assignments) == 4500
    assert_balanced_and_contiguous(assignments, 7)


def test_small_duplicate_groups_are_colocated(spark):
    rows = [(n, f"text {n // 3}") for n in range(6000)]

    assignments = rows_of(
        assign_shards(documents(spark, rows), 5), "text_crc32", "shard"
    )

    assert len(set(assignments)) == 2000


def test_assigns_all_edge_case_rows_with_excess_shards(spark):
    rows = make_edge_case_rows()

    assignments = assign_shards(documents(spark, rows), 24).toArrow()

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(rows_of(assignments, "doc_id", "size", "text_crc32")) == Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert_balanced_and_contiguous(assignments, 24)


def test_written_shards_are_balanced_and_preserve_all_rows(spark, tmp_path):
    docs = documents(spark, make_skewed_corpus((None, "one text " * 12)))

    write_shards(docs, str(tmp_path / "shards"), 4)

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(rows_of(written_df.drop("shard"))) == Counter(rows_of(docs))
    sizes = Counter()
    for shard, text in rows_of(written_df, "shard", "text"):
        sizes[shard] += len(text) + 8
    assert len(sizes) == 4 and max(sizes.values()) < 1.011 * min(sizes.values())


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_cli_shards_sample_by_byte_size(spark, sample, tmp_path):
    main(["document_shards", "--tables", sample, "--output", str(tmp_path / "placed")])

    assignments = spark.read.parquet(str(tmp_path / "placed")).toArrow()
    assert set(rows_of(assignments, "law", "grown_shard")) == {("bytes", None)}
    assert_balanced_and_contiguous(assignments, queries.SHARDS)
