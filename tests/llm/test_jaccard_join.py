"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebox.definitions import read_sql
from scorebox.llm import jaccard_join, queries
from scorebox.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from scorebox.llm.prefix_tree import PrefixTree
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    replace_random_words,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
)
from tests.support.tables import run_sql, sorted_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard_join(
    rows: list[tuple], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    adjacency = [
        (
            {
                j
                for j, right in enumerate(shingle_sets)
                if 100 * len(left & right) >= threshold_pct * len(left | right)
            }
            if left
            else {i}
        )
        for i, left in enumerate(shingle_sets)
    ]
    expected = []
    for (doc_id, _), shingles, neighbors in zip(rows, shingle_sets, adjacency):
        component = neighbors
        while component != (
            expanded := set().union(*(adjacency[node] for node in component))
        ):
            component = expanded
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        expected.append(
            (doc_id, len(shingles), min(ids, default=None), len(neighbors) - 1)
        )
    return sort_nulls_first(expected)


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate near-threshold texts: star clusters, edit chains, excerpts and shared boilerplate."""
    rng = random.Random(seed)
    boilerplate, texts = generate_text(rng, 40), []
    for num_words in (30, 60, 120, 200):
        original = chained = generate_text(rng, num_words)
        for _ in range(12):
            chained = replace_random_words(rng, chained, 1 + num_words // 80)
            excerpt = " ".join(
                original.split()[: rng.randint(num_words // 2, num_words)]
            )
            texts += [
                replace_random_words(rng, original, rng.randrange(4)),
                chained,
                excerpt.upper(),
            ]
    texts += [
        f"{boilerplate}\n{generate_text(rng, rng.randrange(12))}" for _ in range(50)
    ]
    texts += ["a b", "A  b", "a b c", "a a a a a", "a a a a a a a", "é", "É"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sets(st.sampled_from([0, 1, 2, 3, 62, 63, 64, 65, 200]), min_size=1),
        min_size=1,
    ),
    st.sampled_from([30, 75, 100]),
)
def test_prefix_tree_matches_brute_force(sets, percent):
    unshared = np.arange(len(sets)) % 2
    sizes = np.array([len(tokens) for tokens in sets]) + unshared
    tree = PrefixTree(
        [np.array(sorted(tokens)) for tokens in sets], sizes, range(len(sets))
    )

    pairs = [
        (i, j)
        for i, similar in tree.matches(np.arange(len(sets)), percent)
        for j in similar
    ]

    assert sorted(pairs) == [
        (i, j)
        for i, left in enumerate(sets)
        for j, right in enumerate(sets)
        if 100 * len(left & right)
        >= percent * (len(left | right) + unshared[i] + unshared[j])
    ]


def test_components_and_link_counts_match_brute_force_with_edge_cases(spark):
    rows = generate_near_duplicates(seed=1) + make_edge_case_rows()

    assert sorted_rows(
        jaccard_groups(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_jaccard_join(rows)


@pytest.mark.parametrize("width, percent", [(5, 75), (2, 40)])
def test_splitting_large_clusters_into_blocks_preserves_links(cluster, width, percent):
    rng = random.Random(2)
    original = generate_text(rng, 200)
    near_duplicates = [
        (1000 + n, replace_random_words(rng, original, rng.choice([1, 1, 1, 2, 5, 9])))
        for n in range(120)
    ]
    rows = generate_near_duplicates(seed=2) + near_duplicates

    groups = jaccard_groups(documents(cluster, rows), width, percent, block_sets=16)

    assert sorted_rows(groups, *RESULT_COLUMNS) == brute_force_jaccard_join(
        rows, width, percent
    )


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of rows each join sends to its tiles."""
    original_tiles, counts = jaccard_join._tiles, []

    def record_row_count(*args):
        counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(jaccard_join, "_tiles", record_row_count)
    return counts


def test_dense_cluster_scales_linearly(spark, tile_rows):
    rng = random.Random(4)
    template = generate_text(rng, 80)
    rows = [(n, f"{template} page {n}") for n in range(600)] + [
        (600, replace_random_words(rng, template, 2))
    ]

    groups = jaccard_groups(documents(spark, rows), block_sets=10)

    assert sorted_rows(groups, *RESULT_COLUMNS) == brute_force_jaccard_join(rows)
    assert tile_rows[0] < 2 * len(rows)


def test_star_cluster_scales_linearly_without_link_counts(spark, tile_rows):
    rng = random.Random(5)
    original = generate_text(rng, 150)
    rows = list(
        enumerate(
            [*(replace_random_words(rng, original, 4) for _ in range(400)), original]
        )
    )

    groups = jaccard_groups(documents(spark, rows), block_sets=10, count_links=False)

    assert "n_links" not in groups.columns
    assert sorted_rows(groups, *RESULT_COLUMNS[:3]) == [
        row[:3] for row in brute_force_jaccard_join(rows)
    ]
    assert tile_rows[0] < 2 * len(rows)


def test_overlapping_clusters_match_brute_force_without_link_counts(spark):
    rng = random.Random(6)
    base_text = generate_text(rng, 200)
    originals = [
        base_text,
        replace_random_words(rng, base_text, 7),
        replace_random_words(rng, base_text, 16),
    ]
    near_duplicates = [
        replace_random_words(rng, rng.choice(originals), rng.randrange(10))
        for _ in range(200)
    ]
    rows = (
        generate_near_duplicates(seed=3)
        + list(enumerate(near_duplicates, 1000))
        + make_edge_case_rows(1_000)
    )

    groups = jaccard_groups(documents(spark, rows), block_sets=16, count_links=False)

    assert sorted_rows(groups, *RESULT_COLUMNS[:3]) == [
        row[:3] for row in brute_force_jaccard_join(rows)
    ]


def test_deduplicates_at_exact_similarity_threshold(spark):
    words = generate_text(random.Random(3), 12).split()
    # The texts have 8, 6 and 4 shingles: 6/8 meets the threshold, 4/6 does not.
    long, medium, short = (" ".join(words[:count]) for count in (12, 10, 8))
    rows = [
        (2, long),
        (1, medium),
        (1, medium),
        (3, short),
        (4, None),
        (5, None),
        (None, long),
    ]
    docs = documents(spark, rows)

    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert sorted_rows(deduplicated) == [
        (*row, None, None, *CONFLICTING_COLUMNS)
        for row in [(1, medium), (3, short), (4, None), (5, None)]
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(sample, read_sql(queries.near_duplicate_groups))

    assert sorted_rows(queries.near_duplicate_groups(spark, sample)) == sorted_rows(
        expected
    )
