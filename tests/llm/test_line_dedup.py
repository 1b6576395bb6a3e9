"""Test the suffix array against a naive sort, and line deduplication against brute-force search."""

import os
import random

import pytest
from pyspark.sql.functions import lit

from scorebox.llm.line_dedup import remove_duplicate_lines, apply_line_dedup
from scorebox.llm.suffix_array import sort_suffixes
from scorebox.sources.scratch import Workspace
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, make_edge_case_rows
from tests.support.tables import rows_of, sorted_rows


@pytest.fixture(scope="module")
def sliced(spark):
    """A session with AQE coalescing disabled, so even small sorts span multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


def brute_force_deduplicate(texts: list[str], min_chars: int) -> list[str]:
    seen_suffixes, deduplicated = [], []
    for text in texts:
        lines, deleted = text.split("\n"), set()
        for start in range(len(lines)):
            runs = (
                os.path.commonprefix([lines[start:], suffix])
                for suffix in seen_suffixes
            )
            run = max(runs, key=len, default=[])
            has_alnum = any(map(str.isalnum, "".join(run)))
            if has_alnum or sum(len(line) + 1 for line in run) >= min_chars:
                deleted.update(range(start, start + len(run)))
            seen_suffixes.append(lines[start:])
        deduplicated.append(
            "\n".join(line for pos, line in enumerate(lines) if pos not in deleted)
        )
    return deduplicated


def test_suffix_and_lcp_arrays_match_naive_sort(sliced):
    rng = random.Random(1)
    sequences = [rng.choices([3, 5], k=rng.randint(1, 14)) for _ in range(20)]
    sequences += [
        [3] * 11,
        [3] * 11,
        [3] * 8,
        [*range(40)],
        [*range(16)],
        [*range(39), 3],
    ]
    rows = [
        (n, pos, symbol)
        for n, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    symbols = sliced.createDataFrame(rows, "n int, at int, rank long")

    with Workspace(sliced) as workspace:
        suffixes, lcp = sort_suffixes(workspace, symbols, ["n"], "at")
        starts = rows_of(suffixes, "n", "at", "rank")
        ranked = {(rank, *sequences[n][pos:]) for n, pos, rank in starts}
        lcp_lengths = [length for _, length in sorted_rows(lcp, "rank", "lcp")]

    expected = sorted({tuple(sequences[n][pos:]) for n, pos, _ in rows})
    assert [suffix[1:] for suffix in sorted(ranked)] == expected
    assert lcp_lengths == [
        len(os.path.commonprefix(pair)) for pair in zip([(), *expected], expected)
    ]


@pytest.mark.parametrize(
    "lines",
    [
        ["", "}", "ab", "née", "a longer one", "a line long enough by itself"],
        ["", "}", "];", "«—»", "-" * 12, "=" * 28],
    ],
    ids=["words", "marks"],
)
def test_removes_only_long_or_alphanumeric_duplicate_runs(sliced, lines):
    rng = random.Random(2)
    texts = [
        "\n".join(
            rng.choices([*lines, f"only here {n}.{pos}"], [4, 4, 4, 3, 2, 1, 1])[0]
            for pos in range(rng.randint(1, 25))
        )
        for n in range(40)
    ]
    texts += [texts[3], "\n".join([lines[2]] * 15), f"new\n{texts[5]}\nnewer"]

    deduplicated = remove_duplicate_lines(
        documents(sliced, enumerate(texts)), min_chars=18
    )

    assert sorted_rows(deduplicated, "doc_id", "text") == list(
        enumerate(brute_force_deduplicate(texts, 18))
    )


def test_keeps_only_first_occurrence_of_short_alphanumeric_lines(spark):
    pages = [f"page {n}\n\nbody {n}\n}}\nend {n}" for n in range(30)]
    texts = [f"{page}\nAll rights reserved." for page in pages]
    texts += ["首页\nfirst\n7", "7\nsecond\n首页"]
    docs = documents(spark, enumerate(texts))
    expected = list(enumerate([texts[0], *pages[1:], texts[30], "second"]))

    assert sorted_rows(remove_duplicate_lines(docs), "doc_id", "text") == expected
    assert sorted_rows(apply_line_dedup(docs), "doc_id", "text") == expected


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    rows = [*make_edge_case_rows(), (1, long_text), (2, f"{long_text}\nthe end")]

    deduplicated = remove_duplicate_lines(documents(spark, rows)).toArrow()

    assert len(deduplicated) == len(rows)
    changed = [row for row in rows_of(deduplicated) if row[:2] not in rows]
    assert sorted(changed, key=str) == [
        (2, "the end", 30_001, 30_000, [{"start": 0, "end": 30_000}]),
        (None, "", 1, 1, [{"start": 0, "end": 1}]),
    ]
    assert {(9001, None, 0, 0), (9002, "", 1, 0)} <= {
        row[:4] for row in rows_of(deduplicated)
    }


def test_preserves_schema_and_drops_fully_duplicated_documents(spark):
    notice = "This notice stands under every page, and it is long enough."
    texts = [f"one\n{notice}", f"{notice}\ntwo\none", f"{notice}\n ", None, ""]
    docs = documents(spark, enumerate(texts)).withColumn(
        "n_chars", lit(-1).cast("long")
    )

    deduplicated = apply_line_dedup(docs)

    assert deduplicated.dtypes == docs.dtypes
    assert [
        (*row[:2], row[-1])
        for row in sorted_rows(deduplicated)
        if row[4:-1] == CONFLICTING_COLUMNS
    ] == [
        (0, texts[0], -1),
        (1, "two", 3),
        (3, None, -1),
        (4, "", -1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(documents(spark, [])).isEmpty()
