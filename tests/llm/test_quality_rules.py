"""Test quality metrics against a reference, MCD robustness to outliers, and quality filtering."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from scorebox.llm import queries
from scorebox.llm.quality_rules import (
    COUNT_COLUMNS,
    evaluate_quality,
    filter_by_quality,
)
from scorebox.llm.robust_covariance import chi_square_quantile, fit_mcd
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
)
from tests.support.tables import rows_of, sorted_rows, read_table_rows


def reference_quality_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)
    }
    symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbols,
        duplicate_lines,
        len(repeated),
        failed,
    )


def test_metrics_match_reference_and_small_corpus_uses_only_fixed_thresholds(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "#<",
        "𝔘",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "\x1c",
        "\u2028",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(300)
    ]
    phrase = " ".join(map(str, range(13)))
    rows += [
        (-1, f"{phrase} {generate_text(rng, 26)} {phrase}"),
        (-2, "a a a a"),
        *make_edge_case_rows(),
    ]

    result = evaluate_quality(documents(spark, rows)).toArrow()

    assert sorted_rows(
        result, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == sort_nulls_first(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    outcomes = set(rows_of(result, "base_failed", "kept", "distance"))
    assert outcomes == {(True, False, None), (False, True, None)}


def test_mcd_is_robust_to_twenty_percent_outliers(cluster):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 4]])
    centers, rows = [(0, 0, 0), (5, -5, 20)], []
    for scope, center in enumerate(centers):
        points = rng.multivariate_normal(center, covariance, 4000)
        points[:800] += (4, -4, 0)
        rows += [(scope, point) for point in points.tolist()]
    points = cluster.createDataFrame(
        [*rows, (2, [0.0] * 3)], "scope long, x array<double>"
    )

    fits = sorted_rows(fit_mcd(points, [0.01] * 3, support=0.75, min_points=10))

    assert [fit[1] for fit in fits] == [pytest.approx(c, abs=0.15) for c in centers]
    for _, _, precision in fits:
        scatter = np.linalg.inv(np.reshape(precision, (3, 3)))
        assert scatter / scatter[0, 0] == pytest.approx(covariance, abs=0.5)
        assert scatter[0, 1] > 0.7


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_filters_outliers_per_language_and_source(spark):
    rng = random.Random(2)

    def make_text() -> str:
        return generate_text(rng, rng.randint(60, 200))

    inliers = [(n, make_text(), "aa", "web") for n in range(80)]
    inliers += [(100 + n, make_text().upper(), None, "telegrams") for n in range(40)]
    inliers += [
        (200, make_text(), "aa", None),
        (None, make_text(), "zz", "web"),
        inliers[0],
    ]
    outliers = [
        (300 + n, "### ".join(make_text().split()), "aa", "web") for n in range(10)
    ]
    outliers += [(400, make_text().upper(), "aa", "web")] * 500
    outliers += [
        (0, inliers[0][1], None, "telegrams"),
        (402, make_text().upper(), "aa", "rare"),
    ]
    docs = documents(spark, [*inliers, *outliers, (500, "too short"), (501, None)])

    filtered_df = filter_by_quality(docs)

    assert filtered_df.columns == docs.columns
    assert sorted_rows(filtered_df) == sort_nulls_first(
        (*row, *CONFLICTING_COLUMNS) for row in inliers
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(documents(spark, [])).isEmpty()


def test_quality_predictions_match_sample_labels(spark, sample):
    labels = {
        row["doc_id"]: bool(row["quality"]) for row in read_table_rows(sample, "labels")
    }

    result = rows_of(
        queries.document_quality(spark, sample), "doc_id", "base_failed", "kept"
    )

    correct = [
        kept == labels[key]
        for key, failed, kept in result
        if key in labels and not failed
    ]
    assert np.mean(correct) > 0.98
