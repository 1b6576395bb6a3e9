"""Test batter similarity and style clustering against profiles computed in SQL."""

import numpy as np
import pytest

from scorebox.models import queries, styles
from tests.support.tables import rows_of, run_sql, sorted_rows

BATTER_PROFILES_SQL = """
    SELECT batter, count(*), avg((runs_batter = 0)::INT), avg((runs_batter = 1)::INT),
        avg((runs_batter = 2)::INT), avg((runs_batter = 4)::INT), avg((runs_batter = 6)::INT)
    FROM dw_match_innings JOIN dw_match_info USING (match_id)
    WHERE upper(match_type) = 'T20' AND extra_type IS DISTINCT FROM 'wides'
        AND batter IS NOT NULL AND runs_batter IS NOT NULL
    GROUP BY batter
    HAVING count(*) >= 60
"""


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_returns_five_nearest_neighbours_per_batter(request, spark, tables):
    folder = request.getfixturevalue(tables)
    profiles = {
        name: np.array(shares)
        for name, _, *shares in rows_of(run_sql(folder, BATTER_PROFILES_SQL))
    }

    actual = sorted_rows(queries.similar_batters(spark, folder))

    assert len(actual) == len(profiles) * min(5, len(profiles) - 1)
    assert len({(name, neighbour) for name, _, neighbour, _ in actual}) == len(actual)
    for name, rank, neighbour, distance in actual:
        distances = {
            other: np.linalg.norm(profiles[name] - vec)
            for other, vec in profiles.items()
        }
        assert neighbour != name
        assert distance == pytest.approx(distances[neighbour])
        assert distance == pytest.approx(sorted(distances.values())[rank])


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_four_style_clusters_explain_most_variance(request, spark, tables):
    folder = request.getfixturevalue(tables)
    profiles = sorted_rows(run_sql(folder, BATTER_PROFILES_SQL))
    points = np.array(
        [(dot, single, four + six) for _, _, dot, single, _, four, six in profiles]
    )

    clusters_df = queries.batter_style_clusters(spark, folder)

    actual = sorted_rows(clusters_df)
    actual_centroids = sorted_rows(styles.style_centres(clusters_df))
    assert [row[:2] for row in actual] == [row[:2] for row in profiles]
    assert np.allclose([row[2:5] for row in actual], points)
    labels = np.array([row[5] for row in actual])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert np.allclose(
        actual_centroids, np.column_stack([range(4), np.bincount(labels), centroids])
    )
    nearest_labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest_labels == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("batters, different", [(0, 0), (1, 1), (3, 1), (2, 2), (9, 3)])
def test_fewer_than_k_distinct_profiles_each_form_a_cluster(spark, batters, different):
    shares = (f"id % {different} / 10 AS {name}" for name in styles.STYLE_FEATURES)
    profiles_df = spark.range(batters).selectExpr(
        "string(id) AS player_name", "60L AS balls", *shares
    )

    assignments = rows_of(
        styles.cluster_batting_styles(profiles_df), "style", "dot_share"
    )

    assert len(assignments) == batters
    assert sorted(style for style, _ in set(assignments)) == list(range(different))
