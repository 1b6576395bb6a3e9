"""Test that approximate aggregates stay within their documented error bounds."""

import pytest

from scorebox.analytics import estimates, queries
from scorebox.sources.store import read_tables
from tests.support.tables import rows_of, run_sql, sorted_rows

EXACT_PLAYER_COUNTS_SQL = """
    SELECT format, season, count(*) // 3, count(DISTINCT player),
        count(DISTINCT (batter, bowler)) FILTER (batter IS NOT NULL AND bowler IS NOT NULL)
    FROM (
        SELECT *, upper(match_type) AS format, unnest([batter, non_striker, bowler]) AS player
        FROM dw_match_innings JOIN dw_match_info USING (match_id)
        WHERE match_type IS NOT NULL AND season IS NOT NULL
    )
    GROUP BY format, ROLLUP (season)
"""

ALL_SCORES_SQL = """
    SELECT format, gender, list(score)
    FROM (
        SELECT upper(match_type) AS format, gender, coalesce(sum(runs_batter), 0)::BIGINT AS score
        FROM dw_match_innings JOIN dw_match_info USING (match_id)
        WHERE batter IS NOT NULL
        GROUP BY match_id, inning_id, batter, format, gender
    )
    GROUP BY ALL
"""


def assert_close_to_exact_counts(estimated_df, folder: str) -> None:
    exact_rows = sorted_rows(run_sql(folder, EXACT_PLAYER_COUNTS_SQL))
    for estimated_row, exact_row in zip(
        sorted_rows(estimated_df), exact_rows, strict=True
    ):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=3)


@pytest.mark.parametrize("tables", ["large_sample", "awkward", "empty"])
def test_distinct_player_counts_are_within_five_percent(request, spark, tables):
    folder = request.getfixturevalue(tables)

    assert_close_to_exact_counts(queries.approx_distinct_players(spark, folder), folder)


def test_merges_sketches_from_separate_loads(spark, store, sample):
    deliveries, matches = read_tables(
        spark, sample, "dw_match_innings", "dw_match_info"
    )
    sketches = store["season_sketches"]

    for predicate in ("inning_id = 1", "inning_id <> 1"):
        sketches.append(
            estimates.season_sketches(deliveries.filter(predicate), matches)
        )

    assert_close_to_exact_counts(
        estimates.estimate_distinct_players(sketches.read()), sample
    )


@pytest.mark.parametrize("tables", ["large_sample", "awkward", "empty"])
def test_percentiles_are_observed_scores_within_rank_error(request, spark, tables):
    folder = request.getfixturevalue(tables)
    scores_by_group = {
        row[:2]: row[2] for row in rows_of(run_sql(folder, ALL_SCORES_SQL))
    }

    actual = {
        row[:2]: row[2:]
        for row in rows_of(queries.approx_score_percentiles(spark, folder))
    }

    assert actual.keys() == scores_by_group.keys()
    for group, scores in scores_by_group.items():
        innings_count, max_score, *percentiles = actual[group]
        assert (innings_count, max_score) == (len(scores), max(scores))
        for quantile, value in zip(
            estimates.PERCENTILES.values(), percentiles, strict=True
        ):
            assert value in scores
            assert (
                sum(score <= value for score in scores)
                >= (quantile - 0.005) * innings_count
            )
            assert (
                sum(score < value for score in scores)
                <= (quantile + 0.005) * innings_count
            )
