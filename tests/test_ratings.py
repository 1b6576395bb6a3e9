"""Test the rating models against single-machine reference implementations."""

import logging
from collections import Counter, defaultdict

import numpy as np
import pytest

from scorebox.functions.scoring import UNCREDITED_DISMISSALS
from scorebox.models import elo, queries
from scorebox.models.ratings import compute_dismissal_pagerank, fit_team_strengths
from scorebox.sources import scratch
from tests.support.tables import make_df, rows_of, run_sql, sorted_rows

MATCH_RESULTS_SQL = """
    SELECT match_winner_id, team1_id + team2_id - match_winner_id, match_date
    FROM dw_match_info
    WHERE team1_id <> team2_id AND match_winner_id IN (team1_id, team2_id)
    ORDER BY match_date, match_id
"""

BOWLER_DISMISSALS_SQL = f"""
    SELECT bowler, out_player
    FROM dw_match_innings
    WHERE bowler <> out_player AND lower(dismissal_kind) NOT IN {UNCREDITED_DISMISSALS}
"""

T20_BALLS_SQL = """
    SELECT batter, bowler, runs_batter
    FROM dw_match_innings JOIN dw_match_info USING (match_id)
    WHERE upper(match_type) = 'T20' AND extra_type IS DISTINCT FROM 'wides'
        AND batter IS NOT NULL AND bowler IS NOT NULL AND runs_batter IS NOT NULL
"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_elo_matches_sequential_computation(spark, folder, caplog):
    games = [
        (winner, loser)
        for winner, loser, date in rows_of(run_sql(folder, MATCH_RESULTS_SQL))
        if date
    ]
    history = defaultdict(lambda: [1500.0])
    for winner, loser in games:
        delta = 20 / (1 + 10 ** ((history[winner][-1] - history[loser][-1]) / 400))
        history[winner].append(history[winner][-1] + delta)
        history[loser].append(history[loser][-1] - delta)

    with caplog.at_level(logging.DEBUG, elo.log.name):
        ratings_df = queries.team_elo_ratings(spark, folder)

    (slices, passes), *_ = (
        record.args for record in caplog.records if record.name == elo.log.name
    )
    assert passes <= max(slices / 2, 12)
    assert {team: metrics for team, *metrics in rows_of(ratings_df)} == {
        team: pytest.approx([len(values) - 1, values[-1], max(values)], abs=1e-7)
        for team, values in history.items()
    }


def test_team_strengths_are_within_one_percent(spark, folder):
    games = [
        (winner, loser)
        for winner, loser, _ in rows_of(run_sql(folder, MATCH_RESULTS_SQL))
    ]
    played = Counter(team for game in games for team in game)
    wins = Counter(winner for winner, _ in games)
    strength = dict.fromkeys(played, 1.0)
    for _ in range(1_000):
        denominator = {team: 10 / (value + 1) for team, value in strength.items()}
        for game in games:
            for team in game:
                denominator[team] += 1 / (strength[game[0]] + strength[game[1]])
        strength = {team: (wins[team] + 5) / denominator[team] for team in played}

    ratings_df = queries.team_strength_ratings(spark, folder)

    assert {team: metrics for team, *metrics in rows_of(ratings_df)} == {
        team: [played[team], wins[team], pytest.approx(strength[team], rel=0.01)]
        for team in played
    }


def test_team_strengths_for_chain_of_one_sided_results_are_within_one_percent(spark):
    num_teams, games_per_pair = 61, 300
    games = [
        {"team1_id": n, "team2_id": n + 1, "match_winner_id": n}
        for n in range(num_teams - 1)
    ]

    # Expected upsets in each adjacent pair must offset the prior's gradient over all higher teams.
    def compute_log_strengths(top_log_strength: float) -> list[float]:
        values, upsets = [top_log_strength], 0.0
        while len(values) <= num_teams // 2:
            upsets += 5 * np.tanh(values[-1] / 2)
            values.append(values[-1] - np.log(games_per_pair / upsets - 1))
        return values

    low, high = 30.0, 50.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if compute_log_strengths(mid)[-1] < 0 else (low, mid)
    upper_half = compute_log_strengths(low)
    expected = np.exp([*upper_half, *(-value for value in upper_half[-2::-1])])

    ratings_df = fit_team_strengths(
        make_df(spark, "dw_match_info", games * games_per_pair)
    )

    assert [row[-1] for row in sorted_rows(ratings_df)] == pytest.approx(
        expected, rel=0.01, abs=0
    )


def test_player_duel_rank_matches_pagerank_within_tolerance(spark, folder):
    dismissals = rows_of(run_sql(folder, BOWLER_DISMISSALS_SQL))
    player_index = {
        name: i for i, name in enumerate({name for pair in dismissals for name in pair})
    }
    size = len(player_index)
    counts = np.zeros((size, size))
    for bowler, batter in dismissals:
        counts[player_index[bowler], player_index[batter]] += 1
    transition_matrix = np.where(counts.any(axis=0), counts, 1)
    transition_matrix /= transition_matrix.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix, np.full(size, 0.15 / size)
    )

    ranks_df = queries.player_duel_rank(spark, folder)

    assert {name: metrics for name, *metrics in rows_of(ranks_df)} == {
        name: [counts[i].sum(), counts[:, i].sum(), pytest.approx(scores[i], rel=0.001)]
        for name, i in player_index.items()
    }


def test_pagerank_does_not_broadcast_scores_for_large_graph(spark, broadcasts):
    num_bowlers = 20_000
    deliveries_df = spark.range(num_bowlers).selectExpr(
        "concat('Bowler ', id) AS bowler",
        "'Ann' AS out_player",
        "'bowled' AS dismissal_kind",
    )

    scores = dict(
        rows_of(compute_dismissal_pagerank(deliveries_df), "player_name", "score")
    )

    base = 1 / (num_bowlers + 1.85)
    assert scores.pop("Ann") == pytest.approx(base)
    assert list(scores.values()) == pytest.approx(
        [base * (1 + 0.85 / num_bowlers)] * num_bowlers
    )
    broadcasts.assert_not_called()


def test_pagerank_avoids_auto_broadcast_joins_for_large_graph(
    spark, monkeypatch, capsys
):
    num_players = 20_000
    original_write = scratch._written
    cycle_df = spark.range(num_players).selectExpr(
        "concat('Player ', id) AS bowler",
        f"concat('Player ', (id + 1) % {num_players}) AS out_player",
        "'bowled' AS dismissal_kind",
    )

    def explain_and_write(session, df, path):
        df.explain()
        return original_write(session, df, path)

    monkeypatch.setattr(scratch, "_written", explain_and_write)

    scores = [
        score for (score,) in rows_of(compute_dismissal_pagerank(cycle_df), "score")
    ]

    plans = capsys.readouterr().out
    assert scores == pytest.approx([1 / num_players] * num_players)
    assert "Join" in plans
    assert plans.count("BroadcastExchange") == 0


def test_adjusted_ratings_match_ridge_regression_within_tolerance(spark, folder):
    balls = rows_of(run_sql(folder, T20_BALLS_SQL))
    mean = np.mean([runs for *_, runs in balls])
    ball_counts = Counter(
        player for ball in balls for player in zip(["batter", "bowler"], ball)
    )
    player_index = {player: i for i, player in enumerate(ball_counts)}
    normal_matrix = 100 * np.eye(len(player_index))
    residuals = np.zeros(len(player_index))
    for batter, bowler, runs in balls:
        pair = [player_index["batter", batter], player_index["bowler", bowler]]
        normal_matrix[np.ix_(pair, pair)] += 1
        residuals[pair] += runs - mean
    effects = np.linalg.solve(normal_matrix, residuals)

    ratings_df = queries.adjusted_player_ratings(spark, folder)

    assert {(role, name): metrics for role, name, *metrics in rows_of(ratings_df)} == {
        player: [ball_counts[player], pytest.approx(mean + effects[i], rel=0.005)]
        for player, i in player_index.items()
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.team_elo_ratings,
        queries.team_strength_ratings,
        queries.player_duel_rank,
        queries.adjusted_player_ratings,
    ],
)
def test_empty_warehouse_produces_no_ratings(spark, empty, query):
    assert query(spark, empty).isEmpty()
