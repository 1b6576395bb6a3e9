"""Opponent-adjusted ratings, solved jointly for all teams or players."""

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    cosh,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    split,
    stack,
)

from scorebox.analytics.teams import explode_by_team
from scorebox.functions import scoring
from scorebox.operators.conjugate_gradients import conjugate_gradients
from scorebox.operators.fixed_point import solve_linear
from scorebox.operators.joins import skew_safe_join
from scorebox.sources.scratch import Workspace, materialize

# Every team is credited with this many wins and as many losses against a team of strength 1.
PRIOR_RESULTS = 5

# Far from strength 1 the prior's curvature vanishes and only opponents constrain a team's rating.
# Approximate that constraint by flooring the curvature at this fraction of the Hessian diagonal.
_MIN_PRIOR_CURVATURE = 1e-5
_ROUNDING_TOLERANCE = 1e-12

DAMPING = 0.85

# Shrink each player's effect towards 0, equivalent to adding this many average balls.
SHRINKAGE_BALLS = 100


def fit_team_strengths(matches: DataFrame, tolerance: float = 0.004) -> DataFrame:
    """Fit Bradley-Terry strengths, where `a` beats `b` with probability `a / (a + b)`.

    The prior keeps unbeaten teams' strengths finite and fixes the scale of disconnected groups.
    The loss is convex in log strength, so Newton's method with backtracking line search converges
    for any league. Each step is solved by conjugate gradients. `tolerance` is relative.
    """
    results = explode_by_team(matches).filter(col("won") | col("lost"))
    pairs = results.groupBy(
        col("team_id").alias("node"), col("opponent_id").alias("source")
    )
    matchups = pairs.agg(count("*").alias("games"), count_if("won").alias("wins"))
    with Workspace(matches.sparkSession) as workspace:
        matchups = workspace.store(matchups)
        initial_values = matchups.select("node", lit(0.0).alias("value")).distinct()
        fit = _StrengthFit.at(workspace, matchups, initial_values)
        while fit.error > tolerance:
            step = conjugate_gradients(workspace, fit.teams, fit.links, reduction=0.1)
            max_loss = fit.loss * (1 + _ROUNDING_TOLERANCE)
            for halvings in itertools.count():
                workspace.discard(fit.teams, fit.links)
                trial_values = step.select(
                    "node", (col("value") + col("x") * 0.5**halvings)
                )
                fit = _StrengthFit.at(workspace, matchups, trial_values)
                if fit.loss <= max_loss:
                    break
            workspace.discard(step)
        strength = exp("value").alias("strength")
        ratings = fit.teams.select(
            col("node").alias("team_id"), "games", "wins", strength
        )
        return materialize(ratings, "team-strengths")


class _StrengthFit(NamedTuple):
    """The Newton system, `loss` and `error` bound evaluated at a given set of log strengths."""

    teams: DataFrame
    links: DataFrame
    loss: float
    error: float

    @classmethod
    def at(
        cls, workspace: Workspace, matchups: DataFrame, log_strengths: DataFrame
    ) -> "_StrengthFit":
        joined = matchups.join(log_strengths.toDF("source", "opposing"), "source")
        joined = joined.join(log_strengths.toDF("node", "value"), "node")
        log_odds = col("value") - col("opposing")
        edges = workspace.store(
            joined.withColumns(_loss_terms(log_odds, col("wins"), col("games")))
        )
        prior = _loss_terms(col("value"), lit(PRIOR_RESULTS), lit(2 * PRIOR_RESULTS))
        teams = edges.groupBy("node", "value").agg(
            *(F.sum(name).alias(name) for name in ("games", "wins")),
            # Halve the loss because each matchup appears once per team.
            (F.sum("loss") / 2 + prior["loss"]).alias("loss"),
            (F.sum("target") + prior["target"]).alias("target"),
            (F.sum("coefficient") + prior["coefficient"]).alias("diagonal"),
        )
        # Worst case: all opponents share the same error, so only the prior's curvature corrects it.
        curvature = greatest(
            prior["coefficient"], _MIN_PRIOR_CURVATURE * col("diagonal")
        )
        teams, (loss, error) = workspace.measure(
            teams, F.sum("loss"), F.max(F.abs("target") / curvature)
        )
        return cls(teams, edges, loss or 0.0, error or 0.0)


def _loss_terms(log_odds: Column, wins: Column, games: Column) -> dict[str, Column]:
    """Return the loss, negative gradient and curvature for `wins` out of `games` at `log_odds`."""

    def log_loss(margin: Column) -> Column:
        return greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))

    return {
        "loss": wins * log_loss(log_odds) + (games - wins) * log_loss(-log_odds),
        "target": wins - games / (1 + exp(-log_odds)),
        "coefficient": games * (_ROUNDING_TOLERANCE + 1 / (2 + 2 * cosh(log_odds))),
    }


def compute_dismissal_pagerank(
    deliveries: DataFrame, tolerance: float = 0.0009
) -> DataFrame:
    """Compute PageRank on a graph with edges from players to the bowlers who dismissed them.

    Redistributing the rank of dangling nodes (players never dismissed) only scales all scores
    uniformly, so that term is omitted and scores are normalized to sum to 1 instead. `tolerance`
    is relative.
    """
    dismissals = materialize(
        deliveries.filter(
            scoring.is_bowler_wicket() & (col("out_player") != col("bowler"))
        )
        .groupBy(col("bowler").alias("node"), col("out_player").alias("source"))
        .count(),
        "duels",
    )
    players = materialize(
        dismissals.selectExpr(
            "stack(2, node, count, 0L, source, 0L, count) AS (node, won, lost)"
        )
        .groupBy("node")
        .agg(F.sum("won").alias("victims"), F.sum("lost").alias("times_out"))
        .withColumns(
            {
                "constant": lit(1.0),
                "weight": 1 / (1 + col("victims")),
                # Normalizing by the sum can double the relative error.
                "sensitivity": lit(2.0),
            }
        ),
        "duellists",
    )
    # Names compress so well that Spark would otherwise broadcast hundreds of thousands of rows.
    out_degrees = players.select(col("node").alias("source"), "times_out").hint(
        "shuffle_hash"
    )
    edges = skew_safe_join(dismissals, out_degrees, "source").select(
        "node",
        "source",
        (DAMPING * col("count") / col("times_out")).alias("coefficient"),
    )
    solution = solve_linear(players, edges, tolerance, sweeps=6)
    return solution.select(
        col("node").alias("player_name"),
        "victims",
        "times_out",
        (col("value") / solution.select(F.sum("value")).scalar()).alias("score"),
    )


def fit_adjusted_ratings(
    deliveries: DataFrame, matches: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Estimate runs per ball for each batter and bowler against average opposition.

    Fits a ridge regression that models runs per ball as the global mean plus a batter effect and
    a bowler effect. `tolerance` is relative to the mean.
    """
    pairs = materialize(
        deliveries.dropna(subset=["batter", "bowler", "runs_batter"])
        .filter(scoring.is_ball_faced())
        .groupBy("match_id", "batter", "bowler")
        .agg(count("*").alias("balls"), F.sum("runs_batter").alias("runs"))
        .join(matches, "match_id", "left_semi")
        .groupBy("batter", "bowler")
        .agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs")),
        "pairs",
    )
    mean = pairs.agg(F.sum("runs") / F.sum("balls")).first()[0] or 0.0
    batter, bowler = (concat(lit(f"{role}:"), role) for role in ("batter", "bowler"))
    symmetric_pairs = pairs.select(
        stack(lit(2), batter, bowler, bowler, batter).alias("node", "source"),
        "balls",
        "runs",
    )
    weight = F.sum("balls") + SHRINKAGE_BALLS
    players = materialize(
        symmetric_pairs.groupBy("node").agg(
            F.sum("balls").alias("balls"),
            weight.alias("weight"),
            ((F.sum("runs") - mean * F.sum("balls")) / weight).alias("constant"),
            (weight / SHRINKAGE_BALLS).alias("sensitivity"),
        ),
        "players",
    )
    edges = symmetric_pairs.join(players.select("node", "weight"), "node").select(
        "node", "source", (-col("balls") / col("weight")).alias("coefficient")
    )
    solution = solve_linear(players, edges, tolerance * abs(mean))
    role_and_name = split("node", ":", 2)
    return solution.select(
        role_and_name[0].alias("role"),
        role_and_name[1].alias("player_name"),
        "balls",
        (mean + col("value")).alias("adjusted_runs_per_ball"),
    )
