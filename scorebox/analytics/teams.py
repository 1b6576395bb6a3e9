"""Team results and scoring analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    struct,
    when,
    zeroifnull,
)

from scorebox.functions import scoring
from scorebox.functions.scoring import run_rate, total
from scorebox.operators.joins import skew_safe_join
from scorebox.operators.sequences import find_consecutive_runs
from scorebox.sources.scratch import materialize
from scorebox.warehouse.dimensions import with_team_names

POINTS_FOR_WIN = 2
POINTS_FOR_NO_RESULT = 1


def explode_by_team(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per team, with `team_id`, `opponent_id`, `won` and `lost`.

    Matches without two distinct teams are dropped. Both flags are false if there is no winner.
    """
    winner = col("match_winner_id")
    return (
        matches.filter(col("team1_id") != col("team2_id"))
        .withColumn("team_id", explode(array("team1_id", "team2_id")))
        .withColumn("opponent_id", scoring.opponent_of("team_id"))
        .withColumn("won", winner.eqNullSafe(col("team_id")))
        .withColumn("lost", winner.eqNullSafe(col("opponent_id")))
    )


def head_to_head(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate head-to-head results per team pair, match type and gender.

    Team IDs that share a name are treated as one team.
    """
    named_matches = with_team_names(
        matches, teams, team1="team1_id", team2="team2_id", winner="match_winner_id"
    )
    a_won, b_won = (
        col("winner").eqNullSafe(col(team)) for team in ("team_a", "team_b")
    )
    return (
        named_matches.filter(col("team1") != col("team2"))
        .withColumns(
            {"team_a": least("team1", "team2"), "team_b": greatest("team1", "team2")}
        )
        .groupBy("team_a", "team_b", "match_type", "gender")
        .agg(
            count("*").alias("played"),
            count_if(a_won).alias("a_wins"),
            count_if(b_won).alias("b_wins"),
            count_if(~a_won & ~b_won).alias("undecided"),
            F.max("match_date").alias("last_played"),
        )
    )


def standings(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute league standings per event and season. Teams tied on points share a rank."""
    league_keys = ["event_name", "season"]
    batting_totals = (
        deliveries.filter(col("inning_id").isin(1, 2))
        .groupBy("match_id", "batting_team_id")
        .agg(total("runs_total"), count_if(scoring.is_legal_ball()))
    )
    scored = batting_totals.toDF("match_id", "team_id", "runs_for", "balls_for")
    conceded = batting_totals.toDF(
        "match_id", "opponent_id", "runs_against", "balls_against"
    )
    points = when(col("won"), POINTS_FOR_WIN).when(~col("lost"), POINTS_FOR_NO_RESULT)
    metric_columns = ("runs_for", "balls_for", "runs_against", "balls_against")
    team_totals = (
        explode_by_team(matches.dropna(subset=league_keys))
        .join(scored, ["match_id", "team_id"], "left")
        .join(conceded, ["match_id", "opponent_id"], "left")
        .groupBy(*league_keys, "team_id")
        .agg(
            count("*").alias("played"),
            count_if("won").alias("won"),
            count_if("lost").alias("lost"),
            total(points).alias("points"),
            *(total(name).alias(name) for name in metric_columns),
        )
    )
    # Rank distinct point totals instead of teams to avoid sorting a large league in a single task.
    window = Window.partitionBy(league_keys).orderBy(desc("points"))
    rank = F.sum("count").over(window) - col("count") + 1
    ranks = (
        team_totals.groupBy(*league_keys, "points")
        .count()
        .withColumn("standing", rank.cast("int"))
    )
    net_run_rate = run_rate("runs_for", "balls_for") - run_rate(
        "runs_against", "balls_against"
    )
    return skew_safe_join(team_totals, ranks, [*league_keys, "points"]).select(
        *league_keys,
        "team_id",
        "played",
        "won",
        "lost",
        "points",
        net_run_rate.alias("net_run_rate"),
        "standing",
    )


def winning_streaks(matches: DataFrame) -> DataFrame:
    """Compute each team's longest and current winning streak per format and gender."""
    group_keys = ["team_id", "format", "gender"]
    results = explode_by_team(matches.dropna(subset="match_date")).select(
        "team_id", scoring.match_format(), "gender", "match_date", "match_id", "won"
    )
    won = col("won")
    longest_then_earliest = struct("length", -col("run_no"), "run_start", "run_end")
    return (
        find_consecutive_runs(results, group_keys, ["match_date", "match_id"], "won")
        .groupBy(group_keys)
        .agg(
            F.sum("length").alias("played"),
            F.max(when(won, longest_then_earliest)).alias("best"),
            total(when(won & isnull("next_start"), col("length"))).alias(
                "current_streak"
            ),
        )
        .select(
            *group_keys,
            "played",
            zeroifnull("best.length").alias("longest_streak"),
            col("best.run_start").alias("streak_start"),
            col("best.run_end").alias("streak_end"),
            "current_streak",
        )
    )


def phase_splits(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate each team's T20 scoring by phase: powerplay, middle and death overs.

    Each row includes the overall run rate for the same season, gender and phase.
    """
    phase = (
        when(col("is_powerplay") == 1, "powerplay")
        .when(col("over_no").between(*scoring.T20_DEATH_OVERS), "death")
        .otherwise("middle")
    )
    group_keys = ["season", "gender", "phase"]
    sums = [F.sum(name).alias(name) for name in ("runs", "legal_balls", "wickets_lost")]
    splits = (
        deliveries.dropna(subset="over_no")
        .groupBy("match_id", "batting_team_id", phase.alias("phase"))
        .agg(
            total("runs_total").alias("runs"),
            count_if(scoring.is_legal_ball()).alias("legal_balls"),
            count_if(scoring.is_wicket()).alias("wickets_lost"),
        )
        .join(matches.filter(scoring.is_format("T20")), "match_id")
        .groupBy("batting_team_id", *group_keys)
        .agg(*sums)
    )
    splits = materialize(splits, "phase-splits")
    rate = run_rate("runs", "legal_balls")
    overall_rates = (
        splits.groupBy(group_keys)
        .agg(*sums)
        .select(*group_keys, rate.alias("overall_run_rate"))
    )
    return skew_safe_join(
        splits.withColumn("run_rate", rate), overall_rates, group_keys, nulls_match=True
    )
