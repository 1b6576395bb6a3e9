"""Leaderboards. Filter the `matches` argument to restrict a leaderboard's scope."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, lit, when

from scorebox.analytics.centuries import international_centurions_from_scores
from scorebox.analytics.players import sum_as_batter, sum_as_bowler, explode_by_role
from scorebox.functions import scoring
from scorebox.functions.scoring import total
from scorebox.operators.ranking import top_n_with_ties
from scorebox.schemas import INNINGS_KEY

SHORT_LIST, LONG_LIST = 5, 10

# Minimum sample size for a meaningful strike rate.
MIN_BALLS = 10


def event_run_leaders(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the top run scorer of each event, including ties."""
    event_matches = matches.dropna(subset="event_name")
    return _event_leaders(
        _run_totals(deliveries, event_matches, "event_name"), "total_runs"
    )


def event_wicket_leaders(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the top wicket taker of each event that has one, including ties."""
    event_matches = matches.dropna(subset="event_name")
    return _event_leaders(
        _wicket_totals(deliveries, event_matches, "event_name"), "total_wickets"
    )


def top_run_scorers(
    deliveries: DataFrame, matches: DataFrame, limit: int = SHORT_LIST
) -> DataFrame:
    """Return the batters with the most runs."""
    return _top_n(_run_totals(deliveries, matches), "total_runs", limit)


def top_wicket_takers(
    deliveries: DataFrame, matches: DataFrame, limit: int = SHORT_LIST
) -> DataFrame:
    """Return the bowlers with the most wickets."""
    return _top_n(_wicket_totals(deliveries, matches), "total_wickets", limit)


def powerplay_strike_rates(
    deliveries: DataFrame,
    matches: DataFrame,
    min_balls: int = MIN_BALLS,
    limit: int = LONG_LIST,
) -> DataFrame:
    """Return the top batters by powerplay strike rate, with at least `min_balls` faced in it."""
    totals = _player_totals(
        deliveries.filter(col("is_powerplay") == 1),
        matches,
        "batter",
        powerplay_runs=total("runs_batter"),
        balls_faced=count_if(scoring.is_ball_faced()),
    )
    return _top_by_strike_rate(totals, min_balls, limit)


def six_hitters(
    deliveries: DataFrame,
    matches: DataFrame,
    over_range: tuple[int, int] = scoring.T20_DEATH_OVERS,
    limit: int = LONG_LIST,
) -> DataFrame:
    """Return the batters with the most sixes in `over_range` (inclusive)."""
    sixes = deliveries.filter(
        col("over_no").between(*over_range) & scoring.batter_scored(6)
    )
    return _top_n(
        _player_totals(sixes, matches, "batter", sixes=count("*")), "sixes", limit
    )


def award_leaders(
    deliveries: DataFrame, matches: DataFrame, players: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Return the top player-of-the-match winners per format, with their stats in those matches."""
    awards = (
        matches.join(players, col("pom_id") == col("player_id"))
        .select("match_id", scoring.match_format(), "player_name")
        .dropna()
    )
    match_stats = (
        explode_by_role(
            deliveries.filter((col("runs_batter") != 0) | scoring.is_wicket())
        )
        .groupBy("match_id", "player_name")
        .agg(
            sum_as_batter(col("runs_batter")).alias("runs"),
            sum_as_bowler(scoring.is_bowler_wicket()).alias("wickets"),
        )
    )
    award_totals = (
        awards.join(match_stats, ["match_id", "player_name"], "left")
        .groupBy("format", "player_name")
        .agg(
            count("*").alias("awards"),
            total("runs").alias("runs"),
            total("wickets").alias("wickets"),
        )
    )
    return top_n_with_ties(
        award_totals, ["format"], desc("awards"), max_rank, "award_rank"
    ).select("format", "player_name", "awards", "award_rank", "runs", "wickets")


def player_innings_stats(deliveries: DataFrame) -> DataFrame:
    """Aggregate the stats `build_leaderboards` needs per innings and player, in a single scan."""
    runs = col("runs_batter")
    is_powerplay = col("is_powerplay") == 1
    is_death_over = col("over_no").between(*scoring.T20_DEATH_OVERS)
    return (
        explode_by_role(deliveries)
        .groupBy(*INNINGS_KEY, "player_name")
        .agg(
            (sum_as_batter(lit(1)) > 0).alias("batted"),
            sum_as_batter(runs).alias("total_runs"),
            sum_as_batter(when(is_powerplay, runs)).alias("powerplay_runs"),
            sum_as_batter(is_powerplay & scoring.is_ball_faced()).alias("balls_faced"),
            sum_as_batter(is_death_over & scoring.batter_scored(6)).alias("sixes"),
            sum_as_bowler(scoring.is_bowler_wicket()).alias("total_wickets"),
        )
    )


def build_leaderboards(stats: DataFrame, matches: DataFrame) -> dict[str, DataFrame]:
    """Build the post-load leaderboards from stored `player_innings_stats`, keyed by name."""
    batting = stats.filter("batted")
    bowling = stats.filter("total_wickets > 0")
    event_matches = matches.dropna(subset="event_name")
    t20 = matches.filter(scoring.is_format("T20"))
    womens_odi = matches.filter(scoring.is_womens_odi())

    def get_event_leaders(df: DataFrame, measure: str) -> DataFrame:
        return _event_leaders(
            _sum_player_stats(df, event_matches, ["event_name"], [measure]), measure
        )

    def get_top_players(
        df: DataFrame, match_subset: DataFrame, measure: str, limit: int
    ) -> DataFrame:
        return _top_n(
            _sum_player_stats(df, match_subset, [], [measure]), measure, limit
        )

    powerplay_totals = _sum_player_stats(
        batting, t20, [], ["powerplay_runs", "balls_faced"]
    )
    scores = batting.withColumnRenamed("total_runs", "runs")
    return {
        "event_run_leaders": get_event_leaders(batting, "total_runs"),
        "event_wicket_leaders": get_event_leaders(bowling, "total_wickets"),
        "t20_powerplay_strike_rate": _top_by_strike_rate(
            powerplay_totals, MIN_BALLS, LONG_LIST
        ),
        "t20_death_over_sixes": get_top_players(
            batting.filter("sixes > 0"), t20, "sixes", LONG_LIST
        ),
        "international_centurions": international_centurions_from_scores(
            scores, matches
        ),
        "womens_odi_top_run_scorers": get_top_players(
            batting, womens_odi, "total_runs", SHORT_LIST
        ),
        "womens_odi_top_wicket_takers": get_top_players(
            bowling, womens_odi, "total_wickets", SHORT_LIST
        ),
    }


def _run_totals(
    deliveries: DataFrame, matches: DataFrame, *group_cols: str
) -> DataFrame:
    return _player_totals(
        deliveries, matches, "batter", *group_cols, total_runs=total("runs_batter")
    )


def _wicket_totals(
    deliveries: DataFrame, matches: DataFrame, *group_cols: str
) -> DataFrame:
    wickets = deliveries.filter(scoring.is_bowler_wicket())
    return _player_totals(
        wickets, matches, "bowler", *group_cols, total_wickets=count("*")
    )


def _player_totals(
    deliveries: DataFrame,
    matches: DataFrame,
    player_col: str,
    *group_cols: str,
    **agg_exprs: Column
) -> DataFrame:
    """Aggregate the additive `agg_exprs` by `player_col` and the match attributes `group_cols`."""
    by_match = deliveries.groupBy("match_id", col(player_col).alias("player_name"))
    stats = by_match.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    return _sum_player_stats(stats, matches, group_cols, agg_exprs)


def _sum_player_stats(
    stats: DataFrame,
    matches: DataFrame,
    group_cols: Sequence[str],
    measures: Iterable[str],
) -> DataFrame:
    # Spark pushes a semi join down through an upstream aggregate if `matches` is small enough.
    return (
        stats.join(matches, "match_id", "inner" if group_cols else "left_semi")
        .groupBy(*group_cols, "player_name")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def _event_leaders(totals: DataFrame, measure: str) -> DataFrame:
    leaders = top_n_with_ties(totals, ["event_name"], desc(measure), 1, "place")
    return leaders.drop("place").orderBy("event_name", asc_nulls_last("player_name"))


def _top_by_strike_rate(totals: DataFrame, min_balls: int, limit: int) -> DataFrame:
    rate = scoring.strike_rate("powerplay_runs", "balls_faced")
    eligible = totals.filter(col("balls_faced") >= min_balls).withColumn(
        "strike_rate", rate
    )
    return _top_n(eligible, "strike_rate", limit)


def _top_n(totals: DataFrame, measure: str, limit: int) -> DataFrame:
    return totals.orderBy(desc(measure), asc_nulls_last("player_name")).limit(limit)
