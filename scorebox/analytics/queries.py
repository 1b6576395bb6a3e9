"""Entry points that run reports against a directory of warehouse tables."""

from pyspark.sql import Column, DataFrame, SparkSession

from scorebox.analytics import (
    centuries,
    conditions,
    estimates,
    innings,
    leaders,
    players,
    records,
    teams,
)
from scorebox.functions.scoring import is_format, is_womens_odi
from scorebox.ingest import flatten, raw
from scorebox.sources.store import Store, read_table, read_tables


def player_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the view of each player's batting and bowling stats."""
    return players.create_statistics_view(
        Store.existing(spark, folder, ["dw_match_innings"])
    )


def top_player_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 player careers by total runs."""
    return players.top_player_statistics(*_read_facts(spark, folder))


def batting_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's innings, runs, highest score, hundreds and average per format."""
    return records.batting_careers(*_read_facts(spark, folder))


def bowling_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's wickets, best figures, economy and balls per wicket by format."""
    return records.bowling_careers(*_read_facts(spark, folder))


def fielding_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Count each player's catches, stumpings and run-outs, using the first version of each file."""
    documents = raw.get_first_versions(
        raw.documents(raw.read_landed_uploads(spark, folder))
    )
    return records.fielding_careers(flatten.flatten_wickets(documents))


def batter_bowler_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Return head-to-head stats for each batter against each bowler they have faced."""
    return players.matchups(_read_deliveries(spark, folder))


def batter_rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batter's form over a rolling window of 10 innings."""
    return players.rolling_form(*_read_facts(spark, folder))


def player_team_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the teams each player batted for, with date ranges."""
    return players.team_spells(*_read_facts(spark, folder))


def event_run_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top run scorers of each event."""
    return leaders.event_run_leaders(*_read_facts(spark, folder))


def event_wicket_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top wicket takers of each event."""
    return leaders.event_wicket_leaders(*_read_facts(spark, folder))


def t20_powerplay_strike_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 batters by strike rate in T20 powerplays."""
    return leaders.powerplay_strike_rates(*_read_facts(spark, folder, is_format("T20")))


def t20_death_over_sixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 batters by sixes in overs 17 to 20 of T20 matches."""
    return leaders.six_hitters(*_read_facts(spark, folder, is_format("T20")))


def womens_odi_top_run_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 run scorers in women's ODIs."""
    return leaders.top_run_scorers(*_read_facts(spark, folder, is_womens_odi()))


def womens_odi_top_wicket_takers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 wicket takers in women's ODIs."""
    return leaders.top_wicket_takers(*_read_facts(spark, folder, is_womens_odi()))


def player_of_match_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 players per format by player-of-the-match awards."""
    return leaders.award_leaders(
        *_read_facts(spark, folder), read_table(spark, folder, "dw_players")
    )


def international_centurions(spark: SparkSession, folder: str) -> DataFrame:
    """Count international centuries per player, format and gender."""
    return centuries.international_centurions(*_read_facts(spark, folder))


def all_format_centurions(spark: SparkSession, folder: str) -> DataFrame:
    """Return players with international centuries in two or more formats."""
    return centuries.all_format_centurions(*_read_facts(spark, folder))


def fastest_centuries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 fastest centuries per format."""
    return centuries.fastest_centuries(*_read_facts(spark, folder))


def batting_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batting scorecard for each innings."""
    return innings.batting_scorecards(_read_deliveries(spark, folder))


def bowling_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bowling scorecard for each innings."""
    return innings.bowling_scorecards(_read_deliveries(spark, folder))


def innings_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative score after each over."""
    return innings.progress(_read_deliveries(spark, folder))


def partnerships(spark: SparkSession, folder: str) -> DataFrame:
    """Return the partnerships in each innings."""
    return innings.partnerships(_read_deliveries(spark, folder))


def hat_tricks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of three or more wickets on a bowler's consecutive balls."""
    return innings.hat_tricks(_read_deliveries(spark, folder))


def team_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the head-to-head record for each pair of teams that have played each other."""
    return teams.head_to_head(*read_tables(spark, folder, "dw_match_info", "dw_teams"))


def event_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standings for each event and season."""
    return teams.standings(*_read_facts(spark, folder))


def team_winning_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's longest and current winning streaks."""
    return teams.winning_streaks(read_table(spark, folder, "dw_match_info"))


def team_phase_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's T20 scoring by innings phase."""
    return teams.phase_splits(*_read_facts(spark, folder))


def toss_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the toss winner's match win rate."""
    return conditions.toss_impact(read_table(spark, folder, "dw_match_info"))


def venue_score_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the distribution of first-innings totals at each venue."""
    return conditions.venue_score_distribution(*_read_facts(spark, folder))


def season_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up scoring by format, gender and season, with subtotals."""
    return conditions.season_rollup(*_read_facts(spark, folder))


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Write HLL sketches per format and season, then estimate distinct players and pairings."""
    sketch_table = Store.scratch(spark)["season_sketches"]
    sketch_table.append(estimates.season_sketches(*_read_facts(spark, folder)))
    return estimates.estimate_distinct_players(sketch_table.read())


def approx_score_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of individual scores per format and gender."""
    return estimates.score_percentiles(*_read_facts(spark, folder))


def _read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dw_match_innings")


def _read_facts(
    spark: SparkSession, folder: str, which: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read deliveries and matches, filtering the matches by the optional predicate `which`."""
    deliveries, matches = read_tables(
        spark, folder, "dw_match_innings", "dw_match_info"
    )
    return deliveries, matches if which is None else matches.filter(which)
