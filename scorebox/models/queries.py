"""Queries that run models on a folder of warehouse tables, saving artifacts to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.functions.scoring import is_format
from scorebox.models import elo, forecasts, networks, ratings, styles
from scorebox.sources.store import Store, read_table, read_tables


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each team's Bradley-Terry strength from all match results."""
    return ratings.fit_team_strengths(read_table(spark, folder, "dw_match_info"))


def team_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's Elo rating from all matches in date order."""
    return elo.compute_elo_ratings(read_table(spark, folder, "dw_match_info"))


def player_duel_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score players by PageRank on the dismissal graph."""
    return ratings.compute_dismissal_pagerank(
        read_table(spark, folder, "dw_match_innings")
    )


def adjusted_player_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate opponent-adjusted T20 runs per ball for batters and bowlers."""
    return ratings.fit_adjusted_ratings(*_read_t20_tables(spark, folder))


def team_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Group teams into connected components by shared players."""
    return networks.team_networks(*read_tables(spark, folder, "dw_players", "dw_teams"))


def similar_batters(spark: SparkSession, folder: str) -> DataFrame:
    """Find each T20 batter's five nearest neighbours by scoring profile."""
    return styles.find_similar_batters(
        styles.build_scoring_profiles(*_read_t20_tables(spark, folder))
    )


def batter_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster T20 batters into four styles and publish each cluster's centroid and size."""
    clustered = styles.cluster_batting_styles(
        styles.build_scoring_profiles(*_read_t20_tables(spark, folder))
    )
    Store.scratch(spark).publish("style_centres", styles.style_centres(clustered))
    return clustered


def chase_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the chasing team's win probability after each over of recent T20 matches."""
    states = forecasts.build_chase_states(*_read_t20_tables(spark, folder))
    return forecasts.predict_chase_win_probability(Store.scratch(spark), states)


def first_innings_score_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast first-innings totals at the halfway point for recent T20 matches."""
    states = forecasts.build_halfway_states(*_read_t20_tables(spark, folder))
    return forecasts.forecast_first_innings(Store.scratch(spark), states)


def _read_t20_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    deliveries, matches = read_tables(
        spark, folder, "dw_match_innings", "dw_match_info"
    )
    return deliveries, matches.filter(is_format("T20"))
