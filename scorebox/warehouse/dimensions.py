"""Dimension lookups between names and surrogate keys.

Names are not guaranteed to be unique within a dimension. A name always resolves to its smallest
key, so a lookup can never fan out match or delivery rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from scorebox.operators.joins import skew_safe_join


def with_team_id(
    rows: DataFrame, teams: DataFrame, name_col: str, id_col: str, how: str = "inner"
) -> DataFrame:
    """Look up the team name in `name_col` and add its surrogate key as `id_col`."""
    lookup = teams.groupBy(col("team_name").alias(name_col)).agg(
        F.min("team_id").alias(id_col)
    )
    return skew_safe_join(rows, lookup, name_col, how)


def with_player_id(
    rows: DataFrame, players: DataFrame, name_col: str, id_col: str
) -> DataFrame:
    """Look up the player name in `name_col` and add its key as `id_col` (null if unmatched)."""
    lookup = players.groupBy(col("player_name").alias(name_col)).agg(
        F.min("player_id").alias(id_col)
    )
    return skew_safe_join(rows, lookup, name_col, "left")


def with_team_names(
    rows: DataFrame, teams: DataFrame, **column_mapping: str
) -> DataFrame:
    """Add a team name column for each `name_col="id_col"` argument (null if unmatched)."""
    for name_col, id_col in column_mapping.items():
        lookup = teams.select(
            col("team_id").alias(id_col), col("team_name").alias(name_col)
        )
        rows = rows.join(lookup, id_col, "left")
    return rows


def explode_memberships(players: DataFrame) -> DataFrame:
    """Explode each player's `teams` array into one row per element."""
    return players.select("player_id", "player_name", explode("teams").alias("team_id"))


def get_player_teams(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per player-team membership, including the team name."""
    memberships = with_team_names(
        explode_memberships(players), teams, team_name="team_id"
    )
    return memberships.select("player_id", "player_name", "team_id", "team_name")
