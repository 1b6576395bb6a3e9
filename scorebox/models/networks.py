"""Networks of teams that share players."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    zeroifnull,
)

from scorebox.operators.components import connected_components
from scorebox.operators.joins import skew_safe_join
from scorebox.sources.scratch import materialize
from scorebox.warehouse.dimensions import explode_memberships


def team_networks(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's network id (its minimum team id) and the network's team and player counts.

    Each player adds an edge from their lowest team id to each of their other teams. This yields
    the same connected components as adding an edge for every pair.
    """
    edges = materialize(
        explode_memberships(players)
        .join(teams, "team_id", "left_semi")
        .groupBy("player_id")
        .agg(collect_set("team_id").alias("teams"))
        .select(array_min("teams").alias("a"), explode("teams").alias("b"))
        .groupBy("a", "b")
        .count(),
        "team-links",
    )
    members = connected_components(teams.select(col("team_id").alias("node")), edges)
    members = members.toDF("team_id", "network_id")
    # Each player contributes exactly one self-loop, on their lowest team id.
    player_counts = edges.filter(col("a") == col("b")).select(
        col("a").alias("team_id"), "count"
    )
    sizes = (
        members.join(player_counts, "team_id", "left")
        .groupBy("network_id")
        .agg(
            count("*").alias("network_teams"),
            zeroifnull(F.sum("count")).alias("network_players"),
        )
    )
    return skew_safe_join(members, sizes, "network_id").select(
        "team_id", *sizes.columns
    )
