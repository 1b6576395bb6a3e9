"""Entity resolution for players.

The loads identify players by name only, so spelling variants become separate players and people
who share a name are merged. This module works on *aliases*: (name, gender, team) combinations.
Matching rules link the aliases, and each connected component is one person.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    lower,
    map_from_entries,
    nullif,
    sort_array,
    struct,
    try_element_at,
    when,
)

from scorebox.functions.scoring import is_womens, opponent_of
from scorebox.operators.components import connected_components
from scorebox.operators.joins import skew_safe_join
from scorebox.operators.keys import assign_surrogate_keys, max_key
from scorebox.operators.parallel import run_concurrently
from scorebox.operators.ranking import first_row_per_group
from scorebox.schemas import BATTING_SIDE_KEY, WAREHOUSE_TABLES
from scorebox.sources.scratch import materialize
from scorebox.sources.store import Store
from scorebox.warehouse.dimensions import (
    explode_memberships,
    with_player_id,
    with_team_id,
)
from scorebox.warehouse.namesakes import (
    ALIAS_KEY,
    UNKNOWN_GENDER,
    UNKNOWN_TEAM,
    build_identity_links,
)

# Maps each role that identifies a player's team to its column in `_build_batting_sides`.
# `out_player` is excluded: if it matches neither batter, it is a data entry error.
_TEAM_COLUMN_BY_ROLE = {
    "batter": "batting_id",
    "non_striker": "batting_id",
    "bowler": "bowling_id",
}

ROLES = (*_TEAM_COLUMN_BY_ROLE, "out_player")


def resolve_players(store: Store) -> DataFrame:
    """Publish `people`, `player_aliases` and `person_deliveries`, and return the aliases.

    Each person keeps the existing key of their most frequent spelling; namesakes and players not
    in the dimension get new keys. `dw_players` is left unchanged because the loads join on name.
    """
    teams, players, matches, deliveries = store.read(*WAREHOUSE_TABLES)
    team_id_map = with_team_id(teams, teams, "team_name", "first_id").select(
        "team_id", "first_id"
    )
    team_id_map = materialize(team_id_map, "teams")
    sides = materialize(_build_batting_sides(deliveries, matches, team_id_map), "sides")
    mentions = materialize(_extract_mentions(deliveries, sides), "mentions")
    aliases = materialize(_build_aliases(mentions, players, team_id_map), "aliases")

    nodes = aliases.select(col("alias_id").alias("node"))
    components = connected_components(nodes, build_identity_links(aliases, mentions))
    clustered = aliases.join(
        components.withColumnRenamed("node", "alias_id"), "alias_id"
    )
    clustered = materialize(clustered, "grouped-aliases")
    resolved = clustered.join(_resolve_people(clustered, players), "component")
    resolved = store.publish(
        "player_aliases",
        resolved.select(*ALIAS_KEY, "person_id", "person_name", "matches"),
    )
    run_concurrently(
        store.spark,
        lambda: store.publish("people", _build_player_dimension(resolved, players)),
        lambda: store.publish(
            "person_deliveries", _rekey_deliveries(deliveries, mentions, resolved)
        ),
    )
    return resolved


def _canonicalize_team_ids(
    rows: DataFrame, team_id_map: DataFrame, *columns: str
) -> DataFrame:
    """Replace each team ID in `columns` with the canonical (smallest) ID for that team name."""
    for column in columns:
        rows = rows.join(
            team_id_map.withColumnRenamed("team_id", column), column, "left"
        )
        rows = rows.withColumn(column, coalesce("first_id", column)).drop("first_id")
    return rows


def _build_batting_sides(
    deliveries: DataFrame, matches: DataFrame, team_id_map: DataFrame
) -> DataFrame:
    """Return the gender and both canonical team IDs for each match and batting side."""
    sides = deliveries.select(
        *BATTING_SIDE_KEY, col("batting_team_id").alias("batting_id")
    ).distinct()
    sides = sides.join(matches, "match_id", "left")
    gender = when(is_womens(), "female").otherwise(lower("gender"))
    return _canonicalize_team_ids(
        sides, team_id_map, "batting_id", "team1_id", "team2_id"
    ).select(
        *BATTING_SIDE_KEY,
        "batting_id",
        coalesce(opponent_of("batting_id"), lit(UNKNOWN_TEAM)).alias("bowling_id"),
        coalesce(gender, lit(UNKNOWN_GENDER)).alias("gender"),
    )


def _extract_mentions(deliveries: DataFrame, sides: DataFrame) -> DataFrame:
    """Return the aliases seen per match and batting side, with a `bats` flag and `balls` count."""
    role_structs = array(
        *(
            struct(
                col(role).alias("player_name"),
                lit(team_col == "batting_id").alias("bats"),
            )
            for role, team_col in _TEAM_COLUMN_BY_ROLE.items()
        )
    )
    appearances = deliveries.select(*BATTING_SIDE_KEY, inline(role_structs)).dropna()
    appearances = appearances.groupBy(appearances.columns).agg(
        count("*").alias("balls")
    )
    team_id = when(col("bats"), col("batting_id")).otherwise(col("bowling_id"))
    mentions = appearances.join(sides, list(BATTING_SIDE_KEY)).withColumn(
        "team_id", team_id
    )
    return mentions.select(*BATTING_SIDE_KEY, "bats", "balls", *ALIAS_KEY)


def _build_aliases(
    mentions: DataFrame, players: DataFrame, team_id_map: DataFrame
) -> DataFrame:
    """Return every alias with an `alias_id` and a `matches` count (0 if it never played)."""
    unmatched = (
        explode_memberships(_find_unmatched_players(mentions, players))
        .select("player_name", "team_id")
        .dropna()
    )
    unmatched = _canonicalize_team_ids(unmatched, team_id_map, "team_id")
    match_counts = (
        mentions.unionByName(unmatched, allowMissingColumns=True)
        .fillna(UNKNOWN_GENDER, ["gender"])
        .groupBy(struct(ALIAS_KEY).alias("alias"))
        .agg(count_distinct("match_id").alias("matches"))
    )
    keyed = assign_surrogate_keys(match_counts, "alias_id", "alias", above=lit(0))
    return keyed.select("alias_id", "alias.*", "matches")


def _resolve_people(aliases: DataFrame, players: DataFrame) -> DataFrame:
    """Assign each component a `person_id` and its most frequent spelling as `person_name`."""
    spellings = aliases.groupBy(
        "component", col("player_name").alias("person_name")
    ).agg(F.sum("matches").alias("matches"))
    canonical_names = first_row_per_group(
        spellings, ["component"], [desc("matches"), "person_name"]
    )
    candidate_ids = with_player_id(
        spellings, players, "person_name", "person_id"
    ).dropna()
    unique_ids = first_row_per_group(
        candidate_ids, ["person_id"], [desc("matches"), "component"]
    )
    reused_ids = first_row_per_group(
        unique_ids, ["component"], [desc("matches"), "person_name"]
    )
    keyed = assign_surrogate_keys(
        canonical_names, "new_id", "component", above=max_key(players, "player_id")
    )
    return keyed.join(
        reused_ids.select("component", "person_id"), "component", "left"
    ).select(
        "component", coalesce("person_id", "new_id").alias("person_id"), "person_name"
    )


def _build_player_dimension(aliases: DataFrame, players: DataFrame) -> DataFrame:
    """Build the player dimension at person grain. Rows with no name or no teams pass through."""
    team_ids = sort_array(collect_set(nullif("team_id", lit(UNKNOWN_TEAM))))
    people = (
        aliases.groupBy("person_id", "person_name").agg(team_ids).toDF(*players.columns)
    )
    return people.unionByName(_find_unmatched_players(aliases, players))


def _find_unmatched_players(known_names: DataFrame, players: DataFrame) -> DataFrame:
    return players.join(
        known_names.select("player_name").distinct(), "player_name", "left_anti"
    )


def _rekey_deliveries(
    deliveries: DataFrame, mentions: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add a person ID for each role, using a single join to name-to-ID maps per batting side."""

    def build_person_id_map(condition: Column) -> Column:
        entry = when(condition, struct("player_name", "person_id"))
        return map_from_entries(collect_list(entry))

    lookup = skew_safe_join(mentions, aliases, ALIAS_KEY).groupBy(*BATTING_SIDE_KEY)
    lookup = lookup.agg(
        build_person_id_map(col("bats")).alias("batting_id"),
        build_person_id_map(~col("bats")).alias("bowling_id"),
    )
    id_cols = {
        f"{role}_id": try_element_at(team_col, role)
        for role, team_col in _TEAM_COLUMN_BY_ROLE.items()
    }
    is_at_crease = col("out_player").isin(col("batter"), col("non_striker"))
    id_cols["out_player_id"] = when(
        is_at_crease, try_element_at("batting_id", "out_player")
    )
    joined = skew_safe_join(
        deliveries, materialize(lookup, "people-on-field"), BATTING_SIDE_KEY, "left"
    )
    return joined.withColumns(id_cols).select(*deliveries.columns, *id_cols)
