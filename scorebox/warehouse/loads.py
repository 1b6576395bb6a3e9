"""Incremental loads from staging into the warehouse.

Each step writes only what its table is missing and commits atomically. Loads are therefore
idempotent: a rerun, even after a partial failure, neither loses nor duplicates rows. A small
batch only scans the key columns of the large tables; it never shuffles or rewrites them.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_set,
    concat,
    greatest,
    sort_array,
)

from scorebox.analytics.estimates import season_sketches
from scorebox.ingest.staging import StagedBatch
from scorebox.operators.joins import semi_join_batch, filter_new_rows
from scorebox.operators.keys import assign_surrogate_keys, max_key
from scorebox.operators.ranking import first_row_per_group
from scorebox.schemas import (
    DW_MATCH_INFO,
    DW_MATCH_INNINGS,
    DW_PLAYERS,
    DW_TEAMS,
    STG_MATCH_INFO,
)
from scorebox.sources.store import Store
from scorebox.warehouse.dimensions import with_player_id, with_team_id
from scorebox.warehouse.repeats import deduplicate_staged


class Loaded(NamedTuple):
    """The rows that one load wrote to each warehouse table."""

    teams: DataFrame
    players: DataFrame
    matches: DataFrame
    deliveries: DataFrame


def load_warehouse(
    store: Store, staged: StagedBatch, drop_repeats: bool = True, label: str = ""
) -> Loaded:
    """Run the four load steps in dependency order, each reading the earlier steps' commits.

    If the `season_sketches` table exists, also append sketches for the new deliveries.
    """
    loaded = Loaded(
        load_teams(store, staged.teams, label),
        merge_players(store, staged.players, label),
        load_matches(store, staged.matches, label),
        load_deliveries(store, staged.deliveries, drop_repeats, label),
    )
    if (sketches := store["season_sketches"]).exists():
        sketches.append(
            season_sketches(loaded.deliveries, store["dw_match_info"].read()), label
        )
    return loaded


def load_teams(store: Store, staged: DataFrame, label: str = "") -> DataFrame:
    """Append new teams and return them."""
    table = store["dw_teams"]
    return table.append(build_new_teams(staged, table.read()), label)


def merge_players(store: Store, staged: DataFrame, label: str = "") -> DataFrame:
    """Upsert the staged players in a single commit and return the upserted rows."""
    merged = build_merged_players(staged, *store.read("dw_teams", "dw_players"))
    return store["dw_players"].upsert(merged, label)


def load_matches(store: Store, staged: DataFrame, label: str = "") -> DataFrame:
    """Append new matches and return them."""
    tables = store.read("dw_teams", "dw_players", "dw_match_info", "dw_match_innings")
    return store["dw_match_info"].append(build_new_matches(staged, *tables), label)


def load_deliveries(
    store: Store, staged: DataFrame, drop_repeats: bool = True, label: str = ""
) -> DataFrame:
    """Append deliveries for matches that have none yet, and return the appended rows.

    `drop_repeats` deduplicates files that were staged twice. It is unnecessary when each file is
    staged exactly once, and would drop valid deliveries from a file that reuses an over number.
    """
    teams, matches, deliveries = store.read(
        "dw_teams", "dw_match_info", "dw_match_innings"
    )
    pending_matches = find_matches_without_deliveries(
        semi_join_batch(matches, staged, ["filename"]), deliveries
    )
    rows = deduplicate_staged(staged) if drop_repeats else staged
    return store["dw_match_innings"].append(
        build_delivery_facts(rows, teams, pending_matches), label
    )


def build_new_teams(staged: DataFrame, teams: DataFrame) -> DataFrame:
    """Build one row per new team name, with a surrogate key and its minimum staged `team_type`."""
    new_teams = (
        staged.filter(col("team_name").isNotNull())
        .groupBy("team_name")
        .agg(F.min("team_type").alias("team_type"))
        .join(teams.select("team_name").distinct(), "team_name", "left_anti")
    )
    keyed = assign_surrogate_keys(
        new_teams, "team_id", "team_name", above=max_key(teams, "team_id")
    )
    return keyed.select(DW_TEAMS.names)


def build_merged_players(
    staged: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Build the rows to upsert: merge teams for existing players and assign keys to new ones."""
    staged_players = (
        staged.filter(col("player_name").isNotNull())
        .join(teams, "team_name")
        .groupBy("player_name")
        .agg(collect_set("team_id").alias("staged_teams"))
    )
    existing = semi_join_batch(players, staged, ["player_name"])
    updated = existing.join(staged_players, "player_name").withColumn(
        "teams", normalize_team_ids(concat("teams", "staged_teams"))
    )
    new_players = staged_players.join(
        existing.select("player_name").distinct(), "player_name", "left_anti"
    )
    inserted = assign_surrogate_keys(
        new_players, "player_id", "player_name", above=max_key(players, "player_id")
    ).withColumn("teams", normalize_team_ids("staged_teams"))
    return updated.unionByName(inserted).select(DW_PLAYERS.names)


def build_new_matches(
    staged: DataFrame,
    teams: DataFrame,
    players: DataFrame,
    matches: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Build one keyed row per new filename whose two teams and toss winner exist in `teams`."""
    new_matches = filter_new_rows(staged, matches, ["filename"])
    for role in ("team1", "team2", "toss_winner"):
        new_matches = with_team_id(new_matches, teams, role, f"{role}_id")
    new_matches = first_row_per_group(
        new_matches, ["filename"], STG_MATCH_INFO.names[1:]
    )
    new_matches = with_team_id(
        new_matches, teams, "match_winner", "match_winner_id", "left"
    )
    pom_players = semi_join_batch(
        players, staged.select(col("pom").alias("player_name")), ["player_name"]
    )
    new_matches = with_player_id(new_matches, pom_players, "pom", "pom_id")

    # Never reuse the match ID of orphaned deliveries. The filter enables Parquet data skipping.
    max_match_id = max_key(matches, "match_id")
    max_orphan_id = max_key(
        deliveries.filter(col("match_id") > max_match_id), "match_id"
    )
    keyed = assign_surrogate_keys(
        new_matches, "match_id", "filename", above=greatest(max_match_id, max_orphan_id)
    )
    return keyed.select(DW_MATCH_INFO.names)


def find_matches_without_deliveries(
    matches: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the `matches` that have no rows in `deliveries`."""
    # Keys increase with each load, so for a batch of new matches this prunes all older files.
    min_match_id = matches.select(F.min("match_id")).scalar()
    loaded_match_ids = (
        deliveries.filter(col("match_id") >= min_match_id).select("match_id").distinct()
    )
    return matches.join(loaded_match_ids, "match_id", "left_anti")


def build_delivery_facts(
    staged: DataFrame, teams: DataFrame, matches: DataFrame
) -> DataFrame:
    """Convert each staged delivery to one fact row per match with the same filename."""
    facts = staged.join(matches.select("filename", "match_id"), "filename")
    facts = with_team_id(facts, teams, "batting_team", "batting_team_id")
    return facts.select(DW_MATCH_INNINGS.names)


def normalize_team_ids(team_ids: Column | str) -> Column:
    """Normalize an array of team IDs for storage: sorted ascending, without duplicates or nulls."""
    return sort_array(array_distinct(array_compact(team_ids)))
