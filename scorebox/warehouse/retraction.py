"""Retract the rows that a feed loaded from documents that have since been superseded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, col, collect_set, explode, lit

from scorebox.ingest import staging
from scorebox.operators.joins import semi_join_batch, filter_new_rows
from scorebox.schemas import TEAM_FOREIGN_KEYS
from scorebox.sources.scratch import temporarily_stored
from scorebox.sources.store import Store
from scorebox.warehouse.dimensions import explode_memberships
from scorebox.warehouse.loads import Loaded, normalize_team_ids


def retract_documents(
    store: Store, baseline: Loaded, superseded_docs: DataFrame, label: str
) -> None:
    """Roll back the warehouse changes made by loading `superseded_docs`.

    Rows in `baseline` predate the feed and are preserved, as are rows that a document still in the
    raw table would also have added. Child rows are deleted before the rows they reference.
    """
    matches, deliveries, active_docs = store.read(
        "dw_match_info", "dw_match_innings", "raw_data"
    )
    affected = semi_join_batch(matches, superseded_docs, ["filename"])
    matches_to_clear = filter_new_rows(affected, baseline.deliveries, ["match_id"])
    store["dw_match_innings"].delete(
        semi_join_batch(deliveries, matches_to_clear, ["match_id"]), label
    )
    store["dw_match_info"].delete(
        filter_new_rows(affected, baseline.matches, ["match_id"]), label
    )
    _retract_players(store, baseline, superseded_docs, active_docs, label)
    _retract_teams(store, baseline, superseded_docs, active_docs, label)


def _retract_players(
    store: Store,
    baseline: Loaded,
    superseded_docs: DataFrame,
    active_docs: DataFrame,
    label: str,
) -> None:
    teams, players, matches = store.read("dw_teams", "dw_players", "dw_match_info")
    stale_memberships = filter_new_rows(
        staging.get_known_squads(superseded_docs, baseline.teams),
        staging.get_known_squads(active_docs, baseline.teams),
        ["player_name", "team_name"],
    ).join(teams, "team_name")
    stale_memberships = semi_join_batch(
        players, stale_memberships, ["player_name"]
    ).join(stale_memberships, "player_name")
    stale_memberships = filter_new_rows(
        stale_memberships,
        explode_memberships(baseline.players),
        ["player_id", "team_id"],
    )
    remaining_teams = normalize_team_ids(array_except("teams", collect_set("team_id")))
    updates = stale_memberships.groupBy("player_id", "player_name", "teams").agg(
        remaining_teams.alias("fewer")
    )
    with temporarily_stored(
        store.spark, updates.withColumn("teams", col("fewer"))
    ) as updates:
        updated_players = store["dw_players"].upsert(updates, f"{label}_teams")
    pom_ids = matches.select(col("pom_id").alias("player_id"))
    protected_ids = pom_ids.union(baseline.players.select("player_id"))
    players_without_teams = updated_players.filter("size(teams) = 0")
    store["dw_players"].delete(
        filter_new_rows(players_without_teams, protected_ids, ["player_id"]), label
    )


def _retract_teams(
    store: Store,
    baseline: Loaded,
    superseded_docs: DataFrame,
    active_docs: DataFrame,
    label: str,
) -> None:
    teams, matches = store.read("dw_teams", "dw_match_info")
    candidates = semi_join_batch(teams, staging.teams(superseded_docs), ["team_name"])
    candidates = filter_new_rows(candidates, baseline.teams, ["team_id"]).drop(
        "team_type"
    )
    active_teams = (
        staging.teams(active_docs)
        .groupBy("team_name")
        .agg(F.min("team_type").alias("team_type"))
    )
    referenced_ids = matches.select(explode(array(*TEAM_FOREIGN_KEYS)).alias("team_id"))
    with temporarily_stored(
        store.spark, candidates.join(active_teams, "team_name")
    ) as retained_teams:
        store["dw_teams"].upsert(retained_teams, f"{label}_types")
        unreferenced_teams = filter_new_rows(
            candidates,
            referenced_ids.union(retained_teams.select("team_id")),
            ["team_id"],
        )
        store["dw_teams"].delete(
            unreferenced_teams.withColumn("team_type", lit(None)), label
        )
