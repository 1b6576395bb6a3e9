"""Summaries of loads and repairs, for reconciliation against the files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, input_file_name, lit, when

from scorebox.functions.scoring import is_wicket, total
from scorebox.sources.store import Store
from scorebox.warehouse.dimensions import with_team_names
from scorebox.warehouse.loads import Loaded, normalize_team_ids


def with_match_totals(
    matches: DataFrame, deliveries: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add each match's `deliveries`, `runs` and `wickets`; all 0 if it has no deliveries."""
    aggregations = _build_match_aggregations(prefix)
    totals = deliveries.groupBy("match_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return matches.join(totals, "match_id", "left").fillna(0, list(aggregations))


def summarize_matches(store: Store) -> DataFrame:
    """Return one row per stored match, with team and player names and delivery totals."""
    teams, players, matches, deliveries = store.read(
        "dw_teams", "dw_players", "dw_match_info", "dw_match_innings"
    )
    roles = ("team1", "team2", "toss_winner", "match_winner")
    pom_df = players.select(
        col("player_id").alias("pom_id"), col("player_name").alias("pom")
    )
    enriched_df = with_team_names(
        matches, teams, **{role: f"{role}_id" for role in roles}
    )
    return with_match_totals(
        enriched_df.join(pom_df, "pom_id", "left"), deliveries
    ).select("filename", "match_id", *roles, "pom", "deliveries", "runs", "wickets")


def summarize_match_files(deliveries: DataFrame) -> DataFrame:
    """Aggregate a stored deliveries table by match and `data_file`."""
    aggregations = _build_match_aggregations()
    totals = deliveries.groupBy("match_id", input_file_name().alias("data_file"))
    totals = totals.agg(*(expr.alias(name) for name, expr in aggregations.items()))
    return totals.select("match_id", *aggregations, "data_file")


def with_stored_id(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Add `stored_id`: the row's `key` if it is present in `existing_df`, otherwise null."""
    return df.join(existing_df.select(key, col(key).alias("stored_id")), key, "left")


def classify_player_changes(
    before: DataFrame, merged: DataFrame, after: DataFrame
) -> DataFrame:
    """Label each row of the post-merge player table as inserted, updated or kept."""
    df = _with_membership_flag(
        with_stored_id(after, before, "player_id"), merged, "player_id", "merged"
    )
    action = (
        when(col("stored_id").isNull(), "inserted")
        .when(col("merged"), "updated")
        .otherwise("kept")
    )
    return df.select(
        "player_name",
        "stored_id",
        "player_id",
        normalize_team_ids("teams").alias("teams"),
        action.alias("action"),
    )


def summarize_inserted_deliveries(store: Store, loaded: Loaded) -> DataFrame:
    """Aggregate inserted deliveries and runs by file and team, flagging new matches and teams."""
    teams, matches = store.read("dw_teams", "dw_match_info")
    totals = loaded.deliveries.groupBy(
        "match_id", col("batting_team_id").alias("team_id")
    ).agg(count("*").alias("deliveries"), total("runs_total").alias("runs"))
    return (
        totals.join(
            _with_membership_flag(matches, loaded.matches, "match_id", "new_match"),
            "match_id",
        )
        .join(
            _with_membership_flag(teams, loaded.teams, "team_id", "new_team"), "team_id"
        )
        .groupBy(
            "filename", col("team_name").alias("batting_team"), "new_match", "new_team"
        )
        .agg(F.sum("deliveries").alias("deliveries"), F.sum("runs").alias("runs"))
    )


def summarize_replacements(
    store: Store, before: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Return each match's old and new totals and whether its deliveries were replaced."""
    matches, after = store.read("dw_match_info", "dw_match_innings")
    df = _with_membership_flag(
        matches, replacements.select("match_id").distinct(), "match_id", "replaced"
    )
    df = with_match_totals(with_match_totals(df, before, "old_"), after, "new_")
    return df.select(
        "match_id",
        "replaced",
        "old_deliveries",
        "old_runs",
        "new_deliveries",
        "new_runs",
    )


def _build_match_aggregations(prefix: str = "") -> dict[str, Column]:
    return {
        f"{prefix}deliveries": count("*"),
        f"{prefix}runs": total("runs_total"),
        f"{prefix}wickets": count_if(is_wicket()),
    }


def _with_membership_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`: whether the row's `key` is in `lookup_df`, whose keys must be unique."""
    flags_df = lookup_df.select(key, lit(True).alias(flag_col))
    return df.join(flags_df, key, "left").fillna(False, [flag_col])
