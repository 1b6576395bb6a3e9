"""Staging layer: normalize raw documents into four tables, before names are resolved to keys."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, explode, get, lit

from scorebox.functions import variant
from scorebox.ingest.flatten import (
    EXTRAS_FIELDS,
    PLAYER_FIELDS,
    POWERPLAY_FIELDS,
    RUNS_FIELDS,
    WICKET_FIELDS,
    flatten_deliveries,
)
from scorebox.ingest.rules import (
    BATCH_RULES,
    StagingRules,
    in_powerplay,
    with_default_powerplay,
)
from scorebox.operators.joins import skew_safe_join
from scorebox.operators.parallel import run_concurrently
from scorebox.sources.store import Store


class StagedBatch(NamedTuple):
    """The four staging DataFrames for a single batch."""

    teams: DataFrame
    players: DataFrame
    matches: DataFrame
    deliveries: DataFrame


def teams(raw_df: DataFrame) -> DataFrame:
    """Return the distinct (team name, team type) pairs."""
    names = explode(variant.get_string_array("info", "$.teams"))
    return raw_df.select(
        names.alias("team_name"), _info_field("team_type").alias("team_type")
    ).distinct()


def players(raw_df: DataFrame) -> DataFrame:
    """Return the distinct (player, team) pairs from the squad lists."""
    return (
        _extract_squads(raw_df)
        .select(explode("squad").alias("player_name"), "team_name")
        .distinct()
    )


def get_known_squads(raw_df: DataFrame, stored_teams: DataFrame) -> DataFrame:
    """Return each file's players whose team is in that document's team list or `stored_teams`."""
    team_lookup = stored_teams.select(
        "team_name", lit(True).alias("is_stored")
    ).distinct()
    known_squads = skew_safe_join(
        _extract_squads(raw_df), team_lookup, "team_name", "left"
    ).filter("is_own OR is_stored")
    return known_squads.select(
        "filename", explode("squad").alias("player_name"), "team_name"
    )


def matches(raw_df: DataFrame, rules: StagingRules = BATCH_RULES) -> DataFrame:
    """Return one row of typed match attributes per document."""
    return raw_df.select(
        "filename",
        *(
            _info_field(name).alias(name)
            for name in ("match_type", "gender", "season", "city", "venue")
        ),
        match_date().alias("match_date"),
        _info_field("teams[0]").alias("team1"),
        _info_field("teams[1]").alias("team2"),
        _info_field("toss.winner").alias("toss_winner"),
        _info_field("toss.decision").alias("toss_decision"),
        _info_field("outcome.winner").alias("match_winner"),
        rules.margin().alias("margin"),
        _info_field("event.name").alias("event_name"),
        _info_field("team_type").alias("event_type"),
        _info_field("player_of_match[0]").alias("pom"),
    )


def deliveries(
    raw_df: DataFrame, default_powerplays: DataFrame, rules: StagingRules = BATCH_RULES
) -> DataFrame:
    """Return one row per delivery with its extra type, first wicket and powerplay flag."""
    deliveries_df = flatten_deliveries(
        with_default_powerplay(raw_df, default_powerplays),
        PLAYER_FIELDS | RUNS_FIELDS | EXTRAS_FIELDS | WICKET_FIELDS | POWERPLAY_FIELDS,
        keep=["start_over", "end_over"],
    )
    ball = col("ball")
    wicket = get(ball["wickets"], 0)
    first_over, last_over = rules.powerplay(ball, col("powerplay"))
    return deliveries_df.select(
        "filename",
        "inning_id",
        "over_no",
        "batting_team",
        "ball_in_over",
        *(ball[role].alias(role) for role in PLAYER_FIELDS),
        ball["runs"]["batter"].alias("runs_batter"),
        rules.extra_type(ball).alias("extra_type"),
        ball["runs"]["extras"].alias("runs_extras"),
        ball["runs"]["total"].alias("runs_total"),
        wicket["kind"].alias("dismissal_kind"),
        wicket["player_out"].alias("out_player"),
        first_over.cast("double").alias("powerplays_start_over"),
        last_over.cast("double").alias("powerplays_end_over"),
        in_powerplay(col("over_no"), first_over, last_over)
        .cast("int")
        .alias("is_powerplay"),
    )


def overwrite_staging(
    store: Store, staged: StagedBatch, label: str = ""
) -> StagedBatch:
    """Overwrite the four staging tables concurrently with `staged` and read them back."""
    written = run_concurrently(
        store.spark,
        lambda: store["stg_teams"].replace(staged.teams, label),
        lambda: store["stg_players"].replace(staged.players, label),
        lambda: store["stg_match_info"].replace(staged.matches, label),
        lambda: store["stg_match_innings"].replace(staged.deliveries, label),
    )
    return StagedBatch(*written)


def match_date() -> Column:
    """Extract the match start date from `info`."""
    return variant.get_date("info", "$.dates[0]")


def _extract_squads(raw_df: DataFrame) -> DataFrame:
    squads = explode(variant.get_string_array_map("info", "$.players")).alias(
        "team_name", "squad"
    )
    squads_df = raw_df.select(
        "filename", variant.get_string_array("info", "$.teams").alias("own"), squads
    )
    return squads_df.withColumn("is_own", array_contains("own", col("team_name"))).drop(
        "own"
    )


def _info_field(path: str) -> Column:
    return variant.text("info", f"$.{path}")
