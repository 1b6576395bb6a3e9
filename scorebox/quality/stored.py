"""Data quality checks for constraints that the warehouse tables do not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    regexp_extract,
    struct,
    when,
)

from scorebox.functions.scoring import (
    WICKETS_PER_INNINGS,
    is_wicket,
    opponent_of,
    total,
)
from scorebox.operators.joins import skew_safe_join
from scorebox.quality.counts import count_rows_by_label
from scorebox.schemas import TEAM_FOREIGN_KEYS
from scorebox.warehouse.dimensions import with_team_names
from scorebox.warehouse.repeats import find_duplicate_balls
from scorebox.warehouse.summaries import with_match_totals

_MARGIN_PATTERN = r"\A([0-9]{1,9}) (runs|wickets)\z"


def check_integrity(
    teams: DataFrame, players: DataFrame, matches: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count the violations of each natural key and referential integrity constraint."""
    team_references = matches.select(
        "match_id", explode(array_compact(array(*TEAM_FOREIGN_KEYS))).alias("team_id")
    )
    pom_references = matches.select(col("pom_id").alias("player_id")).dropna()
    violations_by_check = {
        "repeated_team_name": _find_duplicate_keys(teams, "team_name"),
        "repeated_player_name": _find_duplicate_keys(players, "player_name"),
        "repeated_filename": _find_duplicate_keys(matches, "filename"),
        "repeated_ball": find_duplicate_balls(deliveries.dropna(subset="over_no")),
        "match_unknown_team": (
            team_references.join(teams, "team_id", "left_anti")
            .select("match_id")
            .distinct()
        ),
        "match_unknown_pom": pom_references.join(players, "player_id", "left_anti"),
    }
    results = count_rows_by_label(violations_by_check, "check_name", "violations")
    for counts in (
        _check_match_references(deliveries, matches),
        _check_batter_references(deliveries, players),
    ):
        results = results.unionByName(
            counts.unpivot([], None, "check_name", "violations")
        )
    return results


def find_margin_mismatches(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return two-innings matches whose recorded margin is inconsistent with their deliveries."""
    is_first_innings = col("inning_id") == 1
    is_second_innings = col("inning_id") == 2
    scores = (
        deliveries.groupBy("match_id")
        .agg(
            total(when(is_first_innings, col("runs_total"))).alias("first_runs"),
            total(when(is_second_innings, col("runs_total"))).alias("second_runs"),
            count_if(is_second_innings & is_wicket()).alias("second_wickets"),
            ((F.min("inning_id") == 1) & (F.max("inning_id") == 2)).alias(
                "two_innings"
            ),
        )
        .filter("two_innings")
    )
    computed_margin = when(
        col("margin").endswith("runs"), col("first_runs") - col("second_runs")
    ).otherwise(WICKETS_PER_INNINGS - col("second_wickets"))
    return (
        scores.join(matches.filter(col("margin").rlike(_MARGIN_PATTERN)), "match_id")
        .select(
            "match_id",
            "margin",
            "first_runs",
            "second_runs",
            regexp_extract("margin", _MARGIN_PATTERN, 1)
            .try_cast("long")
            .alias("recorded"),
            computed_margin.alias("computed"),
        )
        .filter(col("recorded") != col("computed"))
    )


def duplicate_matches(
    deliveries: DataFrame, matches: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return matches stored more than once, regardless of filename or team order."""
    matches_with_teams = with_team_names(
        matches, teams, team1="team1_id", team2="team2_id"
    )
    signature = struct(
        "match_date",
        "match_type",
        "gender",
        "venue",
        least("team1", "team2").alias("team_a"),
        greatest("team1", "team2").alias("team_b"),
        "deliveries",
        "runs",
    )
    match_signatures = with_match_totals(
        matches_with_teams.dropna(subset=["match_date", "team1", "team2"]), deliveries
    ).select("match_id", "filename", signature.alias("signature"))
    duplicate_groups = (
        match_signatures.groupBy("signature")
        .agg(F.min("match_id").alias("original_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return skew_safe_join(match_signatures, duplicate_groups, "signature").drop(
        "signature"
    )


def _find_duplicate_keys(df: DataFrame, key_column: str) -> DataFrame:
    return (
        df.dropna(subset=key_column)
        .groupBy(key_column)
        .count()
        .filter(col("count") > 1)
    )


def _check_match_references(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    delivery_counts = deliveries.groupBy("match_id", "batting_team_id").count()
    match_exists = col("stored").isNotNull()
    is_wrong_team = match_exists & opponent_of("batting_team_id").isNull()
    return delivery_counts.join(
        matches.withColumn("stored", lit(True)), "match_id", "left"
    ).agg(
        total(when(~match_exists, col("count"))).alias("delivery_unknown_match"),
        total(when(is_wrong_team, col("count"))).alias("delivery_wrong_team"),
    )


def _check_batter_references(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    batters = deliveries.groupBy(col("batter").alias("player_name")).count().dropna()
    unmatched = batters.join(
        players.select("player_name").distinct(), "player_name", "left_anti"
    )
    return unmatched.agg(total("count").alias("delivery_unknown_batter"))
