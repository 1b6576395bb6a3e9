"""Data quality checks to run on a staged batch before it is loaded."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    isnull,
    lit,
    when,
)

from scorebox.ingest.staging import StagedBatch
from scorebox.operators.joins import skew_safe_join
from scorebox.operators.parallel import run_concurrently
from scorebox.sources.store import Store

REQUIRED_COLUMNS = (
    "over_no",
    "batting_team",
    "batter",
    "bowler",
    "non_striker",
    "runs_batter",
    "runs_extras",
    "runs_total",
)


def rejected_matches(
    batch: StagedBatch, teams: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the staged files a load would reject, with the reason and lost delivery count."""
    known_teams = (
        teams.select("team_name").union(batch.teams.select("team_name")).distinct()
    )
    staged_matches = batch.matches
    for role in ("team1", "team2", "toss_winner"):
        lookup = known_teams.select(
            col("team_name").alias(role), lit(True).alias(f"{role}_known")
        )
        staged_matches = skew_safe_join(staged_matches, lookup, role, "left")

    has_teams = col("team1_known").isNotNull() & col("team2_known").isNotNull()
    file_checks = staged_matches.groupBy("filename").agg(
        bool_or(has_teams).alias("has_teams"),
        bool_or(col("toss_winner").isNotNull()).alias("has_toss"),
        bool_or(has_teams & col("toss_winner_known").isNotNull()).alias("accepted"),
    )
    delivery_counts = batch.deliveries.groupBy("filename").agg(
        count("*").alias("lost_deliveries")
    )
    reason = (
        when(col("accepted").isNull(), "no_match_row")
        .when(~col("has_teams"), "unknown_team")
        .when(~col("has_toss"), "no_toss")
        .otherwise("unknown_toss_winner")
    )
    return (
        file_checks.join(delivery_counts, "filename", "full")
        .filter(~col("accepted").eqNullSafe(True))
        .join(matches.select("filename").distinct(), "filename", "left_anti")
        .select("filename", reason.alias("reason"), "lost_deliveries")
        .fillna(0, ["lost_deliveries"])
    )


def delivery_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A null result is not a violation."""
    extras = col("runs_extras")
    out_player = col("out_player")
    return {
        "missing_value": functools.reduce(operator.or_, map(isnull, REQUIRED_COLUMNS)),
        "runs_mismatch": col("runs_total") != col("runs_batter").cast("long") + extras,
        "extras_mismatch": when(isnull("extra_type"), extras > 0).otherwise(
            extras == 0
        ),
        "same_batter": col("batter") == col("non_striker"),
        "half_dismissal": isnull("dismissal_kind") != out_player.isNull(),
        "wrong_player_out": (
            out_player.isNotNull()
            & ~out_player.eqNullSafe(col("batter"))
            & ~out_player.eqNullSafe(col("non_striker"))
        ),
    }


def with_rule_violations(deliveries: DataFrame) -> DataFrame:
    """Add a `rules` column listing the names of the rules each row violates."""
    violations = (
        when(is_violated, name) for name, is_violated in delivery_rules().items()
    )
    return deliveries.withColumn("rules", array_compact(array(*violations)))


def validate_deliveries(store: Store, deliveries: DataFrame) -> DataFrame:
    """Publish `clean_deliveries` and `quarantined_deliveries`, and return one row per violation."""
    is_invalid = functools.reduce(operator.or_, delivery_rules().values()).eqNullSafe(
        True
    )
    invalid_deliveries = with_rule_violations(deliveries.filter(is_invalid))
    quarantined, _ = run_concurrently(
        store.spark,
        lambda: store.publish("quarantined_deliveries", invalid_deliveries),
        lambda: store.publish("clean_deliveries", deliveries.filter(~is_invalid)),
    )
    return quarantined.select(
        "filename",
        "inning_id",
        "over_no",
        "ball_in_over",
        explode("rules").alias("rule"),
    )
