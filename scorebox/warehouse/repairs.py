"""Data repairs for warehouse tables. Each rewrites only the affected matches or players."""

import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
)

from scorebox.operators.joins import skew_safe_join, filter_by_keys
from scorebox.operators.parallel import run_concurrently
from scorebox.schemas import BALL_KEY, DW_MATCH_INNINGS, TEAM_FOREIGN_KEYS
from scorebox.sources.scratch import materialize
from scorebox.sources.store import Store
from scorebox.warehouse.dimensions import explode_memberships, with_team_id
from scorebox.warehouse.loads import build_delivery_facts, normalize_team_ids
from scorebox.warehouse.repeats import deduplicate_staged, get_duplicate_candidates

_DETAIL_COLUMNS = [name for name in DW_MATCH_INNINGS.names if name not in BALL_KEY]


def drop_repeated_deliveries(store: Store) -> DataFrame:
    """Keep the highest-sorting row per ball key and archive the rest in `removed_deliveries`.

    Returns the deduplicated table with each ball's prior count of `copies` and distinct `versions`.
    """
    table = store["dw_match_innings"]
    deliveries = table.read()
    candidates = get_duplicate_candidates(deliveries).select(
        *BALL_KEY, struct(*_DETAIL_COLUMNS).alias("details")
    )
    survivors = materialize(_select_survivors(candidates), "survivors")

    # Archive first, labelled with the table version, so a failure between commits is safe to retry.
    removed = _count_removed_duplicates(candidates, survivors)
    store["removed_deliveries"].append(removed, label=f"after_commit_{table.version()}")
    repaired = survivors.select(*BALL_KEY, "survivor.*", "copies", "versions")
    repaired_matches = table.upsert(repaired).select("match_id").distinct()
    unaffected = skew_safe_join(deliveries, repaired_matches, "match_id", "left_anti")
    return unaffected.withColumns({"copies": lit(1), "versions": lit(1)}).unionByName(
        repaired
    )


def replace_corrected_matches(store: Store) -> DataFrame:
    """Overwrite the deliveries of re-sent files with the staged rows, and return the new rows."""
    staged, teams, matches = store.read(
        "stg_match_innings", "dw_teams", "dw_match_info"
    )
    corrected = build_delivery_facts(deduplicate_staged(staged), teams, matches)
    return store["dw_match_innings"].upsert(corrected)


def merge_repeated_teams(store: Store) -> DataFrame:
    """Deduplicate teams by name, keeping the smallest key and remapping all foreign keys to it.

    Returns the retired keys with the number of rows that referenced each. The team table is
    updated last, so a partial failure leaves no dangling references and is safe to retry.
    """
    teams, players, matches, deliveries = store.read(
        "dw_teams", "dw_players", "dw_match_info", "dw_match_innings"
    )
    duplicate_teams = materialize(
        with_team_id(teams, teams, "team_name", "kept_id")
        .filter(col("team_id") != col("kept_id"))
        .select("team_id", "team_name", "kept_id"),
        "retired-teams",
    )
    team_id_map = duplicate_teams.select("team_id", "kept_id")
    run_concurrently(
        store.spark,
        lambda: store["dw_players"].upsert(
            _remap_player_team_keys(players, team_id_map)
        ),
        lambda: store["dw_match_info"].upsert(
            _remap_match_team_keys(matches, team_id_map)
        ),
        lambda: store["dw_match_innings"].upsert(
            _remap_delivery_team_keys(deliveries, team_id_map)
        ),
    )
    store["dw_teams"].replace(teams.join(duplicate_teams, "team_id", "left_anti"))

    references = {
        "matches": matches.select(explode(array_distinct(array(*TEAM_FOREIGN_KEYS)))),
        "deliveries": deliveries.select("batting_team_id"),
        "players": players.select(explode(array_distinct("teams"))),
    }
    report = duplicate_teams
    for name, team_ids in references.items():
        counts = team_ids.toDF("team_id").groupBy("team_id").agg(count("*").alias(name))
        report = report.join(counts, "team_id", "left")
    return report.fillna(0, list(references))


def _select_survivors(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy(*BALL_KEY, "details")
        .count()
        .groupBy(*BALL_KEY)
        .agg(
            F.max("details").alias("survivor"),
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
        )
    )


def _count_removed_duplicates(candidates: DataFrame, survivors: DataFrame) -> DataFrame:
    """Count the copies removed for each version of a duplicated delivery."""
    kept_count = (col("details") == col("survivor")).cast("long").alias("kept")
    return (
        skew_safe_join(
            candidates, survivors.filter("copies > 1"), BALL_KEY, nulls_match=True
        )
        .groupBy(*BALL_KEY, "details", kept_count)
        .count()
        .select(
            *BALL_KEY, "details.*", (col("count") - col("kept")).alias("removed_copies")
        )
        .filter("removed_copies > 0")
    )


def _remap_keys(rows: DataFrame, team_id_map: DataFrame, column: str) -> DataFrame:
    """Remap retired keys in `column` and flag the changed rows in `<column>_retired`."""
    joined = rows.join(team_id_map.withColumnRenamed("team_id", column), column, "left")
    return joined.withColumns(
        {
            column: coalesce("kept_id", column),
            f"{column}_retired": col("kept_id").isNotNull(),
        }
    ).drop("kept_id")


def _remap_player_team_keys(players: DataFrame, team_id_map: DataFrame) -> DataFrame:
    """Return corrected rows for players whose `teams` array has a retired key, duplicate or null."""
    return (
        _remap_keys(explode_memberships(players), team_id_map, "team_id")
        .groupBy("player_id", "player_name")
        .agg(
            normalize_team_ids(collect_set("team_id")).alias("teams"),
            bool_or("team_id_retired").alias("repointed"),
            count("*").alias("entries"),
        )
        .filter("repointed OR entries > size(teams)")
    )


def _remap_match_team_keys(matches: DataFrame, team_id_map: DataFrame) -> DataFrame:
    for column in TEAM_FOREIGN_KEYS:
        matches = _remap_keys(matches, team_id_map, column)
    remapped_flags = (col(f"{column}_retired") for column in TEAM_FOREIGN_KEYS)
    return matches.filter(functools.reduce(operator.or_, remapped_flags))


def _remap_delivery_team_keys(
    deliveries: DataFrame, team_id_map: DataFrame
) -> DataFrame:
    sides = deliveries.select(
        "match_id", col("batting_team_id").alias("team_id")
    ).distinct()
    affected = sides.join(team_id_map, "team_id", "left_semi")
    return _remap_keys(
        filter_by_keys(deliveries, affected, ["match_id"]),
        team_id_map,
        "batting_team_id",
    )
