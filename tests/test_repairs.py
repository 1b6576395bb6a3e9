"""Test table contents after repairs. Repair reports are checked against reference SQL elsewhere."""

from collections import Counter

import pytest

from scorebox.schemas import (
    DW_MATCH_INNINGS,
    STAGING_TABLES,
    TEAM_FOREIGN_KEYS,
    WAREHOUSE_TABLES,
)
from scorebox.sources.store import Store
from scorebox.warehouse import repairs, repeats
from tests.support.crashes import crash_at
from tests.support.tables import make_df, rows_of


@pytest.fixture
def damaged(spark, awkward) -> Store:
    return Store.scratch(spark, awkward, STAGING_TABLES + WAREHOUSE_TABLES)


def deliveries(store: Store) -> Counter:
    return Counter(rows_of(store["dw_match_innings"].read()))


def test_duplicate_deliveries_are_archived_exactly_once_after_crash(damaged):
    before = deliveries(damaged)
    with crash_at("dw_match_innings"):
        repairs.drop_repeated_deliveries(damaged)

    repairs.drop_repeated_deliveries(damaged)
    repaired = deliveries(damaged)
    rerun_df = repairs.drop_repeated_deliveries(damaged)

    removed = rows_of(damaged["removed_deliveries"].read())
    assert (
        repaired + Counter(row[:-1] for row in removed for _ in range(row[-1]))
        == before
    )
    assert Counter(rows_of(rerun_df, *DW_MATCH_INNINGS.names)) == repaired
    assert set(rows_of(rerun_df, "copies", "versions")) == {(1, 1)}


def test_very_long_over_does_not_produce_false_duplicates(spark):
    positions = [(over, ball) for over in (None, 0, 1, 2) for ball in range(-1, 70)] + [
        (2, 69)
    ]
    rows = (
        {"match_id": 1, "inning_id": 1, "over_no": over, "ball_in_over": ball}
        for over, ball in positions
    )

    duplicates_df = repeats.find_duplicate_balls(
        make_df(spark, "dw_match_innings", rows)
    )

    assert rows_of(duplicates_df) == [(1, 1, 2, 69)]


def test_corrections_replace_matches_atomically(damaged):
    before = deliveries(damaged)
    with crash_at("dw_match_innings"):
        repairs.replace_corrected_matches(damaged)
    assert deliveries(damaged) == before

    for _ in range(2):
        corrected = rows_of(repairs.replace_corrected_matches(damaged))
        replaced_ids = {row[0] for row in corrected}
        unchanged = (row for row in before.elements() if row[0] not in replaced_ids)
        assert deliveries(damaged) == Counter([*unchanged, *corrected])


def test_team_merge_leaves_no_orphaned_references_after_crash(damaged):
    row_counts = [df.count() for df in damaged.read(*WAREHOUSE_TABLES)]
    with crash_at("dw_match_info"):
        repairs.merge_repeated_teams(damaged)

    retired_ids = {
        key for (key,) in rows_of(repairs.merge_repeated_teams(damaged), "team_id")
    }

    teams_df, players_df, matches_df, deliveries_df = tables = damaged.read(
        *WAREHOUSE_TABLES
    )
    player_teams = [team_ids for (team_ids,) in rows_of(players_df, "teams")]
    references = [
        *player_teams,
        *rows_of(teams_df, "team_id"),
        *rows_of(matches_df, *TEAM_FOREIGN_KEYS),
        *rows_of(deliveries_df, "batting_team_id"),
    ]
    assert retired_ids and all(retired_ids.isdisjoint(keys) for keys in references)
    assert all(len(team_ids) == len(set(team_ids)) for team_ids in player_teams)
    assert [df.count() for df in tables] == [
        row_counts[0] - len(retired_ids),
        *row_counts[1:],
    ]
