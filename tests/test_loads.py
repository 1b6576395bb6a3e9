"""Tests for loading a staged batch: surrogate keys, idempotency and crash recovery."""

import pytest

from scorebox.plans.batch import load_staged_batch
from scorebox.schemas import STAGING_TABLES, WAREHOUSE_TABLES
from scorebox.sources.store import Store, read_table
from scorebox.warehouse import loads
from scorebox.warehouse.dimensions import get_player_teams
from tests.support.crashes import crash_at
from tests.support.tables import make_df, rows_of, sorted_rows, read_table_rows

KEY_COLUMNS = {
    "dw_teams": "team_id",
    "dw_players": "player_id",
    "dw_match_info": "match_id",
}


def snapshot_tables(store: Store) -> list[list[tuple]]:
    return [sorted_rows(df) for df in store.read(*WAREHOUSE_TABLES)]


@pytest.fixture(scope="module")
def loaded(spark, awkward) -> Store:
    store = Store.scratch(spark, awkward, STAGING_TABLES + WAREHOUSE_TABLES)
    load_staged_batch(store)
    return store


@pytest.mark.parametrize("table, key", KEY_COLUMNS.items())
def test_new_surrogate_keys_are_unique_and_exceed_existing_keys(
    loaded, awkward, table, key
):
    keys_before = sorted(row[key] for row in read_table_rows(awkward, table))

    keys_after = [value for (value,) in sorted_rows(loaded[table].read(), key)]

    assert len(keys_before) < len(keys_after) == len(set(keys_after))
    assert keys_after[: len(keys_before)] == keys_before


@pytest.mark.parametrize("table", ["dw_teams", "dw_match_info", "dw_match_innings"])
def test_load_preserves_existing_rows(spark, loaded, awkward, table):
    assert read_table(spark, awkward, table).exceptAll(loaded[table].read()).isEmpty()


def test_load_is_idempotent(loaded):
    before = snapshot_tables(loaded)

    load_staged_batch(loaded)

    assert snapshot_tables(loaded) == before


def test_load_recovers_from_crash_at_every_step(spark, loaded, awkward):
    store = Store.scratch(spark, awkward, STAGING_TABLES + WAREHOUSE_TABLES)
    for table in WAREHOUSE_TABLES:
        with crash_at(table):
            load_staged_batch(store)

    load_staged_batch(store)

    assert snapshot_tables(store) == snapshot_tables(loaded)


def test_upsert_players_accumulates_teams_across_batches(spark, store):
    for team in ("Owls", "Yaks", "Owls"):
        loads.load_teams(store, make_df(spark, "stg_teams", [{"team_name": team}]))
        squad = [
            {"player_name": name, "team_name": team}
            for name in ("Ann", f"{team} keeper")
        ]
        loads.merge_players(store, make_df(spark, "stg_players", squad))

    player_teams = get_player_teams(*store.read("dw_players", "dw_teams"))

    assert sorted_rows(player_teams, "player_name", "team_name") == [
        ("Ann", "Owls"),
        ("Ann", "Yaks"),
        ("Owls keeper", "Owls"),
        ("Yaks keeper", "Yaks"),
    ]


def test_new_match_ids_do_not_collide_with_orphaned_deliveries(loaded, awkward):
    existing_ids = {
        row["match_id"] for row in read_table_rows(awkward, "dw_match_info")
    }
    max_referenced_id = max(
        row["match_id"] for row in read_table_rows(awkward, "dw_match_innings")
    )

    new_ids = {
        key for (key,) in rows_of(loaded["dw_match_info"].read(), "match_id")
    } - existing_ids

    assert min(new_ids) > max_referenced_id > max(existing_ids)
