"""Test that table writes are atomic, idempotent, and do not modify the base table."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from scorebox.schemas import DW_PLAYERS
from scorebox.sources import scratch
from scorebox.sources.store import Store, read_table
from scorebox.sources.table import Table
from scorebox.warehouse.compaction import compact_table
from scorebox.warehouse.summaries import summarize_match_files
from tests.support.crashes import crash_at
from tests.support.tables import make_df, sorted_rows, write_tables


def players(spark, **ids_by_name: int):
    rows = (
        {"player_id": player_id, "player_name": name, "teams": []}
        for name, player_id in ids_by_name.items()
    )
    return make_df(spark, "dw_players", rows)


def names(df) -> list[str]:
    return [name for (name,) in sorted_rows(df, "player_name")]


def get_input_dirs(df) -> set[Path]:
    return {Path(urlparse(file).path).parent for file in df.inputFiles()}


def make_mock_cluster_session(spark, checkpoint_dir: str | None) -> SimpleNamespace:
    """Return a mock SparkSession for a YARN cluster."""
    context = SimpleNamespace(
        master="yarn", applicationId="1", getCheckpointDir=lambda: None
    )
    conf = {scratch.CHECKPOINT_DIR_KEY: checkpoint_dir}
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_unwritten_table_is_empty_with_expected_schema(store):
    table = store["dw_players"]

    assert not table.exists()
    assert table.read().schema == DW_PLAYERS
    assert table.read().isEmpty()


def test_append_upsert_and_replace(spark, store):
    table = store["dw_players"]

    table.append(players(spark, Ann=1))
    assert names(table.append(players(spark, Bea=2))) == ["Bea"]
    table.upsert(players(spark, Anne=1, Cy=3))
    table.upsert(players(spark, Cyd=3))
    before_replace_df = table.read()
    table.replace(table.read().filter("player_id > 1"))

    assert names(before_replace_df) == ["Anne", "Bea", "Cyd"]
    assert names(table.read()) == ["Bea", "Cyd"]


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store["dw_players"]
    table.append(players(spark, Ann=1))

    with crash_at("dw_players"):
        table.upsert(players(spark, Anne=1, Bea=2))

    assert names(table.read()) == ["Ann"]


def test_labelled_write_is_idempotent_after_compaction(spark, store):
    table = store["dw_players"]
    table.append(players(spark, Ann=1), label="batch_11")
    table.append(players(spark, Bea=2), label="1")
    table.compact()

    retry_df = table.append(players(spark, Cy=3), label="batch_11")

    assert names(retry_df) == ["Ann"]
    assert names(table.read()) == ["Ann", "Bea"]
    assert len(get_input_dirs(table.read())) == 1


def test_deleted_keys_are_absent_until_reinserted(spark, store):
    table = store["dw_players"]
    table.append(players(spark, Ann=1, Bea=2, Cy=3))

    table.delete(players(spark, Ann=1, Bea=2))
    table.append(players(spark, Anne=1))

    assert names(table.read()) == ["Anne", "Cy"]
    assert names(table.read(version=1)) == ["Ann", "Bea", "Cy"]


def test_compaction_preserves_concurrent_writes(spark, store):
    table = store["dw_players"]
    table.append(players(spark, Ann=1, Bea=2))

    def simulate_concurrent_writes(df):
        table.append(players(spark, Cy=3))
        table.upsert(players(spark, Anne=1))
        return df

    table.compact(simulate_concurrent_writes)

    assert names(table.read()) == ["Anne", "Bea", "Cy"]


def test_live_directory_count_stays_bounded_over_200_batches(spark, store):
    table, max_live_dirs = store["dw_teams"], 0
    for batch in range(200):
        table.append(
            spark.sql(f"SELECT {batch} team_id, '' team_name, '' team_type"),
            f"b{batch}",
        )
        max_live_dirs = max(max_live_dirs, len(table.commits[table.version()].live))

    assert max_live_dirs < 20
    assert len(get_input_dirs(table.read())) == 2
    assert sorted_rows(table.read(), "team_id") == [(batch,) for batch in range(200)]


def test_compaction_keeps_each_match_in_one_file_near_target_size(spark, store):
    row_counts = {match_id: 1 + match_id % 9 for match_id in range(40)} | {
        7: 500,
        8: 50,
    }
    rows = [
        {"match_id": match_id}
        for match_id, count in row_counts.items()
        for _ in range(count)
    ]
    table = store["dw_match_innings"]
    for batch in range(3):
        table.append(make_df(spark, "dw_match_innings", rows[batch::3]))

    _, file_count_after = compact_table(table, rows_per_file=50)

    summary = sorted_rows(
        summarize_match_files(table.read()), "match_id", "deliveries", "data_file"
    )
    assert [row[:2] for row in summary] == list(row_counts.items())
    files = {file for _, _, file in summary}
    counts_by_file = [
        [count for _, count, data_file in summary if data_file == file]
        for file in files
    ]
    assert len(counts_by_file) == file_count_after == 6
    assert all(len(counts) == 1 or sum(counts) < 100 for counts in counts_by_file)


def test_view_reflects_subsequent_writes(spark, store):
    store.define_view("openers", lambda df: df.filter("player_id = 1"), ["dw_players"])

    store["dw_players"].append(players(spark, Ann=1, Bea=2))

    assert names(spark.sql("SELECT * FROM openers")) == ["Ann"]


def test_rejects_keyless_upsert_and_invalid_label(spark, store):
    with pytest.raises(ValueError, match="no key"):
        store["stg_teams"].upsert(make_df(spark, "stg_teams", []))
    with pytest.raises(ValueError, match="label"):
        store["dw_players"].append(players(spark), label="../elsewhere")


def test_scratch_store_overlays_base_directory_without_modifying_it(spark, tmp_path):
    base_rows = [
        {"player_id": 1, "player_name": "Ann"},
        {"player_id": 2, "player_name": "Bea"},
    ]
    base_dir = write_tables(tmp_path, dw_players=base_rows)
    Store(spark, base_dir)["dw_players"].append(players(spark, Cy=3))
    files_before = sorted(tmp_path.rglob("*"))

    scratch_table = Store.scratch(spark, base_dir, ["dw_players"])["dw_players"]
    scratch_table.upsert(players(spark, Anne=1))

    assert names(scratch_table.read()) == ["Anne", "Bea", "Cy"]
    assert sorted(tmp_path.rglob("*")) == files_before


def test_invalid_warehouse_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "dw_players")
    with pytest.raises(FileNotFoundError):
        Store.scratch(spark, str(tmp_path), ["dw_players"])


def test_publishing_report_overwrites_previous_version(spark, store):
    store.publish("squad", players(spark, Ann=1))
    store.publish("squad", players(spark, Bea=2).select("player_name"))

    assert sorted_rows(store.report("squad")) == [("Bea",)]


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    scratch_path = scratch.new_scratch_path(
        make_mock_cluster_session(spark, f"file:{tmp_path}/shared/"), "x"
    )

    assert scratch_path.startswith(f"file:{tmp_path}/shared/")


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark):
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.new_scratch_path(make_mock_cluster_session(spark, None), "x")


def test_workspace_deletes_intermediate_results_on_replace_and_exit(spark):
    with scratch.Workspace(spark) as workspace:
        first_df = workspace.store(players(spark, Ann=1))
        (superseded_dir,) = get_input_dirs(first_df)
        second_df = workspace.replace(first_df, first_df.union(players(spark, Bea=2)))
        (latest_dir,) = get_input_dirs(second_df)
        assert names(second_df) == ["Ann", "Bea"] and not superseded_dir.exists()

    assert not latest_dir.exists()


def test_materialize_cleans_up_shuffle_files_and_preserves_spark_conf(spark):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    ]

    def get_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    files_before = get_shuffle_files()
    conf_before = spark.conf.getAll

    scratch.materialize(
        spark.range(1000).selectExpr("id % 7 AS key").distinct(), "keys"
    )

    deadline = time.monotonic() + 5
    while get_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert get_shuffle_files() <= files_before
    assert spark.conf.getAll == conf_before
