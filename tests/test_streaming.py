"""Test that streaming output is unaffected by batch boundaries, crashes and restarts."""

import contextlib
import math
from pathlib import Path

import pytest

from scorebox.definitions import read_sql
from scorebox.ingest import raw
from scorebox.sources.store import Store, read_table
from scorebox.sources.uploads import stream_folder
from scorebox.streaming import feeds, live, queries
from scorebox.streaming.batches import Schedule, stream_committed_rows
from tests.support.crashes import crash_at
from tests.support.matches import write_uploads, match, upload
from tests.support.tables import (
    append_parquet_file,
    make_df,
    run_sql,
    sorted_rows,
    read_table_rows,
)

BATCH_COUNT = 3


@pytest.fixture
def schedule(tmp_path) -> Schedule:
    return Schedule(str(tmp_path / "progress"), interval=None)


@pytest.fixture
def replay(spark, awkward, schedule, tmp_path):
    """Return a function that replays `awkward` tables in three batches, restarting a job for each.

    In the second batch, the job first crashes on the write to each table in `crash_tables`.
    """

    def run(job, source_tables: list[str], crash_tables: list[str]) -> None:
        source = Store(spark, str(tmp_path / "feed"))
        for batch in range(BATCH_COUNT):
            for name in source_tables:
                rows = read_table_rows(awkward, name)
                size = len(rows) // BATCH_COUNT + 1
                append_parquet_file(
                    source.root, name, rows[batch * size : (batch + 1) * size]
                )
            for table in [*crash_tables, None] if batch == 1 else [None]:
                with crash_at(table) if table else contextlib.nullcontext():
                    streams = (
                        stream_committed_rows(source[name], schedule)
                        for name in source_tables
                    )
                    job(*streams).awaitTermination()

    return run


def run_reference_sql(query, folder: str, *columns: str) -> list[tuple]:
    return sorted_rows(run_sql(folder, read_sql(query)), *columns)


@pytest.mark.parametrize(
    "keep, query, sources, tables",
    [
        (
            live.keep_player_totals,
            queries.stream_player_totals,
            ["stg_match_innings"],
            ["live_player_totals"],
        ),
        (
            live.keep_scoreboard,
            queries.stream_innings_scoreboard,
            ["stg_match_innings"],
            ["live_scoreboard"],
        ),
        (
            live.keep_event_leaders,
            queries.stream_event_leaders,
            ["stg_match_innings", "stg_match_info"],
            ["live_file_runs", "live_event_runs", "live_event_leaders"],
        ),
        (
            live.keep_ingest_monitor,
            queries.stream_ingest_monitor,
            ["landing_files"],
            ["live_ingest_monitor"],
        ),
    ],
)
def test_live_tables(
    monkeypatch, replay, store, schedule, awkward, keep, query, sources, tables
):
    monkeypatch.setattr("scorebox.sources.table.PARTS_PER_MERGE", 2)

    replay(
        lambda *streams: keep(store, *streams, schedule), sources, crash_tables=tables
    )

    assert sorted_rows(store[tables[-1]].read()) == run_reference_sql(query, awkward)
    assert any(Path(schedule.progress, "stream/state").rglob("*.changelog"))


@pytest.mark.parametrize(
    "query, sources",
    [
        (queries.stream_event_leaders, ["stg_match_innings", "stg_match_info"]),
        (queries.stream_player_totals, ["stg_match_innings"]),
        (queries.stream_innings_scoreboard, ["stg_match_innings"]),
    ],
)
def test_state_partition_count_scales_with_backlog(
    monkeypatch, store, awkward, query, sources
):
    backlog = sum(len(read_table_rows(awkward, name)) for name in sources)
    rows_per_partition = backlog // (store.spark.sparkContext.defaultParallelism + 2)
    monkeypatch.setattr(
        "scorebox.streaming.batches.ROWS_PER_STATE_PARTITION", rows_per_partition
    )
    monkeypatch.setattr(Store, "scratch", lambda _: store)

    result_df = query(store.spark, awkward)

    partition_dirs = list(Path(store.path("progress"), "stream/state/0").glob("[0-9]*"))
    assert len(partition_dirs) == math.ceil(backlog / rows_per_partition)
    assert sorted_rows(result_df) == run_reference_sql(query, awkward)


def test_raw_ingest_keeps_first_version_regardless_of_order(
    replay, store, schedule, awkward
):
    replay(
        lambda uploads_df: feeds.ingest_raw(store, uploads_df, schedule),
        ["landing_files"],
        crash_tables=["quarantined_files"],
    )

    summary_df = (
        store["raw_data"].read().select("filename", "arrived_at", raw.upload_size())
    )
    assert sorted_rows(summary_df) == run_reference_sql(
        queries.continuous_raw_ingest, awkward, *summary_df.columns
    )


def test_stream_reads_plain_parquet_and_only_committed_writes(spark, store, schedule):
    table, batches = store["stg_teams"], []

    def run() -> None:
        stream_df = stream_committed_rows(table, schedule)
        schedule.start(
            stream_df, lambda df, _: batches.append(sorted_rows(df))
        ).awaitTermination()

    append_parquet_file(store.root, "stg_teams", [{"team_name": "Owls"}])
    run()
    with crash_at("stg_teams"):
        table.replace(make_df(spark, "stg_teams", [{"team_name": "Abandoned"}]))
    run()
    table.replace(make_df(spark, "stg_teams", [{"team_name": "Yaks"}]))
    run()

    assert batches == [[("Owls", None)], [("Yaks", None)]]


def test_running_stream_ingests_match_files_regardless_of_age(spark, store, tmp_path):
    folder = write_uploads(
        tmp_path / "in", upload("1.json", match()), upload("1.txt", match())
    )
    fast_schedule = Schedule(str(tmp_path / "progress"), interval="1 second")

    query = feeds.ingest_raw(store, stream_folder(spark, folder), fast_schedule)
    try:
        query.processAllAvailable()
        write_uploads(tmp_path / "in", upload("2.json", match(), minute=-1_000_000))
        query.processAllAvailable()
    finally:
        query.stop()

    assert sorted_rows(store["raw_data"].read(), "filename") == [
        ("1.json",),
        ("2.json",),
    ]
    assert store["raw_data"].version() == 2


def test_change_feed_delivers_each_appended_row_exactly_once(spark, store, schedule):
    def append(*filenames: str) -> None:
        uploads_df = make_df(
            spark, "landing_files", (upload(name, "{}") for name in filenames)
        )
        store["raw_data"].append(raw.documents(uploads_df))

    def run() -> list[tuple]:
        feeds.feed_staging(store, schedule).awaitTermination()
        return sorted_rows(store["stg_raw_data"].read(), "filename")

    assert run() == []
    append("a", "a")
    assert run() == [("a",), ("a",)]

    with crash_at("raw_data"):
        append("never committed")
    append("b")
    store["raw_data"].compact()
    with crash_at("stg_raw_data"):
        run()
    assert run() == [("b",)]

    append()
    assert run() == [("b",)]
    assert store["stg_raw_data"].version() == 2
