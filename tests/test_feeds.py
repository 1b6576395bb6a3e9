"""Tests that feeds ingest every file and produce the same result for any batch boundaries."""

import pytest
from pyspark.sql.functions import minute

from scorebox.cli import main
from scorebox.operators.parallel import run_concurrently
from scorebox.plans.incremental import keep_warehouse_current
from scorebox.sources.store import Store
from scorebox.streaming import feeds, supervision
from scorebox.streaming.batches import Schedule, stream_committed_rows
from scorebox.warehouse.dimensions import get_player_teams
from scorebox.warehouse.summaries import summarize_matches
from tests.support.crashes import crash_at
from tests.support.matches import write_uploads, innings, match, upload
from tests.support.tables import append_parquet_file, make_df, rows_of, sorted_rows

SQUADS = {"Owls": ["Ann"], "Emus": ["Eve"]}
CLUB_MATCH = match(teams=("Emus", "Yaks"), team_type="club", players={"Emus": ["Ida"]})

# Arrival-time ties go to the content that sorts first; `"match_type": "A"` forces that order.
UPLOAD_BATCHES = [
    [
        # The team Emus and the player Ida are not listed until the next batch.
        upload("early.json", match(players=SQUADS, player_of_match=["Ida"])),
        upload("tie.json", match(runs=1, teams=("Owls", "Gnus"), team_type="amateur")),
        upload("void.json", match(runs=2, players={"Yaks": ["Ann", "Gus"]})),
        upload("stored.json", match(runs=3)),
    ],
    [
        upload("later.json", CLUB_MATCH),
        upload("tie.json", match(runs=6, match_type="A")),
    ],
    [
        upload("void.json", match(match_type="A", toss=None)),
        upload("stored.json", match(innings("Owls", {}), match_type="A")),
        upload("early.json", match(runs=5), minute=1),
    ],
]


def snapshot_tables(store: Store) -> list[list[tuple]]:
    """Return sorted raw and warehouse rows, with names in place of surrogate keys."""
    raw, resent, teams, players = store.read(
        "raw_data", "resent_files", "dw_teams", "dw_players"
    )
    return [
        sorted_rows(
            summarize_matches(store), "filename", "team2", "pom", "deliveries", "runs"
        ),
        sorted_rows(teams, "team_name", "team_type"),
        sorted_rows(players, "player_name"),
        sorted_rows(get_player_teams(players, teams), "player_name", "team_name"),
        sorted_rows(store["dw_match_innings"].read(), "runs_total"),
        sorted_rows(raw, "filename", "content"),
        sorted_rows(resent, "filename"),
    ]


def test_warehouse_is_independent_of_batch_boundaries(spark, tmp_path):
    def load_batches(name: str, batches: list[list[dict]]) -> list[list[tuple]]:
        store = Store(spark, str(tmp_path / name))
        schedule = Schedule(store.path("progress"), interval=None)
        stub_match = {"match_id": 1, "filename": "stored.json"}
        store["dw_match_info"].append(make_df(spark, "dw_match_info", [stub_match]))
        for batch in batches:
            append_parquet_file(store.root, "landing_files", batch)
            uploads = stream_committed_rows(store["landing_files"], schedule)
            keep_warehouse_current(store, uploads, schedule).awaitTermination()
        return snapshot_tables(store)

    all_uploads = sum(UPLOAD_BATCHES, [])
    single_batch, multi_batch, per_file = run_concurrently(
        spark,
        lambda: load_batches("at once", [all_uploads]),
        lambda: load_batches("in lots", UPLOAD_BATCHES),
        lambda: load_batches("one by one", [[row] for row in reversed(all_uploads)]),
    )

    assert single_batch[0] == [
        ("early.json", "Yaks", None, 1, 4),
        ("later.json", "Yaks", None, 1, 4),
        ("stored.json", None, None, 0, 0),
        ("tie.json", "Yaks", None, 1, 6),
    ]
    assert single_batch[1] == [
        ("Emus", "club"),
        ("Owls", "international"),
        ("Yaks", "club"),
    ]
    assert multi_batch == single_batch
    assert per_file == single_batch


@pytest.fixture
def command(store, tmp_path):
    """Return a CLI runner configured for the feed from the `in` folder to the store."""
    options = {
        "--files": tmp_path / "in",
        "--progress": tmp_path / "done",
        "--store": store.root,
    }
    return lambda *args: main(
        [*args, *(str(arg) for pair in options.items() for arg in pair)]
    )


def test_ingests_empty_hidden_and_repaired_files(store, command, tmp_path):
    # The first file is deliberately truncated.
    write_uploads(
        tmp_path / "in",
        upload("a.json", "{"),
        upload("_b.json", "{}"),
        upload("c.json", ""),
    )
    command("ingest", "--once")
    write_uploads(tmp_path / "in", upload("a.json", "{}", minute=1))

    for _ in range(2):
        command("ingest", "--once")

    stored, quarantined = store.read("raw_data", "quarantined_files")
    assert sorted_rows(stored, "filename", "content") == [
        ("_b.json", "{}"),
        ("a.json", "{}"),
    ]
    assert sorted_rows(quarantined, "filename", "content") == [
        ("a.json", "{"),
        ("c.json", ""),
    ]


def test_uncommitted_batch_counts_as_backlog(spark, command, tmp_path, capsys):
    def get_status() -> tuple:
        schedule = Schedule(str(tmp_path / "done"))
        status_df = supervision.get_folder_status(spark, str(tmp_path / "in"), schedule)
        return rows_of(status_df.drop("last_arrived_at", "backlog_since"))[0]

    write_uploads(
        tmp_path / "in",
        upload("1.json", "{}"),
        upload("2.json", "[]"),
        upload("1.txt", "{}"),
    )
    assert get_status() == (None, 0, 0, 2, 4)
    command("ingest", "--once")
    write_uploads(tmp_path / "in", upload("3.json", '{"a": 1}', minute=1))
    with crash_at("resent_files"):
        command("ingest", "--once")
    files_before = sorted(tmp_path.rglob("*"))

    command("status")

    assert get_status() == (0, 2, 1, 1, 8)
    assert "backlog_bytes       8" in capsys.readouterr().out
    assert sorted(tmp_path.rglob("*")) == files_before


def test_refresh_backfills_missed_files_once_and_preserves_loaded_files(
    store, tmp_path, capsys
):
    source = store["landing_files"]
    schedule = Schedule(str(tmp_path / "done"), interval=None)
    missed = [
        upload("gap.json", match()),
        upload("kept.json", match()),
        upload("bad.json", "[]"),
    ]
    append_parquet_file(
        store.root, "landing_files", [*missed, upload("kept.json", "{}", minute=1)]
    )
    partial_stream = stream_committed_rows(source, schedule).filter(
        minute("arrived_at") == 1
    )
    feeds.ingest_raw(store, partial_stream, schedule).awaitTermination()
    options = [
        "--landing",
        store.root,
        "--store",
        store.root,
        "--progress",
        schedule.progress,
    ]

    main(["refresh", *options])
    main(["refresh", *options])
    append_parquet_file(
        store.root, "landing_files", [upload("next.json", "{}", minute=2)]
    )
    main(["ingest", "--once", *options])

    assert capsys.readouterr().out.split() == (
        "kept 1 recovered 1 unreadable 1 kept 2 unreadable 1".split()
    )
    assert sorted_rows(store["raw_data"].read(), "filename", "content") == [
        ("gap.json", match()),
        ("kept.json", "{}"),
        ("next.json", "{}"),
    ]
    assert [
        df.count() for df in store.read("quarantined_files", "dw_match_innings")
    ] == [1, 1]
