"""End-to-end tests that run jobs through the CLI on folders of hand-written match files."""

from pathlib import Path

import pytest

from scorebox.cli import main
from scorebox.plans.reports import define_views
from scorebox.sources.store import Store
from scorebox.warehouse.summaries import summarize_matches
from tests.support.crashes import crash_at
from tests.support.matches import ball, write_uploads, innings, match, upload
from tests.support.tables import make_df, rows_of, sorted_rows

FINAL = match(
    innings(
        "Owls",
        {
            0: [ball("Ann", "Zoe", 4)] * 6,
            5: [
                ball("Ann", "Yva", wides=1),
                *[ball("Ann", "Yva", 1)] * 4,
                ball("Ann", "Yva", byes=2),
            ],
            16: [ball("Ann", "Zoe", 6)] * 6,
            19: [*[ball("Ann", "Zoe", 6)] * 6, ball("Ann", "Zoe", out="bowled")],
        },
    ),
    innings(
        "Yaks",
        {0: [ball("Zoe", "Bea", 6, "Yva"), ball("Zoe", "Bea", 0, "Yva", "run out")]},
    ),
    players={"Owls": ["Ann", "Bea"], "Yaks": ["Zoe", "Yva"]},
    outcome={"winner": "Owls", "by": {"runs": 97}},
    player_of_match=["Ann"],
)
ONE_DAYER = match(
    innings(
        "Owls",
        {0: [ball("Bea", "Zoe", 2, "Ann"), ball("Bea", "Zoe", 0, "Ann", "caught")]},
    ),
    match_type="ODI",
    event={"name": "Tour"},
)
FILES = [
    upload("final.json", FINAL),
    upload("tour/1.json", ONE_DAYER),
    upload("no toss.json", match(toss=None)),
    # Deliberately truncated.
    upload("broken.json", FINAL[:200]),
]


def run(store: Store, *arguments: str | Path) -> int:
    return main([*map(str, arguments), "--store", store.root])


@pytest.fixture(scope="module")
def files(tmp_path_factory) -> str:
    return write_uploads(tmp_path_factory.mktemp("files"), *FILES)


@pytest.fixture(scope="module")
def built(spark, files, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    assert run(store, "build", "--files", files, "--reports") == 0
    return store


def test_rerunning_build_loads_each_valid_match_once(built, files, capsys):
    run(built, "build", "--files", files)

    assert built["stg_match_innings"].version() == 1
    assert sorted_rows(summarize_matches(built).drop("match_id")) == [
        ("final.json", "Owls", "Yaks", "Owls", "Owls", "Ann", 27, 109, 2),
        ("tour/1.json", "Owls", "Yaks", "Owls", None, None, 2, 2, 1),
    ]
    counts = dict(map(str.split, capsys.readouterr().out.splitlines()))
    assert (
        counts.items()
        >= {"raw_data": "3", "quarantined_files": "1", "dw_players": "4"}.items()
    )


@pytest.mark.parametrize(
    "report, expected",
    {
        "event_run_leaders": [("Cup", "Ann", 100), ("Tour", "Bea", 2)],
        "event_wicket_leaders": [("Cup", "Zoe", 1), ("Tour", "Zoe", 1)],
        "t20_powerplay_strike_rate": [("Ann", 28, 11, 2800 / 11)],
        "t20_death_over_sixes": [("Ann", 12)],
        "international_centurions": [("Ann", "T20", "female", 1)],
        "womens_odi_top_run_scorers": [("Bea", 2)],
        "womens_odi_top_wicket_takers": [("Zoe", 1)],
        "extras_check": [("byes", 1, 2), ("wides", 1, 1)],
        "dismissals_check": [("bowled", 1), ("caught", 1), ("run out", 1)],
        "powerplay_check": [(0, 13), (1, 16)],
    }.items(),
)
def test_reports_return_expected_rows(built, report, expected):
    assert sorted_rows(built.report(report)) == expected


def test_sql_command_can_query_tables_and_statistics_view(spark, built, tmp_path):
    statement = """
        SELECT player_name, total_runs, total_wickets, batting_average, bowling_strike_rate
        FROM player_statistics JOIN dw_players USING (player_name)
        WHERE format = 'T20'
    """

    run(built, "sql", statement, "--output", tmp_path / "out")

    assert sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("Ann", 100, 0, 100, 0),
        ("Bea", 0, 0, 0, 18),
        ("Yva", 0, 0, 0, 6),
        ("Zoe", 6, 1, 6, 96 * 6 / 19),
    ]


@pytest.mark.parametrize(
    "arguments, printed",
    [
        (["query", "fastest_centuries"], "Ann"),
        (["query", "unreadable_uploads"], "broken_object"),
        (["show", "quarantined_files"], "broken.json"),
        (["show", "layer_reconciliation"], "STAGING NOT IN DW"),
        (["check"], "repeated_ball"),
    ],
)
def test_read_only_commands_print_results(built, capsys, arguments, printed):
    assert run(built, *arguments) == 0
    assert printed in capsys.readouterr().out


def test_exports_mart_and_documents(spark, built, tmp_path):
    run(built, "export", "mart", "--output", tmp_path / "mart")
    run(
        built,
        "export",
        "documents",
        "--output",
        tmp_path / "json",
        "--compression",
        "gzip",
    )

    assert spark.read.parquet(str(tmp_path / "mart")).count() == 29
    assert spark.read.json(str(tmp_path / "json")).count() == 2


def test_live_scoreboard_streams_staged_deliveries(built, tmp_path):
    run(built, "live", "scoreboard", "--progress", tmp_path, "--once")

    scores = built["live_scoreboard"].read().filter("filename = 'final.json'")
    assert sorted_rows(scores, "inning_id", "score", "wickets") == [
        (1, 103, 1),
        (2, 6, 1),
    ]


def test_follow_raw_loads_ingested_files_after_crash(store, files, tmp_path):
    run(
        store, "ingest", "--files", files, "--progress", tmp_path / "ingested", "--once"
    )
    with crash_at("dw_match_innings"):
        run(store, "follow-raw", "--progress", tmp_path / "handed over", "--once")

    run(store, "follow-raw", "--progress", tmp_path / "handed over", "--once")

    tables = store.read(
        "quarantined_files", "stg_raw_data", "dw_match_info", "dw_match_innings"
    )
    assert [df.count() for df in tables] == [1, 3, 2, 29]


def test_monitor_counts_every_file(store, files, tmp_path):
    run(
        store,
        "monitor",
        "--files",
        files,
        "--progress",
        tmp_path / "progress",
        "--once",
    )

    hourly_counts = store["live_ingest_monitor"].read()
    assert rows_of(hourly_counts, "uploads", "unreadable", "documents") == [(4, 1, 3)]


def test_check_fails_until_deliveries_are_deduplicated(spark, built, store):
    for name in (
        "dw_teams",
        "dw_players",
        "dw_match_info",
        "dw_match_innings",
        "dw_match_innings",
    ):
        store[name].append(built[name].read())

    assert run(store, "check") == 1
    run(store, "repair", "repeated-deliveries")
    run(store, "compact", "dw_match_innings")
    assert run(store, "check") == 0


def test_train_saves_model_reports_to_store(built):
    run(built, "train")

    assert rows_of(built.report("chase_win_probability_error"), "matches") == [(1,)]
    assert built.report("style_centres").columns[:2] == ["style", "batters"]


def test_rebuild_stages_only_new_files_and_repair_applies_corrections(
    spark, store, tmp_path
):
    folder = write_uploads(
        tmp_path / "in", upload("1.json", match(runs=1, season="2025"))
    )
    run(store, "build", "--files", folder)
    run(store, "sketch")
    define_views(store)
    next_batch = {
        "1.json": match(runs=4, season="2025"),
        "2.json": match(runs=2, season="2025"),
    }
    write_uploads(
        tmp_path / "in", *(upload(*file, minute=1) for file in next_batch.items())
    )

    def query_total_runs() -> int:
        return spark.sql("SELECT sum(total_runs) FROM player_statistics").first()[0]

    run(store, "build", "--files", folder)
    assert rows_of(store["stg_match_innings"].read(), "filename") == [("2.json",)]
    assert rows_of(store["season_sketches"].read(), "deliveries") == [(1,), (1,)]
    assert query_total_runs() == 1 + 2

    run(store, "stage-resent")
    run(store, "repair", "corrected-matches")
    assert query_total_runs() == 4 + 2


def test_missing_store_is_reported_as_usage_error(store, capsys):
    with pytest.raises(SystemExit):
        run(store, "repair", "repeated-teams")

    assert "no table" in capsys.readouterr().err


def test_follow_recovers_from_crash_at_any_step(spark, store, tmp_path):
    def run_follow() -> None:
        run(
            store,
            "follow",
            "--files",
            tmp_path / "in",
            "--progress",
            tmp_path / "done",
            "--once",
        )

    store["dw_teams"].append(
        make_df(spark, "dw_teams", [{"team_id": 1, "team_name": "Rams"}])
    )
    write_uploads(tmp_path / "in", upload("1.json", match(runs=1)))
    run_follow()
    new_teams = ("Emus", "Newts")
    write_uploads(
        tmp_path / "in",
        upload("2.json", match(runs=2, teams=new_teams, toss={"winner": "Rams"})),
        # The Owls are listed only in another file; these two must not depend on it loading first.
        upload("3.json", match(runs=3, teams=new_teams, toss={"winner": "Owls"})),
        upload("4.json", match(innings("Owls", {0: [ball()]}), teams=new_teams)),
    )
    for table in ("raw_data", "stg_match_innings", "dw_players", "dw_match_innings"):
        with crash_at(table):
            run_follow()

    run_follow()
    version_before = store["dw_match_innings"].version()
    run_follow()

    assert sorted_rows(
        summarize_matches(store), "filename", "toss_winner", "deliveries", "runs"
    ) == [
        ("1.json", "Owls", 1, 1),
        ("2.json", "Rams", 1, 2),
        ("4.json", "Emus", 0, 0),
    ]
    assert [df.count() for df in store.read("raw_data", "dw_teams", "dw_players")] == [
        4,
        5,
        3,
    ]
    assert store["dw_match_innings"].version() == version_before
