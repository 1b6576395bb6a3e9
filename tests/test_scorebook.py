"""Test reports against hand-calculated results for five synthetic matches."""

import datetime
import math

import pytest

from scorebox.catalog import QUERIES
from tests.support.matches import ball, innings, match, upload
from tests.support.tables import assert_same_rows, sorted_rows, write_tables

OWLS, YAKS, RAMS, OWLS_AGAIN = 1, 2, 3, 4
JAN, FEB, MAR, APR = (datetime.date(2024, month, 1) for month in (1, 2, 3, 4))

MATCH_COLUMNS = (
    *(
        "match_id",
        "match_type",
        "match_date",
        "venue",
        "event_name",
        "team1_id",
        "team2_id",
    ),
    *("toss_winner_id", "toss_decision", "match_winner_id", "margin", "pom_id"),
)
MATCHES = [
    (1, "T20", JAN, "Oval", "Cup", OWLS, YAKS, OWLS, "bat", OWLS, "9 runs", 1),
    (2, "ODI", FEB, "Oval", None, RAMS, YAKS, YAKS, "field", RAMS, "50 runs", 1),
    (3, "T20", MAR, "Oval", "Cup", YAKS, OWLS, YAKS, "bat", OWLS, "20 runs", None),
    (4, "T20", APR, None, "Cup", OWLS, YAKS, OWLS, "field", None, "No Result", None),
    (
        5,
        "T20",
        APR,
        None,
        None,
        YAKS,
        OWLS_AGAIN,
        YAKS,
        "field",
        None,
        "No Result",
        None,
    ),
]


def make_delivery(
    over,
    ball_no,
    batter,
    non_striker,
    bowler,
    runs=0,
    extra=(None, 0),
    out=(None, None),
):
    return {
        **{"over_no": over, "ball_in_over": ball_no, "is_powerplay": int(over == 1)},
        **{"batter": batter, "non_striker": non_striker, "bowler": bowler},
        **{"runs_batter": runs, "extra_type": extra[0], "runs_extras": extra[1]},
        **{
            "runs_total": runs + extra[1],
            "dismissal_kind": out[0],
            "out_player": out[1],
        },
    }


def make_sixes(count: int) -> list[dict]:
    return [
        make_delivery(1 + n // 6, 1 + n % 6, "Ann", None, "Zoe", 6)
        for n in range(count)
    ]


# Keyed by (match_id, inning_id, batting_team_id).
DELIVERIES_BY_INNINGS = {
    (1, 1, OWLS): [
        make_delivery(1, 1, "Ann", "Bea", "Zoe", 4),
        make_delivery(1, 2, "Ann", "Bea", "Zoe", extra=("wides", 1)),
        make_delivery(1, 3, "Ann", "Bea", "Zoe", 6),
        make_delivery(1, 4, "Ann", "Bea", "Zoe", 1),
        make_delivery(1, 5, "Bea", "Ann", "Zoe", extra=("byes", 2)),
        make_delivery(1, 6, "Bea", "Ann", "Zoe", out=("bowled", "Bea")),
        make_delivery(1, 7, "Cy", "Ann", "Zoe", out=("caught", "Cy")),
        *(make_delivery(2, ball_no, "Ann", "Di", "Yva") for ball_no in range(1, 7)),
        make_delivery(17, 1, "Di", "Ann", "Zoe", out=("lbw", "Di")),
        make_delivery(17, 2, "Eve", "Ann", "Zoe", 1, out=("run out", "Ann")),
    ],
    (1, 2, YAKS): [
        make_delivery(1, 1, "Zoe", "Yva", "Bea", 4),
        make_delivery(1, 2, "Zoe", "Yva", "Bea", out=("retired not out", "Zoe")),
    ],
    (2, 1, RAMS): make_sixes(17),
    # A score of 60 that was loaded twice.
    (3, 1, OWLS): make_sixes(10) * 2,
}

# Expected rows, keyed by (report name, filter condition).
EXPECTED = {
    ("batting_scorecards", "match_id = 1"): [
        (1, 1, "Ann", 1, 11, 9, 1, 1, "run out"),
        (1, 1, "Bea", 2, 0, 2, 0, 0, "bowled"),
        (1, 1, "Cy", 3, 0, 1, 0, 0, "caught"),
        (1, 1, "Di", 4, 0, 1, 0, 0, "lbw"),
        (1, 1, "Eve", 5, 1, 1, 0, 0, None),
        (1, 2, "Yva", 2, 0, 0, 0, 0, None),
        (1, 2, "Zoe", 1, 4, 2, 1, 0, "retired not out"),
    ],
    ("bowling_scorecards", "match_id = 1"): [
        (1, 1, "Yva", 6, 1, 0, 0, 0.0),
        (1, 1, "Zoe", 8, 0, 13, 3, 9.75),
        (1, 2, "Bea", 2, 0, 4, 1, 12.0),
    ],
    ("innings_progress", "match_id = 1"): [
        (1, 1, 1, 14, 14, 2, 14.0, None, None),
        (1, 1, 2, 0, 14, 2, 7.0, None, None),
        (1, 1, 17, 1, 15, 4, 90 / 14, None, None),
        (1, 2, 1, 4, 4, 1, 12.0, 12, -10),
    ],
    ("partnerships", "match_id = 1"): [
        (1, 1, 1, "Ann", "Bea", 14, 5, True, 14),
        (1, 1, 2, "Ann", "Cy", 0, 1, True, 14),
        (1, 1, 3, "Ann", "Di", 0, 7, True, 14),
        (1, 1, 4, "Ann", "Eve", 1, 1, True, 15),
        (1, 2, 1, "Yva", "Zoe", 4, 2, True, 4),
    ],
    ("hat_tricks", "true"): [(1, 1, "Zoe", 1, 6, 3)],
    ("event_standings", "true"): [
        ("Cup", "2024", OWLS, 3, 2, 0, 5, 810 / 34 - 12, 1),
        ("Cup", "2024", YAKS, 3, 0, 2, 1, 12 - 810 / 34, 2),
    ],
    ("team_head_to_head", "true"): [
        ("Owls", "Yaks", "T20", "female", 4, 2, 0, 2, APR),
        ("Rams", "Yaks", "ODI", "female", 1, 1, 0, 0, FEB),
    ],
    ("team_winning_streaks", "team_id < 4"): [
        (OWLS, "T20", "female", 3, 2, JAN, MAR, 0),
        (YAKS, "ODI", "female", 1, 0, None, None, 0),
        (YAKS, "T20", "female", 4, 0, None, None, 0),
        (RAMS, "ODI", "female", 1, 1, FEB, FEB, 1),
    ],
    ("team_phase_splits", "true"): [
        (OWLS, "2024", "female", "death", 1, 2, 2, 3.0, 3.0),
        (OWLS, "2024", "female", "middle", 48, 14, 0, 288 / 14, 288 / 14),
        (OWLS, "2024", "female", "powerplay", 86, 18, 2, 86 / 3, 27.0),
        (YAKS, "2024", "female", "powerplay", 4, 2, 1, 12.0, 27.0),
    ],
    ("toss_impact", "format = 'T20'"): [
        ("all", "T20", "bat", None, 2, 2, 1, 0.5),
        ("all", "T20", "field", None, 2, 0, 0, None),
        ("venue", "T20", "bat", "Oval", 2, 2, 1, 0.5),
        ("venue", "T20", "field", None, 2, 0, 0, None),
    ],
    ("venue_score_profile", "true"): [
        ("Oval", "ODI", 1, 102, 102, 102.0, None, 102.0, 102.0, 102.0),
        ("Oval", "T20", 2, 15, 120, 67.5, 105 / math.sqrt(2), 41.25, 67.5, 93.75),
    ],
    ("season_rollup", "level < 2 OR format = 'ODI'"): [
        (0, None, None, None, 3, 6, 54, 241, 38, 5, 6 * 241 / 53),
        (1, "ODI", None, None, 1, 1, 17, 102, 17, 0, 36.0),
        (1, "T20", None, None, 2, 6, 37, 139, 21, 5, 6 * 139 / 36),
        (2, "ODI", "female", None, 1, 1, 17, 102, 17, 0, 36.0),
        (3, "ODI", "female", "2024", 1, 1, 17, 102, 17, 0, 36.0),
    ],
    ("batter_bowler_matchups", "batter < 'C'"): [
        ("Ann", "Yva", 1, 6, 0, 6, 0, 0.0),
        ("Ann", "Zoe", 3, 40, 233, 0, 0, 582.5),
        ("Bea", "Zoe", 1, 2, 0, 2, 1, 0.0),
    ],
    ("batter_rolling_form", "player_name IN ('Ann', 'Zoe')"): [
        ("Ann", 1, 1, 1, 11, 11, 0.0, 1100 / 9),
        ("Ann", 2, 1, 2, 102, 113, 0.0, 11300 / 26),
        ("Ann", 3, 1, 3, 120, 233, 0.0, 23300 / 46),
        ("Zoe", 1, 2, 1, 4, 4, 4.0, 200.0),
    ],
    ("player_team_spells", "player_name = 'Ann'"): [
        ("Ann", "international", 1, OWLS, JAN, JAN, FEB, 1),
        ("Ann", "international", 2, RAMS, FEB, FEB, MAR, 1),
        ("Ann", "international", 3, OWLS, MAR, MAR, None, 1),
    ],
    ("player_of_match_leaders", "true"): [
        ("ODI", "Ann", 1, 1, 102, 0),
        ("T20", "Ann", 1, 1, 11, 0),
    ],
    ("all_format_centurions", "true"): [("Ann", 0, 1, 1, False, 120)],
    ("fastest_centuries", "true"): [("ODI", 2, 1, "Ann", 17, 102, 1)],
    ("top_player_statistics", "player_name = 'Zoe'"): [
        ("Zoe", "ODI", "female", "international", 0, 0, 0.0, 0.0, 0.0, 36.0),
        (
            "Zoe",
            "T20",
            "female",
            "international",
            4,
            3,
            4.0,
            133 / 3,
            200.0,
            6 * 133 / 28,
        ),
    ],
    ("batting_careers", "player_name IN ('Ann', 'Bea', 'Zoe')"): [
        ("Ann", "ODI", 1, 0, 102, 17, 102, 1, 0, 0, None, 600.0),
        ("Ann", "T20", 2, 1, 71, 19, 60, 0, 1, 0, 71.0, 7100 / 19),
        ("Bea", "T20", 1, 1, 0, 2, 0, 0, 0, 1, 0.0, 0.0),
        ("Zoe", "T20", 1, 0, 4, 2, 4, 0, 0, 0, None, 200.0),
    ],
    ("bowling_careers", "format = 'T20'"): [
        ("Bea", "T20", 1, 2, 4, 0, 0, 0, 4, 12.0, None),
        ("Yva", "T20", 1, 6, 0, 0, 0, 0, 0, 0.0, None),
        ("Zoe", "T20", 2, 18, 73, 3, 0, 3, 13, 73 / 3, 6.0),
    ],
    ("fielding_careers", "true"): [("Yva", 1, 1, 1), ("Zoe", 1, 0, 1)],
    ("result_margin_check", "true"): [(1, "9 runs", 15, 4, 9, 11)],
    ("duplicate_matches", "true"): [(4, "4.json", 4, 2), (5, "5.json", 4, 2)],
    ("rejected_matches", "true"): [
        ("no row.json", "no_match_row", 2),
        ("no toss.json", "no_toss", 0),
        ("strange team.json", "unknown_team", 0),
        ("strange toss.json", "unknown_toss_winner", 0),
    ],
    ("team_networks", "true"): [
        (OWLS, OWLS, 2, 2),
        (YAKS, YAKS, 1, 1),
        (RAMS, OWLS, 2, 2),
        (OWLS_AGAIN, OWLS_AGAIN, 1, 0),
    ],
}


def make_fielded_dismissal(kind: str, *fielders: str) -> dict:
    return ball() | {
        "wickets": [{"kind": kind, "fielders": [{"name": name} for name in fielders]}]
    }


@pytest.fixture(scope="module")
def scorebook(tmp_path_factory) -> str:
    teams = {OWLS: "Owls", YAKS: "Yaks", RAMS: "Rams", OWLS_AGAIN: "Owls"}
    player_teams = {"Ann": [OWLS, RAMS], "Bea": [OWLS], "Zoe": [YAKS]}
    common = {"gender": "female", "season": "2024", "event_type": "international"}
    dismissals = [
        *(
            make_fielded_dismissal("caught", "Yva"),
            make_fielded_dismissal("stumped", "Yva"),
        ),
        *(
            make_fielded_dismissal("caught and bowled"),
            make_fielded_dismissal("run out", "Yva", "Zoe"),
        ),
    ]
    staged_matches = {
        "sound.json": ("Yaks", "Owls"),
        "1.json": ("Emus", None),
        "no toss.json": ("Yaks", None),
        "strange team.json": ("Emus", "Owls"),
        "strange toss.json": ("Yaks", "Emus"),
    }
    return write_tables(
        tmp_path_factory.mktemp("scorebook"),
        dw_teams=[
            {"team_id": team_id, "team_name": name} for team_id, name in teams.items()
        ],
        dw_players=[
            {"player_id": player_id, "player_name": name, "teams": player_teams[name]}
            for player_id, name in enumerate(player_teams, 1)
        ],
        dw_match_info=[
            dict(zip(MATCH_COLUMNS, row), filename=f"{row[0]}.json", **common)
            for row in MATCHES
        ],
        dw_match_innings=[
            dict(zip(["match_id", "inning_id", "batting_team_id"], innings_key), **row)
            for innings_key, rows in DELIVERIES_BY_INNINGS.items()
            for row in rows
        ],
        landing_files=[upload("1.json", match(innings("Owls", {0: dismissals})))] * 2,
        stg_match_info=[
            {
                "filename": name,
                "team1": "Owls",
                "team2": team2,
                "toss_winner": toss_winner,
            }
            for name, (team2, toss_winner) in staged_matches.items()
        ],
        stg_match_innings=[{"filename": "no row.json"}] * 2,
    )


@pytest.mark.parametrize("report, condition", EXPECTED)
def test_report_returns_expected_rows(spark, scorebook, report, condition):
    rows = sorted_rows(QUERIES[report](spark, scorebook).filter(condition))

    assert_same_rows(rows, EXPECTED[report, condition])
