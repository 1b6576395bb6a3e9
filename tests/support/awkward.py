"""Generate small, deliberately corrupted synthetic tables for tests.

Values come from low-cardinality domains, so nulls, ties, duplicates and orphaned foreign keys are
common. Only keys and columns that a load always populates are never null.
"""

import datetime
import json
import random

# The last two non-null names sort differently by code point than by UTF-16 code unit.
PLAYERS = [
    "Ann Lee",
    "ann lee",
    "AnnLee",
    "Anne Lee",
    "Bé",
    "Be",
    'O\'N "x"',
    "",
    "ｚ",
    "𝔘",
    None,
]
TEAMS = ["Owls", "owls", "Émus", "St. Yaks", "Rams", "Newts", "Strays", None]
FORMATS = ["T20", "T20", "t20", "ODI", "Odi", "Test", "T20 ", None]
GENDERS = ["female", "Female", "women", "male", "male", "", None]
EVENTS = ["Cup", "Cup", "cup", "League", None]
TEAM_TYPES = ["international", "international", "International", "club", None]
SEASONS = ["2019", "2019/20", None]
MARGINS = [
    "12 runs",
    "3 wickets",
    "0 runs",
    "No Result",
    "1234567890 runs",
    "7 runs\n",
    "٣ runs",
]
EXTRAS = ["wides", "noballs", "byes", "legbyes", "penalty", "Wides"]
DISMISSALS = [
    "caught",
    "Caught",
    "bowled",
    "run out",
    "Run Out",
    "retired hurt",
    " timed out",
]
RUNS = [0, 0, 0, 1, 1, 2, 4, 6, 6, 45, 70, -30, None]
DATES = [
    "2021-03-04",
    "2024-12-02",
    "2024-12-03",
    "2021-02-30",
    "2021-3-4",
    "2021-03-04T10",
    2021,
]
WRONG_TYPE_VALUES = [None, [], {}, "text", 7, ["text"], {"name": None}]
INVALID_DOCUMENTS = [
    None,
    "",
    "  ",
    "[]",
    "7",
    "null",
    '"{}"',
    "<html>",
    '{"info": {',
    "{} {}",
    "{},2",
]

TEAM_IDS = [-3, 1, 2, 3, 4, 5, 6, 7]
FILENAMES = [f"{number}.json" for number in range(70)] + [
    "1.JSON",
    "2.json.bak",
    "é/3.json",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    gen = _RandomDataGenerator(seed)
    team_names = ["Owls", "Émus", "Owls", None, "Rams", "owls", "Émus", None]
    return {
        "landing_files": gen.with_repeats([gen.upload() for _ in range(150)]),
        "default_powerplays": [
            {"match_type": "ODI", "start_over": 1, "end_over": 10},
            {"match_type": "T20", "start_over": 1, "end_over": 6},
        ],
        "stg_teams": gen.distinct(
            14, team_name=TEAMS[:-2] + [None], team_type=TEAM_TYPES
        ),
        "stg_players": gen.distinct(
            25, player_name=PLAYERS + ["Cy", "Di"], team_name=TEAMS[:-1]
        ),
        "stg_match_info": gen.with_repeats([gen.staged_match() for _ in range(110)]),
        "stg_match_innings": gen.with_repeats(
            [gen.staged_delivery() for _ in range(1200)]
        ),
        "dw_teams": [
            {"team_id": team_id, "team_name": name, "team_type": gen.choice(TEAM_TYPES)}
            for team_id, name in zip(TEAM_IDS, team_names)
        ],
        "dw_players": [gen.player(player_id) for player_id in range(-1, 15)],
        "dw_match_info": gen.matches(40),
        "dw_match_innings": gen.with_repeats([gen.delivery() for _ in range(3000)]),
    }


class _RandomDataGenerator(random.Random):
    def row(self, **domains) -> dict:
        return {name: self.choice(values) for name, values in domains.items()}

    def distinct(self, count: int, **domains) -> list[dict]:
        rows = (self.row(**domains) for _ in range(count))
        return list({tuple(row.values()): row for row in rows}.values())

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def player(self, player_id: int) -> dict:
        teams = self.some(lambda: self.choice([1, 1, 2, 2, 3, 6, 99, None]), 3)
        return {
            "player_id": player_id,
            "player_name": self.choice(PLAYERS),
            "teams": teams,
        }

    def match_attributes(self) -> dict:
        dates = [datetime.date(year, 1, 1) for year in (2020, 2021, 2022, 2023)]
        return self.row(
            match_type=FORMATS,
            gender=GENDERS,
            season=SEASONS,
            city=["Ely", None],
            venue=["Oval", "Oval", "oval", None],
            match_date=[*dates, None],
            toss_decision=["bat", "field", None],
            margin=MARGINS,
            event_name=EVENTS,
            event_type=TEAM_TYPES,
        )

    def matches(self, count: int) -> list[dict]:
        rows = []
        for match_id in range(count):
            teams = self.choices([*TEAM_IDS, 1, 2, 1, 2, 99], k=2)
            row = self.match_attributes() | self.row(
                toss_winner_id=[*teams, 4],
                match_winner_id=[*teams, *teams, 5, None],
                pom_id=[*range(17), None],
                filename=FILENAMES[:45],
            )
            rows.append(
                row | {"match_id": match_id, "team1_id": teams[0], "team2_id": teams[1]}
            )
        return rows + [
            row
            | {
                "match_id": match_id,
                "team1_id": row["team2_id"],
                "team2_id": row["team1_id"],
            }
            for match_id, row in enumerate(rows[-8:], start=count)
        ]

    def staged_match(self) -> dict:
        roles = dict.fromkeys(["team1", "team2", "toss_winner", "match_winner"], TEAMS)
        return self.match_attributes() | self.row(
            filename=FILENAMES, pom=PLAYERS, **roles
        )

    def ball(self) -> dict:
        row = self.row(
            inning_id=[1] * 40 + [2] * 40 + [3],
            over_no=[1, 1, 2, 10, 11, 17, 20, 21, -1, None],
            ball_in_over=[1, 2, 3, 7],
            **dict.fromkeys(["batter", "non_striker"], PLAYERS),
            bowler=PLAYERS[-4:] * 4 + PLAYERS,
            runs_batter=RUNS,
            extra_type=EXTRAS + [None] * 12,
            runs_extras=[0, 0, 1, 4, None],
            runs_total=RUNS,
            dismissal_kind=DISMISSALS + [None] * 6,
            is_powerplay=[0, 0, 1, 1, 2],
        )
        return row | self.row(
            out_player=[row["batter"], row["non_striker"], "Bé", None]
        )

    def delivery(self) -> dict:
        # Skew a third of the rows to one match and include some orphaned match IDs.
        match_ids = [0] * 16 + list(range(1, 31)) + [-5, 10**6]
        return self.ball() | self.row(
            match_id=match_ids, batting_team_id=[*TEAM_IDS, 1, 2, 99]
        )

    def staged_delivery(self) -> dict:
        return self.ball() | self.row(
            filename=FILENAMES + FILENAMES[60:61] * 35,
            batting_team=TEAMS,
            powerplays_start_over=[1.0, None],
            powerplays_end_over=[6.0, 10.0],
        )

    def upload(self) -> dict:
        start = datetime.datetime(2025, 1, 1, 23, tzinfo=datetime.UTC)
        options = self.row(indent=[None, 1], ensure_ascii=[True, False])
        document = {"info": self.info(), "innings": self.some(self.innings, 3)}
        text = json.dumps(
            {key: self.damaged(value) for key, value in document.items()}, **options
        )
        return self.row(
            filename=FILENAMES,
            content=[text] * 7
            + [f"\n {text}\n", self.choice([*INVALID_DOCUMENTS, "{}"])],
            arrived_at=[
                start + datetime.timedelta(minutes=30 * step) for step in range(5)
            ],
        )

    def info(self) -> dict:
        teams = self.choices(TEAMS[:-2], k=2)
        winners = [*teams, *teams, *TEAMS[-3:]]
        return self.row(
            match_type=FORMATS,
            gender=GENDERS,
            season=[*SEASONS, 2020],
            team_type=TEAM_TYPES,
        ) | {
            "venue": self.choice(["Oval", "Lord's \\ é"]),
            "dates": self.choices(DATES, k=2),
            "teams": teams,
            "event": self.row(name=EVENTS),
            "toss": self.row(winner=winners, decision=["bat", "field"]),
            "outcome": self.row(
                winner=winners, by=[self.row(runs=[1, None], wickets=[2, None])]
            ),
            "player_of_match": self.choices([*PLAYERS, "Nobody"], k=2),
            "players": {
                team: self.choices(PLAYERS, k=4) for team in [*teams, "Strays"]
            },
            "rained": self.choice([True, False, 0.5]),
        }

    def innings(self) -> dict:
        def make_over() -> dict:
            return self.row(over=[0, 0, 5, 6, 16]) | {
                "deliveries": self.some(self.written_ball, 4)
            }

        bounds = {"from": [0.1, 6.0, None], "to": [5.6, 17, None]}
        return {
            "team": self.choice(TEAMS),
            "powerplays": self.some(lambda: self.row(**bounds), 2),
            "overs": self.some(make_over, 3),
        }

    def written_ball(self) -> dict:
        def make_wicket() -> dict:
            fielders = self.some(lambda: self.row(name=PLAYERS), 2)
            return self.row(kind=DISMISSALS, player_out=PLAYERS) | {
                "fielders": fielders
            }

        optional_fields = {
            "extras": {
                kind: self.choice([0, 1, None]) for kind in self.choices(EXTRAS, k=2)
            },
            "wickets": self.some(make_wicket, 2),
            "powerplay_start": self.choice([0.1, 6.2]),
            "powerplay_end": self.choice([5.6, 20]),
        }
        return {
            **self.row(batter=PLAYERS, bowler=PLAYERS, non_striker=PLAYERS),
            "runs": self.row(batter=RUNS, extras=[0, 1], total=RUNS),
            **{
                name: value
                for name, value in optional_fields.items()
                if self.random() < 0.4
            },
        }

    def damaged(self, value):
        """Return `value` with a few fields randomly dropped or replaced by wrongly typed values."""
        if self.random() < 0.03:
            return self.choice(WRONG_TYPE_VALUES)
        if isinstance(value, dict):
            return {
                key: self.damaged(item)
                for key, item in value.items()
                if self.random() > 0.02
            }
        if isinstance(value, list):
            return [self.damaged(item) for item in value]
        return value
