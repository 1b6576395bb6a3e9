"""Tests for entity resolution of players that the loads identify only by name."""

import itertools
import random
from collections import Counter

import pytest

from scorebox.schemas import DW_MATCH_INNINGS, WAREHOUSE_TABLES
from scorebox.sources.store import Store
from scorebox.warehouse.identity import ROLES, resolve_players
from tests.support.tables import rows_of, write_tables

OWLS, YAKS, RAMS, OWLS_AGAIN = 1, 2, 3, 4

# One synthetic over per match: gender, batting and bowling team, batter, non-striker and bowler.
BALLS = [
    ("female", OWLS, YAKS, "Ann Lee", "Jo Day", "Zoe"),
    ("women", OWLS, YAKS, "Ann Lee", "Jo Kay", "Zoe"),
    ("female", OWLS_AGAIN, YAKS, "ann  leee", "Sam Roy", "Zoe"),
    ("female", OWLS, YAKS, "Jo Day", "Jo Kay", "Zoe"),
    ("female", RAMS, YAKS, "Ann Lee", "Kim Oak", "Kim Oak"),
    ("male", OWLS, RAMS, "Sam Roy", "Tom", "Ann Lea"),
    (None, OWLS, YAKS, "Ann Lee", None, "Zoe"),
]
STORED_PLAYERS = {
    "Ann Lee": 10,
    "ann  leee": 11,
    "Sam Roy": 12,
    "Never Played": 13,
    "JO DAY": 14,
}


@pytest.fixture(scope="module")
def resolved(spark, tmp_path_factory) -> Store:
    team_names = {OWLS: "Owls", YAKS: "Yaks", RAMS: "Rams", OWLS_AGAIN: "Owls"}
    folder = write_tables(
        tmp_path_factory.mktemp("people"),
        dw_teams=[
            {"team_id": key, "team_name": name} for key, name in team_names.items()
        ],
        dw_players=[
            {"player_id": key, "player_name": name, "teams": [OWLS]}
            for name, key in STORED_PLAYERS.items()
        ],
        dw_match_info=[
            {
                "match_id": key,
                "gender": gender,
                "team1_id": batting,
                "team2_id": bowling,
            }
            for key, (gender, batting, bowling, *_) in enumerate(BALLS)
        ],
        dw_match_innings=[
            {"match_id": key, "batting_team_id": batting}
            | dict(zip(["batter", "non_striker", "bowler"], names))
            for key, (_, batting, _, *names) in [*enumerate(BALLS)] * 6
        ],
    )
    store = Store(spark, folder)
    resolve_players(store)
    return store


@pytest.fixture(scope="module")
def people(resolved) -> dict[str, set[int]]:
    """Map each player name to its resolved person IDs."""
    aliases = rows_of(resolved.report("player_aliases"), "player_name", "person_id")
    return {
        name: {key for alias, key in aliases if alias == name} for name, _ in aliases
    }


def test_player_resolves_to_most_used_key_across_spellings_and_teams(people):
    assert people["Ann Lee"] == people["ann  leee"] == {STORED_PLAYERS["Ann Lee"]}


def test_similar_names_are_not_merged_if_they_bat_together_or_share_no_team(people):
    assert people["Jo Day"] != people["Jo Kay"]
    assert people["Ann Lea"] != people["Ann Lee"]


def test_alias_without_deliveries_merges_only_with_closest_name(people):
    assert people["JO DAY"] == people["Jo Day"] == {STORED_PLAYERS["JO DAY"]}


def test_same_name_is_split_by_gender_and_opposing_teams(people):
    assert len(people["Sam Roy"]) == len(people["Kim Oak"]) == 2
    assert min(people["Sam Roy"]) == STORED_PLAYERS["Sam Roy"]
    assert min(people["Kim Oak"]) > max(STORED_PLAYERS.values())


def test_each_person_has_one_row_even_without_deliveries(resolved, people):
    player_ids = sorted(
        key for (key,) in rows_of(resolved.report("people"), "player_id")
    )

    assert player_ids == sorted(
        {STORED_PLAYERS["Never Played"]}.union(*people.values())
    )


def test_rekeying_preserves_deliveries_and_resolves_every_name(spark, awkward):
    store = Store.scratch(spark, awkward, WAREHOUSE_TABLES)

    resolve_players(store)

    rekeyed = store.report("person_deliveries").toArrow()
    stored = rows_of(store["dw_match_innings"].read())
    assert Counter(rows_of(rekeyed, *DW_MATCH_INNINGS.names)) == Counter(stored)
    player_ids = [key for (key,) in rows_of(store.report("people"), "player_id")]
    assert len(player_ids) == len(set(player_ids))
    for role in ("batter", "non_striker", "bowler"):
        mentions = rows_of(rekeyed, role, f"{role}_id")
        assert all(
            key is None if name is None else key in player_ids for name, key in mentions
        )
    for row in rekeyed.to_pylist():
        batter_ids_by_name = {
            row[role]: row[f"{role}_id"] for role in ("batter", "non_striker")
        }
        assert row["out_player_id"] == batter_ids_by_name.get(row["out_player"])


def test_resolution_has_high_pairwise_precision_and_recall_on_dirty_data(
    spark, tmp_path
):
    """Use a synthetic league with transfers, shared names, misspellings and data entry errors."""
    rng, teams = random.Random(1), range(8)
    names = ["".join(rng.choices("abcdefghijklmnop", k=9)).title() for _ in range(48)]
    squads = {team: list(range(6 * team, 6 * team + 6)) for team in teams}
    for team in (0, 2, 4):
        names[squads[team + 1][0]] = names[squads[team][0]]
        squads[team + 2] += squads[team][:3]
    matches, deliveries, ground_truth = [], [], {}
    for match_id, sides in enumerate([*itertools.permutations(teams, 2)] * 2):
        matches.append(
            dict(match_id=match_id, gender="male", team1_id=sides[0], team2_id=sides[1])
        )
        spellings = [
            rng.choices([name, name.upper(), name[:-1]], [18, 1, 1])[0]
            for name in names
        ]
        batters, bowlers = (
            [person for person in squads[side] if person not in squads[opponent]]
            for side, opponent in (sides, sides[::-1])
        )
        for over in range(4):
            person_by_role = dict(
                zip(ROLES, [*rng.sample(batters, 2), rng.choice(bowlers)])
            )
            row = {"match_id": match_id, "batting_team_id": sides[0], "over_no": over}
            row |= {role: spellings[person] for role, person in person_by_role.items()}
            deliveries += [row] * 5 + [
                row | {"out_player": row[rng.choice(["batter", "bowler"])]}
            ]
            ground_truth[match_id, over] = person_by_role
        deliveries.append(row | {"over_no": None, "non_striker": row["bowler"]})
    store = Store(
        spark,
        write_tables(tmp_path, dw_match_info=matches, dw_match_innings=deliveries),
    )

    resolve_players(store)

    rekeyed = (
        store.report("person_deliveries").dropna(subset="over_no").toArrow().to_pylist()
    )
    mentions = [
        (person, row[f"{role}_id"])
        for row in rekeyed
        for role, person in ground_truth[row["match_id"], row["over_no"]].items()
    ]
    correct_pairs, true_pairs, predicted_pairs = (
        sum(n**2 for n in Counter(labels).values())
        for labels in (mentions, *zip(*mentions))
    )
    assert correct_pairs / predicted_pairs > 0.97 and correct_pairs / true_pairs > 0.97
