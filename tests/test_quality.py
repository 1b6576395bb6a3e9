"""Test data quality behaviour that the reference SQL does not cover."""

import json
from collections import Counter

from scorebox.quality import counts, staged, uploads
from scorebox.schemas import STG_MATCH_INNINGS
from scorebox.sources.store import Store, read_table
from tests.support.matches import ball, innings, match, upload
from tests.support.tables import make_df, rows_of, sorted_rows


def test_validation_routes_each_delivery_to_exactly_one_table(spark, store, awkward):
    deliveries_df = read_table(spark, awkward, "stg_match_innings")

    staged.validate_deliveries(store, deliveries_df)

    clean_df = store.report("clean_deliveries")
    quarantined_df = store.report("quarantined_deliveries")
    output_rows = rows_of(clean_df) + rows_of(quarantined_df, *STG_MATCH_INNINGS.names)
    assert Counter(output_rows) == Counter(rows_of(deliveries_df))
    assert not clean_df.isEmpty()
    assert staged.with_rule_violations(clean_df).filter("size(rules) > 0").isEmpty()
    assert quarantined_df.filter("size(rules) = 0").isEmpty()


def test_previews_contain_complete_rows_from_source_table(spark, sample):
    store = Store(spark, sample)

    for name, row_count in {
        "dw_players": 20,
        "dw_match_info": 5,
        "dw_match_innings": 20,
    }.items():
        preview_df = counts.preview_table(store, name)
        assert preview_df.count() == row_count
        assert preview_df.exceptAll(store[name].read()).isEmpty()


def test_resent_file_change_detection_ignores_formatting(spark):
    def make_catch_innings(fielder: str, runs: int = 0, **fields) -> dict:
        wicket = {
            "kind": "caught",
            "player_out": "Ann",
            "fielders": [{"name": fielder}],
        }
        return innings("Owls", {0: [ball(runs=runs) | {"wickets": [wicket]} | fields]})

    original = match(make_catch_innings("Yva"))
    resent_files = {
        "same.json": original,
        "reformatted.json": json.dumps(json.loads(original), indent=2, sort_keys=True),
        "cut off on purpose.json": match(runs=6)[:-1],
        "moved.json": match(make_catch_innings("Yva"), venue="Oval"),
        "rescored.json": match(make_catch_innings("Yva", runs=1)),
        "other fielder.json": match(make_catch_innings("Zoe")),
        "powerplay.json": match(make_catch_innings("Yva", powerplay_end=4.6)),
    }
    rows = [upload("alone.json", original)]
    for name, resent in resent_files.items():
        rows += [upload(name, original), upload(name, resent, minute=1)]

    changes_df = uploads.find_resent_file_changes(make_df(spark, "landing_files", rows))

    assert sorted_rows(changes_df) == [
        ("moved.json", 2, True, False),
        ("other fielder.json", 2, False, True),
        ("powerplay.json", 2, False, True),
        ("rescored.json", 2, False, True),
    ]
