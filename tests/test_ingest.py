"""Tests for raw file ingestion and the batch and incremental staging rules."""

import json

from scorebox.ingest import inspection, profile, queries, raw, staging
from scorebox.ingest.rules import BATCH_RULES, INCREMENTAL_RULES, standard_powerplays
from scorebox.sources.uploads import read_folder
from tests.support.matches import (
    FIRST_ARRIVAL,
    ball,
    write_uploads,
    innings,
    match,
    upload,
)
from tests.support.tables import make_df, rows_of, sorted_rows, read_table_rows


def documents(spark, *texts: str):
    uploads = (upload(f"{index}.json", text) for index, text in enumerate(texts))
    return raw.documents(make_df(spark, "landing_files", uploads))


def test_read_folder_returns_one_upload_per_file(spark, tmp_path):
    indented = '{\n  "city": "Émly"\n}\n'
    folder = write_uploads(
        tmp_path / "match files",
        upload("1.json", indented),
        upload("2019 %20/1.json", "{}"),
        upload("notes.txt", "rain"),
    )
    arrived_at = FIRST_ARRIVAL.replace(tzinfo=None)

    assert sorted_rows(read_folder(spark, folder, "*.json")) == [
        ("1.json", indented, arrived_at),
        ("2019 %20/1.json", "{}", arrived_at),
    ]
    assert read_folder(spark, folder).count() == 3


def test_load_quarantines_malformed_files_and_skips_processed_files(
    spark, store, tmp_path
):
    # The second file is deliberately truncated.
    folder = write_uploads(
        tmp_path / "in", upload("1.json", match()), upload("2.json", match()[:-9])
    )
    raw.load_uploads(store, read_folder(spark, folder))
    write_uploads(tmp_path / "in", upload("3.json", "{}", minute=5))

    second_load = raw.load_uploads(store, read_folder(spark, folder))

    assert sorted_rows(raw.build_load_receipts(second_load), "filename", "status") == [
        ("3.json", "loaded")
    ]
    stored, quarantined = store.read("raw_data", "quarantined_files")
    assert sorted_rows(stored, "filename", "content") == [
        ("1.json", match()),
        ("3.json", "{}"),
    ]
    assert sorted_rows(quarantined, "filename", "content") == [("2.json", match()[:-9])]


def test_every_input_file_is_loaded_or_quarantined(spark, store, tmp_path):
    contents = {
        "_b.json": "{}",
        ".c.json": "{}",
        "_old/d.json": "{}",
        "x=1/_e=2.json": "{}",
    }
    contents |= {"empty.json": "", "_old/empty.json": "", "_notes.txt": "rain"}
    folder = write_uploads(
        tmp_path / "in", *(upload(*file) for file in contents.items())
    )

    for _ in range(2):
        raw.load_uploads(store, read_folder(spark, folder))

    stored, quarantined = (
        sorted_rows(df, "filename", "content")
        for df in store.read("raw_data", "quarantined_files")
    )
    assert stored == sorted(file for file in contents.items() if file[1] == "{}")
    assert quarantined == sorted(file for file in contents.items() if file[1] != "{}")


def test_duplicate_json_keys_use_last_value_and_preserve_deliveries(spark):
    def with_duplicate_keys(*balls: dict) -> str:
        text = match(innings("Owls", {0: balls}), venue="Oval")
        return text.replace(
            '{"info": {', '{"meta": {"a": 1, "a": 2}, "info": {"venue": "Old", '
        )

    valid = with_duplicate_keys(ball(), ball())
    wrong_type = with_duplicate_keys(ball() | {"wickets": "none"}, ball())
    bracketed_name = with_duplicate_keys(ball("[sub] A"), ball())

    documents_df = documents(spark, valid, wrong_type, bracketed_name)

    assert rows_of(staging.matches(documents_df), "venue") == [("Oval",)] * 3
    assert staging.deliveries(documents_df, standard_powerplays(spark)).count() == 6


def test_non_integer_margin_is_staged_as_no_result(spark):
    texts = (match(outcome={"by": {"runs": runs}}) for runs in ("lots", True, 2.5, "7"))

    margins = sorted_rows(staging.matches(documents(spark, *texts)), "margin")

    assert margins == [("7 runs",), *[("No Result",)] * 3]


def test_batch_and_incremental_rules_differ_on_extras_and_powerplays(spark):
    overs = {
        3: [ball(noballs=1, byes=4)],
        7: [ball(byes=None) | {"powerplay_end": 7.2}],
    }
    documents_df = documents(
        spark, match(innings("Owls", overs, powerplays=[{"from": 0.1, "to": 2.6}]))
    )
    columns = ("over_no", "extra_type", "powerplays_end_over", "is_powerplay")

    batch_rows, incremental_rows = (
        sorted_rows(
            staging.deliveries(documents_df, standard_powerplays(spark), rules),
            *columns,
        )
        for rules in (BATCH_RULES, INCREMENTAL_RULES)
    )

    assert batch_rows == [(4, "noballs", 6, 1), (8, None, 8, 1)]
    assert incremental_rows == [(4, "byes", 3, 0), (8, "byes", 3, 0)]


def test_batch_and_incremental_rules_differ_on_margins(spark):
    both_margins = match(outcome={"by": {"runs": 1, "wickets": 2}})
    no_margin = match(outcome={})

    batch_rows, incremental_rows = (
        sorted_rows(
            staging.matches(documents(spark, both_margins, no_margin), rules), "margin"
        )
        for rules in (BATCH_RULES, INCREMENTAL_RULES)
    )

    assert batch_rows == [("1 runs",), ("No Result",)]
    assert incremental_rows == [("2 wickets",), ("no result",)]


def test_extracted_info_matches_source_json(spark, awkward):
    expected = []
    for row in read_table_rows(awkward, "landing_files"):
        try:
            expected.append(json.loads(row["content"]).get("info"))
        except (TypeError, ValueError, AttributeError):
            continue

    extracted = rows_of(queries.raw_info_extract(spark, awkward), "match_info")

    def normalize(values) -> list[str]:
        return sorted(json.dumps(value, sort_keys=True) for value in values)

    assert normalize(text and json.loads(text) for (text,) in extracted) == normalize(
        expected
    )
    assert ("null",) not in extracted


def test_info_keys_include_null_valued_keys(spark):
    extracted = inspection.extract_info_objects(
        documents(spark, '{"info": {"b": null, "a": 1, "B": 2}}')
    )

    assert rows_of(extracted, "info_keys") == [("B,a,b",)]


def test_profile_handles_unusual_keys_and_deep_nesting(spark):
    nested_json = '{"a":' + "[" * 40 + "true" + "]" * 40 + "}"
    # Synthetic unpaired surrogate: valid in JSON, but not in UTF-8.
    path_stats = rows_of(
        profile.profile_json_paths(
            documents(spark, nested_json, '{"\\ud800": 1.5, "": null}')
        )
    )

    assert ("a" + "[]" * 40, "boolean", 1, 1) in path_stats
    assert {("?", "number", 1, 1), ("", "null", 1, 1)} <= set(path_stats)
