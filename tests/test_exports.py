"""Test that exported documents match the warehouse data exactly."""

import gzip
import json
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from scorebox.ingest import raw, staging
from scorebox.ingest.rules import INCREMENTAL_RULES, standard_powerplays
from scorebox.schemas import BALL_DETAILS
from scorebox.sources.store import read_tables
from scorebox.warehouse import exports, queries
from tests.support.matches import ball
from tests.support.tables import make_df, rows_of, run_sql, sorted_rows

MATCH_TOTALS_SQL = """
    SELECT match_id, count(DISTINCT inning_id),
        count(DISTINCT (inning_id, over_no)) FILTER (inning_id IS NOT NULL),
        count(inning_id), coalesce(sum(runs_total), 0)::BIGINT
    FROM dw_match_info LEFT JOIN dw_match_innings USING (match_id)
    GROUP BY match_id
"""


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_export_round_trip_preserves_deliveries(request, spark, tables):
    folder = request.getfixturevalue(tables)
    deliveries, matches = read_tables(
        spark, folder, "dw_match_innings", "dw_match_info"
    )

    exported = queries.export_match_documents(spark, folder)

    files = exported.select(
        col("match_id").alias("filename"), col("document").alias("content")
    )
    staged = staging.deliveries(
        raw.documents(files), standard_powerplays(spark), INCREMENTAL_RULES
    )
    expected = deliveries.join(matches, "match_id", "left_semi")
    assert Counter(rows_of(staged, "filename", "over_no", *BALL_DETAILS)) == Counter(
        rows_of(expected, "match_id", "over_no", *BALL_DETAILS)
    )
    assert sorted_rows(exported.drop("document")) == sorted_rows(
        run_sql(folder, MATCH_TOTALS_SQL)
    )


def test_documents_are_nested_in_playing_order(spark, tmp_path):
    delivery_keys = [(10, 1, 1), (2, None, 1), (2, 10, 1), (2, 9, 10), (2, 9, 2)]
    players = {"batter": "Ann", "bowler": "Zoe", "non_striker": "Bea"}
    deliveries = [
        {
            "match_id": 1,
            "inning_id": innings,
            "over_no": over,
            "ball_in_over": position,
            **players,
        }
        | {
            "batting_team_id": 11 - runs,
            "runs_batter": runs,
            "runs_extras": 0,
            "runs_total": runs,
        }
        for runs, (innings, over, position) in enumerate(delivery_keys)
    ]
    matches = [
        {"match_id": key, "gender": "male", "team1_id": 7, "team2_id": 8}
        for key in (1, 2)
    ]
    documents = exports.build_match_documents(
        make_df(spark, "dw_match_innings", deliveries),
        make_df(spark, "dw_match_info", matches),
        make_df(spark, "dw_teams", [{"team_id": 7, "team_name": 'The "𝔘" []}'}]),
    )

    exports.write_documents(documents, str(tmp_path / "out"))

    lines = [
        line
        for file in tmp_path.glob("out/part-*")
        for line in file.read_text().splitlines()
    ]
    info = {"gender": "male", "teams": ['The "𝔘" []}', None]}
    overs = [
        {"over": 8, "deliveries": [ball(runs=4), ball(runs=3)]},
        {"over": 9, "deliveries": [ball(runs=2)]},
        {"deliveries": [ball(runs=1)]},
    ]
    expected_innings = [
        {"team": 'The "𝔘" []}', "overs": overs},
        {"overs": [{"over": 0, "deliveries": [ball(runs=0)]}]},
    ]
    assert [json.loads(line) for line in sorted(lines)] == [
        {"match_id": 1, "document": {"info": info, "innings": expected_innings}},
        {"match_id": 2, "document": {"info": info, "innings": []}},
    ]


def test_export_writes_gzipped_json_lines(spark, awkward):
    exported = queries.export_match_documents(spark, awkward)

    files = [Path(urlparse(uri).path).read_bytes() for uri in exported.inputFiles()]
    records = [
        json.loads(line)
        for file in files
        for line in gzip.decompress(file).splitlines()
    ]
    assert records
    assert {record["match_id"]: record["document"] for record in records} == {
        key: json.loads(document)
        for key, document in rows_of(exported, "match_id", "document")
    }
