"""Test that every query with a reference SQL definition returns the same result as that SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from scorebox.analytics import leaders
from scorebox.catalog import QUERIES
from scorebox.definitions import get_sql_path, read_sql
from scorebox.sources.store import read_tables
from tests.support.tables import assert_same_rows, rows_of, run_sql, sorted_rows

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_path(query).exists()
]

DATASETS = ["sample", "awkward", "empty"]

# Columns with implementation-defined values, such as surrogate keys. Each job's tests cover them.
EXCLUDED_COLUMNS = {
    "batch_warehouse_build": ["match_id"],
    "incremental_warehouse_load": ["match_id"],
    "load_match_info": ["match_id"],
    "load_teams": ["team_id"],
    "merge_players": ["player_id"],
    "raw_info_extract": ["match_info"],
}


@pytest.fixture(scope="module")
def inputs(spark, cluster, sample, awkward, empty) -> dict[str, tuple]:
    """Map each of `DATASETS` to a session and folder, covering small- and large-input plans."""
    return dict(
        zip(
            DATASETS, [(spark, sample), (cluster, awkward), (spark.newSession(), empty)]
        )
    )


@pytest.fixture(scope="module", params=QUERIES_WITH_SQL)
def name(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def results(inputs, name) -> dict[str, Future]:
    """Run the query on all `DATASETS` concurrently, since jobs this small are latency-bound."""

    def run_query(session, folder: str) -> pa.Table:
        return QUERIES[name](session, folder).toArrow()

    with ThreadPoolExecutor() as pool:
        return {
            dataset: pool.submit(run_query, *args) for dataset, args in inputs.items()
        }


@pytest.mark.parametrize("tables", DATASETS)
def test_query_matches_reference_sql(request, name, results, tables):
    sql = read_sql(QUERIES[name])

    expected = run_sql(request.getfixturevalue(tables), sql)
    actual = results[tables].result().drop_columns(EXCLUDED_COLUMNS.get(name, []))

    assert get_column_types(actual) == get_column_types(expected)
    collect_rows = rows_of if "\nORDER BY" in sql else sorted_rows
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_leaderboards_from_shared_stats_match_reference_sql(spark, awkward):
    deliveries, matches = read_tables(
        spark, awkward, "dw_match_innings", "dw_match_info"
    )

    leaderboards = leaders.build_leaderboards(
        leaders.player_innings_stats(deliveries), matches
    )

    for query_name, df in leaderboards.items():
        assert_same_rows(
            rows_of(df), rows_of(run_sql(awkward, read_sql(QUERIES[query_name])))
        )


def get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]
