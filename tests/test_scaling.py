"""Test the query plans Spark produces when no table is small enough to broadcast."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from scorebox.analytics import queries as analytics
from scorebox.catalog import QUERIES
from scorebox.ingest import raw, staging
from scorebox.ingest.rules import standard_powerplays
from scorebox.operators.joins import (
    semi_join_with_pushdown,
    skew_safe_join,
    filter_new_rows,
)
from scorebox.sources.store import read_table, read_tables
from scorebox.warehouse.exports import build_match_documents

REPORTS = [
    name for name, query in QUERIES.items() if query.__module__ == analytics.__name__
]


def get_query_plan(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_unpartitioned_windows(cluster, awkward, name):
    plan = get_query_plan(QUERIES[name](cluster, awkward))

    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(cluster, how):
    df = cluster.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id)"
    )
    summary_df = df.filter("key % 2 = 0").groupBy("key").count().filter("count > 0")

    totals_df = (
        skew_safe_join(df, summary_df, "key", how)
        .groupBy("key")
        .agg(F.max(F.hash("*")))
    )
    totals_df.toArrow()

    assert "skew=true" in get_query_plan(totals_df)


def test_filtering_small_batch_does_not_shuffle_existing_table(spark):
    existing_df = spark.range(10**9).toDF("key")
    batch_df = spark.range(10).toDF("key")

    plan = get_query_plan(filter_new_rows(batch_df, existing_df, ["key"]))

    assert re.search(r"BroadcastHashJoin .*LeftSemi, BuildRight", plan)


def test_staging_deliveries_does_not_shuffle(spark, sample):
    documents_df = raw.documents(read_table(spark, sample, "landing_files"))

    plan = get_query_plan(staging.deliveries(documents_df, standard_powerplays(spark)))

    assert " Exchange " not in plan


def test_staging_matches_prunes_content_column(spark, store, awkward):
    documents_df = store["raw_data"].append(
        raw.documents(raw.read_landed_uploads(spark, awkward))
    )

    (columns,) = re.findall(
        "ReadSchema: (.*)", get_query_plan(staging.matches(documents_df), "formatted")
    )

    assert "content" not in columns


def test_content_is_shuffled_only_for_resent_files(store, sample):
    documents_df = store["raw_data"].append(
        raw.documents(raw.read_landed_uploads(store.spark, sample))
    )

    plan = get_query_plan(raw.get_stored_first_versions(documents_df))

    assert plan.count(" Exchange ") == 1
    assert re.search(
        r"LeftAnti.* Exchange hashpartitioning\(filename.*LeftSemi", plan, re.DOTALL
    )


def test_small_batch_pushes_filename_filter_down_to_scan(cluster, sample):
    existing_df = read_table(cluster, sample, "stg_match_innings")
    batch_df = cluster.sql("SELECT '7.json' AS filename")

    assert "EqualTo(filename,7.json)" in get_query_plan(
        semi_join_with_pushdown(existing_df, batch_df, "filename"), "formatted"
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(cluster, sample):
    plan = get_query_plan(analytics.t20_death_over_sixes(cluster, sample), "formatted")

    assert "GreaterThanOrEqual(over_no,17)" in plan
    assert "struct<match_id:bigint,over_no:int,batter:string,runs_batter:int>" in plan


def test_deliveries_are_scanned_once_and_aggregated_before_joining_matches(
    cluster, sample
):
    plan = get_query_plan(analytics.player_statistics(cluster, sample))

    assert plan.count("batter:string") == 1
    assert re.search(r"SortMergeJoin.*partial_sum.*FileScan.*batter", plan, re.DOTALL)


def test_ranking_uses_partial_window_group_limit(cluster, sample):
    plan = get_query_plan(analytics.event_run_leaders(cluster, sample))

    assert re.search("WindowGroupLimit .* Partial", plan)


def test_exported_json_is_never_shuffled(cluster, awkward):
    tables = read_tables(
        cluster, awkward, "dw_match_innings", "dw_match_info", "dw_teams"
    )

    plan = get_query_plan(build_match_documents(*tables), "formatted")

    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert sum("batter#" in columns for columns in shuffle_inputs) == 1
    assert not re.search(r"\b(json|buf|overs|document)#", "".join(shuffle_inputs))
