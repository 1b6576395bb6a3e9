"""Streaming aggregations that tolerate late, duplicate and out-of-order rows.

Late rows must never be dropped, so none of these jobs uses a watermark. Each batch writes only
the rows it changed.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    count_if,
    desc,
    floor,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from scorebox.analytics.players import sum_as_batter, sum_as_bowler, explode_by_role
from scorebox.functions import scoring
from scorebox.functions.scoring import total
from scorebox.ingest import raw, staging
from scorebox.operators.joins import semi_join_with_pushdown
from scorebox.operators.parallel import run_concurrently
from scorebox.operators.ranking import top_n_with_ties
from scorebox.schemas import POSITION_COLUMNS
from scorebox.sources.store import Store
from scorebox.sources.table import Table
from scorebox.streaming.batches import Schedule, deduplicate_stream

# A match is late if its file arrives more than this many days after the match's start date.
LATENESS_THRESHOLD_DAYS = 30


def keep_player_totals(
    store: Store, deliveries: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Incrementally update `live_player_totals`, counting duplicate deliveries only once."""

    def update_totals(batch_df: DataFrame, label: str) -> None:
        increments = (
            explode_by_role(batch_df)
            .dropna(subset="player_name")
            .groupBy("player_name")
            .agg(
                sum_as_batter(col("runs_batter")).alias("runs"),
                sum_as_batter(scoring.is_ball_faced()).alias("balls_faced"),
                sum_as_batter(scoring.batter_scored(6)).alias("sixes"),
                sum_as_bowler(scoring.is_legal_ball()).alias("legal_balls"),
                sum_as_bowler(scoring.is_bowler_wicket()).alias("wickets"),
            )
        )
        _apply_increments(store["live_player_totals"], increments, label)

    required_cols = ["batter", "bowler", "runs_batter", "extra_type", "dismissal_kind"]
    return schedule.start_updates(
        deduplicate_stream(deliveries, required_cols), update_totals
    )


def keep_scoreboard(
    store: Store, deliveries: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Incrementally update `live_scoreboard` with the score of every innings.

    When rows for a ball conflict, the highest run value is used, and the ball counts as a wicket
    or as legal if any row marks it so. State holds only the distinct balls of each innings, so
    duplicate rows do not increase its size.
    """
    ball = struct(*POSITION_COLUMNS)

    def count_distinct_balls(condition: Column) -> Column:
        return size(collect_set(when(condition, ball)))

    reported_runs = when(
        isnotnull("runs_total"), struct(ball.alias("ball"), "runs_total")
    )
    scoreboard = (
        deliveries.dropna(subset="over_no")
        .groupBy("filename", "inning_id")
        .agg(
            sort_array(collect_set(reported_runs)).alias("reports"),
            count_distinct_balls(scoring.is_wicket()).alias("wickets"),
            count_distinct_balls(scoring.is_legal_ball()).alias("legal_balls"),
            F.max(ball).alias("last"),
        )
        .withColumns(
            {
                "score": _sum_max_runs_per_ball(col("reports")),
                "last_over": col("last.over_no"),
                "last_ball": col("last.ball_in_over"),
            }
        )
        .drop("reports", "last")
    )
    return schedule.start_updates(scoreboard, store["live_scoreboard"].upsert)


def keep_event_leaders(
    store: Store,
    deliveries: DataFrame,
    matches: DataFrame,
    schedule: Schedule,
    places: int = 3,
) -> StreamingQuery:
    """Incrementally update `live_event_leaders` with each event's top run scorers, including ties.

    A file's runs count toward an event once both its deliveries and its match row have arrived,
    in either order. Runs are stored as totals per file and batter so they can be joined to events
    that arrive later. Each batch reads only the stored totals and events for its own files.
    """
    file_runs_table = store["live_file_runs"]
    file_events_table = store["live_file_events"]
    event_runs_table = store["live_event_runs"]
    leaders_table = store["live_event_leaders"]
    total_runs = F.sum("total_runs").alias("total_runs")

    def update_leaders(batch_df: DataFrame, label: str) -> None:
        new_events = batch_df.select("filename", "event_name").dropna()
        new_runs = (
            batch_df.dropna(subset="batter")
            .groupBy("filename", col("batter").alias("player_name"))
            .agg(total("runs_batter").alias("total_runs"))
        )
        new_events, new_runs = run_concurrently(
            store.spark,
            functools.partial(file_events_table.append, new_events, label),
            functools.partial(file_runs_table.append, new_runs, label),
        )

        # Join new events to their file's cumulative runs, and existing events to new runs only.
        cumulative_runs = semi_join_with_pushdown(
            file_runs_table.read(), new_events, "filename"
        )
        cumulative_runs = cumulative_runs.groupBy("filename", "player_name").agg(
            total_runs
        )
        existing_events = semi_join_with_pushdown(
            file_events_table.read(), new_runs, "filename"
        ).subtract(new_events)
        increments = cumulative_runs.join(new_events, "filename")
        increments = increments.unionByName(new_runs.join(existing_events, "filename"))
        updated_df = _apply_increments(event_runs_table, increments, label)

        event_totals = semi_join_with_pushdown(
            event_runs_table.read(), updated_df, "event_name"
        )
        ranked_df = top_n_with_ties(
            event_totals, ["event_name"], desc("total_runs"), places, "run_rank"
        )
        leaders_table.upsert(ranked_df, label)

    events = matches.select("filename", "event_name")
    stream_df = deliveries.unionByName(events, allowMissingColumns=True)
    required_cols = ["filename", "event_name", "batter", "runs_batter"]
    return schedule.start_updates(
        deduplicate_stream(stream_df, required_cols), update_leaders
    )


def keep_ingest_monitor(
    store: Store, uploads: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Incrementally update `live_ingest_monitor` with ingestion metrics per UTC hour."""
    is_match_file = raw.is_match_file()
    is_readable = col("readable")
    arrival_day = floor(unix_seconds("arrived_at") / (24 * 60 * 60))
    is_late = arrival_day - unix_date(staging.match_date()) > LATENESS_THRESHOLD_DAYS
    hourly_metrics = (
        raw.parse_uploads(uploads)
        .groupBy(window("arrived_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("uploads"),
            total(raw.upload_size()).alias("n_bytes"),
            count_if(~is_match_file).alias("skipped"),
            count_if(is_match_file & ~is_readable).alias("unreadable"),
            count_if(is_match_file & is_readable).alias("documents"),
            count_if(is_match_file & is_late).alias("late_matches"),
        )
    )
    return schedule.start_updates(hourly_metrics, store["live_ingest_monitor"].upsert)


def _sum_max_runs_per_ball(ball_runs: Column) -> Column:
    """Sum the highest runs per ball, taking each ball's last entry in a sorted (ball, runs) array."""
    max_per_ball = F.filter(
        ball_runs,
        lambda entry, i: ~entry["ball"].eqNullSafe(get(ball_runs, i + 1)["ball"]),
    )
    return aggregate(
        max_per_ball["runs_total"], lit(0).cast("long"), lambda acc, x: acc + x
    )


def _apply_increments(table: Table, increments: DataFrame, label: str) -> DataFrame:
    """Add `increments` to the stored totals by key and return the updated rows."""
    key_cols = list(table.key)
    sum_exprs = [
        F.sum(name).alias(name) for name in table.schema.names if name not in key_cols
    ]
    increments = increments.groupBy(key_cols).agg(*sum_exprs)
    existing_df = table.read().join(increments, key_cols, "left_semi")
    return table.upsert(
        existing_df.unionByName(increments).groupBy(key_cols).agg(*sum_exprs), label
    )
