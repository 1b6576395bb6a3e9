"""Innings-level reports: scorecards, progress, partnerships and hat-tricks.

Window functions run only after an innings is aggregated by player, over or distinct ball, so a
heavily duplicated innings does not produce a large window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    shiftleft,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from scorebox.functions import scoring
from scorebox.functions.scoring import BALLS_PER_OVER, run_rate, total
from scorebox.operators.joins import skew_safe_join, filter_by_keys
from scorebox.operators.ranking import first_row_per_group
from scorebox.schemas import INNINGS_KEY, POSITION_COLUMNS
from scorebox.sources.scratch import materialize

HAT_TRICK = 3

_OVERS_PER_BLOCK = 10


def batting_scorecards(deliveries: DataFrame) -> DataFrame:
    """Return the batting position, stats and dismissal of everyone who batted in each innings."""
    scorecard_key = [*INNINGS_KEY, "player_name"]
    on_strike = col("end") == 0
    batting_stats = (
        deliveries.select(
            "*", posexplode(array("batter", "non_striker")).alias("end", "player_name")
        )
        .dropna(subset="player_name")
        .groupBy(scorecard_key)
        .agg(
            F.min(_ball_sort_key()).alias("came_in"),
            F.min(when(on_strike, _ball_sort_key())).alias("first_faced"),
            total(when(on_strike, col("runs_batter"))).alias("runs"),
            count_if(on_strike & scoring.is_ball_faced()).alias("balls"),
            count_if(on_strike & scoring.batter_scored(4)).alias("fours"),
            count_if(on_strike & scoring.batter_scored(6)).alias("sixes"),
        )
    )
    dismissals = deliveries.dropna(subset=["out_player", "dismissal_kind"]).select(
        *INNINGS_KEY,
        col("out_player").alias("player_name"),
        col("dismissal_kind").alias("how_out"),
        _ball_sort_key().alias("fell_at"),
    )
    last_dismissals = first_row_per_group(
        dismissals, scorecard_key, [desc("fell_at"), "how_out"]
    )
    batting_order_window = Window.partitionBy(*INNINGS_KEY).orderBy(
        "came_in", ~col("came_in").eqNullSafe(col("first_faced")), "player_name"
    )
    return batting_stats.join(last_dismissals, scorecard_key, "left").select(
        *scorecard_key,
        row_number().over(batting_order_window).alias("batting_position"),
        "runs",
        "balls",
        "fours",
        "sixes",
        "how_out",
    )


def bowling_scorecards(deliveries: DataFrame) -> DataFrame:
    """Return each bowler's balls, maidens, runs, wickets and economy per innings."""
    scorecard_key = [*INNINGS_KEY, "player_name"]
    over_stats = (
        deliveries.dropna(subset="bowler")
        .groupBy(*INNINGS_KEY, col("bowler").alias("player_name"), "over_no")
        .agg(
            count_if(scoring.is_legal_ball()).alias("legal_balls"),
            total(scoring.runs_conceded()).alias("runs_conceded"),
            count_if(scoring.is_bowler_wicket()).alias("wickets"),
        )
    )
    is_maiden = (
        col("over_no").isNotNull()
        & (col("legal_balls") >= BALLS_PER_OVER)
        & (col("runs_conceded") == 0)
    )
    return (
        over_stats.groupBy(scorecard_key)
        .agg(
            F.sum("legal_balls").alias("legal_balls"),
            count_if(is_maiden).alias("maidens"),
            F.sum("runs_conceded").alias("runs_conceded"),
            F.sum("wickets").alias("wickets"),
        )
        .withColumn("economy", run_rate("runs_conceded", "legal_balls"))
    )


def over_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate runs, wickets and legal balls per over."""
    return deliveries.groupBy(*INNINGS_KEY, "over_no").agg(
        total("runs_total").alias("over_runs"),
        count_if(scoring.is_wicket()).alias("over_wickets"),
        count_if(scoring.is_legal_ball()).alias("over_balls"),
    )


def progress(deliveries: DataFrame) -> DataFrame:
    """Return the cumulative score after each over, with chase metrics for the second innings."""
    match_window = Window.partitionBy("match_id")
    cumulative_window = Window.partitionBy(*INNINGS_KEY).orderBy("over_no")
    first_innings_runs = F.sum(when(col("inning_id") == 1, col("over_runs")))
    is_chasing = (col("inning_id") == 2) & col("to_beat").isNotNull()
    return (
        over_totals(deliveries.dropna(subset="over_no"))
        .withColumn("to_beat", first_innings_runs.over(match_window))
        .withColumn("par", first_innings_runs.over(match_window.orderBy("over_no")))
        .withColumns(
            {
                "score": F.sum("over_runs").over(cumulative_window),
                "wickets": F.sum("over_wickets").over(cumulative_window),
                "legal_balls": F.sum("over_balls").over(cumulative_window),
            }
        )
        .select(
            *INNINGS_KEY,
            "over_no",
            "over_runs",
            "score",
            "wickets",
            run_rate("score", "legal_balls").alias("run_rate"),
            when(is_chasing, col("to_beat") + 1 - col("score")).alias("runs_needed"),
            when(is_chasing, col("score") - zeroifnull("par")).alias("ahead_by"),
        )
    )


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Return the partnership for each wicket, with its players and the score when it ended."""
    innings_window = Window.partitionBy(*INNINGS_KEY)
    preceding_window = innings_window.orderBy("block", "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        _partnership_segments(deliveries.dropna(subset="over_no"))
        .withColumn(
            "wicket_no", count_if("broken").over(preceding_window).cast("int") + 1
        )
        .groupBy(*INNINGS_KEY, "wicket_no")
        .agg(*_partnership_aggregates())
        .withColumn(
            "score_at_end", F.sum("runs").over(innings_window.orderBy("wicket_no"))
        )
    )


def hat_tricks(deliveries: DataFrame, min_wickets: int = HAT_TRICK) -> DataFrame:
    """Find maximal streaks of at least `min_wickets` wickets on a bowler's consecutive balls."""
    bowler_innings_key = [*INNINGS_KEY, "bowler"]
    valid_deliveries = deliveries.dropna(subset=["bowler", "over_no"])
    wicket_counts = (
        valid_deliveries.filter(scoring.is_bowler_wicket())
        .groupBy(bowler_innings_key)
        .count()
    )
    cumulative_window = Window.partitionBy(bowler_innings_key).orderBy(
        *POSITION_COLUMNS
    )
    return (
        filter_by_keys(
            valid_deliveries,
            wicket_counts.filter(col("count") >= min_wickets),
            bowler_innings_key,
        )
        .groupBy(*bowler_innings_key, *POSITION_COLUMNS)
        .agg(bool_or(scoring.is_bowler_wicket()).alias("struck"))
        .withColumn("misses", count_if(~col("struck")).over(cumulative_window))
        .filter("struck")
        .groupBy(*bowler_innings_key, "misses")
        .agg(
            F.min(struct(*POSITION_COLUMNS)).alias("first"),
            count("*").cast("int").alias("wickets"),
        )
        .filter(col("wickets") >= min_wickets)
        .select(*bowler_innings_key, "first.*", "wickets")
    )


def _partnership_segments(deliveries: DataFrame) -> DataFrame:
    """Split each `block` of overs at its wickets into segments numbered by `part`.

    A ball's segment is looked up from its block's few wicket positions, to avoid sorting the balls.
    """
    block_key = [*INNINGS_KEY, "block"]
    balls = deliveries.withColumns(
        {"block": ceil(col("over_no") / _OVERS_PER_BLOCK), "at": _ball_sort_key()}
    )
    wicket_positions = (
        balls.filter(scoring.is_wicket())
        .groupBy(block_key)
        .agg(collect_set("at").alias("falls"))
    )
    segment_no = array_position(sort_array(concat("falls", array("at"))), col("at"))
    return (
        skew_safe_join(balls, materialize(wicket_positions, "falls"), block_key, "left")
        .groupBy(
            *block_key,
            coalesce(segment_no, lit(1)).alias("part"),
            least("batter", "non_striker").alias("player_a"),
            greatest("batter", "non_striker").alias("player_b"),
        )
        .agg(
            total("runs_total").alias("runs"),
            count_if(scoring.is_ball_faced()).alias("balls"),
            bool_or(scoring.is_wicket()).alias("broken"),
        )
        .groupBy(*block_key, "part")
        .agg(*_partnership_aggregates())
    )


def _partnership_aggregates() -> list[Column]:
    return [
        F.min("player_a").alias("player_a"),
        F.max("player_b").alias("player_b"),
        F.sum("runs").alias("runs"),
        F.sum("balls").alias("balls"),
        bool_or("broken").alias("broken"),
    ]


def _ball_sort_key() -> Column:
    """Encode a ball's position as a long that sorts by over (nulls last), then by ball.

    Unlike a struct, a numeric key lets Spark use hash aggregation for `min`, avoiding a sort.
    """
    max_int = 2**31 - 1
    over = coalesce("over_no", lit(max_int)).cast("long")
    return shiftleft(over, 32) + (col("ball_in_over").cast("long") + max_int + 1)
