"""Reports on centuries (individual scores of 100 or more)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, when

from scorebox.analytics.players import innings_scores
from scorebox.functions import scoring
from scorebox.functions.scoring import CENTURY, INTERNATIONAL_FORMATS, total
from scorebox.operators.joins import filter_by_keys
from scorebox.operators.ranking import top_n_with_ties
from scorebox.schemas import INNINGS_KEY, POSITION_COLUMNS


def international_centurions(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Count international centuries by player and raw match type and gender, highest first."""
    return international_centurions_from_scores(innings_scores(deliveries), matches)


def international_centurions_from_scores(
    scores: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compute `international_centurions` from `runs` pre-aggregated by player and innings."""
    return (
        _international_centuries(scores, matches)
        .groupBy("player_name", "match_type", "gender")
        .agg(count("*").alias("centuries"))
        .orderBy(desc("centuries"), "player_name", "match_type", "gender")
    )


def all_format_centurions(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return players with international centuries in two or more formats, pivoted by format."""
    count_exprs = {
        f"{name.lower()}_centuries": count_if(scoring.is_format(name))
        for name in INTERNATIONAL_FORMATS
    }
    num_formats = sum((col(name) > 0).cast("int") for name in count_exprs)
    return (
        _international_centuries(
            innings_scores(deliveries.dropna(subset="batter")), matches
        )
        .groupBy("player_name")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max("runs").alias("highest_score"),
        )
        .filter(num_formats >= 2)
        .select(
            "player_name",
            *count_exprs,
            (num_formats == len(count_exprs)).alias("all_formats"),
            "highest_score",
        )
    )


def fastest_centuries(
    deliveries: DataFrame, matches: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Return each format's fastest centuries by balls faced. Duplicate rows count once."""
    batter_innings_key = [*INNINGS_KEY, "batter"]
    # Pre-filter so that only the few innings that could have reached a century are sorted.
    candidates = (
        deliveries.filter(col("runs_batter") > 0)
        .groupBy(batter_innings_key)
        .agg(F.sum("runs_batter").alias("at_most"))
        .filter(col("at_most") >= CENTURY)
    )
    balls = (
        filter_by_keys(
            deliveries.dropna(subset=["batter", "over_no"]),
            candidates,
            batter_innings_key,
        )
        .distinct()
        .groupBy(*batter_innings_key, *POSITION_COLUMNS)
        .agg(
            total("runs_batter").alias("runs"),
            count_if(scoring.is_ball_faced()).alias("balls"),
        )
    )
    cumulative_window = Window.partitionBy(batter_innings_key).orderBy(
        *POSITION_COLUMNS
    )
    centuries = (
        balls.withColumn("score", F.sum("runs").over(cumulative_window))
        .withColumn("faced", F.sum("balls").over(cumulative_window))
        .groupBy(batter_innings_key)
        .agg(
            F.min(when(col("score") >= CENTURY, col("faced"))).alias(
                "balls_to_century"
            ),
            F.sum("runs").alias("final_runs"),
        )
        .dropna(subset="balls_to_century")
        .join(matches.dropna(subset="match_type"), "match_id")
        .select(
            scoring.match_format(),
            *INNINGS_KEY,
            col("batter").alias("player_name"),
            "balls_to_century",
            "final_runs",
        )
    )
    return top_n_with_ties(
        centuries, ["format"], asc("balls_to_century"), max_rank, "speed_rank"
    )


def _international_centuries(scores: DataFrame, matches: DataFrame) -> DataFrame:
    international_matches = matches.filter(
        scoring.is_international() & scoring.is_format(*INTERNATIONAL_FORMATS)
    )
    return scores.filter(col("runs") >= CENTURY).join(international_matches, "match_id")
