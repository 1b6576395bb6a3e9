"""Career records aggregated from innings scorecards, following standard scoring conventions.

Unlike in `players.player_statistics`, dismissals at the non-striker's end count as outs, retiring
hurt does not, and bowlers have both an economy rate and a strike rate in balls per wicket.
Deliveries are deduplicated first; otherwise, loading a match twice would double its scores.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lower,
    struct,
    try_divide,
    when,
)

from scorebox.analytics.innings import batting_scorecards, bowling_scorecards
from scorebox.functions.scoring import CENTURY, match_format, run_rate, strike_rate
from scorebox.warehouse.repeats import deduplicate_deliveries

HALF_CENTURY = 50
FIVE_WICKET_HAUL = 5

# Dismissal kinds that count as not out.
NOT_OUT_KINDS = ("retired hurt", "retired not out")


def batting_careers(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each player's batting record per format. `average` is null if never dismissed."""
    runs = col("runs")
    is_out = ~lower("how_out").isin(*NOT_OUT_KINDS)
    return (
        batting_scorecards(deduplicate_deliveries(deliveries))
        .join(matches, "match_id")
        .groupBy("player_name", match_format())
        .agg(
            count("*").alias("innings"),
            count_if(is_out).alias("outs"),
            F.sum(runs).alias("runs"),
            F.sum("balls").alias("balls"),
            F.max(runs).alias("highest_score"),
            count_if(runs >= CENTURY).alias("hundreds"),
            count_if((runs >= HALF_CENTURY) & (runs < CENTURY)).alias("fifties"),
            count_if((runs == 0) & is_out).alias("ducks"),
        )
        .withColumn("average", try_divide("runs", "outs"))
        .withColumn("strike_rate", strike_rate("runs", "balls"))
    )


def bowling_careers(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each player's bowling record per format.

    Best figures come from the innings with the most wickets, with ties broken by fewest runs.
    """
    best_figures = F.max(struct("wickets", (-col("runs_conceded")).alias("thrift")))
    dismissal = when(
        ~lower("dismissal_kind").isin(*NOT_OUT_KINDS), col("dismissal_kind")
    )
    return (
        bowling_scorecards(
            deduplicate_deliveries(deliveries).withColumn("dismissal_kind", dismissal)
        )
        .join(matches, "match_id")
        .groupBy("player_name", match_format())
        .agg(
            count("*").alias("innings"),
            *(
                F.sum(name).alias(name)
                for name in ("legal_balls", "runs_conceded", "wickets")
            ),
            count_if(col("wickets") >= FIVE_WICKET_HAUL).alias("five_wicket_hauls"),
            best_figures["wickets"].alias("best_wickets"),
            (-best_figures["thrift"]).alias("best_runs"),
        )
        .withColumn("economy", run_rate("runs_conceded", "legal_balls"))
        .withColumn("balls_per_wicket", try_divide("legal_balls", "wickets"))
    )


def fielding_careers(wickets: DataFrame) -> DataFrame:
    """Count each player's catches, stumpings and run-outs from `flatten.flatten_wickets` output.

    Fielder names are only available in the raw documents. Every fielder listed on a dismissal is
    credited, and the bowler is credited with the catch for a caught and bowled.
    """
    kind = lower("dismissal_kind")
    fielders = when(kind == "caught and bowled", array("bowler")).otherwise(
        col("fielders")
    )
    return (
        wickets.withColumn("player_name", explode(array_distinct(fielders)))
        .dropna(subset="player_name")
        .groupBy("player_name")
        .agg(
            count_if(kind.isin("caught", "caught and bowled")).alias("catches"),
            count_if(kind == "stumped").alias("stumpings"),
            count_if(kind == "run out").alias("run_outs"),
        )
    )
