"""Reports on results and scoring by toss, venue and season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    lit,
    percentile,
    stddev_samp,
    try_divide,
    when,
)

from scorebox.functions import scoring
from scorebox.functions.scoring import total

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def toss_impact(matches: DataFrame) -> DataFrame:
    """Compute the toss winner's win rate by format and toss decision, per venue and overall."""
    group_cols = ["format", "toss_decision"]
    return (
        matches.withColumn("format", scoring.match_format())
        .dropna(subset=group_cols)
        .groupingSets([[*group_cols, "venue"], group_cols], *group_cols, "venue")
        .agg(
            when(grouping("venue") == 1, "all").otherwise("venue").alias("scope"),
            count("*").alias("matches"),
            count("match_winner_id").alias("decided"),
            count_if(col("match_winner_id") == col("toss_winner_id")).alias("wins"),
        )
        .select(
            "scope",
            *group_cols,
            "venue",
            "matches",
            "decided",
            col("wins").alias("toss_winner_wins"),
            try_divide("wins", "decided").alias("win_share"),
        )
    )


def venue_score_distribution(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarize the distribution of first-innings totals per venue and format.

    The quartiles are exact. Spark buffers one counter per distinct total rather than every value.
    """
    first_innings_totals = (
        deliveries.filter(col("inning_id") == 1)
        .groupBy("match_id")
        .agg(total("runs_total").alias("runs"))
    )
    return (
        first_innings_totals.join(
            matches.dropna(subset=["venue", "match_type"]), "match_id"
        )
        .groupBy("venue", scoring.match_format())
        .agg(
            count("*").alias("innings"),
            F.min("runs").alias("lowest"),
            F.max("runs").alias("highest"),
            avg("runs").alias("mean"),
            stddev_samp("runs").alias("std_dev"),
            percentile("runs", list(QUARTILES.values())).alias("quartiles"),
        )
        .withColumns({name: col("quartiles")[i] for i, name in enumerate(QUARTILES)})
        .drop("quartiles")
    )


def season_rollup(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Roll up scoring by format, gender and season, with subtotals.

    `level` is the number of dimensions a row is grouped by, so 0 is the grand total.
    """
    dimensions = ["format", "gender", "season"]
    agg_exprs = {
        "deliveries": count("*"),
        "runs": total("runs_total"),
        "sixes": count_if(scoring.batter_scored(6)),
        "wickets": count_if(scoring.is_wicket()),
        "legal_balls": count_if(scoring.is_legal_ball()),
    }
    batter_match_stats = deliveries.groupBy("match_id", "batter").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    # Each match belongs to one group per level, so summing one marker row per match counts them.
    match_markers = (
        deliveries.select("match_id").distinct().withColumn("matches", lit(1))
    )
    sum_exprs = [total(name).alias(name) for name in ("matches", *agg_exprs)]
    batter_season_stats = (
        batter_match_stats.unionByName(match_markers, allowMissingColumns=True)
        .join(matches.withColumn("format", scoring.match_format()), "match_id")
        .groupBy(*dimensions, "batter")
        .agg(*sum_exprs)
    )
    rollup_exprs = [count_distinct("batter").alias("batters"), *sum_exprs]
    level = (len(dimensions) - bit_count(grouping_id())).alias("level")
    # Compute the grand total separately because Spark's built-in rollup omits it on empty input.
    subtotals = batter_season_stats.groupingSets(
        [dimensions, dimensions[:2], dimensions[:1]], *dimensions
    )
    return (
        subtotals.agg(level, *rollup_exprs)
        .unionByName(
            batter_season_stats.agg(lit(0).alias("level"), *rollup_exprs),
            allowMissingColumns=True,
        )
        .select(
            "level",
            *dimensions,
            "matches",
            "batters",
            "deliveries",
            "runs",
            "sixes",
            "wickets",
            scoring.run_rate("runs", "legal_balls").alias("run_rate"),
        )
    )
