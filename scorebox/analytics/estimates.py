"""Approximate aggregations using fixed-size sketches, for when exact results are expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from scorebox.analytics.players import innings_scores
from scorebox.functions.scoring import match_format

# 2 ** 14 HyperLogLog buckets give a standard error of 0.8% using at most 16 KB.
SKETCH_PRECISION = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def season_sketches(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Build row counts and HLL sketches of players and batter-bowler pairs per format and season.

    Append each incremental load's sketches to the same table; `estimate_distinct_players`
    merges them.
    """

    def build_sketch(value: Column) -> Column:
        return hll_sketch_agg(value, SKETCH_PRECISION)

    def hash_key(*cols: str) -> Column:
        all_non_null = least(lit(True), *map(isnotnull, cols))
        return when(all_non_null, xxhash64(*cols))

    seasons = matches.select("match_id", match_format(), "season").dropna()
    delivery_counts = deliveries.groupBy(
        "match_id", "batter", "non_striker", "bowler"
    ).count()
    batter_sketch = hll_union(
        build_sketch(hash_key("batter")), build_sketch(hash_key("non_striker"))
    )
    return (
        delivery_counts.join(seasons, "match_id")
        .groupBy("format", "season")
        .agg(
            F.sum("count").alias("deliveries"),
            hll_union(batter_sketch, build_sketch(hash_key("bowler"))).alias("players"),
            build_sketch(hash_key("batter", "bowler")).alias("pairings"),
        )
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players and batter-bowler pairs per format and season.

    Rows with a null season cover all seasons of that format.
    """
    return sketches.groupingSets(
        [["format", "season"], ["format"]], "format", "season"
    ).agg(
        F.sum("deliveries").alias("deliveries"),
        hll_sketch_estimate(hll_union_agg("players")).alias("players"),
        hll_sketch_estimate(hll_union_agg("pairings")).alias("pairings"),
    )


def score_percentiles(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of individual scores per format and gender."""
    estimates = percentile_approx(
        "runs", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        innings_scores(deliveries.dropna(subset="batter"))
        .join(matches, "match_id")
        .groupBy(match_format(), "gender")
        .agg(
            count("*").alias("innings"),
            F.max("runs").alias("highest"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )
