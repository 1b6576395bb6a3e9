"""Detect and remove duplicate deliveries without a full shuffle.

Duplicates are rare, and comparing every row would also break the clustering by match that the
reports rely on. A cheap bitmap pre-filter therefore selects the candidate matches first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    count,
    expr,
    shiftright,
    struct,
    zeroifnull,
)

from scorebox.operators.joins import skew_safe_join
from scorebox.schemas import BALL_KEY
from scorebox.sources.scratch import materialize


def get_duplicate_candidates(deliveries: DataFrame) -> DataFrame:
    """Return all deliveries of matches with duplicate ball keys, with rare false positives."""
    return skew_safe_join(
        deliveries,
        _find_candidate_matches(deliveries, "match_id"),
        "match_id",
        "left_semi",
    )


def find_duplicate_balls(deliveries: DataFrame) -> DataFrame:
    """Return the ball keys that occur more than once, treating a null over as its own value."""
    return (
        get_duplicate_candidates(deliveries)
        .groupBy(*BALL_KEY)
        .count()
        .filter("count > 1")
        .drop("count")
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the highest-sorting row per ball key, as `repairs.drop_repeated_deliveries` does."""
    candidate_matches = _find_candidate_matches(deliveries, "match_id")
    details = struct(*(name for name in deliveries.columns if name not in BALL_KEY))
    grouped = skew_safe_join(
        deliveries, candidate_matches, "match_id", "left_semi"
    ).groupBy(*BALL_KEY)
    deduplicated = grouped.agg(F.max(details).alias("details")).select(
        *BALL_KEY, "details.*"
    )
    return skew_safe_join(
        deliveries, candidate_matches, "match_id", "left_anti"
    ).unionByName(deduplicated)


def deduplicate_staged(staged: DataFrame) -> DataFrame:
    """Drop the powerplay bounds, which are not loaded, and return the distinct staged deliveries."""
    rows = staged.drop("powerplays_start_over", "powerplays_end_over")
    candidate_files = _find_candidate_matches(rows, "filename")
    unaffected = skew_safe_join(rows, candidate_files, "filename", "left_anti")
    return unaffected.unionByName(
        skew_safe_join(rows, candidate_files, "filename", "left_semi").distinct()
    )


def _find_candidate_matches(deliveries: DataFrame, match_key: str) -> DataFrame:
    """Find matches that may contain duplicates, using a 64-bit bitmap per four-over bucket.

    Each row sets one bit. A match is a candidate if any bucket has more rows than set bits.
    """
    bit_mask = expr(
        "shiftleft(1L, int(pmod(zeroifnull(over_no) * 16L + ball_in_over, 64)))"
    )
    collisions = (
        deliveries.groupBy(match_key, "inning_id", shiftright("over_no", 2))
        .agg((count("*") > zeroifnull(bit_count(bit_or(bit_mask)))).alias("crowded"))
        .filter("crowded")
    )
    return materialize(collisions.select(match_key).distinct(), "doubtful-matches")
