"""Elo ratings, computed in parallel even though each game depends on earlier results.

Games are range-partitioned into time slices, whose number and size both grow with the square root
of the game count. All slices are replayed in parallel from estimated starting ratings. Each team's
results are then propagated through its slices to refine the estimates, until they converge. Each
iteration pushes the remaining error through one more opponent, so the iteration count depends on
how many games a typical team plays and is nearly independent of the number of slices or teams.
"""

import itertools
import logging
import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from scorebox.analytics.teams import explode_by_team
from scorebox.operators.sequences import SLICE_COLUMN, slice_by_range
from scorebox.schemas import DOUBLE, LONG, schema
from scorebox.sources.scratch import Workspace, materialize
from scorebox.sources.shipping import ship_library

log = logging.getLogger(__name__)

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
RATING_SCALE = 400.0

# Iteration stops once no starting rating changes by more than this many points.
_CONVERGENCE_TOLERANCE = 1e-7

_START_RATINGS_SCHEMA = schema(
    **{SLICE_COLUMN: LONG}, team_id=LONG, start=DOUBLE, correction=DOUBLE
)
_REPLAY_SCHEMA = schema(
    **{field.name: field.dataType for field in _START_RATINGS_SCHEMA},
    **{"end": DOUBLE, "peak": DOUBLE, "games": LONG, "slope": DOUBLE},
)


def compute_elo_ratings(matches: DataFrame) -> DataFrame:
    """Replay decided matches in order to get each team's game count, final and peak rating."""
    spark = matches.sparkSession
    ship_library(spark)
    games = (
        explode_by_team(matches.dropna(subset="match_date"))
        .filter("won")
        .selectExpr(
            "match_date", "match_id", "team_id AS winner", "opponent_id AS loser"
        )
    )
    num_slices = math.isqrt(4 * games.count()) + 1
    # The replay is compute-heavy on little data, so Spark must not coalesce its partitions by size.
    num_partitions = min(
        num_slices, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def replay(rows: DataFrame) -> DataFrame:
        return (
            rows.repartition(num_partitions, SLICE_COLUMN)
            .groupBy(SLICE_COLUMN)
            .applyInArrow(_replay_slice, _REPLAY_SCHEMA)
        )

    with Workspace(spark) as workspace:
        games = slice_by_range(games, ["match_date", "match_id"], num_slices)
        games = workspace.store(games.hint("rebalance", SLICE_COLUMN))
        replayed = workspace.store(replay(games))
        for iteration in itertools.count(2):
            sorted_df = replayed.repartition("team_id").sortWithinPartitions(
                "team_id", SLICE_COLUMN
            )
            replay_input = games.unionByName(
                sorted_df.mapInArrow(_propagate_start_ratings, _START_RATINGS_SCHEMA),
                True,
            )
            updated, (max_correction,) = workspace.measure(
                replay(replay_input), F.max(F.abs("correction"))
            )
            workspace.discard(replayed)
            replayed = updated
            if max_correction is None or max_correction <= _CONVERGENCE_TOLERANCE:
                log.debug("Replayed %d slices in %d passes", num_slices, iteration)
                break
        ratings = replayed.groupBy("team_id").agg(
            F.sum("games").alias("games"),
            max_by("end", SLICE_COLUMN).alias("rating"),
            F.max("peak").alias("peak_rating"),
        )
        return materialize(ratings, "elo-ratings")


def _replay_slice(rows: pa.Table) -> pa.Table:
    """Replay one slice, returning each team's end rating and its `slope`, d(end) / d(start)."""
    records = rows.to_pylist()
    estimates = {row["team_id"]: row for row in records if row["winner"] is None}
    games = [row for row in records if row["winner"] is not None]
    games.sort(key=lambda game: (game["match_date"], game["match_id"]))
    counts = Counter(game[side] for game in games for side in ("winner", "loser"))
    start = {
        team: estimates[team]["start"] if estimates else INITIAL_RATING
        for team in counts
    }
    rating = dict(start)
    peak = dict(start)
    slope = dict.fromkeys(counts, 1.0)
    for game in games:
        winner, loser = game["winner"], game["loser"]
        loser_expected = 1 / (
            1 + 10 ** ((rating[winner] - rating[loser]) / RATING_SCALE)
        )
        rating[winner] += K_FACTOR * loser_expected
        rating[loser] -= K_FACTOR * loser_expected
        peak[winner] = max(peak[winner], rating[winner])
        derivative = 1 - K_FACTOR * math.log(10) / RATING_SCALE * loser_expected * (
            1 - loser_expected
        )
        slope[winner] *= derivative
        slope[loser] *= derivative
    correction = {
        team: estimates[team]["correction"] if estimates else 0.0 for team in counts
    }
    columns = (
        list(metric.values())
        for metric in (start, correction, rating, peak, counts, slope)
    )
    return pa.table(
        [[records[0][SLICE_COLUMN]] * len(counts), list(counts), *columns],
        _REPLAY_SCHEMA.names,
    )


def _propagate_start_ratings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Set each slice's start rating to the corrected end rating of the team's previous slice."""
    team, rating = None, INITIAL_RATING
    for batch in batches:
        starts = []
        for row in batch.to_pylist():
            if row["team_id"] != team:
                team, rating = row["team_id"], INITIAL_RATING
            starts.append(rating)
            rating = row["end"] + row["slope"] * (rating - row["start"])
        columns = [
            batch[SLICE_COLUMN],
            batch["team_id"],
            starts,
            starts - batch["start"].to_numpy(),
        ]
        yield pa.record_batch(columns, _START_RATINGS_SCHEMA.names)
