"""Player career statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    lower,
    posexplode,
    when,
)

from scorebox.functions import scoring
from scorebox.functions.scoring import ratio, run_rate, strike_rate, total
from scorebox.operators.sequences import (
    with_running_totals,
    find_consecutive_runs,
    with_rolling_totals,
)
from scorebox.schemas import INNINGS_KEY
from scorebox.sources.store import Store

STATISTICS_VIEW = "player_statistics"

_BATTING, _BOWLING = 0, 1

_CAREER_KEYS = ["player_name", "format", "gender", "format_type"]


def player_statistics(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute batting and bowling stats per player, format, gender and format type.

    If any of these keys is null, the batter and bowler cannot be assumed to be the same player,
    so they stay in separate rows. `bowling_strike_rate` is runs conceded per over.
    """
    return _career_stats(deliveries, matches).drop("lone_role")


def create_statistics_view(store: Store) -> DataFrame:
    """Register and return a session-scoped `player_statistics` view that reflects later loads."""
    tables = ["dw_match_innings", "dw_match_info"]
    return store.define_view(STATISTICS_VIEW, player_statistics, tables)


def top_player_statistics(
    deliveries: DataFrame, matches: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top `limit` rows of `player_statistics` by total runs."""
    sort_cols = [desc("total_runs"), *map(asc_nulls_last, _CAREER_KEYS), "lone_role"]
    return (
        _career_stats(deliveries, matches)
        .orderBy(*sort_cols)
        .limit(limit)
        .drop("lone_role")
    )


def matchups(deliveries: DataFrame) -> DataFrame:
    """Compute head-to-head stats for each batter against each bowler they have faced."""
    agg_exprs = {
        "balls": count_if(scoring.is_ball_faced()),
        "runs": total("runs_batter"),
        "dot_balls": count_if(scoring.is_ball_faced() & scoring.batter_scored(0)),
        "dismissals": count_if(scoring.is_striker_out() & scoring.is_bowler_wicket()),
    }
    return (
        deliveries.dropna(subset=["batter", "bowler"])
        .groupBy("batter", "bowler")
        .agg(
            count_distinct("match_id").alias("matches"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .withColumn("strike_rate", strike_rate("runs", "balls"))
    )


def innings_scores(deliveries: DataFrame) -> DataFrame:
    """Return `runs`, `balls` and an `out` flag per batter and innings."""
    return deliveries.groupBy(*INNINGS_KEY, col("batter").alias("player_name")).agg(
        total("runs_batter").alias("runs"),
        count_if(scoring.is_ball_faced()).alias("balls"),
        bool_or(scoring.is_striker_out()).alias("out"),
    )


def rolling_form(
    deliveries: DataFrame, matches: DataFrame, window_size: int = 10
) -> DataFrame:
    """Compute each batter's cumulative runs and rolling form after every innings.

    Form is the average and strike rate over the last `window_size` innings.
    """
    match_dates = matches.select("match_id", "match_date").dropna()
    innings = innings_scores(deliveries.dropna(subset="batter")).join(
        match_dates, "match_id"
    )
    running_totals = with_running_totals(
        innings,
        ["player_name"],
        ["match_date", *INNINGS_KEY],
        {"innings_no": lit(1), "career_runs": col("runs")},
    )
    rolling_exprs = {
        f"recent_{name}": col(name).cast("long") for name in ("runs", "balls", "out")
    }
    return with_rolling_totals(
        running_totals, ["player_name"], "innings_no", window_size, rolling_exprs
    ).select(
        "player_name",
        *INNINGS_KEY,
        "innings_no",
        "runs",
        "career_runs",
        ratio("recent_runs", "recent_out").alias("form_average"),
        strike_rate("recent_runs", "recent_balls").alias("form_strike_rate"),
    )


def team_spells(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Build each player's team history as date ranges, separately for club and country."""
    exploded_batters = explode(array("batter", "non_striker")).alias("player_name")
    dated_matches = matches.dropna(subset="match_date").select(
        "match_id", "match_date", lower("event_type").alias("event_type")
    )
    appearances = (
        deliveries.select(
            exploded_batters, "match_id", col("batting_team_id").alias("team_id")
        )
        .dropna(subset="player_name")
        .distinct()
        .join(dated_matches, "match_id")
    )
    partition_cols = ["player_name", "event_type"]
    return find_consecutive_runs(
        appearances, partition_cols, ["match_date", "match_id", "team_id"], "team_id"
    ).select(
        *partition_cols,
        col("run_no").cast("int").alias("spell_no"),
        "team_id",
        col("run_start").alias("first_date"),
        col("run_end").alias("last_date"),
        col("next_start").alias("valid_to"),
        col("length").alias("matches"),
    )


def explode_by_role(deliveries: DataFrame) -> DataFrame:
    """Explode each delivery into a batter row and a bowler row, adding `role` and `player_name`."""
    roles = posexplode(array("batter", "bowler"))
    return deliveries.select("*", roles.alias("role", "player_name"))


def sum_as_batter(value: Column) -> Column:
    """Sum a numeric or boolean column over the batter rows from `explode_by_role`."""
    return total(when(col("role") == _BATTING, value.cast("long")))


def sum_as_bowler(value: Column) -> Column:
    """Sum a numeric or boolean column over the bowler rows from `explode_by_role`."""
    return total(when(col("role") == _BOWLING, value.cast("long")))


def _career_stats(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute batting and bowling career stats in a single scan, avoiding a join between them."""
    agg_exprs = {
        "total_runs": sum_as_batter(col("runs_batter")),
        "balls_faced": sum_as_batter(scoring.is_ball_faced()),
        "dismissals": sum_as_batter(scoring.is_striker_out()),
        "conceded": sum_as_bowler(scoring.runs_conceded()),
        "legal_balls": sum_as_bowler(scoring.is_legal_ball()),
        "total_wickets": sum_as_bowler(scoring.is_bowler_wicket()),
    }
    match_attrs = matches.withColumnsRenamed(
        {"match_type": "format", "event_type": "format_type"}
    )
    has_null_key = greatest(*map(isnull, _CAREER_KEYS))
    return (
        explode_by_role(deliveries)
        .groupBy("match_id", "role", "player_name")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .join(match_attrs, "match_id")
        .groupBy(*_CAREER_KEYS, when(has_null_key, col("role")).alias("lone_role"))
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        .select(
            *_CAREER_KEYS,
            "total_runs",
            "total_wickets",
            ratio("total_runs", "dismissals").alias("batting_average"),
            ratio("conceded", "total_wickets").alias("bowling_average"),
            strike_rate("total_runs", "balls_faced").alias("batting_strike_rate"),
            run_rate("conceded", "legal_balls").alias("bowling_strike_rate"),
            "lone_role",
        )
    )
