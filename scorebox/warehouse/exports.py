"""Warehouse exports: a denormalized delivery mart and one JSON document per match."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    from_json,
    isnull,
    length,
    lit,
    overlay,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    to_json,
    when,
    zip_with,
)

from scorebox.functions.scoring import opponent_of
from scorebox.schemas import (
    BALL_DETAILS,
    INNINGS_KEY,
    POSITION_COLUMNS,
    BATTING_SIDE_KEY,
)
from scorebox.sources.scratch import materialize
from scorebox.warehouse.dimensions import with_team_names

# This many deliveries serialize to about 30 MB of JSON.
DELIVERIES_PER_TASK = 250_000

# An exported line is `{"match_id":7,"document":{...}}`.
_LINE_START = '{"match_id":'
_LINE_MIDDLE = ',"document":'
_LINE_END = "}"

_DOCUMENT_TOTALS_SCHEMA = """innings array<struct<
    overs: array<struct<deliveries: array<struct<runs: struct<total: long>>>>>
>>"""


def build_delivery_mart(
    deliveries: DataFrame, matches: DataFrame, teams: DataFrame
) -> DataFrame:
    """Denormalize the deliveries of stored matches with match attributes and both team names.

    Lookups run at the batting-side grain, so the delivery fact table is joined only once.
    """
    match_cols = ["match_date", "format", "gender", "format_type", "event_name"]
    team_cols = {"batting_team": "batting_team_id", "bowling_team": "bowling_team_id"}
    sides = (
        deliveries.select(*BATTING_SIDE_KEY)
        .distinct()
        .join(matches, "match_id")
        .withColumn("bowling_team_id", opponent_of("batting_team_id"))
        .withColumnsRenamed({"match_type": "format", "event_type": "format_type"})
    )
    sides = with_team_names(sides, teams, **team_cols).select(
        *BATTING_SIDE_KEY, *team_cols, *match_cols
    )
    detail_cols = [name for name in BALL_DETAILS if name != "non_striker"]
    return deliveries.join(materialize(sides, "sides"), list(BATTING_SIDE_KEY)).select(
        *INNINGS_KEY,
        *POSITION_COLUMNS,
        *team_cols,
        *detail_cols,
        "is_powerplay",
        *match_cols,
    )


def build_match_documents(
    deliveries: DataFrame, matches: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build one JSON `document` per match, with the same structure as the source files.

    Deliveries are shuffled once, into partitions small enough to nest in memory, and the
    serialized JSON is never shuffled. Each document is a single value and must fit in one task.
    """
    parallelism = deliveries.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(deliveries.count() / DELIVERIES_PER_TASK)
    )
    ball = struct("ball_in_over", to_json(_delivery_struct()).alias("json"))
    over_number = (col("over_no").cast("long") - 1).alias("over")
    overs_by_match = (
        deliveries.repartition(num_partitions, "match_id")
        .groupBy(*INNINGS_KEY, "over_no")
        .agg(
            _json_object(over_number, "deliveries", _concat_sorted_json(ball)).alias(
                "json"
            )
        )
        .groupBy(*INNINGS_KEY)
        .agg(
            _concat_sorted_json(struct(isnull("over_no"), "over_no", "json")).alias(
                "overs"
            )
        )
        .groupBy("match_id")
        .agg(_collect_by_innings("overs"))
    )
    batting_teams = deliveries.groupBy(*INNINGS_KEY).agg(
        F.min("batting_team_id").alias("team_id")
    )
    batting_teams = (
        with_team_names(batting_teams, teams, team="team_id")
        .repartition(num_partitions, "match_id")
        .groupBy(*INNINGS_KEY)
        .agg(F.max("team").alias("batting_teams"))
        .groupBy("match_id")
        .agg(_collect_by_innings("batting_teams"))
    )
    innings = zip_with(
        "batting_teams",
        "overs",
        lambda team, overs: _json_object(team.alias("team"), "overs", overs),
    )
    matches_with_teams = with_team_names(
        matches, teams, team1="team1_id", team2="team2_id"
    )
    info = struct("match_type", "gender", array("team1", "team2").alias("teams")).alias(
        "info"
    )
    document = _json_object(info, "innings", concat_ws(",", innings))
    # Force sort-merge joins: the JSON is hundreds of times Spark's Parquet-based size estimate.
    return (
        matches_with_teams.repartition(num_partitions, "match_id")
        .join(batting_teams.hint("merge"), "match_id", "left")
        .join(overs_by_match.hint("merge"), "match_id", "left")
        .select("match_id", document.alias("document"))
    )


def write_documents(
    documents: DataFrame, folder: str, compression: str = "none"
) -> None:
    """Write `build_match_documents` output to a new folder as JSON Lines, including `match_id`."""
    line = concat(
        lit(_LINE_START), "match_id", lit(_LINE_MIDDLE), "document", lit(_LINE_END)
    )
    documents.select(line).write.text(folder, compression=compression)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read `match_id` and `document` from each line that `write_documents` wrote to `folder`."""
    prefix = substring_index("value", _LINE_MIDDLE, 1)
    document_start = length(prefix) + len(_LINE_MIDDLE) + 1
    return spark.read.text(folder, lineSep="\n").select(
        substr(prefix, lit(len(_LINE_START) + 1)).cast("long").alias("match_id"),
        substr("value", document_start, length("value") - document_start).alias(
            "document"
        ),
    )


def with_document_totals(documents: DataFrame) -> DataFrame:
    """Add the number of innings, overs, deliveries and runs found in each `document`."""
    parsed = from_json("document", _DOCUMENT_TOTALS_SCHEMA)
    return (
        documents.withColumn("innings", parsed["innings"])
        .withColumn("overs", flatten("innings.overs"))
        .withColumn("deliveries", flatten("overs.deliveries"))
        .select(
            *documents.columns,
            *(
                size(name).cast("long").alias(name)
                for name in ("innings", "overs", "deliveries")
            ),
            aggregate(
                array_compact("deliveries.runs.total"),
                lit(0).cast("long"),
                lambda acc, x: acc + x,
            ).alias("runs"),
        )
    )


def _concat_sorted_json(struct_col: Column) -> Column:
    """Collect and sort the structs in `struct_col`, then join their `json` fields with commas."""
    return array_join(sort_array(collect_list(struct_col))["json"], ",")


def _collect_by_innings(column: str) -> Column:
    """Collect `column` into an array ordered by `inning_id`."""
    return sort_array(collect_list(struct("inning_id", column)))[column].alias(column)


def _json_object(first_field: Column, array_name: str, items_json: Column) -> Column:
    """Build a JSON object with `first_field` and an `array_name` array of pre-serialized items."""
    template = to_json(struct(first_field, array().alias(array_name)))
    return overlay(template, items_json, length(template) - 1, 0)


def _delivery_struct() -> Column:
    runs = struct(
        *(col(f"runs_{field}").alias(field) for field in ("batter", "extras", "total"))
    )
    extras = when(
        col("extra_type").isNotNull(), create_map("extra_type", "runs_extras")
    )
    has_wicket = col("dismissal_kind").isNotNull() | col("out_player").isNotNull()
    wicket = struct(
        col("dismissal_kind").alias("kind"), col("out_player").alias("player_out")
    )
    return struct(
        "batter",
        "bowler",
        "non_striker",
        runs.alias("runs"),
        extras.alias("extras"),
        when(has_wicket, array(wicket)).alias("wickets"),
    )
