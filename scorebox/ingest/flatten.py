"""Parse a document's innings into typed arrays and flatten them to one row per delivery."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    col,
    explode,
    get,
    lit,
    posexplode,
    try_add,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from scorebox.functions.json_text import allow_duplicate_keys, parse_typed_field
from scorebox.schemas import DOUBLE, INT, TEXT, schema

Fields = Mapping[str, DataType]

# Delivery fields in a match file, grouped so that callers parse only the ones they need.
PLAYER_FIELDS = {"batter": TEXT, "bowler": TEXT, "non_striker": TEXT}
RUNS_FIELDS = {"runs": schema(batter=INT, extras=INT, total=INT)}
EXTRAS_FIELDS = {"extras": MapType(TEXT, DOUBLE)}
WICKET_FIELDS = {"wickets": ArrayType(schema(kind=TEXT, player_out=TEXT))}
WICKET_FIELDS_WITH_FIELDERS = {
    "wickets": ArrayType(
        schema(kind=TEXT, player_out=TEXT, fielders=ArrayType(schema(name=TEXT)))
    )
}
POWERPLAY_FIELDS = {"powerplay_start": DOUBLE, "powerplay_end": DOUBLE}


def parse_innings(fields: Fields) -> Column:
    """Parse the innings in `content`, each with its team, powerplays and overs of deliveries."""
    over_schema = schema(over=INT, deliveries=ArrayType(schema(**fields)))
    powerplay_schema = schema(**{"from": DOUBLE, "to": DOUBLE})
    innings_schema = schema(
        team=TEXT, powerplays=ArrayType(powerplay_schema), overs=ArrayType(over_schema)
    )
    return parse_typed_field("content", "innings", ArrayType(innings_schema))


def over_number(over: Column) -> Column:
    """Convert a document's 0-based over number to the 1-based number used in tables."""
    return try_add(over["over"], lit(1))


def flatten_deliveries(
    raw_df: DataFrame, fields: Fields, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten documents to one row per delivery, without a shuffle.

    Returns `filename`, the columns in `keep`, `inning_id`, `batting_team`, the innings' first
    `powerplay`, `over_no`, `ball_in_over`, and the struct `ball` with `fields`.
    """
    allow_duplicate_keys(raw_df.sparkSession)
    match_columns = ["filename", *keep]
    innings_columns = [*match_columns, "inning_id", "batting_team", "powerplay"]
    innings = _explode_with_position(
        raw_df, match_columns, parse_innings(fields), "inning_id", "innings"
    )
    innings = innings.withColumns(
        {"batting_team": col("innings.team"), "powerplay": get("innings.powerplays", 0)}
    )
    overs = innings.select(*innings_columns, explode("innings.overs").alias("over"))
    overs = overs.withColumn("over_no", over_number(col("over")))
    return _explode_with_position(
        overs,
        [*innings_columns, "over_no"],
        col("over.deliveries"),
        "ball_in_over",
        "ball",
    )


def flatten_wickets(raw_df: DataFrame) -> DataFrame:
    """Return one row per dismissal, with a `fielders` array. A delivery can have several."""
    deliveries = flatten_deliveries(
        raw_df, {"bowler": TEXT} | WICKET_FIELDS_WITH_FIELDERS
    )
    delivery_keys = ["filename", "inning_id", "over_no", "ball_in_over"]
    wickets = _explode_with_position(
        deliveries,
        [*delivery_keys, "ball.bowler"],
        col("ball.wickets"),
        "wicket_no",
        "wicket",
    )
    return wickets.select(
        *delivery_keys,
        "wicket_no",
        "bowler",
        col("wicket.kind").alias("dismissal_kind"),
        col("wicket.player_out").alias("out_player"),
        array_compact("wicket.fielders.name").alias("fielders"),
    )


def all_dismissals(raw_df: DataFrame) -> DataFrame:
    """Return one row per dismissal, with `fielders` as a delimited string or null if empty."""
    fielder_names = when(array_size("fielders") > 0, array_join("fielders", "; "))
    return flatten_wickets(raw_df).withColumn("fielders", fielder_names)


def _explode_with_position(
    df: DataFrame,
    keep: Sequence[str],
    array: Column,
    position_alias: str,
    element_alias: str,
) -> DataFrame:
    """Explode `array` into one row per element, with its 1-based position."""
    exploded = df.select(*keep, posexplode(array).alias(position_alias, element_alias))
    return exploded.withColumn(position_alias, col(position_alias) + 1)
