"""Diagnostic queries for inspecting source files without loading them into the warehouse."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    flatten,
    get,
    inline,
    is_variant_null,
    map_values,
    sha2,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from scorebox.functions import variant
from scorebox.ingest.flatten import (
    EXTRAS_FIELDS,
    PLAYER_FIELDS,
    POWERPLAY_FIELDS,
    over_number,
    parse_innings,
)
from scorebox.ingest.raw import is_match_file, parse_uploads
from scorebox.ingest.rules import (
    BATCH_RULES,
    INCREMENTAL_RULES,
    in_powerplay,
    with_default_powerplay,
)


def records_per_file(raw_df: DataFrame) -> DataFrame:
    """Count raw records and distinct content versions per filename."""
    # Compare hashes to avoid shuffling the full content.
    return (
        raw_df.groupBy("filename")
        .agg(
            count("*").alias("record_count"),
            count_distinct(sha2("content", 256)).alias("versions"),
        )
        .orderBy("filename")
    )


def extract_info_objects(raw_df: DataFrame) -> DataFrame:
    """Extract each document's `info` object as a JSON string, along with its sorted keys."""
    return raw_df.select(
        "filename",
        when(~is_variant_null("info"), to_json("info")).alias("match_info"),
        array_join(variant.keys("info"), ",").alias("info_keys"),
    )


def pending_files(uploads: DataFrame, matches: DataFrame) -> DataFrame:
    """Return uploaded match files that have no match record in the warehouse."""
    upload_stats = (
        parse_uploads(uploads.filter(is_match_file()))
        .groupBy("filename")
        .agg(
            count("*").alias("uploads"),
            count_if("readable").alias("readable_uploads"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    return upload_stats.join(
        matches.select("filename").distinct(), "filename", "left_anti"
    )


def rule_differences(raw_df: DataFrame, default_powerplays: DataFrame) -> DataFrame:
    """Count the deliveries per document on which the batch and incremental rules disagree."""

    def compare_rules(innings: Column, over: Column, ball: Column) -> Column:
        innings_powerplay = get(innings["powerplays"], 0)
        batch_flag, incremental_flag = (
            in_powerplay(over_number(over), *rules.powerplay(ball, innings_powerplay))
            for rules in (BATCH_RULES, INCREMENTAL_RULES)
        )
        same_extra = BATCH_RULES.extra_type(ball).eqNullSafe(
            INCREMENTAL_RULES.extra_type(ball)
        )
        return struct(
            (~same_extra).alias("extra_type"),
            (batch_flag != incremental_flag).alias("powerplay"),
        )

    def count_diffs(field: str) -> Column:
        return _array_size_or_zero(F.filter("differs", lambda ball: ball[field])).alias(
            f"{field}_diffs"
        )

    innings = parse_innings(EXTRAS_FIELDS | POWERPLAY_FIELDS)
    return (
        with_default_powerplay(raw_df, default_powerplays)
        .withColumn("differs", _map_deliveries(innings, compare_rules))
        .select(
            "filename",
            _array_size_or_zero(col("differs")).alias("deliveries"),
            count_diffs("extra_type"),
            count_diffs("powerplay"),
            (BATCH_RULES.margin() != INCREMENTAL_RULES.margin()).alias(
                "margin_differs"
            ),
        )
    )


def unlisted_players(raw_df: DataFrame) -> DataFrame:
    """Find players who appear in a document's deliveries but not in its squad lists."""

    def count_deliveries(name: Column) -> Column:
        def involves_player(ball: Column) -> Column:
            return array_contains(
                F.array(*(ball[role] for role in PLAYER_FIELDS)), name
            )

        delivery_count = _array_size_or_zero(F.filter("balls", involves_player))
        return struct(name.alias("player_name"), delivery_count.alias("deliveries"))

    players_df = raw_df.select(
        "filename",
        _flatten_non_null(
            _flatten_non_null(parse_innings(PLAYER_FIELDS)["overs"])["deliveries"]
        ).alias("balls"),
        _flatten_non_null(
            map_values(variant.get_string_array_map("info", "$.players"))
        ).alias("listed"),
    )
    participants = concat(*(f"balls.{role}" for role in PLAYER_FIELDS))
    unlisted_names = array_compact(
        array_except(participants, coalesce("listed", F.array()))
    )
    return (
        players_df.select(
            "filename", inline(transform(unlisted_names, count_deliveries))
        )
        .groupBy("filename", "player_name")
        .agg(F.max("deliveries").alias("deliveries"))
    )


def _map_deliveries(
    all_innings: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply `func(innings, over, ball)` to each delivery in a document and return a flat array.

    Operating within the row keeps duplicate documents separate without a row ID or a shuffle.
    """

    def map_innings(innings: Column) -> Column:
        def map_over(over: Column) -> Column:
            return transform(over["deliveries"], lambda ball: func(innings, over, ball))

        return _flatten_non_null(transform(innings["overs"], map_over))

    return _flatten_non_null(transform(all_innings, map_innings))


def _flatten_non_null(arrays: Column) -> Column:
    """Flatten nested arrays. Unlike plain `flatten`, this skips null inner arrays."""
    return flatten(array_compact(arrays))


def _array_size_or_zero(array: Column) -> Column:
    return zeroifnull(array_size(array)).cast("long")
