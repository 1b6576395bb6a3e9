"""Record linkage rules for matching spelling variants and separating players who share a name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    lower,
    max_by,
    min_by,
    replace,
    struct,
    when,
)

from scorebox.operators.edits import find_pairs_within_one_edit
from scorebox.operators.joins import skew_safe_join
from scorebox.operators.ranking import first_row_per_group
from scorebox.sources.scratch import materialize
from scorebox.warehouse.dimensions import explode_memberships

# An alias is a player name scoped to one team and gender.
ALIAS_KEY = ["player_name", "gender", "team_id"]

UNKNOWN_GENDER = "unknown"
UNKNOWN_TEAM = -1

# A name on fewer deliveries than this for one side may be a data entry error, possibly loaded twice.
MISATTRIBUTION_BALL_THRESHOLD = 3


def normalize_name(name_col: str) -> Column:
    """Lowercase a name and remove its spaces, preserving accents."""
    return lower(replace(name_col, lit(" ")))


def find_name_variants(players: DataFrame) -> DataFrame:
    """Find name pairs that share a team and are within edit distance 1 after normalization."""
    names = (
        explode_memberships(players)
        .select("player_name", "team_id")
        .dropna()
        .distinct()
    )
    normalized = names.withColumn("plain", normalize_name("player_name"))
    return (
        find_pairs_within_one_edit(normalized, ["team_id"], "player_name", "plain")
        .groupBy("name_a", "name_b", "distance")
        .agg(count("*").alias("shared_teams"))
    )


def build_identity_links(aliases: DataFrame, mentions: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) between one person's alias IDs. `mentions` lists aliases per match.

    - Names within one edit in the same team and gender are linked, unless their normalized forms
      differ and both appear in the same match.
    - The same name and gender is linked across teams. If it appears on both sides of a match,
      the less frequent of those two aliases is treated as a different person.
    - An alias of unknown gender links only to its best candidate, so it cannot transitively merge
      a male and a female player.
    """
    variants = _find_spelling_variants(aliases, mentions)
    same_gender_variants = variants.filter("gender_a = gender_b")
    return (
        same_gender_variants.select("a", "b")
        .union(
            _link_across_teams(aliases, mentions, same_gender_variants).select("a", "b")
        )
        .union(_link_unknown_gender_aliases(aliases, variants).select("a", "b"))
    )


def _find_spelling_variants(aliases: DataFrame, mentions: DataFrame) -> DataFrame:
    """Find same-team alias pairs within one edit, in both directions, excluding known teammates."""
    known_team_aliases = aliases.filter(col("team_id") != UNKNOWN_TEAM).withColumns(
        {
            "alias": struct("alias_id", "gender", "matches"),
            "plain": normalize_name("player_name"),
        }
    )
    pairs = materialize(
        find_pairs_within_one_edit(known_team_aliases, ["team_id"], "alias", "plain")
        .selectExpr(
            "stack(2, name_a, name_b, name_b, name_a) AS (one, other)", "distance"
        )
        .select("one.*", "other.*", "distance")
        .toDF("a", "gender_a", "matches_a", "b", "gender_b", "matches_b", "distance"),
        "near-equal",
    )
    appearances = mentions.join(aliases, ALIAS_KEY).select("alias_id", "match_id")
    teammates = (
        pairs.filter("distance = 1")
        .join(appearances.toDF("a", "match_id"), "a")
        .join(appearances.toDF("b", "match_id"), ["b", "match_id"], "left_semi")
    )
    return pairs.join(teammates.select("a", "b").distinct(), ["a", "b"], "left_anti")


def _link_across_teams(
    aliases: DataFrame, mentions: DataFrame, variants: DataFrame
) -> DataFrame:
    """Link aliases across teams on each team's canonical spelling, keeping opponents separate."""
    person_key = ["plain", "gender"]
    frequency_order = struct("matches", (-col("alias_id")).alias("order"))
    candidates = variants.selectExpr("a", "b AS alias_id", "matches_b AS matches")
    candidates = candidates.union(aliases.select("alias_id", "alias_id", "matches"))
    canonical_map = candidates.groupBy("a").agg(
        max_by("alias_id", frequency_order).alias("alias_id")
    )
    canonical_map = canonical_map.join(aliases, "alias_id").withColumn(
        "plain", normalize_name("player_name")
    )
    canonical_map = materialize(
        canonical_map.filter(col("gender") != UNKNOWN_GENDER), "main-spellings"
    )

    is_reliable = (col("team_id") != UNKNOWN_TEAM) & (
        col("balls") >= MISATTRIBUTION_BALL_THRESHOLD
    )
    appearances = skew_safe_join(
        mentions.filter(is_reliable), aliases, ALIAS_KEY
    ).selectExpr("alias_id AS a", "match_id")
    conflicts = (
        skew_safe_join(appearances, canonical_map, "a")
        .groupBy(*person_key, "match_id")
        .agg(
            min_by("alias_id", frequency_order).alias("alias_id"),
            max_by("alias_id", frequency_order).alias("rival"),
        )
        .filter("alias_id != rival")
    )
    conflicts = materialize(
        conflicts.select("alias_id", "rival").distinct(), "namesakes"
    )
    # Aliases that conflict only with a name's primary person are grouped as a second person.
    # Those that conflict with a more frequent secondary alias are not linked across teams.
    secondary_aliases = conflicts.select(
        col("alias_id").alias("rival"), lit(True).alias("third")
    ).distinct()
    namesake_group = F.max(when(col("third"), col("alias_id")).otherwise(0)).alias(
        "namesake"
    )
    namesakes = (
        conflicts.join(secondary_aliases, "rival", "left")
        .groupBy("alias_id")
        .agg(namesake_group)
    )
    canonical_aliases = (
        canonical_map.drop("a").distinct().join(namesakes, "alias_id", "left")
    )
    return _link_to_most_frequent_alias(
        canonical_aliases.fillna(-1, ["namesake"]), [*person_key, "namesake"]
    )


def _link_unknown_gender_aliases(aliases: DataFrame, variants: DataFrame) -> DataFrame:
    """Link unknown-gender aliases to the closest name in their team, else the same name anywhere."""
    same_team_links = variants.filter(col("gender_b") != UNKNOWN_GENDER)
    same_name_links = _link_to_most_frequent_alias(aliases, ["player_name"])
    candidates = same_team_links.unionByName(same_name_links, allowMissingColumns=True)
    order_by = [asc_nulls_last("distance"), desc("matches_b"), "b"]
    return first_row_per_group(
        candidates.filter(col("gender_a") == UNKNOWN_GENDER), ["a"], order_by
    )


def _link_to_most_frequent_alias(
    aliases: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Link each alias `a` to the most frequent alias `b` in its group, preferring known genders."""
    order_by = [col("gender") == UNKNOWN_GENDER, desc("matches"), "alias_id"]
    top_aliases = first_row_per_group(aliases, group_cols, order_by).select(
        *group_cols, col("alias_id").alias("b")
    )
    return skew_safe_join(aliases, top_aliases, group_cols).selectExpr(
        "alias_id AS a", "gender AS gender_a", "b"
    )
