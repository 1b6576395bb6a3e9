"""Scoring rules, defined once to keep reports consistent.

Delivery rules use the columns common to staging and warehouse deliveries; match rules use the
columns of the match tables.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, upper, when

# Extra types, in order of precedence for labeling a delivery that has several.
EXTRA_TYPES = ("wides", "noballs", "byes", "legbyes", "penalty")

# Dismissals that are not credited to the bowler.
UNCREDITED_DISMISSALS = (
    "run out",
    "retired hurt",
    "retired out",
    "obstructing the field",
    "timed out",
)

# Gender labels that identify women's matches.
WOMENS_GENDER_LABELS = ("female", "women")

# Formats that count towards international centuries.
INTERNATIONAL_FORMATS = ("TEST", "ODI", "T20")

BALLS_PER_OVER = 6
WICKETS_PER_INNINGS = 10
CENTURY = 100
T20_OVERS = 20
T20_DEATH_OVERS = (17, 20)


def total(column: Column | str) -> Column:
    """Sum `column`, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def ratio(numerator: str, denominator: str, per: int = 1) -> Column:
    """Return `per * numerator / denominator`, or 0 if the denominator is 0."""
    return when(col(denominator) == 0, 0.0).otherwise(
        col(numerator) * per / col(denominator)
    )


def strike_rate(runs: str, balls: str) -> Column:
    """Return runs per 100 balls."""
    return ratio(runs, balls, per=100)


def run_rate(runs: str, legal_balls: str) -> Column:
    """Return runs per over."""
    return ratio(runs, legal_balls, per=BALLS_PER_OVER)


def is_ball_faced() -> Column:
    """Check whether the delivery counts as a ball faced. Only wides are excluded."""
    return ~col("extra_type").eqNullSafe("wides")


def is_legal_ball() -> Column:
    """Check whether the delivery counts towards the over. Wides and no-balls do not."""
    return col("extra_type").isNull() | ~col("extra_type").isin("wides", "noballs")


def batter_scored(runs: int) -> Column:
    """Check whether the batter scored exactly `runs` off the bat."""
    return col("runs_batter").eqNullSafe(runs)


def is_wicket() -> Column:
    """Check whether the delivery has a dismissal of any kind."""
    return col("dismissal_kind").isNotNull()


def is_bowler_wicket() -> Column:
    """Check whether the delivery has a dismissal credited to the bowler."""
    return is_wicket() & ~lower("dismissal_kind").isin(*UNCREDITED_DISMISSALS)


def is_striker_out() -> Column:
    """Check whether the striker was dismissed. A run-out of the non-striker does not count."""
    return coalesce(col("out_player") == col("batter"), lit(False))


def runs_conceded() -> Column:
    """Return the runs charged to the bowler: total runs minus byes and leg byes."""
    bye_runs = when(col("extra_type").isin("byes", "legbyes"), col("runs_extras"))
    return col("runs_total").cast("long") - coalesce(bye_runs, lit(0))


def match_format() -> Column:
    """Normalize the match type to uppercase so that `Odi` and `ODI` are the same format."""
    return upper("match_type").alias("format")


def is_format(*formats: str) -> Column:
    """Check whether the match type is one of `formats` (case-insensitive)."""
    return upper("match_type").isin(*(name.upper() for name in formats))


def is_womens() -> Column:
    """Check whether the match is a women's match."""
    return lower("gender").isin(*WOMENS_GENDER_LABELS)


def is_womens_odi() -> Column:
    """Check whether the match is a women's one-day international."""
    return is_format("ODI") & is_womens()


def is_international() -> Column:
    """Check whether the match is between national teams. `event_type` holds the team type."""
    return lower("event_type") == "international"


def opponent_of(
    team_id: str, team1_column: str = "team1_id", team2_column: str = "team2_id"
) -> Column:
    """Return `team1_column` or `team2_column`, whichever belongs to the opponent of `team_id`.

    Returns null if `team_id` matches neither team.
    """
    return when(col(team_id) == col("team1_id"), col(team2_column)).when(
        col(team_id) == col("team2_id"), col(team1_column)
    )
