"""Staging rules that differ between the batch and incremental jobs: extras, powerplay, margin."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    concat,
    lit,
    map_keys,
    struct,
    when,
)

from scorebox.functions import variant
from scorebox.functions.scoring import EXTRA_TYPES
from scorebox.schemas import DEFAULT_POWERPLAYS
from scorebox.sources.store import Store

# Default (match type, first over, last over) for files that do not specify a powerplay.
STANDARD_POWERPLAYS = (("ODI", 1, 10), ("T20", 1, 6))


class StagingRules(ABC):
    """Job-specific rules for deriving the extra type, powerplay bounds and winning margin."""

    @abstractmethod
    def extra_type(self, ball: Column) -> Column:
        """Return the single extra type to record for a delivery that may have several."""

    @abstractmethod
    def powerplay(
        self, ball: Column, innings_powerplay: Column
    ) -> tuple[Column, Column]:
        """Return the first and last over of the powerplay. Requires `with_default_powerplay`."""

    @abstractmethod
    def margin(self) -> Column:
        """Format the winning margin in `info` as a string."""


class BatchRules(StagingRules):
    """Pick extras by precedence, read powerplays from the delivery and prefer run margins."""

    def extra_type(self, ball):
        return coalesce(
            *(when(ball["extras"][kind].isNotNull(), kind) for kind in EXTRA_TYPES)
        )

    def powerplay(self, ball, innings_powerplay):
        # Formats without a default powerplay fall back to an empty range (overs 1 to 0).
        return (
            coalesce(ceil(ball["powerplay_start"]), col("start_over"), lit(1)),
            coalesce(ceil(ball["powerplay_end"]), col("end_over"), lit(0)),
        )

    def margin(self):
        return coalesce(
            _format_win_margin("runs"), _format_win_margin("wickets"), lit("No Result")
        )


class IncrementalRules(StagingRules):
    """Pick extras alphabetically, read powerplays from the innings and prefer wicket margins."""

    def extra_type(self, ball):
        return array_min(map_keys(ball["extras"]))

    def powerplay(self, ball, innings_powerplay):
        return (
            coalesce(ceil(innings_powerplay["from"]), col("start_over")),
            coalesce(ceil(innings_powerplay["to"]), col("end_over")),
        )

    def margin(self):
        return coalesce(
            _format_win_margin("wickets"), _format_win_margin("runs"), lit("no result")
        )


BATCH_RULES = BatchRules()
INCREMENTAL_RULES = IncrementalRules()


def standard_powerplays(spark: SparkSession) -> DataFrame:
    """Return `STANDARD_POWERPLAYS` as a DataFrame with the `default_powerplays` columns."""
    rows = array(*(struct(*map(lit, row)) for row in STANDARD_POWERPLAYS))
    return spark.tvf.inline(rows).toDF(*DEFAULT_POWERPLAYS.names)


def ensure_default_powerplays(store: Store) -> DataFrame:
    """Read the `default_powerplays` table, seeding it with the standard values on first use."""
    table = store["default_powerplays"]
    if table.exists():
        return table.read()
    return table.replace(standard_powerplays(store.spark))


def with_default_powerplay(
    raw_df: DataFrame, default_powerplays: DataFrame
) -> DataFrame:
    """Add `start_over` and `end_over` by exact match type, or nulls if there is no default."""
    with_match_type = raw_df.withColumn(
        "match_type", variant.text("info", "$.match_type")
    )
    return with_match_type.join(default_powerplays, "match_type", "left")


def in_powerplay(over_no: Column, first_over: Column, last_over: Column) -> Column:
    """Check whether the over is within the inclusive bounds; false if any argument is null."""
    return coalesce(over_no.between(first_over, last_over), lit(False))


def _format_win_margin(unit: str) -> Column:
    amount = variant.get_integer("info", f"$.outcome.by.{unit}")
    return concat(amount.cast("string"), lit(f" {unit}"))
