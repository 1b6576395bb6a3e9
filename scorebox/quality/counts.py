"""Post-load sanity checks: row counts, distributions and table previews."""

import functools
import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    zeroifnull,
)

from scorebox.sources.store import Store

log = logging.getLogger(__name__)

PREVIEW_ROWS = {
    "dw_teams": 30,
    "dw_players": 20,
    "dw_match_info": 5,
    "dw_match_innings": 20,
}


def count_rows_by_label(
    dfs: Mapping[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return one row per entry of `dfs`, with its name in `label_col` and row count in `count_col`."""
    counts = (
        df.agg(lit(name).alias(label_col), F.count("*").alias(count_col))
        for name, df in dfs.items()
    )
    return functools.reduce(DataFrame.unionByName, counts)


def count_table_rows(store: Store, table_names: Iterable[str]) -> DataFrame:
    """Count the rows of each table in `table_names`."""
    return count_rows_by_label(
        {name: store[name].read() for name in table_names}, "table_name", "row_count"
    )


def report_row_counts(store: Store, table_names: Iterable[str]) -> dict[str, int]:
    """Log the counts from `count_table_rows` and return them by table name."""
    counts = dict(count_table_rows(store, table_names).collect())
    log.info(
        "Row counts: %s", ", ".join(f"{name} {count}" for name, count in counts.items())
    )
    return counts


def layer_reconciliation(
    documents: DataFrame,
    staged_matches: DataFrame,
    matches: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Count the matches in each layer, and those missing from the warehouse or lacking deliveries."""
    loaded_files = matches.select("filename", lit(True).alias("stored")).distinct()

    def reconcile_layer(layer: str, df: DataFrame) -> DataFrame:
        file_counts = (
            df.groupBy("filename").count().join(loaded_files, "filename", "left")
        )
        return file_counts.agg(
            zeroifnull(F.sum("count")).alias(f"{layer} MATCHES"),
            count_if(isnull("stored")).alias(f"{layer} NOT IN DW"),
        ).unpivot([], None, "metric", "value")

    without_deliveries = matches.join(
        deliveries.select("match_id").distinct(), "match_id", "left_anti"
    )
    dw_counts = count_rows_by_label(
        {
            "DW MATCHES": matches,
            "DW DELIVERIES": deliveries,
            "DW WITHOUT DELIVERIES": without_deliveries,
        },
        "metric",
        "value",
    )
    return (
        reconcile_layer("RAW", documents)
        .unionByName(reconcile_layer("STAGING", staged_matches))
        .unionByName(dw_counts)
    )


def summarize_extras(deliveries: DataFrame) -> DataFrame:
    """Return the delivery count and extra runs per extra type, most runs first."""
    return (
        deliveries.dropna(subset="extra_type")
        .groupBy("extra_type")
        .agg(
            F.count("*").alias("delivery_count"),
            F.sum("runs_extras").alias("extra_runs"),
        )
        .orderBy(desc_nulls_last("extra_runs"), "extra_type")
    )


def count_dismissals(deliveries: DataFrame) -> DataFrame:
    """Count deliveries per dismissal kind, without normalizing spelling, most frequent first."""
    return (
        deliveries.dropna(subset="dismissal_kind")
        .groupBy("dismissal_kind")
        .agg(F.count("*").alias("wicket_count"))
        .orderBy(desc("wicket_count"), "dismissal_kind")
    )


def count_powerplay_flags(deliveries: DataFrame) -> DataFrame:
    """Count deliveries per value of the powerplay flag."""
    return (
        deliveries.groupBy("is_powerplay")
        .agg(F.count("*").alias("delivery_count"))
        .orderBy("is_powerplay")
    )


def preview_table(
    store: Store, table_name: str, num_rows: int | None = None
) -> DataFrame:
    """Return a few rows of a table: the first by `team_id` for `dw_teams`, arbitrary otherwise."""
    df = store[table_name].read()
    ordered = df.orderBy("team_id") if table_name == "dw_teams" else df
    return ordered.limit(
        PREVIEW_ROWS.get(table_name, 20) if num_rows is None else num_rows
    )
