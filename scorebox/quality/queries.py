"""Data quality checks over a folder of tables. Any output tables are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.ingest import raw
from scorebox.ingest.staging import StagedBatch
from scorebox.quality import counts, staged, stored, uploads
from scorebox.schemas import STAGING_TABLES, WAREHOUSE_TABLES
from scorebox.sources.store import Store, read_table, read_tables


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of every staging and warehouse table."""
    table_names = STAGING_TABLES + WAREHOUSE_TABLES
    return counts.count_table_rows(
        Store.existing(spark, folder, table_names), table_names
    )


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Print a preview of players, matches and deliveries, and return the first teams by key."""
    store = Store.existing(spark, folder, WAREHOUSE_TABLES)
    for name in ("dw_players", "dw_match_info", "dw_match_innings"):
        counts.preview_table(store, name).show(
            counts.PREVIEW_ROWS[name], truncate=False
        )
    return counts.preview_table(store, "dw_teams")


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile match counts across the raw, staging and warehouse layers."""
    return counts.layer_reconciliation(
        raw.documents(raw.read_landed_uploads(spark, folder)),
        *read_tables(
            spark, folder, "stg_match_info", "dw_match_info", "dw_match_innings"
        ),
    )


def extras_check(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize warehouse deliveries and runs by extra type."""
    return counts.summarize_extras(read_table(spark, folder, "dw_match_innings"))


def dismissals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count warehouse deliveries by dismissal kind."""
    return counts.count_dismissals(read_table(spark, folder, "dw_match_innings"))


def powerplay_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count warehouse deliveries by powerplay flag."""
    return counts.count_powerplay_flags(read_table(spark, folder, "dw_match_innings"))


def unreadable_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Report why uploads are unreadable and whether a readable one has the same filename."""
    return uploads.unreadable_uploads(raw.read_landed_uploads(spark, folder))


def resent_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return resent files whose match details or deliveries changed."""
    return uploads.find_resent_file_changes(raw.read_landed_uploads(spark, folder))


def rejected_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the staged files that a load would reject, and return them with the reasons."""
    rejected = staged.rejected_matches(
        StagedBatch(*read_tables(spark, folder, *STAGING_TABLES)),
        *read_tables(spark, folder, "dw_teams", "dw_match_info"),
    )
    return Store.scratch(spark).publish("quarantined_matches", rejected)


def delivery_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Split staged deliveries into clean and quarantined, and return one row per violation."""
    deliveries = read_table(spark, folder, "stg_match_innings")
    return staged.validate_deliveries(Store.scratch(spark), deliveries)


def warehouse_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count natural key and referential integrity violations in the warehouse."""
    return stored.check_integrity(*read_tables(spark, folder, *WAREHOUSE_TABLES))


def result_margin_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return matches whose recorded margin differs from the one computed from their deliveries."""
    return stored.find_margin_mismatches(
        *read_tables(spark, folder, "dw_match_innings", "dw_match_info")
    )


def duplicate_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return matches that are stored more than once."""
    return stored.duplicate_matches(
        *read_tables(spark, folder, "dw_match_innings", "dw_match_info", "dw_teams")
    )
