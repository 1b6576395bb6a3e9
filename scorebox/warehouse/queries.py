"""Entry points that run warehouse steps against a folder of tables.

The input folder is never modified: writes go to a scratch store initialized from its tables.
"""

from pyspark.sql import DataFrame, SparkSession

from scorebox.schemas import STAGING_TABLES, WAREHOUSE_TABLES
from scorebox.sources.store import Store, read_table, read_tables
from scorebox.warehouse import (
    dimensions,
    exports,
    identity,
    loads,
    namesakes,
    repairs,
    summaries,
)


def load_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Load new staged teams and return the full team table, with pre-existing rows flagged."""
    store = _create_scratch_store(spark, folder)
    before = store["dw_teams"].read()
    loads.load_teams(store, read_table(spark, folder, "stg_teams"))
    flagged_teams = summaries.with_stored_id(
        store["dw_teams"].read(), before, "team_id"
    )
    return flagged_teams.select("team_name", "stored_id", "team_id", "team_type")


def merge_players(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged players and return the full player table with each row's change type."""
    store = _create_scratch_store(spark, folder)
    before = store["dw_players"].read()
    merged = loads.merge_players(store, read_table(spark, folder, "stg_players"))
    return summaries.classify_player_changes(before, merged, store["dw_players"].read())


def load_match_info(spark: SparkSession, folder: str) -> DataFrame:
    """Load new staged matches and return them."""
    new_matches = loads.load_matches(
        _create_scratch_store(spark, folder),
        read_table(spark, folder, "stg_match_info"),
    )
    return new_matches.select("filename", *new_matches.drop("filename").columns)


def load_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the staged deliveries for existing matches that have none yet."""
    staged = read_table(spark, folder, "stg_match_innings")
    return loads.load_deliveries(_create_scratch_store(spark, folder), staged)


def delivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate deliveries and return one row per ball with its prior copy and version counts."""
    return repairs.drop_repeated_deliveries(_create_scratch_store(spark, folder))


def corrected_match_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the deliveries of re-sent matches and return each match's totals before and after."""
    store = _create_scratch_store(spark, folder)
    before = store["dw_match_innings"].read()
    return summaries.summarize_replacements(
        store, before, repairs.replace_corrected_matches(store)
    )


def team_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Merge teams that share a name and return the retired keys with their reference counts."""
    return repairs.merge_repeated_teams(_create_scratch_store(spark, folder))


def player_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of player names within a team that are likely spelling variants."""
    return namesakes.find_name_variants(read_table(spark, folder, "dw_players"))


def player_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Assign one key per person, rekey the deliveries and return the alias-to-person mapping."""
    return identity.resolve_players(_create_scratch_store(spark, folder))


def player_team_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per player-team membership."""
    return dimensions.get_player_teams(
        *read_tables(spark, folder, "dw_players", "dw_teams")
    )


def delivery_mart_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the denormalized delivery mart and return it."""
    store = _create_scratch_store(spark, folder)
    mart = exports.build_delivery_mart(
        *store.read("dw_match_innings", "dw_match_info", "dw_teams")
    )
    return store.publish("delivery_mart", mart)


def export_match_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Export one JSON document per match, then read them back and return them with their totals."""
    store = _create_scratch_store(spark, folder)
    documents = exports.build_match_documents(
        *store.read("dw_match_innings", "dw_match_info", "dw_teams")
    )
    # Every delivery repeats its field names, so uncompressed JSON is 30x the size of the tables.
    exports.write_documents(documents, store.path("export"), compression="gzip")
    return exports.with_document_totals(
        exports.read_documents(spark, store.path("export"))
    )


def _create_scratch_store(spark: SparkSession, folder: str) -> Store:
    return Store.scratch(spark, folder, STAGING_TABLES + WAREHOUSE_TABLES)
