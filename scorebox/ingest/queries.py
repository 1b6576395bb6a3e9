"""Ingestion queries over a folder of tables. All writes go to a scratch store."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.ingest import flatten, inspection, profile, raw, staging
from scorebox.sources.store import Store, read_table


def raw_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all uploads into the raw or quarantine table and return one receipt per upload."""
    uploads = raw.read_landed_uploads(spark, folder)
    return raw.build_load_receipts(raw.load_uploads(Store.scratch(spark), uploads))


def stage_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite `stg_teams` with the teams in the raw documents and return its rows."""
    return Store.scratch(spark)["stg_teams"].replace(
        staging.teams(_read_documents(spark, folder))
    )


def stage_players(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite `stg_players` with the squad members in the raw documents and return its rows."""
    return Store.scratch(spark)["stg_players"].replace(
        staging.players(_read_documents(spark, folder))
    )


def stage_match_info(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite `stg_match_info` using the batch rules and return its rows."""
    matches = staging.matches(_read_documents(spark, folder))
    return Store.scratch(spark)["stg_match_info"].replace(matches)


def stage_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite `stg_match_innings` using the batch rules and return its rows."""
    powerplays = read_table(spark, folder, "default_powerplays")
    deliveries = staging.deliveries(_read_documents(spark, folder), powerplays)
    return Store.scratch(spark)["stg_match_innings"].replace(deliveries)


def all_dismissals(spark: SparkSession, folder: str) -> DataFrame:
    """Return every dismissal in the documents, with its fielders."""
    return flatten.all_dismissals(_read_documents(spark, folder))


def records_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw records and distinct content versions per filename."""
    return inspection.records_per_file(_read_documents(spark, folder))


def raw_info_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the `info` object from each document."""
    return inspection.extract_info_objects(_read_documents(spark, folder))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return uploaded match files that have not been loaded into the warehouse."""
    matches = read_table(spark, folder, "dw_match_info")
    return inspection.pending_files(raw.read_landed_uploads(spark, folder), matches)


def load_rule_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how the batch and incremental jobs would stage each document."""
    powerplays = read_table(spark, folder, "default_powerplays")
    return inspection.rule_differences(_read_documents(spark, folder), powerplays)


def unlisted_players(spark: SparkSession, folder: str) -> DataFrame:
    """Find players who appear in a document's deliveries but not in its squad lists."""
    return inspection.unlisted_players(_read_documents(spark, folder))


def document_path_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return every path in the documents, with its JSON types and counts."""
    return profile.profile_json_paths(_read_documents(spark, folder))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return raw.documents(raw.read_landed_uploads(spark, folder))
