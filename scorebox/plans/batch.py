"""Batch job that builds the warehouse from a set of match files in one run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from scorebox.ingest import raw, staging
from scorebox.ingest.rules import BATCH_RULES, StagingRules, ensure_default_powerplays
from scorebox.operators.joins import filter_by_keys, filter_new_rows
from scorebox.operators.ranking import first_row_per_group
from scorebox.quality.counts import report_row_counts
from scorebox.schemas import RAW_TABLES, STAGING_TABLES, WAREHOUSE_TABLES
from scorebox.sources.store import Store
from scorebox.warehouse.loads import (
    Loaded,
    load_warehouse,
    find_matches_without_deliveries,
)


def build_warehouse(store: Store, uploads: DataFrame) -> dict[str, int]:
    """Load `uploads` through the raw, staging and warehouse layers and return all row counts.

    Teams and players come from every document, matches only from the first version of each file.
    A rerun flattens only the matches that lack deliveries. If there are no new files, it only
    completes the steps that an earlier run left unfinished.
    """
    powerplays = ensure_default_powerplays(store)
    raw.load_uploads(store, uploads)
    documents = store["raw_data"].read()
    label = f"build_{store['raw_data'].version()}"
    if store["dw_match_innings"].commits.labelled(label) is None:
        first_versions = raw.get_stored_first_versions(
            _filter_not_fully_loaded(store, documents)
        )
        staged = staging.StagedBatch(
            staging.teams(documents),
            staging.players(documents),
            staging.matches(first_versions, BATCH_RULES),
            staging.deliveries(first_versions, powerplays, BATCH_RULES),
        )
        staged = staging.overwrite_staging(store, staged, label)
        load_warehouse(store, staged, drop_repeats=False, label=label)
    return report_row_counts(store, RAW_TABLES + STAGING_TABLES + WAREHOUSE_TABLES)


def load_staged_batch(store: Store) -> Loaded:
    """Load the staging tables into the warehouse, resuming any partial load of the same batch."""
    loaded = load_warehouse(store, staging.StagedBatch(*store.read(*STAGING_TABLES)))
    report_row_counts(store, WAREHOUSE_TABLES)
    return loaded


def stage_resent_files(
    store: Store, rules: StagingRules = BATCH_RULES
) -> staging.StagedBatch:
    """Stage the latest version of every resent file so that a repair can apply it."""
    existing, resent = store.read("raw_data", "resent_files")
    versions = existing.unionByName(resent)
    versions = versions.join(
        raw.find_duplicate_filenames(versions), "filename", "left_semi"
    )
    latest = first_row_per_group(
        versions, ["filename"], [desc("arrived_at"), "content"]
    )
    latest = store["stg_raw_data"].replace(latest)
    staged = staging.StagedBatch(
        staging.teams(latest),
        staging.players(latest),
        staging.matches(latest, rules),
        staging.deliveries(latest, ensure_default_powerplays(store), rules),
    )
    return staging.overwrite_staging(store, staged)


def _filter_not_fully_loaded(store: Store, documents: DataFrame) -> DataFrame:
    """Return the `documents` whose match is not in the warehouse yet or has no deliveries."""
    if not store["dw_match_info"].exists():
        return documents
    matches, deliveries = store.read("dw_match_info", "dw_match_innings")
    new_files = filter_new_rows(documents.select("filename"), matches, ["filename"])
    incomplete_files = find_matches_without_deliveries(matches, deliveries).select(
        "filename"
    )
    return filter_by_keys(
        documents, new_files.union(incomplete_files).distinct(), ["filename"]
    )
