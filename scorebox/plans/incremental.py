"""Incremental job that keeps the warehouse up to date as match files arrive.

Results must not depend on micro-batch boundaries. A document may therefore reference only the
teams and players that it lists itself or that are in the *baseline*, the warehouse snapshot from
when the stream first started. Other files may add more, but their arrival order is not guaranteed.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, isnull, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from scorebox.functions import variant
from scorebox.ingest import raw, staging
from scorebox.ingest.rules import INCREMENTAL_RULES, ensure_default_powerplays
from scorebox.ingest.staging import StagedBatch
from scorebox.operators.joins import skew_safe_join, filter_new_rows
from scorebox.operators.parallel import run_concurrently
from scorebox.schemas import WAREHOUSE_TABLES
from scorebox.sources.filesystem import FileSystem
from scorebox.sources.scratch import Workspace, temporarily_stored
from scorebox.sources.store import Store
from scorebox.streaming import feeds
from scorebox.streaming.batches import Schedule
from scorebox.warehouse.loads import Loaded, load_warehouse
from scorebox.warehouse.retraction import retract_documents


def keep_warehouse_current(
    store: Store, uploads: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Load each micro-batch of the `uploads` stream through the raw, staging and warehouse layers.

    Every write is tagged with the batch label, so after an interruption at any step the job
    resumes from the first missing write.
    """
    return feeds.ingest_raw(
        store, uploads, schedule, then=_make_document_loader(store, schedule)
    )


def stream_from_raw_table(store: Store, schedule: Schedule) -> StreamingQuery:
    """Like `keep_warehouse_current`, for documents that another job adds to the raw table."""
    load_documents = _make_document_loader(store, schedule)

    def load_batch(batch: raw.NewDocuments, label: str) -> None:
        with temporarily_stored(
            store.spark, raw.get_first_versions(batch.documents)
        ) as documents:
            load_documents(batch._replace(documents=documents), label)

    return feeds.feed_staging(store, schedule, then=load_batch)


def _make_document_loader(store: Store, schedule: Schedule) -> feeds.DocumentHandler:
    """Return a handler that stages and loads a batch of documents, one per filename."""
    powerplays = ensure_default_powerplays(store)
    initial_versions = _get_initial_versions(store, schedule)
    baseline = Loaded(
        *(store[name].read(initial_versions[name]) for name in WAREHOUSE_TABLES)
    )

    def load_batch(batch: raw.NewDocuments, label: str) -> None:
        documents = batch.documents
        staged = StagedBatch(
            staging.teams(documents),
            staging.players(documents),
            staging.matches(documents, INCREMENTAL_RULES),
            staging.deliveries(documents, powerplays, INCREMENTAL_RULES),
        )
        staged = staging.overwrite_staging(store, staged, label)
        if batch.superseded is not None:
            retract_documents(store, baseline, batch.superseded, f"{label}_retract")
        if store["dw_teams"].version() > initial_versions["dw_teams"]:
            _update_min_team_types(
                store, baseline.teams, staged.teams, f"{label}_types"
            )
        squads = staging.get_known_squads(documents, baseline.teams)
        with Workspace(store.spark) as workspace:
            unknown_teams, unknown_players = run_concurrently(
                store.spark,
                lambda: workspace.store(
                    _find_unknown_teams(documents, staged, baseline.teams)
                ),
                lambda: workspace.store(
                    _find_unknown_award_players(
                        staged.matches, squads, baseline.players
                    )
                ),
            )
            validated = _drop_unknown_references(
                staged, unknown_teams, unknown_players
            )._replace(players=squads)
            load_warehouse(store, validated, drop_repeats=False, label=label)

    return load_batch


def _get_initial_versions(store: Store, schedule: Schedule) -> dict[str, int]:
    fs = FileSystem(store.spark, schedule.progress)
    versions = {name: store[name].version() for name in WAREHOUSE_TABLES}
    fs.publish(schedule.progress, "first_start", json.dumps(versions))
    return json.loads(fs.read_text(f"{schedule.progress}/first_start"))


def _update_min_team_types(
    store: Store, baseline_teams: DataFrame, staged_teams: DataFrame, label: str
) -> None:
    """Upsert teams added by the stream with the minimum type from any batch, not just their first."""
    staged_types = staged_teams.groupBy("team_name").agg(
        F.min("team_type").alias("staged_type")
    )
    min_type = least("team_type", "staged_type")
    updates = store["dw_teams"].read().join(staged_types, "team_name")
    updates = updates.filter(~min_type.eqNullSafe(col("team_type"))).withColumn(
        "team_type", min_type
    )
    updates = filter_new_rows(updates, baseline_teams, ["team_id"])
    if not updates.isEmpty():
        store["dw_teams"].upsert(updates, label)


def _find_unknown_teams(
    documents: DataFrame, staged: StagedBatch, baseline_teams: DataFrame
) -> DataFrame:
    """Find the teams each file references that are in neither its team list nor `baseline_teams`."""
    winners = staged.matches.select(
        "filename", explode(array("toss_winner", "match_winner"))
    )
    batting_teams = staged.deliveries.select("filename", "batting_team")
    listed = documents.select(
        "filename", explode(variant.get_string_array("info", "$.teams"))
    )
    unlisted = (
        winners.union(batting_teams)
        .withColumn("listed", lit(False))
        .union(listed.withColumn("listed", lit(True)))
        .toDF("filename", "team_name", "listed")
        .groupBy("filename", "team_name")
        .agg(bool_or("listed").alias("listed"))
        .filter("NOT listed AND team_name IS NOT NULL")
    )
    return skew_safe_join(unlisted, baseline_teams, "team_name", "left_anti").select(
        "filename", "team_name"
    )


def _find_unknown_award_players(
    matches: DataFrame, squads: DataFrame, baseline_players: DataFrame
) -> DataFrame:
    """Find each file's player of the match if missing from its `squads` and `baseline_players`."""
    awards = matches.select("filename", col("pom").alias("player_name")).dropna()
    unlisted = awards.join(squads, awards.columns, "left_anti")
    return filter_new_rows(unlisted, baseline_players, ["player_name"]).select(
        awards.columns
    )


def _drop_unknown_references(
    staged: StagedBatch, unknown_teams: DataFrame, unknown_players: DataFrame
) -> StagedBatch:
    """Drop rows with an unknown toss winner or batting team; null unknown match winners and awards."""

    def exclude_unknown_teams(df: DataFrame, col_name: str) -> DataFrame:
        return df.join(
            unknown_teams.toDF("filename", col_name),
            ["filename", col_name],
            "left_anti",
        )

    matches = exclude_unknown_teams(staged.matches, "toss_winner")
    for col_name, unknown in (
        ("match_winner", unknown_teams),
        ("pom", unknown_players),
    ):
        unknown_flags = unknown.toDF("filename", col_name).withColumn(
            "strange", lit(True)
        )
        matches = matches.join(unknown_flags, ["filename", col_name], "left")
        matches = matches.withColumn(
            col_name, when(isnull("strange"), col(col_name))
        ).drop("strange")
    return staged._replace(
        matches=matches,
        deliveries=exclude_unknown_teams(staged.deliveries, "batting_team"),
    )
