"""Streaming ingestion of incoming files into the raw and staging layers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from scorebox.ingest import raw, staging
from scorebox.ingest.rules import INCREMENTAL_RULES
from scorebox.operators.parallel import ensure_parallelism
from scorebox.schemas import FEED_RECEIPTS, UPLOADS
from scorebox.sources.commits import APPEND, UPSERT, Commit
from scorebox.sources.scratch import temporarily_stored
from scorebox.sources.store import Store
from scorebox.sources.table import Table
from scorebox.streaming.batches import Inbox, Schedule, parse_batch_number

DocumentHandler = Callable[[raw.NewDocuments, str], object]


def ingest_raw(
    store: Store,
    uploads: DataFrame,
    schedule: Schedule,
    then: DocumentHandler | None = None,
) -> StreamingQuery:
    """Ingest each match file in `uploads` into the raw table once, using `load_first_versions`.

    The feed also consumes its backfill inbox and records a receipt for every upload. A batch is
    committed only after the `then` callback has processed its documents.
    """
    spark = store.spark

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        with temporarily_stored(
            spark, raw.parse_uploads(ensure_parallelism(batch_df))
        ) as parsed_df:
            batch_no = lit(parse_batch_number(label)).alias("batch_no")
            get_receipts_table(spark, schedule).append(
                parsed_df.select("*", raw.upload_size(), batch_no), label
            )
            new_documents = raw.load_first_versions(store, parsed_df, label)
        if then:
            then(new_documents, label)

    backfill_df = (
        get_backfill_inbox(spark, schedule)
        .stream()
        .withColumn("offered_again", lit(True))
    )
    stream_df = uploads.withColumn("offered_again", lit(False)).unionByName(backfill_df)
    return schedule.start(stream_df.filter(raw.is_match_file()), ingest_batch)


def get_receipts_table(spark: SparkSession, schedule: Schedule) -> Table:
    """Return the feed's receipts table, with one row per upload in every batch it has started."""
    return Table(spark, f"{schedule.progress}/receipts", FEED_RECEIPTS)


def get_backfill_inbox(spark: SparkSession, schedule: Schedule) -> Inbox:
    """Return the inbox for backfilling uploads that the feed on `schedule` has missed."""
    return Inbox(spark, f"{schedule.progress}/offers", UPLOADS)


def feed_staging(
    store: Store, schedule: Schedule, then: DocumentHandler | None = None
) -> StreamingQuery:
    """Overwrite `stg_raw_data` in each batch with the raw rows added since the previous batch.

    The query tails the table's commit log rather than its files, so it never sees partial writes
    and does not reprocess rows after compaction. A batch is committed only after the `then`
    callback has processed its rows.
    """
    source = store["raw_data"]
    target = store["stg_raw_data"]

    def stage_commits(commits: list[Commit], label: str) -> None:
        load_commits = [
            c for c in commits if c.written and c.written.mode in (APPEND, UPSERT)
        ]
        added_df = source.added_by(load_commits)
        if not added_df.isEmpty():
            new_documents = raw.NewDocuments(
                target.replace(added_df, label), source.superseded_by(load_commits)
            )
            if then:
                then(new_documents, label)

    return schedule.follow_commits(source, stage_commits)


def stage_matches(
    store: Store, uploads: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Overwrite the staged matches from each batch of files, using the incremental rules."""

    def stage_batch(batch_df: DataFrame, label: str) -> None:
        matches = staging.matches(
            raw.documents(ensure_parallelism(batch_df)), INCREMENTAL_RULES
        )
        store["stg_match_info"].replace(matches, label)

    return schedule.start(uploads.filter(raw.is_match_file()), stage_batch)


def stage_deliveries(
    store: Store, uploads: DataFrame, default_powerplays: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Overwrite the staged deliveries from each batch of files, using the incremental rules."""

    def stage_batch(batch_df: DataFrame, label: str) -> None:
        documents = raw.documents(ensure_parallelism(batch_df))
        deliveries = staging.deliveries(
            documents, default_powerplays, INCREMENTAL_RULES
        )
        store["stg_match_innings"].replace(deliveries, label)

    return schedule.start(uploads.filter(raw.is_match_file()), stage_batch)
