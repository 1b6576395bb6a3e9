"""Monitor a file feed's progress and backfill the files it has missed."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from scorebox.functions.scoring import total
from scorebox.ingest.raw import UPLOAD_KEY, is_match_file, upload_size
from scorebox.operators.joins import skew_safe_join
from scorebox.sources import listing, uploads
from scorebox.sources.scratch import Workspace, materialize
from scorebox.sources.store import Store
from scorebox.streaming import feeds
from scorebox.streaming.batches import Schedule

# `feeds.ingest_raw`, or a job that builds on it.
Feed = Callable[[Store, DataFrame, Schedule], StreamingQuery]

_RESCAN_INTERVAL_SECONDS = 600


def get_feed_status(source_df: DataFrame, schedule: Schedule) -> DataFrame:
    """Return a one-row summary of the feed's progress and its backlog in `source_df`.

    Uploads in a started but uncommitted batch count as backlog. The feed is not modified.
    """
    upload_sizes = source_df.select(*UPLOAD_KEY, upload_size())
    return _build_status(
        source_df.sparkSession,
        schedule,
        lambda processed_df: upload_sizes.exceptAll(
            processed_df.select(upload_sizes.columns)
        ),
    )


def get_folder_status(
    spark: SparkSession, folder: str, schedule: Schedule
) -> DataFrame:
    """Like `get_feed_status` for a folder, using only its listing if the storage supports it."""
    if not listing.can_list(spark, folder):
        return get_feed_status(
            uploads.read_folder(spark, folder, uploads.MATCH_FILES), schedule
        )
    listing_df = listing.list_folder(
        spark, folder, uploads.MATCH_FILES, lambda df: materialize(df, "listing")
    )
    return _build_status(
        spark,
        schedule,
        lambda processed_df: listing_df.join(processed_df, UPLOAD_KEY, "left_anti"),
    )


def catch_up_feed(
    feed: Feed,
    store: Store,
    stream_df: DataFrame,
    source_df: DataFrame,
    schedule: Schedule,
) -> DataFrame:
    """Process a stopped feed's backlog in `stream_df`, then backfill missed rows of `source_df`.

    Files that are already loaded are left unchanged, even if the feed missed an earlier version.
    Returns one row per filename with its `status` (`kept`, `recovered` or `unreadable`), the
    arrival time and size of the loaded version, and the number of deliveries staged by this run.
    """
    raw_table = store["raw_data"]
    staging_table = store["stg_match_innings"]
    existing_files = (
        raw_table.read().select("filename", lit("kept").alias("status")).distinct()
    )
    start_version = staging_table.version()
    backfill_schedule = replace(schedule, interval=None)
    feed(store, stream_df, backfill_schedule).awaitTermination()
    upload_keys = source_df.filter(is_match_file()).select(UPLOAD_KEY)
    missed_df = materialize(
        _find_missed_uploads(upload_keys, schedule), "missed-uploads"
    )
    if not missed_df.isEmpty():
        feeds.get_backfill_inbox(store.spark, schedule).put(
            source_df.join(missed_df, UPLOAD_KEY, "left_semi")
        )
        feed(store, stream_df, backfill_schedule).awaitTermination()

    commits = [
        staging_table.commits[number + 1]
        for number in range(start_version, staging_table.version())
    ]
    file_versions = raw_table.read().groupBy("filename")
    file_versions = file_versions.agg(
        F.min(struct("arrived_at", upload_size())).alias("first")
    )
    recovery_status = when(isnull("first"), "unreadable").otherwise("recovered")
    return (
        upload_keys.select("filename")
        .distinct()
        .join(file_versions, "filename", "left")
        .join(existing_files, "filename", "left")
        .join(
            staging_table.added_by(commits).groupBy("filename").count(),
            "filename",
            "left",
        )
        .select(
            "filename",
            coalesce("status", recovery_status).alias("status"),
            "first.*",
            zeroifnull("count").alias("staged_deliveries"),
        )
    )


def watch_folder(
    feed: Feed,
    store: Store,
    folder: str,
    schedule: Schedule,
    files_per_batch: int = uploads.MATCH_FILES_PER_BATCH,
) -> None:
    """Run `feed` over the match files in `folder` until the query terminates.

    File streams skip files that are empty, hidden, or modified after being read, such as a
    repaired malformed file. The folder is rescanned for these at startup and then periodically.
    """
    spark = store.spark
    _rescan_folder(spark, folder, schedule)
    stream_df = uploads.stream_folder(
        spark, folder, uploads.MATCH_FILES, files_per_batch
    )
    query = feed(store, stream_df, schedule)
    try:
        while not query.awaitTermination(_RESCAN_INTERVAL_SECONDS):
            _rescan_folder(spark, folder, schedule)
    finally:
        query.stop()


def _rescan_folder(spark: SparkSession, folder: str, schedule: Schedule) -> None:
    if not listing.can_list(spark, folder):
        return
    with Workspace(spark) as workspace:
        listing_df = listing.list_folder(
            spark, folder, uploads.MATCH_FILES, workspace.store
        )
        seen_files = (
            feeds.get_receipts_table(spark, schedule)
            .read()
            .select("filename", lit(True).alias("read"))
        )
        pending_df = _find_missed_uploads(listing_df, schedule).join(
            seen_files.distinct(), "filename", "left"
        )
        missed_df = workspace.store(
            pending_df.filter(col("read") | listing.is_empty_or_hidden())
        )
        if not missed_df.isEmpty():
            feeds.get_backfill_inbox(spark, schedule).put(
                uploads.read_listed(missed_df, folder)
            )


def _find_missed_uploads(source_df: DataFrame, schedule: Schedule) -> DataFrame:
    spark = source_df.sparkSession
    receipts_df = feeds.get_receipts_table(spark, schedule).read()
    backfill_df = feeds.get_backfill_inbox(spark, schedule).read()
    known_keys = (
        receipts_df.select(UPLOAD_KEY).union(backfill_df.select(UPLOAD_KEY)).distinct()
    )
    return skew_safe_join(source_df, known_keys, UPLOAD_KEY, "left_anti")


def _build_status(
    spark: SparkSession,
    schedule: Schedule,
    get_backlog: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    last_batch = lit(schedule.last_finished_batch(spark)).cast("long")
    processed_df = (
        feeds.get_receipts_table(spark, schedule)
        .read()
        .filter(col("batch_no") <= last_batch)
    )
    backlog_df = get_backlog(processed_df).filter(is_match_file())
    is_processed = isnotnull("batch_no")
    return processed_df.unionByName(backlog_df, allowMissingColumns=True).agg(
        last_batch.alias("last_batch"),
        count_if(is_processed).alias("finished_uploads"),
        count_distinct(when(col("readable"), col("filename"))).alias("loaded_files"),
        F.max(when(is_processed, col("arrived_at"))).alias("last_arrived_at"),
        count_if(~is_processed).alias("backlog_uploads"),
        total(when(~is_processed, col("n_bytes"))).alias("backlog_bytes"),
        F.min(when(~is_processed, col("arrived_at"))).alias("backlog_since"),
    )
