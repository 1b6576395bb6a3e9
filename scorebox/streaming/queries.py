"""Run streaming jobs as one-off backfills over a folder of tables.

Output tables and checkpoints are written to scratch space, and results are read from those tables.
"""

from pyspark.sql import DataFrame, SparkSession

from scorebox.functions import variant
from scorebox.ingest.raw import upload_size
from scorebox.sources.store import Store, get_existing_table, read_table
from scorebox.streaming import feeds, live
from scorebox.streaming.batches import Schedule, stream_committed_rows


def continuous_raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream uploads into the raw table and return a summary of each stored document."""
    store, schedule = _prepare_backfill(spark)
    uploads = _stream_table(spark, folder, "landing_files", schedule)
    feeds.ingest_raw(store, uploads, schedule).awaitTermination()
    venue = variant.text("info", "$.venue").alias("venue")
    return (
        store["raw_data"].read().select("filename", "arrived_at", upload_size(), venue)
    )


def stream_stage_match_info(spark: SparkSession, folder: str) -> DataFrame:
    """Stream uploads into the match staging table and return the rows from all batches."""
    store, schedule = _prepare_backfill(spark)
    uploads = _stream_table(spark, folder, "landing_files", schedule)
    feeds.stage_matches(store, uploads, schedule).awaitTermination()
    return store["stg_match_info"].history().drop("commit_no")


def stream_stage_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream uploads into the delivery staging table and return the rows from all batches."""
    store, schedule = _prepare_backfill(spark)
    uploads = _stream_table(spark, folder, "landing_files", schedule)
    powerplays = read_table(spark, folder, "default_powerplays")
    feeds.stage_deliveries(store, uploads, powerplays, schedule).awaitTermination()
    return store["stg_match_innings"].history().drop("commit_no")


def stream_player_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the staged deliveries and return the totals for each player."""
    store, schedule = _prepare_stateful_backfill(spark, folder, "stg_match_innings")
    deliveries = _stream_table(spark, folder, "stg_match_innings", schedule)
    live.keep_player_totals(store, deliveries, schedule).awaitTermination()
    return store["live_player_totals"].read()


def stream_innings_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the staged deliveries and return the innings scoreboard."""
    store, schedule = _prepare_stateful_backfill(spark, folder, "stg_match_innings")
    deliveries = _stream_table(spark, folder, "stg_match_innings", schedule)
    live.keep_scoreboard(store, deliveries, schedule).awaitTermination()
    return store["live_scoreboard"].read()


def stream_event_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the staged deliveries and matches and return each event's top three run scorers."""
    store, schedule = _prepare_stateful_backfill(
        spark, folder, "stg_match_innings", "stg_match_info"
    )
    deliveries = _stream_table(spark, folder, "stg_match_innings", schedule)
    matches = _stream_table(spark, folder, "stg_match_info", schedule)
    live.keep_event_leaders(store, deliveries, matches, schedule).awaitTermination()
    return store["live_event_leaders"].read()


def stream_ingest_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Stream uploads and return the hourly ingestion metrics."""
    store, schedule = _prepare_backfill(spark)
    uploads = _stream_table(spark, folder, "landing_files", schedule)
    live.keep_ingest_monitor(store, uploads, schedule).awaitTermination()
    return store["live_ingest_monitor"].read()


def _prepare_backfill(spark: SparkSession) -> tuple[Store, Schedule]:
    """Create an empty scratch store and a schedule that stops once the backlog is processed."""
    store = Store.scratch(spark)
    parallelism = spark.sparkContext.defaultParallelism
    return store, Schedule(
        store.path("progress"), interval=None, state_partitions=parallelism
    )


def _prepare_stateful_backfill(
    spark: SparkSession, folder: str, *names: str
) -> tuple[Store, Schedule]:
    """Like `_prepare_backfill`, with state partitions sized for the tables in `names`."""
    store, schedule = _prepare_backfill(spark)
    return store, schedule.sized_for(
        *(get_existing_table(spark, folder, name) for name in names)
    )


def _stream_table(
    spark: SparkSession, folder: str, name: str, schedule: Schedule
) -> DataFrame:
    return stream_committed_rows(get_existing_table(spark, folder, name), schedule)
