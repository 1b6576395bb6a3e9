"""Entry points that run the end-to-end jobs on a folder of tables, writing to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorebox.analytics import players
from scorebox.functions.scoring import total
from scorebox.ingest import raw
from scorebox.plans import batch, incremental, reports
from scorebox.schemas import STAGING_TABLES, WAREHOUSE_TABLES
from scorebox.sources.store import Store, get_existing_table, read_table
from scorebox.streaming.batches import Schedule, stream_committed_rows
from scorebox.warehouse import summaries


def batch_warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new warehouse from the uploads and return a summary of each match."""
    return summaries.summarize_matches(_build_scratch_warehouse(spark, folder))


def files_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new warehouse, publish all reports and return the run and wicket leaders."""
    published = reports.publish_reports(_build_scratch_warehouse(spark, folder))
    run_leaders = published["event_run_leaders"].select(lit("runs"), "*")
    wicket_leaders = published["event_wicket_leaders"].select(lit("wickets"), "*")
    return run_leaders.union(wicket_leaders).toDF(
        "report", "event_name", "player_name", "total"
    )


def incremental_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the uploads into the existing warehouse and return the totals of every match in it."""
    store = Store.scratch(spark, folder, ("default_powerplays", *WAREHOUSE_TABLES))
    existing_matches = store["dw_match_info"].read()
    schedule = Schedule(store.path("progress"), interval=None)
    uploads = stream_committed_rows(
        get_existing_table(spark, folder, "landing_files"), schedule
    )
    incremental.keep_warehouse_current(store, uploads, schedule).awaitTermination()
    totals = summaries.with_match_totals(
        *store.read("dw_match_info", "dw_match_innings")
    )
    totals_with_ids = summaries.with_stored_id(totals, existing_matches, "match_id")
    return totals_with_ids.select(
        "filename", "stored_id", "match_id", "deliveries", "runs"
    )


def staged_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged batch into the existing warehouse and summarize inserts by file and team."""
    store = Store.scratch(spark, folder, STAGING_TABLES + WAREHOUSE_TABLES)
    return summaries.summarize_inserted_deliveries(
        store, batch.load_staged_batch(store)
    )


def view_follows_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's runs and wickets in the statistics view before and after the staged load."""
    store = Store.scratch(spark, folder, STAGING_TABLES + WAREHOUSE_TABLES)
    players.create_statistics_view(store)

    def read_statistics(suffix: str) -> DataFrame:
        metric_exprs = (
            f"total_runs AS runs_{suffix}",
            f"total_wickets AS wickets_{suffix}",
        )
        return spark.table(players.STATISTICS_VIEW).selectExpr(
            "player_name", *metric_exprs
        )

    before = read_statistics("before")
    batch.load_staged_batch(store)
    combined = before.unionByName(read_statistics("after"), allowMissingColumns=True)
    metric_cols = ("runs_before", "runs_after", "wickets_before", "wickets_after")
    by_player = combined.dropna(subset="player_name").groupBy("player_name")
    return by_player.agg(*(total(name).alias(name) for name in metric_cols))


def _build_scratch_warehouse(spark: SparkSession, folder: str) -> Store:
    store = Store.scratch(spark)
    store["default_powerplays"].replace(read_table(spark, folder, "default_powerplays"))
    batch.build_warehouse(store, raw.read_landed_uploads(spark, folder))
    return store
