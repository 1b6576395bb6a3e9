"""Load ball-by-ball match files into a warehouse, keep it current, and report on it."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scorebox.analytics import estimates
from scorebox.catalog import QUERIES
from scorebox.ingest import raw
from scorebox.ingest.rules import BATCH_RULES, INCREMENTAL_RULES
from scorebox.plans import batch, incremental, reports, training
from scorebox.quality import stored
from scorebox.schemas import TABLES, WAREHOUSE_TABLES
from scorebox.session import start_session
from scorebox.sources import uploads
from scorebox.sources.store import Store, get_existing_table, read_table, read_tables
from scorebox.streaming import feeds, live, supervision
from scorebox.streaming.batches import Schedule, stream_committed_rows
from scorebox.warehouse import compaction, exports, identity, repairs

REPAIRS = {
    "repeated-deliveries": repairs.drop_repeated_deliveries,
    "corrected-matches": repairs.replace_corrected_matches,
    "repeated-teams": repairs.merge_repeated_teams,
    "player-identities": identity.resolve_players,
}

RULES = {"build": BATCH_RULES, "follow": INCREMENTAL_RULES}

# Maps each streaming job name to its function and source tables.
LIVE_JOBS = {
    "player-totals": (live.keep_player_totals, ["stg_match_innings"]),
    "scoreboard": (live.keep_scoreboard, ["stg_match_innings"]),
    "event-leaders": (live.keep_event_leaders, ["stg_match_innings", "stg_match_info"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("scorebox").setLevel(
        logging.DEBUG if args.verbose else logging.INFO
    )
    # Only ingestion and streaming commands may run before the store exists.
    open_store = Store if "files" in args or "progress" in args else Store.existing
    try:
        return args.run(open_store(start_session(), args.store), args) or 0
    except FileNotFoundError as exc:
        parser.error(str(exc))


def _build(store: Store, args: Namespace) -> None:
    """Load match files through the raw and staging layers into the warehouse."""
    uploads_df = _read_uploads(store, args, args.pattern)
    for name, count in batch.build_warehouse(store, uploads_df).items():
        print(f"{name:20}{count:>15,}")
    if args.reports:
        _report(store, args)


def _follow(store: Store, args: Namespace) -> None:
    """Keep the warehouse current as match files arrive."""
    _run_stream(incremental.keep_warehouse_current, store, args)


def _ingest(store: Store, args: Namespace) -> None:
    """Add arriving match files to the raw table, and take them no further."""
    _run_stream(feeds.ingest_raw, store, args)


def _status(store: Store, args: Namespace) -> None:
    """Show what a `follow` or `ingest` feed has finished, and what still waits for it."""
    if args.files:
        status = supervision.get_folder_status(
            store.spark, args.files, Schedule(args.progress)
        )
    else:
        landing_df = read_table(store.spark, args.landing, "landing_files")
        status = supervision.get_feed_status(landing_df, Schedule(args.progress))
    for name, value in status.first().asDict().items():
        print(f"{name:20}{value}")


def _refresh(store: Store, args: Namespace) -> None:
    """Offer a stopped feed its whole source again, and load the files that it has missed."""
    feed = feeds.ingest_raw if args.raw_only else incremental.keep_warehouse_current
    stream = _read_upload_stream(store, args, uploads.MATCH_FILES)
    source_df = _read_uploads(store, args, uploads.MATCH_FILES)
    file_statuses = supervision.catch_up_feed(
        feed, store, stream, source_df, _build_schedule(args)
    )
    for status, count in sorted(file_statuses.groupBy("status").count().collect()):
        print(f"{status:20}{count:>15,}")


def _follow_raw(store: Store, args: Namespace) -> None:
    """Keep the warehouse current from what `ingest` appends to the raw table."""
    incremental.stream_from_raw_table(store, _build_schedule(args)).awaitTermination()


def _monitor(store: Store, args: Namespace) -> None:
    """Keep hourly figures on the file feed in live_ingest_monitor."""
    stream = _read_upload_stream(store, args, "*")
    _await_termination(
        store, live.keep_ingest_monitor(store, stream, _build_schedule(args)), args
    )


def _live(store: Store, args: Namespace) -> None:
    """Keep a live table current from the rows that reach the staging tables."""
    start_job, table_names = LIVE_JOBS[args.job]
    tables, schedule = [store[name] for name in table_names], _build_schedule(args)
    if not args.state_partitions:
        schedule = schedule.sized_for(*tables)
    streams = (stream_committed_rows(table, schedule) for table in tables)
    _await_termination(store, start_job(store, *streams, schedule), args)


def _load_staged(store: Store, args: Namespace) -> None:
    """Load what the staging tables hold, finishing a load that stopped halfway."""
    batch.load_staged_batch(store)


def _stage_resent(store: Store, args: Namespace) -> None:
    """Stage the latest version of every re-sent file, for `repair corrected-matches`."""
    batch.stage_resent_files(store, RULES[args.rules])


def _report(store: Store, args: Namespace) -> None:
    """Publish the standard reports and checks."""
    print("Published", ", ".join(reports.publish_reports(store)))


def _check(store: Store, args: Namespace) -> int:
    """Test the warehouse's keys and references; the exit status is 1 if any is violated."""
    checks = stored.check_integrity(
        *read_tables(store.spark, store.root, *WAREHOUSE_TABLES)
    )
    violations = dict(checks.collect())
    for name, count in violations.items():
        print(f"{name:25}{count:>15,}")
    return int(any(violations.values()))


def _repair(store: Store, args: Namespace) -> None:
    """Repair the warehouse in place. Player identities are published beside it instead."""
    REPAIRS[args.fault](store)


def _export(store: Store, args: Namespace) -> None:
    """Write the warehouse to a new folder as one wide Parquet table or as JSON documents."""
    tables = read_tables(
        store.spark, store.root, "dw_match_innings", "dw_match_info", "dw_teams"
    )
    if args.shape == "mart":
        exports.build_delivery_mart(*tables).write.parquet(args.output)
    else:
        exports.write_documents(
            exports.build_match_documents(*tables), args.output, args.compression
        )


def _compact(store: Store, args: Namespace) -> None:
    """Merge the small files of tables into large ones. Loads may go on meanwhile."""
    for name in args.tables:
        table = get_existing_table(store.spark, store.root, name)
        files_before, files_after = compaction.compact_table(table, args.rows_per_file)
        print(f"{name}: {files_before:,} files before, {files_after:,} after")


def _train(store: Store, args: Namespace) -> None:
    """Train the forecasts and batting styles, and keep them in the store."""
    training.train_models(store)


def _sketch(store: Store, args: Namespace) -> None:
    """Estimate each season's players from sketches, which later loads then keep current."""
    table = store["season_sketches"]
    if args.rebuild or not table.exists():
        table.replace(
            estimates.season_sketches(*store.read("dw_match_innings", "dw_match_info"))
        )
    _output_result(estimates.estimate_distinct_players(table.read()), args)


def _query(store: Store, args: Namespace) -> None:
    """Run a ready-made query. It never changes the store."""
    _output_result(QUERIES[args.name](store.spark, store.root), args)


def _show(store: Store, args: Namespace) -> None:
    """Show a table or a published report."""
    if args.name in TABLES:
        _output_result(read_table(store.spark, store.root, args.name), args)
    else:
        _output_result(store.report(args.name), args)


def _sql(store: Store, args: Namespace) -> None:
    """Run Spark SQL over the store's tables and the player_statistics view."""
    reports.define_views(store)
    _output_result(store.spark.sql(args.statement), args)


def _run_stream(feed: supervision.Feed, store: Store, args: Namespace) -> None:
    if args.files:
        supervision.watch_folder(
            feed, store, args.files, _build_schedule(args), args.files_per_batch
        )
    else:
        _await_termination(
            store,
            feed(store, _read_upload_stream(store, args, "*"), _build_schedule(args)),
            args,
        )


def _await_termination(store: Store, query: StreamingQuery, args: Namespace) -> None:
    """Block until `query` terminates or an upstream query fails."""
    if args.once:
        query.awaitTermination()
    else:
        store.spark.streams.awaitAnyTermination()


def _read_uploads(store: Store, args: Namespace, pattern: str) -> DataFrame:
    if args.files:
        return uploads.read_folder(store.spark, args.files, pattern)
    return raw.read_landed_uploads(store.spark, args.landing)


def _read_upload_stream(store: Store, args: Namespace, pattern: str) -> DataFrame:
    if args.files:
        return uploads.stream_folder(
            store.spark, args.files, pattern, args.files_per_batch
        )
    landing_table = get_existing_table(store.spark, args.landing, "landing_files")
    return stream_committed_rows(landing_table, _build_schedule(args))


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(
        args.progress, None if args.once else args.interval, args.state_partitions
    )


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scorebox", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_sets: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--store", required=True, help="root folder of the tables"
        )
        subparser.add_argument("--verbose", action="store_true", help="log every write")
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    build = add_command("build", _build, _add_input_options)
    build.add_argument("--pattern", default="*", help="glob for the names in --files")
    build.add_argument(
        "--reports", action="store_true", help="also publish the reports"
    )
    for name, handler in (
        ("follow", _follow),
        ("ingest", _ingest),
        ("monitor", _monitor),
    ):
        add_command(name, handler, _add_stream_options, _add_schedule_options)
    add_command("status", _status, _add_input_options, _add_progress_option)
    refresh = add_command(
        "refresh", _refresh, _add_stream_options, _add_progress_option
    )
    refresh.add_argument(
        "--raw-only", action="store_true", help="the feed is an `ingest`"
    )
    refresh.set_defaults(once=True, state_partitions=None)
    add_command("follow-raw", _follow_raw, _add_schedule_options)
    add_command("live", _live, _add_schedule_options).add_argument(
        "job", choices=LIVE_JOBS
    )
    add_command("load-staged", _load_staged)
    resent = add_command("stage-resent", _stage_resent)
    resent.add_argument(
        "--rules", choices=RULES, default="build", help="read as this job does"
    )
    add_command("report", _report)
    add_command("train", _train)
    sketch = add_command("sketch", _sketch, _add_result_options)
    sketch.add_argument(
        "--rebuild", action="store_true", help="start anew, as after a repair"
    )
    add_command("check", _check)
    add_command("repair", _repair).add_argument("fault", choices=REPAIRS)
    export = add_command("export", _export)
    export.add_argument("shape", choices=["mart", "documents"])
    export.add_argument("--output", required=True, help="new folder to write to")
    export.add_argument(
        "--compression", default="none", help="codec for documents, such as gzip"
    )
    compact = add_command("compact", _compact)
    compact.add_argument("tables", nargs="+", choices=TABLES, metavar="table")
    compact.add_argument("--rows-per-file", type=int, default=compaction.ROWS_PER_FILE)
    query = add_command("query", _query, _add_result_options)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    add_command("show", _show, _add_result_options).add_argument("name")
    add_command("sql", _sql, _add_result_options).add_argument("statement")
    return parser


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--files", help="folder of match files, one JSON document each"
    )
    source_group.add_argument(
        "--landing", help="folder that holds the table landing_files"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    _add_input_options(parser)
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=uploads.MATCH_FILES_PER_BATCH,
        help="work off --files in such steps; default: %(default)s",
    )


def _add_progress_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--progress", required=True, help="folder that remembers what is done"
    )


def _add_schedule_options(parser: argparse.ArgumentParser) -> None:
    _add_progress_option(parser)
    parser.add_argument(
        "--interval", default=Schedule.interval, help="default: %(default)s"
    )
    parser.add_argument("--once", action="store_true", help="catch up, then end")
    parser.add_argument(
        "--state-partitions", type=int, help="for live figures; default: by size"
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print; default: %(default)s"
    )
    parser.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )
