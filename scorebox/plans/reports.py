"""The standard set of reports and checks, published after a load."""

import functools

from pyspark.sql import DataFrame

from scorebox.analytics import leaders, players
from scorebox.operators.parallel import run_concurrently
from scorebox.quality import counts
from scorebox.schemas import TABLES
from scorebox.sources.scratch import temporarily_stored
from scorebox.sources.store import Store


def define_views(store: Store) -> None:
    """Register the store's tables and `player_statistics` as SQL views that reflect later loads."""
    for name in TABLES:
        if store[name].exists():
            store.define_view(name, lambda df: df, [name])
    players.create_statistics_view(store)


def publish_reports(store: Store) -> dict[str, DataFrame]:
    """Create the player statistics view, write the standard reports and return them by name."""
    documents, staged_matches, matches, deliveries = store.read(
        "raw_data", "stg_match_info", "dw_match_info", "dw_match_innings"
    )
    players.create_statistics_view(store)
    reports = {
        "top_player_statistics": players.top_player_statistics(deliveries, matches),
        "layer_reconciliation": counts.layer_reconciliation(
            documents, staged_matches, matches, deliveries
        ),
        "extras_check": counts.summarize_extras(deliveries),
        "dismissals_check": counts.count_dismissals(deliveries),
        "powerplay_check": counts.count_powerplay_flags(deliveries),
    }

    def publish_leaderboards() -> dict[str, DataFrame]:
        with temporarily_stored(
            store.spark, leaders.player_innings_stats(deliveries)
        ) as innings_stats:
            return _publish_all(
                store, leaders.build_leaderboards(innings_stats, matches)
            )

    leaderboards, other_reports = run_concurrently(
        store.spark, publish_leaderboards, lambda: _publish_all(store, reports)
    )
    return leaderboards | other_reports


def _publish_all(store: Store, reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    writes = (
        functools.partial(store.publish, name, df) for name, df in reports.items()
    )
    return dict(zip(reports, run_concurrently(store.spark, *writes)))
