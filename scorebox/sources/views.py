"""Temporary SQL views that refresh when their source tables change.

A DataFrame reads a fixed set of files, so a view over it would go stale. These views are
recreated whenever this application commits to one of their source tables.
"""

import threading
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

_view_registry: dict[
    tuple[SparkSession, str], tuple[frozenset[str], Callable[[], DataFrame]]
] = {}
_view_registry_lock = threading.Lock()


def define_view(
    spark: SparkSession,
    name: str,
    paths: Iterable[str],
    build_df: Callable[[], DataFrame],
) -> DataFrame:
    """Register and return the view `name`, defined by `build_df()` over the tables at `paths`."""
    with _view_registry_lock:
        _view_registry[spark, name] = (frozenset(paths), build_df)
        build_df().createOrReplaceTempView(name)
        return spark.table(name)


def refresh_dependent_views(spark: SparkSession, path: str) -> None:
    """Refresh all views that depend on the table at `path`."""
    with _view_registry_lock:
        for (session, name), (paths, build_df) in _view_registry.items():
            if path in paths and session.sparkContext is spark.sparkContext:
                build_df().createOrReplaceTempView(name)
