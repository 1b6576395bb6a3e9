"""Scratch space under `spark.checkpoint.dir` that survives executor loss.

Each application creates its own subfolder, which is deleted when the application exits.
"""

import contextlib
import functools
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession

from scorebox.sources.filesystem import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_app_folders: dict[tuple[str, str], str] = {}
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on storage shared by all executors."""
    return f"{_get_app_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to scratch space for the lifetime of the application, and read them back.

    This truncates the lineage, freezes non-deterministic values, and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    return _written(spark, rows, new_scratch_path(spark, purpose))


class Workspace(contextlib.AbstractContextManager):
    """Context manager for a job's temporary tables, which are deleted on exit.

    Tables are read back through `spark`, since a stream's own session may have adaptive query
    execution disabled.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._removals: dict[DataFrame, contextlib.ExitStack] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Like `materialize`, but keep the table only until it is discarded or the block exits."""
        root = _get_app_folder(self._spark)
        with contextlib.ExitStack() as cleanup:
            folder = cleanup.enter_context(
                FileSystem(self._spark, root).temporary_folder(root)
            )
            table = _written(self._spark, rows, f"{folder}/rows")
            self._removals[table] = cleanup.pop_all()
        return table

    def measure(self, rows: DataFrame, *aggregates: Column) -> tuple[DataFrame, list]:
        """Store `rows` and return the table along with the values of `aggregates` over it."""
        # An Observation would avoid this extra job, but it leaves the session unserializable,
        # which breaks fitted spark.ml models that reference the session.
        table = self.store(rows)
        return table, list(table.agg(*aggregates).first())

    def replace(self, old_table: DataFrame, rows: DataFrame) -> DataFrame:
        """Store `rows` for the next iteration and discard `old_table` from the previous one."""
        new_table = self.store(rows)
        self.discard(old_table)
        return new_table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store`."""
        for table in tables:
            self._removals.pop(table).close()

    def __exit__(self, *_) -> None:
        self.discard(*self._removals)


@contextlib.contextmanager
def temporarily_stored(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` in a single-table `Workspace` for the duration of the context."""
    with Workspace(spark) as workspace:
        yield workspace.store(rows)


def _written(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextlib.contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write, unless the session already configures it.

    Otherwise the files remain until a later garbage collection and accumulate across job steps.
    """
    with _active_writes_lock:
        owns_conf = (
            spark in _active_writes
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if owns_conf:
            _active_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            if owns_conf and _active_writes[spark] > 1:
                _active_writes[spark] -= 1
            elif owns_conf:
                del _active_writes[spark]
                spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _get_app_folder(spark: SparkSession) -> str:
    shared_dir = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _app_folders:
        _app_folders[key] = FileSystem(spark, shared_dir).application_folder(shared_dir)
    return _app_folders[key]


def _get_shared_folder(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return f"file://{_get_local_temp_folder().name}"


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the cached temporary folder for local mode. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="scorebox-", ignore_cleanup_errors=True)
