"""Parquet tables with atomic, idempotent writes.

Plain `mode("append")` can leave a match partially written, and `mode("overwrite")` deletes rows
that the same job is still reading. Each write therefore goes to a new directory under `data/`
and becomes visible only once its commit marker exists under `commits/`. Files are never deleted.
A table supports any number of readers, one writer at a time, and one concurrent compaction.
"""

import contextlib
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StringType, StructField, StructType

from scorebox.operators.joins import skew_safe_join, clear_partitioning
from scorebox.sources import views
from scorebox.sources.commits import (
    APPEND,
    DELETE,
    REPLACE,
    UPSERT,
    Commit,
    CommitLog,
    ConcurrentWrite,
    Part,
)
from scorebox.sources.file_streams import create_file_stream_reader
from scorebox.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

# Tiered compaction: this many parts at one level are merged into a single part at the next.
PARTS_PER_MERGE = 10


@dataclass(frozen=True)
class Table:
    """A writable table at `path`. `key` names the columns that `upsert` and `delete` match on.

    The initial rows come from `base`, or otherwise from the plain Parquet table `<path>.parquet`
    if it exists. They are read in place and never modified.

    Every write returns the written rows, read back from storage. `label` is an idempotency key:
    a write that reuses a label is skipped and returns the original write's rows, which lets a
    restarted job skip completed steps. Labelled writes are compacted as they accumulate, so the
    number of directories to read grows logarithmically with the number of writes.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    base: "Table | None" = None

    @cached_property
    def commits(self) -> CommitLog:
        """The commit log, indexed by commit number and by label."""
        return CommitLog(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        base_exists = self.base.exists() if self.base else self._has_plain_table()
        return base_exists or self.version() > 0

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return self.commits.last_number()

    def read(self, version: int | None = None) -> DataFrame:
        """Return a snapshot at `version` (the latest by default), unaffected by later writes."""
        live_parts = self.commits[self.version() if version is None else version].live
        if not live_parts:
            return self._first_rows()
        return self._applied(
            live_parts, None if live_parts[0].mode == REPLACE else self._first_rows()
        )

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append `df` to the table."""
        return self._write(df, APPEND, label)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        return self._write(df, REPLACE, label)

    def upsert(self, df: DataFrame, label: str = "") -> DataFrame:
        """Insert `df`, replacing all existing rows with matching keys. Only `df` is written."""
        return self._write(df, UPSERT, label)

    def delete(self, df: DataFrame, label: str = "") -> DataFrame:
        """Delete all rows whose key appears in `df`."""
        return self._write(df, DELETE, label)

    def compact(
        self, layout_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Rewrite the table into one directory, optionally laying out its files with `layout_fn`.

        Loads committed during compaction are preserved. Raises `ConcurrentWrite` if another job
        overwrites or compacts the table in the meantime.
        """
        snapshot = self.commits[self.version()]
        df = (layout_fn or self._clustered)(self.read(snapshot.number))
        rank = max((part.rank for part in snapshot.live), default=0)
        self._commit(
            snapshot, self._stored(df, rank, REPLACE), instead_of=snapshot.live
        )

    def history(self) -> DataFrame:
        """Return all rows ever written, including superseded ones, with their `commit_no`."""
        return self.added_by(
            [self.commits[number + 1] for number in range(self.version())]
        )

    def added_by(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the rows added by `commits`, with their `commit_no`."""
        parts = (commit.written for commit in commits)
        return self._rows_of([part for part in parts if part and part.mode != DELETE])

    def superseded_by(self, commits: Sequence[Commit]) -> DataFrame | None:
        """Return the earlier rows replaced by upserts in `commits`, or None if it has no upsert."""
        upserts = [
            commit
            for commit in commits
            if commit.written and commit.written.mode == UPSERT
        ]
        if not upserts:
            return None
        previous_df = self.read(min(commit.number for commit in commits) - 1)
        keys_df = self.added_by(upserts).select(*self.key).distinct()
        return skew_safe_join(previous_df, keys_df, self.key, "left_semi")

    def stream_plain_rows(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the plain Parquet table, to which external writers may add files."""
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            self.schema
        )
        # File streams treat a literal path as a directory, but a glob can also match a single file.
        return reader.parquet(f"{self.path}.{{parquet}}")

    def stream_commits(self, commits_per_batch: int) -> DataFrame:
        """Stream the commit markers, one per row in the `value` column."""
        return create_file_stream_reader(self.spark, commits_per_batch).text(
            self.commits.markers
        )

    def _has_plain_table(self) -> bool:
        return FileSystem(self.spark, self.path).exists(f"{self.path}.parquet")

    def _first_rows(self) -> DataFrame:
        if self.base:
            return self.base.read()
        if self._has_plain_table():
            return self.spark.read.schema(self.schema).parquet(f"{self.path}.parquet")
        return create_empty_df(self.spark, self.schema)

    def _rows_of(self, parts: Sequence[Part]) -> DataFrame:
        read_schema = StructType([*self.schema, StructField("commit_no", LongType())])
        if not parts:
            return create_empty_df(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema.add("attempt", StringType()))
        part_paths = [f"{self.path}/{part.folder}" for part in parts]
        return (
            reader.option("basePath", f"{self.path}/data")
            .parquet(*part_paths)
            .drop("attempt")
        )

    def _applied(
        self, parts: Sequence[Part], base_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge `parts` on read, applying their upserts and deletes to earlier rows."""
        df = self._rows_of([part for part in parts if part.mode != DELETE])
        if base_df is not None:
            df = df.unionByName(base_df.withColumn("commit_no", lit(0)))
        if change_parts := [part for part in parts if part.mode in (UPSERT, DELETE)]:
            by_key = self._rows_of(change_parts).groupBy(*self.key)
            latest_df = clear_partitioning(
                by_key.agg(F.max("commit_no").alias("commit_no")), self.key
            )
            keys_match = [
                col(f"stored.{name}") == col(f"newest.{name}") for name in self.key
            ]
            is_older = col("stored.commit_no") < col("newest.commit_no")
            stored_df = df.alias("stored")
            df = stored_df.join(
                latest_df.alias("newest"), [*keys_match, is_older], "left_anti"
            )
        return df.drop("commit_no")

    def _write(self, df: DataFrame, mode: str, label: str) -> DataFrame:
        if mode in (UPSERT, DELETE) and not self.key:
            raise ValueError(f"{self.path} has no key to {mode} by")
        commit = self.commits.labelled(label) if label else None
        if commit is None:
            snapshot = self.commits[self.version()]
            if label:
                self.commits.announce(label, after=snapshot.number)
            mode = APPEND if mode == UPSERT and not self.exists() else mode
            commit = self._commit(
                snapshot, self._stored(df, snapshot.number + 1, mode), label
            )
            if label:
                with contextlib.suppress(ConcurrentWrite):
                    self._merge_recent(commit)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{commit.written.folder}"
        )

    def _merge_recent(self, head: Commit) -> None:
        """Repeatedly merge the newest parts while they share a write mode and compaction level."""
        while len(recent_parts := head.live[-PARTS_PER_MERGE:]) == PARTS_PER_MERGE:
            rank, mode, _, level = recent_parts[-1]
            if mode == DELETE or any(
                (part.mode, part.merges) != (mode, level) for part in recent_parts
            ):
                break
            merged_part = self._stored(
                self._clustered(self._applied(recent_parts)), rank, mode, level + 1
            )
            head = self._commit(head, merged_part, instead_of=recent_parts)
        # This many parts can accumulate only when write modes are mixed.
        if len(head.live) > 10 * PARTS_PER_MERGE:
            self.compact()

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Lay out `df` for well-sized files, sorted by key (if any) to enable data skipping."""
        return df.orderBy(*self.key) if self.key else df.hint("rebalance")

    def _stored(self, df: DataFrame, rank: int, mode: str, level: int = 0) -> Part:
        part = Part(rank, mode, uuid.uuid4().hex, level)
        cast_exprs = (
            f"CAST(`{field.name}` AS {_sql_type(field)})" for field in self.schema
        )
        df.selectExpr(*cast_exprs).write.parquet(f"{self.path}/{part.folder}")
        return part

    def _commit(
        self,
        head: Commit,
        part: Part,
        label: str = "",
        instead_of: Sequence[Part] | None = None,
    ) -> Commit:
        """Commit `part` after `head`. For a compaction, `instead_of` lists the replaced parts."""
        written = part if instead_of is None else None
        while True:
            removed_parts = (
                head.live if written and part.mode == REPLACE else instead_of or ()
            )
            live_parts = sorted(
                [part, *(other for other in head.live if other not in removed_parts)]
            )
            commit = Commit(head.number + 1, label, written, tuple(live_parts))
            if self.commits.add(commit):
                log.debug("Committed %s to %s", part, self.path)
                views.refresh_dependent_views(self.spark, self.path)
                return commit
            # A load and a compaction can run concurrently. Two loads or two compactions conflict.
            head = self.commits[commit.number]
            was_overwritten = head.written is not None and head.written.mode == REPLACE
            if was_overwritten or (head.written is None) == (written is None):
                raise ConcurrentWrite(f"Another job has changed {self.path}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_exprs = (
        f"CAST(NULL AS {_sql_type(field)}) AS `{field.name}`" for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def _sql_type(field: StructField) -> str:
    return field.dataType.simpleString()
