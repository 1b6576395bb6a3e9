"""Micro-batch stream processing with exactly-once semantics."""

import contextlib
import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnull, lit, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from scorebox.sources.commits import Commit
from scorebox.sources.file_streams import create_file_stream_reader
from scorebox.sources.filesystem import FileSystem
from scorebox.sources.scratch import temporarily_stored
from scorebox.sources.table import Table, create_empty_df

BatchHandler = Callable[[DataFrame, str], object]

# Maximum number of Parquet files or commits per micro-batch when processing a backlog.
FILES_PER_BATCH = 2_000
_COMMITS_PER_BATCH = 1_000

# Stateful jobs track every delivery they have counted, so keep the state on disk.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each task holds several in-memory copies of its partition's distinct rows for a batch. Limit both
# the state partitions and the pre-shuffle file partitions, where a delivery takes about 4 bytes.
ROWS_PER_STATE_PARTITION = 400_000
_SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "4m"}


@dataclass(frozen=True)
class Schedule:
    """The checkpoint directory and trigger interval of a streaming query.

    With `interval=None` the query processes all available data and then stops. In either mode,
    no batch runs without new data, and a restart resumes from the checkpoint.

    Stateful jobs use `state_partitions` partitions, defaulting to the session's shuffle partition
    count. Every batch checkpoints every partition, and the count is fixed on the first run.
    """

    progress: str
    interval: str | None = "1 minute"
    state_partitions: int | None = None

    def sized_for(self, first_table: Table, *other_tables: Table) -> "Schedule":
        """Return a copy with enough state partitions for the tables' current row count."""
        min_partitions = self.state_partitions or int(
            first_table.spark.conf.get("spark.sql.shuffle.partitions")
        )
        row_count = sum(table.read().count() for table in (first_table, *other_tables))
        required_partitions = math.ceil(row_count / ROWS_PER_STATE_PARTITION)
        return replace(self, state_partitions=max(min_partitions, required_partitions))

    def start(self, stream_df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a query that calls `handler(batch_df, label)` for each micro-batch.

        After a restart, Spark replays the unfinished batch with the same label. Handlers can
        pass the label to their table writes to make them idempotent.
        """
        return self._start(stream_df, handler, "append")

    def start_updates(
        self, aggregated_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Like `start`, but in update mode: pass only the changed rows of `aggregated_df`."""
        spark = aggregated_df.sparkSession

        # State is updated only as the batch is consumed, so materialize it fully and exactly once,
        # even if the handler reads it twice or skips it on a replay.
        def process_batch(batch_df: DataFrame, label: str) -> None:
            with temporarily_stored(spark, batch_df) as materialized_df:
                handler(materialized_df, label)

        settings = _ROCKSDB_STATE_CONF | _SMALL_PARTITION_CONF
        if not self.interval:
            # Each loaded state partition holds write buffers, and a backlog may need many of them.
            settings["spark.sql.streaming.stateStore.unloadOnCommit"] = "true"
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query copies the session configuration when it starts.
        with _temporary_conf(spark, settings):
            return self._start(aggregated_df, process_batch, "update")

    def follow_commits(
        self, table: Table, handler: Callable[[list[Commit], str], object]
    ) -> StreamingQuery:
        """Like `start`, but pass new commits of `table`, so uncommitted writes are never seen."""

        def process_batch(markers_df: DataFrame, label: str) -> None:
            handler([Commit.parse(marker) for (marker,) in markers_df.collect()], label)

        return self.start(table.stream_commits(_COMMITS_PER_BATCH), process_batch)

    def last_finished_batch(self, spark: SparkSession) -> int | None:
        """Return the ID of the last committed batch, or None if there is none."""
        # Spark retains only the last 100 commit files.
        batch_ids = FileSystem(spark, self.progress).names(
            f"{self.progress}/stream/commits/[0-9]*"
        )
        return max(map(int, batch_ids), default=None)

    def _start(
        self, stream_df: DataFrame, handler: BatchHandler, mode: str
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A new checkpoint resets batch IDs but also gets a new query ID, so labels stay unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}_{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.progress}/stream")
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class Inbox:
    """A file-based queue that passes rows from batch jobs to a stream, at least once."""

    spark: SparkSession
    path: str
    schema: StructType

    def put(self, df: DataFrame) -> None:
        """Enqueue the rows of `df`."""
        df.select(self.schema.names).write.parquet(f"{self.path}/{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """Return all rows enqueued so far."""
        if not FileSystem(self.spark, self.path).exists(self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/*")

    def stream(self) -> DataFrame:
        """Stream rows as they are enqueued."""
        reader = create_file_stream_reader(self.spark, FILES_PER_BATCH).schema(
            self.schema
        )
        return reader.parquet(f"{self.path}/*")


def parse_batch_number(label: str) -> int:
    """Extract the batch ID from the `label` passed to a batch handler."""
    return int(label.rpartition("_")[2])


def stream_committed_rows(table: Table, schedule: Schedule) -> DataFrame:
    """Stream the plain Parquet rows and committed writes of `table` for a job on `schedule`.

    Streaming the table's files directly would expose uncommitted writes. Instead, this starts a
    second query that tails the commit log and copies new rows to the job's checkpoint directory.
    """
    table_name = table.path.rpartition("/")[2]
    copy_schedule = replace(schedule, progress=f"{schedule.progress}/{table_name}")
    inbox = Inbox(table.spark, f"{copy_schedule.progress}/rows", table.schema)
    if schedule.interval or table.version():
        copy_query = copy_schedule.follow_commits(
            table, lambda commits, _: inbox.put(table.added_by(commits))
        )
        if not schedule.interval:
            copy_query.awaitTermination()
    return table.stream_plain_rows(FILES_PER_BATCH).unionByName(inbox.stream())


def deduplicate_stream(stream_df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    """Emit the `output_cols` of each distinct row once, in the batch where it first appears.

    Use with `Schedule.start_updates`. All other columns are kept in state only as a 128-bit hash.
    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if it was first and last seen in the same batch.
    State never expires, because duplicates can arrive arbitrarily late.
    """
    hash_inputs = [*stream_df.columns, *map(isnull, stream_df.columns)]
    hash_cols = (
        xxhash64(lit(seed), *hash_inputs).alias(f"_digest{seed}") for seed in range(2)
    )
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*hash_cols, *output_cols)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .select(*output_cols)
    )


@contextlib.contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
