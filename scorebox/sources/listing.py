"""Distributed listing and reading of files that Spark's built-in readers skip."""

import fnmatch
import functools
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from scorebox.sources.filesystem import FileSystem
from scorebox.sources.shipping import ship_library

_ENTRY_SCHEMA = pa.schema(
    {
        "filename": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "millis": pa.int64(),
    }
)
# Hadoop checksum files and temporary paths for in-progress writes.
_IGNORED_PATTERNS = (".*.crc", "*._COPYING_", "_temporary")


def is_empty_or_hidden() -> Column:
    """Return a `list_folder` filter for files that are empty or hidden by a leading `_` or `.`."""
    return (col("n_bytes") == 0) | col("filename").rlike(r"(^|/)(\.|_[^/=]*(/|$))")


def can_list(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow, which tasks use for file access, supports the storage of `folder`."""
    try:
        _resolve_filesystem(FileSystem(spark, folder).qualified(folder))
    except (OSError, pa.ArrowException):
        return False
    return True


def list_folder(
    spark: SparkSession,
    folder: str,
    pattern: str,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """List `filename`, `n_bytes` and `arrived_at` for all files under `folder` matching `pattern`.

    Subfolders at the same depth are listed in parallel, and `materialize` persists each level.
    """
    root = FileSystem(spark, folder).qualified(folder)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_filesystem(root)
        for parent in (
            name for batch in batches for name in batch["filename"].to_pylist()
        ):
            selector = pyarrow.fs.FileSelector(
                f"{base_path}/{parent}".rstrip("/"), allow_not_found=True
            )
            entries = [
                (
                    entry.path[len(base_path) + 1 :],
                    not entry.is_file,
                    entry.size,
                    _mtime_millis(entry),
                )
                for entry in fs.get_file_info(selector)
                if not entry.is_file or fnmatch.fnmatchcase(entry.base_name, pattern)
                if not any(
                    fnmatch.fnmatchcase(entry.base_name, ignored)
                    for ignored in _IGNORED_PATTERNS
                )
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(_ENTRY_SCHEMA))
            )

    ship_library(spark)
    schema = "filename string, is_folder boolean, n_bytes long, millis long"
    levels = []
    parents = spark.range(0, 1, 1, 1).select(lit("").alias("filename"))
    while True:
        levels.append(materialize(parents.mapInArrow(list_children, schema)))
        parents = levels[-1].filter("is_folder")
        if parents.isEmpty():
            break
        parents = parents.repartition(spark.sparkContext.defaultParallelism)
    files = functools.reduce(DataFrame.union, levels).filter("NOT is_folder")
    return files.select(
        "filename", "n_bytes", timestamp_millis("millis").alias("arrived_at")
    )


def with_content(listing: DataFrame, folder: str) -> DataFrame:
    """Return `filename`, `arrived_at` and binary `content` for the given `list_folder` rows."""
    root = FileSystem(listing.sparkSession, folder).qualified(folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_filesystem(root)
        for batch in batches:
            for index, name in enumerate(batch["filename"].to_pylist()):
                with fs.open_input_file(f"{base_path}/{name}") as file:
                    yield batch.slice(index, 1).append_column(
                        "content", pa.array([file.read()])
                    )

    files = listing.select("filename", "arrived_at")
    return files.mapInArrow(
        read_files, "filename string, arrived_at timestamp, content binary"
    )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, location = uri.rstrip("/").partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), location
    scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")


def _mtime_millis(entry: pyarrow.fs.FileInfo) -> int | None:
    return entry.mtime_ns // 1_000_000 if entry.is_file else None
