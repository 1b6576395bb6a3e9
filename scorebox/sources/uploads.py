"""Read a folder of match files as uploads: one row of filename, content and arrival time per file.

The `landing_files` table has the same schema, so every job accepts either source. Filenames are
paths relative to the folder, which prevents collisions between subfolders.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, substr

from scorebox.sources import listing
from scorebox.sources.file_streams import create_file_stream_reader
from scorebox.sources.filesystem import FileSystem
from scorebox.sources.scratch import materialize

log = logging.getLogger(__name__)

MATCH_FILE_SUFFIX = ".json"
MATCH_FILES = f"*{MATCH_FILE_SUFFIX}"
# About three gigabytes of match files.
MATCH_FILES_PER_BATCH = 100_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read all files under `folder` matching the glob `pattern`, even empty or hidden ones."""
    regular_files_df = _load_files(spark.read, folder, pattern)
    if not listing.can_list(spark, folder):
        log.warning(
            "Empty and hidden files in %s cannot be seen on this kind of storage",
            folder,
        )
        return regular_files_df
    listing_df = listing.list_folder(
        spark, folder, pattern, lambda df: materialize(df, "listing")
    )
    return regular_files_df.unionByName(
        read_listed(listing_df.filter(listing.is_empty_or_hidden()), folder)
    )


def read_listed(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the files in `listing_df`, which holds rows from `listing.list_folder`."""
    return _as_uploads(listing.with_content(listing_df, folder))


def stream_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = MATCH_FILES,
    files_per_batch: int = MATCH_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the matching files under `folder`, oldest first.

    Each path is read only once, and empty or hidden files are skipped.
    `supervision.watch_folder` backfills the files missed this way.
    """
    return _load_files(
        create_file_stream_reader(spark, files_per_batch), folder, pattern
    )


def _load_files(reader, folder: str, pattern: str) -> DataFrame:
    files_df = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    prefix = (
        FileSystem(files_df.sparkSession, folder).qualified(folder).rstrip("/") + "/"
    )
    filename = substr("path", lit(len(prefix) + 1))
    return _as_uploads(
        files_df.withColumns(
            {"filename": filename, "arrived_at": col("modificationTime")}
        )
    )


def _as_uploads(files_df: DataFrame) -> DataFrame:
    content = make_valid_utf8(col("content").cast("string"))
    return files_df.select("filename", content.alias("content"), "arrived_at")
