"""Raw layer: store uploads that are valid JSON objects as is and quarantine the rest."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    explode,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType

from scorebox.functions.json_text import (
    allow_duplicate_keys,
    parse_typed_field,
    parse_strict_object,
)
from scorebox.operators.joins import (
    semi_join_with_pushdown,
    skew_safe_join,
    filter_by_keys,
    filter_new_rows,
)
from scorebox.operators.parallel import run_concurrently, ensure_parallelism
from scorebox.operators.ranking import first_row_per_group
from scorebox.schemas import TEXT, schema
from scorebox.sources.scratch import materialize
from scorebox.sources.store import Store
from scorebox.sources.uploads import MATCH_FILE_SUFFIX

log = logging.getLogger(__name__)

# An upload is identified by its filename and arrival time.
UPLOAD_KEY = ["filename", "arrived_at"]
# The earliest version of a file takes precedence; ties are broken by content, ascending.
_VERSION_ORDER = ["arrived_at", "content"]


class RawLoadResult(NamedTuple):
    """Rows written to the raw and quarantine tables by a single load."""

    loaded: DataFrame
    rejected: DataFrame


class NewDocuments(NamedTuple):
    """The `documents` a feed wrote to the raw table and any stored rows they `superseded`."""

    documents: DataFrame
    superseded: DataFrame | None


def read_landed_uploads(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the store's `landing_files` table, falling back to its already ingested uploads."""
    store = Store.existing(spark, store_path, ["landing_files", "raw_data"])
    if store["landing_files"].exists():
        return ensure_parallelism(store["landing_files"].read())
    loaded, resent, rejected = store.read(
        "raw_data", "resent_files", "quarantined_files"
    )
    return ensure_parallelism(
        loaded.unionByName(resent).drop("info").unionByName(rejected)
    )


def is_match_file() -> Column:
    """Check whether the filename has the match file suffix (case-sensitive)."""
    return col("filename").endswith(MATCH_FILE_SUFFIX)


def upload_size() -> Column:
    """Return the upload size in bytes."""
    return octet_length("content").cast("long").alias("n_bytes")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Add a `readable` flag (content is a single JSON object) and the parsed `info` field."""
    allow_duplicate_keys(uploads.sparkSession)
    # Wrap the parse in a generator so it runs once per row. With a plain column, Spark would
    # inline the parse expression into every filter that references it.
    parsed = explode(array(parse_strict_object("content", "info: variant")))
    return uploads.withColumn("parsed", parsed).select(
        *uploads.columns, isnotnull("parsed").alias("readable"), "parsed.info"
    )


def documents(uploads: DataFrame) -> DataFrame:
    """Return the valid uploads in the raw table's schema."""
    return parse_uploads(uploads).filter("readable").drop("readable")


def filter_malformed_uploads(uploads: DataFrame) -> DataFrame:
    """Return uploads whose content is null, empty, truncated or otherwise not a JSON object."""
    return parse_uploads(uploads).filter("NOT readable").drop("readable", "info")


def get_first_versions(raw_df: DataFrame) -> DataFrame:
    """Return the first version of each file. Shuffles every row, so best suited to batches."""
    return first_row_per_group(raw_df, ["filename"], _VERSION_ORDER)


def find_duplicate_filenames(raw_df: DataFrame) -> DataFrame:
    """Return the filenames that occur more than once in `raw_df`."""
    duplicates = raw_df.groupBy("filename").count().filter("count > 1")
    return materialize(duplicates.select("filename"), "resent-names")


def get_stored_first_versions(raw_df: DataFrame) -> DataFrame:
    """Apply `get_first_versions` to a full table, shuffling content only for duplicate filenames."""
    duplicate_names = find_duplicate_filenames(raw_df)
    deduplicated = get_first_versions(
        raw_df.join(duplicate_names, "filename", "left_semi")
    )
    return raw_df.join(duplicate_names, "filename", "left_anti").unionByName(
        deduplicated
    )


def load_uploads(store: Store, uploads: DataFrame) -> RawLoadResult:
    """Append valid uploads to the raw table and malformed ones to the quarantine table.

    Previously loaded uploads, matched on filename and arrival time, are not parsed or stored
    again. New uploads are parsed a second time only if they were not written to the raw table.
    """
    raw_table = store["raw_data"]
    quarantine = store["quarantined_files"]
    if not raw_table.exists():
        loaded = raw_table.append(documents(uploads))
    else:
        stored_keys = (
            raw_table.read()
            .select(UPLOAD_KEY)
            .union(quarantine.read().select(UPLOAD_KEY))
        )
        new_keys = materialize(
            filter_new_rows(uploads.select(UPLOAD_KEY), stored_keys, UPLOAD_KEY),
            "new-uploads",
        )
        loaded = raw_table.read().limit(0)
        if not new_keys.isEmpty():
            loaded = raw_table.append(
                documents(uploads.join(new_keys, UPLOAD_KEY, "left_semi"))
            )
    unloaded_keys = uploads.select(UPLOAD_KEY).exceptAll(
        raw_table.read().select(UPLOAD_KEY)
    )
    reject_candidates = filter_by_keys(
        uploads,
        filter_new_rows(unloaded_keys, quarantine.read(), UPLOAD_KEY),
        UPLOAD_KEY,
    )
    rejected = quarantine.append(filter_malformed_uploads(reject_candidates))
    counts = run_concurrently(store.spark, loaded.count, rejected.count)
    log.info("Loaded %d files and rejected %d", *counts)
    return RawLoadResult(loaded, rejected)


def load_first_versions(store: Store, parsed_df: DataFrame, label: str) -> NewDocuments:
    """Write the first valid version of each file in a stored feed batch to the raw table.

    `parsed_df` is the output of `parse_uploads`. A version that sorts before the stored one
    replaces it unless flagged `offered_again`, so the table does not depend on batch boundaries.
    Later versions go to `resent_files`. Malformed uploads are quarantined and do not block valid
    uploads with the same filename.
    """
    raw_table = store["raw_data"]
    valid_df = parsed_df.filter("readable")

    def write_first_versions() -> DataFrame:
        first_versions = get_first_versions(valid_df)
        if not raw_table.exists():
            return raw_table.append(first_versions, label)
        existing = get_first_versions(
            semi_join_with_pushdown(raw_table.read(), valid_df, "filename")
        )
        existing = existing.select("filename", struct(_VERSION_ORDER).alias("held"))
        candidates = first_versions.join(existing, "filename", "left")
        supersedes = ~col("offered_again") & (struct(_VERSION_ORDER) < col("held"))
        write = (
            raw_table.append
            if candidates.filter(supersedes).isEmpty()
            else raw_table.upsert
        )
        return write(candidates.filter(isnull("held") | supersedes), label)

    loaded, _ = run_concurrently(
        store.spark,
        write_first_versions,
        lambda: store["quarantined_files"].append(
            parsed_df.filter("NOT readable"), label
        ),
    )
    superseded = raw_table.superseded_by([raw_table.commits.labelled(label)])
    if superseded is not None:
        valid_df = valid_df.unionByName(superseded, allowMissingColumns=True)
    first_arrivals = semi_join_with_pushdown(
        raw_table.read(), valid_df, "filename"
    ).groupBy("filename")
    first_arrivals = first_arrivals.agg(F.min("arrived_at").alias("first_at"))
    store["resent_files"].append(
        skew_safe_join(valid_df, first_arrivals, "filename").filter(
            "arrived_at > first_at"
        ),
        label,
    )
    return NewDocuments(loaded, superseded)


def build_load_receipts(load_result: RawLoadResult) -> DataFrame:
    """Return one row per upload with its status, size, top-level key count and innings count."""

    def build_receipts(
        uploads: DataFrame, status: str, *extra_cols: Column
    ) -> DataFrame:
        return uploads.select(
            "filename",
            "arrived_at",
            lit(status).alias("status"),
            upload_size(),
            *extra_cols
        )

    innings = parse_typed_field("content", "innings", ArrayType(schema(team=TEXT)))
    loaded = build_receipts(
        load_result.loaded,
        "loaded",
        array_size(array_distinct(json_object_keys("content"))).alias("top_keys"),
        array_size(innings).alias("innings"),
    )
    return loaded.unionByName(
        build_receipts(load_result.rejected, "rejected"), allowMissingColumns=True
    )
