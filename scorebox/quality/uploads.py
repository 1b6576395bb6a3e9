"""File feed checks that identify uploads to request again and files the sender has corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    inline,
    isnull,
    regexp_extract,
    sha2,
    struct,
    to_json,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
)

from scorebox.ingest.raw import documents, parse_uploads
from scorebox.operators.joins import filter_by_keys


def unreadable_uploads(uploads: DataFrame) -> DataFrame:
    """Count unreadable uploads by filename and `fault`.

    `recovered` is true if a readable upload has the same filename; otherwise the match is missing.
    """
    first_char = regexp_extract("content", r"\A[ \t\r\n]*([^ \t\r\n])", 1)
    fault = (
        when(col("readable"), None)
        .when(isnull("content") | (first_char == ""), "empty")
        .when(first_char == "{", "broken_object")
        .when(first_char == "<", "markup")
        .otherwise("other_text")
    )
    outcome_counts = (
        parse_uploads(uploads)
        .groupBy("filename", fault.alias("fault"))
        .agg(count("*").alias("uploads"))
    )
    # collect_list is bounded: each filename has at most five outcomes.
    return (
        outcome_counts.groupBy("filename")
        .agg(
            collect_list(struct("fault", "uploads")).alias("outcomes"),
            bool_or(isnull("fault")).alias("recovered"),
        )
        .select("filename", inline("outcomes"), "recovered")
        .dropna(subset="fault")
    )


def find_resent_file_changes(uploads: DataFrame) -> DataFrame:
    """Return files whose versions differ, ignoring formatting, and flag the changed sections.

    Loads keep the first version of a file, so these matches may be stale.
    """
    resent_files = uploads.groupBy("filename").count().filter("count > 1")
    innings = try_variant_get(try_parse_json("content"), "$.innings", "variant")
    sections = {"info": col("info"), "play": innings}
    # Variants normalize key order, so the hash does not depend on the key order in the file.
    hashes = {
        name: sha2(to_json(to_variant_object(array(section))), 256)
        for name, section in sections.items()
    }
    return (
        documents(filter_by_keys(uploads, resent_files, ["filename"]))
        .withColumns(hashes)
        .groupBy("filename")
        .agg(
            count("*").alias("uploads"),
            *(
                (F.min(name) != F.max(name)).alias(f"{name}_changed")
                for name in sections
            ),
        )
        .filter("info_changed OR play_changed")
    )
