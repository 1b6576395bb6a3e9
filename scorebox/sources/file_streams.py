"""Reader options shared by all file streams."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default a file stream silently skips files a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that reads each file once, oldest first, up to `files_per_batch` at a time."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
