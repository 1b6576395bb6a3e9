"""Spark session setup for the command-line interface."""

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the session starts.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression accounts for a third of JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuning defaults for these jobs. Cluster and caller settings take precedence.
TUNING_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Match files are small: pack hundreds into a task instead of 32.
    "spark.sql.files.openCostInBytes": "256k",
    # Each raw-layer row holds a whole document, so use smaller read batches.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def start_session(conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with `conf`, applying `TUNING_CONF` defaults to unset keys."""
    builder = SparkSession.builder.appName("scorebox").config(
        map=STARTUP_CONF | (conf or {})
    )
    spark = builder.getOrCreate()
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
