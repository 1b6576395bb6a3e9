"""Helpers for job concurrency and scan parallelism."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    All steps finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would leave at least half of them idle.

    Compressed JSON is small on disk and costly to parse, so a modest table can be read as a
    single split. A large one has enough splits already and is left unchanged. Use this on plain
    scans only: counting the partitions of a join or aggregate would execute it.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() * 2 > num_cores else df.repartition(num_cores)
    )
