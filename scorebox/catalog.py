"""Registry of built-in queries by name. Each takes a session and a folder of Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorebox.analytics import queries as analytics
from scorebox.ingest import queries as ingest
from scorebox.models import queries as models
from scorebox.plans import queries as plans
from scorebox.quality import queries as quality
from scorebox.streaming import queries as streaming
from scorebox.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, ingest, warehouse, quality, analytics, models, streaming)
    for name, function in vars(module).items()
    if inspect.getmodule(function) is module and not name.startswith("_")
}
