"""Reference SQL definitions of the queries.

Each statement is stored under its query's name in a `sql/` folder next to the query module. The
statements run on DuckDB against views named after the tables and are not tuned for performance.
The tests compare each query's output with that of its reference SQL.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_sql_path(query: Callable) -> Path:
    """Return the path to the reference SQL for `query`. The file may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def read_sql(query: Callable) -> str:
    """Read the reference SQL for `query`."""
    return get_sql_path(query).read_text(encoding="utf-8")
