"""Helpers for converting rows between Python, Parquet and Spark, and comparing results."""

import datetime
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from scorebox.schemas import STAGING_TABLES, TABLES, WAREHOUSE_TABLES

INPUT_TABLES = (
    "landing_files",
    "default_powerplays",
    *STAGING_TABLES,
    *WAREHOUSE_TABLES,
)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of table `name`, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from `rows` with the schema of table `name`."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def append_parquet_file(folder: Path | str, name: str, rows: Iterable[Mapping]) -> None:
    """Append `rows` to table `name` in `folder` as one new Parquet file."""
    table_path = Path(folder, f"{name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    part = len(list(table_path.iterdir()))
    pq.write_table(
        make_arrow_table(name, rows), table_path / f"part-{part:04d}.parquet"
    )


def write_tables(folder: Path, parts: int = 1, **tables: list[Mapping]) -> str:
    """Write each input table as `parts` Parquet files. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        for part in range(parts):
            append_parquet_file(folder, name, tables.get(name, [])[part::parts])
    return str(folder)


def read_table_rows(folder: str, name: str) -> list[dict]:
    """Read table `name` from `folder` as a list of dicts."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) from `result` as tuples, preserving row order."""
    table = (
        result
        if isinstance(result, pa.Table)
        else result.select(*columns or "*").toArrow()
    )
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return [tuple(map(_strip_timezone, row)) for row in zip(*values)]


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows with `rows_of` and sort them in ascending order, nulls first."""
    return sorted(rows_of(result, *columns), key=_row_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in order, within floating-point tolerance."""
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime.datetime) else value


def _row_sort_key(row: tuple) -> list:
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in rounded]
