"""Access to all tables of a warehouse under a single root folder."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from scorebox.schemas import TABLES, UPSERT_KEYS
from scorebox.sources import views
from scorebox.sources.commits import CommitLog
from scorebox.sources.scratch import new_scratch_path
from scorebox.sources.table import Table


@dataclass(frozen=True)
class Store:
    """Catalog of the raw, staging and warehouse tables and the reports derived from them.

    `root` may be new, written by earlier jobs, or contain plain Parquet tables as `<name>.parquet`.
    A table that has never been written reads as empty, with its declared schema. `bases` are tables
    of another store that this one builds on without copying or modifying them.
    """

    spark: SparkSession
    root: str
    bases: Mapping[str, Table] = field(default_factory=dict)

    @classmethod
    def existing(
        cls, spark: SparkSession, root: str, names: Sequence[str] = ()
    ) -> "Store":
        """Open the store at `root`, requiring at least one table in `names` (default: any)."""
        store = cls(spark, root)
        if not any(store[name].exists() for name in names or TABLES):
            raise FileNotFoundError(
                f"There is no table {' or '.join(names) or 'at all'} in {root}"
            )
        return store

    @classmethod
    def scratch(
        cls, spark: SparkSession, folder: str = "", names: Sequence[str] = ()
    ) -> "Store":
        """Create a store in scratch space, using the named tables in `folder` as base tables."""
        bases = {name: cls.existing(spark, folder, names)[name] for name in names}
        return cls(spark, new_scratch_path(spark, "store"), bases)

    def __getitem__(self, name: str) -> Table:
        upsert_key = UPSERT_KEYS.get(name, ())
        base_table = self.bases.get(name)
        return Table(self.spark, self.path(name), TABLES[name], upsert_key, base_table)

    def path(self, name: str) -> str:
        """Return the path of `name` under the root."""
        return f"{str(self.root).rstrip('/')}/{name}"

    def read(self, *names: str) -> list[DataFrame]:
        """Read the current version of each named table, in the given order."""
        return [self[name].read() for name in names]

    def define_view(
        self, name: str, query: Callable[..., DataFrame], table_names: Sequence[str]
    ) -> DataFrame:
        """Define SQL view `name` as `query` over the given tables. It reflects later writes."""
        paths = map(self.path, table_names)
        return views.define_view(
            self.spark, name, paths, lambda: query(*self.read(*table_names))
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as report `name`, replacing any previous version, and read it back."""
        return Table(self.spark, self.path(f"reports/{name}"), df.schema).replace(df)

    def report(self, name: str) -> DataFrame:
        """Read the latest published version of report `name`."""
        path = self.path(f"reports/{name}")
        commit_log = CommitLog(self.spark, path)
        if not (live_entries := commit_log[commit_log.last_number()].live):
            raise FileNotFoundError(
                f"No report {name} has been published in {self.root}"
            )
        return self.spark.read.parquet(f"{path}/{live_entries[0].folder}")


def get_existing_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return table `name` from the store at `folder`.

    Raise if it does not exist, so a mistyped path is not mistaken for an empty table.
    """
    return Store.existing(spark, folder, [name])[name]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table returned by `get_existing_table`."""
    return get_existing_table(spark, folder, name).read()


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several existing tables in the given order."""
    return [read_table(spark, folder, name) for name in names]
