"""Stored tables that change together.

A store is a folder with the data of several tables. Every commit adds one small file, which names
the data folders of each table and what has been loaded so far. Readers take the newest one, so
they see all tables as one commit left them, and a job that stops before its commit changes
nothing. Data folders are only ever added.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwise.operators.keys import Keyed, next_keys
from stockwise.session import run_token
from stockwise.sources.files import create_text, names_in, read_text

_COMMITS = "_commits"


@dataclass(frozen=True)
class Part:
    """A data folder, how many rows it has, and its greatest surrogate key (0: none)."""

    folder: str
    rows: int
    last_key: int = 0


@dataclass(frozen=True)
class Load:
    """What one commit loaded: a name, and the rows it added to each table."""

    name: str
    added: dict[str, int]


@dataclass(frozen=True)
class Snapshot:
    """All tables of a store after one commit; number 0 is the empty store."""

    number: int = 0
    tables: dict[str, list[Part]] = field(default_factory=dict)
    loads: list[Load] = field(default_factory=list)


class TableStore:
    """Tables below ``root``, each with its declared schema."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas

    def snapshot(self) -> Snapshot:
        """The tables as the newest commit left them."""
        commits = [n for n in names_in(self.spark, f"{self.root}/{_COMMITS}") if n.endswith(".json")]
        if not commits:
            return Snapshot()
        found = json.loads(read_text(self.spark, f"{self.root}/{_COMMITS}/{max(commits)}"))
        return Snapshot(found["number"],
                        {name: [Part(**p) for p in parts] for name, parts in found["tables"].items()},
                        [Load(**load) for load in found["loads"]])

    def rows_of(self, name: str, parts: list[Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schemas[name])
        return (self.spark.read.schema(self.schemas[name])
                .parquet(*[f"{self.root}/{p.folder}" for p in parts]))

    def read(self, name: str) -> DataFrame:
        """A table as the newest commit left it."""
        return self.rows_of(name, self.snapshot().tables.get(name, []))

    def change(self, name: str) -> Change:
        """Begin a change; ``name`` tells what it loads."""
        return Change(self, self.snapshot(), name)


class Change:
    """New data for some tables of a store. Nobody else sees it before :meth:`commit`."""

    def __init__(self, store: TableStore, start: Snapshot, name: str):
        self.store, self.start, self.name, self.token = store, start, name, run_token()
        self.new: dict[str, Part] = {}
        self.replaced: set[str] = set()

    def _write(self, name: str, rows: DataFrame, last_key: str | None) -> Part:
        folder, seen = f"{name}/{self.token}", Observation()
        last = F.max(last_key) if last_key else F.lit(0)
        columns = self.store.schemas[name].fieldNames()
        (rows.select(*columns).observe(seen, F.count(F.lit(1)).alias("rows"), last.alias("last"))
         .write.parquet(f"{self.store.root}/{folder}"))
        found = Part(folder, seen.get["rows"], seen.get["last"] or 0)
        self.new[name] = found
        return found

    def append(self, name: str, rows: DataFrame, key: str | None = None) -> None:
        """Add rows to a table. With ``key`` they get surrogate keys above all earlier ones."""
        if key:
            last = max((p.last_key for p in self.start.tables.get(name, [])), default=0)
            rows = next_keys(rows, key, last + 1)
        self._write(name, rows, key)

    def put(self, name: str, rows: DataFrame) -> None:
        """Replace a table."""
        self._write(name, rows, None)
        self.replaced.add(name)

    def put_split(self, rows: DataFrame, column: str) -> None:
        """Replace several tables, each named by a value of ``column``, in one job."""
        folder = f"split/{self.token}"
        (rows.hint("rebalance", column).write.partitionBy(column)
         .parquet(f"{self.store.root}/{folder}"))
        written = self.store.spark.read.parquet(f"{self.store.root}/{folder}")
        for name, count in written.groupBy(column).count().collect():
            self.new[str(name)] = Part(f"{folder}/{column}={name}", count)
            self.replaced.add(str(name))

    def parts(self, name: str) -> list[Part]:
        kept = [] if name in self.replaced else self.start.tables.get(name, [])
        return kept + [part for new, part in self.new.items() if new == name]

    def before(self, name: str) -> DataFrame:
        """The table without this change."""
        return self.store.rows_of(name, self.start.tables.get(name, []))

    def added(self, name: str) -> Keyed:
        """Only the rows that this change adds."""
        return Keyed(self.store.rows_of(name, [self.new[name]]), self.new[name].rows)

    def table(self, name: str) -> Keyed:
        """The table with this change."""
        parts = self.parts(name)
        return Keyed(self.store.rows_of(name, parts), sum(p.rows for p in parts))

    def commit(self) -> Snapshot:
        """Show the change to readers. Fails if another commit came in between."""
        tables = {name: [p for p in self.parts(name) if p.rows] or self.parts(name)[-1:]
                  for name in self.start.tables | self.new}
        added = {name: part.rows for name, part in self.new.items()}
        after = replace(self.start, number=self.start.number + 1, tables=tables,
                        loads=[*self.start.loads, Load(self.name, added)])
        folder = f"{self.store.root}/{_COMMITS}"
        create_text(self.store.spark, f"{folder}/{after.number:012d}.json",
                    json.dumps(after, default=vars), f"{folder}/{self.token}.draft")
        return after
