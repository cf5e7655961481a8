"""Named tables that all switch to a new release in one step.

A release is a set of tables, each made of parts that are stored once, in folders of their own, and
never changed.  A new release writes only the parts that differ and takes the others over, so it
costs as much as its news.  Readers use lasting views, one for each table.  All views look up the
number of the release in force in one further view, and replacing that one switches them together.

What was decided is kept in a log beside the tables: one row, written as one file, for each
decision, with the folders of the release in force after it.  A run that stops earlier leaves the
release before in force, and its unfinished folders are never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlake.sources.tables import load_table, make_folder, save_table, table_exists

#: For each table the folders of its parts, by the part's name.
Contents = dict[str, dict[str, str]]

NUMBER = "release"


class Releases:
    """The releases stored below ``folder``, under lasting names in ``database``.

    ``notes`` names and types what the log says about each decision.  The view ``current`` holds
    the number of the release in force.  The names last as long as the session's catalog; a
    catalog that has lost them gets them back from the log.
    """

    def __init__(self, spark: SparkSession, folder: str, notes: str, database: str = "default",
                 current: str = "current_release"):
        self.spark, self.folder, self.database = spark, folder, database
        self.pointer = f"{database}.{current}"
        self.schema = T.StructType.fromDDL(
            f"step int, {NUMBER} int, contents map<string, map<string, string>>, schemas map<string, string>, {notes}")
        self.steps = sorted(self.log().collect(), key=lambda row: row["step"])  # one short row for each decision
        if self.steps and self.number:
            self._enter()

    def log(self) -> DataFrame:
        """All decisions so far."""
        path = f"{self.folder}/log"
        return load_table(self.spark, path) if table_exists(self.spark, path) else self.spark.createDataFrame([], self.schema)

    @property
    def number(self) -> int:
        """The release in force, from 1; 0 before the first."""
        return self.steps[-1][NUMBER] if self.steps else 0

    @property
    def contents(self) -> Contents:
        return {name: dict(parts) for name, parts in self.steps[-1]["contents"].items()} if self.steps else {}

    def write(self, table: str, df: DataFrame) -> str:
        """Stores a part of a table in a new folder, which no reader sees before it is published."""
        path = f"{self.folder}/{table}/{uuid.uuid4().hex}"
        save_table(df, path)
        return path

    def write_parts(self, table: str, df: DataFrame, number: str, count: int) -> list[str]:
        """Stores ``count`` parts of a table at once, each in a new folder; column ``number`` (from 0) tells
        whose a row is.  Rows stay in the tasks they are in, so a large part is written by many."""
        path = f"{self.folder}/{table}/{uuid.uuid4().hex}"
        save_table(df, path, partition_by=[number], rebalance=False)
        parts = [f"{path}/{number}={i}" for i in range(count)]
        for part in parts:
            make_folder(self.spark, part)
        return parts

    def read(self, parts: Mapping[str, str], schema: T.StructType) -> DataFrame:
        """The rows of all parts of a table."""
        return self.spark.read.schema(schema).parquet(*sorted(parts.values()))

    def publish(self, contents: Contents, schemas: Mapping[str, T.StructType], **notes) -> None:
        """Puts a new release in force, for all tables at once."""
        self._note(self.number + 1, contents, {name: schema.json() for name, schema in schemas.items()}, notes)
        self._enter()

    def reject(self, **notes) -> None:
        """Notes that a candidate was turned down; the release in force stays."""
        last = self.steps[-1] if self.steps else None
        self._note(self.number, last["contents"] if last else {}, last["schemas"] if last else {}, notes)

    def _note(self, number: int, contents: Contents, schemas: Mapping[str, str], notes: dict) -> None:
        values = {"step": len(self.steps) + 1, NUMBER: number, "contents": contents, "schemas": schemas, **notes}
        row = self.spark.createDataFrame([tuple(values[name] for name in self.schema.names)], self.schema)
        save_table(row.coalesce(1), f"{self.folder}/log", mode="append")
        self.steps += row.collect()

    def _enter(self) -> None:
        """Enters the tables of the release in force in the catalog, then switches the views to it."""
        sql, number = self.spark.sql, self.number
        if not self.spark.catalog.tableExists(self.pointer):
            sql(f"CREATE VIEW {self.pointer} AS SELECT 0 AS {NUMBER}")
        for name, parts in self.contents.items():
            stored, view = f"{self.database}.{name}_releases", f"{self.database}.{name}"
            fields = T.StructType.fromJson(json.loads(self.steps[-1]["schemas"][name])).fields
            if not self.spark.catalog.tableExists(stored):
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
                sql(f"CREATE TABLE {stored} ({columns}, {NUMBER} int, part string) USING parquet "
                    f"PARTITIONED BY ({NUMBER}, part) LOCATION '{self.folder}/{name}'")
            places = " ".join(f"PARTITION ({NUMBER} = {number}, part = '{part}') LOCATION '{path}'" for part, path in parts.items())
            sql(f"ALTER TABLE {stored} ADD IF NOT EXISTS {places}")
            if not self.spark.catalog.tableExists(view):
                names = ", ".join(f"`{f.name}`" for f in fields)
                sql(f"CREATE VIEW {view} AS SELECT {names} FROM {stored} WHERE {NUMBER} = (SELECT {NUMBER} FROM {self.pointer})")
        sql(f"CREATE OR REPLACE VIEW {self.pointer} AS SELECT {number} AS {NUMBER}")
