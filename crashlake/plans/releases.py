"""Releasing deliveries: each one is checked first, and published whole or not at all.

A delivery replaces what was released of its delivery year.  Only new deliveries are turned into
silver and involvements, all in one go; the other years are taken over as they are stored.  What
the datasets count is counted once for every part, and a release adds up the counts of its parts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from statistics import median

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from crashlake.plans import datasets
from crashlake.plans.deliveries import delivery_files
from crashlake.plans.silver import build_bridge, build_silver
from crashlake.sources.releases import Releases
from crashlake.sources.tables import stage

NOTES = "quelldatei string, datei_zeit timestamp, zeilen bigint, erwartet double, status string, unfaelle bigint, toedliche bigint"
PUBLISHED, REJECTED = "veröffentlicht", "abgelehnt"


def release_deliveries(bronze: DataFrame, population: DataFrame, folder: str, database: str = "default",
                       tolerance: float = 0.2) -> DataFrame:
    """Publishes each new delivery in ``bronze`` whose number of rows is near the median of the files
    in force (at most ``tolerance`` of it away), and returns the decision on every delivery.

    ``<database>.bronze``, ``silver``, ``beteiligte``, ``einwohner``, ``ds_unfaelle``,
    ``ds_verkehrsmittel``, ``ds_karte`` and ``ds_bundesland`` always show one release.  Deliveries are
    taken in the order of their time, then name; the first is always published.  One that was judged
    before is passed over, so a second run changes nothing.
    """
    releases = Releases(bronze.sparkSession, folder, NOTES, database, "aktuelle_freigabe")
    judged = {(row["quelldatei"], row["datei_zeit"]) for row in releases.steps}
    files = [f for f in delivery_files(bronze).orderBy("datei_zeit", "quelldatei").collect()  # one row for each file
             if (f["quelldatei"], f["datei_zeit"]) not in judged]
    decisions = _judge(files, releases.steps, tolerance)
    accepted = [note["quelldatei"] for note in decisions if note["status"] == PUBLISHED]
    candidates = _Candidates(releases, bronze, population, accepted) if accepted else None
    for note in decisions:
        if note["status"] == PUBLISHED:
            candidates.publish(note)
        else:
            releases.reject(**note, **_totals(releases))
    return releases.log().select("quelldatei", "datei_zeit", "zeilen", "erwartet", "status", "release", "unfaelle", "toedliche")


def _part(file_name: str) -> str:
    """The delivery year in a file's name, which names its part of the tables."""
    found = re.search(r"\d{4}", file_name)
    return found[0] if found else "ohne"


def _judge(files: Iterable[Row], steps: Iterable[Row], tolerance: float) -> list[dict]:
    """What becomes of each new file, in turn.  This only takes the numbers of rows."""
    in_force = {_part(row["quelldatei"]): row["zeilen"] for row in steps if row["status"] == PUBLISHED}
    decisions = []
    for file in files:
        name, n, expected = file["quelldatei"], file["zeilen"], float(median(in_force.values())) if in_force else None
        passed = expected is None or abs(n - expected) <= tolerance * expected * (1 + 1e-12)
        if passed:
            in_force[_part(name)] = n
        decisions.append({"quelldatei": name, "datei_zeit": file["datei_zeit"], "zeilen": n, "erwartet": expected,
                          "status": PUBLISHED if passed else REJECTED})
    return decisions


def _totals(releases: Releases) -> dict[str, int | None]:
    last = releases.steps[-1].asDict() if releases.steps else {}
    return {"unfaelle": last.get("unfaelle"), "toedliche": last.get("toedliche")}


class _Candidates:
    """Accepted deliveries, stored as raw rows, silver and involvements, but not yet in force.

    Every table is written for all of them in one job, so that its time hangs on the rows and not on
    the largest task of each delivery.
    """

    def __init__(self, releases: Releases, bronze: DataFrame, population: DataFrame, names: Sequence[str]):
        self.releases, self.names, self.folders, self.schemas = releases, names, {}, {}
        number = F.element_at(F.create_map(*[F.lit(x) for i, name in enumerate(names) for x in (name, i)]), F.col("quelldatei"))
        self._store("bronze", bronze.where(F.col("quelldatei").isin(names)).withColumn("lieferung", number))
        self._store("silver", build_silver(self._stored("bronze")).withColumn("lieferung", number))
        self._store("beteiligte", build_bridge(self._stored("silver").withColumn("lieferung", number), keep=["lieferung"]))
        self.population = population.select("bundesland", "einwohner")
        self.accidents = self._count("silver", datasets.dataset_accidents)
        self.cells = self._count("silver", lambda silver, by: datasets.dataset_geo_grid(silver, min_count=1, by=by))
        self.modes = self._count("beteiligte", datasets.dataset_modes)

    def _store(self, table: str, df: DataFrame) -> None:
        folders = self.releases.write_parts(table, df, "lieferung", len(self.names))
        self.folders[table], self.schemas[table] = dict(zip(self.names, folders)), df.drop("lieferung").schema

    def _stored(self, table: str) -> DataFrame:
        return self.releases.read(self.folders[table], self.schemas[table])

    def _count(self, table: str, count: Callable[..., DataFrame]) -> DataFrame:
        """Counts for every part that a release can have: those in force and the new ones."""
        folders = [*self.releases.contents.get(table, {}).values(), *self.folders[table].values()]
        parts = [self.releases.read({"": folder}, self.schemas[table]).withColumn("ordner", F.lit(folder)) for folder in folders]
        return stage(count(reduce(DataFrame.unionAll, parts), by=["ordner"]), "release_counts")

    def publish(self, note: dict) -> None:
        """Puts a delivery in force, with the datasets of all parts."""
        contents, schemas = self.releases.contents, dict(self.schemas)
        for table, folders in self.folders.items():
            contents.setdefault(table, {})[_part(note["quelldatei"])] = folders[note["quelldatei"]]

        def put(name: str, df: DataFrame) -> DataFrame:
            contents[name], schemas[name] = {"alle": self.releases.write(name, df)}, df.schema
            return self.releases.read(contents[name], df.schema)

        def total(counts: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
            return datasets.add_up(counts.where(F.col("ordner").isin(list(contents[table].values()))), keys)

        residents = put("einwohner", self.population)
        accidents = put("ds_unfaelle", total(self.accidents, "silver", datasets.ACCIDENT_KEYS))
        put("ds_verkehrsmittel", total(self.modes, "beteiligte", datasets.MODE_KEYS))
        put("ds_karte", total(self.cells, "silver", datasets.CELL_KEYS).where(F.col("unfaelle") >= datasets.LEAST_IN_CELL))
        put("ds_bundesland", datasets.with_residents(datasets.add_up(accidents, ["jahr", "bundesland"]), residents))
        sums = accidents.agg(F.sum("unfaelle").alias("unfaelle"), F.sum("toedliche").alias("toedliche")).first()
        self.releases.publish(contents, schemas, **note, **sums.asDict())
