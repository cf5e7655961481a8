"""Warning of areas where accidents have lately become more frequent than elsewhere.

A scan statistic: every circle of districts is compared, over every recent period, with what it
would have if its accidents were spread over time like all others.  Spark reduces the accidents to
counts by district and month, a few hundred rows that geography bounds.  How likely chance explains
the strongest excess is found by shuffling the months among the accidents, many times, in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators.geo import within_bbox
from crashlake.plans import codebook as cb
from crashlake.plans.deliveries import distinct_accidents
from crashlake.plans.silver import build_silver

EARTH_KM = 6371.0
#: Counts from which numpy no longer draws without replacement; drawing with it then makes no difference.
MANY = 10 ** 9


class Areas(NamedTuple):
    """Circles of districts: the districts' keys, and for each area which of them it holds."""

    names: list[str]
    inside: np.ndarray

    def text(self, area: int) -> str:
        return ",".join(name for name, held in zip(self.names, self.inside[area]) if held)


def areas_within(names: list[str], lat: np.ndarray, lon: np.ndarray, radius_km: float) -> Areas:
    """All different sets of districts whose centres lie within some distance of one district's centre."""
    phi, lam = np.radians(lat), np.radians(lon)
    half = (np.sin((phi[:, None] - phi) / 2) ** 2 + np.cos(phi[:, None]) * np.cos(phi) * np.sin((lam[:, None] - lam) / 2) ** 2)
    km = 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(1, half)))
    found = {(row <= r).tobytes(): None for row in km for r in np.unique(row[row <= radius_km])}
    return Areas(names, np.array([np.frombuffer(held, bool) for held in found]).reshape(len(found), len(names)))


def excess(areas: np.ndarray, recent: np.ndarray, districts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, expected count and log-likelihood ratio of every area (row) and period (column).

    ``recent`` has each district's accidents in the last 1, 2, ... months."""
    total, held = districts.sum(), areas.astype(float)
    count, expected = held @ recent, np.outer(held @ districts, recent.sum(axis=0)) / total
    with np.errstate(divide="ignore", invalid="ignore"):
        outside = np.where(count < total, (total - count) * np.log((total - count) / (total - expected)), 0)
        value = np.where(count > expected, count * np.log(count / expected) + outside, 0)
    return count, expected, value


def shuffled(rng: np.random.Generator, months: np.ndarray, districts: np.ndarray) -> np.ndarray:
    """Each district's accidents in the last 1, 2, ... months if all months were dealt out anew.

    ``months`` has all accidents of the last month, the one before, and so on."""
    left, drawn = districts.astype(np.int64).copy(), []
    for size in months.astype(np.int64):
        if left.sum() < MANY:
            own = rng.multivariate_hypergeometric(left, size, method="marginals")
        else:
            own = rng.multinomial(size, left / left.sum())
        left = left - own
        drawn.append(own)
    return np.cumsum(drawn, axis=0).T.astype(float)


def emerging_clusters(current: DataFrame, radius_km: float = 50, longest: int = 12, least: float = 2.0,
                      shuffles: int = 1999, seed: int = 7) -> DataFrame:
    """Areas without a common district whose recent accidents exceed what is expected, strongest first.

    ``wert`` is the log-likelihood ratio, at least ``least``, and ``p_wert`` how often the highest one
    reaches it by chance, estimated from ``shuffles`` runs."""
    spark = current.sparkSession
    accidents = build_silver(distinct_accidents(current), keyed=False, keep=["gewicht"]).where(
        "kreis_ags is not null and jahr is not null and monat is not null")
    inside = within_bbox(accidents, "lat", "lon", cb.GERMANY_BOX)
    counts = inside.groupBy("kreis_ags", (12 * F.col("jahr") + F.col("monat")).alias("monat")).agg(
        F.sum("gewicht").alias("n"), *[F.sum(F.col(c) * F.col("gewicht")).alias(c) for c in ("lat", "lon")]).toPandas()
    rows, schema = [], "kreise string, monate int, unfaelle long, erwartet double, wert double, p_wert double"
    if counts.empty:
        return spark.createDataFrame(rows, schema)
    by_district = counts.sort_values(["kreis_ags", "monat"]).groupby("kreis_ags")[["n", "lat", "lon"]].sum()
    districts = by_district["n"].to_numpy(float)
    areas = areas_within(list(by_district.index), by_district["lat"].to_numpy() / districts, by_district["lon"].to_numpy() / districts, radius_km)
    by_month = counts.pivot_table("n", "kreis_ags", "monat", "sum", fill_value=0)
    last = by_month.columns.max()
    each = by_month.reindex(columns=[last - i for i in range(longest)], fill_value=0).to_numpy(float)
    months, held = each.sum(axis=0), areas.inside

    def highest(runs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in runs:
            yield pd.DataFrame({"highest": [excess(held, shuffled(np.random.default_rng([seed, i]), months, districts), districts)[2].max()
                                            for i in run["id"]]})

    count, expected, value = excess(held, each.cumsum(axis=1), districts)
    while value.max(initial=0) >= least:
        ties = np.argwhere(value >= value.max() * (1 - 1e-12))
        area, period = min(ties.tolist(), key=lambda at: (at[1], held[at[0]].sum(), areas.text(at[0])))
        rows.append([areas.text(area), period + 1, int(count[area, period]), float(expected[area, period]), float(value[area, period])])
        value[(held & held[area]).any(axis=1)] = 0
    if rows:
        by_chance = np.array([r[0] for r in spark.range(shuffles).mapInPandas(highest, "highest double").collect()])
        rows = [[*row, float((1 + (by_chance >= row[-1] - 1e-9).sum()) / (1 + shuffles))] for row in rows]
    return spark.createDataFrame(rows, schema)
