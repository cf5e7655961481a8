"""Months in which an area's level of accidents lastingly changed.

Spark counts accidents by area and month.  An area's series is then short, a few hundred months at
most, and is cut into periods in one task, by dynamic programming over all possible cuts.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.plans.deliveries import distinct_accidents
from crashlake.plans.silver import build_silver

COUNTRY = "Deutschland"


def best_periods(counts: list[int], normal: list[float], shortest: int = 6) -> list[tuple[int, int]]:
    """Start and end (exclusive) of the periods that explain a series best.

    ``normal`` is what each month is expected to have.  A period's level is its count over its
    normal value; each further period costs 3 ln(n).  Among equals, fewer periods and earlier cuts
    win.  A series shorter than two periods stays whole."""
    n = len(counts)
    total, usual = [0], [0.0]
    for count, value in zip(counts, normal):
        total.append(total[-1] + count)
        usual.append(usual[-1] + value)

    def cost(a: int, b: int) -> float:
        y, e = total[b] - total[a], usual[b] - usual[a]
        return 3 * math.log(n) - (y * math.log(y / e) if y else 0)

    best: dict[int, tuple[float, int, list[int]]] = {0: (0.0, 0, [])}
    for end in range(min(shortest, n), n + 1):
        options = [(round(best[a][0] + cost(a, end), 7), best[a][1] + 1, [*best[a][2], a])
                   for a in best if end - a >= min(shortest, n)]
        if options:
            best[end] = min(options)
    starts = best[n][2]
    return list(zip(starts, [*starts[1:], n]))


def level_breaks(current: DataFrame, shortest: int = 6) -> DataFrame:
    """Periods of an even accident level for the country and each state, with ``niveau``, the
    accidents over what is normal for those calendar months."""
    accidents = build_silver(distinct_accidents(current), keyed=False, keep=["gewicht"]).where("jahr is not null and monat is not null")
    by_state = accidents.groupBy("bundesland", (12 * F.col("jahr") + F.col("monat") - 1).alias("monat")).agg(F.sum("gewicht").alias("n"))
    areas = F.explode(F.array_compact(F.array(F.lit(COUNTRY), "bundesland"))).alias("gebiet")
    months = by_state.select(areas, "monat", "n").groupBy("gebiet", "monat").agg(F.sum("n").alias("n"))
    bounds = by_state.agg(F.struct(F.min("monat").alias("first"), F.max("monat").alias("last")).alias("span")).scalar()

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        span = series["span"].iloc[0]
        months = range(span["first"], span["last"] + 1)
        found = dict(zip(series["monat"], series["n"]))
        counts = [int(found.get(m, 0)) for m in months]
        same = {m % 12: [c for k, c in zip(months, counts) if k % 12 == m % 12] for m in months}
        normal = [sum(same[m % 12]) / len(same[m % 12]) for m in months]
        rows = []
        for a, b in best_periods(counts, normal, shortest):
            usual = sum(normal[a:b])
            first, last = (f"{m // 12:04d}-{m % 12 + 1:02d}" for m in (months[a], months[b - 1]))
            rows.append((series["gebiet"].iloc[0], first, last, sum(counts[a:b]), sum(counts[a:b]) / usual if usual else None))
        return pd.DataFrame(rows, columns=["gebiet", "von", "bis", "unfaelle", "niveau"])

    return months.withColumn("span", bounds).groupBy("gebiet").applyInPandas(
        cut, "gebiet string, von string, bis string, unfaelle long, niveau double")
