"""How transport modes, light and road surface change the odds that an accident is fatal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.plans import codebook as cb
from crashlake.plans.deliveries import distinct_accidents
from crashlake.plans.silver import build_silver

RESULT = "merkmal string, unfaelle long, toedliche long, odds_ratio double, ci_unten double, ci_oben double"


def _traits() -> dict[str, Column]:
    """Label of each trait and whether an accident has it; NULL if that is unknown."""
    light, road = F.col("lichtverhaeltnisse"), F.col("strassenzustand")
    return ({label: F.col(flag) for flag, label in cb.MODES.items()} | {"Wochenende": F.col("ist_wochenende")}
            | {cb.LIGHT[code]: light == cb.LIGHT[code] for code in (1, 2)}
            | {cb.ROAD_CONDITIONS[code]: road == cb.ROAD_CONDITIONS[code] for code in (1, 2)})


def fit_logistic(x: np.ndarray, n: np.ndarray, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients (intercept first) and their standard errors of a logistic regression with half
    the sum of squared coefficients as penalty, the intercept free, by Newton's method.

    Row i of ``x`` stands for ``n[i]`` cases with ``events[i]`` events."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.append(0.0, np.ones(x.shape[1] - 1))

    def loss(b: np.ndarray) -> float:
        z = x @ b
        return float(n @ np.logaddexp(0, z) - events @ z + penalty @ b**2 / 2)

    def curvature(b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-(x @ b)))
        return p, (x * (n * p * (1 - p))[:, None]).T @ x + np.diag(penalty)

    share = events.sum() / n.sum()
    b = np.append(np.log(share / (1 - share)), np.zeros(x.shape[1] - 1))
    for _ in range(100):
        p, second = curvature(b)
        step, size = np.linalg.solve(second, x.T @ (n * p - events) + penalty * b), 1.0
        while loss(b - size * step) > loss(b) and size > 1e-6:
            size /= 2
        b = b - size * step
        if np.abs(step).max() < 1e-10:
            break
    return b, np.sqrt(np.diag(np.linalg.inv(curvature(b)[1])))


def fatality_odds_ratios(current: DataFrame) -> DataFrame:
    """Odds ratio of a fatal outcome for each trait, adjusted for the others, with its 95 %
    interval, over current records (exact repeats once, unknown traits left out).

    Spark counts accidents for each combination of traits, of which there are at most 1,152
    whatever the number of accidents; the model is fitted on these counts.  Without any fatal or
    any other accident the ratios are NULL."""
    traits = _traits()
    silver = build_silver(distinct_accidents(current), keyed=False, keep=["gewicht"])
    known = silver.select("gewicht", "ist_toedlich", *[has.alias(f"m{i}") for i, has in enumerate(traits.values())]).dropna()
    names = [f"m{i}" for i in range(len(traits))]
    fatal = F.when(F.col("ist_toedlich"), F.col("gewicht")).otherwise(F.lit(0))
    counts = known.groupBy(*names).agg(F.sum("gewicht"), F.sum(fatal)).orderBy(*names).collect()
    table = np.array([tuple(row) for row in counts], np.int64).reshape(-1, len(traits) + 2)
    x, n, events = table[:, :-2], table[:, -2], table[:, -1]
    ratios = [(None, None, None)] * len(traits)
    if 0 < events.sum() < n.sum():
        b, s = fit_logistic(x, n, events)
        ratios = np.exp(np.column_stack([b, b - 1.96 * s, b + 1.96 * s]))[1:].tolist()
    rows = [(label, int(a), int(f), *ratio) for label, a, f, ratio in zip(traits, n @ x, events @ x, ratios)]
    return current.sparkSession.createDataFrame(rows, RESULT)
