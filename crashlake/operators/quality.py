"""Data-quality checks as DataFrames, and a report that judges them against expectations.

Each check is an ordinary aggregate; ``CheckReport`` turns observations into rows of
(check_name, observed, expected, passed), so checks run on the cluster and only the small
report reaches the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], count_col: str = "zeilen") -> DataFrame:
    """Rows per distinct key combination (NULL its own value), sorted by the keys, NULL first."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .orderBy(*[F.col(k).asc_nulls_first() for k in keys]))


def filled_counts(df: DataFrame, keys: Sequence[str], columns: Mapping[str, str],
                  count_col: str = "zeilen") -> DataFrame:
    """Per key: the row count and, for each ``out -> column``, the non-NULL values.

    A column missing from ``df`` counts 0 (it is absent in every layout).
    """
    aggs = [F.count(F.lit(1)).alias(count_col)]
    for out, c in columns.items():
        aggs.append((F.count(F.col(c)) if c in df.columns else F.lit(0).cast("long")).alias(out))
    return df.groupBy(*keys).agg(*aggs).orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def condition_counts(df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column],
                     count_col: str | None = None) -> DataFrame:
    """Per key (or overall when ``keys`` is empty): rows meeting each named condition."""
    aggs = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in conditions.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def uniqueness(df: DataFrame, key: str, by: Sequence[str] = (), rows_col: str = "zeilen",
               ids_col: str = "ids") -> DataFrame:
    """Rows versus exact distinct non-NULL keys, overall or per ``by`` (sorted, NULL first)."""
    aggs = [F.count(F.lit(1)).alias(rows_col), F.count_distinct(F.col(key)).alias(ids_col)]
    if not by:
        return df.agg(*aggs)
    return df.groupBy(*by).agg(*aggs).orderBy(*[F.col(k).asc_nulls_first() for k in by])


class CheckReport:
    """Collects check outcomes and stacks them into a report, with one aggregate for each source."""

    def __init__(self) -> None:
        self._sources: list[tuple[DataFrame, list[Column]]] = []

    def add(self, name: str, source: DataFrame, observed: Column, passed: Column,
            expected: str) -> CheckReport:
        """``observed`` and ``passed`` are aggregate Columns evaluated over ``source``."""
        outcome = F.struct(F.lit(name).alias("check_name"), observed.cast("string").alias("observed"),
                           F.lit(expected).alias("expected"), F.coalesce(passed, F.lit(False)).alias("passed"))
        for known, outcomes in self._sources:
            if known is source:
                outcomes.append(outcome)
                return self
        self._sources.append((source, [outcome]))
        return self

    def to_df(self) -> DataFrame:
        parts = [source.agg(F.array(*outcomes).alias("r")).select(F.inline("r")) for source, outcomes in self._sources]
        return reduce(DataFrame.unionByName, parts)
