"""Named measures over pre-aggregated datasets, evaluated at any requested grain.

A serving dataset holds additive counts (numerators and denominators, never ratios).  A
``Dataset`` wraps such a DataFrame with named calculated dimensions and named measures; a
query filters rows first, groups by the requested dimensions and evaluates each measure's
aggregate at that grain, so ratios are always recomputed from sums.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ratio(numerator: str, denominator: str, scale: float = 100.0) -> Column:
    """``scale * sum(numerator) / sum(denominator)`` as a double; NULL when the sum is 0."""
    return F.try_divide(F.lit(float(scale)) * F.sum(numerator).cast("double"),
                        F.sum(denominator).cast("double"))


def per_capita(count: str, population: str, period: str, scale: float = 100000.0) -> Column:
    """``scale * sum(count) / max(population) / distinct(period)`` as a double.

    The population repeats on every row of its unit, so it is taken once with ``max``; the
    measure is only meaningful when grouped by the unit that owns the population.  Periods
    are counted among the rows present (NULL periods do not count).
    """
    per_unit = F.try_divide(F.lit(float(scale)) * F.sum(count).cast("double"),
                            F.max(population).cast("double"))
    return F.try_divide(per_unit, F.count_distinct(period).cast("double"))


def sum_long(c: str) -> Column:
    """Sum of a count column, kept as bigint."""
    return F.sum(c).cast("long")


def apply_filters(df: DataFrame, filters: Mapping[str, Sequence] | None) -> DataFrame:
    """Keep rows whose field is in the given values, for every field named in ``filters``.

    Fields absent from ``df`` are ignored, so one filter set can be applied to every dataset.
    Values compare exactly.  Filters on grouping keys are pushed through aggregates down to
    the scan by Catalyst.
    """
    for name, values in (filters or {}).items():
        if name in df.columns:
            df = df.where(F.col(name).isin(list(values)))
    return df


def apply_filters_to_all(datasets: Mapping[str, DataFrame],
                         filters: Mapping[str, Sequence] | None) -> dict[str, DataFrame]:
    """The shared filter: the same field selection applied to every dataset that has the field."""
    return {name: apply_filters(df, filters) for name, df in datasets.items()}


def order_by_list(df: DataFrame, c: str, values: Sequence[str], *then: str | Column) -> DataFrame:
    """Sort rows by the position of ``c`` in ``values`` (other values and NULL last), then
    by ``then``."""
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), F.col(c))
    rank = F.coalesce(F.when(pos > 0, pos), F.lit(len(values) + 1))
    return df.orderBy(rank, *then)


@dataclass
class Dataset:
    """A serving dataset with named calculated dimensions and measures.

    ``dimensions`` maps a name to a Column computed per row; ``measures`` maps a name to a
    function returning an aggregate Column.  ``unit_measures`` lists measures that are only
    valid when the query groups by a given dimension (for example a per-capita rate that
    takes the population with ``max``).
    """

    df: DataFrame
    dimensions: dict[str, Column] = field(default_factory=dict)
    measures: dict[str, Callable[[], Column]] = field(default_factory=dict)
    unit_measures: dict[str, str] = field(default_factory=dict)

    def query(self, dims: Sequence[str], measures: Sequence[str],
              filters: Mapping[str, Sequence] | None = None,
              order: Sequence[Column | str] | None = None) -> DataFrame:
        for m in measures:
            unit = self.unit_measures.get(m)
            if unit and unit not in dims:
                raise ValueError(f"measure {m} is only defined per {unit}")
        df = apply_filters(self.df, filters)
        extra = {d: self.dimensions[d] for d in dims if d in self.dimensions and d not in df.columns}
        if extra:
            df = df.withColumns(extra)
        out = df.groupBy(*dims).agg(*[self.measures[m]().alias(m) for m in measures]) if dims \
            else df.agg(*[self.measures[m]().alias(m) for m in measures])
        return out.orderBy(*order) if order else out
