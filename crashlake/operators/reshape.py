"""Reshaping boolean flag columns into long form, and finding rows without a set flag."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt_flags(df: DataFrame, ids: Sequence[str], flags: Mapping[str, str], label_col: str,
               value_col: str = "value", only_true: bool = False) -> DataFrame:
    """Turn flag columns into rows.

    ``flags`` maps flag column -> label.  With ``only_true=False`` every row yields one
    (label, value) row per flag, NULL values included.  With ``only_true=True`` only the
    flags that are true yield a row (false and NULL give none), without a value column.
    The work is a ``Generate`` in the scan's stage: no shuffle.
    """
    if only_true:
        labels = F.array(*[F.when(F.col(f), F.lit(lbl)) for f, lbl in flags.items()])
        return (df.select(*ids, F.explode(F.filter(labels, lambda x: x.isNotNull())).alias(label_col)))
    pairs = F.array(*[F.struct(F.lit(lbl).alias(label_col), F.col(f).alias(value_col))
                      for f, lbl in flags.items()])
    return (df.select(*ids, F.inline(pairs)))


def any_flag(flags: Sequence[str]) -> Column:
    """True when a flag is true; NULL when none is true but one is NULL (three-valued OR)."""
    return reduce(or_, [F.col(f) for f in flags])


def all_false(flags: Sequence[str]) -> Column:
    """True only when every flag is false (NULL flags make it NULL or false)."""
    return reduce(and_, [~F.col(f) for f in flags])


def exactly_one(flags: Sequence[str], flag: str) -> Column:
    """True when ``flag`` is true and every other flag is false (a NULL disqualifies)."""
    others = [F.col(f) == F.lit(False) for f in flags if f != flag]
    return F.coalesce(reduce(and_, [F.col(flag) == F.lit(True), *others]), F.lit(False))
