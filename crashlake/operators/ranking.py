"""Top-k selections: per group with a window, or overall with a bounded sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rang") -> DataFrame:
    """Rank rows inside each group by ``order`` (1 = first) and keep ranks 1..n.

    Meant for already aggregated input (one row per group member); the limit is the point
    of the query, not a cap.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rang") -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank.

    ``orderBy().limit()`` plans as a take-ordered operator: every task keeps its own top n and
    only those reach the final merge, so no full sort or shuffle of the input happens.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
