"""Joins against tables that have each key once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more rows than this may be split over tasks.
FEW = 1000
#: Most keys that are split.  Any other key has less than this part of all rows.
SPLIT_KEYS = 1000


def enrich(fact: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join of a fact with a dimension; unmatched and NULL keys drop out.

    Keys are compared exactly (code point by code point for strings).  Spark broadcasts the
    dimension if its size in bytes is below ``spark.sql.autoBroadcastJoinThreshold``."""
    return fact.join(dim, on, "inner")


def unmatched(fact: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Fact rows whose key has no exact match in the dimension; a NULL key never matches."""
    return fact.join(dim.select(on), on, "left_anti")


def join_split(rows: DataFrame, once: DataFrame, on: str, how: str = "inner", counts: DataFrame | None = None) -> DataFrame:
    """Joins ``rows`` with ``once``, which has each key once at most, however many rows share a key.

    The rows of the most frequent keys are dealt to several tasks by their other columns, and the
    key's row of ``once`` is repeated for each of these parts: at most ``2 * SPLIT_KEYS`` more rows
    in all.  ``how`` is ``inner`` or ``left``; NULL matches nothing.  ``counts`` has the column
    ``on`` and each key's ``count``, if known.  ``rows`` is read twice and should be stored.
    """
    counts = rows.groupBy(on).count() if counts is None else counts.select(on, "count")
    most = counts.where(F.col("count") > FEW).orderBy(F.col("count").desc(), on).limit(SPLIT_KEYS).collect()
    if not most:
        return rows.join(once, on, how)
    size = max(FEW, sum(n for _, n in most) / SPLIT_KEYS)
    parts = rows.sparkSession.createDataFrame([(key, int(n / size) + 1) for key, n in most],
                                              f"_key {rows.schema[on].dataType.simpleString()}, _parts int")
    parts = F.broadcast(parts)  # a row for each key that is split

    def with_parts(side: DataFrame) -> DataFrame:
        return side.join(parts, side[on].eqNullSafe(F.col("_key")), "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))

    dealt = with_parts(rows).withColumn("_part", F.pmod(F.xxhash64(*rows.columns), "_parts").cast("int"))
    repeated = with_parts(once).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return dealt.drop("_key", "_parts").join(repeated.drop("_key", "_parts"), [on, "_part"], how).drop("_part")
