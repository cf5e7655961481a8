"""Repeated rows, found without shuffling every row whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.sources.tables import stage


def repeated_rows(df: DataFrame, count_col: str = "kopien", row_hash: Column | None = None) -> DataFrame:
    """Rows that occur more than once (equal in every column, NULLs equal), once each, with
    their number.

    Hashes are counted first, and only rows whose hash repeats are grouped by all columns.  The
    result is exact for any ``row_hash`` that is equal for equal rows.  The repeated hashes are
    stored, so that Spark knows their size when it plans the join.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*df.columns) if row_hash is None else row_hash)
    seen = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n"))
    repeated = stage(seen.where("n > 1").select("__hash"), "repeated_hashes")
    return (hashed.join(repeated, "__hash", "left_semi").groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1))


def weigh_distinct(df: DataFrame, weight_col: str = "gewicht") -> DataFrame:
    """All rows with weight 1, and for each repeated row one more that takes its copies off again.

    In any grouping by columns of ``df``, the sum of the weights is the number of distinct rows."""
    surplus = repeated_rows(df, weight_col).withColumn(weight_col, F.lit(1) - F.col(weight_col))
    return df.withColumn(weight_col, F.lit(1).cast("long")).unionByName(surplus)
