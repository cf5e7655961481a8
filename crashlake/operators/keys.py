"""Stable row keys: composite keys from drifting id columns, with generated tokens as fallback.

Export row numbers restart every year, so a key is scoped by the year: ``<year>-<id>``.
Rows without any id get ``<year>-gen<token>`` where the token is derived from the row's
content, so a rerun over the same data gives the same keys whatever the partitioning.
Identical rows are told apart by an ordinal within their group of copies, which are counted
rather than moved, so a large group burdens no single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\u0000"


def _stable_text(df: DataFrame, c: str) -> Column:
    """Text of a value that does not depend on session settings (time zone) or encoding."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(c)).cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.hex(F.col(c))
    return F.col(c).cast("string")


def content_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """MD5 over the columns in name order, with an explicit NULL marker per column."""
    parts = [F.coalesce(_stable_text(df, c), F.lit(NULL_MARK)) for c in sorted(columns)]
    return F.md5(F.concat_ws("\u0001", *parts))


def number_copies(df: DataFrame, out_col: str, at_once: int = 100_000) -> DataFrame:
    """Number the copies of each distinct row 1..n.

    Identical rows are interchangeable, so they are counted and then made anew, one for each
    number.  A large count is first cut into ranges of ``at_once`` that are spread over the tasks.
    """
    first = F.explode(F.sequence(F.lit(1), F.col("__n"), F.lit(at_once).cast("long")))
    ranges = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__first", first).hint("rebalance"))
    last = F.least(F.col("__n"), F.col("__first") + (at_once - 1))
    return ranges.withColumn(out_col, F.explode(F.sequence("__first", last))).drop("__n", "__first")


def with_key(df: DataFrame, scope: str, candidates: Sequence[str], key_col: str,
             provenance_col: str | None = None, sep: str = "-", fallback: str = "hash",
             hash_columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``key_col`` = ``<scope><sep><first non-NULL candidate>``, else a generated token.

    * ``candidates`` missing from ``df`` are skipped (drifting layouts).
    * ``provenance_col`` records which candidate supplied the key, or ``'gen'``.
    * ``fallback='hash'`` (default): token = ``gen`` + MD5 of ``hash_columns`` (all columns
      by default) + ``_`` + ordinal among identical rows; stable across reruns.  Only rows
      without an id are shuffled.
    * ``fallback='monotonic'``: token = ``gen`` + ``monotonically_increasing_id``; no shuffle,
      but it changes with the partitioning, so store the result before relying on it.
    A NULL scope gives a NULL key.
    """
    present = [c for c in candidates if c in df.columns]
    id_text = F.coalesce(*[F.col(c).cast("string") for c in present]) if present else F.lit(None)
    scope_text = F.col(scope).cast("string")
    out = df
    if provenance_col:
        prov = F.lit("gen")
        for c in reversed(present):
            prov = F.when(F.col(c).isNotNull(), F.lit(c)).otherwise(prov)
        out = out.withColumn(provenance_col, prov)
    if fallback == "monotonic":
        token = F.concat(F.lit("gen"), F.monotonically_increasing_id().cast("string"))
        return out.withColumn(key_col, F.concat(scope_text, F.lit(sep), F.coalesce(id_text, token)))
    if fallback != "hash":
        raise ValueError("fallback must be 'hash' or 'monotonic'")

    base_cols = list(hash_columns or df.columns)
    # Written as plain NULL tests on the id columns so the scan can evaluate them early.
    has_id = reduce(or_, [F.col(c).isNotNull() for c in present]) if present else F.lit(False)
    no_id_rows = reduce(and_, [F.col(c).isNull() for c in present]) if present else F.lit(True)
    with_id = out.where(has_id).withColumn(key_col, F.concat(scope_text, F.lit(sep), id_text))
    no_id = number_copies(out.where(no_id_rows), "__copy").withColumn("__content", content_hash(df, base_cols))
    no_id = no_id.withColumn(
        key_col,
        F.concat(scope_text, F.lit(sep), F.lit("gen"), F.col("__content"), F.lit("_"),
                 F.col("__copy").cast("string")),
    ).drop("__content", "__copy")
    return with_id.unionByName(no_id)
