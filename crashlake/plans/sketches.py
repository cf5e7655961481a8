"""Distinct counts at any level from one small dataset of mergeable sketches.

Distinct counts can't be added: an id may occur in two years.  A sketch of a few kilobytes stands
for the set of ids of one year and state, and sketches of any selection are merged when asked, with
a relative error of about 1.6 % (one standard deviation), and no raw record is read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.plans import codebook as cb
from crashlake.plans.deliveries import is_header_line
from crashlake.functions.columns import decode

KEYS = ["jahr", "bundesland"]


def id_sketches(bronze: DataFrame, id_col: str = "UIDENTSTLAE") -> DataFrame:
    """``ds_kennungen``: rows and a sketch of the official ids by accident year and state."""
    rows = bronze.where(~is_header_line())
    return rows.groupBy(F.col("UJAHR").alias("jahr"), decode("ULAND", cb.STATES).alias("bundesland")).agg(
        F.count("*").alias("zeilen"), F.hll_sketch_agg(id_col, F.lit(12)).alias("skizze"))


def distinct_ids(sketches: DataFrame, levels: Sequence[Sequence[str]] = ((), ("jahr",), ("bundesland",), ("jahr", "bundesland"))) -> DataFrame:
    """Rows and estimated distinct ids for every level, a subset of year and state.

    ``ebene`` names the columns that a row is about, as NULL in the data is a value of its own."""
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in KEYS])
    merged = sketches.groupingSets([list(x) for x in levels], *KEYS).agg(
        level.alias("ebene"), F.sum("zeilen").alias("zeilen"), F.hll_sketch_estimate(F.hll_union_agg("skizze")).alias("kennungen"))
    return merged.select(F.when(F.col("ebene") == "", "alle").otherwise(F.col("ebene")).alias("ebene"), *KEYS, "zeilen", "kennungen")
