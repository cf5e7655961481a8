"""What changed in the layout from one delivery year to the next.

A column is known by its values: a dropped column whose values are spread like those of an added
one has been renamed.  The share of each value is counted in one pass over all columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions.columns import delivery_year
from crashlake.plans.deliveries import is_header_line
from crashlake.sources.tables import stage

NOT_COMPARED = ("quelldatei", "datei_zeit", "_rescued_data")
#: Rows whose values one task counts.  Many values occur once, so a task's memory grows with its rows.
TASK_ROWS = 250_000


def _dealt(rows: DataFrame) -> DataFrame:
    """The rows in tasks of about ``TASK_ROWS``, however large the files are that they come from."""
    return rows.repartition(rows.count() // TASK_ROWS + 1, F.xxhash64(*rows.columns))


def delivery_layout_changes(current: DataFrame, nearest: float = 0.2) -> DataFrame:
    """Each delivery year's columns against those of the year before: kept, renamed, dropped or added.

    ``abstand`` is half the summed difference between the shares that values have in the two years,
    0 for equal and 1 for disjoint columns; a column that stays but whose values shift shows there.
    A dropped and an added column count as renamed if their distance is at most ``nearest`` and
    smaller than that of either to any other dropped or added column."""
    columns = [c for c in current.columns if c not in NOT_COMPARED]
    rows = current.where(~is_header_line()).withColumn("lieferjahr", delivery_year("quelldatei")).where("lieferjahr is not null")
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("spalte"), F.col(c).cast("string").alias("wert")) for c in columns]))
    counts = stage(_dealt(rows.select("lieferjahr", *columns)).select("lieferjahr", cells).groupBy("lieferjahr", "spalte", "wert").agg(F.count("*").alias("n")), "value_counts")
    # From here on there is one row for each year and column, or pair of columns.
    totals = counts.groupBy("lieferjahr", "spalte").agg(F.sum("n").alias("zeilen"), F.max(F.col("wert").isNotNull()).alias("da"))
    filled = stage(totals.where("da").drop("da"), "filled_columns")
    years = totals.select("lieferjahr").distinct().withColumn("vorher", F.lag("lieferjahr").over(Window.orderBy("lieferjahr")))
    new = filled.join(years, "lieferjahr").where("vorher is not null")
    old = years.join(filled.select(F.col("lieferjahr").alias("vorher"), F.col("spalte").alias("spalte_vorher"),
                                   F.col("zeilen").alias("zeilen_vorher")), "vorher").drop("vorher")
    kept = new.join(old, "lieferjahr").where("spalte = spalte_vorher")
    added = new.join(kept, ["lieferjahr", "spalte"], "left_anti")
    dropped = old.join(kept, ["lieferjahr", "spalte_vorher"], "left_anti")
    pairs = stage(kept.unionByName(added.join(dropped, "lieferjahr")), "column_pairs")

    before = counts.select(F.col("lieferjahr").alias("vorher"), F.col("spalte").alias("spalte_vorher"), "wert", F.col("n").alias("n_vorher"))
    asked = pairs.join(before, ["vorher", "spalte_vorher"]).withColumnRenamed("wert", "_wert")
    both = asked.join(counts, ["lieferjahr", "spalte"]).where(F.col("wert").eqNullSafe(F.col("_wert")))
    pair = ["lieferjahr", "spalte_vorher", "spalte"]
    shared = both.groupBy(*pair).agg(F.sum(F.least(F.col("n") / F.col("zeilen"), F.col("n_vorher") / F.col("zeilen_vorher"))).alias("gleich"))
    compared = pairs.join(shared, pair, "left").select(
        *pair, F.greatest(F.lit(0.0), 1 - F.coalesce("gleich", F.lit(0.0))).alias("abstand"))

    is_kept = F.col("spalte") == F.col("spalte_vorher")
    as_near = [F.count("*").over(Window.partitionBy("lieferjahr", c).orderBy("abstand").rangeBetween(Window.unboundedPreceding, 0))
               for c in ("spalte_vorher", "spalte")]
    renamed = (compared.where(~is_kept).withColumns({"a": as_near[0], "b": as_near[1]})
               .where((F.col("abstand") <= nearest) & (F.col("a") == 1) & (F.col("b") == 1)))
    none = F.lit(None).cast("string")
    parts = [compared.where(is_kept).select(*pair, F.lit("geblieben").alias("art"), "abstand"),
             renamed.select(*pair, F.lit("umbenannt").alias("art"), "abstand"),
             dropped.join(renamed, ["lieferjahr", "spalte_vorher"], "left_anti").select(
                 "lieferjahr", "spalte_vorher", none.alias("spalte"), F.lit("entfallen").alias("art"), F.lit(None).cast("double").alias("abstand")),
             added.join(renamed, ["lieferjahr", "spalte"], "left_anti").select(
                 "lieferjahr", none.alias("spalte_vorher"), "spalte", F.lit("neu").alias("art"), F.lit(None).cast("double").alias("abstand"))]
    return reduce(DataFrame.union, parts)
