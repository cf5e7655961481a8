"""A map whose cells are small where accidents are dense and large elsewhere.

The box is cut into quarters again and again, but only where a cell holds too many accidents.  All
accidents are counted in the smallest cells first; whether a larger cell is crowded follows from
those counts, and a place lies as deep as it has crowded cells around it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.operators.geo import within_bbox
from crashlake.plans import codebook as cb
from crashlake.sources.tables import stage


def _index(column: str, low: float, high: float, deepest: int) -> Column:
    """The smallest cell's number along one axis; a place on a border belongs to the upper cell."""
    cells, size = 1 << deepest, high - low
    guess = F.floor((F.col(column) - low) * cells / size)

    def border(k: Column) -> Column:
        return low + k * size / cells

    exact = F.when(border(guess + 1) <= F.col(column), guess + 1).when(border(guess) > F.col(column), guess - 1).otherwise(guess)
    return F.least(exact, F.lit(cells - 1)).cast("long")


def adaptive_map(silver: DataFrame, most: int = 1000, deepest: int = 14, box: Mapping = cb.GERMANY_BOX) -> DataFrame:
    """Accidents by cell, year and state; cells with more than ``most`` accidents are split into
    quarters, at most ``deepest`` times.  No accident inside the box is left out."""
    (south, north), (west, east) = box["lat"], box["lon"]
    inside = within_bbox(silver.select("jahr", "bundesland", "lat", "lon", "ist_toedlich"), "lat", "lon", box)
    counts = stage(inside.groupBy(_index("lat", south, north, deepest).alias("y"), _index("lon", west, east, deepest).alias("x"),
                                  "jahr", "bundesland")
                   .agg(F.count("*").alias("unfaelle"), F.count_if("ist_toedlich").alias("toedliche")), "map_cells")
    places = counts.groupBy("y", "x").agg(F.sum("unfaelle").alias("n"))

    def cell(axis: str, depth: str) -> Column:
        return F.expr(f"shiftright({axis}, {deepest} - {depth})")

    around = places.withColumn("d", F.explode(F.sequence(F.lit(0), F.lit(deepest - 1)))).select(
        "y", "x", "n", "d", cell("y", "d").alias("cy"), cell("x", "d").alias("cx"))
    crowded = stage(around.groupBy("d", "cy", "cx").agg(F.sum("n").alias("n")).where(F.col("n") > most).drop("n"), "crowded_cells")
    depths = around.join(crowded, ["d", "cy", "cx"], "left_semi").groupBy("y", "x").agg(F.count("*").cast("int").alias("tiefe"))
    leaves = (counts.join(depths, ["y", "x"], "left").withColumn("tiefe", F.coalesce("tiefe", F.lit(0)))
              .groupBy("tiefe", cell("y", "tiefe").alias("y"), cell("x", "tiefe").alias("x"), "jahr", "bundesland")
              .agg(F.sum("unfaelle").alias("unfaelle"), F.sum("toedliche").alias("toedliche")))
    height, width = ((high - low) / F.expr("shiftleft(1L, tiefe)") for low, high in ((south, north), (west, east)))
    return leaves.select("tiefe", (south + F.col("y") * height).alias("sued"), (west + F.col("x") * width).alias("west"),
                         (south + (F.col("y") + 1) * height).alias("nord"), (west + (F.col("x") + 1) * width).alias("ost"),
                         "jahr", "bundesland", "unfaelle", "toedliche")
