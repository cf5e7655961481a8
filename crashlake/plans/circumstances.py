"""Combinations of circumstances under which accidents are fatal unusually often.

Accidents are first counted by their full set of traits.  There are at most some ten thousand such
sets, however many accidents there are, and only they are expanded into all combinations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.plans import codebook as cb
from crashlake.plans.deliveries import distinct_accidents
from crashlake.plans.silver import build_silver
from crashlake.sources.tables import stage

#: Joins the traits of a combination.
AND = " + "
COUNTS = ["unfaelle", "toedliche"]


def fatal_circumstances(current: DataFrame, least_fatal: int = 10, least_factor: float = 1.5) -> DataFrame:
    """Sets of traits with at least ``least_fatal`` fatal accidents whose fatal share is at least
    ``least_factor`` times that of all accidents, and higher than without any one of the traits.

    Traits are the transport modes, the weekend, part of day, light, road surface and accident type;
    an unknown value is no trait.  ``merkmale`` lists them in alphabetical (code point) order."""
    accidents = build_silver(distinct_accidents(current), keyed=False, keep=["gewicht"])
    traits = [F.when(F.col(flag), label) for flag, label in cb.MODES.items()] + [F.when(F.col("ist_wochenende"), "Wochenende")]
    traits += [F.col(c) for c in ("tageszeit", "lichtverhaeltnisse", "strassenzustand", "unfalltyp")]
    known = F.array_sort(F.array_distinct(F.array_compact(F.array(*traits))))
    fatal = F.when(F.col("ist_toedlich"), F.col("gewicht")).otherwise(0)
    profiles = accidents.groupBy(known.alias("traits")).agg(F.sum("gewicht").alias("unfaelle"), F.sum(fatal).alias("toedliche"))
    profiles = stage(profiles, "trait_sets")

    # Bit i of a number chooses trait i; 0 stands for all accidents.
    chosen = profiles.withColumn("choice", F.explode(F.sequence(F.lit(0), F.expr("shiftleft(1, size(traits)) - 1"))))
    combination = F.expr("filter(traits, (t, i) -> (shiftright(choice, i) & 1) = 1)")
    sums = chosen.groupBy(combination.alias("traits")).agg(*[F.sum(c).alias(c) for c in COUNTS])
    frequent = stage(sums.where(F.col("toedliche") >= least_fatal), "trait_combinations")

    share = F.col("toedliche") / F.col("unfaelle")
    every = profiles.agg(*[F.sum(c).alias(c) for c in COUNTS]).select(share.alias("share")).scalar()
    found = (frequent.where("size(traits) > 0").withColumns({"share": share, "faktor": share / every})
             .where(F.col("faktor") >= least_factor))
    wider = frequent.select(F.col("traits").alias("wider"), share.alias("wider_share"))
    one_less = found.select("traits", "share", F.explode("traits").alias("left_out")).withColumn(
        "wider", F.array_remove("traits", F.col("left_out")))
    no_better = one_less.join(wider, "wider").where("share <= wider_share").select("traits").distinct()
    return found.join(no_better, "traits", "left_anti").select(
        F.array_join("traits", AND).alias("merkmale"), *COUNTS, (100 * F.col("toedliche") / F.col("unfaelle")).alias("anteil_toedlich_pct"), "faktor")
