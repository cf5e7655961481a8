"""The statistical yearbook: every level of area, year and transport mode in one table.

Accidents are counted once at the finest grain.  All totals are sums of those counts, so the raw
records are read once and only short rows are grouped again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.plans import codebook as cb
from crashlake.plans.deliveries import distinct_accidents
from crashlake.plans.silver import build_silver

AREA, YEAR, MODE = ["bundesland", "kreis_ags"], ["jahr"], ["alle_verkehrsmittel", "verkehrsmittel"]
COUNTS = {"toedliche": "Getötete", "schwer": "Schwerverletzte", "leicht": "Leichtverletzte"}


def yearbook(current: DataFrame) -> DataFrame:
    """Accidents by severity for the country, its states and their districts, per year and over all
    years, per transport mode and over all modes.

    ``ebene`` names the level; ``alle_jahre`` and ``alle_verkehrsmittel`` mark totals, as NULL in the
    data is a value of its own.  An accident counts once for each of its modes, and once in the
    total over all modes, so modes don't add up to it."""
    accidents = build_silver(distinct_accidents(current), keyed=False, keep=["gewicht"])
    every = F.struct(F.lit(True).alias(MODE[0]), F.lit(None).cast("string").alias(MODE[1]))
    own = [F.when(F.col(flag), F.struct(F.lit(False).alias(MODE[0]), F.lit(label).alias(MODE[1]))) for flag, label in cb.MODES.items()]
    counted = accidents.select(*AREA, *YEAR, "unfallkategorie", "gewicht",
                               F.inline(F.filter(F.array(every, *own), lambda x: x.isNotNull())))
    by_severity = [F.sum(F.when(F.col("unfallkategorie") == label, F.col("gewicht")).otherwise(0)).alias(name)
                   for name, label in COUNTS.items()]
    finest = counted.groupBy(*AREA, *YEAR, *MODE).agg(F.sum("gewicht").alias("unfaelle"), *by_severity)
    levels = [[*AREA[:area], *year, *MODE] for area in range(3) for year in ([], YEAR)]
    level = F.when(F.grouping("kreis_ags") == 0, "kreis").when(F.grouping("bundesland") == 0, "land").otherwise("bund")
    totals = finest.groupingSets(levels, *AREA, *YEAR, *MODE).agg(
        level.alias("ebene"), (F.grouping("jahr") == 1).alias("alle_jahre"), *[F.sum(c).alias(c) for c in ("unfaelle", *COUNTS)])
    return totals.select("ebene", *AREA, "alle_jahre", *YEAR, *MODE, "unfaelle", *COUNTS)

