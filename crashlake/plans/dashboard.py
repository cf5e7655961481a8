"""Dashboard queries: each tile is the DataFrame behind it, evaluated from a serving dataset.

Measures are recomputed from sums at the tile's grain (never averaged from finer ratios),
and the shared filter restricts dataset rows before any tile aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.operators.measures import apply_filters, order_by_list
from crashlake.plans import codebook as cb
from crashlake.plans.datasets import (
    DS_BUNDESLAND_SQL, DS_UNFAELLE_SQL, DS_VERKEHRSMITTEL_SQL, accidents_dataset, modes_dataset,
    states_dataset,
)

Filters = Mapping[str, Sequence] | None


def weekday_hour_heatmap(ds_unfaelle: DataFrame, filters: Filters = None,
                         shifted_weekdays: bool = False) -> DataFrame:
    """Accidents by hour and two-letter weekday, ordered So, Sa, ..., Mo, then by hour.

    Weekday 1 is Sunday, as in the exports; ``shifted_weekdays`` gives the old dashboard's
    labels, which call 1 Monday.
    """
    out = accidents_dataset(ds_unfaelle, shifted_weekdays).query(["stunde", "wochentag_kuerzel"],
                                                                 ["unfaelle"], filters)
    return order_by_list(out, "wochentag_kuerzel", cb.WEEKDAY_DISPLAY_ORDER,
                         F.col("stunde").asc_nulls_first())


def yearly_trend(ds_unfaelle: DataFrame, filters: Filters = None) -> DataFrame:
    """Accidents per year."""
    return accidents_dataset(ds_unfaelle).query(["jahr"], ["unfaelle"], filters,
                                                order=[F.col("jahr").asc_nulls_first()])


def total_accidents(ds_unfaelle: DataFrame, filters: Filters = None) -> DataFrame:
    """All accidents, one row."""
    return accidents_dataset(ds_unfaelle).query([], ["unfaelle"], filters)


def total_fatal_accidents(ds_unfaelle: DataFrame, filters: Filters = None) -> DataFrame:
    """All fatal accidents (accidents with at least one death), one row."""
    return accidents_dataset(ds_unfaelle).query([], ["toedliche"], filters)


def fatality_rate(ds_unfaelle: DataFrame, filters: Filters = None) -> DataFrame:
    """Fatal share of accidents in percent, one row."""
    return accidents_dataset(ds_unfaelle).query([], ["anteil_toedlich_pct"], filters)


def state_rate_per_100k(ds_bundesland: DataFrame, filters: Filters = None) -> DataFrame:
    """Yearly accidents per 100,000 residents by state, highest first.

    Dividing by the distinct years among the state's selected rows makes a filtered view
    divide by the years actually selected.
    """
    return states_dataset(ds_bundesland).query(
        ["bundesland"], ["unfaelle_je_100k"], filters,
        order=[F.col("unfaelle_je_100k").desc_nulls_last(), F.col("bundesland").asc()])


def state_rate_spread(rates: DataFrame) -> DataFrame:
    """Highest state rate over the lowest, among states with a rate; NULL if the minimum is 0."""
    r = F.col("unfaelle_je_100k")
    return rates.agg(F.try_divide(F.max(r), F.min(r)).cast("double").alias("faktor"))


def involvements_by_mode(ds_modes: DataFrame, filters: Filters = None) -> DataFrame:
    """Involvements per short mode label, highest first."""
    return modes_dataset(ds_modes).query(
        ["verkehrsmittel_kurz"], ["beteiligungen"], filters,
        order=[F.col("beteiligungen").desc(), F.col("verkehrsmittel_kurz").asc_nulls_first()])


def fatality_rate_by_mode(ds_modes: DataFrame, filters: Filters = None,
                          with_counts: bool = False) -> DataFrame:
    """Percentage of involvements per mode that were in fatal accidents, highest first."""
    measures = (["beteiligungen"] if with_counts else []) + ["toedliche_beteiligung"]
    return modes_dataset(ds_modes).query(
        ["verkehrsmittel_kurz"], measures, filters,
        order=[F.col("toedliche_beteiligung").desc_nulls_last(),
               F.col("verkehrsmittel_kurz").asc_nulls_first()])


def accident_types_by_mode(ds_modes: DataFrame, filters: Filters = None) -> DataFrame:
    """Involvements by accident type and short mode label, long form."""
    return modes_dataset(ds_modes).query(
        ["unfalltyp", "verkehrsmittel_kurz"], ["beteiligungen"], filters,
        order=[F.col("unfalltyp").asc_nulls_first(), F.col("beteiligungen").desc()])


def fatality_by_state_year(ds_unfaelle: DataFrame, filters: Filters = None) -> DataFrame:
    """The fatal-share measure at the grain of year and state."""
    return accidents_dataset(ds_unfaelle).query(
        ["jahr", "bundesland"], ["unfaelle", "toedliche", "anteil_toedlich_pct"], filters,
        order=[F.col("jahr").asc_nulls_first(), F.col("bundesland").asc_nulls_first()])


def monthly_trend(ds_unfaelle: DataFrame, filters: Filters = None) -> DataFrame:
    """Accidents and fatal accidents per year and month."""
    return accidents_dataset(ds_unfaelle).query(
        ["jahr", "monat"], ["unfaelle", "toedliche"], filters,
        order=[F.col("jahr").asc_nulls_first(), F.col("monat").asc_nulls_first()])


def state_year_rate_per_100k(ds_bundesland: DataFrame, filters: Filters = None) -> DataFrame:
    """Accidents per 100,000 residents for every state and year (one year per row, so no
    division by a number of years; a NULL year keeps its own row)."""
    per_row = apply_filters(ds_bundesland, filters).groupBy("jahr", "bundesland").agg(
        F.sum("unfaelle").cast("long").alias("unfaelle"), F.max("einwohner").alias("einwohner"))
    rate = F.try_divide(F.lit(100000.0) * F.col("unfaelle").cast("double"), F.col("einwohner").cast("double"))
    return (per_row.select("jahr", "bundesland", "unfaelle", rate.alias("unfaelle_je_100k"))
            .orderBy(F.col("jahr").asc_nulls_first(), "bundesland"))


def mode_yearly_trend(ds_modes: DataFrame, filters: Filters = None) -> DataFrame:
    """Involvements and fatal involvements per mode and year."""
    return modes_dataset(ds_modes).query(
        ["jahr", "verkehrsmittel"], ["beteiligungen", "toedliche", "toedliche_beteiligung"], filters,
        order=[F.col("jahr").asc_nulls_first(), F.col("verkehrsmittel").asc_nulls_first()])


def fatality_by_mode_year(ds_modes: DataFrame, filters: Filters = None) -> DataFrame:
    """Fatal involvement share per short mode label and year."""
    return modes_dataset(ds_modes).query(
        ["jahr", "verkehrsmittel_kurz"], ["beteiligungen", "toedliche", "toedliche_beteiligung"],
        filters,
        order=[F.col("jahr").asc_nulls_first(), F.col("verkehrsmittel_kurz").asc_nulls_first()])


def mode_share_by_state(ds_modes: DataFrame, filters: Filters = None) -> DataFrame:
    """Each mode's share of its state's involvements; the shares of a state sum to 100."""
    per_mode = modes_dataset(ds_modes).query(["bundesland", "verkehrsmittel"], ["beteiligungen"],
                                             filters)
    state_total = F.sum("beteiligungen").over(Window.partitionBy("bundesland"))
    return (per_mode.withColumn(
        "anteil_pct",
        F.try_divide(F.lit(100.0) * F.col("beteiligungen").cast("double"), state_total.cast("double")))
        .orderBy(F.col("bundesland").asc_nulls_first(), F.col("verkehrsmittel").asc_nulls_first()))


# -- dashboard queries in plain SQL (DuckDB dialect), over the dataset statements ----------
_WEEKDAY_ABBR = """CASE wochentag_nr WHEN 1 THEN 'So' WHEN 2 THEN 'Mo' WHEN 3 THEN 'Di'
  WHEN 4 THEN 'Mi' WHEN 5 THEN 'Do' WHEN 6 THEN 'Fr' WHEN 7 THEN 'Sa' END"""
_MODE_SHORT = """CASE verkehrsmittel WHEN 'Fahrrad' THEN 'Rad' WHEN 'PKW' THEN 'PKW'
  WHEN 'Fußgänger' THEN 'Fuß' WHEN 'Motorrad' THEN 'Moto' WHEN 'Güterkraftfahrzeug' THEN 'LKW'
  WHEN 'Sonstige' THEN 'Sonst' ELSE verkehrsmittel END"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""
SELECT stunde, {_WEEKDAY_ABBR} AS wochentag_kuerzel, CAST(sum(unfaelle) AS BIGINT) AS unfaelle
FROM ({DS_UNFAELLE_SQL}) d GROUP BY 1, 2
"""

YEARLY_TREND_SQL = f"""
SELECT jahr, CAST(sum(unfaelle) AS BIGINT) AS unfaelle FROM ({DS_UNFAELLE_SQL}) d GROUP BY jahr
"""

TOTAL_ACCIDENTS_SQL = f"SELECT CAST(sum(unfaelle) AS BIGINT) AS unfaelle FROM ({DS_UNFAELLE_SQL}) d"

TOTAL_FATAL_ACCIDENTS_SQL = f"SELECT CAST(sum(toedliche) AS BIGINT) AS toedliche FROM ({DS_UNFAELLE_SQL}) d"

FATALITY_RATE_SQL = f"""
SELECT 100.0 * CAST(sum(toedliche) AS DOUBLE) / nullif(CAST(sum(unfaelle) AS DOUBLE), 0)
       AS anteil_toedlich_pct
FROM ({DS_UNFAELLE_SQL}) d
"""

_STATE_RATE = """100000.0 * CAST(sum(unfaelle) AS DOUBLE) / CAST(max(einwohner) AS DOUBLE)
       / nullif(CAST(count(DISTINCT jahr) AS DOUBLE), 0)"""

STATE_RATE_PER_100K_SQL = f"""
SELECT bundesland, {_STATE_RATE} AS unfaelle_je_100k
FROM ({DS_BUNDESLAND_SQL}) d GROUP BY bundesland
"""

FILTERED_STATE_RATE_PER_100K_SQL = f"""
SELECT bundesland, {_STATE_RATE} AS unfaelle_je_100k
FROM ({DS_BUNDESLAND_SQL}) d WHERE jahr IN (2023, 2024) GROUP BY bundesland
"""

STATE_RATE_SPREAD_SQL = f"""
SELECT max(unfaelle_je_100k) / nullif(min(unfaelle_je_100k), 0) AS faktor
FROM ({STATE_RATE_PER_100K_SQL}) r
"""

INVOLVEMENTS_BY_MODE_SQL = f"""
SELECT {_MODE_SHORT} AS verkehrsmittel_kurz, CAST(sum(beteiligungen) AS BIGINT) AS beteiligungen
FROM ({DS_VERKEHRSMITTEL_SQL}) d GROUP BY 1
"""

FATALITY_RATE_BY_MODE_SQL = f"""
SELECT {_MODE_SHORT} AS verkehrsmittel_kurz,
       100.0 * CAST(sum(toedliche) AS DOUBLE) / nullif(CAST(sum(beteiligungen) AS DOUBLE), 0)
       AS toedliche_beteiligung
FROM ({DS_VERKEHRSMITTEL_SQL}) d GROUP BY 1
"""

FILTERED_MODE_FATALITY_SQL = f"""
SELECT {_MODE_SHORT} AS verkehrsmittel_kurz, CAST(sum(beteiligungen) AS BIGINT) AS beteiligungen,
       100.0 * CAST(sum(toedliche) AS DOUBLE) / nullif(CAST(sum(beteiligungen) AS DOUBLE), 0)
       AS toedliche_beteiligung
FROM ({DS_VERKEHRSMITTEL_SQL}) d WHERE bundesland IN ('Bayern', 'Nordrhein-Westfalen') GROUP BY 1
"""

ACCIDENT_TYPES_BY_MODE_SQL = f"""
SELECT unfalltyp, {_MODE_SHORT} AS verkehrsmittel_kurz, CAST(sum(beteiligungen) AS BIGINT) AS beteiligungen
FROM ({DS_VERKEHRSMITTEL_SQL}) d GROUP BY 1, 2
"""

FILTERED_HEATMAP_SQL = f"""
SELECT stunde, {_WEEKDAY_ABBR} AS wochentag_kuerzel, CAST(sum(unfaelle) AS BIGINT) AS unfaelle
FROM ({DS_UNFAELLE_SQL}) d WHERE jahr IN (2025) AND bundesland IN ('Berlin') GROUP BY 1, 2
"""

FATALITY_BY_STATE_YEAR_SQL = f"""
SELECT jahr, bundesland, CAST(sum(unfaelle) AS BIGINT) AS unfaelle, CAST(sum(toedliche) AS BIGINT) AS toedliche,
       100.0 * CAST(sum(toedliche) AS DOUBLE) / nullif(CAST(sum(unfaelle) AS DOUBLE), 0) AS anteil_toedlich_pct
FROM ({DS_UNFAELLE_SQL}) d GROUP BY jahr, bundesland
"""

MONTHLY_TREND_SQL = f"""
SELECT jahr, monat, CAST(sum(unfaelle) AS BIGINT) AS unfaelle, CAST(sum(toedliche) AS BIGINT) AS toedliche
FROM ({DS_UNFAELLE_SQL}) d GROUP BY jahr, monat
"""

STATE_YEAR_RATE_PER_100K_SQL = f"""
SELECT jahr, bundesland, unfaelle, 100000.0 * CAST(unfaelle AS DOUBLE) / CAST(einwohner AS DOUBLE)
       AS unfaelle_je_100k
FROM ({DS_BUNDESLAND_SQL}) d
"""

MODE_YEARLY_TREND_SQL = f"""
SELECT jahr, verkehrsmittel, CAST(sum(beteiligungen) AS BIGINT) AS beteiligungen,
       CAST(sum(toedliche) AS BIGINT) AS toedliche,
       100.0 * CAST(sum(toedliche) AS DOUBLE) / nullif(CAST(sum(beteiligungen) AS DOUBLE), 0)
       AS toedliche_beteiligung
FROM ({DS_VERKEHRSMITTEL_SQL}) d GROUP BY jahr, verkehrsmittel
"""

FATALITY_BY_MODE_YEAR_SQL = f"""
SELECT jahr, {_MODE_SHORT} AS verkehrsmittel_kurz, CAST(sum(beteiligungen) AS BIGINT) AS beteiligungen,
       CAST(sum(toedliche) AS BIGINT) AS toedliche,
       100.0 * CAST(sum(toedliche) AS DOUBLE) / nullif(CAST(sum(beteiligungen) AS DOUBLE), 0)
       AS toedliche_beteiligung
FROM ({DS_VERKEHRSMITTEL_SQL}) d GROUP BY 1, 2
"""

MODE_SHARE_BY_STATE_SQL = f"""
SELECT bundesland, verkehrsmittel, CAST(sum(beteiligungen) AS BIGINT) AS beteiligungen,
       100.0 * CAST(sum(beteiligungen) AS DOUBLE)
         / CAST(sum(sum(beteiligungen)) OVER (PARTITION BY bundesland) AS DOUBLE) AS anteil_pct
FROM ({DS_VERKEHRSMITTEL_SQL}) d GROUP BY bundesland, verkehrsmittel
"""
