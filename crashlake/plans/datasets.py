"""Serving datasets: additive counts by dimension, small enough for any dashboard query.

Each dataset is one hash aggregate over silver or the bridge.  Partial aggregation runs in
the scan's stage, so a hot key (one district holds a tenth of all rows) is combined before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions.columns import decode
from crashlake.operators.geo import grid_counts, within_bbox
from crashlake.operators.joins import enrich
from crashlake.operators.measures import Dataset, per_capita, ratio, sum_long
from crashlake.plans import codebook as cb

ACCIDENT_KEYS = ["jahr", "monat", "wochentag", "wochentag_nr", "stunde", "bundesland"]
MODE_KEYS = ["jahr", "bundesland", "verkehrsmittel", "unfalltyp"]
CELL_KEYS = ["jahr", "bundesland", "lat", "lon"]
#: Map cells with fewer accidents in a year and state are left out.
LEAST_IN_CELL = 5


def _fatal() -> F.Column:
    return F.count_if(F.coalesce(F.col("ist_toedlich"), F.lit(False))).alias("toedliche")


def add_up(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts by ``keys`` from finer ones, or from those of several parts of a table."""
    names = [c for c in counts.columns if c in ("unfaelle", "beteiligungen", "toedliche")]
    return counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in names])


def dataset_accidents(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``ds_unfaelle``: accidents and fatal accidents by year, month, weekday, hour, state.

    Here and below, ``by`` names further columns to count by."""
    return silver.groupBy(*by, *ACCIDENT_KEYS).agg(F.count(F.lit(1)).alias("unfaelle"), _fatal())


def dataset_modes(bridge: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``ds_verkehrsmittel``: involvements (not accidents) by year, state, mode, type."""
    return bridge.groupBy(*by, *MODE_KEYS).agg(F.count(F.lit(1)).alias("beteiligungen"), _fatal())


def dataset_geo_grid(silver: DataFrame, min_count: int = LEAST_IN_CELL, digits: int = 1,
                     box: Mapping = cb.GERMANY_BOX, by: Sequence[str] = ()) -> DataFrame:
    """``ds_karte``: accidents per year, state and grid cell inside the box.

    The box is tested on unrounded coordinates; cells below ``min_count`` accidents are
    dropped per year and state.  Never take totals from this dataset.
    """
    inside = within_bbox(silver.select(*by, *CELL_KEYS, "ist_toedlich"),
                         "lat", "lon", box)
    out = grid_counts(inside, "lat", "lon", [*by, "jahr", "bundesland"], [_fatal()], digits=digits,
                      min_count=min_count, count_col="unfaelle")
    return out.select(*by, *CELL_KEYS, "unfaelle", "toedliche")


def dataset_states(silver: DataFrame, population: DataFrame) -> DataFrame:
    """``ds_bundesland``: accidents per year and state with the state's population.

    The join is exact on the state name; unmatched and NULL states drop out.  Silver is
    aggregated to (year, state) before the join, so the join sees a few hundred rows.
    """
    per_state = (silver.groupBy("jahr", "bundesland")
                 .agg(F.count(F.lit(1)).alias("unfaelle"), _fatal()))
    return with_residents(per_state, population)


def with_residents(per_state: DataFrame, population: DataFrame) -> DataFrame:
    """Yearly accidents of each state with its population."""
    joined = enrich(per_state, population.select("bundesland", "einwohner"), "bundesland")
    return joined.select("jahr", "bundesland", "einwohner", "unfaelle", "toedliche")


def population_table(spark: SparkSession, rows: Mapping[str, int]) -> DataFrame:
    """A population table from state names and their residents."""
    return spark.createDataFrame(list(rows.items()), "bundesland string, einwohner int")


def weekday_abbreviation(shifted: bool = False) -> F.Column:
    """Two-letter weekday from ``wochentag_nr`` (1 = Sunday); ``shifted`` reproduces the old
    dashboard labels that call 1 Monday."""
    return decode("wochentag_nr", cb.WEEKDAY_ABBREVIATIONS_SHIFTED if shifted else cb.WEEKDAY_ABBREVIATIONS)


def mode_short_label() -> F.Column:
    """Short dashboard label of ``verkehrsmittel``; unknown values pass through."""
    return decode("verkehrsmittel", cb.MODE_SHORT, default="passthrough")


def accidents_dataset(df: DataFrame, shifted_weekdays: bool = False) -> Dataset:
    """``ds_unfaelle`` with its calculated weekday abbreviation and fatal-share measure.
    ``shifted_weekdays`` reproduces the old dashboard labels (1 labelled Monday)."""
    return Dataset(
        df,
        dimensions={"wochentag_kuerzel": weekday_abbreviation(shifted_weekdays)},
        measures={"unfaelle": lambda: sum_long("unfaelle"),
                  "toedliche": lambda: sum_long("toedliche"),
                  "anteil_toedlich_pct": lambda: ratio("toedliche", "unfaelle")},
    )


def modes_dataset(df: DataFrame) -> Dataset:
    """``ds_verkehrsmittel`` with the short mode label and the fatal involvement share."""
    return Dataset(
        df,
        dimensions={"verkehrsmittel_kurz": mode_short_label()},
        measures={"beteiligungen": lambda: sum_long("beteiligungen"),
                  "toedliche": lambda: sum_long("toedliche"),
                  "toedliche_beteiligung": lambda: ratio("toedliche", "beteiligungen")},
    )


def states_dataset(df: DataFrame) -> Dataset:
    """``ds_bundesland`` with the yearly per-capita rate, valid only per state."""
    return Dataset(
        df,
        measures={"unfaelle": lambda: sum_long("unfaelle"),
                  "toedliche": lambda: sum_long("toedliche"),
                  "unfaelle_je_100k": lambda: per_capita("unfaelle", "einwohner", "jahr")},
        unit_measures={"unfaelle_je_100k": "bundesland"},
    )


# -- the datasets in plain SQL (DuckDB dialect) over ``silver``, ``beteiligte`` and ``einwohner_land`` ----

DS_UNFAELLE_SQL = f"""
SELECT jahr, monat, wochentag, wochentag_nr, stunde, bundesland,
       CAST(count(*) AS BIGINT) AS unfaelle,
       CAST(count(*) FILTER (WHERE ist_toedlich) AS BIGINT) AS toedliche
FROM silver s
GROUP BY jahr, monat, wochentag, wochentag_nr, stunde, bundesland
"""

DS_VERKEHRSMITTEL_SQL = f"""
SELECT jahr, bundesland, verkehrsmittel, unfalltyp,
       CAST(count(*) AS BIGINT) AS beteiligungen,
       CAST(count(*) FILTER (WHERE ist_toedlich) AS BIGINT) AS toedliche
FROM beteiligte b
GROUP BY jahr, bundesland, verkehrsmittel, unfalltyp
"""

DS_KARTE_SQL = f"""
SELECT jahr, bundesland, CAST(round(CAST(lat AS DECIMAL(38, 12)), 1) AS DOUBLE) AS lat,
       CAST(round(CAST(lon AS DECIMAL(38, 12)), 1) AS DOUBLE) AS lon,
       CAST(count(*) AS BIGINT) AS unfaelle,
       CAST(count(*) FILTER (WHERE ist_toedlich) AS BIGINT) AS toedliche
FROM silver s
WHERE lat BETWEEN 47 AND 56 AND lon BETWEEN 5 AND 16
GROUP BY jahr, bundesland, round(CAST(lat AS DECIMAL(38, 12)), 1), round(CAST(lon AS DECIMAL(38, 12)), 1)
HAVING count(*) >= 5
"""

DS_BUNDESLAND_SQL = f"""
SELECT s.jahr, s.bundesland, e.einwohner,
       CAST(count(*) AS BIGINT) AS unfaelle,
       CAST(count(*) FILTER (WHERE s.ist_toedlich) AS BIGINT) AS toedliche
FROM silver s JOIN einwohner_land e ON s.bundesland = e.bundesland
GROUP BY s.jahr, s.bundesland, e.einwohner
"""
