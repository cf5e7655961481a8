"""Analyses over silver and the bridge that go beyond the dashboard tiles.

Every query is a single aggregate pass (with map-side partial aggregation) followed, where
needed, by work on the small aggregated result: ranking windows, year-over-year joins and
unpivots touch hundreds of rows, never the fact table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions.columns import decode
from crashlake.operators.geo import grid_counts, in_box, within_bbox
from crashlake.operators.joins import enrich
from crashlake.operators.ranking import top_n, top_n_per_group
from crashlake.operators.reshape import all_false, any_flag, exactly_one
from crashlake.plans import codebook as cb
from crashlake.plans.datasets import weekday_abbreviation
from crashlake.sources.tables import stage

FLAGS = list(cb.MODES)


def _is_fatal() -> Column:
    return F.coalesce(F.col("ist_toedlich"), F.lit(False))


def _counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("unfaelle"), F.count_if(_is_fatal()).alias("toedliche")]


def _share(num: str = "toedliche", den: str = "unfaelle", name: str = "anteil_toedlich_pct") -> Column:
    return F.try_divide(F.lit(100.0) * F.col(num).cast("double"), F.col(den).cast("double")).alias(name)


# State labels in ascending order; aggregating a label's position instead of the label keeps
# the aggregate on fixed-width values (hash aggregation, no sort of the rows).
_STATE_ORDER = sorted(cb.STATES.values())


def _min_state_label() -> Column:
    """Smallest non-NULL state label of a group, computed on label positions."""
    return decode(F.min(decode("bundesland", {lbl: i for i, lbl in enumerate(_STATE_ORDER)})),
                  dict(enumerate(_STATE_ORDER)))


def district_accidents(silver: DataFrame) -> DataFrame:
    """Accidents and fatal accidents per district and year, with the district's state label
    (the smallest non-NULL label if rows disagree)."""
    return (silver.groupBy("kreis_ags", "jahr")
            .agg(_min_state_label().alias("bundesland"), *_counts())
            .select("kreis_ags", "jahr", "bundesland", "unfaelle", "toedliche")
            .orderBy(F.col("kreis_ags").asc_nulls_first(), F.col("jahr").asc_nulls_first()))


def top_districts_per_year(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` districts with most accidents per year (ties by district key)."""
    per_district = (silver.where(F.col("jahr").isNotNull() & F.col("kreis_ags").isNotNull())
                    .groupBy("jahr", "kreis_ags").agg(*_counts()))
    ranked = top_n_per_group(per_district, ["jahr"],
                             [F.col("unfaelle").desc(), F.col("kreis_ags").asc()], n)
    return (ranked.select("jahr", F.col("rang").cast("int").alias("rang"), "kreis_ags",
                          "unfaelle", "toedliche")
            .orderBy("jahr", "rang"))


def grid_hotspots(silver: DataFrame, n: int = 20, digits: int = 1,
                  box: Mapping = cb.GERMANY_BOX) -> DataFrame:
    """The ``n`` grid cells with most fatal accidents over all years and states."""
    inside = within_bbox(silver.select("lat", "lon", "ist_toedlich"), "lat", "lon", box)
    cells = grid_counts(inside, "lat", "lon", [], [F.count_if(_is_fatal()).alias("toedliche")],
                        digits=digits, count_col="unfaelle")
    order = [F.col("toedliche").desc(), F.col("unfaelle").desc(), F.col("lat").asc(), F.col("lon").asc()]
    ranked = top_n(cells, order, n)
    return (ranked.select(F.col("rang").cast("int").alias("rang"), "lat", "lon", "unfaelle", "toedliche")
            .orderBy("rang"))


def yearly_change_by_state(silver: DataFrame) -> DataFrame:
    """Accidents per state and year with the previous year's count and the change in percent."""
    per_year = (silver.where(F.col("jahr").isNotNull() & F.col("bundesland").isNotNull())
                .groupBy("bundesland", "jahr").agg(F.count(F.lit(1)).alias("unfaelle")))
    previous = per_year.select("bundesland", (F.col("jahr") + 1).alias("jahr"),
                               F.col("unfaelle").alias("vorjahr"))
    out = per_year.join(previous, ["bundesland", "jahr"], "left")
    change = F.try_divide(F.lit(100.0) * (F.col("unfaelle") - F.col("vorjahr")).cast("double"),
                          F.col("vorjahr").cast("double"))
    return (out.select("bundesland", "jahr", "unfaelle", "vorjahr", change.alias("aenderung_pct"))
            .orderBy("bundesland", "jahr"))


def mode_pair_matrix(silver: DataFrame) -> DataFrame:
    """Accidents involving both modes of every ordered pair of different modes.

    One pass computes all pair counts as conditional aggregates (15 unordered pairs, two
    counts each); the one-row result is then unpivoted and mirrored.  No row is exploded.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(FLAGS):
        for b in FLAGS[i + 1:]:
            both = F.coalesce(F.col(a) & F.col(b), F.lit(False))
            aggs += [F.count_if(both).alias(f"n_{a}_{b}"), F.count_if(both & _is_fatal()).alias(f"t_{a}_{b}")]
            pairs.append((a, b))
    wide = silver.agg(*aggs)
    entries = []
    for a, b in pairs:
        for x, y in ((a, b), (b, a)):
            entries.append(F.struct(F.lit(cb.MODES[x]).alias("verkehrsmittel_a"),
                                    F.lit(cb.MODES[y]).alias("verkehrsmittel_b"),
                                    F.col(f"n_{a}_{b}").alias("unfaelle"),
                                    F.col(f"t_{a}_{b}").alias("toedliche")))
    return (wide.select(F.inline(F.array(*entries))).where(F.col("unfaelle") > 0)
            .orderBy("verkehrsmittel_a", "verkehrsmittel_b"))


def single_mode_accidents(silver: DataFrame) -> DataFrame:
    """Accidents with exactly one mode involved, per mode, with their fatal share."""
    aggs = []
    for f in FLAGS:
        only = exactly_one(FLAGS, f)
        aggs += [F.count_if(only).alias(f"n_{f}"), F.count_if(only & _is_fatal()).alias(f"t_{f}")]
    wide = silver.agg(*aggs)
    entries = [F.struct(F.lit(cb.MODES[f]).alias("verkehrsmittel"), F.col(f"n_{f}").alias("unfaelle"),
                        F.col(f"t_{f}").alias("toedliche")) for f in FLAGS]
    return (wide.select(F.inline(F.array(*entries))).where(F.col("unfaelle") > 0)
            .select("verkehrsmittel", "unfaelle", "toedliche", _share())
            .orderBy(F.col("unfaelle").desc(), "verkehrsmittel"))


def mode_heatmap(bridge: DataFrame) -> DataFrame:
    """Involvements by mode, hour and two-letter weekday."""
    return (bridge.groupBy("verkehrsmittel", "stunde", weekday_abbreviation().alias("wochentag_kuerzel"))
            .agg(F.count(F.lit(1)).alias("beteiligungen"))
            .orderBy(F.col("verkehrsmittel").asc_nulls_first(), F.col("stunde").asc_nulls_first(),
                     F.col("wochentag_kuerzel").asc_nulls_first()))


def _rates_by(silver: DataFrame, keys: list[str]) -> DataFrame:
    return (silver.groupBy(*keys).agg(*_counts())
            .select(*keys, "unfaelle", "toedliche", _share())
            .orderBy(*[F.col(k).asc_nulls_first() for k in keys]))


def fatality_by_daypart(silver: DataFrame) -> DataFrame:
    """Accidents, fatal accidents and fatal share by part of day and weekend."""
    return _rates_by(silver, ["tageszeit", "ist_wochenende"])


def fatality_by_light_road(silver: DataFrame) -> DataFrame:
    """Accidents, fatal accidents and fatal share by light and road surface."""
    return _rates_by(silver, ["lichtverhaeltnisse", "strassenzustand"])


def fatality_by_accident_type(silver: DataFrame) -> DataFrame:
    """Accidents, severity mix and fatal share per accident type."""
    cat = F.col("unfallkategorie")
    return (silver.groupBy("unfalltyp").agg(
        F.count(F.lit(1)).alias("unfaelle"),
        F.count_if(cat == cb.SEVERITIES[1]).alias("toedliche"),
        F.count_if(cat == cb.SEVERITIES[2]).alias("schwer"),
        F.count_if(cat == cb.SEVERITIES[3]).alias("leicht"))
        .select("unfalltyp", "unfaelle", "toedliche", "schwer", "leicht", _share())
        .orderBy(F.col("unfalltyp").asc_nulls_first()))


def coordinate_quality_by_state(silver: DataFrame, box: Mapping = cb.GERMANY_BOX) -> DataFrame:
    """Per state: positions unreadable, at 0/0, outside the box, or usable."""
    lat, lon = F.col("lat"), F.col("lon")
    missing = lat.isNull() | lon.isNull()
    zero = (lat == 0) & (lon == 0)
    inside = in_box("lat", "lon", box)
    return (silver.groupBy("bundesland").agg(
        F.count(F.lit(1)).alias("zeilen"),
        F.count_if(missing).alias("ohne"),
        F.count_if(~missing & zero).alias("null_null"),
        F.count_if(~missing & ~zero & ~inside).alias("ausserhalb"),
        F.count_if(inside).alias("im_rahmen"))
        .orderBy(F.col("bundesland").asc_nulls_first()))


def accidents_without_flag(silver: DataFrame) -> DataFrame:
    """Accidents naming no mode: all flags false ('ohne_flag') or some unknown ('unbestimmt')."""
    no_true = ~F.coalesce(any_flag(FLAGS), F.lit(False))
    status = F.when(F.coalesce(all_false(FLAGS), F.lit(False)), F.lit("ohne_flag")).otherwise(F.lit("unbestimmt"))
    return (silver.where(no_true)
            .select("unfall_id", "jahr", "bundesland", "quelldatei", status.alias("status")))


def approx_grid_cells_by_year(silver: DataFrame, digits: int = 1, box: Mapping = cb.GERMANY_BOX,
                              rsd: float = 0.01) -> DataFrame:
    """Estimated occupied grid cells per year (HyperLogLog++, about ``rsd`` relative error)."""
    inside = within_bbox(silver.select("jahr", "lat", "lon"), "lat", "lon", box)
    cell = F.xxhash64(F.round("lat", digits), F.round("lon", digits))
    return (inside.groupBy("jahr")
            .agg(F.approx_count_distinct(cell, rsd).cast("double").alias("zellen_ungefaehr"))
            .orderBy(F.col("jahr").asc_nulls_first()))


# -- analyses in plain SQL (DuckDB dialect) over ``unfall_roh`` ------------------------------
_S = "silver s"
_B = "beteiligte b"
_FATAL = "CAST(count(*) FILTER (WHERE ist_toedlich) AS BIGINT)"
_SHARE = "100.0 * CAST(count(*) FILTER (WHERE ist_toedlich) AS DOUBLE) / CAST(count(*) AS DOUBLE)"

DISTRICT_ACCIDENTS_SQL = f"""
SELECT kreis_ags, jahr, min(bundesland) AS bundesland, CAST(count(*) AS BIGINT) AS unfaelle,
       {_FATAL} AS toedliche
FROM {_S} GROUP BY kreis_ags, jahr
"""

TOP_DISTRICTS_PER_YEAR_SQL = f"""
SELECT jahr, CAST(rang AS INTEGER) AS rang, kreis_ags, unfaelle, toedliche FROM (
  SELECT jahr, kreis_ags, unfaelle, toedliche,
         row_number() OVER (PARTITION BY jahr ORDER BY unfaelle DESC, kreis_ags) AS rang
  FROM (SELECT jahr, kreis_ags, CAST(count(*) AS BIGINT) AS unfaelle, {_FATAL} AS toedliche
        FROM {_S} WHERE jahr IS NOT NULL AND kreis_ags IS NOT NULL GROUP BY jahr, kreis_ags) a
) r WHERE rang <= 10
"""

GRID_HOTSPOTS_SQL = f"""
SELECT CAST(rang AS INTEGER) AS rang, lat, lon, unfaelle, toedliche FROM (
  SELECT lat, lon, unfaelle, toedliche,
         row_number() OVER (ORDER BY toedliche DESC, unfaelle DESC, lat, lon) AS rang
  FROM (SELECT CAST(round(CAST(lat AS DECIMAL(38, 12)), 1) AS DOUBLE) AS lat, CAST(round(CAST(lon AS DECIMAL(38, 12)), 1) AS DOUBLE) AS lon,
               CAST(count(*) AS BIGINT) AS unfaelle, {_FATAL} AS toedliche
        FROM {_S} WHERE lat BETWEEN 47 AND 56 AND lon BETWEEN 5 AND 16 GROUP BY 1, 2) c
) r WHERE rang <= 20
"""

YEARLY_CHANGE_BY_STATE_SQL = f"""
WITH y AS (SELECT bundesland, jahr, CAST(count(*) AS BIGINT) AS unfaelle FROM {_S}
           WHERE jahr IS NOT NULL AND bundesland IS NOT NULL GROUP BY bundesland, jahr)
SELECT a.bundesland, a.jahr, a.unfaelle, p.unfaelle AS vorjahr,
       100.0 * CAST(a.unfaelle - p.unfaelle AS DOUBLE) / CAST(p.unfaelle AS DOUBLE) AS aenderung_pct
FROM y a LEFT JOIN y p ON a.bundesland = p.bundesland AND p.jahr = a.jahr - 1
"""

MODE_PAIR_MATRIX_SQL = "WITH s AS (SELECT * FROM " + _S + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{cb.MODES[a]}' AS verkehrsmittel_a, '{cb.MODES[b]}' AS verkehrsmittel_b, "
    f"CAST(count(*) FILTER (WHERE {a} AND {b}) AS BIGINT) AS unfaelle, "
    f"CAST(count(*) FILTER (WHERE {a} AND {b} AND ist_toedlich) AS BIGINT) AS toedliche "
    f"FROM s HAVING count(*) FILTER (WHERE {a} AND {b}) > 0"
    for a in cb.MODES for b in cb.MODES if a != b
)

SINGLE_MODE_ACCIDENTS_SQL = f"""
SELECT verkehrsmittel, CAST(count(*) AS BIGINT) AS unfaelle, {_FATAL} AS toedliche, {_SHARE} AS anteil_toedlich_pct
FROM (SELECT CASE
        WHEN ist_rad AND NOT ist_pkw AND NOT ist_fuss AND NOT ist_krad AND NOT ist_lkw AND NOT ist_sonstige THEN 'Fahrrad'
        WHEN ist_pkw AND NOT ist_rad AND NOT ist_fuss AND NOT ist_krad AND NOT ist_lkw AND NOT ist_sonstige THEN 'PKW'
        WHEN ist_fuss AND NOT ist_rad AND NOT ist_pkw AND NOT ist_krad AND NOT ist_lkw AND NOT ist_sonstige THEN 'Fußgänger'
        WHEN ist_krad AND NOT ist_rad AND NOT ist_pkw AND NOT ist_fuss AND NOT ist_lkw AND NOT ist_sonstige THEN 'Motorrad'
        WHEN ist_lkw AND NOT ist_rad AND NOT ist_pkw AND NOT ist_fuss AND NOT ist_krad AND NOT ist_sonstige THEN 'Güterkraftfahrzeug'
        WHEN ist_sonstige AND NOT ist_rad AND NOT ist_pkw AND NOT ist_fuss AND NOT ist_krad AND NOT ist_lkw THEN 'Sonstige'
      END AS verkehrsmittel, ist_toedlich FROM {_S}) t
WHERE verkehrsmittel IS NOT NULL GROUP BY verkehrsmittel
"""

MODE_HEATMAP_SQL = f"""
SELECT verkehrsmittel, stunde, CASE wochentag_nr WHEN 1 THEN 'So' WHEN 2 THEN 'Mo' WHEN 3 THEN 'Di'
  WHEN 4 THEN 'Mi' WHEN 5 THEN 'Do' WHEN 6 THEN 'Fr' WHEN 7 THEN 'Sa' END AS wochentag_kuerzel,
  CAST(count(*) AS BIGINT) AS beteiligungen
FROM {_B} GROUP BY 1, 2, 3
"""

FATALITY_BY_DAYPART_SQL = f"""
SELECT tageszeit, ist_wochenende, CAST(count(*) AS BIGINT) AS unfaelle, {_FATAL} AS toedliche,
       {_SHARE} AS anteil_toedlich_pct
FROM {_S} GROUP BY tageszeit, ist_wochenende
"""

FATALITY_BY_LIGHT_ROAD_SQL = f"""
SELECT lichtverhaeltnisse, strassenzustand, CAST(count(*) AS BIGINT) AS unfaelle, {_FATAL} AS toedliche,
       {_SHARE} AS anteil_toedlich_pct
FROM {_S} GROUP BY lichtverhaeltnisse, strassenzustand
"""

FATALITY_BY_ACCIDENT_TYPE_SQL = f"""
SELECT unfalltyp, CAST(count(*) AS BIGINT) AS unfaelle,
       CAST(count(*) FILTER (WHERE unfallkategorie = 'Getötete') AS BIGINT) AS toedliche,
       CAST(count(*) FILTER (WHERE unfallkategorie = 'Schwerverletzte') AS BIGINT) AS schwer,
       CAST(count(*) FILTER (WHERE unfallkategorie = 'Leichtverletzte') AS BIGINT) AS leicht,
       100.0 * CAST(count(*) FILTER (WHERE unfallkategorie = 'Getötete') AS DOUBLE) / CAST(count(*) AS DOUBLE)
         AS anteil_toedlich_pct
FROM {_S} GROUP BY unfalltyp
"""

COORDINATE_QUALITY_BY_STATE_SQL = f"""
SELECT bundesland, CAST(count(*) AS BIGINT) AS zeilen,
  CAST(count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS BIGINT) AS ohne,
  CAST(count(*) FILTER (WHERE lat = 0 AND lon = 0) AS BIGINT) AS null_null,
  CAST(count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
    AND NOT (lat BETWEEN 47 AND 56 AND lon BETWEEN 5 AND 16)) AS BIGINT) AS ausserhalb,
  CAST(count(*) FILTER (WHERE lat BETWEEN 47 AND 56 AND lon BETWEEN 5 AND 16) AS BIGINT) AS im_rahmen
FROM {_S} GROUP BY bundesland
"""

ACCIDENTS_WITHOUT_FLAG_STATUS_SQL = f"""
SELECT jahr, bundesland, quelldatei,
  CASE WHEN ist_rad IS NULL OR ist_pkw IS NULL OR ist_fuss IS NULL OR ist_krad IS NULL
         OR ist_lkw IS NULL OR ist_sonstige IS NULL THEN 'unbestimmt' ELSE 'ohne_flag' END AS status
FROM {_S}
WHERE NOT coalesce(ist_rad OR ist_pkw OR ist_fuss OR ist_krad OR ist_lkw OR ist_sonstige, false)
"""


def severity_by_state_year(silver: DataFrame) -> DataFrame:
    """Accidents by worst outcome (killed, seriously, slightly injured) per state and year."""
    cat = F.col("unfallkategorie")
    return (silver.groupBy("jahr", "bundesland").agg(
        F.count(F.lit(1)).alias("unfaelle"),
        F.count_if(cat == cb.SEVERITIES[1]).alias("toedliche"),
        F.count_if(cat == cb.SEVERITIES[2]).alias("schwer"),
        F.count_if(cat == cb.SEVERITIES[3]).alias("leicht"))
        .orderBy(F.col("jahr").asc_nulls_first(), F.col("bundesland").asc_nulls_first()))


def hourly_share_by_mode(bridge: DataFrame) -> DataFrame:
    """Each mode's involvements per hour of day and their share of the mode's involvements,
    to compare the daily rhythm of cyclists, pedestrians and motor vehicles."""
    per_hour = bridge.groupBy("verkehrsmittel", "stunde").agg(F.count(F.lit(1)).alias("beteiligungen"))
    mode_total = F.sum("beteiligungen").over(Window.partitionBy("verkehrsmittel"))
    share = F.try_divide(F.lit(100.0) * F.col("beteiligungen").cast("double"), mode_total.cast("double"))
    return (per_hour.withColumn("anteil_pct", share)
            .orderBy(F.col("verkehrsmittel").asc_nulls_first(), F.col("stunde").asc_nulls_first()))


SEVERITY_BY_STATE_YEAR_SQL = f"""
SELECT jahr, bundesland, CAST(count(*) AS BIGINT) AS unfaelle,
       CAST(count(*) FILTER (WHERE unfallkategorie = 'Getötete') AS BIGINT) AS toedliche,
       CAST(count(*) FILTER (WHERE unfallkategorie = 'Schwerverletzte') AS BIGINT) AS schwer,
       CAST(count(*) FILTER (WHERE unfallkategorie = 'Leichtverletzte') AS BIGINT) AS leicht
FROM {_S} GROUP BY jahr, bundesland
"""

HOURLY_SHARE_BY_MODE_SQL = f"""
SELECT verkehrsmittel, stunde, CAST(count(*) AS BIGINT) AS beteiligungen,
       100.0 * CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY verkehrsmittel) AS DOUBLE)
         AS anteil_pct
FROM {_B} GROUP BY verkehrsmittel, stunde
"""


def coordinate_outliers_by_district(silver: DataFrame, max_km: float = 50.0,
                                    box: Mapping = cb.GERMANY_BOX) -> DataFrame:
    """Per district: positions lying more than ``max_km`` from the district's median position,
    a sign of swapped or mistyped coordinates that the box test alone does not catch.

    Medians come from mergeable quantile sketches (``percentile_approx``), so a large district
    never has to hold all its positions in one task.  The medians, one row per district, are
    stored, so that Spark sees how small they are and broadcasts them.  Distances use a flat
    projection, accurate to well under a kilometre at district scale.
    """
    inside = within_bbox(silver.select("kreis_ags", "bundesland", "lat", "lon"), "lat", "lon", box) \
        .where(F.col("kreis_ags").isNotNull())
    centres = stage(inside.groupBy("kreis_ags").agg(
        F.percentile_approx("lat", 0.5, 1000).alias("median_lat"),
        F.percentile_approx("lon", 0.5, 1000).alias("median_lon")), "district_medians")
    dy = (F.col("lat") - F.col("median_lat")) * F.lit(110.574)
    dx = (F.col("lon") - F.col("median_lon")) * F.lit(111.320) * F.cos(F.radians("median_lat"))
    dist = F.sqrt(dx * dx + dy * dy)
    return (inside.join(centres, "kreis_ags").withColumn("__km", dist)
            .groupBy("kreis_ags", "median_lat", "median_lon").agg(
                _min_state_label().alias("bundesland"),
                F.count(F.lit(1)).alias("zeilen"),
                F.count_if(F.col("__km") > max_km).alias("ausreisser"),
                F.max("__km").alias("max_abstand_km"))
            .select("kreis_ags", "bundesland", "zeilen", "median_lat", "median_lon", "ausreisser",
                    "max_abstand_km")
            .orderBy(F.col("ausreisser").desc(), "kreis_ags"))


def district_rate_per_100k(silver: DataFrame, population: DataFrame) -> DataFrame:
    """Yearly accidents per 100,000 residents by district, highest first.

    District keys must match exactly; accidents of other districts drop out.  The rate is NULL
    without residents or without a known year."""
    per_year = silver.groupBy("kreis_ags", "jahr").agg(F.count(F.lit(1)).alias("n"))
    joined = enrich(per_year, population.select("kreis_ags", "einwohner"), "kreis_ags")
    totals = joined.groupBy("kreis_ags").agg(F.max("einwohner").alias("einwohner"), F.sum("n").alias("unfaelle"),
                                             F.count_distinct("jahr").alias("jahre"))
    rate = F.try_divide(F.try_divide(F.lit(100000.0) * F.col("unfaelle"), F.col("einwohner").cast("double")),
                        F.col("jahre").cast("double"))
    return (totals.select("kreis_ags", "einwohner", "unfaelle", rate.alias("unfaelle_je_100k"))
            .orderBy(F.col("unfaelle_je_100k").desc_nulls_last(), "kreis_ags"))


DISTRICT_RATE_PER_100K_SQL = """
SELECT s.kreis_ags, max(e.einwohner) AS einwohner, CAST(count(*) AS BIGINT) AS unfaelle,
       100000.0 * CAST(count(*) AS DOUBLE) / nullif(max(e.einwohner), 0) / nullif(count(DISTINCT s.jahr), 0)
         AS unfaelle_je_100k
FROM silver s JOIN einwohner_kreis e ON s.kreis_ags = e.kreis_ags
GROUP BY s.kreis_ags
"""
