"""Data-quality checks of the accident pipeline and the report that judges them.

Checks on bronze find missing years, stray header lines and layout drift; checks on silver
find key collisions and unmapped codes; checks on the bridge and the population join find
lost rows.  Each is one aggregate over its layer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.operators.joins import enrich, unmatched
from crashlake.operators.quality import (
    CheckReport, condition_counts, count_by, filled_counts, uniqueness,
)
from crashlake.operators.reshape import any_flag
from crashlake.plans import codebook as cb
from crashlake.sources.tables import stage

FLAGS = list(cb.MODES)

#: Accident years that the deliveries should cover, and the rows each may have, in percent of the
#: median year.
EXPECTED_YEARS = tuple(range(2019, 2026))
YEAR_BAND_PCT = (80, 120)

NULL_PROFILE = {
    "null_kategorie": "unfallkategorie", "null_typ": "unfalltyp", "null_land": "bundesland",
    "null_wochentag": "wochentag", "null_licht": "lichtverhaeltnisse",
    "null_strasse": "strassenzustand",
}


def check_rows_per_year(bronze: DataFrame) -> DataFrame:
    """Rows per accident year, NULL first (repeated header lines land in the NULL year)."""
    return count_by(bronze, ["UJAHR"])


def check_year_completeness(bronze: DataFrame, expected_years: Sequence[int] = EXPECTED_YEARS,
                            band_pct: tuple[int, int] = YEAR_BAND_PCT) -> DataFrame:
    """Rows of each accident year against the median of the expected years: missing ('fehlt'), half
    loaded ('zu_wenig'), loaded twice ('zu_viel'), not expected ('unerwartet') or 'ok'."""
    expected = bronze.sparkSession.createDataFrame([(y,) for y in expected_years], "UJAHR int")
    rows = (bronze.groupBy("UJAHR").agg(F.count(F.lit(1)).alias("n"))
            .unionByName(expected.withColumn("n", F.lit(0).cast("long")))
            .groupBy("UJAHR").agg(F.sum("n").alias("zeilen")))
    known = F.coalesce(F.col("UJAHR").isin(list(expected_years)), F.lit(False))
    # One row for each year, so a window over all of them stays small.
    median = F.median(F.when(known, F.col("zeilen"))).over(Window.partitionBy()).cast("long")
    share = F.col("zeilen") * 100
    status = (F.when(~known, "unerwartet").when(F.col("zeilen") == 0, "fehlt")
              .when(share < F.col("erwartet") * band_pct[0], "zu_wenig")
              .when(share > F.col("erwartet") * band_pct[1], "zu_viel").otherwise("ok"))
    return (rows.withColumn("erwartet", median).withColumn("status", status)
            .orderBy(F.col("UJAHR").asc_nulls_first()))


def check_schema_drift(bronze: DataFrame) -> DataFrame:
    """Per accident year, filled values of the drifting columns and rescued rows."""
    return filled_counts(bronze, ["UJAHR"], {
        "strzustand": "STRZUSTAND", "iststrassenzustand": "IstStrassenzustand",
        "objectid": "OBJECTID", "oid_": "OID_", "rescued": "_rescued_data"})


def check_key_unique(silver: DataFrame) -> DataFrame:
    """Silver rows versus exact distinct keys."""
    return uniqueness(silver, "unfall_id")


def check_key_unique_by_year(silver: DataFrame) -> DataFrame:
    """Silver rows versus exact distinct keys, per year."""
    return uniqueness(silver, "unfall_id", by=["jahr"])


def _null_conditions() -> dict[str, Column]:
    conds = {name: F.col(c).isNull() for name, c in NULL_PROFILE.items()}
    conds["null_koordinate"] = F.col("lat").isNull() | F.col("lon").isNull()
    return conds


def check_null_profile(silver: DataFrame) -> DataFrame:
    """NULL counts of the decoded labels and the coordinate pair."""
    return condition_counts(silver, [], _null_conditions(), count_col="gesamt")


def null_profile_by_year(silver: DataFrame) -> DataFrame:
    """The NULL profile per year, to trace a fault to its yearly export."""
    return (condition_counts(silver, ["jahr"], _null_conditions(), count_col="gesamt")
            .orderBy(F.col("jahr").asc_nulls_first()))


def check_code_frequency(bronze: DataFrame, column: str = "UTYP1") -> DataFrame:
    """Frequencies of one raw code column, NULL first."""
    return count_by(bronze, [column])


def code_frequency_all(bronze: DataFrame, known: dict[str, Sequence[int]] = cb.KNOWN_CODES) -> DataFrame:
    """Frequencies of every raw code column's values, flagging values the code books lack.

    The code columns are unpivoted inside the scan's stage and partially aggregated there,
    so only (column, value, count) partials are shuffled.
    """
    present = [c for c in known if c in bronze.columns]
    pairs = F.array(*[F.struct(F.lit(c).alias("spalte"), F.col(c).cast("int").alias("wert"))
                      for c in present])
    counts = (bronze.select(F.inline(pairs)).groupBy("spalte", "wert")
              .agg(F.count(F.lit(1)).alias("zeilen")))
    known_expr = None
    for c in present:
        cond = (F.col("spalte") == c) & F.col("wert").isin(list(known[c]))
        known_expr = cond if known_expr is None else known_expr | cond
    bekannt = F.when(F.col("wert").isNull(), F.lit(None).cast("boolean")).otherwise(known_expr)
    return (counts.select("spalte", "wert", "zeilen", bekannt.alias("bekannt"))
            .orderBy("spalte", F.col("wert").asc_nulls_first()))


def check_bridge_integrity(silver: DataFrame, bridge: DataFrame) -> DataFrame:
    """Silver rows, bridge rows, accidents in the bridge and accidents without any flag."""
    no_flag = F.coalesce(~any_flag(FLAGS), F.lit(False))
    involved = bridge.agg(F.struct(F.count(F.lit(1)).alias("n"), F.count_distinct("unfall_id").alias("ids"))).scalar()
    return (silver.agg(F.count(F.lit(1)).alias("zeilen_silver"), F.count_if(no_flag).alias("ohne_flag"))
            .withColumn("b", involved)
            .select("zeilen_silver", F.col("b.n").alias("zeilen_beteiligte"), F.col("b.ids").alias("ids_beteiligte"),
                    "ohne_flag"))


def check_join_coverage(silver: DataFrame, population: DataFrame) -> DataFrame:
    """States and accidents that survive the exact join with the population table."""
    per_state = silver.groupBy("bundesland").agg(F.count(F.lit(1)).alias("n"))
    joined = enrich(per_state, population.select("bundesland"), "bundesland")
    return joined.agg(F.count_distinct("bundesland").alias("bundeslaender_im_join"),
                      F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("unfaelle_im_join"))


def check_unmatched_keys(silver: DataFrame, population: DataFrame) -> DataFrame:
    """Distinct silver state values (NULL included) without an exact population match."""
    states = silver.select("bundesland").distinct()
    return unmatched(states, population, "bundesland").orderBy(F.col("bundesland").asc_nulls_first())


def key_source_profile(silver: DataFrame) -> DataFrame:
    """Per year, which column supplied the key, with rows and distinct keys."""
    return uniqueness(silver, "unfall_id", by=["jahr", "unfall_id_quelle"])


def file_delivery_profile(bronze: DataFrame) -> DataFrame:
    """Per delivered file: time, rows, years covered, rescued rows and rows without any id."""
    ids = [c for c in cb.ID_CANDIDATES if c in bronze.columns]
    no_id = F.coalesce(*[F.col(c).cast("string") for c in ids]).isNull() if ids else F.lit(True)
    return (bronze.groupBy("quelldatei").agg(
        F.max("datei_zeit").alias("datei_zeit"),
        F.count(F.lit(1)).alias("zeilen"),
        F.count_distinct("UJAHR").alias("jahre"),
        F.min("UJAHR").alias("min_jahr"),
        F.max("UJAHR").alias("max_jahr"),
        F.count("_rescued_data").alias("rescued"),
        F.count_if(no_id).alias("ohne_id"))
        .orderBy("datei_zeit", "quelldatei"))


def approx_distinct_ids_by_year(bronze: DataFrame, column: str = "UIDENTSTLAE",
                                rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct ids per year (HyperLogLog++); monitoring, not proof."""
    return (bronze.groupBy("UJAHR").agg(
        F.count(F.lit(1)).alias("zeilen"),
        F.approx_count_distinct(column, rsd).cast("double").alias("ids_ungefaehr"))
        .orderBy(F.col("UJAHR").asc_nulls_first()))


def check_report(bronze: DataFrame, silver: DataFrame, bridge: DataFrame, population: DataFrame,
                 expected_years: Sequence[int] = EXPECTED_YEARS,
                 band_pct: tuple[int, int] = YEAR_BAND_PCT, expected_states: int = 16) -> DataFrame:
    """Judge every check against its written expectation: (check_name, observed, expected, passed).

    Each layer is reduced once to a small summary, stored in the shared folder: bronze per
    accident year, silver per year and state (plus exact distinct keys per year), the bridge
    to two numbers.  Every check is then judged on those summaries, so the report reads
    bronze once, silver twice and the bridge once, however many checks it holds.
    Expectations are parameters, so the same report runs on full data and small samples.
    """
    def present(df: DataFrame, c: str) -> Column:
        return F.count(F.col(c)) if c in df.columns else F.lit(0).cast("long")

    typ_known = F.coalesce(F.col("UTYP1").between(1, 7), F.lit(False))
    b = stage(bronze.groupBy("UJAHR").agg(
        F.count(F.lit(1)).alias("zeilen"),
        present(bronze, "STRZUSTAND").alias("strzustand"),
        present(bronze, "IstStrassenzustand").alias("iststrassenzustand"),
        present(bronze, "_rescued_data").alias("rescued"),
        F.count_if(~typ_known).alias("typ_unbekannt")), "report_bronze")
    null_conds = _null_conditions()
    no_flag = F.coalesce(~any_flag(FLAGS), F.lit(False))
    s = stage(silver.groupBy("jahr", "bundesland").agg(
        F.count(F.lit(1)).alias("zeilen"),
        *[F.count_if(cond).alias(name) for name, cond in null_conds.items()],
        F.count_if(no_flag).alias("ohne_flag")), "report_silver")
    # Keys start with their year, so keys of different years never collide and the exact
    # distinct count over all years is the sum of the yearly ones.
    k = stage(silver.groupBy("jahr").agg(F.count(F.lit(1)).alias("zeilen"),
                                         F.count_distinct("unfall_id").alias("ids")), "report_keys")
    br = stage(bridge.agg(F.count(F.lit(1)).alias("zeilen"),
                          F.count_distinct("unfall_id").alias("ids")), "report_bridge")

    def total(c: str, where: Column | None = None) -> Column:
        return F.coalesce(F.sum(c if where is None else F.when(where, F.col(c))), F.lit(0)).cast("long")

    r = CheckReport()
    year = F.col("UJAHR")
    zeilen = F.when(year.isin(list(expected_years)), F.col("zeilen"))  # NULL for other years
    r.add("rows_per_year_all_years_present", b, F.count(zeilen), F.count(zeilen) == len(expected_years),
          f"{len(expected_years)} years")
    r.add("rows_per_year_in_band", b, F.concat_ws("..", F.min(zeilen).cast("string"), F.max(zeilen).cast("string")),
          (F.min(zeilen) * 100 >= F.median(zeilen) * band_pct[0]) & (F.max(zeilen) * 100 <= F.median(zeilen) * band_pct[1]),
          f"{band_pct[0]} to {band_pct[1]} % of the median year")

    def none(name: str, source: DataFrame, observed: Column) -> None:
        r.add(name, source, observed, observed == 0, "0")

    none("rows_without_year", b, total("zeilen", year.isNull()))
    none("road_condition_old_column_only_until_2020", b, total("strzustand", year >= 2021))
    none("road_condition_new_column_from_2021", b, total("iststrassenzustand", year <= 2020))
    none("rescued_rows", b, total("rescued"))
    none("accident_type_codes_known", b, total("typ_unbekannt"))
    r.add("key_unique", k, F.concat_ws(" / ", total("zeilen").cast("string"), total("ids").cast("string")),
          total("zeilen") == total("ids"), "rows = distinct keys")
    r.add("key_unique_every_year", k, F.count_if(F.col("zeilen") != F.col("ids")),
          F.count_if(F.col("zeilen") != F.col("ids")) == 0, "0 years with collisions")
    for name in null_conds:
        none(f"null_profile_{name}", s, total(name))
    silver_rows = s.agg(total("zeilen").alias("n")).scalar()
    ohne = s.agg(total("ohne_flag").alias("n")).scalar()
    r.add("bridge_reconciles", br.select("ids", silver_rows.alias("zeilen_silver"), ohne.alias("ohne_flag")),
          F.concat_ws(" + ", F.first("ids").cast("string"), F.first("ohne_flag").cast("string")),
          F.first("ids") + F.first("ohne_flag") == F.first("zeilen_silver"),
          "ids_beteiligte + ohne_flag = zeilen_silver")
    none("accidents_without_flag", s, total("ohne_flag"))
    per_state = s.groupBy("bundesland").agg(total("zeilen").alias("zeilen"))
    joined = enrich(per_state, population.select("bundesland"), "bundesland")
    r.add("join_states", joined, F.count_distinct("bundesland"),
          F.count_distinct("bundesland") == expected_states, str(expected_states))
    r.add("join_keeps_all_rows", joined.select("zeilen", silver_rows.alias("n")),
          F.concat_ws(" / ", total("zeilen").cast("string"), F.first("n").cast("string")),
          total("zeilen") == F.first("n"), "joined rows = silver rows")
    missing = unmatched(per_state.select("bundesland"), population, "bundesland")
    none("unmatched_state_values", missing, F.count(F.lit(1)))
    return r.to_df()


# -- checks in plain SQL (DuckDB dialect) over ``silver``, ``beteiligte`` and ``einwohner_land`` --------
_S = "silver s"

CHECK_ROWS_PER_YEAR_SQL = "SELECT UJAHR, CAST(count(*) AS BIGINT) AS zeilen FROM unfall_roh GROUP BY UJAHR"

CHECK_SCHEMA_DRIFT_SQL = """
SELECT UJAHR, CAST(count(*) AS BIGINT) AS zeilen, CAST(count(STRZUSTAND) AS BIGINT) AS strzustand,
       CAST(count(IstStrassenzustand) AS BIGINT) AS iststrassenzustand,
       CAST(count(OBJECTID) AS BIGINT) AS objectid, CAST(count(OID_) AS BIGINT) AS oid_,
       CAST(count(_rescued_data) AS BIGINT) AS rescued
FROM unfall_roh GROUP BY UJAHR
"""

# Keys in SQL: '<year>-<id>' for rows with an export id; every row without one gets its own
# generated key, so those rows count once each (when the year is known).
_KEYED = f"""(SELECT jahr, unfall_id_quelle,
  CASE WHEN jahr IS NULL THEN NULL WHEN unfall_id_quelle <> 'gen' THEN unfall_id
       END AS key_text,
  jahr IS NOT NULL AND unfall_id_quelle = 'gen' AS generated
FROM {_S}) k"""

CHECK_KEY_UNIQUE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS zeilen,
       CAST(count(DISTINCT key_text) + count(*) FILTER (WHERE generated) AS BIGINT) AS ids
FROM {_KEYED}
"""

CHECK_KEY_UNIQUE_BY_YEAR_SQL = f"""
SELECT jahr, CAST(count(*) AS BIGINT) AS zeilen,
       CAST(count(DISTINCT key_text) + count(*) FILTER (WHERE generated) AS BIGINT) AS ids
FROM {_KEYED} GROUP BY jahr
"""

KEY_SOURCE_PROFILE_SQL = f"""
SELECT jahr, unfall_id_quelle, CAST(count(*) AS BIGINT) AS zeilen,
       CAST(count(DISTINCT key_text) + count(*) FILTER (WHERE generated) AS BIGINT) AS ids
FROM {_KEYED} GROUP BY jahr, unfall_id_quelle
"""

_NULLS = """CAST(count(*) AS BIGINT) AS gesamt,
  CAST(count(*) FILTER (WHERE unfallkategorie IS NULL) AS BIGINT) AS null_kategorie,
  CAST(count(*) FILTER (WHERE unfalltyp IS NULL) AS BIGINT) AS null_typ,
  CAST(count(*) FILTER (WHERE bundesland IS NULL) AS BIGINT) AS null_land,
  CAST(count(*) FILTER (WHERE wochentag IS NULL) AS BIGINT) AS null_wochentag,
  CAST(count(*) FILTER (WHERE lichtverhaeltnisse IS NULL) AS BIGINT) AS null_licht,
  CAST(count(*) FILTER (WHERE strassenzustand IS NULL) AS BIGINT) AS null_strasse,
  CAST(count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS BIGINT) AS null_koordinate"""

CHECK_NULL_PROFILE_SQL = f"SELECT {_NULLS} FROM {_S}"

NULL_PROFILE_BY_YEAR_SQL = f"SELECT jahr, {_NULLS} FROM {_S} GROUP BY jahr"

CHECK_CODE_FREQUENCY_SQL = "SELECT UTYP1, CAST(count(*) AS BIGINT) AS zeilen FROM unfall_roh GROUP BY UTYP1"

CODE_FREQUENCY_ALL_SQL = """
WITH v AS (
  SELECT 'ULAND' AS spalte, ULAND AS wert, ULAND BETWEEN 1 AND 16 AS ok FROM unfall_roh
  UNION ALL SELECT 'UKATEGORIE', UKATEGORIE, UKATEGORIE BETWEEN 1 AND 3 FROM unfall_roh
  UNION ALL SELECT 'UTYP1', UTYP1, UTYP1 BETWEEN 1 AND 7 FROM unfall_roh
  UNION ALL SELECT 'ULICHTVERH', ULICHTVERH, ULICHTVERH BETWEEN 0 AND 2 FROM unfall_roh
  UNION ALL SELECT 'UWOCHENTAG', UWOCHENTAG, UWOCHENTAG BETWEEN 1 AND 7 FROM unfall_roh
  UNION ALL SELECT 'USTUNDE', USTUNDE, USTUNDE BETWEEN 0 AND 23 FROM unfall_roh
  UNION ALL SELECT 'STRZUSTAND', STRZUSTAND, STRZUSTAND BETWEEN 0 AND 2 FROM unfall_roh
  UNION ALL SELECT 'IstStrassenzustand', IstStrassenzustand, IstStrassenzustand BETWEEN 0 AND 2 FROM unfall_roh
  UNION ALL SELECT 'IstRad', IstRad, IstRad IN (0, 1) FROM unfall_roh
  UNION ALL SELECT 'IstPKW', IstPKW, IstPKW IN (0, 1) FROM unfall_roh
  UNION ALL SELECT 'IstFuss', IstFuss, IstFuss IN (0, 1) FROM unfall_roh
  UNION ALL SELECT 'IstKrad', IstKrad, IstKrad IN (0, 1) FROM unfall_roh
  UNION ALL SELECT 'IstGkfz', IstGkfz, IstGkfz IN (0, 1) FROM unfall_roh
  UNION ALL SELECT 'IstSonstige', IstSonstige, IstSonstige IN (0, 1) FROM unfall_roh)
SELECT spalte, CAST(wert AS INTEGER) AS wert, CAST(count(*) AS BIGINT) AS zeilen, bool_or(ok) AS bekannt
FROM v GROUP BY spalte, wert
"""

CHECK_BRIDGE_INTEGRITY_SQL = f"""
WITH k AS (SELECT *, CASE WHEN jahr IS NULL THEN NULL
                          WHEN unfall_id_quelle <> 'gen' THEN unfall_id END AS key_text,
                  coalesce(ist_rad OR ist_pkw OR ist_fuss OR ist_krad OR ist_lkw OR ist_sonstige, false) AS in_bridge
           FROM {_S})
SELECT CAST(count(*) AS BIGINT) AS zeilen_silver,
       CAST(sum(coalesce(ist_rad, false)::INT + coalesce(ist_pkw, false)::INT + coalesce(ist_fuss, false)::INT
                + coalesce(ist_krad, false)::INT + coalesce(ist_lkw, false)::INT
                + coalesce(ist_sonstige, false)::INT) AS BIGINT) AS zeilen_beteiligte,
       CAST(count(DISTINCT key_text) FILTER (WHERE in_bridge)
            + count(*) FILTER (WHERE in_bridge AND jahr IS NOT NULL AND unfall_id_quelle = 'gen') AS BIGINT) AS ids_beteiligte,
       CAST(count(*) FILTER (WHERE NOT ist_rad AND NOT ist_pkw AND NOT ist_fuss AND NOT ist_krad
                               AND NOT ist_lkw AND NOT ist_sonstige) AS BIGINT) AS ohne_flag
FROM k
"""

CHECK_JOIN_COVERAGE_SQL = f"""
SELECT CAST(count(DISTINCT s.bundesland) AS BIGINT) AS bundeslaender_im_join,
       CAST(count(*) AS BIGINT) AS unfaelle_im_join
FROM {_S} JOIN einwohner_land e ON s.bundesland = e.bundesland
"""

CHECK_UNMATCHED_KEYS_SQL = f"""
SELECT DISTINCT s.bundesland FROM {_S}
WHERE NOT EXISTS (SELECT 1 FROM einwohner_land e WHERE e.bundesland = s.bundesland)
"""

FILE_DELIVERY_PROFILE_SQL = """
SELECT quelldatei, max(datei_zeit) AS datei_zeit, CAST(count(*) AS BIGINT) AS zeilen,
       CAST(count(DISTINCT UJAHR) AS BIGINT) AS jahre, min(UJAHR) AS min_jahr, max(UJAHR) AS max_jahr,
       CAST(count(_rescued_data) AS BIGINT) AS rescued,
       CAST(count(*) FILTER (WHERE OBJECTID IS NULL AND OID_ IS NULL AND UIDENTSTLAE IS NULL) AS BIGINT) AS ohne_id
FROM unfall_roh GROUP BY quelldatei
"""
