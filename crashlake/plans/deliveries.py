"""Deliveries: which export file is current, what changed between deliveries, and which raw
records repeat, collide or arrived late.

A delivery year is the four-digit year in the file name, not the accident year: late
records of December sit in the next year's file.  A newer file of a delivery year replaces
everything loaded before from that year.  Per-file metadata (a handful of rows per file) is
computed with an aggregate, stored once as a small table (so the planner sees its real size
and broadcasts it when it is under the threshold) and joined back; the raw rows are never
collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions.columns import delivery_year
from crashlake.operators.duplicates import repeated_rows, weigh_distinct
from crashlake.plans import codebook as cb
from crashlake.plans.silver import build_silver
from crashlake.sources.tables import load_table, save_table, stage, table_exists

HEADER_MARK_COLUMN = "XGCSWGS84"


def is_header_line(column: str = HEADER_MARK_COLUMN) -> Column:
    """True for a repeated header line: a text column holds its own column name."""
    return F.coalesce(F.col(column) == F.lit(column), F.lit(False))


def delivery_files(bronze: DataFrame) -> DataFrame:
    """One row per file: (quelldatei, lieferjahr, datei_zeit, zeilen)."""
    return (bronze.groupBy("quelldatei").agg(F.max("datei_zeit").alias("datei_zeit"),
                                             F.count(F.lit(1)).alias("zeilen"))
            .withColumn("lieferjahr", delivery_year("quelldatei")))


def latest_files(files: DataFrame) -> DataFrame:
    """The newest file of every delivery year (ties broken by file name)."""
    w = Window.partitionBy("lieferjahr").orderBy(F.col("datei_zeit").desc(), F.col("quelldatei").desc())
    return files.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")


def current_deliveries(bronze: DataFrame) -> DataFrame:
    """Raw rows of the newest file of each delivery year, all columns unchanged."""
    newest = stage(latest_files(delivery_files(bronze)).select("quelldatei"), "newest_files")
    return bronze.join(newest, "quelldatei", "left_semi").select(*bronze.columns)


def upsert_deliveries(incoming: DataFrame, table_path: str) -> tuple[DataFrame, list[int]]:
    """Apply deliveries to the stored current bronze and return (current table, replaced years).

    The table is partitioned by ``lieferjahr``.  For each delivery year the newest incoming
    file replaces the year's partition when it is newer than the file stored there, or when
    it is that same file but the partition does not hold all of its rows (a write stopped
    midway).  Applying the same file again changes nothing, and a rerun after a stop
    converges to the same table (each partition is replaced whole).  The per-year decision
    uses the small file table; the list of replaced years is at most the number of
    delivery years.
    """
    spark = incoming.sparkSession
    columns = incoming.columns
    newest = latest_files(delivery_files(incoming))
    if table_exists(spark, table_path):
        # Per stored file first (a hash aggregate with the file name as key), then per year on
        # that small table.
        per_file = (load_table(spark, table_path).groupBy("lieferjahr", "quelldatei")
                    .agg(F.max("datei_zeit").alias("t"), F.count(F.lit(1)).alias("n")))
        stored = (per_file.groupBy(F.col("lieferjahr").alias("stored_jahr"))
                  .agg(F.max("t").alias("stored_zeit"),
                       F.max("quelldatei").alias("stored_datei"),
                       F.sum("n").alias("stored_zeilen")))
        incomplete = ((F.col("datei_zeit") == F.col("stored_zeit"))
                      & (F.col("quelldatei") == F.col("stored_datei"))
                      & (F.col("zeilen") != F.col("stored_zeilen")))
        newest = (newest.join(stored, F.col("lieferjahr").eqNullSafe(F.col("stored_jahr")), "left")
                  .where(F.col("stored_zeit").isNull() | (F.col("datei_zeit") > F.col("stored_zeit"))
                         | incomplete))
    winners = newest.select("quelldatei", "lieferjahr").collect()
    years = sorted({r["lieferjahr"] for r in winners}, key=lambda y: (y is None, y))
    if winners:
        chosen = F.broadcast(spark.createDataFrame(
            [(r["quelldatei"], r["lieferjahr"]) for r in winners], "quelldatei string, lieferjahr int"))
        rows = incoming.join(chosen, "quelldatei", "inner").select(*columns, "lieferjahr")
        save_table(rows, table_path, partition_by=["lieferjahr"],
                   mode="partitions" if table_exists(spark, table_path) else "overwrite")
    return load_table(spark, table_path).select(*columns), years


def distinct_accidents(current: DataFrame) -> DataFrame:
    """Current records without repeated header lines, with a column ``gewicht`` whose sums count
    exact repeats once."""
    return weigh_distinct(current.where(~is_header_line()))


def current_accidents_by_year(current: DataFrame) -> DataFrame:
    """Yearly accidents and fatal accidents on current deliveries, exact repeats and repeated
    header lines removed."""
    fatal = F.when(F.col("UKATEGORIE") == 1, F.col("gewicht")).otherwise(F.lit(0))
    return (distinct_accidents(current).groupBy(F.col("UJAHR").alias("jahr"))
            .agg(F.sum("gewicht").alias("unfaelle"), F.sum(fatal).alias("toedliche"))
            .orderBy(F.col("jahr").asc_nulls_first()))


def delivery_comparison(bronze: DataFrame, preliminary: str = cb.PRELIMINARY_FILE,
                        final: str = cb.FINAL_FILE, id_col: str = "UIDENTSTLAE") -> DataFrame:
    """Compare a preliminary and a final delivery by official id: kept, withdrawn, added, and
    ids whose severity differs between the two (NULL counts as a value of its own)."""
    rows = bronze.where(F.col("quelldatei").isin(preliminary, final) & F.col(id_col).isNotNull()
                        & (F.col(id_col) != F.lit(id_col)))
    # NULL severity becomes a sentinel outside the int range, so min/max see it as a value.
    cat = F.coalesce(F.col("UKATEGORIE").cast("long"), F.lit(-(1 << 40)))
    per_id = rows.groupBy(id_col).agg(
        F.max(F.col("quelldatei") == preliminary).alias("vorab"),
        F.max(F.col("quelldatei") == final).alias("final"),
        (F.min(cat) != F.max(cat)).alias("differs"))
    status = (F.when(F.col("vorab") & F.col("final"), F.lit("beide"))
              .when(F.col("vorab"), F.lit("nur_vorab")).otherwise(F.lit("nur_final")))
    counted = per_id.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if((F.col("vorab") & F.col("final")) & F.col("differs")).alias("kategorie_geaendert"))
    statuses = bronze.sparkSession.createDataFrame(
        [("nur_vorab",), ("nur_final",), ("beide",)], "status string")
    return (statuses.join(counted, "status", "left")
            .select("status", F.coalesce("ids", F.lit(0)).cast("long").alias("ids"),
                    F.coalesce("kategorie_geaendert", F.lit(0)).cast("long").alias("kategorie_geaendert"))
            .orderBy("status"))


def duplicate_record_report(bronze: DataFrame) -> DataFrame:
    """Groups of raw rows identical in every column (NULLs equal), with their copy count."""
    return (repeated_rows(bronze)
            .select("quelldatei", "UJAHR", "OBJECTID", "OID_", "UIDENTSTLAE", "kopien")
            .orderBy("quelldatei", F.col("UJAHR").asc_nulls_first(), F.col("OBJECTID").asc_nulls_first(),
                     F.col("OID_").asc_nulls_first(), F.col("UIDENTSTLAE").asc_nulls_first()))


def export_id_collisions(bronze: DataFrame, preliminary: str = cb.PRELIMINARY_FILE,
                         id_col: str = "UIDENTSTLAE") -> DataFrame:
    """Official ids held by more than one distinct record in the final deliveries.

    Ids are counted first; only the records of ids that occur twice are compared whole."""
    rows = (bronze.where((F.col("quelldatei") != preliminary) & F.col(id_col).isNotNull()
                         & (F.col(id_col) != F.lit(id_col))))
    ids = rows.groupBy(id_col).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(id_col)
    records = rows.join(stage(ids, "repeated_ids"), id_col, "left_semi").distinct()
    return (records.groupBy(id_col).agg(F.count(F.lit(1)).alias("datensaetze"),
                                     F.count_distinct("UJAHR").alias("jahre"),
                                     F.count_distinct("quelldatei").alias("dateien"))
            .where(F.col("datensaetze") >= 2).orderBy(id_col))


def late_record_report(bronze: DataFrame) -> DataFrame:
    """Rows whose accident year differs from the delivery year of their file."""
    lieferjahr = delivery_year("quelldatei")
    return (bronze.select(lieferjahr.alias("lieferjahr"), "UJAHR", "quelldatei")
            .where(F.col("UJAHR").isNotNull() & ~F.col("UJAHR").eqNullSafe(F.col("lieferjahr")))
            .groupBy("lieferjahr", "UJAHR", "quelldatei").agg(F.count(F.lit(1)).alias("zeilen"))
            .orderBy(F.col("lieferjahr").asc_nulls_first(), "UJAHR", "quelldatei"))


def quarantine_rows(bronze: DataFrame) -> DataFrame:
    """Rows with unreadable fields, classified as repeated header lines or bad records."""
    grund = F.when(is_header_line(), F.lit("kopfzeile")).otherwise(F.lit("fehlerhaft"))
    return (bronze.where(F.col("_rescued_data").isNotNull())
            .select("quelldatei", "UJAHR", "OBJECTID", "OID_", "UIDENTSTLAE", "_rescued_data",
                    grund.alias("grund")))


def clean_rows(bronze: DataFrame) -> DataFrame:
    """The bronze rows without unreadable fields."""
    return bronze.where(F.col("_rescued_data").isNull())


def refresh_silver_partitions(current: DataFrame, silver_path: str) -> DataFrame:
    """Keep stored silver in step with the current bronze, rebuilding only touched years.

    Beside silver lies a small table of the deliveries it was built from: file, accident year,
    delivery time and rows.  A year is touched if one of its files is new, gone, delivered
    again, or does not have all its rows in silver; only those ``jahr`` partitions are
    overwritten.  If a year lost all its rows, or nothing is known of the deliveries, silver is
    rewritten whole.  The deliveries are noted after the write, so a stopped run is repeated.
    """
    spark, log_path = current.sparkSession, f"{silver_path}_lieferungen"
    want = stage(current.groupBy("quelldatei", F.col("UJAHR").alias("jahr"))
                 .agg(F.max("datei_zeit").alias("datei_zeit"), F.count(F.lit(1)).alias("zeilen")), "current_files")
    if not (table_exists(spark, silver_path) and table_exists(spark, log_path)):
        silver = save_table(build_silver(current), silver_path, partition_by=["jahr"])
        save_table(want, log_path)
        return silver
    stored = load_table(spark, silver_path)
    rows = stored.groupBy("quelldatei", "jahr").agg(F.count(F.lit(1)).alias("zeilen"))
    noted = load_table(spark, log_path).select("quelldatei", "jahr", "datei_zeit")
    key = ["quelldatei", "jahr"]
    # One row for each file and year and side; a state that only one side has is a difference.
    states = (want.select(*key, F.lit("zeilen").alias("was"), F.col("zeilen").cast("string").alias("wert"), F.lit(1).alias("neu"))
              .union(want.select(*key, F.lit("zeit"), F.unix_micros("datei_zeit").cast("string"), F.lit(1)))
              .union(rows.select(*key, F.lit("zeilen"), F.col("zeilen").cast("string"), F.lit(-1)))
              .union(noted.select(*key, F.lit("zeit"), F.unix_micros("datei_zeit").cast("string"), F.lit(-1))))
    changed = states.groupBy(*key, "was", "wert").agg(F.sum("neu").alias("d")).where("d <> 0").select("jahr").distinct()
    years = [r["jahr"] for r in changed.collect()]  # at most one row for each accident year
    if not years:
        return stored
    left = {r["jahr"] for r in want.select("jahr").distinct().collect()}
    if not left.issuperset(years):
        # A partition overwrite cannot remove a year (content-derived keys come out the same).
        silver = save_table(build_silver(current), silver_path, partition_by=["jahr"])
    else:
        known = [y for y in years if y is not None]
        year_filter = F.col("UJAHR").isin(known) if known else F.lit(False)
        if None in years:
            year_filter = year_filter | F.col("UJAHR").isNull()
        silver = save_table(build_silver(current.where(year_filter)), silver_path, partition_by=["jahr"], mode="partitions")
    save_table(want, log_path)
    return silver


# -- delivery reports in plain SQL (DuckDB dialect) over ``unfall_roh`` ----------------------
_LIEFERJAHR = "TRY_CAST(regexp_extract(quelldatei, '(\\d{4})', 1) AS INTEGER)"

CURRENT_ROWS_SQL = f"""
SELECT r.* FROM unfall_roh r JOIN (
  SELECT quelldatei FROM (
    SELECT quelldatei, row_number() OVER (PARTITION BY lieferjahr ORDER BY datei_zeit DESC, quelldatei DESC) AS rn
    FROM (SELECT quelldatei, {_LIEFERJAHR} AS lieferjahr, max(datei_zeit) AS datei_zeit
          FROM unfall_roh GROUP BY quelldatei) f) w
  WHERE rn = 1) c ON r.quelldatei = c.quelldatei
"""

CURRENT_ACCIDENTS_BY_YEAR_SQL = f"""
SELECT UJAHR AS jahr, CAST(count(*) AS BIGINT) AS unfaelle,
       CAST(count(*) FILTER (WHERE UKATEGORIE = 1) AS BIGINT) AS toedliche
FROM (SELECT DISTINCT * FROM ({CURRENT_ROWS_SQL}) c
      WHERE XGCSWGS84 IS DISTINCT FROM 'XGCSWGS84') d
GROUP BY UJAHR
"""

DELIVERY_COMPARISON_SQL = """
WITH r AS (SELECT UIDENTSTLAE AS id, quelldatei = 'unfaelle_2025_vorab.csv' AS vorab, UKATEGORIE AS kat
           FROM unfall_roh
           WHERE quelldatei IN ('unfaelle_2025_vorab.csv', 'unfaelle_2025.csv')
             AND UIDENTSTLAE IS NOT NULL AND UIDENTSTLAE <> 'UIDENTSTLAE'),
ids AS (SELECT id, bool_or(vorab) AS v, bool_or(NOT vorab) AS f,
               count(DISTINCT coalesce(CAST(kat AS VARCHAR), 'NULL')) > 1 AS differs
        FROM r GROUP BY id),
st AS (SELECT CASE WHEN v AND f THEN 'beide' WHEN v THEN 'nur_vorab' ELSE 'nur_final' END AS status,
              v AND f AND differs AS ch FROM ids)
SELECT s.status, CAST(count(st.status) AS BIGINT) AS ids,
       CAST(count(*) FILTER (WHERE st.ch) AS BIGINT) AS kategorie_geaendert
FROM (VALUES ('nur_vorab'), ('nur_final'), ('beide')) s(status) LEFT JOIN st ON s.status = st.status
GROUP BY s.status
"""

DUPLICATE_RECORD_REPORT_SQL = """
SELECT quelldatei, UJAHR, OBJECTID, OID_, UIDENTSTLAE, kopien FROM (
  SELECT *, CAST(count(*) AS BIGINT) AS kopien FROM unfall_roh GROUP BY ALL) d
WHERE kopien > 1
"""

EXPORT_ID_COLLISIONS_SQL = """
SELECT UIDENTSTLAE, CAST(count(*) AS BIGINT) AS datensaetze, CAST(count(DISTINCT UJAHR) AS BIGINT) AS jahre,
       CAST(count(DISTINCT quelldatei) AS BIGINT) AS dateien
FROM (SELECT DISTINCT * FROM unfall_roh
      WHERE quelldatei <> 'unfaelle_2025_vorab.csv' AND UIDENTSTLAE IS NOT NULL AND UIDENTSTLAE <> 'UIDENTSTLAE') d
GROUP BY UIDENTSTLAE HAVING count(*) >= 2
"""

LATE_RECORD_REPORT_SQL = f"""
SELECT {_LIEFERJAHR} AS lieferjahr, UJAHR, quelldatei, CAST(count(*) AS BIGINT) AS zeilen
FROM unfall_roh WHERE UJAHR IS NOT NULL AND UJAHR IS DISTINCT FROM {_LIEFERJAHR}
GROUP BY 1, 2, 3
"""

RESCUED_ROWS_QUARANTINE_SQL = """
SELECT quelldatei, UJAHR, OBJECTID, OID_, UIDENTSTLAE, _rescued_data,
       CASE WHEN XGCSWGS84 = 'XGCSWGS84' THEN 'kopfzeile' ELSE 'fehlerhaft' END AS grund
FROM unfall_roh WHERE _rescued_data IS NOT NULL
"""
