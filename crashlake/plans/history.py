"""The history of every accident record across deliveries, as periods of validity.

A delivery is what arrived for one delivery year at one time.  A version is a record with all its
values.  The stored history keeps each version once for every unbroken run of deliveries that
hold it, so the records of any past moment can be read back with a filter on two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions.columns import delivery_year, value_hash
from crashlake.plans.deliveries import is_header_line
from crashlake.sources.tables import load_table, save_table, stage, table_exists


def _dated_records(bronze: DataFrame) -> DataFrame:
    values = [c for c in bronze.columns if c not in ("quelldatei", "datei_zeit")]
    return bronze.where(~is_header_line()).select(delivery_year("quelldatei").alias("lieferjahr"), *values, "datei_zeit")


def _same(left: DataFrame, right: DataFrame, *columns: str):
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def periods(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Versions with ``gueltig_ab`` and ``gueltig_bis`` from records with the ``datei_zeit`` of each
    delivery that holds them; ``deliveries`` lists every ``lieferjahr`` and ``datei_zeit``."""
    values = [c for c in records.columns if c != "datei_zeit"]
    versions = records.groupBy(*values).agg(F.collect_set("datei_zeit").alias("__seen"))
    times = deliveries.groupBy(F.col("lieferjahr").alias("__jahr")).agg(F.collect_set("datei_zeit").alias("__all"))
    dated = versions.join(stage(times, "delivery_times"), F.col("lieferjahr").eqNullSafe(F.col("__jahr")))
    # A run starts where the delivery before lacks the version and ends at the next one that lacks it.
    starts = F.expr("filter(__seen, t -> not coalesce(array_contains(__seen, array_max(filter(__all, u -> u < t))), false))")
    end = F.expr("array_min(filter(array_except(__all, __seen), u -> u > gueltig_ab))")
    return (dated.withColumn("gueltig_ab", F.explode(starts)).withColumn("gueltig_bis", end)
            .select(*values, "gueltig_ab", "gueltig_bis"))


def update_history(incoming: DataFrame, path: str) -> DataFrame:
    """Adds the deliveries in ``incoming`` to the history stored at ``path`` and returns it.

    Beside the history lies a small table of the deliveries it holds, with their number of rows and a
    checksum of all values.  Those that it holds already change nothing; one that came again with
    other rows replaces its former self.  Only delivery years with news are rewritten, and late deliveries
    find their place.  The deliveries are noted last, so a stopped update is done again.
    """
    spark, log_path = incoming.sparkSession, f"{path}_lieferungen"
    records = _dated_records(incoming)
    checksum = F.sum(value_hash(c for c in records.columns if c not in ("lieferjahr", "datei_zeit")).cast("decimal(20,0)"))
    arrived = stage(records.groupBy("lieferjahr", "datei_zeit").agg(F.count(F.lit(1)).alias("zeilen"), checksum.alias("pruefsumme")),
                    "arrived")
    if not (table_exists(spark, path) and table_exists(spark, log_path)):
        history = save_table(periods(records, arrived), path, partition_by=["lieferjahr"])
        save_table(arrived, log_path)
        return history
    history, known = load_table(spark, path), load_table(spark, log_path)
    if "pruefsumme" not in known.columns:  # noted before checksums were
        known = known.withColumn("pruefsumme", F.lit(None).cast("decimal(30,0)"))
    news = stage(arrived.join(known, _same(arrived, known, *arrived.columns), "left_anti"), "news")
    if news.isEmpty():
        return history
    kept = known.join(news, _same(known, news, "lieferjahr", "datei_zeit"), "left_anti")
    deliveries = stage(kept.unionByName(news), "deliveries")
    added = records.join(news, _same(records, news, "lieferjahr", "datei_zeit"), "left_semi")
    touched = history.join(news, _same(history, news, "lieferjahr"), "left_semi")
    times = stage(kept.select(F.col("lieferjahr").alias("__jahr"), "datei_zeit"), "kept_times")
    valid = ((F.col("datei_zeit") >= F.col("gueltig_ab"))
             & (F.col("gueltig_bis").isNull() | (F.col("datei_zeit") < F.col("gueltig_bis"))))
    before = touched.join(times, F.col("lieferjahr").eqNullSafe(F.col("__jahr")) & valid).select(*records.columns)
    updated = stage(periods(added.unionByName(before), deliveries), "history")
    history = save_table(updated, path, partition_by=["lieferjahr"], mode="partitions")
    save_table(deliveries, log_path)
    return history


def records_at(history: DataFrame, moment) -> DataFrame:
    """The distinct records of each delivery year as they stood at ``moment``."""
    return (history.where((F.col("gueltig_ab") <= F.lit(moment))
                          & (F.col("gueltig_bis").isNull() | (F.col("gueltig_bis") > F.lit(moment))))
            .drop("gueltig_ab", "gueltig_bis"))
