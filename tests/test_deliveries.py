"""Applying deliveries: newer files replace a delivery year, reapplying changes nothing,
and silver keeps untouched year partitions."""

from __future__ import annotations

import datetime as dt
import glob
import os

from crashlake.plans import deliveries
from tests.conftest import as_rows
from tests.rows import raw_rows

T1 = dt.datetime(2026, 2, 1)
T2 = dt.datetime(2026, 7, 1)


def _files(path):
    return sorted(os.path.join(r, f) for r, _d, fs in os.walk(path) for f in fs if f.endswith(".parquet"))


def test_newer_file_replaces_delivery_year(spark, scratch):
    # made-up deliveries of two years
    table = os.path.join(scratch, "current")
    old = raw_rows(spark, [
        {"OBJECTID": 1, "UJAHR": 2024, "quelldatei": "unfaelle_2024.csv", "datei_zeit": dt.datetime(2025, 7, 1)},
        {"UIDENTSTLAE": "a", "UJAHR": 2025, "quelldatei": "unfaelle_2025_vorab.csv", "datei_zeit": T1},
        {"UIDENTSTLAE": "gone", "UJAHR": 2025, "quelldatei": "unfaelle_2025_vorab.csv", "datei_zeit": T1}])
    current, years = deliveries.upsert_deliveries(old, table)
    assert current.count() == 3 and years == [2024, 2025]
    untouched = _files(os.path.join(table, "lieferjahr=2024"))
    new = raw_rows(spark, [
        {"UIDENTSTLAE": "a", "UJAHR": 2025, "UKATEGORIE": 1, "quelldatei": "unfaelle_2025.csv", "datei_zeit": T2},
        {"UIDENTSTLAE": "b", "UJAHR": 2025, "quelldatei": "unfaelle_2025.csv", "datei_zeit": T2},
        {"UIDENTSTLAE": "late", "UJAHR": 2024, "quelldatei": "unfaelle_2025.csv", "datei_zeit": T2}])
    current, years = deliveries.upsert_deliveries(new, table)
    assert years == [2025]
    assert sorted(r["UIDENTSTLAE"] or "" for r in current.collect()) == ["", "a", "b", "late"]
    assert _files(os.path.join(table, "lieferjahr=2024")) == untouched
    again, years = deliveries.upsert_deliveries(new, table)
    assert years == [] and as_rows(again.collect()) == as_rows(current.collect())
    # an older file arriving late does not replace a newer one
    _, years = deliveries.upsert_deliveries(old, table)
    assert years == []


def test_rerun_repairs_a_partial_partition(spark, scratch):
    table = os.path.join(scratch, "current")
    rows = raw_rows(spark, [{"OBJECTID": i, "UJAHR": 2022, "quelldatei": "unfaelle_2022.csv"} for i in range(6)])
    deliveries.upsert_deliveries(rows, table)
    # simulate a write stopped midway: only part of the year's rows are stored
    part = raw_rows(spark, [{"OBJECTID": i, "UJAHR": 2022, "quelldatei": "unfaelle_2022.csv"} for i in range(2)])
    from crashlake.sources.tables import save_table
    from pyspark.sql import functions as F
    save_table(part.withColumn("lieferjahr", F.lit(2022)), table, partition_by=["lieferjahr"], mode="partitions")
    current, years = deliveries.upsert_deliveries(rows, table)
    assert years == [2022] and current.count() == 6


def test_year_that_vanishes_is_removed(spark, scratch):
    table, silver_path = os.path.join(scratch, "current"), os.path.join(scratch, "silver")
    # made-up deliveries: the preliminary file is the only source of year 2024 rows
    first = raw_rows(spark, [
        {"UIDENTSTLAE": "a", "UJAHR": 2024, "quelldatei": "unfaelle_2025_vorab.csv", "datei_zeit": T1},
        {"UIDENTSTLAE": "b", "UJAHR": 2025, "quelldatei": "unfaelle_2025_vorab.csv", "datei_zeit": T1}])
    current, _ = deliveries.upsert_deliveries(first, table)
    deliveries.refresh_silver_partitions(current, silver_path)
    second = raw_rows(spark, [
        {"UIDENTSTLAE": "b", "UJAHR": 2025, "quelldatei": "unfaelle_2025.csv", "datei_zeit": T2}])
    current, _ = deliveries.upsert_deliveries(second, table)
    silver = deliveries.refresh_silver_partitions(current, silver_path)
    assert [r["jahr"] for r in silver.collect()] == [2025]


def test_corrected_delivery_with_equal_row_count_changes_silver(spark, scratch):
    # Made-up deliveries: the second 2022 file has the same name and size but a graver outcome.
    early, late = dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 1)
    first = [{"OID_": 1, "UJAHR": 2022, "UKATEGORIE": 3, "quelldatei": "unfaelle_2022.csv", "datei_zeit": early},
             {"OID_": 2, "UJAHR": 2021, "UKATEGORIE": 3, "quelldatei": "unfaelle_2021.csv", "datei_zeit": early}]
    path = f"{scratch}/silver"
    deliveries.refresh_silver_partitions(raw_rows(spark, first), path)
    untouched = sorted(glob.glob(f"{path}/jahr=2021/*.parquet"))
    again = [{**first[0], "UKATEGORIE": 1, "datei_zeit": late}, first[1]]
    silver = deliveries.refresh_silver_partitions(raw_rows(spark, again), path)
    assert {r["jahr"]: r["unfallkategorie"] for r in silver.collect()} == {2022: "Getötete", 2021: "Leichtverletzte"}
    assert sorted(glob.glob(f"{path}/jahr=2021/*.parquet")) == untouched
