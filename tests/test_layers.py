"""Stored layers and the queries that plain SQL cannot state exactly (generated keys,
estimates, reports): checked against their laws and brute-force counts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from crashlake import jobs
from tests.conftest import as_rows


def test_population_unchanged(spark, small_tables):
    got = jobs.population_dimension(spark, small_tables)
    src = spark.read.parquet(f"{small_tables}/einwohner_land.parquet")
    assert as_rows(got.collect()) == as_rows(src.collect())


def test_check_report_shape(spark, small_tables):
    report = jobs.check_report(spark, small_tables)
    assert report.columns == ["check_name", "observed", "expected", "passed"]
    rows = {r["check_name"]: r for r in report.collect()}
    assert rows["rows_per_year_all_years_present"]["passed"] is True
    assert rows["unmatched_state_values"]["passed"] is False  # a decomposed umlaut in the table
    assert rows["rescued_rows"]["passed"] is (int(rows["rescued_rows"]["observed"]) == 0)


def test_csv_malformed_lines_brute_force(spark, medium_tables):
    lines = pq.read_table(f"{medium_tables}/export_zeilen.parquet").to_pylist()
    files = {}
    for r in lines:
        if r["quelldatei"].endswith(".csv"):
            files.setdefault(r["quelldatei"], {})[r["zeile_nr"]] = bytes(r["zeile"]).decode("iso-8859-1").rstrip("\r")
    expected = []
    for name, by_nr in files.items():
        header = by_nr[1]
        for nr, text in by_nr.items():
            if nr == 1 or text == "":
                continue
            n, m = text.count(";") + 1, header.count(";") + 1
            art = "kopfzeile" if text == header else "zu_wenig" if n < m else "zu_viel" if n > m else None
            if art:
                expected.append((name, nr, art, n, m))
    assert as_rows(jobs.csv_malformed_lines(spark, medium_tables).collect()) == as_rows(expected)
