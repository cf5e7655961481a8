"""Incremental ingest: each file once across restarts, and new header columns evolve the table."""

from __future__ import annotations

import os

from crashlake.plans.ingest import read_bronze
from crashlake.streaming.ingest import read_incremental_bronze, start_incremental_bronze
from tests.conftest import as_rows


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(("\n".join(lines) + "\n").encode("iso-8859-1"))


def test_files_once_and_schema_evolves(spark, scratch):
    watched, table, cp = (os.path.join(scratch, d) for d in ("in", "bronze", "cp"))
    os.makedirs(watched)
    # made-up export files
    _write(watched, "a.csv", ["OBJECTID;UJAHR;ULAND", "1;2019;01", "2;2019;02"])
    start_incremental_bronze(spark, watched, table, cp).awaitTermination()
    first = read_incremental_bronze(spark, table)
    assert first.count() == 2
    # a restart with nothing new loads nothing
    start_incremental_bronze(spark, watched, table, cp).awaitTermination()
    assert read_incremental_bronze(spark, table).count() == 2
    # a later file brings a column no earlier file had
    _write(watched, "b.csv", ["UJAHR;ULAND;NEUSPALTE;UIDENTSTLAE", "2025;11;7;0125000000000000001"])
    with open(os.path.join(watched, "schema.ini"), "w") as fh:
        fh.write("[b.csv]\n")
    start_incremental_bronze(spark, watched, table, cp, max_files_per_trigger=1).awaitTermination()
    out = read_incremental_bronze(spark, table)
    assert "NEUSPALTE" in out.columns and out.count() == 3
    rows = {r["quelldatei"] + str(r["OBJECTID"]): r for r in out.collect()}
    assert rows["a.csv1"]["NEUSPALTE"] is None and rows["b.csvNone"]["NEUSPALTE"] == 7
    assert rows["b.csvNone"]["UIDENTSTLAE"] == "0125000000000000001"
    batch = read_bronze(spark, watched)
    assert as_rows(out.select(batch.columns).collect()) == as_rows(batch.collect())


def test_each_file_once_after_a_stop_during_processing(spark, scratch):
    import time

    watched, table, cp = (os.path.join(scratch, d) for d in ("in2", "bronze2", "cp2"))
    os.makedirs(watched)
    for i in range(5):  # made-up export files of one layout
        _write(watched, f"f{i}.csv", ["OBJECTID;UJAHR;ULAND"] + [f"{j};2020;{j % 16 + 1:02d}" for j in range(30)])
    query = start_incremental_bronze(spark, watched, table, cp, available_now=False, max_files_per_trigger=1)
    deadline = time.time() + 120
    while query.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    start_incremental_bronze(spark, watched, table, cp).awaitTermination()
    out = read_incremental_bronze(spark, table)
    batch = read_bronze(spark, watched)
    assert out.count() == 150
    assert as_rows(out.select(batch.columns).collect()) == as_rows(batch.collect())


def test_lines_of_white_space_are_kept_and_rescued(spark, scratch):
    watched = os.path.join(scratch, "in3")
    os.makedirs(watched)
    # a made-up export file with blank lines before and after its header
    _write(watched, "a.csv", ["", "OBJECTID;UJAHR;ULAND", "1;2019;01", "   ", "", "\t", "2;2019;02"])
    start_incremental_bronze(spark, watched, f"{scratch}/bronze3", f"{scratch}/cp3").awaitTermination()
    batch = read_bronze(spark, watched)
    rows = batch.collect()
    assert [r["OBJECTID"] for r in rows if r["_rescued_data"] is None] in ([1, 2], [2, 1]) and len(rows) == 4
    assert as_rows(read_incremental_bronze(spark, f"{scratch}/bronze3").select(batch.columns).collect()) == as_rows(rows)
