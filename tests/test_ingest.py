"""Reading drifting Latin-1 export files: by-name merge, typing, rescue and lineage."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from crashlake.plans.ingest import read_bronze
from crashlake.sources.export_files import header_layouts, malformed_lines, pyarrow_address


def _write(folder, name, lines, end=b"\n"):
    with open(os.path.join(folder, name), "wb") as fh:
        for line in lines:
            fh.write(line.encode("iso-8859-1") + end)


def test_merge_by_name_types_and_rescue(spark, scratch):
    # made-up export files with deliberately broken lines
    _write(scratch, "a 2019.csv", ["OBJECTID;ULAND;UJAHR;XGCSWGS84", "1;07;2019;7,25", "2;1O;2019;8,1",
                                  "", "OBJECTID;ULAND;UJAHR;XGCSWGS84", "3;05;2019;9,0;surplus;more"])
    # the same columns in another order, CR line ends, a Latin-1 byte in an integer field
    _write(scratch, "b+2020.csv", ["UJAHR;UIDENTSTLAE;ULAND;OBJECTID;XGCSWGS84", "2020;0120000000000000001;01;1;10,5",
                                   "2020;;grüß;2;8,0", "2020;0920000000000000002"], end=b"\r\n")
    with open(os.path.join(scratch, "schema.ini"), "w") as fh:
        fh.write("[a 2019.csv]\nFormat=Delimited(;)\n")
    rows = read_bronze(spark, scratch).collect()
    assert len(rows) == 7
    by = {(r["quelldatei"], r["OBJECTID"], r["UJAHR"]): r for r in rows}
    r = by[("a 2019.csv", 1, 2019)]
    assert (r["ULAND"], r["XGCSWGS84"], r["_rescued_data"], r["UIDENTSTLAE"]) == (7, "7,25", None, None)
    bad = by[("a 2019.csv", 2, 2019)]
    assert bad["ULAND"] is None and json.loads(bad["_rescued_data"]) == {"ULAND": "1O"}
    header_again = [r for r in rows if r["XGCSWGS84"] == "XGCSWGS84"]
    assert len(header_again) == 1 and header_again[0]["UJAHR"] is None and header_again[0]["_rescued_data"]
    surplus = by[("a 2019.csv", 3, 2019)]
    assert surplus["XGCSWGS84"] == "9,0" and "surplus;more" in surplus["_rescued_data"]
    b = by[("b+2020.csv", 1, 2020)]
    assert (b["UIDENTSTLAE"], b["ULAND"], b["XGCSWGS84"]) == ("0120000000000000001", 1, "10,5")
    latin = by[("b+2020.csv", 2, 2020)]
    assert json.loads(latin["_rescued_data"]) == {"ULAND": "grüß"} and latin["UIDENTSTLAE"] is None
    short = [r for r in rows if r["UIDENTSTLAE"] == "0920000000000000002"][0]
    assert short["ULAND"] is None and "_fehlende_felder" in json.loads(short["_rescued_data"])
    assert not any(r["quelldatei"] == "schema.ini" for r in rows)


def test_line_tables(spark):
    # made-up export lines: a header, a repeated header, a short and a long line, an empty line
    lines = [("f.csv", 1, b"A;B;C"), ("f.csv", 2, b"1;2;3"), ("f.csv", 3, b"A;B;C"), ("f.csv", 4, b"1;2"),
             ("f.csv", 5, b"1;2;3;4\r"), ("f.csv", 6, b""), ("schema.ini", 1, b"[f.csv]")]
    df = spark.createDataFrame(lines, "quelldatei string, zeile_nr long, zeile binary")
    layout = header_layouts(df).collect()
    assert [tuple(r) for r in layout] == [("f.csv", "A;B;C", 3, 4)]
    bad = [tuple(r) for r in malformed_lines(df).collect()]
    assert bad == [("f.csv", 3, "kopfzeile", 3, 3), ("f.csv", 4, "zu_wenig", 2, 3), ("f.csv", 5, "zu_viel", 4, 3)]


def test_addresses_for_pyarrow(spark):
    df = spark.createDataFrame([("s3a://b/s3a://x.csv",), ("s3n://b/x",), ("gs://b/x",), ("file:///x",)], "uri string")
    assert [r[0] for r in df.select(pyarrow_address(F.col("uri"))).collect()] == [
        "s3://b/s3a://x.csv", "s3://b/x", "gs://b/x", "file:///x"]
