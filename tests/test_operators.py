"""Generic operators on small frames: projection helpers, melting, ordering and inference."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashlake.operators.measures import apply_filters_to_all, order_by_list
from crashlake.operators.reshape import melt_flags
from crashlake.sources.export_files import read_export_folder


def test_melt_keeps_unknown_values(spark):
    df = spark.createDataFrame([(1, True, None)], "id int, a boolean, b boolean")
    rows = melt_flags(df, ["id"], {"a": "A", "b": "B"}, "label").collect()
    assert sorted((r["label"], r["value"]) for r in rows) == [("A", True), ("B", None)]


def test_custom_order_and_shared_filter(spark):
    df = spark.createDataFrame([("Mo", 1), ("So", 2), ("xx", 3), ("Sa", 4)], "d string, n int")
    ordered = [r["d"] for r in order_by_list(df, "d", ["So", "Sa", "Fr", "Do", "Mi", "Di", "Mo"]).collect()]
    assert ordered == ["So", "Sa", "Mo", "xx"]
    both = apply_filters_to_all({"a": df, "b": df.select("n")}, {"d": ["Mo"]})
    assert both["a"].count() == 1 and both["b"].count() == 4


def test_type_inference(spark, scratch):
    with open(os.path.join(scratch, "x.csv"), "wb") as fh:
        fh.write(b"CODE;ID;BIG;POS\n07;0120000000000000001;12345678901;1,5\n12;0920000000000000002;5;2,0\n")
    df = read_export_folder(spark, scratch, type_hints={}, default_type="infer")
    types = dict(df.dtypes)
    assert (types["CODE"], types["ID"], types["BIG"], types["POS"]) == ("int", "string", "bigint", "string")
    assert df.where("CODE = 7").first()["ID"] == "0120000000000000001"
