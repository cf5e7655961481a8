"""Generated keys: unique, stable across partitioning, and numbering of copies is exact."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from crashlake.operators.keys import number_copies, with_key


def test_number_copies_matches_counting(spark):
    # a hot group of copies, cut into several ranges, plus many small groups
    data = [("hot",)] * 500 + [(f"k{i % 37}",) for i in range(300)]
    df = spark.createDataFrame(data, "g string").repartition(5)
    out = number_copies(df, "n", at_once=64).collect()
    got = {}
    for r in out:
        got.setdefault(r["g"], []).append(r["n"])
    for g, ns in got.items():
        assert sorted(ns) == list(range(1, len(ns) + 1)), g
    assert len(got["hot"]) == 500


def test_monotonic_fallback_has_no_shuffle(spark):
    df = spark.createDataFrame([(2025, None), (2025, None)], "y int, id string")
    out = with_key(df, "y", ["id"], "k", fallback="monotonic")
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
    assert out.select(F.count_distinct("k")).first()[0] == 2
