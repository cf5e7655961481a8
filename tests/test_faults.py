"""Faults and boundaries: each rule of the silver projection, datasets and checks on odd rows."""

from __future__ import annotations

import pytest

from crashlake.plans import checks, datasets


def test_strict_coordinates_raise(spark):
    from crashlake.functions.columns import parse_decimal
    df = spark.createDataFrame([("abc",)], "x string")
    with pytest.raises(Exception):
        df.select(parse_decimal("x", strict=True)).collect()


def test_measure_needs_its_unit(spark):
    ds = datasets.states_dataset(spark.createDataFrame([(2020, "Berlin", 10, 1, 0)],
                                                       "jahr int, bundesland string, einwohner int, unfaelle long, toedliche long"))
    with pytest.raises(ValueError):
        ds.query(["jahr"], ["unfaelle_je_100k"])
