"""Repeated rows, year completeness, district rates, odds ratios and named tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlake.operators.duplicates import repeated_rows, weigh_distinct
from crashlake.plans import checks, odds
from tests.conftest import as_rows
from tests.rows import raw_rows


@pytest.mark.parametrize("row_hash", [None, "7", "coalesce(a, 0) % 2"])
def test_repeated_rows_are_exact_for_any_hash(spark, row_hash):
    rows = [(1, None), (1, None), (None, "1"), (3, "x"), (3, "x"), (3, "x"), (5, "x"), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "a int, b string")
    got = repeated_rows(df, row_hash=row_hash and F.expr(row_hash)).collect()
    assert as_rows(got) == as_rows([(1, None, 2), (3, "x", 3), (None, None, 2)])


def test_weights_count_distinct_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None)], "k int, v string")
    got = weigh_distinct(df).groupBy("k").agg(F.sum("gewicht")).collect()
    assert as_rows(got) == [(1, 2), (2, 1)]


def test_year_completeness(spark):
    counts = {2019: 10, 2020: 10, 2021: 7, 2022: 13, 2023: 12, 2025: 8, 1999: 1, None: 2}
    bronze = raw_rows(spark, [{"UJAHR": year} for year, n in counts.items() for _ in range(n)])
    got = {r["UJAHR"]: (r["zeilen"], r["erwartet"], r["status"]) for r in checks.check_year_completeness(bronze).collect()}
    assert got == {None: (2, 10, "unerwartet"), 1999: (1, 10, "unerwartet"), 2019: (10, 10, "ok"), 2020: (10, 10, "ok"),
                   2021: (7, 10, "zu_wenig"), 2022: (13, 10, "zu_viel"), 2023: (12, 10, "ok"), 2024: (0, 10, "fehlt"),
                   2025: (8, 10, "ok")}


def test_logistic_fit_is_a_minimum():
    x, n, events = np.array([[0, 0], [0, 1], [1, 0], [1, 1]]), np.array([50, 40, 30, 20]), np.array([5, 8, 9, 12])
    b, s = odds.fit_logistic(x, n, events)
    p = 1 / (1 + np.exp(-(b[0] + x @ b[1:])))
    assert abs((n * p - events).sum()) < 1e-8  # the intercept has no penalty
    assert np.allclose(x.T @ (events - n * p), b[1:]) and (s > 0).all()


def test_odds_ratios_count_repeats_once_and_skip_unknowns(spark):
    rows = [{"OBJECTID": i, "UKATEGORIE": 1 + 2 * (i % 3 > 0), "IstRad": i % 2} for i in range(12)]
    rows += [rows[0]] * 5 + [{"OBJECTID": 99, "IstRad": None}]
    got = {r["merkmal"]: r for r in odds.fatality_odds_ratios(raw_rows(spark, rows)).collect()}
    assert len(got) == 11
    assert (got["Fahrrad"]["unfaelle"], got["Fahrrad"]["toedliche"]) == (6, 2)
    assert got["Fahrrad"]["ci_unten"] < got["Fahrrad"]["odds_ratio"] < got["Fahrrad"]["ci_oben"]
    assert got["Dunkelheit"]["odds_ratio"] == pytest.approx(1)
    none_fatal = odds.fatality_odds_ratios(raw_rows(spark, [{"OBJECTID": 1}])).collect()
    assert {r["odds_ratio"] for r in none_fatal} == {None}
    assert odds.fatality_odds_ratios(raw_rows(spark, [])).count() == 11
