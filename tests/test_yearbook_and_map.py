"""Yearbook, adaptive map, layout changes, fatal circumstances and level breaks against plain Python."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crashlake.plans import adaptive_map, circumstances, layout_changes, level_breaks, yearbook
from crashlake.plans import codebook as cb
from crashlake.plans.deliveries import current_deliveries, is_header_line
from tests.conftest import as_rows


@pytest.fixture(scope="module", params=["small", "odd"])
def bronze(request, spark, small_tables, odd_tables):
    return spark.read.parquet(f"{small_tables if request.param == 'small' else odd_tables}/unfall_roh.parquet")


@pytest.fixture(scope="module")
def current(bronze):
    return current_deliveries(bronze)


def modes(row) -> list[str]:
    return [label for flag, label in cb.MODES.items() if row[flag]]


def test_values_are_counted_in_tasks_of_bounded_size(current, monkeypatch):
    monkeypatch.setattr(layout_changes, "TASK_ROWS", 50)
    dealt = layout_changes._dealt(current.coalesce(1))
    assert as_rows(dealt.collect()) == as_rows(current.collect())
    assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 4 * 50


def test_layout_changes(current):
    rows = [r.asDict() for r in current.where(~is_header_line()).collect()]
    columns = [c for c in current.columns if c not in layout_changes.NOT_COMPARED]
    years = defaultdict(list)
    for r in rows:
        years[int(r["quelldatei"].split("_")[1][:4])].append(r)
    want = []
    for before, year in itertools.pairwise(sorted(years)):
        shares = [{c: {v: n / len(years[y]) for v, n in Counter(None if r[c] is None else str(r[c]) for r in years[y]).items()}
                   for c in columns if any(r[c] is not None for r in years[y])} for y in (before, year)]

        def distance(a, b):
            old, new = shares[0][a], shares[1][b]
            return sum(abs(old.get(v, 0) - new.get(v, 0)) for v in {*old, *new}) / 2

        gone, new = [[c for c in shares[i] if c not in shares[1 - i]] for i in (0, 1)]
        pairs = [(a, b) for a in gone for b in new if distance(a, b) <= 0.2
                 and all(distance(a, b) < distance(x, y) for x in gone for y in new if (x == a) != (y == b))]
        want += [(year, c, c, "geblieben", distance(c, c)) for c in shares[0] if c in shares[1]]
        want += [(year, a, b, "umbenannt", distance(a, b)) for a, b in pairs]
        want += [(year, a, None, "entfallen", None) for a in gone if a not in [p[0] for p in pairs]]
        want += [(year, None, b, "neu", None) for b in new if b not in [p[1] for p in pairs]]
    assert as_rows(layout_changes.delivery_layout_changes(current).collect()) == as_rows(want)


def test_best_periods_finds_planted_breaks_and_equals_brute_force():
    counts = [100] * 20 + [60] * 12 + [100] * 16
    assert level_breaks.best_periods(counts, [95.0] * 48) == [(0, 20), (20, 32), (32, 48)]
    assert level_breaks.best_periods([5, 0, 9], [4.0, 4.0, 4.0]) == [(0, 3)]
    assert level_breaks.best_periods([0] * 13, [0.0] * 13) == [(0, 13)]
    some = [3, 9, 4, 30, 28, 35, 2, 0, 1, 7, 20, 22]
    usual = [10.0, 12, 9, 11, 10, 10, 8, 9, 12, 10, 10, 10]

    def cost(cuts):
        total = 0
        for a, b in itertools.pairwise([0, *cuts, 12]):
            y, e = sum(some[a:b]), sum(usual[a:b])
            total += 3 * math.log(12) - (y * math.log(y / e) if y else 0)
        return round(total, 6), len(cuts), cuts

    options = [cuts for n in range(4) for cuts in itertools.combinations(range(3, 10), n) if all(b - a >= 3 for a, b in itertools.pairwise([0, *cuts, 12]))]
    best = min(map(cost, options))[2]
    assert level_breaks.best_periods(some, usual, shortest=3) == list(itertools.pairwise([0, *best, 12]))
