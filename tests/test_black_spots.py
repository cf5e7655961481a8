"""Black spots against a comparison of all accidents with each other."""

from __future__ import annotations

import math
import random

from crashlake.plans.black_spots import black_spots
from crashlake.session import shared_folder
from tests.rows import raw_rows


def _metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def _expected(accidents):
    near = [[j for j, b in enumerate(accidents) if _metres(a, b) <= 100] for a in accidents]
    core, seen, spots = {i for i, n in enumerate(near) if len(n) >= 3}, set(), []
    for start in sorted(core):
        if start in seen:
            continue
        group, todo = set(), [start]
        while todo:
            i = todo.pop()
            if i not in group:
                group.add(i)
                todo += [j for j in near[i] if j in core]
        seen |= group
        members = {j for i in group for j in near[i]}
        spots.append((*min(accidents[i][:2] for i in group), len(members),
                      *[sum(accidents[j][2] == k for j in members) for k in (1, 2)]))
    return sorted(spots)


def _found(spark, accidents):
    rows = [{"UIDENTSTLAE": f"{i:019d}", "UKATEGORIE": kind, "YGCSWGS84": str(lat).replace(".", ","),
             "XGCSWGS84": str(lon).replace(".", ",")} for i, (lat, lon, kind) in enumerate(accidents)]
    return sorted(map(tuple, black_spots(raw_rows(spark, rows + rows[:5])).collect()))  # repeats count once


def test_black_spots_equal_brute_force(spark):
    draw = random.Random(5)
    accidents = []
    for lat in (47.2, 51.0, 55.9):  # sparse streets, a crowded junction, and one position again and again
        accidents += [(round(lat + draw.random() * 0.02, 6), round(9 + draw.random() * 0.02, 6), draw.choice([1, 2, 3]))
                      for _ in range(150)]
        accidents += [(round(lat + draw.gauss(0, 4e-4), 6), round(9.05 + draw.gauss(0, 4e-4), 6), 3) for _ in range(60)]
        accidents += [(lat, 9.1, 2)] * 4
    want = _expected(accidents)
    assert len(want) > 10 and _found(spark, accidents) == want


def test_no_black_spot(spark):
    assert _found(spark, [(48.1, 11.5, 1), (48.1, 11.5, 1), (50.0, 8.0, 3), (0.0, 0.0, 1), (0.0, 0.0, 1), (0.0, 0.0, 1)]) == []


def test_crowded_street_through_several_tiles(spark):
    draw = random.Random(8)
    # 12 km of road with gaps, crossing tiles in both directions, and single accidents beside it.
    along = [draw.random() for _ in range(500)]
    accidents = [(round(50 + 0.1 * t, 6), round(9 + 0.06 * t + draw.gauss(0, 2e-4), 6), draw.choice([1, 2, 3])) for t in along]
    accidents += [(round(50 + 0.1 * t, 6), round(9.0016 + 0.06 * t, 6), 1) for t in along[:100]]
    want = _expected(accidents)
    assert 3 < len(want) < 60 and _found(spark, accidents) == want


def test_a_crowd_is_stored_as_few_rows(spark):
    draw = random.Random(9)
    accidents = [(round(52.5 + draw.random() * 4e-3, 6), round(13.4 + draw.random() * 6e-3, 6), 3) for _ in range(600)]

    def stored():
        rows = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
        return rows.schema("lat double").parquet(f"{shared_folder(spark)}/staged").where("lat is not null").count()

    _found(spark, [(48.1, 11.5, 1)])
    before = stored()
    assert len(_found(spark, accidents)) == 1
    assert stored() - before < 600
