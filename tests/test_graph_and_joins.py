"""Connected components and joins with frequent keys, against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from crashlake.operators import components, joins


def _plain(links):
    root = {v: v for link in links if None not in link for v in link}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in (link for link in links if None not in link):
        low, high = sorted((top(a), top(b)))
        root[high] = low
    linked = {v for link in links if None not in link and link[0] != link[1] for v in link}
    return sorted((v, top(v)) for v in linked)


@pytest.mark.parametrize("chunk", [1, 1 << 20])  # one link at a time leaves all the work to the rounds
def test_components_equal_a_plain_version(spark, monkeypatch, chunk):
    monkeypatch.setattr(components, "CHUNK", chunk)
    monkeypatch.setattr(joins, "FEW", 20)
    monkeypatch.setattr(joins, "SPLIT_KEYS", 3)
    draw = random.Random(4)
    links = [(draw.randrange(-300, 300), draw.randrange(-300, 300)) for _ in range(250)]  # components of all sizes
    links += [(i, i + 1) for i in range(1000, 1060)] + [(2000, 2000 + i) for i in range(200)]  # a chain and a star
    links += [(5000, 5000), (None, 1), (7, None), (2000, 2001)]
    df = spark.createDataFrame(links, "a long, b long").repartition(5)
    assert sorted(map(tuple, components.connected_components(df).collect())) == _plain(links)


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_of_frequent_keys_equals_the_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "FEW", 10)
    monkeypatch.setattr(joins, "SPLIT_KEYS", 4)
    keys = ["hot"] * 500 + [None] * 100 + ["warm"] * 50 + ["lost"] * 40 + [f"k{i % 60}" for i in range(900)] + [""]
    rows = spark.createDataFrame([(key, i // 2) for i, key in enumerate(keys)], "key string, n int")  # with repeated rows
    once = spark.createDataFrame([("hot", 1), ("warm", 2), ("", 3), ("other", 4)] + [(f"k{i}", i) for i in range(50)], "key string, m int")
    got = joins.join_split(rows, once, "key", how)
    want = rows.join(once, "key", how)
    assert got.columns == want.columns and Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
