"""Vector codes against a plain version of the same rounds."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from crashlake.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, salt string"


def plain(rows, entries: int, rounds: int, parts: int = 2):
    """Codebooks and codes in plain Python integers."""
    vectors = [[math.floor(1024 * x) for x in v] for _, v in sorted(rows)]
    size = len(vectors[0]) // parts
    cuts = [[v[i * size:(i + 1) * size] for v in vectors] for i in range(parts)]
    books = [[list(p) for p in cut[:entries]] for cut in cuts]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for cut, book in zip(cuts, books):
            members = {}
            for part in cut:
                members.setdefault(near(part, book)[1], []).append(part)
            for i, own in members.items():
                book[i] = [sum(x) // len(own) for x in zip(*own)]
    found = [[near(cut[r], book) for cut, book in zip(cuts, books)] for r in range(len(vectors))]
    return books, [("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for f in found]


@pytest.fixture()
def vectors():
    rng = random.Random(3)
    rows = [(i, [float(np.float32(rng.gauss(i % 7, 1))) for _ in range(6)]) for i in range(300)]
    return rows + [(1000 + i, rows[5][1]) for i in range(200)]  # many copies of one vector


def test_equals_the_plain_rounds(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_codes, "RESIDENTS", 50)
    odd = [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (2004, [1.0]), (2005, [])]
    df = spark.createDataFrame([(i, v, i % 3 or None, "x") for i, v in vectors + odd], SCHEMA)
    books = vector_codes.train(df, parts=2, entries=16, rounds=4)
    want, codes = plain(vectors, 16, 4)
    assert [entries.tolist() for entries in books.entries] == want
    got = vector_codes.error_by_label(vector_codes.encode(df, books)).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == dict(zip([i for i, _ in sorted(vectors)], codes))
    for label in (None, 1, 2):
        same = [r for r in got if r["label"] == label]
        assert {r["label_error"] for r in same} == {sum(r["error"] for r in same)}
        assert {r["salt"] for r in same} == {"x"}


def test_large_components_and_uneven_parts(spark):
    rows = [(1, [1e30, 0.0, 1.0]), (2, [-1e30, 0.5, 1.0]), (2, [-1e30, 0.5, 1.0]), (None, [3.0, 0.5, 1.0])]
    df = spark.createDataFrame([(i, v, 0, "") for i, v in rows], SCHEMA)
    coded = vector_codes.encode(df, vector_codes.train(df, parts=2)).collect()
    assert len(coded) == 4 and {r["error"] for r in coded} == {0}  # more entries than vectors


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None, 0, "")], SCHEMA)
    books = vector_codes.train(df)
    assert books is None and vector_codes.error_by_label(vector_codes.encode(df, books)).collect() == []
    with pytest.raises(ValueError):
        vector_codes.train(df, entries=257)
