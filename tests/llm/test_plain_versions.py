"""Site quality and licence matches against plain versions.  All texts and notices are made up for the tests."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest

from crashlake.llm import site_quality
from tests.llm.test_operators import DOCS, labels


def _logit(p):
    p = min(0.999, max(0.001, p))
    return math.log(p / (1 - p))


def _plain_site_quality(rows: pd.DataFrame) -> dict[int, tuple]:
    """Each document's shrunk means and chance, from the variance between and within hosts and their paths."""
    rows = rows.fillna({"host": "none", "path": "none"})
    p, n = rows["p"], len(rows)
    host, path = rows.groupby("host")["p"], rows.groupby(["host", "path"])["p"]
    in_host, in_path = host.transform("size"), path.transform("size")
    of_host, of_path = host.transform("mean"), path.transform("mean")

    def weight(own, above, own_size, above_size, groups, groups_above):
        noise = ((p - own) ** 2).sum() / (n - groups)
        spread = (((own - above) ** 2).sum() - (groups - groups_above) * noise) / (n - (own_size / above_size).sum())
        return noise / spread if spread > 1e-12 else 1e9

    for_host = weight(of_host, p.mean(), in_host, n, host.ngroups, 1)
    for_path = weight(of_path, of_host, in_path, in_host, path.ngroups, host.ngroups)
    p_host = (of_host * in_host - p + for_host * p.mean()) / (in_host - 1 + for_host)
    p_path = (of_path * in_path - p + for_path * p_host) / (in_path - 1 + for_path)
    good = [1 / (1 + math.exp(-(odds + _logit(q) - _logit(p.mean())))) for odds, q in zip(rows["odds"], p_path)]
    return {i: found for i, *found in zip(rows["doc_id"], p_host, p_path, good)}


def test_site_quality_equals_a_plain_version(spark, labels, monkeypatch):
    monkeypatch.setattr(site_quality, "text_log_odds", lambda docs, labels: docs["score"])
    draw, rows = random.Random(6), []
    for host, documents in (("a", 90), ("b", 40), (None, 25), ("", 12), ("c", 1)):  # one host holds most documents
        for _ in range(documents):
            path = draw.choice(["x", "x", "x", "y", None])
            odds = {"a": 1.0, "b": -1.5}.get(host, 0.2) + (path == "y") * 1.2 + draw.gauss(0, 0.8)
            rows.append((len(rows), "", path, host, odds, ""))
    table = pd.DataFrame([(r[0], r[3], r[2], r[4], 1 / (1 + math.exp(-r[4]))) for r in rows], columns=["doc_id", "host", "path", "odds", "p"])
    want = _plain_site_quality(table)
    found = site_quality.site_quality(spark.createDataFrame(rows, DOCS), labels, "source", "lang").collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["p_host"], r["p_path"], r["p_good"]) == pytest.approx(want[r["doc_id"]], abs=1e-9)
        assert r["kept"] == (r["p_good"] >= 0.5)
