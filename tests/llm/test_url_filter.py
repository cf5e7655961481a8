"""URL verdicts against a plain loop over the rules."""

from __future__ import annotations

import random

from crashlake.llm import url_filter

RULES = [("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("a.b.org", "/en", "allow"),
         ("com", "", "block"), ("shop.com", "", "allow"), ("twice.net", "/x", "allow"), ("twice.net", "/x", "block"), (None, "/", "block")]
SCHEMA = "page_id long, url string, host string, path string, rule int, verdict string"


def plain(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut], rest[cut:].split("?")[0].split("#")[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fit = [(len(h + p), len(h), action, h.lower() + p) for h, p, action in RULES
           if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    best = max(fit, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def judge(spark, urls):
    pages = spark.createDataFrame([(i, u, "h", "p", 1, "v") for i, u in enumerate(urls)], SCHEMA)
    return url_filter.verdicts(pages, spark.createDataFrame(RULES, "host string, path string, action string"))


def test_equals_a_plain_loop(spark):
    rng = random.Random(2)
    hosts = ["example.org", "m.EXAMPLE.org", "xexample.org", "a.b.org", "shop.com", "b.com", "twice.net", "É.org", "org", ""]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/123.html", "/en/2", "/x/" + "long/" * 2000, "?a=/es/", "#/es/", "/e\ns/"]
    urls = [f"{rng.choice(['http', 'HTTPS'])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=://a.org/', '#t'])}" for _ in range(300)]
    urls += [None, "", "example.org/es/", "://", "x://a.org://b.com/", urls[0], urls[0], "http://" + "a." * 3000 + "org/"]
    got = {r["page_id"]: tuple(r[1:]) for r in judge(spark, urls).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls)}


def test_no_pages_and_no_rules(spark):
    assert judge(spark, []).collect() == []
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, action string")
    assert [tuple(r) for r in url_filter.verdicts(pages, none, default="block").collect()] == [(1, "a.org", "/", None, "block")]
