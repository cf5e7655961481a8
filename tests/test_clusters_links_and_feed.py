"""Emerging clusters, record linkage, the feed of distinct records and mergeable sketches."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crashlake.operators.linkage import _proposed, link_records
from crashlake.plans import clusters, linkage, sketches
from crashlake.plans.deliveries import current_deliveries, is_header_line
from crashlake.session import local_path, shared_folder
from crashlake.streaming import aggregates, distinct
from tests.conftest import as_rows


@pytest.fixture(scope="module")
def bronze(spark, medium_tables):
    return spark.read.parquet(f"{medium_tables}/unfall_roh.parquet")


def plain_clusters(accidents, radius=50):
    """Areas with their excess, strongest first, and the highest excess when months are shuffled."""
    places = defaultdict(list)
    for kreis, lat, lon, _ in accidents:
        places[kreis].append((lat, lon))
    centre = {k: [math.radians(sum(x) / len(x)) for x in zip(*v)] for k, v in places.items()}

    def km(a, b):
        (p, l), (q, m) = centre[a], centre[b]
        return 2 * 6371 * math.asin(math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((l - m) / 2) ** 2))

    areas = {frozenset(b for b in centre if km(a, b) <= km(a, far)) for a in centre for far in centre if km(a, far) <= radius}
    size, last = {k: len(v) for k, v in places.items()}, max(m for *_, m in accidents)

    def scan(months):
        n, found = len(months), []
        for period in range(1, 13):
            recent = Counter(k for (k, *_), m in zip(accidents, months) if m > last - period)
            b = sum(recent.values())
            for area in areas:
                c, e = sum(recent[k] for k in area), sum(size[k] for k in area) * b / n
                if c > e:
                    value = c * math.log(c / e) + ((n - c) * math.log((n - c) / (n - e)) if n > c else 0)
                    found.append((-round(value, 9), period, len(area), ",".join(sorted(area)), c, e, area))
        return sorted(found)

    taken, used = [], set()
    for value, period, _, names, c, e, area in scan([m for *_, m in accidents]):
        if -value >= 2 and not area & used:
            taken.append((names, period, c, e, -value))
            used |= area
    months, rng, highest = [m for *_, m in accidents], random.Random(4), []
    for _ in range(150):
        rng.shuffle(months)
        highest.append(-min(scan(months), default=[0])[0])
    return taken, highest


def test_a_planted_cluster_is_found_and_significant(spark, bronze):
    current = current_deliveries(bronze)
    some = current.where("UJAHR = 2025 and UMONAT = 12 and ULAND = 9 and XGCSWGS84 like '1%'").limit(1)
    planted = some.withColumn("OBJECTID", F.explode(F.expr("sequence(1L, 40L)")))
    first = max(clusters.emerging_clusters(current.unionByName(planted), shuffles=199).collect(), key=lambda r: r["wert"])
    assert first["unfaelle"] >= 40 and first["p_wert"] == 1 / 200 and first["monate"] == 1


def test_links_without_the_official_id(spark, bronze, scratch):
    first, final = F.col("quelldatei") == "unfaelle_2025_vorab.csv", F.col("quelldatei") == "unfaelle_2025.csv"
    lot = F.pmod(F.xxhash64("UIDENTSTLAE"), F.lit(20))
    missing, hidden = final & (lot == 1), first & (lot == 2)  # records withdrawn, and ids not delivered
    changed = {  # made-up corrections
        "XGCSWGS84": F.when(first & (lot == 3), None).otherwise(F.col("XGCSWGS84")),
        "USTUNDE": F.when(first & (lot.isin(3, 4)), F.lit(3)).otherwise(F.col("USTUNDE")),
        "_rescued_data": F.when(hidden, F.col("UIDENTSTLAE")).otherwise(F.col("_rescued_data"))}
    rows = bronze.where(first | final).where(F.coalesce(~missing, F.lit(True))).withColumns(changed)
    rows = rows.withColumn("UIDENTSTLAE", F.when(hidden, None).otherwise(F.col("UIDENTSTLAE")))
    rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    linkage.link_deliveries(rows).write.parquet(f"{scratch}/links")
    links = spark.read.parquet(f"{scratch}/links")
    quality = linkage.link_quality(rows, links).first()
    assert quality["trefferquote"] > 0.98 and quality["genauigkeit"] > 0.98
    known = {r[0] for r in rows.where("UIDENTSTLAE is null").select("_rescued_data").collect()} - {None}
    found = {r[0] for r in links.where("UIDENTSTLAE_vorab is null").select("UIDENTSTLAE_final").collect()}
    assert len(known & found) > 0.95 * len(known)
    gone = {r[0] for r in bronze.where(missing).select("UIDENTSTLAE").collect()}
    assert sum(r["UIDENTSTLAE_vorab"] in gone for r in links.collect()) <= 0.05 * len(gone)


def test_proposed_links_equal_a_plain_count(spark):
    draw = random.Random(4)
    records = [(i // 2, i % 2 == 0, *[draw.randrange(n) for n in (40, 6, 4, 3)]) for i in range(160)]
    patterns, want = [p for n in range(3) for p in combinations(range(4), n)], {}
    for number, pattern in enumerate(patterns):
        alike = defaultdict(list)
        for record in records:
            alike[tuple(v for i, v in enumerate(record[2:]) if i not in pattern)].append(record)
        for found in alike.values():
            if len(found) == 2 and found[0][1] != found[1][1]:
                left, right = sorted(found, key=lambda r: not r[1])
                want.setdefault((left[0], right[0]), number)
    rows = spark.createDataFrame(records, "id long, is_left boolean, a long, b long, c long, d long")
    got = {(r["left_id"], r["right_id"]): r["pattern"] for r in _proposed(rows, list("abcd"), patterns).collect()}
    assert got == want and {0, 1} < set(want.values())


def test_linking_ends_when_one_side_is_linked(spark):
    def rounds():
        return len(list(Path(local_path(shared_folder(spark)), "staged").glob("proposed_links-*")))

    names = {c: [c] for c in "abcd"}
    right = spark.range(2000).selectExpr("id", "id * 7 a", "id * 5 b", "id * 3 c", "id d")
    before = rounds()
    links = link_records(right.where("id < 500"), right, names).collect()
    assert sorted(map(tuple, links)) == [(i, i) for i in range(500)] and rounds() == before + 1


def test_every_record_passes_the_feed_once(spark, odd_tables, scratch):
    raw = spark.read.parquet(f"{odd_tables}/unfall_roh.parquet")
    names, want = raw.columns, raw.where(~is_header_line()).drop("quelldatei", "datei_zeit").distinct()
    part = F.pmod(F.xxhash64("UMONAT", "USTUNDE", "XGCSWGS84"), F.lit(3))
    for number in range(3):  # three arrivals, each followed by a restart; the last brings all rows again
        rows = raw if number == 2 else raw.where(part == number)
        rows.select(*names).write.mode("append").parquet(f"{scratch}/in")
        stream = aggregates.raw_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
        distinct.start_distinct_records(stream, f"{scratch}/out", f"{scratch}/state").awaitTermination()
    assert as_rows(distinct.read_distinct_records(spark, f"{scratch}/out").collect()) == as_rows(want.collect())


def test_sketches_merge_to_the_counts_of_any_level(spark, bronze):
    found = sketches.distinct_ids(sketches.id_sketches(bronze)).collect()
    rows = bronze.where(~is_header_line())
    exact = {r[0]: r[1] for r in rows.groupBy("UJAHR").agg(F.count_distinct("UIDENTSTLAE")).collect()}
    by_year = {r["jahr"]: r["kennungen"] for r in found if r["ebene"] == "jahr"}
    assert by_year.keys() == exact.keys() and all(abs(by_year[y] - n) <= 0.08 * n for y, n in exact.items())
    [every] = [r for r in found if r["ebene"] == "alle"]
    assert every["zeilen"] == rows.count() and abs(every["kennungen"] / rows.agg(F.count_distinct("UIDENTSTLAE")).first()[0] - 1) < 0.08
