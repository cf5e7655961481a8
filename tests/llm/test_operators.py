"""The training-data operators on small rows, odd ones included, against brute force where it exists.

All texts, insults and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlake.llm import (bpe, language, mixing, near_duplicates, neighbours, quality_rules, site_quality,
                           token_shards, toxicity)

DOCS = "doc_id long, text string, lang string, source string, score double, kept string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def prose(seed: int, words: int = 80, syllables: str = "ba de ki lo mu na po ri su ta") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(words))


ODD = [(None, "x y", None, None), (900, None, None, None), (901, "", "xx", ""), (902, " \t\n", None, "a"),
       (903, "word " * 30_000, "xx", "a"), (904, "éß😀 <|endoftext|> \x1c\x85", "xx", "b"), (904, "éß😀 <|endoftext|> \x1c\x85", "xx", "b")]


def frame(spark, rows):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 1.5, "no") for row in rows], DOCS)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i), "xx", f"s{i % 5}") for i in range(60)]
    rows += [(100 + i, prose(i).replace(" ", "!! ").upper(), "xx", "s9") for i in range(20)]
    rows += [(200 + i, prose(i + 500) + " blockhead nitwit", "xx", "s1") for i in range(20)]
    return frame(spark, rows + ODD).persist()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, 1, 0) for i in range(60)] + [(100 + i, 0, 0) for i in range(20)] + [(200 + i, 1, 1) for i in range(20)]
    return spark.createDataFrame(rows + [(5, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


def simple_simhash(text: str | None, size: int) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, docs):
    near = [(1000 + i, prose(7, 300) + f" tail{i}", None, "s0") for i in range(40)]
    both = docs.unionByName(frame(spark, near))
    got = near_duplicates.near_duplicates(both).collect()
    texts = both.select("doc_id", "text").collect()
    prints = [simple_simhash(r["text"], 4) for r in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4:
                old, new = root[i], root[j]
                root = [new if x == old else x for x in root]
    lowest = {k: min((r["doc_id"] for r, x in zip(texts, root) if x == k and r["doc_id"] is not None), default=None) for k in root}
    want = [(r["doc_id"], p, lowest[x]) for r, p, x in zip(texts, prints, root)]
    assert sorted(want, key=repr) == sorted(((r[0], r[1] % 2**64, r[2]) for r in got), key=repr)
    kept = near_duplicates.drop_near_duplicates(both)
    ids = [r[0] for r in kept.select("doc_id").collect()]
    assert kept.columns == both.columns and sorted(filter(None, ids)) == sorted({x for x in lowest.values() if x})


def test_different_texts_with_one_id_stay(spark):
    rows = [(1, prose(1), None, "a"), (1, prose(2), None, "b"), (1, prose(2), None, "b"), (2, prose(2), None, "c"),
            (3, prose(3), None, "d"), (3, prose(1), None, "e"), (4, prose(4), None, "f")]
    kept = near_duplicates.drop_near_duplicates(frame(spark, rows))
    assert sorted(r["source"] for r in kept.collect()) == ["a", "b", "d", "f"]


def test_anchors_miss_no_pair_and_hot_anchors_are_cut(spark, monkeypatch):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = {centre} | {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 7))) for _ in range(400)}
    monkeypatch.setattr(near_duplicates, "PIECE", 32)
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    df = spark.createDataFrame(signed, "fingerprint long")
    for most in (0, 1, 3, 4):
        found = {frozenset((a % 2**64, b % 2**64)) for a, b in near_duplicates.links(df, most).collect()}
        group = {p: p for p in prints}

        def top(x):
            while group[x] != x:
                x = group[x]
            return x

        for a, b in map(tuple, found):
            group[top(a)] = top(b)
        assert all(top(a) == top(b) for a in prints for b in prints if (a ^ b).bit_count() <= most)


def test_quality_rules(docs, labels):
    got = quality_rules.quality_rules(docs, labels).collect()
    assert len(got) == docs.count()
    by_id = {r["doc_id"]: r for r in got}
    assert all(by_id[i]["kept"] for i in range(60)) and not any(by_id[100 + i]["kept"] for i in range(20))
    assert by_id[900]["n_words"] == 0 and by_id[900]["base_failed"]
    assert by_id[903]["n_repeat_words"] == by_id[903]["n_words"] == 30_000
    passed = docs.where(quality_rules.passes(docs, labels))
    assert passed.columns == docs.columns and passed.count() == sum(r["kept"] for r in got)


def test_quality_counts(spark, labels):
    text = "a b c x a b c\n#q é\n#q é\n \n \nz"
    row = quality_rules.quality_rules(frame(spark, [(1, text, None, None)]), labels).first()
    assert tuple(row)[1:6] == (12, 14, 2, 1, 6)


def test_toxicity(docs, labels):
    found = {r["doc_id"]: r for r in toxicity.toxicity(docs, labels).collect()}
    assert all(found[200 + i]["toxic"] and found[200 + i]["severity"] > 0.5 for i in range(20))
    assert not any(found[i]["toxic"] for i in [*range(60), *range(900, 905)])
    none = toxicity.toxicity(docs, labels.where("false"))
    assert none.where("toxic or severity > 0").count() == 0 and none.count() == docs.count()


def test_ordinal_thresholds_ascend():
    x = np.repeat([[0.0], [1.0], [2.0]], 50, axis=0)
    grades = np.repeat([0, 1, 2], 50)
    weights, cuts = toxicity.fit_ordinal(x, grades)
    expected = toxicity.SeverityModel(np.zeros(1), weights, cuts).at_least(np.array([[0.0], [1.0], [2.0]])).sum(axis=1)
    assert cuts[0] < cuts[1] and np.abs(expected - [0, 1, 2]).max() < 0.3


def test_site_quality_shrinks_sparse_sites(docs, labels):
    rows = site_quality.site_quality(docs, labels, "source", "lang").collect()
    assert len(rows) == docs.count() and all(0 <= r["p_good"] <= 1 for r in rows)
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[110]["p_host"] < by_id[10]["p_host"] and not by_id[110]["kept"] and by_id[10]["kept"]


def test_site_quality_shrinks_by_how_much_sites_differ(spark, labels, monkeypatch):
    monkeypatch.setattr(site_quality, "text_log_odds", lambda docs, labels: docs["score"])
    odds = {"alike": lambda i: (-1.0, 1.0)[i // 8 % 2], "apart": lambda i: (-3.0, 3.0)[i % 2] + 0.1 * (i // 8 % 2)}
    for kind, of in odds.items():  # 8 hosts of 10 documents, each with one path
        rows = [(i, "", "xx", f"h{i % 8}", of(i), "") for i in range(80)]
        found = site_quality.site_quality(spark.createDataFrame(rows, DOCS), labels, "source", "lang").collect()
        p = np.array([[1 / (1 + np.exp(-of(i))) for i in range(h, 80, 8)] for h in range(8)])
        noise, spread = p.var(axis=1, ddof=1).mean(), p.mean(axis=1).var(ddof=1) - p.var(axis=1, ddof=1).mean() / 10
        weight = noise / spread if spread > 0 else 1e9
        for r in found:
            host = p[r["doc_id"] % 8]
            assert r["p_host"] == pytest.approx((host.sum() - r["p_text"] + weight * p.mean()) / (9 + weight), abs=1e-6)


def test_mix_targets(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 1000), (None, 100), ("d", 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # weights 5, 2, 1, 5 (d), 2 (null): a, b and null are full at 200, c takes the rest of 1950
    assert got == pytest.approx({"a": 200, "b": 200, "c": 1350, "d": 0, None: 200})


def test_mix_repeats_rows(docs):
    report = mixing.mixing_report(docs).collect()
    assert len(report) == docs.count() and all(r["taken"] <= 2 * r["size"] for r in report)
    mixed = mixing.mix(docs)
    words = mixed.select(F.sum(F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)))).first()[0]
    assert mixed.columns == docs.columns and words == sum(r["taken"] for r in report)


def test_language_on_held_out_texts(spark):
    kinds = {"xx": "ba de ki lo", "yy": "str osch ung ein"}
    rows = [(i, prose(i, 60, kinds[k]), k, None) for i in range(100) for k in [sorted(kinds)[i % 2]]]
    found = {r["doc_id"]: r for r in language.held_out_languages(frame(spark, rows + ODD[:4])).collect()}
    held = [i for i in range(100) if found[i]["held_out"]]
    assert held == [i for i in range(100) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(found[i]["lang_pred"] == rows[i][2] for i in held)
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (900, 901, 902))


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = [random.Random(1).randrange(3) for _ in range(60)]
    steps = language.suffix_automaton(text, 3)
    inside = {tuple(text[i:j]) for i in range(60) for j in range(i + 1, 61)}
    for length in range(1, 6):
        for word in np.ndindex(*[3] * length):
            state = 0
            for letter in word:
                state = steps[state, letter] if state >= 0 else -1
            assert (state >= 0) == (word in inside)


def test_bpe_equals_the_tokenizers_library(docs):
    library = Tokenizer.from_file(VOCABULARY)
    encoded = bpe.encode(docs, VOCABULARY)
    got = encoded.select("doc_id", "ids", bpe.decode(encoded, VOCABULARY).alias("text")).collect()
    want = [(r["doc_id"], library.encode(r["text"] or "", add_special_tokens=False).ids, r["text"] or "") for r in docs.collect()]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    at_once = bpe.encode(docs, VOCABULARY, decoded=True).collect()
    assert sorted(map(tuple, at_once), key=repr) == sorted(want, key=repr)


def test_long_words_merge_like_short_ones():
    library, own = Tokenizer.from_file(VOCABULARY), bpe.ByteBpe(VOCABULARY)
    for text in ("a" * 3000, prose(1, 400).replace(" ", ""), "é" * 500, "don't   stop\n\n now"):
        assert list(own.encode(text)) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("total", [1, 2, 5, 16, 1000])
def test_permutation_reaches_every_slot_once(total):
    assert sorted(token_shards.permuted(np.arange(total), total, 9)) == list(range(total))


def test_token_shards_hold_every_text(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/docs")
    stored = spark.read.parquet(f"{scratch}/docs")
    places = token_shards.write_shards(stored, RANKS, f"{scratch}/out", length=64, per_shard=100).toPandas()
    assert sorted(places["slot"]) == list(range(len(places))) and places["place"].max() == 99
    files = {int(r[0].split("shard=")[1].split("/")[0]): r[1] for r in
             spark.read.format("binaryFile").load(f"{scratch}/out").select("path", "content").collect()}
    records = np.concatenate([np.frombuffer(files[s], token_shards.record_type(64)) for s in sorted(files)])
    tokens = records[token_shards.permuted(np.arange(len(records)), len(records), 1)]["tokens"].ravel()
    assert (records["end"] == 10).all() and (tokens == 50256).sum() >= docs.count()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(300)] + [(1000 + i, [1.0] * 8) for i in range(40)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (None, [1.0] * 8), (2004, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=20).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    for i in np.flatnonzero(ids % 20 == 0):
        scores = np.round(matrix @ matrix[i], 9)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:20]
        assert [x for x, _ in got.pop(ids[i])] == ids[order].tolist()
    assert not got
