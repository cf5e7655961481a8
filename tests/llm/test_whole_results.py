"""Whole results of the document operators and of the pipeline, against plain versions.  All texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from crashlake.llm import mixing, neighbours, quality_rules, token_shards
from tests.llm.test_operators import DOCS, ODD, RANKS, VOCABULARY, docs, frame, labels, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words, seen, repeated_lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated_lines, len(inside), failed


def test_quality_counts_equal_a_plain_version(spark, docs, labels):
    texts = ["a b a b a b", "x\nx\n x\n\n\n", "# a | b\n# a | b", "ü ß\x0bc \x1cd", "e f g " * 30 + prose(3)]
    both = docs.unionByName(frame(spark, [(5000 + i, t, None, None) for i, t in enumerate(texts)]))
    got = quality_rules.quality_rules(both, labels).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    want = [(r["doc_id"], *plain_counts(r["text"])) for r in both.select("doc_id", "text").collect()]
    assert sorted(((r["doc_id"], *(r[n] for n in names)) for r in got), key=str) == sorted(want, key=str)


def test_mix_takes_whole_copies_near_the_targets(spark):
    rows = [(i, prose(i, 20 + i % 30), "xx", "abc"[min(2, i % 7)]) for i in range(1500)]
    report = mixing.mixing_report(frame(spark, rows)).collect()
    by_source = defaultdict(list)
    for r in report:
        assert r["size"] == len(WORD.findall(rows[r["doc_id"]][1]))
        by_source[rows[r["doc_id"]][3]].append(r)
    total = sum(r["size"] for r in report)
    assert sum(own[0]["target"] for own in by_source.values()) == pytest.approx(1.5 * total)
    for own in by_source.values():
        rate = own[0]["target"] / sum(r["size"] for r in own)
        assert {r["taken"] // r["size"] for r in own} <= {int(rate), int(np.ceil(rate))}
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.1)


def test_shards_hold_the_tokens_of_the_texts(spark, docs, scratch):
    docs.coalesce(1).write.parquet(f"{scratch}/docs")
    stored = spark.read.parquet(f"{scratch}/docs")
    token_shards.write_shards(stored, RANKS, f"{scratch}/out", length=64, per_shard=100)
    files = {int(r[0].split("shard=")[1].split("/")[0]): r[1] for r in
             spark.read.format("binaryFile").load(f"{scratch}/out").select("path", "content").collect()}
    records = np.concatenate([np.frombuffer(files[s], token_shards.record_type(64)) for s in sorted(files)])
    tokens = records[token_shards.permuted(np.arange(len(records)), len(records), 1)]["tokens"].ravel().tolist()
    texts, start = Counter(), 0
    for end in [i for i, token in enumerate(tokens) if token == 50256]:
        texts[Tokenizer.from_file(VOCABULARY).decode(tokens[start:end], skip_special_tokens=False) if end > start else ""] += 1
        start = end + 1
    texts[""] -= len(tokens) - start + texts.total() - stored.count()  # the last record is filled up with end tokens
    assert texts == Counter(r["text"] or "" for r in stored.select("text").collect())
    assert token_shards.write_shards(stored.where("false"), RANKS, f"{scratch}/none").collect() == []


def test_nearest_vectors_without_comparing_all(spark):
    rng = np.random.default_rng(8)
    matrix = rng.standard_normal((3000, 32))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    found = defaultdict(dict)
    for r in neighbours.nearest(df, F.col("vec_id") % 50 == 0, k=10).collect():
        found[r["query_id"]][r["vec_id"]] = r["score"]
    hits = 0
    for query, got in found.items():
        scores = matrix @ matrix[query]
        assert len(got) == 10 and all(abs(scores[i] - s) < 1e-9 for i, s in got.items())
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & set(got))
    assert len(found) == 60 and hits >= 0.9 * 600
    few = neighbours.nearest(df.limit(9), F.lit(True), k=10).groupBy("query_id").count().collect()
    assert [r["count"] for r in few] == [8] * 9  # all there are


def test_a_growing_table_needs_a_smaller_share():
    shares = []
    for n in (2_000, 20_000, 200_000):
        vectors = np.random.default_rng(n).standard_normal((n, 16))
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        forest = neighbours.Forest(16, 1.0, 16, 3)
        strings = forest.strings(vectors, False)
        forest.total = n
        forest.counts = np.stack([np.bincount(s >> (neighbours.BITS - neighbours.COUNTED), minlength=1 << neighbours.COUNTED) for s in strings.T])
        asked = forest.strings(vectors[:50], True)
        away = neighbours.BITS - forest.levels(asked)
        shares.append(np.mean([(strings >> a == q >> a).sum() for q, a in zip(asked, away)]) / n)
    assert shares[0] > 1.3 * shares[1] and shares[1] > 1.3 * shares[2] and shares[2] < 0.9


def test_pipeline_keeps_good_texts_once_and_turns_them_into_tokens(spark, docs, labels, scratch):
    copies = [(3000 + i, prose(7), "xx", "s0") for i in range(5)]
    docs.unionByName(frame(spark, copies)).write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{scratch}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, scratch).collect()
    kept = {r["doc_id"] for r in rows}
    assert all(r["text"] == texts[r["doc_id"]] and r["n_tokens"] == len(r["ids"]) for r in rows)
    assert not kept & {*range(100, 120), *range(200, 220), *range(900, 905), *range(3000, 3005)}  # poor, toxic, odd, and copies of 7
    assert len(kept) >= 50 and kept <= set(range(60))


def test_pipeline_on_empty_and_odd_tables(spark, labels, scratch):
    for name, rows in (("empty", []), ("odd", ODD)):
        spark.createDataFrame([(*row, 1.5, "no") for row in rows], DOCS).write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
        assert corpus_pipeline.run(spark, f"{scratch}/{name}").count() == 0  # no odd row has 50 good words
