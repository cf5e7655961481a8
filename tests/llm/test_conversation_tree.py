"""The prefix tree against a plain dictionary of beginnings.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from crashlake.llm import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members.setdefault(tuple(conversations[c][:d]), []).append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, convs in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(convs) - 1) * len(k[-1][1].encode()) if k else 0
    ends = {k: ",".join(str(c) for c in convs if len(conversations[c]) == len(k)) for k, convs in members.items()}
    return sorted((m[0], len(k), members[k[:-1]][0] if k else -1, len(m), children[k], leaves[k], saved[k],
                   hashlib.sha256(ends[k].encode()).hexdigest()) for k, m in members.items())


def tree(spark, conversations, **limits) -> list[tuple]:
    rows = [(c, i, role or None, text or None, 7, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = conversation_tree.numbered_turns(spark.createDataFrame(rows, SCHEMA).repartition(5))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_tree.prefix_tree(turns, ids, **limits).collect()
    return sorted(tuple(-1 if x is None else x for x in r) for r in found)


@pytest.fixture()
def conversations():
    rng = random.Random(5)
    talks = {c: [("user" if i % 2 else "", rng.choice(["", "ja", "né 😀", "hm"])) for i in range(rng.randint(0, 7))] for c in range(60)}
    long = [("user", f"turn {i % 3}") for i in range(90)]
    return talks | {100: long, 101: long, 102: long[:60], 103: long[:60] + [("user", "other")]}


@pytest.mark.parametrize("light", [100_000, 40])
def test_equals_the_plain_tree(spark, conversations, light, monkeypatch):
    monkeypatch.setattr(conversation_tree, "BLOCK", 16)  # long conversations take several blocks
    monkeypatch.setattr(conversation_tree, "IDS", 10)
    assert tree(spark, conversations, light=light) == plain(conversations)


def test_order_of_turns_and_rows_without_id(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", None), (1, 2, "a", "x"), (1, 2, "a", "x"), (None, 1, "a", "x")]
    df = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    ours = conversation_tree.numbered_turns(df)
    same = [("a", ""), ("a", "x"), ("a", "x"), ("b", "x")]
    other = conversation_tree.numbered_turns(spark.createDataFrame([(2, i, *t, 0, "") for i, t in enumerate(same)], SCHEMA))
    nodes = conversation_tree.prefix_tree(ours.union(other)).collect()
    assert sorted((r["depth"], r["n_convs"]) for r in nodes) == [(d, 2) for d in range(5)]


def test_no_conversations(spark):
    turns = conversation_tree.numbered_turns(spark.createDataFrame([], SCHEMA))
    assert conversation_tree.prefix_tree(turns).collect() == []
