"""Linking records of two tables that describe the same thing, without a common id.

Values are compared in groups that change together, such as the two coordinates.  Two records may
differ in at most two groups.  Records that agree in all groups are put together first: one of each
side is a proposed link, and they only stand in the way of others.  What is left is keyed once for
each way to leave out one or two groups, and a key that exactly one record of each side has proposes
a link.  Only keys are counted, and only those of left records that have no equal, so no record is
compared with all others of its block.

How much a proposal weighs is learned from the data: how often linked records differ in just these
groups, against how many records would agree on the rest by chance, given how common their values
are.  Links that weigh enough and are the best for both records are kept, and those records no
longer stand in the way of others in the next round.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.functions.columns import value_hash
from crashlake.sources.tables import stage


def _proposed(records: DataFrame, groups: Sequence[str], left_out: list[tuple[int, ...]]) -> DataFrame:
    """Pairs that alone agree in all groups but those of a pattern, with the first such pattern."""
    # A right record's id is counted down from -1, so that the highest and lowest tell a pair.
    who = F.when(F.col("is_left"), F.col("id")).otherwise(-1 - F.col("id"))
    alike = stage(records.groupBy(*groups).agg(F.min(who).alias("low"), F.max(who).alias("high"), F.count("*").alias("n")), "alike_records")
    pair = (F.col("n") == 2) & (F.col("low") < 0) & (F.col("high") >= 0)
    ids = [F.col("high").alias("left_id"), (-1 - F.col("low")).alias("right_id")]
    # The number of the pattern is part of the key, which so has a single column.
    bits = len(left_out).bit_length()
    keys = [F.shiftleft(F.xxhash64(*[g for i, g in enumerate(groups) if i not in pattern]), bits).bitwiseOR(F.lit(number).cast("long"))
            for number, pattern in enumerate(left_out) if pattern]
    single = F.when(F.col("n") == 1, F.col("low")).alias("who")
    keyed = alike.select(single, "n", F.explode(F.array(*keys)).alias("key"))
    asked = stage(alike.where("n = 1 and low >= 0").select(F.explode(F.array(*keys)).alias("key")), "asked_keys")
    alone = keyed.join(asked, "key", "left_semi").groupBy("key").agg(F.min("who").alias("low"), F.max("who").alias("high"), F.sum("n").alias("n")).where(pair)
    return (alike.where(pair).select(*ids, F.lit(0).alias("pattern"))
            .union(alone.select(*ids, F.col("key").bitwiseAND(F.lit((1 << bits) - 1)).cast("int").alias("pattern"))
                   .groupBy("left_id", "right_id").agg(F.min("pattern").alias("pattern"))))


def link_records(left: DataFrame, right: DataFrame, groups: Mapping[str, Sequence[str]], certainty: float = 0.95) -> DataFrame:
    """Pairs ``left_id`` and ``right_id`` of records that belong together, each in at most one pair.

    Both tables have a unique long ``id`` and the columns that ``groups`` names.  A pair is at least
    as likely right as ``certainty``.  Records that agree in all groups with several others can't be
    told apart and stay unlinked."""
    names = list(groups)
    left_out = [p for n in range(3) for p in combinations(range(len(names)), n)]
    hashes = [value_hash(columns).alias(name) for name, columns in groups.items()]
    every = stage(left.select("id", F.lit(True).alias("is_left"), *hashes)
                  .union(right.select("id", F.lit(False).alias("is_left"), *hashes)), "linkage_records")
    others = every.where("not is_left")
    total = others.count()
    # How rare each group's values are: the logarithm of their share among the records on the right.
    rarity = others
    for name in names:
        shares = others.groupBy(name).agg(F.log(F.count("*") / total).alias(f"{name}_share"))
        rarity = rarity.join(shares, name)
    rarity = stage(rarity.select(F.col("id").alias("right_id"), F.array(*[f"{n}_share" for n in names]).alias("shares")), "value_shares")

    links, open_records = None, every
    while True:
        if open_records.select("is_left").distinct().count() < 2:
            break  # no record is left on one of the sides
        # Patterns are listed from none to two groups left out, so the first is how the pair differs.
        pairs = stage(_proposed(open_records, names, left_out), "proposed_links")
        seen = {r["pattern"]: r["count"] for r in pairs.groupBy("pattern").count().collect()}  # at most one row for each pattern
        if not seen:
            break
        known = sum(seen.values()) + len(left_out)
        usual = F.array(*[F.lit(math.log((seen.get(i, 0) + 1) / known)) for i in range(len(left_out))])
        kept = F.array(*[F.array(*[F.lit(float(i not in p)) for i in range(len(names))]) for p in left_out])
        by_chance = F.aggregate(F.zip_with("shares", F.get(kept, F.col("pattern")), lambda a, b: a * b), F.lit(math.log(total)), lambda a, b: a + b)
        weighed = pairs.join(rarity, "right_id").select("left_id", "right_id", (F.get(usual, F.col("pattern")) - by_chance).alias("weight"))
        good = weighed.where(F.col("weight") >= math.log(certainty / (1 - certainty)))
        best = [F.rank().over(Window.partitionBy(side).orderBy(F.desc("weight"))) for side in ("left_id", "right_id")]
        rivals = [F.count("*").over(Window.partitionBy(side, "weight")) for side in ("left_id", "right_id")]
        ranked = good.withColumns({"a": best[0], "b": best[1], "c": rivals[0], "d": rivals[1]})
        new = stage(ranked.where("a = 1 and b = 1 and c = 1 and d = 1").select("left_id", "right_id"), "links")
        if new.isEmpty():
            break
        links = new if links is None else links.union(new)
        done = new.select(F.col("left_id").alias("id"), F.lit(True).alias("is_left")).union(new.select("right_id", F.lit(False)))
        open_records = stage(open_records.join(done, ["id", "is_left"], "left_anti"), "unlinked_records")
    return every.sparkSession.createDataFrame([], "left_id long, right_id long") if links is None else links
