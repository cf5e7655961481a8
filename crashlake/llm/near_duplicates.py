"""Near-duplicate documents by SimHash fingerprints and anchor points.

Fingerprints within ``max_bits`` of each other agree in one 32-bit half up to half as many
bits.  The anchors of a half are the 2**27 words of a code of covering radius 1: the
positions of their set bits, numbered from 0 to 31, XOR to 0.  Two halves that differ by t
bits have a word midway between them, and that word's anchor lies within the covering radius
plus t / 2 (rounded up) of both.  So each fingerprint is copied to every anchor in that
radius (17 for each half at 4 bits), and fingerprints are compared only where they share an
anchor.  No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators.components import connected_components
from crashlake.operators.joins import join_split
from crashlake.llm.text import each_text
from crashlake.session import shared_folder

BLOCK = 1 << 16
#: Most fingerprints of an anchor that are compared in one piece.
PIECE = 2048


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as an unsigned integer.

    A-Z are lower-cased; shingles of ``shingle_words`` words, joined by one space, count as
    often as they occur.  A shorter text is one shingle; a text without words gives 0.  A bit
    is 1 if it is set in over half of the shingles' XXH64 hashes (seed 42).
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n], ends[-n:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _prints(column: pa.Array, shingle_words: int) -> pa.Array:
    found = np.array([fingerprint(text, shingle_words) for text in each_text(column)], np.uint64)
    return pa.array(found.view(np.int64))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _prints(batch["text"], shingle_words)],
                                             names=["doc_id", "fingerprint"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(run, "doc_id long, fingerprint long")


def _flips(radius: int) -> list[list[int]]:
    """By the XOR of a half's set bit positions: the bit masks that lead to its anchors."""
    masks: list[list[int]] = [[] for _ in range(32)]
    for size in range(radius + 1):
        for places in combinations(range(32), size):
            rest = 0
            for place in places:
                rest ^= place
            masks[rest].append(sum(1 << place for place in places))
    return masks


def at_anchors(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each ``fingerprint`` once for every anchor near one of its halves."""
    masks = _flips(1 + (max_bits // 2 + 1) // 2)
    rest = sum((F.bit_count(F.col("half").bitwiseAND(sum(1 << i for i in range(32) if i >> k & 1))) % 2) * (1 << k)
               for k in range(5))
    halves = F.array(F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32))
    table = F.expr("array(" + ", ".join(f"array({', '.join(f'{m}L' for m in row)})" for row in masks) + ")")
    return (prints.select("fingerprint", F.posexplode(halves).alias("side", "half"))
            .select("fingerprint", "side", "half", F.explode(F.element_at(table, (rest + 1).cast("int"))).alias("mask"))
            .select("fingerprint", (F.col("half").bitwiseXOR(F.col("mask")) + F.col("side") * (1 << 32)).alias("anchor")))


def _components(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of a piece, the index of the first one that links lead to."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
    label = np.arange(len(prints))
    while True:
        new = np.where(near, label[None, :], len(prints)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within the groups of equal ``keys`` (sorted); large groups give a spanning star."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    few = np.repeat(sizes <= 8, sizes)
    for step in range(1, 8):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & few[step:])
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        yield prints[at], prints[at + step]
    for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
        group = prints[start:start + size]
        label = _components(group, max_bits)
        yield group, group[label]


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all within ``max_bits`` bits.

    An anchor with more than ``PIECE`` fingerprints is cut into blocks, and each pair of blocks
    is a group of its own, so no task holds more than two blocks at a time.
    """
    shared_folder(prints.sparkSession)
    placed = at_anchors(prints, max_bits)
    counts = placed.groupBy("anchor").count().where("count > 1").checkpoint()
    blocks = F.ceil(F.col("count") / (PIECE // 2)).cast("int")
    shared = counts.select("anchor", F.when(blocks <= 2, 1).otherwise(blocks).alias("blocks"))
    block = F.expr("cast(pmod(xxhash64(fingerprint), blocks) as int)")
    pieces = (join_split(placed, shared, "anchor", counts=counts).withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.xxhash64("anchor", F.least("block", "other"), F.greatest("block", "other")).alias("piece"),
                      "fingerprint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch["piece"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy().view(np.uint64)])
            cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last group may go on
            yield from found(keys[:cut], prints[:cut])
            keys, prints = keys[cut:], prints[cut:]
        yield from found(keys, prints)

    def found(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(keys):
            for a, b in _compare(keys, prints, max_bits):
                other = a != b
                yield pa.RecordBatch.from_arrays([pa.array(a[other].view(np.int64)), pa.array(b[other].view(np.int64))],
                                                 names=["a", "b"])

    return (pieces.repartition("piece").sortWithinPartitions("piece")
            .mapInArrow(run, "a long, b long"))


def _groups(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprints of all rows, and for each distinct one the ``first`` row of its group.

    ``first`` has the smallest ``doc_id`` of the group and the smallest ``fingerprint`` that goes
    with it; it is null if no row of the group has a ``doc_id``.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7")
    shared_folder(docs.sparkSession)
    each = fingerprints(docs, shingle_words).checkpoint()
    prints = each.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).select(
        "fingerprint", F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "fingerprint")).alias("own"))
    roots = connected_components(links(prints.select("fingerprint"), max_bits)).withColumnRenamed("vertex", "fingerprint")
    linked = roots.join(prints, "fingerprint").checkpoint()
    named = join_split(linked, linked.groupBy("root").agg(F.min("own").alias("lowest")), "root")
    return each, prints.join(named.select("fingerprint", "lowest"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest", "own").alias("first"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The group of near-duplicates of every document, by its whole text.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest
    ``doc_id`` that links of at most ``max_bits`` (0 to 7) differing bits lead to, the
    document's own included.  Null, empty and blank texts have fingerprint 0 and link like
    any other.  A row without ``doc_id`` stays, and links others, but never names a group.
    Repeated rows stay repeated.  Other columns are not read.
    """
    each, groups = _groups(docs, shingle_words, max_bits)
    return join_split(each, groups, "fingerprint").select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest ``doc_id``.

    All columns stay.  If different texts share a ``doc_id``, each counts for its own group.
    Rows without ``doc_id`` can't be told apart and all stay.
    """
    each, groups = _groups(docs, shingle_words, max_bits)
    first = groups.where("first.fingerprint = fingerprint").select(
        F.col("first.doc_id").alias("_first"), F.col("fingerprint").alias("_first_print"))
    kept = docs.join(first, docs["doc_id"] == first["_first"], "left_semi")
    shared = each.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high")
    if shared.isEmpty():
        kept = kept.dropDuplicates(["doc_id"])
    else:  # an id alone doesn't tell which text is meant

        @F.arrow_udf("long")
        def print_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in columns:
                yield _prints(column, shingle_words)

        kept = kept.withColumn("_print", print_of(F.col("text").cast("string")))
        kept = (kept.join(first, (kept["doc_id"] == first["_first"]) & (kept["_print"] == first["_first_print"]), "left_semi")
                .dropDuplicates(["doc_id", "_print"]).drop("_print"))
    return kept.unionByName(docs.where(docs["doc_id"].isNull()))
