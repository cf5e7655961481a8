"""Approximate nearest neighbours with a forest of sorted hash strings.

Every tree gives a vector a string of 32 bits, the sides of 32 random hyperplanes, and keeps
the strings sorted, so that all vectors that share a prefix with a query lie together.  A
query starts from its longest match and climbs one bit at a time, tree after tree, until their
ranges hold enough candidates, which are then compared exactly.  The larger the table, the smaller
the share of it that is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.session import shared_folder

BITS = 32
#: Bits of a prefix that are counted to find how far a query climbs.
COUNTED = 12
TREES = 16
#: Candidates to look at, summed over the trees: REACH * n ** GROWTH of n vectors; at least so many, and k in each tree.
REACH, GROWTH, AT_LEAST = 4.6, 0.85, 6_000
#: Vectors of a tree that one group holds.
GROUP = 16_384


def usable(column: str) -> Column:
    """Whether a vector is there, finite in every component, and not zero."""
    vector = F.col(column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


class Forest:
    """The hyperplanes, and how many vectors have each prefix of ``COUNTED`` bits in each tree.

    A last component lifts all vectors to the length of the longest, and is 0 for queries: the
    largest inner product then has the smallest angle.
    """

    def __init__(self, size: int, longest: float, trees: int, seed: int):
        rng, self.longest = np.random.default_rng(seed), longest
        turns = [np.linalg.qr(rng.standard_normal((max(size + 1, BITS), max(size + 1, BITS))))[0] for _ in range(trees)]
        self.planes = np.concatenate([turn[:size + 1, :BITS] for turn in turns], axis=1)
        self.trees, self.counts, self.total, self.k = trees, None, 0, 1

    def strings(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """One string of ``BITS`` bits as a number for each vector and tree."""
        lift = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.longest ** 2 - (vectors ** 2).sum(axis=1)))
        sides = np.column_stack([vectors, lift]) @ self.planes > 0
        return sides.reshape(len(vectors), self.trees, BITS) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def levels(self, strings: np.ndarray) -> np.ndarray:
        """For each query and tree the length of the prefix that it climbs to: two lengths next to each
        other for all trees, so that the candidates are just enough."""
        counts, found, wanted = self.counts, [], max(REACH * self.total ** GROWTH, AT_LEAST, self.trees * self.k)
        for bits in range(COUNTED, -1, -1):
            found.append(counts[np.arange(self.trees), strings >> (BITS - bits)])
            counts = counts.reshape(self.trees, -1, 2).sum(axis=2) if bits else counts
        found, query = np.array(found[::-1]), np.arange(len(strings))
        level = np.maximum(0, (found.sum(axis=2) >= wanted).sum(axis=0) - 1)
        before = found[np.minimum(level + 1, COUNTED), query]
        more = found[level, query] - before
        reached = before.sum(axis=1, keepdims=True) + np.cumsum(more, axis=1) - more
        return np.minimum(COUNTED, level[:, None] + (reached >= wanted))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row the places of its ``k`` highest scores, ties to the smaller id."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k]
    for row, line in enumerate(scores):
        places = np.flatnonzero(line >= least[row])
        yield row, places[np.lexsort((ids[places], -line[places]))][:k]


def _prefix_counts(vectors: DataFrame, forest: Forest) -> np.ndarray:
    """Vectors by tree and prefix: counted in each task, then added up to one row for each prefix."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(forest.trees << COUNTED, np.int64)
        for batch in batches:
            if batch.num_rows:
                prefixes = forest.strings(_matrix(batch["vector"]), False) >> (BITS - COUNTED)
                counts += np.bincount((prefixes + (np.arange(forest.trees) << COUNTED)).ravel(), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["prefix", "n"])

    counts = np.zeros(forest.trees << COUNTED, np.int64)
    rows = vectors.select("vector").mapInArrow(count, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n")).toArrow()
    counts[rows["prefix"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape(forest.trees, -1)


def _placed(vectors: DataFrame, forest: Forest) -> DataFrame:
    """Vectors and queries by the group of the forest that they belong to.

    A group is a subtree of about ``GROUP`` vectors; a fuller one is split into blocks, and a query
    goes to every block of every subtree that its prefix covers.
    """
    root = min(COUNTED, max(0, int(np.ceil(np.log2(max(1, forest.total) / GROUP)))))
    blocks = -(-forest.counts.reshape(forest.trees, 1 << root, -1).sum(axis=2) // (2 * GROUP))
    first = np.concatenate([[0], np.cumsum(blocks.ravel())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                vectors = _matrix(part["vector"])
                strings = forest.strings(vectors, False)
                subtree = (strings >> (BITS - root)) + (np.arange(forest.trees) << root)
                ids = part["id"].to_numpy()
                group = first[subtree] + ids[:, None] % np.maximum(1, blocks.ravel()[subtree])
                row = np.repeat(np.arange(len(ids)), forest.trees)
                yield rows(part, row, group.ravel(), strings.ravel(), -1)
                asked = np.flatnonzero(part["asked"].to_numpy(zero_copy_only=False))
                if len(asked):
                    strings = forest.strings(vectors[asked], True)
                    levels = forest.levels(strings).ravel()
                    for level in np.unique(levels):
                        at = np.flatnonzero(levels == level)  # by query, then tree
                        wide, own = max(0, root - int(level)), strings.ravel()[at]
                        low = (own >> (BITS - root) >> wide << wide) + (at % forest.trees << root)
                        groups = [(first[x], first[x + (1 << wide)]) for x in low]
                        sizes = np.array([b - a for a, b in groups])
                        group = np.concatenate([np.arange(a, b) for a, b in groups])
                        yield rows(part, np.repeat(asked[at // forest.trees], sizes), group, np.repeat(own, sizes), int(level))

    def rows(part: pa.RecordBatch, row: np.ndarray, group: np.ndarray, strings: np.ndarray, level: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(group.astype(np.int64)), pa.array(np.full(len(row), level, np.int32)), pa.array(strings),
             part["id"].take(pa.array(row)), part["vector"].take(pa.array(row))],
            names=["group", "level", "string", "id", "vector"])

    kind = dict(vectors.dtypes)["vector"]
    return vectors.mapInArrow(place, f"group long, level int, string long, id long, vector {kind}")


def _search(placed: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of each query in each group; only a group's vectors are held."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts, tree = None, [], None
        for batch in batches:
            key, level = batch["group"].to_numpy(), batch["level"].to_numpy()
            cuts = np.flatnonzero((key[1:] != key[:-1]) | (level[1:] != level[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(key)]):
                if start == end:
                    continue
                if key[start] != group:
                    group, parts, tree = key[start], [], None
                run = batch.slice(start, end - start)
                columns = run["string"].to_numpy(), run["id"].to_numpy(), _matrix(run["vector"]).astype(np.float64)
                if level[start] < 0:
                    parts.append(columns)
                    continue
                if tree is None and parts:
                    tree, parts = [np.concatenate(x) for x in zip(*parts)], []
                if tree is not None:
                    yield from match(tree, columns, BITS - int(level[start]))

    def match(tree: list[np.ndarray], queries: tuple[np.ndarray, ...], shift: int) -> Iterator[pa.RecordBatch]:
        strings, ids, vectors = tree
        prefixes, starts = np.unique(queries[0] >> shift, return_index=True)  # the strings are sorted
        for prefix, start, end in zip(prefixes, starts, [*starts[1:], len(queries[0])]):
            low, high = np.searchsorted(strings, [prefix << shift, (prefix + 1) << shift])
            for at in range(start, end if high > low else start, 256):
                asked = slice(at, min(at + 256, end))
                scores = queries[2][asked] @ vectors[low:high].T
                found = list(_best(scores, ids[low:high], k))
                rows = np.repeat([row for row, _ in found], [len(x) for _, x in found])
                places = np.concatenate([x for _, x in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries[1][asked][rows]), pa.array(ids[low:high][places]), pa.array(scores[rows, places])],
                    names=["query", "id", "score"])

    return (placed.repartition("group").sortWithinPartitions("group", "level", "string")
            .mapInArrow(search, "query long, id long, score double"))


def nearest(vectors: DataFrame, asked: Column, k: int = 20, trees: int = TREES, seed: int = 5) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``asked`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, ties to the smaller id; a row is no neighbour of itself.  Equal vectors are
    searched once and listed by id.  Rows without id or ``usable`` vector take no part, nor do
    vectors of another length than most; rows that repeat id and vector count once.
    """
    shared_folder(vectors.sparkSession)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked"))
    length = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = length["size"] if length else 1
    rows = rows.where(F.size("vector") == size).groupBy("vector", "vec_id").agg(F.max("asked").alias("asked"))
    same = Window.partitionBy("vector").orderBy("vec_id")
    # Only the first k + 1 equal vectors can be among anyone's k nearest.
    firsts = rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    named = firsts.withColumn("id", F.first("vec_id").over(same)).select("id", "vec_id", "place", "vector").checkpoint()
    queries = (rows.where("asked").select("vector", F.col("vec_id").alias("query_id"))
               .join(named.where("place = 1").select("id", "vector"), "vector").select("id", "query_id").checkpoint())
    distinct = (named.where("place = 1").select("id", "vector")
                .join(queries.select("id").distinct().withColumn("asked", F.lit(True)), "id", "left")
                .select("id", "vector", F.coalesce("asked", F.lit(False)).alias("asked")))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, longest = distinct.agg(F.count("*"), F.sqrt(F.max(norm))).first()
    forest = Forest(size, longest or 0.0, trees, seed)
    forest.total, forest.k, forest.counts = count, k + 1, _prefix_counts(distinct, forest)
    found = _search(_placed(distinct, forest), k + 1).groupBy("query", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = (found.join(named.select("id", "vec_id"), "id").withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= k + 1).select("query", "vec_id", "score"))
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.withColumnRenamed("id", "query").join(best, "query").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
