"""The prefix tree of conversations, with totals for every subtree.

Conversations that begin with the same turns share a path from the root.  A turn is known by a
128-bit hash of its role and text, and a node by the XOR of the hashes of its places and turns, so
no text is moved and every prefix gets its node by running sums.  A very long conversation is
summed in blocks, so it fills no single task.

Subtree totals come from a centroid decomposition.  In a component (at first the whole tree) the
centroid is the lowest node with more than half of the component's weight below it.  Its total is
added to all nodes on the path up to the top, and the component falls apart into what hangs below
the centroid and what lies beside it, each at most half as heavy.  Components that are light enough
are summed within one task.  The number of rounds so grows with the logarithm of the table, even
for a single path of a billion turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.session import shared_folder

#: Places of a conversation that are summed together, and conversation ids that are listed together.
BLOCK, IDS = 10_000, 100_000
#: Weight (turns, with repeats) of a component that one task sums.
LIGHT = 100_000


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` from 1, ``turn`` (a hash of role and text) and ``bytes`` of every turn.

    Turns are ordered by ``turn``, null first, ties by role, the start of the text, and hash.  Null
    roles and texts count as empty, and repeated turns stay.  Rows without ``conv_id`` are left out.
    """
    shared_folder(conversations.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    order = ["conv_id", "at", "role", "start", "turn"]
    short = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("at"), role.alias("role"),
        F.left(text, F.lit(32)).alias("start"), F.struct(F.xxhash64(role, text), F.xxhash64(text, role, F.lit(1))).alias("turn"),
        F.octet_length(text).cast("long").alias("bytes"))
    # Ranges of rows, each in one partition: a conversation counts on where the range before ended.
    ranges = short.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("conv_id", "range").count().select(
        "conv_id", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("conv_id", "range").orderBy(*order[1:])
    return ranges.join(starts, ["conv_id", "range"]).select(
        "conv_id", (F.col("before") + F.row_number().over(within)).alias("place"), "turn", "bytes")


def _xor(a: Column, b: Column) -> Column:
    return F.struct(a["x"].bitwiseXOR(b["x"]).alias("x"), a["y"].bitwiseXOR(b["y"]).alias("y"))


def _xor_of(column: str) -> Column:
    return F.struct(F.bit_xor(f"{column}.x").alias("x"), F.bit_xor(f"{column}.y").alias("y"))


def _root() -> Column:
    return F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))


def _paths(turns: DataFrame) -> DataFrame:
    """The ``node`` and ``parent`` of every turn, and how many turns of the conversation ``remain``."""
    own = F.struct(F.xxhash64("place", "turn").alias("x"), F.xxhash64("turn", "place").alias("y"))
    rows = turns.withColumns({"own": own, "block": F.floor(F.col("place") / BLOCK)})
    blocks = rows.groupBy("conv_id", "block").agg(_xor_of("own").alias("all"), F.count("*").alias("n"))
    each = Window.partitionBy("conv_id").orderBy("block")
    before = each.rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "conv_id", "block", F.coalesce(F.bit_xor("all.x").over(before), F.lit(0)).alias("x"),
        F.coalesce(F.bit_xor("all.y").over(before), F.lit(0)).alias("y"),
        F.sum("n").over(Window.partitionBy("conv_id")).alias("length"))
    upto = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    within = F.struct(F.bit_xor("own.x").over(upto).alias("x"), F.bit_xor("own.y").over(upto).alias("y"))
    placed = rows.join(starts, ["conv_id", "block"]).withColumn("node", _xor(within, F.struct("x", "y")))
    return placed.select("conv_id", F.col("place").alias("depth"), "node", _xor(F.col("node"), F.col("own")).alias("parent"),
                         "bytes", (F.col("length") - F.col("place") + 1).alias("remain"))


def _id_digests(ends: DataFrame) -> DataFrame:
    """For each ``node`` the SHA-256 of its ``conv_id``s in ascending order, joined by commas."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_set("conv_id")), lambda x: x.cast("string")), ",")
    lists = ends.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("block")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch[c].to_pylist() for c in ("x", "y", "ids"))):
                if (x, y) == last:
                    digest.update(b",")
                else:
                    if last:
                        done.append((*last, digest.hexdigest()))
                    last, digest = (x, y), hashlib.sha256()
                digest.update(ids.encode())
            yield rows(done)
        yield rows([(*last, digest.hexdigest())] if last else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"x": x, "y": y, "ends": ends} for x, y, ends in done],
                                          pa.schema([("x", pa.int64()), ("y", pa.int64()), ("ends", pa.string())]))

    sorted_lists = lists.repartition("node").sortWithinPartitions("node", "block").select("node.x", "node.y", "ids")
    return sorted_lists.mapInArrow(run, "x long, y long, ends string").select(F.struct("x", "y").alias("node"), "ends")


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: list[str], light: int = LIGHT) -> DataFrame:
    """``node`` and, for each of ``values``, its sum over the node and all nodes below it.

    ``nodes`` has ``node``, ``parent``, ``depth``, ``conv_id`` (of one conversation through it),
    ``weight`` (at least 1 for each node of its subtree), ``top`` (the root of its tree) and the long
    columns ``values``.  ``paths`` has ``conv_id``, ``node`` and ``parent`` for each turn.  A component
    heavier than ``light`` is split at its centroid.
    """
    added, ready = [], []
    parts = nodes.select("node", "parent", "depth", "conv_id", "weight", *values, "top")
    while True:
        heavy = parts.groupBy("top").agg(F.max("weight").alias("all")).where(F.col("all") > light).checkpoint()
        ready.append(parts.join(heavy, "top", "left_anti"))
        if heavy.isEmpty():
            break
        split = parts.join(heavy, "top")
        # More than half of the weight lies below exactly the nodes from the centroid to the top.
        chain = split.where(2 * F.col("weight") > F.col("all")).select("top", "depth", "node", "weight")
        lowest = F.max(F.struct("depth", "node", "weight")).alias("centroid")
        centroids = chain.groupBy("top").agg(lowest).checkpoint()
        below = paths.join(centroids, paths["parent"] == centroids["centroid.node"]).select(
            "top", "conv_id", paths["node"].alias("branch"))
        marked = (split.join(below, ["top", "conv_id"], "left").join(centroids, "top")
                  .withColumn("branch", F.when(F.col("depth") > F.col("centroid.depth"), F.col("branch"))).checkpoint())
        at = F.col("node") == F.col("centroid.node")
        totals = marked.where(at | F.col("branch").isNotNull()).groupBy("top").agg(*[F.sum(v).alias(v) for v in values])
        added.append(chain.join(totals, "top").select("node", *values).checkpoint())
        above = (F.col("depth") < F.col("centroid.depth")) & (2 * F.col("weight") > F.col("all"))
        left = F.when(above, F.col("weight") - F.col("centroid.weight")).otherwise(F.col("weight"))
        parts = marked.where(~at).select("node", "parent", "depth", "conv_id", left.alias("weight"), *values,
                                         F.coalesce("branch", "top").alias("top"))
    sums = reduce(DataFrame.union, [*[_light_sums(part, values) for part in ready], *added])
    return sums.groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


def _light_sums(parts: DataFrame, values: list[str]) -> DataFrame:
    """Sums within components that fit a task, from the lowest nodes up."""
    names = ["x", "y", *values]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, waiting = None, {}
        for batch in batches:
            found = []
            columns = [batch[c].to_pylist() for c in ("tx", "ty", "x", "y", "px", "py", *values)]
            for tx, ty, x, y, px, py, *own in zip(*columns):
                if (tx, ty) != top:
                    top, waiting = (tx, ty), {}
                total = [a + b for a, b in zip(own, waiting.pop((x, y), own_zero))]
                found.append((x, y, *total))
                waiting[px, py] = [a + b for a, b in zip(total, waiting.get((px, py), own_zero))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * len(names))],
                                             names=names)

    own_zero = [0] * len(values)
    lowest_first = parts.repartition("top").sortWithinPartitions("top", F.desc("depth")).select(
        F.col("top.x").alias("tx"), F.col("top.y").alias("ty"), "node.x", "node.y",
        F.col("parent.x").alias("px"), F.col("parent.y").alias("py"), *values)
    return lowest_first.mapInArrow(run, ", ".join(f"{c} long" for c in names)).select(F.struct("x", "y").alias("node"), *values)


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None, light: int = LIGHT) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has the columns of ``numbered_turns``; ``ids`` may name conversations without turns by
    ``conv_id``.  Returns ``conv_id`` (the smallest that begins so), ``depth`` (turns), the parent's
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, and for the whole subtree
    ``n_leaves`` (nodes without children) and ``saved_tokens`` (bytes of turns that need not be stored
    or computed again), and ``ends_sha256``, a digest of the ids of conversations that end here.
    Without any conversation there is no row.
    """
    shared_folder(turns.sparkSession)
    paths = _paths(turns).checkpoint()
    lengths = paths.where("depth = 1").select("conv_id", F.col("remain").alias("length"))
    if ids is not None:
        lengths = lengths.union(ids.select("conv_id", F.lit(0).cast("long"))).groupBy("conv_id").agg(F.max("length").alias("length"))
    starts = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), _root().alias("node"), _root().alias("parent"),
                            F.lit(0).cast("long").alias("bytes"), (F.col("length") + 1).alias("remain"))
    members = paths.union(starts)
    nodes = (members.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        F.sum("remain").alias("weight"), F.max("remain").alias("longest"))
        .withColumns({"top": _root(), "n_leaves": (F.col("longest") == 1).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")})
        .checkpoint())
    below = nodes.where("depth > 0")
    sums = subtree_sums(nodes, paths, ["n_leaves", "saved_tokens"], light)
    children = below.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _id_digests(members.where("remain = 1").select("node", "conv_id"))
    with_parent = below.join(above, "parent").unionByName(nodes.where("depth = 0"), allowMissingColumns=True)
    return (with_parent.drop("n_leaves", "saved_tokens", "top").join(sums, "node").join(children, "node", "left").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
