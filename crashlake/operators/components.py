"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators.joins import join_split
from crashlake.session import shared_folder

#: Links that a task joins into stars at a time.
CHUNK = 1 << 20


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked vertex with the smallest vertex it can reach.

    ``links`` has two long columns, ``a`` and ``b``; order, repeats, self-links and nulls don't
    matter.  Returns ``vertex`` and ``root``, without vertices that have no link to another.
    Each task first turns the links it holds into stars.  Every round then rehangs links on the
    smallest neighbour until each component is one star; the number of rounds grows with the
    logarithm of the component size.  The links stay distributed, those of a vertex with many
    are split over tasks, and each round is cut with a checkpoint in the shared folder.
    """
    shared_folder(links.sparkSession)
    stars = (links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .where("high > low").distinct()
             .mapInArrow(_local_stars(CHUNK), "high long, low long").distinct().checkpoint())
    while not _settled(stars):
        stars = _small_star(_large_star(stars)).checkpoint()
    return (stars.select(F.col("high").alias("vertex"), F.col("low").alias("root"))
            .union(stars.select("low", "low").distinct()))


def _local_stars(chunk: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that replaces a task's links, ``chunk`` at a time, by links to the smallest vertex they lead to.

    It refers to nothing else in this module, so workers run it without importing the package.
    """

    def stars_of(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        high, low = (np.concatenate([b[name].to_numpy() for b in held]) for name in ("high", "low"))
        vertices, places = np.unique(np.concatenate([high, low]), return_inverse=True)
        a, b = places[:len(high)], places[len(high):]
        root = np.arange(len(vertices))
        while (root[a] != root[b]).any():
            lowest = np.minimum(root[a], root[b])
            for end in (root[a], root[b]):
                np.minimum.at(root, end, lowest)
            while (root[root] != root).any():
                root = root[root]
        other = root != np.arange(len(vertices))
        return pa.RecordBatch.from_arrays([pa.array(vertices[other]), pa.array(vertices[root[other]])], names=["high", "low"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= chunk:
                yield stars_of(held)
                held = []
        if held:
            yield stars_of(held)

    return run


def _settled(stars: DataFrame) -> bool:
    """Whether every vertex hangs on one other at most, and nothing hangs on one that hangs."""
    ends = stars.select(F.col("high").alias("v"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        stars.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("v").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").isEmpty()


def _large_star(stars: DataFrame) -> DataFrame:
    """Hangs every larger neighbour of a vertex on the smallest of the vertex and its neighbours."""
    near = stars.select(F.col("high").alias("v"), F.col("low").alias("w")).union(
        stars.select("low", "high"))
    lowest = near.groupBy("v").agg(F.least("v", F.min("w")).alias("low"))
    return join_split(near.where("w > v"), lowest, "v").select(F.col("w").alias("high"), "low").distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Hangs a vertex and its smaller neighbours on the smallest of them."""
    stars = stars.checkpoint()
    lowest = stars.groupBy("high").agg(F.min("low").alias("root"))
    joined = join_split(stars, lowest, "high")
    return (joined.select("high", F.col("root").alias("low"))
            .union(joined.where("low > root").select("low", "root")).distinct())
