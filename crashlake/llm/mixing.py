"""Mixing sources to target weights, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlake.llm.text import WORD
from crashlake.sources.tables import stage

#: Weights of the sources in order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Size of the mix, and the largest repetition of a source, as multiples of what there is.
TOTAL, MOST = 1.5, 2.0


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
                   most: float = MOST) -> DataFrame:
    """Words to take of each source, from one row for each ``source`` with its ``source_size``.

    Sources take their ``weights`` in code point order, null last, and share ``total`` times all
    words by weight.  A target stops at ``most`` times its source; the others share the rest.
    Ordered by room for each unit of weight, the sources that are full come first, so running
    sums give every source its share at once.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    room = F.col("source_size") * F.lit(float(most))
    by_room = Window.orderBy("level", "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shared = (sizes.withColumn("weight", weight).withColumn("room", room)
              .withColumn("level", F.col("room") / F.col("weight"))
              .withColumn("rest", F.sum("source_size").over(everything) * F.lit(float(total))
                          - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
              .withColumn("share", F.col("rest") / F.sum("weight").over(onwards)))
    # The share for each unit of weight rises while full sources are set aside and falls after that.
    highest = F.max("share").over(everything)
    return shared.withColumn("highest", highest).select(
        "source", "source_size", F.least("room", F.col("highest") * F.col("weight")).alias("target"))


def with_copies(docs: DataFrame, seed: int = 17, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
                most: float = MOST) -> DataFrame:
    """``docs`` with a struct ``mix``: ``size``, ``source_size``, ``target`` and ``copies``.

    A document of a source with rate r = target / size is taken floor(r) times, and once more if
    its hash, seeded with ``seed``, falls below the fraction of r.  Sizes are words of the whole
    text; a null text has none.  Repeated rows get the same number of copies.  A column of
    ``docs`` named ``mix`` is replaced.
    """
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.select("source", size.alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, total, most).select(
        F.col("source").alias("_source"), F.struct("source_size", "target").alias("_of_source"))
    # Stored first, so that Spark knows how small the table of sources is and can broadcast it.
    targets = stage(targets, "source-targets")
    joined = docs.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    rate = F.when(F.col("_of_source.source_size") > 0, F.col("_of_source.target") / F.col("_of_source.source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text")), 11) / float(1 << 53)
    copies = F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)
    mix = F.struct(size.alias("size"), F.col("_of_source.source_size").alias("source_size"),
                   F.col("_of_source.target").alias("target"), copies.cast("int").alias("copies"))
    return joined.withColumn("mix", mix).drop("_source", "_of_source")


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as it is taken."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies")))
    return with_copies(docs, **settings).withColumn("_copy", copies).select(*[f"`{c}`" for c in docs.columns])


def mixing_report(docs: DataFrame, **settings) -> DataFrame:
    """What the mix takes: one row for each row of ``docs`` with its size and words ``taken``."""
    return with_copies(docs, **settings).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
