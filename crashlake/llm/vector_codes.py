"""Compressing vectors to short codes: product quantisation with resident members.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in the
codebook of its position.  The codebooks come from Lloyd's rounds over all parts.  Between the
rounds every part lives where its entry is kept: rows are dealt by position, entry and salt, the
new entry is summed from its residents, and only parts whose nearest entry has changed move on in
the next shuffle.  Salts split an entry's residents into groups of bounded size, however many
parts (copies of one vector, say) share it.

Components are whole numbers, so the result does not depend on the order of rows or tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.session import shared_folder

#: Components become whole multiples of 1 / SCALE, held within +-LIMIT of them.
SCALE, LIMIT = 1024, 1 << 26
#: Most parts that one owner of an entry keeps.
RESIDENTS = 5_000
#: Parts that are compared with a codebook at a time.
BLOCK = 4_096


class Codebooks(NamedTuple):
    """For each position the entries, one row each, as whole numbers."""

    entries: list[np.ndarray]

    def nearest(self, position: int, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, ties to the lower index, and its squared distance."""
        entries, found = self.entries[position], np.empty(len(parts), np.int64)
        # Floating-point products of whole numbers are exact, and fast, up to 2 ** 53.
        largest = max(np.abs(x).max(initial=1) for x in (parts, entries))
        kind = np.float64 if 4 * parts.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
        book = entries.astype(kind)
        norms = (book * book).sum(axis=1)
        for at in range(0, len(parts), BLOCK):
            found[at:at + BLOCK] = (norms - 2 * (parts[at:at + BLOCK].astype(kind) @ book.T)).argmin(axis=1)
        return found, ((parts - entries[found]) ** 2).sum(axis=1)

    def text(self) -> str:
        """All components by position, entry and place, joined by commas."""
        return ",".join(str(x) for entries in self.entries for x in entries.ravel().tolist())


def usable(column: str) -> Column:
    """Whether a vector is there and all its components are finite."""
    vector = F.col(column)
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole(column: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of whole numbers, rounded down."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(np.clip(flat * SCALE, -LIMIT, LIMIT)).astype(np.int64).reshape(len(column), -1)


def cut(matrix: np.ndarray, parts: int) -> list[np.ndarray]:
    """Consecutive parts; if the length can't be divided, the first ones are one longer."""
    return np.array_split(matrix, parts, axis=1)


def _vectors(rows: DataFrame) -> tuple[DataFrame, int]:
    """Usable vectors of the most common length, and how many there are."""
    good = rows.where(usable("embedding") & (F.size("embedding") > 0))
    common = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (good.where(F.size("embedding") == common["size"]), common["count"]) if common else (good, 0)


def _all_parts(vectors: DataFrame, parts: int, salts: int, books: Codebooks) -> DataFrame:
    """Every part with its position, salt and nearest entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salt = pa.array(batch["salt"].to_numpy().astype(np.int64) % salts)
            for position, part in enumerate(cut(whole(batch["embedding"]), parts)):
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * part.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), position, np.int32)), pa.array(books.nearest(position, part)[0].astype(np.int32)),
                     salt, pa.ListArray.from_arrays(ends, pa.array(part.ravel()))],
                    names=["position", "entry", "salt", "part"])

    salted = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)).alias("salt"), "embedding")
    return salted.mapInArrow(run, "position int, entry int, salt long, part array<long>")


def _now_nearest(books: Codebooks):
    """A function of position and part that gives the nearest entry."""

    @F.arrow_udf("int")
    def nearest(positions: pa.Array, parts: pa.Array) -> pa.Array:
        place, found = positions.to_numpy(), np.zeros(len(parts), np.int32)
        for position in np.unique(place):
            rows = np.flatnonzero(place == position)
            some = parts.take(pa.array(rows))
            found[rows] = books.nearest(position, some.flatten().to_numpy().reshape(len(rows), -1))[0]
        return pa.array(found)

    return nearest


def _means(members: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry as the mean of its residents, rounded down; an entry without any stays."""
    sums = [F.sum(F.get("part", F.lit(i))).alias(f"s{i}") for i in range(books.entries[0].shape[1])]
    new = [entries.copy() for entries in books.entries]
    for row in members.groupBy("position", "entry").agg(F.count("*").alias("n"), *sums).toLocalIterator():
        total = [x for x in row[3:] if x is not None]
        new[row["position"]][row["entry"]] = [x // row["n"] for x in total]
    return Codebooks(new)


def train(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks for the column ``embedding`` of ``rows``, which also has ``vec_id``.

    They start as the parts of the vectors with the smallest ids.  With fewer vectors than
    ``entries`` the codebooks are shorter, and without any there are none (``None``).  Rows without
    a usable vector and vectors of another length than most take no part; repeated rows count as
    often as they occur.  The codebooks are the only data that passes through the driver.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries, numbered by two hex digits")
    shared_folder(rows.sparkSession)
    vectors, count = _vectors(rows.select("vec_id", "embedding"))
    if not count:
        return None
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    books = Codebooks([part.copy() for part in cut(whole(first["embedding"].combine_chunks()), parts)])
    owners = "position", "entry", "salt"
    members = _all_parts(vectors, parts, -(-count // RESIDENTS), books).repartition(*owners).checkpoint()
    for number in range(rounds):
        if number:
            near = members.withColumn("_near", _now_nearest(books)("position", "part"))
            moved = near.where("_near <> entry").select("position", F.col("_near").alias("entry"), "salt", "part")
            members = near.where("_near = entry").drop("_near").union(moved.repartition(*owners)).checkpoint()
        books = _means(members, books)
    return books


def encode(rows: DataFrame, books: Codebooks | None) -> DataFrame:
    """``vec_id``, ``code`` (two hex digits for each part), ``error`` (squared distance) and the other
    columns of ``rows`` but ``embedding``, for every vector that the codebooks fit.

    Vectors of another length, or not usable, give no row.  Each vector is encoded where it is read.
    """
    others = [c for c in rows.columns if c not in ("code", "error", "embedding")]
    if not books:
        return rows.where("false").select(*others, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))

    @F.arrow_udf("code string, error long")
    def coded(column: pa.Array) -> pa.Array:
        found = [books.nearest(i, part) for i, part in enumerate(cut(whole(column), len(books.entries)))]
        codes = np.column_stack([near for near, _ in found]).astype(np.uint8)
        return pa.StructArray.from_arrays(
            [pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(sum(error for _, error in found))],
            names=["code", "error"])

    size = sum(entries.shape[1] for entries in books.entries)
    fit = rows.where(usable("embedding") & (F.size("embedding") == size))
    return fit.withColumn("_coded", coded("embedding")).select(*others, "_coded.code", "_coded.error")


def error_by_label(codes: DataFrame) -> DataFrame:
    """Adds ``label_error``, the sum of ``error`` over all rows with the same ``label``, nulls together."""
    shared_folder(codes.sparkSession)
    codes = codes.checkpoint()  # read twice
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
