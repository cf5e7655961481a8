"""Token sequences in training order, in files of fixed-size records.

Texts are joined, each followed by an end token, and cut into sequences of equal length.  A keyed
Feistel permutation gives each one a slot of its own among all, so the order is random but
follows from the key alone.  Shard s
holds the slots from s * per_shard on, in order; a reader that stopped at a slot goes on from
byte ``slot % per_shard * stride`` of shard ``slot // per_shard``.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.bpe import share_vocabulary

# The split pattern that goes with the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 4


def record_type(length: int) -> np.dtype:
    """A record of a shard, for ``numpy.memmap``.

    It starts ``token`` tokens into document ``doc_id`` (-1 for a document without id).  Spark's
    text writer adds the last byte.
    """
    return np.dtype([("doc_id", "<i8"), ("token", "<i8"), ("tokens", "<u2", length), ("end", "u1")])


def permuted(index: np.ndarray, total: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 .. total - 1 sends each index.

    A Feistel network permutes the next power of 4; values beyond ``total`` walk on until they fall below.
    """
    half = np.uint64(max(1, -(-max(total - 1, 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)

    def step(value: np.ndarray) -> np.ndarray:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key * 2654435761 + turn * 40503) % 2**64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return left << half | right

    value = step(index.astype(np.uint64))
    while (beyond := value >= total).any():
        value[beyond] = step(value[beyond])
    return value.astype(np.int64)


@lru_cache(maxsize=2)
def _encoding(name: str) -> tiktoken.Encoding:
    with open(SparkFiles.get(name), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _token_counts(texts: DataFrame, name: str) -> dict[int, int]:
    """Tokens, end tokens included, by number of the task that reads them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, total = _encoding(name).encode_ordinary, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                total += sum(len(encode(text or "")) + 1 for text in batch["text"].slice(start, 512).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([total])], names=["part", "n"])

    return {part: n for part, n in texts.mapInArrow(count, "part long, n long").collect()}


def _packed(batches: Iterator[pa.RecordBatch], name: str, length: int) -> Iterator[np.ndarray]:
    """The records of a task, some at a time; the last one is filled up with end tokens."""
    encoding, kind = _encoding(name), record_type(length)
    end = encoding.n_vocab
    tokens, starts, ids = np.empty(0, "<u2"), np.empty(0, np.int64), np.empty(0, np.int64)

    def cut(n: int) -> np.ndarray:
        records, at = np.zeros(n, kind), np.arange(n) * length
        first = np.searchsorted(starts, at, "right") - 1
        records["doc_id"], records["token"] = ids[first], at - starts[first]
        records["tokens"] = tokens[:n * length].reshape(n, length)
        return records

    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            few = batch.slice(start, 512)
            texts = [np.array([*encoding.encode_ordinary(text or ""), end], "<u2") for text in few["text"].to_pylist()]
            begins = len(tokens) + np.cumsum([0, *map(len, texts)])[:-1]
            tokens, starts = np.concatenate([tokens, *texts]), np.concatenate([starts, begins])
            ids = np.concatenate([ids, few["doc_id"].fill_null(-1).to_numpy()])
            if n := len(tokens) // length:
                yield cut(n)
                rest = np.searchsorted(starts, n * length, "right") - 1  # the text that the next record starts in
                tokens, starts, ids = tokens[n * length:], starts[rest:] - n * length, ids[rest:]
    if len(tokens):
        tokens = np.append(tokens, np.full(length - len(tokens), end, "<u2"))
        yield cut(1)


def write_shards(docs: DataFrame, ranks: str, folder: str, length: int = 512, per_shard: int = 16_384,
                 key: int = 1) -> DataFrame:
    """Writes the texts of ``docs`` as shards below ``folder`` and returns where each sequence is.

    ``ranks`` is a byte-level ``.tiktoken`` file; its first free id ends every text, also an empty or
    null one.  Shard s is the one file in ``folder/shard=s``, of ``record_type(length)`` records.  Read
    back from the shards come ``slot``, ``shard``, ``place`` in it, the ``doc_id`` and ``token`` that the
    sequence starts at, and its ``checksum`` (CRC-32 of the tokens).  Without documents there are none.

    ``docs`` must be a stored table: it is read twice, first to count the sequences of each task.
    """
    spark, name = docs.sparkSession, share_vocabulary(docs, ranks)
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = _token_counts(narrow, name)  # one row for each task
    sizes = {part: -(-counts[part] // length) for part in sorted(counts)}
    first = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist()))
    total = sum(sizes.values())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row = TaskContext.get().partitionId(), 0
        for records in _packed(batches, name, length):
            slots = permuted(first[part] + row + np.arange(len(records)), total, key)
            row += len(records)
            size = records.dtype.itemsize
            lines = pa.array([line[:-1] for line in records.view(f"V{size}").tolist()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(slots // per_shard), pa.array(slots), lines], names=["shard", "slot", "line"])
        if row != sizes.get(part, 0):
            raise ValueError("the documents changed between two reads; store them first")

    (narrow.mapInArrow(place, "shard long, slot long, line binary")
     .repartition("shard").sortWithinPartitions("shard", "slot")
     .select("shard", F.col("line").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", "\n").text(folder))
    return read_places(spark, folder, length, per_shard)


def read_places(spark: SparkSession, folder: str, length: int = 512, per_shard: int = 16_384) -> DataFrame:
    """What the shards below ``folder`` hold: one row for each sequence."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                records = np.frombuffer(content.as_buffer(), record_type(length))
                place = np.arange(len(records))
                sums = [zlib.crc32(tokens.tobytes()) for tokens in records["tokens"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard * per_shard + place), pa.array(np.full(len(place), shard)), pa.array(place),
                     pa.array(records["doc_id"].copy()), pa.array(records["token"].copy()), pa.array(sums, pa.int64())],
                    names=["slot", "shard", "place", "doc_id", "token", "checksum"])

    places = "slot long, shard long, place long, doc_id long, token long, checksum long"
    files = spark.read.format("binaryFile").load(folder)
    if "shard" not in files.columns:  # nothing was written
        return spark.createDataFrame([], places)
    return files.select("content", F.col("shard").cast("long").alias("shard")).mapInArrow(
        read, places)
