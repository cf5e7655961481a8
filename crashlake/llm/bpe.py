"""Byte-level BPE encoding and decoding with the vocabulary of a ``tokenizers`` JSON file.

A text is cut at the special tokens, then into words by the usual byte-level pattern, and
each word is merged on its own.  Short words hold the ids of their parts and the ranks of
adjacent parts in two plain arrays: find the smallest rank, delete that boundary, refresh
the ranks beside it.  Words are cached, since most of a corpus repeats a small vocabulary.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE; white space is the Unicode property.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NO_MERGE = 1 << 60
#: Longest word, in bytes, that is merged by scanning; longer ones use a heap.
SHORT = 128


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe(dict):
    """Word to token ids; a word that is not there yet is merged and kept."""

    def __init__(self, path: str, limit: int = 400_000):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        self.limit = limit
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocab[left], vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.bytes_of = {i: bytes(letters[x] for x in token) for token, i in vocab.items()}
        self.first = [0] * 256
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(SPLIT).findall

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        parts = [self.first[byte] for byte in word.encode("utf-8")]
        if len(parts) > SHORT:
            return tuple(self._merge_long(parts))
        ids = self[word] = tuple(self._merge_short(parts))
        return ids

    def _merge_short(self, parts: list[int]) -> list[int]:
        rank, merged = self.ranks.get, self.merged
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_MERGE:
            at = ranks.index(least)
            parts[at] = merged[least]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, in n log n steps."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(self.ranks[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < len(parts) and (pair := (parts[a], parts[b])) in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], a, *pair))
        return [part for part in parts if part >= 0]

    def encode(self, text: str) -> Iterator[int]:
        pieces = self.cut.split(text) if self.cut else [text]
        return chain.from_iterable(
            [self.special[piece]] if i % 2 else chain.from_iterable(map(self.__getitem__, self.words(piece)))
            for i, piece in enumerate(pieces))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(name: str) -> ByteBpe:
    return ByteBpe(SparkFiles.get(name))


def share_vocabulary(docs: DataFrame, path: str) -> str:
    """Sends the vocabulary file to every executor; returns the name it has there."""
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, vocabulary: str, cached_words: int = 400_000, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, for every row of ``docs``.

    ``vocabulary`` is the path of a byte-level ``tokenizers`` JSON file.  Special tokens are
    recognised in the text and none are added.  A null text counts as empty and has no ids;
    repeated rows stay repeated.  Each Python worker keeps the ids of up to ``cached_words`` words.
    With ``decoded`` there is a third column, ``text``: what the ids decode to, found in the same
    worker, so that ids are not sent to a second one.
    """
    name = share_vocabulary(docs, vocabulary)
    schema = "doc_id long, ids array<int>" + (", text string" if decoded else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(name)
        bpe.limit = cached_words
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = [np.fromiter(bpe.encode(text or ""), np.int32) for text in part["text"].to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                columns = {"doc_id": part["doc_id"], "ids": lists}
                if decoded:
                    columns["text"] = pa.array([bpe.decode(x.tolist()) for x in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids") -> Column:
    """A column with the text that the token ids in column ``ids`` of ``encoded`` stand for.

    Null ids give null.  Bytes that are no UTF-8 (ids cut within a character) become U+FFFD.
    """
    name = share_vocabulary(encoded, vocabulary)

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        bpe = _loaded(name)
        return pa.array((None if x is None else bpe.decode(x.values.to_numpy().tolist()) for x in column), pa.string())

    return text_of(encoded[ids])


def digests(encoded: DataFrame) -> DataFrame:
    """For comparing runs: per document the number of tokens and SHA-256 of ids and decoded ``text``."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
