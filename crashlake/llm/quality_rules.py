"""Quality rules: simple limits on a text, then likeness to trusted documents.

The verdict is the log-likelihood ratio of a text's hashed words and word pairs between a
trusted target and the raw corpus, both multinomials over the same buckets, divided by the
number of words and pairs.  Text like the target scores above 0, junk far below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.llm.labels import labelled_sample
from crashlake.llm.text import WordCodes, buckets, each_text

BITS = 16
#: Trusted documents that the target is fitted on, at most.
TRUSTED = 20_000
#: Mean log ratio from which a text is kept.
LEAST_RATIO = -0.25
ODD = np.uint64(0x9E3779B97F4A7C15)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in column ``text``, over all rows.

    Every task counts its own rows first; the driver gets one row for each of the 2**16 buckets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, total = WordCodes(), np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for text in each_text(batch["text"]):
                if words := (text or b"").split():
                    total += np.bincount(buckets(codes.of(words), BITS), minlength=1 << BITS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(1 << BITS)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability by bucket, one count added to each bucket."""
    target, raw = target + 1.0, raw + 1.0
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a window of three words found twice or more."""
    if len(codes) < 4:
        return 0
    windows = (codes[:-2] * ODD + codes[1:-1]) * ODD + codes[2:]
    _, which, often = np.unique(windows, return_inverse=True, return_counts=True)
    found = often[which] > 1
    covered = np.zeros(len(codes), bool)
    for shift in range(3):
        covered[shift:len(codes) - 2 + shift] |= found
    return int(covered.sum())


def assess(weights: np.ndarray, least_ratio: float = LEAST_RATIO):
    """A function from a text column to a struct of its counts, ``ratio`` and verdicts."""
    weights = weights.astype(np.float32)

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "ratio double, base_failed boolean, kept boolean")
    def rules(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes_of = WordCodes()
        for column in columns:
            rows = []
            for text in each_text(column):
                text = text or b""
                words = text.split()
                codes = codes_of.of(words)
                lines = [line for line in text.split(b"\n") if line.strip()]
                repeated = repeated_words(codes)
                ratio = float(weights[buckets(codes, BITS)].mean()) if words else 0.0
                failed = len(words) < 50 or 100 * repeated > 50 * len(words)
                rows.append((len(words), len(b"".join(words).decode("utf-8", "replace")),
                             sum(map(text.count, b"#*$%&|<>")), len(lines) - len(set(lines)), repeated,
                             ratio, failed, not failed and ratio >= least_ratio))
            names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "base_failed", "kept")
            kinds = [pa.int64()] * 5 + [pa.float64()] + [pa.bool_()] * 2
            values = list(zip(*rows)) or [[]] * len(names)
            yield pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=names)

    return rules


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratios from ``labels`` (``doc_id``, ``quality`` 1 for trusted) and all of ``docs``.

    Raw counts cover every document; the target is fitted on at most ``TRUSTED`` documents.
    Without trusted documents the ratios are 0 and only the simple limits decide.
    """
    trusted = labelled_sample(docs, labels.where("quality = 1"), "quality", TRUSTED)
    target = bucket_counts(trusted)
    return log_ratios(target, bucket_counts(docs)) if target.any() else np.zeros(1 << BITS)


def quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every document: one row for each row of ``docs``.

    ``base_failed`` is true below 50 words, or if over half of the words repeat in windows of
    three.  ``kept`` also asks for a mean log ratio of ``LEAST_RATIO`` or more.  A null text
    has no words and fails.  Columns besides ``doc_id`` and ``text`` are not read.
    """
    rules = assess(fit(docs, labels))
    return docs.select("doc_id", rules(F.col("text").cast("string")).alias("found")).select("doc_id", "found.*")


def passes(docs: DataFrame, labels: DataFrame) -> Column:
    """A condition that holds for the documents that the rules keep."""
    return assess(fit(docs, labels))(docs["text"].cast("string"))["kept"]
