"""Toxicity as an ordered severity grade, by cumulative-link regression on sparse text features.

Features are words and word beginnings, so that inflected and newly coined insults count.
All grades share one weight for each feature; a threshold for each step from one grade to
the next turns the sum of weights into P(grade >= k) = sigmoid(sum - threshold k).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.llm.labels import labelled_sample
from crashlake.llm.text import each_text
from crashlake.session import shared_folder

#: Labelled documents that the model is fitted on, at most.
FITTED = 8_000
#: How many standard errors more frequent the model's features are in toxic text.
STANDARD_ERRORS = 4.5
#: Chance of a grade over 0 from which a text counts as toxic; one insult in a long text reaches it.
LIKELY = 0.15
EDGES = b".,;:!?\"'()[]{}*#$%&|<>-_"


@dataclass(frozen=True)
class SeverityModel:
    """Codes of the features, their weights, and the ascending thresholds of the grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, found: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k from 1, by row of features found (0 or 1)."""
        return self.by_sum(found @ self.weights)

    def by_sum(self, sums: np.ndarray) -> np.ndarray:
        """The same, by the sum of the weights of a text's features."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - sums[:, None], -50, 50)))


def feature_codes(word: bytes) -> list[int]:
    """Codes of a word and its first four and five letters, lower-cased, without punctuation around it."""
    word = word.strip(EDGES).decode("utf-8", "replace").lower()
    return [xxhash.xxh64_intdigest(x) for x in (word, "4" + word[:4], "5" + word[:5])] if word else []


class _Features(dict):
    """Word to its features: codes, or with ``known`` codes the places of those among them."""

    def __init__(self, known: np.ndarray | None = None, limit: int = 150_000):
        super().__init__()
        self.places = None if known is None else {int(code): i for i, code in enumerate(known)}
        self.limit = limit

    def __missing__(self, word: bytes) -> list[int]:
        if len(self) >= self.limit:
            self.clear()
        codes = feature_codes(word)
        found = self[word] = codes if self.places is None else [self.places[c] for c in codes if c in self.places]
        return found

    def of(self, text: bytes | None) -> list[int]:
        """The different features of a text."""
        return list(set(chain.from_iterable(map(self.__getitem__, set((text or b"").split())))))


def fit_ordinal(x: np.ndarray, grades: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> tuple:
    """Weights and thresholds that make ``grades`` (0, 1, ...) most likely, by gradient ascent."""
    levels = int(grades.max()) + 1
    share = np.array([(grades >= k).mean() for k in range(1, levels)])
    start = np.log((1 - share) / share)
    values = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, gaps = values[:x.shape[1]], np.exp(values[x.shape[1] + 1:])
        cuts = np.concatenate([[-np.inf], values[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        sums = x @ weights
        below = 1 / (1 + np.exp(np.clip(sums[:, None] - cuts[None, :], -50, 50)))  # P(grade < k)
        below[:, 0], below[:, -1] = 0, 1
        rows = np.arange(len(grades))
        low, high = below[rows, grades], below[rows, grades + 1]
        chance = np.maximum(high - low, 1e-9)
        by_cut = np.zeros(levels + 1)
        np.add.at(by_cut, grades + 1, high * (1 - high) / chance)
        np.add.at(by_cut, grades, -low * (1 - low) / chance)
        tail = np.cumsum(by_cut[1:-1][::-1])[::-1]
        slope = np.concatenate([x.T @ (low + high - 1), tail[:1], tail[1:] * gaps]) / len(grades)
        slope[:x.shape[1]] -= penalty * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    cuts = values[x.shape[1]] + np.concatenate([[0], np.cumsum(np.exp(values[x.shape[1] + 1:]))])
    return values[:x.shape[1]], cuts


def telling_features(coded: DataFrame, toxic: int, others: int) -> np.ndarray:
    """Sorted codes of all features that clearly more of the ``toxic`` than of the ``others`` texts have.

    Each of them is in a hundredth of the toxic texts at least, so there are not many."""
    is_toxic = F.col("label") > 0
    counts = coded.select(is_toxic.alias("toxic"), F.explode("codes").alias("code")).groupBy("code").agg(
        F.count_if("toxic").alias("hits"), F.count_if(~F.col("toxic")).alias("misses"))
    rate = (F.col("hits") + F.col("misses") + 1) / (toxic + others + 2)
    error = F.sqrt(rate * (1 - rate) * (1 / toxic + 1 / others))
    telling = (F.col("hits") >= max(3, 0.01 * toxic)) & (F.col("hits") / toxic - F.col("misses") / others > STANDARD_ERRORS * error)
    return np.sort(counts.where(telling).select("code").toArrow()["code"].to_numpy().view(np.uint64))


def fit(docs: DataFrame, labels: DataFrame) -> SeverityModel | None:
    """Fits the model on at most ``FITTED`` documents that ``labels`` (``doc_id``, ``toxic``) names.

    ``toxic`` may hold any grades from 0; the model has those that occur.  None if either kind of
    document is missing or no feature tells them apart.  The driver gets, for each document, only
    which of the model's features it has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _Features()
        for batch in batches:
            codes = [np.array(features.of(text), np.uint64).view(np.int64) for text in each_text(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(codes, pa.list_(pa.int64()))], names=["label", "codes"])

    shared_folder(docs.sparkSession)
    coded = labelled_sample(docs, labels, "toxic", FITTED).mapInArrow(run, "label int, codes array<long>").checkpoint()
    toxic, others = coded.agg(F.count_if(F.col("label") > 0), F.count_if(F.col("label") <= 0)).first()
    features = telling_features(coded, toxic, others) if toxic and others else []
    if not len(features):
        return None
    known = F.array(*[F.lit(int(code)) for code in features.view(np.int64)])
    sample = coded.select("label", F.array_intersect("codes", known).alias("codes")).toArrow().combine_chunks()
    grades, found = sample["label"].to_numpy(), np.zeros((len(sample), len(features)))
    for row, codes in enumerate(sample["codes"].to_pylist()):
        found[row, np.searchsorted(features, np.array(codes, np.int64).view(np.uint64))] = 1
    grades = np.unique(grades, return_inverse=True)[1]  # grades without a row are skipped
    return SeverityModel(features, *fit_ordinal(found, grades))


def grade(model: SeverityModel | None):
    """A function from a text column to a struct of expected ``severity`` and ``toxic``."""

    @F.arrow_udf("severity double, toxic boolean")
    def graded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = _Features(model.features) if model else None
        for column in columns:
            chances = np.zeros((len(column), 1))
            if model and len(column):
                chances = model.by_sum(np.array([model.weights[features.of(text)].sum() for text in each_text(column)]))
            yield pa.StructArray.from_arrays([pa.array(chances.sum(axis=1)), pa.array(chances[:, 0] >= LIKELY)],
                                             names=["severity", "toxic"])

    return graded


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Expected ``severity`` grade of every document, and ``toxic`` if a grade over 0 has a chance of ``LIKELY``.

    One row for each row of ``docs``.  A null or empty text has no features.  Without
    usable labels every document has severity 0.  Other columns are not read.
    """
    graded = grade(fit(docs, labels))
    return docs.select("doc_id", graded(F.col("text").cast("string")).alias("found")).select("doc_id", "found.*")


def is_toxic(docs: DataFrame, labels: DataFrame) -> Column:
    """A condition that holds for toxic documents."""
    return grade(fit(docs, labels))(docs["text"].cast("string"))["toxic"]
