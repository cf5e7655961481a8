"""Document quality from its text and from the site it stands on, by hierarchical empirical Bayes.

A classifier judges each text.  The mean judgement of a host is shrunk toward the global
mean, that of a path on the host toward the host's, the more so the fewer documents there
are and the less hosts, or paths of a host, differ.  A document's odds are those of its text, times how much better than average its path is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.llm.labels import labelled_sample
from crashlake.llm.quality_rules import BITS, bucket_counts, log_ratios, repeated_words
from crashlake.llm.text import WordCodes, buckets, each_text
from crashlake.llm.toxicity import fit_ordinal
from crashlake.session import shared_folder

#: Labelled documents that the text classifier is fitted on, at most.
FITTED = 16_000
#: Bounds of the documents that the level above counts as: all groups are alike, or all documents of a group.
LEAST_PRIOR, MOST_PRIOR = 1e-6, 1e9


def _features(ratios: np.ndarray):
    """A function from a text column to lists of a text's features, by ``ratios`` of good to bad text."""
    ratios = ratios.astype(np.float32)

    @F.arrow_udf("array<double>")
    def features(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes_of = WordCodes()
        for column in columns:
            rows = []
            for text in each_text(column):
                codes = codes_of.of((text or b"").split())
                n = max(1, len(codes))
                likeness = float(ratios[buckets(codes, BITS)].mean()) if len(codes) else 0.0
                stutter = np.count_nonzero(codes[1:] == codes[:-1]) / n
                rows.append([likeness, stutter, repeated_words(codes) / n, float(len(codes) == 0)])
            yield pa.array(rows, pa.list_(pa.float64()))

    return features


def text_log_odds(docs: DataFrame, labels: DataFrame) -> Column:
    """Log odds that a text of ``docs`` is good, fitted on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    One half of the labelled texts gives the words' ratios, the other half the features' weights.
    Without both kinds of text in either half all odds are even.
    """
    sample = labelled_sample(docs, labels, "quality", FITTED)
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    good, bad = (bucket_counts(sample.where(half == 0).where(F.col("label") == k)) for k in (1, 0))
    text = docs["text"].cast("string")
    if not good.any() or not bad.any():
        return F.lit(0.0)
    features = _features(log_ratios(good, bad))
    rows = sample.where(half == 1).select("label", features("text").alias("x")).toPandas()
    if rows["label"].nunique() < 2:
        return F.lit(0.0)
    weights, cuts = fit_ordinal(np.stack(rows["x"]), (rows["label"].to_numpy() > 0).astype(int))
    return F.aggregate(F.zip_with(features(text), F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w),
                       F.lit(-float(cuts[0])), lambda total, x: total + x)


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(0.001), F.least(F.lit(0.999), p))
    return F.log(p / (1 - p))


def prior_docs(docs: int, groups: int, above: int, within: float, between: float, own: float) -> float:
    """How many documents the level above counts as: the variance within groups over that between them.

    ``within`` and ``between`` are the sums of squares around the means of the ``groups`` and of those
    around the means of the ``above`` groups that they belong to; ``own`` is the sum, over all documents,
    of their group's share in the group above.
    """
    if groups == above or docs == groups:
        return MOST_PRIOR
    noise = max(0.0, within) / (docs - groups)
    spread = (between - (groups - above) * noise) / (docs - own)
    return min(MOST_PRIOR, max(LEAST_PRIOR, noise / spread)) if spread > 1e-12 else MOST_PRIOR


def site_quality(docs: DataFrame, labels: DataFrame, host: str = "host", path: str = "path") -> DataFrame:
    """Chance ``p_good`` that a document is good, and whether it is ``kept`` (0.5 or more).

    ``host`` and ``path`` name the columns of ``docs`` that say where a document stands; null is a
    place like any other.  Returns one row for each row of ``docs``, also with the judgement of
    the text alone, ``p_text``, and the shrunk means ``p_host`` and ``p_path`` of the other documents there.
    """
    shared_folder(docs.sparkSession)
    judged = docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"),
                         text_log_odds(docs, labels).alias("odds"))
    judged = judged.withColumn("p_text", 1 / (1 + F.exp(-F.col("odds")))).checkpoint()
    by_path = judged.groupBy("host", "path").agg(
        F.sum("p_text").alias("path_sum"), F.count("*").alias("path_n"), F.sum(F.col("p_text") ** 2).alias("squares"))
    by_host = by_path.groupBy("host").agg(
        F.sum("path_sum").alias("host_sum"), F.sum("path_n").alias("host_n"), F.sum("squares").alias("squares"),
        F.count("*").alias("paths"), F.sum(F.col("path_sum") ** 2 / F.col("path_n")).alias("path_part"),
        F.sum(F.col("path_n").cast("double") ** 2).alias("path_pairs"))
    n = F.col("host_n").cast("double")
    every = by_host.agg(
        F.sum("host_sum").alias("total"), F.sum("host_n").alias("docs"), F.sum("squares").alias("squares"),
        F.count("*").alias("hosts"), F.sum("paths").alias("paths"), F.sum("path_part").alias("path_part"),
        F.sum(F.col("host_sum") ** 2 / n).alias("host_part"), F.sum(n ** 2).alias("host_pairs"),
        F.sum(F.col("path_pairs") / n).alias("path_own")).first()
    average, of_host, of_path = 0.5, MOST_PRIOR, MOST_PRIOR
    if every["docs"]:
        average = every["total"] / every["docs"]
        of_host = prior_docs(every["docs"], every["hosts"], 1, every["squares"] - every["host_part"],
                             every["host_part"] - every["total"] * average, every["host_pairs"] / every["docs"])
        of_path = prior_docs(every["docs"], every["paths"], every["hosts"], every["squares"] - every["path_part"],
                             every["path_part"] - every["host_part"], every["path_own"])
    mean = F.lit(float(average))
    hosts = by_host.withColumnRenamed("host", "of_host")
    places = (by_path.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
              .select(F.col("host").alias("at_host"), F.col("path").alias("at_path"),
                      "path_sum", "path_n", "host_sum", "host_n"))

    def shrunk(total: str, n: str, prior: Column, weight: float) -> Column:
        return (F.col(total) - F.col("p_text") + weight * prior) / (F.col(n) - 1 + weight)

    return (judged.join(places, F.col("host").eqNullSafe(F.col("at_host")) & F.col("path").eqNullSafe(F.col("at_path")))
            .withColumn("p_host", shrunk("host_sum", "host_n", mean, of_host))
            .withColumn("p_path", shrunk("path_sum", "path_n", F.col("p_host"), of_path))
            .withColumn("p_good", 1 / (1 + F.exp(-(F.col("odds") + _log_odds(F.col("p_path")) - _log_odds(mean)))))
            .select("doc_id", "p_text", "p_host", "p_path", "p_good", (F.col("p_good") >= 0.5).alias("kept")))
