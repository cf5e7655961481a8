"""A bounded, repeatable sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and integer ``label`` of at most ``most`` labelled documents.

    ``labels`` has ``doc_id`` and the column named ``label``.  Labels without a value are
    passed over; of several for a document the largest counts.  The documents are those whose
    hashed id is smallest, so the sample is spread evenly and a rerun takes the same one.
    """
    ids = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
           .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return narrow.join(F.broadcast(ids), "doc_id").select("text", "label")  # at most ``most`` short rows
