"""From raw documents to tokens: quality rules, toxicity, near-duplicates, mixing, BPE.

``run(spark, tables_dir)`` applies the stages to the table ``documents``.  Every stage writes
its result as Parquet below the shared folder, and the next one reads it, so a lost executor
costs a re-read and a stage can be rerun by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm import bpe, mixing, near_duplicates, quality_rules, toxicity
from crashlake.llm.jobs import vocabulary
from crashlake.llm.tables import share_package, table
from crashlake.session import new_run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out documents that the quality rules reject."""
    return docs.where(quality_rules.passes(docs, table(spark, tables, "labels")))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out toxic documents."""
    return docs.where(~toxicity.is_toxic(docs, table(spark, tables, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    share_package(spark)
    return near_duplicates.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeats or thins documents until each source has its target weight."""
    return mixing.mix(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, how many there are, and the text that they decode to."""
    share_package(spark)
    encoded = bpe.encode(docs, vocabulary(), cached_words=100_000, decoded=True)
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", "text")


STAGES = [
    ("quality rules", keep_good_text),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_copies),
    ("source mix", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the stored result of the last."""
    docs, folder = table(spark, tables, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
