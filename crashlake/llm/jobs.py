"""Runnable jobs ``(spark, tables_dir)``: each applies one operator to a whole input table.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has ``doc_id`` and
the judgements ``quality`` and ``toxic``; ``embeddings`` has ``vec_id``, ``embedding`` and
``label``; ``pages`` has ``page_id`` and ``url``.
Tokenizer files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm import (bpe, language, mixing, near_duplicates, neighbours, quality_rules, site_quality, token_shards,
                           toxicity, url_filter, vector_codes)
from crashlake.llm.tables import table
from crashlake.session import new_run_folder

#: Host, path and action of the rules that web pages are judged by.
PAGE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def vocabulary() -> str:
    """Path of the byte-level BPE vocabulary that the jobs use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint in hex and its group of near-duplicates."""
    found = near_duplicates.near_duplicates(table(spark, tables, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's counts, likeness to trusted documents, and whether the rules keep it."""
    return quality_rules.quality_rules(table(spark, tables, "documents"), table(spark, tables, "labels"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's expected severity grade and whether it is toxic."""
    return toxicity.toxicity(table(spark, tables, "documents"), table(spark, tables, "labels"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix of sources by weight takes."""
    return mixing.mixing_report(table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's predicted language, with a fifth of the documents held out of the samples."""
    return language.held_out_languages(table(spark, tables, "documents"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text they decode to."""
    return bpe.digests(bpe.encode(table(spark, tables, "documents"), vocabulary(), decoded=True))


def site_document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality, judged by its text, its source and its language section there."""
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    return site_quality.site_quality(docs, labels, host="source", path="lang")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    return neighbours.nearest(table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def training_order(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents as token shards in training order; returns where each sequence went."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_shards.write_shards(table(spark, tables, "documents"), ranks, new_run_folder(spark, "shards"))


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's code of four parts, its error, the error of its label, and a digest of the codebooks."""
    rows = table(spark, tables, "embeddings")
    books = vector_codes.train(rows)
    digest = hashlib.sha256((books.text() if books else "").encode()).hexdigest()
    coded = vector_codes.error_by_label(vector_codes.encode(rows.select("vec_id", "label", "embedding"), books))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each web page may be used, by ``PAGE_RULES``; pages that no rule fits are allowed."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, action string")
    return url_filter.verdicts(table(spark, tables, "pages"), rules)
