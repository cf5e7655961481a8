"""Serving datasets maintained incrementally from a stream of raw records.

Raw records are turned into silver rows by the same stateless projection as the batch job
(``keyed=False``: the datasets never read the key).  Counts are kept in the streaming state
store without a watermark, so late rows of any year still update their groups and nothing
is dropped.  Each micro-batch emits the complete (small) result, which replaces the output
table; the checkpoint holds source offsets and state, so a restart resumes exactly.
Aggregates that Spark cannot keep in one streaming stage (distinct counts, thresholds on
final counts) are kept at a finer grain in state and finished on the emitted result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlake.operators.geo import within_bbox
from crashlake.plans import codebook as cb
from crashlake.plans.datasets import ACCIDENT_KEYS
from crashlake.plans.silver import build_silver
from crashlake.session import is_local, local_path
from crashlake.sources.tables import load_table, save_table
from crashlake.streaming.ingest import ANY_AGE


def raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw records read as a stream from a Parquet folder or file pattern."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_local(source) and os.path.isfile(local_path(source)):
        # A single file: watch its folder through a glob that matches only this file name.
        folder, name = os.path.split(source.rstrip("/"))
        source = f"{folder}/{{{name}}}"
    return reader.parquet(source)


def _fatal():
    return F.count_if(F.coalesce(F.col("ist_toedlich"), F.lit(False))).alias("toedliche")


def _replace_table(path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    def run(batch: DataFrame, batch_id: int) -> None:
        save_table(finish(batch) if finish else batch, path)
    return run


def _start(result: DataFrame, output: str, checkpoint: str, finish=None,
           available_now: bool = True) -> StreamingQuery:
    writer = (result.writeStream.outputMode("complete")
              .foreachBatch(_replace_table(output, finish))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_accident_counts(raw: DataFrame, output: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep ``ds_unfaelle`` up to date: counts per year, month, weekday, hour and state."""
    counts = (build_silver(raw, keyed=False).groupBy(*ACCIDENT_KEYS)
              .agg(F.count(F.lit(1)).alias("unfaelle"), _fatal()))
    return _start(counts, output, checkpoint, available_now=available_now)


def start_geo_grid(raw: DataFrame, output: str, checkpoint: str, min_count: int = 5,
                   digits: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep ``ds_karte`` up to date.  All cells are counted in state; the minimum count is
    applied to the emitted totals, so a cell can cross the threshold later."""
    silver = build_silver(raw, keyed=False).select("jahr", "bundesland", "lat", "lon", "ist_toedlich")
    inside = within_bbox(silver, "lat", "lon", cb.GERMANY_BOX)
    cells = (inside.groupBy("jahr", "bundesland", F.round("lat", digits).alias("lat"),
                            F.round("lon", digits).alias("lon"))
             .agg(F.count(F.lit(1)).alias("unfaelle"), _fatal()))
    return _start(cells, output, checkpoint,
                  finish=lambda b: b.where(F.col("unfaelle") >= min_count), available_now=available_now)


def _roll_up_files(batch: DataFrame) -> DataFrame:
    return (batch.groupBy("quelldatei").agg(
        F.max("datei_zeit").alias("datei_zeit"),
        F.sum("zeilen").cast("long").alias("zeilen"),
        F.count("UJAHR").alias("jahre"),
        F.min("UJAHR").alias("min_jahr"),
        F.max("UJAHR").alias("max_jahr"),
        F.sum("rescued").cast("long").alias("rescued"),
        F.sum("ohne_id").cast("long").alias("ohne_id")))


def start_delivery_monitor(raw: DataFrame, output: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the per-file delivery profile up to date.  State is kept per (file, year), a
    few rows per file, so distinct years and year bounds are exact on the emitted result."""
    ids = [c for c in cb.ID_CANDIDATES if c in raw.columns]
    no_id = F.coalesce(*[F.col(c).cast("string") for c in ids]).isNull()
    per_year = raw.groupBy("quelldatei", "UJAHR").agg(
        F.max("datei_zeit").alias("datei_zeit"), F.count(F.lit(1)).alias("zeilen"),
        F.count("_rescued_data").alias("rescued"), F.count_if(no_id).alias("ohne_id"))
    return _start(per_year, output, checkpoint, finish=_roll_up_files, available_now=available_now)


def read_result(spark: SparkSession, output: str) -> DataFrame:
    return load_table(spark, output)
