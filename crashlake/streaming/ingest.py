"""Incremental bronze ingest: load export files as they appear, each exactly once.

The folder is a streaming file source; the stream's checkpoint records which files each
micro-batch took, so a restart resumes without loss or repeats.  Every file arrives whole
inside one micro-batch, so its header (first line) is in the same batch as its data.  The
batch is parsed by header (see ``crashlake.sources.export_files``) and written to the
bronze table partitioned by file: replaying a batch after a failure overwrites the same
file partitions, which makes the write idempotent.  A column first seen in a later file
simply appears in that file's Parquet data; readers merge the schemas.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlake.functions.columns import plain_file_name
from crashlake.plans import codebook as cb
from crashlake.sources.export_files import BLANK, header_columns, parse_by_header
from crashlake.sources.tables import load_table, save_table, stage, table_exists

# A file is loaded however much older it is than the newest one (the default skips after a week).
ANY_AGE = "36500d"


def stream_lines(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1",
                 glob: str = "*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """The folder's files as a stream of decoded lines with file name and split start."""
    reader = (spark.readStream.format("text").option("pathGlobFilter", glob)
              .option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(folder)
    return raw.select(F.col("_metadata.file_path").alias("file_path"),
                      plain_file_name(F.col("_metadata.file_name")).alias("file"),
                      F.col("_metadata.file_block_start").alias("block"),
                      F.decode(F.col("value").cast("binary"), encoding).alias("line"))


def batch_headers(lines: DataFrame) -> DataFrame:
    """(file_path, header, header_pos) from the first line of each file's first split that
    is not blank; the files of a micro-batch arrive whole, so every header is in the batch."""
    first = lines.where((F.col("block") == 0) & ~F.col("line").rlike(BLANK))
    # Smallest position per file by hash aggregate, then the line at that position by a join
    # with that small table (no text in an aggregate buffer, so no sort of the lines).
    starts = first.groupBy("file_path").agg(F.min("pos").alias("pos"))
    return (first.join(starts, ["file_path", "pos"], "inner")
            .select("file_path", F.col("pos").alias("header_pos"), F.col("line").alias("header")))


def _ingest_batch(table_path: str, type_hints: Mapping[str, str], default_type: str,
                  required: Sequence[str]):
    def run(batch: DataFrame, batch_id: int) -> None:
        lines = (batch.withColumn("pos", F.monotonically_increasing_id())
                 .where(F.col("line").isNotNull() & (F.col("line") != "")))
        spark = batch.sparkSession
        # The batch is read twice (headers, then rows); keep it instead of re-reading files.
        lines = lines.persist()
        try:
            headers = stage(batch_headers(lines), "batch_headers")  # one row per file, of known size
            found = header_columns(headers, preferred=required)
            if not found:
                return
            columns = list(required) + [c for c in found if c not in required]
            data = (lines.join(headers.select("file_path", "header_pos"), "file_path", "inner")
                    .where(F.col("pos") != F.col("header_pos")).drop("header_pos"))
            parsed = parse_by_header(data, headers.drop("header_pos"), columns, type_hints, default_type)
            mode = "partitions" if table_exists(spark, table_path) else "overwrite"
            save_table(parsed, table_path, partition_by=["quelldatei"], mode=mode)
        finally:
            lines.unpersist()
    return run


def start_incremental_bronze(spark: SparkSession, folder: str, table_path: str,
                             checkpoint_path: str, available_now: bool = True,
                             max_files_per_trigger: int | None = 64) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it processes what is there and stops.

    ``max_files_per_trigger`` bounds a micro-batch, which is held (memory, then local disk)
    while it is parsed.
    """
    lines = stream_lines(spark, folder, max_files_per_trigger=max_files_per_trigger)
    writer = (lines.writeStream
              .foreachBatch(_ingest_batch(table_path, cb.RAW_TYPE_HINTS, cb.RAW_DEFAULT_TYPE,
                                          cb.BRONZE_COLUMNS))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_incremental_bronze(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested bronze with all columns ever seen, in bronze order."""
    df = load_table(spark, table_path, merge_schema=True)
    extra = [c for c in df.columns if c not in cb.BRONZE_COLUMNS and c not in ("_rescued_data", "quelldatei")]
    cols = [F.col(c) if c in df.columns else F.lit(None).cast(cb.RAW_TYPE_HINTS.get(c, cb.RAW_DEFAULT_TYPE)).alias(c)
            for c in cb.BRONZE_COLUMNS]
    return df.select(*cols, *extra, "_rescued_data", "quelldatei")
