"""A feed of raw records in which every record occurs once, however often it is delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlake.plans.deliveries import is_header_line

#: Where and when a record arrived, which doesn't make it another record.
ARRIVAL = ("quelldatei", "datei_zeit")


def start_distinct_records(raw: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends each record of the stream ``raw`` to the feed at ``output`` when it is first seen.

    Records are equal if all values but the file and its time are, NULLs included.  Repeated header
    lines are left out.  The state keeps a SHA-256 digest for each record, for good, so a copy is
    dropped however late it comes.  The feed lists its finished files, and the checkpoint holds
    progress and state: a restart neither loses nor repeats a record."""
    records = raw.where(~is_header_line()).drop(*ARRIVAL)
    values = F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"})
    new = records.withColumn("_digest", F.unhex(F.sha2(values, 256))).dropDuplicates(["_digest"]).drop("_digest")
    writer = new.writeStream.format("parquet").outputMode("append").option("path", output).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_distinct_records(spark: SparkSession, output: str) -> DataFrame:
    """The records in the feed; files of an unfinished batch are not read."""
    return spark.read.parquet(output)
