"""Stored tables as Parquet folders, named views, and lineage cuts.

Tables are replaced with Spark's overwrite mode.  To protect foreign data, a table is only
replaced when its folder is missing, holds Parquet files, or holds nothing but the hidden
leftovers of a stopped write.  Parquet overwrite is not atomic: a run stopped midway leaves
a partial table that the next run replaces, so reruns converge to the same state.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlake.session import shared_folder

SCHEMA_FILE = "_schema.json"


def _folder(spark: SparkSession, path: str):
    """The path and its file system, by Spark's own connectors; errors of the storage surface."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, path: str) -> None:
    """Makes a folder, which a table's part without rows would lack; one that exists is left as it is."""
    place, files = _folder(spark, path)
    files.mkdirs(place)


def _visible(name: str) -> bool:
    """Whether Spark reads a file or folder of this name; leftovers of a stopped write are not."""
    return not name.startswith(("_", "."))


def _data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Names of the visible files below a folder that exists."""
    place, files = _folder(spark, path)
    for status in files.listStatus(place):
        name = status.getPath().getName()
        if _visible(name):
            if status.isDirectory():
                yield from _data_files(spark, status.getPath().toString())
            else:
                yield name


def _replaceable(spark: SparkSession, path: str) -> bool:
    """Whether nothing is there, a table, or only what a stopped write left."""
    place, files = _folder(spark, path)
    if not files.exists(place):
        return True
    if not files.getFileStatus(place).isDirectory():
        return False
    names = list(_data_files(spark, path))
    return not names or any(name.endswith(".parquet") for name in names)


def _store_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Keeps the schema beside the data, so that a table without rows still has its types."""
    place, files = _folder(spark, f"{path}/{SCHEMA_FILE}")
    out = files.create(place, True)
    out.write(bytearray(schema.json().encode("utf-8")))
    out.close()


def _stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    place, files = _folder(spark, f"{path}/{SCHEMA_FILE}")
    if not files.exists(place):
        return None
    stream = files.open(place)
    text = bytes(stream.readAllBytes()).decode("utf-8")
    stream.close()
    return T.StructType.fromJson(json.loads(text))


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
               mode: str = "overwrite", rebalance: bool = True) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the stored table.

    ``mode='overwrite'`` replaces the whole table; ``mode='partitions'`` replaces only the
    partitions present in ``df`` (dynamic partition overwrite); ``'append'`` adds files.
    A partitioned write is rebalanced by its partition columns first: adaptive execution
    cuts each partition value into evenly sized tasks (a large value is split, small ones are
    merged), so every value gets a few well-sized files instead of one file per input task.
    """
    spark, schema = df.sparkSession, df.schema
    if mode in ("overwrite", "partitions") and not _replaceable(spark, path):
        raise ValueError(f"refusing to replace {path}: it is not a table written by Spark")
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode == "partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    before = None if mode == "overwrite" else _stored_schema(spark, path)
    writer.parquet(path)
    if before:  # older files may have columns that the new ones lack
        schema = T.StructType(schema.fields + [f for f in before.fields if f.name not in schema.names])
    _store_schema(spark, path, schema)
    return load_table(spark, path, columns=df.columns)


def load_table(spark: SparkSession, path: str, columns: list[str] | None = None,
               merge_schema: bool = False) -> DataFrame:
    """Read a stored table with the schema that was written; ``columns`` picks and orders them.

    A table without a stored schema is read by that of its files; ``merge_schema`` then merges
    the columns of all of them."""
    schema = _stored_schema(spark, path)
    reader = spark.read.schema(schema) if schema else spark.read.option("mergeSchema", str(merge_schema).lower())
    df = reader.parquet(path)
    return df.select(*(columns or (schema.names if schema else df.columns)))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table with data is stored at ``path``; leftovers of a stopped write don't count."""
    place, files = _folder(spark, path)
    return bool(files.exists(place)) and any(name.endswith(".parquet") for name in _data_files(spark, path))


def name_table(df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Enter the table stored at ``path`` in the catalog under a lasting name and return it.

    ``df`` gives its columns.  An earlier entry of that name is replaced if it only points to
    files; a table whose files the catalog would delete is left alone, and the call fails."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"refusing to replace {name}: it is not an external table")
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` for SQL users; the view stays lazy."""
    df.createOrReplaceTempView(name)
    return df


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cut lineage: write ``df`` to a fresh folder in the shared folder and read it back.

    Later jobs then read the stored columns (with pruning and pushdown) instead of
    recomputing the plan, and a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/staged/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path).select(*df.columns)
